import duckdb
from pyspark.sql import functions as F

from churnwise.operators.kpis import shares, snapshot_figures, tier_counts
from churnwise.operators.watchlist import PINNED_WATCHLIST_SQL, build_watchlist, pinned_watchlist, rank_watchlist

# Boundary members: probability, fee, tenure and label chosen to sit on tier edges and rounding ties.
EDGE_ROWS = [
    ("1", 69.99, 50.0, 24.0, 0),
    ("2", 70.00, 40.0, 3.0, 0),
    ("3", 70.01, 40.0, 6.0, 1),
    ("4", 80.00, 30.0, 12.0, 0),
    ("5", 80.01, 45.0, 1.0, 1),
    ("6", 90.00, 25.0, 18.0, 1),
    ("7", 90.01, 60.0, 2.0, 1),
    ("8", 70.18, 25.0, 14.0, 0),
]


def edge_frame(spark):
    df = spark.createDataFrame(EDGE_ROWS, "member_id string, churn_probability double, membership_fee double, tenure_months double, churned int")
    return df.withColumn("client_id", F.lit("c")).withColumn("source_file", F.lit("c/raw/f.csv"))


def test_tiers_prices_and_ranks(spark):
    watch = rank_watchlist(build_watchlist(edge_frame(spark)))
    got = {r.member_id: (r.risk_level, r.short_term_var, r.long_term_var, r.rank) for r in watch.collect()}
    assert got == {
        "2": ("MONITOR", 28.0, 336.0, 3),
        "3": ("ELEVATED", 28.0, 336.0, 4),
        "4": ("ELEVATED", 24.0, 288.0, 5),
        "5": ("HIGH", 36.0, 432.0, 2),
        "6": ("HIGH", 22.5, 270.0, 6),
        "7": ("CRITICAL", 54.01, 648.12, 1),
        "8": ("ELEVATED", 17.55, 210.6, 7),
    }


def test_snapshot_figures(spark):
    f = snapshot_figures(edge_frame(spark)).first()
    assert (f.churn_rate, f.total_monthly_revenue) == (50.0, 315.0)
    assert (f.avg_monthly_fee, f.avg_tenure_months, f.avg_ltv) == (39.38, 10.0, 393.75)
    assert (f.watchlist_count, f.avg_risk_score, f.total_short_term_var, f.total_long_term_var) == (7, 78.6, 210.06, 2520.72)
    assert (f.saveable_members, f.monthly_recovery, f.annual_recovery) == (2, 75.71, 908.52)
    tiers = shares(tier_counts(edge_frame(spark))).orderBy("position").collect()
    assert [(t.risk_level, t.share_pct) for t in tiers] == [("CRITICAL", 14.3), ("HIGH", 28.6), ("ELEVATED", 42.9), ("MONITOR", 14.3)]


def test_empty_watchlist_keeps_the_snapshot(spark):
    f = snapshot_figures(edge_frame(spark), threshold=95.0).first()
    assert (f.watchlist_count, f.total_short_term_var, f.total_long_term_var, f.saveable_members) == (0, 0.0, 0.0, 0)
    assert f.avg_risk_score is None and f.monthly_recovery == 0.0
    assert tier_counts(edge_frame(spark), 95.0).count() == 0


def test_save_rate_product_is_taken_in_double(spark):
    rows = [(str(i), 99.0, 10.0, 1.0, 0) for i in range(100)]
    df = spark.createDataFrame(rows, "member_id string, churn_probability double, membership_fee double, tenure_months double, churned int")
    df = df.withColumn("client_id", F.lit("c")).withColumn("source_file", F.lit("f"))
    assert snapshot_figures(df, save_rate=0.29).first().saveable_members == 28


def test_pinned_watchlist_matches_reference_sql(spark, medium):
    got = sorted(tuple(r) for r in pinned_watchlist(spark, medium).collect())
    con = duckdb.connect()
    con.execute(f"CREATE VIEW member_exports AS SELECT * FROM read_parquet('{medium}/member_exports.parquet')")
    expect = sorted(tuple(r) for r in con.execute(PINNED_WATCHLIST_SQL).fetchall())
    assert got == expect
