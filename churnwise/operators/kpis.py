"""Per-snapshot headline figures: churn, revenue, exposure, recovery, lifetime value, risk mix.

All figures of a snapshot come from one aggregation over its scored members, so the scan
and the shuffle happen once however many figures are asked for.  Money sums are exact
decimal sums, so totals do not depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import RISK_TIERS, SNAPSHOT
from ..functions.numeric import exact_mean, exact_sum, r
from .watchlist import price, risk_tier, scored_members

MONEY_SCALE = 6


def snapshot_figures(
    scored: DataFrame,
    threshold: float = 70.0,
    months: int = 12,
    save_rate: float = 0.30,
    snapshot=SNAPSHOT,
) -> DataFrame:
    """One row per snapshot with every headline figure, from scored valid members."""
    priced = price(scored, months).withColumn("_listed", F.col("churn_probability") >= F.lit(float(threshold)))
    on_list = F.col("_listed")
    agg = priced.groupBy(*snapshot).agg(
        F.count(F.lit(1)).alias("total_members"),
        F.avg(F.col("churned").cast("double")).alias("_churn_mean"),
        exact_sum("membership_fee", MONEY_SCALE).alias("_revenue"),
        exact_mean("membership_fee", MONEY_SCALE).alias("_mean_fee"),
        exact_mean("tenure_months", MONEY_SCALE).alias("_mean_tenure"),
        F.count_if(on_list).alias("watchlist_count"),
        exact_sum(F.when(on_list, F.col("short_term_var")), 2).alias("_short"),
        exact_sum(F.when(on_list, F.col("long_term_var")), 2).alias("_long"),
        exact_mean(F.when(on_list, F.col("churn_probability")), 2).alias("_mean_score"),
        exact_mean(F.when(on_list, F.col("membership_fee")), MONEY_SCALE).alias("_mean_listed_fee"),
    )
    saveable = F.floor(F.col("watchlist_count").cast("double") * F.lit(float(save_rate))).cast("bigint")
    monthly = r(F.col("saveable_members").cast("double") * F.coalesce(F.col("_mean_listed_fee"), F.lit(0.0)), 2)
    return (
        agg.withColumn("churn_rate", r(F.col("_churn_mean") * F.lit(100.0), 2))
        .withColumn("total_monthly_revenue", r("_revenue", 2))
        .withColumn("total_short_term_var", r(F.coalesce(F.col("_short"), F.lit(0.0)), 2))
        .withColumn("total_long_term_var", r(F.coalesce(F.col("_long"), F.lit(0.0)), 2))
        .withColumn("avg_risk_score", r("_mean_score", 2))
        .withColumn("saveable_members", saveable)
        .withColumn("monthly_recovery", monthly)
        .withColumn("annual_recovery", r(F.col("monthly_recovery") * F.lit(float(months)), 2))
        .withColumn("assumed_save_rate", F.lit(float(save_rate)))
        .withColumn("long_term_months", F.lit(int(months)))
        .withColumn("avg_monthly_fee", r("_mean_fee", 2))
        .withColumn("avg_tenure_months", r("_mean_tenure", 1))
        .withColumn("avg_ltv", r(F.col("_mean_fee") * F.col("_mean_tenure"), 2))
    )


def tier_counts(scored: DataFrame, threshold: float = 70.0, snapshot=SNAPSHOT) -> DataFrame:
    """Listed members per snapshot and risk tier; empty tiers are absent."""
    listed = scored.where(F.col("churn_probability") >= F.lit(float(threshold)))
    return listed.groupBy(*snapshot, risk_tier().alias("risk_level")).agg(F.count(F.lit(1)).alias("members"))


def _figures(spark: SparkSession, root: str, **kw) -> DataFrame:
    return snapshot_figures(scored_members(spark, root), **kw)


def churn_rate(spark: SparkSession, root: str) -> DataFrame:
    """Members and the percentage who left, per snapshot."""
    return _figures(spark, root).select(*SNAPSHOT, "total_members", "churn_rate")


def monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Monthly fee income of all members of each snapshot, leavers included."""
    return _figures(spark, root).select(*SNAPSHOT, "total_monthly_revenue")


def exposure_totals(spark: SparkSession, root: str, threshold: float = 70.0, months: int = 12) -> DataFrame:
    """Watchlist size, revenue at risk and mean listed score; snapshots with no watchlist keep a row."""
    f = _figures(spark, root, threshold=threshold, months=months)
    return f.select(*SNAPSHOT, "watchlist_count", "total_short_term_var", "total_long_term_var", "avg_risk_score")


def recovery_projection(
    spark: SparkSession, root: str, threshold: float = 70.0, save_rate: float = 0.30, months: int = 12
) -> DataFrame:
    """Members retention work could save and the fee income that would recover."""
    f = _figures(spark, root, threshold=threshold, months=months, save_rate=save_rate)
    return f.select(
        *SNAPSHOT, "assumed_save_rate", "saveable_members", "monthly_recovery", "annual_recovery", "long_term_months"
    )


def member_ltv(spark: SparkSession, root: str) -> DataFrame:
    """Average fee, tenure and lifetime value (product of the two means) per snapshot."""
    return _figures(spark, root).select(*SNAPSHOT, "avg_monthly_fee", "avg_tenure_months", "avg_ltv")


def risk_distribution(spark: SparkSession, root: str, threshold: float = 70.0) -> DataFrame:
    """Listed members per risk tier and snapshot."""
    return tier_counts(scored_members(spark, root), threshold).select(*SNAPSHOT, "risk_level", "members")


def shares(counts: DataFrame, snapshot=SNAPSHOT) -> DataFrame:
    """Each present tier's share of its snapshot's watchlist, most severe first.

    The tier table has at most four rows per snapshot, so the window here is small.
    """
    from pyspark.sql import Window

    w = Window.partitionBy(*snapshot)
    severity = F.array_position(F.array(*[F.lit(t) for t in RISK_TIERS]), F.col("risk_level"))
    return (
        counts.withColumn("_total", F.sum("members").over(w))
        .withColumn("share_pct", r(F.col("members").cast("double") / F.col("_total").cast("double") * F.lit(100.0), 1))
        .withColumn("position", F.row_number().over(w.orderBy(severity)).cast("int"))
        .drop("_total")
    )


def risk_shares(spark: SparkSession, root: str, threshold: float = 70.0) -> DataFrame:
    """Share of the watchlist in each tier, numbered from the most severe tier present."""
    counts = tier_counts(scored_members(spark, root), threshold)
    return shares(counts).select(*SNAPSHOT, "risk_level", "members", "share_pct", "position")


def client_kpis(spark: SparkSession, root: str) -> DataFrame:
    """One row per club: snapshot count, figures of its newest file and its worst churn rate."""
    from ..sources.members import newest_member_files

    figures = _figures(spark, root)
    per_client = figures.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("snapshots"), F.max("churn_rate").alias("max_churn_rate")
    )
    latest = newest_member_files(spark, root).groupBy("client_id").agg(F.min("source_file").alias("latest_file"))
    latest_figs = figures.select(
        "client_id",
        F.col("source_file").alias("latest_file"),
        F.col("total_members").alias("latest_total_members"),
        F.col("churn_rate").alias("latest_churn_rate"),
        F.col("total_monthly_revenue").alias("latest_monthly_revenue"),
        F.col("watchlist_count").alias("latest_watchlist_count"),
        F.col("annual_recovery").alias("latest_annual_recovery"),
    )
    out = per_client.join(latest, "client_id", "left").join(latest_figs, ["client_id", "latest_file"], "left")
    return out.select(
        "client_id",
        F.col("snapshots").cast("bigint"),
        "latest_file",
        "latest_total_members",
        "latest_churn_rate",
        "latest_monthly_revenue",
        "latest_watchlist_count",
        "latest_annual_recovery",
        "max_churn_rate",
    )


def _scored_sql() -> str:
    from .scoring import PINNED_MARGIN_SQL
    from .watchlist import VALID_MEMBERS_SQL

    return f"""
WITH v AS ({VALID_MEMBERS_SQL}),
s AS (
  SELECT *, {PINNED_MARGIN_SQL} AS margin,
         round_even(100.0e0 / (1.0e0 + exp(-{PINNED_MARGIN_SQL})) * 100, 0) / 100 AS churn_probability
  FROM v
), p AS (
  SELECT *, churn_probability >= 70 AS listed,
         round_even(churn_probability / 100.0e0 * membership_fee * 100, 0) / 100 AS short_term_var
  FROM s
)
"""


# Reference SQL (DuckDB) for the per-snapshot figures under the fixed model.
SNAPSHOT_FIGURES_SQL = _scored_sql() + """
SELECT client_id, source_file,
       COUNT(*) AS total_members,
       AVG(churned::DOUBLE) AS churn_mean,
       CAST(SUM(CAST(membership_fee AS DECIMAL(28, 6))) AS DOUBLE) AS revenue_raw,
       COUNT(*) FILTER (WHERE listed) AS watchlist_count,
       CAST(SUM(CAST(short_term_var AS DECIMAL(20, 2))) FILTER (WHERE listed) AS DOUBLE) AS short_raw,
       CAST(SUM(CAST(round_even(short_term_var * 12.0e0 * 100, 0) / 100 AS DECIMAL(20, 2))) FILTER (WHERE listed) AS DOUBLE) AS long_raw,
       CAST(SUM(CAST(churn_probability AS DECIMAL(20, 2))) FILTER (WHERE listed) AS DOUBLE)
         / COUNT(churn_probability) FILTER (WHERE listed) AS score_raw,
       CAST(SUM(CAST(membership_fee AS DECIMAL(28, 6))) FILTER (WHERE listed) AS DOUBLE)
         / COUNT(membership_fee) FILTER (WHERE listed) AS listed_fee_raw,
       CAST(SUM(CAST(membership_fee AS DECIMAL(28, 6))) AS DOUBLE) / COUNT(membership_fee) AS fee_raw,
       CAST(SUM(CAST(tenure_months AS DECIMAL(28, 6))) AS DOUBLE) / COUNT(tenure_months) AS tenure_raw
FROM p GROUP BY client_id, source_file
"""

CHURN_RATE_SQL = f"""
WITH f AS ({SNAPSHOT_FIGURES_SQL})
SELECT client_id, source_file, total_members, round_even(churn_mean * 100 * 100, 0) / 100 AS churn_rate FROM f
"""

MONTHLY_REVENUE_SQL = f"""
WITH f AS ({SNAPSHOT_FIGURES_SQL})
SELECT client_id, source_file, round_even(revenue_raw * 100, 0) / 100 AS total_monthly_revenue FROM f
"""

EXPOSURE_TOTALS_SQL = f"""
WITH f AS ({SNAPSHOT_FIGURES_SQL})
SELECT client_id, source_file, watchlist_count,
       round_even(COALESCE(short_raw, 0) * 100, 0) / 100 AS total_short_term_var,
       round_even(COALESCE(long_raw, 0) * 100, 0) / 100 AS total_long_term_var,
       round_even(score_raw * 100, 0) / 100 AS avg_risk_score
FROM f
"""

RECOVERY_PROJECTION_SQL = f"""
WITH f AS ({SNAPSHOT_FIGURES_SQL}),
g AS (
  SELECT client_id, source_file, CAST(floor(watchlist_count * 0.30e0) AS BIGINT) AS saveable_members, listed_fee_raw FROM f
), h AS (
  SELECT *, round_even(saveable_members * COALESCE(listed_fee_raw, 0) * 100, 0) / 100 AS monthly_recovery FROM g
)
SELECT client_id, source_file, 0.30e0 AS assumed_save_rate, saveable_members, monthly_recovery,
       round_even(monthly_recovery * 12.0e0 * 100, 0) / 100 AS annual_recovery, CAST(12 AS INTEGER) AS long_term_months
FROM h
"""

MEMBER_LTV_SQL = f"""
WITH f AS ({SNAPSHOT_FIGURES_SQL})
SELECT client_id, source_file, round_even(fee_raw * 100, 0) / 100 AS avg_monthly_fee,
       round_even(tenure_raw * 10, 0) / 10 AS avg_tenure_months,
       round_even(fee_raw * tenure_raw * 100, 0) / 100 AS avg_ltv
FROM f
"""

RISK_DISTRIBUTION_SQL = _scored_sql() + """
SELECT client_id, source_file,
       CASE WHEN churn_probability > 90 THEN 'CRITICAL' WHEN churn_probability > 80 THEN 'HIGH'
            WHEN churn_probability > 70 THEN 'ELEVATED' ELSE 'MONITOR' END AS risk_level,
       COUNT(*) AS members
FROM p WHERE listed GROUP BY 1, 2, 3
"""
