from pyspark.sql import functions as F

from churnwise.config import FEATURES
from churnwise.operators.explain import attach_top_drivers, macro_from


def test_macro_drivers_count_rounded_positive_impacts(spark):
    # Made-up drivers of three members for the test.
    rows = [
        ("1", 1, "velocity", 0.9, "a"), ("1", 2, "contract_type", 0.5, "m"), ("1", 3, "age", -0.2, "x"),
        ("2", 1, "velocity", 0.3, "a"), ("2", 2, "tenure_months", -0.25, "t"), ("2", 3, "age", 0.1, "g"),
        ("3", 1, "visits_last_30_days", -1.0, "v"), ("3", 2, "contract_type", 0.3, "m"), ("3", 3, "velocity", 0.0, "a"),
    ]
    longd = spark.createDataFrame(rows, "member_id string, rank int, feature string, impact double, label string")
    longd = longd.withColumn("client_id", F.lit("c")).withColumn("source_file", F.lit("f"))
    members = spark.createDataFrame([("c", "f", 3)], "client_id string, source_file string, _members long")
    got = macro_from(longd.where("impact > 0"), members).orderBy("position").collect()
    assert [(g.feature, g["count"], round(g.avg_impact, 12), g.prevalence_pct) for g in got] == [
        ("contract_type", 2, 0.4, 66.7), ("velocity", 2, 0.6, 66.7), ("age", 1, 0.1, 33.3),
    ]


def test_zero_attributions_rank_higher_feature_index_first(spark):
    items = F.array(*[F.struct(F.lit(f).alias("feature"), F.lit(i).alias("feature_index"), F.lit(1.0).alias("value"), F.lit(0.0).alias("impact")) for i, f in enumerate(FEATURES)])
    df = spark.range(1).withColumn("attributions", items)
    drivers = attach_top_drivers(df).first().drivers
    assert [d.feature for d in drivers] == ["velocity", "membership_fee", "age"]
