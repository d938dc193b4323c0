"""Risk by member segment, and members ranked by risk crossed with lifetime value."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import MEMBER_KEY, SNAPSHOT
from ..functions.numeric import exact_sum, r
from ..functions.ranking import number_rows
from ..sources.tables import table
from .visits import latest_memberships
from .watchlist import price, scored_members


def segment_table(scored: DataFrame, current: DataFrame, threshold: float = 70.0) -> DataFrame:
    """Churn, watchlist size and monthly value at risk per snapshot, segment kind and segment."""
    seg = current.select(
        "client_id",
        "member_id",
        F.nullif(F.replace(F.trim("age_range"), F.lit("–"), F.lit("-")), F.lit("")).alias("_age"),
        F.nullif(F.upper(F.trim("postcode_district")), F.lit("")).alias("_post"),
    )
    joined = price(scored).join(seg, ["client_id", "member_id"], "left")
    kinds = F.array(
        F.struct(F.lit("age_range").alias("kind"), F.col("_age").alias("segment")),
        F.struct(F.lit("postcode_district").alias("kind"), F.col("_post").alias("segment")),
    )
    exploded = joined.select("*", F.inline(kinds))
    listed = F.col("churn_probability") >= F.lit(float(threshold))
    agg = exploded.groupBy(*SNAPSHOT, "kind", "segment").agg(
        F.count(F.lit(1)).alias("members"),
        F.avg(F.col("churned").cast("double")).alias("_churn"),
        F.count_if(listed).alias("watchlist_count"),
        exact_sum(F.when(listed, F.col("short_term_var")), 2).alias("_short"),
    )
    return agg.select(
        *SNAPSHOT,
        "kind",
        "segment",
        F.col("members").cast("bigint"),
        r(F.col("_churn") * F.lit(100.0), 2).alias("churn_rate"),
        F.col("watchlist_count").cast("bigint"),
        r(F.coalesce(F.col("_short"), F.lit(0.0)), 2).alias("total_short_term_var"),
    )


def segment_risk(spark: SparkSession, root: str, threshold: float = 70.0) -> DataFrame:
    """Churn and revenue at risk by age band and by postcode district."""
    return segment_table(scored_members(spark, root), latest_memberships(table(spark, root, "memberships")), threshold)


def ltv_priority(spark: SparkSession, root: str) -> DataFrame:
    """Every scored member ranked by ``probability / 100 * fee * tenure`` within its snapshot."""
    scored = scored_members(spark, root)
    valued = scored.withColumn("ltv", F.col("membership_fee") * F.col("tenure_months")).withColumn(
        "priority_value", F.col("churn_probability") / F.lit(100.0) * F.col("ltv")
    )
    ranked = number_rows(
        valued.select(*MEMBER_KEY, "ltv", "priority_value"),
        [F.col("priority_value").desc(), F.col("member_id")],
        SNAPSHOT,
        name="priority_rank",
    )
    return ranked
