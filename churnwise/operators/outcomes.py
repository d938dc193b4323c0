"""What became of members: outcomes of past watchlists, and retention by joining month."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT_AS_OF, SNAPSHOT
from ..functions.numeric import exact_mean, exact_sum
from ..sources.members import with_file_dates
from ..sources.tables import table
from .kpis import MONEY_SCALE
from .visits import latest_memberships
from .watchlist import risk_tier, scored_members


def tier_outcomes(scored: DataFrame, current: DataFrame, days: int, as_of: date, threshold: float = 70.0) -> DataFrame:
    """Per dated snapshot and risk tier: members, those who left within ``days``, and the fees lost with them.

    Members without a membership record, or whose membership had ended by the date of the file, are
    left out.  Members below the threshold form the tier ``NONE``, for comparison.
    """
    dated = with_file_dates(scored).where("file_date IS NOT NULL")
    known = dated.select(*SNAPSHOT, "member_id", "file_date", "churn_probability", "membership_fee").join(
        current.select("client_id", "member_id", "ended_on"), ["client_id", "member_id"]
    ).where(F.col("ended_on").isNull() | (F.col("ended_on") > F.col("file_date")))
    left = F.coalesce(F.col("ended_on") <= F.date_add("file_date", days), F.lit(False))
    tier = F.when(F.col("churn_probability") >= F.lit(float(threshold)), risk_tier()).otherwise(F.lit("NONE"))
    counts = known.groupBy(*SNAPSHOT, tier.alias("tier"), "file_date").agg(
        F.count(F.lit(1)).alias("members"),
        F.count_if(left).alias("leavers"),
        exact_mean("churn_probability", 2).alias("mean_score"),
        F.coalesce(exact_sum(F.when(left, F.col("membership_fee")), MONEY_SCALE), F.lit(0.0)).alias("lost_fees"),
    )
    return counts.select(
        *SNAPSHOT, "tier", "file_date", "members", "leavers", "mean_score",
        (F.lit(100.0) * F.col("leavers") / F.col("members")).alias("leaver_pct"), "lost_fees",
        (F.date_add("file_date", days) <= F.lit(as_of)).alias("complete"),
    )


def watchlist_outcomes(spark: SparkSession, root: str, days: int = 90, as_of: date = DEFAULT_AS_OF.date()) -> DataFrame:
    """Past watchlists against what happened: how many of each risk tier left within 90 days.

    ``complete`` is false while the window after the date of the file is not over.
    """
    current = latest_memberships(table(spark, root, "memberships"))
    return tier_outcomes(scored_members(spark, root), current, days, as_of)


def cohort_table(current: DataFrame, months: Sequence[int], as_of: date) -> DataFrame:
    """Members kept after each number of months, per club and joining month, from one aggregation."""
    joined = current.where(
        (F.col("joined_on") <= F.lit(as_of)) & (F.col("ended_on").isNull() | (F.col("ended_on") >= F.col("joined_on")))
    ).withColumn("cohort", F.trunc("joined_on", "month"))
    fee = F.nanvl(F.coalesce("membership_fee", F.lit(0.0)), F.lit(0.0))
    sums = []
    for m in months:
        kept = F.col("ended_on").isNull() | (F.col("ended_on") >= F.add_months("cohort", m))
        sums += [F.count_if(kept).alias(f"_kept{m}"), exact_sum(F.when(kept, fee), MONEY_SCALE).alias(f"_fees{m}")]
    cohorts = joined.groupBy("client_id", "cohort").agg(F.count(F.lit(1)).alias("joined"), *sums)
    steps = [
        F.when(
            F.add_months("cohort", m) <= F.lit(as_of),
            F.struct(
                F.lit(m).cast("int").alias("months"), "joined", F.col(f"_kept{m}").alias("kept"),
                (F.lit(100.0) * F.col(f"_kept{m}") / F.col("joined")).alias("kept_pct"),
                F.coalesce(f"_fees{m}", F.lit(0.0)).alias("kept_fees"),
            ),
        )
        for m in months
    ]
    return cohorts.select("client_id", "cohort", F.inline(F.array_compact(F.array(*steps))))


def cohort_retention(
    spark: SparkSession, root: str, months: Sequence[int] = (1, 3, 6, 12, 24), as_of: date = DEFAULT_AS_OF.date()
) -> DataFrame:
    """Of the members who joined a club in one month, how many were still members some months later.

    A member counts as kept if their membership had not ended by the first day of the month that
    many months on.  Months whose first day lies after ``as_of`` are left out.
    """
    return cohort_table(latest_memberships(table(spark, root, "memberships")), tuple(dict.fromkeys(months)), as_of)
