"""Absent members: how many of those away for some weeks come back."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..config import DEFAULT_AS_OF
from ..sources.tables import table
from .visits import WEEK_US, clean_checkins, latest_memberships, ts_lit


def returns(
    visits: DataFrame, current: DataFrame, weeks: Sequence[int] = (1, 2, 3, 4, 6, 8, 12), wait_days: int = 28, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Per club and number of weeks: absences that long, and those that ended within ``wait_days`` more.

    An absence starts with a visit and counts if the member was still a member at its check, and if
    the days to wait for a return were over by ``as_of``.
    """
    at, next_at = F.unix_micros("ts"), F.lead(F.unix_micros("ts")).over(Window.partitionBy("client_id", "member_id").orderBy("ts"))
    gaps = visits.where("known").select("client_id", "member_id", at.alias("at"), next_at.alias("next_at"))
    # Most visits are followed by another within days, so few rows go on to the join.
    gaps = gaps.where(F.col("next_at").isNull() | (F.col("next_at") > F.col("at") + min(weeks) * WEEK_US))
    absences = (
        gaps.join(current.select("client_id", "member_id", "ended_on"), ["client_id", "member_id"])
        .withColumn("weeks", F.explode(F.array(*[F.lit(int(w)) for w in weeks])))
        .withColumn("check", F.col("at") + F.col("weeks") * F.lit(WEEK_US))
        .withColumn("last", F.col("check") + F.lit(wait_days * 86_400_000_000))
        .where(F.col("next_at").isNull() | (F.col("next_at") > F.col("check")))
        .where(F.col("ended_on").isNull() | (F.col("ended_on") > F.to_date(F.timestamp_micros("check"))))
        .where(F.col("last") <= F.unix_micros(ts_lit(as_of)))
    )
    # Members first, so that a large club is counted by many tasks.
    members = absences.groupBy("client_id", "weeks", "member_id").agg(
        F.count(F.lit(1)).alias("absences"), F.count_if(F.col("next_at") <= F.col("last")).alias("returned")
    )
    return members.groupBy("client_id", "weeks").agg(
        F.sum("absences").alias("absences"), F.count(F.lit(1)).alias("members"), F.sum("returned").alias("returned")
    ).withColumn("return_pct", F.lit(100.0) * F.col("returned") / F.col("absences"))


def absence_return(spark: SparkSession, root: str) -> DataFrame:
    """How likely an absent member is to come back within four weeks, by how long they have been away."""
    current = latest_memberships(table(spark, root, "memberships"))
    return returns(clean_checkins(table(spark, root, "checkins"), current), current)
