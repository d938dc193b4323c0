"""Churn labels checked against membership records, so that no model learns from wrong ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import LABEL, SNAPSHOT
from ..session import work_dir
from ..sources.members import with_file_dates
from ..sources.tables import table
from .visits import clean_checkins, latest_memberships

MEMBER = ["client_id", "member_id"]


def judged(exports: DataFrame, current: DataFrame) -> DataFrame:
    """All rows of ``exports`` with ``file_date``, ``ended_on`` and ``corrected``, the right label.

    ``corrected`` is 1 if the membership had ended by the date of the file, else 0.  It is null where
    that can't be told: no date, no membership, an end before the start, or a label other than 0 and 1.
    """
    records = current.where("ended_on IS NULL OR joined_on IS NULL OR ended_on >= joined_on").select(*MEMBER, "ended_on", F.lit(True).alias("_known"))
    right = F.coalesce(F.col("ended_on") <= F.col("file_date"), F.lit(False)).cast("int")
    sound = F.col("_known") & F.col("file_date").isNotNull() & F.col(LABEL).isin(0, 1)
    return with_file_dates(exports).join(records, MEMBER, "left").withColumn("corrected", F.when(sound, right)).drop("_known")


def wrong_labels(checked: DataFrame, visits: DataFrame) -> DataFrame:
    """One row per snapshot and member with a wrong label, and their visits after the date of the file."""
    wrong = checked.where(F.col("corrected") != F.col(LABEL)).select(*SNAPSHOT, "member_id", "file_date", LABEL, "corrected", "ended_on").distinct()
    days = visits.where("known").groupBy(*MEMBER, F.to_date("ts").alias("day")).agg(F.count(F.lit(1)).alias("visits"))
    later = wrong.select(*SNAPSHOT, "member_id", "file_date").join(days, MEMBER).where("day > file_date")
    counts = later.groupBy(*SNAPSHOT, "member_id").agg(F.sum("visits").alias("visits_after"))
    return wrong.join(counts, [*SNAPSHOT, "member_id"], "left").select(
        *SNAPSHOT, "member_id", "file_date", LABEL, "corrected", "ended_on", F.coalesce("visits_after", F.lit(0)).cast("long").alias("visits_after")
    )


def correct_labels(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Labels of member files that contradict the membership records.

    All member rows, repeats included, are written to ``out`` (a new work folder by default) with
    those labels corrected; the stored table stays as it is.
    """
    exports = table(spark, root, "member_exports")
    current = latest_memberships(table(spark, root, "memberships"))
    checked = judged(exports, current)
    corrected = checked.withColumn(LABEL, F.coalesce("corrected", LABEL)).select(*exports.columns)
    corrected.write.parquet(out or work_dir(spark, "corrected-labels"))
    return wrong_labels(checked, clean_checkins(table(spark, root, "checkins"), current))
