"""Weekly visit counts kept up to date as door scans stream in.

Each micro-batch drops scans that arrived more than ``lateness`` after they were made
(and records how many), cleans the rest as the batch job does, and appends them to a
scan table.  Whether a scan is a double scan depends only on the member's previous scan,
so each batch recomputes the visits of the members it touched from their scan history
and replaces their weekly rows.  The final table equals the batch computation over all
timely scans, whatever the batch boundaries and however often the stream restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, IntegerType, LongType, StringType, StructField, StructType, TimestampType

from ..operators.visits import collapse_double_scans, latest_memberships, resolve_ids, usable_scans
from ..session import work_dir
from ..sources.tables import table
from .tables import bucket_of, file_stream, keyed_rows, merge_keys, read_or_empty, run_available_now

SCAN_SCHEMA = StructType([
    StructField("client_id", StringType()), StructField("member_id", StringType()), StructField("ts", TimestampType()),
    StructField("door", StringType()), StructField("ingested_at", TimestampType()), StructField("known", BooleanType()),
    StructField("batch", LongType()), StructField("bucket", IntegerType()),
])
WEEK_SCHEMA = StructType([
    StructField("client_id", StringType()), StructField("member_id", StringType()), StructField("week", DateType()),
    StructField("visits", LongType()), StructField("known", BooleanType()), StructField("bucket", IntegerType()),
])
KEY = ["client_id", "member_id"]


def weekly(visits: DataFrame) -> DataFrame:
    """Visits per member and ISO week (Monday, UTC)."""
    return visits.groupBy("client_id", "member_id", F.date_trunc("week", "ts").cast("date").alias("week")).agg(
        F.count(F.lit(1)).alias("visits"), F.max("known").alias("known")
    )


class WeeklyVisits:
    """State of the weekly-visits stream: scan history, weekly table and late-row counts."""

    def __init__(self, spark: SparkSession, current: DataFrame, base: str, lateness_days: int = 14):
        self.spark = spark
        self.current = current
        self.base = base.rstrip("/")
        self.lateness_us = lateness_days * 86_400_000_000

    @property
    def scans_path(self) -> str:
        return f"{self.base}/scans"

    @property
    def weekly_path(self) -> str:
        return f"{self.base}/weekly"

    @property
    def late_path(self) -> str:
        return f"{self.base}/late"

    def on_batch(self, batch: DataFrame, batch_id: int) -> None:
        spark = self.spark
        delay = F.unix_micros("ingested_at") - F.unix_micros("ts")
        late = F.col("ts").isNotNull() & (delay > F.lit(self.lateness_us))
        counted = batch.select(F.count_if(late).alias("late_rows"), F.count(F.lit(1)).alias("rows")).withColumn("batch", F.lit(batch_id))
        counted.write.mode("overwrite").parquet(f"{self.late_path}/batch={batch_id}")
        timely = usable_scans(batch.where(~late).select("client_id", "member_id", "ts", "door", "ingested_at"))
        fresh = resolve_ids(timely, self.current).withColumn("batch", F.lit(batch_id).cast("long")).withColumn("bucket", bucket_of(KEY))
        fresh = fresh.select(*SCAN_SCHEMA.names).checkpoint(eager=True)
        if fresh.isEmpty():
            return
        history = read_or_empty(spark, self.scans_path, SCAN_SCHEMA).where(F.col("batch") != batch_id)
        affected = fresh.select(*KEY, "bucket").distinct()
        member_scans = history.join(affected.select(*KEY), KEY, "left_semi").unionByName(fresh).distinct()
        counts = weekly(collapse_double_scans(member_scans)).withColumn("bucket", bucket_of(KEY))
        merge_keys(spark, self.weekly_path, WEEK_SCHEMA, KEY, affected, counts)
        _append_batch(fresh, self.scans_path, batch_id)

    def result(self) -> DataFrame:
        return keyed_rows(self.spark, self.weekly_path, WEEK_SCHEMA, KEY).drop("bucket")

    def late_rows(self) -> DataFrame:
        return self.spark.read.parquet(self.late_path)


def _append_batch(rows: DataFrame, path: str, batch_id: int) -> None:
    """Store a batch's rows under its own ``batch`` partition, so a replay rewrites, not duplicates."""
    spark = rows.sparkSession
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        rows.write.mode("overwrite").partitionBy("batch", "bucket").parquet(path)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)


def run_weekly_visits(
    spark: SparkSession, checkins_path: str, current: DataFrame, base: str, lateness_days: int = 14, max_files: int | None = None
) -> WeeklyVisits:
    """Run (or resume) the weekly-visits stream over the check-in files at ``checkins_path``."""
    job = WeeklyVisits(spark, current, base, lateness_days)
    run_available_now(file_stream(spark, checkins_path, max_files), job.on_batch, f"{job.base}/_checkpoint")
    return job


def streaming_weekly_visits(spark: SparkSession, root: str, lateness_days: int = 14, base: str | None = None) -> DataFrame:
    """Weekly visits per member from the check-in stream, late scans dropped."""
    current = latest_memberships(table(spark, root, "memberships"))
    job = run_weekly_visits(spark, f"{root.rstrip('/')}/checkins.parquet", current, base or work_dir(spark, "weekly-visits"), lateness_days)
    return job.result()
