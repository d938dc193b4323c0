"""Uploaded member files as a stream: landing with ledger registration, and instant watchlists.

Every file is processed once: rows are written under partitions named by the file, so a
replayed micro-batch rewrites the same partitions, and files already registered are
skipped when they arrive again under the same id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from ..config import MEMBER_KEY
from ..operators.ledger import new_inserts, top_seq
from ..operators.scoring import score
from ..operators.validation import valid_members
from ..operators.watchlist import build_watchlist, rank_watchlist
from ..session import work_dir
from ..sources.members import MEMBER_VALUE_COLUMNS, header_names, missing_member_columns, parse_member_csv
from ..sources.tables import table
from .tables import exists, file_stream, read_or_empty, run_available_now

REGISTRY_SCHEMA = StructType([
    StructField("file_id", LongType()), StructField("client_id", StringType()), StructField("filename", StringType()),
    StructField("status", StringType()), StructField("registered_at", TimestampType()), StructField("member_rows", LongType()),
    StructField("missing_columns", StringType()),
])

INSERT_SCHEMA = StructType([
    StructField("seq", LongType()), StructField("op", StringType()), StructField("id", LongType()),
    StructField("filename", StringType()), StructField("client_name", StringType()), StructField("status", StringType()),
    StructField("timestamp", TimestampType()), StructField("batch", LongType()),
])


def _overwrite_partitions(rows: DataFrame, path: str, cols) -> None:
    spark = rows.sparkSession
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        rows.write.mode("overwrite").partitionBy(*cols).parquet(path)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)


def _new_files(spark: SparkSession, batch: DataFrame, registry: str) -> DataFrame:
    files = batch.dropDuplicates(["file_id"])
    if exists(spark, registry):
        seen = spark.read.parquet(registry).select("file_id")
        files = files.join(seen, "file_id", "left_anti")
    return files


class IngestStream:
    """Lands each new upload's member rows and registers it in the ledger (PENDING).

    The inserts are numbered above ``last_seq``, the end of the change log they continue.
    """

    def __init__(self, spark: SparkSession, base: str, last_seq: int = 0):
        self.spark = spark
        self.last_seq = last_seq
        self.base = base.rstrip("/")
        self.landed = f"{self.base}/landed"
        self.registry = f"{self.base}/registry"
        self.changes = f"{self.base}/ledger_changes"

    def on_batch(self, batch: DataFrame, batch_id: int) -> None:
        files = _new_files(self.spark, batch, self.registry).checkpoint(eager=True)
        if files.isEmpty():
            return
        rows = parse_member_csv(files, keep=("file_id", "client_id", "filename"))
        _overwrite_partitions(rows.select("client_id", "filename", "file_id", "line_no", *MEMBER_VALUE_COLUMNS), self.landed, ("client_id", "filename", "file_id"))
        counts = rows.groupBy("file_id").agg(F.count(F.lit(1)).alias("member_rows"))
        headers = header_names(files).select("file_id", missing_member_columns(F.col("header")).alias("missing_columns"))
        reg = files.select("file_id", "client_id", "filename", F.lit("PENDING").alias("status"), F.col("uploaded_at").alias("registered_at"))
        reg = reg.join(counts, "file_id", "left").join(headers, "file_id", "left").select(
            "file_id", "client_id", "filename", "status", "registered_at",
            F.coalesce("member_rows", F.lit(0)).cast("bigint").alias("member_rows"), "missing_columns",
        )
        earlier = read_or_empty(self.spark, self.changes, INSERT_SCHEMA).where(F.col("batch") != batch_id)
        inserts = new_inserts(files, earlier, max(self.last_seq, top_seq(earlier)))
        _overwrite_partitions(inserts.withColumn("batch", F.lit(batch_id).cast("long")), self.changes, ("batch",))
        _overwrite_partitions(reg.withColumn("batch", F.lit(batch_id).cast("long")), self.registry, ("batch",))

    def result(self) -> DataFrame:
        if not exists(self.spark, self.registry):
            return self.spark.createDataFrame([], REGISTRY_SCHEMA)
        return self.spark.read.parquet(self.registry).select(*REGISTRY_SCHEMA.names)


class WatchlistStream:
    """Scores each new upload as its own snapshot with the fixed model and appends its watchlist."""

    def __init__(self, spark: SparkSession, base: str, threshold: float = 70.0, months: int = 12):
        self.spark = spark
        self.base = base.rstrip("/")
        self.table = f"{self.base}/watchlist"
        self.registry = f"{self.base}/scored_files"
        self.threshold, self.months = threshold, months

    def on_batch(self, batch: DataFrame, batch_id: int) -> None:
        files = _new_files(self.spark, batch, self.registry).checkpoint(eager=True)
        if files.isEmpty():
            return
        parsed = parse_member_csv(files).withColumn("source_file", F.col("file_id").cast("string"))
        valid = valid_members(parsed)
        watch = build_watchlist(score(valid), self.threshold, self.months)
        ranked = rank_watchlist(watch.select(*MEMBER_KEY, "churn_probability", "risk_level", "short_term_var", "long_term_var"))
        out = ranked.select(
            F.col("source_file").cast("bigint").alias("file_id"), "client_id", "member_id", "churn_probability",
            "risk_level", "short_term_var", "long_term_var", "rank",
        )
        _overwrite_partitions(out, self.table, ("file_id",))
        done = files.select("file_id", F.lit(batch_id).cast("long").alias("batch"))
        _overwrite_partitions(done, self.registry, ("batch",))

    def result(self) -> DataFrame:
        cols = ["file_id", "client_id", "member_id", "churn_probability", "risk_level", "short_term_var", "long_term_var", "rank"]
        if not exists(self.spark, self.table):
            schema = "file_id bigint, client_id string, member_id string, churn_probability double, risk_level string, short_term_var double, long_term_var double, rank int"
            return self.spark.createDataFrame([], schema)
        # Partition values come back in the narrowest type that holds them.
        return self.spark.read.parquet(self.table).withColumn("file_id", F.col("file_id").cast("bigint")).select(*cols)


def run_ingest_stream(
    spark: SparkSession, files_path: str, base: str, max_files: int | None = None, last_seq: int = 0
) -> IngestStream:
    job = IngestStream(spark, base, last_seq)
    run_available_now(file_stream(spark, files_path, max_files), job.on_batch, f"{job.base}/_checkpoint")
    return job


def run_watchlist_stream(spark: SparkSession, files_path: str, base: str, max_files: int | None = None) -> WatchlistStream:
    job = WatchlistStream(spark, base)
    run_available_now(file_stream(spark, files_path, max_files), job.on_batch, f"{job.base}/_checkpoint")
    return job


def incremental_ingest(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Land and register each uploaded file once, as the uploads stream in."""
    job = run_ingest_stream(
        spark, f"{root.rstrip('/')}/upload_files.parquet", base or work_dir(spark, "ingest"),
        last_seq=top_seq(table(spark, root, "upload_changes")),
    )
    return job.result()


def streaming_watchlist(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Watchlist of each uploaded file, scored once as it arrives."""
    job = run_watchlist_stream(spark, f"{root.rstrip('/')}/upload_files.parquet", base or work_dir(spark, "watch-stream"))
    return job.result()
