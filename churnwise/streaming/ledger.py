"""The upload ledger maintained continuously from the change-log stream.

Each micro-batch appends its changes to a change table (keyed by ``seq``, so a replayed
change is stored once) and recomputes the current record of the ids it touched from
their whole change history, in seq order.  The ledger table therefore always equals the
batch view of the log, across batch boundaries and restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType

from ..operators.ledger import current_ledger
from ..session import work_dir
from .tables import bucket_of, file_stream, keyed_rows, merge_keys, read_or_empty, run_available_now

CHANGE_SCHEMA = StructType([
    StructField("seq", LongType()), StructField("op", StringType()), StructField("id", LongType()),
    StructField("filename", StringType()), StructField("client_name", StringType()), StructField("status", StringType()),
    StructField("timestamp", TimestampType()), StructField("bucket", IntegerType()),
])
LEDGER_SCHEMA = StructType([
    StructField("id", LongType()), StructField("filename", StringType()), StructField("client_name", StringType()),
    StructField("status", StringType()), StructField("timestamp", TimestampType()), StructField("bucket", IntegerType()),
])


class LedgerStream:
    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base.rstrip("/")
        self.log_path = f"{self.base}/changes"
        self.ledger_path = f"{self.base}/ledger"

    def on_batch(self, batch: DataFrame, batch_id: int) -> None:
        spark = self.spark
        fresh = batch.select(*CHANGE_SCHEMA.names[:-1]).withColumn("bucket", bucket_of(["id"])).checkpoint(eager=True)
        if fresh.isEmpty():
            return
        log = read_or_empty(spark, self.log_path, CHANGE_SCHEMA)
        new = fresh.join(log.select("seq"), "seq", "left_anti").dropDuplicates(["seq"]).checkpoint(eager=True)
        affected = fresh.select("id", "bucket").distinct()
        history = log.join(affected.select("id"), "id", "left_semi").unionByName(new)
        current = current_ledger(history).withColumn("bucket", bucket_of(["id"]))
        merge_keys(spark, self.ledger_path, LEDGER_SCHEMA, ["id"], affected, current)
        if not new.isEmpty():
            new.write.mode("append").partitionBy("bucket").parquet(self.log_path)

    def result(self) -> DataFrame:
        return keyed_rows(self.spark, self.ledger_path, LEDGER_SCHEMA, ["id"]).drop("bucket")


def run_ledger_stream(spark: SparkSession, changes_path: str, base: str, max_files: int | None = None) -> LedgerStream:
    """Run (or resume) the ledger stream over change-log files at ``changes_path``."""
    job = LedgerStream(spark, base)
    run_available_now(file_stream(spark, changes_path, max_files), job.on_batch, f"{job.base}/_checkpoint")
    return job


def streaming_ledger(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """The current upload ledger maintained from the change-log stream."""
    job = run_ledger_stream(spark, f"{root.rstrip('/')}/upload_changes.parquet", base or work_dir(spark, "ledger-stream"))
    return job.result()
