"""The upload ledger as an append-only change log and the views derived from it.

Changes are ``insert`` (a full record, status PENDING), ``status`` (new status text for an
id) and ``delete``.  Applying them in ``seq`` order gives the current ledger: an insert
(re)creates the record, a status change edits an existing record only, a delete removes
it.  Everything is computed per upload id, so the log can grow without bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.ranking import number_rows
from ..sources.tables import table

LEDGER_COLUMNS = ("id", "filename", "client_name", "status", "timestamp")


def current_ledger(changes: DataFrame) -> DataFrame:
    """One row per id whose last insert comes after its last delete, with its latest status."""
    ins = F.col("op") == "insert"
    life = changes.groupBy("id").agg(
        F.max(F.when(ins, F.col("seq"))).alias("_ins_seq"),
        F.max(F.when(F.col("op") == "delete", F.col("seq"))).alias("_del_seq"),
        F.max_by(F.struct("filename", "client_name", "status", "timestamp"), F.when(ins, F.col("seq"))).alias("_rec"),
    )
    live = life.where(F.col("_ins_seq").isNotNull() & (F.col("_del_seq").isNull() | (F.col("_del_seq") < F.col("_ins_seq"))))
    status = changes.where(F.col("op") == "status").select("id", F.col("seq").alias("_s_seq"), F.col("status").alias("_s"))
    later = status.join(live.select("id", "_ins_seq"), "id").where(F.col("_s_seq") > F.col("_ins_seq"))
    last_status = later.groupBy("id").agg(F.max_by(F.struct("_s"), "_s_seq").alias("_last_status"))
    out = live.join(last_status, "id", "left")
    return out.select(
        "id",
        F.col("_rec.filename").alias("filename"),
        F.col("_rec.client_name").alias("client_name"),
        F.when(F.col("_last_status").isNotNull(), F.col("_last_status._s")).otherwise(F.col("_rec.status")).alias("status"),
        F.col("_rec.timestamp").alias("timestamp"),
    )


def replay(changes: DataFrame) -> DataFrame:
    """Each change with the state of its id just before it: whether a record existed, and its fields.

    The window holds one upload id's changes, a handful of rows.
    """
    w = Window.partitionBy("id").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    life_op = F.when(F.col("op").isin("insert", "delete"), F.col("op"))
    rec_status = F.when(F.col("op").isin("insert", "status"), F.struct(F.col("status").alias("s")))
    ins_struct = F.when(F.col("op") == "insert", F.struct("filename", "client_name"))
    return (
        changes.withColumn("_last_life", F.last(life_op, ignorenulls=True).over(w))
        .withColumn("_prev_status", F.last(rec_status, ignorenulls=True).over(w)["s"])
        .withColumn("_prev_record", F.last(ins_struct, ignorenulls=True).over(w))
        .withColumn("had_record", F.coalesce(F.col("_last_life") == "insert", F.lit(False)))
    )


def ledger_current(spark: SparkSession, root: str) -> DataFrame:
    """The live upload records after applying the whole change log."""
    return current_ledger(table(spark, root, "upload_changes"))


def ledger_set_status(spark: SparkSession, root: str) -> DataFrame:
    """Every status change, whether it took effect and the status it replaced."""
    r_ = replay(table(spark, root, "upload_changes")).where(F.col("op") == "status")
    return r_.select(
        "seq",
        "id",
        F.col("status").alias("new_status"),
        F.when(F.col("had_record"), F.col("_prev_status")).alias("previous_status"),
        F.col("had_record").alias("applied"),
    )


def ledger_delete(spark: SparkSession, root: str) -> DataFrame:
    """Deletes that removed a record, what they removed, and whether the stored file is still there."""
    r_ = replay(table(spark, root, "upload_changes")).where((F.col("op") == "delete") & F.col("had_record"))
    files = table(spark, root, "upload_files").select(F.col("file_id").alias("id")).distinct().withColumn("file_kept", F.lit(True))
    out = r_.join(files, "id", "left")
    return out.select(
        "seq",
        "id",
        F.col("_prev_record.filename").alias("filename"),
        F.col("_prev_record.client_name").alias("client_name"),
        F.col("timestamp").alias("deleted_at"),
        F.coalesce("file_kept", F.lit(False)).alias("file_kept"),
    )


def top_seq(changes: DataFrame) -> int:
    """The highest seq in the log (0 for an empty log); one scalar comes back to the driver."""
    return int(changes.agg(F.coalesce(F.max("seq"), F.lit(0))).first()[0])


def new_inserts(files: DataFrame, changes: DataFrame, top: int) -> DataFrame:
    """Insert changes for uploaded files not yet in the log; seq continues above ``top``."""
    inserted = changes.where(F.col("op") == "insert").select(F.col("id").alias("file_id")).distinct()
    fresh = files.select("file_id", "filename", "client_id", "uploaded_at").join(inserted, "file_id", "left_anti")
    numbered = number_rows(fresh, [F.col("uploaded_at"), F.col("file_id")], (), name="_n", dtype="bigint")
    return numbered.select(
        (F.lit(int(top)) + F.col("_n")).alias("seq"),
        F.lit("insert").alias("op"),
        F.col("file_id").alias("id"),
        "filename",
        F.col("client_id").alias("client_name"),
        F.lit("PENDING").alias("status"),
        F.col("uploaded_at").alias("timestamp"),
    )


def ledger_append(spark: SparkSession, root: str, log_path: str | None = None) -> DataFrame:
    """Register uploaded files missing from the ledger as PENDING inserts.

    The inserts are appended to ``log_path`` (a Parquet change table; a fresh work folder by
    default) unless that log or the stored change log has them.  The appended rows are
    returned, so a second run on the same log finds nothing new.
    """
    from ..session import work_dir
    from ..sources.tables import path_exists

    files = table(spark, root, "upload_files")
    changes = table(spark, root, "upload_changes")
    if log_path and path_exists(spark, log_path):
        changes = changes.unionByName(spark.read.parquet(log_path))
    log_path = log_path or work_dir(spark, "ledger")
    top = top_seq(changes)
    new_inserts(files, changes, top).write.mode("append").parquet(log_path)
    return spark.read.parquet(log_path).where(F.col("seq") > F.lit(top))


def upload_queue(spark: SparkSession, root: str) -> DataFrame:
    """The admin review queue: all current records, newest first."""
    current = ledger_current(spark, root)
    return number_rows(current, [F.col("timestamp").desc(), F.col("id").desc()], (), name="queue_position", dtype="bigint")
