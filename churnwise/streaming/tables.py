"""Keyed tables that streaming micro-batches merge into.

A table is Parquet partitioned by ``bucket``, a hash of its key.  A batch rewrites only
the buckets it touches, with dynamic partition overwrite, after materialising the new
content with ``checkpoint()``, so it never overwrites what it is reading.  Rewriting a
bucket is deterministic in the batch's input, so a replayed batch writes the same rows
again, and a restart from the stream checkpoint re-reads no file.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

BUCKETS = 64


def bucket_of(keys: Sequence[str], buckets: int = BUCKETS) -> Column:
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("int")


def exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The table at ``path``, or an empty frame of ``schema`` before its first write."""
    if exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def keyed_rows(spark: SparkSession, path: str, schema: StructType, keys: Sequence[str]) -> DataFrame:
    """The rows of a keyed table, without the keyless row that stands for an emptied bucket."""
    has_key = reduce(lambda a, b: a | b, [F.col(k).isNotNull() for k in keys])
    return read_or_empty(spark, path, schema).where(has_key)


def replace_buckets(content: DataFrame, path: str) -> None:
    """Write ``content`` (with a ``bucket`` column) over exactly the buckets it holds."""
    spark = content.sparkSession
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        content.write.mode("overwrite").partitionBy("bucket").parquet(path)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)


def merge_keys(
    spark: SparkSession,
    path: str,
    schema: StructType,
    keys: Sequence[str],
    affected: DataFrame,
    fresh: DataFrame,
) -> None:
    """Replace the rows of the ``affected`` keys by ``fresh`` (rows for those keys) in the table.

    ``affected`` holds the merge keys plus ``bucket``; ``fresh`` has the table schema plus ``bucket``.
    Dynamic overwrite replaces only the buckets it writes, so a bucket that loses its last row
    is written with one row without a key.
    """
    keys = list(keys)
    full = schema if "bucket" in schema.names else StructType([*schema.fields, StructField("bucket", IntegerType())])
    old = keyed_rows(spark, path, full, keys)
    touched = affected.select("bucket").distinct()
    kept = old.join(touched, "bucket", "left_semi").join(affected.select(*keys), keys, "left_anti")
    content = kept.unionByName(fresh.select(*kept.columns)).checkpoint(eager=True)
    emptied = touched.join(content.select("bucket").distinct(), "bucket", "left_anti")
    blank = [F.lit(None).cast(f.dataType).alias(f.name) for f in content.schema if f.name != "bucket"]
    replace_buckets(content.unionByName(emptied.select("bucket", *blank)), path)


def run_available_now(stream: DataFrame, on_batch, checkpoint: str) -> None:
    """Process everything available now in micro-batches, then stop; resumable from ``checkpoint``."""
    query = (
        stream.writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def file_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """A Parquet folder (or a single Parquet file) read as a stream, with the schema of its batch read.

    A single file is streamed as its folder filtered to that file name.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", int(max_files))
    if is_file(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)
