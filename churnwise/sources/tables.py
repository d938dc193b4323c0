"""Typed access to the stored tables of the service.

Each table is a Parquet dataset ``<root>/<name>.parquet``.  Only the columns a job uses
are selected by the callers, so Catalyst prunes the scan to them.
"""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TABLES = (
    "checkins",
    "memberships",
    "member_exports",
    "upload_files",
    "upload_changes",
    "report_documents",
    "access_grants",
    "driver_texts",
    "member_history",
    "club_files",
    "column_maps",
)


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table under ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def next_version(spark: SparkSession, path: str) -> str:
    """``<path>/version=<n>`` for the first ``n`` not yet written; versions are never replaced."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    n = 0
    if fs.exists(root):
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if name.startswith("version=") and name[8:].isdigit():
                n = max(n, int(name[8:]) + 1)
    return f"{path.rstrip('/')}/version={n}"


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


def overwrite_partitions(rows: DataFrame, path: str, by: Sequence[str]) -> None:
    """Write rows partitioned by ``by``, replacing only the partitions that get rows."""
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*by).parquet(path)


def replace_partitions(rows: DataFrame, scope: DataFrame, path: str) -> None:
    """Make ``rows`` the whole content of the partitions that ``scope`` names; all others stay.

    The columns of ``scope`` are the partition columns.  A partition that ``scope`` names and
    that gets no rows is overwritten with nothing, so no row of an earlier run stays in it.
    """
    spark, by = rows.sparkSession, scope.columns
    earlier = _partition_files(rows, scope, path) if path_exists(spark, path) else {}
    overwrite_partitions(rows, path, by)
    if earlier:
        left = _partition_files(rows, scope, path).keys() & earlier.keys()
        nothing = spark.createDataFrame([], rows.drop(*by).schema)
        for folder in sorted({earlier[f] for f in left}):
            nothing.write.mode("overwrite").parquet(folder)


def _partition_files(rows: DataFrame, scope: DataFrame, path: str) -> dict[str, str]:
    """Stored data files, with their folders, of the partitions that ``scope`` names."""
    spark, by = rows.sparkSession, scope.columns
    # The schema is given, so that a file named 007 is not read as the number 7.
    held = spark.read.schema(rows.schema).parquet(path).select(*by, F.col("_metadata.file_path").alias("_file")).distinct()
    named = scope.distinct().select(*[F.col(c).alias(f"_{c}") for c in by])
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in by]
    files = held.join(named, same, "left_semi").select("_file").toLocalIterator()
    return {f["_file"]: unquote(f["_file"].rsplit("/", 1)[0]) for f in files}


def place_files(spark: SparkSession, staged: str, out: str, names: dict[str, str]) -> None:
    """Move the one data file of each folder in ``staged`` to its name under ``out``, replacing what is there.

    ``staged`` is a folder that the caller has just written; it is removed at the end.
    """
    jvm, conf = spark._jvm, spark._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path
    fs = path(staged).getFileSystem(conf)
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), conf)
    rename = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
    replace = spark.sparkContext._gateway.new_array(rename, 1)
    replace[0] = rename.OVERWRITE
    for folder, name in names.items():
        (source,) = [f.getPath() for f in fs.listStatus(path(staged, folder)) if f.getPath().getName().startswith("part-")]
        target = fs.makeQualified(path(out, name))
        fs.mkdirs(target.getParent())
        context.rename(source, target, replace)
    fs.delete(path(staged), True)
