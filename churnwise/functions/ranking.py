"""Row numbering that stays distributed.

``row_number()`` over a window sends every row of a window partition to one task, and
with no partition at all the whole table to one task.  A single club may hold a third of
all members, so rankings here are computed the way ``zipWithIndex`` works: range
partition on the grouping and ordering keys (Spark samples the bounds, so a hot group is
split over many tasks), number rows inside each task, and add the count of rows that
earlier tasks hold for the same group.  Only a table of per-task counts is combined, and
it has at most (tasks + groups) rows.

The ordered rows are checkpointed once, so the per-task counts and the positions come
from the same materialised partitioning (range bounds are sampled, and a second
evaluation could sample differently), and a lost executor recomputes nothing upstream.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


#: The table of counts is sent to every task up to this many rows, else shuffled.
SENT_COUNTS = 100_000


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def number_rows(
    df: DataFrame,
    order: Sequence[Column | str],
    partition: Sequence[str] = (),
    name: str = "rank",
    num_partitions: int | None = None,
    dtype: str = "int",
) -> DataFrame:
    """Add ``name``: 1, 2, ... within each ``partition`` group, following ``order``.

    ``order`` must be a total order within a group (end it with the key columns), so the
    numbering is the same on every run and for every partitioning of the input.
    """
    from ..session import ensure_checkpoint_dir

    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order_cols = [_as_col(c) for c in order]
    part_cols = [F.col(c) for c in partition]
    ordered = (
        df.repartitionByRange(n, *part_cols, *order_cols)
        .sortWithinPartitions(*part_cols, *order_cols)
        .withColumn("_rk_task", F.spark_partition_id())
        .withColumn("_rk_pos", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = ordered.groupBy("_rk_task", *partition).agg(
        F.min("_rk_pos").alias("_rk_first"), F.count(F.lit(1)).alias("_rk_n")
    ).checkpoint(eager=True)
    few = counts.count() <= SENT_COUNTS
    before = Window.partitionBy(*partition).orderBy("_rk_task").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("_rk_offset", F.coalesce(F.sum("_rk_n").over(before), F.lit(0)))
    counts = counts.select(
        F.col("_rk_task").alias("_rk_ctask"),
        *[F.col(c).alias(f"_rk_k{i}") for i, c in enumerate(partition)],
        "_rk_first",
        "_rk_offset",
    )
    # Said outright, because Spark may else take the rows for the smaller side and send them all to every task.
    counts = F.broadcast(counts) if few else counts.hint("merge")
    cond = [F.col("_rk_task") == F.col("_rk_ctask")] + [
        F.col(c).eqNullSafe(F.col(f"_rk_k{i}")) for i, c in enumerate(partition)
    ]
    joined = ordered.join(counts, cond, "inner")
    rank = (F.col("_rk_pos") - F.col("_rk_first") + F.col("_rk_offset") + F.lit(1)).cast(dtype)
    return joined.select(*[F.col(c) for c in df.columns], rank.alias(name))
