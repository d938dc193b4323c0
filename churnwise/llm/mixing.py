"""Mix document sources to target weights by repeating or thinning their documents.

Every source gets a share of all words by its weight, but no more than a few times what it
holds; what such small sources leave over goes to the others by weight.  A source's rate is
its target over its size.  Each document is then taken ``floor(rate)`` times, and once more
with a probability equal to the rest, drawn from a hash of the document, so reruns agree.  Of
a few seeds for these draws, each source uses the one that brings it closest to its target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .corpus import read_table, small_side, stored, word_count

#: Weights of the sources in the order of their names, repeating; null comes last.
WEIGHTS = (5, 2, 1)
#: A source is repeated at most this often.
MOST = 3
#: Seeds tried for the draws of each source.
SEEDS = 32


def draw(seed: Column) -> Column:
    """A number from 0 up to 1 for each row with a ``key``."""
    return F.pmod(F.xxhash64(seed, "key"), F.lit(1 << 52)) / F.lit(float(1 << 52))


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, most: int = MOST) -> DataFrame:
    """Words to take from each source.

    ``sizes`` has one row per ``source`` with its ``source_size``; the result adds ``target``
    and ``rate``.  Sources are visited from the one that reaches its limit first: it is
    stopped there if an even share of what is left would exceed the limit.
    """
    everything = Window.partitionBy()
    by_name = everything.orderBy(F.col("source").asc_nulls_last())
    place = (F.row_number().over(by_name) - 1) % len(weights) + 1
    limit = (F.col("source_size") * most).cast("double")
    by_limit = everything.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier = by_limit.rowsBetween(Window.unboundedPreceding, -1)

    def left(whole: str, part: str) -> Column:
        return F.sum(whole).over(everything) - F.coalesce(F.sum(part).over(earlier), F.lit(0.0))

    shares = (
        sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), place.cast("int")))
        .withColumn("limit", limit)
        .withColumn("stopped", F.col("limit") * left("weight", "weight") <= left("source_size", "limit") * F.col("weight"))
    )
    open_weight = F.sum(F.when(~F.col("stopped"), F.col("weight"))).over(everything)
    spare = F.sum("source_size").over(everything) - F.sum(F.when(F.col("stopped"), F.col("limit")).otherwise(0.0)).over(everything)
    target = F.when(F.col("stopped"), F.col("limit")).otherwise(F.try_divide(F.col("weight") * spare, open_weight))
    rate = F.coalesce(F.try_divide(F.col("target"), F.col("source_size")), F.lit(0.0))
    return shares.withColumn("target", target).select("source", "source_size", "target", rate.alias("rate"))


def copies(seed: Column | None = None) -> Column:
    """How often a row with a ``rate`` and a ``key`` is taken."""
    whole = F.floor("rate")
    return (whole + F.when(draw(F.col("seed") if seed is None else seed) < F.col("rate") - whole, 1).otherwise(0)).cast("int")


def with_rates(rows: DataFrame, rates: DataFrame) -> DataFrame:
    """Add the numbers of each row's source; null is a source like others."""
    rates = rates.withColumnRenamed("source", "_source")
    return rows.join(small_side(rates), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")


def source_rates(sized: DataFrame) -> DataFrame:
    """Size, target, rate and seed of each source, from rows of ``source, size, key``."""
    targets = stored(source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size"))), "targets")
    taken = [F.sum(F.col("size") * copies(F.lit(k))).alias(f"taken_{k}") for k in range(SEEDS)]
    tried = with_rates(sized, targets).groupBy("source", "source_size", "target", "rate").agg(*taken)
    misses = F.array(*[F.struct(F.abs(F.col(f"taken_{k}") - F.col("target")), F.lit(k).alias("seed")) for k in range(SEEDS)])
    return stored(tried.select("source", "source_size", "target", "rate", F.array_min(misses)["seed"].alias("seed")), "rates")


def measured(documents: DataFrame) -> DataFrame:
    return documents.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.xxhash64("doc_id", "text").alias("key"))


def mix(documents: DataFrame) -> DataFrame:
    """Documents repeated or left out so that sources meet their targets; columns stay as they are."""
    rows = documents.select("source", F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("key"))
    taken = with_rates(rows, source_rates(stored(measured(documents), "sizes")))
    return taken.select("row", F.explode(F.array_repeat(F.lit(0), copies())).alias("copy")).select("row.*")


def mix_sizes(spark: SparkSession, root: str) -> DataFrame:
    """What the mix takes of every document.

    Returns per row of ``documents``: ``doc_id``, ``size`` in words (null text: 0), its source's
    ``source_size`` and ``target``, and ``taken``, the words taken with repeats counted.
    """
    sized = stored(measured(read_table(spark, root, "documents")), "sizes")
    taken = (F.col("size") * copies()).alias("taken")
    return with_rates(sized, source_rates(sized)).select("doc_id", "size", "source_size", "target", taken)
