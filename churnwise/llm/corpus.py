"""Shared steps of the corpus operators: reading tables, hold-out folds, bounded samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import work_dir

#: ASCII white space, which separates words wherever an operator counts them.
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def fold(doc_id: Column | str, folds: int) -> Column:
    """Fold of a document, 0 to ``folds - 1``: CRC-32 of its id as text (a null id counts as '')."""
    key = F.coalesce(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string"), F.lit(""))
    return F.pmod(F.crc32(key.cast("binary")), F.lit(folds)).cast("int")


def word_count(text: Column) -> Column:
    """Number of words in a text, null counting as an empty one."""
    # A word at either end takes up the empty parts that white space there would leave.
    framed = F.concat(F.lit("x "), F.coalesce(text, F.lit("")), F.lit(" x"))
    return (F.size(F.split(framed, r"[\x20\x09-\x0D]+")) - 2).cast("long")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the shared work folder and read it back, which cuts its lineage."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: A table of at most this many short rows is sent to every task; a larger one is shuffled.
SMALL_ROWS = 1_000_000


def small_side(df: DataFrame) -> DataFrame:
    """Mark a stored table of keys and numbers for broadcast if it is small enough, by counting it."""
    return F.broadcast(df) if df.count() <= SMALL_ROWS else df


def training_texts(
    documents: DataFrame, classes: DataFrame, per_class: int, max_chars: int
) -> list[tuple[str, object]]:
    """A bounded, seeded sample of labelled texts for fitting a small model on the driver.

    ``classes`` has ``doc_id`` and ``label``.  At most ``per_class`` documents of each label
    are taken, in the order of a hash of their id; texts over ``max_chars`` are left out of
    the sample (they are scored like all others).  Null texts and labels are skipped.
    """
    chosen = classes.where("doc_id IS NOT NULL AND label IS NOT NULL").select("doc_id", "label", F.xxhash64("doc_id").alias("_order"))
    # First the foremost of each of many parts of a label, so that no task sorts a whole label.
    for part in ([F.pmod("_order", F.lit(997))], []):
        place = F.row_number().over(Window.partitionBy("label", *part).orderBy("_order", "doc_id"))
        chosen = chosen.withColumn("_n", place).where(F.col("_n") <= (-(-10 * per_class // 997) if part else per_class))
    chosen = chosen.select("doc_id", "label")
    texts = documents.select("doc_id", "text").where(F.length("text").between(1, max_chars))
    rows = texts.join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "label").collect()
    return [(r.text, r.label) for r in sorted(rows, key=lambda r: (r.doc_id, r.text, str(r.label)))]
