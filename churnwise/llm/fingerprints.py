"""Order-independent document fingerprints from a homomorphic multiset hash.

A text is a multiset of parts: its paragraphs, cut further at sentence ends so that a text of
one paragraph has parts too.  Each part hashes to a wide vector, and the fingerprint is the
sum of the vectors, each lane modulo a power of two.  Moving parts around leaves it as it is,
and adding or removing a part adds or subtracts its vector.

Two kinds of lanes serve two ends.  Eight lanes of 32 uniform bits tell different multisets
apart.  Sixty-three lanes count parts by one bit of a hash; read as signs they are a random
projection, so the angle between two fingerprints estimates how many parts two texts share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.ranking import number_rows
from .corpus import read_table, small_side, stored

PARTS = r"\n+|(?<=[.!?])\x20+"
WORD_BITS = 0xFFFFFFFF
#: Three counters of 21 bits fit one long, so one sum advances three lanes.
FIELD = 21
EVERY_FIELD = 1 | 1 << FIELD | 1 << 2 * FIELD
HASHES = 4
#: Positions in a fingerprint: uniform lanes, number of parts, packed counters.
UNIFORM, COUNT = 2 * HASHES, 2 * HASHES


def parts(text: Column) -> Column:
    return F.filter(F.split(F.coalesce(text, F.lit("")), PARTS), lambda p: p != "")


def summed(part: str) -> Column:
    """Aggregate the vectors of a group's parts; null parts add nothing."""
    lanes = []
    for k in range(HASHES):
        h = F.xxhash64(F.lit(k), part)
        for half in (h.bitwiseAND(WORD_BITS), F.shiftrightunsigned(h, 32)):
            lanes.append(F.pmod(F.coalesce(F.sum(F.when(F.col(part).isNotNull(), half)), F.lit(0)), F.lit(WORD_BITS + 1)))
    signs = F.xxhash64(F.lit(HASHES), part)
    fields = [F.shiftright(signs, k).bitwiseAND(EVERY_FIELD) for k in range(FIELD)]
    return F.array(*lanes, F.count(part), *[F.coalesce(F.sum(F.when(F.col(part).isNotNull(), f)), F.lit(0)) for f in fields])


def plus(a: Column, b: Column, sign: int = 1) -> Column:
    """Fingerprint of two texts' parts together; with ``sign=-1``, of ``a`` without the parts of ``b``."""

    def lane(i: Column) -> Column:
        both = F.get(a, i) + sign * F.get(b, i)
        return F.when(i < UNIFORM, F.pmod(both, F.lit(WORD_BITS + 1))).otherwise(both)

    return F.transform(F.sequence(F.lit(0), F.size(a) - 1), lane)


def as_text(lanes: Column) -> Column:
    """A fingerprint as hexadecimal text, which is equal exactly for equal fingerprints."""
    return F.lower(F.array_join(F.transform(lanes, lambda x: F.hex(x)), "."))


def signs(lanes: Column) -> Column:
    """The projection: per counter lane, parts with a set bit less parts without."""
    cut = (1 << FIELD) - 1
    return F.array(
        *[
            (2 * F.shiftright(F.get(lanes, F.lit(COUNT + 1 + k)), FIELD * f).bitwiseAND(cut) - F.get(lanes, F.lit(COUNT))).cast("double")
            for k in range(FIELD)
            for f in range(3)
        ]
    )


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of parts that two texts have in common, 0 to 1; 1 for equal fingerprints."""

    def dot(x: Column, y: Column) -> Column:
        return F.aggregate(F.zip_with(x, y, lambda p, q: p * q), F.lit(0.0), lambda s, p: s + p)

    x, y = signs(a), signs(b)
    share = F.try_divide(2 * dot(x, y), dot(x, x) + dot(y, y))
    return F.when(a == b, 1.0).otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.coalesce(share, F.lit(0.0)))))


def fingerprint(texts: DataFrame, keys: list[str], part_column: str = "parts") -> DataFrame:
    """Fingerprint per group of ``keys`` from rows that each hold an array of parts."""
    return texts.select(*keys, F.explode_outer(part_column).alias("_part")).groupBy(*keys).agg(summed("_part").alias("lanes"))


def followers(ids: DataFrame) -> DataFrame:
    """For each distinct document (``row``), the ``next_row`` by ascending id and a quarter of its length.

    ``ids`` has ``doc_id, row, n``.  Null ids come first, equal ids are ordered by a hash of the text, and
    the last document is followed by the first.  Repeated rows count as one document.
    """
    ordered = stored(number_rows(ids.distinct(), [F.col("doc_id").asc_nulls_first(), "row"], name="place", dtype="long"), "order")
    last = ordered.count()
    after = ordered.select(F.col("row").alias("next_row"), F.when(F.col("place") == 1, last).otherwise(F.col("place") - 1).alias("place"))
    return ordered.join(after, "place").select("row", "next_row", F.floor(F.col("n") / 4).cast("int").alias("quarter"))


def fingerprint_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint every document and an edited version of it, and compare them.

    The edited text has its last quarter replaced by as much of the start of the next document.
    Returns per row of ``documents`` (null text: empty): ``doc_id, n_chars, edited_sha256,
    fingerprint, edited_fingerprint, near_edited, near_next``.
    """
    text = F.coalesce("text", F.lit(""))
    documents = read_table(spark, root, "documents").select("doc_id", text.alias("text"), F.xxhash64("doc_id", text).alias("row"))
    ids = stored(documents.select("doc_id", "row", F.length("text").alias("n")), "ids")
    follows = stored(followers(ids), "followers")
    # A short row per document goes to the texts, and only the start of a text goes on to the one before it.
    started = documents.select(F.col("row").alias("next_row"), "text").join(small_side(follows), "next_row")
    heads = started.select("row", "next_row", F.expr("left(text, quarter)").alias("head")).dropDuplicates(["row"])
    kept = F.expr("left(text, length(text) - quarter)")
    # Repeated rows are fingerprinted once.
    texts = documents.select("row", "text").join(heads, "row").dropDuplicates(["row"])
    both = texts.withColumn("quarter", F.floor(F.length("text") / 4).cast("int")).select("row", "next_row", "text", F.concat(kept, "head").alias("edited"))
    keys = ["row", "next_row", "edited_sha256"]
    versions = both.withColumn("edited_sha256", F.sha2(F.col("edited").cast("binary"), 256)).select(
        *keys, F.posexplode(F.array(parts(F.col("text")), parts(F.col("edited")))).alias("version", "parts")
    )
    prints = fingerprint(versions, [*keys, "version"])
    own, edited = (F.max(F.when(F.col("version") == v, F.col("lanes"))) for v in (0, 1))
    made = stored(prints.groupBy(*keys).agg(own.alias("own"), edited.alias("edited")), "fingerprints")
    others = made.select(F.col("row").alias("next_row"), F.col("own").alias("next"))
    return ids.join(made, "row").join(others, "next_row").select(
        "doc_id",
        F.col("n").cast("long").alias("n_chars"),
        "edited_sha256",
        as_text(F.col("own")).alias("fingerprint"),
        as_text(F.col("edited")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("edited")).alias("near_edited"),
        likeness(F.col("own"), F.col("next")).alias("near_next"),
    )
