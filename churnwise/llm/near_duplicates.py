"""Find near-duplicate documents with ProbMinHash signatures.

A text is a weighted set of five-word shingles, a repeated shingle weighing more.  Every
shingle sends arrivals of a Poisson process, at its share of the weight, to random places of the
signature; the first arrival at each place wins it.  Processes stop once they are later than
every winner, so most shingles are drawn once or twice however long the signature.  Two texts
agree at a place with a probability equal to their probability Jaccard similarity.

Bands of the signature bring candidates together.  Candidates are verified with the Jaccard
similarity of their shingles, and verified links join documents into classes.  Equal texts are one
candidate.  Within a band group, all are first compared with two leaders.  What is in different
classes after that is compared again, all with all but for pairs within the largest class and pairs
whose signatures already differ too much, which a pair at the least similarity does once in some
10,000 cases.  So the links that the bands offer are kept, while a large group of copies costs two
comparisons each.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import make_importable
from .components import components
from .corpus import read_table, small_side, stored

SHINGLE = 5
SIMILARITY = 0.8
#: At a similarity of 0.8 these find a pair with a probability of 0.9994.
BANDS, ROWS = 40, 8
#: A sketch keeps this many bits for each place, each bit in a plane of its own.
PLANES = 4
#: Sketches differ in 60 of 320 places at a similarity of 0.8, give or take 7; pairs that differ in
#: more than this many are not worth a comparison.
APART = 86
#: Characters of text signed together, which bounds the memory of a step.
TOGETHER = 1_000_000
MIX, MIX_AGAIN = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
SHIFTS = np.uint64(30), np.uint64(27), np.uint64(31)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly."""
    first, second, third = SHIFTS
    x = x ^ (x >> first)
    x *= MIX
    x ^= x >> second
    x *= MIX_AGAIN
    x ^= x >> third
    return x


def shingles(texts: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the five-word shingles of texts, text by text, and how many each text has.

    A text of fewer words is one shingle; one without words has none.
    """
    lower = pc.ascii_lower(pc.fill_null(pa.array(texts, pa.large_string()), ""))
    words = pc.ascii_split_whitespace(lower)
    real = pc.not_equal(words.flatten(), "")
    of = np.asarray(pc.list_parent_indices(words).filter(real), dtype=np.int64)
    coded = words.flatten().filter(real).dictionary_encode()
    hashes = pd.util.hash_array(coded.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False), categorize=False)[np.asarray(coded.indices)]
    sizes = np.bincount(of, minlength=len(texts))
    counts = np.where(sizes, np.maximum(1, sizes - SHINGLE + 1), 0)
    # Short texts are filled up with zeros, so that a shingle never reaches into the next text.
    room = np.where(sizes, np.maximum(sizes, SHINGLE), 0)
    filled = np.zeros(room.sum() + SHINGLE, dtype=np.uint64)
    filled[np.arange(len(of)) + np.repeat(np.cumsum(room - sizes) - (room - sizes), sizes)] = hashes
    out = np.zeros(room.sum(), dtype=np.uint64)
    for k in range(SHINGLE):
        out = mixed(out + np.uint64(k + 1))
        out += filled[k : k + len(out)]
    first = np.arange(counts.sum()) + np.repeat(np.cumsum(room - counts) - (room - counts), counts)
    return mixed(out[first]), counts


def signatures(items: np.ndarray, counts: np.ndarray, places: int) -> np.ndarray:
    """ProbMinHash signature of each multiset; ``counts`` tells how many items each one has."""
    of = np.repeat(np.arange(len(counts)), counts)
    order = np.argsort(items)
    order = order[np.argsort(of[order].astype(np.min_scalar_type(len(counts))), kind="stable")]
    item, of = items[order], of[order]
    first = np.flatnonzero(np.concatenate([[True], (item[1:] != item[:-1]) | (of[1:] != of[:-1])])[: len(item)])
    weight = 1 + np.log(np.diff(np.append(first, len(item))))
    item, of = item[first], of[first]
    weight /= np.bincount(of, weights=weight)[of]
    earliest = np.full(len(counts) * places, np.inf)
    winner = np.zeros(len(counts) * places, dtype=np.uint64)
    latest = np.full(len(counts), np.inf)
    time, state, drawn = np.zeros(len(item)), item, 0
    while len(item):
        # The few shingles of short texts are drawn often, so each turn draws more arrivals at once.
        draws = max(1, drawn // 3)
        drawn += draws
        states = np.empty((draws, len(item)), dtype=np.uint64)
        for k in range(draws):
            states[k] = state = mixed(state + MIX)
        times = np.log(((states >> np.uint64(11)).astype(np.float64) + 0.5) / 2**53)
        times /= -weight
        times[0] += time
        times = np.cumsum(times, axis=0) if draws > 1 else times
        time = times[-1]
        place = (mixed(states) % np.uint64(places)).astype(np.int64)
        place += of * places
        place, times = place.ravel(), times.ravel()
        early = np.flatnonzero(times < earliest[place])
        place, times = place[early], times[early]
        np.minimum.at(earliest, place, times)
        won = earliest[place] == times
        winner[place[won]] = item[early[won] % len(item)]
        open_ = np.flatnonzero(np.bincount(of, minlength=len(counts)))
        latest[open_] = earliest.reshape(-1, places)[open_].max(axis=1)
        still = np.flatnonzero(time < latest[of])
        item, weight, of, time, state = item[still], weight[still], of[still], time[still], state[still]
    return winner.reshape(-1, places)


def cuts(texts: pd.Series) -> list[tuple[int, int]]:
    """Ranges of texts of about ``TOGETHER`` characters; a longer text is alone."""
    part = (texts.str.len().fillna(0) + 100).cumsum() // TOGETHER
    edges = np.flatnonzero(np.diff(part.to_numpy(), prepend=-1)).tolist() + [len(texts)]
    return list(zip(edges, edges[1:], strict=False))


def bands(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """Hash of each band of a text's signature and then its sketch; nothing for a text without words."""
    for texts in batches:
        out: list = []
        for a, b in cuts(texts):
            items, counts = shingles(texts.iloc[a:b])
            places = signatures(items, counts, BANDS * ROWS)
            planes = [np.packbits((places >> np.uint64(p) & np.uint64(1)).astype(np.uint8), axis=1) for p in range(PLANES)]
            sketch = np.hstack(planes).view(np.int64)
            rows = places.reshape(b - a, BANDS, ROWS)
            keys = np.tile(np.arange(BANDS, dtype=np.uint64), (b - a, 1))
            for r in range(ROWS):
                keys = mixed(keys + rows[:, :, r])
            out += [own if n else own[:0] for own, n in zip(np.hstack([keys.view(np.int64), sketch]), counts, strict=True)]
        yield pd.Series(out, dtype=object)


def shingle_set(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """Distinct shingles of each text, cut to 32 bits."""
    for texts in batches:
        out: list = []
        for a, b in cuts(texts):
            items, counts = shingles(texts.iloc[a:b])
            out += [np.unique(own) for own in np.split(items.astype(np.uint32).view(np.int32), np.cumsum(counts)[:-1])]
        yield pd.Series(out, dtype=object)


def text_key() -> Column:
    """Hash of a text, or null for one without words."""
    return F.when(F.col("text").rlike(r"\S"), F.xxhash64("text"))


def verify(pairs: DataFrame, documents: DataFrame) -> DataFrame:
    """Those of the distinct ``pairs`` of text keys (``a, b``) whose texts are similar enough."""
    ends = stored(pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct(), "ends")
    needed = documents.select(text_key().alias("key"), "text").join(small_side(ends), "key").dropDuplicates(["key"])
    sets = stored(needed.select("key", F.pandas_udf(shingle_set, "array<int>")("text").alias("own")), "shingles")
    common = F.size(F.array_intersect("own", "other"))
    return (
        pairs.join(sets.select(F.col("key").alias("b"), F.col("own").alias("other")), "b")
        .join(sets.withColumnRenamed("key", "a"), "a")
        .where(common >= SIMILARITY * (F.size("own") + F.size("other") - common))
        .select("a", "b")
    )


def places_apart() -> Column:
    """In how many places the sketches ``sketch`` and ``xs`` differ."""
    words = BANDS * ROWS // 64
    differ = [F.get("sketch", F.lit(i)).bitwiseXOR(F.get("xs", F.lit(i))) for i in range(PLANES * words)]
    return reduce(add, [F.bit_count(reduce(Column.bitwiseOR, differ[i::words])) for i in range(words)])


def leaders(groups: DataFrame) -> DataFrame:
    """Two texts of each band group that the others are compared with: ``band, leader, second``.

    The first is the one that meets most texts over all its bands: in a family of copies it is close
    to the text they stem from, so most of them resemble it.
    """
    sizes = groups.groupBy("band").agg(F.count("*").alias("n"))
    reach = groups.join(sizes, "band").groupBy("key").agg(F.sum("n").alias("reach"))
    return groups.join(reach, "key").groupBy("band").agg(F.max(F.struct("reach", "key"))["key"].alias("leader"), F.min("key").alias("second"))


def similar_texts(documents: DataFrame) -> DataFrame:
    """``node, root`` for each text key that is linked to another; ``root`` names its class."""
    made = documents.select(text_key().alias("key"), F.pandas_udf(bands, "array<long>")("text").alias("made")).where("key IS NOT NULL")
    cut = [F.slice("made", 1, BANDS).alias("bands"), F.slice("made", BANDS + 1, PLANES * BANDS * ROWS // 64).alias("sketch")]
    signed = stored(made.select("key", *cut), "signatures")
    made = signed.select("key", F.explode("bands").alias("band"))
    shared = made.groupBy("band").agg(F.min("key").alias("least"), F.max("key").alias("most")).where("least <> most")
    groups = stored(made.join(shared.select("band"), "band").distinct(), "groups")
    # Leaders are chosen by the same order everywhere, so few texts lead and pairs repeat.
    led = groups.join(leaders(groups), "band").select("key", F.explode(F.array("leader", "second")).alias("leader")).where("key <> leader")
    pairs = stored(led.select(F.least("leader", "key").alias("a"), F.greatest("leader", "key").alias("b")).distinct(), "pairs")
    links = stored(verify(pairs, documents), "verified")
    roots = components(links)
    meet = meetings(groups, roots).join(signed.dropDuplicates(["key"]), "key")
    meet = stored(meet, "meetings")
    minor = meet.where("root <> largest").select(F.col("band").alias("xband"), F.col("key").alias("x"), F.col("root").alias("of"), F.col("sketch").alias("xs"), F.col("bands").alias("xb"))
    across = (F.col("root") != F.col("of")) & ((F.col("root") == F.col("largest")) | (F.col("key") < F.col("x"))) & (places_apart() <= APART)
    # Two texts that share several bands meet in the first of them only.
    first = F.get(F.array_compact(F.zip_with("bands", "xb", lambda p, q: F.when(p == q, p))), F.lit(0)) == F.col("band")
    met = minor.join(meet, (F.col("xband") == F.col("band")) & across & first)
    new = met.select(F.least("key", "x").alias("a"), F.greatest("key", "x").alias("b")).distinct().join(pairs, ["a", "b"], "left_anti")
    late = stored(verify(stored(new, "pairs"), documents), "verified")
    # The classes found so far stand for the links they came from.
    return components(roots.select(F.col("root").alias("a"), F.col("node").alias("b")).unionByName(late))


def meetings(groups: DataFrame, roots: DataFrame) -> DataFrame:
    """Members of the band groups that hold several classes, with their class and the group's largest."""
    placed = groups.select("band", "key").join(roots.withColumnRenamed("node", "key"), "key", "left")
    placed = placed.select("band", "key", F.coalesce("root", "key").alias("root"))
    sizes = placed.groupBy("band", "root").agg(F.count("*").alias("n"))
    largest = sizes.groupBy("band").agg(F.count("*").alias("classes"), F.max(F.struct("n", "root"))["root"].alias("largest"))
    return placed.join(largest.where("classes > 1").drop("classes"), "band")


def duplicate_classes(documents: DataFrame, keyed: DataFrame | None = None) -> DataFrame:
    """Text keys of all documents that have an equal or a similar one, with their class.

    Returns ``key, root, first``: ``root`` is the same for all texts of a class, and ``first``
    holds the smallest ``doc_id`` in it and the key of that document's text.  ``keyed`` may give the
    ``doc_id`` and ``key`` of all documents where they are stored already.
    """
    make_importable(documents.sparkSession)
    own = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "key")
    keyed = documents.select("doc_id", text_key().alias("key")) if keyed is None else keyed
    keys = keyed.select("doc_id", "key").where("key IS NOT NULL")
    texts = stored(keys.groupBy("key").agg(F.min(own).alias("first"), F.count("*").alias("n")), "texts")
    grouped = texts.join(similar_texts(documents).withColumnRenamed("node", "key"), "key", "left").withColumn("root", F.coalesce("root", "key"))
    sizes = grouped.groupBy("root").agg(F.min("first").alias("first"), F.sum("n").alias("n")).where("n > 1").drop("n")
    return stored(grouped.select("key", "root").join(sizes, "root").select("key", "root", "first"), "classes")


def keep_one(documents: DataFrame) -> DataFrame:
    """Documents without their near duplicates: of each class the one with the smallest id stays.

    Texts without words are no duplicates.  Columns stay as they are.
    """
    classes = duplicate_classes(documents).withColumnRenamed("key", "_key")
    rows = documents.select(F.struct("*").alias("row"), "doc_id", text_key().alias("key"))
    marked = rows.join(small_side(classes), F.col("key") == F.col("_key"), "left")
    first = F.col("first.doc_id").eqNullSafe(F.col("doc_id")) & (F.col("first.key") == F.col("key"))
    chosen = marked.where(first).dropDuplicates(["root"])
    return marked.where("root IS NULL").select("row.*").unionByName(chosen.select("row.*"))


def classify_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate class of every document: ``doc_id, class_id``.

    ``class_id`` is the smallest ``doc_id`` of the class.  A document like no other, or without
    words, is alone in its class.
    """
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    classes = duplicate_classes(documents).select(F.col("key").alias("_key"), F.col("first.doc_id").alias("first"))
    rows = documents.select("doc_id", text_key().alias("key"))
    return rows.join(small_side(classes), F.col("key") == F.col("_key"), "left").select("doc_id", F.coalesce("first", "doc_id").alias("class_id"))
