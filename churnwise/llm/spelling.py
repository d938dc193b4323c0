"""Group spelling variants: words one edit apart, found with k-d trees over their letter counts.

One replaced letter moves a word's letter counts by two, one inserted or deleted letter by one.  So the
words near another lie in a small box around it.  Words of one length are first dealt into cells, by
which of a few letters they contain; the letters are those that halve the words of that length best,
and the more words, the more letters.  A word asks only the cells that one edit can reach, whose
number grows with the square of the number of letters and not with the number of words.  In a cell, a
k-d tree finds the words within the distance, and the order of the letters decides.

Each word is then drawn to the most frequent word near it, if that is much more frequent, and from
there on to the root of its group.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import make_importable
from .corpus import read_table, stored

#: Words are runs of Latin letters of at least this length that occur at least so often.
MIN_LENGTH, MIN_COUNT = 6, 5
#: A word is a variant of a near one that is at least this many times as frequent.
TIMES = 5
#: Of these runs one letter is left out: those whose checksum this number divides.
DROPPED = 199
#: Words of a cell, at most about; a k-d tree covers one cell.
CELL = 65536
#: Words in a leaf of a k-d tree, and words looked up together.
LEAF, BLOCK = 128, 16384
#: Letters a to z have a count of their own; all others share six, which brings words closer, never apart.
KINDS = 32
KIND = np.array([c - 97 if 97 <= c < 123 else 26 + c % 6 for c in range(256)])


def runs(documents: DataFrame) -> DataFrame:
    """Every run of at least six Latin letters, A to Z in lower case, one letter left out of every 199th or so.

    The checksum of ``<doc_id>:<run>`` tells which; a null id counts as empty.
    """
    found = F.explode(F.regexp_extract_all("text", F.lit(f"[A-Za-zÀ-ÿ]{{{MIN_LENGTH},}}+"), F.lit(0)))
    taken = documents.select("doc_id", found.alias("run"))
    # Other letters than A to Z keep their case; most runs have none and take the faster way.
    lower = F.when(F.octet_length("run") == F.length("run"), F.lower("run")).otherwise(F.translate("run", ascii_uppercase, ascii_lowercase))
    taken = taken.select("doc_id", lower.alias("run"))
    taken = taken.withColumn("h", F.crc32(F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.lit(":"), "run").cast("binary")))
    at = F.pmod("h", F.length("run")).cast("int")
    cut = F.concat(F.substring("run", F.lit(1), at), F.substring("run", at + 2, F.length("run")))
    return taken.select(F.when(F.col("h") % DROPPED == 0, cut).otherwise(F.col("run")).alias("word"))


def count_words(documents: DataFrame) -> DataFrame:
    """``word, n`` of every word that is long and frequent enough."""
    return runs(documents).where(F.length("word") >= MIN_LENGTH).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= MIN_COUNT)


def letter_vectors(codes: np.ndarray) -> np.ndarray:
    """Letter counts of words of one length, given as a row of character codes each."""
    places = np.arange(len(codes))[:, None] * KINDS + KIND[codes]
    return np.bincount(places.ravel(), minlength=len(codes) * KINDS).reshape(-1, KINDS).astype(np.int16)


def within(points: np.ndarray, asked: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of an asked vector and a point within an L1 distance of 1 or 2, found in a k-d tree over the points.

    All vectors go down the tree together, each with its distance from the box of the node, and turn
    back where that is too large.  Words of equal length differ by 0 or 2 here, others by 1 at least; the
    squared Euclidean distance, which is faster to compute, is then the same number.
    """
    exact, sought = points.astype(np.float32), asked.astype(np.float32)
    squares, sought_squares = (exact**2).sum(axis=1), (sought**2).sum(axis=1)
    found = [(np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64))]
    nodes = [(np.arange(len(points)), np.arange(len(asked)), np.zeros(len(asked), dtype=np.int64), points.min(axis=0), points.max(axis=0))]
    while nodes:
        own, who, away, low, high = nodes.pop()
        held = points[own]
        axis = held.var(axis=0).argmax()
        least, most = held.min(axis=0), held.max(axis=0)
        if len(own) <= LEAF or least[axis] == most[axis]:
            # The points may fill less than the box of the node.
            near = np.abs(asked[who] - np.clip(asked[who], least, most)).sum(axis=1) <= distance
            for part in np.array_split(own, -(-len(own) // LEAF)):
                apart = sought_squares[who[near]][:, None] + squares[part] - 2 * (sought[who[near]] @ exact[part].T)
                a, b = np.nonzero(apart <= distance)
                found.append((who[near][a], part[b]))
            continue
        cut = int(held[:, axis].mean())
        value = asked[who, axis]
        before = np.maximum(np.maximum(low[axis] - value, value - high[axis]), 0)
        above = held[:, axis] > cut
        for part, least_, most_ in ((own[above], cut + 1, high[axis]), (own[~above], low[axis], cut)):
            now = away - before + np.maximum(np.maximum(least_ - value, value - most_), 0)
            near, lower, upper = now <= distance, low.copy(), high.copy()
            lower[axis], upper[axis] = least_, most_
            if near.any():
                nodes.append((part, who[near], now[near], lower, upper))
    return np.concatenate([a for a, _ in found]), np.concatenate([b for _, b in found])


def one_edit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which rows of ``b`` are those of ``a`` with one letter replaced or, if ``b`` is longer, inserted."""
    if a.shape[1] == b.shape[1]:
        return (a != b).sum(axis=1) == 1
    head = np.cumprod(a == b[:, :-1], axis=1).sum(axis=1)
    tail = np.cumprod((a == b[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return head + tail >= a.shape[1]


def codes_of(words: pd.Series) -> np.ndarray:
    return np.frombuffer("".join(words).encode("latin-1"), dtype=np.uint8).reshape(len(words), -1)


def near_in_cell(rows: pd.DataFrame) -> pd.DataFrame:
    """Words one edit apart in a cell: its own words of one length, and those of that length or one less that ask."""
    own = rows[rows["own"]].reset_index(drop=True)
    found: dict[str, list[np.ndarray]] = {"word": [], "near": [], "near_n": []}
    if len(own):
        codes = codes_of(own["word"])
        points = letter_vectors(codes)
        others = rows[~rows["own"]]
        for size, asking in others.groupby(others["word"].str.len()):
            shorter = size < codes.shape[1]
            for start in range(0, len(asking), BLOCK):
                block = asking.iloc[start : start + BLOCK].reset_index(drop=True)
                letters = codes_of(block["word"])
                a, b = within(points, letter_vectors(letters), 1 if shorter else 2)
                good = np.concatenate([one_edit(letters[a[i : i + BLOCK]], codes[b[i : i + BLOCK]]) for i in range(0, len(a), BLOCK)] or [a.astype(bool)])
                one, other = block.iloc[a[good]], own.iloc[b[good]]
                # Words of equal length both ask; a shorter one finds the longer for both.
                for x, y in [(one, other), (other, one)][: 1 + shorter]:
                    for name, column in (("word", x["word"]), ("near", y["word"]), ("near_n", y["n"])):
                        found[name].append(column.to_numpy(dtype=object))
    return pd.DataFrame({name: np.concatenate([*parts, np.empty(0, dtype=object)]) for name, parts in found.items()}, dtype=object).astype({"near_n": "int64"})


def cell_letters(words: DataFrame, cell: int) -> DataFrame:
    """For each word length, the letters that deal its words into cells: ``length, letters``."""
    counts = words.groupBy(F.length("word").alias("length")).agg(
        F.count("*").alias("n"), F.array(*[F.struct(F.count_if(F.contains("word", F.lit(c))).alias("has"), F.lit(c).alias("c")) for c in ascii_lowercase]).alias("of")
    )
    evenness = F.transform("of", lambda x: F.struct(F.abs(x["has"] * 2 - F.col("n")), x["c"].alias("c")))
    needed = F.greatest(F.lit(0), F.ceil(F.log2(F.col("n") / F.lit(cell)))).cast("int")
    return counts.select("length", F.slice(F.array_sort(evenness), F.lit(1), needed)["c"].alias("letters"))


def bits(condition: str) -> Column:
    """The bits of those letters of a cell for which an SQL condition on ``c`` holds, as a list."""
    return F.expr(f"filter(transform(letters, (c, i) -> IF({condition}, shiftleft(1L, i), 0L)), x -> x > 0)")


def near_words(words: DataFrame, cell: int = CELL) -> DataFrame:
    """``word, near, near_n`` for every two of the distinct ``words`` that are one edit apart, both ways."""
    make_importable(words.sparkSession)
    letters = stored(cell_letters(words, cell), "letters")
    held = bits("contains(word, c)")
    own = F.aggregate(held, F.lit(0).cast("long"), lambda a, b: a + b)
    placed = words.withColumn("length", F.length("word")).join(letters, "length")
    indexed = placed.select("length", own.alias("cell"), "word", "n", F.lit(True).alias("own"))
    longer = words.withColumn("length", F.length("word") + 1).join(letters, "length")
    none = F.array(F.lit(0).cast("long"))
    # A letter leaves a word only if it stands there once, and only a new one changes the cell.
    gone = F.when(F.col("length") == F.length("word"), F.concat(none, bits("length(word) - length(replace(word, c, '')) = 1"))).otherwise(none)
    asking = placed.unionByName(longer).select("length", own.alias("cell"), "word", "n", gone.alias("gone"), F.concat(none, bits("NOT contains(word, c)")).alias("new"))
    asking = asking.select("length", "cell", "word", "n", F.explode("gone").alias("gone"), "new")
    asking = asking.select("length", F.col("cell") - F.col("gone"), "word", "n", F.explode("new").alias("new"))
    asking = asking.toDF("length", "cell", "word", "n", "new").select("length", (F.col("cell") + F.col("new")).alias("cell"), "word", "n", F.lit(False).alias("own"))
    return indexed.unionByName(asking).groupBy("length", "cell").applyInPandas(near_in_cell, "word string, near string, near_n long")


def follow(forms: DataFrame) -> DataFrame:
    """Follow each word's form to the last: ``word, root`` for the rows ``word, form`` with a form.

    Forms are ever more frequent, so chains are short, and each round halves them.
    """
    roots = stored(forms.where("form IS NOT NULL").select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        after = stored(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        roots = after.select("word", "root")
        if after.where("moved").isEmpty():
            return roots


def group_variants(words: DataFrame, cell: int = CELL) -> DataFrame:
    """Draw each of the distinct ``words`` (``word, n``) to the most frequent word near it.

    Returns ``word, form, root, n, n_near, form_n``.  ``form`` is the near word of the largest ``n``, the
    smallest of several, if that is at least five times the word's own; ``root`` is where following the
    forms ends, the word itself if it has none.
    """
    near = near_words(words, cell).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("top"))
    known = words.join(near, "word", "left").withColumn("form_n", -F.col("top.less"))
    drawn = F.col("form_n") >= TIMES * F.col("n")
    known = stored(
        known.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(drawn, F.col("top.near")).alias("form"), F.when(drawn, F.col("form_n")).alias("form_n")), "forms"
    )
    return known.join(follow(known), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def group_spellings(spark: SparkSession, root: str) -> DataFrame:
    """Spelling variants among the words of the stored documents; see ``group_variants``.

    Null texts have no words.
    """
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    return group_variants(stored(count_words(documents), "words"))
