"""Pack documents into training sequences of a fixed length, best fit first.

Documents longer than a sequence are cut; full pieces fill sequences of their own.  The rest
are placed largest first, each into the open sequence it fills most tightly.  Sequences carry
bit maps of the sources and duplicate clusters they hold: no two documents of one cluster share a
sequence, and four of one source are enough while other sequences have room.  If the tightest
sequence conflicts, the search goes on to the next larger remaining space until a compatible one is
found.  Where only sources conflict, the tightest sequence is taken after all, so that a corpus
of one source fills its sequences too.

Documents are spread over shards of a few thousand by a hash, and each shard is packed by
itself, so a large source or cluster is split over all of them.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import make_importable
from .corpus import read_table, small_side, stored, word_count
from .near_duplicates import duplicate_classes, text_key

#: Words in a sequence.
CAPACITY = 2048
#: Documents packed together.
SHARD = 4096
#: Documents of one source in a sequence, as long as another one has room.
PER_SOURCE = 4
PACKED = "doc_id long, piece int, start long, size int, source string, cluster long, sequence string, place int"


def best_fit(items: list[tuple[int, int, int]], capacity: int) -> tuple[list[int], list[int]]:
    """Place items of ``size, source, cluster``, sorted by falling size, into bins.

    Returns each item's bin and its offset there.  ``waiting[r]`` lists bins that had ``r``
    words left when they were added; a bin that has been filled since is skipped and dropped.
    """
    left: list[int] = []
    sources: list[list[int]] = []
    clusters: list[int] = []
    waiting: list[list[int]] = [[] for _ in range(capacity + 1)]
    spaces = 0
    bins, offsets = [], []
    last, at = None, (False, 0, 0)
    for item in items:
        size, source, cluster = item
        s, c = 1 << source, 1 << cluster
        # An equal item goes on where the last one was placed: all before conflict with it too.
        # ``crowded``: no sequence has room without more of this source than wanted.
        crowded, space, first = at if item == last else (False, size, 0)
        chosen = None
        while chosen is None:
            higher = spaces >> space
            if not higher:
                if crowded:
                    break
                crowded, space, first = True, size, 0
                continue
            step = (higher & -higher).bit_length() - 1
            space, first = space + step, 0 if step else first
            row = waiting[space]
            for i in range(first, len(row)):
                b = row[i]
                if left[b] == space and not clusters[b] & c and (crowded or not sources[b][-1] & s):
                    chosen, first = b, i
                    break
            else:
                if all(left[b] != space for b in row):
                    row.clear()
                    spaces &= ~(1 << space)
                space, first = space + 1, 0
        if chosen is None:
            chosen = len(left)
            left.append(capacity)
            sources.append([0] * PER_SOURCE)
            clusters.append(0)
        last, at = item, (crowded, space, first)
        bins.append(chosen)
        offsets.append(capacity - left[chosen])
        left[chosen] -= size
        # The k-th map has the sources that occur more than k times.
        k = next((k for k, held in enumerate(sources[chosen]) if not held & s), -1)
        sources[chosen][k] |= s
        clusters[chosen] |= c
        if left[chosen]:
            waiting[left[chosen]].append(chosen)
            spaces |= 1 << left[chosen]
    return bins, offsets


def pack_shard(capacity: int):
    def packed(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["size", "source", "cluster", "doc_id", "piece"], ascending=[False, True, True, True, True], na_position="last")
        sources, clusters = (pd.factorize(rows[c], use_na_sentinel=False)[0].tolist() for c in ("source", "cluster"))
        bins, offsets = best_fit(list(zip(rows["size"].tolist(), sources, clusters, strict=True)), capacity)
        rows = rows.assign(sequence=[f"{key[0]}-{b}" for b in bins], place=offsets)
        return rows[[c.split()[0] for c in PACKED.split(", ")]]

    return packed


def pack(sized: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Pack rows of ``doc_id, source, cluster, size`` (size in words) into sequences.

    Each output row is a piece of a document: ``size`` words from word ``start``, put at word
    ``place`` of ``sequence``.  Documents without words take no place and are left out.  Rows
    repeated in the input are packed as often as they occur.
    """
    make_importable(sized.sparkSession)
    shards = -(-sized.count() // SHARD) or 1
    pieces = F.explode(F.sequence(F.lit(0), F.floor((F.col("size") - 1) / capacity).cast("int")))
    rows = (
        sized.where("size > 0")
        .withColumn("shard", F.pmod(F.xxhash64("doc_id", "size", F.monotonically_increasing_id()), F.lit(shards)))
        .select("shard", "doc_id", pieces.alias("piece"), "size", "source", "cluster")
        .withColumn("start", F.col("piece").cast("long") * capacity)
        .withColumn("size", F.least(F.lit(capacity), F.col("size") - F.col("start")).cast("int"))
    )
    full = rows.where(F.col("size") == capacity).select(
        "doc_id", "piece", "start", "size", "source", "cluster", F.concat_ws("-", F.lit("full"), F.monotonically_increasing_id()).alias("sequence"), F.lit(0).alias("place")
    )
    return full.unionByName(rows.where(F.col("size") < capacity).groupBy("shard").applyInPandas(pack_shard(capacity), PACKED))


def pack_texts(documents: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Pack ``documents`` (``doc_id, text, source``) free of near duplicates; equal texts form a cluster.

    Null and empty texts have no words and are left out.
    """
    sized = documents.select("doc_id", "source", F.xxhash64("text").alias("cluster"), word_count(F.col("text")).alias("size"))
    return pack(stored(sized, "sizes"), capacity)


def pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """Place every document of the stored table in a training sequence, near duplicates apart.

    Returns a row per piece: ``doc_id, piece, start, size, source, cluster, sequence, place``.
    """
    documents = read_table(spark, root, "documents").select("doc_id", "source", "text")
    sized = stored(documents.select("doc_id", "source", text_key().alias("key"), word_count(F.col("text")).alias("size")), "sizes")
    classes = duplicate_classes(documents, sized).select(F.col("key").alias("_key"), "root")
    clustered = sized.join(small_side(classes), F.col("key") == F.col("_key"), "left")
    return pack(stored(clustered.select("doc_id", "source", F.coalesce("root", "key").alias("cluster"), "size"), "clustered"))
