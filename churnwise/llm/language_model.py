"""Score texts with an n-gram language model kept as Elias-Fano tries.

Counts come from the whole training part of the corpus, yet no machine holds the whole model.
Documents are cut into blocks of a few million characters, each block asks for the counts of its own
n-grams, and the answers are built into a small trie for that block:

1. Every block sends its distinct n-grams, as hashes with their local training counts, to
   shards by hash.  A shard adds up the counts and answers each block.  The more shards there
   are, the more blocks send their n-grams in common rows, so that rows grow like the corpus.
2. A block builds a trie from the answers.  A level holds, per context, the words seen after
   it.  A word number is stored plus its context's offset, so a level is one growing sequence,
   kept in Elias-Fano form next to quantised log-probabilities; the pointers from contexts to
   their ranges grow too and are kept the same way.  Levels lie in a memory-mapped file.
3. A text's tokens are looked up by successor search within the range of their context.

Probabilities are smoothed by interpolation: the estimate of a context adds ``prior`` words
spread by the shorter context's estimate, down to counts plus 0.1.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import make_importable
from .corpus import fold, read_table, stored

#: Characters of a block, the texts whose n-grams are counted together.  A longer text is not divided.
ROOM = 1 << 21
#: Rows that a block adds for each level, as long as a batch of blocks has room.
ROWS = 64
#: Blocks of the longest batch, whose texts and n-grams have to fit into a task's memory.
LONG = 8
#: Weight of the shorter context's estimate, in words.
PRIOR = 20.0
ADDED = 0.1
#: Steps of a quantised log-probability, from 0 down to ``-LOWEST``.
STEPS, LOWEST = 65535, 16.0
MIX = np.uint64(0x9E3779B97F4A7C15)
#: N-grams of several words are told apart by the top 48 bits of their hash, which saves a quarter of
#: what blocks send.  Of 10**12 distinct ones, about 1 in 300 then shares its count with another.
TOP_BITS = np.uint64(2**64 - 2**16)


class EliasFano:
    """A growing sequence of numbers: low bits side by side, high bits as gaps in a bit map."""

    def __init__(self, values: np.ndarray, file):
        self.n = len(values)
        top = int(values[-1]) + 1 if self.n else 1
        self.low_bits = max(0, (top // max(1, self.n)).bit_length() - 1)
        high = (values >> self.low_bits).astype(np.int64)
        bits = np.zeros((self.n + (int(high[-1]) if self.n else 0) + 2 + 63) // 64 * 64, dtype=np.uint8)
        bits[high + np.arange(self.n)] = 1
        self.high = mapped(np.packbits(bits, bitorder="little").view(np.uint64), file)
        self.ones = mapped(np.concatenate([[0], np.cumsum(np.bitwise_count(self.high), dtype=np.int64)]), file)
        self.zeros = 64 * np.arange(len(self.ones)) - self.ones
        width = np.uint16 if self.low_bits <= 16 else np.uint32 if self.low_bits <= 32 else np.uint64
        self.low = mapped((values & ((1 << self.low_bits) - 1)).astype(width), file)

    def _select(self, rank: np.ndarray, zeros: bool) -> np.ndarray:
        """Place of the ``rank``-th bit of a kind, from 0."""
        if 8 * len(rank) > self.n:
            # For many places at once, reading the bit map through beats a search for each.
            bits = np.unpackbits(self.high.view(np.uint8), bitorder="little")
            return np.flatnonzero(bits == 0 if zeros else bits)[rank]
        before = self.zeros if zeros else self.ones
        word = np.minimum(np.searchsorted(before, rank, side="right") - 1, len(self.high) - 1)
        bits, left = self.high[word], rank - before[word]
        bits = ~bits if zeros else bits
        place = np.zeros(len(rank), dtype=np.int64)
        for width in (32, 16, 8, 4, 2, 1):
            part = np.bitwise_count(bits & np.uint64((1 << width) - 1)).astype(np.int64)
            skip = left >= part
            left = left - part * skip
            bits = np.where(skip, bits >> np.uint64(width), bits)
            place += width * skip
        return 64 * word + place

    def get(self, at: np.ndarray) -> np.ndarray:
        return (self._select(at, zeros=False) - at << self.low_bits) + self.low[at].astype(np.int64)

    def find(self, values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Where each value stands between ``start`` and ``end``, or -1: a search for its successor."""
        found = np.full(len(values), -1, dtype=np.int64)
        high, low = values >> self.low_bits, values & ((1 << self.low_bits) - 1)
        todo = np.flatnonzero((start < end) & (high <= int(self.zeros[-1]) - 1))
        h = high[todo]
        left = np.where(h > 0, self._select(np.maximum(h - 1, 0), zeros=True) - (h - 1), 0)
        right = self._select(h, zeros=True) - h
        left, right = np.maximum(left, start[todo]), np.minimum(right, end[todo])
        while len(todo):
            keep = left < right
            todo, left, right = todo[keep], left[keep], right[keep]
            middle = (left + right) // 2
            here = self.low[middle].astype(np.int64)
            hit = here == low[todo]
            found[todo[hit]] = middle[hit]
            smaller = here < low[todo]
            left, right = np.where(smaller, middle + 1, left), np.where(smaller, right, middle)
            todo, left, right = todo[~hit], left[~hit], right[~hit]
        return found


def mapped(values: np.ndarray, file) -> np.ndarray:
    """Append an array to a temporary file and map it into memory."""
    if not values.size:
        return values
    at = file.seek(0, 2)
    at += -at % 8
    file.seek(at)
    file.write(np.ascontiguousarray(values).data)
    file.flush()
    return np.memmap(file, dtype=values.dtype, mode="r", offset=at, shape=values.shape)


class Tokens:
    """The tokens of some texts as numbers, and the distinct n-grams up to an order.

    ``words`` are numbered by their hash.  ``grams[k]`` gives, per n-gram of ``k + 1`` tokens,
    the number of its context in level ``k - 1``, its last word and its hash; ``ids[k]`` is
    the n-gram that ends at each token, or -1 where the text has too few tokens before it.
    """

    def __init__(self, texts: pa.Array, order: int):
        words = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts.cast(pa.large_string()), "")))
        flat, of = words.flatten(), pc.list_parent_indices(words)
        real = pc.not_equal(flat, "")
        flat, of = flat.filter(real), np.asarray(of.filter(real), dtype=np.int64)
        self.sizes = np.bincount(of, minlength=len(texts)) + 1
        self.ends = np.cumsum(self.sizes) - 1
        coded = flat.dictionary_encode()
        hashes = np.append(pd.util.hash_array(coded.dictionary.to_numpy(zero_copy_only=False), categorize=False), MIX)
        self.word_hashes, number = np.unique(hashes, return_inverse=True)
        ids = np.full(int(self.sizes.sum()), number[-1], dtype=np.int64)
        inside = np.ones(len(ids), dtype=bool)
        inside[self.ends] = False
        ids[inside] = number[np.asarray(coded.indices)] if len(flat) else []
        self.ids = [ids]
        self.grams = [(np.zeros(len(self.word_hashes), dtype=np.int64), np.arange(len(self.word_hashes)), self.word_hashes)]
        since = np.arange(len(ids)) - np.repeat(self.ends - self.sizes + 1, self.sizes)
        v = len(self.word_hashes)
        for k in range(1, order):
            longer = np.full(len(ids), -1, dtype=np.int64)
            reach = np.flatnonzero(since >= k)
            pairs, number = np.unique(self.ids[-1][reach - 1] * v + ids[reach], return_inverse=True)
            longer[reach] = number
            context, word = pairs // v, pairs % v
            mixed = (self.grams[-1][2][context] ^ (self.grams[-1][2][context] >> np.uint64(29))) * MIX + self.word_hashes[word]
            self.ids.append(longer)
            self.grams.append((context, word, (mixed ^ (mixed >> np.uint64(32))) & TOP_BITS))

    def counts(self, level: int, training: np.ndarray) -> np.ndarray:
        """How often each n-gram of a level occurs in the training texts."""
        ids = self.ids[level][np.repeat(training, self.sizes)]
        return np.bincount(ids[ids >= 0], minlength=len(self.grams[level][2]))


def pack(values: np.ndarray) -> bytes:
    """Numbers byte by byte in planes, which compress well where the high bytes are alike."""
    return values.view(np.uint8).reshape(len(values), -1).T.tobytes()


def unpack(data: bytes, dtype: type) -> np.ndarray:
    width = np.dtype(dtype).itemsize
    return np.ascontiguousarray(np.frombuffer(data, dtype=np.uint8).reshape(width, -1).T).view(dtype).ravel()


class Trie:
    """The n-grams of a block with their corpus counts turned into quantised log-probabilities."""

    def __init__(self, tokens: Tokens, counts: list[np.ndarray], all_tokens: int, all_words: int):
        self.file = tempfile.TemporaryFile()
        self.words = len(tokens.word_hashes)
        shorter = (counts[0] + ADDED) / (all_tokens + ADDED * (all_words + 1))
        self.levels = [(None, None, mapped(quantise(shorter), self.file))]
        for k in range(1, len(counts)):
            context, word, _ = tokens.grams[k]
            suffix = word if k == 1 else self.suffixes(tokens, k)
            p = (counts[k] + PRIOR * shorter[suffix]) / (counts[k - 1][context] + PRIOR)
            starts = np.searchsorted(context, np.arange(len(counts[k - 1]) + 1))
            self.levels.append((EliasFano(starts, self.file), EliasFano(context * self.words + word, self.file), mapped(quantise(p), self.file)))
            shorter = p

    @staticmethod
    def suffixes(tokens: Tokens, k: int) -> np.ndarray:
        """For each n-gram of a level, the n-gram without its first word."""
        out = np.zeros(len(tokens.grams[k][2]), dtype=np.int64)
        whole = tokens.ids[k] >= 0
        out[tokens.ids[k][whole]] = tokens.ids[k - 1][whole]
        return out

    def log_probabilities(self, tokens: Tokens) -> np.ndarray:
        """Of each token, after as many tokens before it as the order allows."""
        found = np.arange(self.words)
        out = restore(self.levels[0][2])[tokens.ids[0]]
        for k, (pointers, level, logs) in enumerate(self.levels[1:], 1):
            # Each distinct n-gram is searched for once, within the range of its context.
            context, word, _ = tokens.grams[k]
            context = found[context]
            found = level.find(context * self.words + word, pointers.get(context), pointers.get(context + 1))
            at = np.flatnonzero(tokens.ids[k] >= 0)
            out[at] = restore(logs[found])[tokens.ids[k][at]]
        return out


def quantise(p: np.ndarray) -> np.ndarray:
    return np.rint(np.minimum(-np.log10(p), LOWEST) * (STEPS / LOWEST)).astype(np.uint16)


def restore(steps: np.ndarray) -> np.ndarray:
    return steps * (-LOWEST / STEPS)


def numbered(batches: Iterator[pa.RecordBatch], room: int) -> Iterator[tuple[np.ndarray, pa.RecordBatch]]:
    """The block of each text of a partition: one ends after every ``room`` characters.

    ``row`` counts texts from a start of its own in each partition, and blocks are counted from there too.
    """
    chars = 0
    for batch in batches:
        if len(batch):
            ends = chars + np.cumsum(np.asarray(pc.fill_null(pc.utf8_length(batch["text"]), 0), dtype=np.int64) + 1)
            chars = int(ends[-1])
            yield (batch["row"][0].as_py() >> 33 << 33) + (ends - 1) // room, batch


def number(room: int):
    """Texts with the number of their block."""

    def with_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for blocks, batch in numbered(batches, room):
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in ("doc_id", "text", "held_out")), pa.array(blocks)], ["doc_id", "text", "held_out", "block"])

    return with_blocks


def ask(order: int, shards: int, together: int, room: int):
    """Per batch of blocks, the distinct n-grams of each block for each shard."""

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.Table]]:
        held: list[pa.RecordBatch] = []
        last = None
        for blocks, batch in numbered(batches, room):
            cuts = [0, *(np.flatnonzero(np.diff(blocks)) + 1).tolist(), len(blocks)]
            for a, b in zip(cuts, cuts[1:], strict=False):
                if held and last != blocks[a]:
                    yield last, pa.Table.from_batches(held)
                    held = []
                last = int(blocks[a])
                held.append(batch.slice(a, b - a))
        if held:
            yield last, pa.Table.from_batches(held)

    def rows(batch: int, waiting: dict) -> Iterator[pa.RecordBatch]:
        for level in range(order):
            sent = [(batch, s, level, *map(list, zip(*parts, strict=True))) for (k, s), parts in waiting.items() if k == level]
            yield pa.RecordBatch.from_pylist([dict(zip(ASKED.names, row, strict=True)) for row in sent], schema=ASKED)

    def asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[tuple[int, int], list[tuple[int, bytes, bytes]]] = {}
        last = None
        for block, table in whole(batches):
            if waiting and last != block // together:
                yield from rows(last, waiting)
                waiting = {}
            last = block // together
            tokens = Tokens(table["text"].combine_chunks(), order)
            training = ~np.asarray(table["held_out"])
            for level, (_, _, hashes) in enumerate(tokens.grams):
                order_of = np.argsort(hashes)
                sent, counts = hashes[order_of], tokens.counts(level, training)[order_of].astype(np.uint32)
                cuts = np.searchsorted(sent, shard_starts(shards)).tolist() + [len(sent)]
                for s, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
                    if a < b:
                        waiting.setdefault((level, s), []).append((block, pack(np.diff(sent[a:b], prepend=np.uint64(0))), pack(counts[a:b])))
        if waiting:
            yield from rows(last, waiting)

    return asked


ASKED = pa.schema(
    [("batch", pa.int64()), ("shard", pa.int32()), ("level", pa.int32()), ("blocks", pa.list_(pa.int64())), ("hashes", pa.list_(pa.binary())), ("counts", pa.list_(pa.binary()))]
)
ASKED_DDL = "batch long, shard int, level int, blocks array<long>, hashes array<binary>, counts array<binary>"
ANSWERED_DDL = "batch long, shard int, level int, blocks array<long>, counts array<binary>, tokens long, words long"


def shard_starts(shards: int) -> np.ndarray:
    return np.array([(s << 64) // shards for s in range(shards)], dtype=np.uint64)


def answer(group: pd.DataFrame) -> pd.DataFrame:
    """Add up the counts of one level of one shard and answer every block in the order it asked."""
    asked = [np.cumsum(unpack(h, np.uint64), dtype=np.uint64) for row in group["hashes"] for h in row]
    known, place = np.unique(np.concatenate(asked), return_inverse=True)
    own = np.concatenate([unpack(c, np.uint32) for row in group["counts"] for c in row])
    total = np.bincount(place, weights=own, minlength=len(known)).astype(np.int64)
    answers = iter(np.split(place, np.cumsum([len(a) for a in asked])[:-1]))
    out = group[["batch", "shard", "level", "blocks"]].copy()
    out["counts"] = [[pack(total[next(answers)]) for _ in row] for row in group["hashes"]]
    out["tokens"], out["words"] = 0, 0
    if len(out) and out["level"].iloc[0] == 0:
        first = out.index[0]
        out.loc[first, "tokens"], out.loc[first, "words"] = int(total.sum()), int((total > 0).sum())
    return out


SCORED_DDL = "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"


def scorer(order: int, all_tokens: int, all_words: int):
    def scored(texts: pa.Table, answers: pa.Table) -> pa.Table:
        answers = answers.combine_chunks()
        row = pc.list_parent_indices(answers["blocks"])
        flat = pa.table({c: answers[c].take(row) for c in ("level", "shard")} | {c: pc.list_flatten(answers[c]) for c in ("blocks", "counts")})
        parts = []
        for b in np.unique(np.asarray(texts["block"])).tolist():
            own = flat.filter(pc.equal(flat["blocks"], b)).to_pandas().sort_values(["level", "shard"])
            parts.append(score_block(texts.filter(pc.equal(texts["block"], b)), own))
        return pa.concat_tables(parts)

    def score_block(texts: pa.Table, answers: pd.DataFrame) -> pa.Table:
        tokens = Tokens(texts["text"].combine_chunks(), order)
        counts = []
        for level, (_, _, hashes) in enumerate(tokens.grams):
            got = [unpack(c, np.int64) for c in answers.loc[answers["level"] == level, "counts"]]
            total = np.zeros(len(hashes), dtype=np.int64)
            total[np.argsort(hashes)] = np.concatenate(got) if got else []
            counts.append(total)
        known = counts[0][tokens.ids[0]]
        base = np.log10((known + ADDED) / (all_tokens + ADDED * (all_words + 1)))
        model = Trie(tokens, counts, all_tokens, all_words).log_probabilities(tokens)
        starts = tokens.ends - tokens.sizes + 1

        def per_text(values: np.ndarray) -> np.ndarray:
            return np.add.reduceat(values, starts)

        return pa.table(
            {
                "doc_id": texts["doc_id"],
                "held_out": texts["held_out"],
                "n_tokens": tokens.sizes,
                "n_known": per_text((known > 0).astype(np.int64)),
                "base_score": per_text(base),
                "score": per_text(model),
            }
        )

    return scored


def score_texts(documents: DataFrame, order: int = 3) -> DataFrame:
    """Score ``documents`` (``doc_id, text, held_out``), learning from the rows not held out.

    Each word is scored after up to ``order - 1`` words before it.
    A text is its lower-cased words and one end token; a null text has only the end.  Rows are
    told apart by where they are stored, so ``documents`` must come from a stored table that
    gives the same rows in the same order when it is read again.
    """
    spark = documents.sparkSession
    make_importable(spark)
    size = documents.agg(F.count("*").alias("rows"), F.sum(F.length("text")).alias("chars")).first()
    chars = max(size.chars or 0, size.rows, 1)
    shards = -(-chars // (4 * ROOM))
    together = min(LONG, -(-shards // ROWS))
    rows = documents.select("doc_id", "text", "held_out", F.monotonically_increasing_id().alias("row"))
    asked = rows.select("text", "held_out", "row").mapInArrow(ask(order, shards, together, ROOM), ASKED_DDL)
    answers = stored(asked.groupBy("shard", "level").applyInPandas(answer, ANSWERED_DDL), "counts")
    total = answers.agg(F.sum("tokens").alias("tokens"), F.sum("words").alias("words")).first()
    all_tokens, all_words = total.tokens or 0, total.words or 0
    texts = rows.mapInArrow(number(ROOM), "doc_id long, text string, held_out boolean, block long")
    batches = texts.withColumn("batch", F.expr(f"block div {together}")).groupBy("batch").cogroup(answers.groupBy("batch"))
    return batches.applyInArrow(scorer(order, all_tokens, all_words), SCORED_DDL).withColumn("train_tokens", F.lit(all_tokens).cast("long"))


def score_documents(spark: SparkSession, root: str) -> DataFrame:
    """Log10 probability of every document under a three-word model of nine documents in ten.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``, where
    ``base_score`` is that of single words.
    """
    documents = read_table(spark, root, "documents").select("doc_id", "text", (fold("doc_id", 10) == 0).alias("held_out"))
    return score_texts(documents).select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
