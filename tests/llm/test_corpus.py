"""Operators that compare or arrange documents, against brute force and the laws they keep."""

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from churnwise.llm import components, corpus, fingerprints, mixing, near_duplicates, neighbours, packing

# All texts here are made up for the tests.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, key long"


def frame(spark, texts, sources=("a", "b", None)):
    """Documents with columns whose names the operators use themselves."""
    made = [(i, t, "xx", sources[i % len(sources)], len(t or ""), "r", -i) for i, t in enumerate(texts)]
    return spark.createDataFrame(made, SCHEMA)


def words(rng, n):
    return [f"w{x}" for x in rng.integers(0, 5000, n)]


@pytest.fixture(scope="module")
def texts():
    """Texts with edited copies, a chain of edits, exact copies, and odd ones."""
    rng = np.random.default_rng(11)
    out = [" ".join(words(rng, int(n))) for n in rng.integers(6, 300, 60)]
    for i in range(0, 20):
        own = out[i].split()
        for _ in range(3):
            own = own.copy()
            own[int(rng.integers(len(own)))] = "edited"
            out.append(" ".join(own))
    return out + [out[0]] * 30 + [None, None, "", "  ", "one", "one", "One two", "x " * 40_000]


def similarity(a, b):
    def cut(t):
        w = t.lower().split()
        return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))}

    x, y = cut(a), cut(b)
    return len(x & y) / len(x | y)


def classes_by_hand(texts):
    root = list(range(len(texts)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(texts):
        for j in range(i):
            if (a or "").strip() and (texts[j] or "").strip() and find(i) != find(j) and similarity(a, texts[j]) >= 0.8:
                x, y = sorted((find(i), find(j)))
                root[y] = x
    return [find(i) for i in range(len(texts))]


def test_near_duplicates_match_comparing_all_pairs(spark, texts, scratch):
    documents = frame(spark, texts)
    documents.write.parquet(f"{scratch}/documents.parquet")
    got = {r.doc_id: r.class_id for r in near_duplicates.classify_documents(spark, scratch).collect()}
    want = classes_by_hand(texts)
    assert got == dict(enumerate(want))
    kept = near_duplicates.keep_one(documents)
    assert kept.columns == documents.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(want))
    assert near_duplicates.keep_one(documents.limit(0)).count() == 0


def test_signatures_estimate_probability_jaccard():
    rng = np.random.default_rng(2)
    a = rng.integers(0, 2**63, 300).astype(np.uint64)
    b = np.concatenate([a[:200], rng.integers(0, 2**63, 100).astype(np.uint64)])
    places = near_duplicates.signatures(np.concatenate([a, b]), np.array([300, 300]), 4000)
    assert (places[0] == places[1]).mean() == pytest.approx(200 / 300 / (2 - 200 / 300), abs=0.04)


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 101), (101, 102), (102, 100)]
    got = {r.node: r.root for r in components.components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {100: 100, 101: 100, 102: 100}


def test_short_texts_are_signed_in_few_turns(monkeypatch):
    turns = []

    class Counting:
        def __getattr__(self, name):
            turns.extend([1] if name == "log" else [])
            return getattr(np, name)

    monkeypatch.setattr(near_duplicates, "np", Counting())
    places = near_duplicates.signatures(np.array([7], dtype=np.uint64), np.array([1]), 320)
    assert (places == 7).all() and len(turns) < 50


def test_words_are_counted_between_white_space(spark):
    texts = [None, "", " ", "\n a\x0b\x0c b\r\t", "a", "a  b ", "\xa0a", "\x1ca \x85 b"]
    got = spark.createDataFrame([(t,) for t in texts], "text string").select(corpus.word_count(F.col("text"))).collect()
    assert [n for (n,) in got] == [len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for t in texts]


def test_packing_keeps_words_sizes_and_conflicts(spark, texts):
    packed = packing.pack_texts(frame(spark, texts), 512).toPandas()
    taken = packed.groupby("doc_id")["size"].sum().to_dict()
    assert taken == {i: len(t.split()) for i, t in enumerate(texts) if (t or "").split()}
    for _, own in packed.sort_values("place").groupby("sequence"):
        assert own["size"].sum() <= 512
        assert (own["place"].to_numpy() == np.concatenate([[0], own["size"].cumsum()[:-1]])).all()
        assert own["cluster"].is_unique


def test_one_source_fills_its_sequences(spark):
    rng = np.random.default_rng(8)
    packed = packing.pack_texts(frame(spark, [" ".join(words(rng, 50)) for _ in range(200)], sources="a"), 512)
    assert packed.select("sequence").distinct().count() == 20


def test_stored_near_duplicates_are_packed_apart(spark, scratch):
    rng = np.random.default_rng(21)
    text, *others = (" ".join(words(rng, 100)) for _ in range(5))
    copies = [text, text.upper(), text.replace(" ", "  ", 1), f"{text} more"]
    frame(spark, copies + others, sources="abcdefgh").write.parquet(f"{scratch}/documents.parquet")
    packed = {r.doc_id: r for r in packing.pack_documents(spark, scratch).collect()}
    assert len({packed[i].cluster for i in range(4)}) == 1 and len({r.cluster for r in packed.values()}) == 5
    assert len({packed[i].sequence for i in range(4)}) == 4


def test_best_fit_takes_the_tightest_compatible_bin():
    rng = np.random.default_rng(4)
    items = sorted(((int(s), int(a), int(c)) for s, a, c in zip(rng.integers(1, 60, 400), rng.integers(0, 3, 400), rng.integers(0, 40, 400), strict=True)), key=lambda x: (-x[0], x))
    bins, _ = packing.best_fit(items, 100)
    left, held = [], []
    for (size, source, cluster), b in zip(items, bins, strict=True):
        open_ = [k for k, own in enumerate(held) if left[k] >= size and cluster not in own[1]]
        fits = [left[k] for k in open_ if held[k][0][source] < packing.PER_SOURCE] or [left[k] for k in open_]
        if b == len(left):
            assert not fits
            left.append(100)
            held.append((Counter(), set()))
        else:
            assert left[b] == min(fits)
        left[b] -= size
        held[b][0][source] += 1
        held[b][1].add(cluster)


def targets_by_hand(sizes, most=3):
    names = sorted((s for s in sizes if s is not None), key=str.encode) + [None] * (None in sizes)
    weight = {s: mixing.WEIGHTS[i % 3] for i, s in enumerate(names)}
    fixed, total = {}, sum(sizes.values())
    while True:
        free = [s for s in names if s not in fixed]
        share = (total - sum(fixed.values())) / max(1, sum(weight[s] for s in free))
        over = [s for s in free if weight[s] * share > most * sizes[s]]
        if not over:
            return fixed | {s: weight[s] * share for s in free}
        fixed |= {s: most * sizes[s] for s in over}


@pytest.mark.parametrize("sizes", [{"a": 10, "b": 900, "é": 5, "z": 400, None: 300}, {"a": 7}, {"a": 0, "b": 0}, {"a": 1, "b": 1000, "c": 1, "d": 1}])
def test_source_targets_share_what_small_sources_leave(spark, sizes):
    made = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    got = {r.source: r.target for r in mixing.source_targets(made).collect()}
    want = targets_by_hand(sizes)
    if sum(sizes.values()):
        assert got == pytest.approx(want)


def test_mixing_meets_targets_and_repeats_itself(spark, scratch):
    rng = np.random.default_rng(8)
    texts = [" ".join(words(rng, int(n))) for n in rng.integers(1, 60, 900)] + [None, ""]
    documents = frame(spark, texts, ("a", "b", "c", "c", "c", "c", None))
    documents.write.parquet(f"{scratch}/documents.parquet")
    rows = mixing.mix_sizes(spark, scratch).collect()
    taken, target = defaultdict(int), {}
    for r in rows:
        assert r.taken <= 3 * r.size
        taken[r.target, r.source_size] += r.taken
        target[r.target, r.source_size] = r.target
    assert all(taken[k] == pytest.approx(t, rel=0.03) for k, t in target.items())
    mixed = Counter(r.doc_id for r in mixing.mix(spark.read.parquet(f"{scratch}/documents.parquet")).collect())
    assert {r.doc_id: r.taken for r in rows if r.size} == {r.doc_id: mixed[r.doc_id] * r.size for r in rows if r.size}


def test_fingerprints_ignore_order_and_add_up(spark):
    texts = ["One. Two. Three.\nFour", "Four\nThree. One. Two.", "One. Two.", "Three.\nFour", "One. Two. Three.", "", None]
    made = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("parts", fingerprints.parts(F.col("text")))
    prints = fingerprints.fingerprint(made, ["doc_id"])
    p = {r.doc_id: r.lanes for r in prints.collect()}
    assert p[0] != p[4] and p[5] == p[6]
    a, b, c = (prints.where(f"doc_id = {i}").select(F.col("lanes").alias(n)) for i, n in ((2, "a"), (3, "b"), (0, "c")))
    row = a.join(b).join(c).select(fingerprints.plus(F.col("a"), F.col("b")).alias("sum"), fingerprints.plus(F.col("c"), F.col("a"), -1).alias("less")).first()
    assert row["sum"] == p[0] == p[1] and row["less"] == p[3]


def test_edited_texts_take_from_the_next_document(spark, scratch):
    texts = ["First line here. And more.\nLast", "é😀" * 9, "", "tail text that is long enough to give", None, "x", "abcdefgh"]
    made = frame(spark, texts)
    made.unionByName(made.where("doc_id = 1")).write.parquet(f"{scratch}/documents.parquet")
    got = fingerprints.fingerprint_documents(spark, scratch).collect()
    assert len(got) == len(texts) + 1
    for r in got:
        own, after = texts[r.doc_id] or "", texts[(r.doc_id + 1) % len(texts)] or ""
        cut = len(own) // 4
        assert r.n_chars == len(own)
        assert r.edited_sha256 == hashlib.sha256((own[: len(own) - cut] + after[:cut]).encode()).hexdigest()
        assert 0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1


def test_neighbours_find_most_of_the_true_ones(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD", 700)
    rng = np.random.default_rng(9)
    vectors = rng.normal(size=(2000, 24)) * rng.uniform(0.5, 2, (2000, 1))
    odd = [(5000, None), (5020, [0.0] * 24), (5040, [float("nan")] * 24), (5060, [None] * 24), (None, [1.0] * 24)]
    made = [(i, v.tolist()) for i, v in enumerate(vectors)] + odd + [(40, vectors[40].tolist())]
    rows = neighbours.nearest(spark.createDataFrame(made, "vec_id long, embedding array<double>"), "vec_id % 20 = 0").collect()
    found = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.query_id, r.rank)):
        assert r.score == pytest.approx(float(vectors[r.query_id] @ vectors[r.vec_id]), rel=1e-12)
        found[r.query_id].append(r.vec_id)
    assert set(found) == set(range(0, 2000, 20)) and len(found[40]) == 40 and found[40].count(40) == 2
    hits = 0
    for q in found.keys() - {40}:
        scores = vectors @ vectors[q]
        scores[q] = -np.inf
        hits += len(set(found[q]) & set(np.argsort(-scores)[:20].tolist()))
    assert hits / 20 / (len(found) - 1) > 0.9


def test_only_vectors_of_equal_length_are_neighbours(spark):
    made = [(0, [1.0, 2.0]), (1, [3.0, 1.0]), (2, [1.0, 1.0, 1.0]), (3, [2.0, 0.0, 1.0]), (4, [9.0]), (5, [])]
    rows = neighbours.nearest(spark.createDataFrame(made, "vec_id long, embedding array<double>"), "true").collect()
    assert {(r.query_id, r.rank, r.vec_id, r.score) for r in rows} == {(0, 1, 1, 5.0), (1, 1, 0, 5.0), (2, 1, 3, 3.0), (3, 1, 2, 3.0)}


def test_many_equal_vectors_do_not_hide_others(spark):
    rng = np.random.default_rng(12)
    vectors = rng.normal(size=(1500, 8))
    copies = rng.permutation(1500)[:700]
    vectors[copies] = 2 * vectors[copies[0]]
    made = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>").repartition(5)
    found = defaultdict(list)
    for r in sorted(neighbours.nearest(made, "vec_id % 10 = 0").collect(), key=lambda r: (r.query_id, r.rank)):
        found[r.query_id].append(r.vec_id)
    copies = sorted(copies.tolist())
    hits = []
    for q in range(0, 1500, 10):
        if q in copies:
            assert found[q] == [i for i in copies if i != q][:20]
        else:
            scores = [(-round(float(vectors[i] @ vectors[q]), 9), i) for i in range(1500) if i != q]
            hits.append(len(set(found[q]) & {i for _, i in sorted(scores)[:20]}))
    assert np.mean(hits) / 20 > 0.9


def test_few_vectors(spark):
    two = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 1.0])], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in neighbours.nearest(two, "vec_id = 0").collect()] == [(0, 1, 1, 0.0)]
    assert neighbours.nearest(two.limit(0), "vec_id = 0").count() == 0


def test_pipeline_runs_over_stored_tables(spark, small):
    packed = corpus_pipeline.run(spark, small)
    assert packed.groupBy("sequence").agg(F.sum("size").alias("n")).where(f"n > {packing.CAPACITY}").count() == 0
    assert packed.count() > 100
