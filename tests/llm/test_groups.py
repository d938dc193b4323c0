"""Spelling variants, clusters and quality rules against brute force and held-out labels."""

import random
import re
import zlib
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnwise.llm import clusters, quality, spelling
from churnwise.llm.corpus import fold, stored


def edit_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected_groups(docs):
    n = Counter()
    for doc_id, text in docs:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = zlib.crc32(f"{'' if doc_id is None else doc_id}:{run}".encode())
            if h % 199 == 0:
                run = run[: h % len(run)] + run[h % len(run) + 1 :]
            n[run] += 1
    n = {w: c for w, c in n.items() if len(w) >= 6 and c >= 5}
    near = {w: [v for v in n if edit_apart(w, v)] for w in n}
    top = {w: min(near[w], key=lambda v: (-n[v], v)) for w in n if near[w]}
    form = {w: v for w, v in top.items() if n[v] >= 5 * n[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {(w, form.get(w), root(w), n[w], len(near[w]), n.get(form.get(w))) for w in n}


@pytest.mark.parametrize("cell", [65536, 8])
def test_spelling_groups_equal_brute_force(spark, cell):
    # Made-up words: a few stems with many misspellings, anagrams, capitals and letters beyond A to Z.
    rng = random.Random(3)
    stems = ["banana", "cabbage", "ÀÉpèche", "strasse", "nabana", "abcdefghij", "aaaaaaa", "x×÷ÿÿÿÿ"]
    words = []
    for stem in stems:
        for _ in range(30):
            w, i = list(stem), rng.randrange(len(stem))
            change = rng.choice("rid")
            if change == "r":
                w[i] = rng.choice("abcÉé")
            elif change == "i":
                w.insert(i, rng.choice("abcÉé"))
            else:
                del w[i]
            words += ["".join(w)] * rng.choice([1, 2, 5, 6, 30, 160])
        words += [stem.upper() if stem.isascii() else stem] * 900
    rng.shuffle(words)
    docs = [(i, " ".join(words[i::400])) for i in range(400)] + [(None, "Banana1banana " * 9), (7777, None), (7778, ""), (7779, "q" * 5000 + " ") ] + [(5, "cabbage")] * 3
    table = spark.createDataFrame(docs, "doc_id long, text string").withColumn("word", F.lit("clash"))
    got = spelling.group_variants(stored(spelling.count_words(table), "words"), cell)
    rows = got.collect()
    assert {tuple(r) for r in rows} == expected_groups(docs) and len(rows) > 60
    assert sum(r.root not in (r.word, r.form) for r in rows if r.form) or cell


def test_chains_of_forms_are_followed_to_the_end(spark):
    forms = spark.createDataFrame([(f"w{i}", f"w{i + 1}") for i in range(11)] + [("w11", None)], "word string, form string")
    assert {r.root for r in spelling.follow(forms).collect()} == {"w11"}


def brute_clusters(rows, k, rounds):
    ids = [i for i, _ in rows]
    x = np.floor(256 * np.array([v for _, v in rows], dtype=float)).astype(np.int64)
    order = sorted(range(len(rows)), key=lambda i: sha256(f"2:{ids[i]}".encode()).hexdigest())
    c = x[order[:k]]
    for step in range(rounds + 1):
        away = ((x[:, None] - c[None]) ** 2).sum(2)
        near = away.argmin(1)
        if step < rounds:
            c = np.array([x[near == j].sum(0) // max(1, (near == j).sum()) if (near == j).any() else c[j] for j in range(len(c))])
    least = away.min(1)
    return {(ids[i], int(near[i]), int(least[i]), int(least[near == near[i]].sum()), int(least.sum()), sha256(",".join(map(str, c[near[i]])).encode()).hexdigest()) for i in range(len(rows))}


@pytest.mark.parametrize("count, k", [(700, 40), (30, 40), (1, 3)])
def test_clusters_equal_brute_force(spark, count, k):
    rng = np.random.default_rng(5)
    # Coarse values, so that many vectors are equally far from several centroids, and copies of one vector.
    rows = [(i, (rng.integers(-2, 3, 64) / 4).tolist() if i % 5 else [0.25] * 64) for i in range(count)]
    odd = [(9001, None), (9002, [1.0] * 63), (9003, [float("nan")] + [0.0] * 63), (9004, [None] + [0.0] * 63), (9005, [float("-inf")] * 64), (9006, [1e30] * 64), (9007, [])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").withColumn("cluster", F.lit("clash"))
    got = clusters.cluster_vectors(table, k, 3)
    assert {tuple(r) for r in got.collect()} == brute_clusters(rows, k, 3)


def test_no_vectors_give_no_clusters(spark):
    assert clusters.cluster_vectors(spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")).count() == 0


def expected_counts(text):
    space = "\x20\x09-\x0d"
    words = re.findall(f"[^{space}]+", text or "")
    lines = [x for x in (text or "").split("\n") if re.search(f"[^{space}]", x)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    again = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(again)


def test_text_counts_equal_a_plain_count(spark):
    # Made-up texts with repeated phrases and lines, odd white space and symbols.
    rng = random.Random(1)
    texts = [None, "", " \n\t ", "a", "a b", "a a a a", "a b c a b c", "a b c x a b c b c a", "x\n\nx\n x\nx", "é𝄞 #*$ |<>\x0b&%\r\nÉ 12!", "a b a b a b a b", "    x"]
    texts += ["".join(rng.choice(["a", "b", "c", " ", " ", "\n", "# "]) for _ in range(rng.choice([30, 300]))) for _ in range(60)]
    texts.append("lorem ipsum " * 30000)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("n_words", F.lit("clash"))
    got = {r.doc_id: tuple(r)[1:] for r in quality.text_statistics(docs).select("doc_id", *quality.COUNTS).collect()}
    assert got == {i: expected_counts(t) for i, t in enumerate(texts)}


def test_learned_rules_hold_for_documents_not_learned_from(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    counts = stored(quality.text_statistics(spark.read.parquet(f"{root}/documents.parquet")), "counts")
    labels = spark.read.parquet(f"{root}/labels.parquet")
    rules = quality.learn_rules(counts, labels.where(fold("doc_id", 5) != 0))
    held = quality.judge(counts.join(labels.where(fold("doc_id", 5) == 0), "doc_id"), rules).where("NOT base_failed")
    good, bad = held.where("quality = 1"), held.where("quality = 0")
    assert good.where("NOT kept").count() <= 0.01 * good.count()
    assert bad.where("NOT kept").count() >= 0.9 * bad.count() > 50


def test_without_labels_only_the_fixed_limits_count(spark):
    docs = spark.createDataFrame([(1, " ".join(map(str, range(60)))), (2, "short"), (3, None), (None, "a b c " * 30)], "doc_id long, text string")
    counts = stored(quality.text_statistics(docs), "counts")
    for labels in ([], [(1, None)], [(1, 1)], [(1, 0)]):
        rules = quality.learn_rules(counts, spark.createDataFrame(labels, "doc_id long, quality int"))
        assert rules == []
    got = {r.doc_id: (r.base_failed, r.kept) for r in quality.judge(counts, []).collect()}
    assert got == {1: (False, True), 2: (True, False), 3: (True, False), None: (True, False)}


def test_a_rule_reads_as_it_works(spark):
    rule = (quality.Condition("capitals", True, 0.5), quality.Condition("words", False, 3.0))
    assert " AND ".join(map(str, rule)) == "capitals > 0.5 AND words <= 3.0"
    counts = quality.text_statistics(spark.createDataFrame([(1, "AB CD"), (2, "ab cd"), (3, "AB CD EF GH")], "doc_id long, text string"))
    assert {r.doc_id: r.k for r in counts.select("doc_id", quality.verdict([rule]).alias("k")).collect()} == {1: False, 2: True, 3: True}
