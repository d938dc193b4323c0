"""Operators that look at one text at a time, against plain Python versions of the same rules."""

import time
import hashlib
import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from churnwise.llm import language, language_model, licenses, personal_data, toxicity

# All texts here are made up for the tests, the personal data in them too.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def rows(*texts):
    return [(i, t, None, "a", None) for i, t in enumerate(texts)]


# ---- toxicity


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_automaton_accepts_what_is_one_edit_away():
    terms = ["grobble", "snarkle", "fimp"]
    lexicon = toxicity.Lexicon({t + toxicity.END: 1.0 for t in terms}, {"grobble$", "snarkle$"})
    words = ["grobble", "groble", "grobbles", "xgrobble", "grabble", "snarkel", "snarkl", "fimp", "fump", "", "other"]
    for word in words:
        want = min((d for t in terms if (d := distance(word, t)) <= (1 if t != "fimp" else 0)), default=2)
        assert lexicon.match(word)[0] == want, word


def test_quotes_count_less_than_abuse():
    lexicon = toxicity.Lexicon({"grobble$": 2.0}, {"grobble$"})
    plain, hits, quoted, _ = toxicity.evidence("you grobble, go away", lexicon)
    assert (hits, quoted) == (1, 0) and plain[0] == 2.0
    told, hits, quoted, _ = toxicity.evidence('they wrote "you grobble" on the wall', lexicon)
    assert (hits, quoted) == (1, 1) and told[0] == 0 and told[1] == 2.0
    assert toxicity.evidence(None, lexicon)[1] == 0


def test_toxic_texts_are_told_from_clean_ones(spark):
    filler = ["tree", "river", "stone", "cloud", "field", "house", "light", "road", "bread", "glass"]
    texts = [" ".join(filler[(i * k + k * k) % 10] for k in range(12)) for i in range(1, 241)]
    texts = [t.replace("stone", "grobble") + " grobble" if i % 4 == 0 else t for i, t in enumerate(texts)]
    documents = spark.createDataFrame(rows(*texts, None, "", "grobble " * 5000), SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)] + [(None, 1), (3, None)], "doc_id long, toxic int")
    kept = {r.doc_id for r in toxicity.keep_clean(documents, labels).collect()}
    assert kept == {i for i in range(240) if i % 4} | {240, 241}
    assert toxicity.keep_clean(documents, labels.limit(0)).count() == 243


# ---- licenses


@pytest.mark.parametrize(
    "text, n_base, first, last, base, labels",
    [
        (None, 0, None, None, "", ""),
        ("", 0, None, None, "", ""),
        ("Under the MIT License. Again: mit-license", 2, 2, 5, "mit", "mit"),
        ("Apache License, Version 2.0 applies", 1, 0, 0, "apache", "apache,apache-2.0"),
        ("licensed cc by cc by", 2, 1, 3, "cc-by", "cc-by"),
        ("GNU Lesser General Public License v2.1", 0, None, None, "", "lgpl-2.1"),
        ("summit licensee apachelicense", 0, None, None, "", ""),
    ],
)
def test_license_rules(text, n_base, first, last, base, labels):
    found = licenses.scan(text)
    assert found[1:6] == (n_base, first, last, base, labels)
    assert 0 <= found[6] <= 1


@pytest.mark.parametrize(
    ("text", "label"),
    [("GPLv3", "gpl-3.0"), ("GNU GPLv2+", "gpl-2.0"), ("LGPLv2.1", "lgpl-2.1"), ("AGPLv3", "agpl-3.0"), ("MPLv2.0", "mpl-2.0"), ("GPL3", "gpl-3.0"), ("GPL v3", "gpl-3.0")],
)
def test_versions_may_follow_short_names_at_once(text, label):
    assert licenses.scan(f"Released under {text}.")[5] == label


def test_every_license_name_is_found_by_itself():
    phrases = [(pattern.replace(".{1,80}?", "acme"), label) for _, pattern, label in licenses.GRANTS]
    for family, (_, names, versions) in licenses.FAMILIES.items():
        phrases += [(name, family.strip()) for name in names if name not in licenses.ONLY_WITH_VERSION]
        phrases += [(f"{name} {version}", f"{family.strip()}-{version}") for name in names for version in versions]
    for phrase, label in phrases:
        assert label in licenses.scan(phrase.replace("[cs]", "s"))[5].split(","), phrase


@pytest.mark.parametrize(
    ("text", "labels"),
    [
        ("EPL-2.0", "epl-2.0"), ("EUPL-1.2", "eupl-1.2"), ("CDDL-1.0", "cddl-1.0"), ("OFL-1.1", "ofl-1.1"), ("BSL-1.0", "bsl-1.0"),
        ("SPDX-License-Identifier: MIT", "mit"), ("SPDX-License-Identifier: ISC", "isc"), ("GNU Affero GPL v3", "agpl-3.0"),
        ("Creative Commons Attribution-Share Alike 3.0", "cc-by-sa-3.0"), ("the EPL table", ""),
    ],
)
def test_identifiers_and_spellings(text, labels):
    assert licenses.scan(f"Under {text}.")[5] == labels


def test_license_words_are_counted(spark):
    texts = [None, "", "a b-c é1", "  x\ty\nz  "]
    got = spark.createDataFrame(rows(*texts), SCHEMA).select("doc_id", licenses.licenses(F.col("text")).alias("f")).orderBy("doc_id").collect()
    want = [len(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower())) for t in texts]
    assert [r.f.n_words for r in got] == want


# ---- language


def test_languages_are_learned_from_bytes():
    rng = np.random.default_rng(3)
    parts = {"xa": ["the", "ing", "ow", "and"], "xb": ["ß", "ung", "sch", "ein"], "xc": ["ção", "ão", "lh", "que"]}
    texts = [(" ".join("".join(rng.choice(p, 2)) for _ in range(60)), lang) for lang, p in parts.items() for _ in range(60)]
    net = language.train(texts[::2])
    found = language.predict([t for t, _ in texts[1::2]], net)
    assert np.mean([f[0] == lang for f, (_, lang) in zip(found, texts[1::2], strict=True)]) > 0.95
    assert language.predict([None, "", "12 !?", "the ing " * 20_000], net)[:3] == [("und", 0.0)] * 3


# ---- language model


def test_elias_fano_gives_back_its_numbers(tmp_path):
    rng = np.random.default_rng(5)
    for top, n in ((10, 200), (10**6, 3000), (2**40, 500), (1, 1)):
        values = np.sort(rng.integers(0, top, n))
        with (tmp_path / f"{top}").open("w+b") as file:
            coded = language_model.EliasFano(values, file)
            assert (coded.get(np.arange(n)) == values).all()
            asked = np.concatenate([values, rng.integers(0, 2 * top, n)])
            at = coded.find(asked, np.zeros(2 * n, dtype=int), np.full(2 * n, n))
            assert ((at >= 0) == np.isin(asked, values)).all()
            assert (values[at[at >= 0]] == asked[at >= 0]).all()


@pytest.mark.parametrize("order", [2, 3])
def test_model_matches_counting_by_hand(spark, scratch, order, monkeypatch):
    monkeypatch.setattr(language_model, "ROOM", 12)
    monkeypatch.setattr(language_model, "LONG", 2)
    texts = ["a b a b c", "A  b\tc", None, "", "b a b a", "d a b", "a b c d e", " e ", "a b c", "q r"]
    held = [i % 4 == 3 for i in range(len(texts))]
    made = spark.createDataFrame([(i, t, h) for i, (t, h) in enumerate(zip(texts, held, strict=True))], "doc_id long, text string, held_out boolean")
    made.coalesce(2).write.parquet(f"{scratch}/texts")
    got = {r.doc_id: r for r in language_model.score_texts(spark.read.parquet(f"{scratch}/texts"), order).collect()}
    tokens = [[*re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()), "</s>"] for t in texts]
    counts = Counter(tuple(t[i : i + k]) for t, h in zip(tokens, held, strict=True) if not h for k in range(1, order + 1) for i in range(len(t) - k + 1))
    total, words = sum(n for g, n in counts.items() if len(g) == 1), sum(len(g) == 1 for g in counts)

    def p(gram):
        if len(gram) == 1:
            return (counts[gram] + 0.1) / (total + 0.1 * (words + 1))
        return (counts[gram] + language_model.PRIOR * p(gram[1:])) / (counts[gram[:-1]] + language_model.PRIOR)

    for i, own in enumerate(tokens):
        base = sum(math.log10(p((t,))) for t in own)
        score = sum(math.log10(p(tuple(own[max(0, k - order + 1) : k + 1]))) for k in range(len(own)))
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(own), sum(counts[(t,)] > 0 for t in own), total)
        assert got[i].base_score == pytest.approx(base, abs=1e-9)
        assert got[i].score == pytest.approx(score, abs=2e-4 * len(own))


def test_rows_sent_for_counts_grow_like_the_corpus(spark, scratch, monkeypatch):
    monkeypatch.setattr(language_model, "ROOM", 800)
    monkeypatch.setattr(language_model, "ROWS", 3, raising=False)
    sent, scores, keep = [], [], language_model.stored
    monkeypatch.setattr(language_model, "stored", lambda df, name: [out := keep(df, name), sent.append(out.count())][0])
    for n in (2, 8):
        # One text in ten is long.
        texts = [" ".join(f"w{(i * k * k) % 97}" for k in range(200 if i % 10 == 0 else 5)) for i in range(1, 50 * n + 1)]
        made = spark.createDataFrame([(i, t, False) for i, t in enumerate(texts)], "doc_id long, text string, held_out boolean")
        made.coalesce(1).write.parquet(f"{scratch}/{n}")
        scores.append({r.doc_id: r.n_known == r.n_tokens for r in language_model.score_texts(spark.read.parquet(f"{scratch}/{n}")).collect()})
    assert sent[1] < 6 * sent[0]
    assert [len(s) for s in scores] == [100, 400] and all(all(s.values()) for s in scores)


def test_stored_documents_are_scored_with_two_words_of_context(spark, scratch):
    # After "b" come "c" and "d" equally often; only the word before "b" tells which.
    texts = ["a b c", "x b d"] * 100 + ["a b c", "a b d"] * 20
    spark.createDataFrame(rows(*texts), SCHEMA).coalesce(1).write.parquet(f"{scratch}/documents.parquet")
    score = {r.doc_id: r.score for r in language_model.score_documents(spark, scratch).collect()}
    assert score[200] > score[201] + 0.3


# ---- personal data

FORMS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def holds(kind: str, value: str) -> bool:
    digits = re.sub("[^0-9]", "", value)
    if kind == "ip":
        return all(int(x) <= 255 for x in value.split("."))
    if kind == "phone":
        return 8 <= len(digits) <= 15
    if kind == "card":
        doubled = [int(c) * (1 + i % 2) for i, c in enumerate(digits[::-1])]
        return 16 <= len(digits) <= 19 and sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0
    return True


def test_personal_data_matches_plain_patterns(spark):
    texts = [
        "a@b.com_x@y.zz a@b a@b.c.d-e@f.g",
        "1.2.3.4.5.6.7.8 001.02.3.255 256.1.1.1 9.9.9." + "9" * 45,
        "4041 8949 7460 8795 4041-8949-7460-8795 4041894974608795 4041894974608796",
        "+1 (988) 555-2485 +44 20 7946 0958 +1 2 3 ( . 4.5.6.7",
        "é😀 x@y.z 😀 1.1.1.1  q@r.s",
        None,
        "",
        "9" * 20_000 + " " + "a" * 20_000 + "@",
    ]
    found = spark.createDataFrame(rows(*texts), SCHEMA).select("doc_id", personal_data.as_text(personal_data.values(F.coalesce("text", F.lit("")))).alias("s"))
    for r in found.collect():
        text = texts[r.doc_id] or ""
        assert r.s == ",".join(f"{k}:{m.start()}:{m.end()}" for k, p in FORMS.items() for m in re.finditer(p, text) if holds(k, m.group()))


def test_terms_that_reveal_a_value_go_everywhere(spark):
    texts = [f"w{i} a{i} {'bobby' if i < 5 else 'everyone'} q{i} " + ("bobby@x.com" if i < 4 else "nothing") + f" t{i}" for i in range(200)]
    # A hundred copies of one text prove nothing about the words in it.
    texts += ["the rare zebra wrote from zoo@x.com today"] * 100
    clean = {r.doc_id: r for r in personal_data.sanitise(spark.createDataFrame(rows(*texts, None), SCHEMA)).collect()}
    assert clean[0].text == "w0 a0  q0 [email] t0" and clean[0].n_chars == len(clean[0].text)
    assert clean[4].text == "w4 a4  q4 nothing t4"
    assert clean[7].text == texts[7]
    assert clean[250].text == "the rare zebra wrote from [email] today"
    assert clean[300].text is None


def test_fixed_signatures_are_proven_by_different_texts_alone(spark):
    # All names and addresses are made up for the test.
    texts = [f"Anna Mueller <a@x.org> b{i} c{i} d{i} e{i}" for i in range(10)]
    texts += [texts[0]] * 100
    near = "the rare zebra wrote from zoo@x.com today about hay and oats and corn and straw and water and salt"
    texts += [f"{near} n{i}" for i in range(50)]
    texts += [f"f{i} g{i} everyone" for i in range(4000)] + ["ask mueller or zebra"]
    clean = {r.doc_id: r.text for r in personal_data.sanitise(spark.createDataFrame(rows(*texts), SCHEMA)).collect()}
    assert clean[3] == "  <[email]> b3 c3 d3 e3"
    assert clean[50] == "  <[email]> b0 c0 d0 e0"
    assert clean[115] == f"{near} n5".replace("zoo@x.com", "[email]")
    assert clean[len(texts) - 1] == "ask  or zebra"


def test_place_hash_of_a_text_without_data(spark, scratch):
    spark.createDataFrame(rows("nothing here"), SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    row = personal_data.find_in_documents(spark, scratch).first()
    assert (row.n_email, row.spans, row.base_sha256) == (0, "", hashlib.sha256(b"").hexdigest())


def test_long_quotations_and_what_follows_them():
    # Made-up sentences around a made-up term of abuse.
    lexicon = toxicity.Lexicon({"dolt$": 1.0}, set())
    filler = "word " * 60
    for text, quoted in ((f'"{filler}dolt {filler}"', 1), (f'"{filler}" dolt', 0), (f'a 5" pipe\n{filler}dolt "yes"', 0), ("“dolt” dolt", 1)):
        assert toxicity.evidence(text, lexicon)[2] == quoted, text


def test_many_addresses_in_one_text_take_linear_time(spark):
    text = " ".join(f"user{i}@example.org" for i in range(20_000))
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    spans = docs.select(personal_data.matches(F.col("text"), "email", personal_data.PATTERNS["email"]).alias("s"))
    begun = time.monotonic()
    found = spans.first().s
    assert len(found) == 20_000 and time.monotonic() - begun < 10
    assert all(text[s.start : s.end] == s.value for s in found)
