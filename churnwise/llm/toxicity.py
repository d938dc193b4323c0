"""Toxicity scores from a learned lexicon matched with a Levenshtein automaton.

The lexicon is learned from labelled texts: words, and word stems, that toxic texts hold far
more often than clean ones, each weighted by how much more often.  It is kept as a trie.  A
Levenshtein automaton of one edit runs over that trie, determinised as it meets new
words, so misspelled terms are caught as well.  The context of each hit then decides how
much it counts: a term between quotation marks is reported speech and counts little,
other hits nearby make abuse likelier.  A logistic layer turns the counts into a score.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import make_importable
from .corpus import fold, read_table, training_texts

WORDS = re.compile(r"[^\W_]+")
END = "$"
#: Opening marks and the marks that close them.
QUOTES = {'"': '"', "“": "”", "„": "“”", "«": "»", "»": "«", "‹": "›"}
MARKS = re.compile("[" + "".join({*QUOTES, *QUOTES.values()}) + "\n]")
#: Hits at most this many characters apart support each other.
WINDOW = 120
#: Prior of the bias and the weights of plain, quoted, misspelled and misspelled quoted hits
#: and of their density; data move them.
PRIOR = np.array([-4.0, 4.0, 0.3, 3.0, 0.1, 0.5])
SCHEMA = "score double, hits int, quoted int, misspelled int"
#: Edits and negated weight of a word that matches no term.
NONE = (2, 0.0)


class Lexicon:
    """A trie of weighted terms and the automaton that accepts them with at most one edit.

    Terms are whole words (ending in ``$``) or stems, which accept any ending.  Only terms
    in ``fuzzy`` may be misspelled.
    """

    def __init__(self, terms: dict[str, float], fuzzy: set[str]):
        self.terms, self.fuzzy = dict(sorted(terms.items())), set(fuzzy)
        self.children: list[dict[str, int]] = [{}]
        self.ends: list[list[str]] = [[]]
        for term in self.terms:
            node = 0
            for ch in term.removesuffix(END):
                if ch not in self.children[node]:
                    self.children[node][ch] = len(self.children)
                    self.children.append({})
                    self.ends.append([])
                node = self.children[node][ch]
            self.ends[node].append(term)
        self.states: list[frozenset[tuple[int, int]]] = []
        self.numbers: dict[frozenset[tuple[int, int]], int] = {}
        self.moves: list[dict[str, int]] = []
        self.stems: list[tuple[int, float]] = []
        self.finals: list[tuple[int, float]] = []
        self.start = self._number(frozenset({(0, 0)}))
        self.seen: dict[str, tuple[int, float]] = {}

    def _number(self, state: frozenset[tuple[int, int]]) -> int:
        if state not in self.numbers:
            self.numbers[state] = len(self.states)
            self.states.append(state)
            self.moves.append({})
            here = [(e, t) for n, e in state for t in self.ends[n]]
            cut = [(1, t) for n, e in state if e == 0 for c in self.children[n].values() for t in self.ends[c]]
            ends = [(e, -self.terms[t], t) for e, t in here + cut if e == 0 or t in self.fuzzy]
            self.finals.append(min((x[:2] for x in ends), default=NONE))
            self.stems.append(min((x[:2] for x in ends[: len(here)] if not x[2].endswith(END)), default=NONE))
        return self.numbers[state]

    def _move(self, number: int, ch: str) -> int:
        after: set[tuple[int, int]] = set()
        for node, edits in self.states[number]:
            if ch in self.children[node]:
                after.add((self.children[node][ch], edits))
            if edits == 0:
                after.add((node, 1))
                for child in self.children[node].values():
                    after.add((child, 1))
                    if ch in self.children[child]:
                        after.add((self.children[child][ch], 1))
        to = self._number(frozenset(x for x in after if not (x[1] == 1 and (x[0], 0) in after)))
        self.moves[number][ch] = to
        return to

    def match(self, word: str) -> tuple[int, float]:
        """Edits to the nearest term and that term's negated weight, or ``NONE``."""
        if word in self.seen:
            return self.seen[word]
        state, best = self.start, NONE
        for ch in word:
            to = self.moves[state].get(ch)
            state = self._move(state, ch) if to is None else to
            best = min(best, self.stems[state])
            if best[0] == 0 or not self.states[state]:
                break
        else:
            best = min(best, self.finals[state])
        if len(self.seen) > 400_000:
            self.seen.clear()
        self.seen[word] = best
        return best


def quotations(text: str) -> list[tuple[int, int]]:
    """Where the quotations of a text begin and end.  Marks are paired in one pass, line by line."""
    found, opened = [], None
    for mark in MARKS.finditer(text):
        if mark.group() == "\n":
            opened = None
        elif opened and mark.group() in QUOTES[opened.group()]:
            found.append((opened.start(), mark.start()))
            opened = None
        elif not opened and mark.group() in QUOTES:
            opened = mark
    return found


def evidence(text: str | None, lexicon: Lexicon) -> tuple[list[float], int, int, int]:
    """What speaks for toxicity in a text: features for the score, and hits by kind.

    The features are the summed weights of plain, quoted, misspelled and misspelled quoted
    hits and the plain sum per hundred words.  A hit counts half as much again for each
    neighbouring hit within the context window.
    """
    lower = (text or "").lower()
    words = WORDS.findall(lower)
    found = {w: m for w in set(words) if (m := lexicon.match(w)) is not NONE}
    if not found:
        return [0.0] * 5, 0, 0, 0
    spans = [(m.start(), m.end(), *found[m.group()]) for m in WORDS.finditer(lower) if m.group() in found]
    sums, quoted = [0.0] * 4, 0
    quotes = quotations(lower)
    for k, (start, end, edits, weight) in enumerate(spans):
        near = sum(abs(spans[j][0] - start) <= WINDOW for j in (k - 1, k + 1) if 0 <= j < len(spans))
        before = bisect_right(quotes, (start, end)) - 1
        inside = before >= 0 and end <= quotes[before][1]
        quoted += inside
        sums[2 * edits + inside] -= weight * (1 + 0.5 * near)
    return [*sums, 100 * (sums[0] + sums[2]) / len(words)], len(spans), quoted, sum(x[2] for x in spans)


def learn_lexicon(texts: list[tuple[str, int]], shortest: int = 4, longest: int = 12, rarest: float = 0.01) -> Lexicon:
    """Find the terms that mark toxic texts.

    A candidate's support is the number of different neighbour pairs around its first use in
    the toxic texts, so copies of a text count once.  A term is kept if at least ``rarest`` of
    the toxic texts hold it, at three times the rate of clean ones, and a likelihood-ratio
    test over all candidates rules out chance.  Of nested stems with the same support the
    longest stays.  A term that would match other words of clean texts by an edit must be
    spelled right.

    Neighbours are kept only for terms that enough toxic texts hold, and clean texts are read one at a
    time, so memory grows with the number of common terms and not with that of all words.
    """
    contexts: dict[str, set[int]] = defaultdict(set)
    uses: Counter[str] = Counter()
    toxic = [t for t, label in texts if label == 1]
    clean = [t for t, label in texts if label != 1]
    least = max(3, rarest * len(toxic))
    cuts = range(shortest, longest + 1)

    def terms_of(word: str) -> list[str]:
        return [*(word[:n] for n in cuts if n <= len(word)), word + END] if len(word) >= shortest else []

    # Texts per term, counted by hash: terms that share a place count for each other, so none is missed.
    held = np.zeros(1 << 22, dtype=np.int32)

    def places(terms: list[str]) -> list[int]:
        return [hash(t) % len(held) for t in terms]

    for text in toxic:
        held[sorted({p for word in set(WORDS.findall(text.lower())) for p in places(terms_of(word))})] += 1
    for text in toxic:
        words, own = ["", *WORDS.findall(text.lower()), ""], set()
        frequent = {w: [t for t, p in zip(of, places(of), strict=True) if held[p] >= least] for w in set(words) for of in [terms_of(w)]}
        for before, word, after in zip(words, words[1:], words[2:], strict=False):
            for term in frequent[word]:
                uses[term] += 1
                if term not in own:
                    own.add(term)
                    contexts[term].add(hash((before, after)))
    support = {t: len(c) for t, c in contexts.items() if len(c) >= least}
    holders: Counter[str] = Counter()
    clean_uses: Counter[str] = Counter()
    known: dict[str, list[str]] = {}
    for text in clean:
        own = set()
        for word, n in Counter(WORDS.findall(text.lower())).items():
            if word not in known:
                known[word] = [t for t in terms_of(word) if t in support]
            for term in known[word]:
                clean_uses[term] += n
                own.add(term)
        holders.update(own)
    share = len(toxic) / max(1, len(texts))
    bar = 2 * math.log(2 * len(support) + 1)

    def stands_out(term: str) -> bool:
        k, n = support[term], holders[term]
        if k * (1 - share) < 3 * n * share:
            return False
        return 2 * (k * math.log(k / ((k + n) * share)) + (n * math.log(n / ((k + n) * (1 - share))) if n else 0)) > bar

    good = {t: n for t, n in support.items() if clean and stands_out(t)}
    kept: list[str] = []
    for term in sorted(good, key=lambda t: (len(t.removesuffix(END)), t.endswith(END))):
        if any(term[:n] in good for n in range(shortest, len(term))):
            continue
        while longer := max((t for t in good if len(t) == len(term) + 1 and t.startswith(term) and good[t] >= 0.95 * good[term]), key=good.get, default=None):
            term = longer
        kept.append(term)
    odds = len(clean) / max(1, len(toxic))
    weights = {t: min(2.0, math.log((uses[t] + 0.5) * odds / (clean_uses[t] + 0.5)) / 3) for t in kept}
    fuzzy = {t for t in kept if len(t) >= 6}
    trial = Lexicon(weights, fuzzy)
    mistaken = [w for w in known if trial.match(w)[0] == 1]
    fuzzy -= {t for t in fuzzy if any(Lexicon({t: 1.0}, {t}).match(w)[0] == 1 for w in mistaken)}
    return Lexicon(weights, fuzzy)


def fit_weights(rows: np.ndarray, labels: np.ndarray, steps: int = 30) -> np.ndarray:
    """Logistic weights with a Gaussian prior around ``PRIOR``, by damped Newton steps."""
    x = np.column_stack([np.ones(len(rows)), np.log1p(rows)]) if len(rows) else np.zeros((0, len(PRIOR)))
    w = PRIOR.copy()

    def loss(w: np.ndarray) -> float:
        return float(np.sum(np.logaddexp(0, x @ w) - labels * (x @ w)) + np.sum((w - PRIOR) ** 2) / 2)

    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - labels) + (w - PRIOR)
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.eye(len(w)), slope)
        while loss(w - step) > loss(w) and np.abs(step).max() > 1e-9:
            step = step / 2
        w = w - step
    return w


def fit_toxicity(documents: DataFrame, labels: DataFrame, per_class: int = 2000, max_chars: int = 20_000) -> tuple[dict[str, float], set[str], np.ndarray]:
    """Learn lexicon and weights from at most ``per_class`` texts of each label.

    ``labels`` has ``doc_id`` and ``toxic``; rows with a null in either are skipped, and a
    document labelled twice is toxic if any label says so.  Without toxic examples the
    lexicon is empty and every text scores low.
    """
    classes = labels.groupBy("doc_id").agg(F.max("toxic").alias("label"))
    texts = training_texts(documents, classes, per_class, max_chars)
    lexicon = learn_lexicon(texts)
    rows = np.array([evidence(t, lexicon)[0] for t, _ in texts]).reshape(-1, 5)
    return lexicon.terms, lexicon.fuzzy, fit_weights(rows, np.array([y for _, y in texts], dtype=float))


def toxicity(text: Column, model: tuple[dict[str, float], set[str], np.ndarray]) -> Column:
    """Struct ``score, hits, quoted, misspelled`` of a text; null and empty texts have no hits."""
    terms, fuzzy, weights = model
    bias, rest = float(weights[0]), [float(w) for w in weights[1:]]

    @F.pandas_udf(SCHEMA)
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        lexicon = Lexicon(terms, fuzzy)
        for batch in batches:
            out = []
            for t in batch:
                sums, hits, quoted, misspelled = evidence(t, lexicon)
                z = bias + sum(w * math.log1p(s) for w, s in zip(rest, sums, strict=True))
                out.append((1 / (1 + math.exp(-max(-30.0, min(30.0, z)))), hits, quoted, misspelled))
            yield pd.DataFrame(out, columns=["score", "hits", "quoted", "misspelled"])

    return scored(text)


def score_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of four folds in five.

    One row per row of ``documents``: ``doc_id, held_out, score, predicted`` and the number
    of lexicon hits, of those quoted, and of those misspelled.
    """
    make_importable(spark)
    documents = read_table(spark, root, "documents")
    labels = read_table(spark, root, "labels").where(fold("doc_id", 5) != 0)
    found = documents.select("doc_id", toxicity(F.col("text"), fit_toxicity(documents, labels)).alias("t"))
    return found.select(
        "doc_id",
        (fold("doc_id", 5) == 0).alias("held_out"),
        "t.score",
        F.when(F.col("t.score") >= 0.5, 1).otherwise(0).alias("predicted"),
        "t.hits",
        "t.quoted",
        "t.misspelled",
    )


def keep_clean(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents that score below one half, with their columns; the model learns from all ``labels``."""
    make_importable(documents.sparkSession)
    model = fit_toxicity(documents, labels)
    scored = documents.select(F.struct("*").alias("row"), toxicity(F.col("text"), model)["score"].alias("score"))
    return scored.where("score < 0.5").select("row.*")
