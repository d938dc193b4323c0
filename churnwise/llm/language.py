"""Language identification with a small byte-level convolutional network.

The network reads windows of raw UTF-8 bytes: filters of two, three and four bytes, the
largest response of each filter over the window, and a softmax layer.  It is trained with
NumPy on a bounded sample of labelled texts and applied to all windows of a text, whose
log-probabilities are averaged by the bytes they cover.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import make_importable
from .corpus import fold, read_table, training_texts

WIDTHS = (2, 3, 4)
FILTERS = 8
WINDOW = 256
#: Windows convolved at once; bounds the memory of a step at any text length.
BATCH = 128
UNKNOWN = "und"
MAYBE_LETTER = re.compile(r"[^\W\d_]")


@dataclass
class Network:
    """``tables[w][k]`` maps byte values at offset ``k`` of a ``w``-byte filter to responses."""

    languages: list[str]
    tables: list[np.ndarray]
    bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray

    def pooled(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Largest response of each filter in each window, and where it is."""
        best, at = [], []
        for width, table in zip(WIDTHS, self.tables, strict=True):
            span = windows.shape[1] - width + 1
            sums = table[0][windows[:, :span]]
            for k in range(1, width):
                sums += table[k][windows[:, k : k + span]]
            where = sums.argmax(axis=1)
            best.append(np.take_along_axis(sums, where[:, None], axis=1)[:, 0])
            at.append(where)
        return np.hstack(best), np.hstack(at)

    def log_probabilities(self, windows: np.ndarray) -> np.ndarray:
        hidden = np.maximum(self.pooled(windows)[0] + self.bias, 0)
        z = hidden @ self.out + self.out_bias
        return z - np.logaddexp.reduce(z, axis=1, keepdims=True)


def to_windows(data: bytes) -> np.ndarray:
    """Cut bytes into full windows; the last one is padded with spaces."""
    n = -(-len(data) // WINDOW) * WINDOW
    return np.frombuffer(data.ljust(n, b" "), dtype=np.uint8).reshape(-1, WINDOW)


def train(texts: list[tuple[str, str]], windows_per_text: int = 6, epochs: int = 6, rate: float = 0.01, seed: int = 7) -> Network:
    """Fit the network with Adam on windows drawn evenly from each text."""
    rng = np.random.default_rng(seed)
    languages = sorted({label for _, label in texts})
    xs, ys = [], []
    for text, label in texts:
        own = to_windows(text.encode("utf-8", "replace"))
        pick = own[np.unique(np.linspace(0, len(own) - 1, windows_per_text).astype(int))]
        xs.append(pick)
        ys += [languages.index(label)] * len(pick)
    x, y = np.vstack(xs), np.array(ys)
    scale = 0.3
    net = Network(
        languages,
        [rng.normal(0, scale, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS],
        np.zeros(len(WIDTHS) * FILTERS, dtype=np.float32),
        rng.normal(0, scale, (len(WIDTHS) * FILTERS, len(languages))).astype(np.float32),
        np.zeros(len(languages), dtype=np.float32),
    )
    params = [*net.tables, net.bias, net.out, net.out_bias]
    first, second, step = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params], 0
    for _ in range(epochs):
        for part in np.array_split(rng.permutation(len(x)), max(1, len(x) // 64)):
            w, target = x[part], y[part]
            pooled, at = net.pooled(w)
            hidden = np.maximum(pooled + net.bias, 0)
            z = hidden @ net.out + net.out_bias
            error = np.exp(z - np.logaddexp.reduce(z, axis=1, keepdims=True))
            error[np.arange(len(part)), target] -= 1
            error /= len(part)
            back = (error @ net.out.T) * (hidden > 0)
            slopes = []
            for i, width in enumerate(WIDTHS):
                cols = slice(i * FILTERS, (i + 1) * FILTERS)
                slope = np.zeros_like(net.tables[i])
                for k in range(width):
                    seen = np.take_along_axis(w, at[:, cols] + k, axis=1)
                    np.add.at(slope[k], (seen, np.arange(FILTERS)[None, :]), back[:, cols])
                slopes.append(slope)
            slopes += [back.sum(0), hidden.T @ error, error.sum(0)]
            step += 1
            for p, g, m, v in zip(params, slopes, first, second, strict=True):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return net


def has_letter(text: str | None) -> bool:
    return bool(text and MAYBE_LETTER.search(text) and any(ch.isalpha() for ch in text))


def predict(texts: list[str | None], net: Network) -> list[tuple[str, float]]:
    """Language and probability of each text; ``und`` and 0 without a letter or a model."""
    out: list[tuple[str, float]] = [(UNKNOWN, 0.0)] * len(texts)
    todo, held, waiting = [], 0, {}

    def flush() -> None:
        nonlocal todo, held
        if todo:
            found = net.log_probabilities(np.vstack([w for _, w in todo]))
            row = 0
            for i, w in todo:
                waiting[i] = waiting.get(i, 0) + found[row : row + len(w)].sum(axis=0)
                row += len(w)
        todo, held = [], 0

    counts = {}
    for i, text in enumerate(texts):
        if net.languages and has_letter(text):
            own = to_windows(text.encode("utf-8", "replace"))
            counts[i] = len(own)
            for at in range(0, len(own), BATCH):
                todo.append((i, own[at : at + BATCH]))
                held += len(todo[-1][1])
                if held >= BATCH:
                    flush()
    flush()
    for i, total in waiting.items():
        mean = total / counts[i]
        p = np.exp(mean - np.logaddexp.reduce(mean))
        out[i] = (net.languages[int(p.argmax())], float(min(1.0, p.max())))
    return out


def fit_language(documents: DataFrame, per_language: int = 500, max_chars: int = 20_000) -> Network:
    """Train on at most ``per_language`` texts of each language in ``documents`` (``lang`` not null)."""
    texts = training_texts(documents, documents.select("doc_id", F.col("lang").alias("label")), per_language, max_chars)
    texts = [(t, lang) for t, lang in texts if has_letter(t)]
    return train(texts) if texts else Network([], [], np.zeros(0), np.zeros((0, 0)), np.zeros(0))


def language(text: Column, net: Network) -> Column:
    """Struct ``lang_pred, score`` of a text."""

    @F.pandas_udf("lang_pred string, score double")
    def predicted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame(predict(list(batch), net), columns=["lang_pred", "score"])

    return predicted(text)


def identify_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, learned from four folds in five.

    Returns ``doc_id, held_out, lang_pred, score``; a null text or one without a letter is
    ``und`` with score 0.
    """
    make_importable(spark)
    documents = read_table(spark, root, "documents")
    net = fit_language(documents.where(fold("doc_id", 5) != 0))
    found = documents.select("doc_id", language(F.col("text"), net).alias("p"))
    return found.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "p.*")
