"""Score document quality with an additive model of lookup tables.

Each feature of a text (shares of symbols, capitals and repeated words, word
length and so on) is cut into bins, and each bin has a learned value; pairs of
features that matter together have a table of their own. The tables are fitted
by boosting shallow trees on one feature after the other, again and again, so
none takes credit for its neighbours. A document's score is the sum of its bins'
values: a few array additions per batch.

Fitting happens on a bounded sample of labelled documents (``FIT_ROWS``);
features are computed in Spark, and only their numbers reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stagehand.llm.language_id import sample
from stagehand.llm.text import find_words, space_separated, text_slices

FIT_ROWS = 20_000
BINS = 32
PAIR_BINS = 8
PAIRS = 6
ROUNDS = 120
RATE = 0.1
LEAVES = 3

#: Characters counted together, each as a share of a text's bytes.
CHARACTERS = {
    "symbol": b"#$%&*@^_~=+<>\\/",
    "bar": b"|{}[]",
    "shout": b"!?",
    "digit": b"0123456789",
    "capital": bytes(range(65, 91)),
    "small": bytes(range(97, 123)),
    "stop": b".,;:",
    "line": b"\n",
}
FEATURES = [*CHARACTERS, "words", "word_length", "distinct_words", "same_word_again", "capitals_of_letters"]


def features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of ``FEATURES`` per text; an empty text has zeros."""
    n, size = len(offsets) - 1, np.maximum(1, np.diff(offsets))
    kind = np.zeros(256, dtype=np.int64)
    for i, characters in enumerate(CHARACTERS.values(), 1):
        kind[list(characters)] = i
    slots = len(CHARACTERS) + 1
    of = np.repeat(np.arange(n) * slots, np.diff(offsets))
    counts = np.bincount(of + kind[data], minlength=n * slots).reshape(n, slots)[:, 1:]
    words = find_words(data, offsets, space_separated())
    count, text_of = np.diff(words.first), words.text_of
    some = np.maximum(1, count)
    length = np.bincount(text_of, weights=words.end - words.start, minlength=n)
    keys = np.sort((text_of.astype(np.uint64) << np.uint64(40)) | (words.hash >> np.uint64(24)))
    distinct = np.bincount((keys[np.append(True, keys[1:] != keys[:-1])[: len(keys)]] >> np.uint64(40)).astype(np.int64), minlength=n)
    again = np.flatnonzero((words.hash[1:] == words.hash[:-1]) & (text_of[1:] == text_of[:-1]))
    capital, small = counts[:, list(CHARACTERS).index("capital")], counts[:, list(CHARACTERS).index("small")]
    return np.column_stack(
        [
            counts / size[:, None],
            np.log1p(count),
            length / some,
            distinct / np.sqrt(some),
            np.bincount(text_of[again], minlength=n) / some,
            capital / np.maximum(1, capital + small),
        ]
    )


def _cut(gradient: np.ndarray, weight: np.ndarray, leaves: int) -> np.ndarray:
    """A value per bin: a tree over ordered bins that splits where it helps most."""
    g, h = np.append(0, np.cumsum(gradient)), np.append(0, np.cumsum(weight))
    gain = lambda a, b: (g[b] - g[a]) ** 2 / (h[b] - h[a] + 1.0)
    edges = [0, len(gradient)]
    for _ in range(leaves - 1):
        best = (1e-9, 0)
        for a, b in zip(edges[:-1], edges[1:], strict=True):
            if b - a > 1:
                k = np.arange(a + 1, b)
                better = gain(a, k) + gain(k, b) - gain(a, b)
                best = max(best, (float(better.max()), int(k[better.argmax()])))
        if not best[1]:
            break
        edges = sorted([*edges, best[1]])
    a, b = np.array(edges[:-1]), np.array(edges[1:])
    return np.repeat((g[b] - g[a]) / (h[b] - h[a] + 1.0), b - a)


def _cut_pair(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Like ``_cut`` for a table of two features: split the first, then each side by the second."""
    best, table = -1.0, np.zeros_like(gradient)
    for k in range(1, len(gradient)):
        sides = [_cut(gradient[part].sum(axis=0), weight[part].sum(axis=0), 2) for part in (slice(0, k), slice(k, None))]
        value = sum(float((side * gradient[part].sum(axis=0)).sum()) for side, part in zip(sides, (slice(0, k), slice(k, None)), strict=True))
        if value > best:
            best, table = value, np.concatenate([np.tile(sides[0], (k, 1)), np.tile(sides[1], (len(gradient) - k, 1))])
    return table


class AdditiveModel:
    """Lookup tables per feature and for some pairs of features."""

    def __init__(self, rows: np.ndarray, labels: np.ndarray):
        """Fit ``labels`` (0 or 1) of ``rows``; without both labels the score is the same for all."""
        rate = (labels.sum() + 1) / (len(labels) + 2)
        self.base = float(np.log(rate / (1 - rate)))
        quantiles = np.linspace(0, 1, BINS + 1)[1:-1]
        self.edges = [np.unique(np.quantile(column, quantiles)) if len(rows) else np.zeros(0) for column in rows.T]
        self.tables = [np.zeros(BINS) for _ in self.edges]
        self.pairs: dict[tuple[int, int], np.ndarray] = {}
        bins = self._bins(rows)
        score = np.full(len(rows), self.base)

        def pull() -> tuple[np.ndarray, np.ndarray]:
            p = 1 / (1 + np.exp(-score))
            return labels - p, p * (1 - p)

        for _ in range(ROUNDS):
            for f, table in enumerate(self.tables):
                g, h = (np.bincount(bins[:, f], weights=x, minlength=BINS) for x in pull())
                step = RATE * _cut(g, h, LEAVES)
                table += step
                score += step[bins[:, f]]
        coarse = bins * PAIR_BINS // BINS

        def grid(a: int, b: int) -> list[np.ndarray]:
            cell = coarse[:, a] * PAIR_BINS + coarse[:, b]
            return [np.bincount(cell, weights=x, minlength=PAIR_BINS**2).reshape(PAIR_BINS, PAIR_BINS) for x in pull()]

        gains = {(a, b): float((g**2 / (h + 1)).sum()) for a, b in combinations(range(len(self.tables)), 2) for g, h in [grid(a, b)]}
        for pair in sorted(gains, key=gains.get, reverse=True)[:PAIRS]:
            self.pairs[pair] = np.zeros((PAIR_BINS, PAIR_BINS))
        for _ in range(ROUNDS // 4):
            for (a, b), table in self.pairs.items():
                step = RATE * _cut_pair(*grid(a, b))
                table += step
                score += step[coarse[:, a], coarse[:, b]]

    def _bins(self, rows: np.ndarray) -> np.ndarray:
        return np.column_stack([np.searchsorted(e, x, side="right") for e, x in zip(self.edges, rows.T, strict=True)])

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        bins = self._bins(rows)
        total = self.base + sum(table[bins[:, f]] for f, table in enumerate(self.tables))
        coarse = bins * PAIR_BINS // BINS
        for (a, b), table in self.pairs.items():
            total = total + table[coarse[:, a], coarse[:, b]]
        return 1 / (1 + np.exp(-total))


def _with_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        at = 0
        for lo, hi, data, offsets in text_slices(batch.column(1)):
            rows = features(data, offsets)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype=np.int32) * len(FEATURES)), pa.array(rows.reshape(-1)))
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, hi - lo), lists], names=["label", "features"])
            at += hi - lo


def fit(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> AdditiveModel:
    """Learn ``labels`` (``doc_id``, ``label`` 0 or 1) from the texts of about ``fit_rows`` labelled ``docs``.

    Rows with a NULL id or label are left out; a repeated label counts again.
    """
    chosen = sample(labels.where("doc_id is not null and label in (0, 1)"), fit_rows).select("doc_id", F.col("label").cast("int").alias("label"))
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("label", "text").mapInArrow(_with_features, "label int, features array<double>")
    found = rows.orderBy("label", "features").collect()  # about ``fit_rows`` short rows
    return AdditiveModel(np.array([r.features for r in found]).reshape(-1, len(FEATURES)), np.array([r.label for r in found], dtype=float))


def score(docs: DataFrame, model: AdditiveModel, keep: list[str]) -> DataFrame:
    """``row`` (a struct of the columns ``keep``) and ``score double`` from 0 to 1.

    NULL texts score as empty ones. Rows are independent, so repeated rows and
    NULL keys stay as they are.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(F.struct(*keep).alias("row"), "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [shared.value.score(features(data, offsets)) for _, _, data, offsets in text_slices(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate([*scores, np.zeros(0)]))], names=["row", "score"])

    return rows.mapInArrow(run, T.StructType([rows.schema["row"], T.StructField("score", T.DoubleType())]))
