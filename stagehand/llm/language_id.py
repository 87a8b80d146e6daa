"""Tell the language of a document by its words, and by parts of words it has not seen.

The model holds log frequencies per language of the commonest words and of
character n-grams of 4 down to 1 letters. A known word scores by its own
frequency; an unknown one backs off to the longest n-grams that are known.
Counting runs in Spark over a sample of the labelled documents of each language,
whose size is a parameter, so that rare languages are learned too; the model's size is bounded by ``WORDS`` and ``GRAMS`` per language.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stagehand.llm.text import text_lists

#: Labelled documents of each language the model is fitted on, about; all of them if there are fewer.
FIT_ROWS = 10_000
WORDS = 20_000
GRAMS = 5_000
LONGEST_GRAM = 4
#: Distinct unseen words a worker keeps the scores of; bounds its memory, not the result.
KEPT_WORDS = 200_000

_WORD = re.compile(r"[^\W\d_]+")


def sample(rows: DataFrame, about: int) -> DataFrame:
    """A repeatable sample of about ``about`` rows, chosen by a hash of ``doc_id``."""
    share = min(1.0, about / max(1, rows.count()))
    return rows.where(F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 20)) < int(share * (1 << 20)))


def _sample_of_each_language(rows: DataFrame, about: int) -> DataFrame:
    """A repeatable sample of about ``about`` rows of each ``lang``; languages with fewer rows are whole."""
    shares = rows.groupBy("lang").agg(F.least(F.lit(1.0), about / F.count(F.lit(1))).alias("share"))
    place = F.pmod(F.xxhash64("doc_id", "text", F.lit("sample")), F.lit(1 << 20))
    return rows.join(F.broadcast(shares), "lang").where(place < F.col("share") * (1 << 20))


class Languages:
    """Log frequencies per language of words and n-grams."""

    def __init__(self, counts: list[tuple[str, int, str, int]]):
        """``counts``: language, length of the n-gram (0: a whole word), text, occurrences."""
        self.names = sorted({lang for lang, *_ in counts})
        column = {lang: i for i, lang in enumerate(self.names)}
        self._rows: list[dict[str, int]] = [{} for _ in range(LONGEST_GRAM + 1)]
        tables = []
        for size, rows in enumerate(self._rows):
            mine = [(column[lang], text, n) for lang, length, text, n in counts if length == size]
            for _, text, _ in mine:
                rows.setdefault(text, len(rows))
            table = np.full((len(rows), len(self.names)), 0.5)
            for i, text, n in mine:
                table[rows[text], i] += n
            tables.append(np.log(table / np.maximum(1.0, table.sum(axis=0))))
        self._grams = tables
        self._forget()

    def _forget(self) -> None:
        """Start over with the model's own words; unseen ones join them as they come."""
        own = self._grams[0]
        self._index = dict(self._rows[0])
        self._scores = np.zeros((len(own) + KEPT_WORDS, len(self.names)))
        self._scores[: len(own)] = own

    def _unseen(self, word: str) -> np.ndarray:
        """Mean score of the word's longest known n-grams, 0 if it has none."""
        for size in range(LONGEST_GRAM, 0, -1):
            rows = self._rows[size]
            found = [rows[g] for i in range(len(word) - size + 1) if (g := word[i : i + size]) in rows]
            if found:
                return self._grams[size][found].mean(axis=0)
        return np.zeros(len(self.names))

    def predict(self, text: str) -> tuple[str, float]:
        """The likeliest language and its probability; ``und`` and 0 without a letter."""
        words = _WORD.findall(text.lower())
        if not self.names or not any(c.isalpha() for w in words for c in w):
            return "und", 0.0
        if len(self._index) + len(words) > len(self._scores):
            self._forget()
        index, scores = self._index, self._scores
        for word in set(words).difference(index):
            if len(index) == len(scores):  # a single text with more new words than are kept
                self._scores = scores = np.concatenate([scores, np.zeros_like(scores)])
            scores[len(index)] = self._unseen(word)
            index[word] = len(index)
        total = scores[np.fromiter(map(index.__getitem__, words), np.int64, len(words))].sum(axis=0)
        weight = np.exp(total - total.max())
        best = int(weight.argmax())
        return self.names[best], float(weight[best] / weight.sum())


def fit(labelled: DataFrame, fit_rows: int = FIT_ROWS) -> Languages:
    """Learn from ``text`` and ``lang`` of about ``fit_rows`` documents of each language; rows without either are left out."""
    rows = _sample_of_each_language(labelled.where("text is not null and lang is not null"), fit_rows)
    words = rows.select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0))).alias("text")).groupBy("lang", "text").count()
    grams = words.select(
        "lang",
        F.explode(F.sequence(F.lit(1), F.lit(LONGEST_GRAM))).alias("size"),
        "text",
        "count",
    ).where(F.length("text") >= F.col("size"))
    starts = F.sequence(F.lit(1), F.length("text") - F.col("size") + 1)
    grams = grams.select("lang", "size", F.explode(F.transform(starts, lambda i: F.substring("text", i, F.col("size")))).alias("text"), "count")
    counts = words.select("lang", F.lit(0).alias("size"), "text", "count").unionByName(grams.groupBy("lang", "size", "text").agg(F.sum("count").alias("count")))
    place = F.row_number().over(Window.partitionBy("lang", "size").orderBy(F.desc("count"), "text"))
    most = F.when(F.col("size") == 0, WORDS).otherwise(GRAMS)
    kept = counts.withColumn("place", place).where(F.col("place") <= most)
    return Languages([(r.lang, r.size, r.text, r["count"]) for r in kept.collect()])


def predict(docs: DataFrame, model: Languages, keep: list[str]) -> DataFrame:
    """``row`` (a struct of the columns ``keep``), ``lang string`` and ``score double``.

    NULL texts and texts without a letter are ``und`` with score 0. Rows are
    independent, so repeated rows and NULL keys stay as they are.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(F.struct(*keep).alias("row"), "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_lists(batches, 1):
            found = [shared.value.predict(t) for t in texts]
            columns = [batch.column(0), pa.array([x for x, _ in found], pa.string()), pa.array([y for _, y in found], pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, names=["row", "lang", "score"])

    return rows.mapInArrow(run, T.StructType([rows.schema["row"], *T.StructType.fromDDL("lang string, score double")]))
