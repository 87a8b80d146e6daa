"""Find benchmark passages in training documents.

A benchmark item is a set of windows of ``WIDTH`` consecutive normalised words
(a shorter item is one window). The windows form a hash set that every task
holds; a task slides over the word hashes of its documents, looks each window
up, and confirms every hit on the words themselves.

The set's size is checked before it is sent out: a benchmark above
``BLOCK_BYTES`` of text is cut into blocks, and the documents pass one block
after the other within the same tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stagehand.llm.text import alphanumeric, combine, find_words, text_slices

WIDTH = 13
BLOCK_BYTES = 2 << 20

HITS = T.ArrayType(
    T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType()), T.StructField("item", T.StringType())])
)
_FILTER_BITS = 20


class Windows:
    """The windows of some benchmark items, by hash and by their words."""

    def __init__(self, items: list[tuple[str, str]], width: int):
        self._items: dict[bytes, set[str]] = {}
        keys: dict[int, list[np.ndarray]] = {}
        texts = pa.array([text or "" for _, text in items], pa.string())
        for lo, _, data, offsets in text_slices(texts):
            words = find_words(data, offsets, alphanumeric())
            for i, (a, b) in enumerate(zip(words.first[:-1], words.first[1:], strict=True)):
                size = min(width, int(b - a))
                if size == 0:
                    continue
                keys.setdefault(size, []).append(combine(words.hash[a:b], size))
                for k in range(a, b - size + 1):
                    self._items.setdefault(_joined(words, k, size), set()).add(items[lo + i][0])
        self._sets = []
        for size, found in sorted(keys.items()):
            hashes = np.unique(np.concatenate(found))
            seen = np.zeros(1 << _FILTER_BITS, dtype=bool)
            seen[hashes >> np.uint64(64 - _FILTER_BITS)] = True
            self._sets.append((size, hashes, seen))

    def find(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, dict[int, list[tuple[int, int, str]]]]:
        """Words per text, and for texts with hits the hit word ranges by item."""
        words = find_words(data, offsets, alphanumeric())
        of, hits = words.text_of, {}
        for size, hashes, seen in self._sets:
            windows = combine(words.hash, size)
            near = np.flatnonzero(seen[windows >> np.uint64(64 - _FILTER_BITS)])
            at = np.minimum(np.searchsorted(hashes, windows[near]), len(hashes) - 1)
            near = near[(hashes[at] == windows[near]) & (of[near] == of[near + size - 1])]
            for k in near.tolist():
                for item in self._items.get(_joined(words, k, size), ()):
                    ranges = hits.setdefault(int(of[k]), {}).setdefault(item, [])
                    begin = k - int(words.first[of[k]])
                    if ranges and begin <= ranges[-1][1]:
                        ranges[-1] = (ranges[-1][0], max(ranges[-1][1], begin + size))
                    else:
                        ranges.append((begin, begin + size))
        return np.diff(words.first), {t: [(a, b, item) for item, ranges in by.items() for a, b in ranges] for t, by in hits.items()}


def _joined(words, first: int, size: int) -> bytes:
    return b" ".join(words.word(i) for i in range(first, first + size))


def _blocks(benchmark: DataFrame, width: int, most: int) -> Iterator[tuple[Windows, bool]]:
    """Windows of about ``most`` bytes of items at a time, and whether they are the last."""
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), "text").where("text is not null")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = 1 + total // most
    for k in range(count):
        rows = items if count == 1 else items.where(F.pmod(F.xxhash64("item", "text"), F.lit(count)) == k)
        yield Windows([(r.item, r.text) for r in rows.collect()], width), k == count - 1


def find_hits(docs: DataFrame, benchmark: DataFrame, keep: list[str], width: int = WIDTH, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Word ranges of each document that are benchmark passages.

    ``docs`` has ``text``; ``benchmark`` has ``item_id`` and ``text``. Returns
    ``row`` (a struct of the columns ``keep``, so that no name can clash),
    ``n_words int`` and ``hits``. A NULL text has no words; a NULL item id is
    reported as an empty one. Rows are independent, so repeated documents and
    NULL keys stay as they are.
    """
    frame = docs.select(F.struct(*keep).alias("row"), "text")
    for windows, last in _blocks(benchmark, width, block_bytes):
        frame = _scan(frame, docs.sparkSession.sparkContext.broadcast(windows), last)
    found = [c for c in frame.columns if c.startswith("hits_")]
    return frame.select("row", "n_words", reduce(F.concat, map(F.col, found)).alias("hits"))


def _scan(frame: DataFrame, shared: Broadcast[Windows], last: bool) -> DataFrame:
    """``frame`` with the hits of one block of the benchmark as a further column.

    The last scan leaves out the texts: they need not go back to the JVM.
    """
    fields = [f for f in frame.schema if f.name != "n_words"]
    kept = [i for i, f in enumerate(fields) if not (last and f.name == "text")]
    new = [T.StructField(f"hits_{len(fields) - 2}", HITS), T.StructField("n_words", T.IntegerType())]
    schema = T.StructType([*(fields[i] for i in kept), *new])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, rows = [np.zeros(0, np.int64)], []
            for lo, hi, data, offsets in text_slices(batch.column(1)):
                n, hits = shared.value.find(data, offsets)
                counts.append(n)
                rows += [[{"start": a, "end": b, "item": i} for a, b, i in hits.get(r, ())] for r in range(hi - lo)]
            found = pa.array(rows, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("item", pa.string())])))
            n_words = pa.array(np.concatenate(counts).astype(np.int32))
            yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in kept), found, n_words], names=schema.names)

    return frame.select(*[f.name for f in fields]).mapInArrow(run, schema)


def hit_words(hits: Column) -> Column:
    """Number of words in the union of the hit ranges."""
    covered = F.aggregate(
        F.array_sort(hits),
        F.struct(F.lit(0).alias("words"), F.lit(0).alias("upto")),
        lambda done, hit: F.struct(
            (done["words"] + F.greatest(F.lit(0), hit["end"] - F.greatest(hit["start"], done["upto"]))).alias("words"),
            F.greatest(done["upto"], hit["end"]).alias("upto"),
        ),
    )
    return covered["words"].cast("long")


def is_contaminated(n_words: Column, n_hit: Column) -> Column:
    """Whether at least a twentieth of a document's words are benchmark passages."""
    return (n_hit > 0) & (20 * n_hit >= n_words)


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without contaminated documents; all others stay whole."""
    hits = find_hits(docs, benchmark, docs.columns)
    return hits.where(~is_contaminated(F.col("n_words"), hit_words(F.col("hits")))).select("row.*")
