"""Write token ids as compact files and read them back.

Ids are numbered by how often they occur in the corpus, so that the commonest
256 fit one byte and nearly all others two. Each id takes as many whole bytes
as it needs; their lengths sit apart, two bits each, in control bytes. A block
of documents is then decoded with a few numpy table lookups.

A token folder holds two Parquet tables: ``ranks`` (the tokenizer's id behind
each number) and ``blocks``, in ascending order of document id: the documents'
ids and lengths, the control bytes and the data bytes of up to ``BLOCK_IDS`` ids.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type

from stagehand.llm.text import SLICE_BYTES, row_slices, span_hashes
from stagehand.session import new_work_dir
from stagehand.sinks import fs

#: Ids of whole documents per block; a longer document is a block of its own.
BLOCK_IDS = 1 << 20
#: Distinct text pieces a worker keeps the ids of; bounds its memory, not the result.
KEPT_PIECES = 2_000_000

_LENGTHS = np.array([[(c >> 2 * k & 3) + 1 for k in range(4)] for c in range(256)], dtype=np.int64)


def pack(values: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of unsigned 32-bit values."""
    values = values.astype("<u4")
    sizes = 1 + (values > 0xFF).astype(np.int64) + (values > 0xFFFF) + (values > 0xFFFFFF)
    padded = np.zeros(-len(sizes) % 4 + len(sizes), dtype=np.int64)
    padded[: len(sizes)] = sizes - 1
    control = (padded.reshape(-1, 4) << np.array([0, 2, 4, 6])).sum(axis=1).astype(np.uint8)
    used = np.arange(4) < sizes[:, None]
    return control.tobytes(), values.view(np.uint8).reshape(-1, 4)[used].tobytes()


def unpack(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The ``count`` values behind control and data bytes."""
    sizes = _LENGTHS[np.frombuffer(control, np.uint8)].reshape(-1)[:count]
    out = np.zeros((count, 4), dtype=np.uint8)
    out[np.arange(4) < sizes[:, None]] = np.frombuffer(data, np.uint8)
    return out.view("<u4").reshape(-1)


class PieceEncoder:
    """Encodes texts with a byte-level tokenizer, each distinct piece only once.

    A piece starts at a blank or line break between two other characters that
    are no white space, or at a sign that follows a letter or digit; the
    tokenizer always splits there. Texts with other white space than that of
    ASCII or with special tokens are one piece. Pieces are told apart by 64-bit
    hashes, so that numpy finds and joins them without a Python object for each.
    """

    _irregular = re.compile("[\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer

        self._library = Tokenizer.from_str(vocabulary)
        self._special = [t.content for t in self._library.get_added_tokens_decoder().values()]
        codes = np.arange(256)
        self._visible = codes > 32
        self._blank = np.isin(codes, [10, 32])
        self._alphanumeric = np.isin(codes, [*range(48, 58), *range(65, 91), *range(97, 123)])
        self._sign = self._visible & (codes < 127) & ~self._alphanumeric & (codes != 39)  # an apostrophe may join
        self._forget()

    def _forget(self) -> None:
        self._hashes, self._first, self._count = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self._ids = np.zeros(0, "<u4")

    def _starts(self, texts: list[str], data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The first byte of every piece."""
        before, here, after = (np.zeros(len(data), np.uint8) for _ in range(3))
        here[:], before[1:], after[:-1] = data, data[:-1], data[1:]
        starts = self._blank[here] & self._visible[before] & self._visible[after] | self._sign[here] & self._alphanumeric[before]
        for i, text in enumerate(texts):
            if self._irregular.search(text) or any(s in text for s in self._special):
                starts[offsets[i] : offsets[i + 1]] = False
        starts[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
        return np.flatnonzero(starts)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each whole text as little-endian 32-bit integers."""
        raw = [t.encode() for t in texts]
        offsets = np.concatenate(([0], np.cumsum([len(t) for t in raw]))).astype(np.int64)
        joined = b"".join(raw)
        data = np.frombuffer(joined, np.uint8)
        starts = self._starts(texts, data, offsets)
        ends = np.append(starts[1:], len(data))[: len(starts)]
        found, first, piece = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        if len(self._hashes) > KEPT_PIECES:
            self._forget()
        at = np.searchsorted(self._hashes, found)
        known = np.zeros(len(found), bool)
        inside = at < len(self._hashes)
        known[inside] = self._hashes[at[inside]] == found[inside]
        new = np.flatnonzero(~known)
        if len(new):
            spans = zip(starts[first[new]].tolist(), ends[first[new]].tolist(), strict=True)
            encoded = [e.ids for e in self._library.encode_batch_fast([joined[a:b].decode() for a, b in spans], add_special_tokens=False)]
            counts = np.array([len(x) for x in encoded], dtype=np.int64)
            self._hashes = np.insert(self._hashes, at[new], found[new])
            self._first = np.insert(self._first, at[new], len(self._ids) + np.cumsum(counts) - counts)
            self._count = np.insert(self._count, at[new], counts)
            self._ids = np.concatenate([self._ids, np.fromiter(chain.from_iterable(encoded), "<u4", int(counts.sum()))])
            at = np.searchsorted(self._hashes, found)
        first, counts = self._first[at][piece], self._count[at][piece]
        total = np.concatenate(([0], np.cumsum(counts)))
        ids = self._ids[np.repeat(first - total[:-1], counts) + np.arange(total[-1])].tobytes()
        cuts = (4 * total[np.searchsorted(starts, offsets)]).tolist()
        return [ids[a:b] for a, b in zip(cuts, cuts[1:], strict=False)]


_encoders: dict[int, PieceEncoder] = {}


def _encoder(vocabulary: str) -> PieceEncoder:
    """One encoder per worker process and vocabulary."""
    key = hash(vocabulary)
    if key not in _encoders:
        _encoders[key] = PieceEncoder(vocabulary)
    return _encoders[key]


def _slices(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[pa.RecordBatch]:
    """Runs of rows with about ``SLICE_BYTES`` in ``column``."""
    for whole in batches:
        sizes = pc.binary_length(whole.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
        yield from row_slices(whole, sizes, min(SLICE_BYTES, BLOCK_IDS))


def _counts(batches: Iterator[pa.RecordBatch], kind: str) -> Iterator[pa.RecordBatch]:
    """How often each id occurs in a task's documents."""
    total = np.zeros(0, dtype=np.int64)
    for batch in _slices(batches, 0):
        found = np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), kind))
        total, found = (total, found) if len(total) >= len(found) else (found, total)
        total[: len(found)] += found
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["id", "n"])


def write_tokens(docs: DataFrame, vocabulary: str, folder: str, end: int) -> None:
    """Encode every text, append the id ``end`` and write all ids in ascending ``doc_id`` order.

    ``vocabulary`` is the JSON text of a byte-level tokenizer file. NULL and
    empty texts are just the end id. NULL document ids come first; rows with
    equal ids follow each other in a fixed order that depends on their texts.
    The texts are read and encoded once: their ids wait in the shared work
    folder, two bytes each if the vocabulary allows, until their counts are known.
    """
    spark, key = docs.sparkSession, docs.schema["doc_id"]
    shared = spark.sparkContext.broadcast(vocabulary)
    spec = json.loads(vocabulary)
    most = max([end, *spec["model"]["vocab"].values(), *(t["id"] for t in spec.get("added_tokens") or [])])
    kind = "<u2" if most < 1 << 16 else "<u4"

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = np.array([end], kind).tobytes()
        for batch in _slices(batches, 1):
            texts = _encoder(shared.value).encode([t or "" for t in batch.column(1).to_pylist()])
            ids = [np.frombuffer(x, "<u4").astype(kind).tobytes() + last for x in texts]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary())], names=["doc_id", "ids"])

    waiting = new_work_dir(spark, "token-ids")
    docs.select("doc_id", "text").mapInArrow(encoded, T.StructType([key, T.StructField("ids", T.BinaryType())])).write.option("compression", "zstd").parquet(waiting)
    ids = spark.read.parquet(waiting)
    counts = ids.select("ids").mapInArrow(lambda batches: _counts(batches, kind), "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    # One row per id of the vocabulary at most.
    by_rank = [r.id for r in counts.orderBy(F.desc("n"), "id").collect()]
    spark.createDataFrame(list(enumerate(by_rank)), "rank int, id long").coalesce(1).write.parquet(f"{folder}/ranks")
    rank_of = np.zeros(max(by_rank, default=0) + 1, dtype=np.uint32)
    rank_of[by_rank] = np.arange(len(by_rank))
    ranks = spark.sparkContext.broadcast(rank_of)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, before = TaskContext.get().partitionId(), 0
        for batch in _slices(batches, 1):
            documents = batch.column(1).to_pylist()
            values = ranks.value[np.frombuffer(b"".join(documents), kind)]
            control, data = pack(values)
            lengths = [len(x) // np.dtype(kind).itemsize for x in documents]
            row = [[part], [before], [batch.column(0).to_pylist()], [lengths], [control], [data]]
            yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(row, kinds, strict=True)], names=schema.names)
            before += len(values)

    schema = T.StructType(
        [
            T.StructField("part", T.IntegerType()),
            T.StructField("ids_before", T.LongType()),
            T.StructField("doc_ids", T.ArrayType(key.dataType)),
            T.StructField("lengths", T.ArrayType(T.LongType())),
            T.StructField("control", T.BinaryType()),
            T.StructField("data", T.BinaryType()),
        ]
    )
    kinds = to_arrow_schema(schema).types
    ordered = ids.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "ids")
    ordered.mapInArrow(blocks, schema).write.option("compression", "none").parquet(f"{folder}/blocks")
    fs.delete_own(spark, waiting)


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it) and ``ids``, 32-bit little-endian integers."""
    ranks = spark.read.parquet(f"{folder}/ranks").orderBy("rank").collect()  # one row per id of the vocabulary at most
    shared = spark.sparkContext.broadcast(np.array([r.id for r in ranks], dtype="<u4"))
    blocks = spark.read.parquet(f"{folder}/blocks")
    size = F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)
    parts = blocks.groupBy("part").agg(F.max(F.col("ids_before") + size).alias("ids"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("part", F.coalesce(F.sum("ids").over(earlier), F.lit(0)).alias("ids_in_parts_before"))
    key = blocks.schema["doc_ids"].dataType.elementType

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for before, doc_ids, lengths, control, data in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                ids = shared.value[unpack(control, data, sum(lengths))]
                ends = np.cumsum(lengths)
                texts = np.split(ids, ends[:-1])
                columns = [pa.array(doc_ids, to_arrow_type(key)), pa.array(before + ends - lengths), pa.array([x.tobytes() for x in texts], pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "ids"])

    schema = T.StructType([T.StructField("doc_id", key), T.StructField("start", T.LongType()), T.StructField("ids", T.BinaryType())])
    # One row per file of the folder: small enough for every task.
    placed = blocks.join(F.broadcast(starts), "part").select(
        (F.col("ids_before") + F.col("ids_in_parts_before")).alias("before"), "doc_ids", "lengths", "control", "data"
    )
    return placed.mapInArrow(documents, schema)
