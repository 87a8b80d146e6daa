"""Byte-pair encoding and decoding of whole documents with a public vocabulary.

The merges of a partition's words are found together: an index maps every pair
that has a merge rank to all its positions, the active ranks are applied in
ascending order, and each merge updates the lists of the pairs it creates. The
distinct white-space separated pieces of the texts are encoded once and kept
per worker, so the cost follows the vocabulary of the corpus, not its length.

The vocabulary is a tokenizer file with a BPE model whose words end in a
suffix, over a byte alphabet; the file's own normaliser and splitter are used
for text outside the Latin range.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from stagehand.llm.text import SLICE_BYTES, row_slices

#: Distinct pieces a worker keeps the ids of; bounds its memory, not the result.
KEPT_PIECES = 300_000
#: Words merged together; bounds the memory of the pair index.
WORDS_AT_ONCE = 50_000

_SHIFT = 20
_NONE = (1 << _SHIFT) - 1


def byte_alphabet() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return [chr(b) if b in shown else chr(256 + hidden.index(b)) for b in range(256)]


class PairIndexEncoder:
    """Encodes words and texts with one vocabulary file (its JSON text)."""

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer

        spec = json.loads(vocabulary)
        model = spec["model"]
        suffix = model["end_of_word_suffix"] or ""
        vocab = model["vocab"]
        self._library = Tokenizer.from_str(vocabulary)
        alphabet = byte_alphabet()
        self._byte_of = {c: b for b, c in enumerate(alphabet)}
        self._inner = np.array([vocab[c] for c in alphabet], dtype=np.int64)
        self._last = np.array([vocab[c + suffix] for c in alphabet], dtype=np.int64)
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self._left = [vocab[a] for a, _ in merges]
        self._right = [vocab[b] for _, b in merges]
        self._made = [vocab[a + b] for a, b in merges]
        self._rank = {a << _SHIFT | b: r for r, (a, b) in enumerate(zip(self._left, self._right, strict=True))}
        self._pairs = np.fromiter(self._rank, dtype=np.int64)
        self._ranks = np.fromiter(self._rank.values(), dtype=np.int64)
        order = np.argsort(self._pairs)
        self._pairs, self._ranks = self._pairs[order], self._ranks[order]
        self._special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._special_pattern = re.compile("(" + "|".join(map(re.escape, self._special)) + ")") if self._special else None
        self._split = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        # Characters whose lower case, normal form and class are the same in every Unicode version.
        self._plain = re.compile("[^\t-\r\x20-\x7e\x85\xa0-ɏ]")
        self._kept: dict = {}

    def encode_words(self, words: list[bytes]) -> list[bytes]:
        """Ids of each word as little-endian 32-bit integers."""
        out = []
        for i in range(0, len(words), WORDS_AT_ONCE):
            out += self._merge(words[i : i + WORDS_AT_ONCE])
        return out

    def _merge(self, words: list[bytes]) -> list[bytes]:
        data = np.frombuffer(b"".join(words), dtype=np.uint8)
        ends = np.cumsum([len(w) for w in words])
        n = len(data)
        symbols = self._inner[data]
        symbols[ends - 1] = self._last[data[ends - 1]]
        pairs = symbols[:-1] << _SHIFT | symbols[1:]
        pairs[ends[:-1] - 1] = -1
        at = np.minimum(np.searchsorted(self._pairs, pairs), len(self._pairs) - 1)
        found = np.flatnonzero(self._pairs[at] == pairs)
        ranks = self._ranks[at[found]]
        order = np.argsort(ranks, kind="stable")
        places, ranks = found[order], ranks[order]
        cuts = np.flatnonzero(np.diff(ranks, prepend=-1))
        index = {r: p.tolist() for r, p in zip(ranks[cuts].tolist(), np.split(places, cuts[1:]), strict=True)} if len(cuts) else {}
        after = np.arange(1, n + 1)
        after[ends - 1] = n
        before = np.arange(-1, n)
        before[0] = n
        before[ends[:-1]] = n
        # Position n stands for the border of a word; no pair with it has a rank.
        sym, nxt, prv = [*symbols.tolist(), _NONE], [*after.tolist(), n], before.tolist()
        active, rank_of = list(index), self._rank.get
        heapq.heapify(active)
        while active:
            rank = heapq.heappop(active)
            spots = index.pop(rank)
            a, b, c = self._left[rank], self._right[rank], self._made[rank]
            if a == b:
                spots.sort()  # of overlapping pairs the leftmost merges first
            for p in spots:
                q = nxt[p]
                if sym[p] != a or sym[q] != b:
                    continue
                r = nxt[q]
                sym[p], sym[q], nxt[p], prv[r] = c, _NONE, r, p
                o = prv[p]
                for key, spot in ((sym[o] << _SHIFT | c, o), (c << _SHIFT | sym[r], p)):
                    new = rank_of(key)
                    if new is not None:
                        if new in index:
                            index[new].append(spot)
                        else:
                            index[new] = [spot]
                            heapq.heappush(active, new)
        final = np.array(sym[:-1], dtype=np.int64)
        left = final != _NONE
        ids = final[left].astype("<u4").tobytes()
        stops = (4 * np.cumsum(left)[ends - 1]).tolist()
        return [ids[i:j] for i, j in zip([0, *stops], stops, strict=False)]

    def _pieces(self, text: str) -> list:
        """Keys of the text's parts: pieces to split (str), words (bytes) or special ids (int)."""
        if self._special_pattern and "<" in text and self._special_pattern.search(text):
            parts = self._special_pattern.split(text)
            return [k for i, part in enumerate(parts) for k in ([self._special[part]] if i % 2 else self._pieces(part))]
        if not self._plain.search(text):
            return text.lower().split()
        library = self._library
        shown = library.pre_tokenizer.pre_tokenize_str(library.normalizer.normalize_str(text)) if text else []
        return [bytes(map(self._byte_of.__getitem__, word)) for word, _ in shown]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each whole text as little-endian 32-bit integers."""
        pieces = [self._pieces(t) for t in texts]
        kept = self._kept
        if len(kept) > KEPT_PIECES:
            kept.clear()
        new = list(set(chain.from_iterable(pieces)).difference(kept))
        split = [self._split.findall(p) if isinstance(p, str) else [p] for p in new if not isinstance(p, int)]
        words = list({w if isinstance(w, bytes) else w.encode() for w in chain.from_iterable(split)})
        ids = dict(zip(words, self.encode_words(words), strict=True))
        parts = iter(split)
        for p in new:
            if isinstance(p, int):
                kept[p] = p.to_bytes(4, "little")
            else:
                kept[p] = b"".join([ids[w if isinstance(w, bytes) else w.encode()] for w in next(parts)])
        return [b"".join(map(kept.__getitem__, p)) for p in pieces]


def tokens_by_id(vocabulary: str) -> list[str]:
    """The tokens as written in the vocabulary, special tokens included, by their ids."""
    spec = json.loads(vocabulary)
    ids = spec["model"]["vocab"] | {t["content"]: t["id"] for t in spec["added_tokens"]}
    tokens = [""] * (max(ids.values()) + 1)
    for token, i in ids.items():
        tokens[i] = token
    return tokens


_encoders: dict[int, PairIndexEncoder] = {}


def _encoder(vocabulary: str) -> PairIndexEncoder:
    """One encoder per worker process and vocabulary."""
    key = hash(vocabulary)
    if key not in _encoders:
        _encoders[key] = PairIndexEncoder(vocabulary)
    return _encoders[key]


def encode(docs: DataFrame, vocabulary: str, keep: list[str], text: str = "text") -> DataFrame:
    """The columns ``keep`` and ``ids array<int>``, the token ids of the whole text.

    ``vocabulary`` is the JSON text of the tokenizer file. NULL and empty texts
    have no ids. Rows are independent: repeated rows and NULL keys stay as they are.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    fields = [docs.schema[c] for c in keep]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        for whole in batches:
            sizes = np.array([x or 0 for x in pc.binary_length(whole.column(len(keep))).to_pylist()])
            for batch in row_slices(whole, sizes, SLICE_BYTES):
                ids = encoder.encode([t or "" for t in batch.column(len(keep)).to_pylist()])
                cuts = np.concatenate(([0], np.cumsum([len(x) // 4 for x in ids]))).astype(np.int32)
                flat = pa.array(np.frombuffer(b"".join(ids), dtype=np.int32))
                lists = pa.ListArray.from_arrays(pa.array(cuts), flat)
                yield pa.RecordBatch.from_arrays([*batch.columns[: len(keep)], lists], names=[*keep, "ids"])

    schema = T.StructType([*fields, T.StructField("ids", T.ArrayType(T.IntegerType()))])
    return docs.select(*keep, text).mapInArrow(run, schema)


def decode(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """``encoded`` with ``decoded string``, the tokens its ``ids`` stand for, joined by blanks."""
    shared = encoded.sparkSession.sparkContext.broadcast(tokens_by_id(vocabulary))
    at, names = encoded.columns.index("ids"), encoded.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = shared.value.__getitem__
        for whole in batches:
            sizes = np.array([x or 0 for x in pc.list_value_length(whole.column(at)).to_pylist()])
            for batch in row_slices(whole, sizes, SLICE_BYTES // 4):
                lists = batch.column(at)
                flat, cuts = lists.flatten().to_numpy().tolist(), np.concatenate(([0], np.cumsum(pc.list_value_length(lists).fill_null(0).to_numpy())))
                texts = [" ".join(map(token, flat[i:j])) for i, j in zip(cuts[:-1], cuts[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=[*names, "decoded"])

    return encoded.mapInArrow(run, T.StructType([*encoded.schema, T.StructField("decoded", T.StringType())]))
