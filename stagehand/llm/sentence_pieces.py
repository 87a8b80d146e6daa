"""SentencePiece encoding that keeps track of where every piece came from.

The model's compiled character map is applied by longest prefix: at each place
the longest mapped string is replaced, anything else stays. Every byte of the
normalised text remembers the byte of the original it came from, so each piece
is projected back to a byte span of the original text, whatever the map, the
leading blank or removed white space did in between. The model then cuts the
normalised text with its own normaliser switched off.
"""

from __future__ import annotations

import codecs
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from stagehand.llm.text import row_slices

BLANK = "▁"  #: The visible character that stands for a blank in pieces.
#: Text bytes encoded and ids decoded at once; each takes some hundred bytes of a worker's memory.
AT_ONCE = 1 << 20

# Kinds of pieces in a model file.
_NORMAL, _UNKNOWN, _CONTROL, _USER_DEFINED, _UNUSED, _BYTE = range(1, 7)

codecs.register_error("each_byte", lambda e: ("�" * (e.end - e.start), e.end))


def character_rules(compiled: bytes) -> dict[str, str]:
    """The strings a compiled character map replaces, with their replacements.

    The map holds the byte size of a double-array trie (32 bits), the trie and
    its NUL-ended replacements. A unit of the trie keeps the byte that leads to
    it, a mark for a value below it and the distance to its followers.
    """
    if not compiled:
        return {}
    size = int.from_bytes(compiled[:4], "little")
    units = np.frombuffer(compiled, "<u4", size // 4, 4).astype(np.int64)
    values = compiled[4 + size :]
    followers = lambda at: at ^ ((units[at] >> 10) << ((units[at] >> 6) & 8))
    rules, level, letters = {}, np.zeros(1, np.int64), [b""]
    step = np.arange(1, 256)
    while len(level):
        base = followers(level)
        for i in np.flatnonzero(units[level] >> 8 & 1) if letters != [b""] else []:
            start = int(units[base[i]] & 0x7FFFFFFF)
            rules[letters[i].decode()] = values[start : values.index(0, start)].decode()
        spots = base[:, None] ^ step
        real = spots < len(units)
        rows, bytes_ = np.nonzero(real & ((units[np.where(real, spots, 0)] & 0x800000FF) == step))
        level = spots[rows, bytes_]
        letters = [letters[r] + bytes([b + 1]) for r, b in zip(rows.tolist(), bytes_.tolist(), strict=True)]
    return rules


class AlignedNormaliser:
    """Normalises texts as a model asks and tells where each byte came from."""

    def __init__(self, compiled: bytes, leading_blank: bool, single_blanks: bool, kept: list[str] = ()):
        """``kept`` strings are never changed; ``single_blanks`` drops blanks at the ends and repeated ones."""
        rules = character_rules(compiled)
        self._rules = [{k: k for k in kept}, rules]
        self._lengths = [{}, {}]
        for lengths, table in zip(self._lengths, self._rules, strict=True):
            for source in table:
                lengths.setdefault(source[0], set()).add(len(source))
        self._lengths = [{c: sorted(n, reverse=True) for c, n in x.items()} for x in self._lengths]
        first = {*self._lengths[0], *self._lengths[1]}
        self._mapped = re.compile("[" + "".join(map(re.escape, sorted(first))) + "]") if first else None
        self._leading_blank, self._single_blanks = leading_blank, single_blanks

    def _replacement(self, text: str, at: int) -> tuple[int, str] | None:
        """Length and replacement of the longest mapped string at ``at``."""
        for lengths, table in zip(self._lengths, self._rules, strict=True):
            for n in lengths.get(text[at], ()):
                if text[at : at + n] in table:
                    return n, table[text[at : at + n]]
        return None

    def __call__(self, text: str) -> tuple[str, np.ndarray]:
        """The normalised text with visible blanks, and the original byte behind each of its bytes and its end."""
        plain, done, parts, origins, offset = 0, 0, [], [], 0
        while self._mapped and (found := self._mapped.search(text, done)):
            at = found.start()
            rule = self._replacement(text, at)
            if rule is None:
                done = at + 1
                continue
            before, new = text[plain:at], rule[1]
            size = len(before.encode())
            origins += [np.arange(offset, offset + size), np.full(len(new.encode()), offset + size)]
            parts += [before, new]
            plain = done = at + rule[0]
            offset += size + len(text[at:done].encode())
        rest = text[plain:]
        parts.append(rest)
        origins.append(np.arange(offset, offset + len(rest.encode()) + 1))
        out, origin = "".join(parts), np.concatenate(origins)
        raw = np.frombuffer(out.encode(), np.uint8)
        blank = raw == 32
        if self._single_blanks and len(raw):
            keep = ~(blank & np.concatenate(([True], blank[:-1])))
            if keep.any() and blank[last := int(np.flatnonzero(keep)[-1])]:
                keep[last:] = False
                origin[-1] = origin[last]
            out = raw[keep].tobytes().decode()
            origin, blank = origin[np.append(keep, True)], blank[keep]
        if not out:
            return "", np.zeros(1, np.int64)
        origin = np.repeat(origin, np.append(np.where(blank, 3, 1), 1))
        out = out.replace(" ", BLANK)
        if self._leading_blank:
            return BLANK + out, np.concatenate((np.full(3, origin[0]), origin))
        return out, origin


class PieceEncoder:
    """Encodes and decodes with one model file (its bytes)."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

        spec = sentencepiece_model_pb2.ModelProto.FromString(model)
        rules = spec.normalizer_spec
        if spec.trainer_spec.treat_whitespace_as_suffix or not rules.escape_whitespaces:
            raise ValueError("pieces must mark the blank before a word")
        kept = [p.piece for p in spec.pieces if p.type == _USER_DEFINED]
        self._normalise = AlignedNormaliser(rules.precompiled_charsmap, rules.add_dummy_prefix, rules.remove_extra_whitespaces, kept)
        self._drops_blank = rules.add_dummy_prefix or rules.remove_extra_whitespaces
        self._unknown = next(i for i, p in enumerate(spec.pieces) if p.type == _UNKNOWN)
        self._marked = np.array([p.type != _BYTE and p.piece.startswith(BLANK) for p in spec.pieces])
        self._control = np.array([p.type == _CONTROL for p in spec.pieces])
        self._is_byte = np.array([p.type == _BYTE for p in spec.pieces])
        self._size = np.where(self._is_byte, 1, [len(p.piece.encode()) for p in spec.pieces])
        shown = {_BYTE: lambda p: bytes([int(p, 16)]), _CONTROL: lambda p: b"", _UNKNOWN: lambda p: spec.trainer_spec.unk_surface.encode()}
        self._shown = [shown.get(p.type, lambda x: x.replace(BLANK, " ").encode())(p.piece[1:-1] if p.type == _BYTE else p.piece) for p in spec.pieces]
        rules.precompiled_charsmap, rules.add_dummy_prefix = b"", False
        rules.remove_extra_whitespaces = rules.escape_whitespaces = False
        self._model = SentencePieceProcessor(model_proto=spec.SerializeToString())

    def encode(self, texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Piece ids of each text and the first and last-but-one byte each covers in it.

        A character spelled in byte pieces belongs to the last of them; the
        others are empty spans at its start.
        """
        normal = [self._normalise(t) for t in texts]
        for (text, origin), found in zip(normal, self._model.encode([n for n, _ in normal], num_threads=1), strict=True):
            ids = np.array(found, dtype=np.int32)
            sizes = self._size[ids]
            if (ids == self._unknown).any():  # an unknown piece is as long as the text it covers
                sizes = np.array([len(p.encode()) for p in self._model.encode(text, out_type=str)])
            ends = np.cumsum(sizes)
            starts = ends - sizes
            spelled = self._is_byte[ids]
            if spelled.any():
                raw = np.frombuffer(text.encode() + b" ", np.uint8)
                inside = spelled & (raw[starts] & 0xC0 == 0x80)
                begun = np.maximum.accumulate(np.where(inside, 0, starts))
                unfinished = spelled & (raw[ends] & 0xC0 == 0x80)
                starts, ends = np.where(inside, begun, starts), np.where(unfinished, begun, ends)
            yield ids, origin[starts], origin[ends]

    def decode(self, ids: np.ndarray) -> str:
        """The text behind piece ids; bytes that are no character become U+FFFD one by one."""
        # Control pieces have no text, but bytes on both sides of one never make a character together.
        runs = np.split(ids, np.flatnonzero(self._control[ids])) if len(ids) else []
        text = "".join(b"".join(map(self._shown.__getitem__, run.tolist())).decode(errors="each_byte") for run in runs)
        # The blank that encoding puts before a text goes again.
        visible = next((i for i in ids.tolist() if self._shown[i]), None)
        return text[1:] if self._drops_blank and visible is not None and self._marked[visible] else text


_encoders: dict[int, PieceEncoder] = {}


def _encoder(model: bytes) -> PieceEncoder:
    """One encoder per worker process and model."""
    key = hash(model)
    if key not in _encoders:
        _encoders[key] = PieceEncoder(model)
    return _encoders[key]


def _lists(values: list[np.ndarray], sizes: np.ndarray) -> pa.ListArray:
    flat = np.concatenate(values).astype(np.int32) if values else np.zeros(0, np.int32)
    return pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)), pa.array(flat))


def encode(docs: DataFrame, model: bytes, keep: list[str], text: str = "text") -> DataFrame:
    """The columns ``keep``, the piece ids of the whole text and the bytes each piece covers.

    ``ids``, ``starts`` and ``ends`` are arrays of equal length; the i-th piece
    covers the bytes from ``starts[i]`` to before ``ends[i]`` of the text in
    UTF-8, an added blank none. ``model`` holds the bytes of a SentencePiece
    file. NULL and empty texts have no pieces. Rows are independent: repeated
    rows and NULL keys stay as they are, other columns play no part.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = [*keep, "ids", "starts", "ends"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            sizes = pc.binary_length(whole.column(len(keep))).fill_null(0).to_numpy(zero_copy_only=False)
            for batch in row_slices(whole, sizes, AT_ONCE):
                texts = [t or "" for t in batch.column(len(keep)).to_pylist()]
                ids, starts, ends = map(list, zip(*_encoder(shared.value).encode(texts), strict=True))
                counts = np.array([len(x) for x in ids])
                yield pa.RecordBatch.from_arrays([*batch.columns[: len(keep)], *(_lists(x, counts) for x in (ids, starts, ends))], names=names)

    lists = [T.StructField(n, T.ArrayType(T.IntegerType())) for n in names[len(keep) :]]
    return docs.select(*keep, text).mapInArrow(run, T.StructType([*(docs.schema[c] for c in keep), *lists]))


def decode(encoded: DataFrame, model: bytes) -> DataFrame:
    """``encoded`` with ``decoded string``, the text behind its ``ids`` (NULL ids: empty)."""
    shared = encoded.sparkSession.sparkContext.broadcast(model)
    at, names = encoded.columns.index("ids"), [*encoded.columns, "decoded"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            sizes = pc.fill_null(pc.list_value_length(whole.column(at)), 0).to_numpy(zero_copy_only=False)
            for batch in row_slices(whole, sizes, AT_ONCE):
                lists = batch.column(at)
                cuts = np.cumsum(pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False))
                texts = [_encoder(shared.value).decode(x) for x in np.split(lists.flatten().to_numpy(), cuts[:-1])] if len(cuts) else []
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=names)

    return encoded.mapInArrow(run, T.StructType([*encoded.schema, T.StructField("decoded", T.StringType())]))
