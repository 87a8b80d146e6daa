"""SentencePiece encoding agrees with the library in ids, spans and decoded text, with and without a character map."""

from __future__ import annotations

import random

import numpy as np
import pytest

sentencepiece = pytest.importorskip("sentencepiece")

from stagehand.llm import sentence_pieces
from stagehand.llm.jobs import PIECE_MODEL, read_model, sentence_piece_round_trip

#: Characters that a compatibility map changes, joins or leaves, blanks of every kind and byte-spelled ones.
LETTERS = "ab  \n\té㍿ﬁᚠ🧿▁΅゙カ1２"


def with_character_map(model: bytes) -> bytes:
    """The same pieces with the library's own compatibility map and white space rules."""
    from sentencepiece import sentencepiece_model_pb2 as formats

    spec = formats.ModelProto.FromString(model)
    rules = sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_model_proto()
    spec.normalizer_spec.CopyFrom(formats.ModelProto.FromString(rules).normalizer_spec)
    return spec.SerializeToString()


@pytest.mark.parametrize("mapped", [False, True])
def test_ids_spans_and_text_match_the_library(mapped):
    model = with_character_map(read_model(PIECE_MODEL)) if mapped else read_model(PIECE_MODEL)
    library, ours = sentencepiece.SentencePieceProcessor(model_proto=model), sentence_pieces.PieceEncoder(model)
    draw = random.Random(7)
    texts = ["", " ", "  a  b ", "</s><s> <0x0A> <unk>", "a\x00b", "x" * 5000]
    texts += ["".join(draw.choices(LETTERS, k=draw.randint(1, 30))) for _ in range(500)]
    for text, (ids, starts, ends) in zip(texts, ours.encode(texts), strict=True):
        expected = [(p.id, p.begin, p.end) for p in library.encode(text, return_type="proto").pieces]
        assert list(zip(ids.tolist(), starts.tolist(), ends.tolist(), strict=True)) == expected, text
        assert ours.decode(ids) == library.decode(ids.tolist())


def test_any_ids_decode_as_in_the_library():
    model = read_model(PIECE_MODEL)
    library, ours = sentencepiece.SentencePieceProcessor(model_proto=model), sentence_pieces.PieceEncoder(model)
    draw = random.Random(3)
    for _ in range(500):
        ids = [draw.choice([0, 1, 2, draw.randrange(3, 259), draw.randrange(32_000)]) for _ in range(draw.randint(0, 8))]
        assert ours.decode(np.array(ids, dtype=int)) == library.decode(ids)


def test_odd_documents(spark, odd_docs, no_docs):
    model = read_model(PIECE_MODEL)
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    keep = ["doc_id", "text", "row"]
    rows = sentence_pieces.decode(sentence_pieces.encode(odd_docs, model, keep), model).collect()
    assert len(rows) == odd_docs.count()
    for r in rows:
        text = r.text or ""
        assert r.ids == library.encode(text) and r.decoded == text.replace("▁", " ")
        covered = b"".join(text.encode()[a:b] for a, b in zip(r.starts, r.ends, strict=True))
        assert covered == text.encode()
    assert sentence_pieces.decode(sentence_pieces.encode(no_docs, model, ["doc_id"]), model).count() == 0


def test_digests(spark, tmp_path):
    import hashlib

    texts = {1: "Zwei  Wörter\n", 2: None, 3: ""}
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    library = sentencepiece.SentencePieceProcessor(model_proto=read_model(PIECE_MODEL))
    for r in sentence_piece_round_trip(spark, str(tmp_path)).collect():
        ids = library.encode(texts[r.doc_id] or "")
        digest = lambda x: hashlib.sha256(x.encode()).hexdigest()
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == (len(ids), digest(",".join(map(str, ids))), digest(texts[r.doc_id] or ""))
