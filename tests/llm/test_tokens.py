"""Ids equal those of the tokenizer library, and token files give them back."""

from __future__ import annotations

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from stagehand.llm import bpe, token_files
from stagehand.llm.jobs import BYTE_VOCABULARY, WORD_VOCABULARY, read_vocabulary
from stagehand.session import new_work_dir

SPECIAL = [
    "Hello World <|endoftext|> İ ς ΑΣ x\x1cy\x85z", "<|ENDOFTEXT|> a", "the<|startoftext|>the", "aaaaaaa aaaa aaa", "don't I'LL 12.5$$",
    "  a  b ", "a\n b", "a \nb", "a\n\nb c", " ", "a　b", "é ẛ̣",
]


@pytest.fixture(scope="module")
def libraries():
    return {name: Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name)) for name in (WORD_VOCABULARY, BYTE_VOCABULARY)}


def test_encoding_and_decoding_match_the_library(spark, odd_docs, no_docs, libraries):
    library, vocabulary = libraries[WORD_VOCABULARY], read_vocabulary(WORD_VOCABULARY)
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame([(100, t) for t in SPECIAL], "doc_id long, text string"))
    rows = bpe.decode(bpe.encode(docs, vocabulary, ["doc_id", "text"]), vocabulary).collect()
    assert len(rows) == docs.count()
    for r in rows:
        ids = library.encode(r.text or "", add_special_tokens=False).ids
        assert (r.ids, r.decoded) == (ids, library.decode(ids, skip_special_tokens=False))
    assert bpe.encode(no_docs, vocabulary, ["doc_id"]).collect() == []


def test_packed_values_come_back():
    values = np.array([0, 1, 255, 256, 65535, 65536, 2**24 - 1, 2**24, 2**32 - 1], dtype=np.uint32)
    for n in range(len(values) + 1):
        control, data = token_files.pack(values[:n])
        assert len(control) == -(-n // 4)
        assert (token_files.unpack(control, data, n) == values[:n]).all()


def test_token_files_give_back_all_ids_in_order(spark, odd_docs, libraries, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_IDS", 500)
    library, folder = libraries[BYTE_VOCABULARY], new_work_dir(spark, "test-tokens")
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame([(100 + i, t) for i, t in enumerate(SPECIAL)], "doc_id long, text string"))
    token_files.write_tokens(docs, read_vocabulary(BYTE_VOCABULARY), folder, end=0)
    read, start = token_files.read_tokens(spark, folder).orderBy("start").collect(), 0
    source = sorted(docs.collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0, r.text is not None, (r.text or "").encode()))
    assert len(read) == len(source)
    for r, (doc_id, text) in zip(read, source, strict=True):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        assert (r.doc_id, r.start, np.frombuffer(r.ids, "<u4").tolist()) == (doc_id, start, ids)
        start += len(ids)


def test_no_documents_make_empty_token_files(spark, no_docs):
    folder = new_work_dir(spark, "test-tokens")
    token_files.write_tokens(no_docs, read_vocabulary(BYTE_VOCABULARY), folder, end=0)
    assert token_files.read_tokens(spark, folder).collect() == []
