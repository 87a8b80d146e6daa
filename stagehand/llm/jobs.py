"""Jobs that apply the training-data operators to a folder of tables.

Each takes a session and the folder holding ``<table>.parquet`` and returns one
row per document or page: integer keys, counts and digests, so that two runs
can be compared without moving texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stagehand.llm import (
    bpe,
    decontamination,
    language_id,
    line_dedup,
    personal_data,
    quality_model,
    quality_rules,
    sentence_pieces,
    similarity_join,
    token_files,
    warc,
    whitening,
)
from stagehand.session import new_work_dir, read_table, ship_package

WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def read_vocabulary(name: str, folder: str | None = None) -> str:
    """Text of a tokenizer file in ``folder`` (default: the folder TOKENIZER_DIR names)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def read_model(name: str, folder: str | None = None) -> bytes:
    """A binary tokenizer file in ``folder`` (default: the folder TOKENIZER_DIR names)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def held_out() -> Column:
    """The fifth of the documents that no model learns from: crc32 of the id as text is divisible by 5."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 0


def remove_boilerplate_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Every document without the lines that recur on several sources, and how many lines went."""
    clean = line_dedup.without_boilerplate(read_table(spark, tables, "documents"))
    return clean.select("row.doc_id", F.size("removed").cast("long").alias("n_removed"), "text")


def encode_decode_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Token ids of every document and the text they decode to, as counts and SHA-256 digests."""
    ship_package(spark)
    vocabulary = read_vocabulary(WORD_VOCABULARY)
    encoded = bpe.encode(read_table(spark, tables, "documents"), vocabulary, ["doc_id"])
    return bpe.decode(encoded, vocabulary).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def sentence_piece_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """SentencePiece ids of every document and the text they decode to, as counts and SHA-256 digests."""
    ship_package(spark)
    model = read_model(PIECE_MODEL)
    encoded = sentence_pieces.encode(read_table(spark, tables, "documents"), model, ["doc_id"])
    return sentence_pieces.decode(encoded.select("doc_id", "ids"), model).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_passages(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of each document are benchmark passages, and of which items."""
    ship_package(spark)
    found = decontamination.find_hits(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"), ["doc_id"])
    items = F.array_sort(F.array_distinct(F.col("hits")["item"]))
    n_words, n_hit = F.col("n_words").cast("long"), decontamination.hit_words(F.col("hits"))
    return found.select(
        "row.doc_id",
        n_words.alias("n_words"),
        n_hit.alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        decontamination.is_contaminated(n_words, n_hit).alias("contaminated"),
    )


def judge_quality_by_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Word, symbol and repetition counts of each document and whether the quality rules keep it."""
    judged = quality_rules.judge(read_table(spark, tables, "documents"), ["doc_id"])
    return judged.select(
        "row.doc_id", "words.n_words", "words.word_chars", "n_symbols", "lines.n_dup_lines", "words.n_repeat_words", "base_failed", "kept"
    )


def locate_personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data in each document: counts by kind and all spans as ``kind:start:end``."""
    found = personal_data.find_personal_data(read_table(spark, tables, "documents"), ["doc_id"])
    kinds = [kind.name for kind in personal_data.KINDS]
    written = lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])
    listed = lambda names: F.array_join(F.flatten(F.array(*(F.transform(k, written) for k in names))), ",")
    common = ["email", "ip", "card", "phone"]
    return found.select(
        "row.doc_id",
        *(F.size(k).cast("long").alias(f"n_{k}") for k in common),
        F.sha2(listed(common), 256).alias("base_sha256"),
        listed(kinds).alias("spans"),
    )


def token_file_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Write all documents as token files, each ended by id 0, and describe what the files hold."""
    ship_package(spark)
    folder = new_work_dir(spark, "tokens")
    token_files.write_tokens(read_table(spark, tables, "documents"), read_vocabulary(BYTE_VOCABULARY), folder, end=0)
    return token_files.read_tokens(spark, folder).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """For each document the size of its n-gram set and the group of near duplicates it belongs to."""
    ship_package(spark)
    joined = similarity_join.link_documents(read_table(spark, tables, "documents"), ["doc_id"])
    return joined.select("row.doc_id", F.col("n").cast("long").alias("n_shingles"), F.col("component").alias("component_id"))


def identify_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The predicted language of every document, learned from the documents that are not held out."""
    ship_package(spark)
    docs = read_table(spark, tables, "documents").select("doc_id", "text", "lang", held_out().alias("held_out"))
    model = language_id.fit(docs.where("not held_out"))
    found = language_id.predict(docs, model, ["doc_id", "held_out"])
    return found.select("row.doc_id", "row.held_out", F.col("lang").alias("lang_pred"), "score")


def score_quality(spark: SparkSession, tables: str) -> DataFrame:
    """The quality score of every document, learned from labelled documents that are not held out."""
    ship_package(spark)
    docs = read_table(spark, tables, "documents").select("doc_id", "text", held_out().alias("held_out"))
    labels = read_table(spark, tables, "labels").where(~held_out()).select("doc_id", F.col("quality").alias("label"))
    scored = quality_model.score(docs, quality_model.fit(docs, labels), ["doc_id", "held_out"])
    return scored.select("row.doc_id", "row.held_out", "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def archive_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Write all pages as web archives, read the archives back and describe each page's record."""
    ship_package(spark)
    folder = new_work_dir(spark, "pages")
    pages = read_table(spark, tables, "pages")
    warc.write_archives(pages, folder)
    records = warc.read_archives(spark, folder)
    named = lambda name: F.regexp_extract(warc.header(F.col("head"), name), "<urn:page:([^>]*)>", 1)
    text, kind = F.col("block").cast("string"), warc.header(F.col("head"), "WARC-Type")
    http = F.substring_index(text, "\r\n\r\n", 1)
    page = F.nullif(named("WARC-Record-ID"), F.lit("")).cast(pages.schema["page_id"].dataType)
    payload = F.substring(F.col("block"), F.octet_length(http) + 5, F.octet_length("block"))
    # A revisit has no payload of its own; its headers describe the one it refers to.
    revisit = F.col("record_type") == "revisit"
    told_bytes = warc.header(F.col("http"), "Content-Length").cast("long")
    told_digest = F.substring_index(warc.header(F.col("head"), "WARC-Payload-Digest"), ":", -1)
    return records.select(page.alias("page_id"), kind.alias("record_type"), http.alias("http"), payload.alias("payload"), "head").select(
        "page_id",
        F.when(revisit, told_bytes).otherwise(F.octet_length("payload")).cast("long").alias("payload_bytes"),
        F.when(revisit, told_digest).otherwise(warc.payload_digest(F.col("payload"))).alias("payload_digest"),
        "record_type",
        F.nullif(named("WARC-Refers-To"), F.lit("")).cast(pages.schema["page_id"].dataType).alias("refers_to"),
    )


def whiten_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The first four whitened components of every embedding, with the figures of the fit."""
    ship_package(spark)
    vectors = read_table(spark, tables, "embeddings")
    model = whitening.fit(vectors)
    of_fit = lambda value: F.lit(None if model is None else value(model))
    shares = F.array(*(F.lit(float(x)) for x in ([] if model is None else model.explained)))
    return whitening.transform(vectors, model, ["vec_id"]).select(
        "vec_id",
        "component",
        of_fit(lambda m: m.n).cast("long").alias("n"),
        F.col("deviation").try_cast("long").alias("deviation"),
        "whitened",
        F.get(shares, F.col("component") - 1).cast("double").alias("explained"),
        of_fit(lambda m: m.identity_error).cast("double").alias("identity_error"),
    )
