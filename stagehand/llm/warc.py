"""Write web pages as WARC archives and read archives back in parallel.

Archives are plain WARC 1.0 files written by Spark's text writer, so they can
live in any store Spark knows and a lost executor leaves no partial file behind.

A large archive is read by many tasks, and none of them can tell whether the
magic line ``WARC/1.0`` it meets begins a record or lies inside a payload. So
each occurrence is a candidate that names its successor: the offset at which the
next record must begin by its own length. Only candidates that the chain from
the start of the file reaches are records. Consecutive candidates that confirm
each other form a run within a task; the runs of a file are then followed by
pointer jumping, whose rounds grow with the logarithm of their number.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stagehand.session import cut_lineage, new_work_dir

MAGIC = "WARC/1.0\r\n"
#: Payloads of at least so many bytes are stored once.
LEAST_REVISIT_BYTES = 0
#: Up to so many repeated payloads, their first records are sent to every task.
BROADCAST_PAYLOADS = 500_000

_BASE32_BY_VALUE = ("0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")
_LENGTH = re.compile(rb"(?i)(?:^|\r\n)Content-Length:[ \t]*([0-9]{1,18})[ \t]*\r\n")


def payload_digest(payload: Column) -> Column:
    """SHA-1 of a payload in base 32, as WARC headers carry it."""
    part = lambda i: F.lpad(F.conv(F.substring(F.sha1(payload), 10 * i + 1, 10), 16, 32), 8, "0")
    return F.translate(F.concat(*(part(i) for i in range(4))), *_BASE32_BY_VALUE)


def write_archives(pages: DataFrame, folder: str, date: str = "2000-01-01T00:00:00Z", least_bytes: int = LEAST_REVISIT_BYTES) -> None:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) into WARC files in ``folder``.

    Of equal payloads of at least ``least_bytes`` bytes the page with the
    smallest id is a response and the others revisit it. A NULL ``html`` is an
    empty payload, a NULL ``url`` is left out, and white space in one is
    escaped. Repeated rows of a response's id are all responses; a NULL id is
    never revisited and revisits like any other.
    """
    html = F.coalesce("html", F.lit(""))
    rows = pages.select(
        "page_id",
        F.regexp_replace("url", r"\s", "%20").alias("url"),
        html.alias("html"),
        F.octet_length(html).alias("bytes"),
        payload_digest(html).alias("digest"),
    )
    equal = rows.where(F.col("bytes") >= least_bytes).groupBy("digest")
    equal = equal.agg(F.count(F.lit(1)).alias("times"), F.min("page_id").alias("first"))
    repeated = cut_lineage(equal.where("times > 1 and first is not null").select("digest", "first"))
    if repeated.count() <= BROADCAST_PAYLOADS:
        repeated = F.broadcast(repeated)
    revisits = F.col("first").isNotNull() & (F.col("bytes") >= least_bytes) & ~F.col("page_id").eqNullSafe(F.col("first"))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"),
        line("Content-Length", F.col("bytes").cast("string")),
        F.lit("\r\n"),
    )
    block = F.concat(http, F.when(revisits, "").otherwise(F.col("html")))
    head = F.concat(
        F.lit(MAGIC),
        line("WARC-Type", F.when(revisits, "revisit").otherwise("response")),
        line("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">"))),
        F.coalesce(line("WARC-Target-URI", F.col("url")), F.lit("")),
        line("WARC-Date", F.lit(date)),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        F.when(
            revisits,
            F.concat(
                line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.0/revisit/identical-payload-digest")),
                line("WARC-Refers-To", F.concat(F.lit("<urn:page:"), F.col("first").cast("string"), F.lit(">"))),
            ),
        ).otherwise(""),
        F.lit("Content-Type: application/http; msgtype=response\r\n"),
        line("Content-Length", F.octet_length(block).cast("string")),
        F.lit("\r\n"),
    )
    # The writer ends every row with the line feed that closes a record.
    records = rows.join(repeated, "digest", "left").select(F.concat(head, block, F.lit("\r\n\r")).alias("value"))
    records.write.option("lineSep", "\n").text(folder)


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What follows each magic line, with its place in the split and the successor its length names."""
    names = ["file", "split", "run", "at", "size", "next", "head", "body"]
    file, split, at, run, expected = None, None, 0, 0, None
    for batch in batches:
        rows = []
        for path, start, content in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if (path, start) != (file, split):
                file, split, at, run, expected = path, start, 0, 0, None
            size = len(content) + len(MAGIC)
            if split == 0 and at == 0:  # what stands before the file's first magic line
                rows.append((file, split, -1, None, size, None, None, None))
            else:
                end = content.find(b"\r\n\r\n")
                length = _LENGTH.search(content, 0, end + 2) if end >= 0 else None
                begin = at - len(MAGIC)
                follows = at + end + 4 + int(length[1]) + 4 if length else None
                run += begin != expected
                expected = follows
                head = content[:end] if length else None
                rows.append((file, split, run, begin, size, follows, head, content[end + 4 :] if length else content))
            at += size
        kinds = [pa.string(), *[pa.int64()] * 5, pa.binary(), pa.binary()]
        columns = zip(*rows, strict=True) if rows else [()] * len(kinds)
        yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(columns, kinds, strict=True)], names=names)


def _reached_runs(found: DataFrame) -> DataFrame:
    """``file, split, run, entry`` of the runs that the chain from each file's start reaches, and where it enters them."""
    runs = found.groupBy("file", "split", "run").agg(F.min("at").alias("begin"), F.max_by("next", "at").alias("end"))
    ends = runs.select("file", F.col("split").alias("s"), F.col("run").alias("r"), F.col("end").alias("at"))
    steps = ends.join(found.select("file", "at", "split", "run"), ["file", "at"]).select(
        "file", F.struct("s", "r").alias("node"), F.struct("split", "run").alias("next"), F.col("at").alias("entry")
    )
    steps = cut_lineage(steps)
    entries = steps.select("file", F.col("node").alias("from"), F.col("next").alias("node"), "entry")
    reached = cut_lineage(runs.where("begin = 0").select("file", F.struct("split", "run").alias("node")))
    jumps, count = steps.select("file", "node", "next"), 0
    while (now := reached.count()) != count:
        count = now
        further = reached.join(jumps, ["file", "node"]).select("file", F.col("next").alias("node"))
        reached = cut_lineage(reached.union(further).distinct())
        onward = jumps.select("file", F.col("node").alias("next"), F.col("next").alias("after"))
        jumps = cut_lineage(jumps.join(onward, ["file", "next"]).select("file", "node", F.col("after").alias("next")))
    entered = entries.join(reached.select("file", F.col("node").alias("from")), ["file", "from"]).select("file", "node", "entry")
    starts = runs.where("begin = 0").select("file", F.struct("split", "run").alias("node"), F.lit(0).cast("long").alias("entry"))
    return entered.union(starts).groupBy("file", "node.split", "node.run").agg(F.min("entry").alias("entry"))


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The records of all archives in ``folder``: ``file``, ``at`` (offset), ``head`` (WARC headers) and ``block``.

    A file that does not begin with a record has none; a record cut off by the
    end of its file keeps the bytes there are.
    """
    text = spark.read.option("lineSep", MAGIC).text(folder)
    text = text.select("_metadata.file_path", "_metadata.file_block_start", F.col("value").cast("binary").alias("value"))
    work = new_work_dir(spark, "archives")
    schema = "file string, split long, run long, at long, size long, next long, head binary, body binary"
    text.mapInArrow(_candidates, schema).write.option("compression", "zstd").parquet(work)
    pieces = spark.read.parquet(work)
    splits = pieces.groupBy("file", "split").agg(F.sum("size").alias("bytes"))
    earlier = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("bytes").over(earlier), F.lit(0))
    # One row per split of a file: small enough for every task.
    starts = F.broadcast(splits.select("file", "split", before.alias("start")))
    placed = pieces.join(starts, ["file", "split"]).where("run >= 0")
    placed = placed.withColumns({c: F.col("start") + F.col(c) for c in ("at", "next")})
    reached = cut_lineage(_reached_runs(cut_lineage(placed.select("file", "split", "run", "at", "next"))))
    known = placed.join(reached, ["file", "split", "run"], "left")
    known = known.withColumn("is_record", F.coalesce(F.col("at") >= F.col("entry"), F.lit(False)))
    records = known.where("is_record and head is not null")
    wanted = F.col("next") - F.col("at") - len(MAGIC) - F.octet_length("head") - 8
    whole = F.octet_length("body") >= wanted
    cut = lambda body: F.substring(body, F.lit(1), wanted.cast("int"))
    # Magic lines inside a payload split it; its parts lie between the record and its successor.
    broken = records.where(~whole).select("file", "at", "next", "head", "body")
    content = F.when(F.col("head").isNull(), F.col("body")).otherwise(F.concat("head", F.lit(b"\r\n\r\n"), "body"))
    parts = known.where("not is_record").select(F.col("file").alias("of"), F.col("at").alias("place"), content.alias("part"))
    inside = (F.col("file") == F.col("of")) & (F.col("place") > F.col("at")) & (F.col("place") < F.col("next"))
    joined = broken.join(parts, inside, "left").groupBy("file", "at", "next", "head")
    joined = joined.agg(F.first("body").alias("body"), F.array_sort(F.collect_list(F.struct("place", "part"))).alias("parts"))
    add = lambda done, x: F.when(x["place"].isNull(), done).otherwise(F.concat(done, F.lit(MAGIC.encode()), x["part"]))
    mended = F.aggregate("parts", F.col("body"), add)
    restored = joined.select("file", "at", "next", "head", mended.alias("body"))
    complete = records.where(whole).select("file", "at", "next", "head", "body").unionByName(restored)
    return complete.select("file", "at", F.col("head").cast("string").alias("head"), cut(F.col("body")).alias("block"))


def header(head: Column, name: str) -> Column:
    """Value of a header, NULL if it is missing."""
    return F.nullif(F.regexp_extract(head, rf"(?im)^{re.escape(name)}:[ \t]*([^\r\n]*?)[ \t]*\r?$", 1), F.lit(""))
