"""Streams over landing folders: CSV exports as files arrive, and the feed's
request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from stagehand.sources.csv import READ_OPTIONS

REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("window_start", T.StringType()),
        T.StructField("window_end", T.StringType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("elapsed_ms", T.LongType()),
    ]
)


def stage_csv_files(
    spark: SparkSession, folder: str, schema: T.StructType, target: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Stage CSV files as they land in ``folder``, each read once.

    The file source records processed files in the checkpoint, and the
    Parquet sink commits each batch atomically in its metadata log, so a
    restart neither skips nor repeats a file. Files must be moved into the
    folder whole (written elsewhere, then renamed), so none is read half.
    """
    stream = spark.readStream.options(**READ_OPTIONS).schema(schema).csv(folder)
    return (
        stream.writeStream.format("parquet")
        .option("path", target)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def request_window_counts(stream: DataFrame) -> DataFrame:
    """Streaming aggregate per (status, window): requests and elapsed time.

    Distinct windows per status are then a count over this small state, as
    streaming aggregates cannot count distinct values directly.
    """
    return stream.groupBy("status", "window_start", "window_end").agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum("elapsed_ms").alias("elapsed_sum"),
        F.count("elapsed_ms").alias("elapsed_n"),
    )


def status_counts(window_counts: DataFrame) -> DataFrame:
    """Per status (NULL for timeouts): requests, distinct windows, mean elapsed."""
    return window_counts.groupBy("status").agg(
        F.sum("requests").cast("bigint").alias("requests"),
        F.count_distinct("window_start", "window_end").alias("windows"),
        F.try_divide(F.sum("elapsed_sum").cast("double"), F.sum("elapsed_n").cast("double")).alias("mean_elapsed_ms"),
    )
