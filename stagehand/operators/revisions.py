"""Keep the latest revision of each key (an upsert expressed as an aggregate).

``max_by`` over a struct of the ordering columns is an ordinary aggregate, so
Spark combines partially on the map side before the shuffle: a key with very
many revisions costs one row per partition, not one task holding them all.
The merge is associative, commutative and idempotent, which is what makes
micro-batch upserts and replays safe.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagehand.functions.metrics import col


def latest_by_key(df: DataFrame, key: str, order_by: Sequence[str], columns: Sequence[str] | None = None) -> DataFrame:
    """One row per non-NULL ``key``: the row with the greatest ``order_by`` tuple.

    Tuples compare field by field with NULL lowest. ``columns`` are the output
    columns (default: all of ``df``).
    """
    columns = list(columns or df.columns)
    payload = F.struct(*[col(c).alias(c) for c in columns])
    order = F.struct(*[col(c).alias(c) for c in order_by])
    return (
        df.where(col(key).isNotNull())
        .groupBy(col(key).alias("_key"))
        .agg(F.max_by(payload, order).alias("_row"))
        .select("_row.*")
    )
