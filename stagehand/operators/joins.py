"""Joins that stay balanced when one key holds a large share of the rows.

``hot_keys`` finds the keys holding at least ``min_share`` of a table's rows in
one aggregate; there can be at most ``1 / min_share`` of them, so that set is
small by construction and safe to broadcast. ``salted_join`` then spreads each
hot key's rows on the large side over ``salts`` buckets (by a hash of a row
column, so a retried task puts every row in the same bucket again) and
replicates only the hot keys' rows of the other side to every bucket. Keys
that are not hot join as usual.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def hot_keys(df: DataFrame, on: Sequence[str], min_share: float = 0.01) -> DataFrame:
    """Keys holding at least ``min_share`` of the rows (at most 1/min_share keys)."""
    counts = df.groupBy(*on).agg(F.count(F.lit(1)).alias("_n"))
    total = df.agg(F.count(F.lit(1)).alias("_total"))
    return (
        counts.join(F.broadcast(total), F.lit(True))
        .where(F.col("_n") >= F.lit(min_share) * F.col("_total"))
        .select(*on, F.lit(True).alias("_hot"))
    )


def salted_join(
    big: DataFrame,
    small: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    salt_by: Column | None = None,
    salts: int = 64,
    min_share: float = 0.01,
    hot: DataFrame | None = None,
) -> DataFrame:
    """``big.join(small, on, how)`` with hot keys of ``big`` split into ``salts``
    buckets. ``how`` is ``inner`` or ``left``; ``salt_by`` is a column of ``big``
    that spreads rows (default: a hash of all its columns)."""
    on = list(on)
    hot = hot_keys(big, on, min_share) if hot is None else hot
    spread = F.pmod(F.xxhash64(salt_by if salt_by is not None else F.struct(*big.columns)), F.lit(salts))
    big_s = (
        big.join(F.broadcast(hot), on, "left")
        .withColumn("_salt", F.when(F.col("_hot"), spread).otherwise(F.lit(0)).cast("int"))
        .drop("_hot")
    )
    small_s = (
        small.join(F.broadcast(hot), on, "left")
        .withColumn(
            "_salt",
            F.explode(F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))),
        )
        .drop("_hot")
    )
    return big_s.join(small_s, on + ["_salt"], how).drop("_salt")
