"""Aggregate metrics as ``Column`` builders, so profiles and rules combine them
into one aggregate (one scan) instead of one job per column and metric.

Two meanings of "missing" stay separate:

* ``null_count``: NULL only; empty strings, zeros and NaN are values.
* ``blank_count``: NULL or the empty value of the column's type (``''``, 0,
  false, an empty array or map), which is what a record feed treats as absent.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

FLOATING = (T.DoubleType, T.FloatType)
INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
NUMERIC = FLOATING + INTEGRAL + (T.DecimalType,)


def col(name: str) -> Column:
    """A column reference that tolerates dots and spaces in the name."""
    return F.col("`" + name.replace("`", "``") + "`")


def type_name(dtype: T.DataType) -> str:
    """Spell a Spark type the way profile reports do, e.g. ``IntegerType()``."""
    return str(dtype)


def row_count() -> Column:
    return F.count(F.lit(1))


def null_count(c: Column) -> Column:
    return F.count_if(c.isNull())


def nan_count(c: Column, dtype: T.DataType) -> Column:
    """NaN count for floating columns; NULL (as bigint) for other types."""
    if isinstance(dtype, FLOATING):
        return F.count_if(F.isnan(c))
    return F.lit(None).cast("bigint")


def distinct_key(c: Column, dtype: T.DataType) -> Column:
    """A comparable stand-in for a value, so maps can be counted distinctly."""
    if isinstance(dtype, T.MapType):
        return F.array_sort(F.map_entries(c))
    return c


def distinct_count(c: Column, dtype: T.DataType) -> Column:
    """Exact distinct count with NULL counted as one value.

    Wrapping the value in a struct keeps NULL as a distinct value; Spark
    normalises NaN and -0.0 in grouping keys, so all NaNs are one value and
    0.0 equals -0.0.
    """
    return F.count_distinct(F.struct(distinct_key(c, dtype).alias("v")))


def is_blank(c: Column, dtype: T.DataType) -> Column:
    """True when a value is NULL or the empty value of its type."""
    if isinstance(dtype, T.StringType):
        empty = c == F.lit("")
    elif isinstance(dtype, NUMERIC):
        empty = c == F.lit(0)
    elif isinstance(dtype, T.BooleanType):
        empty = ~c
    elif isinstance(dtype, (T.ArrayType, T.MapType)):
        empty = F.size(c) == 0
    else:
        empty = F.lit(False)
    return c.isNull() | F.coalesce(empty, F.lit(False))


def blank_count(c: Column, dtype: T.DataType) -> Column:
    return F.count_if(is_blank(c, dtype))


def value_range(c: Column) -> tuple[Column, Column]:
    """Smallest and largest value in the column's own order (text by code point)."""
    return F.min(c), F.max(c)


def pct(part: Column, whole: Column) -> Column:
    """100 * part / whole as double, NULL when whole is 0."""
    return F.try_divide(part.cast("double") * F.lit(100.0), whole.cast("double"))
