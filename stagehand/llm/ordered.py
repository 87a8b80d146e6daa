"""Running values over rows in sorted order, spread over as many tasks as the rows need.

A window function puts all rows of a group into one task. Here a group may span
any number of range partitions: each task runs over its own stretch and writes
it down, the few figures at the seams are added up, and a second pass puts in
what earlier stretches of the same group contribute.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stagehand.session import new_work_dir

#: Odd multipliers of the two chain hashes.
BASES = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)
_WORD = 1 << 64


def _powers(base: int, n: int) -> np.ndarray:
    """``base^0`` to ``base^n`` modulo 2^64."""
    out = np.full(n + 1, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _power(base: int, exponents: np.ndarray) -> np.ndarray:
    """``base`` to each of the ``exponents`` modulo 2^64."""
    out = np.ones(len(exponents), dtype=np.uint64)
    for bit in range(int(exponents.max(initial=0)).bit_length()):
        out[exponents >> bit & 1 == 1] *= np.uint64(pow(base, 1 << bit, _WORD))
    return out


def _stretch(batches: Iterator[pa.RecordBatch], group: list[str], value: str, chained: list[str], names: list[str]) -> Iterator[pa.RecordBatch]:
    """Position, preceding value and chain hashes of each row, as far as this task's rows tell."""
    from pyspark import TaskContext

    part, row, groups, last, count, previous = TaskContext.get().partitionId(), 0, 0, None, 0, 0
    chains = [np.uint64(0)] * len(chained)
    for batch in batches:
        n = batch.num_rows
        if not n:
            continue
        keys = np.stack([batch.column(g).to_numpy() for g in group])
        new = np.append(True, (keys[:, 1:] != keys[:, :-1]).any(axis=0))
        new[0] = last is None or bool((keys[:, 0] != last).any())
        at = np.arange(n)
        start = np.maximum.accumulate(np.where(new, at, -1))  # -1: goes on from the batch before
        goes_on, start = start < 0, np.maximum(start, 0)
        position = at - start + 1 + np.where(goes_on, count, 0)
        hashes = []
        for i, (name, base) in enumerate(zip(chained, BASES, strict=False)):
            up, down = _powers(base, n), _powers(pow(base, -1, _WORD), n)
            total = np.append(np.uint64(0), np.cumsum(batch.column(name).to_numpy().view(np.uint64) * up[1:]))
            since = (total[1:] - total[start]) * down[start]
            chain = np.where(goes_on, chains[i] + total[1:] * np.uint64(pow(base, count, _WORD)), since)
            chains[i] = chain[-1]
            hashes.append(pa.array(chain.view(np.int64)))
        values = batch.column(value).to_numpy()
        before = pa.array(np.append(previous, values[:-1]), mask=new)
        opening = groups + np.cumsum(new) <= 1
        found = [pa.array(position), before, *hashes, pa.array(np.full(n, part)), pa.array(row + at), pa.array(opening)]
        yield pa.RecordBatch.from_arrays([*batch.columns, *found], names=names)
        groups, row, last, count, previous = groups + int(new.sum()), row + n, keys[:, -1], int(position[-1]), values[-1]


def run_along(df: DataFrame, group: list[str], order: list[Column | str], value: str, chained: tuple[str, ...] = ()) -> DataFrame:
    """``df`` with running values along each ``group`` in ``order``.

    ``position`` counts from 1, ``before`` is the preceding row's ``value`` (NULL
    for the first). For each column of 64-bit hashes in ``chained`` (two at
    most), ``<name>_upto`` is a hash of all values up to this row in their order
    and ``<name>_until`` the same without this row (0 for the first). Columns
    named in ``group``, ``value`` and ``chained`` hold whole numbers, never NULL.
    Rows with equal keys get a fixed order when the sorted rows are written.
    """
    spark, width, chained = df.sparkSession, len(df.columns), list(chained)
    added = ["position", "before", *(f"{c}_upto" for c in chained)]
    longs = [T.StructField(c, T.LongType()) for c in (*added, "_part", "_row")]
    schema = T.StructType([*df.schema, *longs, T.StructField("_opening", T.BooleanType())])
    keys = [*group, *order]
    folder = new_work_dir(spark, "ordered")
    ordered = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    ordered.mapInArrow(lambda batches: _stretch(batches, group, value, chained, schema.names), schema).write.parquet(folder)
    rows = spark.read.schema(schema).parquet(folder)
    first, last = F.struct(*group), F.struct(*group, F.col(value).alias("_value"), *added, "_opening")
    # One row per partition. What its last group holds is carried into the next ones that go on with it.
    ends = rows.groupBy("_part").agg(F.min_by(first, "_row").alias("first"), F.max_by(last, "_row").alias("last")).orderBy("_part").collect()
    carried: dict[int, tuple[int, list[int], int]] = {}
    key, count, hashes = None, 0, [0] * len(chained)
    for part, start, end in ends:
        if tuple(start) == key:
            carried[part] = count, hashes, previous
        if tuple(start) != key or not end["_opening"]:
            count, hashes = 0, [0] * len(chained)
        hashes = [(h + end[f"{c}_upto"] * pow(base, count, _WORD)) % _WORD for h, c, base in zip(hashes, chained, BASES, strict=False)]
        key, count, previous = tuple(end[g] for g in group), count + end.position, end["_value"]

    def complete(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = lambda name: batch.column(name).to_numpy(zero_copy_only=False)
            part, opening, first = column("_part"), column("_opening"), column("_row") == 0
            position, missing = column("position").copy(), batch.column("before").is_null().to_numpy(zero_copy_only=False)
            before = batch.column("before").fill_null(0).to_numpy().copy()
            upto = [column(f"{c}_upto").view(np.uint64).copy() for c in chained]
            for p in set(part[opening].tolist()) & carried.keys():
                rows_before, earlier, last_value = carried[p]
                here = opening & (part == p)
                position[here] += rows_before
                for chain, base, so_far in zip(upto, BASES, earlier, strict=False):
                    chain[here] = chain[here] * np.uint64(pow(base, rows_before, _WORD)) + np.uint64(so_far)
                before[here & first], missing[here & first] = last_value, False
            until = [c - column(name).view(np.uint64) * _power(base, position) for c, name, base in zip(upto, chained, BASES, strict=False)]
            new = [pa.array(position), pa.array(before, mask=missing), *(pa.array(c.view(np.int64)) for c in (*upto, *until))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:width], *new], names=out.names)

    out = T.StructType([*df.schema, *longs[:-2], *(T.StructField(f"{c}_until", T.LongType()) for c in chained)])
    return rows.mapInArrow(complete, out)
