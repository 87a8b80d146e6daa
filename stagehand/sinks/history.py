"""The history of a table that arrives as successive full loads.

A version is a longest run of successive loads that hold a row unchanged. Each
load writes the versions it ends and the versions that hold in it; versions
ended earlier are never written again, so a load costs as much as the table,
however long its history. A load counts once its files are complete; loading
it again changes nothing.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stagehand.functions.metrics import col
from stagehand.sinks import fs
from stagehand.sinks.staging import StagingError

INSERTED, UPDATED = "inserted", "updated"


@dataclass
class SnapshotHistory:
    """Versions of the rows of one table, told apart by ``key`` (never NULL, unique within a load)."""

    spark: SparkSession
    root: str
    key: str

    def loads(self) -> list[int]:
        """Numbers of the loads processed so far."""
        names = fs.list_names(self.spark, self.root)
        return sorted(int(n[5:]) for n in names if n.startswith("load=") and fs.exists(self.spark, f"{self.root}/{n}/_SUCCESS"))

    def _part(self, load: int, ended: bool) -> DataFrame:
        schema = T.StructType.fromJson(json.loads(fs.read_text(self.spark, f"{self.root}/schema={load:08d}")))
        return self.spark.read.schema(schema).parquet(f"{self.root}/load={load:08d}").where(F.col("ended") == int(ended)).drop("ended")

    def add(self, snapshot: DataFrame, load: int) -> bool:
        """Process one full load; False if it had been processed before.

        Loads come in the order of their numbers. Rows are the same if all
        columns are, NULL being equal to NULL; a column that only one of two
        loads has is NULL in the other.
        """
        done = self.loads()
        if load in done:
            return False
        if done and load < done[-1]:
            raise StagingError(f"load {load} comes after load {done[-1]}")
        new = snapshot.select(col(self.key).alias("_key"), F.struct(*(col(c) for c in snapshot.columns)).alias("new"))
        if done:
            held = self._part(done[-1], ended=False)
            columns = held.select("row.*").schema
            added = [f for f in snapshot.schema if f.name not in columns.names]
            every = [*columns, *added]
            aligned = lambda row, present: F.struct(*((row[f.name] if f.name in present else F.lit(None).cast(f.dataType)).alias(f.name) for f in every))
            old = held.select(F.col("row")[self.key].alias("_key"), "first_load", "change", aligned(F.col("row"), columns.names).alias("old"))
            new = new.select("_key", aligned(F.col("new"), snapshot.columns).alias("new"))
        else:
            kind = new.schema["new"].dataType.simpleString()
            old = new.select("_key", F.lit(None).cast("int").alias("first_load"), F.lit("").alias("change"), F.lit(None).cast(kind).alias("old")).limit(0)
        before = F.lit(done[-1] if done else None).cast("int")
        there, here = F.col("old").isNotNull(), F.col("new").isNotNull()
        same = there & here & F.col("old").eqNullSafe(F.col("new"))
        version = lambda row, first, last, change, ended: F.struct(
            row.alias("row"), first.alias("first_load"), last.alias("last_load"), change.alias("change"), F.lit(int(ended)).alias("ended")
        )
        this, none = F.lit(load).cast("int"), F.lit(None).cast("int")
        ended = version(F.col("old"), F.col("first_load"), before, F.col("change"), True)
        holds = F.when(same, version(F.col("new"), F.col("first_load"), none, F.col("change"), False)).otherwise(
            version(F.col("new"), this, none, F.when(there, UPDATED).otherwise(INSERTED), False)
        )
        versions = F.array(F.when(there & ~same, ended), F.when(here, holds))
        found = old.join(new, "_key", "full").select(F.explode(F.filter(versions, lambda v: v.isNotNull())).alias("v")).select("v.*")
        # Files of a load that was cut short are replaced; both kinds of versions appear at once.
        fs.write_text(self.spark, f"{self.root}/schema={load:08d}", found.schema.json())
        found.write.mode("overwrite").partitionBy("ended").parquet(f"{self.root}/load={load:08d}")
        return True

    def versions(self) -> DataFrame:
        """``first_load, last_load, is_current, change`` and ``row`` of every version.

        A version is current if the newest load holds it. ``change`` is
        ``updated`` if the load before ``first_load`` held the key with other
        values, else ``inserted``.
        """
        done = self.loads()
        if not done:
            raise StagingError("no load has been processed")
        current = self._part(done[-1], ended=False).withColumn("last_load", F.lit(done[-1]).cast("int")).withColumn("is_current", F.lit(True))
        for load in done[1:]:
            past = self._part(load, ended=True).withColumn("is_current", F.lit(False))
            current = _with_equal_rows(current, past)
        return current


def _with_equal_rows(newer: DataFrame, older: DataFrame) -> DataFrame:
    """Both sets of versions; rows of the older ones get the columns added since."""
    now, then = newer.schema["row"].dataType, older.schema["row"].dataType
    if now != then:
        row = F.struct(*((F.col("row")[f.name] if f.name in then.names else F.lit(None).cast(f.dataType)).alias(f.name) for f in now))
        older = older.withColumn("row", row)
    return newer.unionByName(older)
