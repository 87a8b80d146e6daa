"""A staging table for JSON records that gains a column whenever a new field arrives.

The table keeps the latest revision of every key beside the record it came
from. A field seen for the first time becomes a column that is NULL in all
earlier rows; if a later load widens the type of a column, the rows are typed
anew from their records. So the table depends on the records alone, not on the
order or the number of times they were loaded, and a load that fails leaves
the table as it was.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stagehand.functions.clean import nan_to_null
from stagehand.functions.metrics import col
from stagehand.operators.revisions import latest_by_key
from stagehand.sinks.staging import StagingArea
from stagehand.sources.records import MILESTONE_SCHEMA, merge_types, record_fields, records_to_table, schema_for


@dataclass
class EvolvingTable:
    """Records ``(request_id, seq, record)`` staged under ``name``; ``<name>_quarantine`` holds those without a usable key."""

    staging: StagingArea
    name: str
    known: T.StructType = MILESTONE_SCHEMA
    key: str = "milestone_id"
    revised: str = "updated_at"

    def _stored(self) -> DataFrame | None:
        return self.staging.read(self.name) if self.staging.exists(self.name) else None

    def _fields(self, stored: DataFrame | None) -> dict[str, T.DataType]:
        """Fields beyond the known ones, as seen so far (kept in the table's own schema)."""
        seen = [] if stored is None else T.StructType.fromJson(json.loads(stored.schema["row"].metadata["fields"]))
        return {f.name: f.dataType for f in seen}

    def _typed(self, records: DataFrame, schema: T.StructType) -> DataFrame:
        rows = records_to_table(records, schema=schema, keep=("request_id", "seq", "record"))
        return rows.select(F.struct(*(col(n) for n in schema.names)).alias("row"), F.struct("request_id", "seq", "record").alias("source"))

    def load(self, records: DataFrame) -> int:
        """Merge ``records`` into the table; returns its rows.

        The latest revision of a key wins: the greatest ``revised`` text, then
        the later request and place. Records that are no JSON object or have no
        usable key go to the quarantine, where each stays as first received.
        """
        stored = self._stored()
        fields = self._fields(stored)
        for name, kind in record_fields(records, known=self.known).items():
            fields[name] = merge_types(fields.get(name, T.NullType()), kind)
        schema = schema_for(fields, self.known, reserved=())
        new = self._typed(records, schema)
        usable = F.col("row")[self.key].isNotNull()
        self._quarantine(new.where(~usable).select("source.*"))
        merged = new.where(usable)
        if stored is not None:
            held = {f.name: f for f in stored.schema["row"].dataType}
            kept = all(n in schema.names and schema[n] == f for n, f in held.items())
            if kept:
                values = [(F.col("row")[f.name] if f.name in held else F.lit(None).cast(f.dataType)).alias(f.name) for f in schema]
                merged = merged.unionByName(stored.select(F.struct(*values).alias("row"), "source"))
            else:
                merged = merged.unionByName(self._typed(stored.select("source.*"), schema))
        order = merged.withColumns({"_id": F.col("row")[self.key], "_revised": F.col("row")[self.revised], "_request": F.col("source.request_id"), "_seq": F.col("source.seq")})
        latest = latest_by_key(order, "_id", ["_revised", "_request", "_seq"], ["row", "source"])
        seen = T.StructType([T.StructField(n, t) for n, t in fields.items()]).json()
        described = latest.select(F.col("row").cast(schema).alias("row", metadata={"fields": seen}), "source")
        return self.staging.overwrite(self.name, described, from_itself=True)

    def load_in_order(self, records: DataFrame, loads: int = 6) -> None:
        """Load many requests in the order of their ids, in at most ``loads`` loads.

        Every load rewrites the table, so one for each request would take ever
        longer. The table is the same however its records are dealt into loads:
        consecutive requests share one, and each load is about as large as all
        before it. A request is never split.
        """
        shares = [0.5**n for n in range(loads - 1, 0, -1)]
        request = F.col("request_id")
        ends = sorted(set(records.agg(F.percentile_approx(request, shares)).first()[0] or []))
        for after, end in zip([None, *ends], [*ends, None]):
            earlier = F.lit(True) if end is None else request <= end
            self.load(records.where(earlier & (request > after) if after is not None else earlier | request.isNull()))

    def _quarantine(self, unusable: DataFrame) -> None:
        name = f"{self.name}_quarantine"
        unusable = unusable.distinct()
        if self.staging.exists(name):
            held = self.staging.read(name)
            unusable = held.unionByName(unusable.join(held, ["request_id", "seq"], "left_anti"))
        self.staging.overwrite(name, unusable, from_itself=True)

    def read(self) -> DataFrame:
        """One typed row per key with a column for every field seen so far; NaN is NULL."""
        return nan_to_null(self.staging.read(self.name).select("row.*"))

    def quarantine(self) -> DataFrame:
        """Records without a usable key, as captured."""
        return self.staging.read(f"{self.name}_quarantine")

    def replayed(self, resent: DataFrame) -> DataFrame:
        """What became of quarantined records: ``request_id, seq, received, milestone_id, outcome``.

        ``resent`` holds records sent again, which have been loaded since. The outcome is ``current`` if the
        resent record is the one the table keeps for its key, ``superseded`` if
        another is, and ``unresolved`` if nothing usable was resent.
        """
        place = ["request_id", "seq"]
        again = self._typed(resent, self.known).select("source.request_id", "source.seq", F.col("row")[self.key].alias(self.key)).where(F.col(self.key).isNotNull()).distinct()
        kept = self.staging.read(self.name).select("source.request_id", "source.seq", F.lit(True).alias("_kept"))
        found = self.quarantine().select(*place, F.col("record").alias("received")).join(again, place, "left").join(kept, place, "left")
        outcome = F.when(F.col(self.key).isNull(), "unresolved").when(F.col("_kept"), "current").otherwise("superseded")
        return found.select(*place, "received", self.key, outcome.alias("outcome"))
