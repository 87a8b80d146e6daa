"""A staging area: named tables that loads replace or merge into.

Each table lives under ``<root>/<name>/`` as numbered versions
(``v00000001``, ...). A load writes a complete new version; readers take the
newest version whose write committed (Spark's ``_SUCCESS`` marker). So a load
replaces schema and rows at once, a failed load leaves the previous content
visible, and a reader never sees half a table. Versions this area wrote
earlier in the same run are removed once superseded.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stagehand.functions.metrics import col
from stagehand.operators.revisions import latest_by_key
from stagehand.sinks import fs
from stagehand.sinks.reports import to_json_text
from stagehand.sources.database import FolderDatabase, JdbcDatabase


class StagingError(RuntimeError):
    """A load was refused or failed; no partial content is visible."""


@dataclass
class StagingArea:
    spark: SparkSession
    root: str
    format: str = "parquet"
    _written: list[str] = field(default_factory=list)

    def table_dir(self, name: str) -> str:
        if not name or "/" in name:
            raise StagingError(f"invalid staging table name {name!r}")
        return f"{self.root.rstrip('/')}/{name}"

    def versions(self, name: str) -> list[str]:
        base = self.table_dir(name)
        return [
            v
            for v in fs.list_names(self.spark, base)
            if v.startswith("v") and fs.exists(self.spark, f"{base}/{v}/_SUCCESS")
        ]

    def exists(self, name: str) -> bool:
        return bool(self.versions(name))

    def read(self, name: str, before: int | None = None) -> DataFrame:
        """The newest committed version (or the newest below ``before``)."""
        vs = self.versions(name)
        if before is not None:
            vs = [v for v in vs if int(v[1:]) < before]
        if not vs:
            raise StagingError(f"staging table {name!r} does not exist")
        return self.spark.read.format(self.format).load(f"{self.table_dir(name)}/{vs[-1]}")

    def exists_before(self, name: str, before: int) -> bool:
        return any(int(v[1:]) < before for v in self.versions(name))

    def _next_version(self, name: str) -> str:
        existing = [v for v in fs.list_names(self.spark, self.table_dir(name)) if v.startswith("v")]
        n = max([int(v[1:]) for v in existing if v[1:].isdigit()] or [0]) + 1
        return f"{self.table_dir(name)}/v{n:08d}"

    def check_source(self, df: DataFrame, name: str) -> None:
        """Refuse a load whose input files lie in its own target table."""
        target = self.table_dir(name)
        try:
            files = df.inputFiles()
        except Exception:
            files = []
        if any(_plain(f).startswith(_plain(target) + "/") for f in files):
            raise StagingError(f"source and target are the same staging table {name!r}")

    def overwrite(self, name: str, df: DataFrame, version: int | None = None, from_itself: bool = False) -> int:
        """Replace table ``name`` with ``df`` (schema and rows); returns rows written.

        The row count is observed while writing, so the data is read once.
        With ``version``, that numbered version is (re)written: a stream writes
        version ``batch_id + 1`` from the version before it, so replaying a
        batch rewrites the same content. A load that reads its own target is
        refused unless ``from_itself`` marks a merge of the table's older
        version into a new one.
        """
        if not from_itself:
            self.check_source(df, name)
        if version is None:
            path = self._next_version(name)
            mode = "errorifexists"
        else:
            path = f"{self.table_dir(name)}/v{version:08d}"
            mode = "overwrite"
        obs = Observation(f"rows_{name}_{uuid.uuid4().hex[:8]}")
        try:
            df.observe(obs, F.count(F.lit(1)).alias("rows")).write.format(self.format).mode(mode).save(path)
        except Exception as exc:
            raise StagingError(f"writing staging table {name!r} failed: {type(exc).__name__}") from exc
        rows = obs.get["rows"]
        self._drop_own_older(name, path)
        self._written.append(path)
        return int(rows)

    def merge(self, name: str, updates: DataFrame, key: str, order_by: Sequence[str]) -> int:
        """Upsert ``updates`` by ``key``: a key's row is replaced when the
        incoming row is not older by ``order_by``. Returns the table's rows."""
        combined = updates
        if self.exists(name):
            combined = self.read(name).unionByName(updates, allowMissingColumns=True)
        merged = latest_by_key(combined, key, order_by, updates.columns)
        return self.overwrite(name, merged, from_itself=True)

    def _drop_own_older(self, name: str, keep: str) -> None:
        """Remove superseded versions this area wrote in this run, keeping the
        newest one before ``keep`` (a stream replay rebuilds from it)."""
        mine = [p for p in self._written if p.startswith(self.table_dir(name) + "/") and p != keep]
        for path in sorted(mine)[:-1]:
            fs.delete_own(self.spark, path)
            self._written.remove(path)


def relational(df: DataFrame) -> DataFrame:
    """``df`` with nested columns as JSON text, absent members null, since relational tables hold plain values only."""
    nested = (T.StructType, T.ArrayType, T.MapType, T.VariantType)
    return df.select(*(to_json_text(col(f.name)).alias(f.name) if isinstance(f.dataType, nested) else col(f.name) for f in df.schema))


@dataclass
class FolderStagingDatabase(StagingArea):
    """A relational staging database kept in a folder, for development and tests where no database runs."""

    def check_database(self, source: FolderDatabase) -> None:
        """Refuse to stage a database into itself."""
        if _plain(source.root) == _plain(self.root):
            raise StagingError("source and staging are the same database")

    def overwrite(self, name: str, df: DataFrame, version: int | None = None, from_itself: bool = False) -> int:
        """Replace table ``name``; its readers see the old table until the new one is whole."""
        return super().overwrite(name, relational(df), version, from_itself)


@dataclass
class DatabaseStaging:
    """Staging tables in a database schema; takes the place of a ``StagingArea`` as a load's target."""

    database: JdbcDatabase
    schema: str = "staging"

    def check_database(self, source: JdbcDatabase | None, source_schema: str) -> None:
        """Refuse to stage a schema of a database into itself."""
        if source is not None and source.url.rstrip("/").lower() == self.database.url.rstrip("/").lower() and source_schema == self.schema:
            raise StagingError(f"source and target are the same schema {self.schema!r} of one database")

    def check_source(self, df: DataFrame, name: str) -> None:
        """Nothing to refuse for a single table: ``check_database`` compares the databases."""

    def overwrite(self, name: str, df: DataFrame) -> int:
        """Replace table ``name`` with ``df`` (schema and rows); returns rows written."""
        obs = Observation(f"rows_{uuid.uuid4().hex[:8]}")
        self.database.write_overwrite(relational(df).observe(obs, F.count(F.lit(1)).alias("rows")), name, schema=self.schema)
        return int(obs.get["rows"])


def _plain(path: str) -> str:
    """A path without its file scheme, for comparing local URIs and paths."""
    if path.startswith("file:"):
        path = "/" + path[len("file:") :].lstrip("/")
    return path.rstrip("/")


def check_targets(targets: Sequence[str]) -> None:
    """Reject duplicate target names before anything is written."""
    seen: set[str] = set()
    for t in targets:
        if t in seen:
            raise StagingError(f"two sources load the same staging table {t!r}")
        seen.add(t)
