"""Session-level helpers: the shared work folder and table loading."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder the cluster names in ``spark.checkpoint.dir``.

    On a cluster this must be shared storage and is never invented here. Only a
    local-mode session without the setting gets a fresh temporary folder, which
    is then also registered as the session's checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    root = tempfile.mkdtemp(prefix="stagehand-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/stagehand/{purpose}-{uuid.uuid4().hex[:12]}"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the reliable checkpoint folder and drop its lineage.

    Iterative jobs call this each round so a lost executor recomputes from the
    last checkpoint instead of replaying every earlier round.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def ship_package(spark: SparkSession) -> None:
    """Make the ``stagehand`` package importable by Python workers.

    Clusters ship it with ``--py-files``; a local session started from a
    source checkout gets a zip of the package added once.
    """
    sc = spark.sparkContext
    if getattr(sc, "_stagehand_shipped", False):
        return
    import zipfile

    import stagehand

    pkg_dir = os.path.dirname(os.path.abspath(stagehand.__file__))
    if sc.master.startswith("local"):
        out_dir = tempfile.mkdtemp(prefix="stagehand-pkg-")
        archive = os.path.join(out_dir, "stagehand.zip")
        with zipfile.ZipFile(archive, "w") as zf:
            for base, _, files in os.walk(pkg_dir):
                for name in files:
                    if name.endswith(".py"):
                        full = os.path.join(base, name)
                        zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
        sc.addPyFile(archive)
    sc._stagehand_shipped = True
