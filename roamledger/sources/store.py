"""Versioned table store on plain Parquet, and the shared work folder.

A stored table is a folder of numbered versions. ``v000003`` is a full snapshot; ``v000004d`` is a
delta holding only rows appended on top of the snapshots before it. Spark's ``_SUCCESS`` marker,
written last, publishes a version, so a table is never overwritten while a job may still read it, and
a job that dies mid-write leaves the previous state current. Reading a table unions the newest full
snapshot with the deltas after it; append-only tables (usage) therefore never rewrite stored rows.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_VERSION = re.compile(r"^v(\d{6})(d?)$")


def shared_work_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written intermediate tables.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder). Only a local session
    without one gets a fresh temporary folder; a cluster session without one is an error, since a
    machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    d = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if d:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(d)
        return d.rstrip("/")
    if sc.master.startswith("local"):
        d = tempfile.mkdtemp(prefix="roamledger-")
        sc.setCheckpointDir(d)
        return d
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared work folder for one run's tables."""
    return f"{shared_work_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def stored_batches(spark: SparkSession, path: str, schema: str, below: int) -> DataFrame | None:
    """What the micro-batches before number ``below`` wrote to a table's ``batch_id`` folders; None before the first."""
    if not path_exists(spark, path):
        return None
    return spark.read.schema(schema).parquet(path).filter(F.col("batch_id") < below)


class TableStore:
    """Named, versioned Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _versions(self, name: str) -> list[tuple[int, bool]]:
        fs, p = _fs(self.spark, f"{self.root}/{name}")
        if not fs.exists(p):
            return []
        out = []
        for st in fs.listStatus(p):
            m = _VERSION.match(st.getPath().getName())
            if m and fs.exists(st.getPath().suffix("/_SUCCESS")):
                out.append((int(m.group(1)), m.group(2) == "d"))
        return sorted(out)

    def _path(self, name: str, n: int, delta: bool) -> str:
        return f"{self.root}/{name}/v{n:06d}{'d' if delta else ''}"

    def current_paths(self, name: str) -> list[str]:
        vs = self._versions(name)
        fulls = [i for i, (_, d) in enumerate(vs) if not d]
        start = fulls[-1] if fulls else 0
        return [self._path(name, n, d) for n, d in vs[start:]]

    def exists(self, name: str) -> bool:
        return bool(self.current_paths(name))

    def read(self, name: str) -> DataFrame | None:
        """The current rows, or None if none were ever stored.

        Versions are read one by one, since Spark takes the partition folders of several for one layout; a
        version without rows has no such folder and no schema, and is passed over.
        """
        filled = []
        for path in self.current_paths(name):
            fs, p = _fs(self.spark, path)
            if any(st.getPath().getName()[0] not in "_." for st in fs.listStatus(p)):
                filled.append(self.spark.read.parquet(path))
        return reduce(DataFrame.unionByName, filled) if filled else None

    def latest(self, name: str) -> int:
        """The number of the newest version of ``name``; 0 before the first."""
        return max((n for n, _ in self._versions(name)), default=0)

    def version(self, name: str, number: int) -> DataFrame:
        """The full snapshot that was the ``number``-th version of ``name``; earlier ones stay readable."""
        return self.spark.read.parquet(self._path(name, number, False))

    def _next(self, name: str) -> int:
        vs = self._versions(name)
        return vs[-1][0] + 1 if vs else 1

    def write(self, name: str, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame | None:
        """Publish ``df`` as a new full snapshot of ``name`` and return the stored table."""
        w = df.write.mode("errorifexists")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(self._path(name, self._next(name), False))
        return self.read(name)

    def append(self, name: str, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame | None:
        """Publish ``df`` as a delta of new rows on top of ``name`` and return the stored table."""
        w = df.write.mode("errorifexists")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(self._path(name, self._next(name), True))
        return self.read(name)


def materialised(df: DataFrame) -> DataFrame:
    """Write ``df`` to a new Parquet folder in the shared work folder and return the stored rows.

    For tables that grow with the data and that several steps read: they are compressed, and each step reads only the
    columns that it needs.
    """
    path = new_run_dir(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpointed(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` into the shared checkpoint folder, cutting its lineage.

    Used for small tables that many later steps reuse (model tables, price stages, run-level facts),
    so plans stay small and a lost executor does not recompute the chain from the raw feeds.
    """
    shared_work_dir(df.sparkSession)
    # persisted first: otherwise writing the checkpoint recomputes the plan a second time
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    out = cached.checkpoint(eager=True)
    cached.unpersist()
    return out
