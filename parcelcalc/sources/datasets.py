"""Versioned datasets: staged results that are never overwritten in place.

Each dataset lives in its own folder below a root (typically the shared
folder plus a run name).  Every write goes to a new version folder; only
after Spark has committed it does a small state record make it the current
version.  Readers therefore never see a half-written dataset, a failed
rewrite leaves the previous version published, and a version that is being
read is never replaced.  Earlier versions stay on disk as backups.

Layout::

    <root>/<dataset>/v=<version>/          Parquet files of one version
    <root>/<dataset>/_state/<seq>.json     state records, the highest wins

A state record names the ``current`` version, the ``previous`` one, how it
was made (``kind``), the version it was derived from (``source``), a version
kept aside (``aside``), the version that was published to a target table and
what the dataset was built from (``inputs``).
State records are created with "fail if exists", so two writers cannot
both claim the same sequence number.  File access goes through the Hadoop
file system of the path, so the same code works on local disk, HDFS or an
object store.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import DataFrame, SparkSession


class DatasetStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._io = jvm.org.apache.commons.io.IOUtils
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    # -- file system helpers -------------------------------------------------
    def _fs(self, path):
        return path.getFileSystem(self._conf)

    def _state_dir(self, name: str):
        return self._Path(f"{self.root}/{name}/_state")

    def _entries(self, name: str) -> list[str]:
        directory = self._state_dir(name)
        fs = self._fs(directory)
        if not fs.exists(directory):
            return []
        return sorted(s.getPath().getName() for s in fs.listStatus(directory) if s.getPath().getName().endswith(".json"))

    def _read_text(self, path) -> str:
        stream = self._fs(path).open(path)
        try:
            return self._io.toString(stream, "UTF-8")
        finally:
            stream.close()

    # -- state ------------------------------------------------------------------
    def state(self, name: str) -> dict | None:
        """The latest state record of ``name``, or None when it was never completed."""
        entries = self._entries(name)
        if not entries:
            return None
        return json.loads(self._read_text(self._Path(f"{self.root}/{name}/_state/{entries[-1]}")))

    def exists(self, name: str) -> bool:
        return self.state(name) is not None

    def _record(self, name: str, state: dict) -> dict:
        entries = self._entries(name)
        seq = int(entries[-1].split(".")[0]) + 1 if entries else 1
        path = self._Path(f"{self.root}/{name}/_state/{seq:08d}.json")
        out = self._fs(path).create(path, False)
        try:
            out.write(bytearray(json.dumps(state, sort_keys=True).encode("utf-8")))
        finally:
            out.close()
        return state

    def version_path(self, name: str, version: str) -> str:
        return f"{self.root}/{name}/v={version}"

    # -- datasets ---------------------------------------------------------------
    def write(self, name: str, df: DataFrame, kind: str = "build", source: str | None = None, inputs: dict[str, str] | None = None) -> str:
        """Write ``df`` as a new version of ``name`` and make it current.

        ``inputs`` describes what it was built from; without it the last description stays.
        """
        version = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]
        df.write.mode("errorifexists").parquet(self.version_path(name, version))
        before = self.state(name) or {}
        self._record(
            name,
            {
                "current": version,
                "previous": before.get("current"),
                "kind": kind,
                "source": source,
                "aside": before.get("aside"),
                "published": before.get("published"),
                "inputs": before.get("inputs") if inputs is None else inputs,
            },
        )
        return version

    def switch(self, name: str, version: str, kind: str, source: str | None = None, aside: str | None = None) -> dict:
        """Make an existing version current without copying data."""
        before = self.state(name) or {}
        return self._record(
            name,
            {
                "current": version,
                "previous": before.get("current"),
                "kind": kind,
                "source": source,
                "aside": aside if aside is not None else before.get("aside"),
                "published": before.get("published"),
                "inputs": before.get("inputs"),
            },
        )

    def mark_published(self, name: str) -> dict:
        """Record that the current version was published to its target table."""
        state = dict(self.state(name) or {})
        state["published"] = state.get("current")
        return self._record(name, state)

    def replace_table(self, name: str, table: str, keys: list[str], buckets: int = 64) -> str:
        """Replace catalog table ``table`` with the current version, bucketed and sorted on ``keys``.

        The table's files live beside the dataset, in a new folder for every
        replacement, so a table is never rewritten in place and no files are
        deleted; later joins and aggregations on ``keys`` read it without a
        shuffle.  Returns the folder.
        """
        state = self.state(name)
        if state is None:
            raise FileNotFoundError(f"dataset {name} has no completed version under {self.root}")
        path = f"{self.root}/{name}/t={state['current']}-{uuid.uuid4().hex[:8]}"
        catalog = self.spark.catalog
        if catalog.tableExists(table):
            if catalog.getTable(table).tableType != "EXTERNAL":
                raise ValueError(f"{table} is a managed table; it is not replaced, as that would delete its files")
            # Dropping an external table removes only its catalog entry, not its files.
            self.spark.sql(f"DROP TABLE {table}")
        (
            # Dealt out as the buckets are, so each bucket is one file however large the dataset.
            self.read(name)
            .repartition(buckets, *keys)
            .write.mode("errorifexists")
            .bucketBy(buckets, *keys)
            .sortBy(*keys)
            .format("parquet")
            .option("path", path)
            .saveAsTable(table)
        )
        return path

    def read(self, name: str, version: str | None = None) -> DataFrame:
        """The current (or the given) version of ``name``."""
        if version is None:
            state = self.state(name)
            if state is None:
                raise FileNotFoundError(f"dataset {name} has no completed version under {self.root}")
            version = state["current"]
        return self.spark.read.parquet(self.version_path(name, version))
