"""A folder of versioned tables with atomic full refresh and upsert.

Every write of a table goes to a new version folder below the table's folder:
``<root>/<table>/v<seq>-<tag>``. A version counts once Spark has committed it
(its ``_SUCCESS`` marker exists); readers always take the newest committed
version. Nothing is ever deleted, so a job that stops half way leaves the last
good version in place and a rerun simply commits a newer one. This gives the
full-refresh and upsert semantics of a table format without needing one.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

_VERSION = re.compile(r"^v(\d{8})-([A-Za-z0-9_]+)$")
# Tag of a compacted log version; the number is the last version it covers.
_COMPACTED = re.compile(r"^upto(\d{8})$")


class TableMissing(LookupError):
    """The store holds no committed version of the table."""


@dataclass(frozen=True)
class Version:
    seq: int
    tag: str
    path: str


class TableStore:
    """Versioned tables below one root folder (local, HDFS or object store)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- file system access through the session's Hadoop configuration --------
    def _fs_path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _exists(self, path: str) -> bool:
        p, fs = self._fs_path(path)
        return bool(fs.exists(p))

    def _children(self, path: str) -> list[str]:
        p, fs = self._fs_path(path)
        if not fs.exists(p):
            return []
        return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]

    # -- versions ------------------------------------------------------------
    def table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def versions(self, name: str) -> list[Version]:
        """Committed versions of a table, oldest first."""
        base = self.table_dir(name)
        found = []
        for child in self._children(base):
            m = _VERSION.match(child)
            if m and self._exists(f"{base}/{child}/_SUCCESS"):
                found.append(Version(int(m.group(1)), m.group(2), f"{base}/{child}"))
        return sorted(found, key=lambda v: (v.seq, v.tag))

    def latest(self, name: str) -> Version | None:
        """The newest committed version; older ones are not looked at."""
        base = self.table_dir(name)
        matches = [m for child in self._children(base) if (m := _VERSION.match(child))]
        for m in sorted(matches, key=lambda m: (int(m.group(1)), m.group(2)), reverse=True):
            path = f"{base}/{m.string}"
            if self._exists(f"{path}/_SUCCESS"):
                return Version(int(m.group(1)), m.group(2), path)
        return None

    def has_tag(self, name: str, tag: str) -> bool:
        return any(v.tag == tag for v in self.versions(name))

    def _next_path(self, name: str, tag: str | None) -> str:
        base = self.table_dir(name)
        seqs = [int(m.group(1)) for c in self._children(base) if (m := _VERSION.match(c))]
        seq = max(seqs, default=0) + 1
        return f"{base}/v{seq:08d}-{tag or uuid.uuid4().hex[:12]}"

    # -- reads and writes ----------------------------------------------------
    def read(self, name: str, fmt: str = "parquet") -> DataFrame:
        """The newest committed version of a table."""
        v = self.latest(name)
        if v is None:
            raise TableMissing(f"no committed version of {name} in {self.root}")
        reader = self.spark.read.format(fmt)
        if fmt == "csv":
            reader = reader.option("header", True)
        return reader.load(v.path)

    def read_or_none(self, name: str) -> DataFrame | None:
        return self.read(name) if self.latest(name) else None

    def newest_partitions(self, name: str, column: str) -> dict[str, str]:
        """Newest committed folder of each partition ``column=value``, for tables replaced in parts."""
        found: dict[str, str] = {}
        for version in self.versions(name):
            for child in self._children(version.path):
                if child.startswith(f"{column}="):
                    found[child] = f"{version.path}/{child}"
        return found

    def read_all(self, name: str, schema) -> DataFrame:
        """Every batch of an append-only log together, as one DataFrame.

        Each version of such a table holds one batch. Should a batch have been
        committed twice under the same tag (a replay after a stop between two
        writes of one batch), only its first version counts. After a
        compaction (``compact``) the compacted version stands for every batch
        it covers, and only batches committed after those are read with it.
        """
        paths = self.log_paths(name)
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def log_paths(self, name: str) -> list[str]:
        """Paths making up an append-only log: its latest compaction and later batches."""
        versions = self.versions(name)
        base, covered = None, 0
        for v in versions:
            m = _COMPACTED.match(v.tag)
            if m:
                base, covered = v, int(m.group(1))
        first_per_tag: dict[str, str] = {}
        for v in versions:
            if v.seq > covered and not _COMPACTED.match(v.tag):
                first_per_tag.setdefault(v.tag, v.path)
        return ([base.path] if base else []) + list(first_per_tag.values())

    def batches_since_compaction(self, name: str) -> int:
        """Number of batch paths a read of the log opens besides its compaction."""
        paths = self.log_paths(name)
        v = self.latest_compaction(name)
        return len(paths) - (1 if v else 0)

    def latest_compaction(self, name: str) -> Version | None:
        found = [v for v in self.versions(name) if _COMPACTED.match(v.tag)]
        return found[-1] if found else None

    def compact(self, name: str, schema, fold) -> str | None:
        """Fold an append-only log into one version standing for every batch so far.

        ``fold`` maps the whole log to its compacted rows (for a keyed log,
        the latest row per key). The new version is tagged with the last
        version it read, so batches committed while it is written stay in
        later reads. The log needs one writer of batches at a time. Older
        versions are kept, as everywhere in the store; returns the new path,
        or None when there is nothing to fold.
        """
        versions = self.versions(name)
        if not versions:
            return None
        covered = versions[-1].seq
        paths = self.log_paths(name)
        if len(paths) < 2:
            return None
        folded = fold(self.spark.read.schema(schema).parquet(*paths))
        return self.replace(name, folded, tag=f"upto{covered:08d}")

    def replace(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        fmt: str = "parquet",
        tag: str | None = None,
        options: dict[str, str] | None = None,
    ) -> str:
        """Full refresh: commit ``df`` as the new current version of ``name``.

        Rows of a partitioned table are gathered by partition before the write, so that not every
        task opens a file in every partition; Spark splits the large ones over several tasks.
        """
        path = self._next_path(name, tag)
        if partition_by:
            df = df.hint("rebalance", *partition_by)
        writer = df.write.mode("errorifexists").format(fmt)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        for k, v in (options or {}).items():
            writer = writer.option(k, v)
        writer.save(path)
        return path
