"""Versioned Parquet tables: keyed upserts and clustered layouts.

A stored table is a folder of versions ``v000001``, ``v000002``, ...  A new version is
written under a temporary name and renamed into place when complete, so a reader that
takes the highest version never sees a half-written table, and nothing that is being
read is ever overwritten.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_VERSION = re.compile(r"^v(\d{6,})$")


class TableStore:
    """Tables under one root folder, reached through the Hadoop file system API."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    # file system helpers
    def _exists(self, path: str) -> bool:
        return bool(self._fs.exists(self._Path(path)))

    def _children(self, path: str) -> list[str]:
        if not self._exists(path):
            return []
        return [st.getPath().getName() for st in self._fs.listStatus(self._Path(path))]

    def _rename(self, src: str, dst: str) -> bool:
        parent = self._Path(dst).getParent()
        self._fs.mkdirs(parent)
        return bool(self._fs.rename(self._Path(src), self._Path(dst)))

    def mark(self, path: str) -> None:
        """Create an empty marker file (used for step and file ledgers)."""
        self._fs.create(self._Path(f"{self.root}/{path}"), True).close()

    def marked(self, path: str) -> bool:
        return self._exists(f"{self.root}/{path}")

    # versions
    def versions(self, name: str) -> list[int]:
        found = [_VERSION.match(c) for c in self._children(f"{self.root}/{name}")]
        return sorted(int(m.group(1)) for m in found if m)

    def exists(self, name: str) -> bool:
        return bool(self.versions(name))

    def path(self, name: str, version: int | None = None) -> str:
        if version is None:
            versions = self.versions(name)
            if not versions:
                raise FileNotFoundError(f"table {name} has no published version under {self.root}")
            version = versions[-1]
        return f"{self.root}/{name}/v{version:06d}"

    def read(self, name: str, version: int | None = None) -> DataFrame:
        return self.spark.read.parquet(self.path(name, version))

    def publish(
        self,
        name: str,
        df: DataFrame,
        cluster_by: list[str] | None = None,
        order: list[str] | None = None,
    ) -> int:
        """Write ``df`` as the next version of ``name``; returns the version number.

        ``cluster_by`` range-partitions the rows and ``order`` (column names, a leading
        ``-`` meaning descending) sorts them within each file, so a reader filtering on
        the leading key skips most row groups.
        """
        if cluster_by:
            df = df.repartitionByRange(*cluster_by)
        if order:
            df = df.sortWithinPartitions(*sort_columns(order))
        versions = self.versions(name)
        version = (versions[-1] if versions else 0) + 1
        tmp = f"{self.root}/{name}/_tmp_{uuid.uuid4().hex}"
        df.write.parquet(tmp)
        if not self._rename(tmp, self.path(name, version)):
            raise RuntimeError(f"another writer published version {version} of {name}")
        return version

    def upsert(self, name: str, new: DataFrame, key: list[str], **layout) -> int:
        """Merge ``new`` into ``name``: a new row replaces the stored row with its key."""
        if self.exists(name):
            old = self.read(name)
            merged = old.join(new.select(*key).distinct(), key, "left_anti").unionByName(new)
        else:
            merged = new
        return self.publish(name, merged, **layout)


def sort_columns(order: list[str]) -> list[Column]:
    """Column names to sort keys; a leading ``-`` means descending."""
    return [F.col(c[1:]).desc() if c.startswith("-") else F.col(c).asc() for c in order]


def write_layouts(store: TableStore, df: DataFrame, layouts: dict[str, tuple[list[str], list[str]]]) -> dict[str, int]:
    """Store one result several times, each copy clustered for one access path.

    ``df`` is computed for the first copy only; the others are made from that one.
    """
    versions = {}
    for name, (cluster, order) in layouts.items():
        versions[name] = store.publish(name, df, cluster_by=cluster, order=order)
        df = store.read(name)
    return versions
