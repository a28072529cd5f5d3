"""Every version of each Q&A user over successive user dumps, with the time it held.

A dump lists all users again, so the store keeps apart what can still change.  *Recent* rows
are, for each user, the newest one and the one that began the version before it; they are
rewritten by every load.  Versions older than those are final and only ever added to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from savant.session import apply_recommended_conf, new_work_dir
from savant.sources import parse as S
from savant.sources.snapshots import Snapshots

VALUES = ["reputation", "name", "location", "email", "age"]
HISTORY_COLUMNS = ["user_id", "valid_from", "valid_to", *VALUES]
_VALUES = "struct<reputation: bigint, name: string, location: string, email: string, age: int>"
_RECENT = f"user_id bigint, file_time timestamp_ntz, file_name string, line_no bigint, content {_VALUES}"
_FINAL = f"user_id bigint, valid_from timestamp_ntz, valid_to timestamp_ntz, content {_VALUES}"
_REJECTED = "kind string, file_name string, line_no bigint, reason string, line string"


def with_versions(rows: DataFrame) -> DataFrame:
    """Mark the rows that start a version (``starts``) and give those ``valid_from`` and ``valid_to``.

    ``rows`` has one row per user and ``file_time``.
    """
    by_time = Window.partitionBy("user_id").orderBy("file_time")
    later = by_time.rowsBetween(1, Window.unboundedFollowing)
    marked = rows.withColumn("starts", ~F.lag("content").over(by_time).eqNullSafe(F.col("content")))
    start = F.when(F.col("starts"), F.col("file_time"))
    return marked.withColumns({"valid_from": start, "valid_to": F.min(start).over(later)})


class UserHistory:
    """The stored history under one root folder.  One writer at a time, any number of readers."""

    def __init__(self, spark: SparkSession, root: str):
        apply_recommended_conf(spark)
        self.spark = spark
        self.tables = Snapshots(spark, root)

    def load(self, user_lines: DataFrame) -> int:
        """Add the files of ``user_lines`` that aren't loaded yet; returns how many those were.

        All of them become visible at once, or none if the load stops.  A file is known by its
        name and time.  One that is older than the newest loaded file can't be added any more
        and raises ``ValueError``; load all files into a new folder then.
        """
        state = self.tables.current()
        loaded = {tuple(f) for f in state.get("files", [])}
        user_lines = user_lines.withColumn("file_time", F.col("file_time").cast("timestamp_ntz"))
        time = F.col("file_time").cast("string")
        files = {(r[0], r[1]) for r in user_lines.select("file_name", time).distinct().collect()}
        new = sorted(files - loaded, key=lambda f: (f[1], f[0]))
        if not new:
            return 0
        if loaded and new[0][1] < max(t for _, t in loaded):
            raise ValueError(f"{new[0][0]} is older than files that are already loaded")

        listed = self.spark.createDataFrame(new, "file_name string, _time string")
        lines = user_lines.withColumn("_time", time).join(F.broadcast(listed), ["file_name", "_time"], "left_semi")
        work = new_work_dir(self.spark, "user-history")
        S.classify_users(lines).write.parquet(f"{work}/lines")
        classified = self.spark.read.parquet(f"{work}/lines")

        rows = classified.where("outcome = 'row'").select("user_id", "file_time", "file_name", "line_no", F.struct(*VALUES).alias("content"))
        known = self.tables.read("recent", _RECENT, state)
        last = F.max_by(F.struct("file_name", "line_no", "content"), F.struct("file_name", "line_no"))
        counted = known.unionByName(rows).groupBy("user_id", "file_time").agg(last.alias("_last")).select("user_id", "file_time", "_last.*")
        newest = F.max("file_time").over(Window.partitionBy("user_id"))
        versions = with_versions(counted).withColumn("_newest", newest)
        # the version that held just before the newest row
        before = F.max(F.when(F.col("file_time") < F.col("_newest"), F.col("valid_from"))).over(Window.partitionBy("user_id"))
        versions.withColumn("_before", before).write.parquet(f"{work}/versions")
        versions = self.spark.read.parquet(f"{work}/versions")

        recent = versions.where("file_time = _newest OR file_time = _before").select(*known.columns)
        final = versions.where("starts AND file_time < _before").select("user_id", "valid_from", "valid_to", "content")
        tables = state["tables"]
        tables["recent"] = self.tables.write("recent", recent)
        tables.setdefault("final", {}).update(self.tables.write("final", final))
        rejected = classified.where("outcome = 'rejected'").select(*S.REJECTED_COLUMNS)
        tables.setdefault("rejected", {}).update(self.tables.write("rejected", rejected))
        self.tables.publish({**state, "files": sorted(loaded | set(new))})
        return len(new)

    def versions(self) -> DataFrame:
        """One row per version of a user; ``valid_to`` is null for the newest."""
        state = self.tables.current()
        recent = with_versions(self.tables.read("recent", _RECENT, state)).where("starts")
        final = self.tables.read("final", _FINAL, state)
        return final.unionByName(recent.select(*final.columns)).select("user_id", "valid_from", "valid_to", "content.*")

    def rejected_lines(self) -> DataFrame:
        """The unusable lines of all loaded files, with reasons."""
        return self.tables.read("rejected", _REJECTED)
