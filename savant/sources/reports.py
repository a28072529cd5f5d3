"""Reports on the input files themselves: manifest, repeated lines and tag labels."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from savant.functions.columns import ascii_label
from savant.sources.xml_lines import line_shape

def manifest_from(classified: dict[str, DataFrame]) -> DataFrame:
    """One row per input file of the classified line tables, one table per kind.

    ``seq`` is the file's position within its kind by (file_time, file_name); the ordered
    window runs over one row per file.
    """
    per_file = reduce(
        DataFrame.unionByName,
        [
            df.groupBy("kind", "file_name", "file_time")
            .agg(
                F.count(F.lit(1)).alias("lines"),
                F.count(F.when(F.col("outcome") == "row", 1)).alias("parsed"),
                F.count(F.when(F.col("outcome") == "rejected", 1)).alias("rejected"),
            )
            for kind, df in classified.items()
        ],
    )
    order = Window.partitionBy("kind").orderBy("file_time", "file_name")
    return per_file.select(
        "kind",
        "file_name",
        "file_time",
        F.row_number().over(order).alias("seq"),
        "lines",
        "parsed",
        "rejected",
        (F.col("lines") - F.col("parsed") - F.col("rejected")).alias("skipped"),
    )


def duplicate_dump_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Row lines whose exact text occurs on two or more lines of the same kind.

    Lines are first grouped by a 64-bit hash and their length, which shuffles 16 bytes
    per line instead of the text; only lines whose hash repeats are then grouped by their
    exact text, so a hash collision can add candidates but never a wrong result.
    """
    parts = []
    for kind, lines in tables.items():
        rows = lines.where(line_shape(F.col("line")) == "row").select(
            "file_name", "line", F.xxhash64("line").alias("_h"), F.length("line").alias("_len")
        )
        repeated = rows.groupBy("_h", "_len").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2).select("_h", "_len")
        candidates = rows.join(repeated, ["_h", "_len"], "left_semi")
        parts.append(
            candidates.groupBy("line")
            .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct("file_name").alias("files"))
            .where(F.col("copies") >= 2)
            .select(F.lit(kind).alias("kind"), "line", "copies", "files")
        )
    return reduce(DataFrame.unionByName, parts)


def ascii_tag_labels(post_tags: DataFrame) -> DataFrame:
    """One row per distinct tag: its ASCII display label and whether another tag shares it.

    Labels are for display; joins and counts elsewhere always use the true tag.
    """
    tags = post_tags.select("tag").distinct().withColumn("label", ascii_label(F.col("tag")))
    shared = F.count(F.lit(1)).over(Window.partitionBy("label")) > 1
    return tags.select("tag", "label", shared.alias("collides"))
