"""Committers and Q&A users who may be the same person, judged by their names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from savant.sources import parse as S


def comparable_name(name: Column) -> Column:
    """The name in lower case with single spaces; null when nothing is left."""
    return F.nullif(F.lower(F.trim(F.regexp_replace(name, r"[ \t\r\n]+", " "))), F.lit(""))


def committer_names(committer_lines: DataFrame) -> DataFrame:
    """``committer_id, name``: the names on the usable lines of the roster, each once."""
    name = F.get(F.filter(F.split("line", "\t"), lambda x: x != ""), 1)
    usable = S.classify_committers(committer_lines).where("outcome = 'row'")
    return usable.select("committer_id", comparable_name(name).alias("name")).where("name IS NOT NULL").distinct()


def user_names(users: DataFrame) -> DataFrame:
    """``user_id, name``: every name a Q&A user has had, each once."""
    return users.where("user_id > 0").select("user_id", comparable_name(F.col("name")).alias("name")).where("name IS NOT NULL").distinct()


def similar_names(left: DataFrame, right: DataFrame) -> DataFrame:
    """``left_name, right_name, distance``: equal names (0) and names one edited character apart (1).

    Such names agree once a character is left out of one or both, so only those are compared.
    """

    def shortened(names: DataFrame, column: str) -> DataFrame:
        without = F.transform(
            F.sequence(F.lit(1), F.length("name")),
            lambda i: F.concat(F.substring("name", F.lit(1), i - 1), F.substring("name", i + 1, F.length("name"))),
        )
        keys = F.array_distinct(F.concat(F.array("name"), without))
        return names.select("name").distinct().select(F.col("name").alias(column), F.explode(keys).alias("key"))

    pairs = shortened(left, "left_name").join(shortened(right, "right_name"), "key").select("left_name", "right_name").distinct()
    return pairs.withColumn("distance", F.levenshtein("left_name", "right_name")).where("distance <= 1")


def suggest_account_links(committers: DataFrame, users: DataFrame, linked: DataFrame) -> DataFrame:
    """``committer_id, user_id, distance, rivals`` for pairs with similar names that no account links yet.

    ``rivals`` counts the other suggestions for the same committer or the same user.
    """
    names = similar_names(committers, users)
    matches = (
        names.join(committers.withColumnRenamed("name", "left_name"), "left_name")
        .join(users.withColumnRenamed("name", "right_name"), "right_name")
        .groupBy("committer_id", "user_id").agg(F.min("distance").alias("distance"))
    )
    known = linked.select("committer_id", F.col("qa_user_id").alias("user_id"))
    found = matches.join(known, ["committer_id", "user_id"], "left_anti")
    per_committer = found.groupBy("committer_id").agg(F.count(F.lit(1)).alias("_c"))
    per_user = found.groupBy("user_id").agg(F.count(F.lit(1)).alias("_u"))
    return found.join(per_committer, "committer_id").join(per_user, "user_id").select(
        "committer_id", "user_id", "distance", (F.col("_c") + F.col("_u") - 2).alias("rivals")
    )
