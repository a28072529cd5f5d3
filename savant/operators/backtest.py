"""Would the suggested experts have included the user whose answer was accepted later?"""

from __future__ import annotations

from typing import Any

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Daily counts of one tag that a task goes through; tags with more are split by user.
ROWS_PER_TASK = 200_000


def accepted_cases(owned: DataFrame, index: DataFrame) -> DataFrame:
    """``day, asker, expected, topics``: questions whose accepted answer came from a known other user."""
    answers = index.where("user_id > 0").select(F.col("post_id").alias("accepted_id"), F.col("user_id").alias("expected"))
    topics = F.when(F.col("post_type") == 1, F.array_sort(F.array_distinct("tags"))).otherwise(F.array().cast("array<string>"))
    asked = index.select("post_id", F.col("user_id").alias("asker"), topics.alias("topics"))
    rows = owned.where((F.col("post_type") == 1) & (F.col("accepted_id") != -1)).select("post_id", "accepted_id", "day")
    return rows.join(answers, "accepted_id").join(asked, "post_id").where("expected <> asker").select("day", "asker", "expected", "topics")


def leaders_before(asked: DataFrame, daily: DataFrame, k: int, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """``tag, day, user_id``: the ``k`` top answerers of a tag before each asked ``(tag, day)``.

    ``daily`` holds ``tag, user_id, day, cnt``.  A task goes through the days of a tag in order and
    keeps the leaders of the moment.  A tag with many answers is split by user, and
    the leaders of its parts are then ranked together.
    """
    parts = daily.groupBy("tag").agg(F.ceil(F.count(F.lit(1)) / rows_per_task).cast("int").alias("_parts"))
    counted = daily.join(parts, "tag").select("tag", F.pmod(F.xxhash64("user_id"), "_parts").cast("int").alias("part"), F.unix_date("day").alias("day"), "user_id", "cnt")
    # a question has user 0, so that it comes before the answers of its day
    questions = asked.join(parts, "tag").select(
        "tag", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)).alias("part"), F.unix_date("day").alias("day"), F.lit(0).cast("bigint").alias("user_id"), F.lit(0).cast("bigint").alias("cnt")
    )

    def follow(key: tuple[Any, ...], rows: pd.DataFrame) -> pd.DataFrame:
        totals, best, found = {}, {}, []
        rows = rows.sort_values(["day", "user_id"])
        for day, user, cnt in zip(rows["day"].tolist(), rows["user_id"].tolist(), rows["cnt"].tolist()):
            if user == 0:
                found.extend((key[0], day, u, n) for u, n in best.items())
                continue
            totals[user] = best[user] = totals.get(user, 0) + cnt
            if len(best) > k:
                del best[min(best, key=lambda u: (best[u], -u))]
        return pd.DataFrame(found, columns=["tag", "day", "user_id", "cnt"])

    leaders = counted.unionByName(questions).groupBy("tag", "part").applyInPandas(follow, "tag string, day int, user_id bigint, cnt bigint")
    best_first = Window.partitionBy("tag", "day").orderBy(F.desc("cnt"), "user_id")
    ranked = leaders.withColumn("_rank", F.row_number().over(best_first)).where(F.col("_rank") <= k)
    return ranked.select("tag", F.date_from_unix_date("day").alias("day"), "user_id")


def answers_before(asked: DataFrame, daily: DataFrame) -> DataFrame:
    """``tag, user_id, day, answers``: each asked user's answers in the tag before the day."""
    events = daily.join(asked.select("tag", "user_id").distinct(), ["tag", "user_id"], "left_semi").select("tag", "user_id", "day", "cnt", F.lit(False).alias("_asked"))
    events = events.unionByName(asked.select("tag", "user_id", "day", F.lit(0).cast("bigint").alias("cnt"), F.lit(True).alias("_asked")))
    earlier = Window.partitionBy("tag", "user_id").orderBy(F.unix_date("day")).rangeBetween(Window.unboundedPreceding, -1)
    return events.withColumn("answers", F.coalesce(F.sum("cnt").over(earlier), F.lit(0))).where("_asked").select("tag", "user_id", "day", "answers")


def experts_before(asked: DataFrame, daily: DataFrame, k: int) -> DataFrame:
    """The experts of each ``(topics, day)`` as one list, best first, judged by earlier answers only."""
    tagged = asked.select("topics", "day", F.explode("topics").alias("tag"))
    leaders = leaders_before(tagged.select("tag", "day").distinct(), daily, k)
    candidates = tagged.join(leaders, ["tag", "day"]).select("topics", "day", "user_id").distinct()
    judged = candidates.select("*", F.explode("topics").alias("tag"))
    answers = answers_before(judged.select("tag", "user_id", "day").distinct(), daily)
    totals = judged.join(answers, ["tag", "user_id", "day"]).groupBy("topics", "day", "user_id").agg(F.sum("answers").alias("answers"))
    best_first = F.array_sort(F.collect_list(F.struct((-F.col("answers")).alias("order"), "user_id")))
    return totals.groupBy("topics", "day").agg(F.transform(best_first, lambda e: e["user_id"]).alias("experts"))


def suggestion_backtest(cases: DataFrame, daily: DataFrame, k: int = 10) -> DataFrame:
    """``month, questions, hits, firsts``: how often the expected user was suggested, and as the best."""
    experts = experts_before(cases.select("topics", "day").distinct(), daily, k)
    others = F.filter("experts", lambda user: user != F.col("asker"))
    judged = cases.join(experts, ["topics", "day"], "left").select(
        F.trunc("day", "month").alias("month"),
        F.array_contains(others, F.col("expected")).alias("_hit"),
        (F.get(others, 0) == F.col("expected")).alias("_first"),
    )
    return judged.groupBy("month").agg(
        F.count(F.lit(1)).alias("questions"), F.count_if("_hit").alias("hits"), F.count_if("_first").alias("firsts")
    )
