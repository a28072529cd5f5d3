"""Influence of users by whom they help, worked out round by round on the links between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from savant.session import new_work_dir

#: Share of a user's influence that comes from the people they helped; the rest is equal for all.
DAMPING = 0.85


def help_links(owned: DataFrame, index: DataFrame) -> DataFrame:
    """``asker, helper, n``: how often ``helper`` answered an indexed question of ``asker``."""
    questions = index.where((F.col("post_type") == 1) & (F.col("user_id") > 0)).select(F.col("post_id").alias("parent_id"), F.col("user_id").alias("asker"))
    answers = owned.where((F.col("post_type") == 2) & (F.col("user_id") > 0)).groupBy("parent_id", F.col("user_id").alias("helper"))
    links = answers.agg(F.count(F.lit(1)).alias("_n")).join(questions, "parent_id").where("asker <> helper")
    return links.groupBy("asker", "helper").agg(F.sum("_n").alias("n"))


def user_influence(links: DataFrame, tolerance: float = 5e-4) -> DataFrame:
    """``user_id, influence``: the stationary influence of everyone in ``links``, summing to 1.

    Each user hands the damped part of their influence to those who answered them, in
    proportion to ``n``; users who were never answered hand it to everyone.  As that last part
    is the same for all, it only scales the result: so the rounds solve ``x = 1 + DAMPING * inflow(x)``
    and the end divides by the sum.

    A round adds what flowed one link further.  The flows soon shrink by a steady ratio,
    so the rest of the series is estimated from the latest one.  How far ``x`` is from solving
    the equation bounds the relative error of every single value; rounds go on until
    that bound is below ``tolerance``, at any number of users.  Every round is written
    to the shared work folder, so a lost executor costs at most one round.
    """
    spark = links.sparkSession
    folder = new_work_dir(spark, "influence")
    links.write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    sent = counts.groupBy("asker").agg(F.sum("n").alias("_sent"))
    counts.join(sent, "asker").select("asker", "helper", (DAMPING * F.col("n") / F.col("_sent")).alias("share")).write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")

    # total: all flows up to `last`; flow: the one after it
    users = links.select(F.explode(F.array("asker", "helper")).alias("user_id")).distinct()
    state = users.select("user_id", F.lit(0.0).alias("total"), F.lit(0.0).alias("last"), F.lit(1.0).alias("flow"))
    ahead, number, before = 0.0, 0, None
    while True:
        inflow = links.join(state.where("flow > 0").select(F.col("user_id").alias("asker"), "flow"), "asker")
        inflow = inflow.groupBy(F.col("helper").alias("user_id")).agg(F.sum(F.col("share") * F.col("flow")).alias("_next"))
        following = state.join(inflow, "user_id", "left").select(
            "user_id", (F.col("total") + F.col("flow")).alias("total"), F.col("flow").alias("last"), F.coalesce("_next", F.lit(0.0)).alias("flow")
        )
        solved = 1 - F.col("flow") + ahead * (F.col("last") - F.col("flow"))
        seen = Observation()
        following.observe(seen, F.min(solved).alias("low"), F.max(solved).alias("high"), F.sum("flow").alias("flow")).write.parquet(f"{folder}/round{number}")
        state = spark.read.parquet(f"{folder}/round{number}")
        low, high, flow = seen.get["low"], seen.get["high"], seen.get["flow"]
        if low is None or (low > 0 and high <= low * (1 + tolerance)):
            break
        ratio = min(flow / before, DAMPING) if before else 0.0
        ahead, number, before = ratio / (1 - ratio), number + 1, flow
    scores = state.select("user_id", (F.col("total") + ahead * F.col("last")).alias("_score"))
    whole = scores.agg(F.sum("_score")).first()[0]
    return scores.select("user_id", (F.col("_score") / F.lit(whole)).alias("influence"))
