"""Skew-safe numbering equals a plain window, also when one group dominates."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from savant.operators.ranking import ordered_positions, rank_by_score, topic_leaderboard


def test_full_leaderboard_matches_window_with_a_hot_tag(spark):
    # Made-up counts: one tag holds most users, with many ties in cnt.
    rows = [("hot", u, u % 7) for u in range(3000)] + [(f"t{u % 13}", u, u % 3) for u in range(500)]
    df = spark.createDataFrame(rows, "tag string, user_id bigint, cnt bigint").repartition(5)
    spark.conf.set("spark.sql.shuffle.partitions", "6")
    try:
        got = {(r.tag, r.user_id): r.rank for r in topic_leaderboard(df, None).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    w = Window.partitionBy("tag").orderBy(F.desc("cnt"), "user_id")
    want = {(r.tag, r.user_id): r.rank for r in df.select("tag", "user_id", F.row_number().over(w).alias("rank")).collect()}
    assert got == want


def test_ordered_positions_without_groups(spark):
    df = spark.createDataFrame([(i, (i * 37) % 101) for i in range(1000)], "id bigint, v bigint")
    got = sorted((r.pos, r.v, r.id) for r in ordered_positions(df, [], [F.asc("v"), F.asc("id")]).collect())
    want = sorted((r.v, r.id) for r in df.collect())
    assert [(v, i) for _, v, i in got] == want and [p for p, _, _ in got] == list(range(1, 1001))


def test_rank_by_score_shares_ties(spark):
    df = spark.createDataFrame([("a", 5), ("b", 9), ("c", 5), ("d", 0), ("e", 9)], "account_id string, score bigint")
    got = {r.account_id: r.rank for r in rank_by_score(df).collect()}
    assert got == {"b": 1, "e": 1, "a": 3, "c": 3, "d": 5}
