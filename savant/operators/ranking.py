"""Percentiles, shares, leaderboards and timelines.

Percentiles never compare users pairwise.  Counts are reduced to a histogram of distinct
``(tag, count)`` values with partial aggregation; a running sum over that histogram gives
"how many answerers are below", and the result is joined back.  A tag with millions of
answerers therefore costs as many window rows as it has *distinct* counts.  Top-k windows
plan as ``WindowGroupLimit``, which keeps only k rows per tag before the shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from savant.session import checkpoint_root



def percent(part, whole) -> F.Column:
    """100 × part / whole in double arithmetic, multiplied first."""
    return F.lit(100.0) * part / whole


def count_histogram(tag_counts: DataFrame) -> DataFrame:
    """``(tag, cnt, n, below, total)``: per tag and distinct count, how many users hold it,
    how many hold a strictly smaller count, and how many the tag has in all."""
    hist = tag_counts.groupBy("tag", "cnt").agg(F.count(F.lit(1)).alias("n"))
    ordered = Window.partitionBy("tag").orderBy("cnt").rowsBetween(Window.unboundedPreceding, -1)
    return hist.select(
        "tag",
        "cnt",
        "n",
        F.coalesce(F.sum("n").over(ordered), F.lit(0)).cast("bigint").alias("below"),
        F.sum("n").over(Window.partitionBy("tag")).cast("bigint").alias("total"),
    )


def answer_percentile(tag_user_answers: DataFrame) -> DataFrame:
    """Per (tag, user): 100 × users of the tag with a smaller answer count / users of the tag.

    Ties share a value, the lowest count gets 0 and no value reaches 100.  This is not
    ``percent_rank`` (which divides by n − 1) nor ``cume_dist`` (which counts ties).
    """
    hist = count_histogram(tag_user_answers).select("tag", "cnt", "below", "total")
    return tag_user_answers.join(hist, ["tag", "cnt"], "inner").select(
        "tag", "user_id", "cnt", percent(F.col("below"), F.col("total")).alias("percentile")
    )


def _below_counts(probes: DataFrame, tag_counts: DataFrame) -> DataFrame:
    """For distinct ``(tag, v)`` probes: answerers of the tag with cnt < v, and in all."""
    hist = tag_counts.groupBy("tag", "cnt").agg(F.count(F.lit(1)).alias("n"))
    stacked = probes.select("tag", F.col("v").alias("x"), F.lit(0).cast("bigint").alias("n"), F.lit(True).alias("probe")).unionByName(
        hist.select("tag", F.col("cnt").alias("x"), "n", F.lit(False).alias("probe"))
    )
    smaller = Window.partitionBy("tag").orderBy("x").rangeBetween(Window.unboundedPreceding, -1)
    return (
        stacked.select(
            "tag",
            "x",
            "probe",
            F.coalesce(F.sum("n").over(smaller), F.lit(0)).cast("bigint").alias("below"),
            F.sum("n").over(Window.partitionBy("tag")).cast("bigint").alias("total"),
        )
        .where(F.col("probe"))
        .select("tag", F.col("x").alias("v"), "below", "total")
    )


def vote_percentile(vote_matrix: DataFrame, tag_user_answers: DataFrame) -> DataFrame:
    """The topic percentile a profile shows.

    For each (user, tag) with v = votes of any type on the user's answers > 0: 100 × rows
    of the tag's answer counts with cnt < v / rows of the tag; 0 when none is below,
    including tags without answerers.  It compares votes with answer counts, as the
    profile always has, and can reach 100.
    """
    probes = vote_matrix.select("user_id", "tag", (F.col("a_up") + F.col("a_non_up")).alias("v")).where(F.col("v") > 0)
    below = _below_counts(probes.select("tag", "v").distinct(), tag_user_answers)
    percentile = F.when(F.col("below") > 0, percent(F.col("below"), F.col("total"))).otherwise(F.lit(0.0))
    return probes.join(below, ["tag", "v"], "inner").select("user_id", "tag", percentile.alias("percentile"))


def topic_share(topic_posts: DataFrame) -> DataFrame:
    """100 × answers in the tag / the user's answers over all tags, for tags with answers.

    A user's window holds at most one row per tag, so it stays small for any user.
    """
    answered = topic_posts.where(F.col("answers") > 0)
    total = F.sum("answers").over(Window.partitionBy("user_id"))
    return answered.select("user_id", "tag", percent(F.col("answers"), total).alias("share"))


def topic_summary(vote_matrix: DataFrame, topic_accepted: DataFrame) -> DataFrame:
    """Per (user, tag) with votes: votes on questions, votes on answers, accepted answers."""
    return vote_matrix.join(topic_accepted, ["user_id", "tag"], "left").select(
        "user_id",
        "tag",
        (F.col("q_up") + F.col("q_non_up")).cast("bigint").alias("question_votes"),
        (F.col("a_up") + F.col("a_non_up")).cast("bigint").alias("answer_votes"),
        F.coalesce(F.col("accepted"), F.lit(0)).cast("bigint").alias("accepted"),
    )


def blended_share(summary: DataFrame, totals: DataFrame) -> DataFrame:
    """100 × (votes on answers + accepted) / (user's answers + accepted), where both > 0.

    The value may exceed 100.
    """
    d = totals.select("user_id", (F.col("answers") + F.col("accepted")).alias("_d"))
    n = F.col("answer_votes") + F.col("accepted")
    return (
        summary.join(d, "user_id", "inner")
        .where((n > 0) & (F.col("_d") > 0))
        .select("user_id", "tag", percent(n, F.col("_d")).alias("share"))
    )


def ordered_positions(df: DataFrame, group: list[str], order: list[F.Column], name: str = "pos") -> DataFrame:
    """Add ``name``: the 1-based position of each row within its group, by ``order``.

    Unlike a window partitioned by the group, a large group never lands in one task: rows
    are range-partitioned and sorted on (group, order), a range may split a group across
    tasks, and each row's position is its place in its task plus the rows of the same
    group in earlier tasks.  The sorted, numbered rows are checkpointed so that the ids
    stay fixed while the per-task counts are joined back.  ``order`` must be total.
    """
    checkpoint_root(df.sparkSession)
    keys = [F.col(c) for c in group] + order
    numbered = (
        df.repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .withColumn("_task", F.spark_partition_id())
        .withColumn("_rid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    runs = numbered.groupBy("_task", *group).agg(F.count(F.lit(1)).alias("_n"), F.min("_rid").alias("_first"))
    earlier = Window.partitionBy(*group).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1) if group else (
        Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    )
    runs = runs.withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    return (
        numbered.join(runs, ["_task", *group], "inner")
        .withColumn(name, (F.col("_offset") + F.col("_rid") - F.col("_first") + 1).cast("int"))
        .drop("_task", "_rid", "_n", "_first", "_offset")
    )


def topic_leaderboard(tag_counts: DataFrame, k: int | None = 10) -> DataFrame:
    """Users of each tag by cnt descending, then user_id; rank from 1, rows with rank ≤ k.

    With ``k`` set the window plans as a group limit that trims each task's rows to k per
    tag before the shuffle.  ``k=None`` ranks every row with :func:`ordered_positions`,
    so the most popular tag is numbered by many tasks.
    """
    if k is None:
        ranked = ordered_positions(tag_counts, ["tag"], [F.desc("cnt"), F.asc("user_id")], "rank")
        return ranked.select("tag", "rank", "user_id", "cnt")
    order = Window.partitionBy("tag").orderBy(F.desc("cnt"), F.asc("user_id"))
    ranked = tag_counts.select("tag", F.row_number().over(order).alias("rank"), "user_id", "cnt")
    return ranked.where(F.col("rank") <= k)


def question_view_leaderboard(daily_views: DataFrame, k: int | None = 10) -> DataFrame:
    """Askers of each month by the summed views of the questions they asked in it, rank ≤ k."""
    month = F.trunc("day", "month").alias("month")
    totals = daily_views.groupBy(month, "user_id").agg(F.sum("views").cast("bigint").alias("views"))
    order = [F.desc("views"), F.asc("user_id")]
    if k is None:
        ranked = ordered_positions(totals, ["month"], order, "rank")
    else:
        ranked = totals.withColumn("rank", F.row_number().over(Window.partitionBy("month").orderBy(*order))).where(F.col("rank") <= k)
    return ranked.select("month", "rank", "user_id", "views")


def vote_leaderboards(boards: dict[str, DataFrame], k: int | None = 10) -> DataFrame:
    """Top users per tag on each named board, ranked as in :func:`topic_leaderboard`."""
    stacked = reduce(
        DataFrame.unionByName,
        [df.select(F.lit(name).alias("board"), "tag", "user_id", "cnt") for name, df in boards.items()],
    )
    order = Window.partitionBy("board", "tag").orderBy(F.desc("cnt"), F.asc("user_id"))
    ranked = stacked.select("board", "tag", F.row_number().over(order).alias("rank"), "user_id", "cnt")
    return ranked if k is None else ranked.where(F.col("rank") <= k)


def top_answerers_with_percentile(tag_user_answers: DataFrame, k: int = 10) -> DataFrame:
    """The k top answerers of every tag with their answer percentile in that tag."""
    board = topic_leaderboard(tag_user_answers, k)
    hist = count_histogram(tag_user_answers).select("tag", "cnt", "below", "total")
    return board.join(hist, ["tag", "cnt"], "inner").select(
        "tag", "rank", "user_id", "cnt", percent(F.col("below"), F.col("total")).alias("percentile")
    )


def activity_timeline(daily: DataFrame, keys: list[str], order_col: str = "day") -> DataFrame:
    """Each series' daily rows, newest first, with ``pos`` from 1.

    A series spans at most the days of the dump, so every window partition stays small.
    """
    order = Window.partitionBy(*keys).orderBy(F.desc(order_col))
    return daily.withColumn("pos", F.row_number().over(order))


def rank_by_score(scores: DataFrame, key: str = "account_id") -> DataFrame:
    """rank = 1 + number of rows with a strictly higher score; equal scores share a rank.

    Rows are numbered in (score descending, key) order with :func:`ordered_positions`;
    a score's rank is the first position it holds.
    """
    numbered = ordered_positions(scores.select(key, "score"), [], [F.desc("score"), F.asc(key)])
    ranks = numbered.groupBy("score").agg(F.min("pos").alias("rank"))
    return scores.join(ranks, "score", "inner").select(key, "score", F.col("rank").cast("int").alias("rank"))
