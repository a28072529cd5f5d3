"""Percentiles and populations with a bounded error, from mergeable sketches.

Each tag keeps a quantile sketch of its answer counts (``percentile_approx``, whose rank
error is at most 1/accuracy of the tag's rows) and the estimate reads ranks off a grid of
201 quantiles.  The sketches combine map-side, so no task ever holds a tag's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Quantile levels 0, 0.005, ..., 1: the grid step bounds the error at half a point.
GRID_STEPS = 200
ACCURACY = 10_000
#: Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01
#: Estimates below this are replaced by exact counts.  Linear counting never reports
#: more than about the true number for small sets, so every tag with fewer than 100
#: answerers lands below it.
EXACT_BELOW = 200


def count_grid(tag_counts: DataFrame) -> DataFrame:
    """``(tag, q, lo)``: the tag's count quantiles at every grid level, and its minimum."""
    levels = [i / GRID_STEPS for i in range(GRID_STEPS + 1)]
    return tag_counts.groupBy("tag").agg(
        F.percentile_approx("cnt", levels, ACCURACY).alias("q"), F.min("cnt").alias("lo")
    )


def _grid_rank(value: F.Column) -> F.Column:
    """Estimated percent of the tag's counts below ``value`` (non-decreasing in value)."""
    below = F.size(F.filter(F.col("q"), lambda x: x < value))
    est = F.lit(100.0) * (below - 1) / GRID_STEPS
    return F.when(F.col("lo").isNull() | (value <= F.col("lo")), F.lit(0.0)).otherwise(est)


def approx_answer_percentile(tag_user_answers: DataFrame) -> DataFrame:
    """As the exact answer percentile, within 1 point; equal counts get equal values."""
    probes = tag_user_answers.select("tag", "cnt").distinct()
    est = probes.join(count_grid(tag_user_answers), "tag", "inner").select("tag", "cnt", _grid_rank(F.col("cnt")).alias("percentile"))
    return tag_user_answers.join(est, ["tag", "cnt"], "inner").select("tag", "user_id", "cnt", "percentile")


def approx_vote_percentile(vote_matrix: DataFrame, tag_user_answers: DataFrame) -> DataFrame:
    """As the shown topic percentile, within 1 point; an exact 0 stays 0."""
    probes = vote_matrix.select("user_id", "tag", (F.col("a_up") + F.col("a_non_up")).alias("v")).where(F.col("v") > 0)
    distinct = probes.select("tag", "v").distinct()
    est = distinct.join(count_grid(tag_user_answers), "tag", "left").select("tag", "v", _grid_rank(F.col("v")).alias("percentile"))
    return probes.join(est, ["tag", "v"], "inner").select("user_id", "tag", "percentile")


def approx_topic_population(post_tags: DataFrame) -> DataFrame:
    """Estimated distinct answerers per tag (about 1% error); small tags are exact.

    Tags whose estimate is below :data:`EXACT_BELOW` are counted exactly, over only
    their own rows.
    """
    answers = post_tags.where(F.col("post_type") == 2).select("tag", "user_id")
    est = answers.groupBy("tag").agg(F.approx_count_distinct("user_id", DISTINCT_RSD).alias("_est"))
    small = est.where(F.col("_est") < EXACT_BELOW).select("tag")
    exact = answers.join(small, "tag", "left_semi").distinct().groupBy("tag").agg(F.count(F.lit(1)).alias("_exact"))
    return est.join(exact, "tag", "left").select("tag", F.coalesce("_exact", "_est").cast("bigint").alias("answerers"))
