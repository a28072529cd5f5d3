"""Estimates stay within their stated error of exact values, on made-up counts."""

import random

from savant.operators import approximate as X
from savant.operators import ranking as R


def _counts(spark):
    draw = random.Random(3)
    rows = [("large", u, int(draw.paretovariate(0.7)) + 1) for u in range(5000)] + [("even", u, u + 1) for u in range(3000)]
    return spark.createDataFrame(rows + [("same", u, 7) for u in range(50)] + [("one", 1, 3)], "tag string, user_id long, cnt long")


def test_answer_percentiles(spark):
    counts = _counts(spark)
    exact = {(r.tag, r.user_id): r.percentile for r in R.answer_percentile(counts).collect()}
    found = {(r.tag, r.user_id): r.percentile for r in X.approx_answer_percentile(counts).collect()}
    assert found.keys() == exact.keys() and all(abs(found[k] - exact[k]) <= 1 for k in exact)


def test_vote_percentiles(spark):
    counts = _counts(spark)
    votes = [("large", u, v, 1) for u, v in enumerate((0, 1, 5, 40, 10**9))] + [("even", 9, 1500, 0), ("same", 9, 7, 0), ("same", 8, 8, 0), ("nobody", 1, 4, 0), ("one", 2, 0, 0)]
    matrix = spark.createDataFrame(votes, "tag string, user_id long, a_up long, a_non_up long")
    exact = {(r.tag, r.user_id): r.percentile for r in R.vote_percentile(matrix, counts).collect()}
    found = {(r.tag, r.user_id): r.percentile for r in X.approx_vote_percentile(matrix, counts).collect()}
    assert found.keys() == exact.keys() and all(abs(found[k] - exact[k]) <= 1 for k in exact)
    assert all(found[k] == 0 for k in exact if exact[k] == 0)


def test_populations(spark):
    posts = _counts(spark).selectExpr("tag", "user_id", "2 AS post_type")
    posts = posts.unionByName(posts).unionByName(posts.selectExpr("tag", "user_id + 10000 AS user_id", "1 AS post_type"))
    found = {r.tag: r.answerers for r in X.approx_topic_population(posts).collect()}
    assert found["same"] == 50 and found["one"] == 1
    assert abs(found["large"] / 5000 - 1) < 0.05 and abs(found["even"] / 3000 - 1) < 0.05
