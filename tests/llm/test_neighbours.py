"""Neighbours where hashing alone would miss some, against brute force."""

import numpy as np

from savant.llm import neighbours


def found_and_due(spark, v, query, k=20):
    rows = spark.createDataFrame([(i, [float(x) for x in row]) for i, row in enumerate(v)], "vec_id long, embedding array<double>")
    found = {(r.query_id, r.vec_id) for r in neighbours.nearest(rows, query, k).collect()}
    scores = v @ v.T
    np.fill_diagonal(scores, -np.inf)
    due = {(q, int(i)) for q in {q for q, _ in found} for i in np.argsort(-scores[q])[: min(k, len(v) - 1)]}
    return found, due


def test_a_small_table_gives_every_vector(spark):
    found, due = found_and_due(spark, np.random.default_rng(3).normal(size=(15, 32)), "true")
    assert found == due and len(found) == 15 * 14


def test_one_very_long_vector_does_not_hide_the_others(spark):
    v = np.random.default_rng(4).normal(size=(2000, 32))
    v /= np.linalg.norm(v, axis=1, keepdims=True)
    v[0] *= 50
    found, due = found_and_due(spark, v, "vec_id % 4 = 1")
    assert len(found) == 500 * 20 and len(found & due) > 0.9 * len(due)


def test_vectors_of_each_length_find_their_own_kind(spark):
    rng = np.random.default_rng(6)
    rows = [(i, [float(x) for x in rng.normal(size=8 if i % 3 else 5)]) for i in range(60)]
    found = neighbours.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), "vec_id < 6", 4).collect()
    assert len(found) == 6 * 4 and all((r.query_id % 3 == 0) == (r.vec_id % 3 == 0) for r in found)


def test_clusters_need_few_comparisons(spark):
    rng = np.random.default_rng(7)
    centres = rng.normal(size=(40, 32))
    v = centres[rng.integers(0, 40, 2000)] + rng.normal(size=(2000, 32)) / 5
    v /= np.linalg.norm(v, axis=1, keepdims=True)
    rows = spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(v)], "vec_id long, v array<double>").cache()
    norms = neighbours.norm_ranges(rows)
    probing = neighbours.fitting_probing(rows, "vec_id % 20 = 0", 20, norms)
    visits, index = (neighbours._hashed(r, probing, norms, visiting).groupBy("cell").count() for r, visiting in ((rows.where("vec_id % 20 = 0"), True), (rows, False)))
    compared = visits.join(index.withColumnRenamed("count", "n"), "cell").selectExpr("sum(count * n)").first()[0]
    assert compared < 0.2 * 100 * 2000
