"""Influence equals the solution of its equation, on made-up links between users."""

import numpy as np
import pytest

from savant.operators import influence as I

LINKS = "asker long, helper long, n long"


def solved(links) -> dict[int, float]:
    """The equation solved directly."""
    users = sorted({u for a, h, _ in links for u in (a, h)})
    place = {u: i for i, u in enumerate(users)}
    size = len(users)
    flow = np.zeros((size, size))
    for asker, helper, n in links:
        flow[place[helper], place[asker]] += n
    sent = flow.sum(axis=0)
    flow[:, sent == 0] = 1 / size
    flow[:, sent > 0] /= sent[sent > 0]
    return dict(zip(users, np.linalg.solve(np.eye(size) - 0.85 * flow, np.full(size, 0.15 / size))))


def some_links(seed: int) -> list[tuple[int, int, int]]:
    random = np.random.default_rng(seed)
    pairs = {(int(a), int(h)) for a, h in random.zipf(1.4, (400, 2)) % 150 if a != h}
    return [(a, h, int(random.integers(1, 9))) for a, h in sorted(pairs)]


@pytest.mark.parametrize(
    "links",
    [
        some_links(1),
        [(1, 2, 3), (2, 3, 1), (3, 4, 1)],  # a chain: nobody answers the last one
        [(1, 2, 1), (2, 1, 1), (3, 4, 1), (4, 5, 2), (5, 3, 1), (5, 1, 1)],  # circles
        [(i, 1, 1) for i in range(2, 300)] + [(1, 2, 1), (2, 3, 1)],  # one user answers everybody
    ],
)
def test_influence_solves_the_equation(spark, links):
    found = {r.user_id: r.influence for r in I.user_influence(spark.createDataFrame(links, LINKS)).collect()}
    expected = solved(links)
    assert found.keys() == expected.keys() and abs(sum(found.values()) - 1) < 1e-9
    assert all(abs(found[u] / expected[u] - 1) < 1e-3 for u in expected)


def test_no_links_no_rows(spark):
    assert I.user_influence(spark.createDataFrame([], LINKS)).collect() == []


def test_links_leave_out_own_and_unknown_users(spark):
    owned = spark.createDataFrame(
        [(2, 7, 10), (2, 7, 10), (2, 5, 10), (2, 7, 11), (2, -1, 10), (2, 7, 12), (1, 7, 10), (2, 7, 99)], "post_type int, user_id long, parent_id long"
    )
    index = spark.createDataFrame([(10, 1, 5), (11, 1, -1), (12, 2, 5)], "post_id long, post_type int, user_id long")
    assert [tuple(r) for r in I.help_links(owned, index).select("asker", "helper", "n").collect()] == [(5, 7, 2)]
