"""Suggestions of an earlier day know nothing of later answers, on made-up rows."""

import random
from collections import Counter
from datetime import date, timedelta

from savant.operators import backtest as B

START = date(2020, 1, 1)
DAILY = "tag string, user_id long, day date, cnt long"


def test_leaders_follow_the_days(spark):
    """Also where a tag is split over many tasks."""
    draw = random.Random(5)
    counts = Counter((draw.choice("ab"), draw.randint(1, 30), START + timedelta(draw.randint(0, 60))) for _ in range(900))
    daily = [(tag, user, day, n) for (tag, user, day), n in counts.items()]
    asked = [(tag, START + timedelta(d)) for tag in "abc" for d in (0, 1, 20, 61)]
    expected = set()
    for tag, day in asked:
        before = Counter()
        for t, user, d, n in daily:
            if t == tag and d < day:
                before[user] += n
        expected |= {(tag, day, user) for user in sorted(before, key=lambda u: (-before[u], u))[:4]}
    for rows in (10, 100_000):
        found = B.leaders_before(spark.createDataFrame(asked, "tag string, day date"), spark.createDataFrame(daily, DAILY), 4, rows)
        assert sorted(tuple(r) for r in found.select("tag", "day", "user_id").collect()) == sorted(expected)


def test_hits_and_firsts(spark):
    day = START + timedelta(10)
    daily = [("a", 1, START, 5), ("a", 2, START, 3), ("b", 2, START, 3), ("a", 3, day, 50)]
    cases = [
        (day, 9, 2, ["a", "b"]),  # 2 is best in both tags together
        (day, 9, 2, ["a"]),  # suggested, but 1 is better
        (day, 1, 2, ["a"]),  # 1 asks
        (day, 9, 3, ["a"]),  # 3 only began to answer that day
        (day, 9, 3, []),
        (START + timedelta(40), 9, 3, ["a"]),
        (START, 9, 1, ["a"]),
    ]
    found = B.suggestion_backtest(
        spark.createDataFrame(cases, "day date, asker long, expected long, topics array<string>"), spark.createDataFrame(daily, DAILY)
    )
    assert sorted(tuple(r) for r in found.collect()) == [(START, 6, 3, 2), (date(2020, 2, 1), 1, 1, 1)]
