"""Operators on the hand-worked dump give the hand-worked results."""

import pytest

from savant.operators import attribution as A
from savant.operators import counts as C
from savant.operators import profile as P
from savant.operators import ranking as R
from savant.plans.dump import Dump

from .golden import tables


@pytest.fixture(scope="module")
def dump(spark):
    return Dump(spark, tables=tables(spark))


def rows(df, *cols, digits=None):
    out = []
    for r in df.select(*cols).collect():
        t = tuple(round(v, digits) if digits is not None and isinstance(v, float) else v for v in r)
        out.append(t)
    return sorted(out, key=repr)


def test_post_index(dump):
    assert sorted(r.post_id for r in dump.index.collect()) == [1, 2, 3, 4, 5, 8, 9]


def test_unresolved_references(dump):
    got = rows(A.unresolved_references(dump.owned, dump.votes, dump.index), "kind", "id")
    assert got == sorted([("answer", 7), ("accepted", 4), ("vote", 8), ("vote", 10), ("vote", 11)], key=repr)


def test_daily_question_views(dump):
    got = rows(C.daily_question_views(dump.owned), "day", "user_id", "views")
    assert [(str(d), u, v) for d, u, v in got] == [("2014-04-17", 4, 15), ("2014-04-20", -1, 3)]


def test_daily_accepted(dump):
    got = rows(dump.daily_accepted, "day", "user_id", "tag", "cnt")
    assert [(str(d), u, t, c) for d, u, t, c in got] == [("2014-04-17", 9, "java", 1), ("2014-04-17", 9, "spark", 1)]


def test_tag_tables(dump):
    assert rows(C.tag_user_questions(dump.daily_posts), "tag", "user_id", "cnt") == [("java", 4, 2), ("spark", 4, 1)]
    assert rows(dump.tag_user_answers, "tag", "user_id", "cnt") == [
        ("java", 7, 1), ("java", 9, 2), ("scala", 7, 1), ("spark", 7, 1), ("spark", 9, 1), ("sql", 7, 1)
    ]
    daily = dump.daily_votes
    assert rows(C.tag_question_upvotes(daily), "tag", "user_id", "cnt") == [("java", 4, 1), ("spark", 4, 1)]
    assert rows(C.tag_question_downvotes(daily), "tag", "user_id", "cnt") == []
    assert rows(C.tag_answer_upvotes(daily), "tag", "user_id", "cnt") == [("java", 9, 3), ("spark", 9, 2)]
    assert rows(C.tag_answer_downvotes(daily), "tag", "user_id", "cnt") == [("java", 7, 1), ("spark", 7, 1)]


def test_vote_matrix_and_totals(dump):
    assert rows(dump.vote_matrix, "user_id", "tag", "q_up", "q_non_up", "a_up", "a_non_up") == [
        (4, "java", 1, 1, 0, 0), (4, "spark", 1, 1, 0, 0), (7, "java", 0, 0, 0, 1),
        (7, "spark", 0, 0, 0, 1), (9, "java", 0, 0, 3, 1), (9, "spark", 0, 0, 2, 1),
    ]
    assert rows(dump.user_totals, "user_id", "questions", "answers", "accepted", "up", "non_up") == [
        (4, 3, 0, 0, 2, 2), (7, 0, 4, 0, 0, 2), (9, 0, 3, 2, 5, 2)
    ]


def test_expertise_score(dump):
    assert rows(P.expertise_score(dump.linked), "account_id", "score") == [("a0", 0), ("a4", 50), ("a7", 10), ("a9", 320)]


def test_percentiles_and_shares(dump):
    assert rows(dump.vote_percentile, "user_id", "tag", "percentile") == [
        (7, "java", 0.0), (7, "spark", 0.0), (9, "java", 100.0), (9, "spark", 100.0)
    ]
    assert rows(dump.topic_share, "user_id", "tag", "share", digits=2) == [
        (7, "java", 25.0), (7, "scala", 25.0), (7, "spark", 25.0), (7, "sql", 25.0), (9, "java", 66.67), (9, "spark", 33.33)
    ]
    assert rows(R.answer_percentile(dump.tag_user_answers), "user_id", "tag", "percentile") == [
        (7, "java", 0.0), (7, "scala", 0.0), (7, "spark", 0.0), (7, "sql", 0.0), (9, "java", 50.0), (9, "spark", 0.0)
    ]
    assert rows(R.blended_share(dump.topic_summary, dump.user_totals), "user_id", "tag", "share") == [
        (7, "java", 25.0), (7, "spark", 25.0), (9, "java", 100.0), (9, "spark", 80.0)
    ]


def test_profiles_cover_inactive_accounts(dump):
    profiles = {r.account_id: r for r in dump.profiles.collect()}
    assert set(profiles) == {"a0", "a4", "a7", "a9"}
    a0 = profiles["a0"]
    assert (a0.score, a0.questions, a0.topic_posts, a0.percentile) == (0, 0, [], [])
    a9 = profiles["a9"]
    assert a9.project_list == "hive, spark" and a9.projects == 2
    assert [e.tag for e in a9.topic_posts] == ["java", "spark"]
    assert [(e.tag, e.percentile) for e in a9.percentile] == [("java", 100.0), ("spark", 100.0)]


def test_profile_series(dump):
    from savant.operators.profile import profile_series

    rows = {r.account_id: r for r in profile_series(dump.profiles).collect()}
    a9 = rows["a9"]
    assert [tuple(x) for x in a9.answers] == [("java", 2), ("spark", 1)]
    assert [tuple(x) for x in a9.percentile] == [("java", 100.0), ("spark", 100.0)]
    assert a9.topics == ["java", "spark"] and a9.topic_answer_votes == [4, 3] and a9.topic_accepted == [1, 1]
    assert rows["a0"].share == [] and rows["a0"].topics == [] and rows["a0"].q_up == []
