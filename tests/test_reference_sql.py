"""Every query with reference SQL returns exactly the rows DuckDB computes."""

import pytest

from savant.plans import catalog, jobs
from savant.plans.reference_sql import REFERENCE_SQL

from .compare import assert_same_rows


def _query(name):
    return getattr(catalog, name, None) or getattr(jobs, name)


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_query_matches_reference(spark, sf001, name):
    df = _query(name)(spark, sf001)
    assert_same_rows(df, sf001, REFERENCE_SQL[name])


ODD_CASES = [
    "parse_posts", "parse_votes", "parse_users", "parse_committers", "rejected_lines", "inherit_tags",
    "post_index", "attribute_votes", "attribute_accepted", "daily_vote_counts", "profile_headline",
    "duplicate_dump_rows", "conflicting_post_ids", "load_user_history", "expert_suggestion_backtest",
]


@pytest.mark.parametrize("name", ODD_CASES)
def test_odd_rows_match_reference(spark, odd, name):
    """The small copy with nulls, repeated rows and repeated keys."""
    df = _query(name)(spark, odd)
    assert_same_rows(df, odd, REFERENCE_SQL[name])
