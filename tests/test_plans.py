"""Physical plans stay on the JVM and avoid pairwise or single-task shapes."""

import pytest

from savant.plans import catalog
from savant.plans.dump import Dump

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    ["daily_vote_counts", "vote_percentile", "answer_percentile", "user_profiles", "unresolved_references", "duplicate_dump_rows",
     "open_question_experts", "project_topic_expertise"],
)
def test_no_python_or_pairwise_operators(spark, sf0001, name):
    # profiles are read back from where they are published, so their plan is taken before that
    text = plan(Dump(spark, sf0001).profiles if name == "user_profiles" else getattr(catalog, name)(spark, sf0001))
    for bad in FORBIDDEN:
        assert bad not in text, (name, bad)


def test_leaderboard_limits_before_shuffle(spark, sf0001):
    text = catalog.topic_leaderboard(spark, sf0001)._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in text


def test_parsed_scan_reads_only_needed_columns(spark, sf0001):
    df = catalog.daily_question_views(spark, sf0001)
    text = plan(df)
    scans = [line for line in text.splitlines() if "FileScan parquet" in line or "Scan parquet" in line]
    assert scans and all("Body" not in s for s in scans)


def test_one_account_reads_only_its_own_counts(spark, sf0001):
    account = spark.read.parquet(f"{sf0001}/accounts.parquet").where("trim(qa_user_id) RLIKE '^[1-9][0-9]*$'").first().account_id
    scans = [line for line in plan(catalog.account_profile_lookup(spark, sf0001, account)).splitlines() if "FileScan parquet" in line and "cnt#" in line]
    assert scans and all("EqualTo(user_id," in s for s in scans)
