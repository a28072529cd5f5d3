"""Batch jobs resume after a stop and a second run changes nothing."""

import re
import subprocess
import sys

from pyspark.sql import functions as F

from savant.plans import catalog
from savant.plans.dump import INPUT_TABLES
from savant.plans.jobs import ExpertiseJobs
from savant.session import new_work_dir
from savant.sources.store import TableStore

from .golden import tables


def test_resume_and_rerun(spark, sf0001):
    inputs = {t: spark.read.parquet(f"{sf0001}/{t}.parquet") for t in INPUT_TABLES}
    root = new_work_dir(spark, "jobs-test")
    first = ExpertiseJobs(spark, inputs, root)
    first.load_users()
    first.load_committers()
    first.post_batch()
    assert first.pending_files("post") == [] and first.pending_files("vote") != []

    resumed = ExpertiseJobs(spark, inputs, root)
    ran = resumed.full_refresh()
    assert ran == ["vote_batch", "accounts", "profiles", "reports"]
    profiles = sorted(tuple(r) for r in resumed.store.read("user_profiles").select("account_id", "score", "questions", "up").collect())

    fresh_root = new_work_dir(spark, "jobs-test")
    fresh = ExpertiseJobs(spark, inputs, fresh_root)
    fresh.full_refresh()
    assert profiles == sorted(tuple(r) for r in fresh.store.read("user_profiles").select("account_id", "score", "questions", "up").collect())

    versions = {t: resumed.store.versions(t) for t in ("users", "post_index", "daily_vote_counts_by_user", "user_profiles")}
    again = ExpertiseJobs(spark, inputs, root)
    assert again.full_refresh() == []
    assert versions == {t: again.store.versions(t) for t in versions}


def test_high_versions_are_found(spark):
    store = TableStore(spark, new_work_dir(spark, "store-test"))
    views = spark.createDataFrame([(1, 0), (2, 5)], "user_id long, views long")
    store.publish("daily_views", views)
    views.limit(1).write.parquet(f"{store.root}/daily_views/v1000000")
    assert store.versions("daily_views")[-1] == 1_000_000 and store.read("daily_views").count() == 1


def test_published_queries_can_be_read_by_name(spark, sf0001):
    posts = catalog.parse_posts(spark, sf0001).count()
    stored = catalog.published_tables(spark.newSession(), sf0001)
    assert posts > 0 and stored.read("posts").count() == posts
    assert stored.read("rejected_post_lines").count() > 0


def test_session_without_checkpoint_setting():
    """A plain local session works: it gets a folder of its own."""
    code = (
        "from pyspark.sql import SparkSession\n"
        "from savant.session import checkpoint_root\n"
        "spark = SparkSession.builder.master('local[1]').config('spark.ui.enabled', 'false').getOrCreate()\n"
        "assert checkpoint_root(spark) and spark.range(3).checkpoint().count() == 3\n"
    )
    subprocess.run([sys.executable, "-c", code], check=True, timeout=120)


def test_profiles_of_accounts_that_link_one_user_are_spread(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "4")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for lists too large to broadcast
    jobs = ExpertiseJobs(session, tables(session), new_work_dir(session, "jobs-test"))
    counts = "DATE'2014-04-18' AS day, 9L AS user_id, 'java' AS tag, 2 AS post_type, 2 AS vote_type, 3L AS cnt"
    for name, columns in {
        "link_accounts": "concat('a', id) AS account_id, 9L AS qa_user_id, 'dev9' AS committer_id, 5L AS reputation, 1L AS projects",
        "committer_projects": "'dev9' AS committer_id, 'spark' AS project",
        "daily_post_counts": counts,
        "daily_vote_counts_by_user": counts,
        "daily_accepted_counts": counts,
        "tag_user_answers": counts,
    }.items():
        rows = session.range(200 if name == "link_accounts" else 1)
        jobs.store.publish(name, rows.selectExpr(*re.split(r", (?!id\))", columns)))
    jobs.profiles()
    profiles = jobs.store.read("user_profiles")
    files = [r["count"] for r in profiles.groupBy(F.input_file_name()).count().collect()]
    assert sum(files) == 200 and max(files) < 100
    assert [r.answers for r in profiles.select("answers").distinct().collect()] == [3]
