"""Every query of the library as a function of ``(spark, data_dir)``.

``data_dir`` is a folder holding the input tables as Parquet (see :mod:`savant.plans.dump`).
Each function returns a lazy DataFrame with exactly the documented columns.  Queries that
read each parsed line once (parsing and line reports) do not store intermediate tables;
the others store the parsed rows and daily counts once and read them several times.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from savant.operators import approximate as X
from savant.operators import attribution as A
from savant.operators import backtest as B
from savant.operators import counts as C
from savant.operators import experts as E
from savant.operators import influence as I
from savant.operators import matching as M
from savant.operators import profile as P
from savant.operators import ranking as R
from savant.plans.dump import Dump
from savant.session import checkpoint_root
from savant.sources import parse as S
from savant.sources import reports
from savant.sources.store import TableStore

def published_tables(spark: SparkSession, data_dir: str) -> TableStore:
    """The tables that the queries below publish under their names, for later jobs and sessions.

    They lie in the session's checkpoint folder, apart for each input folder.
    """
    source = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return TableStore(spark, f"{checkpoint_root(spark)}/tables/{source}")


def _publish(spark: SparkSession, data_dir: str, name: str, df: DataFrame, **layout) -> DataFrame:
    store = published_tables(spark, data_dir)
    return store.read(name, store.publish(name, df, **layout))


# ---------------------------------------------------------------- parsing and quality


def parse_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed post rows, published as ``posts``; the unusable lines as ``rejected_post_lines``."""
    d = Dump(spark, data_dir)
    _publish(spark, data_dir, "rejected_post_lines", d.classified_posts.where("outcome = 'rejected'").select(*S.REJECTED_COLUMNS))
    return _publish(spark, data_dir, "posts", d.posts.select(*S.POST_COLUMNS))


def parse_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed vote rows, published as ``votes``; the unusable lines as ``rejected_vote_lines``."""
    d = Dump(spark, data_dir)
    _publish(spark, data_dir, "rejected_vote_lines", d.classified_votes.where("outcome = 'rejected'").select(*S.REJECTED_COLUMNS))
    return _publish(spark, data_dir, "votes", d.votes.select(*S.VOTE_COLUMNS))


def parse_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dump(spark, data_dir, materialize=False).users.select(*S.USER_COLUMNS)


def parse_committers(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dump(spark, data_dir).committers.select(*S.COMMITTER_COLUMNS)


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every unusable line with its reason, published as ``rejected_lines``."""
    return _publish(spark, data_dir, "rejected_lines", Dump(spark, data_dir, materialize=False).rejected)


def rejection_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.rejection_summary(Dump(spark, data_dir, materialize=False).rejected)


def dump_file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    d = Dump(spark, data_dir, materialize=False)
    return reports.manifest_from(
        {"post": d.classified_posts, "vote": d.classified_votes, "user": d.classified_users, "committer": d.classified_committers}
    )


def duplicate_dump_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    d = Dump(spark, data_dir)
    return reports.duplicate_dump_rows({"post": d.post_lines, "vote": d.vote_lines, "user": d.user_lines})


def conflicting_post_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.conflicting_post_ids(Dump(spark, data_dir).posts.select(*S.POST_COLUMNS))


# ---------------------------------------------------------------- attribution


def owned_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dump(spark, data_dir).owned.select(*A.OWNED_COLUMNS)


def inherit_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dump(spark, data_dir).resolved.select(*A.INHERITED_COLUMNS)


def post_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, owner and tags of every post id, published as ``post_index``."""
    index = A.post_index(Dump(spark, data_dir).resolved)
    return _publish(spark, data_dir, "post_index", index.select(*A.INDEX_COLUMNS), cluster_by=["post_id"], order=["post_id"])


def post_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dump(spark, data_dir).post_tags


def attribute_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    d = Dump(spark, data_dir)
    return A.attribute_votes(d.votes, d.index)


def attribute_accepted(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dump(spark, data_dir).accepted_tags


def unresolved_references(spark: SparkSession, data_dir: str) -> DataFrame:
    d = Dump(spark, data_dir)
    return A.unresolved_references(d.owned, d.votes, d.index)


def mismatched_accepted_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    d = Dump(spark, data_dir)
    return A.mismatched_accepted_answers(d.owned, d.resolved, d.index)


def stream_retry_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    d = Dump(spark, data_dir)
    return A.retry_backlog(d.owned, d.post_lines)


def ascii_tag_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.ascii_tag_labels(Dump(spark, data_dir).post_tags)


# ---------------------------------------------------------------- daily counts


def daily_question_views(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.daily_question_views(Dump(spark, data_dir).owned)


def daily_post_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dump(spark, data_dir).daily_posts


def daily_accepted_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dump(spark, data_dir).daily_accepted


def daily_vote_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dump(spark, data_dir).daily_votes


def activity_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    daily = Dump(spark, data_dir).daily_posts
    return R.activity_timeline(daily, ["user_id", "tag", "post_type"]).select(
        "user_id", "tag", "post_type", "day", "cnt", "pos"
    )


def tag_vote_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each tag's daily votes per post type and vote type over all users, newest first."""
    daily = Dump(spark, data_dir).daily_votes
    per_tag = daily.groupBy("tag", "post_type", "vote_type", "day").agg(F.sum("cnt").cast("bigint").alias("cnt"))
    return R.activity_timeline(per_tag, ["tag", "post_type", "vote_type"]).select(
        "tag", "post_type", "vote_type", "day", "cnt", "pos"
    )


def question_view_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each owner's daily question views by asking day, newest first."""
    views = C.daily_question_views(Dump(spark, data_dir).owned)
    return R.activity_timeline(views, ["user_id"]).select("user_id", "day", "views", "pos")


def tag_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    d = Dump(spark, data_dir)
    return C.tag_daily_activity(d.daily_posts, d.daily_votes, d.daily_accepted)


def user_activity_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    d = Dump(spark, data_dir)
    return P.user_activity(d.daily_posts, P.linked_users(d.linked)).select(*C.DAILY_POST_KEYS, "cnt")


# ---------------------------------------------------------------- per-topic tables


def tag_user_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.tag_user_questions(Dump(spark, data_dir).daily_posts)


def tag_user_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dump(spark, data_dir).tag_user_answers


def tag_question_upvotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.tag_question_upvotes(Dump(spark, data_dir).daily_votes)


def tag_question_downvotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.tag_question_downvotes(Dump(spark, data_dir).daily_votes)


def tag_answer_upvotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.tag_answer_upvotes(Dump(spark, data_dir).daily_votes)


def tag_answer_downvotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.tag_answer_downvotes(Dump(spark, data_dir).daily_votes)


def topic_post_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dump(spark, data_dir).topic_posts


def topic_accepted_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dump(spark, data_dir).topic_accepted


def topic_vote_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dump(spark, data_dir).vote_matrix


def topic_population(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.topic_population(Dump(spark, data_dir).tag_user_answers)


def user_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dump(spark, data_dir).user_totals


def topic_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dump(spark, data_dir).topic_summary


# ---------------------------------------------------------------- ranking


def topic_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dump(spark, data_dir).topic_share


def answer_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.answer_percentile(Dump(spark, data_dir).tag_user_answers)


def vote_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dump(spark, data_dir).vote_percentile


def blended_share(spark: SparkSession, data_dir: str) -> DataFrame:
    d = Dump(spark, data_dir)
    return R.blended_share(d.topic_summary, d.user_totals)


def topic_leaderboard(spark: SparkSession, data_dir: str, k: int | None = 10) -> DataFrame:
    return R.topic_leaderboard(Dump(spark, data_dir).tag_user_answers, k)


def topic_leaderboard_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every answerer of every tag, ranked."""
    return topic_leaderboard(spark, data_dir, None)


def question_view_leaderboard(spark: SparkSession, data_dir: str, k: int | None = 10) -> DataFrame:
    """The askers whose questions of a month drew the most views."""
    return R.question_view_leaderboard(daily_question_views(spark, data_dir), k)


def vote_leaderboards(spark: SparkSession, data_dir: str, k: int | None = 10) -> DataFrame:
    return R.vote_leaderboards(Dump(spark, data_dir).vote_boards(), k)


def top_answerers_with_percentile(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return R.top_answerers_with_percentile(Dump(spark, data_dir).tag_user_answers, k)


def approx_answer_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.approx_answer_percentile(Dump(spark, data_dir).tag_user_answers)


def approx_vote_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    d = Dump(spark, data_dir)
    return X.approx_vote_percentile(d.vote_matrix, d.tag_user_answers)


def approx_topic_population(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.approx_topic_population(Dump(spark, data_dir).post_tags)


# ---------------------------------------------------------------- accounts and profiles


def committer_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dump(spark, data_dir).committer_projects


def user_reputation(spark: SparkSession, data_dir: str, pick: str = "min") -> DataFrame:
    return Dump(spark, data_dir).reputations(pick)


def link_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dump(spark, data_dir).linked


def expertise_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.expertise_score(Dump(spark, data_dir).linked)


def expertise_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.rank_by_score(P.expertise_score(Dump(spark, data_dir).linked))


def profile_headline(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dump(spark, data_dir).headline


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """One nested profile per account, published as ``user_profiles``."""
    return _publish(spark, data_dir, "user_profiles", Dump(spark, data_dir).profiles, cluster_by=["account_id"], order=["account_id"])


def profile_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.profile_series(Dump(spark, data_dir).profiles)


def account_profile_lookup(spark: SparkSession, data_dir: str, account_id: str | None = None) -> DataFrame:
    """The headline of one account's profile; without ``account_id``, of the first account in sort order.

    Starts from the account's ids, so every table is read for its user or committer only.
    """
    d = Dump(spark, data_dir)
    if account_id is None:
        account_id = d.accounts.agg(F.min("account_id")).first()[0]
    account = d.accounts.where(F.col("account_id") == F.lit(account_id))
    ids = P.account_ids(account).first()
    user, committer = (ids.qa_user_id, ids.committer_id) if ids else (None, None)
    own = F.col("user_id") == F.lit(user)
    projects = P.committer_projects(P.distinct_memberships(d.committers.where(F.col("committer_id") == F.lit(committer))))
    totals = C.user_totals(
        C.topic_post_counts(d.daily_posts.where(own)),
        C.topic_accepted_counts(d.daily_accepted.where(own)),
        C.topic_vote_matrix(d.daily_votes.where(own)),
    )
    return P.profile_headline(P.link_accounts(account, P.user_reputation(d.users.where(own), "min"), projects), projects, totals)


# ---------------------------------------------------------------- experts


def open_question_experts(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Who could answer each question that has no accepted answer yet."""
    d = Dump(spark, data_dir)
    return E.question_experts(E.open_questions(d.owned, d.index), d.tag_user_answers, k)


def expert_suggestion_backtest(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """How often the experts suggested for a question include the one whose answer was accepted, per month."""
    d = Dump(spark, data_dir)
    answers = d.daily_posts.where("post_type = 2").select("tag", "user_id", "day", "cnt")
    return B.suggestion_backtest(B.accepted_cases(d.owned, d.index), answers, k)


def user_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users scored by whom they help: answering influential users counts for more."""
    d = Dump(spark, data_dir)
    return I.user_influence(I.help_links(d.owned, d.index))


def project_topic_expertise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which topics the committers of each project know, judged by their answers."""
    d = Dump(spark, data_dir)
    return E.project_topic_expertise(E.project_members(d.linked, d.memberships), d.tag_user_answers, d.topic_accepted)


def related_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which topics are close to each other because the same people answer in them."""
    return E.related_topics(Dump(spark, data_dir).tag_user_answers)


def suggest_account_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Committers and Q&A users that no account links yet and that have the same or nearly the same name."""
    d = Dump(spark, data_dir)
    return M.suggest_account_links(M.committer_names(d.committer_lines), M.user_names(d.users), d.linked)
