"""Accounts, scores and the nested profile of every account.

A profile used to be folded together one user at a time; here every profile is built at
once: per-topic tables are restricted to linked users with a semi-join, stacked, and
collected per user in a single aggregation (a user's lists hold at most one element per
tag), then joined to the accounts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from savant.functions.columns import ascii_label

#: The per-topic lists of a profile: list name, its element fields (after ``tag``).
PROFILE_LISTS = {
    "topic_posts": ["questions", "answers"],
    "topic_accepted": ["accepted"],
    "topic_votes": ["q_up", "q_non_up", "a_up", "a_non_up"],
    "summary": ["question_votes", "answer_votes", "accepted"],
    "share": ["share"],
    "percentile": ["percentile"],
}
TOTALS = ["questions", "answers", "accepted", "up", "non_up"]
HEADLINE_COLUMNS = ["account_id", "qa_user_id", "committer_id", "score", "projects", "project_list", *TOTALS]


def distinct_memberships(committers: DataFrame) -> DataFrame:
    """One row per (committer_id, project); repeated lines and items collapse, case kept."""
    return committers.select("committer_id", "project").dropDuplicates(["committer_id", "project"])


def committer_projects(memberships: DataFrame) -> DataFrame:
    """Per committer: number of distinct projects and the projects ascending, joined by ', '.

    A committer's list is bounded by the project vocabulary, so collecting it is safe.
    """
    return memberships.groupBy("committer_id").agg(
        F.count(F.lit(1)).alias("projects"),
        F.array_join(F.sort_array(F.collect_list("project")), ", ").alias("project_list"),
    )


def user_reputation(users: DataFrame, pick: str = "min") -> DataFrame:
    """One reputation per user out of all its snapshots: the lowest, or the highest."""
    if pick not in ("min", "max"):
        raise ValueError("pick must be 'min' or 'max'")
    agg = F.min if pick == "min" else F.max
    return users.groupBy("user_id").agg(agg("reputation").alias("reputation"))


def _qa_user_id(text: F.Column) -> F.Column:
    trimmed = F.trim(text)
    return F.coalesce(F.when(trimmed.rlike(r"^[+-]?[0-9]+$"), trimmed.try_cast("bigint")), F.lit(0).cast("bigint"))


def account_ids(accounts: DataFrame) -> DataFrame:
    """Each account's earliest row: ``account_id, name, created_at, qa_user_id, committer_id``.

    qa_user_id is the text without surrounding spaces read as a number (0 when null,
    empty or not a number); committer_id is '' when null.
    """
    first = accounts.groupBy("account_id").agg(
        F.min_by(F.struct("name", "created_at", "qa_user_id", "committer_id"), F.col("created_at")).alias("_r")
    )
    return first.select(
        "account_id",
        F.col("_r.name").alias("name"),
        F.col("_r.created_at").alias("created_at"),
        _qa_user_id(F.col("_r.qa_user_id")).alias("qa_user_id"),
        F.coalesce(F.col("_r.committer_id"), F.lit("")).alias("committer_id"),
    )


def link_accounts(accounts: DataFrame, reputations: DataFrame, projects: DataFrame) -> DataFrame:
    """Each account resolved to its Q&A user and committer (see :func:`account_ids`).

    reputation and projects are 0 when the other side is unknown.
    """
    linked = account_ids(accounts)
    rep = reputations.select(F.col("user_id").alias("_uid"), F.col("reputation").alias("_rep"))
    proj = projects.select(F.col("committer_id").alias("_cid"), F.col("projects").alias("_proj"))
    return (
        linked.join(rep, F.col("qa_user_id") == F.col("_uid"), "left")
        .join(proj, F.col("committer_id") == F.col("_cid"), "left")
        .select(
            "account_id",
            "name",
            "created_at",
            "qa_user_id",
            "committer_id",
            F.coalesce("_rep", F.lit(0)).cast("bigint").alias("reputation"),
            F.coalesce("_proj", F.lit(0)).cast("bigint").alias("projects"),
        )
    )


def expertise_score(linked: DataFrame) -> DataFrame:
    """Score = reputation + 100 × projects; 0 for accounts with neither side linked."""
    return linked.select("account_id", (F.col("reputation") + F.lit(100) * F.col("projects")).cast("bigint").alias("score"))


def linked_users(linked: DataFrame) -> DataFrame:
    """Distinct Q&A users that some account links (qa_user_id > 0)."""
    return linked.where(F.col("qa_user_id") > 0).select(F.col("qa_user_id").alias("user_id")).distinct()


def user_activity(table: DataFrame, user_ids: DataFrame) -> DataFrame:
    """Rows of a per-user table for the given users only (a semi-join, no fan-out)."""
    return table.join(user_ids.select("user_id").distinct(), "user_id", "left_semi")


def profile_headline(linked: DataFrame, projects: DataFrame, totals: DataFrame) -> DataFrame:
    """Flat profile per account: score, projects, project list and five activity totals."""
    proj = projects.select(F.col("committer_id").alias("_cid"), F.col("project_list").alias("_plist"))
    tot = totals.select(F.col("user_id").alias("_uid"), *[F.col(t).alias(f"_{t}") for t in TOTALS])
    user_key = F.when(F.col("qa_user_id") != 0, F.col("qa_user_id"))
    return (
        linked.join(proj, F.col("committer_id") == F.col("_cid"), "left")
        .join(tot, user_key == F.col("_uid"), "left")
        .select(
            "account_id",
            "qa_user_id",
            "committer_id",
            (F.col("reputation") + F.lit(100) * F.col("projects")).cast("bigint").alias("score"),
            "projects",
            F.coalesce("_plist", F.lit("")).alias("project_list"),
            *[F.coalesce(f"_{t}", F.lit(0)).cast("bigint").alias(t) for t in TOTALS],
        )
    )


def profile_lists(tables: dict[str, DataFrame], users: DataFrame) -> DataFrame:
    """``user_id`` plus one sorted list per entry of :data:`PROFILE_LISTS`.

    All per-(user, tag) tables are restricted to ``users``, stacked with one nullable
    struct column each, and collected in one aggregation; lists are ordered by tag.
    """
    parts = []
    for name, fields in PROFILE_LISTS.items():
        element = F.struct(F.col("tag"), *[F.col(f) for f in fields])
        parts.append(user_activity(tables[name], users).select("user_id", element.alias(name)))
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return stacked.groupBy("user_id").agg(*[F.sort_array(F.collect_list(n)).alias(n) for n in PROFILE_LISTS])


def user_profiles(headline: DataFrame, lists: DataFrame) -> DataFrame:
    """One nested row per account: the headline plus the six per-topic lists.

    Accounts with qa_user_id 0 or no activity get empty lists.
    """
    renamed = lists.select(F.col("user_id").alias("_uid"), *[F.col(n).alias(f"_{n}") for n in PROFILE_LISTS])
    user_key = F.when(F.col("qa_user_id") != 0, F.col("qa_user_id"))
    joined = headline.join(renamed, user_key == F.col("_uid"), "left")
    out = [F.col(c) for c in HEADLINE_COLUMNS]
    for name in PROFILE_LISTS:
        empty = F.array().cast(lists.schema[name].dataType)
        out.append(F.coalesce(F.col(f"_{name}"), empty).alias(name))
    return joined.select(*out)


#: Each chart series, with the profile list and the field it comes from.
SERIES = {
    "questions": ("topic_posts", "questions"), "answers": ("topic_posts", "answers"), "accepted": ("topic_accepted", "accepted"),
    "q_up": ("topic_votes", "q_up"), "q_non_up": ("topic_votes", "q_non_up"), "a_up": ("topic_votes", "a_up"), "a_non_up": ("topic_votes", "a_non_up"),
    "share": ("share", "share"), "percentile": ("percentile", "percentile"),
}


def profile_series(profiles: DataFrame) -> DataFrame:
    """Chart-ready exports of each profile: nine series of ``(label, value)`` and four aligned arrays.

    Counts appear only where they are above zero; ``share`` and ``percentile`` are whole.
    ``topics`` and the ``topic_`` arrays have one position per element of the summary.  A
    label is the tag without its non-ASCII characters, so two tags may share a label.
    """

    def series(list_col: str, field: str) -> F.Column:
        kind = "double" if list_col in ("share", "percentile") else "bigint"
        elements = F.col(list_col) if kind == "double" else F.filter(list_col, lambda e: e[field] > 0)
        return F.transform(elements, lambda e: F.struct(ascii_label(e["tag"]).alias("label"), e[field].cast(kind).alias("value")))

    return profiles.select(
        "account_id",
        *(series(*source).alias(name) for name, source in SERIES.items()),
        F.transform("summary", lambda e: ascii_label(e["tag"])).alias("topics"),
        *(
            F.transform("summary", lambda e: e[field].cast("bigint")).alias(f"topic_{field}")
            for field in ("question_votes", "answer_votes", "accepted")
        ),
    )
