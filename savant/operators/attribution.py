"""Crediting posts, votes and acceptances to users, topics and days.

The index that the crediting joins use is built as a DataFrame (one row per post id)
and joined; nothing is looked up row by row.  Joins are plain equi-joins so that the
optimizer picks the strategy from measured sizes: adaptive execution broadcasts a side
that turns out small and splits skewed partitions of a hot key (a popular question).
Votes are reduced to ``(post_id, day, vote_type, n)`` before they meet the index, so a
hot post costs one row per day and type instead of one row per vote.

Where a function takes ``by``, its rows may belong to several versions of a dump, told apart
by those columns; each version is credited by itself, and the result keeps the columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OWNED_COLUMNS = ["file_name", "line_no", "post_id", "post_type", "user_id", "parent_id", "accepted_id", "day", "tags"]
INHERITED_COLUMNS = OWNED_COLUMNS + ["inherited"]
INDEX_COLUMNS = ["post_id", "post_type", "user_id", "tags"]
VOTE_CREDIT_KEYS = ["user_id", "tag", "day", "post_type", "vote_type"]

#: Largest number of identical rows one generated row expands into at a time.
EXPAND_CHUNK = 4096


def owned_posts(posts: DataFrame) -> DataFrame:
    """Questions and answers that carry an owner (owners -1 and 0 included); repeats stay."""
    return posts.where(F.col("post_type").isin(1, 2) & F.col("user_id").isNotNull())


def _same(columns: Sequence[str]) -> list[Column]:
    """Join conditions: each column equals the one of the other side, which is named with a ``_`` before it."""
    return [F.col(c) == F.col(f"_{c}") for c in columns]


def _other(columns: Sequence[str]) -> list[Column]:
    return [F.col(c).alias(f"_{c}") for c in columns]


def distinct_questions(owned: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row per question id: where an id repeats, the greatest (day, user_id, tags)."""
    best = F.max(F.struct("day", "user_id", "tags"))
    return (
        owned.where(F.col("post_type") == 1)
        .groupBy("post_id", *by)
        .agg(best.alias("_best"))
        .select("post_id", F.col("_best.user_id").alias("user_id"), F.col("_best.tags").alias("tags"), *by)
    )


def _untagged_answers(owned: DataFrame) -> DataFrame:
    return owned.where((F.col("post_type") == 2) & (F.size("tags") == 0))


def inherit_tags(owned: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``resolved_posts``: an untagged answer takes its question's tags (inherited true).

    Questions and tagged answers pass unchanged with inherited false.  An untagged answer
    whose parent is not an owned question is dropped; :func:`unresolved_references` lists
    it.  The parent's owner may be -1.
    """
    questions = distinct_questions(owned, by).select(F.col("post_id").alias("_parent"), F.col("tags").alias("_ptags"), *_other(by))
    passed = owned.where((F.col("post_type") == 1) | (F.size("tags") > 0)).select(
        *OWNED_COLUMNS, F.lit(False).alias("inherited"), *by
    )
    inherited = (
        _untagged_answers(owned)
        .join(questions, [F.col("parent_id") == F.col("_parent"), *_same(by)])
        .withColumn("tags", F.col("_ptags"))
        .select(*OWNED_COLUMNS, F.lit(True).alias("inherited"), *by)
    )
    return passed.unionByName(inherited)


def post_index(resolved: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row per post id of questions and inheriting answers: type, owner, effective tags.

    Answers with their own tags are not indexed.  Where an id repeats, the row with the
    greatest (day, user_id, tags, post_type) stands for it, so joins never fan out.
    """
    best = F.max(F.struct("day", "user_id", "tags", "post_type"))
    return (
        resolved.where((F.col("post_type") == 1) | F.col("inherited"))
        .groupBy("post_id", *by)
        .agg(best.alias("_best"))
        .select(
            "post_id",
            F.col("_best.post_type").alias("post_type"),
            F.col("_best.user_id").alias("user_id"),
            F.col("_best.tags").alias("tags"),
            *by,
        )
    )


def post_tags(resolved: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One activity row per post and non-empty tag, for owners > 0; repeats stay."""
    return (
        resolved.where(F.col("user_id") > 0)
        .select("user_id", F.explode("tags").alias("tag"), "day", "post_type", *by)
        .where(F.col("tag") != "")
    )


def vote_tallies(votes: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Votes reduced to ``(post_id, day, vote_type, n)``; partial aggregation runs map-side."""
    return votes.groupBy("post_id", "day", "vote_type", *by).agg(F.count(F.lit(1)).alias("n"))


def vote_credits(votes: DataFrame, index: DataFrame) -> DataFrame:
    """The votes, tallied and credited (see :func:`credit_tallies`)."""
    return credit_tallies(vote_tallies(votes), index)


def credit_tallies(tallies: DataFrame, index: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``(user_id, tag, day, post_type, vote_type, n)``: tallied votes credited to the post's owner.

    Each vote counts once per indexed tag, on the vote's day; votes on unindexed posts and
    on posts owned by -1 give nothing.  ``n`` is the number of such votes.  Either side may
    have the columns ``by``: votes of several versions, or several versions of the index.
    """
    owners = index.where(F.col("user_id") != -1).select(
        "post_id", F.col("post_type"), F.col("user_id"), F.col("tags"), *(c for c in by if c in index.columns)
    )
    return (
        tallies
        .join(owners, "post_id", "inner")
        .select("user_id", F.explode("tags").alias("tag"), "day", "post_type", "vote_type", "n", *by)
        .where(F.col("tag") != "")
    )


def expand_counts(df: DataFrame, count_col: str, columns: list[str]) -> DataFrame:
    """Turn each row carrying a count ``n`` back into ``n`` identical rows.

    Rows are generated in chunks of at most :data:`EXPAND_CHUNK`, so a very large count
    never builds one huge array in memory.
    """
    n = F.col(count_col)
    chunks = df.select(*columns, n.alias("_n"), F.explode(F.sequence(F.lit(0), F.floor((n - 1) / EXPAND_CHUNK))).alias("_c"))
    size = F.least(F.lit(EXPAND_CHUNK).cast("bigint"), F.col("_n") - F.col("_c") * EXPAND_CHUNK)
    return chunks.select(*columns, F.explode(F.array_repeat(F.lit(True), size.cast("int"))).alias("_x")).select(*columns)


def attribute_votes(votes: DataFrame, index: DataFrame) -> DataFrame:
    """One row per vote and indexed tag: owner, tag, vote day, post type and vote type."""
    return expand_counts(vote_credits(votes, index), "n", VOTE_CREDIT_KEYS)


def join_accepted(questions: DataFrame, targets: DataFrame, key: str, by: Sequence[str] = ()) -> DataFrame:
    """Questions with the row of ``targets`` (unique by ``key``, and ``_`` before each of ``by``) that their ``accepted_id`` names.

    Questions without an accepted answer all carry -1, often most of them.  At most one
    target has that id, so they meet it through a broadcast and never share a task.
    """
    none = F.col("accepted_id") == -1
    same = [F.col("accepted_id") == F.col(key), *_same(by)]
    return questions.where(~none).join(targets, same).unionByName(
        questions.where(none).join(F.broadcast(targets.where(F.col(key) == -1)), same)
    )


def attribute_accepted(owned: DataFrame, index: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row per question row and non-empty question tag whose accepted post is indexed
    with an owner > 0: credited to that owner on the question's day.

    Whether the accepted post answers this question is not checked (see
    :func:`mismatched_accepted_answers`).  Repeated question rows count again.
    """
    targets = index.where(F.col("user_id") > 0).select(F.col("post_id").alias("_target"), F.col("user_id").alias("_owner"), *_other(by))
    questions = owned.where(F.col("post_type") == 1).select("accepted_id", "day", "tags", *by)
    return (
        join_accepted(questions, targets, "_target", by)
        .select(F.col("_owner").alias("user_id"), F.explode("tags").alias("tag"), "day", *by)
        .where(F.col("tag") != "")
    )


def unresolved_answers(owned: DataFrame) -> DataFrame:
    """Untagged answers without an owned parent question: (kind 'answer', id, target)."""
    questions = distinct_questions(owned).select(F.col("post_id").alias("_known"))
    return _untagged_answers(owned).join(questions, F.col("parent_id") == F.col("_known"), "left_anti").select(
        F.lit("answer").alias("kind"), F.col("post_id").alias("id"), F.col("parent_id").alias("target")
    )


def unresolved_accepted(owned: DataFrame, index: DataFrame) -> DataFrame:
    """Questions whose accepted_id (not -1) is not indexed: (kind 'accepted', id, target)."""
    asked = owned.where((F.col("post_type") == 1) & (F.col("accepted_id") != -1))
    known = index.select(F.col("post_id").alias("_known"))
    return asked.join(known, F.col("accepted_id") == F.col("_known"), "left_anti").select(
        F.lit("accepted").alias("kind"), F.col("post_id").alias("id"), F.col("accepted_id").alias("target")
    )


def unresolved_votes(votes: DataFrame, index: DataFrame) -> DataFrame:
    """Votes on unindexed posts: (kind 'vote', id = vote_id, target = post_id)."""
    known = index.select(F.col("post_id").alias("_known"))
    return votes.join(known, F.col("post_id") == F.col("_known"), "left_anti").select(
        F.lit("vote").alias("kind"), F.col("vote_id").alias("id"), F.col("post_id").alias("target")
    )


def unresolved_references(owned: DataFrame, votes: DataFrame, index: DataFrame) -> DataFrame:
    """Answers, accepted ids and votes whose target is not indexed, one row per input row."""
    return unresolved_answers(owned).unionByName(unresolved_accepted(owned, index)).unionByName(unresolved_votes(votes, index))


def mismatched_accepted_answers(owned: DataFrame, resolved: DataFrame, index: DataFrame) -> DataFrame:
    """Question rows whose indexed accepted post does not answer them.

    The target is a question, or an answer none of whose resolved rows has this question
    as parent.  Such acceptances are still credited when the owner is > 0.
    """
    targets = index.select(
        F.col("post_id").alias("_target"), F.col("post_type").alias("_ttype"), F.col("user_id").alias("credited_user")
    )
    answered = (
        resolved.where(F.col("post_type") == 2)
        .select(F.col("post_id").alias("_aid"), F.col("parent_id").alias("_qid"))
        .distinct()
    )
    questions = owned.where(F.col("post_type") == 1).select(F.col("post_id").alias("question_id"), "accepted_id")
    candidates = join_accepted(questions, targets, "_target")
    wrong_parent = candidates.where(F.col("_ttype") == 2).join(
        answered, (F.col("accepted_id") == F.col("_aid")) & (F.col("question_id") == F.col("_qid")), "left_anti"
    )
    return (
        candidates.where(F.col("_ttype") == 1)
        .unionByName(wrong_parent)
        .select("question_id", "accepted_id", "credited_user")
    )


def conflicting_post_ids(posts: DataFrame) -> DataFrame:
    """Post ids stated more than once with differing content.

    rows = rows of the id; versions = distinct combinations of all columns but file_name
    and line_no.  Two aggregation levels, both combined map-side.
    """
    content = [c for c in posts.columns if c not in ("file_name", "line_no")]
    per_version = posts.groupBy(*content).agg(F.count(F.lit(1)).alias("_rows"))
    return (
        per_version.groupBy("post_id")
        .agg(F.sum("_rows").alias("rows"), F.count(F.lit(1)).alias("versions"))
        .where(F.col("versions") >= 2)
    )


def retry_backlog(owned: DataFrame, post_lines: DataFrame) -> DataFrame:
    """Untagged answers that come in an earlier file than their question.

    Files are ordered by (file_time, file_name).  For each such answer row: its file and
    ``resolved_in``, the earliest file holding an owned question with the parent's id,
    which is where a file-by-file consumer can first credit the answer.
    """
    files = post_lines.select("file_name", "file_time").distinct()
    order = files.select("file_name", F.row_number().over(Window.orderBy("file_time", "file_name")).alias("_seq"))
    ranked = owned.join(order, "file_name", "inner")
    first_question = (
        ranked.where(F.col("post_type") == 1)
        .groupBy("post_id")
        .agg(F.min_by("file_name", "_seq").alias("resolved_in"), F.min("_seq").alias("_qseq"))
        .withColumnRenamed("post_id", "_qid")
    )
    answers = ranked.where((F.col("post_type") == 2) & (F.size("tags") == 0))
    return (
        answers.join(first_question, F.col("parent_id") == F.col("_qid"))
        .where(F.col("_qseq") > F.col("_seq"))
        .select("post_id", "file_name", "line_no", "resolved_in")
    )
