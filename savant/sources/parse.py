"""Typed rows out of dump and roster lines, with a reason for every line no parser can use.

Every parser starts from a *line table*: ``file_name, file_time, line_no, line``, one row
per physical line of an input file.  ``classify_*`` labels each line once: ``outcome`` is
'row' (the parser emits a row), 'skipped' (blank line, XML declaration or wrapper tag) or
'rejected' (with ``reason``).  ``parse_*`` keep the rows; :func:`rejected_lines` keeps the
rejections.  Classification is narrow (no shuffle), so it runs in the scan's tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from savant.functions.columns import split_tags, to_day, typed_attribute
from savant.sources.xml_lines import BLANK_PATTERN, raw_attribute, text_attribute, with_attributes, with_decoded

LINE_COLUMNS = ["file_name", "file_time", "line_no", "line"]

#: Integer attributes of a post: attribute, column, type and the value used when absent.
POST_NUMBERS = [
    ("Id", "post_id", "bigint", -1),
    ("PostTypeId", "post_type", "int", -1),
    ("ParentId", "parent_id", "bigint", -1),
    ("AcceptedAnswerId", "accepted_id", "bigint", -1),
    ("Score", "score", "bigint", 0),
    ("AnswerCount", "answer_count", "bigint", 0),
    ("ViewCount", "view_count", "bigint", 0),
    ("CommentCount", "comment_count", "bigint", 0),
    ("FavoriteCount", "favorite_count", "bigint", 0),
]
VOTE_NUMBERS = [
    ("Id", "vote_id", "bigint", -1),
    ("PostId", "post_id", "bigint", -1),
    ("VoteTypeId", "vote_type", "int", -1),
]
USER_NUMBERS = [
    ("Id", "user_id", "bigint", -1),
    ("Reputation", "reputation", "bigint", 0),
    ("Age", "age", "int", -1),
]

POST_COLUMNS = [
    "file_name", "line_no", "post_id", "post_type", "user_id", "parent_id", "accepted_id", "day", "tags",
    "score", "answer_count", "view_count", "comment_count", "favorite_count",
]
VOTE_COLUMNS = ["file_name", "line_no", "vote_id", "post_id", "vote_type", "day"]
USER_COLUMNS = ["file_name", "line_no", "user_id", "reputation", "name", "location", "email", "age"]
COMMITTER_COLUMNS = ["file_name", "line_no", "committer_id", "project"]
REJECTED_COLUMNS = ["kind", "file_name", "line_no", "reason", "line"]

def _classify_xml(lines: DataFrame, kind: str, numbers, dated: bool, texts: dict[str, str]) -> DataFrame:
    """Shared body of the three XML classifiers.

    The attribute pass runs in its own projection; the typed columns are derived from it
    in the next one and the outcome in a third, so each regular expression runs once per
    line.
    """
    wanted = [attr for attr, *_ in numbers] + list(texts.values()) + (["CreationDate"] if dated else [])
    base = with_decoded(with_attributes(lines.select(*LINE_COLUMNS), wanted), wanted)
    base = base.withColumns(
        {f"_num_{attr}": typed_attribute(text_attribute(attr), default, dtype) for attr, _, dtype, default in numbers}
    )
    typed: dict[str, Column] = {name: F.col(f"_num_{attr}") for attr, name, *_ in numbers}
    bad_number = F.lit(False)
    for attr, *_ in numbers:
        bad_number = bad_number | (raw_attribute(attr).isNotNull() & F.col(f"_num_{attr}").isNull())
    flags = [bad_number.alias("_bad_number")]
    if dated:
        created = text_attribute("CreationDate")
        typed["day"] = to_day(created)
        flags.append(created.isNull().alias("_no_date"))
    for name, attr in texts.items():
        typed[name] = split_tags(text_attribute(attr)) if name == "tags" else text_attribute(attr)
    staged = base.select(*LINE_COLUMNS, "_shape", *[e.alias(n) for n, e in typed.items()], *flags)

    reason = F.when(F.col("_shape") == "malformed", "malformed")
    if dated:
        reason = reason.when(F.col("_no_date"), "missing_date").when(F.col("day").isNull(), "bad_date")
    reason = reason.when(F.col("_bad_number"), "bad_number")
    outcome = (
        F.when(F.col("_shape").isin("blank", "declaration", "wrapper"), "skipped")
        .when(reason.isNull(), "row")
        .otherwise("rejected")
    )
    return staged.select(
        F.lit(kind).alias("kind"),
        *LINE_COLUMNS,
        outcome.alias("outcome"),
        F.when(outcome == "rejected", reason).alias("reason"),
        *typed.keys(),
    )


def classify_posts(post_lines: DataFrame) -> DataFrame:
    """Label every post line; rows carry the typed post columns (see :data:`POST_COLUMNS`).

    ``user_id`` stays null when OwnerUserId is absent, so "no owner" differs from owner -1.
    """
    numbers = POST_NUMBERS + [("OwnerUserId", "user_id", "bigint", None)]
    return _classify_xml(post_lines, "post", numbers, True, {"tags": "Tags"})


def classify_votes(vote_lines: DataFrame) -> DataFrame:
    """Label every vote line; rows carry vote_id, post_id, vote_type and day."""
    return _classify_xml(vote_lines, "vote", VOTE_NUMBERS, True, {})


def classify_users(user_lines: DataFrame) -> DataFrame:
    """Label every user line; rows carry the user columns, text kept exactly as written."""
    texts = {"name": "DisplayName", "location": "Location", "email": "EmailHash"}
    return _classify_xml(user_lines, "user", USER_NUMBERS, False, texts)


def classify_committers(committer_lines: DataFrame) -> DataFrame:
    """Label every roster line ``id⇥name⇥p1,p2``; rows carry committer_id and the project list.

    Runs of tabs count as one separator.  Fewer than three fields is 'too_few_fields'.
    Project items are split on ',', empty items dropped, the rest trimmed of spaces.
    """
    fields = F.filter(F.split(F.col("line"), "\t"), lambda x: x != "")
    projects = F.transform(F.filter(F.split(F.get(fields, 2), ","), lambda x: x != ""), lambda x: F.trim(x))
    blank = F.col("line").rlike(BLANK_PATTERN)
    outcome = (
        F.when(blank, "skipped")
        .when(F.size(fields) < 3, "rejected")
        .when(F.size(projects) == 0, "rejected")
        .otherwise("row")
    )
    reason = F.when(blank, None).when(F.size(fields) < 3, "too_few_fields").when(F.size(projects) == 0, "no_projects")
    return committer_lines.select(
        F.lit("committer").alias("kind"),
        *LINE_COLUMNS,
        outcome.alias("outcome"),
        reason.alias("reason"),
        F.get(fields, 0).alias("committer_id"),
        projects.alias("projects"),
    )


def keep_rows(classified: DataFrame, columns: list[str], outcome: str = "row") -> DataFrame:
    """The lines of a classified table with the given outcome, as ``columns``.

    Lines are selected by a generator rather than a filter: a filter would be pushed
    below the parsing projections, inlining them, and make every kept line parse twice.
    """
    packed = F.when(F.col("outcome") == outcome, F.array(F.struct(*columns)))
    return classified.select(F.inline(packed))


def parse_posts(post_lines: DataFrame) -> DataFrame:
    """Typed post rows, one per usable line; repeated lines give repeated rows."""
    return keep_rows(classify_posts(post_lines), POST_COLUMNS)


def parse_votes(vote_lines: DataFrame) -> DataFrame:
    """Typed vote rows, one per usable line, every vote type kept (-1 when absent)."""
    return keep_rows(classify_votes(vote_lines), VOTE_COLUMNS)


def parse_users(user_lines: DataFrame) -> DataFrame:
    """Typed user rows, one per usable line; later snapshots of a user give more rows."""
    return keep_rows(classify_users(user_lines), USER_COLUMNS)


def parse_committers(committer_lines: DataFrame) -> DataFrame:
    """One ``(committer_id, project)`` row per listed project of each usable roster line."""
    kept = keep_rows(classify_committers(committer_lines), ["file_name", "line_no", "committer_id", "projects"])
    return kept.select("file_name", "line_no", "committer_id", F.explode("projects").alias("project"))


def rejected_from(classified: DataFrame) -> DataFrame:
    return keep_rows(classified, REJECTED_COLUMNS, "rejected")


def rejected_lines(post_lines, vote_lines, user_lines, committer_lines) -> DataFrame:
    """Every line that is not blank, a declaration or a wrapper and gives no row, with its reason."""
    parts = [
        rejected_from(classify_posts(post_lines)),
        rejected_from(classify_votes(vote_lines)),
        rejected_from(classify_users(user_lines)),
        rejected_from(classify_committers(committer_lines)),
    ]
    return reduce(DataFrame.unionByName, parts)


def rejection_summary(rejected: DataFrame) -> DataFrame:
    """Number of rejected lines per (kind, reason)."""
    return rejected.groupBy("kind", "reason").agg(F.count(F.lit(1)).alias("n"))
