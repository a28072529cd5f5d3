"""Daily counts and their roll-ups per topic and user.

Every count is an exact ``groupBy`` whose partial aggregate runs before the shuffle, so
a hot user or tag costs one combined row per task.  Roll-ups read the daily tables, never
the raw rows again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DAILY_POST_KEYS = ["day", "user_id", "tag", "post_type"]
DAILY_ACCEPTED_KEYS = ["day", "user_id", "tag"]
DAILY_VOTE_KEYS = ["day", "user_id", "tag", "post_type", "vote_type"]

UP, DOWN = 2, 3
QUESTION, ANSWER = 1, 2


def daily_question_views(owned: DataFrame) -> DataFrame:
    """Views of owned questions summed per asking day and owner (owners -1 and 0 kept)."""
    return (
        owned.where(F.col("post_type") == QUESTION)
        .groupBy("day", "user_id")
        .agg(F.sum("view_count").cast("bigint").alias("views"))
    )


def daily_post_counts(post_tags: DataFrame) -> DataFrame:
    """Posts per (day, user, tag, post type); questions and answers share the table."""
    return post_tags.groupBy(*DAILY_POST_KEYS).agg(F.count(F.lit(1)).alias("cnt"))


def daily_accepted_counts(accepted_tags: DataFrame) -> DataFrame:
    """Accepted answers per (day, user, tag); the day is the question's."""
    return accepted_tags.groupBy(*DAILY_ACCEPTED_KEYS).agg(F.count(F.lit(1)).alias("cnt"))


def daily_vote_counts(vote_credits: DataFrame) -> DataFrame:
    """Votes per (day, user, tag, post type, vote type) from pre-counted vote credits."""
    return vote_credits.groupBy(*DAILY_VOTE_KEYS).agg(F.sum("n").cast("bigint").alias("cnt"))


def _per_tag_user(df: DataFrame) -> DataFrame:
    return df.groupBy("tag", "user_id").agg(F.sum("cnt").cast("bigint").alias("cnt"))


def tag_user_questions(daily_posts: DataFrame) -> DataFrame:
    """Questions per (tag, user)."""
    return _per_tag_user(daily_posts.where(F.col("post_type") == QUESTION))


def tag_user_answers(daily_posts: DataFrame) -> DataFrame:
    """Answers per (tag, user): the base of leaderboards and percentiles."""
    return _per_tag_user(daily_posts.where(F.col("post_type") == ANSWER))


def _tag_votes(daily_votes: DataFrame, post_type: int, vote_type: int) -> DataFrame:
    picked = daily_votes.where((F.col("post_type") == post_type) & (F.col("vote_type") == vote_type))
    return _per_tag_user(picked)


def tag_question_upvotes(daily_votes: DataFrame) -> DataFrame:
    return _tag_votes(daily_votes, QUESTION, UP)


def tag_question_downvotes(daily_votes: DataFrame) -> DataFrame:
    """Vote type 3 only; accept, favourite and other marks are not down votes here."""
    return _tag_votes(daily_votes, QUESTION, DOWN)


def tag_answer_upvotes(daily_votes: DataFrame) -> DataFrame:
    return _tag_votes(daily_votes, ANSWER, UP)


def tag_answer_downvotes(daily_votes: DataFrame) -> DataFrame:
    return _tag_votes(daily_votes, ANSWER, DOWN)


def topic_population(tag_user_answers: DataFrame) -> DataFrame:
    """Number of answerers per tag (one row per user in the tag's answer counts)."""
    return tag_user_answers.groupBy("tag").agg(F.count(F.lit(1)).alias("answerers"))


def _sum_when(cond) -> F.Column:
    return F.coalesce(F.sum(F.when(cond, F.col("cnt"))), F.lit(0)).cast("bigint")


def topic_post_counts(daily_posts: DataFrame) -> DataFrame:
    """Questions and answers side by side per (user, tag)."""
    return daily_posts.groupBy("user_id", "tag").agg(
        _sum_when(F.col("post_type") == QUESTION).alias("questions"),
        _sum_when(F.col("post_type") == ANSWER).alias("answers"),
    )


def topic_accepted_counts(daily_accepted: DataFrame) -> DataFrame:
    """Accepted answers per (user, tag) over all days."""
    return daily_accepted.groupBy("user_id", "tag").agg(F.sum("cnt").cast("bigint").alias("accepted"))


def topic_vote_matrix(daily_votes: DataFrame) -> DataFrame:
    """Up and non-up votes on a user's questions and answers per tag.

    Non-up is every vote type but 2: down, accept, favourite, missing (-1) and the rest.
    """
    pt, vt = F.col("post_type"), F.col("vote_type")
    return daily_votes.groupBy("user_id", "tag").agg(
        _sum_when((pt == QUESTION) & (vt == UP)).alias("q_up"),
        _sum_when((pt == QUESTION) & (vt != UP)).alias("q_non_up"),
        _sum_when((pt == ANSWER) & (vt == UP)).alias("a_up"),
        _sum_when((pt == ANSWER) & (vt != UP)).alias("a_non_up"),
    )


def user_totals(topic_posts: DataFrame, topic_accepted: DataFrame, vote_matrix: DataFrame) -> DataFrame:
    """Per user: questions, answers, accepted, up and non-up summed over tags.

    A post or vote with three tags counts three times, as it does per tag.
    """
    parts = [
        topic_posts.select("user_id", "questions", "answers"),
        topic_accepted.select("user_id", "accepted"),
        vote_matrix.select(
            "user_id", (F.col("q_up") + F.col("a_up")).alias("up"), (F.col("q_non_up") + F.col("a_non_up")).alias("non_up")
        ),
    ]
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    measures = ["questions", "answers", "accepted", "up", "non_up"]
    return stacked.groupBy("user_id").agg(
        *[F.coalesce(F.sum(m), F.lit(0)).cast("bigint").alias(m) for m in measures]
    )


def tag_daily_activity(daily_posts: DataFrame, daily_votes: DataFrame, daily_accepted: DataFrame) -> DataFrame:
    """Per (tag, day): questions, answers, votes received and accepted answers.

    Vote days are vote days and accepted days are question days.  Each part is rolled up
    to (tag, day) before the parts are stacked, so the final shuffle is small.
    """
    zero = F.lit(0).cast("bigint")
    posts = daily_posts.groupBy("tag", "day").agg(
        _sum_when(F.col("post_type") == QUESTION).alias("questions"),
        _sum_when(F.col("post_type") == ANSWER).alias("answers"),
    ).select("tag", "day", "questions", "answers", zero.alias("votes"), zero.alias("accepted"))
    votes = daily_votes.groupBy("tag", "day").agg(F.sum("cnt").cast("bigint").alias("votes")).select(
        "tag", "day", zero.alias("questions"), zero.alias("answers"), "votes", zero.alias("accepted")
    )
    accepted = daily_accepted.groupBy("tag", "day").agg(F.sum("cnt").cast("bigint").alias("accepted")).select(
        "tag", "day", zero.alias("questions"), zero.alias("answers"), zero.alias("votes"), "accepted"
    )
    measures = ["questions", "answers", "votes", "accepted"]
    return (
        posts.unionByName(votes).unionByName(accepted)
        .groupBy("tag", "day")
        .agg(*[F.sum(m).cast("bigint").alias(m) for m in measures])
        .where(reduce(lambda a, b: a | b, [F.col(m) > 0 for m in measures]))
    )
