"""A Q&A dump and its derived tables, built lazily from one input folder.

:class:`Dump` reads the five input tables of a folder (``post_lines``, ``vote_lines``,
``user_lines``, ``committer_lines``, ``accounts``) and exposes every derived table as a
DataFrame.  Parsed posts, parsed votes and the post index are written once as Parquet
under the session's checkpoint folder: the XML is parsed once, lineage is cut, and every
later plan reads only the columns it needs.  Each line table is classified once; parsed
rows and rejected lines are both read from that stored classification.  The three daily count tables are stored the
same way, since nearly every roll-up, percentile and profile reads them more than once.
"""

from __future__ import annotations

import uuid
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from savant.operators import attribution as A
from savant.operators import counts as C
from savant.operators import profile as P
from savant.operators import ranking as R
from savant.session import apply_recommended_conf, new_work_dir
from savant.sources import parse as S

INPUT_TABLES = ["post_lines", "vote_lines", "user_lines", "committer_lines", "accounts"]


class Dump:
    """Derived tables of one input folder.  Nothing runs until a table is first used."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str | None = None,
        materialize: bool = True,
        tables: dict[str, DataFrame] | None = None,
        work_dir: str | None = None,
    ):
        self.spark = spark
        self.data_dir = data_dir.rstrip("/") if data_dir else None
        self.materialize = materialize
        self.tables = dict(tables or {})
        self._work_dir = work_dir
        apply_recommended_conf(spark)

    def table(self, name: str) -> DataFrame:
        if name in self.tables:
            return self.tables[name]
        if self.data_dir is None:
            raise KeyError(f"no input table {name}")
        return self.spark.read.parquet(f"{self.data_dir}/{name}.parquet")

    @cached_property
    def work_dir(self) -> str:
        return self._work_dir or new_work_dir(self.spark, "dump")

    @cached_property
    def _run_dir(self) -> str:
        """A folder of this instance's own, so nothing written earlier is ever replaced."""
        return f"{self.work_dir}/{uuid.uuid4().hex[:12]}"

    def _stored(self, name: str, df: DataFrame) -> DataFrame:
        if not self.materialize:
            return df
        path = f"{self._run_dir}/{name}"
        df.write.mode("errorifexists").parquet(path)
        return self.spark.read.parquet(path)

    # inputs
    @cached_property
    def post_lines(self) -> DataFrame:
        return self.table("post_lines")

    @cached_property
    def vote_lines(self) -> DataFrame:
        return self.table("vote_lines")

    @cached_property
    def user_lines(self) -> DataFrame:
        return self.table("user_lines")

    @cached_property
    def committer_lines(self) -> DataFrame:
        return self.table("committer_lines")

    @cached_property
    def accounts(self) -> DataFrame:
        return self.table("accounts")

    # parsing: each line table is classified once and stored; rows and rejections are
    # then plain filters on the stored table, pushed down into the Parquet scan.
    def _classified(self, name: str, classify) -> DataFrame:
        lines = self.table(f"{name}_lines")
        if not self.materialize:
            return classify(lines)
        classified = classify(lines).withColumn("line", F.when(F.col("outcome") == "rejected", F.col("line")))
        return self._stored(f"classified_{name}", classified)

    @cached_property
    def classified_posts(self) -> DataFrame:
        return self._classified("post", S.classify_posts)

    @cached_property
    def classified_votes(self) -> DataFrame:
        return self._classified("vote", S.classify_votes)

    @cached_property
    def classified_users(self) -> DataFrame:
        return self._classified("user", S.classify_users)

    @cached_property
    def classified_committers(self) -> DataFrame:
        return S.classify_committers(self.committer_lines)

    @staticmethod
    def _rows(classified: DataFrame, columns: list[str]) -> DataFrame:
        return classified.where(F.col("outcome") == "row").select(*columns)

    @cached_property
    def posts(self) -> DataFrame:
        if "posts" in self.tables:
            return self.tables["posts"]
        if not self.materialize:
            return S.keep_rows(self.classified_posts, S.POST_COLUMNS + ["file_time"])
        return self._rows(self.classified_posts, S.POST_COLUMNS + ["file_time"])

    @cached_property
    def votes(self) -> DataFrame:
        if "votes" in self.tables:
            return self.tables["votes"]
        if not self.materialize:
            return S.keep_rows(self.classified_votes, S.VOTE_COLUMNS + ["file_time"])
        return self._rows(self.classified_votes, S.VOTE_COLUMNS + ["file_time"])

    @cached_property
    def users(self) -> DataFrame:
        if not self.materialize:
            return S.keep_rows(self.classified_users, S.USER_COLUMNS + ["file_time"])
        return self._rows(self.classified_users, S.USER_COLUMNS + ["file_time"])

    @cached_property
    def committers(self) -> DataFrame:
        return S.parse_committers(self.committer_lines)

    @cached_property
    def rejected(self) -> DataFrame:
        if not self.materialize:
            kinds = [self.classified_posts, self.classified_votes, self.classified_users, self.classified_committers]
            return reduce(DataFrame.unionByName, [S.rejected_from(c) for c in kinds])
        parts = [
            self.classified_posts.where(F.col("outcome") == "rejected").select(*S.REJECTED_COLUMNS),
            self.classified_votes.where(F.col("outcome") == "rejected").select(*S.REJECTED_COLUMNS),
            self.classified_users.where(F.col("outcome") == "rejected").select(*S.REJECTED_COLUMNS),
            S.rejected_from(self.classified_committers),
        ]
        return reduce(DataFrame.unionByName, parts)

    # attribution
    @cached_property
    def owned(self) -> DataFrame:
        return A.owned_posts(self.posts)

    @cached_property
    def resolved(self) -> DataFrame:
        return A.inherit_tags(self.owned)

    @cached_property
    def index(self) -> DataFrame:
        if "post_index" in self.tables:
            return self.tables["post_index"]
        return self._stored("post_index", A.post_index(self.resolved))

    @cached_property
    def post_tags(self) -> DataFrame:
        return A.post_tags(self.resolved)

    @cached_property
    def vote_credits(self) -> DataFrame:
        return A.vote_credits(self.votes, self.index)

    @cached_property
    def accepted_tags(self) -> DataFrame:
        return A.attribute_accepted(self.owned, self.index)

    # daily counts and roll-ups
    @cached_property
    def daily_posts(self) -> DataFrame:
        return self._stored("daily_post_counts", C.daily_post_counts(self.post_tags))

    @cached_property
    def daily_votes(self) -> DataFrame:
        return self._stored("daily_vote_counts", C.daily_vote_counts(self.vote_credits))

    @cached_property
    def daily_accepted(self) -> DataFrame:
        return self._stored("daily_accepted_counts", C.daily_accepted_counts(self.accepted_tags))

    @cached_property
    def tag_user_answers(self) -> DataFrame:
        return C.tag_user_answers(self.daily_posts)

    @cached_property
    def topic_posts(self) -> DataFrame:
        return C.topic_post_counts(self.daily_posts)

    @cached_property
    def topic_accepted(self) -> DataFrame:
        return C.topic_accepted_counts(self.daily_accepted)

    @cached_property
    def vote_matrix(self) -> DataFrame:
        return C.topic_vote_matrix(self.daily_votes)

    @cached_property
    def user_totals(self) -> DataFrame:
        return C.user_totals(self.topic_posts, self.topic_accepted, self.vote_matrix)

    @cached_property
    def topic_summary(self) -> DataFrame:
        return R.topic_summary(self.vote_matrix, self.topic_accepted)

    @cached_property
    def vote_percentile(self) -> DataFrame:
        return R.vote_percentile(self.vote_matrix, self.tag_user_answers)

    @cached_property
    def topic_share(self) -> DataFrame:
        return R.topic_share(self.topic_posts)

    def vote_boards(self) -> dict[str, DataFrame]:
        return {
            "question_up": C.tag_question_upvotes(self.daily_votes),
            "question_down": C.tag_question_downvotes(self.daily_votes),
            "answer_up": C.tag_answer_upvotes(self.daily_votes),
            "answer_down": C.tag_answer_downvotes(self.daily_votes),
        }

    # accounts and profiles
    @cached_property
    def memberships(self) -> DataFrame:
        return P.distinct_memberships(self.committers)

    @cached_property
    def committer_projects(self) -> DataFrame:
        return P.committer_projects(self.memberships)

    def reputations(self, pick: str = "min") -> DataFrame:
        return P.user_reputation(self.users, pick)

    @cached_property
    def linked(self) -> DataFrame:
        return P.link_accounts(self.accounts, self.reputations("min"), self.committer_projects)

    @cached_property
    def headline(self) -> DataFrame:
        return P.profile_headline(self.linked, self.committer_projects, self.user_totals)

    @cached_property
    def profiles(self) -> DataFrame:
        tables = {
            "topic_posts": self.topic_posts,
            "topic_accepted": self.topic_accepted,
            "topic_votes": self.vote_matrix,
            "summary": self.topic_summary,
            "share": self.topic_share,
            "percentile": self.vote_percentile,
        }
        lists = P.profile_lists(tables, P.linked_users(self.linked))
        return P.user_profiles(self.headline, lists)
