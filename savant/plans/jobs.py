"""The batch jobs: load users and roster, credit posts, credit votes, build profiles.

Each job writes its tables to a :class:`~savant.sources.store.TableStore`.  Every step
records a marker when it has published all of its tables, under a *generation* that
fingerprints the input files; a run that stops part way and is started again skips the
finished steps, and a second run over the same files finds every step done and changes
nothing.  Input files are marked done only when the step that consumed them finished, so
a failed run leaves its files pending.  Results never depend on how rows are split into
files: each step recomputes its tables from all files of its kind.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from savant.operators import attribution as A
from savant.operators import counts as C
from savant.operators import profile as P
from savant.operators import ranking as R
from savant.plans.dump import INPUT_TABLES, Dump
from savant.session import apply_recommended_conf, new_work_dir
from savant.sources import parse as S
from savant.sources.history import HISTORY_COLUMNS, UserHistory
from savant.sources.store import TableStore, write_layouts

LINE_TABLES = {"post": "post_lines", "vote": "vote_lines", "user": "user_lines", "committer": "committer_lines"}

VOTE_LAYOUTS = {
    "daily_vote_counts_by_user": (
        ["user_id"],
        ["user_id", "tag", "post_type", "vote_type", "-day"],
    ),
    "daily_vote_counts_by_tag": (
        ["tag"],
        ["tag", "post_type", "vote_type", "-day", "user_id"],
    ),
}
LEADERBOARD_ORDER = ["tag", "-cnt", "user_id"]


def _files(lines: DataFrame, kind: str) -> DataFrame:
    return lines.select(F.lit(kind).alias("kind"), "file_name", "file_time").distinct()


class ExpertiseJobs:
    """The jobs over one set of input tables, writing to one store."""

    def __init__(self, spark: SparkSession, inputs: dict[str, DataFrame], store_root: str):
        apply_recommended_conf(spark)
        self.spark = spark
        self.inputs = inputs
        self.store = TableStore(spark, store_root)
        self._generation: str | None = None
        self._listing: list[tuple[str, str, str]] | None = None

    # bookkeeping
    def file_list(self, kinds=LINE_TABLES) -> list[tuple[str, str, str]]:
        """(kind, file_name, file_time) of every input file: one row per file, not per line.

        Listed once per job instance; a file listing is metadata, bounded by the number of
        input files.
        """
        if self._listing is None:
            frames = [_files(self.inputs[table], kind) for kind, table in LINE_TABLES.items()]
            df = frames[0]
            for f in frames[1:]:
                df = df.unionByName(f)
            self._listing = sorted((r.kind, r.file_name, str(r.file_time)) for r in df.collect())
        return [f for f in self._listing if f[0] in kinds]

    @property
    def generation(self) -> str:
        if self._generation is None:
            listing = "\n".join("\t".join(f) for f in self.file_list())
            self._generation = hashlib.sha256(listing.encode()).hexdigest()[:16]
        return self._generation

    def _accounts_state(self) -> str:
        """A fingerprint of the account rows, whatever their order."""
        accounts = self.inputs["accounts"]
        row = F.xxhash64(*accounts.columns)
        state = accounts.agg(F.count(F.lit(1)), F.sum(row.cast("decimal(38,0)"))).first()
        return hashlib.sha256(str(tuple(state)).encode()).hexdigest()[:16]

    def _step(self, name: str, run, state: str = "") -> bool:
        """Run a step unless this generation already finished it; True when it ran.

        ``state`` tells apart inputs that the file list does not cover.
        """
        marker = f"_steps/{self.generation}/{name}{state and '-'}{state}"
        if self.store.marked(marker):
            return False
        run()
        self.store.mark(marker)
        return True

    def _mark_files(self, kind: str) -> None:
        for k, name, _ in self.file_list([kind]):
            self.store.mark(f"_files/{k}/{name}.done")

    def pending_files(self, kind: str) -> list[str]:
        return [name for k, name, _ in self.file_list([kind]) if not self.store.marked(f"_files/{k}/{name}.done")]

    def _dump(self) -> Dump:
        return Dump(self.spark, tables=self.inputs, work_dir=f"{self.store.root}/_work/{self.generation}")

    # steps
    def load_users(self) -> bool:
        """Parse user lines, quarantine the unusable ones, upsert by (user_id, reputation)."""

        def run():
            d = self._dump()
            users = d.users
            latest = F.max_by(F.struct("name", "location", "email", "age"), F.struct("file_time", "file_name", "line_no"))
            keyed = users.groupBy("user_id", "reputation").agg(latest.alias("_r")).select(
                "user_id", "reputation", "_r.name", "_r.location", "_r.email", "_r.age"
            )
            self.store.upsert(
                "users", keyed, ["user_id", "reputation"], cluster_by=["user_id"], order=["user_id", "-reputation"]
            )
            self.store.publish("rejected_user_lines", d.classified_users.where(F.col("outcome") == "rejected").select(*S.REJECTED_COLUMNS))
            self._mark_files("user")

        return self._step("load_users", run)

    def load_committers(self) -> bool:
        """Parse the roster, quarantine short lines, store distinct memberships in order."""

        def run():
            classified = S.classify_committers(self.inputs["committer_lines"])
            rows = S.keep_rows(classified, ["file_name", "line_no", "committer_id", "projects"])
            members = P.distinct_memberships(rows.select("committer_id", F.explode("projects").alias("project")))
            if self.store.exists("committer_projects"):
                members = members.unionByName(self.store.read("committer_projects")).distinct()
            self.store.publish(
                "committer_projects", members, cluster_by=["committer_id"], order=["committer_id", "project"]
            )
            self.store.publish("rejected_committer_lines", S.rejected_from(classified))
            self._mark_files("committer")

        return self._step("load_committers", run)

    def post_batch(self) -> bool:
        """Credit posts and acceptances over all post files and write their tables."""

        def run():
            d = self._dump()
            st = self.store
            st.publish("rejected_post_lines", d.classified_posts.where(F.col("outcome") == "rejected").select(*S.REJECTED_COLUMNS))
            st.publish("posts", d.posts, cluster_by=["post_id"])
            st.publish("post_index", d.index, cluster_by=["post_id"], order=["post_id"])
            st.publish("daily_question_views", C.daily_question_views(d.owned), order=["user_id", "-day"])
            st.publish(
                "daily_post_counts",
                d.daily_posts,
                cluster_by=["user_id"],
                order=["user_id", "tag", "post_type", "-day"],
            )
            st.publish(
                "daily_accepted_counts", d.daily_accepted, cluster_by=["user_id"], order=["user_id", "tag", "-day"]
            )
            daily = st.read("daily_post_counts")
            st.publish("tag_user_questions", C.tag_user_questions(daily), cluster_by=["tag"], order=["tag", "user_id"])
            st.publish("tag_user_answers", C.tag_user_answers(daily), cluster_by=["tag"], order=LEADERBOARD_ORDER)
            index = st.read("post_index")
            st.publish("unresolved_post_references", A.unresolved_answers(d.owned).unionByName(A.unresolved_accepted(d.owned, index)))
            self._mark_files("post")

        return self._step("post_batch", run)

    def vote_batch(self) -> bool:
        """Credit votes against the stored post index and write the vote tables."""

        def run():
            st = self.store
            d = self._dump()
            st.publish("votes", d.votes)
            st.publish("rejected_vote_lines", d.classified_votes.where(F.col("outcome") == "rejected").select(*S.REJECTED_COLUMNS))
            votes, index = st.read("votes"), st.read("post_index")
            write_layouts(st, C.daily_vote_counts(A.vote_credits(votes, index)), VOTE_LAYOUTS)
            daily = st.read("daily_vote_counts_by_user")
            for name, make in [
                ("tag_question_upvotes", C.tag_question_upvotes),
                ("tag_question_downvotes", C.tag_question_downvotes),
                ("tag_answer_upvotes", C.tag_answer_upvotes),
                ("tag_answer_downvotes", C.tag_answer_downvotes),
            ]:
                st.publish(name, make(daily), cluster_by=["tag"], order=LEADERBOARD_ORDER)
            st.publish("unresolved_vote_references", A.unresolved_votes(votes, index))
            self._mark_files("vote")

        return self._step("vote_batch", run)

    def accounts(self) -> bool:
        """Link accounts to users and committers and score them."""

        def run():
            st = self.store
            projects = P.committer_projects(st.read("committer_projects"))
            reputations = P.user_reputation(st.read("users"), "min")
            st.publish("link_accounts", P.link_accounts(self.inputs["accounts"], reputations, projects), order=["account_id"])
            st.publish("expertise_score", P.expertise_score(st.read("link_accounts")), order=["account_id"])

        return self._step("accounts", run, self._accounts_state())

    def profiles(self) -> bool:
        """Build every account's profile from the stored tables."""

        def run():
            st = self.store
            daily_posts = st.read("daily_post_counts")
            daily_votes = st.read("daily_vote_counts_by_user")
            daily_accepted = st.read("daily_accepted_counts")
            topic_posts = C.topic_post_counts(daily_posts)
            topic_accepted = C.topic_accepted_counts(daily_accepted)
            matrix = C.topic_vote_matrix(daily_votes)
            totals = C.user_totals(topic_posts, topic_accepted, matrix)
            linked = st.read("link_accounts")
            projects = P.committer_projects(st.read("committer_projects"))
            st.publish("user_totals", totals, cluster_by=["user_id"], order=["user_id"])
            headline = P.profile_headline(linked, projects, st.read("user_totals"))
            tables = {
                "topic_posts": topic_posts,
                "topic_accepted": topic_accepted,
                "topic_votes": matrix,
                "summary": R.topic_summary(matrix, topic_accepted),
                "share": R.topic_share(topic_posts),
                "percentile": R.vote_percentile(matrix, st.read("tag_user_answers")),
            }
            lists = P.profile_lists(tables, P.linked_users(linked))
            # many accounts may link one user: their profiles are dealt out by account before they are sorted
            st.publish("user_profiles", P.user_profiles(headline, lists), cluster_by=["account_id"], order=["account_id"])

        return self._step("profiles", run, self._accounts_state())

    def reports(self) -> bool:
        """The rejected-line and unresolved-reference reports over all inputs."""

        def run():
            st = self.store
            rejected = [st.read(f"rejected_{k}_lines") for k in ("post", "vote", "user", "committer")]
            out = rejected[0]
            for r in rejected[1:]:
                out = out.unionByName(r)
            st.publish("rejected_lines", out)
            st.publish(
                "unresolved_references", st.read("unresolved_post_references").unionByName(st.read("unresolved_vote_references"))
            )

        return self._step("reports", run)

    def full_refresh(self) -> list[str]:
        """Run every step in order; returns the names of the steps that ran."""
        steps = [self.load_users, self.load_committers, self.post_batch, self.vote_batch, self.accounts, self.profiles, self.reports]
        return [s.__name__ for s in steps if s()]


def _jobs(spark: SparkSession, data_dir: str, label: str) -> ExpertiseJobs:
    inputs = {t: spark.read.parquet(f"{data_dir.rstrip('/')}/{t}.parquet") for t in INPUT_TABLES}
    return ExpertiseJobs(spark, inputs, new_work_dir(spark, label))


def post_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the post batch into a fresh store; the stored daily post counts."""
    jobs = _jobs(spark, data_dir, "post-files-job")
    jobs.post_batch()
    return jobs.store.read("daily_post_counts").select(*C.DAILY_POST_KEYS, "cnt")


def vote_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the post batch, then the vote batch; the stored daily vote counts."""
    jobs = _jobs(spark, data_dir, "vote-files-job")
    jobs.post_batch()
    jobs.vote_batch()
    return jobs.store.read("daily_vote_counts_by_user").select(*C.DAILY_VOTE_KEYS, "cnt")


def full_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every step from raw lines to profiles; the stored profile headlines."""
    jobs = _jobs(spark, data_dir, "full-refresh-job")
    jobs.full_refresh()
    return jobs.store.read("user_profiles").select(*P.HEADLINE_COLUMNS)


def load_users_table(spark: SparkSession, data_dir: str) -> DataFrame:
    jobs = _jobs(spark, data_dir, "load-users")
    jobs.load_users()
    return jobs.store.read("users").select("user_id", "reputation", "name", "location", "email", "age")


def load_user_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the user dumps into a fresh history; every version of each user with the time it held."""
    history = UserHistory(spark, new_work_dir(spark, "user-history-job"))
    history.load(spark.read.parquet(f"{data_dir.rstrip('/')}/user_lines.parquet"))
    return history.versions().select(*HISTORY_COLUMNS)


def load_committer_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    jobs = _jobs(spark, data_dir, "load-committers")
    jobs.load_committers()
    return jobs.store.read("committer_projects").select("committer_id", "project")


def tag_vote_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily vote counts clustered by user and by tag; the user-major copy."""
    return vote_files_job(spark, data_dir)
