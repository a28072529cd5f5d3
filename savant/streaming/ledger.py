"""Activity counts that follow the files they came from.

Every stored count is a sum of contributions, so a file is added, corrected or taken back
by storing the *difference* it makes.  A new question can give tags to answers that came
long before it, and a new answer can be one that was voted for or accepted earlier.  So
the difference is worked out over the changed rows and all rows that refer to them: once
as they were, once as they are, with the same operators as the batch jobs.  Whatever the
change doesn't touch is equal on both sides and cancels out.  The differences that several
waiting files make one after the other are worked out together, and then taken in one by one.

A change is published as one snapshot of all tables (see :mod:`savant.sources.snapshots`).
A run that stops half way leaves nothing behind that a reader sees, and repeating it, or
delivering a file again unchanged, changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from savant.operators import attribution as A
from savant.operators import counts as C
from savant.session import apply_recommended_conf, checkpoint_root
from savant.sources import parse as S
from savant.sources.snapshots import Snapshots

#: What a credit counts, with the columns that describe it beside its user.
POST, ACCEPTED, VOTE, VIEWS, ASKED = "post", "accepted", "vote", "views", "asked"
CREDIT_KEYS = ["what", "day", "user_id", "tag", "post_type", "vote_type"]
CREDITS = "what string, day date, user_id bigint, tag string, post_type int, vote_type int, cnt bigint"
TOPIC_KEYS = [k for k in CREDIT_KEYS if k != "day"]
TOPIC_CREDITS = CREDITS.replace("day date, ", "")
INDEX = "post_id bigint, post_type int, user_id bigint, tags array<string>, cnt bigint"

#: Tables that are sums of differences: their columns, what tells their rows apart and how they are sorted.
SUMS = {
    "credits_by_user": (CREDITS, CREDIT_KEYS, ["user_id", "tag", "day"]),
    "credits_by_tag": (CREDITS, CREDIT_KEYS, ["tag", "day", "user_id"]),
    "credits_by_topic": (TOPIC_CREDITS, TOPIC_KEYS, ["tag", "user_id"]),
    "post_index": (INDEX, A.INDEX_COLUMNS, ["post_id"]),
}
#: Differences that such a table may consist of before the newest are summed up into one.  Files that wait
#: together bring up to 16 at once; fewer than a few times that would rewrite nearly all counts with each batch.
MAX_PARTS = 48
#: The version of a dump that a row belongs to: ``n`` is how it is after the n-th change, ``-n`` how it was before.
BY = ["version"]
CLASSIFIERS = {"post": S.classify_posts, "vote": S.classify_votes}
_LINES = "file_name string, file_time timestamp, line_no bigint, line string"
_ROW = [*A.OWNED_COLUMNS, "view_count"]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _credit(rows: DataFrame, what: str, count: Column) -> DataFrame:
    """``rows`` as credits; columns that don't describe them are null."""
    types = dict(f.split(" ") for f in CREDITS.split(", "))
    columns = [F.col(k) if k in rows.columns else F.lit(None).cast(types[k]).alias(k) for k in CREDIT_KEYS[1:]]
    return rows.select(F.lit(what).alias("what"), *columns, count.cast("bigint").alias("cnt"), *BY)


def _differences(rows: DataFrame, keys: list[str]) -> DataFrame:
    """What each change adds to the counts ``cnt``, which are given for the versions before and after it."""
    version = F.col("version")
    return net(rows.withColumns({"step": F.abs(version), "cnt": F.when(version > 0, F.col("cnt")).otherwise(-F.col("cnt"))}), ["step", *keys])


def net(credits: DataFrame, keys: list[str] = CREDIT_KEYS) -> DataFrame:
    """Credits summed per key, without those that come to nothing."""
    return credits.groupBy(*keys).agg(F.sum("cnt").cast("bigint").alias("cnt")).where("cnt != 0")


def together(*steps: Callable) -> list:
    """The results of independent steps, which run at the same time; each is a few small jobs."""
    with ThreadPoolExecutor(len(steps)) as pool:
        return [f.result() for f in [pool.submit(step) for step in steps]]


class ActivityLedger:
    """Post and vote files, and the index and counts that they add up to, under one root folder.

    One writer at a time; any number of readers.  ``buckets`` is the number of parts that tables
    with one row per key are kept in; a change rewrites those it touches.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int = 16):
        apply_recommended_conf(spark)
        checkpoint_root(spark)
        self.spark = spark
        self.tables = Snapshots(spark, root)
        self.buckets = buckets
        self._ahead: dict[DataFrame, tuple] = {}
        empty = spark.createDataFrame([], _LINES)
        self._schemas = {kind: classify(empty).withColumn("content", F.lit(0).cast("bigint")).schema for kind, classify in CLASSIFIERS.items()}

    # what readers see
    def _lines(self, kind: str, state: dict | None = None) -> DataFrame:
        return self.tables.read(f"{kind}_lines", self._schemas[kind], state)

    def rejected_lines(self) -> DataFrame:
        """The unusable lines of all files, with reasons."""
        return _union([self._lines(k).where("outcome = 'rejected'").select(*S.REJECTED_COLUMNS) for k in CLASSIFIERS])

    def post_index(self, state: dict | None = None) -> DataFrame:
        stored = self.tables.read("post_index", INDEX, state)
        # entries stored without a count stand for themselves
        return net(stored.withColumn("cnt", F.coalesce("cnt", F.lit(1))), A.INDEX_COLUMNS).drop("cnt")

    def daily(self, what: str, keys: list[str], by: str = "user", state: dict | None = None) -> DataFrame:
        """Daily counts of one kind, from the copy sorted by 'user' or by 'tag'."""
        stored = self.tables.read(f"credits_by_{by}", CREDITS, state).where(F.col("what") == what)
        return net(stored, keys).select(*keys, "cnt")

    def daily_posts(self) -> DataFrame:
        return self.daily(POST, C.DAILY_POST_KEYS)

    def daily_accepted(self) -> DataFrame:
        return self.daily(ACCEPTED, C.DAILY_ACCEPTED_KEYS)

    def daily_votes(self) -> DataFrame:
        return self.daily(VOTE, C.DAILY_VOTE_KEYS)

    def daily_views(self) -> DataFrame:
        """Views per asking day and owner; days on which nobody looked stay, with 0."""
        stored = self.tables.read("credits_by_user", CREDITS).where(F.col("what").isin(VIEWS, ASKED))
        views, asked = (F.sum(F.when(F.col("what") == w, F.col("cnt")).otherwise(0)) for w in (VIEWS, ASKED))
        return stored.groupBy("day", "user_id").agg(views.alias("views"), asked.alias("_asked")).where("_asked > 0").drop("_asked")

    def topics(self, what: str, state: dict | None = None) -> DataFrame:
        """Counts of one kind over all days, per tag, user, post type and vote type."""
        return net(self.tables.read("credits_by_topic", TOPIC_CREDITS, state).where(F.col("what") == what), TOPIC_KEYS)

    def tag_daily_activity(self) -> DataFrame:
        posts, votes, accepted = (
            self.daily(what, keys, by="tag")
            for what, keys in [(POST, C.DAILY_POST_KEYS), (VOTE, C.DAILY_VOTE_KEYS), (ACCEPTED, C.DAILY_ACCEPTED_KEYS)]
        )
        return C.tag_daily_activity(posts, votes, accepted)

    def user_totals(self) -> DataFrame:
        return C.user_totals(
            C.topic_post_counts(self.topics(POST)), C.topic_accepted_counts(self.topics(ACCEPTED)), C.topic_vote_matrix(self.topics(VOTE))
        )

    def files(self, kind: str) -> dict[str, dict]:
        """Each file taken in so far, oldest first, with its time and what came of its lines."""
        known = self.tables.current().get("files", {}).get(kind, {})
        return dict(sorted(known.items(), key=lambda f: (f[1]["time"], f[0])))

    # taking files in
    def _hold(self, rows: DataFrame) -> DataFrame:
        """``rows``, worked out once and stored; plans that read them know how many they are."""
        return self.tables.read("held", rows.schema, {"tables": {"held": self.tables.write("_held", rows)}})

    def classify(self, kind: str, lines: DataFrame) -> DataFrame:
        """A line table as the ledger stores it: typed columns, a hash of each line, and the text of rejected lines only."""
        kept_line = F.when(F.col("outcome") == "rejected", F.col("line"))
        lines = lines.withColumn("file_time", F.col("file_time").cast("timestamp"))
        return CLASSIFIERS[kind](lines).withColumn("content", F.xxhash64("line_no", "line")).withColumn("line", kept_line)

    def classify_ahead(self, kind: str, lines: DataFrame) -> dict[str, DataFrame]:
        """The files of a line table, each as :meth:`apply` takes it; nothing is taken in yet.

        They are classified in one go, and so are the differences that they make when they are
        taken in oldest first.  In another order, or after one failed, :meth:`apply` works them out anew.
        """
        folders, files = self._store(kind, self.classify(kind, lines))
        state = self.tables.current()
        fresh = self._changed(state, kind, files)
        steps = {name: i for i, name in enumerate(sorted(fresh, key=lambda name: (files[name]["time"], name)), 1)}
        parts = self._change(kind, state, folders, steps) if steps else {}
        self._ahead = {}
        for name, folder in folders.items():
            rows = self.tables.read("file", self._schemas[kind], {"tables": {"file": {name: folder}}})
            step = steps.get(name, 0)
            self._ahead[rows] = ({name: folder}, {name: files[name]}, state["number"] + step - 1, parts.get(step, {}), step == len(steps))
        return {name: rows for name, rows in zip(folders, self._ahead)}

    @staticmethod
    def _changed(state: dict, kind: str, files: dict[str, dict]) -> dict[str, dict]:
        """Those of ``files`` that are not stored yet with the same lines."""
        known = state.get("files", {}).get(kind, {})
        return {name: f for name, f in files.items() if known.get(name, {}).get("content") != f["content"]}

    def _store(self, kind: str, classified: DataFrame) -> tuple[dict[str, str], dict[str, dict]]:
        """Write classified lines, one folder a file; the folders, and each file's time and what came of its lines."""
        folders = self.tables.write(f"{kind}_lines", classified.withColumn("_part", F.col("file_name")), by="_part")
        written = self.tables.read("new", self._schemas[kind], {"tables": {"new": folders}})
        summary = written.groupBy("file_name").agg(
            F.unix_micros(F.max("file_time")).alias("time"),
            F.count(F.when(F.col("outcome") == "row", 1)).alias("parsed"),
            F.count(F.when(F.col("outcome") == "rejected", 1)).alias("rejected"),
            F.concat_ws(":", F.count("*"), F.expr("bit_xor(content)")).alias("content"),
        )
        return folders, {r.file_name: {k: r[k] for k in ("time", "parsed", "rejected", "content")} for r in summary.collect()}

    def apply(self, kind: str, lines: DataFrame) -> bool:
        """Take in the files of a line table, classified or not; whether that changed anything.

        A file of a name that is stored already replaces it; an equal one is left alone.
        """
        state = self.tables.current()
        if lines in self._ahead:
            folders, files, number, parts, last = self._ahead.pop(lines)
        else:
            folders, files = self._store(kind, lines if "content" in lines.columns else self.classify(kind, lines))
            number = None
        files = self._changed(state, kind, files)
        if not files:
            return False

        if number != state["number"]:
            parts, last = self._change(kind, state, folders, dict.fromkeys(files, 1)).get(1, {}), True
        for table, folder in parts.items():
            state["tables"].setdefault(table, {})[folder] = folder
        state.setdefault("files", {}).setdefault(kind, {}).update(files)
        state["tables"].setdefault(f"{kind}_lines", {}).update({name: folders[name] for name in files})
        state.setdefault("due", []).extend(folder for table, folder in parts.items() if table == "credits_by_user")
        if last:
            self._catch_up(state)
        self.tables.publish(state)
        return True

    def catch_up(self) -> None:
        """Do what is left to do once for several files, if the last of them was not taken in."""
        state = self.tables.current()
        if "due" in state:
            self._catch_up(state)
            self.tables.publish(state)

    def _catch_up(self, state: dict) -> None:
        due = {folder: folder for folder in state.pop("due")}
        self._sum_up(state)
        self.before_publishing(state, self.tables.read("due", CREDITS, {"tables": {"due": due}}))

    def before_publishing(self, state: dict, credits: DataFrame) -> None:
        """For tables that follow the counts; ``credits`` is what was added to those since the last call."""

    def _change(self, kind: str, state: dict, folders: dict[str, str], steps: dict[str, int]) -> dict[int, dict[str, str]]:
        """Store what files add to each table of :data:`SUMS` when they are taken in, or replaced, in ``steps`` from 1.

        Gives ``{step: {table: folder}}``.  Each row counts from the step that brings its file
        (0 if it is stored already) until the one that replaces it.
        """
        stored = state["tables"].get(f"{kind}_lines", {})
        step = F.try_element_at(F.create_map(*(F.lit(x) for file in steps.items() for x in file)), F.col("file_name"))
        never = F.lit(max(steps.values()) + 1)

        def rows(folders: dict[str, str], since: Column, until: Column) -> DataFrame:
            found = self.tables.read("part", self._schemas[kind], {"tables": {"part": folders}}).where("outcome = 'row'")
            return found.withColumns({"since": since, "until": until})

        added = rows({name: folders[name] for name in steps}, step, never)
        removed = rows({name: stored[name] for name in steps if name in stored}, F.lit(0), step)
        kept = rows({name: folder for name, folder in stored.items() if name not in steps}, F.lit(0), never)
        credits, index = (self._change_posts if kind == "post" else self._change_votes)(state, kept, removed, added)
        credits = self._hold(_differences(credits, CREDIT_KEYS))
        topics = net(credits.where(~F.col("what").isin(VIEWS, ASKED)), ["step", *TOPIC_KEYS])
        changes = {"credits_by_user": credits, "credits_by_tag": credits.where("tag IS NOT NULL"), "credits_by_topic": topics}
        if index is not None:
            changes["post_index"] = _differences(index.withColumn("cnt", F.lit(1).cast("bigint")), A.INDEX_COLUMNS)

        def write(table: str) -> dict[str, str]:
            order = ["step", *SUMS[table][2]]
            return self.tables.write(table, changes[table].repartitionByRange(*order).sortWithinPartitions(*order), by="step")

        parts: dict[int, dict[str, str]] = {}
        for table, written in zip(changes, together(*(partial(write, table) for table in changes))):
            for number, folder in written.items():
                parts.setdefault(int(number), {})[table] = folder
        return parts

    def _change_votes(self, state: dict, kept: DataFrame, removed: DataFrame, added: DataFrame) -> tuple[DataFrame, None]:
        """The credits of changed votes, before and after each change."""
        votes = added.withColumn("version", F.col("since")).unionByName(removed.withColumn("version", -F.col("until")))
        return _credit(A.credit_tallies(A.vote_tallies(votes, BY), self.post_index(state), BY), VOTE, F.col("n")), None

    def _change_posts(self, state: dict, kept: DataFrame, removed: DataFrame, added: DataFrame) -> tuple[DataFrame, DataFrame]:
        """The credits and index entries that changed posts have a part in, before and after each change."""
        removed, added, kept = (A.owned_posts(rows).select(*_ROW, "since", "until") for rows in (removed, added, kept))
        rows, moved = self._affected(kept, removed, added)
        votes = self._lines("vote", state).where("outcome = 'row'").join(moved, "post_id", "left_semi")
        tallies, index = together(
            lambda: self._hold(A.vote_tallies(votes)),
            lambda: self._hold(A.post_index(A.inherit_tags(rows, BY), BY)),
        )
        return self._credits(rows, index, tallies), index

    def _affected(self, kept: DataFrame, removed: DataFrame, added: DataFrame) -> tuple[DataFrame, DataFrame]:
        """The changed rows with all that refer to them or that they refer to, in each version that
        they belong to, and the ids of posts whose index entry may change.
        """

        def ids(rows: DataFrame, column: str = "post_id") -> DataFrame:
            return rows.select(F.col(column).alias("_id"), "step")

        def among(rows: DataFrame, column: str, wanted: DataFrame) -> DataFrame:
            """Rows that a step leaves as they are and whose ``column`` is wanted in it."""
            return rows.join(wanted, [F.col(column) == F.col("_id"), F.col("since") < F.col("step"), F.col("step") < F.col("until")]).drop("_id")

        untagged = (F.col("post_type") == 2) & (F.size("tags") == 0)
        rows = _union([kept, removed, added])
        changed = removed.withColumns({"step": F.col("until"), "version": -F.col("until")}).unionByName(
            added.withColumns({"step": F.col("since"), "version": F.col("since")})
        )
        questions = changed.where("post_type = 1")
        heirs = among(rows.where(untagged), "parent_id", ids(questions).distinct())
        moved = self._hold(ids(changed).unionByName(ids(heirs)).distinct())

        looked_up = moved.unionByName(ids(questions, "accepted_id")).distinct()
        parents = ids(among(rows.where(untagged), "post_id", looked_up), "parent_id").unionByName(ids(changed.where(untagged), "parent_id"))
        looked_up = self._hold(looked_up.unionByName(parents).distinct())
        # most questions accept nothing (-1); they are set apart so that they never share a task
        none = F.col("accepted_id") == -1
        accepting = rows.where("post_type = 1")
        accepting = among(accepting.where(~none), "accepted_id", moved).unionByName(
            among(accepting.where(none), "accepted_id", F.broadcast(moved.where("_id = -1")))
        )
        known = looked_up.select(F.col("_id").alias("post_id"), "step")
        near = among(rows, "post_id", looked_up).unionByName(accepting.join(known, ["post_id", "step"], "left_anti").select(*rows.columns, "step"))
        near = near.withColumn("version", F.explode(F.array(F.col("step"), -F.col("step"))))
        return self._hold(near.unionByName(changed).select(*_ROW, *BY)), moved.select(F.col("_id").alias("post_id")).distinct()

    @staticmethod
    def _credits(owned: DataFrame, index: DataFrame, tallies: DataFrame) -> DataFrame:
        """All credits of the given posts, which ``index`` was made from, and tallied votes."""
        questions = owned.where("post_type = 1")
        return _union([
            _credit(A.post_tags(A.inherit_tags(owned, BY), BY), POST, F.lit(1)),
            _credit(A.attribute_accepted(owned, index, BY), ACCEPTED, F.lit(1)),
            _credit(A.credit_tallies(tallies, index, BY), VOTE, F.col("n")),
            _credit(questions.drop("post_type"), VIEWS, F.col("view_count")),
            _credit(questions.drop("post_type"), ASKED, F.lit(1)),
        ])

    def _sum_up(self, state: dict) -> None:
        """Make one difference of the newest ones of each table that has too many.

        They are summed up as far back as they hold no more changes than are being summed, so
        that a change is rewritten a few times and not with every later one.
        """
        changes = state.setdefault("changes", {})

        def sum_up(table: str) -> None:
            schema, keys, order = SUMS[table]
            parts, newest, summed = state["tables"].get(table, {}), {}, 0
            if len(parts) <= MAX_PARTS:
                return
            while parts and (len(newest) < 2 or changes.get(next(reversed(parts)), 1) <= summed):
                part, folder = parts.popitem()
                newest[part] = folder
                summed += changes.pop(part, 1)
            stored = self.tables.read(table, schema, {"tables": {table: newest}}).withColumn("cnt", F.coalesce("cnt", F.lit(1)))
            written = self.tables.write(table, net(stored, keys).repartitionByRange(*order).sortWithinPartitions(*order))
            parts.update(written)
            changes.update(dict.fromkeys(written, summed))

        together(*(partial(sum_up, table) for table in SUMS))
