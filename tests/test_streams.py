"""Counts that follow arriving files equal those of a batch over all of them, on made-up dump lines."""

import os
import tempfile

import pytest

from savant.plans.dump import Dump
from savant.streaming.ledger import ActivityLedger

from .golden import POSTS, VOTES, line_table, tables

QUESTIONS = [p for p in POSTS if 'PostTypeId="1"' in p]
ANSWERS = [p for p in POSTS if 'PostTypeId="2"' in p]


def rows(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.select(*sorted(df.columns)).collect()), key=repr)


def stored(ledger) -> list:
    return [rows(t) for t in (ledger.daily_posts(), ledger.daily_accepted(), ledger.daily_votes(), ledger.daily_views(), ledger.post_index(), ledger.user_totals())]


def batch(spark, posts, votes) -> list:
    d = Dump(spark, tables={"post_lines": posts, "vote_lines": votes})
    views = d.owned.where("post_type = 1").groupBy("day", "user_id").agg({"view_count": "sum"}).withColumnRenamed("sum(view_count)", "views")
    return [rows(t) for t in (d.daily_posts, d.daily_accepted, d.daily_votes, views, d.index, d.user_totals)]


@pytest.fixture(scope="module")
def files(spark):
    """The questions, the answers and the votes, as three files."""
    return {
        "questions": ("post", line_table(spark, "posts-0.xml", QUESTIONS)),
        "answers": ("post", line_table(spark, "posts-1.xml", ANSWERS, minute=1)),
        "votes": ("vote", line_table(spark, "votes-0.xml", VOTES)),
    }


@pytest.fixture(scope="module")
def expected(spark, files):
    found = batch(spark, files["questions"][1].unionByName(files["answers"][1]), files["votes"][1])
    assert all(found)
    return found


def new_ledger(spark, kind=ActivityLedger, **inputs):
    return kind(spark, tempfile.mkdtemp(prefix="savant-ledger-"), buckets=2, **inputs)


@pytest.mark.parametrize("order", [["questions", "answers", "votes"], ["votes", "answers", "questions"], ["answers", "votes", "questions"]])
def test_any_order_equals_the_batch(spark, files, expected, order):
    ledger = new_ledger(spark)
    for name in order:
        assert ledger.apply(*files[name])
    assert stored(ledger) == expected
    assert not ledger.apply(*files["answers"])  # delivered again


def test_a_stop_at_any_write_leaves_the_last_state(spark, files, expected, monkeypatch):
    ledger = new_ledger(spark)
    ledger.apply(*files["votes"])
    ledger.apply(*files["questions"])
    before, write = stored(ledger), ledger.tables.write
    for stop in range(1, 7):
        calls = iter(range(1, 100))

        def failing(*args, **options):
            if next(calls) == stop:
                raise InterruptedError
            return write(*args, **options)

        with monkeypatch.context() as patched:
            patched.setattr(ledger.tables, "write" if stop < 6 else "publish", failing if stop < 6 else lambda state: 1 / 0)
            with pytest.raises((InterruptedError, ZeroDivisionError)):
                ledger.apply(*files["answers"])
        if stop in (1, 5, 6):
            assert stored(ledger) == before
    ledger.apply(*files["answers"])
    assert stored(ledger) == expected


def test_a_corrected_file_replaces_the_wrong_one(spark, files, expected):
    ledger = new_ledger(spark)
    wrong = [q.replace("java", "perl").replace('Id="4"', 'Id="40"', 1) for q in QUESTIONS] + ["junk"]
    ledger.apply("post", line_table(spark, "posts-0.xml", wrong))
    ledger.apply(*files["answers"])
    ledger.apply(*files["votes"])
    assert stored(ledger) != expected and "junk" in [r.line for r in ledger.rejected_lines().collect()]
    ledger.apply(*files["questions"])
    assert stored(ledger) == expected
    assert ledger.rejected_lines().count() == 0


def test_many_small_changes_are_summed_up(spark, monkeypatch):
    monkeypatch.setattr("savant.streaming.ledger.MAX_PARTS", 2)
    ledger = new_ledger(spark)
    for i, line in enumerate(QUESTIONS[:4]):
        ledger.apply("post", line_table(spark, f"posts-{i}.xml", [line]))
    assert len(ledger.tables.current()["tables"]["credits_by_user"]) <= 2
    assert rows(ledger.daily_posts()) == rows(Dump(spark, tables={"post_lines": line_table(spark, "p", QUESTIONS[:4])}).daily_posts)


def write_file(folder: str, name: str, lines: list[str], time: int) -> None:
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as file:
        file.write("".join(f"{line}\n" for line in lines))
    os.utime(path, (time, time))


def test_files_parsed_together_are_stored_once(spark, files, expected, monkeypatch):
    ledger, written = new_ledger(spark), []
    write = ledger.tables.write
    monkeypatch.setattr(ledger.tables, "write", lambda table, *args, **options: written.append(table) or write(table, *args, **options))
    parsed = ledger.classify_ahead("post", files["questions"][1].unionByName(files["answers"][1]))
    assert ledger.files("post") == {}  # nothing is taken in yet
    assert ledger.apply("post", parsed["posts-0.xml"]) and ledger.apply("post", parsed["posts-1.xml"])
    assert written.count("post_lines") == 1
    ledger.apply(*files["votes"])
    assert stored(ledger) == expected


def test_waiting_files_are_credited_together_and_taken_in_one_by_one(spark, files, expected, monkeypatch):
    ledger, written = new_ledger(spark), []
    ledger.apply(*files["votes"])
    wrong = [q.replace("java", "perl") for q in QUESTIONS]  # made up: the first delivery of a file that comes corrected
    ledger.apply("post", line_table(spark, "posts-0.xml", wrong))
    waiting = ledger.classify_ahead("post", files["questions"][1].unionByName(files["answers"][1]))
    write = ledger.tables.write
    monkeypatch.setattr(ledger.tables, "write", lambda table, *args, **options: written.append(table) or write(table, *args, **options))
    assert ledger.apply("post", waiting["posts-0.xml"])
    assert rows(ledger.daily_posts()) == rows(Dump(spark, tables={"post_lines": files["questions"][1]}).daily_posts)
    assert ledger.apply("post", waiting["posts-1.xml"])
    assert written == []
    assert stored(ledger) == expected
