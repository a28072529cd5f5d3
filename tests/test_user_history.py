"""Versions of users, loaded at once or dump by dump, on made-up user rows."""

from datetime import datetime

import pytest

from savant.session import new_work_dir
from savant.sources.history import UserHistory

LINES = "file_name string, file_time timestamp, line_no long, line string"


def row(user, name=None, reputation=1) -> str:
    return f'<row Id="{user}" Reputation="{reputation}"' + (f' DisplayName="{name}"' if name is not None else "") + " />"


def dump(name: str, day: int, *lines: str) -> list[tuple]:
    return [(name, datetime(2024, 1, day), i, line) for i, line in enumerate(lines, 1)]


DUMPS = [
    dump("a", 1, row(1, "Ann"), row(2), row(3, "Cy"), "<row broken"),
    dump("b", 2, row(1, "Ann"), row(2), row(3, "cy"), row(4, "Di"), row(4, "Dee")),
    dump("c", 2, row(3, "Cy"), row(1, "Anna")),  # as old as b: its rows count
    dump("d", 3, row(1, "Ann"), row(2, ""), row(3, "Cy")),
    dump("e", 4, row(1, "Ann"), row(2, "", 5)),
]
# user, first day, day of the next version, name, reputation
VERSIONS = [
    (1, 1, 2, "Ann", 1), (1, 2, 3, "Anna", 1), (1, 3, None, "Ann", 1),
    (2, 1, 3, None, 1), (2, 3, 4, "", 1), (2, 4, None, "", 5),
    (3, 1, None, "Cy", 1),
    (4, 2, None, "Dee", 1),
]


def found(history: UserHistory) -> list[tuple]:
    rows = history.versions().collect()
    return sorted(((r.user_id, r.valid_from.day, r.valid_to and r.valid_to.day, r.name, r.reputation) for r in rows), key=lambda r: r[:2])


@pytest.mark.parametrize("loads", [[5], [1, 1, 1, 1, 1], [2, 3]])
def test_versions(spark, loads):
    history = UserHistory(spark, new_work_dir(spark, "history-test"))
    assert found(history) == []
    rest = list(DUMPS)
    for n in loads:
        batch = spark.createDataFrame([line for d in rest[:n] for line in d], LINES)
        rest = rest[n:]
        assert history.load(batch) == n
        assert history.load(batch) == 0
    assert found(history) == VERSIONS
    assert [r.reason for r in history.rejected_lines().collect()] == ["malformed"]
    with pytest.raises(ValueError):
        history.load(spark.createDataFrame(dump("late", 1, row(1, "Al")), LINES))
    assert found(history) == VERSIONS


def test_a_load_that_stops_is_not_seen(spark, monkeypatch):
    history = UserHistory(spark, new_work_dir(spark, "history-test"))
    history.load(spark.createDataFrame(DUMPS[0], LINES))
    before = found(history)

    def stop(state):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(history.tables, "publish", stop)
        with pytest.raises(KeyboardInterrupt):
            history.load(spark.createDataFrame(DUMPS[1], LINES))
    assert found(history) == before
    history.load(spark.createDataFrame([line for d in DUMPS[1:] for line in d], LINES))
    assert found(history) == VERSIONS
