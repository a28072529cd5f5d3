import hashlib
from collections import Counter, defaultdict

import pytest

from savant.llm import conversation_tree as tree

SCHEMA = "conv_id long, turn int, role string, text string"
#: Made-up chat turns: conversation 1 is a base, 2 and 3 branch off it, 4 and 5 are copies, 9 has no turns.
TURNS = [
    (1, 0, "user", "hello there"), (1, 1, "bot", "hi"), (1, 2, "user", "how are you"),
    (2, 0, "user", "x"), (2, 1, "bot", "own turn two"), (2, 2, "user", "own three"),
    (3, None, "user", "first of three"), (3, 5, None, "no role"), (3, 6, "bot", None), (3, 7, "", ""),
    (4, 0, "user", "hello there"), (4, 1, "bot", "hi"), (5, 0, "user", "hello there"), (5, 1, "bot", "hi"),
    (6, 0, "user", "twice"), (6, 1, "user", "twice"), (6, 2, "bot", "end"), (None, 0, "user", "nobody's"),
]
BRANCHES = [(1, 1, 2), (2, 1, 1), (3, 1, 5), (4, 4, 0), (5, 1, 1), (6, 7, 1), (9, 8, 3), (10, 6, 2), (11, 4, 3)]


def expected(turns, branches) -> set:
    own = defaultdict(list)
    for conv, turn, role, text in turns:
        own[conv].append(((turn is not None, turn or 0), role or "", text or ""))
    own = {c: [t[1:] for t in sorted(ts, key=lambda t: t[0])] for c, ts in own.items()}
    members, ends = defaultdict(list), defaultdict(list)
    for conv, base, head in branches:
        full = tuple(own.get(base, [])[:head] + own.get(conv, [])[head:])
        for depth in range(len(full) + 1):
            members[full[:depth]].append(conv)
        ends[full].append(conv)
    children = Counter(node[:-1] for node in members if node)
    saved = {node: (len(convs) - 1) * len(node[-1][1].split()) if node else 0 for node, convs in members.items()}
    rows = set()
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        digest = hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest()
        parent = min(members[node[:-1]]) if node else None
        rows.add((min(convs), len(node), parent, len(convs), children[node], sum(not children[n] for n in below), sum(saved[n] for n in below), digest))
    return rows


@pytest.mark.parametrize("stretch", [4096, 2])
def test_equals_built_conversations(spark, monkeypatch, stretch):
    monkeypatch.setattr(tree, "STRETCH", stretch)
    turns = spark.createDataFrame(TURNS, SCHEMA).selectExpr("*", "'extra' AS depth", "1 AS place")
    branches = spark.createDataFrame(BRANCHES, "conv_id long, base_id long, head long")
    found = [tuple(r) for r in tree.conversation_tree(turns, branches).collect()]
    assert len(found) == len(set(found)) and set(found) == expected(TURNS, BRANCHES)


def test_equal_products_of_different_turns_are_noticed(spark, monkeypatch):
    monkeypatch.setattr(tree, "_symbol", lambda i: tree.F.lit(1).cast("long"))
    with pytest.raises(RuntimeError, match="equal products"):
        tree.conversation_tree(spark.createDataFrame(TURNS, SCHEMA), spark.createDataFrame(BRANCHES, "conv_id long, base_id long, head long"))


def test_no_conversations(spark):
    assert tree.conversation_tree(spark.createDataFrame([], SCHEMA), spark.createDataFrame([], "conv_id long, base_id long, head long")).count() == 0
