"""Operators that compare or order whole corpora, against brute force on made-up rows."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from savant.llm import decontamination, mixing, neighbours, simhash
from savant.llm.components import connected_components

from .rows import documents, odd_documents


def sentences(rng, n, length=30):
    words = ["".join(rng.choices("aeioulnrst", k=rng.randint(2, 6))) for _ in range(200)]
    return [" ".join(rng.choices(words, k=length)) for _ in range(n)]


def plain_contamination(text, items):
    """Words hit and items seen, by comparing every window with every window."""
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    own, hit, seen = words(text), set(), set()
    for item, other in items:
        other = words(other)
        size = min(13, len(other))
        windows = {tuple(other[i : i + size]) for i in range(len(other) - size + 1)} if size else set()
        for i in range(len(own) - size + 1):
            if tuple(own[i : i + size]) in windows:
                hit.update(range(i, i + size))
                seen.add(item)
    return len(own), len(hit), sorted(seen)


def test_contamination_equals_brute_force(spark):
    rng = random.Random(2)
    items = list(enumerate([*sentences(rng, 6), "Short Éclair item", "one", "", None, "was was was was was was was was was was was was was was"]))
    texts = sentences(rng, 12) + [None, "", "was " * 40, "a short éclair item, a short Éclair Item!"]
    texts += [f"{t[:60]} {items[i % 6][1][cut:]} {t}" for i, t in enumerate(sentences(rng, 12, 60)) for cut in (0, 40, 90)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = decontamination.find_contamination(documents(spark, texts), benchmark).orderBy("doc_id").collect()
    for row, text in zip(rows, texts, strict=True):
        assert (row.n_words, row.n_hit, row["items"]) == plain_contamination(text, items)
        assert row.contaminated == (row.n_hit > 0 and 20 * row.n_hit >= row.n_words)
    kept = decontamination.remove_contaminated(documents(spark, texts), benchmark)
    assert kept.count() == sum(not r.contaminated for r in rows) and kept.columns == documents(spark, texts).columns
    assert decontamination.find_contamination(odd_documents(spark), benchmark.limit(0)).count() == 6


def test_bit_sliced_distances():
    rng = np.random.default_rng(1)
    base = rng.integers(0, 2**63, 70, dtype=np.uint64)
    flips = [base ^ (np.uint64(1) << rng.integers(0, 64, 70, dtype=np.uint64)) for _ in range(2)]
    values = np.concatenate([base, flips[0], flips[0] ^ flips[1] ^ base])
    for radius in range(4):
        assert (simhash.near(values, values, radius) == (np.bitwise_count(values[:, None] ^ values[None, :]) <= radius)).all()


def test_groups_equal_brute_force(spark, monkeypatch):
    rng = random.Random(3)
    texts = sentences(rng, 20, 80)
    texts += [t.replace(t.split()[5], "changed", 1) for t in texts] + texts[:5] + [None, "", "One", "one two"]
    monkeypatch.setattr(simhash, "PIECE", 2)  # so that buckets are cut up
    rows = simhash.near_duplicate_groups(documents(spark, texts)).orderBy("doc_id").collect()
    prints = np.array([r.fingerprint for r in rows]).view(np.uint64)
    assert [int(p) for p in prints] == [simhash.simhash(t or "") for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for i, j in np.argwhere(np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 3):
            group[i] = group[j] = min(group[i], group[j])
    assert [r.component_id for r in rows] == group
    kept = simhash.one_per_group(documents(spark, texts))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group))
    assert simhash.one_per_group(odd_documents(spark)).where("doc_id = 4").count() == 1


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7)]
    rows = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.root for r in rows} == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)}


def test_mixture_stays_within_a_block_of_its_shares(spark):
    sizes = {"a": 700, "b": 200, "c": 100, None: 30}
    rows = [(i, f"text {i}", s) for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    weights = {"a": 0.5, "b": 0.3, "c": 0.2}
    mixed = mixing.mix_sources(docs, weights, block=4, period=10).collect()
    assert len(mixed) == len(rows) == len({(r.mix_slot, r.mix_place) for r in mixed})
    parts = {r.source: r.parts for r in mixing.source_parts(docs, weights, 10).collect()}
    owner = {r.mix_slot: r.source for r in mixed}
    last = defaultdict(int)
    for slot, source in owner.items():
        last[source] = max(last[source], slot)
    counts = Counter()
    for slot in range(min(last.values()) + 1):
        counts[owner[slot]] += 1
        assert all(abs(counts[s] - (slot + 1) * p / sum(parts.values())) < 1 for s, p in parts.items())
    assert mixing.mix_sources(odd_documents(spark)).count() == 6
    assert mixing.mix_sources(odd_documents(spark).limit(0)).count() == 0


def test_neighbours_recall_and_order(spark):
    rng = np.random.default_rng(5)
    v = rng.normal(size=(1200, 24)) * rng.uniform(0.5, 1.5, (1200, 1))
    v[7] = v[3]
    rows = [(i, [float(x) for x in row]) for i, row in enumerate(v)] + [(5000, None), (5020, [0.0] * 24), (5040, [float("nan")] * 24)]
    found = neighbours.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), "vec_id % 20 = 0", 20).collect()
    got = defaultdict(list)
    for r in sorted(found, key=lambda r: (r.query_id, r["rank"])):
        assert abs(r.score - v[r.query_id] @ v[r.vec_id]) < 1e-9 and r.vec_id != r.query_id
        got[r.query_id].append((-r.score, r.vec_id))
    assert set(got) == set(range(0, 1200, 20)) and all(x == sorted(x) and len(x) == 20 for x in got.values())
    right = 0
    for q, best in got.items():
        scores = v @ v[q]
        scores[q] = -np.inf
        right += len({i for _, i in best} & set(np.argsort(-scores, kind="stable")[:20]))
    assert right >= 0.9 * 20 * len(got)
