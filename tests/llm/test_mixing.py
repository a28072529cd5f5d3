"""Shares of many small sources and of long mixtures, against the exact target weights."""

from collections import Counter

from savant.llm import mixing


def test_no_source_drifts_from_its_exact_weight():
    weights = [0.30004, 0.12346, 0.57650]
    counts = Counter()
    for source, turn, slot in mixing.schedule([40_000] * 3, weights):
        if slot >= 60_000:
            break
        assert turn == counts[source]
        counts[source] += 1
        assert all(abs(counts[i] - (slot + 1) * w) < 1 for i, w in enumerate(weights))


def test_tiny_sources_leave_a_large_one_its_share(spark):
    sizes = {"large": 900} | {f"tiny {i}": 1 for i in range(2100)}
    rows = [(i, f"text {i}", s) for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    weights = {s: 0.3 if s == "large" else 0.7 / 2100 for s in sizes}
    mixed = sorted(mixing.mix_sources(docs, weights, block=1).select("mix_slot", "source").collect())
    assert [r.mix_slot for r in mixed] == list(range(3000))
    large = 0
    for slot, source in mixed:
        large += source == "large"
        assert abs(large - 0.3 * (slot + 1)) < 1 + 1e-6


def test_more_sources_than_ten_thousand(spark):
    docs = spark.range(10_050).selectExpr("id as doc_id", "'text' as text", "cast(id as string) as source")
    assert mixing.mix_sources(docs).select("mix_slot").distinct().count() == 10_050
