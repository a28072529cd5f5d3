"""Documents that contain passages of an evaluation benchmark, found by winnowing.

A benchmark item counts as seen wherever thirteen consecutive words of it occur in a
document; a shorter item must occur whole.  Comparing all windows of all documents would
be wasteful, so each window is represented by the least hash among its k-grams.
Neighbouring windows mostly share that k-gram, so the benchmark has few fingerprints, and
equal windows always have equal ones: no shared passage of window length can be missed.
Where fingerprints meet, the hit is extended to the whole window, which must agree too.

Everything is built from SQL functions and runs in the JVM.
"""

from __future__ import annotations

import string
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from savant.llm.common import checkpointed

#: Words of a window.
WINDOW = 13
#: Benchmark windows up to which their table (about 60 bytes a row) is broadcast; a larger one is shuffled.
BROADCAST_WINDOWS = 1_000_000
#: What separates words: all of ASCII but digits and letters.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def split_words(text: Column) -> Column:
    """The words of a text with A-Z in lower case and other letters as they are; null has none."""
    lowered = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lowered, SEPARATORS), "")


def _joined(df: DataFrame, out: str, column: str, n: int, combine: Callable[[Column, Column], Column]) -> DataFrame:
    """Adds ``out``: at each place of the array ``column``, ``combine`` over it and the next ``n - 1`` elements.

    Each step doubles the reach by combining the array with itself, moved on.  The last
    ``n - 1`` elements cover less and belong to no whole group.
    """
    width, df = 1, df.withColumn(out, F.col(column))
    while width < n:
        step = min(width, n - width)
        moved = F.slice(out, F.lit(step + 1), F.greatest(F.size(out) - step, F.lit(0)))
        df, width = df.withColumn(out, F.zip_with(out, moved, combine)), width + step
    return df


def _hash(a: Column, b: Column) -> Column:
    return F.xxhash64(a, b)


def _least(a: Column, b: Column) -> Column:
    return F.least(a, b)


def fingerprint_windows(texts: DataFrame, length: int) -> DataFrame:
    """Replaces ``words`` by ``n_words, start, fingerprint, whole``, a row for each window of ``length`` words.

    ``fingerprint`` is the least hash of the window's k-grams and ``whole`` the hash of the
    window.  A text without any word still has one row.  Rows near the end start a window
    that the text cuts off: ``start + length > n_words``.  The outer explode matters: for
    an inner one the optimiser adds a filter that repeats the whole expression.
    """
    k = -(-length // 2)
    df = texts.withColumn("words", F.transform("words", lambda word: F.xxhash64(F.lit(length), word)))
    df = df.withColumn("n_words", F.size("words"))
    df = _joined(df, "grams", "words", k, _hash).drop("words")
    df = _joined(df, "fingerprint", "grams", length - k + 1, _least)
    df = df.withColumn("ends", F.slice("grams", F.lit(length - k + 1), F.greatest(F.col("n_words") - length + k, F.lit(0))))
    df = df.withColumn("whole", F.zip_with("grams", "ends", _hash)).drop("grams", "ends")
    kept = [F.col(c) for c in df.columns if c not in ("fingerprint", "whole")]
    rows = df.select(*kept, F.posexplode_outer(F.arrays_zip("fingerprint", "whole")).alias("start", "window"))
    return rows.select(*kept, "start", "window.fingerprint", "window.whole")


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """``fingerprint, whole, length, items``: every distinct window of the benchmark.

    Items without words or without an id have no windows.
    """
    items = benchmark.where("item_id is not null").select("item_id", split_words(F.col("text")).alias("words"))
    n = F.size("words")
    parts = [
        fingerprint_windows(items.where(n >= WINDOW if length == WINDOW else n == length), length).withColumn("length", F.lit(length))
        for length in range(1, WINDOW + 1)
    ]
    windows = reduce(DataFrame.unionByName, parts).where(F.col("start") + F.col("length") <= F.col("n_words"))
    return windows.groupBy("fingerprint", "whole", "length").agg(F.array_sort(F.collect_set("item_id")).alias("items"))


def _covered(spans: Column) -> Column:
    """Number of positions inside at least one of the sorted ``(begin, end)`` spans."""
    start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))

    def step(acc: Column, x: Column) -> Column:
        more = F.greatest(x["end"] - F.greatest(x["begin"], acc["end"]), F.lit(0))
        return F.struct(F.greatest(acc["end"], x["end"]).alias("end"), (acc["n"] + more).alias("n"))

    return F.aggregate(spans, start, step, lambda acc: acc["n"].cast("long"))


def find_contamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: ``doc_id, text_hash, n_words, n_hit, items, contaminated``.

    ``n_hit`` counts the words inside any benchmark window, ``items`` are the sorted ids of
    the benchmark items those windows come from, and a document is contaminated when at
    least a twentieth of its words are hit.  One row per input row, repeated rows included;
    null and empty texts have no words and are clean, as is every document when the
    benchmark is empty.
    """
    windows = checkpointed(benchmark_windows(benchmark))
    sizes = {row["length"]: row["count"] for row in windows.groupBy("length").count().collect()}  # thirteen rows at most
    if sum(sizes.values()) <= BROADCAST_WINDOWS:
        windows = F.broadcast(windows)
    texts = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), split_words(F.col("text")).alias("words"))
    parts = []
    for length in sorted({WINDOW, *sizes}):
        known = windows.where(F.col("length") == length).select("fingerprint", "whole", "items")
        met = fingerprint_windows(texts, length).join(known, ["fingerprint", "whole"], "left")
        hit = F.col("items").isNotNull() & (F.col("start") + length <= F.col("n_words"))
        counted = F.coalesce(F.col("start"), F.lit(0)) == 0 if length == WINDOW else F.lit(False)
        span = F.when(hit, F.struct(F.col("start").alias("begin"), (F.col("start") + length).alias("end")))
        parts.append(met.select("doc_id", "text_hash", "n_words", counted.alias("counted"), span.alias("span"), F.when(hit, F.col("items")).alias("items")))
    found = reduce(DataFrame.unionByName, parts).where("counted or span is not null")
    documents_hit = found.groupBy("doc_id", "text_hash").agg(
        F.max("n_words").cast("long").alias("n_words"),
        F.count(F.when(F.col("counted"), 1)).cast("int").alias("rows"),
        F.collect_set("span").alias("spans"),
        F.collect_set("items").alias("items"),
    )
    n_hit = _covered(F.array_sort("spans"))
    return (
        documents_hit.select("*", n_hit.alias("n_hit"), F.explode(F.array_repeat(F.lit(1), F.col("rows"))).alias("_row"))
        .select("doc_id", "text_hash", "n_words", "n_hit", F.array_sort(F.array_distinct(F.flatten("items"))).alias("items"))
        .withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words")))
    )


def remove_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``documents`` that are not contaminated, with all their columns."""
    found = find_contamination(documents, benchmark).where("contaminated")
    bad = found.select(F.col("doc_id").alias("bad_id"), F.col("text_hash").alias("bad_hash")).distinct()
    same = documents["doc_id"].eqNullSafe(bad["bad_id"]) & (F.xxhash64(documents["text"]) == bad["bad_hash"])
    return documents.join(bad, same, "left_anti")
