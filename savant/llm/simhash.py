"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits; two texts are linked when at most three bits differ, and a
group is everything reachable over links.  Equal fingerprints are compared once.  Sixty-four
bits cut into five blocks leave at least two blocks equal between linked fingerprints, so
each pair of blocks is a key under which candidates meet.  Inside a bucket the
fingerprints are stored as bit planes and compared with all others at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from savant.llm.common import checkpointed
from savant.llm.components import connected_components

#: Shingles hashed at a time, which bounds the memory of a very long text.
SHINGLES = 1 << 16
#: The eight bits of every byte value, and where each byte of a hash is counted.
BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)
BYTE_PLACES = np.arange(8, dtype=np.int64) * 256
#: First bit and width of the five blocks.
BLOCKS = [(0, 13), (13, 13), (26, 13), (39, 13), (52, 12)]
#: Fingerprints of one bucket that are compared in one piece; larger buckets are cut up.
PIECE = 4096


def simhash(text: str, shingle: int = 3) -> int:
    """The unsigned 64-bit fingerprint of a text; 0 for a text without words.

    A bit is set when more than half of the shingles' XXH64 hashes have it.  Shingles are
    counted as often as they occur; a text shorter than one is a single shingle.
    """
    words = text.encode().lower().split()  # of bytes, both know ASCII alone
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    counts = np.zeros(8 * 256, np.int64)
    for start in range(0, n, SHINGLES):
        tails = [words[start + k : start + k + SHINGLES] for k in range(min(shingle, len(words)))]
        digests = b"".join(map(xxhash.xxh64_digest, map(b" ".join, zip(*tails)), repeat(42)))
        places = np.frombuffer(digests, np.uint8).reshape(-1, 8) + BYTE_PLACES
        counts += np.bincount(places.ravel(), minlength=8 * 256)
    ones = counts.reshape(8, 256) @ BYTE_BITS
    return int.from_bytes(np.packbits(2 * ones.ravel() > n).tobytes(), "big")


def fingerprints(documents: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id, fingerprint`` (as a signed long), one row per document."""

    def hashed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            values = np.array([simhash(text, shingle) for text in frame["text"]], np.uint64)
            yield pd.DataFrame({"doc_id": frame["doc_id"], "fingerprint": values.view(np.int64)})

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInPandas(hashed, "doc_id long, fingerprint long")


def near(left: np.ndarray, right: np.ndarray, radius: int) -> np.ndarray:
    """Boolean matrix: which fingerprints of ``left`` and ``right`` differ in at most ``radius`` bits.

    ``right`` is turned into 64 bit planes of packed words.  Each plane is compared with
    one bit of every left fingerprint and added to bit-sliced counters by carry-save
    steps: counter ``c[i]`` holds bit i of 64 distances per word.  Distances beyond the
    radius stay marked as ``over``; a left row whose distances are all over is dropped.
    """
    width = -(-len(right) // 64)
    bits = np.zeros((width * 64, 64), np.uint8)
    bits[: len(right)] = np.unpackbits(right.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
    planes = np.ascontiguousarray(np.packbits(bits.T, axis=1)).view(np.uint64)
    found = np.zeros((len(left), len(right)), bool)
    rows = np.arange(len(left))
    size = radius.bit_length()
    counters = [np.zeros((len(left), width), np.uint64) for _ in range(size)]
    over = np.zeros((len(left), width), np.uint64)
    for bit in range(64):
        flip = -((left[rows] >> np.uint64(63 - bit)) & np.uint64(1)).astype(np.int64)
        carry = planes[bit][None, :] ^ flip.view(np.uint64)[:, None]
        for counter in counters:
            spill = counter & carry
            counter ^= carry
            carry = spill
        over |= carry
        if bit % 8 == 7:
            live = (over != np.uint64(0xFFFFFFFFFFFFFFFF)).any(axis=1)
            if not live.all():
                rows, over, counters = rows[live], over[live], [c[live] for c in counters]
    distance_bits = [np.unpackbits(c.view(np.uint8), axis=1)[:, : len(right)] for c in counters]
    distance = sum(d.astype(np.uint8) << i for i, d in enumerate(distance_bits))
    beyond = np.unpackbits(over.view(np.uint8), axis=1)[:, : len(right)]
    found[rows] = (distance <= radius) & (beyond == 0)
    return found


def _links(a: np.ndarray, b: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links enough to connect whatever is near between two pieces.

    A fingerprint that is near several others takes a link to each one that no earlier
    link has connected, so a dense bucket yields a few links a member, not all pairs.
    """
    both = np.unique(np.concatenate([a, b]))
    place, other = np.searchsorted(both, a), np.searchsorted(both, b)
    root = np.arange(len(both))
    out: list[tuple[int, int]] = []
    for start in range(0, len(a), 256):
        matrix = near(a[start : start + 256], b, radius)
        for i in np.flatnonzero(matrix.any(axis=1)):
            mine = place[start + i]
            groups, first = np.unique(root[other[matrix[i]]], return_index=True)
            ends = other[matrix[i]][first]
            apart = groups != root[mine]
            if apart.any():
                out.extend((mine, end) for end in ends[apart])
                root[np.isin(root, groups[apart])] = root[mine]
    pairs = np.array(out, np.int64).reshape(-1, 2)
    return both[pairs[:, 0]], both[pairs[:, 1]]


def near_links(distinct: DataFrame, radius: int = 3) -> DataFrame:
    """``a, b``: links that connect all ``fingerprint`` values within ``radius`` bits (3 at most)."""
    if not 0 <= radius <= 3:
        raise ValueError("five blocks find differences of up to three bits")
    value = F.col("fingerprint")
    keys = []
    for number, pair in enumerate(combinations(BLOCKS, 2)):
        parts = [F.shiftrightunsigned(value, start).bitwiseAND((1 << width) - 1) for start, width in pair]
        keys.append(F.lit(number << 26).cast("long").bitwiseOR(F.shiftleft(parts[0], 13)).bitwiseOR(parts[1]))
    keyed = distinct.select("fingerprint", F.explode(F.array(*keys)).alias("key"))
    sizes = keyed.groupBy("key").agg(F.count("*").alias("n")).where(F.col("n") > PIECE)
    crowded = checkpointed(sizes.select("key", F.ceil(F.col("n") / PIECE).cast("int").alias("pieces")))
    whole = keyed.join(crowded, "key", "left_anti").groupBy("key").agg(F.collect_list("fingerprint").alias("left")).where(F.size("left") > 1)
    # a crowded bucket is dealt into pieces by hash, and each fingerprint copied to every pair its piece is in
    dealt = keyed.join(crowded, "key").withColumn("own", F.pmod(F.xxhash64("fingerprint"), F.col("pieces")).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)))
    pair = [F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")]
    sides = [F.collect_list(F.when(F.col("own") == F.col(place), F.col("fingerprint"))).alias(side) for place, side in (("i", "left"), ("j", "right"))]
    spark = distinct.sparkSession
    # a fixed number, as Spark would merge these small but costly partitions into one
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    parts = dealt.select("key", "fingerprint", "own", *pair).repartition(tasks, "key", "i", "j").groupBy("key", "i", "j").agg(*sides)
    pieces = whole.select("left", F.col("left").alias("right")).unionByName(parts.select("left", "right")).repartition(tasks, F.xxhash64("left", "right"))

    def compared(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [
                _links(np.asarray(a, np.int64).view(np.uint64), np.asarray(b, np.int64).view(np.uint64), radius)
                for a, b in zip(frame["left"], frame["right"], strict=True)
            ]
            if found:
                yield pd.DataFrame({"a": np.concatenate([x for x, _ in found]).view(np.int64), "b": np.concatenate([y for _, y in found]).view(np.int64)})

    return pieces.mapInPandas(compared, "a long, b long").distinct()


def near_duplicate_groups(documents: DataFrame, radius: int = 3, shingle: int = 3) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``documents``.

    ``fingerprint`` is a signed long; ``component_id`` is the smallest ``doc_id`` reachable
    over links of at most ``radius`` differing bits, itself included.  Null and empty texts
    have fingerprint 0 and are linked like any other; rows without ``doc_id`` stay and
    belong to their group, whose id is null only if no member has an id.
    """
    prints = checkpointed(fingerprints(documents, shingle))
    classes = checkpointed(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least")))
    linked = connected_components(near_links(classes, radius))
    members = linked.join(classes, linked.node == classes.fingerprint).select("fingerprint", "root", "least")
    groups = members.groupBy("root").agg(F.min("least").alias("component"))
    grouped = members.join(groups, "root").select("fingerprint", "component")
    classes = classes.join(grouped, "fingerprint", "left").select("fingerprint", F.coalesce("component", "least").alias("component_id"))
    classes = checkpointed(classes)  # leaves a join of two tables, whose heavy fingerprints Spark can split
    return prints.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")


def one_per_group(documents: DataFrame, radius: int = 3, shingle: int = 3) -> DataFrame:
    """The rows of ``documents`` whose id names their group: one document of each group.

    Of repeated rows with that id one stays.  Rows without an id all stay, since nothing
    tells them apart from what may be kept.
    """
    groups = near_duplicate_groups(documents, radius, shingle)
    copies = groups.where("doc_id != component_id").select(F.col("doc_id").alias("copy")).distinct()
    kept = documents.join(copies, documents["doc_id"] == copies["copy"], "left_anti")
    ids = groups.where("doc_id = component_id").groupBy("doc_id").count()
    again = ids.where("count > 1").select(F.col("doc_id").alias("again"))
    once = kept.join(again, kept["doc_id"] == again["again"], "left_anti")
    return once.unionByName(kept.join(again, kept["doc_id"] == again["again"], "left_semi").dropDuplicates(["doc_id"]))
