"""Approximate nearest neighbours by multiprobe hashing with p-stable projections.

A table hashes a vector to the cell it falls into along a few random directions.  Close
vectors often land in neighbouring cells, so a query also visits those cells that it
nearly fell into, in the order in which they are likeliest to hold its neighbours.  All
vectors of the visited cells are compared exactly and the best of all tables are merged.

Nearness is the inner product.  For the hashing alone vectors are scaled by the greatest
norm and given one more coordinate that makes them equally long; the nearest vector is
then also the one with the largest inner product.  Vectors of very different norms are
scaled and hashed in ranges of their own, so that a few long ones don't press all others
into one cell.  A query that still meets too few vectors is compared with all of them.

How many tables, directions and cells that takes depends on the vectors: clusters need few,
vectors without any need most of the cells.  So the true neighbours of a few queries are
found first, and the cheapest setting that meets enough of them is used for all.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from heapq import heappop, heappush
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from savant.llm.common import checkpointed

#: Vectors, and queries, that are compared in one piece; a cell with more is cut into blocks.
BLOCK = 4096
#: Queries whose true neighbours settle the probing, vectors that show how full the cells are, and the share to find.
TRIED, SEEN, RECALL = 60, 2_000, 0.95
#: The greatest norm of a range is at most so many times its least.
RANGE = 1.25


@dataclass(frozen=True)
class Probing:
    """Tables, directions per table, cell width and cells visited per table.

    More directions make smaller cells.
    """

    tables: int = 1
    directions: int = 4
    width: float = 2.0
    probes: int = 96
    seed: int = 11

    def places(self, unit: np.ndarray, table: int) -> np.ndarray:
        """Coordinates of vectors along the directions of a table, in cells."""
        rng = np.random.default_rng([self.seed, table])
        directions = rng.normal(size=(unit.shape[1], self.directions))
        return unit @ directions / self.width + rng.random(self.directions)

    def visits(self, place: np.ndarray) -> np.ndarray:
        """The cells a query visits, likeliest first: its own, then those across the nearest borders."""
        home = np.floor(place).astype(np.int64)
        inside = place - home
        cost = np.concatenate([inside**2, (1 - inside) ** 2])
        order = np.argsort(cost)
        cells, heap = [home], [(cost[order[0]], (0,))]
        while heap and len(cells) < self.probes:
            total, chosen = heappop(heap)
            moves = order[list(chosen)]
            if len(set(moves % self.directions)) == len(moves):  # not both ways along one direction
                cell = home.copy()
                cell[moves % self.directions] += np.where(moves < self.directions, -1, 1)
                cells.append(cell)
            last = chosen[-1]
            if last + 1 < len(order):
                more = cost[order[last + 1]]
                heappush(heap, (total - cost[order[last]] + more, (*chosen[:-1], last + 1)))
                heappush(heap, (total + more, (*chosen, last + 1)))
        return np.array(cells)


def cell_ids(cells: np.ndarray, table: int | np.ndarray) -> np.ndarray:
    """One number for each cell of each table; every norm range has tables of its own."""
    ids = np.full(len(cells), table, np.int64)
    for column in cells.T:
        ids = ids * 4096 + (column + 2048)
    return ids


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id, v`` (doubles) without null, zero and non-finite vectors."""
    v = F.col("embedding").cast("array<double>")
    finite = F.forall("v", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), v.alias("v")).where("vec_id is not null and v is not null")
    return rows.where(finite & F.exists("v", lambda x: x != 0))


def norm_ranges(rows: DataFrame) -> np.ndarray:
    """The greatest norm of each range, in rising order."""
    norm = F.sqrt(F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x))
    tops = []
    for row in rows.groupBy(F.floor(8 * F.log2(norm)).alias("step")).agg(F.max(norm).alias("norm")).orderBy(F.desc("norm")).collect():
        if not tops or row["norm"] < tops[-1] / RANGE:
            tops.append(row["norm"])
    return np.array(tops[::-1] or [1.0])


def _equally_long(v: np.ndarray, norms: np.ndarray, visiting: bool) -> tuple[np.ndarray, np.ndarray]:
    """Vectors as they are hashed, with one coordinate more, and the norm range of each."""
    length = np.linalg.norm(v, axis=1)
    own = np.searchsorted(norms * (1 + 1e-9), length).clip(max=len(norms) - 1)
    unit = v / (length if visiting else norms[own])[:, None]
    rest = np.sqrt(np.clip(1 - (unit**2).sum(axis=1, keepdims=True), 0, None))
    return np.hstack([unit, np.zeros_like(rest) if visiting else rest]), own


def fitting_probing(rows: DataFrame, query: str, k: int, norms: np.ndarray) -> Probing:
    """The setting with the fewest comparisons that meets :data:`RECALL` of the true neighbours.

    They are those of :data:`TRIED` queries, the ones whose ids hash lowest, among all vectors.
    """
    order = [F.xxhash64("vec_id"), F.col("vec_id")]
    tried = checkpointed(rows.where(query).orderBy(*order).limit(TRIED))
    true = _ranked(_compared(_in_one_cell(rows), _in_one_cell(tried), k), k).select("query_id", "vec_id")
    true = true.join(rows.dropDuplicates(["vec_id"]), "vec_id").toPandas()
    tried = tried.dropDuplicates(["vec_id"]).toPandas()
    if true.empty:
        return Probing()
    queries, _ = _equally_long(np.stack(tried["v"]), norms, True)
    near, _ = _equally_long(np.stack(true["v"]), norms, False)
    seen, _ = _equally_long(np.stack(rows.orderBy(*order).limit(SEEN).toPandas()["v"]), norms, False)
    asked = pd.Index(tried["vec_id"]).get_indexer(true["query_id"])

    best = (np.inf, Probing())
    for width, directions in product((1.0, 2.0, 4.0), (4, 6, 8, 12)):
        met, work = np.full(len(near), np.inf), 0.0
        # the number of probes after which each neighbour is met, and the share of all vectors met by then
        for table in range(3):
            probing = Probing(table + 1, directions, width)
            visits = [cell_ids(probing.visits(place), 0) for place in probing.places(queries, table)]
            near_cells, seen_cells = (cell_ids(np.floor(probing.places(unit, table)).astype(np.int64), 0) for unit in (near, seen))
            cells, sizes = np.unique(seen_cells, return_counts=True)
            size = dict(zip(cells.tolist(), (sizes / len(seen)).tolist()))
            rank = [{cell: i for i, cell in enumerate(own.tolist())} for own in visits]
            met = np.minimum(met, [rank[q].get(cell, np.inf) for q, cell in zip(asked, near_cells.tolist())])
            work = work + np.mean([np.pad(np.cumsum([size.get(c, 0.0) for c in own.tolist()]), (0, probing.probes - len(own)), "edge") for own in visits], axis=0)
            for probes in (1, 2, 4, 8, 16, 24, 32, 48, 64, 80, 96):
                if (met < probes).mean() >= RECALL and work[probes - 1] < best[0]:
                    best = (work[probes - 1], Probing(table + 1, directions, width, probes))
    return best[1]


def _hashed(rows: DataFrame, probing: Probing, norms: np.ndarray, visiting: bool) -> DataFrame:
    """``cell, id, v`` with the vector as bytes: the cell of each vector, or all that a query visits."""

    def assign(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if frame.empty:
                continue
            v = np.stack(frame["v"].to_numpy())
            unit, own = _equally_long(v, norms, visiting)
            data = np.array([row.tobytes() for row in v], object)
            for table in range(probing.tables):
                places = probing.places(unit, table)
                if visiting:
                    visits = [probing.visits(place) for place in places]
                    repeat = [len(cells) for cells in visits]
                    for part in range(len(norms)):
                        cells = cell_ids(np.concatenate(visits), part * probing.tables + table)
                        yield pd.DataFrame({"cell": cells, "id": frame["vec_id"].to_numpy().repeat(repeat), "v": data.repeat(repeat)})
                else:
                    cells = cell_ids(np.floor(places).astype(np.int64), own * probing.tables + table)
                    yield pd.DataFrame({"cell": cells, "id": frame["vec_id"], "v": data})

    return rows.mapInPandas(assign, "cell long, id long, v binary")


def _in_one_cell(rows: DataFrame) -> DataFrame:
    """``cell, id, v`` with all vectors in the same cell."""

    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"cell": 0, "id": frame["vec_id"], "v": [np.asarray(v, float).tobytes() for v in frame["v"]]})

    return rows.mapInPandas(pack, "cell long, id long, v binary")


def _blocked(rows: DataFrame, blocks: DataFrame, own: str, other: str) -> DataFrame:
    """Gives each row a block of its cell and copies it to every block of the other side."""
    dealt = rows.join(blocks, "cell").withColumn(own, F.pmod(F.xxhash64("id"), F.col(f"{own}s")).cast("int"))
    return dealt.withColumn(other, F.explode(F.sequence(F.lit(0), F.col(f"{other}s") - 1))).select("cell", "vector_block", "query_block", "id", "v")


def best_of(scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` largest values, largest first; of equal values the first places win."""
    if len(scores) > k:
        among = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
    else:
        among = np.arange(len(scores))
    return among[np.argsort(-scores[among], kind="stable")][:k]


def nearest(vectors: DataFrame, query: str, k: int = 20, probing: Probing | None = None) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest vectors found for each query.

    Queries are the rows of ``vectors`` (``vec_id, embedding``) that the SQL condition
    ``query`` selects; candidates are all rows with another id.  ``score`` is the inner
    product in double precision; equal scores rank by ``vec_id``.  Null, zero and
    non-finite vectors take no part, and an id that occurs twice is found once.  Vectors of
    different lengths can't be compared, so each length is searched apart.
    """
    rows = checkpointed(usable_vectors(vectors))
    lengths = [r[0] for r in rows.select(F.size("v")).distinct().orderBy(F.size("v")).collect()]
    found = [_nearest(rows.where(F.size("v") == length), query, k, probing) for length in lengths or [0]]
    return reduce(DataFrame.unionByName, found)


def _nearest(rows: DataFrame, query: str, k: int, probing: Probing | None) -> DataFrame:
    """:func:`nearest` among vectors of one length."""
    norms = norm_ranges(rows)
    probing = probing or fitting_probing(rows, query, k, norms)
    visits = checkpointed(_hashed(rows.where(query), probing, norms, visiting=True))
    found = checkpointed(_ranked(_compared(_hashed(rows, probing, norms, visiting=False), visits, k), k))
    served = found.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"))
    short = checkpointed(rows.where(query).join(served, "vec_id", "left_anti"))
    if short.isEmpty():
        return found
    whole = _ranked(_compared(_in_one_cell(rows), _in_one_cell(short), k), k)
    return found.join(short.select(F.col("vec_id").alias("query_id")), "query_id", "left_anti").unionByName(whole)


def _ranked(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best of the pairs found for each query, each vector once."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    once = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    return once.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _compared(index: DataFrame, visits: DataFrame, k: int) -> DataFrame:
    """``query_id, vec_id, score``: the ``k`` best vectors of each block of each cell that a query visits."""
    blocks = (
        index.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("vector_blocks"))
        .join(visits.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("query_blocks")), "cell")
    )
    blocks = checkpointed(blocks)
    keys = ["cell", "vector_block", "query_block"]

    def compare(candidates: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if candidates.empty or queries.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        candidates = candidates.sort_values("id", kind="stable")
        v = np.frombuffer(b"".join(candidates["v"])).reshape(len(candidates), -1)
        ids, starts = np.unique(candidates["id"].to_numpy(), return_index=True)
        out = []
        for start in range(0, len(queries), 256):
            part = queries.iloc[start : start + 256]
            scores = np.frombuffer(b"".join(part["v"])).reshape(len(part), -1) @ v.T
            if len(ids) < len(v):  # an id that occurs twice takes one place
                scores = np.maximum.reduceat(scores, starts, axis=1)
            for own, row in zip(part["id"], scores, strict=True):
                row[ids == own] = -np.inf
                best = best_of(row, k)
                best = best[row[best] > -np.inf]
                out.append((np.full(len(best), own), ids[best], row[best]))
        return pd.DataFrame({name: np.concatenate(x) for name, x in zip(("query_id", "vec_id", "score"), zip(*out), strict=True)})

    return (
        _blocked(index, blocks, "vector_block", "query_block").groupBy(*keys)
        .cogroup(_blocked(visits, blocks, "query_block", "vector_block").groupBy(*keys))
        .applyInPandas(compare, "query_id long, vec_id long, score double")
    )
