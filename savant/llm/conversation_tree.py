"""The tree of shared beginnings of conversations, of which many branch off others.

A branched conversation is stored as "the first turns of that one, then my own".  Its full
turn list is never built.  Each stored turn becomes a reference to its content and a number,
and a run of turns becomes a product in which order counts:

    product(x + y) = product(x) * BASE^len(y) + product(y)   modulo a prime

so the product of every beginning of a branched conversation follows from the products of
its base and of its own turns.  Beginnings of one length with the same product are one node
of the tree, once their last turns are found to refer to the same content.

Sums over a node's subtree need no walk through the tree.  Each node is booked on its
smallest conversation; a subtree is then all that is booked on the node's conversations,
less what its smallest one has above the node.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from savant.llm.common import checkpointed
from savant.operators.ranking import ordered_positions

PRIME = 2**31 - 1
#: Bases of the three products that tell beginnings apart; another set is used if one fails.
BASE_SETS = [(1_103_515_245, 742_938_285, 950_706_376), (48_271, 69_621, 1_226_874_159), (397_204_094, 2_083_907, 630_360_016)]
#: Turns of one conversation that are summed in one go.
STRETCH = 4096

_PRODUCTS = ["p0", "p1", "p2"]
_NODE = ["depth", *_PRODUCTS]


def _power(base: int, exponent: Column) -> Column:
    """``base`` to a power below 2**32, modulo the prime, by one table for each byte."""
    result = F.lit(1).cast("long")
    for shift in range(0, 32, 8):
        table = ",".join(f"{pow(base, digit << shift, PRIME)}L" for digit in range(256))
        digit = F.shiftright(exponent.cast("long"), shift).bitwiseAND(F.lit(255)).cast("int")
        result = result * F.get(F.expr(f"array({table})"), digit) % PRIME
    return result


def _running_totals(df: DataFrame, key: str, place: str, values: list[str]) -> DataFrame:
    """Adds ``sum_<value>``, the total of each value up to the row's ``place`` within its key.

    A long key is summed in stretches of places, so it doesn't end up in one task.
    """
    df = df.withColumn("_stretch", F.floor(F.col(place) / STRETCH))
    within = Window.partitionBy(key, "_stretch").orderBy(place)
    before = Window.partitionBy(key).orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    carried = df.groupBy(key, "_stretch").agg(*(F.sum(v).alias(f"_{v}") for v in values))
    carried = carried.select(key, "_stretch", *(F.coalesce(F.sum(f"_{v}").over(before), F.lit(0)).alias(f"_{v}") for v in values))
    summed = df.withColumns({f"sum_{v}": F.sum(v).over(within) for v in values}).join(carried, [key, "_stretch"])
    return summed.withColumns({f"sum_{v}": F.col(f"sum_{v}") + F.col(f"_{v}") for v in values}).drop("_stretch", *(f"_{v}" for v in values))


def stored_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id, place, ref0, ref1, words``: each turn's place from 1, and 120 bits of its content's SHA-256."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    content = F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)
    turns = conversations.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        "turn",
        *(F.conv(F.substring(content, 1 + 15 * i, 15), 16, 10).cast("long").alias(f"ref{i}") for i in range(2)),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"),
    )
    order = [F.asc_nulls_first("turn"), F.asc("ref0"), F.asc("ref1")]
    return ordered_positions(checkpointed(turns), ["conv_id"], order, "place").drop("turn")


def _symbol(i: int) -> Column:
    return F.pmod(F.xxhash64("ref0", "ref1", F.lit(i)), F.lit(PRIME - 1)) + 1


def _with_products(turns: DataFrame, bases: tuple[int, ...]) -> DataFrame:
    """Adds the products of each conversation's turns up to and including this one."""
    scaled = turns.withColumns(
        {f"s{i}": _symbol(i) * _power(pow(base, -1, PRIME), F.col("place")) % PRIME for i, base in enumerate(bases)}
    )
    totals = _running_totals(scaled, "conv_id", "place", ["s0", "s1", "s2"])
    products = {f"p{i}": F.col(f"sum_s{i}") % PRIME * _power(base, F.col("place")) % PRIME for i, base in enumerate(bases)}
    return totals.withColumns(products).select("conv_id", "place", "ref0", "ref1", "words", *_PRODUCTS)


def _beginnings(turns: DataFrame, branches: DataFrame, bases: tuple[int, ...]) -> DataFrame:
    """One row for each beginning of each full conversation, the empty one included.

    ``last`` marks the whole conversation.
    """
    stored = checkpointed(_with_products(turns, bases))
    lengths = stored.groupBy("conv_id").agg(F.max("place").alias("own"))
    branches = branches.join(lengths, "conv_id", "left").withColumn("own", F.coalesce("own", F.lit(0)))

    base = stored.withColumnRenamed("conv_id", "base_id")
    heads = branches.join(base, "base_id").where(F.col("place") <= F.col("head"))
    taken = heads.groupBy("conv_id").agg(F.max("place").alias("taken"))
    branches = checkpointed(branches.join(taken, "conv_id", "left").withColumn("taken", F.coalesce("taken", F.lit(0))))
    heads = branches.join(base, "base_id").where(F.col("place") <= F.col("taken"))
    heads = heads.withColumn("last", (F.col("place") == F.col("taken")) & (F.col("own") <= F.col("head"))).withColumn("depth", F.col("place"))

    # what the products of a conversation's own beginnings must be changed by after the branch
    def at(place: str, key: str, prefix: str) -> DataFrame:
        ids = branches.select("conv_id", F.col(key).alias("_source"), F.col(place).alias("_place"))
        there = stored.select(F.col("conv_id").alias("_c"), F.col("place").alias("_p"), *(F.col(p).alias(prefix + p) for p in _PRODUCTS))
        return ids.join(there, (F.col("_source") == F.col("_c")) & (F.col("_place") == F.col("_p"))).select("conv_id", *(prefix + p for p in _PRODUCTS))

    graft = branches.where(F.col("own") > F.col("head")).join(at("taken", "base_id", "b"), "conv_id", "left").join(at("head", "conv_id", "o"), "conv_id", "left")
    graft = graft.select(
        "conv_id", "head", "taken", "own",
        *((F.coalesce(f"b{p}", F.lit(0)) - F.coalesce(f"o{p}", F.lit(0)) + PRIME).alias(f"change_{p}") for p in _PRODUCTS),
    )
    tails = stored.join(graft, "conv_id").where(F.col("place") > F.col("head"))
    since = F.col("place") - F.col("head")
    tails = tails.withColumns(
        {p: (F.col(p) + F.col(f"change_{p}") % PRIME * _power(b, since)) % PRIME for p, b in zip(_PRODUCTS, bases)}
    ).withColumns({"depth": F.col("taken") + since, "last": F.col("place") == F.col("own")})

    zero = F.lit(0).cast("long")
    empty = branches.select(
        "conv_id", zero.alias("depth"), *(zero.alias(c) for c in [*_PRODUCTS, "ref0", "ref1", "words"]),
        ((F.col("taken") == 0) & (F.col("own") <= F.col("head"))).alias("last"),
    )
    columns = ["conv_id", F.col("depth").cast("long").alias("depth"), *_PRODUCTS, "ref0", "ref1", "words", "last"]
    return checkpointed(reduce(DataFrame.unionByName, [empty, heads.select(*columns), tails.select(*columns)]))


def _nodes(beginnings: DataFrame, bases: tuple[int, ...]) -> DataFrame:
    """One row for each node, with the products of its parent; ``equal`` tells whether its turns agree."""
    nodes = beginnings.groupBy(*_NODE).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("words").alias("words"),
        F.min("ref0").alias("ref0"), F.min("ref1").alias("ref1"),
        ((F.min("ref0") == F.max("ref0")) & (F.min("ref1") == F.max("ref1"))).alias("equal"),
    )
    without_last = {
        f"parent_{p}": F.when(F.col("depth") > 0, (F.col(p) - _symbol(i) + PRIME) % PRIME * pow(b, -1, PRIME) % PRIME)
        for i, (p, b) in enumerate(zip(_PRODUCTS, bases))
    }
    return checkpointed(nodes.withColumns(without_last).drop("ref0", "ref1"))


def _digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 of the comma-joined ids of each node; rows come sorted by node, then id."""
    node, digest = None, None
    for batch in batches:
        done = []
        starts = (batch[_NODE] != batch[_NODE].shift()).any(axis=1).to_numpy().nonzero()[0].tolist()
        keys = list(batch[_NODE].itertuples(index=False, name=None))
        ids = batch["conv_id"].astype(str).tolist()
        for start, end in zip(starts, starts[1:] + [len(ids)]):
            joined = ",".join(ids[start:end])
            if keys[start] == node:
                joined = "," + joined
            else:
                if node is not None:
                    done.append((*node, digest.hexdigest()))
                node, digest = keys[start], hashlib.sha256()
            digest.update(joined.encode())
        yield pd.DataFrame(done, columns=[*_NODE, "ends_sha256"])
    if node is not None:
        yield pd.DataFrame([(*node, digest.hexdigest())], columns=[*_NODE, "ends_sha256"])


def conversation_tree(conversations: DataFrame, branches: DataFrame) -> DataFrame:
    """The tree of all beginnings of the conversations listed in ``branches``.

    ``branches`` has a row for each conversation: ``conv_id``, ``base_id`` and ``head``, meaning
    the first ``head`` turns of ``base_id`` (all, if it has fewer) and then its own turns
    after its first ``head``.  Turns are ordered by ``turn``, nulls first, ties by content;
    repeated turns stay.  Null roles and texts are empty, turns without a ``conv_id`` are left out.

    Returns for each node ``conv_id`` (the smallest that starts so), ``depth``, ``parent_conv_id``,
    ``n_convs``, ``n_children``, ``n_leaves``, ``saved_tokens`` (words that needn't be processed
    again if each node of the subtree is processed once) and ``ends_sha256`` (of the sorted ids of
    conversations that end here).  No branches give no rows.
    """
    ids = [F.col(c).cast("long").alias(c) for c in ("conv_id", "base_id", "head")]
    branches, turns = checkpointed(branches.select(*ids)), checkpointed(stored_turns(conversations))
    for bases in BASE_SETS:
        beginnings = _beginnings(turns, branches, bases)
        nodes = _nodes(beginnings, bases)
        if nodes.where("NOT equal").isEmpty():
            break
    else:
        raise RuntimeError("different conversations have equal products under every set of bases")

    parents = [F.col(f"parent_{p}").alias(p) for p in _PRODUCTS]
    children = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), *parents).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, _NODE, "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
    nodes = nodes.withColumns({"saved": (F.col("n_convs") - 1) * F.col("words"), "leaf": (F.col("n_children") == 0).cast("long")})
    nodes = checkpointed(_running_totals(nodes, "conv_id", "depth", ["saved"]))

    booked = nodes.groupBy("conv_id").agg(F.sum("saved").alias("_saved"), F.sum("leaf").alias("_leaves"))
    below = beginnings.join(booked, "conv_id").groupBy(*_NODE).agg(F.sum("_saved").alias("_saved"), F.sum("_leaves").alias("n_leaves"))
    ends = beginnings.where("last").select(*_NODE, "conv_id").repartition(*_NODE).sortWithinPartitions(*_NODE, "conv_id")
    ends = ends.mapInPandas(_digests, "depth long, p0 long, p1 long, p2 long, ends_sha256 string")
    above = nodes.select((F.col("depth") + 1).alias("depth"), *(F.col(p).alias(f"parent_{p}") for p in _PRODUCTS), F.col("conv_id").alias("parent_conv_id"))
    return (
        nodes.join(above, ["depth", *(f"parent_{p}" for p in _PRODUCTS)], "left")
        .join(below, _NODE)
        .join(ends, _NODE, "left")
        .select(
            "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
            (F.col("_saved") - F.col("sum_saved") + F.col("saved")).alias("saved_tokens"),
            F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
        )
    )
