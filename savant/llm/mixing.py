"""An order of documents in which every source keeps its target share throughout.

Each source's documents are cut into blocks.  With a target share w, its j-th block is
released at time (j - 1) / w and due at j / w, counted in blocks of the whole mixture.
Always taking the released block that is due first keeps every source within one block of
its exact share at every point.  One pass over the blocks, not the documents, makes this
schedule; the documents then look up their places.

Documents are only touched by SQL functions, which run in the JVM.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from fractions import Fraction
from heapq import heapify, heappop, heappush
from itertools import islice
from math import lcm

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from savant.llm.common import checkpointed
from savant.session import new_work_dir

#: Sources without a weight share one block in so many.
PERIOD = 1000
#: Blocks of the schedule that are held in memory before they are written.
WRITTEN_TOGETHER = 1_000_000
#: Documents of one source that are numbered together, however large the source is.
BUCKET = 256


def source_parts(documents: DataFrame, weights: dict[str, float] | None = None, period: int = PERIOD) -> DataFrame:
    """``source, documents, parts``: each source's size and its exact weight.

    Without ``weights`` a source weighs the square root of its number of documents, which
    lifts small sources.  The sources that ``weights`` leaves out together weigh one
    ``period``-th of the others.
    """
    sizes = documents.groupBy("source").agg(F.count(F.lit(1)).alias("documents"))
    if weights is None:
        return sizes.withColumn("parts", F.sqrt("documents"))
    known = [x for name, value in weights.items() for x in (F.lit(name), F.lit(float(value)))]
    weight = F.create_map(*known)[F.col("source")] if known else F.lit(None).cast("double")
    sizes = sizes.withColumn("weight", F.when(weight > 0, weight))
    total = sizes.agg(F.sum("weight").alias("total"), F.count_if(F.col("weight").isNull()).alias("others"))
    parts = F.coalesce("weight", F.col("total") / period / F.col("others"), F.lit(1.0))
    return sizes.join(F.broadcast(total)).select("source", "documents", parts.alias("parts"))


def schedule(blocks: list[int], weights: list[float]) -> Iterator[tuple[int, int, int]]:
    """``source, turn, slot`` of every block, in order of the slots.

    Weights count exactly as written, so no rounding adds up.  When a source runs out its
    slots go to blocks that are released already, or stay empty.
    """
    exact = [Fraction(repr(weight)) for weight in weights]
    unit = lcm(*(weight.denominator for weight in exact))
    shares = [int(weight * unit) for weight in exact]
    total, turns, slot = sum(shares), [0] * len(shares), 0
    ready = [(-(-total // share), i) for i, share in enumerate(shares)]
    heapify(ready)
    waiting: list[tuple[int, int, int]] = []
    while ready or waiting:
        if not ready:
            slot = max(slot, waiting[0][0])
        while waiting and waiting[0][0] <= slot:
            heappush(ready, heappop(waiting)[1:])
        _, i = heappop(ready)
        yield i, turns[i], slot
        slot += 1
        turns[i] = turn = turns[i] + 1
        if turn < blocks[i]:
            heappush(waiting, (turn * total // shares[i], -(-(turn + 1) * total // shares[i]), i))


def _stored_schedule(spark: SparkSession, blocks: list[int], weights: list[float]) -> DataFrame:
    """The schedule as a table ``_source, _block, _slot``, written piece by piece."""
    path = f"{new_work_dir(spark, 'mixture')}/schedule"
    kinds = pa.schema([("_source", pa.int32()), ("_block", pa.int64()), ("_slot", pa.int64())])
    turns = schedule(blocks, weights)
    while True:
        columns = [array("q") for _ in kinds]
        for row in islice(turns, WRITTEN_TOGETHER):
            for column, value in zip(columns, row):
                column.append(value)
        piece = pa.table([pa.array(np.frombuffer(c, np.int64)).cast(k.type) for c, k in zip(columns, kinds)], kinds)
        spark.createDataFrame(piece).write.mode("append").parquet(path)
        if len(piece) < WRITTEN_TOGETHER:
            return spark.read.parquet(path)


def mix_sources(documents: DataFrame, weights: dict[str, float] | None = None, block: int = 16, period: int = PERIOD) -> DataFrame:
    """``documents`` with ``mix_slot`` and ``mix_place``; reading in that order gives the mixture.

    ``mix_slot`` numbers blocks over the whole mixture from 0 and ``mix_place`` the ``block``
    documents within one.  Within a source the order is random but fixed by content.  When a
    source runs out the others keep their proportions, and slots may stay empty.  Every row
    stays; rows without a source are mixed as a source of their own.  Columns with the new
    names are replaced.
    """
    documents = documents.drop("mix_slot", "mix_place")
    spark = documents.sparkSession
    parts = source_parts(documents, weights, period).orderBy("source").toArrow()
    sizes = parts["documents"].to_pylist()
    slots = _stored_schedule(spark, [-(-n // block) for n in sizes], parts["parts"].to_pylist())
    numbers = pa.table({"_name": parts["source"], "_source": pa.array(range(len(sizes)), pa.int32()), "_buckets": pa.array([-(-n // BUCKET) for n in sizes], pa.int64())})
    key = F.xxhash64("_doc.doc_id", "_doc.text")
    bucket = F.pmod(F.shiftrightunsigned(key, 16), F.col("_buckets"))
    sources = F.broadcast(spark.createDataFrame(numbers))
    packed = documents.select(F.struct("*").alias("_doc"))  # columns of any name stay apart from those below
    dealt = packed.join(sources, F.col("_doc.source").eqNullSafe(F.col("_name"))).withColumn("_key", key).withColumn("_bucket", bucket)
    before = checkpointed(_running_total(dealt.groupBy("_source", "_bucket").agg(F.count(F.lit(1)).alias("_n"))).select("_source", "_bucket", "_n", "_before"))
    first, last = F.floor(F.col("_before") / block), F.floor((F.col("_before") + F.col("_n") - 1) / block)
    places = (
        before.withColumn("_block", F.explode(F.sequence(first, last)))
        .join(slots, ["_source", "_block"])
        .groupBy("_source", "_bucket")
        .agg(F.first("_before").alias("_before"), F.array_sort(F.collect_list("_slot")).alias("_slots"))
    )
    order = Window.partitionBy("_source", "_bucket").orderBy("_key", "_doc.doc_id")
    placed = (
        dealt.withColumn("_row", F.row_number().over(order))
        .join(places, ["_source", "_bucket"])
        .withColumn("_number", F.col("_before") + F.col("_row") - 1)
    )
    return placed.select(
        "_doc.*",
        F.col("_slots")[(F.floor(F.col("_number") / block) - first).cast("int")].alias("mix_slot"),
        (F.col("_number") % block).cast("int").alias("mix_place"),
    )


def _running_total(sizes: DataFrame) -> DataFrame:
    """Adds ``_before``, the rows in earlier buckets of a source, summed in two levels.

    A large source has many buckets; they are summed in groups of a thousand, so no task
    sorts all of them.
    """
    sizes = sizes.withColumn("_group", F.floor(F.col("_bucket") / 1000))
    groups = sizes.groupBy("_source", "_group").agg(F.sum("_n").alias("_n"))
    earlier = lambda *keys: Window.partitionBy(*keys[:-1]).orderBy(keys[-1]).rowsBetween(Window.unboundedPreceding, -1)
    groups = groups.select(
        F.col("_source").alias("_gs"), F.col("_group").alias("_gg"), F.coalesce(F.sum("_n").over(earlier("_source", "_group")), F.lit(0)).alias("_base")
    )
    own = F.coalesce(F.sum("_n").over(earlier("_source", "_group", "_bucket")), F.lit(0))
    return sizes.withColumn("_own", own).join(groups, F.col("_source").eqNullSafe(F.col("_gs")) & (F.col("_group") == F.col("_gg"))).withColumn("_before", F.col("_own") + F.col("_base"))
