"""Mixing sources to target weights by weighted fair queueing.

Every source is a queue of shuffled documents. A document's *virtual finish
time* is the number of words its source has queued up to and including it,
divided by the source's target. Merging all queues in finish order serves each
source in proportion to its target at every point of the mix, and cutting the
merged order at the total budget leaves each source near its target.

Running totals are built in two levels, a total per slice of the order and a
sum inside each slice, so a source that holds most documents is still spread
over many tasks. Only built-in Spark functions are used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from slicewise.llm.batches import read_documents
from slicewise.sources.store import cut_lineage

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST_COPIES = 2
#: Each order is cut into 2**14 slices; one slice is sorted in one task.
SLICE_BITS = 14


def _running_total(df: DataFrame, keys: list[str], slice_of: Column, order: Sequence[str], value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` up to and including each row in ``order`` within ``keys``.

    ``slice_of`` must not decrease along ``order``; it is kept as ``<name>_slice``.
    """
    at = f"{name}_slice"
    sliced = df.withColumn(at, slice_of)
    before = Window.partitionBy(*keys).orderBy(at).rowsBetween(Window.unboundedPreceding, -1)
    totals = sliced.groupBy(*keys, at).agg(F.sum(value).alias("_total"))
    offsets = totals.select(*keys, at, F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_before"))
    inside = Window.partitionBy(*keys, at).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    summed = sliced.withColumn("_inside", F.sum(value).over(inside))
    match = [summed[c].eqNullSafe(offsets[c]) for c in (*keys, at)]
    joined = summed.join(offsets, match).select(*[summed[c] for c in summed.columns], "_before")
    return joined.withColumn(name, F.col("_before") + F.col("_inside")).drop("_before", "_inside")


def source_targets(sizes: DataFrame, weights: Sequence[int], share: float, most: int) -> DataFrame:
    """Words to take per source: ``source, source_size, target``.

    ``sizes`` has one row per source. Sources in code point order, null last,
    weigh ``weights`` in turn and share ``share`` times all words. No target
    exceeds ``most`` times its source; what a source can't supply is shared by
    the others, again by weight. Sources fill up in the order of their supply
    per weight, so one sorted pass finds who is full.
    """
    everything = Window.partitionBy()
    named = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(named) - 1) % len(weights) + 1
    full = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn)).withColumn(
        "supply", (most * F.col("source_size")).cast("double")
    )
    filling = Window.orderBy(F.col("supply") / F.col("weight"), F.col("source").asc_nulls_last())
    taken = F.coalesce(F.sum("supply").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    level = (share * F.sum("source_size").over(everything) - taken) / open_weight
    levels = full.withColumn("level", level).withColumn("is_open", F.col("supply") / F.col("weight") > F.col("level"))
    final = F.min(F.when(F.col("is_open"), F.struct(F.col("supply") / F.col("weight"), "level"))).over(everything)["level"]
    return levels.withColumn("final", final).select(
        "source", "source_size", F.coalesce(F.least("supply", F.col("weight") * F.col("final")), "supply").alias("target")
    )


def _numbered(docs: DataFrame) -> DataFrame:
    """Add the place in the shuffle, and a number that tells exactly repeated rows apart."""
    shuffled = docs.withColumn("_place", F.xxhash64("doc_id", "text"))
    return shuffled.withColumn("_repeat", F.row_number().over(Window.partitionBy("doc_id", "_place").orderBy("source")))


def plan_mix(
    docs: DataFrame, weights: Sequence[int] = WEIGHTS, share: float = SHARE, most: int = MOST_COPIES
) -> DataFrame:
    """Decide how often each row of ``docs`` (``doc_id``, ``text``, ``source``) enters the mix.

    Returns one row per input row: ``doc_id, source, size`` (words),
    ``source_size, target`` (of its source), ``copies`` (0 to ``most``),
    ``taken`` (words with repeats) and ``first_turn`` (finish time of the first
    copy), plus ``_place`` and ``_repeat``, which identify the row. A null or
    empty text has no words and is never taken. Null sources form one source.
    The order depends on ids and texts alone, so reruns agree; equal rows are
    interchangeable. Other columns of ``docs`` are not read.
    """
    words = F.coalesce(F.regexp_count("text", F.lit("[^ \\t-\\r]+")), F.lit(0)).cast("long")
    sized = cut_lineage(
        _numbered(docs.select("doc_id", "source", "text").withColumn("size", words)).select(
            "doc_id", "source", "size", "_place", "_repeat"
        )
    )
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most)
    known = sized.join(
        targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))
    ).drop("_source")
    row = ["_place", "doc_id", "_repeat"]
    queued = _running_total(
        known.filter("size > 0"), ["source"], F.shiftright("_place", 64 - SLICE_BITS), row, "size", "queued"
    )
    turns = queued.select("*", F.explode(F.sequence(F.lit(0), F.lit(most - 1))).alias("copy")).withColumn(
        "finish", (F.col("queued") + F.col("copy") * F.col("source_size")) / F.col("target")
    )
    part = F.floor((1 << SLICE_BITS) * F.col("finish") / (1 + F.col("finish")))
    merged = _running_total(turns, [], part, ["finish", *row, "copy"], "size", "served")
    turn = F.when(F.col("served") <= targets.agg(F.sum("target")).scalar(), F.col("finish"))
    same = ["doc_id", "source", "size", "source_size", "target", "_place", "_repeat"]
    served = merged.withColumn("turn", turn).groupBy(*same).agg(
        F.count("turn").alias("copies"), F.min("turn").alias("first_turn")
    )
    wordless = known.filter("size = 0").select(*same, F.lit(0).alias("copies"), F.lit(None).cast("double").alias("first_turn"))
    return served.union(wordless).withColumn("taken", F.col("size") * F.col("copies"))


def take_mix(docs: DataFrame, weights: Sequence[int] = WEIGHTS, share: float = SHARE, most: int = MOST_COPIES) -> DataFrame:
    """The mix itself: the rows of ``docs`` that :func:`plan_mix` takes, each as often as it says.

    All columns of ``docs`` are kept (names that start with ``_`` are reserved).
    """
    plan = plan_mix(docs, weights, share, most).filter("copies > 0").select(
        F.col("doc_id").alias("_id"), F.col("_place").alias("_at"), F.col("_repeat").alias("_row"), F.col("copies").alias("_copies")
    )
    rows = _numbered(docs)
    match = rows["doc_id"].eqNullSafe(plan["_id"]) & (rows["_place"] == plan["_at"]) & (rows["_repeat"] == plan["_row"])
    return rows.join(plan, match).withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(*docs.columns)


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document of the whole ``documents`` table the mix takes."""
    return plan_mix(read_documents(spark, data_dir)).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies", "first_turn"
    )
