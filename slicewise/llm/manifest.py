"""A hash tree over a dataset, by which any copy of a document can be checked.

Every document is a leaf, every source a tree, and the trees' roots are the
leaves of one more tree with the dataset's root on top. A document then needs
only the few hashes next to its way up (its siblings) to be checked against
the root.

Where a leaf belongs is found without sorting the documents: each source keeps
a bitmap of its ids in pieces of 64, empty ones left out, and a directory of
how many ids come before each piece. Nodes next to each other are then
gathered into short arrays that are hashed several levels at a time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slicewise.sources.store import cut_lineage

#: Nodes that make one node of the next level.
FAN_OUT = 3
#: Levels that are hashed within one array, which so holds up to 729 nodes.
LEVELS = 6
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
#: Directory entries below one entry of the next directory: at most 2 to this power.
DIRECTORY_BITS = 20
#: The bitmap piece of rows without an id, before all others.
NO_ID = -(1 << 58)


def digest(*parts: Column) -> Column:
    """SHA-256 of the joined parts, as lowercase hex."""
    return F.sha2(F.concat(*parts), 256)


def leaf_hashes(docs: DataFrame, columns: tuple[str, ...] = COLUMNS) -> DataFrame:
    """``doc_id, source, leaf`` of every row: the hash of its columns, each written as length and value, or ``-`` if null."""
    written = [F.col(c).cast("string") for c in columns]
    leaf = digest(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in written])
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "source", leaf.alias("leaf"))


def _shifted(value: int, by: Column) -> Column:
    return F.call_function("shiftleft", F.lit(value).cast("long"), by.cast("int"))


def place_leaves(leaves: DataFrame) -> DataFrame:
    """``leaves`` (unique ``tree``, ``doc_id``) with ``place``, from 0 by ascending id, and ``size``, the tree's leaves."""
    keyed = leaves.withColumn("piece", F.coalesce(F.shiftright("doc_id", 6), F.lit(NO_ID))).withColumn(
        "bit", F.coalesce(F.col("doc_id").bitwiseAND(63), F.lit(0))
    )
    bitmap = keyed.groupBy("tree", "piece").agg(F.bit_or(_shifted(1, F.col("bit"))).alias("bits"))
    counts = [bitmap.select("tree", "piece", F.bit_count("bits").cast("long").alias("n"))]
    for _ in range(2):
        up = F.shiftright("piece", DIRECTORY_BITS).alias("piece")
        counts.append(counts[-1].groupBy("tree", up).agg(F.sum("n").alias("n")))
    every = Window.partitionBy("tree")
    before = lambda w: F.coalesce(F.sum("n").over(w.orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    directory = counts.pop().select("tree", "piece", before(every).alias("before"), F.sum("n").over(every).alias("size"))
    while counts:
        entries = counts.pop().withColumn("above", F.shiftright("piece", DIRECTORY_BITS))
        entries = entries.select("tree", "piece", "above", before(Window.partitionBy("tree", "above")).alias("within"))
        directory = entries.join(directory.withColumnRenamed("piece", "above"), ["tree", "above"]).select(
            "tree", "piece", (F.col("before") + F.col("within")).alias("before"), "size"
        )
    lower = F.col("bits").bitwiseAND(F.bitwise_not(_shifted(-1, F.col("bit"))))
    ranked = keyed.join(bitmap.join(directory, ["tree", "piece"]), ["tree", "piece"])
    return ranked.withColumn("place", F.col("before") + F.bit_count(lower)).drop("piece", "bit", "bits", "before")


def _steps(depth: Column) -> Column:
    return F.slice(F.array(*map(F.lit, range(LEVELS))), F.lit(1), depth)


def _next_level(nodes: Column) -> Column:
    starts = F.sequence(F.lit(1), F.size(nodes), F.lit(FAN_OUT))
    return F.transform(starts, lambda at: digest(F.array_join(F.slice(nodes, at, F.lit(FAN_OUT)), "")))


def _siblings(levels: Column, at: Column, depth: Column) -> Column:
    """What stands before and after a node's way up, level by level; ``at`` is its place in the lowest one."""

    def beside(step: Column) -> Column:
        width = F.element_at(F.array(*[F.lit(FAN_OUT**k) for k in range(LEVELS)]), step + 1)
        own = F.floor(at / width).cast("int")
        nth = own % FAN_OUT
        nodes = F.element_at(levels, step + 1)
        return F.struct(
            F.array_join(F.slice(nodes, own - nth + 1, nth), "").alias("before"),
            F.array_join(F.slice(nodes, own + 2, FAN_OUT - 1 - nth), "").alias("after"),
        )

    return F.transform(_steps(depth), beside)


def _climb(nodes: DataFrame, carried: list[str]) -> tuple[list[DataFrame], DataFrame]:
    """Hash trees of placed ``nodes`` (``tree, place, size, node``) bottom up.

    Returns the arrays of each round with all their levels, and ``tree, node``
    of the roots. ``carried`` columns stay with the lowest nodes.
    """
    largest = nodes.select("tree", "size").agg(F.max("size")).first()[0] or 0
    height = sum(F.when(F.col("size") > FAN_OUT**k, 1).otherwise(0) for k in range(40))
    nodes = nodes.withColumn("height", height)
    rounds, span = [], FAN_OUT**LEVELS
    while True:
        slots = F.array_sort(F.collect_list(F.struct("place", "node", *carried)))
        rows = nodes.groupBy("tree", F.floor(F.col("place") / span).alias("row"), "height").agg(slots.alias("slots"))
        rows = rows.withColumn("depth", F.least("height", F.lit(LEVELS)))
        levels = F.aggregate(
            _steps(F.col("depth")),
            F.array(F.transform("slots", lambda s: s["node"])),
            lambda done, _: F.concat(done, F.array(_next_level(F.element_at(done, -1)))),
        )
        rounds.append(cut_lineage(rows.withColumn("levels", levels)))
        top = F.element_at(F.element_at("levels", -1), 1)
        nodes = rounds[-1].select("tree", F.col("row").alias("place"), top.alias("node"), (F.col("height") - F.col("depth")).alias("height"))
        carried, largest = [], -(-largest // span)
        if largest <= 1:
            return rounds, nodes.select("tree", "node")


def _descend(rounds: list[DataFrame], roots: DataFrame) -> DataFrame:
    """The lowest nodes with ``siblings`` up to and beyond their tree's root.

    ``roots`` has ``tree``, the root's own ``siblings`` and columns to hand down.
    """
    above = roots.withColumn("row", F.lit(0).cast("long"))
    for rows in reversed(rounds):
        kept = [c for c in above.columns if c not in ("tree", "row", "siblings", "node")]
        children = F.transform(
            "slots", lambda s, at: F.struct(s.alias("slot"), _siblings(F.col("levels"), at, F.col("depth")).alias("own"))
        )
        found = rows.join(above, ["tree", "row"]).select("tree", "siblings", *kept, F.explode(children).alias("child"))
        above = found.select(
            "tree", "child.slot.*", F.concat("child.own", "siblings").alias("siblings"), *kept
        ).withColumnRenamed("place", "row")
    return above


def _ordered_trees(roots: DataFrame) -> DataFrame:
    """One tree over all ``roots`` by ascending name: ``tree`` (one for all), ``place, size, node, name``.

    Names are sorted over tasks; only the number of names per task is summed in one.
    """
    named = cut_lineage(roots.repartitionByRange("tree").select(F.col("tree").alias("name"), "node", F.spark_partition_id().alias("part")))
    parts = named.groupBy("part").agg(F.count(F.lit(1)).alias("n"))
    every = Window.orderBy("part")
    offsets = parts.select(
        "part",
        F.coalesce(F.sum("n").over(every.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("offset"),
        F.sum("n").over(every.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("size"),
    )
    nth = F.row_number().over(Window.partitionBy("part").orderBy("name")) - 1
    return named.withColumn("nth", nth).join(offsets, "part").select(
        F.lit(0).alias("tree"), (F.col("offset") + F.col("nth")).alias("place"), "size", "node", "name"
    )


def build_manifest(leaves: DataFrame) -> DataFrame:
    """The hash tree over ``leaves`` (``doc_id, source, leaf``) with what is needed to check each of them.

    Returns ``doc_id, source, leaf, subroot`` (of its source), ``root, siblings``
    (arrays of what stands ``before`` and ``after`` it at each level) and any
    other columns of ``leaves``. In a source, leaves are ordered by id, null
    first; sources by the bytes of their names, null first. An id must occur
    once per source. No leaves give no rows.
    """
    others = [c for c in leaves.columns if c not in ("doc_id", "source", "leaf")]
    # Null sorts before every name.
    named = leaves.select(
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("tree"),
        "doc_id",
        F.col("leaf").alias("node"),
        F.struct(F.lit(0), *others).alias("others"),
    )
    rounds, subroots = _climb(place_leaves(named), ["doc_id", "others"])
    upper, root = _climb(_ordered_trees(subroots), ["name"])
    none = F.array().cast("array<struct<before:string,after:string>>")
    trees = _descend(upper, root.select("tree", F.col("node").alias("root"), none.alias("siblings")))
    trees = trees.select(F.col("name").alias("tree"), F.col("node").alias("subroot"), "root", "siblings")
    source = F.when(F.col("tree") != "", F.substring("tree", 2, 1 << 30)).alias("source")
    placed = _descend(rounds, trees)
    return placed.select(
        "doc_id", source, F.col("node").alias("leaf"), "subroot", "root", "siblings", *[F.col("others")[c].alias(c) for c in others]
    )


def fold(leaf: Column, siblings: Column) -> Column:
    """The root that ``leaf`` leads to with ``siblings``."""
    return F.aggregate(siblings, leaf, lambda node, beside: digest(beside["before"], node, beside["after"]))


def check_copy(docs: DataFrame, copy: DataFrame) -> DataFrame:
    """The manifest of ``docs``, and whether ``copy`` holds each document unchanged.

    Adds ``folded_root``, computed from the copy's row and the original's
    siblings, and ``verified``, whether that is the root; a row missing from the
    copy has null and false. Rows that only the copy holds are left out. Rows
    with the same source and id (or without one) form one leaf, the hash of
    their sorted hashes. Other columns than :data:`COLUMNS` don't count.
    """
    both = leaf_hashes(docs).withColumn("own", F.lit(True)).union(leaf_hashes(copy).withColumn("own", F.lit(False)))

    def joined(rows: Column) -> Column:
        hashes = F.array_sort(F.collect_list(F.when(rows, F.col("leaf"))))
        return F.when(F.size(hashes) > 1, digest(F.array_join(hashes, ""))).otherwise(F.get(hashes, 0))

    leaves = both.groupBy("source", "doc_id").agg(joined(F.col("own")).alias("leaf"), joined(~F.col("own")).alias("copied"))
    # Several steps read the leaves; the texts are hashed once.
    manifest = build_manifest(cut_lineage(leaves.filter(F.col("leaf").isNotNull())))
    checked = manifest.withColumn("folded_root", fold(F.col("copied"), F.col("siblings"))).drop("copied")
    return checked.withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)))


def proof_hash(siblings: Column) -> Column:
    """One hash of all ``siblings``, from the lowest level up."""
    return digest(F.array_join(F.transform(siblings, lambda beside: F.concat(beside["before"], beside["after"])), ""))
