"""Near-duplicate documents by an exact Jaccard join on word n-grams.

Two documents link when their sets of five-word shingles overlap by at least
80 % of their union. The join never compares all pairs:

1. **Order.** Shingles are put in one global order, the most common ones last.
   Of a set, only the first quarter, its *prefix*, is indexed. Whatever the
   order is, two sets that link share at least one shingle in twenty there:
   at most a fifth of either set lies outside the other.
2. **Group.** Documents with the same prefix and set size collapse into one
   group, which is indexed once.
3. **Filter.** Groups that share too few indexed shingles with any other are
   dropped. Two sets meet only in a shingle that both hold early enough: all
   they share lies from their first common shingle on, and must be enough.
4. **Expand and verify.** Members of the remaining groups are compared, first
   by short signatures that bound how much two sets differ, then by their
   whole sets. Comparing with a few leaders per shingle joins large groups of
   copies in linear time; the pairs that could still connect two components
   are then all compared, so no link between components is lost.

The shingle order only decides how much work is done, never the result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from slicewise.llm.batches import long_lists, read_documents, text_slices
from slicewise.llm.components import connected_components
from slicewise.llm.shingles import mix, shingle_sets
from slicewise.sources.store import cut_lineage

WIDTH = 5
PERCENT = 80
#: Shingles counted at once in a task, and the most common ones that are put last in the order (16 bytes each).
COUNT_BLOCK = 4_000_000
COMMON_SHINGLES = 1_000_000
COMMON_FROM = 3
#: Linked sets share one indexed shingle in this many of their size, and one more.
SHARED = 20
#: Leaders that each posting is compared with before all its open pairs are.
LEADERS = 2
#: Length of a set's signature, of which each bit tells whether an odd number of shingles falls on it.
SIGNATURE_BITS = 1024
#: Set sizes within this factor form a class; sets are paired up by the classes that they can link to.
SIZE_STEP = 1.08
#: Hashes of sets that a task remembers, to send copies once.
REMEMBERED = 1_000_000
#: Bits of the filter that tells which sets are needed; its size is fixed, and a crowded one lets more sets through.
FILTER_BITS = 1 << 26


def _count_repeats(width: int):
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def repeats(held: list[np.ndarray]) -> pa.RecordBatch:
            values, counts = np.unique(np.concatenate(held), return_counts=True)
            often = counts > 1
            return pa.RecordBatch.from_arrays(
                [pa.array(values[often].view(np.int64)), pa.array(counts[often].astype(np.int64))], ["token", "n"]
            )

        held, size = [], 0
        for batch in text_slices(batches):
            for own in shingle_sets(batch.column("text"), width):
                held.append(own)
                size += len(own)
            if size > COUNT_BLOCK:
                yield repeats(held)
                held, size = [], 0
        if held:
            yield repeats(held)

    return counted


def common_shingles(docs: DataFrame, width: int = WIDTH) -> np.ndarray:
    """The most common shingles, rarest first: what the global order puts last.

    Counts leave out what a block of documents holds only once or twice, so
    few rows are shuffled. At most ``COMMON_SHINGLES`` values come back.
    """
    rows = (
        docs.select("text")
        .mapInArrow(_count_repeats(width), "token long, n long")
        .groupBy("token")
        .agg(F.sum("n").alias("n"))
        .filter(F.col("n") >= COMMON_FROM)
        .orderBy(F.desc("n"), "token")
        .limit(COMMON_SHINGLES)
        .toArrow()
    )
    return rows.column("token").to_numpy()[::-1].view(np.uint64)


def _set_hash(values: np.ndarray) -> np.uint64:
    return mix(values * np.uint64(3)).sum(dtype=np.uint64)


def _signature(values: np.ndarray) -> np.ndarray:
    """Two sets differ in at least as many shingles as their signatures do in bits."""
    places = (values % np.uint64(SIGNATURE_BITS)).astype(np.int64)
    return np.packbits((np.bincount(places, minlength=SIGNATURE_BITS) & 1).astype(np.uint8)).view(np.int64)


def _least(size, percent: int):
    """The smallest overlap with a set of ``size``, and so the smallest set, that can link to it."""
    return -(-size * percent // 100)


def _index_sets(common, width: int, percent: int):
    """Per document its set size, set hash, signature, group, the prefix that is indexed and how many rare shingles begin it.

    A task gives the prefix of each group once, so copies are combined before the shuffle.
    """

    def indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = common.value
        by_value = np.argsort(last)
        values = last[by_value]
        seen: set[int] = set()
        for batch in text_slices(batches):
            sizes, sets, signatures, groups, prefixes, n_rare = [], [], [], [], [], []
            for own in shingle_sets(batch.column("text"), width):
                n = len(own)
                sizes.append(n)
                sets.append(_set_hash(own))
                signatures.append(_signature(own))
                keep = n - _least(n, percent) + 1 + n // SHARED if n else 0
                head = rare = own[:keep]
                if len(values) and n:
                    at = np.minimum(np.searchsorted(values, own), len(values) - 1)
                    is_common = values[at] == own
                    rare = own[~is_common][:keep]
                    late = own[is_common][np.argsort(by_value[at[is_common]])][: keep - len(rare)]
                    head = np.concatenate([rare, late])
                n_rare.append(len(rare))
                groups.append(_set_hash(head + np.uint64(n)))
                prefixes.append(head[:0] if int(groups[-1]) in seen else head)
                seen.add(int(groups[-1]))
            if len(seen) > REMEMBERED:
                seen.clear()
            lengths = np.fromiter(map(len, prefixes), np.int64, len(prefixes))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(np.array(sizes, np.int64)),
                    pa.array(np.array(sets, np.uint64).view(np.int64)),
                    long_lists(np.concatenate(signatures), np.full(len(sets), SIGNATURE_BITS // 64)),
                    pa.array(np.array(groups, np.uint64).view(np.int64)),
                    long_lists(np.concatenate(prefixes).view(np.int64), lengths),
                    pa.array(np.array(n_rare, np.int64)),
                ],
                ["doc_id", "n_shingles", "set_id", "signature", "group_id", "prefix", "n_rare"],
            )

    return indexed


def _whole_sets(width: int, needed):
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits, seen = needed.value, set()
        for batch in text_slices(batches):
            ids, own = [], []
            for x in shingle_sets(batch.column("text"), width):
                set_id = int(_set_hash(x).view(np.int64))
                place = set_id % FILTER_BITS
                if bits[place // 8] >> place % 8 & 1 and set_id not in seen:
                    seen.add(set_id)
                    ids.append(set_id)
                    own.append(x.tobytes())
            if len(seen) > REMEMBERED:
                seen.clear()
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(own, pa.binary())], ["set_id", "shingles"])

    return sets


def _filter_of(set_ids: DataFrame) -> np.ndarray:
    """A bitmap of fixed size with a bit for each of ``set_ids``."""
    place = F.pmod("set_id", F.lit(FILTER_BITS)) + 1  # Spark counts bits from one
    parts = set_ids.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")
    )
    bits = np.zeros(FILTER_BITS // 8, np.uint8)
    for part, data in parts.collect():
        bits[(part - 1) * len(data) : part * len(data)] = np.frombuffer(data, np.uint8)
    return bits


def _linked(percent: int):
    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = batch.column("left"), batch.column("right")
            keep = np.zeros(batch.num_rows, bool)
            for i in range(batch.num_rows):
                x, y = np.frombuffer(left[i].as_buffer(), np.uint64), np.frombuffer(right[i].as_buffer(), np.uint64)
                if min(len(x), len(y)) * 100 < percent * max(len(x), len(y)):
                    continue
                both = np.sort(np.concatenate([x, y]), kind="stable")
                shared = int((both[1:] == both[:-1]).sum())
                keep[i] = 100 * shared >= percent * (len(x) + len(y) - shared)
            yield batch.select(["a", "b"]).filter(pa.array(keep))

    return linked


def _similar(pairs: DataFrame, signatures: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) whose signatures differ no more than those of linked sets can."""
    side = lambda name: signatures.select(
        F.col("set_id").alias(name), F.col("size").alias(f"size_{name}"), F.col("signature").alias(f"signature_{name}")
    )
    bits = F.zip_with("signature_a", "signature_b", lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    differ = F.aggregate(bits, F.lit(0), lambda total, x: total + x)
    close = differ * (100 + percent) <= (F.col("size_a") + F.col("size_b")) * (100 - percent)
    return pairs.join(side("a"), "a").join(side("b"), "b").filter(close).select("a", "b")


def _verify(pairs: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """The ``pairs`` whose whole sets overlap enough; only sets that occur in a pair are moved."""
    pairs = cut_lineage(pairs)
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    needed = docs.sparkSession.sparkContext.broadcast(_filter_of(wanted))
    sets = docs.select("text").mapInArrow(_whole_sets(width, needed), "set_id long, shingles binary")
    sets = cut_lineage(sets.join(wanted, "set_id", "left_semi").dropDuplicates(["set_id"]))
    left = sets.select(F.col("set_id").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("set_id").alias("b"), F.col("shingles").alias("right"))
    both = pairs.join(left, "a").join(right, "b").select("a", "b", "left", "right")
    return cut_lineage(both.mapInArrow(_linked(percent), "a long, b long"))


def _largest_partner(size, at, percent: int):
    """The largest set that can link to one of ``size`` if the first shingle they share is its ``at``-th (from 0)."""
    return F.floor((size - at) * (100 + percent) / percent) - size


def _may_link(percent: int):
    """Whether sets a and b, which meet in a shingle, can link if it is the first that they share."""
    return (F.col("size_b") <= _largest_partner(F.col("size_a"), F.col("at_a"), percent)) & (
        F.col("size_a") <= _largest_partner(F.col("size_b"), F.col("at_b"), percent)
    )


def _shared_postings(index: DataFrame) -> DataFrame:
    """The rows of ``index`` whose shingle several groups hold: ``group_id, at, token``.

    Most rows are of rare shingles. Each of these has few groups, so one pass
    over them by shingle does. Any number of groups may hold a common one, so
    its smallest and largest group are combined before the shuffle; there are
    at most ``COMMON_SHINGLES`` of them.
    """
    low_high = F.min("group_id"), F.max("group_id")
    of_token = Window.partitionBy("token")
    rare = index.filter("at < n_rare").withColumns({"low": low_high[0].over(of_token), "high": low_high[1].over(of_token)})
    common = index.filter("at >= n_rare")
    several = common.groupBy("token").agg(low_high[0].alias("low"), low_high[1].alias("high")).filter("low != high")
    columns = ["group_id", "at", "token"]
    return rare.filter("low != high").select(columns).union(common.join(several, "token", "left_semi").select(columns))


def _leader_pairs(postings: DataFrame, percent: int) -> DataFrame:
    """Every member of a posting with each of its leaders.

    The first leader is the member that shares most of its indexed shingles:
    an original is closer to its altered copies than these are to each other.
    The others are chosen by a hash, so that postings of one group agree.
    """
    member = F.struct("set_id", "size", "at")
    leaders = [
        F.max(F.struct((F.lit(0) if turn else F.col("met")).cast("long").alias("met"), F.xxhash64("set_id", F.lit(turn)).alias("rank"), member.alias("of")))
        for turn in range(LEADERS)
    ]
    chosen = postings.groupBy("token").agg(F.array(*leaders).alias("leaders")).select("token", F.explode("leaders.of").alias("leader"))
    pairs = postings.join(chosen, "token").select(
        F.col("set_id").alias("a"), F.col("size").alias("size_a"), F.col("at").alias("at_a"),
        F.col("leader.set_id").alias("b"), F.col("leader.size").alias("size_b"), F.col("leader.at").alias("at_b"),
    )
    return pairs.filter((F.col("a") != F.col("b")) & _may_link(percent)).select("a", "b").distinct()


def _remaining_pairs(postings: DataFrame, percent: int) -> DataFrame:
    """Every pair that can link, meets in a posting and lies in two components.

    Each side of the join is keyed by its own size class and those it can link
    to, so sets that are alike but hold the shingle too late never meet. One
    side holds only members outside the posting's first component.
    """
    size_class = lambda size: F.floor(F.log(size) / math.log(SIZE_STEP))
    first = postings.groupBy("token").agg(F.min("component").alias("main"), F.max("component").alias("last"))
    most = _largest_partner(F.col("size"), F.col("at"), percent)
    least = F.ceil(F.col("size") * percent / 100)
    open_postings = (
        postings.join(first.filter("main != last"), "token")
        .filter(most >= least)
        .withColumns({"own": size_class(F.col("size")), "partner": F.explode(F.sequence(size_class(least), size_class(most)))})
    )
    odd = open_postings.filter("component != main").select(
        "token", F.col("own").alias("class_a"), F.col("partner").alias("class_b"),
        F.col("set_id").alias("a"), F.col("size").alias("size_a"), F.col("at").alias("at_a"), F.col("component").alias("component_a"),
    )
    other = open_postings.select(
        "token", F.col("partner").alias("class_a"), F.col("own").alias("class_b"), "main",
        F.col("set_id").alias("b"), F.col("size").alias("size_b"), F.col("at").alias("at_b"), F.col("component").alias("component_b"),
    )
    meet = odd.join(other, ["token", "class_a", "class_b"]).filter(
        (F.col("component_a") != F.col("component_b"))
        & ((F.col("component_b") == F.col("main")) | (F.col("a") < F.col("b")))
        & _may_link(percent)
    )
    return meet.select("a", "b").distinct()


def near_duplicates(docs: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """Group the rows of ``docs`` (``doc_id``, ``text``) by chains of near-duplicate links.

    Returns one row per input row: ``doc_id``, ``n_shingles`` (size of its
    set), ``set_id`` (equal for equal sets), ``component_id`` (the smallest
    doc_id that links reach, itself included). A null text, or one without
    words, has an empty set and stands alone. Rows with a null doc_id take
    part and get the smallest non-null id of their component, else null.
    Other columns of ``docs`` are not read.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")
    common = spark.sparkContext.broadcast(common_shingles(docs, width))
    schema = "doc_id long, n_shingles long, set_id long, signature array<long>, group_id long, prefix array<long>, n_rare long"
    indexed = cut_lineage(
        docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_index_sets(common, width, percent), schema)
    )
    full = indexed.filter("n_shingles > 0")

    shared = _shared_postings(full.select("group_id", "n_rare", F.posexplode("prefix").alias("at", "token"))).distinct()
    sets_of = cut_lineage(full.groupBy("set_id", "group_id").agg(F.first("n_shingles").alias("size"), F.first("signature").alias("signature")))
    meeting = shared.withColumn("met", F.count("*").over(Window.partitionBy("group_id"))).join(sets_of.drop("signature"), "group_id")
    smallest = F.ceil(F.col("size") * percent / 100)
    alike = sets_of.drop("signature").withColumn("sets", F.count("*").over(Window.partitionBy("group_id"))).filter("sets > 1")
    # Sets that share enough also share one of the rarer shingles, which are fewer to pair up in.
    postings = cut_lineage(
        meeting.filter((F.col("met") >= 1 + F.floor(smallest / SHARED)) & (F.col("at") <= F.col("size") - smallest))
        .select("token", "set_id", "size", "at", "met")
        .union(alike.select(F.col("group_id").alias("token"), "set_id", "size", F.lit(0), "sets"))
    )

    links = _verify(_similar(_leader_pairs(postings, percent), sets_of, percent), docs, width, percent)
    parts = cut_lineage(connected_components(links))
    joined = postings.join(parts, postings.set_id == parts.node, "left").withColumn("component", F.coalesce("component", "set_id"))
    others = _verify(_similar(_remaining_pairs(joined, percent), sets_of, percent), docs, width, percent)
    # The components found so far stand for their links: one edge per node, which takes fewer rounds.
    parts = cut_lineage(connected_components(others.union(parts.select("node", "component"))))
    labelled = indexed.join(parts, indexed.set_id == parts.node, "left").select(
        "doc_id", "n_shingles", "set_id", F.coalesce("component", "set_id").alias("component")
    )
    smallest = labelled.filter("n_shingles > 0").groupBy("component").agg(F.min("doc_id").alias("first_id"))
    return labelled.join(smallest, "component", "left").select(
        "doc_id", "n_shingles", "set_id",
        F.when(F.col("n_shingles") > 0, F.col("first_id")).otherwise(F.col("doc_id")).alias("component_id"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table: ``doc_id, n_shingles, component_id``."""
    return near_duplicates(read_documents(spark, data_dir)).select("doc_id", "n_shingles", "component_id")
