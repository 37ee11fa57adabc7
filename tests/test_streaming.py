"""Streaming jobs: after any number of restarts the final tables equal the batch results."""

from __future__ import annotations

import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

from oracle import assert_same
from slicewise.operators import cleaning, loyalty
from slicewise.sources.tables import RawTables, read_raw_stream
from slicewise.sources.store import read_current
from slicewise.streaming import jobs as streams


def bag(df):
    return Counter(tuple(r) for r in df.collect())


class PartSource:
    """A folder that receives a raw table as numbered part files, a few at a time."""

    def __init__(self, root: str, data_dir: str, name: str, parts: int = 4):
        self.folder = os.path.join(root, "source")
        self.name = name
        self.table_dir = os.path.join(self.folder, f"{name}.parquet")
        os.makedirs(self.table_dir)
        table = pq.read_table(os.path.join(data_dir, f"{name}.parquet"))
        size = -(-table.num_rows // parts)
        self.slices = [table.slice(i * size, size) for i in range(parts)]
        self.sent = 0

    def send(self, count: int) -> None:
        for _ in range(count):
            pq.write_table(self.slices[self.sent], os.path.join(self.table_dir, f"part-{self.sent:03d}.parquet"))
            self.sent += 1

    def stream(self, spark):
        return read_raw_stream(spark, self.folder, self.name, max_files_per_trigger=1)


def run_in_stages(spark, source: PartSource, start):
    """Send half the parts, run; send the rest, run again (a restart); run once more with nothing new."""
    source.send(2)
    streams.run_to_end(*start(source.stream(spark)))
    source.send(len(source.slices) - 2)
    streams.run_to_end(*start(source.stream(spark)))
    streams.run_to_end(*start(source.stream(spark)))


def test_clean_order_lines_stream(spark, odd_dir, scratch_dir):
    source = PartSource(scratch_dir, odd_dir, "customer_orders")
    table, ckpt = os.path.join(scratch_dir, "table"), os.path.join(scratch_dir, "ckpt")
    run_in_stages(spark, source, lambda s: [streams.stream_clean_order_lines(s, table, ckpt)])
    expected = cleaning.clean_order_lines(RawTables(spark, odd_dir).customer_orders)
    assert bag(spark.read.parquet(table)) == bag(expected)


def test_clean_deliveries_stream(spark, odd_dir, scratch_dir):
    source = PartSource(scratch_dir, odd_dir, "runner_orders")
    table, bad, ckpt = (os.path.join(scratch_dir, x) for x in ("table", "bad", "ckpt"))
    run_in_stages(spark, source, lambda s: streams.stream_clean_deliveries(s, table, bad, ckpt))
    raw = RawTables(spark, odd_dir).runner_orders
    assert bag(spark.read.parquet(table)) == bag(cleaning.clean_deliveries(raw))
    assert bag(spark.read.parquet(bad)) == bag(cleaning.quarantined_deliveries(raw))


def test_merge_delivery_updates_stream(spark, odd_dir, scratch_dir):
    source = PartSource(scratch_dir, odd_dir, "runner_orders")
    table, bad, ckpt = (os.path.join(scratch_dir, x) for x in ("table", "bad", "ckpt"))
    run_in_stages(spark, source, lambda s: streams.merge_delivery_updates(s, table, bad, ckpt))
    merged = read_current(spark, table, ["order_id"]).select(*cleaning.DELIVERY_COLUMNS).collect()
    clean = cleaning.clean_deliveries(RawTables(spark, odd_dir).runner_orders).collect()
    by_order = {}
    for r in clean:
        by_order.setdefault(r.order_id, set()).add(tuple(r))
    assert len(merged) == len(by_order)
    for r in merged:
        assert tuple(r) in by_order[r.order_id]


def test_loyalty_points_stream(spark, odd_dir, scratch_dir):
    source = PartSource(scratch_dir, odd_dir, "purchases")
    table, ckpt = os.path.join(scratch_dir, "table"), os.path.join(scratch_dir, "ckpt")
    menu = RawTables(spark, odd_dir).menu
    run_in_stages(spark, source, lambda s: [streams.stream_loyalty_points(s, menu, table, ckpt)])
    t = RawTables(spark, odd_dir)
    assert bag(read_current(spark, table, ["customer_id"]).select("customer_id", "total_points")) == bag(
        loyalty.loyalty_points(t.purchases, t.menu)
    )


def test_runner_totals_stream(spark, odd_dir, scratch_dir):
    source = PartSource(scratch_dir, odd_dir, "runner_orders")
    table, bad, ckpt = (os.path.join(scratch_dir, x) for x in ("table", "bad", "ckpt"))
    run_in_stages(spark, source, lambda s: streams.stream_runner_delivery_totals(s, table, bad, ckpt))
    got = read_current(spark, table, ["runner_id"]).select("runner_id", "assigned_orders", "delivered_orders", "total_km")
    assert_same(got, odd_dir, streams.STREAM_RUNNER_DELIVERY_TOTALS_SQL)


def test_hourly_counts_stream(spark, odd_dir, scratch_dir):
    source = PartSource(scratch_dir, odd_dir, "customer_orders")
    table, ckpt = os.path.join(scratch_dir, "table"), os.path.join(scratch_dir, "ckpt")
    run_in_stages(spark, source, lambda s: streams.stream_hourly_order_counts(s, table, ckpt))
    assert_same(streams.read_hourly_order_counts(spark, table), odd_dir, streams.STREAM_HOURLY_ORDER_COUNTS_SQL)


@pytest.mark.parametrize("first", ["customer_orders", "runner_orders"])
def test_order_status_whichever_comes_first(spark, odd_dir, scratch_dir, first):
    names = ("customer_orders", "runner_orders")
    sources = {name: PartSource(os.path.join(scratch_dir, name), odd_dir, name) for name in names}
    table, bad, ckpt = (os.path.join(scratch_dir, x) for x in ("table", "bad", "ckpt"))
    second = next(name for name in names if name != first)
    for name, parts in ((first, 3), (second, 4), (first, 1), (second, 0)):  # a restart after each
        sources[name].send(parts)
        streams.run_to_end(*streams.stream_order_status(*[sources[n].stream(spark) for n in names], table, bad, ckpt))
    got = read_current(spark, table, ["order_id"]).select("order_id", "pizza_count", "order_time", "status")
    assert_same(got, odd_dir, streams.STREAM_ORDER_STATUS_SQL)
    assert bag(spark.read.parquet(bad)) == bag(cleaning.quarantined_deliveries(RawTables(spark, odd_dir).runner_orders))
