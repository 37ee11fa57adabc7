"""Versioned and keyed tables: replacing, upserts, NULL keys, repeated batches and crashes half-way."""

from __future__ import annotations

import os
import shutil
from collections import Counter

import pytest

from slicewise.sources import store

SCHEMA = "k STRING, v BIGINT"


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_newest_row_per_key_counts(spark, scratch_dir):
    path = os.path.join(scratch_dir, "table")
    store.append_changes(spark.createDataFrame([("a", 1), ("b", 2), (None, 3)], SCHEMA), path, 0, ["k"])
    update = spark.createDataFrame([("b", 20), (None, 30), ("c", 4)], SCHEMA)
    store.append_changes(update, path, 1, ["k"])
    expected = Counter({("a", 1): 1, ("b", 20): 1, (None, 30): 1, ("c", 4): 1})
    assert bag(store.read_current(spark, path, ["k"])) == expected
    # a repeated batch leaves the table as it was
    store.append_changes(update, path, 1, ["k"])
    assert bag(store.read_current(spark, path, ["k"])) == expected


def test_full_copies_keep_every_row(spark, scratch_dir):
    path = os.path.join(scratch_dir, "table")
    expected = {}
    for batch in range(7):
        rows = [(str(k), batch) for k in range(batch, batch + 4)]
        expected.update(rows)
        for _ in range(1 + batch % 2):  # every other batch is repeated, once right after a full copy
            store.append_changes(spark.createDataFrame(rows, SCHEMA), path, batch, ["k"], compact_every=3)
    assert len(os.listdir(os.path.join(path, "full"))) > 2
    assert dict(tuple(r) for r in store.read_current(spark, path, ["k"]).collect()) == expected


def test_stop_before_a_batch_is_entered_changes_nothing(spark, scratch_dir, monkeypatch):
    path = os.path.join(scratch_dir, "table")
    rows = spark.createDataFrame([("a", 1), ("b", 2)], SCHEMA)
    store.append_changes(rows, path, 0, ["k"])
    store.replace_table(rows, os.path.join(scratch_dir, "plain"))

    def stop(*args, **kwargs):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(store, "_enter", stop)
        with pytest.raises(RuntimeError):
            store.append_changes(spark.createDataFrame([("a", 10)], SCHEMA), path, 1, ["k"])
        with pytest.raises(RuntimeError):
            store.replace_table(rows.limit(1), os.path.join(scratch_dir, "plain"))
    assert bag(store.read_current(spark, path, ["k"])) == bag(rows)
    assert bag(store.read_table(spark, os.path.join(scratch_dir, "plain"))) == bag(rows)
    store.append_changes(spark.createDataFrame([("a", 10)], SCHEMA), path, 1, ["k"])
    assert bag(store.read_current(spark, path, ["k"])) == Counter({("a", 10): 1, ("b", 2): 1})


def test_earlier_results_stay_readable(spark, scratch_dir):
    path = os.path.join(scratch_dir, "table")
    first = store.replace_table(spark.createDataFrame([("a", 1)], SCHEMA), path)
    second = store.replace_table(first.selectExpr("k", "v + 1 AS v"), path)
    assert [bag(first), bag(second)] == [Counter({("a", 1): 1}), Counter({("a", 2): 1})]
    assert bag(store.read_table(spark, path)) == bag(second)
