"""Incremental versions of the cleaning, upsert and running-total jobs.

Every job reads a streaming DataFrame (see
:func:`slicewise.sources.read_raw_stream`), keeps its progress in a
checkpoint folder and writes tables so that a stop and restart neither loses
nor repeats a row:

* append-only outputs use the Parquet file sink, which commits each
  micro-batch exactly once;
* keyed tables get each micro-batch's changed rows in ``foreachBatch`` with
  :func:`slicewise.sources.store.append_changes`, where a batch that is
  repeated after a failure takes the place of its first try. Read them with
  :func:`slicewise.sources.store.read_current`.

Rows are never dropped for arriving late: no job uses a watermark to discard
data. Running totals and the keys of re-sent rows therefore stay in the state
store for the life of the query (use the RocksDB state store provider on a
cluster).

``available_now=True`` processes everything available and stops (for
scheduled runs and tests); otherwise the query keeps running with the given
``interval``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from slicewise.functions.delivery import is_cancelled
from slicewise.functions.numeric import MICRO, to_micros
from slicewise.operators import cleaning
from slicewise.operators.loyalty import purchase_points
from slicewise.sources.store import append_changes, read_current


def _start(writer, available_now: bool, interval: str) -> StreamingQuery:
    if available_now:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=interval)
    return writer.start()


def run_to_end(*queries: StreamingQuery) -> None:
    """Wait for ``available_now`` queries to finish and surface any failure."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def _file_sink(df: DataFrame, path: str, checkpoint: str, available_now: bool, interval: str) -> StreamingQuery:
    writer = df.writeStream.format("parquet").outputMode("append").option("path", path).option(
        "checkpointLocation", checkpoint
    )
    return _start(writer, available_now, interval)


def _keyed_table(
    changed: DataFrame, path: str, keys: list[str], checkpoint: str, available_now: bool, interval: str
) -> StreamingQuery:
    """Keep the rows of ``changed``, an aggregation by ``keys``, as the keyed table at ``path``."""
    writer = (
        changed.writeStream.outputMode("update")
        .foreachBatch(lambda batch, batch_id: append_changes(batch, path, batch_id, keys))
        .option("checkpointLocation", checkpoint)
    )
    return _start(writer, available_now, interval)


def stream_clean_order_lines(
    order_lines: DataFrame, table_path: str, checkpoint: str, available_now: bool = True, interval: str = "1 minute"
) -> StreamingQuery:
    """Append cleaned order lines (missing change lists set to '') to the table at ``table_path``."""
    return _file_sink(cleaning.clean_order_lines(order_lines), table_path, checkpoint, available_now, interval)


def stream_clean_deliveries(
    deliveries: DataFrame,
    table_path: str,
    quarantine_path: str,
    checkpoint_dir: str,
    available_now: bool = True,
    interval: str = "1 minute",
) -> list[StreamingQuery]:
    """Append parsed deliveries to ``table_path`` and unparseable raw rows to ``quarantine_path``.

    Two file-sink queries over the same source, each with its own checkpoint,
    so both outputs are exactly-once.
    """
    clean = _file_sink(
        cleaning.clean_deliveries(deliveries), table_path, os.path.join(checkpoint_dir, "clean"), available_now, interval
    )
    bad = _file_sink(
        cleaning.quarantined_deliveries(deliveries),
        quarantine_path,
        os.path.join(checkpoint_dir, "quarantine"),
        available_now,
        interval,
    )
    return [clean, bad]


def _quarantine(deliveries: DataFrame, path: str, checkpoint_dir: str, available_now: bool, interval: str) -> StreamingQuery:
    """Append the deliveries that don't parse, unchanged, to the table at ``path``."""
    bad = cleaning.quarantined_deliveries(deliveries)
    return _file_sink(bad, path, os.path.join(checkpoint_dir, "quarantine"), available_now, interval)


def merge_delivery_updates(
    deliveries: DataFrame,
    table_path: str,
    quarantine_path: str,
    checkpoint_dir: str,
    available_now: bool = True,
    interval: str = "1 minute",
) -> list[StreamingQuery]:
    """Upsert arriving deliveries, cleaned, into a table keyed by ``order_id``.

    Within a micro-batch an order with several different rows keeps one of
    them (the largest by value, so the choice is repeatable); a later batch
    replaces it. Unparseable rows go to ``quarantine_path`` instead.
    """
    value_cols = ["runner_id", "pickup_time", "distance", "duration", "cancellation"]

    def upsert(batch: DataFrame, batch_id: int) -> None:
        latest = batch.groupBy("order_id").agg(F.max(F.struct(*value_cols)).alias("_v"))
        rows = latest.select("order_id", *[F.col(f"_v.{c}").alias(c) for c in value_cols])
        append_changes(rows, table_path, batch_id, ["order_id"])

    merge = _start(
        cleaning.clean_deliveries(deliveries)
        .writeStream.foreachBatch(upsert)
        .option("checkpointLocation", os.path.join(checkpoint_dir, "merge")),
        available_now,
        interval,
    )
    return [merge, _quarantine(deliveries, quarantine_path, checkpoint_dir, available_now, interval)]


def stream_loyalty_points(
    purchases: DataFrame,
    menu: DataFrame,
    table_path: str,
    checkpoint: str,
    rate: int = 10,
    bonus_ids: tuple[int, ...] = (1,),
    multiplier: int = 2,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Keep a running points balance per customer as purchases arrive.

    The menu is a static lookup joined to each micro-batch; running sums live
    in the query's state store and each batch's changed balances go to the
    table at ``table_path``, keyed by ``customer_id``.
    """
    priced = purchases.join(menu.select("product_id", "price"), "product_id")
    totals = priced.groupBy("customer_id").agg(
        F.sum(purchase_points(F.col("price"), F.col("product_id"), rate, bonus_ids, multiplier)).cast("bigint").alias(
            "total_points"
        )
    )
    return _keyed_table(totals, table_path, ["customer_id"], checkpoint, available_now, interval)


def stream_runner_delivery_totals(
    deliveries: DataFrame,
    table_path: str,
    quarantine_path: str,
    checkpoint_dir: str,
    available_now: bool = True,
    interval: str = "1 minute",
) -> list[StreamingQuery]:
    """Running per-runner assigned and delivered counts and delivered km, re-sent rows counted once.

    Cleaned rows are deduplicated on all their values in the state store (a
    copy arriving days later is still recognised), then summed per runner;
    changed totals go to the table at ``table_path``, keyed by ``runner_id``.
    Unparseable rows go to ``quarantine_path``.
    """
    clean = cleaning.clean_deliveries(deliveries).dropDuplicates(cleaning.DELIVERY_COLUMNS)
    delivered = (F.col("distance") != 0) & ~is_cancelled("cancellation")
    km = F.sum(F.when(delivered, to_micros("distance")))
    totals = clean.groupBy("runner_id").agg(
        F.count(F.lit(1)).alias("assigned_orders"),
        F.count_if(delivered).alias("delivered_orders"),
        (F.coalesce(km, F.lit(0)).cast("double") / F.lit(float(MICRO))).alias("total_km"),
    )
    table = _keyed_table(totals, table_path, ["runner_id"], os.path.join(checkpoint_dir, "totals"), available_now, interval)
    return [table, _quarantine(deliveries, quarantine_path, checkpoint_dir, available_now, interval)]


def stream_order_status(
    order_lines: DataFrame,
    deliveries: DataFrame,
    table_path: str,
    quarantine_path: str,
    checkpoint_dir: str,
    available_now: bool = True,
    interval: str = "1 minute",
) -> list[StreamingQuery]:
    """Live pizza count, order time and status of every order, from order lines and delivery records.

    Both streams feed one running aggregation by ``order_id``, so either may
    come first and be as late as it likes. An order is ``placed`` until it
    has a delivery record, then ``assigned``; ``cancelled`` outranks that, and
    ``delivered`` outranks all. Only the highest rank is kept, so a delivery
    record that is sent again changes nothing. Changed orders go to the table
    at ``table_path``, keyed by ``order_id``; deliveries that don't parse go to
    ``quarantine_path`` and don't count.
    """
    placed = order_lines.select("order_id", F.lit(1).alias("pizzas"), "order_time", F.lit(0).alias("rank"))
    cancelled = is_cancelled("cancellation")
    rank = F.when(~cancelled & (F.col("distance") != 0), 3).when(cancelled, 2).otherwise(1)
    handed = cleaning.clean_deliveries(deliveries).select(
        "order_id", F.lit(0).alias("pizzas"), F.lit(None).cast("timestamp_ntz").alias("order_time"), rank.alias("rank")
    )
    names = F.array(*[F.lit(s) for s in ("placed", "assigned", "cancelled", "delivered")])
    status = placed.union(handed).groupBy("order_id").agg(
        F.sum("pizzas").cast("bigint").alias("pizza_count"),
        F.min("order_time").alias("order_time"),
        F.element_at(names, F.max("rank") + 1).alias("status"),
    )
    table = _keyed_table(status, table_path, ["order_id"], os.path.join(checkpoint_dir, "status"), available_now, interval)
    return [table, _quarantine(deliveries, quarantine_path, checkpoint_dir, available_now, interval)]


def stream_hourly_order_counts(
    order_lines: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    interval: str = "1 minute",
) -> list[StreamingQuery]:
    """Pizzas and distinct orders per one-hour window of order time, late lines included.

    One query counts lines, the other the orders that are new in their window
    (known by the keys in its state store). Each keeps a small table with one
    row per window, and a late line changes just its own window's rows;
    :func:`read_hourly_order_counts` puts the two together.
    """
    windowed = order_lines.select(F.window("order_time", "1 hour").start.alias("window_start"), "order_id")
    counts = {"pizza_count": windowed, "order_count": windowed.dropDuplicates(["window_start", "order_id"])}
    return [
        _keyed_table(
            rows.groupBy("window_start").agg(F.count(F.lit(1)).alias(name)),
            os.path.join(table_dir, name),
            ["window_start"],
            os.path.join(checkpoint_dir, name),
            available_now,
            interval,
        )
        for name, rows in counts.items()
    ]


def read_hourly_order_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """The windows that :func:`stream_hourly_order_counts` keeps; a count not written yet is 0."""
    pizzas, orders = (read_current(spark, os.path.join(table_dir, n), ["window_start"]) for n in ("pizza_count", "order_count"))
    return pizzas.join(orders, "window_start", "full").select(
        "window_start",
        (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
        F.coalesce("pizza_count", F.lit(0)).alias("pizza_count"),
        F.coalesce("order_count", F.lit(0)).alias("order_count"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) of each job's final table once all input is read.
# ---------------------------------------------------------------------------

STREAM_CLEAN_ORDER_LINES_SQL = cleaning.CLEAN_ORDER_LINES_SQL

STREAM_CLEAN_DELIVERIES_SQL = cleaning.CLEAN_DELIVERIES_SQL

STREAM_LOYALTY_POINTS_SQL = """
SELECT p.customer_id,
       CAST(sum(CASE WHEN p.product_id = 1 THEN m.price * 20 ELSE m.price * 10 END) AS BIGINT) AS total_points
FROM purchases p JOIN menu m ON p.product_id = m.product_id
GROUP BY p.customer_id
"""

STREAM_HOURLY_ORDER_COUNTS_SQL = """
SELECT date_trunc('hour', order_time) AS window_start,
       date_trunc('hour', order_time) + INTERVAL 1 HOUR AS window_end,
       count(*) AS pizza_count,
       count(DISTINCT order_id) AS order_count
FROM customer_orders GROUP BY 1, 2
"""

STREAM_RUNNER_DELIVERY_TOTALS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM ({cleaning.CLEAN_DELIVERIES_SQL}) c),
     f AS (SELECT *, distance <> 0 AND NOT (lower(trim(cancellation)) LIKE '%cancellation') AS delivered FROM d)
SELECT runner_id, count(*) AS assigned_orders,
       count(*) FILTER (WHERE delivered) AS delivered_orders,
       coalesce(CAST(sum(CASE WHEN delivered THEN CAST(distance AS DECIMAL(24,6)) END) AS DOUBLE), 0.0) AS total_km
FROM f GROUP BY runner_id
"""

STREAM_ORDER_STATUS_SQL = f"""
WITH l AS (SELECT order_id, count(*) AS n, min(order_time) AS t FROM customer_orders GROUP BY order_id),
     c AS (SELECT *, lower(trim(cancellation)) LIKE '%cancellation' AS cancelled FROM ({cleaning.CLEAN_DELIVERIES_SQL}) x),
     d AS (SELECT order_id, bool_or(distance <> 0 AND NOT cancelled) AS delivered, bool_or(cancelled) AS cancelled
           FROM c GROUP BY order_id)
SELECT coalesce(l.order_id, d.order_id) AS order_id, coalesce(l.n, 0) AS pizza_count, l.t AS order_time,
       CASE WHEN d.delivered THEN 'delivered' WHEN d.cancelled THEN 'cancelled'
            WHEN d.order_id IS NOT NULL THEN 'assigned' ELSE 'placed' END AS status
FROM l FULL JOIN d ON l.order_id = d.order_id
"""
