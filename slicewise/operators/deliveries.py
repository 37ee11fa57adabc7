"""Courier (runner) and delivery performance.

Deliveries are the cleaned courier records (see
:mod:`slicewise.operators.cleaning`); re-sent copies of a record count once,
so most reports start from :func:`distinct_deliveries`. Distances and
durations are averaged exactly (in micro-units) and rounded half away from
zero.

Every join between order lines and deliveries is made on per-order
aggregates of the lines, so a delivery meets at most a handful of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slicewise.functions.delivery import MISSING_PICKUP, is_cancelled, line_price
from slicewise.functions.numeric import MICRO, div_trunc, round_ratio_half_up, to_micros
from slicewise.functions.timeutil import at_micros, micros_of, minutes_between
from slicewise.operators.cleaning import CLEAN_DELIVERIES_SQL, clean_deliveries, distinct_deliveries, parse_deliveries
from slicewise.operators.running import max_before


def _days_from(origin: str):
    return F.datediff(F.col("registration_date").cast("date"), F.lit(origin).cast("date"))


def runner_signups_by_week(runners: DataFrame, origin: str = "2021-01-01", days: int = 7) -> DataFrame:
    """Sign-ups per ``days``-day bucket from ``origin``; non-empty buckets numbered 1, 2, ...

    The bucket is the day offset divided by ``days`` truncated toward zero, so
    offsets -6 to 6 share one bucket. Buckets are counted first and only the
    per-bucket rows are ranked.
    """
    d = _days_from(origin).cast("bigint")
    bucket = div_trunc(d, F.lit(days))
    counts = (
        runners.filter(F.col("registration_date").isNotNull())
        .groupBy(bucket.alias("_bucket"))
        .agg(F.count(F.lit(1)).alias("registered_runner_count"))
    )
    return counts.select(
        F.dense_rank().over(Window.orderBy("_bucket")).cast("int").alias("registration_week"),
        "registered_runner_count",
    )


def runner_signups_calendar_weeks(runners: DataFrame, origin: str = "2021-01-01") -> DataFrame:
    """Sign-ups per calendar week from ``origin`` (week 1 starts on it), empty weeks kept as 0.

    Weeks before the origin are 0 or negative. The week range comes from a
    one-row min/max aggregate expanded with ``sequence``.
    """
    week = (F.floor(_days_from(origin) / F.lit(7)) + 1).cast("int")
    counts = (
        runners.filter(F.col("registration_date").isNotNull())
        .groupBy(week.alias("registration_week"))
        .agg(F.count(F.lit(1)).alias("registered_runner_count"))
    )
    weeks = counts.agg(
        F.explode(F.sequence(F.min("registration_week"), F.max("registration_week"))).alias("registration_week")
    )
    return weeks.join(counts, "registration_week", "left").select(
        "registration_week",
        F.date_add(F.lit(origin).cast("date"), (F.col("registration_week") - 1) * 7).alias("week_start"),
        F.coalesce(F.col("registered_runner_count"), F.lit(0)).cast("bigint").alias("registered_runner_count"),
    )


def _pickup_pairs(customer_orders: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """Distinct (order, runner, pickup time, order time) of delivered-distance rows, with minutes."""
    d = (
        distinct_deliveries(runner_orders)
        .filter(F.col("distance") != 0)
        .select("order_id", "runner_id", "pickup_time")
        .distinct()
    )
    o = customer_orders.select("order_id", "order_time").distinct()
    return d.join(o, "order_id").withColumn("_minutes", minutes_between("order_time", "pickup_time"))


def avg_pickup_minutes(customer_orders: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """Per runner, whole minutes from order to pickup averaged over orders, truncated toward zero."""
    return (
        _pickup_pairs(customer_orders, runner_orders)
        .groupBy("runner_id")
        .agg(div_trunc(F.sum("_minutes"), F.count(F.lit(1))).alias("average_pickup_minutes"))
    )


def prep_observations(customer_orders: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """One row per distinct delivered-distance delivery row and order time of its order's lines:
    ``pizza_count`` (lines at that time) and ``minutes`` from order to pickup."""
    d = distinct_deliveries(runner_orders).filter(F.col("distance") != 0)
    o = customer_orders.groupBy("order_id", "order_time").agg(F.count(F.lit(1)).alias("pizza_count"))
    return d.join(o, "order_id").select(
        "order_id", "runner_id", "pizza_count", minutes_between("order_time", "pickup_time").alias("minutes")
    )


def prep_time_by_order_size(customer_orders: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """Average whole minutes from order to pickup by number of pizzas in the order (truncated)."""
    return (
        prep_observations(customer_orders, runner_orders)
        .groupBy("pizza_count")
        .agg(div_trunc(F.sum("minutes"), F.count(F.lit(1))).alias("average_prep_minutes"))
    )


def _delivered_distances(runner_orders: DataFrame) -> DataFrame:
    return (
        distinct_deliveries(runner_orders)
        .filter(F.col("distance") != 0)
        .select("order_id", to_micros("distance").alias("_dm"))
    )


def avg_distance_by_customer(customer_orders: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """Mean delivery distance per customer where a trip counts once per pizza (line-weighted)."""
    lines = customer_orders.groupBy("order_id", "customer_id").agg(F.count(F.lit(1)).alias("_n"))
    j = _delivered_distances(runner_orders).join(lines, "order_id")
    agg = j.groupBy("customer_id").agg(
        F.sum(F.col("_dm").cast("decimal(38,0)") * F.col("_n")).alias("_s"), F.sum("_n").alias("_c")
    )
    return agg.select(
        "customer_id", round_ratio_half_up(F.col("_s"), F.col("_c") * F.lit(MICRO)).alias("average_distance")
    )


def avg_distance_per_order(customer_orders: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """Mean delivery distance per customer counting each delivered order (delivery row) once."""
    owners = customer_orders.select("order_id", "customer_id").distinct()
    j = _delivered_distances(runner_orders).join(owners, "order_id")
    agg = j.groupBy("customer_id").agg(
        F.sum(F.col("_dm").cast("decimal(38,0)")).alias("_s"), F.count(F.lit(1)).alias("_c")
    )
    return agg.select(
        "customer_id", round_ratio_half_up(F.col("_s"), F.col("_c") * F.lit(MICRO)).alias("average_distance")
    )


def delivery_time_spread(runner_orders: DataFrame) -> DataFrame:
    """Longest minus shortest recorded (non-zero) duration, in minutes; NULL if none."""
    d = clean_deliveries(runner_orders).filter(F.col("duration") != 0)
    return d.agg((F.max("duration") - F.min("duration")).alias("difference_delivery_time"))


def delivery_speed(runner_orders: DataFrame) -> DataFrame:
    """Per distinct delivery with a duration: hours and km/h, both rounded to 2 places.

    Speed uses the unrounded hours; both are exact ratios rounded half away
    from zero.
    """
    d = distinct_deliveries(runner_orders).filter(F.col("duration") != 0)
    tm = to_micros("duration")
    dm = to_micros("distance")
    return d.select(
        "runner_id",
        "order_id",
        "distance",
        round_ratio_half_up(tm, F.lit(60 * MICRO)).alias("duration_hour"),
        round_ratio_half_up(dm * F.lit(60), tm).alias("average_speed_kmh"),
    )


def runner_success_rate(runner_orders: DataFrame) -> DataFrame:
    """Per runner, percentage of distinct delivery rows with a recorded distance."""
    d = distinct_deliveries(runner_orders)
    return d.groupBy("runner_id").agg(
        (F.count_if(F.col("distance") != 0) * F.lit(100.0) / F.count(F.lit(1))).cast("double").alias("success_pct")
    )


def runner_scorecard(
    runners: DataFrame,
    customer_orders: DataFrame,
    runner_orders: DataFrame,
    runner_ratings: DataFrame,
) -> DataFrame:
    """One row per runner (registered or assigned): registration, assignments, success rate,
    average pickup minutes, average speed, revenue and average valid rating.

    Each large table is read once and brought to one row per order, so one
    join by order supplies all measures; runners that appear only in records
    that don't parse are listed without any.
    """
    orders = customer_orders.groupBy("order_id").agg(
        F.sum(line_price("pizza_id")).alias("_gross"), F.collect_set("order_time").alias("_ordered")
    )
    ratings = (
        runner_ratings.distinct()
        .filter(F.col("rating").between(1, 5))
        .groupBy("order_id")
        .agg(F.sum("rating").alias("_stars"), F.count(F.lit(1)).alias("_ratings"))
    )
    parsed = parse_deliveries(runner_orders)
    values = [F.when(F.col("_parseable"), F.col(f"_{c}")).alias(c) for c in ("pickup_time", "distance", "duration", "cancellation")]
    records = parsed.select("order_id", "runner_id", "_parseable", *values).distinct()
    travelled = F.col("distance") != 0
    speed = F.when(travelled & (F.col("duration") != 0), F.col("distance") / (F.col("duration") / 60))
    per_order = (
        records.groupBy("order_id", "runner_id")
        .agg(
            F.count_if("_parseable").alias("_assigned"),
            F.count_if(travelled).alias("_delivered"),
            F.count_if(F.col("_parseable") & ~is_cancelled("cancellation")).alias("_paid"),
            F.sum(speed).alias("_speeds"),
            F.count(speed).alias("_timed"),
            F.collect_set(F.when(travelled, F.col("pickup_time"))).alias("_picked_up"),
        )
        .join(orders, "order_id", "left")
        .join(ratings, "order_id", "left")
    )
    # An order has one order time and one pickup time, save for conflicting records.
    waits = F.flatten(F.transform("_picked_up", lambda p: F.transform("_ordered", lambda o: minutes_between(o, p))))
    rated = F.col("_delivered") > 0
    totals = per_order.withColumn("_waits", waits).groupBy("runner_id").agg(
        F.sum("_assigned").alias("assigned_orders"),
        F.sum("_delivered").alias("delivered_orders"),
        div_trunc(
            F.sum(F.aggregate("_waits", F.lit(0).cast("bigint"), lambda a, b: a + b)), F.sum(F.greatest(F.size("_waits"), F.lit(0)))
        ).alias("avg_pickup_minutes"),
        (F.sum("_speeds") / F.sum("_timed")).alias("avg_speed_kmh"),
        F.sum(F.col("_gross") * F.col("_paid")).alias("revenue"),
        (F.sum(F.when(rated, F.col("_stars"))) / F.sum(F.when(rated, F.col("_ratings")))).alias("avg_rating"),
    )
    registered = runners.groupBy("runner_id").agg(F.min("registration_date").alias("registration_date"))
    assigned = F.coalesce("assigned_orders", F.lit(0))
    delivered = F.coalesce("delivered_orders", F.lit(0))
    return registered.join(totals, "runner_id", "full").select(
        "runner_id",
        "registration_date",
        assigned.cast("bigint").alias("assigned_orders"),
        delivered.cast("bigint").alias("delivered_orders"),
        F.when(assigned > 0, delivered * F.lit(100.0) / assigned).cast("double").alias("success_pct"),
        "avg_pickup_minutes",
        "avg_speed_kmh",
        F.coalesce("revenue", F.lit(0)).cast("bigint").alias("revenue"),
        "avg_rating",
    )


def under_way(runner_orders: DataFrame) -> DataFrame:
    """When each delivery is under way: ``runner_id, start, end`` (microseconds, end excluded) and ``km``.

    Counted are deliveries with a pickup time and a duration that were not
    cancelled, re-sent copies once.
    """
    counted = distinct_deliveries(runner_orders).filter(
        (F.col("pickup_time") != F.lit(MISSING_PICKUP).cast("timestamp_ntz"))
        & (F.col("duration") > 0)
        & ~is_cancelled("cancellation")
    )
    start = micros_of("pickup_time")
    return counted.select(
        "runner_id", start.alias("start"), (start + F.greatest(to_micros("duration") * 60, F.lit(1))).alias("end"),
        to_micros("distance").alias("km"),
    )


def peak_concurrent_deliveries(runner_orders: DataFrame) -> DataFrame:
    """Per day, the largest number of deliveries under way at once and the first moment it is reached.

    A delivery that runs past midnight counts on both days, on the second from
    00:00:00. Each day is swept by itself over the net change per moment, so
    its window holds at most one row per moment at which something changes.
    """
    day = 86_400_000_000
    days = F.sequence(F.floor(F.col("start") / day), F.floor((F.col("end") - 1) / day))
    daily = under_way(runner_orders).withColumn("day", F.explode(days))
    begins = F.greatest(F.col("start"), F.col("day") * day)
    changes = F.array(
        F.struct(begins.alias("at"), F.lit(1).alias("change")), F.struct(F.col("end").alias("at"), F.lit(-1).alias("change"))
    )
    moments = (
        daily.select("day", F.inline(changes))
        .filter(F.col("at") < (F.col("day") + 1) * day)
        .groupBy("day", "at")
        .agg(F.sum("change").alias("change"))
    )
    running = F.sum("change").over(Window.partitionBy("day").orderBy("at"))
    # The most deliveries, and of those moments the earliest.
    peak = moments.withColumn("running", running).groupBy("day").agg(F.max(F.struct("running", (-F.col("at")).alias("before"))).alias("peak"))
    return peak.select(
        F.date_from_unix_date(F.col("day").cast("int")).alias("delivery_day"),
        F.col("peak.running").alias("peak_deliveries"),
        at_micros(-F.col("peak.before")).alias("peak_time"),
    )


def runner_shifts(runner_orders: DataFrame, break_minutes: int = 120) -> DataFrame:
    """Each runner's shifts: start, end, deliveries, busy minutes and km.

    A shift ends when none of the runner's deliveries is under way for more
    than ``break_minutes``. Time in which deliveries overlap is busy once.
    Histories are swept in slices of a week, so that even a runner with a large
    share of all deliveries is spread over tasks.
    """
    week = 7 * 86_400_000_000
    starts = under_way(runner_orders).groupBy("runner_id", "start").agg(
        F.max("end").alias("end"), F.count(F.lit(1)).alias("n"), F.sum("km").alias("km")
    )
    swept = max_before(starts, "end", "runner_id", "start", week, "busy_until")
    first = F.col("busy_until").isNull() | (F.col("start") - F.col("busy_until") > break_minutes * 60_000_000)
    opened = max_before(swept.withColumn("opening", F.when(first, F.col("start"))), "opening", "runner_id", "start", week, "opened")
    busy = F.greatest(F.col("end") - F.greatest(F.col("start"), F.coalesce("busy_until", "start")), F.lit(0))
    shifts = opened.groupBy("runner_id", F.coalesce("opening", "opened").alias("shift")).agg(
        F.max("end").alias("end"), F.sum("n").alias("n"), F.sum(busy).alias("busy"), F.sum("km").alias("km")
    )
    return shifts.select(
        "runner_id",
        at_micros("shift").alias("shift_start"),
        at_micros("end").alias("shift_end"),
        F.col("n").cast("bigint").alias("deliveries"),
        (F.col("busy") / F.lit(60_000_000.0)).alias("busy_minutes"),
        (F.col("km") / F.lit(float(MICRO))).alias("total_km"),
    )


def runner_daily_load(customer_orders: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """Per runner and order day: assigned and delivered orders, delivered km and busy minutes.

    An order's day is the date of its earliest order line; deliveries of
    orders without lines have no day and are left out. Re-sent copies of a
    delivery count once; delivered means a recorded distance and no
    cancellation, and km and minutes add up the delivered rows only (km
    exactly, in micro-units). Lines are reduced to one row per order before
    the join, and the busiest runner is spread over its days.
    """
    days = customer_orders.groupBy("order_id").agg(F.min("order_time").cast("date").alias("order_day"))
    d = distinct_deliveries(runner_orders).join(days, "order_id")
    delivered = (F.col("distance") != 0) & ~is_cancelled("cancellation")
    return d.groupBy("runner_id", "order_day").agg(
        F.count(F.lit(1)).alias("assigned_orders"),
        F.count_if(delivered).alias("delivered_orders"),
        (F.coalesce(F.sum(F.when(delivered, to_micros("distance"))), F.lit(0)).cast("double") / F.lit(float(MICRO))).alias(
            "delivered_km"
        ),
        F.coalesce(F.sum(F.when(delivered, F.col("duration"))), F.lit(0.0)).alias("busy_minutes"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for each report, over tables registered by name.
# ---------------------------------------------------------------------------

_DISTINCT = f"SELECT DISTINCT * FROM ({CLEAN_DELIVERIES_SQL}) c"


def _micros_sql(col: str) -> str:
    return f"CAST(round(CAST({col} AS DECIMAL(24,6)) * 1000000) AS HUGEINT)"


def _round_ratio_sql(num: str, den: str) -> str:
    return f"CAST((({num}) * 200 + ({den})) // (2 * ({den})) AS DOUBLE) / 100"


def _trunc_div_sql(num: str, den: str) -> str:
    return f"CAST(CASE WHEN ({num}) >= 0 THEN ({num}) // ({den}) ELSE -((-({num})) // ({den})) END AS BIGINT)"


RUNNER_SIGNUPS_BY_WEEK_SQL = f"""
WITH b AS (
  SELECT {_trunc_div_sql("date_diff('day', DATE '2021-01-01', CAST(registration_date AS DATE))", '7')} AS bucket,
         count(*) AS registered_runner_count
  FROM runners WHERE registration_date IS NOT NULL GROUP BY 1)
SELECT CAST(dense_rank() OVER (ORDER BY bucket) AS INTEGER) AS registration_week, registered_runner_count FROM b
"""

RUNNER_SIGNUPS_CALENDAR_WEEKS_SQL = """
WITH w AS (
  SELECT CAST(floor(date_diff('day', DATE '2021-01-01', CAST(registration_date AS DATE)) / 7) + 1 AS INTEGER) AS wk,
         count(*) AS n
  FROM runners WHERE registration_date IS NOT NULL GROUP BY 1),
     r AS (SELECT CAST(unnest(range(min(wk), max(wk) + 1)) AS INTEGER) AS wk FROM w)
SELECT r.wk AS registration_week,
       CAST(DATE '2021-01-01' + (r.wk - 1) * 7 AS DATE) AS week_start,
       coalesce(w.n, 0) AS registered_runner_count
FROM r LEFT JOIN w ON r.wk = w.wk
"""

_PAIRS = f"""
SELECT DISTINCT d.order_id, d.runner_id, d.pickup_time, o.order_time,
       date_diff('minute', o.order_time, d.pickup_time) AS m
FROM ({_DISTINCT}) d JOIN customer_orders o ON d.order_id = o.order_id
WHERE d.distance <> 0
"""

AVG_PICKUP_MINUTES_SQL = f"""
SELECT runner_id, {_trunc_div_sql('sum(m)', 'count(*)')} AS average_pickup_minutes
FROM ({_PAIRS}) p GROUP BY runner_id
"""

_PREP_OBS = f"""
SELECT d.order_id, d.runner_id, o.pizza_count, date_diff('minute', o.order_time, d.pickup_time) AS minutes
FROM ({_DISTINCT}) d
JOIN (SELECT order_id, order_time, count(*) AS pizza_count FROM customer_orders GROUP BY order_id, order_time) o
  ON d.order_id = o.order_id
WHERE d.distance <> 0
"""

PREP_TIME_BY_ORDER_SIZE_SQL = f"""
SELECT pizza_count, {_trunc_div_sql('sum(minutes)', 'count(*)')} AS average_prep_minutes
FROM ({_PREP_OBS}) x GROUP BY pizza_count
"""

AVG_DISTANCE_BY_CUSTOMER_SQL = f"""
WITH p AS (
  SELECT o.customer_id, {_micros_sql('d.distance')} AS dm
  FROM ({_DISTINCT}) d JOIN customer_orders o ON d.order_id = o.order_id
  WHERE d.distance <> 0)
SELECT customer_id, {_round_ratio_sql('sum(dm)', 'count(*) * 1000000')} AS average_distance
FROM p GROUP BY customer_id
"""

AVG_DISTANCE_PER_ORDER_SQL = f"""
WITH p AS (
  SELECT o.customer_id, {_micros_sql('d.distance')} AS dm
  FROM ({_DISTINCT}) d JOIN (SELECT DISTINCT order_id, customer_id FROM customer_orders) o ON d.order_id = o.order_id
  WHERE d.distance <> 0)
SELECT customer_id, {_round_ratio_sql('sum(dm)', 'count(*) * 1000000')} AS average_distance
FROM p GROUP BY customer_id
"""

DELIVERY_TIME_SPREAD_SQL = f"""
SELECT max(duration) - min(duration) AS difference_delivery_time FROM ({_DISTINCT}) d WHERE duration <> 0
"""

DELIVERY_SPEED_SQL = f"""
SELECT runner_id, order_id, distance,
       {_round_ratio_sql(_micros_sql('duration'), '60000000')} AS duration_hour,
       {_round_ratio_sql(_micros_sql('distance') + ' * 60', _micros_sql('duration'))} AS average_speed_kmh
FROM ({_DISTINCT}) d WHERE duration <> 0
"""

RUNNER_SUCCESS_RATE_SQL = f"""
SELECT runner_id, CAST(count(*) FILTER (WHERE distance <> 0) AS DOUBLE) * 100 / count(*) AS success_pct
FROM ({_DISTINCT}) d GROUP BY runner_id
"""

RUNNER_SCORECARD_SQL = f"""
WITH d AS ({_DISTINCT}),
     ids AS (SELECT runner_id FROM runners UNION SELECT runner_id FROM runner_orders),
     reg AS (SELECT runner_id, min(registration_date) AS registration_date FROM runners GROUP BY runner_id),
     st AS (SELECT runner_id, count(*) AS a, count(*) FILTER (WHERE distance <> 0) AS dl,
                   avg(CASE WHEN duration <> 0 AND distance <> 0 THEN distance / (duration / 60) END) AS sp
            FROM d GROUP BY runner_id),
     pk AS ({AVG_PICKUP_MINUTES_SQL}),
     g AS (SELECT order_id, sum(CASE WHEN pizza_id = 1 THEN 12 ELSE 10 END) AS gross
           FROM customer_orders GROUP BY order_id),
     rv AS (SELECT d.runner_id, sum(g.gross) AS revenue FROM d JOIN g ON d.order_id = g.order_id
            WHERE NOT (lower(trim(d.cancellation)) LIKE '%cancellation') GROUP BY d.runner_id),
     dv AS (SELECT DISTINCT runner_id, order_id FROM d WHERE distance <> 0),
     rt AS (SELECT dv.runner_id, avg(r.rating) AS avg_rating
            FROM dv JOIN (SELECT DISTINCT * FROM runner_ratings) r ON dv.order_id = r.order_id
            WHERE r.rating BETWEEN 1 AND 5 GROUP BY dv.runner_id)
SELECT ids.runner_id, reg.registration_date,
       coalesce(st.a, 0) AS assigned_orders,
       coalesce(st.dl, 0) AS delivered_orders,
       CASE WHEN coalesce(st.a, 0) > 0 THEN st.dl * 100.0 / st.a END AS success_pct,
       pk.average_pickup_minutes AS avg_pickup_minutes,
       st.sp AS avg_speed_kmh,
       CAST(coalesce(rv.revenue, 0) AS BIGINT) AS revenue,
       CAST(rt.avg_rating AS DOUBLE) AS avg_rating
FROM ids LEFT JOIN reg ON ids.runner_id = reg.runner_id
LEFT JOIN st ON ids.runner_id = st.runner_id
LEFT JOIN pk ON ids.runner_id = pk.runner_id
LEFT JOIN rv ON ids.runner_id = rv.runner_id
LEFT JOIN rt ON ids.runner_id = rt.runner_id
"""

RUNNER_DAILY_LOAD_SQL = f"""
WITH o AS (SELECT order_id, CAST(min(order_time) AS DATE) AS order_day FROM customer_orders GROUP BY order_id),
     d AS (SELECT x.*, x.distance <> 0 AND NOT (lower(trim(x.cancellation)) LIKE '%cancellation') AS delivered
           FROM ({_DISTINCT}) x)
SELECT d.runner_id, o.order_day,
       count(*) AS assigned_orders,
       count(*) FILTER (WHERE delivered) AS delivered_orders,
       CAST(coalesce(sum(CASE WHEN delivered THEN CAST(d.distance AS DECIMAL(24,6)) END), 0) AS DOUBLE) AS delivered_km,
       coalesce(sum(CASE WHEN delivered THEN d.duration END), 0.0) AS busy_minutes
FROM d JOIN o ON d.order_id = o.order_id
GROUP BY d.runner_id, o.order_day
"""

_UNDER_WAY = f"""
SELECT runner_id, pickup_time AS s, pickup_time + to_microseconds(CAST(round(duration * 60000000) AS BIGINT)) AS e, distance
FROM ({_DISTINCT}) d
WHERE pickup_time <> TIMESTAMP '1900-01-01 00:00:00' AND duration > 0 AND NOT (lower(trim(cancellation)) LIKE '%cancellation')
"""

PEAK_CONCURRENT_DELIVERIES_SQL = f"""
WITH u AS ({_UNDER_WAY}),
     d AS (SELECT s, e, CAST(unnest(generate_series(date_trunc('day', s), date_trunc('day', e - INTERVAL 1 MICROSECOND),
                                                    INTERVAL 1 DAY)) AS TIMESTAMP) AS day FROM u),
     m AS (SELECT DISTINCT day, greatest(s, day) AS t FROM d),
     c AS (SELECT m.day, m.t, count(*) AS n FROM m JOIN u ON u.s <= m.t AND u.e > m.t GROUP BY m.day, m.t)
SELECT CAST(day AS DATE) AS delivery_day, max(n) AS peak_deliveries, arg_max(t, (n, -epoch_us(t))) AS peak_time
FROM c GROUP BY day
"""

RUNNER_SHIFTS_SQL = f"""
WITH u AS (SELECT *, max(e) OVER (PARTITION BY runner_id ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS b
           FROM ({_UNDER_WAY}) x),
     n AS (SELECT *, sum(CASE WHEN b IS NULL OR s - b > INTERVAL 120 MINUTE THEN 1 ELSE 0 END)
                       OVER (PARTITION BY runner_id ORDER BY s, e ROWS UNBOUNDED PRECEDING) AS shift FROM u)
SELECT runner_id, min(s) AS shift_start, max(e) AS shift_end, count(*) AS deliveries,
       sum(greatest(epoch_us(e) - greatest(epoch_us(s), coalesce(epoch_us(b), epoch_us(s))), 0)) / 60000000.0 AS busy_minutes,
       CAST(sum(CAST(distance AS DECIMAL(24,6))) AS DOUBLE) AS total_km
FROM n GROUP BY runner_id, shift
"""
