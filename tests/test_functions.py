"""Column helpers on hand-made values, including malformed and unusual text."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from slicewise.functions import (
    blank_missing,
    distance_value,
    div_trunc,
    duration_value,
    id_list,
    is_cancelled,
    is_missing,
    list_tokens,
    minutes_between,
    pickup_time_value,
    round_ratio_half_up,
    to_micros,
)


def one_column(spark, values, ddl="v STRING"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_missing_spellings(spark):
    values = [None, "", "  ", "null", "NULL", " Null ", "nul", "0", "null null"]
    got = [r[0] for r in one_column(spark, values).select(is_missing("v")).collect()]
    assert got == [True, True, True, True, True, True, False, False, False]
    cleaned = [r[0] for r in one_column(spark, values).select(blank_missing("v")).collect()]
    assert cleaned == ["", "", "", "", "", "", "nul", "0", "null null"]


def test_id_lists(spark):
    values = ["2, 6", "1,5", " 4 , 4", "", None, "null", "10, x, 3", "1,,2", "99999999999999999999999, 7", "\t5"]
    got = [r[0] for r in one_column(spark, values).select(id_list("v")).collect()]
    assert got == [[2, 6], [1, 5], [4, 4], [], [], [], [10, 3], [1, 2], [7], []]
    tokens = [r[0] for r in one_column(spark, values).select(list_tokens("v")).collect()]
    assert tokens[2] == ["4", "4"] and tokens[7] == ["1", "2"] and tokens[4] == []


@pytest.mark.parametrize(
    "text,expected",
    [
        ("20km", 20.0), ("23.4 km", 23.4), ("23.4", 23.4), ("20", 20.0), ("7.1 KM", 7.1), ("7.1Km", 7.1),
        (" 13.4km ", 13.4), ("null", 0.0), ("", 0.0), (None, 0.0), ("12,5km", None), ("km", None),
        ("5 kmkm", None), ("-3km", None), ("1e3", None), (".5km", 0.5),
    ],
)
def test_distance(spark, text, expected):
    assert one_column(spark, [text]).select(distance_value("v")).collect()[0][0] == expected


@pytest.mark.parametrize(
    "text,expected",
    [
        ("32 minutes", 32.0), ("20 mins", 20.0), ("40", 40.0), ("25mins", 25.0), ("15 minute", 15.0),
        ("10minutes", 10.0), ("12 Minutes", 12.0), ("NULL", 0.0), ("15 min", None), ("ten", None),
        ("12.5 minutes", 12.5),
    ],
)
def test_duration(spark, text, expected):
    assert one_column(spark, [text]).select(duration_value("v")).collect()[0][0] == expected


def test_pickup_time(spark):
    values = ["2020-01-01 18:15:34", " 2020-01-01 18:15:34 ", "null", None, "2020-02-30 10:00:00", "2020-01-01", "x"]
    got = [r[0] for r in one_column(spark, values).select(pickup_time_value("v")).collect()]
    assert got == [
        dt.datetime(2020, 1, 1, 18, 15, 34), dt.datetime(2020, 1, 1, 18, 15, 34),
        dt.datetime(1900, 1, 1), dt.datetime(1900, 1, 1), None, None, None,
    ]


def test_cancellation(spark):
    values = ["Restaurant Cancellation", "customer cancellation ", "", None, "null", "Cancellation", "cancelled"]
    got = [r[0] for r in one_column(spark, values).select(is_cancelled("v")).collect()]
    assert got == [True, True, False, False, False, True, False]


def test_minutes_count_boundaries_without_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = [
            (dt.datetime(2021, 1, 1, 10, 0, 50), dt.datetime(2021, 1, 1, 10, 3, 10), 3),
            (dt.datetime(2020, 1, 2, 23, 51, 23), dt.datetime(2020, 1, 3, 0, 12, 37), 21),
            (dt.datetime(2021, 3, 14, 1, 55, 0), dt.datetime(2021, 3, 14, 2, 5, 0), 10),
            (dt.datetime(2021, 1, 1, 10, 5, 0), dt.datetime(2021, 1, 1, 10, 1, 59), -4),
        ]
        df = spark.createDataFrame(rows, "a TIMESTAMP_NTZ, b TIMESTAMP_NTZ, want INT")
        got = [(r[0], r[1]) for r in df.select(minutes_between("a", "b"), "want").collect()]
        assert all(g == w for g, w in got)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_exact_rounding(spark):
    # (numerator, denominator) pairs whose quotient sits exactly on a half cent
    rows = [(7325, 1000), (1005, 1000), (1004999, 1000000), (2, 3), (0, 5)]
    df = spark.createDataFrame(rows, "n BIGINT, d BIGINT")
    got = [r[0] for r in df.select(round_ratio_half_up(F.col("n"), F.col("d"))).collect()]
    assert got == [7.33, 1.01, 1.0, 0.67, 0.0]
    micros = spark.createDataFrame([(23.4,), (0.1,), (145.2,)], "x DOUBLE").select(to_micros("x")).collect()
    assert [r[0] for r in micros] == [23_400_000, 100_000, 145_200_000]


def test_truncating_division(spark):
    df = spark.createDataFrame([(57, 4), (-57, 4), (8, 2), (-1, 3), (5, 0)], "n BIGINT, d BIGINT")
    assert [r[0] for r in df.select(div_trunc(F.col("n"), F.col("d"))).collect()] == [14, -14, 4, 0, None]
