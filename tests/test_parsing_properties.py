"""The Spark text parsers agree with a plain-Python reading of the same rules on generated text."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from slicewise.functions import distance_value, duration_value, id_list, is_missing

NUMBER = re.compile(r"[0-9]+\.?[0-9]*|\.[0-9]+")


def python_number(text, units):
    """Reference reading: missing -> 0.0; else blanks, number, blanks, optional unit, blanks."""
    if text is None or text.strip(" ").lower() in ("", "null"):
        return 0.0
    body = text.strip(" ")
    for unit in units:
        if body.lower().endswith(unit):
            body = body[: -len(unit)].rstrip(" ")
            break
    return float(body) if NUMBER.fullmatch(body) else None


def python_ids(text):
    if text is None:
        return []
    out = []
    for token in text.split(","):
        token = token.strip(" ")
        if token.isascii() and token.isdigit() and int(token) < 2**63:
            out.append(int(token))
    return out


pieces = st.sampled_from(["1", "2", "10", "23.4", ".5", "7.", " ", ",", "km", "KM", "Km", "mins", "minutes",
                          "minute", "Minutes", "null", "NULL", "x", "-", "e3", "\t", "12,5"])
texts = st.one_of(st.none(), st.lists(pieces, max_size=6).map("".join))


@settings(max_examples=60, deadline=None)
@given(st.lists(texts, min_size=1, max_size=40))
def test_distance_and_duration_match_reference(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v STRING")
    rows = df.select(distance_value("v").alias("d"), duration_value("v").alias("m"), is_missing("v").alias("x")).collect()
    for v, r in zip(values, rows):
        assert r.d == python_number(v, ["km"]), v
        assert r.m == python_number(v, ["minutes", "minute", "mins"]), v
        assert r.x == (v is None or v.strip(" ").lower() in ("", "null")), v


@settings(max_examples=60, deadline=None)
@given(st.lists(texts, min_size=1, max_size=40))
def test_id_lists_match_reference(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v STRING")
    rows = df.select(id_list("v").alias("ids")).collect()
    for v, r in zip(values, rows):
        assert r.ids == python_ids(v), v
