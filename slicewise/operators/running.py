"""Running values over long histories, worked out in slices.

A window over the whole history of one key would pass through a single task.
Here each slice (of time, or of any other number) is its own window, and what
earlier slices contribute comes from one row per slice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _with_earlier(
    rows: DataFrame, fold: Callable[..., Column], value: str, key: str, at: str, slice_width: int
) -> DataFrame:
    """``rows`` with ``fold`` of the earlier values in the same slice (``_within``) and in the slices before (``_carried``)."""
    sliced = rows.withColumn("_slice", F.floor(F.col(at) / F.lit(slice_width)))
    within = Window.partitionBy(key, "_slice").orderBy(at).rangeBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(key).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        sliced.groupBy(key, "_slice").agg(fold(value).alias("_most")).select(
            F.col(key).alias("_key"), F.col("_slice").alias("_of"), fold("_most").over(earlier).alias("_carried")
        )
    )
    return sliced.withColumn("_within", fold(value).over(within)).join(
        carried, F.col(key).eqNullSafe(F.col("_key")) & (F.col("_slice") == F.col("_of"))
    ).drop("_slice", "_key", "_of")


def max_before(rows: DataFrame, value: str, key: str, at: str, slice_width: int, name: str) -> DataFrame:
    """``rows`` with ``name``: the largest ``value`` among rows of the same ``key`` whose ``at`` is smaller.

    ``at`` is a whole number (such as microseconds); rows with equal ``at``
    don't count for each other. NULL where nothing came before. ``slice_width``
    is in the unit of ``at``: a slice should fit in a task, and one key's
    slices in another.
    """
    both = _with_earlier(rows, F.max, value, key, at, slice_width)
    return both.withColumn(name, F.greatest("_within", "_carried")).drop("_within", "_carried")


def sum_before(rows: DataFrame, value: str, key: str, at: str, slice_width: int, name: str) -> DataFrame:
    """Like :func:`max_before` with the sum of the earlier values; 0 where nothing came before."""
    both = _with_earlier(rows, F.sum, value, key, at, slice_width)
    total = F.coalesce("_within", F.lit(0)) + F.coalesce("_carried", F.lit(0))
    return both.withColumn(name, total).drop("_within", "_carried")
