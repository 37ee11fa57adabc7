"""Bounded samples of labelled rows, to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: str, folds: int) -> Column:
    """A fixed fold number per document id (null id: null), by which rows are held out."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def per_label_sample(rows: DataFrame, label: str, key: str, most: int) -> DataFrame:
    """About ``most`` rows of each label, or all if there are fewer.

    Rows are chosen by a hash of ``key``, so reruns agree and no label is sorted. There is one count per label
    on the driver. Rows without a label are left out.
    """
    counts = rows.filter(F.col(label).isNotNull()).groupBy(label).count().collect()
    chosen = F.lit(False)
    for value, count in counts:
        chosen |= (F.col(label) == value) & (F.pmod(F.xxhash64(key), F.lit(1 << 30)) < int((1 << 30) * min(1.0, most / count)))
    return rows.filter(chosen)
