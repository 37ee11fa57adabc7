"""Reading the raw tables.

A data folder holds one Parquet file (or folder) per table, named
``<table>.parquet``. Readers always pass the explicit schema so that a
missing or retyped column fails loudly instead of silently changing a
result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from slicewise.sources.schemas import schema_of


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch read of raw table ``name`` from ``data_dir`` with its schema."""
    return spark.read.schema(schema_of(name)).parquet(table_path(data_dir, name))


def read_raw_stream(
    spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Streaming read of raw table ``name``.

    ``<data_dir>/<name>.parquet`` may be a file or a folder, in any storage
    that Spark reads; new part files of a folder are picked up.
    ``max_files_per_trigger`` caps the files per micro-batch, which keeps
    batch sizes steady during a large backfill.
    """
    reader = spark.readStream.schema(schema_of(name))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # A pattern makes the source look at the file or folder itself instead of requiring a folder.
    return reader.parquet(os.path.join(data_dir, f"{name}.parque[t]"))


class RawTables:
    """Lazy access to the raw tables of one data folder.

    ``tables.purchases`` reads ``<data_dir>/purchases.parquet`` on first use.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_raw(self.spark, self.data_dir, name)
        return self._cache[name]
