"""Spark session settings the jobs are tuned for.

On a cluster the session normally comes from the platform; :func:`tune`
applies the few SQL settings the jobs rely on to an existing session, and
:func:`local_session` builds a single-machine session for trying things out.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Adaptive execution re-plans joins and shuffle partition counts at run time
# from real sizes; skew handling splits oversized join partitions (a single
# loyalty card or corporate account may hold a large share of the rows).
SQL_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def cluster_settings(total_cores: int, partition_mb: int = 128) -> dict[str, str]:
    """Settings for a large cluster, to pass to the session builder or ``spark-submit --conf``.

    * shuffles start with about three partitions per core and adaptive
      execution coalesces them toward ``partition_mb`` each, so a stage
      neither spills on huge inputs nor schedules thousands of empty tasks
      on small ones;
    * scans split files at twice that size;
    * a join partition five times the median and above 256 MB is split by the
      skew-join rule (one loyalty card or account can hold a large share);
    * streaming state lives in RocksDB, which keeps large deduplication and
      aggregation state off the JVM heap.
    """
    settings = dict(SQL_SETTINGS)
    settings.update(
        {
            "spark.sql.shuffle.partitions": str(max(8, 3 * total_cores)),
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": f"{partition_mb}m",
            "spark.sql.files.maxPartitionBytes": f"{2 * partition_mb}m",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256m",
            "spark.sql.streaming.stateStore.providerClass": (
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
            ),
        }
    )
    return settings


def tune(spark: SparkSession) -> SparkSession:
    """Apply :data:`SQL_SETTINGS` to ``spark`` and return it."""
    for key, value in SQL_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def local_session(cores: int = 8, shuffle_partitions: int | None = None, app: str = "slicewise") -> SparkSession:
    """A local session with the web UI off and shuffle partitions sized to the cores."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.sql.session.timeZone", "UTC")
    )
    for key, value in SQL_SETTINGS.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
