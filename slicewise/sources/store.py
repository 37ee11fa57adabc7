"""Where jobs write their tables, and how they replace or update them.

The store is a folder on storage shared by the whole cluster. It is taken
from the session, in this order:

1. ``slicewise.store.dir`` (set it to choose the folder explicitly);
2. ``<spark.checkpoint.dir>/slicewise`` - the cluster's shared checkpoint
   folder;
3. ``<spark.sql.warehouse.dir>/slicewise`` - on a single machine only.

Lineage is cut with reliable ``checkpoint()`` into the session's checkpoint
folder; when the session has none, ``<store>/_checkpoints`` is used.

Nothing that was written is ever changed or deleted. :func:`replace_table`
writes each version of a table to a folder of its own and then enters it in
the table's list of versions; readers take the newest entry. A job that fails
half-way, or that runs twice at once, so never damages what others read.
:func:`append_changes` and :func:`read_current` keep keyed tables the same
way: every micro-batch adds its changed rows, the newest row per key counts.
Folders of old versions can be removed once no reader uses them.
"""

from __future__ import annotations

import hashlib
import os
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

STORE_CONF = "slicewise.store.dir"
#: Micro-batches after which a keyed table's current rows are written out anew.
COMPACT_EVERY = 50
_FIRST = "start"


def store_root(spark: SparkSession) -> str:
    """The shared folder where jobs write their tables (see module docs)."""
    explicit = spark.conf.get(STORE_CONF, None)
    if explicit:
        return explicit
    shared = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if shared:
        return os.path.join(shared, "slicewise")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError(f"set {STORE_CONF} or spark.checkpoint.dir to a folder that all machines of the cluster share")
    return os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "slicewise")


def table_location(spark: SparkSession, *parts: str) -> str:
    """Path of a table (or folder) inside the store."""
    return os.path.join(store_root(spark), *parts)


def source_tag(spark: SparkSession, path: str) -> str:
    """Short stable tag of a streaming source, to keep per-source state apart.

    A folder of part files is identified by its path, so new parts continue
    the same stream. A single file is identified by path, size and
    modification time: replacing it starts a fresh stream rather than being
    mistaken for data already read. Works on any storage that Spark reads.
    """
    name = os.path.basename(path.rstrip("/"))
    files = spark.read.format("binaryFile").load(path).select("path", "length", F.col("modificationTime").cast("double"))
    itself = files.filter(F.element_at(F.split("path", "/"), -1) == name).head()
    ident = path if itself is None else f"{path}:{itself[1]}:{itself[2]}"
    return hashlib.sha1(ident.encode()).hexdigest()[:12]


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Give the session a reliable checkpoint folder if it has none."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(table_location(spark, "_checkpoints"))


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` with a reliable checkpoint so later plans no longer read its sources."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def new_version() -> str:
    """A folder name that no other write uses; later ones sort behind earlier ones."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def _enter(spark: SparkSession, path: str, version: str, batch: int = 0) -> None:
    """Add one line to the list at ``path``; only now do readers see the version."""
    spark.range(1, numPartitions=1).select(F.lit(batch).cast("long").alias("batch"), F.lit(version).alias("version")).write.mode(
        "append"
    ).parquet(path)


def _entries(spark: SparkSession, path: str) -> list[tuple[int, str]]:
    """The lines of the list at ``path``, oldest first; none if there is no list yet."""
    try:
        return sorted((row.batch, row.version) for row in spark.read.schema("batch LONG, version STRING").parquet(path).collect())
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return []
        raise


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Store ``df`` as the new version of the table at ``path`` and return the stored rows.

    Frames read from earlier versions stay readable, so ``df`` may come from the table itself.
    """
    version = new_version()
    df.write.parquet(os.path.join(path, version))
    _enter(df.sparkSession, os.path.join(path, "versions"), version)
    return df.sparkSession.read.schema(df.schema).parquet(os.path.join(path, version))


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete version of the table that :func:`replace_table` keeps at ``path``."""
    versions = _entries(spark, os.path.join(path, "versions"))
    if not versions:
        raise FileNotFoundError(f"no complete version of a table at {path}")
    return spark.read.parquet(os.path.join(path, versions[-1][1]))


def _current_parts(spark: SparkSession, path: str) -> tuple[str, list[str], int]:
    """The newest full copy of a keyed table, the folders to read, and how many batches came after that copy."""
    full = _entries(spark, os.path.join(path, "full"))
    base = full[-1][1] if full else _FIRST
    # A batch that was repeated after a failure counts as written last.
    batches = dict(_entries(spark, os.path.join(path, "changes", base)))
    folders = ([base] if full else []) + list(batches.values())
    return base, [os.path.join(path, "data", folder) for folder in folders], len(batches)


def append_changes(rows: DataFrame, path: str, batch_id: int, keys: list[str], compact_every: int = COMPACT_EVERY) -> None:
    """Add the changed ``rows`` (one per key) of micro-batch ``batch_id`` to the keyed table at ``path``.

    Only the changed rows are written. A batch repeated after a failure takes
    the place of its first try. After ``compact_every`` batches the current
    rows are written out as one full copy from which readers start.
    """
    spark = rows.sparkSession
    base, _, waiting = _current_parts(spark, path)
    version = new_version()
    rows.withColumn("_batch", F.lit(batch_id).cast("long")).write.parquet(os.path.join(path, "data", version))
    _enter(spark, os.path.join(path, "changes", base), version, batch_id)
    if waiting + 1 >= compact_every:
        version = new_version()
        _newest(spark, path, keys).write.parquet(os.path.join(path, "data", version))
        _enter(spark, os.path.join(path, "full"), version, batch_id)


def _newest(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    _, folders, _ = _current_parts(spark, path)
    if not folders:
        raise FileNotFoundError(f"no batch has been written to {path}")
    rows = spark.read.parquet(*folders)
    values = [c for c in rows.columns if c not in keys]
    newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "_batch").alias("_row"))
    return newest.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values])


def read_current(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """The newest row per key of a table kept by :func:`append_changes`; NULL is a key like any other."""
    return _newest(spark, path, keys).drop("_batch")
