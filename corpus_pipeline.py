"""Preparing a training corpus: from raw documents to token ids.

:data:`STAGES` lists the steps in order. Each takes ``(spark, docs, data_dir)``
and returns the documents it passes on; :func:`run` writes every step's result
as Parquet in the session's table store, in a folder of its own for every run,
and feeds it to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slicewise.llm.batches import read_documents
from slicewise.llm.jaccard_join import near_duplicates
from slicewise.llm.pieces import encode_pieces
from slicewise.llm.quality_rules import judge
from slicewise.llm.secret_scan import redact_secrets
from slicewise.llm.source_mix import take_mix
from slicewise.sources.store import new_version, table_location


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that a quality rule rejects (null and empty texts among them)."""
    # As a filter, the verdict would be computed anew for each measure in it.
    return judge(docs).select(F.inline(F.when(F.col("kept"), F.array("row"))))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Of exactly repeated rows one stays. Documents with a null id, and different
    texts that share an id, are only dropped if all of them have a smaller copy.
    """
    groups = near_duplicates(docs)
    found = groups.groupBy("doc_id").agg(
        F.count("*").alias("rows"), F.bool_and(F.coalesce(F.col("doc_id") != F.col("component_id"), F.lit(False))).alias("gone")
    ).filter("gone or rows > 1")
    # The documents' own columns stay in one field, whatever their names are.
    rows = docs.select(F.col("doc_id").alias("of"), F.struct("*").alias("row"))
    marked = rows.join(found, rows["of"].eqNullSafe(found["doc_id"]), "left").filter("not coalesce(gone, false)")
    repeated = marked.filter("rows > 1").withColumn("text", F.col("row.text")).dropDuplicates(["of", "text"])
    return marked.filter("rows is null or rows = 1").select("row.*").union(repeated.select("row.*"))


def remove_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets in the texts by short notes; null and empty texts stay as they are, and so do repeated rows."""
    clean = redact_secrets(docs)
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return clean


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take documents of each source up to its target; a document taken twice is there twice.

    Documents without words take no room, null sources form one source, and rows that tie are told apart by hashes.
    """
    return take_mix(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document, with the byte span of every piece and the decoded text; a null text counts as empty."""
    return encode_pieces(docs).withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("quality_rules", keep_good),
    ("near_duplicates", keep_one_of_each),
    ("secrets", remove_secrets),
    ("source_mix", mix),
    ("pieces", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take the ``documents`` table of ``data_dir`` through all stages; returns the last one's rows."""
    docs, version = read_documents(spark, data_dir), new_version()
    for name, stage in STAGES:
        path = table_location(spark, "corpus_pipeline", version, name)
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
