"""Finding licence notices with a classifier that is trained on the corpus itself.

Paragraphs of a bounded sample are labelled by comparison with known notices,
and a logistic regression over hashed word n-grams learns the licence
families from them, with everything else as the class ``unknown``. Each
paragraph of the corpus is then classified; a family must be likely enough,
by a threshold set on the unknown paragraphs of the sample, and the words of
one of its notices must be there too.

All steps are DataFrame and Spark ML operations inside the JVM.
"""

from __future__ import annotations

import re
from itertools import pairwise

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slicewise.llm.batches import read_documents
from slicewise.sources.store import cut_lineage

UNKNOWN = "unknown"
#: Short notices by which software and texts state their licence.
NOTICES = {
    "apache": ["Licensed under the Apache License, Version 2.0"],
    "mit": ["Released under the MIT License", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"],
    "gpl": ["licensed under the GNU General Public License", "under the terms of the GNU General Public License as published by the Free Software Foundation"],
    "bsd": ["Redistribution and use in source and binary forms, with or without modification, are permitted", "Licensed under the BSD License"],
    "cc-by-nc": ["Licensed under CC BY-NC", "licensed under a Creative Commons Attribution-NonCommercial License"],
    "cc-by": ["Licensed under CC BY", "licensed under a Creative Commons Attribution License"],
    "mpl": ["This Source Code Form is subject to the terms of the Mozilla Public License"],
}
#: The word before a licence's short name, which starts with its family: ``SPDX-License-Identifier: GPL-2.0-only``.
TAG = "spdx-license-identifier"
#: Documents of the corpus, about, whose paragraphs the classifier is fitted on.
TRAINING_DOCUMENTS = 1_000
FEATURES = 1 << 13
#: Share of a notice's word pairs that a paragraph must hold.
CONFIRMED = 0.8
#: Share of unknown paragraphs that may look like a licence to the classifier alone.
FALSE_ALARMS = 0.001
#: Lines behind which a new paragraph begins: blank ones, and those that end a sentence. Others are wrapped.
LAST_LINE = r"[.!?:][\x20\t\r]*$|^[\x20\t\r]*$"


def _words(text: Column) -> Column:
    """Lower-case words; a licence tag is cut down to the family that its short name starts with."""
    families = "|".join(sorted(NOTICES, key=len, reverse=True))
    plain = F.regexp_replace(F.lower(text), rf"{TAG}:\s*({families})\S*", f"{TAG} $1")
    return F.array_remove(F.split(plain, r"[^\p{L}\p{N}-]+"), "")


def paragraphs(docs: DataFrame) -> DataFrame:
    """Paragraphs with a word of every row of ``docs``: ``doc_id, line`` (their first, from 0), ``lines, words``."""
    starts = F.transform("lines", lambda _, i: F.when((i == 0) | F.get("lines", i - 1).rlike(LAST_LINE), i))
    parts = F.transform("starts", lambda at, k: F.struct(
        at.alias("line"),
        F.slice("lines", at + 1, F.coalesce(F.get("starts", k + 1), F.size("lines")) - at).alias("lines"),
    ))
    worded = F.transform(parts, lambda p: F.struct(p["line"], p["lines"], _words(F.array_join(p["lines"], "\n")).alias("words")))
    return (
        docs.select(F.col("doc_id").cast("long"), F.split("text", "\n").alias("lines"))
        .withColumn("starts", F.array_compact(starts))
        .select("doc_id", F.inline(F.filter(worded, lambda p: F.size(p["words"]) > 0)))
    )


def _notice_pairs() -> list[tuple[str, str, list[str]]]:
    """Family, first word and word pairs of every notice, tags included."""
    out = []
    for family, notices in NOTICES.items():
        for notice in [*notices, f"{TAG} {family}"]:
            words = re.findall(r"[^\W_](?:[^\W_]|-)*", notice.lower())
            out.append((family, words[0], sorted({f"{a} {b}" for a, b in pairwise(words)})))
    return out


def closest_notice(pairs: Column) -> Column:
    """The notice that word ``pairs`` cover best: ``share`` covered, ``length, family`` and ``first`` word."""
    return F.array_max(F.array(*[
        F.struct(
            (F.size(F.array_intersect(pairs, F.array(*map(F.lit, own)))) / len(own)).alias("share"),
            F.lit(len(own)).alias("length"), F.lit(family).alias("family"), F.lit(first).alias("first"),
        )
        for family, first, own in _notice_pairs()
    ]))


def _paired(rows: DataFrame) -> DataFrame:
    return NGram(n=2, inputCol="words", outputCol="pairs").transform(rows)


def _features(rows: DataFrame) -> DataFrame:
    """``rows`` with hashed words and word pairs."""
    grams = rows.withColumn("grams", F.concat("words", "pairs"))
    return HashingTF(numFeatures=FEATURES, binary=True, inputCol="grams", outputCol="features").transform(grams).drop("grams")


def fit_licenses(docs: DataFrame, most: int = TRAINING_DOCUMENTS) -> tuple[PipelineModel, float]:
    """The fitted classifier and the likelihood from which a family counts; known notices and one other sentence take part."""
    chance = min(1.0, most / max(1, docs.count()))
    sampled = docs.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(chance * (1 << 30)))
    texts = [n for family, notices in NOTICES.items() for n in [*notices, f"{TAG}: {family}"]]
    known = docs.sparkSession.createDataFrame([(t,) for t in [*texts, "A sentence about something else"]], "text string")
    rows = _paired(paragraphs(sampled).select("words").union(known.select(_words(F.col("text")))))
    labelled = cut_lineage(
        rows.withColumn("notice", closest_notice(F.col("pairs"))).select(
            "words", "pairs", F.when(F.col("notice.share") >= CONFIRMED, F.col("notice.family")).otherwise(UNKNOWN).alias("family")
        )
    )
    model = Pipeline(stages=[
        StringIndexer(inputCol="family", outputCol="label", stringOrderType="alphabetAsc"),
        LogisticRegression(maxIter=20, regParam=1e-4, family="multinomial"),
    ]).fit(_features(labelled))
    # Calibrate on what is no notice: at most this many of those paragraphs may pass.
    unknown = labelled.filter(F.col("family") == UNKNOWN).drop("family")
    allowed = int(FALSE_ALARMS * unknown.count())
    wrong = [row[0] for row in _classified(model, unknown).orderBy(F.desc("likelihood")).select("likelihood").head(allowed + 1)]
    return model, max(0.5, wrong[-1]) if len(wrong) > allowed else 0.5


def _classified(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """The paragraphs whose likeliest class is a licence family, with ``family`` and its ``likelihood``."""
    names, classifier = model.stages[0].labels, model.stages[1]
    at = F.col("prediction").cast("int") + 1
    found = F.struct(
        *rows.columns, F.element_at(F.array(*map(F.lit, names)), at).alias("family"),
        F.element_at(vector_to_array("probability"), at).alias("likelihood"),
    )
    # Later steps on the few rows that remain can't be moved ahead of an inline.
    return classifier.transform(_features(rows)).select(
        F.inline(F.when(F.col("prediction") != names.index(UNKNOWN), F.array(found)))
    )


def find_licenses(docs: DataFrame) -> DataFrame:
    """Licence notices in every row of ``docs`` (``doc_id``, ``text``), also when they are wrapped over lines.

    Returns one row per paragraph with a notice: ``doc_id, line`` (from 0, where
    the notice's first word stands), ``family, likelihood, share`` (of the closest
    notice's word pairs) and ``text``. Null and empty texts have none; repeated
    rows repeat theirs. Other columns are not read.
    """
    model, limit = fit_licenses(docs)
    likely = _classified(model, _paired(paragraphs(docs))).filter(F.col("likelihood") >= limit)
    first = F.array_position(F.transform("lines", lambda x: F.contains(F.lower(x), F.col("notice.first"))), True)
    return (
        likely.withColumn("notice", closest_notice(F.col("pairs")))
        .filter((F.col("notice.share") >= CONFIRMED) & (F.col("notice.family") == F.col("family")))
        .select(
            "doc_id", (F.col("line") + F.greatest(first, F.lit(1)) - 1).cast("int").alias("line"), "family", "likelihood",
            F.col("notice.share").alias("share"), F.array_join("lines", "\n").alias("text"),
        )
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices of the whole ``documents`` table."""
    return find_licenses(read_documents(spark, data_dir))
