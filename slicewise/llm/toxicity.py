"""Toxicity of documents learned from labels of whole documents.

Only documents are labelled, but it is single sentences that offend. Each
sentence gets a probability from its words; a document is toxic if at least
one sentence is (noisy-or). Fitting the sentence weights through that rule
on document labels teaches which sentences are to blame, so they can be
pointed out later.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slicewise.llm.batches import read_documents, text_slices
from slicewise.llm.sampling import fold, per_label_sample

#: Labelled documents of each class that the model is fitted on.
TRAINING_DOCUMENTS = 3_000
#: Longer documents, in characters, are scored but not used for fitting, which bounds what the driver holds.
LONGEST_TRAINED = 50_000
#: Words and stems count if at least this many training documents hold them; rarer ones can't be told from chance.
LEAST_DOCUMENTS = 5
#: A word also counts by its first letters, so that inflected forms are learned together.
STEMS = (5, 6, 7)
CACHED_WORDS = 500_000
_SENTENCE = re.compile(r"[^.!?\n]+[.!?]*")
_WORD = re.compile(r"[^\W\d_]+")


def _features(word: str) -> list[str]:
    return [word, *[word[:n] + "-" for n in STEMS if len(word) >= n]]


class SentenceModel:
    """Log-odds per word and stem, and of a sentence without any known one."""

    def __init__(self, weights: dict[str, float], bias: float):
        self.weights, self.bias = weights, bias
        self.words: dict[str, float] = {}

    def _weight(self, word: str) -> float:
        if (known := self.words.get(word)) is None:
            if len(self.words) >= CACHED_WORDS:
                self.words.clear()
            known = self.words[word] = sum(self.weights.get(f, 0.0) for f in _features(word))
        return known

    def sentences(self, text: str) -> tuple[list[tuple[int, int]], np.ndarray]:
        """Places and probabilities of the sentences of ``text``."""
        places, scores = [], []
        for m in _SENTENCE.finditer(text):
            places.append(m.span())
            scores.append(sum(map(self._weight, set(_WORD.findall(m[0].lower())))))
        return places, _sigmoid(np.array(scores, np.float64) + self.bias)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _features_of(text: str | None) -> list[list[str]]:
    """Distinct words and stems of each sentence."""
    return [[f for w in set(_WORD.findall(s)) for f in _features(w)] for s in _SENTENCE.findall((text or "").lower())]


def _document_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        own = [f for t in batch.column("text").to_pylist() for f in {f for s in _features_of(t) for f in s}]
        yield pa.RecordBatch.from_arrays([pa.array(own, pa.string())], ["feature"])


def _known_features(place):
    def known(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of = place.value
        for batch in text_slices(batches):
            words, sizes = [], []
            for text in batch.column("text").to_pylist():
                found = [[of[f] for f in s if f in of] for s in _features_of(text)] or [[]]
                words.append(np.array([f for s in found for f in s], np.int32).tobytes())
                sizes.append(np.array([len(s) for s in found], np.int32).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(words), pa.array(sizes)], ["toxic", "words", "sizes"])

    return known


@dataclass
class _Block:
    """Some training documents: the features of their sentences, and which sentence and document they belong to."""

    toxic: np.ndarray
    word: np.ndarray
    sentence: np.ndarray
    document: np.ndarray


def _blocks(rows: pa.Table, documents: int = 500) -> list[_Block]:
    """Training documents in small blocks, so that each step of the fit needs little memory."""
    out = []
    for start in range(0, rows.num_rows, documents):
        part = rows.slice(start, documents)
        sizes = [np.frombuffer(s, np.int32) for s in part.column("sizes").to_pylist()]
        every = np.concatenate(sizes)
        out.append(
            _Block(
                part.column("toxic").to_numpy(),
                np.frombuffer(b"".join(part.column("words").to_pylist()), np.int32),
                np.repeat(np.arange(len(every), dtype=np.int32), every),
                np.repeat(np.arange(len(sizes)), [len(s) for s in sizes]),
            )
        )
    return out


def fit_toxicity(labelled: DataFrame, rounds: int = 300, rate: float = 0.1, penalty: float = 2e-4) -> SentenceModel:
    """Fit sentence weights on ``labelled`` (``toxic`` 0 or 1, ``text``), a bounded sample.

    Only what several documents hold is sent to the driver. Without rows the
    model finds nothing toxic.
    """
    sample = labelled.select("text", F.col("toxic").cast("int").alias("toxic")).filter(
        F.coalesce(F.length("text") <= LONGEST_TRAINED, F.lit(True))
    )
    common = (
        sample.mapInArrow(_document_features, "feature string").groupBy("feature").count()
        .filter(F.col("count") >= LEAST_DOCUMENTS).toArrow().column("feature").to_pylist()
    )
    place = {w: i for i, w in enumerate(sorted(common))}
    shared = labelled.sparkSession.sparkContext.broadcast(place)
    blocks = _blocks(sample.mapInArrow(_known_features(shared), "toxic int, words binary, sizes binary").toArrow())
    if not blocks:
        return SentenceModel({}, -10.0)
    count = sum(len(b.toxic) for b in blocks)
    # Adam on the noisy-or likelihood; the last weight is the bias.
    weights = np.zeros(len(place) + 1)
    weights[-1] = -4.0
    first, second = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, rounds + 1):
        slope = np.zeros_like(weights)
        for b in blocks:
            chance = _sigmoid(np.bincount(b.sentence, weights[b.word], len(b.document)) + weights[-1])
            clean = np.exp(np.bincount(b.document, np.log1p(-np.minimum(chance, 1 - 1e-9)), len(b.toxic)))
            # Derivative of the log-likelihood with respect to a sentence's log-odds.
            blame = np.where(b.toxic == 1, clean / np.maximum(1 - clean, 1e-9), -1.0)[b.document] * chance
            slope[:-1] += np.bincount(b.word, blame[b.sentence], len(place))
            slope[-1] += blame.sum()
        slope /= count
        slope[:-1] -= penalty * np.sign(weights[:-1])
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
        weights += rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return SentenceModel(dict(zip(place, weights[:-1].tolist(), strict=True)), float(weights[-1]))


def _score(model):
    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sentence = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])
        for batch in text_slices(batches):
            scores, found = [], []
            for text in batch.column("text").to_pylist():
                places, chances = model.value.sentences(text or "")
                scores.append(float(1 - np.exp(np.log1p(-chances).sum())))
                found.append(
                    [{"start": a, "end": b, "score": float(chances[i])} for i, (a, b) in enumerate(places) if chances[i] >= 0.5]
                )
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(scores), pa.array(found, pa.list_(sentence))], ["doc_id", "score", "sentences"]
            )

    return scored


def score_toxicity(docs: DataFrame, model: SentenceModel) -> DataFrame:
    """``doc_id, score, sentences`` of every row of ``docs`` (``doc_id``, ``text``).

    ``score`` is the chance that a sentence offends; ``sentences`` gives the
    place (code points) and score of those that more likely do than not. Null
    and empty texts have no sentences and score 0. Other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(_score(shared), "doc_id long, score double, sentences array<struct<start:int,end:int,score:double>>")


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of the whole ``documents`` table, learned from four of five folds of ``labels``."""
    docs = read_documents(spark, data_dir)
    labels = spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet").filter(fold("doc_id", 5) != 0)
    # A document labelled twice counts as toxic if either label says so.
    labels = labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample = per_label_sample(labels, "toxic", "doc_id", TRAINING_DOCUMENTS)
    model = fit_toxicity(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id"))
    return score_toxicity(docs, model).select(
        "doc_id", F.coalesce(fold("doc_id", 5) == 0, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"), "sentences",
    )
