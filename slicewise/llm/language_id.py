"""Language identification by known words, backing off to shorter and shorter letter groups.

A word seen in training scores by its log frequency in each language. An
unseen word scores by the longest of its letter groups (five letters down to
one, word ends included) that training knows. A document belongs to the
language with the highest total.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slicewise.llm.batches import read_documents, text_slices
from slicewise.llm.sampling import fold, per_label_sample

#: Labelled documents per language that the model is fitted on.
TRAINING_DOCUMENTS = 500
LONGEST_GROUP = 5
CACHED_WORDS = 500_000
#: Words and letter groups count if the sample holds them at least this often; rarer ones tell little and fill the model.
LEAST_COUNT = 4
_WORD = re.compile(r"[^\W\d_]+")


def _has_letter(word: str) -> bool:
    """False for words of numeric signs alone, such as ½."""
    return word.isalpha() or any(map(str.isalpha, word))


def _groups(word: str, size: int) -> list[str]:
    """Letter groups of a word; single letters leave the word ends out."""
    marked = word if size == 1 else f"^{word}$"
    return [f"{size}{marked[i : i + size]}" for i in range(len(marked) - size + 1)]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        counts: dict[str, Counter] = {}
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist(), strict=True):
            counts.setdefault(lang, Counter()).update(_WORD.findall((text or "").lower()))
        for lang, words in counts.items():
            own = counts[lang] = Counter({f"w{word}": n for word, n in words.items() if _has_letter(word)})
            for word, n in words.items() if own else ():
                for size in range(1, LONGEST_GROUP + 1):
                    for group in _groups(word, size):
                        own[group] += n
        rows = [(lang, part, n) for lang, own in counts.items() for part, n in own.items()]
        columns = zip(*rows, strict=True) if rows else ([], [], [])
        kinds = (pa.string(), pa.string(), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["lang", "part", "n"])


class LanguageModel:
    """Log frequencies of words and letter groups per language."""

    def __init__(self, languages: list[str], parts: dict[str, tuple[float, ...]]):
        self.languages, self.parts = languages, parts
        self.rows: dict[str, int] = {}
        self.signs: set[str] = set()
        self.scores = np.zeros((0, len(languages)), np.float32)

    def score(self, word: str) -> tuple[float, ...]:
        known = self.parts.get(f"w{word}")
        size = LONGEST_GROUP
        while known is None and size:
            found = [s for g in _groups(word, size) if (s := self.parts.get(g)) is not None]
            known = tuple(sum(s) / len(found) for s in zip(*found, strict=True)) if found else None
            size -= 1
        return known or (0.0,) * len(self.languages)

    def predict(self, texts: list[str]) -> list[tuple[str, float]]:
        """Language and its probability for each text; ``und`` where there is no letter."""
        words = [_WORD.findall(t.lower()) for t in texts]
        new = {w for own in words for w in own if w not in self.rows}
        if len(self.rows) + len(new) > CACHED_WORDS:
            self.rows, self.scores, new = {}, self.scores[:0], {w for own in words for w in own}
        if new:
            self.signs.update(w for w in new if not _has_letter(w))
            self.rows.update(zip(new, range(len(self.rows), len(self.rows) + len(new)), strict=True))
            self.scores = np.concatenate((self.scores, np.array([self.score(w) for w in new], np.float32)))
        out = []
        for own in words:
            if not self.signs.isdisjoint(own):
                own = [w for w in own if w not in self.signs]
            if not own or not self.languages:
                out.append(("und", 0.0))
                continue
            total = self.scores[np.fromiter(map(self.rows.__getitem__, own), np.int64, len(own))].sum(0, dtype=np.float64)
            best = int(total.argmax())
            out.append((self.languages[best], float(1 / np.exp(total - total[best]).sum())))
        return out


def fit_languages(labelled: DataFrame, most: int = TRAINING_DOCUMENTS) -> LanguageModel:
    """Fit a model on about ``most`` documents per language of ``labelled`` (``doc_id``, ``text``, ``lang``)."""
    sample = per_label_sample(labelled.select("doc_id", "text", "lang"), "lang", "doc_id", most)
    counts = (
        sample.select("text", "lang").mapInArrow(_count, "lang string, part string, n long")
        .groupBy("part", "lang").agg(F.sum("n").alias("n"))
        .groupBy("part").agg(F.map_from_entries(F.collect_list(F.struct("lang", "n"))).alias("n"), F.sum("n").alias("all"))
        .filter(F.col("all") >= LEAST_COUNT)
        .select("part", "n").toArrow().to_pydict()
    )
    languages = sorted({lang for entry in counts["n"] for lang, _ in entry})
    place = {lang: i for i, lang in enumerate(languages)}
    table = np.full((len(counts["part"]), len(languages)), 0.5, np.float32)
    for row, entry in zip(table, counts["n"], strict=True):
        for lang, n in entry:
            row[place[lang]] += n
    kinds = np.array([part[0] for part in counts["part"]])
    for kind in set(kinds):
        table[kinds == kind] /= table[kinds == kind].sum(0)
    return LanguageModel(languages, dict(zip(counts["part"], map(tuple, np.log(table).tolist()), strict=True)))


def _predict(model):
    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            found = model.value.predict([t or "" for t in batch.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                ["doc_id", "lang_pred", "score"],
            )

    return predicted


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score`` of every row of ``docs`` (``doc_id``, ``text``).

    ``score`` is the probability among the model's languages. Null texts and
    texts without a letter get ``und`` and 0. Of equally likely languages the
    first in alphabetical order is given. Other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(_predict(shared), "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Languages of the whole ``documents`` table, learned from three of its four folds."""
    docs = read_documents(spark, data_dir)
    model = fit_languages(docs.filter(fold("doc_id", 4) != 2))
    return identify_languages(docs, model).select(
        "doc_id", F.coalesce(fold("doc_id", 4) == 2, F.lit(False)).alias("held_out"), "lang_pred", "score"
    )
