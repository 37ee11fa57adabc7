"""A compressed, searchable store of token ids.

Documents are encoded in ascending id order and cut into shards of about a
million ids. A shard is a *wavelet matrix*: the ids' bits are kept as one bit
string per binary digit, highest first, where each further string lists the
ids with a 0 in the previous digit before those with a 1. With counts of ones
at regular places this answers, without unpacking the shard:

* ``access(i)``: the id at place i,
* ``rank(id, i)``: how often an id occurs before place i,
* ``select(id, k)``: where it occurs for the k-th time.

Shards are rows of Parquet files written and committed by Spark, so a task
that is lost and repeated leaves one copy.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import tokenizers
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from slicewise.llm.batches import long_lists, read_documents, text_slices
from slicewise.sources.store import new_version, table_location

SHARD_TOKENS = 1 << 20
END_ID = 1
CACHED_WORDS = 1_000_000
#: Texts of Latin letters and usual signs, and the words that the tokenizer's own rule cuts them into once in lower case.
_LATIN = "A-Za-zÀ-ÖØ-öø-įı-ɏ"
_SIMPLE = re.compile(rf"[\t-\r\x20-~\u2010-\u2027\u2030-\u205e€{_LATIN}]*")
_WORD = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|[{_LATIN}]+|[0-9]|[^\s0-9{_LATIN}]+")
_CUT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
#: Ones are counted up to every 512th bit.
STEP = 512


@dataclass
class WaveletMatrix:
    """Ids as bit strings with rank and select; see the module's description."""

    length: int
    planes: Sequence[bytes]
    zeros: Sequence[int]
    counts: Sequence[np.ndarray]

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        bits = max(int(ids.max()).bit_length(), 1) if len(ids) else 1
        order = ids.astype(np.uint16 if bits <= 16 else np.uint32)
        planes, zeros, counts = [], [], []
        for digit in range(bits - 1, -1, -1):
            ones = (order >> digit & 1).astype(bool)
            low, high = np.flatnonzero(~ones), np.flatnonzero(ones)
            planes.append(np.packbits(ones).tobytes())
            zeros.append(len(low))
            counts.append(np.searchsorted(high, np.arange(0, len(order) + STEP, STEP)).astype(np.int32))
            order = np.concatenate((order.take(low), order.take(high)))
        return cls(len(ids), planes, zeros, counts)

    def ids(self) -> np.ndarray:
        """All ids in order."""
        out = np.zeros(self.length, np.uint16 if len(self.planes) <= 16 else np.uint32)
        for digit, (plane, zeros) in enumerate(zip(reversed(self.planes), reversed(self.zeros), strict=True)):
            ones = np.unpackbits(np.frombuffer(plane, np.uint8), count=self.length).view(bool)
            before = np.empty_like(out)
            before[np.flatnonzero(~ones)] = out[:zeros]
            before[np.flatnonzero(ones)] = out[zeros:]
            out = before | ones.astype(out.dtype) << digit
        return out.astype(np.uint32)

    def _ones(self, level: int, place: int) -> int:
        """Ones before ``place`` in a bit string."""
        start = place // STEP * STEP
        part = int.from_bytes(self.planes[level][start // 8 : -(-place // 8)], "big") >> (-place % 8)
        return int(self.counts[level][place // STEP]) + part.bit_count()

    def access(self, place: int) -> int:
        value = 0
        for level in range(len(self.planes)):
            bit = self.planes[level][place // 8] >> (7 - place % 8) & 1
            ones = self._ones(level, place)
            place = self.zeros[level] + ones if bit else place - ones
            value = value << 1 | bit
        return value

    def _range(self, value: int, stop: int) -> tuple[int, int]:
        """Where the occurrences of ``value`` before ``stop`` end up in the last order."""
        start = 0
        if value >> len(self.planes):
            return 0, 0
        for level in range(len(self.planes)):
            a, b = self._ones(level, start), self._ones(level, stop)
            one = value >> (len(self.planes) - 1 - level) & 1
            start, stop = (self.zeros[level] + a, self.zeros[level] + b) if one else (start - a, stop - b)
        return start, stop

    def rank(self, value: int, stop: int | None = None) -> int:
        start, end = self._range(value, self.length if stop is None else stop)
        return end - start

    def select(self, value: int, k: int) -> int:
        """Place of the k-th occurrence (from 0) of ``value``."""
        start, stop = self._range(value, self.length)
        if not 0 <= k < stop - start:
            raise IndexError(f"{value} occurs {stop - start} times")
        place = start + k
        for level in range(len(self.planes) - 1, -1, -1):
            one = value >> (len(self.planes) - 1 - level) & 1
            nth = place - self.zeros[level] if one else place
            low, high = 0, self.length
            while low < high:  # the first place with more than nth such bits up to it
                middle = (low + high) // 2
                ones = self._ones(level, middle + 1)
                if (ones if one else middle + 1 - ones) > nth:
                    high = middle
                else:
                    low = middle + 1
            place = low
        return place


class WordEncoder:
    """A tokenizer that drops white space, and so encodes each word by itself.

    The ids of words are remembered. Where the tokenizer cuts words by the
    usual rule after putting them in lower case, so does this class, and
    ``Word.`` costs nothing new after ``word`` and the full stop.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.library = tokenizers.Tokenizer.from_str(definition)
        self.stop = max(self.library.get_added_tokens_decoder())
        self.mark = self.library.id_to_token(self.stop)
        rule = json.loads(definition)
        steps = [*(rule["normalizer"] or {}).get("normalizers", ()), *(rule["pre_tokenizer"] or {}).get("pretokenizers", ())]
        patterns = [step["pattern"].get("Regex") for step in steps if "pattern" in step]
        self.cuts = {"type": "Lowercase"} in steps and _CUT in patterns and bool(rule["model"].get("end_of_word_suffix"))
        if self.cuts:
            names = self.library.get_vocab()
            self.ends = np.zeros(max(names.values()) + 1, bool)
            self.ends[[i for name, i in names.items() if name.endswith(rule["model"]["end_of_word_suffix"])]] = True
        self.words: dict[str, bytes] = {}
        self.parts: dict[str, bytes] = {}

    def _learn_words(self, words: list[str]) -> None:
        # One call for many words; each ends with the only id that ends a word.
        ids = np.array(self.library.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids, np.uint32)
        stops, data = (4 * np.flatnonzero(self.ends[ids]) + 4).tolist(), ids.tobytes()
        self.words.update((w, data[a:b]) for w, a, b in zip(words, [0, *stops[:-1]], stops, strict=True))

    def _learn_parts(self, words: list[str]) -> None:
        # One call for many words, with a special token between them to tell them apart.
        plain = [w for w in words if self.mark not in w]
        for part in (plain[i : i + 500] for i in range(0, len(plain), 500)):
            ids = np.array(self.library.encode_batch_fast([self.mark.join(part)], add_special_tokens=False)[0].ids, np.uint32)
            cuts = np.flatnonzero(np.concatenate(([True], ids == self.stop, [True])))
            data = ids.tobytes()
            self.parts.update((w, data[4 * a : 4 * (b - 1)]) for w, a, b in zip(part, cuts[:-1].tolist(), cuts[1:].tolist(), strict=True))
        for word in set(words).difference(plain):
            self.parts[word] = np.array(self.library.encode(word, add_special_tokens=False).ids, np.uint32).tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of every text as little-endian 32-bit numbers.

        What the texts have in common is looked up once, and new words are learned together.
        """
        simple = [self.cuts and "<|" not in t and _SIMPLE.fullmatch(t) is not None for t in texts]
        words = [_WORD.findall(t.lower()) if plain else t.split(" ") for t, plain in zip(texts, simple, strict=True)]
        ids = {}
        for kind, known, learn in ((True, self.words, self._learn_words), (False, self.parts, self._learn_parts)):
            every = set().union(*(own for own, plain in zip(words, simple, strict=True) if plain == kind))
            if new := every.difference(known):
                if len(known) + len(new) > CACHED_WORDS:
                    known.clear()
                    new = every
                learn(list(new))
            ids[kind] = {w: known[w] for w in every}
        return [b"".join(map(ids[plain].__getitem__, own)) for own, plain in zip(words, simple, strict=True)]


@cache
def _encoder(definition: str) -> WordEncoder:
    """One encoder per worker process, so that tasks share its words."""
    return WordEncoder(definition)


def load_tokenizer(path: str | None = None) -> str:
    """A tokenizer definition; by default ``word_bpe_49k.json`` in the folder ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


_SHARD = (
    "part int, shard int, before long, n_tokens long, doc_ids array<long>, lengths array<int>, "
    "zeros array<int>, planes array<binary>, counts array<binary>"
)


def _shards(definition, end_id: int, shard_tokens: int):
    def built(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(definition.value)
        end = np.uint32(end_id).tobytes()
        part, number, before = TaskContext.get().partitionId(), 0, 0

        def shard(doc_ids: list, texts: list[bytes]) -> pa.RecordBatch:
            matrix = WaveletMatrix.build(np.frombuffer(b"".join(texts), np.uint32))
            row = {
                "part": part, "shard": number, "before": before, "n_tokens": matrix.length,
                "doc_ids": doc_ids, "lengths": [len(t) // 4 for t in texts],
                "zeros": matrix.zeros, "planes": matrix.planes, "counts": [c.tobytes() for c in matrix.counts],
            }
            kinds = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32()),
                     pa.list_(pa.int32()), pa.list_(pa.binary()), pa.list_(pa.binary())]
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row.values(), kinds, strict=True)], list(row))

        doc_ids, texts, size = [], [], 0
        for batch in text_slices(batches):
            encoded = encoder.encode([t or "" for t in batch.column("text").to_pylist()])
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoded, strict=True):
                doc_ids.append(doc_id)
                texts.append(ids + end)
                size += len(texts[-1]) // 4
                if size >= shard_tokens:
                    yield shard(doc_ids, texts)
                    number, before = number + 1, before + size
                    doc_ids, texts, size = [], [], 0
        if texts:
            yield shard(doc_ids, texts)

    return built


def write_tokens(
    docs: DataFrame, path: str, definition: str | None = None, end_id: int = END_ID, shard_tokens: int = SHARD_TOKENS
) -> None:
    """Encode every row of ``docs`` (``doc_id``, ``text``) and write the shards to ``path``.

    Each document ends with ``end_id``; a null text counts as empty. Rows are
    in ascending doc_id order, null ids first; rows that share an id follow
    each other in an order that depends on their texts. A table at ``path``
    is replaced. Other columns of ``docs`` are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition or load_tokenizer())
    rows = docs.select(F.col("doc_id").cast("long"), "text")
    order = [F.col("doc_id"), F.crc32(F.coalesce("text", F.lit("")).cast("binary")), F.col("text")]
    (
        rows.repartitionByRange(*order[:2])
        .sortWithinPartitions(*order)
        .mapInArrow(_shards(shared, end_id, shard_tokens), _SHARD)
        .write.option("compression", "zstd")
        .parquet(path)
    )


def open_shard(row) -> WaveletMatrix:
    """The wavelet matrix of a row of the files."""
    return WaveletMatrix(row["n_tokens"], row["planes"], row["zeros"], [np.frombuffer(c, np.int32) for c in row["counts"]])


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            row = batch.slice(i, 1).to_pylist()[0]
            lengths = np.array(row["lengths"], np.int64)
            stops = np.cumsum(lengths)
            data = memoryview(open_shard(row).ids().tobytes())
            ids = [bytes(data[4 * a : 4 * b]) for a, b in zip((stops - lengths).tolist(), stops.tolist(), strict=True)]
            places = row["offset"] + row["before"] + stops - lengths
            yield pa.RecordBatch.from_arrays(
                [pa.array(row["doc_ids"], pa.int64()), pa.array(places), pa.array(lengths), pa.array(ids, pa.binary())],
                ["doc_id", "start", "n_tokens", "ids"],
            )


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Documents of the files at ``path``: ``doc_id, start, n_tokens, ids``.

    ``start`` counts the ids of all documents before it; ``ids`` are
    little-endian unsigned 32-bit numbers.
    """
    shards = spark.read.schema(_SHARD).parquet(path)
    # One row per written file; their parts are numbered in document order.
    totals = shards.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("offset"))
    return shards.join(F.broadcast(offsets), "part").mapInArrow(_unpack, "doc_id long, start long, n_tokens long, ids binary")


def _find(token: int):
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                matrix = open_shard(row)
                places = np.array([matrix.select(token, k) for k in range(matrix.rank(token))], np.int64)
                stops = np.cumsum(row["lengths"])
                at = np.searchsorted(stops, places, side="right")
                doc_ids = [row["doc_ids"][i] for i in at]
                inside = places - (stops - row["lengths"])[at]
                yield pa.RecordBatch.from_arrays([pa.array(doc_ids, pa.int64()), pa.array(inside)], ["doc_id", "place"])

    return found


def find_token(spark: SparkSession, path: str, token: int) -> DataFrame:
    """Every occurrence of an id: ``doc_id`` and its ``place`` in the document, without unpacking shards."""
    return spark.read.schema(_SHARD).parquet(path).mapInArrow(_find(token), "doc_id long, place long")


def indexed_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token files of the whole ``documents`` table, and describe each document from them."""
    path = table_location(spark, "token_index", new_version())
    write_tokens(read_documents(spark, data_dir), path)
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
