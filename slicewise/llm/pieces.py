"""SentencePiece encoding that keeps track of where each piece came from.

SentencePiece first normalises a text: at every position the longest match in
the model's compiled character map is replaced, blanks become a visible mark,
and a mark may be put in front. The segmentation then works on the result, so
its offsets don't fit the original. Here normalisation is done with a record
of the source bytes of every byte it writes, which projects each piece back
to a byte span of the original text.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slicewise.llm.batches import long_lists, read_documents, text_slices

MARK = "▁"
#: Words that an encoder remembers: the frequent ones, in some 20 MB of each worker process, which outlives its tasks.
CACHED_WORDS = 100_000


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Numbers and values of the fields of a protocol buffer message."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(message):
        field, kind = divmod(number(), 8)
        if kind == 0:
            yield field, number()
        else:
            size = {1: 8, 5: 4}.get(kind) or number()
            yield field, message[at : at + size]
            at += size


class CharacterMap:
    """The compiled character map of a model: a double-array trie over UTF-8 and its replacements."""

    def __init__(self, compiled: bytes):
        size = struct.unpack_from("<I", compiled)[0] if compiled else 0
        self.units = np.frombuffer(compiled, np.uint32, size // 4, 4).tolist() if size else []
        self.replacements = compiled[4 + size :]
        self.firsts = bytes(b for b in range(256) if self._step(self._root(), b) is not None) if size else b""

    def _root(self) -> int:
        return self._offset(self.units[0])

    @staticmethod
    def _offset(unit: int) -> int:
        return (unit >> 10) << ((unit & 0x200) >> 6)

    def _step(self, node: int, byte: int) -> tuple[int, int] | None:
        at = node ^ byte
        unit = self.units[at] if at < len(self.units) else 0
        return (at ^ self._offset(unit), unit) if unit & 0x800000FF == byte else None

    def longest(self, data: bytes, start: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest entry that ``data`` continues with at ``start``."""
        node, found = self._root(), None
        for at in range(start, len(data)):
            step = self._step(node, data[at])
            if step is None:
                break
            node, unit = step
            if unit & 0x100:
                value = self.units[node] & 0x7FFFFFFF
                found = at + 1 - start, self.replacements[value : self.replacements.index(0, value)]
        return found


class PieceEncoder:
    """A SentencePiece model with spans in the original text."""

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        spec = dict(_fields(next((v for k, v in _fields(model) if k == 3), b"")))
        self.map = CharacterMap(spec.get(2, b""))
        self.prefix, self.trim, self.escape = spec.get(3, 1), spec.get(4, 1), spec.get(5, 1)
        pieces = [self.library.id_to_piece(i) for i in range(self.library.get_piece_size())]
        self.widths = np.array(
            [0 if self.library.is_control(i) else 1 if self.library.is_byte(i) else len(p.encode()) for i, p in enumerate(pieces)]
        )
        # Where no piece goes on past a word's end, words are segmented independently and can be remembered.
        plain = not self.map.units and self.prefix and not self.trim and self.escape
        self.by_word = plain and not any(re.search(f"[^{MARK}]{MARK}", p) for p in pieces)
        self.opens = np.array([p.startswith(MARK) for p in pieces])
        self.words: dict[str, bytes] = {}

    def encode(self, text: str) -> np.ndarray:
        """The ids that the library gives ``text``."""
        if not self.by_word:
            return np.array(self.library.encode(text), np.int32)
        if not text:
            return np.zeros(0, np.int32)
        # The library doesn't tell the mark from the blank that it stands for.
        words = re.findall(" +[^ ]*", " " + text.replace(MARK, " "))
        new = [w for w in set(words) if w not in self.words]
        if new:
            if len(self.words) + len(new) > CACHED_WORDS:
                self.words.clear()
                new = list(set(words))
            self._learn(new)
        return np.frombuffer(b"".join(map(self.words.__getitem__, words)), np.int32)

    def _learn(self, words: list[str]) -> None:
        """Remember the ids of ``words``, each with its leading blanks."""
        odd = [w for w in words if w[1:2] in ("", " ")]
        for word in odd:
            ids = self.library.encode(word[1:]) if word != " " else [self.library.piece_to_id(MARK)]
            self.words[word] = np.array(ids, np.int32).tobytes()
        if len(odd) < len(words):
            # Encoded in one go; a piece that begins with the mark begins a word.
            plain = [w for w in words if w not in self.words]
            ids = np.array(self.library.encode("".join(plain)[1:]), np.int32)
            cuts = [*(4 * np.flatnonzero(self.opens[ids])).tolist(), 4 * len(ids)]
            data = ids.tobytes()
            self.words.update((w, data[a:b]) for w, a, b in zip(plain, cuts[:-1], cuts[1:], strict=True))

    def normalise(self, text: str) -> tuple[bytes, np.ndarray, np.ndarray]:
        """The normalised text with the start and end of the source of each of its bytes."""
        data = text.encode("utf-8", "replace")
        chunks, starts, ends = [], [], []

        def copy(a: int, b: int) -> None:
            chunks.append(data[a:b])
            starts.append(np.arange(a, b))
            ends.append(np.arange(a + 1, b + 1))

        at = 0
        if self.map.firsts:
            for m in re.finditer(b"[" + re.escape(self.map.firsts) + b"]", data):
                if m.start() >= at and (found := self.map.longest(data, m.start())):
                    copy(at, m.start())
                    at = m.start() + found[0]
                    chunks.append(found[1])
                    starts.append(np.full(len(found[1]), m.start()))
                    ends.append(np.full(len(found[1]), at))
        copy(at, len(data))
        out, start, end = np.frombuffer(b"".join(chunks), np.uint8), np.concatenate(starts), np.concatenate(ends)
        blank = out == 0x20
        if self.trim:
            keep = ~blank
            keep[1:] |= ~blank[:-1]
            if len(out) and blank[0]:
                keep[0] = False
            last = np.flatnonzero(~blank)
            keep[last[-1] + 1 if len(last) else 0 :] = False
            out, start, end, blank = out[keep], start[keep], end[keep], blank[keep]
        written = out.tobytes()
        if self.prefix and written:
            written = b" " + written
            start, end = np.concatenate((start[:1], start)), np.concatenate((start[:1], end))
            blank = np.concatenate(([True], blank))
        if self.escape:
            width = np.where(blank, len(MARK.encode()), 1)
            start, end = np.repeat(start, width), np.repeat(end, width)
            written = written.replace(b" ", MARK.encode())
        return written, start, end

    def spans(self, text: str, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and last (exclusive) byte in ``text`` of what each piece stands for."""
        if not len(ids):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        _, start, end = self.normalise(text)
        widths = self.widths[ids]
        if (unknown := ids == self.library.unk_id()).any():  # an unknown piece is as long as what it covers
            surfaces = self.library.encode(text, out_type=str)
            widths[unknown] = [len(surfaces[i].encode()) for i in np.flatnonzero(unknown)]
        stop = np.cumsum(widths)
        return start[stop - widths], end[stop - 1]


@cache
def _encoder(model: bytes) -> PieceEncoder:
    """One encoder per worker process, so that tasks share its words."""
    return PieceEncoder(model)


def load_model(path: str | None = None) -> bytes:
    """A model file's bytes; by default ``piece_bpe_32k.model`` in the folder ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def _encode(model):
    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model.value)
        end = np.array([encoder.library.eos_id()], np.int32)
        for batch in text_slices(batches):
            ids, starts, ends, decoded = [], [], [], []
            for text in batch.column("text").to_pylist():
                own = encoder.encode(text or "")
                a, b = encoder.spans(text or "", own)
                size = len((text or "").encode())
                ids.append(np.concatenate((own, end)))
                starts.append(np.append(a, size).astype(np.int32))
                ends.append(np.append(b, size).astype(np.int32))
                decoded.append(encoder.library.decode(ids[-1].tolist()))
            lengths = np.fromiter(map(len, ids), np.int64, len(ids))
            lists = [long_lists(np.concatenate(x), lengths) for x in (ids, starts, ends)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *lists, pa.array(decoded, pa.string())], ["doc_id", "ids", "starts", "ends", "decoded"]
            )

    return encoded


def encode_pieces(docs: DataFrame, model: bytes | None = None) -> DataFrame:
    """Encode every row of ``docs`` (``doc_id``, ``text``) with a SentencePiece model.

    Returns ``doc_id``, ``ids`` (with the model's end id last), ``starts`` and
    ``ends`` (byte span of each piece in the original UTF-8 text) and
    ``decoded`` (what the ids decode to). Null counts as an empty text, which
    has the end id only. The model, whose size is fixed, is sent to each
    executor once. Other columns of ``docs`` are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model or load_model())
    schema = "doc_id long, ids array<int>, starts array<int>, ends array<int>, decoded string"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_encode(shared), schema)


def digest_pieces(docs: DataFrame, model: bytes | None = None) -> DataFrame:
    """Per row of ``docs`` the number of ids and SHA-256 digests of ids and decoded text."""
    return encode_pieces(docs, model).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of the encoded and decoded texts of the whole ``documents`` table."""
    return digest_pieces(read_documents(spark, data_dir))
