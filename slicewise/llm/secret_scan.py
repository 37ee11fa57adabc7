"""Finding secrets in documents, also when they are encoded.

Each text is scanned as it stands. Stretches that look encoded (percent
escapes, Unicode escapes, base64, and gzip or zlib data inside base64) are
then unwrapped and put on a worklist; every layer is scanned and unwrapped
again until nothing new appears. Layers seen before are skipped, so encodings
that lead back to themselves end. A secret found in a layer is reported at the
place in the original text that it came from. Layers may hold any bytes:
secrets and encodings are ASCII, so bytes are read as Latin-1, one character each.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator
from urllib.parse import unquote_to_bytes

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slicewise.llm.batches import read_documents, text_slices

KINDS = ("assign", "access", "hex")
_ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{32,}")

_PERCENT = re.compile(r"(?<![!-~])[!-~]*%[0-9A-Fa-f]{2}[!-~]*")
_PERCENT_ESCAPE = re.compile(r"%[0-9A-Fa-f]{2}")
_ESCAPES = re.compile(r"(?<![!-~])[!-~]*\\(?:u[0-9A-Fa-f]{4}|x[0-9A-Fa-f]{2})[!-~]*")
_ESCAPE = re.compile(r"\\(?:u([0-9A-Fa-f]{4})|x([0-9A-Fa-f]{2}))")
#: Base64 characters of the shortest secret, ``token=`` and eight characters.
SHORTEST = 19
#: Long runs of base64 characters, and those that go on over single line breaks, indented or not.
_BASE64 = re.compile(
    r"(?<![B])(?=[B]{%d}|[B]+\r?\n[\x20\t]*[B])[B]+(?:\r?\n[\x20\t]*[B]+)*={0,2}".replace("B", "A-Za-z0-9+/_-") % SHORTEST
)
_STANDARD = {ord("-"): "+", ord("_"): "/", **dict.fromkeys(map(ord, "=\r\n\x20\t"))}
_PART = re.compile(r"[A-Za-z0-9+]+|[/_-]")
_CONTROLS = bytes({*range(32), 127} - {9, 10, 13})
_COMPRESSED = re.compile(rb"\x1f\x8b\x08|\x78[\x01\x5e\x9c\xda]")
#: Unfolded data is scanned in pieces of about this many bytes, each with the last half of the one before.
PIECE_BYTES = 64 << 20
_STEP = 1 << 16

Span = tuple[int, int, str]
Place = Callable[[int, int], tuple[int, int]]


def _find(text: str) -> Iterator[Span]:
    """Secrets written plainly in ``text``; shorter matches than each kind's least length don't count."""
    for m in _ASSIGN.finditer(text):
        if len(m[1]) >= 8:
            yield m.start(), m.end(), "assign"
    if "AKIA" in text:
        for m in _ACCESS.finditer(text):
            if m.end() - m.start() >= 16:
                yield m.start(), m.end(), "access"
    for m in _HEX.finditer(text):
        yield m.start(), m.end(), "hex"


def _inflate(data: bytes, at: int) -> Iterator[tuple[bytes, int, bool]]:
    """What gzip or zlib data from ``at`` on unfolds to, in small parts.

    With each part come the place reached in ``data`` and whether the data is
    complete there. Gzip members in a row are one text; damaged data is
    unfolded up to the damage.
    """
    step, stream = _STEP, zlib.decompressobj(47)
    while at < len(data):
        fed, before = data[at : at + step], stream.copy()
        try:
            out = stream.decompress(fed, 16 * _STEP)
        except zlib.error:
            if step == 1:
                return
            stream, step = before, 1
            continue
        at += len(fed) - len(stream.unconsumed_tail) - len(stream.unused_data)
        yield out, at, stream.eof
        if stream.eof:
            if data[at : at + 3] != b"\x1f\x8b\x08":
                return
            step, stream = _STEP, zlib.decompressobj(47)
    yield stream.flush(), at, stream.eof


def _pieces(data: bytes, at: int) -> Iterator[str]:
    """All that the compressed data at ``at`` unfolds to, in overlapping pieces."""
    held, fresh = bytearray(), False
    for out, _, _ in _inflate(data, at):
        held += out
        fresh = fresh or bool(out)
        if len(held) >= PIECE_BYTES:
            yield held.decode("latin-1")
            del held[: -(PIECE_BYTES // 2)]
            fresh = False
    if fresh:
        yield held.decode("latin-1")


def _is_text(data: bytes) -> bool:
    """Whether ``data`` is mostly text, which characters decoded out of step are not."""
    return 4 * len(data.decode("utf-8", "ignore").encode().translate(None, _CONTROLS)) >= 3 * len(data)


def _around(run: re.Match, offset: int, data: bytes) -> Place:
    """Maps ranges of ``data``, which is ``run`` decoded from its character ``offset`` on, to places in the text.

    A place takes in its whole part of the run and the parts beside it that
    decode to text too, but not others, such as the start of a path.
    """
    starts, places, last = [], [], (0, 0, 0, 0)

    def place(start: int, end: int) -> tuple[int, int]:
        nonlocal last
        if last[0] <= start and end <= last[1]:
            return last[2:]
        if not starts:
            at = 0
            for m in _PART.finditer(run[0]):
                starts.append(at)
                places.append(run.start() + m.start())
                at += len(m[0])
            starts.append(at)
        count = len(places)
        low, high = offset + start * 4 // 3, min(offset - (-end * 4 // 3), starts[-1])
        k = own = bisect_right(starts, low) - 1
        first, left = places[k] + low - starts[k], start
        while k >= 0 and starts[k] >= offset:
            byte = -((offset - starts[k]) * 3 // 4)
            in_step = (starts[k] - offset) % 4 == 0
            if k == own or left - byte >= 3 or starts[k] == offset:
                if not (k == own and in_step or _is_text(data[byte:left])):
                    break
                if in_step:
                    first, left = places[k], byte
            k -= 1
        k = own = bisect_right(starts, high - 1) - 1
        final, right = places[k] + high - starts[k], end
        while k < count:
            byte = (starts[k + 1] - offset) * 3 // 4
            if k == own or byte - right >= 3 or k == count - 1:
                if k != own and not _is_text(data[right:byte]):
                    break
                final, right = places[k] + starts[k + 1] - starts[k], max(right, byte)
                if k == count - 1:
                    final = run.end()
            k += 1
        last = left, right, first, final
        return first, final

    return place


def _between(run: re.Match, escapes: re.Pattern) -> Place:
    """Maps ranges of ``run`` with each of its ``escapes`` as one character to places in the text."""
    decoded, longer = [], [0]
    for m in escapes.finditer(run[0]):
        decoded.append(m.start() - longer[-1])
        longer.append(longer[-1] + len(m[0]) - 1)
    source = lambda at: run.start() + at + longer[bisect_left(decoded, at)]
    return lambda start, end: (source(start), source(end))


def _unwrap(text: str) -> Iterator[tuple[int, int, str, Place | None]]:
    """Encoded stretches of ``text`` with what they stand for, one piece at a time.

    With a stretch comes a function that gives the place of any range of the
    decoded text, or none where the stretch can only be taken as a whole.
    """
    if "%" in text:
        for m in _PERCENT.finditer(text):
            yield m.start(), m.end(), unquote_to_bytes(m[0]).decode("latin-1"), _between(m, _PERCENT_ESCAPE)
    if "\\" in text:
        for m in _ESCAPES.finditer(text):
            yield m.start(), m.end(), _ESCAPE.sub(lambda e: chr(int(e[1] or e[2], 16)), m[0]), _between(m, _ESCAPE)
    for m in _BASE64.finditer(text):
        body = m[0].translate(_STANDARD)
        for offset in range(min(4, len(body) - SHORTEST + 1)):
            size = len(body) - offset
            size -= size % 4 == 1
            data = base64.b64decode(body[offset : offset + size] + "=" * (-size % 4))
            place = _around(m, offset, data)
            yield m.start(), m.end(), data.decode("latin-1"), place
            done = 0
            for packed in _COMPRESSED.finditer(data):
                if packed.start() >= done:
                    end = packed.start()
                    for _, end, complete in _inflate(data, packed.start()):
                        done = end if complete else done
                    for inner in _pieces(data, packed.start()):
                        yield *place(packed.start(), end), inner, None


def find_secrets(text: str) -> tuple[list[Span], list[Span]]:
    """Spans of secrets in ``text``: those written plainly, and those found in decoded layers.

    A decoded secret's span is what encodes it in ``text``: the same characters
    with their escapes, or the whole part of a base64 stretch. Each kind is
    reported once per span, and not where a plain secret of it has that span.
    """
    plain = list(_find(text))
    hidden, seen = set(), set()
    work = [(None, _unwrap(text))]
    while work:
        outer, layers = work[-1]
        if (found := next(layers, None)) is None:
            work.pop()
            continue
        start, end, layer, place = found
        span = outer(start, end) if outer else (start, end)
        mark = span, hashlib.blake2b(layer.encode("utf-8", "surrogatepass")).digest()
        if mark not in seen:
            seen.add(mark)
            if not place:
                place = lambda *_, span=span: span
            elif outer:
                place = lambda a, b, inner=place, outer=outer: outer(*inner(a, b))
            hidden.update((*place(start, end), kind) for start, end, kind in _find(layer))
            work.append((place, _unwrap(layer)))
    order = lambda x: (x[0], KINDS.index(x[2]), x[1])
    return sorted(plain, key=order), sorted(hidden - set(plain), key=order)


_SPANS = "array<struct<start:int,end:int,kind:string>>"


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]))
    for batch in text_slices(batches):
        found = [find_secrets(x or "") for x in batch.column("text").to_pylist()]
        rows = lambda k: pa.array([[dict(zip(("start", "end", "kind"), s, strict=True)) for s in f[k]] for f in found], kind)
        yield pa.RecordBatch.from_arrays([*batch.columns, rows(0), rows(1)], [*batch.schema.names, "plain", "hidden"])


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Secrets of every row of ``docs`` (``doc_id``, ``text``): ``doc_id, text, plain, hidden``.

    ``plain`` and ``hidden`` are lists of ``start, end, kind`` in code points,
    end exclusive. Null and empty texts have none; repeated rows and null ids
    are scanned like any other. Other columns of ``docs`` are not read.
    """
    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(_scan, f"doc_id long, text string, plain {_SPANS}, hidden {_SPANS}")


def _redact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        out = []
        for text in batch.column("text").to_pylist():
            parts, at = [], 0
            for start, end, kind in sorted(sum(find_secrets(text), []), key=lambda s: (s[0], -s[1])) if text else []:
                if start >= at:
                    parts += [text[at:start], f"[{kind} removed]"]
                at = max(at, end)
            out.append("".join([*parts, text[at:]]) if parts else text)
        at = batch.schema.get_field_index("text")
        yield batch.set_column(at, batch.schema.field(at), pa.array(out, batch.schema.field(at).type))


def redact_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by a short note; other columns stay as they are."""
    return docs.mapInArrow(_redact, docs.schema)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and spans of secrets for the whole ``documents`` table, spans as ``kind:start:end``."""
    text_of = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )
    count = lambda kind: F.size(F.filter("plain", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    place = lambda s: F.struct(s["start"], F.array_position(F.array(*map(F.lit, KINDS)), s["kind"]), s["end"], s["kind"].alias("kind"))
    ordered = F.array_sort(F.transform(F.concat("plain", "hidden"), place))
    every = F.transform(ordered, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))
    return scan_secrets(read_documents(spark, data_dir)).select(
        "doc_id", *map(count, KINDS), F.sha2(text_of("plain"), 256).alias("base_sha256"), text_of(every).alias("spans")
    )
