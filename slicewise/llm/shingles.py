"""Hashing whole batches of texts into word-shingle sets with numpy.

A word is a maximal run of characters other than blank, tab, newline,
vertical tab, form feed and carriage return; A-Z count as a-z. All of these
are single bytes in UTF-8, so the work runs on the bytes of an Arrow column
at once instead of looping over texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_BLANK = np.zeros(256, bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[ord("A") : ord("Z") + 1] += 32
_LOWER += np.uint64(1)  # no byte counts as zero

# An odd base has an inverse modulo 2**64, which lets a word's hash be cut out of running sums.
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_BLOCK = 1 << 16


def _powers(base: int) -> np.ndarray:
    out = np.full(_BLOCK, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP, _DOWN = _powers(_BASE), _powers(_INVERSE)
_UP_BLOCK, _DOWN_BLOCK = pow(_BASE, _BLOCK, 1 << 64), pow(_INVERSE, _BLOCK, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offsets of its rows (null: empty)."""
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    raw = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return raw[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each word of each text in order, and the offsets of the texts in them."""
    raw, rows = text_bytes(column)
    n = len(raw)
    word = np.zeros(n + 2, bool)
    np.logical_not(_BLANK[raw], out=word[1:-1])
    edges = word[1:] != word[:-1]
    edges[rows[1:-1]] |= word[1:][rows[1:-1]] & word[:-1][rows[1:-1]]  # a text's end also ends a word
    # A word that ends where the next text's first word starts has one edge for both.
    at = np.flatnonzero(edges)
    starts, ends = at[word[1:][at]], at[word[:-1][at]]
    hashes = np.empty(len(starts), np.uint64)
    blocks = -(-n // _BLOCK)
    up = np.multiply.accumulate(np.array([1] + [_UP_BLOCK] * blocks, np.uint64))
    down = np.multiply.accumulate(np.array([1] + [_DOWN_BLOCK] * blocks, np.uint64))
    total = np.zeros(n + 1, np.uint64)
    for k in range(blocks):
        part = slice(k * _BLOCK, min(n, (k + 1) * _BLOCK))
        total[part.start + 1 : part.stop + 1] = _LOWER[raw[part]] * _UP[: part.stop - part.start] * up[k]
    np.cumsum(total, out=total)
    hashes = (total[ends] - total[starts]) * _DOWN[starts % _BLOCK] * down[starts // _BLOCK]
    return mix(hashes + (ends - starts).astype(np.uint64)), np.searchsorted(starts, rows).astype(np.int64)


def shingle_sets(column: pa.Array, width: int = 5) -> list[np.ndarray]:
    """The sorted distinct ``width``-word shingles of each text, as 64-bit hashes.

    A text with fewer words has its whole word sequence as its one shingle;
    a text without words, or null, has none.
    """
    words, rows = word_hashes(column)
    factors = [np.uint64(pow(_BASE, k + 1, 1 << 64)) for k in range(width)]
    if len(words) >= width:
        count = len(words) - width + 1
        runs = words[:count] * factors[0]
        for k in range(1, width):
            runs += words[k : k + count] * factors[k]
        runs = mix(runs)
    out = []
    for a, b in zip(rows[:-1], rows[1:], strict=True):
        if b - a >= width:
            own = np.sort(runs[a : b - width + 1])
            out.append(own[np.concatenate(([True], own[1:] != own[:-1]))])
        elif b > a:
            short = (words[a:b] * np.array(factors[: b - a])).sum(dtype=np.uint64, keepdims=True)
            out.append(mix(short ^ np.uint64(b - a)))
        else:
            out.append(np.zeros(0, np.uint64))
    return out
