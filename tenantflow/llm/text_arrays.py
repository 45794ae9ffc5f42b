"""Whole batches of texts as numpy arrays: words, their hashes and offsets without a loop per word."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
NO_LETTER = np.ones(256, bool)  # bytes between terms: all of ASCII but letters and digits
NO_LETTER[[*b"0123456789", *range(65, 91), *range(97, 123), *range(128, 256)]] = False
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15 | 1
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base modulo 2**64, and their inverses."""
    if len(_powers[0]) < n:
        for i, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(max(n, 1 << 16), base, np.uint64)
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)
    return _powers[0][:n], _powers[1][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def prefix_hash(values: np.ndarray) -> np.ndarray:
    """Running polynomial hash; ``span_hash`` reads any span's hash from it."""
    out = np.zeros(len(values) + 1, np.uint64)
    np.cumsum((values.astype(np.uint64) + np.uint64(1)) * powers(len(values))[0], out=out[1:])
    return out


def span_hash(prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    return mix((prefix[end] - prefix[start]) * powers(len(prefix))[1][start])


def text_blocks(column: pa.Array, max_bytes: int = 1 << 20, max_texts: int = 1000) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of whole texts: first row, UTF-8 bytes and text offsets.

    A run holds ``max_texts`` and ``max_bytes`` at most, or one longer text. Null texts are empty.
    """
    column = column.cast(pa.large_string()).fill_null("")
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + max_bytes, "right")) - 1)
        last = min(last, row + max_texts)
        yield row, data[offsets[row]:offsets[last]], offsets[row:last + 1] - offsets[row]
        row = last


@dataclass
class Words:
    start: np.ndarray  # byte offsets in the block
    end: np.ndarray
    text: np.ndarray   # index of the text a word belongs to
    hash: np.ndarray
    first: np.ndarray  # for each text, and one past the last, the index of its first word


def find_words(data: np.ndarray, offsets: np.ndarray, between: np.ndarray = SPACE) -> Words:
    """Words between white space, or other bytes ``between`` them; the hashes ignore the case of A-Z."""
    space = between[data]
    filled = offsets[:-1] < offsets[1:]
    before, after = np.ones(len(data), bool), np.ones(len(data), bool)
    before[1:], after[:-1] = space[:-1], space[1:]
    before[offsets[:-1][filled]] = True
    after[offsets[1:][filled] - 1] = True
    start, end = np.flatnonzero(~space & before), np.flatnonzero(~space & after) + 1
    text = np.searchsorted(offsets, start, "right") - 1
    return Words(start, end, text, span_hash(prefix_hash(LOWER[data]), start, end),
                 np.searchsorted(text, np.arange(len(offsets))))
