"""Vectorised word hashing over batches of UTF-8 texts.

A word is a run of characters other than ASCII white space (space and the
control characters 0x09 to 0x0D). Words, lines and word windows are compared by
64-bit hashes computed with numpy over the raw bytes of a whole batch, so the
cost per word stays far below that of a Python call. Work arrays are built for
slices of ``SLICE_BYTES``, however long a text or a batch is.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 18
BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
NEWLINE = np.arange(256) == 0x0A


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


EXACT = mix(np.arange(1, 257, dtype=np.uint64))
#: The same values with A to Z taken as a to z.
FOLDED = EXACT.copy()
FOLDED[ord("A") : ord("Z") + 1] = EXACT[ord("a") : ord("z") + 1]


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


POWERS, INVERSES = _powers(BASE, SLICE_BYTES + 1), _powers(INVERSE, SLICE_BYTES + 1)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Hash of each byte span of a slice of at most ``SLICE_BYTES`` bytes."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(table[data] * POWERS[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * INVERSES[starts] + (ends - starts).astype(np.uint64))


@dataclass
class Texts:
    """The bytes of consecutive texts, each followed by a newline, and where each begins."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def raw_texts(column: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """UTF-8 bytes of a string column; a null counts as an empty text."""
    return [x or b"" for x in column.cast(pa.large_binary()).to_pylist()]


def texts_in(column: pa.Array) -> Iterator[bytes]:
    """As ``raw_texts``, one at a time, so that a batch is never held twice."""
    return (x.as_py() or b"" for x in column.cast(pa.large_binary()))


def portions(raw: Iterable, max_texts: int = 256, max_bytes: int = SLICE_BYTES, size_of: Callable[[Any], int] = len) -> Iterator[list]:
    """Consecutive texts in portions of bounded size; a longer text comes alone."""
    out, size = [], 0
    for text in raw:
        if out and (len(out) == max_texts or size + size_of(text) > max_bytes):
            yield out
            out, size = [], 0
        out.append(text)
        size += size_of(text)
    if out:
        yield out


def texts_of(raw: list[bytes]) -> Texts:
    data = np.frombuffer(b"\n".join([*raw, b""]), np.uint8)
    return Texts(data, np.concatenate([[0], np.cumsum([len(x) + 1 for x in raw], dtype=np.int64)]))


def _slices(data: np.ndarray, is_cut: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cut at bytes that ``is_cut`` marks; a longer run without one is cut anywhere."""
    start = 0
    while start < len(data):
        end = min(start + SLICE_BYTES, len(data))
        if end < len(data):
            cuts = np.flatnonzero(is_cut[data[start:end]])
            end = start + int(cuts[-1]) + 1 if len(cuts) else end
        yield start, end
        start = end


def _long_span(data: np.ndarray, table: np.ndarray) -> np.uint64:
    """Hash of a span longer than a slice: its slices' hashes in order."""
    out = np.uint64(len(data))
    for start in range(0, len(data), SLICE_BYTES):
        part = data[start : start + SLICE_BYTES]
        one = span_hashes(part, np.array([0]), np.array([len(part)]), table)
        out = mix(np.array([out]) * BASE + one)[0]
    return out


def runs(texts: Texts, is_cut: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and start of every run of bytes that ``is_cut`` does not mark, in order."""
    hashes, positions = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    open_run: int | None = None
    for start, end in _slices(texts.data, is_cut):
        part = texts.data[start:end]
        if not is_cut[part[-1]]:  # a run longer than a slice goes on
            open_run = start if open_run is None else open_run
            continue
        inside = np.zeros(len(part) + 2, np.int8)
        inside[1:-1] = ~is_cut[part]
        edges = np.diff(inside)
        starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        found = span_hashes(part, starts, ends, table)
        starts = starts + start
        if open_run is not None:
            stop = start + int(np.flatnonzero(is_cut[part])[0])
            whole = _long_span(texts.data[open_run:stop], table)
            rest = 1 if len(starts) and starts[0] == start else 0
            found, starts = np.concatenate([[whole], found[rest:]]), np.concatenate([[open_run], starts[rest:]])
            open_run = None
        hashes.append(found)
        positions.append(starts)
    return np.concatenate(hashes), np.concatenate(positions)


def word_hashes(texts: Texts, folded: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the index of each text's first word.

    ``folded`` takes A to Z as a to z.
    """
    hashes, starts = runs(texts, SPACE, FOLDED if folded else EXACT)
    return hashes, np.searchsorted(starts, texts.offsets)


def windows(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each run of ``size`` words that lies inside one text, and the index of its first word."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    counts = np.diff(first)
    inside = np.ones(len(hashes), bool)
    for k in range(1, size):  # the last size-1 words of a text start no window
        at = first[1:][counts >= k] - k
        inside[at] = False
    starts = np.flatnonzero(inside[:n])
    out = np.zeros(len(starts), np.uint64)
    for k in range(size):
        out = out * BASE + hashes[starts + k]
    return mix(out), starts


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between consecutive bounds."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return total[bounds[1:]] - total[bounds[:-1]]


def owners(positions: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Index of the text that each position lies in."""
    return np.searchsorted(bounds, positions, side="right") - 1


def within(hashes: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Hashes made distinct per owner, so that equal ones of two texts differ."""
    return mix(hashes + mix(owner.astype(np.uint64)))
