"""Whole texts as flat byte arrays.

Python steps that read texts receive Arrow batches. These helpers view a batch's text column as one byte array
with document offsets, find words, and hash them with array operations instead of a loop over words.
Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; a longer single text is handled alone.
SLICE_BYTES = 2_000_000

_SEED = np.random.Generator(np.random.PCG64(20240229))
_BYTE_CODES = _SEED.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)


def byte_class(excluded: list[tuple[int, int]]) -> np.ndarray:
    """Table of 256 booleans: True for bytes outside the given inclusive ranges."""
    table = np.ones(256, dtype=bool)
    for low, high in excluded:
        table[low : high + 1] = False
    return table


#: Words are runs of anything but white space.
SPACED_WORD = byte_class([(0x20, 0x20), (0x09, 0x0D)])
#: Words are runs of a-z, digits and non-ASCII characters (texts are lower-cased first).
PLAIN_WORD = byte_class([(0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F)])

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def text_slices(batch: pa.RecordBatch, column: str = "text", limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first row, end row, bytes, offsets) for runs of rows with about ``limit`` bytes of text."""
    texts = batch.column(column).cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8) if raw is not None else np.empty(0, np.uint8)
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1
        end = min(max(end, row + 1), len(texts))
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """A-Z as a-z; other bytes as they are."""
    return _LOWER[data]


def find_words(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and for each document the index of its first word (one more at the end)."""
    inside = word_bytes[data]
    before = np.empty(len(data) + 1, dtype=bool)
    before[0] = False
    before[1:] = inside
    edges = offsets[:-1][offsets[:-1] < len(data)]
    starts_mask = inside & ~before[:-1]
    starts_mask[edges] = inside[edges]
    starts = np.flatnonzero(starts_mask)
    after = np.zeros(len(data), dtype=bool)
    if len(data):
        after[:-1] = inside[1:] & ~starts_mask[1:]
    ends = np.flatnonzero(inside & ~after) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (finalizer of a public-domain generator)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class SpanHasher:
    """64-bit hashes of many byte spans from one prefix sum; equal bytes give equal hashes anywhere."""

    def __init__(self) -> None:
        self._powers = np.ones(1, dtype=np.uint64)
        self._inverses = np.ones(1, dtype=np.uint64)

    def _grow(self, size: int) -> None:
        while len(self._powers) < size:
            n = len(self._powers)
            self._powers = np.concatenate([self._powers, self._powers * np.uint64(pow(_BASE, n, 2**64))])
            self._inverses = np.concatenate([self._inverses, self._inverses * np.uint64(pow(_BASE_INVERSE, n, 2**64))])

    def prefix(self, data: np.ndarray) -> np.ndarray:
        self._grow(len(data) + 1)
        sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_CODES[data] * self._powers[: len(data)], out=sums[1:])
        return sums

    def inverses(self, size: int) -> np.ndarray:
        """Factors that make hashes of spans starting at 0, 1, ... comparable."""
        self._grow(size)
        return self._inverses[:size]

    def spans(self, sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((sums[ends] - sums[starts]) * self._inverses[starts])


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of ``width`` consecutive word hashes (empty when there are fewer)."""
    count = len(words) - width + 1
    if count <= 0:
        return np.empty(0, dtype=np.uint64)
    total = np.full(count, np.uint64(width), dtype=np.uint64)
    for k in range(width):
        total = total * np.uint64(_BASE) + words[k : k + count]
    return mix(total)
