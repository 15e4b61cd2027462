"""Shingle sets and MinHash signatures of whole texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from paylake.llm.bytetext import SPACED_WORD, SpanHasher, find_words, lower_ascii, mix, text_slices, window_hashes

SHINGLE_WORDS = 5
ROWS_PER_BAND = 4
BANDS = 32
HASHES = ROWS_PER_BAND * BANDS

_RANDOM = np.random.Generator(np.random.PCG64(7))
_FACTORS = _RANDOM.integers(1, 2**63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _RANDOM.integers(0, 2**63, HASHES, dtype=np.uint64)


def shingle_sets(batch: pa.RecordBatch, hasher: SpanHasher, width: int = SHINGLE_WORDS):
    """Yield (row, sorted distinct shingle hashes) for every text of the batch.

    A text with fewer words than a shingle has one shingle, its whole word sequence; one without words has none.
    """
    for first, end, data, offsets in text_slices(batch):
        data = lower_ascii(data)
        starts, ends, bounds = find_words(data, offsets, SPACED_WORD)
        words = hasher.spans(hasher.prefix(data), starts, ends)
        for k in range(end - first):
            own = words[bounds[k] : bounds[k + 1]]
            hashes = window_hashes(own, min(width, len(own))) if len(own) else own
            yield first + k, np.unique(hashes)


def minhash(shingles: np.ndarray) -> np.ndarray:
    """Signature of a non-empty shingle set: HASHES values of 32 bits."""
    least = np.full(HASHES, np.iinfo(np.uint64).max, dtype=np.uint64)
    for k in range(0, len(shingles), 4096):
        part = _FACTORS[:, None] * shingles[None, k : k + 4096]
        part += _SHIFTS[:, None]
        np.minimum(least, part.min(axis=1), out=least)
    return (least >> np.uint64(32)).astype(np.uint32)


def band_keys(signatures: np.ndarray) -> np.ndarray:
    """Keys of the bands of each signature (rows x BANDS), as signed 64-bit numbers."""
    parts = signatures.reshape(-1, BANDS, ROWS_PER_BAND).astype(np.uint64)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64) + np.uint64(1), parts.shape[:2]).copy()
    for k in range(ROWS_PER_BAND):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + parts[:, :, k])
    return keys.view(np.int64)


def least_matches(similarity: float, miss: float, step: int = 16) -> list[tuple[int, int]]:
    """(values compared, least matches) pairs: with fewer matches among so many values, the posterior chance
    that two sets are at least ``similarity`` alike is under ``miss`` (uniform prior), so the pair is dropped."""
    grid = (np.arange(20_000) + 0.5) / 20_000
    bounds = []
    for compared in range(step, HASHES + 1, step):
        for matches in range(compared + 1):
            weight = matches * np.log(grid) + (compared - matches) * np.log1p(-grid)
            weight = np.exp(weight - weight.max())
            if weight[grid >= similarity].sum() >= miss * weight.sum():
                bounds.append((compared, matches))
                break
    return bounds


def likely_pairs(left: np.ndarray, right: np.ndarray, bounds: list[tuple[int, int]]) -> np.ndarray:
    """Indexes of the row pairs that stay likely through every batch of signature values."""
    alive = np.arange(len(left))
    matches = np.zeros(len(left), dtype=np.int64)
    done = 0
    for compared, least in bounds:
        matches += (left[alive, done:compared] == right[alive, done:compared]).sum(axis=1)
        keep = matches >= least
        alive, matches, done = alive[keep], matches[keep], compared
    return alive
