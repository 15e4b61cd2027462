"""Benchmark passages in training texts: found by a full-text index per shard, reported and cut out.

A window is 10 consecutive words of a benchmark item; a shorter item is one window. Every shard of texts is indexed
once and all windows are searched in it together. A window can only lie where all words are benchmark words, so a
shard's index holds just those stretches, and its size follows what could match rather than the whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylake.llm.bytetext import PLAIN_WORD, SLICE_BYTES, SpanHasher, find_words, lower_ascii, text_slices
from paylake.llm.fm_index import FMIndex

WINDOW_WORDS = 10
SHARD_BYTES = 8_000_000
#: Benchmarks are query sets that every task holds in memory; a larger one has to be searched in parts.
MAX_BENCHMARK_BYTES = 64_000_000


class Windows:
    """All distinct windows of a benchmark, as rows of word numbers, with the items that hold each."""

    def __init__(self, items: list[tuple[str | None, str]]) -> None:
        batch = pa.record_batch({"text": pa.array([text for _, text in items], pa.string())})
        self.names = np.array([name for name, _ in items], dtype=object)
        hasher, hashes, owners = SpanHasher(), [], []
        for first, end, data, offsets in text_slices(batch):
            data = lower_ascii(data)
            starts, ends, bounds = find_words(data, offsets, PLAIN_WORD)
            words = hasher.spans(hasher.prefix(data), starts, ends)
            for item in range(end - first):
                own = words[bounds[item] : bounds[item + 1]]
                for k in range(max(1, len(own) - WINDOW_WORDS + 1) if len(own) else 0):
                    hashes.append(own[k : k + WINDOW_WORDS])
                    owners.append(first + item)
        self.vocabulary = np.unique(np.concatenate(hashes)) if hashes else np.empty(0, np.uint64)
        rows = np.zeros((len(hashes), WINDOW_WORDS), dtype=np.int64)
        for k, window in enumerate(hashes):
            rows[k, WINDOW_WORDS - len(window) :] = np.searchsorted(self.vocabulary, window) + 2
        self.rows, which = np.unique(rows, axis=0, return_inverse=True)
        pairs = np.unique(np.stack([which.ravel(), np.array(owners, np.int64)], axis=1), axis=0) if hashes else np.empty((0, 2), np.int64)
        self.items, self.item_bounds = pairs[:, 1], np.searchsorted(pairs[:, 0], np.arange(len(self.rows) + 1))
        self.widths = (self.rows > 0).sum(axis=1)

    def occurrences(self, words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(first word, window) of every occurrence in the texts whose word hashes are given."""
        none = np.empty(0, np.int64)
        if not len(self.rows) or not len(words):
            return none, none
        place = np.minimum(np.searchsorted(self.vocabulary, words), len(self.vocabulary) - 1)
        known = self.vocabulary[place] == words
        # Stretches of benchmark words inside one text that are as long as the shortest window.
        begins = known & ~np.concatenate([[False], known[:-1]])
        edges = bounds[:-1][bounds[:-1] < len(words)]
        begins[edges] = known[edges]
        stretch = np.cumsum(begins) - 1
        long = np.bincount(stretch[known], minlength=1) >= self.widths.min()
        kept = np.flatnonzero(known & long[np.maximum(stretch, 0)])
        if not len(kept):
            return none, none
        # Number 1 parts the stretches.
        at = np.arange(len(kept)) + np.cumsum(begins[kept]) - 1
        symbols = np.ones(at[-1] + 1, dtype=np.int64)
        symbols[at] = place[kept] + 2
        source = np.zeros(len(symbols), dtype=np.int64)
        source[at] = kept
        index = FMIndex(symbols, len(self.vocabulary) + 1)
        low, high = index.search(self.rows)
        counts = high - low
        window = np.repeat(np.arange(len(low)), counts)
        rows = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(low, counts)
        return source[index.locate(rows)], window


def _word_hashes(hasher: SpanHasher, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of all words of a shard. Prefix sums take many times the memory of the text, so they cover a slice at a time."""
    hashes = np.empty(len(starts), dtype=np.uint64)
    first = 0
    while first < len(starts):
        begin = starts[first]
        last = max(first + 1, int(np.searchsorted(ends, begin + SLICE_BYTES, side="right")))
        part = slice(first, last)
        hashes[part] = hasher.spans(hasher.prefix(data[begin : ends[last - 1]]), starts[part] - begin, ends[part] - begin)
        first = last
    return hashes


def _scan(batch: pa.RecordBatch, windows: Windows, hasher: SpanHasher) -> Iterator[tuple[int, int, int, list[str], list[tuple[int, int]]]]:
    """Yield (row, words, hit words, item ids, merged byte spans) for every text."""
    for first, end, data, offsets in text_slices(batch, limit=SHARD_BYTES):
        data = lower_ascii(data)
        starts, ends, bounds = find_words(data, offsets, PLAIN_WORD)
        begin, window = windows.occurrences(_word_hashes(hasher, data, starts, ends), bounds)
        change = np.zeros(len(starts) + 1, dtype=np.int64)
        np.add.at(change, begin, 1)
        np.add.at(change, begin + windows.widths[window], -1)
        hit = np.cumsum(change[:-1]) > 0
        order = np.argsort(begin, kind="stable")
        begin, window = begin[order], window[order]
        own = np.searchsorted(begin, bounds)
        for k in range(end - first):
            low, high = bounds[k], bounds[k + 1]
            if own[k] == own[k + 1]:
                yield first + k, int(high - low), 0, [], []
                continue
            found = np.unique(window[own[k] : own[k + 1]])
            items = np.unique(np.concatenate([windows.items[windows.item_bounds[w] : windows.item_bounds[w + 1]] for w in found]))
            names = sorted({name for name in windows.names[items] if name is not None})
            edges = np.flatnonzero(np.diff(np.concatenate([[False], hit[low:high], [False]]).astype(np.int8)))
            spans = [(int(starts[low + a] - offsets[k]), int(ends[low + b - 1] - offsets[k])) for a, b in edges.reshape(-1, 2)]
            yield first + k, int(high - low), int(hit[low:high].sum()), names, spans


def _benchmark_windows(benchmark: DataFrame) -> Windows:
    items = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string")).where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    if size > MAX_BENCHMARK_BYTES:
        raise ValueError(f"the benchmark holds {size} bytes of text; search it in parts of at most {MAX_BENCHMARK_BYTES}")
    return Windows([tuple(row) for row in items.collect()])


def contamination_report(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per row of ``documents`` (doc_id, text): doc_id, n_words, n_hit, n_items, items_sha256, contaminated, spans.

    ``n_hit`` counts words inside occurrences of windows of ``benchmark`` (item_id, text), and ``spans`` holds the merged
    byte ranges to remove. items_sha256 is the hash of the ids of all items found, sorted as strings and joined by
    commas. Null or wordless texts and items match nothing. An item without id is found but not listed, and items that
    repeat an id are listed once. An empty benchmark leaves every document clean.
    """
    shared = documents.sparkSession.sparkContext.broadcast(_benchmark_windows(benchmark))

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = SpanHasher()
        for batch in batches:
            rows = [
                (words, hit, len(names), sha256(",".join(names).encode()).hexdigest(), hit > 0, [{"start": a, "end": b} for a, b in spans])
                for _, words, hit, names, spans in _scan(batch, shared.value, hasher)
            ]
            types = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.bool_(), pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))]
            columns = [pa.array([row[k] for row in rows], kind) for k, kind in enumerate(types)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated", "spans"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        report,
        f"doc_id {kind}, n_words long, n_hit long, n_items long, items_sha256 string, contaminated boolean, spans array<struct<start: long, end: long>>",
    )


def without_benchmark_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` with every benchmark passage cut out of its text; other columns stay as they are.

    Cutting can bring words together that form a window again, so a changed text is searched until it is clean. A text
    left without any word is dropped; texts without a match pass unchanged.
    """
    shared = documents.sparkSession.sparkContext.broadcast(_benchmark_windows(benchmark))

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = SpanHasher()
        for batch in batches:
            texts = batch.column("text")
            changed: dict[int, str] = {}
            search = np.arange(len(texts))
            while len(search):
                part = pa.record_batch({"text": pa.array([changed[row] if row in changed else texts[row].as_py() for row in search], pa.string()) if changed else texts})
                again = []
                for k, _, hit, _, spans in _scan(part, shared.value, hasher):
                    if hit:
                        raw = part.column("text")[k].as_py().encode()
                        edges = [0, *[edge for span in spans for edge in span], len(raw)]
                        changed[int(search[k])] = b" ".join(raw[a:b].strip(b" ") for a, b in zip(edges[::2], edges[1::2])).decode().strip(" ")
                        again.append(int(search[k]))
                search = np.array(again, dtype=np.int64)
            if changed:
                rows = [changed.get(row, text) for row, text in enumerate(texts.to_pylist())]
                batch = batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(rows, texts.type))
                batch = batch.filter(pa.array([row not in changed or any(c.isalnum() for c in changed[row]) for row in range(len(rows))]))
            yield batch

    return documents.mapInArrow(clean, documents.schema)
