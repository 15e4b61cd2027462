"""Ranked lexical search: the highest-scoring documents of every query, found with ball trees over sparse term vectors.

A score is an inner product: how often the query holds a term times what the term is worth in a document. Every task builds
trees over its documents. A node is a ball, a centre and a radius around a set of documents, and no document in it can score
more than ``query · centre + |query| radius``. The search opens the most promising ball first and ends when no ball left can
reach the documents already found. Documents are scored in whole numbers, so rankings are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paylake.llm.bytetext import PLAIN_WORD, SpanHasher, find_words, lower_ascii, text_slices
from paylake.llm.worktables import work_table

#: Text of queries that is searched for at once; further queries follow in further passes.
QUERY_BYTES = 500_000
#: Documents of one tree, and of one leaf at most.
TREE_ROWS = 4096
LEAF_ROWS = 64
#: How much the length of a text counts, in percent.
LENGTH_PERCENT = 75
#: Added to bounds, relative to the values they are made of; far above the rounding errors of doubles.
_SLACK = 1e-9


class Queries(NamedTuple):
    """Queries as (terms, repeats) over a sorted ``vocabulary`` of word hashes."""

    ids: list
    vocabulary: np.ndarray
    terms: list[tuple[np.ndarray, np.ndarray]]


def _hashed_words(batch: pa.RecordBatch, hasher: SpanHasher) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes of all words of some texts, and the place of each text's first word (one more at the end)."""
    for _, _, data, offsets in text_slices(batch):
        data = lower_ascii(data)
        starts, ends, bounds = find_words(data, offsets, PLAIN_WORD)
        yield hasher.spans(hasher.prefix(data), starts, ends), bounds


def parse_queries(rows: pa.Table) -> Queries:
    """Queries of a table (item_id, text)."""
    hasher, words = SpanHasher(), []
    for batch in rows.combine_chunks().to_batches():
        for hashes, bounds in _hashed_words(batch, hasher):
            words += np.split(hashes, bounds[1:-1])
    vocabulary = np.unique(np.concatenate([*words, np.empty(0, np.uint64)]))
    return Queries(rows.column("item_id").to_pylist(), vocabulary, [np.unique(np.searchsorted(vocabulary, own), return_counts=True) for own in words])


def _term_counts(vocabulary: np.ndarray):
    """Number of words of each text, and which terms of the vocabulary it holds how often."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = SpanHasher()
        for batch in batches:
            sizes, held, terms, repeats = [np.empty(0, np.int64)], [np.empty(0, np.int64)], [np.empty(0, np.int64)], [np.empty(0, np.int64)]
            for hashes, bounds in _hashed_words(batch, hasher):
                place = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
                owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
                known = vocabulary[place] == hashes
                keys, times = np.unique(owner[known] * len(vocabulary) + place[known], return_counts=True)
                sizes.append(np.diff(bounds))
                held.append(np.bincount(keys // len(vocabulary), minlength=len(bounds) - 1))
                terms.append(keys % len(vocabulary))
                repeats.append(times)
            ends = pa.array(np.concatenate([[0], np.cumsum(np.concatenate(held))]), pa.int32())
            lists = [pa.ListArray.from_arrays(ends, pa.array(np.concatenate(values), pa.int32())) for values in (terms, repeats)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.concatenate(sizes), pa.int64()), *lists], ["doc_id", "size", "terms", "repeats"])

    return count


def _holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(term, documents that hold it) over the task's rows."""
    total = np.zeros(0, dtype=np.int64)
    for batch in batches:
        found = np.bincount(batch.column("terms").flatten().to_numpy())
        total, found = (total, found) if len(total) >= len(found) else (found, total)
        total[: len(found)] += found
    held = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["term", "holders"])


class BallTree:
    """A balanced tree of balls over documents given as sparse rows: ``ends`` cuts ``terms`` and ``values`` into rows.

    Node k has the children 2k and 2k + 1. Distances are taken between values times ``scale``, one factor per term.
    """

    def __init__(self, ends: np.ndarray, terms: np.ndarray, values: np.ndarray, scale: np.ndarray) -> None:
        rows = len(ends) - 1
        self.depth = max(0, ceil(np.log2(max(rows, 1) / LEAF_ROWS)))
        owner = np.repeat(np.arange(rows), np.diff(ends))
        scaled = values * scale[terms]
        norms = np.bincount(owner, weights=scaled**2, minlength=rows)
        dot = lambda points, place: np.bincount(owner, weights=scaled * points[place[owner], terms], minlength=rows)
        self.centres, self.radii = np.zeros((2 << self.depth, len(scale))), np.zeros(2 << self.depth)
        order, node = np.arange(rows), np.zeros(rows, dtype=np.int64)
        for level in range(self.depth + 1):
            count = 1 << level
            sizes = np.bincount(node, minlength=count)
            centres = np.bincount(node[owner] * len(scale) + terms, weights=scaled, minlength=count * len(scale)).reshape(count, -1) / np.maximum(sizes, 1)[:, None]
            squares = norms + (centres**2).sum(axis=1)[node]
            far = np.maximum(squares - 2 * dot(centres, node), 0) + _SLACK**1.5 * squares
            self.centres[count : 2 * count] = centres
            np.maximum.at(self.radii, count + node, np.sqrt(far))
            if level == self.depth:
                break
            # Each ball is halved across the line from its outermost document to the one farthest from that.
            first = self._farthest(node, far, count)
            ahead = self._points(ends, terms, scaled, first, len(scale))
            towards_first = dot(ahead, node)
            second = self._farthest(node, norms - 2 * towards_first, count)
            side = dot(self._points(ends, terms, scaled, second, len(scale)), node) - towards_first
            order = np.lexsort((side, node))
            begin = np.cumsum(sizes) - sizes
            place = np.empty(rows, dtype=np.int64)
            place[order] = np.arange(rows) - begin[node[order]]
            node = 2 * node + (place >= (sizes[node] + 1) // 2)
        self.rows = np.argsort(node, kind="stable")
        self.bounds = np.searchsorted(node[self.rows], np.arange((1 << self.depth) + 1))
        lengths = np.diff(ends)[self.rows]
        self.ends = np.concatenate([[0], np.cumsum(lengths)])
        moved = np.repeat(ends[:-1][self.rows] - self.ends[:-1], lengths) + np.arange(self.ends[-1])
        self.terms, self.values = terms[moved], values[moved]
        self.centres = np.ascontiguousarray(self.centres.T)

    @staticmethod
    def _farthest(node: np.ndarray, distance: np.ndarray, count: int) -> np.ndarray:
        """For each node its row with the greatest distance; row 0 for a node without rows."""
        order = np.lexsort((distance, node))
        last = np.searchsorted(node[order], np.arange(count), side="right") - 1
        return order[np.maximum(last, 0)]

    @staticmethod
    def _points(ends: np.ndarray, terms: np.ndarray, values: np.ndarray, rows: np.ndarray, width: int) -> np.ndarray:
        points = np.zeros((len(rows), width))
        for place, row in enumerate(rows):
            own = slice(ends[row], ends[row + 1])
            points[place, terms[own]] = values[own]
        return points

    def leaf(self, number: int, worth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows of a leaf and their exact scores, for the whole-number ``worth`` of every term."""
        first, end = self.bounds[number], self.bounds[number + 1]
        begin = self.ends[first]
        sums = np.concatenate([[0], np.cumsum(worth[self.terms[begin : self.ends[end]]] * self.values[begin : self.ends[end]])])
        return self.rows[first:end], np.diff(sums[self.ends[first : end + 1] - begin])


def _search(queries: Queries, weights: np.ndarray, documents: int, words: int, most: int):
    """The task's best documents of every query: (query, doc_id, score)."""
    scale = np.sqrt(weights)
    worths, lengths = [], []
    for terms, repeats in queries.terms:
        worth = np.zeros(len(weights), dtype=np.int64)
        worth[terms] = weights[terms] * repeats
        worths.append(worth)
        lengths.append(float(np.sqrt((scale[terms] ** 2 * repeats**2).sum())))

    def best_of(tree: BallTree, ids: np.ndarray, query: int, best: list[tuple[int, int]]) -> list[tuple[int, int]]:
        terms, repeats = queries.terms[query]
        reach = (scale[terms] * repeats) @ tree.centres[terms] + lengths[query] * tree.radii
        reach = reach * (1 + _SLACK) + 1
        leaves, heap = 1 << tree.depth, [(-reach[1], 1)]
        while heap:
            bound, node = heappop(heap)
            # An equal score can still win by its smaller doc_id.
            if len(best) == most and -bound < -best[-1][0]:
                break
            if node < leaves:
                for child in (2 * node, 2 * node + 1):
                    heappush(heap, (-reach[child], child))
                continue
            rows, scores = tree.leaf(node - leaves, worths[query])
            good = scores >= max(1, -best[-1][0] if len(best) == most else 1)
            if good.any():
                best = sorted([*best, *zip((-scores[good]).tolist(), ids[rows[good]].tolist())])[:most]
        return best

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple[int, int]]] = [[] for _ in queries.terms]
        for batch in batches:
            for start in range(0, batch.num_rows, TREE_ROWS):
                part = batch.slice(start, TREE_ROWS)
                lists = part.column("terms")
                ends = lists.offsets.to_numpy().astype(np.int64)
                terms, repeats = (part.column(name).flatten().to_numpy().astype(np.int64) for name in ("terms", "repeats"))
                size = part.column("size").to_numpy()
                length = 100 - LENGTH_PERCENT + LENGTH_PERCENT * size * documents // words
                values = 1_000_000_000 * repeats // (1000 * repeats + 8 * np.repeat(length, np.diff(ends)))
                tree = BallTree(ends - ends[0], terms, values, scale)
                ids = part.column("doc_id").to_numpy()
                best = [best_of(tree, ids, query, own) for query, own in enumerate(best)]
        rows = [(query, doc, -score) for query, own in enumerate(best) for score, doc in own]
        columns = list(zip(*rows)) or [(), (), ()]
        yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in columns], ["query", "doc_id", "score"])

    return search


def _ranked(documents: DataFrame, queries: Queries, most: int) -> DataFrame:
    spark = documents.sparkSession
    counts = work_table(documents.mapInArrow(_term_counts(queries.vocabulary), "doc_id long, size long, terms array<int>, repeats array<int>"), "term-counts")
    held = counts.where("size > 0")
    total = held.agg(F.count("*").alias("documents"), F.coalesce(F.sum("size"), F.lit(0)).alias("words")).first()
    holders = np.zeros(len(queries.vocabulary), dtype=np.int64)
    found = held.mapInArrow(_holders, "term long, holders long").groupBy("term").agg(F.sum("holders").alias("holders")).toArrow()
    holders[found.column("term").to_numpy()] = found.column("holders").to_numpy()
    weights = np.floor(1000 * np.log((2 * total["documents"] + 2) / (2 * holders + 1))).astype(np.int64)
    candidates = held.where("doc_id is not null and size(terms) > 0").mapInArrow(
        _search(queries, weights, total["documents"], max(total["words"], 1), most), "query long, doc_id long, score long"
    )
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    ranked = candidates.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    names = spark.createDataFrame(list(enumerate(queries.ids)), "query long, item_id long")
    return ranked.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")


def best_documents(documents: DataFrame, items: DataFrame, most: int = 10) -> DataFrame:
    """The ``most`` best documents of every item: item_id, rank, doc_id, score.

    ``documents`` needs doc_id and text, ``items`` item_id and text; ids are whole numbers and other columns are ignored. Terms are runs of
    letters, digits and non-ASCII characters, A-Z lower-cased. A rare term weighs more, and a term counts less in a long
    text. Documents with score 0 are not returned; equal scores rank by doc_id.

    Null and empty texts have no terms: such an item gets no rows, and such a document counts in nothing. A document without doc_id
    counts in the statistics but is not returned. Repeated document rows are documents of their own. An item row that repeats
    another one exactly is left out; items that only share their item_id are ranked on their own.
    """
    picked = items.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text")).where("text is not null").distinct()
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    size = picked.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    passes = max(1, ceil(size / QUERY_BYTES))
    answer = None
    for number in range(passes):
        queries = parse_queries(picked.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == number).toArrow())
        if len(queries.vocabulary):
            ranked = _ranked(texts, queries, most)
            answer = ranked if answer is None else answer.unionByName(ranked)
    if answer is None:
        return documents.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    return answer
