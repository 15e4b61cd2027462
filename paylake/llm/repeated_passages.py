"""Passages that repeat anywhere in the corpus, cut out byte by byte after their first occurrence.

Every string of MATCH bytes is assigned to the anchor inside it: the 32-byte gram with the least hash. Equal strings have
equal anchors at the same place, so repeats meet when texts are cut into pieces around their anchors and pieces are grouped
by anchor. Only anchors that occur twice are followed up.

Grouped pieces are put in suffix order column by column: each round takes one more symbol of every piece, from the right,
and updates the order (the positional Burrows-Wheeler transform) and the common prefix lengths of neighbours. Neighbours
that share MATCH bytes hold the same string; all but its first occurrence in the corpus are covered.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from paylake.llm.bytetext import SpanHasher, mix, text_slices
from paylake.llm.worktables import work_table

MATCH = 100
GRAM = 32
GRAMS = MATCH - GRAM + 1
#: Bits of a packed value that hold the position; texts are worked off in parts of at most that many bytes.
_PLACE_BITS = 24
#: Distinct pieces that are ordered together, at least. An anchor with more pieces than that is crowded: its strings are compared
#: one by one instead, which spreads them over many tasks.
BLOCK_PIECES = 50_000


def anchors(data: np.ndarray, offsets: np.ndarray, hasher: SpanHasher) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(anchor hash, anchor place, first string, strings) of every run of MATCH-byte strings with one anchor."""
    parts = []
    ends_here = np.zeros(len(data) + 1, dtype=np.int32)
    long = np.diff(offsets) >= MATCH
    np.add.at(ends_here, offsets[:-1][long], 1)
    np.add.at(ends_here, offsets[1:][long] - MATCH + 1, -1)
    whole = np.cumsum(ends_here[:-1]) > 0
    edges = np.zeros(len(data) + 1, dtype=bool)
    edges[offsets] = True
    step = 2**_PLACE_BITS - MATCH
    for begin in range(0, max(0, len(data) - MATCH + 1), step):
        part = data[begin : begin + step + MATCH - 1]
        sums = hasher.prefix(part)
        starts = np.arange(len(part) - GRAM + 1)
        hashes = mix((sums[GRAM:] - sums[:-GRAM]) * hasher.inverses(len(starts)))
        least = (hashes & ~np.uint64(2**_PLACE_BITS - 1)) | starts.astype(np.uint64)
        width = 1
        while width < GRAMS:
            shift = min(width, GRAMS - width)
            least = np.minimum(least[:-shift], least[shift:])
            width += shift
        place = (least & np.uint64(2**_PLACE_BITS - 1)).astype(np.int64)
        usable = whole[begin : begin + len(place)]
        new = np.ones(len(place), dtype=bool)
        new[1:] = (place[1:] != place[:-1]) | ~usable[:-1] | edges[begin + 1 : begin + len(place)]
        first = np.flatnonzero(new & usable)
        closed = np.flatnonzero(new | ~usable)
        following = np.append(closed, len(place))[np.searchsorted(closed, first, side="right")]
        parts.append((hashes[place[first]], place[first] + begin, first + begin, following - first))
    if not parts:
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    return tuple(np.concatenate(column) for column in zip(*parts))


def covered_pieces(texts: list[bytes], left: np.ndarray, strings: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last string (-1: none) of each piece that also occurs in a piece of lower ``rank``.

    ``left`` is the number of bytes before the anchor and ``strings`` the number of MATCH-byte strings of a piece.
    """
    count, columns = len(texts), GRAMS - 1 + MATCH
    sizes = np.array([len(text) for text in texts])
    symbols = np.full((columns, count), 256, dtype=np.int16)
    owner = np.repeat(np.arange(count), sizes)
    inside = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    symbols[inside + np.repeat(GRAMS - 1 - left, sizes), owner] = np.frombuffer(b"".join(texts), dtype=np.uint8)
    order, common = np.arange(count), np.zeros(count + 1, dtype=np.int16)
    first, last = np.full(count, -1), np.full(count, -1)
    for column in range(columns - 1, -1, -1):
        own = symbols[column, order]
        moved = np.argsort(own, kind="stable")
        same = own[moved[1:]] == own[moved[:-1]]
        # Common prefix of new neighbours: one more than the least value between their old places.
        low, high = moved[:-1][same] + 1, moved[1:][same] + 1
        by_place = np.argsort(low, kind="stable")
        ranges = np.stack([low[by_place], high[by_place]], axis=1).ravel()
        updated = np.zeros(count + 1, dtype=np.int16)
        if len(ranges):
            shared = np.empty(len(low), dtype=np.int16)
            shared[by_place] = np.minimum.reduceat(common, ranges)[::2]
            updated[1:count][same] = np.minimum(shared + 1, MATCH)
        order, common = order[moved], updated
        string = column - (GRAMS - 1) + left[order]
        if column < GRAMS:
            starts = np.flatnonzero(common[:count] < MATCH)
            earliest = np.repeat(np.minimum.reduceat(rank[order], starts), np.diff(np.append(starts, count)))
            repeats = (rank[order] != earliest) & (string >= 0) & (string < strings[order])
            found, string = order[repeats], string[repeats]
            last[found] = np.maximum(last[found], string)
            first[found] = string
    return first, last


def _anchor_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (meet, doc_id, piece, known, n): repeats inside a batch are known at once and need not meet others.

    The row that meets others has the anchor's number of pieces in the batch as n.
    """
    hasher = SpanHasher()
    for batch in batches:
        ids = batch.column("doc_id").to_numpy()
        for row, end, data, offsets in text_slices(batch):
            anchor, place, first, strings = anchors(data, offsets, hasher)
            owner = np.searchsorted(offsets, first, side="right") - 1
            _, index, inverse, counts = np.unique(anchor, return_index=True, return_inverse=True, return_counts=True)
            leads = np.zeros(len(anchor), dtype=bool)
            leads[index] = True
            meet = np.where(leads, anchor, mix(anchor + place.astype(np.uint64) + ids[row + owner].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)))
            piece = (first - offsets[owner]) << 16 | (place - first) << 8 | strings
            columns = [meet.view(np.int64), ids[row + owner], piece, counts[inverse] > 1, np.where(leads, counts[inverse], 0)]
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in columns], ["meet", "doc_id", "piece", "known", "n"])


def _piece_rows(crowded: np.ndarray):
    """Pieces with their bytes. Of equal pieces in a batch the first is compared further; the others are covered (no bytes)."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = SpanHasher()
        for batch in batches:
            seen: dict[tuple[int, bytes], int] = {}
            rows: list[tuple[int, int, int, int, bytes | None]] = []
            order = np.argsort(batch.column("doc_id").to_numpy(), kind="stable")
            for k in order.tolist():
                doc, text = batch.column("doc_id")[k].as_py(), batch.column("text")[k].as_buffer().to_pybytes()
                for piece in sorted(batch.column("pieces")[k].as_py()):
                    first, left, strings = piece >> 16, piece >> 8 & 255, piece & 255
                    own = text[first : first + strings + MATCH - 1]
                    repeated = seen.setdefault((left, own), doc << 40 | first) != doc << 40 | first
                    rows.append((doc, first, left, strings, None if repeated else own))
            columns = list(zip(*rows)) or [()] * 5
            kinds = [pa.int64()] * 4 + [pa.binary()]
            among = np.zeros(len(rows), dtype=bool)
            own_bytes = [k for k, row in enumerate(rows) if row[4] is not None] if len(crowded) else []
            if own_bytes:
                grams = np.frombuffer(b"".join(rows[k][4][rows[k][2] : rows[k][2] + GRAM] for k in own_bytes), dtype=np.uint8)
                starts = np.arange(0, len(grams), GRAM)
                among[own_bytes] = np.isin(hasher.spans(hasher.prefix(grams), starts, starts + GRAM).view(np.int64), crowded)
            arrays = [pa.array(c, kind) for c, kind in zip(columns, kinds)]
            yield pa.RecordBatch.from_arrays([*arrays, pa.array(among)], ["doc_id", "first", "left", "strings", "bytes", "crowded"])

    return cut


def _covered_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Covered byte ranges (doc_id, start, end) from pieces sorted by anchor, bytes and place."""

    def solve(rows: list[tuple[int, int, int, int, bytes]]) -> pa.RecordBatch:
        docs, firsts, left, strings = (np.array([row[k] for row in rows], dtype=np.int64) for k in range(4))
        rank = np.empty(len(rows), dtype=np.int64)
        order = np.lexsort([firsts + left, docs])
        new = np.ones(len(rows), dtype=np.int64)
        new[1:] = (np.diff(docs[order]) != 0) | (np.diff((firsts + left)[order]) != 0)
        rank[order] = np.cumsum(new)
        low, high = covered_pieces([row[4] for row in rows], left, strings, rank)
        found = low >= 0
        return spans(docs[found], (firsts + low)[found], (firsts + high)[found] + MATCH)

    def spans(docs: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(docs, pa.int64()), pa.array(start, pa.int64()), pa.array(end, pa.int64())], ["doc_id", "start", "end"])

    held: list[tuple[int, int, int, int, bytes]] = []
    anchor = before = None
    for batch in batches:
        whole: list[tuple[int, int, int]] = []
        for own, doc, first, left, strings, text in zip(*(column.to_pylist() for column in batch.columns)):
            if text is None or before == (own, left, text):
                if text is None or (doc, first) != held[-1][:2]:
                    whole.append((doc, first, first + strings + MATCH - 1))
                continue
            if own != anchor and len(held) >= BLOCK_PIECES:
                yield solve(held)
                held = []
            anchor, before = own, (own, left, text)
            held.append((doc, first, left, strings, text))
        if whole:
            yield spans(*(np.array(column) for column in zip(*whole)))
    if held:
        yield solve(held)


def _covered_strings(pieces: DataFrame) -> DataFrame:
    """Covered byte ranges (doc_id, start, end) from ``pieces``, string by string."""
    strings = pieces.select("doc_id", "first", "bytes", F.explode(F.sequence(F.lit(0), F.col("strings").cast("int") - 1)).alias("k"))
    strings = strings.select(F.struct("doc_id", (F.col("first") + F.col("k")).alias("start")).alias("place"), F.expr(f"substring(bytes, k + 1, {MATCH})").alias("string"))
    earliest = strings.groupBy("string").agg(F.min("place").alias("earliest"), F.count("*").alias("n")).where("n > 1")
    return strings.join(earliest, "string").where("place <> earliest").select("place.doc_id", "place.start", (F.col("place.start") + MATCH).alias("end"))


def repeated_ranges(documents: DataFrame, block_pieces: int = BLOCK_PIECES) -> DataFrame:
    """(doc_id, ranges): per document with repeats, the byte ranges covered by strings that start earlier in the corpus.

    Earlier means a smaller doc_id, or the same document and an earlier start. Anchors with more than ``block_pieces`` pieces
    are crowded.
    """
    texts = documents.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    rows = texts.mapInArrow(_anchor_rows, "meet long, doc_id long, piece long, known boolean, n long")
    same = Window.partitionBy("meet")
    met = rows.withColumn("met", F.count("*").over(same)).withColumn("total", F.sum("n").over(same))
    crowd = F.collect_set(F.when(F.col("total") > block_pieces, F.col("meet"))).alias("crowd")
    followed = work_table(met.where("known or met > 1").groupBy("doc_id").agg(F.collect_set("piece").alias("pieces"), crowd), "pieces")
    crowded = np.array([row[0] for row in followed.select(F.explode("crowd")).distinct().collect()], dtype=np.int64)
    pieces = texts.withColumn("text", F.encode("text", "utf-8")).join(followed.drop("crowd"), "doc_id")
    pieces = pieces.mapInArrow(_piece_rows(crowded), "doc_id long, first long, left long, strings long, bytes binary, crowded boolean")
    if len(crowded):
        pieces = work_table(pieces, "cut-pieces")
        one_by_one = _covered_strings(pieces.where("crowded"))
    pieces = pieces.where("not crowded").drop("crowded")
    # Pieces with one anchor meet; those that are covered already go anywhere.
    gram = F.xxhash64(F.expr(f"substring(bytes, int(left + 1), {GRAM})"))
    pieces = pieces.select(F.when(F.col("bytes").isNull(), F.xxhash64("doc_id", "first")).otherwise(gram).alias("anchor"), "*")
    ordered = pieces.repartition("anchor").sortWithinPartitions("anchor", "left", "bytes", "doc_id", "first")
    covered = ordered.mapInArrow(_covered_rows, "doc_id long, start long, end long")
    if len(crowded):
        covered = covered.unionByName(one_by_one)
    return covered.groupBy("doc_id").agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("ranges"))


def _merged(ranges: list[dict], size: int) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for one in ranges:
        start, end = one["start"], min(one["end"], size)
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        elif start < end:
            merged.append((start, end))
    return merged


def without_repeats(documents: DataFrame) -> DataFrame:
    """One row per row of ``documents`` (doc_id, text): doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept (the bytes left).

    A byte is removed when a MATCH-byte string that covers it also starts earlier in the corpus; strings never cross documents
    and are judged on the input. Texts that are null count as empty. Rows that repeat a doc_id count as one document, so they
    don't remove each other; rows without doc_id neither lose bytes nor cause others to.
    """
    ranges = work_table(repeated_ranges(documents), "ranges").withColumnRenamed("doc_id", "range_doc")
    kind = documents.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, ranges in zip(batch.column("text"), batch.column("ranges")):
                raw = (text.as_py() or "").encode()
                spans = _merged(ranges.as_py() or [], len(raw))
                edges = [0, *(edge for span in spans for edge in span), len(raw)]
                kept = b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2]))
                rows.append((len(raw), len(raw) - len(kept), len(spans), sha256(kept).hexdigest(), kept))
            kinds = [pa.int64()] * 3 + [pa.string(), pa.binary()]
            columns = [pa.array([row[k] for row in rows], kind) for k, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    picked = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    joined = picked.join(ranges, F.col("doc_id") == F.col("range_doc"), "left").drop("range_doc")
    return joined.mapInArrow(cut, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
