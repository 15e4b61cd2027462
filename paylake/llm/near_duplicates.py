"""Near-duplicate documents: MinHash candidates, sequential Bayesian pruning, exact confirmation.

1. Every whole text becomes its set of word shingles and a MinHash signature. Documents with equal sets are
   one class from here on, so thousands of copies cost one signature.
2. Classes that share a band of the signature are candidates. Two documents at the threshold share at least
   one of the 32 bands with a probability above 1 - 1e-9.
3. In each band bucket, every member is first compared with the bucket's most central member. That costs one
   comparison a row however large the bucket is, and joins most groups of near copies at once.
4. What is still apart is compared with the rest of its bucket. Buckets are cut into blocks of bounded size, and every
   row first meets its own block only, which joins nearly all near copies of a huge group. Those that are left then meet
   the other blocks. Members that are already in one component are not compared again: another link between them
   changes nothing.
5. A comparison reads the signatures in batches and stops when the posterior chance of a link falls under
   ``miss``. Survivors are confirmed on the full shingle sets. A block does this in its own task and returns one link for each
   two components that meet, so no step returns more rows than a group has.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylake.llm.bytetext import SpanHasher
from paylake.llm.components import connected_components
from paylake.llm.signatures import HASHES, ROWS_PER_BAND, band_keys, least_matches, likely_pairs, minhash, shingle_sets
from paylake.llm.worktables import work_table

#: Rows of a bucket that one comparison block holds on either side.
BLOCK_ROWS = 2048


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = SpanHasher()
    for batch in batches:
        counts, keys, signatures = [], [], []
        for _, shingles in shingle_sets(batch, hasher):
            counts.append(len(shingles))
            keys.append(blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None)
            signatures.append(minhash(shingles).tobytes() if len(shingles) else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(keys, pa.binary()), pa.array(signatures, pa.binary())],
            ["doc_id", "n_shingles", "set_key", "signature"],
        )


def _bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = band_keys(_signature_rows(batch.column("signature")))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(batch.column("id").to_numpy(), keys.shape[1])), pa.array(keys.ravel())], ["id", "bucket"]
        )


def _signature_rows(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=np.uint32).reshape(-1, HASHES)


def _likely(bounds: list[tuple[int, int]]):
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            alive = likely_pairs(_signature_rows(batch.column("sig_a")), _signature_rows(batch.column("sig_b")), bounds)
            yield batch.select(["a", "b"]).take(pa.array(alive))

    return keep


def _likely_partners(block: pa.Table, bounds: list[tuple[int, int]]) -> Iterator[tuple[int, np.ndarray]]:
    """For each ``apart`` row of a block the rows of other components that are likely to be linked with it."""
    labels, side = block.column("label").to_numpy(), block.column("side").to_numpy()
    signatures = _signature_rows(block.column("signature").combine_chunks())
    keys = band_keys(signatures)
    band = int(np.flatnonzero((keys == block.column("bucket")[0].as_py()).all(axis=0))[0])
    members = np.flatnonzero(side == 0)
    for one in np.flatnonzero(side == 1):
        others = members[labels[members] != labels[one]]
        # A pair that shares an earlier band meets there.
        others = others[~(keys[others, :band] == keys[one, :band]).any(axis=1)]
        yield one, others[likely_pairs(np.broadcast_to(signatures[one], (len(others), HASHES)), signatures[others], bounds)]


def _with_partners(bounds: list[tuple[int, int]]):
    """The rows of a block that have a likely partner in it."""

    def keep(block: pa.Table) -> pa.Table:
        wanted = np.zeros(len(block), dtype=bool)
        for one, others in _likely_partners(block, bounds):
            wanted[others] = True
            wanted[one] |= len(others) > 0
        return block.filter(pa.array(wanted))

    return keep


def _link_block(bounds: list[tuple[int, int]], percent: int):
    """Confirm likely pairs of a block on their shingle sets; yield one link for each two components that meet, at most."""

    def link(block: pa.Table) -> pa.Table:
        ids, labels = block.column("id").to_numpy(), block.column("label").to_pylist()
        sets = [np.frombuffer(value.as_buffer(), np.uint64) for value in block.column("shingles")]
        parent = {label: label for label in labels}

        def root(label: int) -> int:
            while parent[label] != label:
                parent[label] = label = parent[parent[label]]
            return label

        found = []
        for one, others in _likely_partners(block, bounds):
            for other in others.tolist():
                here, there = root(labels[one]), root(labels[other])
                if here != there and _alike(sets[one], sets[other], percent):
                    parent[here] = there
                    found.append((max(ids[one], ids[other]), min(ids[one], ids[other])))
        links = np.array(found, dtype=np.int64).reshape(-1, 2)
        return pa.table({"a": links[:, 0], "b": links[:, 1]})

    return link


def _shingles_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = SpanHasher()
    for batch in batches:
        sets = [shingles.tobytes() for _, shingles in shingle_sets(batch, hasher)]
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(sets, pa.binary())], ["id", "shingles"])


def _alike(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sorted shingle sets share enough."""
    if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    both = np.sort(np.concatenate([a, b]), kind="stable")
    shared = int((both[1:] == both[:-1]).sum())
    return 100 * shared >= percent * (len(a) + len(b) - shared)


def _confirm(percent: int):
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = ([np.frombuffer(value.as_buffer(), np.uint64) for value in batch.column(name)] for name in ("set_a", "set_b"))
            linked = [_alike(a, b, percent) for a, b in zip(*sets)]
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return keep


def near_duplicate_components(documents: DataFrame, percent: int = 85, miss: float = 1e-6) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, kept.

    ``documents`` needs doc_id (a number) and text; other columns are ignored. Two documents are linked when
    their sets of distinct 5-word shingles (A-Z lower-cased, words split at white space) have an intersection of
    at least ``percent`` % of their union. component_id is the smallest doc_id reachable over links, and kept
    marks the document that has it. ``miss`` is the chance at which a candidate pair is given up unconfirmed.

    A text with fewer than 5 words is one shingle. A null, empty or blank text has none, is linked with nothing and is
    kept. Repeated rows are copies like any other and get the same answer. A row without doc_id takes part as a
    copy, is never the kept one of a group that has ids, and is kept otherwise.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketches = work_table(
        texts.mapInArrow(_sketch, "doc_id long, n_shingles long, set_key binary, signature binary"), "sketches"
    )
    classes = work_table(
        sketches.where("set_key is not null and doc_id is not null")
        .groupBy("set_key").agg(F.min("doc_id").alias("id"), F.first("signature").alias("signature")),
        "classes",
    )
    signatures = classes.select("id", "signature")
    rows = work_table(signatures.mapInArrow(_bands, "id long, bucket long"), "bands")
    shared = rows.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    members = work_table(rows.join(shared, "bucket"), "buckets")
    wanted = members.select("id").distinct()
    texts = texts.withColumnRenamed("doc_id", "id").join(wanted, "id", "left_semi").dropDuplicates()
    sets = work_table(texts.mapInArrow(_shingles_of, "id long, shingles binary"), "shingles")
    bounds = least_matches(percent / 100, miss)

    # Every member against the most central member of its bucket.
    central = members.join(members.groupBy("id").agg(F.sum("size").alias("reach")), "id")
    centres = central.groupBy("bucket").agg(F.min(F.struct(-F.col("reach"), "id")).getField("id").alias("b"))
    proposals = members.join(centres, "bucket").select(F.greatest("id", "b").alias("a"), F.least("id", "b").alias("b")).where("a > b").distinct()
    likely = _with_both(proposals, signatures, "signature", "sig").mapInArrow(_likely(bounds), "a long, b long")
    links = _confirmed(likely, sets, percent)
    labels = connected_components(links)

    def linked(apart: DataFrame) -> DataFrame:
        # Signatures tell which rows need their shingles; the shingles are then compared where the rows meet.
        block = ["bucket", "seeker_block", "member_block"]
        rows = apart.join(signatures, "id")
        rows = work_table(rows.groupBy(*block).applyInArrow(_with_partners(bounds), rows.schema), "likely")
        return work_table(rows.join(sets, "id").groupBy(*block).applyInArrow(_link_block(bounds, percent), "a long, b long"), "links")

    # Whatever is still apart from the largest component of its bucket, against its block, then against the other blocks.
    links = links.unionByName(linked(_still_apart(members, labels, own_block=True)))
    large = members.where(F.col("size") > BLOCK_ROWS)
    if not large.isEmpty():
        links = links.unionByName(linked(_still_apart(large, connected_components(links), own_block=False)))

    found = connected_components(links).withColumnRenamed("component", "component_id")
    classes = classes.select("set_key", "id").join(found, "id", "left")
    classes = classes.select("set_key", F.coalesce("component_id", "id").alias("component_id"))
    answer = sketches.select("doc_id", "n_shingles", "set_key").join(classes, "set_key", "left")
    component = F.coalesce("component_id", "doc_id")
    return answer.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, component.isNull()).alias("kept"))


def _with_both(pairs: DataFrame, values: DataFrame, column: str, name: str) -> DataFrame:
    """``pairs`` (a, b) with the value of both ids, as name_a and name_b."""
    for end in ("a", "b"):
        pairs = pairs.join(values.select(F.col("id").alias(end), F.col(column).alias(f"{name}_{end}")), end)
    return pairs


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full shingle sets are alike enough."""
    return work_table(_with_both(pairs, sets, "shingles", "set").mapInArrow(_confirm(percent), "a long, b long"), "links")


def _still_apart(members: DataFrame, labels: DataFrame, own_block: bool) -> DataFrame:
    """Comparison rows (bucket, seeker_block, member_block, side, id, label) of buckets that hold several components.

    Seekers (side 1) are the rows outside the bucket's largest component; members (side 0) are all its rows. Both are
    cut into blocks. With ``own_block`` a seeker meets the members of one block, and no row is sent out more than twice;
    otherwise each seeker block meets each member block once.
    """
    labelled = members.join(labels, "id", "left").select("bucket", "id", F.coalesce("component", "id").alias("label"))
    parts = labelled.groupBy("bucket", "label").agg(F.count("*").alias("n"))
    mixed = parts.groupBy("bucket").agg(
        F.max(F.struct("n", "label")).alias("main"), F.count("*").alias("labels"), F.sum("n").alias("total")
    ).where("labels > 1")
    blocks = lambda rows: F.ceil(rows / BLOCK_ROWS).cast("int")
    rows = work_table(
        labelled.join(
            mixed.select("bucket", F.col("main.label").alias("main"), blocks(F.col("total") - F.col("main.n")).alias("seekers"), blocks(F.col("total")).alias("members")),
            "bucket",
        ),
        "apart",
    )
    block_of = lambda count: F.pmod(F.xxhash64("id"), count).cast("int")
    common = ["bucket", "id", "label"]
    seekers, side = rows.where("label <> main"), lambda number: F.lit(number).alias("side")
    member_block = block_of(F.col("members")).alias("member_block")
    if own_block:
        return seekers.select(*common, side(1), F.lit(0).alias("seeker_block"), member_block).unionByName(
            rows.select(*common, side(0), F.lit(0).alias("seeker_block"), member_block))
    every = lambda count: F.explode(F.sequence(F.lit(0), count - 1))
    return seekers.select(*common, side(1), block_of(F.col("seekers")).alias("seeker_block"), every(F.col("members")).alias("member_block")).unionByName(
        rows.select(*common, side(0), every(F.col("seekers")).alias("seeker_block"), member_block))
