"""Near-duplicate vectors: binary codes from a learnt rotation, multi-index Hamming tables, exact cosines.

1. Equal vectors are one class from here on.
2. Iterative quantisation (Gong and Lazebnik, 2011) learns a rotation of the principal directions, from a bounded sample,
   whose signs lose little of the vectors. Each bit is cut at the median, so about half of all vectors have it.
3. The code is split into substrings with one table each. Vectors that share a substring are candidates. Substrings grow
   with the logarithm of the number of vectors, so that buckets stay small; tables are added until sample pairs at
   exactly the wanted cosine are found often enough.
4. Every bucket compares its original vectors in double precision. A pair that meets in several tables counts in the first.
   Large buckets are cut into blocks, and a task returns counts and one link per row, never pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylake.llm.components import connected_components, local_roots
from paylake.llm.worktables import work_table
from paylake.operators.joins import broadcast_if_small

#: Vectors that the rotation is learnt from, at most about; every vector is indexed.
FIT_VECTORS = 10_000
#: Sending a row to a table costs about as much as comparing it with so many rows.
BUCKET_ROWS = 512
#: Rows that a block of a large bucket holds.
BLOCK_ROWS = 2048
#: Share of sample pairs at the wanted cosine that the tables must bring together.
FOUND = 0.98


class HammingTables(NamedTuple):
    """Bits of a vector are the signs of ``unit vector @ directions - cuts``; each table reads ``width`` of them."""

    directions: np.ndarray
    cuts: np.ndarray
    width: int

    def keys(self, units: np.ndarray) -> np.ndarray:
        """Substring of every vector in every table (rows x tables)."""
        if not self.width:
            return np.zeros((len(units), 1), dtype=np.int64)
        bits = (units @ self.directions > self.cuts).reshape(len(units), -1, self.width)
        return bits @ (np.int64(1) << np.arange(self.width, dtype=np.int64))


def unit_rows(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """List column without nulls, all of one length, as rows of length 1. Scaling first keeps huge values finite."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    values = values / np.abs(values).max(axis=1, keepdims=True)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def quantising_rotation(units: np.ndarray, random: np.random.Generator, rounds: int = 30) -> np.ndarray:
    """Directions (dimension x bits) whose signs come nearest to the centred vectors."""
    centred = units - units.mean(axis=0)
    principal = np.linalg.svd(centred.T @ centred)[0][:, :64]
    projected = centred @ principal
    rotation = np.linalg.qr(random.standard_normal((principal.shape[1],) * 2))[0]
    for _ in range(rounds):
        codes = np.where(projected @ rotation > 0, 1.0, -1.0)
        left, _, right = np.linalg.svd(projected.T @ codes)
        rotation = left @ right
    return principal @ rotation


def fit_tables(units: np.ndarray, rows: int, cosine: float) -> HammingTables:
    """Tables for ``rows`` vectors that look like the sample ``units``.

    Long substrings make small buckets but need many tables. The length with the least work is taken: comparing a row with its
    buckets, plus ``BUCKET_ROWS`` comparisons' worth for sending it to each. Length 0 means to compare everything.
    """
    random = np.random.default_rng(11)
    # Made pairs: each vector is turned towards another one of the sample until their cosine is the wanted one.
    towards = units[random.permutation(len(units))]
    towards = towards - (towards * units).sum(axis=1, keepdims=True) * units
    length = np.linalg.norm(towards, axis=1, keepdims=True)
    turned = cosine * units + np.sqrt(1 - cosine**2) * np.divide(towards, length, out=np.zeros_like(towards), where=length > 1e-9)

    def more_bits() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        # Short vectors give few bits a rotation.
        directions = np.hstack([quantising_rotation(units, random) for _ in range(ceil(64 / units.shape[1]))])
        cuts = np.median(units @ directions, axis=0)
        return directions, cuts, (units @ directions > cuts) == (turned @ directions > cuts)

    bits = [more_bits()]
    same = np.clip(bits[0][2].mean(), 0.01, 0.999)
    tables_for = lambda width: np.log1p(-FOUND) / np.log1p(-(same**width)) if width else 1.0
    width = min(range(63), key=lambda width: tables_for(width) * (rows / 2.0**width + BUCKET_ROWS))
    while width:
        directions, cuts, equal = (np.concatenate(part, axis=-1) for part in zip(*bits))
        count = len(cuts) // width
        met = np.logical_or.accumulate(equal[:, : count * width].reshape(len(units), count, width).all(axis=2), axis=1).mean(axis=0)
        if count and met[-1] >= FOUND:
            used = (int(np.argmax(met >= FOUND)) + 1) * width
            return HammingTables(directions[:, :used], cuts[:used], width)
        if count > 3 * tables_for(width):
            width -= 1
        else:
            bits.append(more_bits())
    return HammingTables(np.empty((units.shape[1], 0)), np.empty(0), 0)


def _bucket_rows(tables: HammingTables, carried: list[str]):
    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                keys = tables.keys(unit_rows(batch.column("embedding")))
                for table in range(keys.shape[1]):
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), table, np.int32)), pa.array(keys[:, table]), *map(batch.column, carried)], ["table", "key", *carried])

    return spread


def _compare(tables: HammingTables, cosine: float):
    def compare(block: pa.Table) -> pa.Table:
        table, one, other = (block.column(name)[0].as_py() for name in ("table", "one_block", "other_block"))
        ids, sizes, own = (block.column(name).to_numpy() for name in ("id", "size", "own_block"))
        units = unit_rows(block.column("embedding"))
        left, right = np.flatnonzero(own == one), np.flatnonzero(own == other)
        keys = tables.keys(units)[:, :table]
        found: list[tuple[np.ndarray, np.ndarray]] = []
        for k in range(0, len(left), BLOCK_ROWS):
            a, b = np.nonzero(units[left[k : k + BLOCK_ROWS]] @ units[right].T >= cosine)
            a, b = left[a + k], right[b]
            if one == other:
                a, b = a[a < b], b[a < b]
            for earlier in keys.T:
                apart = earlier[a] != earlier[b]
                a, b = a[apart], b[apart]
            found.append((a, b))
        a, b = (np.concatenate(side) if side else np.empty(0, np.int64) for side in zip(*found))
        links = np.zeros(len(ids), dtype=np.int64)
        np.add.at(links, a, sizes[b])
        np.add.at(links, b, sizes[a])
        roots = local_roots(len(ids), a, b)
        some = links > 0
        return pa.table({"id": ids[some], "links": links[some], "root": ids[roots[some]]})

    return compare


def _linked(classes: DataFrame, cosine: float) -> DataFrame:
    """(id, links, root) rows: vectors linked with a class that one block found, and a class of the same component."""
    rows = classes.count()
    sample = classes.where(F.pmod(F.xxhash64("embedding"), F.lit(1_000_000)) * rows <= FIT_VECTORS * 1_000_000)
    sample = sample.select("embedding").toArrow().column("embedding")
    if not len(sample):
        sample = classes.select("embedding").limit(1).toArrow().column("embedding")
    tables = fit_tables(unit_rows(sample), rows, cosine)
    kind = classes.schema["embedding"].dataType.simpleString()
    spread = classes.mapInArrow(_bucket_rows(tables, ["id", "size", "embedding"]), f"table int, key long, id long, size long, embedding {kind}")
    full = classes.mapInArrow(_bucket_rows(tables, []), "table int, key long").groupBy("table", "key").agg(F.count("*").alias("rows")).where(F.col("rows") > BLOCK_ROWS)
    full = work_table(full.select("table", "key", F.ceil(F.col("rows") / BLOCK_ROWS).cast("int").alias("blocks")), "full-buckets")
    blocks = F.coalesce("blocks", F.lit(1))
    dealt = spread.join(broadcast_if_small(full), ["table", "key"], "left").withColumn("own_block", F.pmod(F.xxhash64("id"), blocks).cast("int"))
    dealt = dealt.withColumn("met_block", F.explode(F.sequence(F.lit(0), blocks - 1)))
    dealt = dealt.withColumns({"one_block": F.least("own_block", "met_block"), "other_block": F.greatest("own_block", "met_block")})
    return dealt.drop("blocks", "met_block").groupBy("table", "key", "one_block", "other_block").applyInArrow(_compare(tables, cosine), "id long, links long, root long")


def comparable(vector: Column) -> Column:
    """Whether a vector has a direction: not null or empty, all entries finite, not all zero."""
    fine = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    return F.coalesce(F.forall(vector, fine) & F.exists(vector, lambda x: x != 0), F.lit(False))


def similar_vectors(vectors: DataFrame, cosine: float = 0.9) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id, kept.

    ``vectors`` needs vec_id (a number) and embedding (an array of numbers); other columns are ignored. Two vectors are linked when
    their cosine is at least ``cosine``. No pair below it is linked; of the pairs at exactly that cosine about
    ``FOUND`` are found, and more of the closer ones. n_links counts the other vectors linked directly, component_id
    is the smallest vec_id reachable over links, and kept marks the vector that has it.

    Vectors that are null, empty or zero, or hold a null or non-finite entry, and rows without vec_id are linked with nothing and kept.
    Vectors of different lengths are not compared. Rows that repeat a vec_id are one node: each has the links of all.
    """
    vector, vec_id = F.col("embedding"), F.col("vec_id").cast("long")
    # Two seeds make 128 bits, so that different vectors don't meet by chance.
    checksum = lambda *seed: F.when(comparable(vector) & vec_id.isNotNull(), F.xxhash64(*seed, vector))
    rows = vectors.select(vec_id.alias("vec_id"), checksum().alias("sum_1"), checksum(F.lit(1)).alias("sum_2"), "embedding")
    classes = work_table(
        rows.where("sum_1 is not null")
        .groupBy("sum_1", "sum_2").agg(F.min("vec_id").alias("id"), F.count("*").alias("size"), F.first("embedding").alias("embedding")),
        "vector-classes",
    )
    lengths = sorted(row[0] for row in classes.select(F.size("embedding")).distinct().collect())
    parts = [_linked(classes.where(F.size("embedding") == length).select("id", "size", "embedding"), cosine) for length in lengths]
    none = classes.select("id", F.lit(0).cast("long").alias("links"), F.col("id").alias("root")).where("false")
    found = work_table(reduce(DataFrame.unionByName, parts, none), "vector-links")

    components = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    # Classes with one id, from rows that repeat a vec_id, are one node.
    nodes = classes.groupBy("id").agg(F.sum(F.col("size") - 1).alias("copies")).join(links, "id", "left").join(components, "id", "left")
    answers = classes.select("sum_1", "sum_2", "id").join(nodes, "id")
    answers = answers.select("sum_1", "sum_2", (F.col("copies") + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    answer = rows.drop("embedding").join(answers, ["sum_1", "sum_2"], "left")
    component = F.coalesce("component_id", "vec_id")
    return answer.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"))
