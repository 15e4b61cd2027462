"""Connected components of a link table, as Spark joins and aggregates."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylake.llm.worktables import work_table


def local_roots(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``count`` rows the first row of its component, for links between the rows ``a`` and ``b`` of one task."""
    roots = np.arange(count)
    while True:
        known = roots.copy()
        np.minimum.at(known, a, roots[b])
        np.minimum.at(known, b, roots[a])
        np.minimum.at(known, roots, known)
        known = known[known]
        if (known == roots).all():
            return roots
        roots = known


def _stars(edges: DataFrame, small: bool) -> DataFrame:
    """One contraction: every node hands its neighbours the smallest id it knows."""
    if not small:
        edges = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
    known = edges.join(least, "a")
    if small:
        moved = known.select(F.explode(F.array("a", "b")).alias("a"), F.col("root").alias("b"))
    else:
        moved = known.where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    return moved.where("a > b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) of every id in ``links`` (columns a, b); component is the smallest id reachable.

    Alternating large and small stars (Kiveris et al., 2014) end in a star per component after a number of
    rounds that grows with the logarithm of the size. Every round is written to the shared work folder, so a
    lost executor repeats one round at most. Ids only met in links to themselves or to null are left out.
    """
    edges = work_table(
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), "links"
    )
    state = None
    while True:
        total = edges.agg(F.count("*").alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("h")).first()
        if (total["n"], total["h"]) == state:
            break
        state = (total["n"], total["h"])
        edges = work_table(_stars(_stars(edges, small=False), small=True), "links")
    roots = edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(roots)
