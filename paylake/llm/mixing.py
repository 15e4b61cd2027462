"""Mixing sources to target weights: min-cost flow over membership patterns, then seeded document choice.

Documents that belong to the same set of sources form one pattern. Word capacity flows from patterns to source
quotas, and each further use of a pattern's words costs more than the one before, so the flow repeats text only where a
quota needs it. The flow network has one node per pattern and source, whatever the number of documents.
"""

from __future__ import annotations

import json
from collections import deque

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from paylake.llm.worktables import unused_name, work_table
from paylake.operators.joins import is_small

WEIGHTS = (5.0, 2.0, 1.0)
SHARE = 1.5
MOST_REPEATS = 2


def source_targets(sizes: dict[str | None, int], weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, most: int = MOST_REPEATS) -> dict[str | None, float]:
    """Words wanted from each source.

    Sources in code-point order, a missing source last, weigh ``weights`` in turn and share ``share`` times all words. No
    target exceeds ``most`` times its source; what is cut off is shared again by weight among the others.
    """
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    weight = {name: weights[place % len(weights)] for place, name in enumerate(names)}
    targets: dict[str | None, float] = {}
    left, open_names = share * sum(sizes.values()), names
    while open_names:
        total = sum(weight[name] for name in open_names)
        full = [name for name in open_names if left * weight[name] / total > most * sizes[name]]
        if not full:
            return targets | {name: left * weight[name] / total for name in open_names}
        targets |= {name: float(most * sizes[name]) for name in full}
        left -= sum(most * sizes[name] for name in full)
        open_names = [name for name in open_names if name not in targets]
    return targets


def route_words(patterns: dict[tuple, int], quotas: dict[str | None, int], most: int = MOST_REPEATS) -> dict[tuple, int]:
    """Words to take from each pattern so that quotas fill at the least repetition cost.

    Successive shortest paths: use k of a pattern costs k, so all paths of one cost are filled before the next.
    """
    taken = dict.fromkeys(patterns, 0)
    flow = {(pattern, name): 0 for pattern in patterns for name in pattern}
    members: dict[str | None, list[tuple]] = {name: [] for name in quotas}
    for pattern, name in flow:
        members[name].append(pattern)
    open_quota = dict(quotas)
    for use in range(1, most + 1):
        for start in sorted(patterns, key=str):
            while (room := use * patterns[start] - taken[start]) > 0:
                # A path may move another pattern's words to a second source to make room in the first.
                came, queue, end = {start: None}, deque([start]), None
                while queue and end is None:
                    pattern = queue.popleft()
                    for name in pattern:
                        if ("source", name) in came:
                            continue
                        came["source", name] = pattern
                        if open_quota[name] > 0:
                            end = (name,)
                            break
                        for other in members[name]:
                            if other not in came and flow[other, name] > 0:
                                came[other] = name
                                queue.append(other)
                if end is None:
                    break
                steps, name = [], end[0]
                while True:
                    pattern = came["source", name]
                    steps.append((pattern, name, came[pattern]))
                    if pattern == start:
                        break
                    name = came[pattern]
                amount = min([room, open_quota[end[0]], *(flow[p, back] for p, _, back in steps[:-1])])
                for pattern, name, back in steps:
                    flow[pattern, name] += amount
                    if pattern != start:
                        flow[pattern, back] -= amount
                taken[start] += amount
                open_quota[end[0]] -= amount
    return taken


def mix_sources(documents: DataFrame, sources: Column | None = None, seed: int = 0) -> DataFrame:
    """``documents`` with the columns size, source_size, target and taken (existing columns of these names are replaced).

    size counts the words of the text, 0 for null. ``sources`` is the array of sources a document belongs to, by default
    its one source; source_size and target are those of the first source in the array. taken is the number of words the mix
    takes from the document, repeats counted: whole passes over its pattern, plus, for documents early in a
    seeded order, one more. The document at the border gives what is still missing. Nothing exceeds
    ``MOST_REPEATS`` times its size, reruns agree, and rows that repeat a doc_id stand at one place of the order.
    A null source is a source of its own. An empty table stays empty.
    """
    spark = documents.sparkSession
    members = sources if sources is not None else F.array(F.col("source").cast("string"))
    members = F.array_sort(F.array_distinct(members))
    # As JSON text, a missing source compares equal to itself in joins.
    members = F.to_json(members)
    size = F.coalesce(F.regexp_count(F.col("text").cast("string"), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    place = F.xxhash64(F.lit(seed), "doc_id")
    sized = work_table(documents.select(members.alias("pattern"), size.alias("words"), place.alias("place")), "sizes")

    # The plan keeps the text that Spark wrote: other writers may escape characters differently.
    written = {tuple(json.loads(row["pattern"])): row for row in sized.groupBy("pattern").agg(F.sum("words").alias("words")).collect()}
    patterns = {pattern: row["words"] for pattern, row in written.items()}
    sizes: dict[str | None, int] = {}
    for pattern, words in patterns.items():
        for name in pattern:
            sizes[name] = sizes.get(name, 0) + words
    targets = source_targets(sizes)
    taken = route_words(patterns, {name: round(target) for name, target in targets.items()})

    plan = spark.createDataFrame(
        [(written[p]["pattern"], sizes[p[0]], targets[p[0]], taken[p] // words if words else 0, taken[p] % words if words else 0) for p, words in patterns.items() if p],
        "pattern string, source_size long, target double, passes long, rest long",
    )
    # The plan has a row per pattern. With very many sources it is joined by a shuffle instead.
    sent = F.broadcast if is_small(plan) else lambda df: df
    # The place where the running total of a pattern reaches its rest: first the bucket of places, then within it.
    bucket = F.shiftright("place", 52)
    before = F.sum("words").over(Window.partitionBy("pattern").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1))
    buckets = sized.groupBy("pattern", bucket.alias("bucket")).agg(F.sum("words").alias("words"))
    buckets = buckets.withColumn("before", F.coalesce(before, F.lit(0)))
    border = buckets.join(sent(plan), "pattern").where("before <= rest and rest < before + words")
    inside = sized.withColumn("bucket", bucket).join(sent(border.select("pattern", "bucket", "before", "rest")), ["pattern", "bucket"])
    inside = inside.groupBy("pattern", "place", "before", "rest").agg(F.sum("words").alias("words"))
    running = F.sum("words").over(Window.partitionBy("pattern").orderBy("place").rowsBetween(Window.unboundedPreceding, -1))
    inside = inside.withColumn("before", F.col("before") + F.coalesce(running, F.lit(0))).where("before <= rest and rest < before + words")
    cuts = inside.select("pattern", F.col("place").alias("cut"), ((F.col("rest") - F.col("before")) / F.col("words")).alias("part"))
    plan = work_table(plan.join(cuts, "pattern", "left"), "mixture")

    kept = documents.drop("size", "source_size", "target", "taken")
    own = unused_name(documents, "mixture_plan")
    joined = kept.join(sent(plan.select(F.struct("*").alias(own))), members == F.col(f"{own}.pattern"), "left")
    p = lambda name: F.col(f"{own}.{name}")
    extra = F.when(place < p("cut"), size).when(place == p("cut"), F.round(size * p("part")).cast("long")).otherwise(0)
    return joined.select(
        *[kept[name] for name in kept.columns],
        size.alias("size"),
        p("source_size").alias("source_size"),
        p("target").alias("target"),
        F.coalesce(p("passes") * size + extra, F.lit(0)).alias("taken"),
    )
