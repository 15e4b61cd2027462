"""Dense surrogate ids 1..n without funnelling the data through one task.

A global ``row_number()`` window moves every row into a single partition. Instead:

1. optionally range-partition and sort by the order columns (the order defines the numbering);
2. tag each row with ``monotonically_increasing_id`` (upper bits the partition index, lower bits the row
   position) and write the rows once as a Parquet work table in the shared folder, so the tags are data
   and cannot change on a later evaluation (range bounds come from sampling and could differ);
3. count rows per partition (one small row per partition reaches the driver);
4. number rows as ``partition offset + position in partition``, joined to the broadcast offsets table
   whose size is the partition count.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylake.sources.sinks import materialize

_POS_BITS = 33


def assign_dense_ids(
    df: DataFrame,
    id_col: str,
    order_cols: list[str] | None = None,
    id_type: str = "bigint",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``id_col`` = 1..n. With ``order_cols`` ids follow ascending order of those columns
    (a total order is needed for a unique answer); without, the assignment is arbitrary but dense."""
    spark = df.sparkSession
    if order_cols:
        n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
        df = df.repartitionByRange(n, *[F.col(c).asc_nulls_first() for c in order_cols]).sortWithinPartitions(
            *[F.col(c).asc_nulls_first() for c in order_cols]
        )
    fixed = materialize(df.withColumn("_mono", F.monotonically_increasing_id()), "dense-ids")
    with_part = fixed.withColumn("_part", F.shiftright("_mono", _POS_BITS))
    counts = with_part.groupBy("_part").count().collect()
    counts = sorted((int(r["_part"]), int(r["count"])) for r in counts)
    starts = [0] + list(accumulate(c for _, c in counts))[:-1]
    offsets = spark.createDataFrame(
        [(p, s) for (p, _), s in zip(counts, starts)], "_part bigint, _offset bigint"
    )
    position = F.col("_mono") - F.shiftleft(F.col("_part"), _POS_BITS)
    out = with_part.join(F.broadcast(offsets), "_part").withColumn(
        id_col, (F.col("_offset") + position + F.lit(1)).cast(id_type)
    )
    return out.drop("_mono", "_part", "_offset")
