"""Merging newly seen names and identities into dimensions that were loaded earlier.

Known rows keep their ids. New values are found with an anti-join (exact comparison, null start dates
equal) and numbered after the largest known id, in ascending order of the value, so a rerun on the
same input gives the same ids and a second run on the merged output adds nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylake.operators.dense_ids import assign_dense_ids
from paylake.schemas import IDENTITY_COLUMNS


def _max_id(df: DataFrame, id_col: str) -> int:
    value = df.agg(F.max(id_col)).first()[0]
    return int(value) if value is not None else 0


def merge_names(known: DataFrame, names: DataFrame, id_col: str, name_col: str) -> DataFrame:
    """Known (id, name) rows plus new names numbered max(id) + rank; ``is_new`` marks which."""
    values, taken = names.select(name_col).distinct(), known.select(F.col(name_col).alias("_known"))
    new = values.join(taken, values[name_col].eqNullSafe(taken["_known"]), "left_anti")
    base = _max_id(known, id_col)
    numbered = assign_dense_ids(new, "_rank", order_cols=[name_col])
    new_rows = numbered.select((F.col("_rank") + F.lit(base)).cast("bigint").alias(id_col), name_col,
                               F.lit(True).alias("is_new"))
    return known.select(F.col(id_col).cast("bigint"), name_col, F.lit(False).alias("is_new")).unionByName(new_rows)


def upsert_star_dimensions(records: DataFrame, known_agencies: DataFrame, known_titles: DataFrame) -> DataFrame:
    """Known agencies and titles with their ids, plus new names with the next ids."""
    agencies = merge_names(known_agencies, records.select("agency_name"), "agency_id", "agency_name")
    titles = merge_names(known_titles, records.select("title_description"), "title_id", "title_description")
    return agencies.select(F.lit("agency").alias("dimension"), F.col("agency_id").alias("id"),
                           F.col("agency_name").alias("name"), "is_new").unionByName(
        titles.select(F.lit("title").alias("dimension"), F.col("title_id").alias("id"),
                      F.col("title_description").alias("name"), "is_new"))


def upsert_known_employees(records: DataFrame, known: DataFrame) -> DataFrame:
    """Every known employee row unchanged plus one row per new identity with a new id above all known
    ids (numbered in identity order)."""
    identities = records.select(*IDENTITY_COLUMNS).distinct()
    cond = reduce(lambda a, b: a & b, [identities[c].eqNullSafe(known[c]) for c in IDENTITY_COLUMNS])
    new = identities.join(known.select(*IDENTITY_COLUMNS), cond, "left_anti")
    base = _max_id(known, "employee_id")
    numbered = assign_dense_ids(new, "_rank", order_cols=IDENTITY_COLUMNS)
    new_rows = numbered.select((F.col("_rank") + F.lit(base)).cast("bigint").alias("employee_id"),
                               *IDENTITY_COLUMNS, F.lit(True).alias("is_new"))
    old_rows = known.select(F.col("employee_id").cast("bigint"), *IDENTITY_COLUMNS, F.lit(False).alias("is_new"))
    return old_rows.unionByName(new_rows)
