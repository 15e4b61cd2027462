"""Profiles of the raw extract and the cleaned records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from paylake.functions.numeric import DECIMAL_PATTERN, money_text
from paylake.functions.text import na_to_null, strip_ws
from paylake.plans.cleaning import HOURS_SOURCES, MONEY_SOURCES, clean_year_filter
from paylake.schemas import MONEY_NULL_WORDS, NA_TOKENS


def profile_shape(extract: DataFrame) -> DataFrame:
    """Row count and each column's position, name and type."""
    spark = extract.sparkSession
    n = extract.count()
    rows = [(i + 1, f.name, f.dataType.simpleString(), n) for i, f in enumerate(extract.schema.fields)]
    return spark.createDataFrame(rows, "position int, column_name string, data_type string, row_count bigint")


def _unpivot(counts: DataFrame, columns: list[str], name_col: str, value_col: str) -> DataFrame:
    return counts.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias(name_col), F.col(f"`{c}`").cast("bigint").alias(value_col)) for c in columns
    ])).alias("r")).select("r.*")


def profile_nulls(extract: DataFrame) -> DataFrame:
    """Missing values per column, a missing-value word (exact spelling) counting as missing."""
    exprs = []
    for f in extract.schema.fields:
        missing = F.col(f.name).isNull()
        if isinstance(f.dataType, StringType):
            missing = missing | F.col(f.name).isin(NA_TOKENS)
        exprs.append(F.count_if(missing).alias(f.name))
    return _unpivot(extract.agg(*exprs), extract.columns, "column_name", "missing_count")


def profile_zero_hour_overtime(cleaned: DataFrame) -> DataFrame:
    """Records paid overtime with zero overtime hours, against all records paid overtime."""
    counts = cleaned.agg(
        F.count_if((F.col("overtime_hours") == 0) & (F.col("total_overtime_paid") > 0)).alias("zero_hour_overtime_records"),
        F.count_if(F.col("total_overtime_paid") > 0).alias("overtime_records"))
    return counts.withColumn("share", F.try_divide(F.col("zero_hour_overtime_records").cast("double"),
                                                   F.nullif(F.col("overtime_records"), F.lit(0)).cast("double")))


def _present(c: str):
    raw = na_to_null(F.col(c))
    trimmed = strip_ws(raw)
    return raw.isNotNull() & ~trimmed.isin(MONEY_NULL_WORDS)


def unreadable_flags(extract: DataFrame) -> dict[str, tuple]:
    """Per raw column: (present, unreadable) boolean expressions."""
    flags = {}
    for src in MONEY_SOURCES.values():
        text = money_text(src)
        ok = text.rlike(DECIMAL_PATTERN) & F.when(text.rlike(DECIMAL_PATTERN), text).try_cast("decimal(14,2)").isNotNull()
        flags[src] = (_present(src), _present(src) & ~F.coalesce(ok, F.lit(False)))
    for src in HOURS_SOURCES.values():
        text = strip_ws(na_to_null(F.col(src)))
        ok = text.rlike(DECIMAL_PATTERN) & F.when(text.rlike(DECIMAL_PATTERN), text).try_cast("decimal(10,2)").isNotNull()
        flags[src] = (_present(src), _present(src) & ~F.coalesce(ok, F.lit(False)))
    # A date is unreadable when it does not parse at all; a placeholder from 2100 on parses.
    text = strip_ws(na_to_null(F.col("agency_start_date")))
    parsed = F.coalesce(
        F.when(text.rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"), F.try_to_date(text, "M/d/yyyy")),
        F.when(text.rlike(r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"), F.try_to_date(text, "yyyy-M-d")))
    flags["agency_start_date"] = (_present("agency_start_date"),
                                  _present("agency_start_date") & parsed.isNull())
    return flags


def unparseable_value_report(extract: DataFrame) -> DataFrame:
    """Per raw column of the kept years: present values and those the cleaning could not read."""
    rows = clean_year_filter(extract)
    flags = unreadable_flags(rows)
    aggs = []
    for c, (present, bad) in flags.items():
        aggs += [F.count_if(present).alias(f"{c}__present"), F.count_if(bad).alias(f"{c}__bad")]
    counts = rows.agg(*aggs)
    return counts.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__present").cast("bigint").alias("present"),
                 F.col(f"{c}__bad").cast("bigint").alias("unreadable")) for c in flags
    ])).alias("r")).select("r.*")


def quarantine_rows(extract: DataFrame) -> DataFrame:
    """Raw rows of the kept years with at least one unreadable value, and the columns that failed."""
    rows = clean_year_filter(extract)
    flags = unreadable_flags(rows)
    failed = F.filter(F.array(*[F.when(bad, F.lit(c)) for c, (_, bad) in flags.items()]), lambda x: x.isNotNull())
    return rows.withColumn("failed_columns", failed).where(F.size("failed_columns") > 0)
