"""Raw extract reading: missing-value words and header names."""

from __future__ import annotations

import csv

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paylake.functions.text import na_to_null, raw_column_name, standardize_header
from paylake.schemas import RAW_DATA_COLUMNS
from paylake.sources.sinks import materialize


def read_na_tokens(extract: DataFrame, columns: list[str] = RAW_DATA_COLUMNS) -> DataFrame:
    """The extract's data columns with values spelled as a missing-value word turned into null.

    Matching is exact (case and white space count), as a CSV reader's default NA list does it.
    """
    return extract.select(*[na_to_null(F.col(c)).alias(c) for c in columns])


def header_mapping(spark: SparkSession, columns: list[str]) -> DataFrame:
    """One row per stored column name with the cleaned name it maps to (metadata only)."""
    rows = [(c, standardize_header(c)) for c in columns]
    return spark.createDataFrame(rows, "source_name string, target_name string")


def standardize_headers(df: DataFrame) -> DataFrame:
    """Rename a frame's columns to the cleaned names."""
    return df.toDF(*[standardize_header(c) for c in df.columns])


def with_extract_names(df: DataFrame) -> DataFrame:
    """Rename raw headers ("Fiscal Year", "Mid Init", "OT Hours", ...) to the extract's column names."""
    names = [raw_column_name(c) for c in df.columns]
    return df if names == df.columns else df.toDF(*names)


# Lines are dealt to tasks in blocks of at most 2 ** BLOCK_BITS, which are small beside a split of a large file.
BLOCK_BITS = 14


def _whole_records(lines: DataFrame) -> DataFrame:
    """Records (column record) of lines (file, split, place, line) whose quoted texts may hold line breaks.

    A line starts inside a quoted text if an odd number of quotes stands before it in its file. Quotes are counted per block of
    lines first; a running total over the blocks then tells each one how it begins, so blocks are cut into records side by side."""
    block = ["file", "split", "block"]
    lines = lines.withColumn("block", F.shiftright("place", BLOCK_BITS))
    own = Window.partitionBy(*block).orderBy("place")
    blocks_before = Window.partitionBy("file").orderBy("split", "block").rowsBetween(Window.unboundedPreceding, -1)
    before = lambda value, window: F.coalesce(F.sum(value).over(window), F.lit(0))
    quotes = _quotes("line") % 2

    # Which lines begin a record depends on how the block begins; both cases are counted.
    counted = lines.select(*block, quotes.alias("odd"), before(quotes, own.rowsBetween(Window.unboundedPreceding, -1)).alias("seen"))
    blocks = counted.groupBy(*block).agg(
        F.sum("odd").alias("quotes"), F.count_if(F.col("seen") % 2 == 0).alias("if_outside"), F.count_if(F.col("seen") % 2 == 1).alias("if_inside"))
    blocks = blocks.withColumn("start", before("quotes", blocks_before) % 2)
    begun = F.when(F.col("start") == 0, F.col("if_outside")).otherwise(F.col("if_inside"))
    blocks = blocks.withColumn("begun", begun).select(*block, "start", before("begun", blocks_before).alias("earlier"))

    # One short row per block, some thousands for a hundred million lines.
    placed = lines.join(F.broadcast(blocks), block)
    placed = placed.withColumn("inside", (F.col("start") + before(quotes, own.rowsBetween(Window.unboundedPreceding, -1))) % 2)
    placed = placed.withColumn("number", F.col("earlier") + F.sum(1 - F.col("inside")).over(own.rowsBetween(Window.unboundedPreceding, 0)))
    alone = (F.col("inside") == 0) & (quotes == 0)
    parts = placed.where(~alone).groupBy("file", "number").agg(F.array_sort(F.collect_list(F.struct("split", "place", "line"))).alias("parts"))
    joined = parts.select(F.array_join(F.transform("parts", lambda part: part["line"]), "\n").alias("record"))
    return placed.where(alone).select(F.col("line").alias("record")).unionByName(joined)


def _quotes(column: str) -> Column:
    return F.length(column) - F.length(F.replace(F.col(column), F.lit('"'), F.lit("")))


def read_raw_csv(spark: SparkSession, path: str | list[str], keep_empty: bool = False) -> DataFrame:
    """Read raw payroll CSV files (a file, folder, glob or a list of them) as the extract: every column text, headers renamed
    to the extract's column names.

    Values are kept as written, line breaks and missing-value words included (the cleaning reads them itself). An empty field
    is null, or with ``keep_empty`` an empty text. Quotes inside a quoted field are doubled, as spreadsheet tools write them.
    Large files are read in splits by many tasks, and only files that hold line breaks in quoted texts are shuffled for it.

    Every file begins with the same header line; lines equal to it and empty lines are no records. Files with different headers, a
    file that ends inside a quoted text, and a record that doesn't fit the header stop the job instead of losing values."""
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("value").alias("line"), F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"), F.monotonically_increasing_id().alias("place"))
    files = materialize(lines.groupBy("file").agg(
        F.min_by(F.when(F.col("split") == 0, F.regexp_replace("line", "^\ufeff|\r$", "")), F.struct("split", "place")).alias("header"),
        F.max(_quotes("line") % 2).alias("has_breaks"), (F.sum(_quotes("line")) % 2).alias("is_open")), "csv-files")
    headers = [row["header"] for row in files.select("header").distinct().limit(2).collect()]
    unclosed = files.where("is_open = 1").select("file").first()
    if len(headers) != 1 or unclosed:
        raise ValueError(f"{unclosed['file']} ends inside a quoted text" if unclosed else f"{path}: " + ("files have different headers" if headers else "no header"))

    # One row per file, which is no more than Spark holds to plan the scan.
    broken = F.broadcast(files.where("has_breaks = 1").select("file"))
    records = lines.join(broken, "file", "left_anti").select(F.col("line").alias("record")).unionByName(
        _whole_records(lines.join(broken, "file", "left_semi")))
    record = F.regexp_replace("record", "\r$", "")
    records = records.select(record.alias("record")).where(~F.col("record").isin("", headers[0], "\ufeff" + headers[0]))
    names = next(csv.reader([headers[0]]))
    columns = [f"c{place}" for place in range(len(names))]
    options = {"mode": "FAILFAST", "multiLine": "true", "quote": '"', "escape": '"'}
    fields = records.select(F.from_csv("record", ", ".join(f"{c} string" for c in columns), options).alias("fields"))
    values = [F.col(f"fields.{c}") for c in columns]
    return with_extract_names(fields.select(*[(F.coalesce(v, F.lit("")) if keep_empty else v).alias(n) for v, n in zip(values, names)]))
