"""Publishing the star as one unit, and appending further builds to published tables.

The six tables of a build lie in one folder. Readers take only folders with a commit marker, which is written last:
a build that stops or fails a check is never seen, in whole or in part, and is simply run again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylake.functions.text import WHITESPACE
from paylake.operators.joins import broadcast_if_small
from paylake.plans.checks import CheckFailed, assert_no_violations, star_violations
from paylake.plans.star import KEY_TYPES, Star, table_row_counts
from paylake.plans.upserts import merge_names, upsert_known_employees
from paylake.schemas import DIMENSIONS, EMPLOYEE_COLUMNS, FACT_COLUMNS, FACT_TABLE, FISCAL_YEAR_RANGE, FOREIGN_KEYS, IDENTITY_COLUMNS, LOAD_ORDER
from paylake.schemas import STAR_COLUMN_COUNTS
from paylake.sources.sinks import commit_folder, committed_batches, latest_snapshot, new_batch_path, new_snapshot_path

_KEYS = {t: k for t, k, _ in DIMENSIONS} | {"employees": "employee_id", FACT_TABLE: "payroll_record_id"}


def write_star(star: Star, folder: str) -> Star:
    """Write the six tables below ``folder``, dimensions first; the fact's keys are looked up in what was written."""
    spark = star.tables()[FACT_TABLE].sparkSession if star.records is None else star.records.sparkSession
    written: dict[str, DataFrame] = {}
    for name in LOAD_ORDER:
        source = star if star.records is None else Star(star.records, written, star.numbered)
        path = f"{folder.rstrip('/')}/{name}"
        getattr(source, name).write.mode("errorifexists").parquet(path)
        written[name] = spark.read.parquet(path)
    return Star.of(written)


def write_checked_star(star: Star, folder: str) -> Star:
    """Write the star and the report of its checks below ``folder``; violations of keys, references and missing values stop
    the job. Fiscal years out of range are kept, as every record counts; the report lists them with the other checks."""
    written = write_star(star, folder)
    star_violations(written).coalesce(1).write.parquet(f"{folder}/checks")
    report = written.payroll_records.sparkSession.read.parquet(f"{folder}/checks")
    assert_no_violations(report.where(F.col("check") != "fiscal_year_range"), "count", "star checks")
    return written


def build_star_schema(star: Star, root: str) -> DataFrame:
    """Write the star, check what was written, then publish it as the newest version under ``root``."""
    folder = new_snapshot_path(root)
    written = write_checked_star(star, folder)
    commit_folder(written.payroll_records.sparkSession, folder)
    return table_row_counts(written)


def _published_version(spark: SparkSession, root: str) -> str:
    folder = latest_snapshot(spark, root)
    if folder is None:
        raise FileNotFoundError(f"no published star under {root}")
    return folder


def read_star(spark: SparkSession, root: str) -> Star:
    """The newest published star: all six tables are of the same build."""
    folder = _published_version(spark, root)
    return Star.of({name: spark.read.parquet(f"{folder}/{name}") for name in LOAD_ORDER})


def read_check_report(spark: SparkSession, root: str) -> DataFrame:
    """The checks of the newest published star: check, rule and count."""
    return spark.read.parquet(f"{_published_version(spark, root)}/checks")


def read_loaded_star(spark: SparkSession, root: str) -> Star | None:
    """All loads appended under ``root`` together, or None before the first."""
    loads = committed_batches(spark, root)
    if not loads:
        return None
    return Star.of({name: spark.read.parquet(*[f"{load}/{name}" for load in loads]) for name in LOAD_ORDER})


def continued_star(records: DataFrame, published: Star) -> Star:
    """The star of further records, to be appended to a published one: names and employees that are published keep their
    ids, new ones get the next, and so do the records."""
    merged = {table: merge_names(getattr(published, table), records, key, natural).withColumn(
        key, F.col(key).cast(KEY_TYPES[key])) for table, key, natural in DIMENSIONS}
    merged["employees"] = upsert_known_employees(records, published.employees).select(*EMPLOYEE_COLUMNS, "is_new")
    last = published.payroll_records.agg(F.max("payroll_record_id")).first()[0] or 0
    # Names are few, but Spark can't tell before it has merged them. A shuffle by name would put all records of a year in one task.
    known = {table: rows.drop("is_new") if table == "employees" else broadcast_if_small(rows.drop("is_new")) for table, rows in merged.items()}
    facts = Star(records, known).payroll_records
    return Star.of({table: rows.where("is_new").drop("is_new") for table, rows in merged.items()} | {
        FACT_TABLE: facts.withColumn("payroll_record_id", F.col("payroll_record_id") + F.lit(last))})


def continue_star_load(star: Star, agencies: DataFrame, titles: DataFrame, employees: DataFrame, root: str) -> DataFrame:
    """Load records as facts that use the ids of dimensions loaded earlier; returns the facts written.

    New names and identities get further ids and are written before the facts. An identity that was loaded under several
    ids gets the smallest. A fact without its dimension row stops the load, and a load shows only once it is complete, so
    a stopped one is simply run again."""
    folder = new_snapshot_path(root)
    spark = star.records.sparkSession
    merged = {
        "agencies": (merge_names(agencies, star.records, "agency_id", "agency_name"), "agency_id", ["agency_name"]),
        "job_titles": (merge_names(titles, star.records, "title_id", "title_description"), "title_id", ["title_description"]),
        "employees": (upsert_known_employees(star.records, employees), "employee_id", IDENTITY_COLUMNS),
    }
    stored = {}
    for name, (rows, key, values) in merged.items():
        rows.write.parquet(f"{folder}/{name}")
        stored[name] = spark.read.parquet(f"{folder}/{name}").groupBy(*values).agg(F.min(key).alias(key))
    # New ids lie above all known ones.
    last_known = employees.agg(F.max("employee_id")).first()[0] or 0
    loaded = Star(star.records, stored, star.numbered).payroll_records.withColumn(
        "is_new_employee", F.col("employee_id") > F.lit(last_known))
    loaded.select("payroll_record_id", "employee_id", "is_new_employee", *FACT_COLUMNS[2:]).write.parquet(f"{folder}/{FACT_TABLE}")
    facts = spark.read.parquet(f"{folder}/{FACT_TABLE}")
    missing = facts.agg(*[F.count_if(F.col(key).isNull()).alias(key) for key, _ in FOREIGN_KEYS]).first().asDict()
    if any(missing.values()):
        raise CheckFailed(f"load refused, facts without their dimension row: {missing}")
    commit_folder(spark, folder)
    return facts


def load_star_tables(star: Star, root: str) -> DataFrame:
    """Append a star build to the published tables at ``root``, dimensions before facts.

    The written build is checked against what is already published: surrogate keys must not repeat (within the build or
    against published rows) and every fact foreign key must resolve in the published-plus-new dimension. A refused or
    stopped load leaves the published tables as they were. Returns one row per table with rows appended and rows now
    published."""
    folder = new_batch_path(root)
    new = write_star(star, folder).tables()
    spark = new[FACT_TABLE].sparkSession
    published = read_loaded_star(spark, root)
    both = new if published is None else {
        name: rows.unionByName(new[name]) for name, rows in published.tables().items()}
    problems = []
    for name, key in _KEYS.items():
        repeated = both[name].groupBy(key).count().where((F.col("count") > 1) | F.col(key).isNull())
        problems.append(repeated.agg(F.count("*").alias("n")).select(
            F.lit(f"{name}.{key} repeated or null").alias("problem"), "n"))
    for key, dimension in FOREIGN_KEYS:
        # One row per key value, so that a hot value is a single row in the join.
        used = new[FACT_TABLE].groupBy(key).count()
        orphans = used.join(both[dimension].select(key), key, "left_anti").agg(F.coalesce(F.sum("count"), F.lit(0)).alias("n"))
        problems.append(orphans.select(F.lit(f"{FACT_TABLE}.{key} without {dimension}").alias("problem"), "n"))
    found = reduce(DataFrame.unionByName, problems).where(F.col("n") > 0).collect()
    if found:
        raise CheckFailed("load refused: " + ", ".join(f"{r['problem']} ({r['n']})" for r in found))
    commit_folder(spark, folder)
    rows = [(name, new[name].count(), both[name].count(), STAR_COLUMN_COUNTS[name]) for name in LOAD_ORDER]
    return spark.createDataFrame(rows, "table_name string, rows_appended bigint, rows_published bigint, column_count int")


def append_records(records: DataFrame, root: str) -> DataFrame:
    """Load records into the published tables at ``root``: names and employees there keep their ids, new ones are added."""
    published = read_loaded_star(records.sparkSession, root)
    return load_star_tables(Star(records) if published is None else continued_star(records, published), root)


def load_star_by_year(records: DataFrame, root: str) -> DataFrame:
    """Load one fiscal year after another into the published tables at ``root``; returns what each load did to each table.

    A year out of the allowed range is refused and adds nothing. A year that is published already is not loaded again, so a
    stopped run is simply started anew. Columns: fiscal_year, table_name, is_refused, added_rows, total_rows."""
    spark = records.sparkSession
    published = read_loaded_star(spark, root)
    loaded = set() if published is None else {row[0] for row in published.fiscal_years.select("fiscal_year").collect()}
    totals = dict.fromkeys(LOAD_ORDER, 0) if published is None else {name: rows.count() for name, rows in published.tables().items()}
    report = []
    for year in sorted(row[0] for row in records.select("fiscal_year").distinct().collect()):
        refused, added = not FISCAL_YEAR_RANGE[0] <= year <= FISCAL_YEAR_RANGE[1], dict.fromkeys(LOAD_ORDER, 0)
        if not refused and year not in loaded:
            for row in append_records(records.where(F.col("fiscal_year") == year), root).collect():
                added[row["table_name"]], totals[row["table_name"]] = row["rows_appended"], row["rows_published"]
        report += [(year, name, refused, added[name], totals[name]) for name in LOAD_ORDER]
    return spark.createDataFrame(report, "fiscal_year int, table_name string, is_refused boolean, added_rows bigint, total_rows bigint")


#: Dimensions whose names are typed by hand, and what reports call them.
_NAMED = {"agencies": "agency", "job_titles": "title", "work_locations": "location"}


def repair_star_names(star: Star, root: str) -> DataFrame:
    """Merge dimension rows whose names differ in inner white space only, and publish the repaired star under ``root``.

    A merged row keeps the smallest of its ids, and facts of the others point to it. The repaired tables are written as a
    new version and checked before readers see them, so a stop midway leaves the old star. Returns one row per repaired
    name: dimension, merged_name, spellings and record_count."""
    tables, spellings = star.tables(), {}
    facts = tables[FACT_TABLE]
    for table, key, name in DIMENSIONS:
        if table not in _NAMED:
            continue
        rows = tables[table].withColumn("merged_name", F.regexp_replace(name, f"[{WHITESPACE}]+", " "))
        merged = rows.groupBy("merged_name").agg(F.min(key).alias(key), F.array_sort(F.collect_set(name)).alias("spellings"))
        moved = rows.join(merged.withColumnRenamed(key, "kept_id"), "merged_name").where(F.col(key) != F.col("kept_id")).select(key, "kept_id")
        facts = facts.join(moved, key, "left").withColumn(key, F.coalesce("kept_id", key)).drop("kept_id")
        spellings[table] = merged
        tables[table] = merged.select(key, F.col("merged_name").alias(name))
    tables[FACT_TABLE] = facts.select(*FACT_COLUMNS)
    build_star_schema(Star.of(tables), root)
    repaired = read_star(facts.sparkSession, root).payroll_records
    return reduce(DataFrame.unionByName, [
        spellings[table].join(repaired.groupBy(key).agg(F.count("*").alias("record_count")), key).select(
            F.lit(_NAMED[table]).alias("dimension"), "merged_name", "spellings", "record_count")
        for table, key, _ in DIMENSIONS if table in _NAMED])
