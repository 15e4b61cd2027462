"""Work tables, row numbers and the cleaning job's report, checked against brute-force answers."""

import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from paylake import tasks
from paylake.plans import cleaning
from paylake.session import published_root
from paylake.sources.sinks import latest_snapshot, materialize
from paylake.sources.tables import numbered_rows, read_extract


def _same_rows(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_materialize_round_trip_is_exact(spark):
    rows = [(1, "A", Decimal("1.10"), 0.5, datetime.date(2020, 1, 31)), (1, "A", Decimal("1.10"), 0.5, datetime.date(2020, 1, 31)),
            (2, None, None, None, None), (3, "", Decimal("-0.01"), float("inf"), datetime.date(1999, 12, 31))]
    df = spark.createDataFrame(rows, "k int, s string, m decimal(14,2), d double, t date")
    back = materialize(df, "test-round-trip")
    assert back.schema == df.schema
    assert _same_rows(back, df) and back.count() == 4


def test_rows_are_numbered_by_their_place(spark, tmp_path):
    spark.range(0, 1000, 1, numPartitions=3).withColumn("v", F.col("id") % 7).write.parquet(str(tmp_path / "t.parquet"))
    numbered = numbered_rows(spark, str(tmp_path), "t", "n")
    everything = {r["id"]: r["n"] for r in numbered.collect()}
    assert sorted(everything.values()) == list(range(1, 1001))
    # A filter changes no number.
    assert {r["id"]: r["n"] for r in numbered.where("v = 3").collect()} == {i: n for i, n in everything.items() if i % 7 == 3}


def test_clean_job_report_matches_brute_force(spark, data_root, tmp_path):
    extract = read_extract(spark, f"{data_root}/odd")
    report = {(r["measure"], r["detail"]): r["value"]
              for r in cleaning.run_clean_job(extract, str(tmp_path / "cleaned")).collect()}
    rows = cleaning.clean_rows(extract)
    distinct = rows.distinct()
    assert report[("rows_before", None)] == rows.count()
    assert report[("rows_after", None)] == distinct.count()
    assert report[("rows_removed", None)] == rows.count() - distinct.count()
    assert report[("missing_start_date", None)] == distinct.where(F.col("agency_start_date").isNull()).count()
    for r in distinct.groupBy("fiscal_year").count().collect():
        assert report[("rows_in_year", str(r["fiscal_year"]))] == r["count"]
    for r in cleaning.negative_counts(rows).collect():
        assert report[("negative_values", r["column_name"])] == r["negative_count"]
    snapshot = next(iter({r["snapshot"] for r in cleaning.run_clean_job(extract, str(tmp_path / "again")).collect()}))
    assert _same_rows(spark.read.parquet(snapshot).select(*cleaning.CLEANED_COLUMNS), distinct)


def test_a_second_run_replaces_the_published_table(spark, sf001):
    root = published_root(spark, sf001, "nested")
    tasks.build_nested_records(spark, sf001).collect()
    first = latest_snapshot(spark, root)
    tasks.build_nested_records(spark, sf001).collect()
    assert latest_snapshot(spark, root) > first
    assert tasks.read_published(spark, root).count() == spark.read.parquet(first).count()
