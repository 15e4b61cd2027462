"""Laws of the star and nested layouts and the data-quality checks."""

from pyspark.sql import functions as F

from paylake import tasks
from paylake.operators.dense_ids import assign_dense_ids
from paylake.plans import paired
from paylake.plans.nested import build_nested, nested_load_check
from paylake.plans.star import Star, denormalize
from paylake.schemas import CLEANED_COLUMNS, IDENTITY_COLUMNS


def test_dense_ids_match_row_number(spark):
    # Many partitions, duplicates in the value and a null, against a brute-force row_number.
    df = spark.range(0, 5000, numPartitions=7).select(((F.col("id") * 7919) % 10007).alias("v"))
    df = df.union(spark.createDataFrame([(None,)], "v bigint"))
    got = assign_dense_ids(df.distinct(), "rid", order_cols=["v"]).collect()
    values = sorted((r["v"] for r in got), key=lambda v: (v is not None, v))
    assert sorted(r["rid"] for r in got) == list(range(1, len(got) + 1))
    assert [r["v"] for r in sorted(got, key=lambda r: r["rid"])] == values


def test_fact_joins_back_to_records(spark, sf001):
    records = tasks.records(spark, sf001)
    star = Star(records)
    back = denormalize(star, with_employee=True).select(*CLEANED_COLUMNS)
    assert back.exceptAll(records).count() == 0 and records.exceptAll(back).count() == 0
    ids = star.payroll_records.agg(F.min("payroll_record_id"), F.max("payroll_record_id"),
                                   F.count_distinct("payroll_record_id")).first()
    assert tuple(ids) == (1, records.count(), records.count())


def test_employee_identity_null_dates(spark):
    rows = [("A", "B", "", None), ("A", "B", "", None), ("A", "B", "", "2020-01-01")]
    df = spark.createDataFrame(rows, "first_name string, last_name string, middle_initial string, d string") \
        .withColumn("agency_start_date", F.col("d").cast("date")).drop("d")
    from paylake.plans.star import dim_employees
    emp = dim_employees(df).collect()
    assert len(emp) == 2 and sorted(r["employee_id"] for r in emp) == [1, 2]


def test_layout_parity(spark, sf001):
    star = Star(tasks.records(spark, sf001))
    rows = paired.layout_parity(star, build_nested(star)).collect()
    assert len(rows) == 13
    assert all(r["mismatched_rows"] == 0 and r["star_rows"] == r["nested_rows"] for r in rows)


def test_nested_load_check(spark, sf001):
    star = Star(tasks.records(spark, sf001))
    row = nested_load_check(build_nested(star)).first()
    assert row["record_count"] == star.records.count() and row["missing_employee_count"] == 0
    assert row["fiscal_years"] == sorted(r[0] for r in star.records.select("fiscal_year").distinct().collect())


def test_headcount_is_identity_count(spark, sf001):
    records = tasks.records(spark, sf001)
    exact = records.select(*IDENTITY_COLUMNS).distinct().count()
    assert tasks.dim_employees(spark, sf001).count() == exact


def test_large_dimension_path_gives_the_same_ids(spark, sf001):
    from paylake.plans.star import SMALL_DIMENSION_LIMIT, dimension
    records = tasks.records(spark, sf001)
    for key_col, natural_col in [("agency_id", "agency_name"), ("title_id", "title_description"),
                                 ("location_id", "work_location_borough")]:
        small = dimension(records, key_col, natural_col, distinct_count=1)
        large = dimension(records, key_col, natural_col, distinct_count=SMALL_DIMENSION_LIMIT + 1)
        assert [(f.name, f.dataType) for f in large.schema] == [(f.name, f.dataType) for f in small.schema]
        assert sorted(large.collect()) == sorted(small.collect())
