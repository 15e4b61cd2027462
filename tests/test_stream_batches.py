"""The streaming job, stopped and restarted: every cleaned row is written and counted once."""

import pytest
from pyspark.sql import functions as F

from paylake.plans import cleaning
from paylake.streaming import clean_stream, read_stream_cleaned, read_stream_totals, run_clean_stream

COLS = ("fiscal_year payroll_number agency_name last_name first_name mid_init agency_start_date work_location_borough "
        "title_description leave_status_as_of_june_30 base_salary pay_basis regular_hours regular_gross_paid ot_hours "
        "total_ot_paid total_other_pay extract_batch").split()

# Made-up raw rows for the test: one repeated inside the first batch, one re-sent in the second, one late.
A = ("2024", "1", "DEPT A", "SMITH", "ANN", "", "01/02/2010", "QUEENS", "CLERK", "ACTIVE", "1000", "PER ANNUM", "100",
     "2000", "10", "500", "0")
B = ("2024", "2", "DEPT B", "JONES", "BO", "K", "", "BRONX", "CLERK", "ACTIVE", "900", "PER ANNUM", "90", "1800", "0",
     "0", "5")
C = ("2025", "3", "DEPT A", "LEE", "CY", "", "2019-05-01", "QUEENS", "AIDE", None, "$1,200.00", "PER ANNUM", "80",
     "1500", "4", "200", "0")


def _batch(spark, rows, label):
    return spark.createDataFrame([r + (label,) for r in rows], ", ".join(f"{c} string" for c in COLS)).withColumn(
        "loaded_at", F.current_timestamp())


def test_a_restarted_stream_writes_each_row_once(spark, tmp_path, monkeypatch):
    landing, target, totals, checkpoint = (str(tmp_path / name) for name in ("landing", "cleaned", "totals", "checkpoint"))
    first, second = _batch(spark, [A, A, B], "FY2024-R01"), _batch(spark, [B, C], "FY2024-R01-RESEND")

    def run():
        run_clean_stream(spark, f"{landing}/*/*.parquet", target, totals, checkpoint, max_files_per_trigger=100)

    first.write.parquet(f"{landing}/1")
    run()
    second.write.parquet(f"{landing}/2")

    def stop(rows, path):
        raise RuntimeError("stopped between the rows and their totals")

    with monkeypatch.context() as patched:
        patched.setattr(clean_stream, "write_totals", stop)
        with pytest.raises(Exception, match="stopped between"):
            run()
    run()
    run()  # nothing new has landed

    got = read_stream_cleaned(spark, target)
    expected = cleaning.clean_payroll_extract(first.unionByName(second))
    assert got.count() == 3
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    sums = {(r["fiscal_year"], r["agency_name"]): r["record_count"] for r in read_stream_totals(spark, totals).collect()}
    assert sums == {(2024, "DEPT A"): 1, (2024, "DEPT B"): 1, (2025, "DEPT A"): 1}


def test_rows_are_cleaned_in_methods_that_the_jvm_compiles(spark, tmp_path, monkeypatch):
    _batch(spark, [A, B], "FY2024-R01").write.parquet(f"{tmp_path}/landing/1")
    limits, write = [], clean_stream.write_new_rows

    def noted(rows, *args):
        limits.append(int(rows.sparkSession.conf.get("spark.sql.codegen.hugeMethodLimit")))
        write(rows, *args)

    monkeypatch.setattr(clean_stream, "write_new_rows", noted)
    before = spark.conf.get("spark.sql.codegen.hugeMethodLimit")
    run_clean_stream(spark, f"{tmp_path}/landing/*/*.parquet", *(f"{tmp_path}/{name}" for name in ("cleaned", "totals", "checkpoint")))
    assert limits and max(limits) <= 8000
    assert spark.conf.get("spark.sql.codegen.hugeMethodLimit") == before


def test_a_row_is_remembered_in_few_bytes(spark, tmp_path):
    # Made-up rows with a missing-value word in one text or the other; the last one is the first with a longer name.
    rows = [A[:3] + ("#N/A", "ANN") + A[5:], A[:3] + ("ANN", "#N/A") + A[5:], A[:3] + ("#N/A N/A", "ANN" * 200) + A[5:]]
    rows = [r[:3] + (r[3].replace("#N/A", " #n/a"), r[4].replace("#N/A", " #n/a")) + r[5:] for r in rows]
    _batch(spark, rows + rows, "FY2024-R01").write.parquet(f"{tmp_path}/landing/1")
    run_clean_stream(spark, f"{tmp_path}/landing/*/*.parquet", *(f"{tmp_path}/{name}" for name in ("cleaned", "totals", "checkpoint")))
    got = read_stream_cleaned(spark, f"{tmp_path}/cleaned")
    assert got.count() == 3 and got.where("last_name is null or first_name is null").count() == 3
    provider = "spark.sql.streaming.stateStore.providerClass"
    spark.conf.set(provider, clean_stream.STREAM_CONF[provider])
    try:
        keys = spark.read.format("statestore").load(f"{tmp_path}/checkpoint").select("key.*")
        assert keys.count() == 3 and {len(key) for row in keys.collect() for key in row} == {32}
    finally:
        spark.conf.unset(provider)


def test_files_of_a_delivery_are_dealt_to_many_tasks(spark, tmp_path, monkeypatch):
    _batch(spark, [A, B, C] * 40, "FY2024-R01").repartition(24).write.parquet(f"{tmp_path}/landing/1")
    parts, clean = [], clean_stream.write_new_rows

    def noted(rows, *args):
        parts.append(spark.read.parquet(f"{tmp_path}/landing/1").rdd.getNumPartitions())
        clean(rows, *args)

    monkeypatch.setattr(clean_stream, "write_new_rows", noted)
    run_clean_stream(spark, f"{tmp_path}/landing/*/*.parquet", *(f"{tmp_path}/{name}" for name in ("cleaned", "totals", "checkpoint")),
                     max_files_per_trigger=24)
    assert parts == [24] and spark.read.parquet(f"{tmp_path}/landing/1").rdd.getNumPartitions() < 24
