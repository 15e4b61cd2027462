"""Reading raw payroll CSV files: header names, quoting and missing values, against the same rows built in memory."""

import csv
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from paylake.plans import cleaning
from paylake.schemas import RAW_DATA_COLUMNS
from paylake.sources import raw
from paylake.sources.raw import read_raw_csv

HEADERS = ["Fiscal Year", "Payroll Number", "Agency Name", "Last Name", "First Name", "Mid Init", "Agency Start Date",
           "Work Location Borough", "Title Description", "Leave Status as of June 30", "Base Salary", "Pay Basis",
           "Regular Hours", "Regular Gross Paid", "OT Hours", "Total OT Paid", "Total Other Pay"]

# Made-up raw rows for the test: a comma and a doubled quote inside quoted fields, missing words, blanks, a repeat.
ROWS = [
    ["2024", "1", "DEPT OF ED, BROOKLYN", "O\"NEIL", "ann", "", "01/02/2010", "QUEENS", "CLERK", "ACTIVE",
     "$1,000.00", "per annum", "100", "2,000.00", "10", "$500.00", "-5"],
    ["2024", "1", "DEPT OF ED, BROOKLYN", "O\"NEIL", "ann", "", "01/02/2010", "QUEENS", "CLERK", "ACTIVE",
     "$1,000.00", "per annum", "100", "2,000.00", "10", "$500.00", "-5"],
    ["2025", "2", "nan", "NA", "None", " b ", "12/31/9999", "", "clerk", "", "abc", "", "x", "(100.00)", "",
     "1e3", ""],
    ["2019", "3", "OLD", "X", "Y", "", "2019-01-01", "BRONX", "T", "A", "1", "P", "1", "1", "1", "1", "1"],
]


def test_read_raw_csv_matches_in_memory_rows(spark, tmp_path):
    folder = tmp_path / "raw"
    folder.mkdir()
    with open(folder / "part-1.csv", "w", newline="") as fh:
        writer = csv.writer(fh, quoting=csv.QUOTE_MINIMAL, doublequote=True)
        writer.writerow(HEADERS)
        writer.writerows(ROWS)
    got = read_raw_csv(spark, str(folder))
    assert got.columns == RAW_DATA_COLUMNS
    assert got.count() == len(ROWS)
    assert got.where(F.col("agency_name") == "DEPT OF ED, BROOKLYN").count() == 2
    assert got.where(F.col("last_name") == "O\"NEIL").count() == 2
    # Missing-value words stay as text; only an empty field is null.
    third = got.where(F.col("payroll_number") == "2").first()
    assert third["agency_name"] == "nan" and third["last_name"] == "NA" and third["work_location_borough"] is None
    built = spark.createDataFrame([[v if v != "" else None for v in r] for r in ROWS],
                                  ", ".join(f"{c} string" for c in RAW_DATA_COLUMNS))
    a, b = cleaning.clean_payroll_extract(got), cleaning.clean_payroll_extract(built)
    assert a.count() == 2 and a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_clean_job_accepts_raw_headers(spark, tmp_path):
    folder = tmp_path / "raw"
    folder.mkdir()
    with open(folder / "part-1.csv", "w", newline="") as fh:
        writer = csv.writer(fh)
        writer.writerow(HEADERS)
        writer.writerows(ROWS)
    raw = spark.read.option("header", True).csv(str(folder))
    report = {(r["measure"], r["detail"]): r["value"]
              for r in cleaning.run_clean_job(raw, str(tmp_path / "cleaned")).collect()}
    assert report[("rows_before", None)] == 3 and report[("rows_after", None)] == 2


def test_quoted_line_breaks_stay_in_their_record(spark, tmp_path):
    row = [*ROWS[0][:2], "DEPT OF\nPARKS", *ROWS[0][3:]]
    with open(tmp_path / "part.csv", "w", newline="") as fh:
        csv.writer(fh).writerows([HEADERS, row, ROWS[1]])
    # Rows of a table have no order.
    assert {r["agency_name"] for r in read_raw_csv(spark, str(tmp_path / "part.csv")).collect()} == {"DEPT OF\nPARKS", ROWS[1][2]}


def test_one_large_file_is_read_in_splits(spark, tmp_path):
    """Made-up rows with line breaks, quotes and commas inside texts, cut at every possible kind of place."""
    draw = random.Random(6)
    pieces = ["a", '"', "\n", "\r\n", ",", " ", "é", "\\", '","', "\n2024,"]
    rows = [["2024", str(k), "".join(draw.choices(pieces, k=draw.randrange(12))), *["x"] * 14] for k in range(3000)]
    for name, part in (("broken.csv", rows), ("plain.csv", [["2025", str(k), "b", *["y"] * 14] for k in range(3000, 3500)])):
        with open(tmp_path / name, "w", newline="") as fh:
            csv.writer(fh).writerows([HEADERS, *part])
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "997")
    try:
        for keep_empty in (False, True):
            found = read_raw_csv(spark, str(tmp_path), keep_empty)
            got = {int(r["payroll_number"]): r["agency_name"] for r in found.collect()}
            assert len(got) == 3500 and found.count() == 3500
            assert all(got[k] == (row[2] or ("" if keep_empty else None)) for k, row in enumerate(rows))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_one_split_is_cut_into_records_by_many_tasks(spark, tmp_path, monkeypatch):
    """Made-up rows, some with a line break inside a text that spans two blocks of lines."""
    monkeypatch.setattr(raw, "BLOCK_BITS", 5, raising=False)
    rows = [["2024", str(k), "DEPT\n" * (k % 7 == 0) + "A", *["x"] * 14] for k in range(3000)]
    with open(tmp_path / "part.csv", "w", newline="") as fh:
        csv.writer(fh).writerows([HEADERS, *rows])
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        got = read_raw_csv(spark, str(tmp_path / "part.csv")).select("payroll_number", "agency_name", F.spark_partition_id().alias("task")).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert sorted((int(r["payroll_number"]), r["agency_name"]) for r in got) == [(int(row[1]), row[2]) for row in rows]
    assert max(Counter(r["task"] for r in got).values()) < len(rows) / 2


@pytest.mark.parametrize("text, reason", [('"a', "inside a quoted text"), (None, "different headers")])
def test_malformed_files_stop_the_job(spark, tmp_path, text, reason):
    (tmp_path / "a.csv").write_text("Fiscal Year,Mid Init\n2024,b\n" + (f"2024,{text}\n" if text else ""))
    (tmp_path / "b.csv").write_text("Fiscal Year,Mid Init\n" if text else "Mid Init,Fiscal Year\nb,2024\n")
    with pytest.raises(ValueError, match=reason):
        read_raw_csv(spark, str(tmp_path))
