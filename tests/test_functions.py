"""Column expressions on literal edge rows (made-up values chosen to hit each rule)."""

from datetime import date
from decimal import Decimal

from pyspark.sql import functions as F

from paylake.functions import (
    clean_date, clean_hours, clean_middle_initial, clean_money, clean_text, display_label, safe_share,
    second_pass_text, standardize_header,
)


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_clean_text(spark):
    values = [None, "  dept  of\ted ", "nan", "None", "null", "", "   ", "NaN Inc", " queens ", "NA", " na "]
    assert one_col(spark, values, clean_text) == [
        "UNKNOWN", "DEPT OF ED", "UNKNOWN", "UNKNOWN", "UNKNOWN", "UNKNOWN", "UNKNOWN", "NAN INC", "QUEENS",
        "UNKNOWN", "NA"]


def test_clean_text_is_idempotent(spark):
    values = ["  a\n b  ", "x", None, "\t\tlong   title  "]
    once = one_col(spark, values, clean_text)
    assert one_col(spark, once, clean_text) == once


def test_middle_initial(spark):
    assert one_col(spark, [None, "", "nan", "None", " a "], clean_middle_initial) == ["", "", "", "", "A"]


def test_clean_money(spark):
    values = ["$1,234.50", "-$5.00", "", "nan", "None", "NONE", "abc", "12d", "(100.00)", "1e3", "inf", "$", "--",
              None, "1.005"]
    assert one_col(spark, values, clean_money) == [
        Decimal("1234.50"), Decimal("-5.00")] + [Decimal("0.00")] * 6 + [Decimal("0.00"), Decimal("1000.00"),
        Decimal("0.00"), Decimal("0.00"), Decimal("0.00"), Decimal("0.00"), Decimal("1.01")]


def test_clean_hours(spark):
    values = [None, "x", "-8", "1,200.00", "n/a", "-", " 12.5 ", "inf"]
    assert one_col(spark, values, clean_hours) == [
        Decimal("0.00"), Decimal("0.00"), Decimal("-8.00"), Decimal("0.00"), Decimal("0.00"), Decimal("0.00"),
        Decimal("12.50"), Decimal("0.00")]


def test_clean_date(spark):
    values = ["2099-12-31", "01/01/2100", "12/31/9999", "13/45/2020", "2019-02-30", "", "UNKNOWN", None,
              " 03/04/2019 ", "00/00/0000"]
    assert one_col(spark, values, clean_date) == [
        date(2099, 12, 31), None, None, None, None, None, None, None, date(2019, 3, 4), None]


def test_safe_share(spark):
    df = spark.createDataFrame([(5.0, -10.0), (1.0, 0.0), (0.0, 0.0)], "a double, b double")
    assert [r[0] for r in df.select(safe_share(F.col("a"), F.col("b"))).collect()] == [-0.5, 0.0, 0.0]


def test_second_pass(spark):
    assert one_col(spark, [None, " a  b ", "x\t"], second_pass_text) == ["UNKNOWN", "A  B", "X"]
    assert one_col(spark, [None, "unknown", " q "], lambda c: second_pass_text(c, blank_unknown=True)) == ["", "", "Q"]


def test_display_label(spark):
    values = ["CAPTAIN D/A INSPECTOR", "PLUMBER - ", "D/A X-Y", "1ST GRADE", "O'NEIL PARK", " captain d/a inspector ",
              "SECTION — "]
    assert one_col(spark, values, display_label) == [
        "Captain / Inspector", "Plumber", "D/A X-Y", "1St Grade", "O'Neil Park", "Captain / Inspector", "Section"]


def test_standardize_header():
    assert standardize_header(" Mid Init ") == "middle_initial"
    assert standardize_header("Leave Status as of June 30") == "leave_status"
    assert standardize_header("Work/Location") == "work_location"
    assert standardize_header(standardize_header("OT Hours")) == "overtime_hours"
