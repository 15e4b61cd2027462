"""Physical plans: column pruning reaches the scans, cleaning stays inside JVM expressions, top-k questions
keep a heap per partition, and the fact is never broadcast."""

import re

import pytest

from paylake import tasks
from paylake.plans import cleaning, star_questions as sq
from paylake.plans.publish import build_star_schema, read_star
from paylake.plans.star import Star
from paylake.sources.tables import read_extract


def plan_text(df, mode: str = "formatted") -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), mode)


@pytest.fixture(scope="module")
def published(spark, sf001, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("star"))
    build_star_schema(Star(tasks.records(spark, sf001)), root).collect()
    return read_star(spark, root)


def test_cleaning_has_no_python_udf(spark, sf001):
    rows = cleaning.clean_rows(read_extract(spark, sf001))
    text = plan_text(rows)
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    # Code generation is decided without adaptive execution; with it on, the plan is only final after a run.
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        codegen = plan_text(cleaning.clean_rows(read_extract(spark, sf001)), "codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    found = re.search(r"Found (\d+) WholeStageCodegen subtrees", codegen)
    assert found and int(found.group(1)) >= 1


def test_cleaning_works_out_each_text_once(spark, sf001):
    rows = cleaning.clean_rows(read_extract(spark, sf001))
    spark.conf.set("spark.sql.debug.maxToStringFields", "1000")
    try:
        text = rows._jdf.queryExecution().optimizedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.debug.maxToStringFields")
    assert text.count("upper(") == len(cleaning.CLEANED_TEXT)


def test_question_reads_only_needed_fact_columns(published):
    text = plan_text(sq.agency_overtime_spend(published))
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*>)", text)
    fact_schemas = [s for s in schemas if "total_overtime_paid" in s]
    assert fact_schemas, text
    assert all("employee_id" not in s and "base_salary" not in s for s in fact_schemas)
    assert "TakeOrderedAndProject" in text


def test_fact_is_never_broadcast(published):
    text = plan_text(sq.agency_total_compensation(published))
    blocks = re.findall(r"BroadcastExchange[^\n]*\n(?:[^\n]*\n){0,3}", text)
    assert blocks, text
    for block in blocks:
        assert "payroll_record_id" not in block


@pytest.mark.parametrize("question", [
    tasks.title_avg_overtime_paid, tasks.agency_overtime_ratio, tasks.agency_overtime_headcount, tasks.agency_total_compensation,
    tasks.year_spend,
])
def test_headcounts_need_no_employee_join(spark, sf001, question):
    text = plan_text(question(spark, sf001), "simple")
    assert "SortMergeJoin" not in text and "<=>" not in text
