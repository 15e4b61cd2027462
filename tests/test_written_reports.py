"""Jobs that write folders of results: each names what it wrote, and the files hold that many rows."""

from paylake import tasks
from paylake.plans.charts import CHARTS
from paylake.plans.dashboard import DASHBOARD_VIEWS
from paylake.plans.export import NESTED_QUESTIONS, STAR_QUESTIONS
from paylake.sources.sinks import write_csv_folder
from paylake.sources.tables import read_extract


def _read_csv(spark, path):
    return spark.read.option("header", True).option("multiLine", True).csv(path)


def test_rows_with_line_breaks_count_once(spark, tmp_path):
    rows = spark.createDataFrame([("a\nb", 1), ("c", 2), (None, 3)], "t string, n int")
    assert write_csv_folder(rows, str(tmp_path / "out")) == 3
    assert _read_csv(spark, str(tmp_path / "out")).count() == 3


def test_chart_data(spark, sf001):
    report = {r["chart"]: r for r in tasks.publish_chart_data(spark, sf001).collect()}
    assert set(report) == set(CHARTS)
    for name, row in report.items():
        assert _read_csv(spark, row["path"]).count() == row["row_count"] == CHARTS[name](tasks.records(spark, sf001)).count()


def test_question_results(spark, sf001):
    report = {r["question"]: r for r in tasks.export_question_results(spark, sf001).collect()}
    assert set(report) == set(STAR_QUESTIONS) | set(NESTED_QUESTIONS)
    for row in report.values():
        assert _read_csv(spark, row["path"]).count() == row["row_count"]
    spend = _read_csv(spark, report["agency_overtime_spend"]["path"]).collect()
    assert [r["agency_name"] for r in spend] == [r["agency_name"] for r in tasks.agency_overtime_spend(spark, sf001).collect()]


def test_dashboard_data(spark, sf001):
    report = {r["view"]: r for r in tasks.refresh_dashboard_data(spark, sf001).collect()}
    assert set(report) == {"base", *DASHBOARD_VIEWS}
    assert report["base"]["row_count"] == tasks.dash_base(spark, sf001).count()
    assert report["metrics"]["row_count"] == tasks.dash_metrics(spark, sf001).count()


def test_profile_shape(spark, sf001):
    extract = read_extract(spark, sf001)
    rows = tasks.profile_shape(spark, sf001).collect()
    assert [(r["position"], r["column_name"]) for r in rows] == list(enumerate(extract.columns, 1))
    assert {r["data_type"] for r in rows} == {"string", "timestamp"} and {r["row_count"] for r in rows} == {extract.count()}
