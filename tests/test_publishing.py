"""Publishing the star: all six tables at once, only after the checks, and with ids that later loads continue."""

import pytest
from pyspark.sql import functions as F

from paylake import tasks
from paylake.plans import publish
from paylake.plans.star import Star, denormalize
from paylake.schemas import CLEANED_COLUMNS


@pytest.fixture(scope="module")
def records(spark, sf001):
    return tasks.records(spark, sf001)


@pytest.fixture(scope="module")
def built(spark, sf001, tmp_path_factory):
    return publish.write_star(tasks.star(spark, sf001), str(tmp_path_factory.mktemp("built") / "star"))


def test_a_stopped_build_leaves_the_old_star(spark, built, tmp_path, monkeypatch):
    root = str(tmp_path / "star")
    publish.build_star_schema(built, root)
    before = publish.read_star(spark, root).agencies.inputFiles()

    def stop(*_):
        raise RuntimeError("stopped")

    monkeypatch.setattr(publish, "commit_folder", stop)
    with pytest.raises(RuntimeError):
        publish.build_star_schema(built, root)
    assert publish.read_star(spark, root).agencies.inputFiles() == before


def test_years_out_of_range_are_reported_and_kept(spark, built, records, tmp_path):
    publish.build_star_schema(built, str(tmp_path / "star"))
    report = publish.read_check_report(spark, str(tmp_path / "star")).where("check = 'fiscal_year_range'")
    expected = records.where("fiscal_year not between 2000 and 2100").groupBy("fiscal_year").count()
    assert {(int(r["rule"]), r["count"]) for r in report.collect()} == {tuple(r) for r in expected.collect()}


def test_a_later_load_continues_the_ids(spark, records, tmp_path):
    root = str(tmp_path / "loads")
    early, late = records.where("fiscal_year < 2025"), records.where("fiscal_year >= 2025")
    publish.load_star_tables(Star(early), root)
    first = publish.read_loaded_star(spark, root)
    publish.load_star_tables(publish.continued_star(late, first), root)
    both = publish.read_loaded_star(spark, root)
    assert first.employees.exceptAll(both.employees).count() == 0
    assert both.agencies.count() == both.agencies.select("agency_name").distinct().count()
    back = denormalize(both, with_employee=True).select(*CLEANED_COLUMNS)
    assert back.exceptAll(records).count() == 0 and records.exceptAll(back).count() == 0
    ids = both.payroll_records.agg(F.max("payroll_record_id"), F.count_distinct("payroll_record_id")).first()
    assert tuple(ids) == (records.count(), records.count())
