"""Yearly loads, repaired names, stored headcounts and staff turnover against brute-force answers."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from paylake import tasks
from paylake.plans import cleaning, headcounts, publish
from paylake.plans.records import clean_text_second_pass
from paylake.schemas import IDENTITY_COLUMNS
from paylake.sources.tables import read_extract


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_every_year_is_loaded_once(spark, data_root, tmp_path):
    records, root = tasks.records(spark, f"{data_root}/sf0.001"), str(tmp_path / "star")
    first = publish.load_star_by_year(records.where("fiscal_year < 2025"), root)
    ids = publish.read_loaded_star(spark, root).employees
    rows = first.collect() + publish.load_star_by_year(records, root).where("added_rows > 0 or fiscal_year > 2025").collect()
    star = publish.read_loaded_star(spark, root)
    good = records.where("fiscal_year between 2000 and 2100")
    assert star.payroll_records.count() == good.count() == star.payroll_records.select("payroll_record_id").distinct().count()
    assert ids.exceptAll(star.employees).count() == 0
    assert star.employees.count() == good.select(*IDENTITY_COLUMNS).distinct().count()
    assert {r["fiscal_year"] for r in rows if r["is_refused"]} == {r[0] for r in records.where("fiscal_year not between 2000 and 2100").select("fiscal_year").distinct().collect()}
    for table in {r["table_name"] for r in rows}:
        total = 0
        for r in sorted((r for r in rows if r["table_name"] == table), key=lambda r: (r["total_rows"], r["fiscal_year"])):
            total += r["added_rows"]
            assert r["total_rows"] == total
        assert total == star.tables()[table].count()


def test_records_of_a_later_year_are_not_gathered_by_name(spark, data_root, tmp_path, capsys):
    records, root = tasks.records(spark, f"{data_root}/sf0.001"), str(tmp_path / "star")
    publish.append_records(records.where("fiscal_year = 2024"), root)
    later = publish.continued_star(records.where("fiscal_year = 2025"), publish.read_loaded_star(spark, root))
    later.payroll_records.explain()
    joins = [line for line in capsys.readouterr().out.splitlines() if "Join" in line and "LeftOuter" in line]
    for column in ("agency_name", "title_description", "work_location_borough", "fiscal_year"):
        own = [line for line in joins if f"[{column}#" in line]
        assert own and all("BroadcastHashJoin" in line for line in own)


def test_names_that_differ_in_spaces_are_merged(spark, folder):
    records = tasks.records(spark, folder)
    rows = tasks.repair_star_names(spark, folder).collect()
    for dimension, column in (("agency", "agency_name"), ("title", "title_description"), ("location", "work_location_borough")):
        wanted = defaultdict(lambda: [set(), 0])
        for name, count in records.groupBy(column).count().collect():
            merged = wanted[_single_spaces(name)]
            merged[0].add(name)
            merged[1] += count
        found = {r["merged_name"]: (r["spellings"], r["record_count"]) for r in rows if r["dimension"] == dimension}
        assert found == {name: (sorted(spellings), count) for name, (spellings, count) in wanted.items()}


def _single_spaces(name: str) -> str:
    kept = [" " if c.isspace() else c for c in name]
    return "".join(c for before, c in zip(["", *kept], kept) if not before == c == " ")


def test_a_second_repair_changes_nothing(spark, data_root, tmp_path):
    root = str(tmp_path / "star")
    publish.build_star_schema(tasks.star(spark, f"{data_root}/odd"), root)
    first = publish.repair_star_names(publish.read_star(spark, root), root)
    star = publish.read_star(spark, root)
    second = publish.repair_star_names(star, root)
    assert {(r["dimension"], r["merged_name"], r["record_count"]) for r in first.collect()} == {(r["dimension"], r["merged_name"], r["record_count"]) for r in second.collect()}
    again = publish.read_star(spark, root)
    assert all(star.tables()[name].exceptAll(again.tables()[name]).count() == 0 for name in ("agencies", "payroll_records"))


def test_headcounts_stay_within_five_percent(spark, folder):
    exact = tasks.records(spark, folder).withColumn("who", F.struct(*IDENTITY_COLUMNS)).cube(*headcounts.GROUP_COLUMNS).agg(
        F.count("*").alias("n"), F.count_distinct("who").alias("heads"))
    key = lambda r: tuple(r[c] for c in headcounts.GROUP_COLUMNS)
    wanted = {key(r): (r["n"], r["heads"]) for r in exact.collect()}
    found = {key(r): (r["record_count"], r["approx_headcount"]) for r in tasks.headcount_totals(spark, folder).collect()}
    assert found.keys() == wanted.keys()
    for k, (count, heads) in wanted.items():
        assert found[k][0] == count and abs(found[k][1] - heads) <= 0.05 * heads


def test_staff_turnover_equals_sets_of_employees(spark, folder):
    records = clean_text_second_pass(cleaning.clean_payroll_extract(read_extract(spark, folder), range(2000, 2101)))
    staff, paid = defaultdict(set), defaultdict(int)
    for r in records.collect():
        staff[r["agency_name"], r["fiscal_year"]].add(tuple(r[c] for c in IDENTITY_COLUMNS))
        paid[r["agency_name"], r["fiscal_year"]] += r["total_overtime_paid"]
    rows = tasks.agency_staff_turnover(spark, folder).collect()
    assert len(rows) == len(staff)
    for r in rows:
        agency, year = r["agency_name"], r["fiscal_year"]
        own, apart = staff[agency, year], lambda other: len(staff[agency, year] - staff[agency, other]) if (agency, other) in staff else None
        assert (r["employee_count"], r["joined_count"], r["left_count"]) == (len(own), apart(year - 1), apart(year + 1))
        assert r["total_overtime_paid"] == paid[agency, year] and r["overtime_per_employee"] == pytest.approx(float(paid[agency, year]) / len(own))
