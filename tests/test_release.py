"""A release of all layouts: control totals that agree, reruns that replace, and refusals that leave the earlier release."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from paylake.plans import release
from paylake.plans.cleaning import clean_payroll_extract
from paylake.plans.records import clean_text_second_pass
from paylake.schemas import IDENTITY_COLUMNS
from paylake.sources.tables import read_extract


@pytest.fixture(scope="module")
def extract(spark, data_root):
    return read_extract(spark, f"{data_root}/sf0.001")


@pytest.fixture(scope="module")
def published(extract, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("release") / "payroll")
    return root, sorted(release.publish_payroll_release(extract, root).collect())


def test_totals_equal_a_plain_count(extract, published):
    expected = defaultdict(lambda: [0, set(), 0, 0])
    for row in clean_text_second_pass(clean_payroll_extract(extract)).collect():
        year = expected[row["fiscal_year"]]
        year[0] += 1
        year[1].add(tuple(row[c] for c in IDENTITY_COLUMNS))
        year[2] += row["total_compensation"]
        year[3] += row["total_overtime_paid"]
    assert expected
    assert [tuple(row) for row in published[1]] == [
        (stage, year, records, len(people), compensation, overtime)
        for stage in ("cleaned", "nested", "star")
        for year, (records, people, compensation, overtime) in sorted(expected.items())]


def test_rows_sent_again_change_nothing_and_replace_the_release(spark, extract, published):
    root, before = published
    assert sorted(release.publish_payroll_release(extract.unionByName(extract), root).collect()) == before
    assert release.read_release(spark, root, "nested").count() == sum(r["record_count"] for r in before if r["stage"] == "nested")


def test_an_empty_extract_gives_an_empty_release(spark, extract, tmp_path):
    assert release.publish_payroll_release(extract.where(F.lit(False)), str(tmp_path / "empty")).collect() == []
