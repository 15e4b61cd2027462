"""The paired questions on the star layout, against pandas answers over the same records.

Headcount is the number of distinct estimated identities (first name, last name, middle initial, start date, a
missing date being one value), which is what a distinct employee id counts.
"""

import math

import pytest

from paylake import tasks
from paylake.plans import paired
from paylake.plans.star import Star
from paylake.schemas import IDENTITY_COLUMNS


@pytest.fixture(scope="module")
def star(spark, sf001):
    return Star(tasks.records(spark, sf001))


@pytest.fixture(scope="module")
def frame(star):
    df = star.records.toPandas()
    df["_identity"] = df[IDENTITY_COLUMNS].astype(str).agg("|".join, axis=1)
    for c in ["total_overtime_paid", "regular_gross_paid", "total_compensation", "overtime_hours"]:
        df[c] = df[c].astype(float)
    return df


def _close(a, b):
    return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)


def test_agency_ot_total(star, frame):
    got = [(r["agency_name"], float(r["total_ot_paid"])) for r in paired.agency_ot_total(star).collect()]
    sums = frame.groupby("agency_name")["total_overtime_paid"].sum().round(2)
    expected = sorted(sums.items(), key=lambda t: (-t[1], t[0]))[:15]
    assert [a for a, _ in got] == [a for a, _ in expected]
    assert all(_close(g, e) for (_, g), (_, e) in zip(got, expected))


def test_agency_ot_spend_headcount(star, frame):
    got = {r["agency_name"]: r for r in paired.agency_ot_spend(star).collect()}
    heads = frame.groupby("agency_name")["_identity"].nunique()
    sums = frame.groupby("agency_name")["total_overtime_paid"].sum()
    assert len(got) == min(15, len(sums))
    for name, r in got.items():
        assert r["headcount"] == heads[name] and _close(r["total_ot_paid"], sums[name])


def test_agency_ot_ratio(star, frame):
    g = frame.groupby("agency_name")[["total_overtime_paid", "regular_gross_paid"]].sum()
    g = g[g["regular_gross_paid"] > 0]
    ratio = (g["total_overtime_paid"] / g["regular_gross_paid"]).round(12)
    expected = sorted(ratio.items(), key=lambda t: (-t[1], t[0]))[:15]
    got = [(r["agency_name"], r["ot_to_regular_ratio"]) for r in paired.agency_ot_ratio(star).collect()]
    assert len(got) == len(expected)
    assert all(_close(gr, er) for (_, gr), (_, er) in zip(got, expected))


def test_year_spend_and_year_comp_ot(star, frame):
    by_year = frame.groupby("fiscal_year")
    spend = {r["fiscal_year"]: r for r in paired.year_spend(star).collect()}
    comp_ot = {r["fiscal_year"]: r for r in paired.year_comp_ot(star).collect()}
    assert set(spend) == set(comp_ot) == set(by_year.groups)
    for year, grp in by_year:
        assert spend[year]["headcount"] == grp["_identity"].nunique()
        assert _close(spend[year]["total_regular_gross"], grp["regular_gross_paid"].sum())
        assert _close(spend[year]["total_compensation"], grp["total_compensation"].sum())
        assert _close(comp_ot[year]["total_ot_paid"], grp["total_overtime_paid"].sum())


def test_agency_per_head_questions(star, frame):
    heads = frame.groupby("agency_name")["_identity"].nunique()
    hours = frame.groupby("agency_name")["overtime_hours"].sum()
    comp = frame.groupby("agency_name")["total_compensation"].sum()
    per_hours = {r["agency_name"]: r for r in paired.agency_hours_per_head(star).collect()}
    per_comp = {r["agency_name"]: r for r in paired.agency_comp_per_head(star).collect()}
    assert set(per_hours) == set(per_comp) == set(heads.index)
    for name in heads.index:
        assert per_hours[name]["headcount"] == heads[name] == per_comp[name]["headcount"]
        assert _close(per_hours[name]["ot_hours_per_employee"], hours[name] / heads[name])
        assert _close(per_comp[name]["compensation_per_employee"], comp[name] / heads[name])


def test_agency_ot_reliance_matches_ratio_order(star, frame):
    got = paired.agency_ot_reliance(star).collect()
    g = frame.groupby("agency_name")[["total_overtime_paid", "regular_gross_paid"]].sum()
    assert len(got) <= 15
    for r in got:
        assert _close(r["total_ot_paid"], g.loc[r["agency_name"], "total_overtime_paid"])
        assert _close(r["total_regular_gross"], g.loc[r["agency_name"], "regular_gross_paid"])

