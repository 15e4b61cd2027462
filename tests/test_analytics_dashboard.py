"""Queries without a SQL statement of their answer, checked against brute-force answers computed with
pandas and numpy on the same rows, or against the laws their answers must keep."""

import math

import numpy as np
import pandas as pd
import pytest

from paylake import tasks
from paylake.plans import analytics, dashboard, upserts
from paylake.plans.publish import load_star_tables, read_loaded_star
from paylake.schemas import IDENTITY_COLUMNS
from paylake.sources.tables import read_cleaned, read_known_employees, read_known_titles, read_known_agencies


@pytest.fixture(scope="module")
def records(spark, sf001):
    return tasks.records(spark, sf001)


@pytest.fixture(scope="module")
def records_pd(records):
    return records.toPandas()


@pytest.fixture(scope="module")
def base_pd(spark, sf001):
    return tasks.dash_base(spark, sf001).toPandas()


def _choices(base: pd.DataFrame):
    """Every (year choice, borough choice) pair with the rows it selects."""
    years = [dashboard.ALL_YEARS] + sorted(str(y) for y in base["fiscal_year"].dropna().unique())
    boroughs = [dashboard.ALL_BOROUGHS] + sorted(base["work_location_borough"].dropna().unique())
    for y in years:
        for b in boroughs:
            sel = base
            if y != dashboard.ALL_YEARS:
                sel = sel[sel["fiscal_year"].astype(str) == y]
            if b != dashboard.ALL_BOROUGHS:
                sel = sel[sel["work_location_borough"] == b]
            yield y, b, sel


def test_dash_metrics_brute_force(spark, sf001, base_pd):
    got = {(r["year_choice"], r["borough_choice"]): r for r in tasks.dash_metrics(spark, sf001).collect()}
    expected = list(_choices(base_pd))
    assert len(got) == len(expected)
    for y, b, sel in expected:
        row = got[(y, b)]
        assert row["record_count"] == len(sel)
        assert math.isclose(row["total_overtime_paid"], float(sel["total_overtime_paid"].sum()), rel_tol=1e-9, abs_tol=1e-6)
        if len(sel):
            assert math.isclose(row["avg_overtime_paid"], float(sel["total_overtime_paid"].mean()), rel_tol=1e-9, abs_tol=1e-6)


def test_dash_top_agencies_brute_force(spark, sf001, base_pd):
    got = {}
    for r in tasks.dash_top_agencies(spark, sf001).collect():
        got.setdefault((r["year_choice"], r["borough_choice"]), []).append((r["agency_name"], round(r["total_overtime_paid"], 2)))
    for y, b, sel in _choices(base_pd):
        if not len(sel):
            continue
        sums = sel.groupby("agency_name")["total_overtime_paid"].sum().round(2).reset_index()
        top = sums.sort_values(["total_overtime_paid", "agency_name"], ascending=[False, True]).head(10)
        assert sorted(got[(y, b)], key=lambda t: (-t[1], t[0])) == list(top.itertuples(index=False, name=None))


def test_dash_histogram_bins(spark):
    # Made-up selection: pay from 0 to 300 in 30 bins of 10; an edge opens its bin, and the last bin is closed.
    pays = [0.0, 9.0, 10.0, 155.0, 290.0, 300.0, 300.0]
    base = spark.createDataFrame([(2024, "BRONX", "A", 1.0, p) for p in pays],
                                 "fiscal_year int, work_location_borough string, agency_name string, overtime_hours double, total_overtime_paid double")
    rows = [r for r in dashboard.dash_overtime_histogram(base).collect() if r["year_choice"] == "2024" and r["borough_choice"] == "BRONX"]
    assert sorted((r["bin"], r["bin_start"], r["bin_end"], r["record_count"]) for r in rows) == [
        (0, 0.0, 10.0, 2), (1, 10.0, 20.0, 1), (15, 150.0, 160.0, 1), (29, 290.0, 300.0, 3)]


def test_dash_top_titles_brute_force(spark, sf001, base_pd):
    got = tasks.dash_top_titles(spark, sf001).toPandas()
    for y, b, sel in _choices(base_pd):
        rows = got[(got["year_choice"] == y) & (got["borough_choice"] == b)]
        titles = sel.groupby("title_description")["total_overtime_paid"].agg(["mean", "count"])
        assert np.allclose(sorted(rows["avg_overtime_paid"], reverse=True), titles["mean"].nlargest(10))
        assert (titles.loc[rows["title_description"], "count"].to_numpy() == rows["record_count"].to_numpy()).all()


def test_dash_base_selects_and_tidies(spark, sf001, base_pd):
    cleaned = read_cleaned(spark, sf001).toPandas()
    borough = cleaned["work_location_borough"].str.strip().str.upper()
    shown = borough.isin(["MANHATTAN", "BROOKLYN", "QUEENS", "BRONX", "RICHMOND"]) & (
        cleaned["overtime_hours"].astype(float) >= 0) & (cleaned["total_overtime_paid"].astype(float) >= 0)
    assert len(base_pd) == shown.sum()
    assert sorted(base_pd["work_location_borough"]) == sorted(borough[shown])
    assert math.isclose(base_pd["total_overtime_paid"].sum(), cleaned["total_overtime_paid"][shown].astype(float).sum())


def test_dash_histogram_covers_every_row(spark, sf001, base_pd):
    hist = tasks.dash_overtime_histogram(spark, sf001).toPandas()
    assert hist["bin"].between(0, 29).all()
    totals = hist.groupby(["year_choice", "borough_choice"])["record_count"].sum().to_dict()
    for y, b, sel in _choices(base_pd):
        assert totals.get((y, b), 0) == len(sel)


def test_approx_headcount_within_error(records, records_pd):
    got = analytics.approx_agency_headcount(records).toPandas()
    exact = (records_pd.assign(_d=records_pd["agency_start_date"].astype(str))
             .groupby(["agency_name", "fiscal_year"], dropna=False)[["first_name", "last_name", "middle_initial", "_d"]]
             .apply(lambda g: len(g.drop_duplicates())).rename("exact").reset_index())
    both = got.merge(exact, on=["agency_name", "fiscal_year"])
    assert len(both) == len(exact) == len(got)
    # Every group, small ones too, lies within 5%.
    assert ((both["approx_headcount"] - both["exact"]).abs() <= 0.05 * both["exact"]).all()


def test_quantiles_within_rank_error(records, records_pd):
    accuracy = 10000
    got = analytics.title_compensation_quantiles(records, accuracy).toPandas()
    for row in got.itertuples():
        values = np.sort(records_pd.loc[records_pd["title_description"] == row.title_description,
                                        "total_compensation"].astype(float).to_numpy())
        n = len(values)
        assert n == row.record_count
        for p, v in ((0.5, float(row.median_compensation)), (0.9, float(row.p90_compensation))):
            below, at_most = np.searchsorted(values, v, "left"), np.searchsorted(values, v, "right")
            slack = n / accuracy + 1
            assert below <= p * n + slack and at_most >= p * n - slack


def test_overtime_model_matches_least_squares(records, records_pd):
    model = analytics.overtime_model(records, prior_records=5).toPandas().set_index("title_description")
    x_all = records_pd["overtime_hours"].astype(float)
    y_all = records_pd["total_overtime_paid"].astype(float)
    g_slope, g_intercept = np.polyfit(x_all, y_all, 1)
    g_sd = math.sqrt(((y_all - g_intercept - g_slope * x_all) ** 2).sum() / (len(x_all) - 2))
    for title, grp in records_pd.groupby("title_description"):
        x, y = grp["overtime_hours"].astype(float).to_numpy(), grp["total_overtime_paid"].astype(float).to_numpy()
        row = model.loc[title]
        slope, intercept, sd, weight = g_slope, g_intercept, g_sd, 0.0
        if x.min() < x.max():
            weight = len(x) / (len(x) + 5)
            own_slope = ((x - x.mean()) * (y - y.mean())).sum() / ((x - x.mean()) ** 2).sum()
            own_intercept = y.mean() - own_slope * x.mean()
            own_sd = math.sqrt(((y - own_intercept - own_slope * x) ** 2).sum() / max(len(x) - 2, 1))
            slope, intercept, sd = (
                weight * own + (1 - weight) * overall
                for own, overall in ((own_slope, g_slope), (own_intercept, g_intercept), (own_sd, g_sd)))
        assert math.isclose(row["own_weight"], weight)
        # One-pass moments carry rounding of about 1e-6 of the spread of y.
        assert math.isclose(row["residual_sd"], sd, rel_tol=1e-6, abs_tol=1e-6 * max(1.0, float(np.std(y))))
        assert math.isclose(row["slope"], slope, rel_tol=1e-6, abs_tol=1e-6)
        assert math.isclose(row["intercept"], intercept, rel_tol=1e-6, abs_tol=1e-4)
    scores = analytics.overtime_anomaly_scores(records)
    assert scores.count() == len(records_pd)


def test_title_pay_clusters_cover_every_title(records, records_pd):
    got = analytics.title_pay_clusters(records, k=4).toPandas()
    assert sorted(got["title_description"]) == sorted(records_pd["title_description"].unique())
    assert got["cluster"].between(0, 3).all()


def test_title_pay_clusters_part_different_pay(spark):
    # Made-up titles in two groups whose pay differs tenfold.
    rows = [(f"{group} {i}", pay + i, pay / 10 + i, pay / 100) for group, pay in (("LOW", 1000.0), ("HIGH", 10000.0)) for i in range(6)]
    records = spark.createDataFrame(rows, "title_description string, base_salary double, total_overtime_paid double, total_other_pay double")
    groups = {}
    for r in analytics.title_pay_clusters(records, k=2).collect():
        groups.setdefault(r["title_description"].split()[0], set()).add(r["cluster"])
    assert len(groups["LOW"]) == len(groups["HIGH"]) == 1 and groups["LOW"] != groups["HIGH"]


def test_upsert_known_employees_keeps_ids_and_adds_the_rest(spark, sf001, records, records_pd):
    known = read_known_employees(spark, sf001)
    merged = upserts.upsert_known_employees(records, known).toPandas()
    known_pd = known.toPandas()
    old = merged[~merged["is_new"]]
    assert sorted(old["employee_id"]) == sorted(known_pd["employee_id"])
    new_ids = sorted(merged.loc[merged["is_new"], "employee_id"])
    top = int(known_pd["employee_id"].max()) if len(known_pd) else 0
    assert new_ids == list(range(top + 1, top + 1 + len(new_ids)))

    def keys(df):
        return set(tuple("\0" if pd.isna(v) else str(v) for v in t) for t in df[IDENTITY_COLUMNS].itertuples(index=False))
    merged_keys = keys(merged)
    assert len(merged_keys) == len(merged) or len(keys(known_pd)) < len(known_pd)
    assert keys(records_pd) <= merged_keys
    # A second merge of the same records adds nothing.
    again = upserts.upsert_known_employees(records, spark.createDataFrame(merged.drop(columns=["is_new"]))).where("is_new")
    assert again.count() == 0


def test_upsert_star_dimensions_keeps_ids(spark, sf001, records, records_pd):
    got = upserts.upsert_star_dimensions(records, read_known_agencies(spark, sf001), read_known_titles(spark, sf001)).toPandas()
    agencies = got[got["dimension"] == "agency"]
    assert agencies["id"].is_unique and agencies["name"].is_unique
    assert set(records_pd["agency_name"].dropna()) <= set(agencies["name"])
    known = read_known_agencies(spark, sf001).toPandas()
    old = agencies[~agencies["is_new"]].set_index("name")["id"].to_dict()
    assert old == {r.agency_name: r.agency_id for r in known.itertuples()}


def test_hours_vs_pay_is_undefined_without_spread(spark):
    # Made-up records: one agency with constant hours whose mean is not exact in binary.
    rows = [("A", 0.1, float(k)) for k in range(7)] + [("B", float(k), 2.0 * k) for k in range(4)]
    base = spark.createDataFrame(rows, "agency_name string, overtime_hours double, total_overtime_paid double")
    got = {r["agency_name"]: (r["record_count"], r["correlation"], r["slope"]) for r in dashboard.dash_hours_vs_pay(base).collect()}
    assert got["A"] == (7, None, None) and got["B"] == (4, pytest.approx(1.0), pytest.approx(2.0)) and got[None][0] == 11
    assert dashboard.dash_hours_vs_pay(base.limit(0)).collect() == [(None, 0, None, None)]


def test_hours_pay_grid_equals_a_plain_count(spark, sf001, base_pd):
    grid = tasks.dash_hours_pay_bins(spark, sf001).toPandas()
    for y, b, sel in _choices(base_pd):
        own = grid[(grid["year_choice"] == y) & (grid["borough_choice"] == b)]
        want = {}
        if len(sel):
            axes = [(sel[c] * 100).round().astype("int64") for c in ("overtime_hours", "total_overtime_paid")]
            cells = [np.minimum(30 * (a - a.min()) // max(1, a.max() - a.min()), 29) for a in axes]
            want = pd.Series(1, index=sel.index).groupby([sel["agency_name"], *cells]).sum().to_dict()
        assert {(r.agency_name, r.hours_bin, r.pay_bin): r.record_count for r in own.itertuples()} == want


def test_overtime_concentration_against_sorting(spark, sf001, records_pd):
    paid = records_pd.assign(_d=records_pd["agency_start_date"].astype(str)).groupby(
        ["agency_name", "first_name", "last_name", "middle_initial", "_d"], dropna=False)["total_overtime_paid"].sum()
    for row in tasks.overtime_concentration(spark, sf001).collect():
        own = sorted(paid.loc[row["agency_name"]], reverse=True)
        top = math.ceil(len(own) / 10)
        assert (row["employee_count"], row["top_employee_count"]) == (len(own), top)
        assert row["top_overtime_paid"] == sum(own[:top]) and row["total_overtime_paid"] == sum(own)


def test_nested_totals_and_run_report(spark, sf001):
    nested = [tuple(r) for r in tasks.agency_ot_total_nested(spark, sf001).collect()]
    assert nested == [tuple(r) for r in tasks.agency_ot_total(spark, sf001).collect()]
    report = {(r["measure"], r["item"]): r["value"] for r in tasks.cleaning_run_report(spark, sf001).collect()}
    assert report["rows_after", ""] == sum(v for (m, _), v in report.items() if m == "year_rows")
    assert report["rows_before", ""] - report["rows_after", ""] == report["rows_removed", ""]


def test_overtime_concentration_with_ties_and_one_range(spark):
    # Made-up pay: equal amounts at the cut, a cut between two ranges, nothing but zeros, negative amounts.
    pay = {"A": [50] * 15 + [120], "B": [*range(100, 120), 950, 960], "C": [0] * 5, None: [-20, -300, 40]}
    rows = [(agency, f"p{k}", amount) for agency, amounts in pay.items() for k, amount in enumerate(amounts)]
    records = spark.createDataFrame(rows, "agency_name string, first_name string, total_overtime_paid int").selectExpr(
        "agency_name", "first_name", "'x' last_name", "'' middle_initial", "cast(null as date) agency_start_date",
        "cast(total_overtime_paid as decimal(14,2)) total_overtime_paid")
    found = {row["agency_name"]: (row["total_overtime_paid"], row["top_overtime_paid"]) for row in analytics.overtime_concentration(records).collect()}
    assert found == {agency: (sum(amounts), sum(sorted(amounts, reverse=True)[:math.ceil(len(amounts) / 10)])) for agency, amounts in pay.items()}


def test_row_counts_are_those_of_the_built_tables(spark, sf001):
    star = tasks.star(spark, sf001)
    counted = {row["table_name"]: row["row_count"] for row in tasks.table_row_counts(spark, sf001).collect()}
    assert counted == {name: table.count() for name, table in star.tables().items()}
