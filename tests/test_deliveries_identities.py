"""Backfilled years, landing batches, continued loads and identity matching against brute-force answers."""

from collections import defaultdict

import pytest

from paylake import tasks
from paylake.plans import cleaning, deliveries, identities
from paylake.schemas import CLEANED_COLUMNS, IDENTITY_COLUMNS, RAW_DATA_COLUMNS
from paylake.sources.sinks import read_snapshot
from paylake.sources.tables import read_extract, read_known_employees


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_backfill_adds_years_once(spark, folder, tmp_path):
    root = str(tmp_path / "cleaned")
    extract = read_extract(spark, folder)
    deliveries.backfill_fiscal_years(extract, root)
    rows = deliveries.backfill_fiscal_years(extract, root).collect()
    table = read_snapshot(spark, root).select(*CLEANED_COLUMNS)
    expected = cleaning.clean_payroll_extract(extract, range(2000, 2101))
    assert table.exceptAll(expected).count() == 0 and expected.exceptAll(table).count() == 0
    paid = {(r["agency_name"], r["fiscal_year"]): r["total_compensation"] for r in rows}
    assert len(paid) == len(rows) and sum(r["record_count"] for r in rows) == expected.count()
    for r in rows:
        before = paid.get((r["agency_name"], r["fiscal_year"] - 1))
        assert r["compensation_change"] == (None if before is None else r["total_compensation"] - before)


def test_new_rows_belong_to_the_first_batch(spark, folder):
    extract = read_extract(spark, folder)
    landed = cleaning.clean_rows(extract, keep=("loaded_at", "extract_batch")).collect()
    first = {}
    for row in sorted(landed, key=lambda r: (r["loaded_at"], r["extract_batch"])):
        first.setdefault(tuple(row)[:len(CLEANED_COLUMNS)], row["extract_batch"])
    for r in deliveries.reconcile_landing_batches(extract).collect():
        own = [row for row, batch in first.items() if batch == r["extract_batch"]]
        kept = sum(row["extract_batch"] == r["extract_batch"] for row in landed)
        assert (r["new_rows"], r["kept_rows"], r["repeated_rows"]) == (len(own), kept, kept - len(own))
        assert r["new_compensation"] == sum(row[CLEANED_COLUMNS.index("total_compensation")] or 0 for row in own)


def test_continued_load_keeps_known_ids(spark, folder):
    facts = tasks.continue_star_load(spark, folder)
    records = tasks.star(spark, folder).numbered_records
    assert facts.count() == records.count() == facts.select("payroll_record_id").distinct().count()
    known = {}
    for r in read_known_employees(spark, folder).collect():
        identity = tuple(r[c] for c in IDENTITY_COLUMNS)
        known[identity] = min(r["employee_id"], known.get(identity, r["employee_id"]))
    new = defaultdict(set)
    for r in facts.join(records.select("payroll_record_id", *IDENTITY_COLUMNS), "payroll_record_id").collect():
        identity = tuple(r[c] for c in IDENTITY_COLUMNS)
        assert r["is_new_employee"] == (identity not in known)
        if identity in known:
            assert r["employee_id"] == known[identity]
        else:
            new[identity].add(r["employee_id"])
    assert all(len(ids) == 1 for ids in new.values()) and len(set.union(*new.values())) == len(new)
    assert min(min(ids) for ids in new.values()) > max(known.values())


def test_identities_match_the_only_fuller_one(spark, folder):
    rows = identities.match_agency_employees(tasks.records(spark, folder)).collect()
    people = defaultdict(list)
    for r in rows:
        people[r["agency_name"], r["first_name"], r["last_name"]].append((r["middle_initial"] or None, r["agency_start_date"]))

    def fits(one, other):
        return all(a is None or a == b for a, b in zip(one, other)) and any(a is None and b is not None for a, b in zip(one, other))

    for r in rows:
        own, group = (r["middle_initial"] or None, r["agency_start_date"]), people[r["agency_name"], r["first_name"], r["last_name"]]
        full = [o for o in group if fits(own, o) and not any(fits(o, p) for p in group)]
        matched = len(full) == 1 and "UNKNOWN" not in (r["first_name"], r["last_name"])
        assert r["is_matched"] == matched
        assert (r["matched_middle_initial"] or None, r["matched_start_date"]) == (full[0] if matched else own)


def test_identity_collisions(spark):
    # Made-up raw rows: one person twice in a year (sent again once more), once in another year, and somebody else.
    row = dict.fromkeys(RAW_DATA_COLUMNS, "1") | {"agency_name": "dept a", "first_name": "Ann", "last_name": "Lee", "mid_init": None,
                                                  "agency_start_date": "01/02/2010", "fiscal_year": "2020"}
    rows = [row, row, row | {"ot_hours": "2", "first_name": " ANN", "fiscal_year": " 2020"}, row | {"fiscal_year": "2021"}, row | {"last_name": "Ray"}]
    extract = spark.createDataFrame([tuple(r[c] for c in RAW_DATA_COLUMNS) for r in rows], ", ".join(f"{c} string" for c in RAW_DATA_COLUMNS))
    assert [tuple(r) for r in identities.identity_collisions(extract).collect()] == [("DEPT A", 4, 2, 1, 1, 2.0, 3)]
