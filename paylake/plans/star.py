"""Star modelling: four small dimensions, an employee dimension with estimated identity, and the fact.

Dimension ids are dense and follow ascending natural-key order (code-point order for text); employee
and record ids are dense with an open assignment.

* Small dimensions: the distinct values are counted first (one pass over the records for all four);
  when a dimension is below ``SMALL_DIMENSION_LIMIT`` values its ids come from a ``row_number`` over
  the sorted distinct values (a single small partition), otherwise from ``assign_dense_ids``, which
  never funnels rows into one task.
* Employees always use ``assign_dense_ids`` (they grow with the data). Records are numbered by their place in the
  stored table where the caller says so (``sources.tables.numbered_rows``), otherwise like employees.
* The fact resolves the four small dimensions through broadcast joins (size checked first) and the
  employee dimension through a null-safe shuffle join on the identity; AQE splits a skewed identity.

Tables are built lazily. Questions do not build them at all: records hold every name and identity that the keys stand
for, so they are grouped and cut as they are, and only the rows of an answer are looked up in a dimension.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paylake.operators.dense_ids import assign_dense_ids
from paylake.operators.identity import identity_struct
from paylake.schemas import (
    DIMENSIONS, EMPLOYEE_COLUMNS, FACT_COLUMNS, FACT_TABLE, IDENTITY_COLUMNS, LOAD_ORDER, STAR_COLUMN_COUNTS,
)

SMALL_DIMENSION_LIMIT = 200_000
KEY_TYPES = {"agency_id": "int", "title_id": "int", "location_id": "int", "fiscal_year_id": "int"}


def _small_dimension(values: DataFrame, key_col: str, natural_col: str) -> DataFrame:
    w = Window.orderBy(F.col(natural_col).asc_nulls_first())
    return values.select(F.row_number().over(w).cast(KEY_TYPES[key_col]).alias(key_col), natural_col)


def dimension(records: DataFrame, key_col: str, natural_col: str, distinct_count: int | None = None) -> DataFrame:
    """One row per distinct natural key value, ids 1..n in ascending order of the value."""
    values = records.select(natural_col).distinct()
    if distinct_count is None:
        distinct_count = values.limit(SMALL_DIMENSION_LIMIT + 1).count()
    if distinct_count <= SMALL_DIMENSION_LIMIT:
        return _small_dimension(values, key_col, natural_col)
    return assign_dense_ids(values, key_col, order_cols=[natural_col], id_type=KEY_TYPES[key_col]).select(
        key_col, natural_col)


def dimension_sizes(records: DataFrame) -> dict[str, int]:
    """Distinct value counts of the four small dimensions' natural keys, in one pass."""
    row = records.agg(*[F.count_distinct(F.col(n)).alias(t) for t, _, n in DIMENSIONS],
                      *[F.max(F.col(n).isNull().cast("int")).alias(f"{t}_null") for t, _, n in DIMENSIONS]).first()
    return {t: int(row[t]) + int(row[f"{t}_null"] or 0) for t, _, _ in DIMENSIONS}


def dim_agencies(records: DataFrame) -> DataFrame:
    return dimension(records, "agency_id", "agency_name")


def dim_job_titles(records: DataFrame) -> DataFrame:
    return dimension(records, "title_id", "title_description")


def dim_work_locations(records: DataFrame) -> DataFrame:
    return dimension(records, "location_id", "work_location_borough")


def dim_fiscal_years(records: DataFrame) -> DataFrame:
    return dimension(records, "fiscal_year_id", "fiscal_year")


def dim_employees(records: DataFrame) -> DataFrame:
    """One row per estimated identity (first, last, middle initial, start date; null dates equal)."""
    identities = records.select(*IDENTITY_COLUMNS).distinct()
    return assign_dense_ids(identities, "employee_id", id_type="bigint").select(*EMPLOYEE_COLUMNS)


def resolve_employee(records: DataFrame, employees: DataFrame, how: str = "left") -> DataFrame:
    """Add employee_id by a null-safe equi-join on the identity (a miss gives null)."""
    emp = employees.select(*[F.col(c).alias(f"_e_{c}") for c in EMPLOYEE_COLUMNS])
    cond = None
    for c in IDENTITY_COLUMNS:
        part = records[c].eqNullSafe(emp[f"_e_{c}"])
        cond = part if cond is None else cond & part
    joined = records.join(emp, cond, how)
    return joined.withColumnRenamed("_e_employee_id", "employee_id").drop(*[f"_e_{c}" for c in IDENTITY_COLUMNS])


class Star:
    """The six star tables: to be built from second-pass records, or published (``Star.of``)."""

    def __init__(self, records: DataFrame | None = None, tables: dict[str, DataFrame] | None = None,
                 numbered: DataFrame | None = None):
        """``tables`` are tables that are already stored; ``numbered`` are the same records with a payroll_record_id."""
        self.records = records
        self.numbered = numbered
        self._stored = frozenset(tables or {})
        self._tables = dict(tables or {})

    @classmethod
    def of(cls, tables: dict[str, DataFrame]) -> "Star":
        return cls(None, tables)

    def _get(self, name: str, build):
        if name not in self._tables:
            self._tables[name] = build()
        return self._tables[name]

    @cached_property
    def _sizes(self) -> dict[str, int]:
        return dimension_sizes(self.records)

    def _dim(self, table: str) -> DataFrame:
        key_col, natural_col = {t: (k, n) for t, k, n in DIMENSIONS}[table]
        return self._get(table, lambda: dimension(self.records, key_col, natural_col, self._sizes[table]))

    @property
    def agencies(self) -> DataFrame:
        return self._dim("agencies")

    @property
    def job_titles(self) -> DataFrame:
        return self._dim("job_titles")

    @property
    def work_locations(self) -> DataFrame:
        return self._dim("work_locations")

    @property
    def fiscal_years(self) -> DataFrame:
        return self._dim("fiscal_years")

    @property
    def employees(self) -> DataFrame:
        return self._get("employees", lambda: dim_employees(self.records))

    def lookup(self, table: str) -> DataFrame:
        """A small dimension to join with. Spark knows the size of a stored one; one still to be built is counted first."""
        dim = self._dim(table)
        if table in self._stored or self._sizes[table] > SMALL_DIMENSION_LIMIT:
            return dim
        return F.broadcast(dim)

    def with_keys(self, records: DataFrame) -> DataFrame:
        """Records with the keys of all five dimensions."""
        for table, _, natural_col in DIMENSIONS:
            records = records.join(self.lookup(table), natural_col, "left")
        return resolve_employee(records, self.employees)

    @property
    def numbered_records(self) -> DataFrame:
        """The records with their payroll_record_id, dense from 1."""
        if self.numbered is None:
            self.numbered = assign_dense_ids(self.records, "payroll_record_id", id_type="bigint")
        return self.numbered

    @property
    def payroll_records(self) -> DataFrame:
        """The fact table: one row per record."""
        return self._get(FACT_TABLE, lambda: self.with_keys(self.numbered_records).select(*FACT_COLUMNS))

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in LOAD_ORDER}

    def row_counts(self) -> dict[str, int]:
        """The rows that each table has once it is built: distinct names, distinct identities, and one fact a record."""
        stored = {name: self._tables[name].count() for name in self._stored}
        employees = {} if "employees" in stored else {"employees": self.records.select(*IDENTITY_COLUMNS).distinct().count()}
        return self._sizes | employees | {FACT_TABLE: self.records.count()} | stored

    # What questions use: the published fact, or the records that a fact would be built from.

    @property
    def facts(self) -> DataFrame:
        return self.payroll_records if self.records is None else self.records

    @property
    def numbered_facts(self) -> DataFrame:
        return self.payroll_records if self.records is None else self.numbered_records

    @property
    def employee(self) -> Column:
        """What tells the employees of ``facts`` apart: their id, or the identity behind it."""
        return F.col("employee_id") if self.records is None else identity_struct()

    def by(self, *tables: str) -> list[str]:
        """The columns of ``facts`` that stand for these dimensions; both kinds sort alike."""
        keys = {t: [k if self.records is None else n] for t, k, n in DIMENSIONS}
        keys["employees"] = ["employee_id"] if self.records is None else IDENTITY_COLUMNS
        return [column for table in tables for column in keys[table]]

    def named(self, answer: DataFrame, *tables: str) -> DataFrame:
        """Rows of an answer with both the names and, for employees, the id."""
        for table in tables:
            if self.records is None:
                answer = answer.join(getattr(self, table), self.by(table), "inner")
            elif table == "employees":
                answer = resolve_employee(answer, self.employees, "inner")
        return answer


def fact_payroll(records: DataFrame) -> DataFrame:
    return Star(records).payroll_records


def table_row_counts(star: Star) -> DataFrame:
    """Row and column counts of the six star tables. A star that is still to be built is counted in its records."""
    if star.records is None:
        tables = star.tables()
        spark, counts = tables[FACT_TABLE].sparkSession, {name: df.count() for name, df in tables.items()}
    else:
        spark, counts = star.records.sparkSession, star.row_counts()
    rows = [(name, counts[name], STAR_COLUMN_COUNTS[name]) for name in LOAD_ORDER]
    return spark.createDataFrame(rows, "table_name string, row_count bigint, column_count int")


def denormalize(star: Star, with_employee: bool = False) -> DataFrame:
    """Fact joined back to its dimensions: the records again, with their surrogate ids."""
    out = star.payroll_records
    for table, key_col, _ in DIMENSIONS:
        out = out.join(star.lookup(table), key_col, "inner")
    if with_employee:
        out = out.join(star.employees, "employee_id", "inner")
    return out
