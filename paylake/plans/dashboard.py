"""Dashboard data: the base selection and every view for every filter choice at once.

A filter choice is (year_choice, borough_choice) where either side may be ALL. Instead of one job per
choice, each view aggregates with ``cube(fiscal_year, work_location_borough)``: one pass computes the
per-(year, borough) groups and their ALL roll-ups, and ``grouping()`` tells a roll-up from a value.
Choices with no rows are added from the small list of options (years x boroughs), never by joining
record-sized inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paylake.functions.text import strip_upper
from paylake.schemas import DASHBOARD_BOROUGHS, DASHBOARD_NUMERIC_COLUMNS

ALL_YEARS = "ALL YEARS"
ALL_BOROUGHS = "ALL BOROUGHS"


def dash_base(cleaned: DataFrame) -> DataFrame:
    """Rows the dashboard shows: the five boroughs, no negative or missing overtime; borough and agency
    trimmed and upper-cased (a missing one becomes 'NAN'); numeric columns as doubles."""
    tidy = cleaned.withColumns({
        "work_location_borough": strip_upper("work_location_borough", fill="NAN"),
        "agency_name": strip_upper("agency_name", fill="NAN"),
        **{c: F.col(c).cast("double") for c in DASHBOARD_NUMERIC_COLUMNS},
    })
    return tidy.where(F.col("work_location_borough").isin(DASHBOARD_BOROUGHS)
                      & (F.col("overtime_hours") >= 0) & (F.col("total_overtime_paid") >= 0))


def dash_options(base: DataFrame) -> DataFrame:
    """Filter choices: distinct years (numeric order) and boroughs (code-point order) with positions."""
    years = base.where(F.col("fiscal_year").isNotNull()).groupBy("fiscal_year").count().select(
        F.lit("year").alias("kind"), F.col("fiscal_year").cast("string").alias("value"),
        F.col("fiscal_year").cast("bigint").alias("_num"))
    boroughs = base.where(F.col("work_location_borough").isNotNull()).groupBy("work_location_borough").count().select(
        F.lit("borough").alias("kind"), F.col("work_location_borough").alias("value"), F.lit(None).cast("bigint").alias("_num"))
    both = years.unionByName(boroughs)
    w = Window.partitionBy("kind").orderBy("_num", "value")
    return both.select("kind", "value", F.row_number().over(w).cast("int").alias("position"))


def _choice_columns():
    year = F.when(F.col("_gy") == 1, F.lit(ALL_YEARS)).otherwise(F.col("fiscal_year").cast("string"))
    borough = F.when(F.col("_gb") == 1, F.lit(ALL_BOROUGHS)).otherwise(F.col("work_location_borough"))
    return year.alias("year_choice"), borough.alias("borough_choice")


def all_choices(base: DataFrame) -> DataFrame:
    """Every (year_choice, borough_choice) pair, ALL included, from the option lists."""
    opts = dash_options(base)
    lists = opts.groupBy().agg(
        F.collect_list(F.when(F.col("kind") == "year", F.col("value"))).alias("years"),
        F.collect_list(F.when(F.col("kind") == "borough", F.col("value"))).alias("boroughs"))
    return lists.select(F.explode(F.concat(F.array(F.lit(ALL_YEARS)), "years")).alias("year_choice"), "boroughs") \
        .select("year_choice", F.explode(F.concat(F.array(F.lit(ALL_BOROUGHS)), "boroughs")).alias("borough_choice"))


def dash_metrics(base: DataFrame) -> DataFrame:
    """Per choice: record count (labelled employees on the page), total and average overtime pay."""
    cubed = base.cube("fiscal_year", "work_location_borough").agg(
        F.count("*").alias("record_count"), F.sum("total_overtime_paid").alias("total_overtime_paid"),
        F.grouping("fiscal_year").alias("_gy"), F.grouping("work_location_borough").alias("_gb"))
    cubed = cubed.select(*_choice_columns(), "record_count", "total_overtime_paid")
    # Drop roll-up rows produced by a null year or borough value (not a choice of its own).
    out = all_choices(base).join(cubed, ["year_choice", "borough_choice"], "left")
    return out.select(
        "year_choice", "borough_choice", F.coalesce("record_count", F.lit(0)).cast("bigint").alias("record_count"),
        F.coalesce("total_overtime_paid", F.lit(0.0)).alias("total_overtime_paid"),
        F.try_divide(F.col("total_overtime_paid"), F.col("record_count").cast("double")).alias("avg_overtime_paid"))


def _choice_key_sums(base: DataFrame, key: str) -> DataFrame:
    """Per choice and key value: record count and overtime sum, from grouping sets over
    (year, borough, key), (year, key), (borough, key) and (key) in one aggregation."""
    sets = [["fiscal_year", "work_location_borough", key], ["fiscal_year", key],
            ["work_location_borough", key], [key]]
    grouped = base.groupingSets(sets, "fiscal_year", "work_location_borough", key).agg(
        F.count("*").alias("record_count"), F.sum("total_overtime_paid").alias("total_overtime_paid"),
        F.grouping("fiscal_year").alias("_gy"), F.grouping("work_location_borough").alias("_gb"))
    year = F.when(F.col("_gy") == 1, F.lit(ALL_YEARS)).otherwise(F.col("fiscal_year").cast("string"))
    borough = F.when(F.col("_gb") == 1, F.lit(ALL_BOROUGHS)).otherwise(F.col("work_location_borough"))
    out = grouped.select(year.alias("year_choice"), borough.alias("borough_choice"), key, "record_count",
                         "total_overtime_paid")
    return out.where(F.col("year_choice").isNotNull() & F.col("borough_choice").isNotNull())


def _top_per_choice(sums: DataFrame, order_col: str, key: str, limit: int) -> DataFrame:
    w = Window.partitionBy("year_choice", "borough_choice").orderBy(F.desc(order_col), key)
    return sums.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= limit).drop("_rank")


def dash_top_agencies(base: DataFrame, limit: int = 10) -> DataFrame:
    """Per choice: the agencies with the largest total overtime pay."""
    sums = _choice_key_sums(base, "agency_name")
    return _top_per_choice(sums, "total_overtime_paid", "agency_name", limit).select(
        "year_choice", "borough_choice", "agency_name", "total_overtime_paid")


def dash_top_titles(base: DataFrame, limit: int = 10) -> DataFrame:
    """Per choice: the titles with the highest average overtime pay (no minimum count)."""
    sums = _choice_key_sums(base, "title_description").withColumn(
        "avg_overtime_paid", F.col("total_overtime_paid") / F.col("record_count"))
    return _top_per_choice(sums, "avg_overtime_paid", "title_description", limit).select(
        "year_choice", "borough_choice", "title_description", "avg_overtime_paid", "record_count")


def _choice_counts(base: DataFrame, *columns: str) -> DataFrame:
    """Records (record_count) per value of the columns, under each of the four choices they belong to.

    Equal records are counted first, so that a repeated value, such as no overtime, goes out four times once."""
    base = base.groupBy("fiscal_year", "work_location_borough", *columns).agg(F.count("*").alias("record_count"))
    year = F.col("fiscal_year").cast("string")
    borough = F.col("work_location_borough")
    pairs = F.array(
        F.struct(year.alias("y"), borough.alias("b")),
        F.struct(year.alias("y"), F.lit(ALL_BOROUGHS).alias("b")),
        F.struct(F.lit(ALL_YEARS).alias("y"), borough.alias("b")),
        F.struct(F.lit(ALL_YEARS).alias("y"), F.lit(ALL_BOROUGHS).alias("b")))
    return base.select(F.explode(pairs).alias("c"), *columns, "record_count").select(
        F.col("c.y").alias("year_choice"), F.col("c.b").alias("borough_choice"), *columns, "record_count").where(
        F.col("year_choice").isNotNull())


def dash_overtime_histogram(base: DataFrame, bins: int = 30) -> DataFrame:
    """Per choice: equal-width bins over [min, max] of overtime pay, last bin closed; non-empty bins."""
    rows = _choice_counts(base, "total_overtime_paid")
    bounds = rows.groupBy("year_choice", "borough_choice").agg(
        F.min("total_overtime_paid").alias("lo"), F.max("total_overtime_paid").alias("hi"))
    # One bounds row per choice (a few hundred at most), so it is broadcast to the rows.
    joined = rows.join(F.broadcast(bounds), ["year_choice", "borough_choice"])
    width = (F.col("hi") - F.col("lo")) / F.lit(bins)
    raw_bin = F.when(F.col("hi") == F.col("lo"), F.lit(0)).otherwise(
        F.floor((F.col("total_overtime_paid") - F.col("lo")) / width))
    binned = joined.withColumn("bin", F.least(F.greatest(raw_bin, F.lit(0)), F.lit(bins - 1)).cast("int"))
    counts = binned.groupBy("year_choice", "borough_choice", "bin", "lo", "hi").agg(F.sum("record_count").alias("record_count"))
    width = (F.col("hi") - F.col("lo")) / F.lit(bins)
    start = F.col("lo") + F.col("bin") * width
    return counts.select("year_choice", "borough_choice", "bin", start.alias("bin_start"),
                         (start + width).alias("bin_end"), "record_count")


def dash_hours_vs_pay(base: DataFrame) -> DataFrame:
    """Correlation and least-squares slope of overtime pay on overtime hours, per agency and overall."""
    x, y = F.col("overtime_hours"), F.col("total_overtime_paid")
    # Equal values can leave a tiny variance by rounding, so spread is tested on the values themselves.
    moments = [F.count("*").alias("record_count"), F.var_pop(x).alias("vx"), F.var_pop(y).alias("vy"),
               F.covar_pop(x, y).alias("cxy"), ((F.min(x) < F.max(x)) & (F.min(y) < F.max(y))).alias("varies")]
    overall = base.agg(*moments).select(F.lit(None).cast("string").alias("agency_name"), "*")
    stats = base.groupBy("agency_name").agg(*moments).unionByName(overall)
    defined = F.col("varies")
    return stats.select(
        "agency_name", "record_count",
        F.when(defined, F.col("cxy") / F.sqrt(F.col("vx") * F.col("vy"))).alias("correlation"),
        F.when(defined, F.col("cxy") / F.col("vx")).alias("slope"))


def dash_hours_pay_bins(base: DataFrame, bins: int = 30) -> DataFrame:
    """Per choice and agency: records in each cell of a grid over overtime hours and overtime pay.

    Bins are equal parts between a choice's least and largest value. Values are compared in whole cents (hundredths
    of an hour), so that none lands in the wrong bin by rounding."""
    choice = ["year_choice", "borough_choice"]
    cents = lambda column: F.round(F.col(column) * 100).cast("bigint")
    rows = _choice_counts(base, "agency_name", "overtime_hours", "total_overtime_paid").select(
        *choice, "agency_name", cents("overtime_hours").alias("hours"), cents("total_overtime_paid").alias("pay"), "record_count")
    bounds = rows.groupBy(*choice).agg(*[f(a).alias(f"{a}_{n}") for a in ("hours", "pay") for f, n in ((F.min, "lo"), (F.max, "hi"))])

    def cell(axis):
        lo, hi = F.col(f"{axis}_lo"), F.col(f"{axis}_hi")
        part = F.expr(f"({bins} * ({axis} - {axis}_lo)) div nullif({axis}_hi - {axis}_lo, 0)")
        number = F.least(F.coalesce(part, F.lit(0)), F.lit(bins - 1)).cast("int")
        return number.alias(f"{axis}_bin"), ((lo + number * (hi - lo) / bins) / 100).cast("double").alias(f"{axis}_start")

    # One bounds row per choice (a few hundred at most), so it is broadcast to the rows.
    cells = rows.join(F.broadcast(bounds), choice).select(*choice, "agency_name", *cell("hours"), *cell("pay"), "record_count")
    return cells.groupBy(*choice, "agency_name", "hours_bin", "pay_bin", "hours_start", "pay_start").agg(
        F.sum("record_count").alias("record_count"))


DASHBOARD_VIEWS = {
    "options": dash_options,
    "metrics": dash_metrics,
    "top_agencies": dash_top_agencies,
    "overtime_histogram": dash_overtime_histogram,
    "top_titles": dash_top_titles,
    "hours_vs_pay": dash_hours_vs_pay,
    "hours_pay_bins": dash_hours_pay_bins,
}


def refresh_dashboard_data(cleaned: DataFrame, out_dir: str) -> DataFrame:
    """Rebuild the base selection and every view for every filter choice under ``out_dir``.

    The base is written once and every view is computed from the written copy, so the views agree
    with each other and the cleaned table is scanned once. Returns (view, row_count, path)."""
    spark = cleaned.sparkSession
    base_path = f"{out_dir.rstrip('/')}/base"
    dash_base(cleaned).write.mode("errorifexists").partitionBy("fiscal_year").parquet(base_path)
    base = spark.read.parquet(base_path)
    rows = [("base", base.count(), base_path)]
    for name, build in DASHBOARD_VIEWS.items():
        path = f"{out_dir.rstrip('/')}/{name}"
        build(base).write.mode("errorifexists").parquet(path)
        rows.append((name, spark.read.parquet(path).count(), path))
    return spark.createDataFrame(rows, "view string, row_count bigint, path string")
