"""Further analyses of the payroll records: headcount and pay-distribution estimates, year-over-year
change, pay profiles of titles, and an overtime anomaly score."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paylake.operators.identity import headcount
from paylake.operators.joins import broadcast_if_small
from paylake.operators.sketches import approx_quantiles
from paylake.schemas import IDENTITY_COLUMNS
from paylake.sources.sinks import materialize


def approx_agency_headcount(records: DataFrame) -> DataFrame:
    """Per agency and fiscal year: record count and distinct-employee headcount.

    A sketch misses by one in groups of ten, which is more than 5%, so employees are counted exactly."""
    return records.groupBy("agency_name", "fiscal_year").agg(
        F.count("*").alias("record_count"),
        headcount().alias("approx_headcount"))


def title_compensation_quantiles(records: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per title: record count, estimated median and 90th percentile of total compensation."""
    q = records.groupBy("title_description").agg(
        F.count("*").alias("record_count"), approx_quantiles(F.col("total_compensation"), [0.5, 0.9], accuracy).alias("q"))
    return q.select("title_description", "record_count",
                    F.col("q")[0].cast("decimal(14,2)").alias("median_compensation"),
                    F.col("q")[1].cast("decimal(14,2)").alias("p90_compensation"))


def employee_year_over_year(records: DataFrame, first_year: int = 2024, second_year: int = 2025) -> DataFrame:
    """Employees with records in both years: compensation and overtime per year and their change.
    One aggregation per identity with conditional sums (no self-join)."""
    y = F.col("fiscal_year")
    agg = records.where(y.isin(first_year, second_year)).groupBy(*IDENTITY_COLUMNS).agg(
        F.sum(F.when(y == first_year, F.col("total_compensation"))).alias("compensation_a"),
        F.sum(F.when(y == second_year, F.col("total_compensation"))).alias("compensation_b"),
        F.sum(F.when(y == first_year, F.col("total_overtime_paid"))).alias("overtime_a"),
        F.sum(F.when(y == second_year, F.col("total_overtime_paid"))).alias("overtime_b"),
        F.count_if(y == first_year).alias("_na"), F.count_if(y == second_year).alias("_nb"))
    both = agg.where((F.col("_na") > 0) & (F.col("_nb") > 0))
    return both.select(
        *IDENTITY_COLUMNS,
        F.col("compensation_a").alias(f"compensation_{first_year}"),
        F.col("compensation_b").alias(f"compensation_{second_year}"),
        F.col("overtime_a").alias(f"overtime_{first_year}"),
        F.col("overtime_b").alias(f"overtime_{second_year}"),
        (F.col("compensation_b") - F.col("compensation_a")).cast("decimal(24,2)").alias("compensation_change"),
        (F.col("overtime_b") - F.col("overtime_a")).cast("decimal(24,2)").alias("overtime_change"))


def title_pay_profiles(records: DataFrame) -> DataFrame:
    """Per title: record count and average base, overtime and other pay (doubles)."""
    return records.groupBy("title_description").agg(
        F.count("*").alias("record_count"),
        (F.sum("base_salary").cast("double") / F.count("*")).alias("avg_base_salary"),
        (F.sum("total_overtime_paid").cast("double") / F.count("*")).alias("avg_overtime_paid"),
        (F.sum("total_other_pay").cast("double") / F.count("*")).alias("avg_other_pay"))


def title_pay_clusters(records: DataFrame, k: int = 4, seed: int = 7, max_iter: int = 50) -> DataFrame:
    """Group titles into ``k`` pay profiles by k-means on standardized average base, overtime and other
    pay (Spark ML: distributed Lloyd iterations with k-means|| initialization)."""
    # Fitting reads the profiles many times, so they are computed once.
    profiles = materialize(title_pay_profiles(records), "title-profiles")
    features = ["avg_base_salary", "avg_overtime_paid", "avg_other_pay"]
    vec = VectorAssembler(inputCols=features, outputCol="_raw").transform(profiles)
    scaled = StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True).fit(vec).transform(vec)
    n_titles = profiles.count()
    model = KMeans(k=max(1, min(k, n_titles)), seed=seed, maxIter=max_iter, featuresCol="_features",
                   predictionCol="cluster").fit(scaled)
    return model.transform(scaled).select("title_description", "record_count", *features,
                                          F.col("cluster").cast("int").alias("cluster"))


def overtime_model(records: DataFrame, prior_records: int = 5) -> DataFrame:
    """Per title: least-squares line of overtime pay on overtime hours, with the residual spread, fitted in
    one pass from means, variances and the covariance. Spark merges these as centred moments, which
    stay accurate over very large groups where raw sums of squares would cancel.

    A title's line is blended with the overall one, which weighs as much as ``prior_records`` records: few records move
    it little, many decide it. Titles without spread in hours use the overall line. own_weight is the title's part."""
    x, y = F.col("overtime_hours").cast("double"), F.col("total_overtime_paid").cast("double")
    moments = [F.count("*").alias("n"), F.avg(x).alias("mx"), F.avg(y).alias("my"), F.var_pop(x).alias("vx"),
               F.var_pop(y).alias("vy"), F.covar_pop(x, y).alias("cxy"),
               (F.min(x) < F.max(x)).alias("hours_vary")]
    per_title = records.groupBy("title_description").agg(*moments)
    overall = records.agg(*moments)

    def fitted(df):
        n = F.col("n").cast("double")
        slope = F.when(F.col("hours_vary"), F.col("cxy") / F.col("vx")).otherwise(F.lit(0.0))
        intercept = F.col("my") - slope * F.col("mx")
        # Residual sum of squares of the fitted line: n * (var(y) - slope * cov(x, y)). A remainder below
        # double precision of var(y) is rounding left by the subtraction: the points lie on the line.
        left = F.col("vy") - slope * F.col("cxy")
        rss = n * F.when(left > F.lit(1e-12) * F.col("vy"), left).otherwise(F.lit(0.0))
        spread = F.sqrt(rss / F.greatest(n - 2, F.lit(1.0)))
        return df.select("*", slope.alias("slope"), intercept.alias("intercept"), spread.alias("residual_sd"))

    title_fit = fitted(per_title)
    global_fit = fitted(overall).select(F.col("slope").alias("g_slope"), F.col("intercept").alias("g_intercept"),
                                        F.col("residual_sd").alias("g_sd"))
    weight = F.when(F.col("hours_vary"), F.col("n") / (F.col("n") + F.lit(prior_records))).otherwise(F.lit(0.0))
    # The overall line is one row of moments; it is read once and applied as literals.
    g = global_fit.first()
    blend = lambda own, overall: (F.lit(g[overall]) + weight * (F.col(own) - F.lit(g[overall]))).alias(own)
    return title_fit.select(
        "title_description", F.col("n").alias("training_records"),
        blend("slope", "g_slope"), blend("intercept", "g_intercept"), blend("residual_sd", "g_sd"),
        weight.alias("own_weight"))


def score_overtime(records: DataFrame, model: DataFrame) -> DataFrame:
    """Expected overtime pay from the title's line, the residual, and the residual in spreads."""
    scored = records.join(broadcast_if_small(model), "title_description", "left")
    expected = F.col("intercept") + F.col("slope") * F.col("overtime_hours").cast("double")
    resid = F.col("total_overtime_paid").cast("double") - expected
    return scored.select(
        *[c for c in records.columns], expected.alias("expected_overtime_paid"), resid.alias("residual"),
        F.when(F.col("residual_sd") > 0, F.abs(resid) / F.col("residual_sd")).alias("anomaly_score"))


def overtime_anomaly_scores(records: DataFrame, prior_records: int = 5) -> DataFrame:
    """Fit the per-title overtime model on all records and score every record."""
    scored = score_overtime(records, overtime_model(records, prior_records))
    return scored.select("fiscal_year", "agency_name", "title_description", "first_name", "last_name",
                         "overtime_hours", "total_overtime_paid", "expected_overtime_paid", "residual",
                         "anomaly_score")


#: Width of the ranges in which ``overtime_concentration`` first counts overtime pay.
_PAY_RANGE = 100


def overtime_concentration(records: DataFrame, share: int = 10) -> DataFrame:
    """Per agency: overtime pay of the 1/``share`` of its employees (rounded up) with the most of it.

    Employees are first counted per range of amounts. Ranges above the cut count whole, and only the amounts of the range
    that holds it are sorted: at most one for each cent, however many employees an agency has."""
    people = records.groupBy("agency_name", *IDENTITY_COLUMNS).agg(F.sum("total_overtime_paid").alias("paid"))
    amounts = people.groupBy("agency_name", F.floor(F.col("paid") / _PAY_RANGE).alias("pay_range"), "paid").agg(F.count("*").alias("n"))
    ranges = amounts.groupBy("agency_name", "pay_range").agg(F.sum("n").alias("people"), F.sum(F.col("paid") * F.col("n")).alias("range_paid"))
    agency = Window.partitionBy("agency_name")
    ranges = ranges.withColumn("employee_count", F.sum("people").over(agency))
    ranges = ranges.withColumn("top_employee_count", F.ceil(F.col("employee_count") / share).cast("bigint"))
    # Employees of the top that the ranges above leave to be found.
    above = F.sum("people").over(agency.orderBy(F.desc("pay_range"))) - F.col("people")
    ranges = ranges.withColumn("wanted", F.col("top_employee_count") - above)

    cut = ranges.where("wanted > 0 and wanted < people").select(F.col("agency_name").alias("a"), F.col("pay_range").alias("r"), "wanted")
    inside = amounts.join(cut, F.col("agency_name").eqNullSafe(F.col("a")) & (F.col("pay_range") == F.col("r")))
    before = F.sum("n").over(agency.orderBy(F.desc("paid"))) - F.col("n")
    inside = inside.withColumn("taken", F.least(F.col("n"), F.col("wanted") - before)).where("taken > 0")
    inside = inside.groupBy("a").agg(F.sum(F.col("paid") * F.col("taken")).alias("cut_paid"))

    whole = F.sum(F.when(F.col("wanted") >= F.col("people"), F.col("range_paid")))
    agencies = ranges.groupBy("agency_name", "employee_count", "top_employee_count").agg(
        F.sum("range_paid").cast("decimal(24,2)").alias("total_overtime_paid"), whole.alias("whole_paid"))
    both = agencies.join(inside, F.col("agency_name").eqNullSafe(F.col("a")), "left").withColumn(
        "top_overtime_paid", (F.coalesce("whole_paid", F.lit(0)) + F.coalesce("cut_paid", F.lit(0))).cast("decimal(24,2)"))
    return both.select("agency_name", "employee_count", "total_overtime_paid", "top_employee_count", "top_overtime_paid",
                       F.when(F.col("total_overtime_paid") > 0, F.col("top_overtime_paid").cast("double") / F.col("total_overtime_paid").cast("double")).alias("top_share"))
