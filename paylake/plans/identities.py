"""How well names, initials and start dates tell employees apart, and which incomplete identities can be completed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylake.functions.dates import clean_date
from paylake.functions.text import clean_middle_initial, clean_text, na_to_null, second_pass_text, strip_ws
from paylake.schemas import IDENTITY_COLUMNS, RAW_DATA_COLUMNS
from paylake.sources.sinks import materialize


def identity_collisions(extract: DataFrame) -> DataFrame:
    """Per agency: how many different raw records share an estimated employee identity.

    Repeated and re-sent rows count once. Several records of an identity under one fiscal year are the stronger sign that
    different people were merged."""
    text = lambda column: second_pass_text(na_to_null(clean_text(column))).alias(column)
    people = extract.select(*RAW_DATA_COLUMNS).distinct().select(
        text("agency_name"), text("first_name"), text("last_name"),
        second_pass_text(na_to_null(clean_middle_initial("mid_init")), blank_unknown=True).alias("middle_initial"),
        clean_date("agency_start_date").alias("agency_start_date"), strip_ws("fiscal_year").alias("fiscal_year"))
    per_year = people.groupBy("agency_name", *IDENTITY_COLUMNS, "fiscal_year").agg(F.count("*").alias("n"))
    per_identity = per_year.groupBy("agency_name", *IDENTITY_COLUMNS).agg(
        F.sum("n").alias("n"), F.max("n").alias("most_in_a_year"))
    return per_identity.groupBy("agency_name").agg(
        F.sum("n").alias("record_count"), F.count("*").alias("identity_count"),
        F.count_if(F.col("n") > 1).alias("merged_identities"),
        F.count_if(F.col("most_in_a_year") > 1).alias("same_year_identities"),
        (F.sum("n").cast("double") / F.count("*")).alias("records_per_identity"),
        F.max("n").alias("max_records_per_identity"))


def match_agency_employees(records: DataFrame) -> DataFrame:
    """Every identity of an agency, and the fuller one it belongs to if there is exactly one.

    An identity fits another of the same agency and name that agrees in all it has and has a part that it lacks. Only
    identities that fit no other are matched to. Each kind of gap is settled by counting the candidates per value, so no
    name's identities are ever compared in pairs. People without a known name are never matched."""
    name = ["agency_name", "first_name", "last_name"]
    people = materialize(records.groupBy("agency_name", *IDENTITY_COLUMNS).agg(F.count("*").alias("record_count")), "identities")
    has_initial, has_date = F.col("middle_initial") != "", F.col("agency_start_date").isNotNull()
    named = (F.col("first_name") != "UNKNOWN") & (F.col("last_name") != "UNKNOWN")
    complete = people.where(named & has_initial & has_date)
    by_initial = complete.groupBy(*name, "middle_initial").agg(
        F.count("*").alias("same_initial"), F.min("agency_start_date").alias("its_date"))
    by_date = complete.groupBy(*name, "agency_start_date").agg(
        F.count("*").alias("same_date"), F.min("middle_initial").alias("its_initial"))
    people = people.join(by_initial, [*name, "middle_initial"], "left").join(by_date, [*name, "agency_start_date"], "left")
    # Identities with a part that fit no other one.
    full = people.where(named & ((has_initial & has_date) | (has_initial & F.col("same_initial").isNull())
                                 | (has_date & F.col("same_date").isNull())))
    part = F.struct("middle_initial", "agency_start_date")
    by_name = full.groupBy(*name).agg(F.count("*").alias("same_name"), F.min(part).alias("only"))
    people = people.join(by_name, name, "left")
    match = (F.when(has_initial & has_date, None)
             .when(has_initial, F.when(F.col("same_initial") == 1, F.struct("middle_initial", F.col("its_date").alias("agency_start_date"))))
             .when(has_date, F.when(F.col("same_date") == 1, F.struct(F.col("its_initial").alias("middle_initial"), "agency_start_date")))
             .when(F.col("same_name") == 1, F.col("only")))
    matched = people.withColumn("match", match)
    own = F.coalesce("match", part)
    return matched.select(
        "agency_name", *IDENTITY_COLUMNS, "record_count", F.col("match").isNotNull().alias("is_matched"),
        own["middle_initial"].alias("matched_middle_initial"), own["agency_start_date"].alias("matched_start_date"))
