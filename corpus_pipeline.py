"""From raw documents to a training mixture: quality rules, near-duplicates, benchmark passages, personal data, sources.

``run(spark, base_dir)`` applies all stages to the table ``documents`` of a data folder. Each stage's result is written to
the shared work folder before the next one reads it, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylake.llm.decontamination import without_benchmark_passages
from paylake.llm.jobs import surrogate_key
from paylake.llm.mixing import mix_sources
from paylake.llm.near_duplicates import near_duplicate_components
from paylake.llm.quality_rules import good_documents
from paylake.llm.surrogates import with_surrogates
from paylake.llm.worktables import unused_name, work_table
from paylake.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that pass the current quality policy."""
    return good_documents(docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One row of every group of texts that share 80 % of their runs of five words: the one with the least doc_id.

    Rows are told apart by a number of their own, since a doc_id can repeat or be missing.
    """
    number = unused_name(docs, "row_number")
    rows = work_table(docs.withColumn(number, F.monotonically_increasing_id()), "numbered")
    groups = near_duplicate_components(rows.select(F.col(number).alias("doc_id"), "text"), percent=80)
    groups = groups.select(F.col("doc_id").alias(number), "component_id")
    ranked = rows.select(number, F.struct(F.col("doc_id").isNull(), "doc_id", number).alias("rank")).join(groups, number)
    kept = ranked.groupBy("component_id").agg(F.min("rank").getField(number).alias(number))
    return rows.join(kept.select(number), number, "left_semi").select(docs.columns)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without the passages they share with the benchmark."""
    return without_benchmark_passages(docs, read_table(spark, base_dir, "benchmark"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents with surrogates in place of personal data."""
    return with_surrogates(docs, surrogate_key(spark))


def mix(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents with the number of words that the mixture takes from each."""
    return mix_sources(docs)


STAGES = [
    ("quality rules", keep_good),
    ("near-duplicates", keep_one_of_each_group),
    ("benchmark passages", cut_benchmark_passages),
    ("personal data", replace_personal_data),
    ("source mixture", mix),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """The table ``documents`` after all stages."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = work_table(stage(spark, docs, base_dir), f"stage-{name.replace(' ', '-')}")
    return docs
