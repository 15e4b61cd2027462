"""Published jobs over a data folder with ``documents``, ``benchmark``, ``labels`` and ``embeddings``, each for all rows and whole texts."""

from __future__ import annotations

import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paylake.llm.decontamination import contamination_report
from paylake.llm.embedding_duplicates import similar_vectors
from paylake.llm.language import detect_languages, language_samples
from paylake.llm.license_scan import license_report
from paylake.llm.mixing import mix_sources
from paylake.llm.near_duplicates import near_duplicate_components
from paylake.llm.quality_rules import CURRENT_POLICY, passes, quality_ledger
from paylake.llm.ranked_search import best_documents
from paylake.llm.repeated_passages import without_repeats
from paylake.llm.secret_scan import secret_report
from paylake.llm.surrogates import with_surrogates
from paylake.llm.toxicity import toxicity_scores
from paylake.llm.whitening import whitened_vectors
from paylake.sources.tables import read_table


def surrogate_key(spark: SparkSession) -> str:
    """The key of replacements, from the setting ``spark.paylake.surrogateKey``.

    Without one, a fixed key keeps reruns equal, and a warning says that anyone can recompute the replacements."""
    key = spark.conf.get("spark.paylake.surrogateKey", None)
    if key is None:
        warnings.warn("spark.paylake.surrogateKey is not set: replacements follow a public key; set a secret one before publishing texts")
    return key or "paylake"


def fold(parts: int) -> Column:
    """The fold of a document: the checksum of its id as text, modulo ``parts``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def surrogate_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents with their personal data replaced, and the number of replacements."""
    return with_surrogates(read_table(spark, base_dir, "documents"), surrogate_key(spark), "n_replaced")


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The near-duplicate group of every document and whether the document is the one to keep."""
    return near_duplicate_components(read_table(spark, base_dir, "documents"))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document; fold 1 of 3 is held out from learning."""
    documents = read_table(spark, base_dir, "documents").select("doc_id", "text", "lang")
    samples = language_samples(documents.where(fold(3) != 1))
    return detect_languages(documents, samples, (fold(3) == 1).alias("held_out"))


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets found in every document."""
    return secret_report(read_table(spark, base_dir, "documents"))


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many bytes of every document repeat earlier text, and the hash of what is left without them."""
    return without_repeats(read_table(spark, base_dir, "documents")).drop("kept")


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """License notices found in every document."""
    return license_report(read_table(spark, base_dir, "documents"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality measurements of every document, the rules it fails, and the verdict of the current policy."""
    ledger = quality_ledger(read_table(spark, base_dir, "documents"))
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    base_failed = ~passes(F.col("failure_bits"), "base")
    return ledger.select("doc_id", *measures, base_failed.alias("base_failed"), passes(F.col("failure_bits")).alias("kept"), "failure_bits", F.lit(CURRENT_POLICY).alias("policy"))


def benchmark_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark passages found in every document."""
    return contamination_report(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document; fold 0 of 5 is held out from learning."""
    labels = read_table(spark, base_dir, "labels").where(fold(5) != 0).select("doc_id", "toxic")
    return toxicity_scores(read_table(spark, base_dir, "documents"), labels, (fold(5) == 0).alias("held_out"))


def source_mixture(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of every document the training mixture takes."""
    mixed = mix_sources(read_table(spark, base_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source")


def near_duplicate_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The near-duplicate group of every embedding, its number of links, and whether it is the one to keep."""
    return similar_vectors(read_table(spark, base_dir, "embeddings"))


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every embedding on the leading components of all embeddings, each component scaled to variance 1."""
    return whitened_vectors(read_table(spark, base_dir, "embeddings"))


def benchmark_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return best_documents(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
