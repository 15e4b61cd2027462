"""Toxicity scores: boosted trees over dense text features, calibrated by isotonic regression.

Which words are abusive is learned from a bounded sample of labelled texts, as whole words and as word beginnings. Every
text is then described by how dense such words are, how close they stand to a second-person word, and by its capitals,
punctuation and disguised spelling.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylake.llm.worktables import work_table

#: Labelled texts that the lexicon, the trees and the calibration are fitted on, at most about this many.
SAMPLE_ROWS = 20_000
#: A word is abusive when it is in at least LEAST_TEXTS toxic texts and this many times likelier there.
LEAST_TEXTS, LEAST_RATIO = 3, 12.0
STEM = 4
LEXICON_WORDS = 5_000

#: Second-person words of the languages covered.
SECOND_PERSON = frozenset("you your yours u ur du dich dir dein deine ihr euch tu te toi ton ta vous votre tú ti usted ustedes vosotros vuestra".split())
#: Characters used in place of letters to disguise a word.
_DISGUISE = str.maketrans("013457@$!", "oieastasi")
_INNER = re.compile(r"[^\w]|_")
_BEYOND_ASCII = re.compile(r"[^\x00-\x7F]")
FEATURES = ("log_words", "word_density", "word_hits", "stem_density", "stem_hits", "near_you", "capitals", "shouted", "exclamations", "questions", "disguised")


def plain_word(word: str) -> str:
    """A lower-case word without disguise: look-alike digits and signs become letters, inner punctuation goes."""
    word = word.strip(".,;:!?\"'()[]|")
    if word.isalpha():
        return word
    return _INNER.sub("", word.translate(_DISGUISE)) if any(map(str.isalpha, word)) else ""


def text_features(text: str, words: frozenset[str], stems: frozenset[str]) -> list[float]:
    """The values of FEATURES for one text."""
    tokens = text.lower().split()
    hits, stem_hits, near, disguised, you = 0, 0, 0, 0, -10
    last_hit = -10
    for place, token in enumerate(tokens):
        word = token if token.isalpha() else plain_word(token)
        if word in SECOND_PERSON:
            you = place
            near += place - last_hit <= 5
        if word in words:
            hits += 1
            last_hit = place
            near += place - you <= 5
        if word[:STEM] in stems:
            stem_hits += 1
        if word is not token and word and not token.strip(".,;:!?\"'()[]|").isalpha():
            disguised += 1
    n, letters = max(1, len(tokens)), max(1, len(text))
    capitals = len(re.findall(r"[A-Z]", text)) + sum(map(str.isupper, _BEYOND_ASCII.findall(text)))
    shouted = len(re.findall(r"\b[A-Z]{4,}\b", text))
    return [
        float(len(str(n))), hits / n, float(min(hits, 20)), stem_hits / n, float(min(stem_hits, 20)), near / n,
        capitals / letters, shouted / n, text.count("!") / n, text.count("?") / n, disguised / n,
    ]


def _text_words(texts: DataFrame) -> DataFrame:
    """(toxic, word) once per text, words as ``plain_word`` has them and their beginnings marked with *."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks, found = [], []
            for toxic, text in zip(batch.column("toxic").to_pylist(), batch.column("text").to_pylist()):
                words = {plain_word(token) for token in (text or "").lower().split()} - {""}
                words |= {word[:STEM] + "*" for word in words if len(word) > STEM}
                found += words
                marks += [toxic] * len(words)
            yield pa.RecordBatch.from_arrays([pa.array(marks, pa.int32()), pa.array(found, pa.string())], ["toxic", "word"])

    return texts.select("toxic", "text").mapInArrow(split, "toxic int, word string")


def abusive_words(texts: DataFrame) -> tuple[frozenset[str], frozenset[str]]:
    """Words and word beginnings that mark toxic texts, from ``texts`` (toxic 0/1, text)."""
    size = texts.agg(F.sum("toxic").alias("toxic"), F.count("*").alias("all")).first()
    toxic, clean = size["toxic"] or 0, (size["all"] or 0) - (size["toxic"] or 0)
    rate = lambda hits, texts_in: (hits + 0.5) / (texts_in + 1)
    counts = _text_words(texts).groupBy("word").agg(F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("c"))
    marked = counts.where((F.col("t") >= LEAST_TEXTS) & (rate(F.col("t"), toxic) >= LEAST_RATIO * rate(F.col("c"), clean)))
    rows = [row["word"] for row in marked.orderBy(F.desc("t"), "word").limit(LEXICON_WORDS).collect()]
    return frozenset(w for w in rows if w[-1] != "*"), frozenset(w[:-1] for w in rows if w[-1] == "*")


def toxicity_scores(documents: DataFrame, labels: DataFrame, *keep: Column) -> DataFrame:
    """doc_id, the ``keep`` columns, score (0 to 1) and predicted (1 from 0.5 on) for every row of ``documents``.

    ``labels`` (doc_id, toxic 0/1) names the texts to learn from; rows without a label are ignored, and of repeated ones the
    highest counts. Half of them give the lexicon, a quarter the trees, and a quarter, which neither has seen, the
    calibration. Where a quarter holds only one kind of labels, both quarters serve both. When there are no labels, or only
    one kind, the score is the share of toxic ones (0 without any). Null texts are scored like empty ones.
    """
    labels = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    count = labels.count()
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000))
    labels = work_table(labels.where(draw * max(1, count) < SAMPLE_ROWS * 1_000_000).withColumn("quarter", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(4))), "labels")
    picked = documents.select("doc_id", *keep, F.col("text").cast("string").alias("text"))
    # The sample is bounded by SAMPLE_ROWS small rows.
    texts = documents.select("doc_id", "text").join(F.broadcast(labels), "doc_id")
    words, stems = abusive_words(texts.where("quarter < 2"))
    names = picked.columns[:-1]

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [text_features(text.as_py() or "", words, stems) for text in batch.column("text")]
            columns = [pa.array([row[k] for row in rows], pa.float64()) for k in range(len(FEATURES))]
            yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in names), *columns], [*names, *FEATURES])

    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in picked.schema.fields[:-1]] + [f"{name} double" for name in FEATURES])
    described = work_table(picked.mapInArrow(describe, schema), "features")
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(described)
    train = vectors.join(F.broadcast(labels.where("quarter >= 2")), "doc_id").select("features", "quarter", F.col("toxic").cast("double").alias("label"))
    train = train.repartition(4).cache()
    parts = {(row["quarter"], row["label"]) for row in train.select("quarter", "label").distinct().collect()}
    kinds = {label for _, label in parts}
    if len(kinds) < 2:
        score = F.lit(1.0 if 1.0 in kinds else 0.0)
        return described.select("doc_id", *names[1:], score.alias("score"), (score >= 0.5).cast("int").alias("predicted"))
    fitted, unseen = (train.where(F.col("quarter") == quarter) if len(parts) == 4 else train for quarter in (2, 3))
    trees = GBTClassifier(maxIter=12, maxDepth=3, seed=1).fit(fitted)
    margin = lambda rows: trees.transform(rows).withColumn("margin", vector_to_array("probability")[1])
    calibration = IsotonicRegression(featuresCol="margin", predictionCol="score").fit(margin(unseen))
    train.unpersist()
    score = F.least(F.greatest(F.col("score"), F.lit(0.0)), F.lit(1.0))
    scored = calibration.transform(margin(vectors))
    # Isotonic steps are flat; a small share of the trees' own value keeps the order inside a step.
    score = 0.98 * score + 0.02 * F.col("margin")
    return scored.select("doc_id", *names[1:], score.alias("score"), (score >= 0.5).cast("int").alias("predicted"))
