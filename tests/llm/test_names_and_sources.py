"""Surrogates of many and awkward entities, and mixtures of many and awkward sources. All names, numbers and texts are made up."""

import itertools
import re
import time

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from paylake.llm.mixing import mix_sources, route_words
from paylake.llm.surrogates import _account_holds, find_entities, with_surrogates

#: Columns that steps of the operators might use themselves.
TAKEN = ["entity_doc", "entity_changes", "mixture_plan", "row_number", "n_replaced"]


def replaced(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [row.text for row in with_surrogates(docs, "test key").orderBy("doc_id").collect()]


@pytest.mark.parametrize("count", [1_000, 20_000])
def test_many_names_keep_apart(spark, count):
    letters = "bcdfghjklmnpqrstvwz"
    names = ["".join(parts).capitalize() for parts in itertools.islice(itertools.product(letters, "aeiou", letters, "aeiou", letters, letters), count)]
    new = [text.split()[1] for text in replaced(spark, [f"Mr {name} called" for name in names])]
    assert len(set(new)) == count and not set(new) & set(names)


def test_one_person_has_one_replacement(spark):
    one, two = replaced(spark, ["Mr John called. Mr John Smith left. Dr. Smith stayed.", "Prof. Ada Smith"])
    called, given, family, stayed = re.fullmatch(r"Mr (\w+) called\. Mr (\w+) (\w+) left\. Dr\. (\w+) stayed\.", one).groups()
    assert called == given != "John" and family == stayed == two.split()[2] != "Smith"


@pytest.mark.parametrize("text", ["GB82 WEST 1234 5698 7654 32", "020 7946 0958", "2001:0:130f::9c0:876a:130b"])
def test_more_entities_are_replaced_in_their_format(spark, text):
    (new,) = replaced(spark, [f"at 12:30:45 see {text}, AB12 CDEF GHIJ"])
    new = re.fullmatch("at 12:30:45 see (.*), AB12 CDEF GHIJ", new)[1]
    assert new != text and [kind for kind, *_ in find_entities(new)] == [kind for kind, *_ in find_entities(text)]
    assert not text.startswith("GB") or _account_holds(new.replace(" ", ""))


def test_odd_texts_and_columns_come_through(spark):
    rows = [(1, None, "s"), (1, "", "s"), (2, "Mr Bo Li " * 20_000, "s"), (2, "Mr Bo Li", None), (2, "Mr Bo Li", None), (None, "x", "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumns({name: F.lit(777) for name in TAKEN})
    results = [with_surrogates(docs, "k", "n_replaced"), mix_sources(docs), corpus_pipeline.keep_one_of_each_group(spark, docs, "")]
    for result in results:
        assert {tuple(row) for row in result.select(*TAKEN).collect()} == {(777,) * len(TAKEN)}
    assert sorted(row["n_replaced_"] for row in results[0].collect()) == [0, 0, 0, 2, 2, 40_000]


def test_sources_with_control_characters_meet_their_targets(spark):
    sources = ["x\x1f", 'q"\\', "ü ", None]
    rows = [(k, "one two three four five", sources[k % 4]) for k in range(400)]
    mixed = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    for row in mixed.groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target"), F.first("source_size").alias("size")).collect():
        assert row["size"] == 500 and abs(row["taken"] - row["target"]) <= 1


def test_many_sources_are_routed_in_seconds():
    began = time.monotonic()
    taken = route_words({(f"s{k}",): 10 for k in range(100_000)}, {f"s{k}": 15 for k in range(100_000)})
    assert set(taken.values()) == {15} and time.monotonic() - began < 30


def test_flow_costs_no_more_than_any_other_split():
    """Every way to fill the quotas from three overlapping patterns, by the words taken a second time."""
    patterns, quotas = {("a",): 3, ("a", "b"): 4, ("b",): 2}, {"a": 6, "b": 4}
    taken = route_words(patterns, quotas)
    cost = lambda amounts: sum(max(0, amount - size) for amount, size in zip(amounts, patterns.values()))
    best = min(
        cost((a, to_a + to_b, b)) for a in range(7) for b in range(5) for to_a in range(9) for to_b in range(9)
        if a + to_a == 6 and b + to_b == 4 and to_a + to_b <= 8)
    assert sum(taken.values()) == 10 and cost(taken.values()) == best


def test_pipeline_runs_on_an_empty_table_and_with_clashing_columns(spark, tmp_path):
    text = " ".join(f"Word{k} and the other {k % 7} things, of which we spoke." for k in range(30))
    rows = [(1, text, "en", "s"), (2, text, "en", "s"), (3, None, None, None)]
    for name, kept in (("some", rows), ("none", [])):
        docs = spark.createDataFrame(kept, "doc_id long, text string, lang string, source string")
        docs.withColumns({column: F.lit(777) for column in TAKEN}).write.parquet(str(tmp_path / name / "documents.parquet"))
        spark.createDataFrame([(1, "nothing of this")], "item_id long, text string").write.parquet(str(tmp_path / name / "benchmark.parquet"))
        result = corpus_pipeline.run(spark, str(tmp_path / name)).collect()
        assert len({row["doc_id"] for row in result}) == len(result) <= len(kept)
        assert all(row[column] == 777 for row in result for column in TAKEN)
