"""Quality rules as a ledger of measurements and failure bits.

Every rule is evaluated once per text. The ledger keeps the measurements and one bit per failed rule, so a policy (a
named set of rules) is applied later with one bitwise comparison, and the effect of leaving a rule out is counted from
the bits without reading any text again. Everything is a column expression.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WORD = r"[^\x20\x09-\x0D]"
_WINDOW = 5

#: Rule -> test over the measurements that a failing text meets. A rule's bit is its place in this table.
RULES: dict[str, Callable[[Column], Column]] = {
    "few_words": lambda m: m["n_words"] < 10,
    "repeated_windows": lambda m: 100 * m["n_repeat_words"] > 20 * m["n_words"],
    "symbols": lambda m: 10 * m["n_symbols"] > 3 * m["n_words"],
    "repeated_lines": lambda m: (m["n_lines"] >= 4) & (2 * m["n_dup_lines"] > m["n_lines"]),
    "short_words": lambda m: m["word_chars"] < 2 * m["n_words"],
}

#: The rules whose failure rejects a text whatever the policy.
BASE_RULES = ("few_words", "repeated_windows")

#: Policy version -> rules that reject. Add versions; never change a published one.
POLICIES: dict[str, tuple[str, ...]] = {
    "base": BASE_RULES,
    "2024-1": (*BASE_RULES, "symbols", "repeated_lines", "short_words"),
}
CURRENT_POLICY = "2024-1"


def rule_mask(rules: tuple[str, ...]) -> int:
    """The bits of the given rules."""
    return sum(1 << place for place, name in enumerate(RULES) if name in rules)


def _bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it (also inside lambdas)."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column) -> Column:
    """Words inside 5-word windows that occur at least twice in the text."""

    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeated = lambda p: F.filter(p, lambda e, k: (F.get(p, k - 1)["h"] == e["h"]) | (F.get(p, k + 1)["h"] == e["h"]))
        places = _bound(placed, lambda p: F.sort_array(F.transform(repeated(p), lambda e: e["i"])))
        start = F.struct(F.lit(0).alias("total"), F.lit(0).alias("end"))
        add = lambda a, i: F.struct((a["total"] + _WINDOW - F.greatest(a["end"] - i, F.lit(0))).alias("total"), (i + _WINDOW).alias("end"))
        return F.aggregate(places, start, add)["total"]

    window = lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(_WINDOW)])
    hashes = F.transform(F.sequence(F.lit(0), F.size(words) - _WINDOW), window)
    counted = _bound(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h)))
    return F.when(F.size(words) < _WINDOW, 0).otherwise(counted)


def ledger_entry(text: Column) -> Column:
    """Struct of a text's measurements and ``failure_bits``. A null text counts as empty."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(_WORD))
    measure = lambda words, lines: F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.aggregate(words, F.lit(0).cast("long"), lambda total, word: total + F.length(word)).alias("word_chars"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.size(lines).cast("long").alias("n_lines"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        _repeated_words(words).cast("long").alias("n_repeat_words"),
    )
    names = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")
    judge = lambda m: F.struct(
        *[m[name].alias(name) for name in names],
        sum((F.when(fails(m), 1 << place).otherwise(0) for place, fails in enumerate(RULES.values())), F.lit(0)).cast("long").alias("failure_bits"),
    )
    measured = _bound(F.regexp_extract_all(text, F.lit(f"{_WORD}+"), 0), lambda words: _bound(lines, lambda own: measure(words, own)))
    return _bound(measured, judge)


def quality_ledger(documents: DataFrame) -> DataFrame:
    """One row per row of ``documents`` (doc_id, text; other columns are ignored): measurements and failure bits.

    Null, empty and blank texts have no words and fail ``few_words``. Repeated rows are measured each.
    """
    entry = documents.select("doc_id", ledger_entry(F.col("text")).alias("entry"))
    return entry.select("doc_id", "entry.*")


def passes(failure_bits: Column, policy: str = CURRENT_POLICY) -> Column:
    """True where no rule of the policy failed."""
    return failure_bits.bitwiseAND(F.lit(rule_mask(POLICIES[policy]))) == 0


def good_documents(documents: DataFrame, policy: str = CURRENT_POLICY) -> DataFrame:
    """The documents that pass the policy, with all their columns."""
    return documents.where(passes(ledger_entry(documents["text"])["failure_bits"], policy))


def ablation(ledger: DataFrame, policy: str = CURRENT_POLICY) -> DataFrame:
    """Per rule of the policy: documents that fail it, and documents that only this rule rejects.

    The ledger is first counted by its distinct bit patterns, at most two to the number of rules.
    """
    mask = rule_mask(POLICIES[policy])
    patterns = ledger.groupBy(F.col("failure_bits").bitwiseAND(F.lit(mask)).alias("bits")).agg(F.count("*").alias("n"))
    rules = F.explode(F.array(*[F.struct(F.lit(name).alias("rule"), F.lit(rule_mask((name,))).cast("long").alias("bit")) for name in POLICIES[policy]]))
    return (
        patterns.select("bits", "n", rules.alias("r"))
        .groupBy(F.col("r.rule").alias("rule"))
        .agg(
            F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("n")).otherwise(0)).alias("failed"),
            F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("rejected_by_this_rule_alone"),
        )
    )
