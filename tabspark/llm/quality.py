"""Document quality rules in pure Spark SQL, with failures recorded in a bitmask.

``evaluate_rules`` scans each text once and records its metrics and one failure bit per rule. Policies and
ablations are bitwise operations on that mask, so stored results can be re-evaluated without the texts.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_zip,
    bit_count,
    col,
    count,
    expr,
    greatest,
    inline,
    length,
    lit,
    sequence,
    size,
    sort_array,
    struct,
)

from tabspark.llm.texts import sanitize_text


@dataclass(frozen=True)
class Rule:
    """A SQL predicate on the metrics that is true when a document fails. Its bit (0 to 62) must never be reused."""

    bit: int
    name: str
    fails_if: str


@dataclass(frozen=True)
class Policy:
    """Keeps a document that fails none of the ``hard`` rules and at most ``max_soft`` of the ``soft`` ones."""

    version: str
    hard: tuple[str, ...]
    soft: tuple[str, ...] = ()
    max_soft: int = 0


RULES = (
    Rule(0, "few_words", "n_words < 50"),
    Rule(1, "repeated_phrases", "100 * n_repeat_words > 50 * n_words"),
    Rule(2, "many_symbols", "100 * n_symbols > 25 * n_words"),
    Rule(3, "few_letters", "100 * n_letters < 50 * word_chars"),
    Rule(4, "shouting", "100 * n_capitals > 50 * n_letters"),
    Rule(5, "repeated_lines", "100 * n_dup_lines > 30 * n_lines"),
    Rule(6, "some_symbols", "100 * n_symbols > 10 * n_words"),
    Rule(7, "short_words", "word_chars < 3 * n_words"),
    Rule(8, "long_words", "word_chars > 10 * n_words"),
)
BASE = Policy("v1", hard=("few_words", "repeated_phrases"))
STANDARD = Policy(
    "v2",
    hard=(*BASE.hard, "many_symbols", "few_letters", "shouting"),
    soft=("repeated_lines", "some_symbols", "short_words", "long_words"),
    max_soft=1,
)
STRICT = Policy("v3", hard=(*STANDARD.hard, *STANDARD.soft))

# True if a trigram equals a neighbor in sort order. Compare the last word first, as it is most likely to differ.
_REPEATED_PHRASE_SQL = " OR ".join(
    " AND ".join(
        f"phrase.{word} = get(phrases, at + {offset}).{word}"
        for word in ("third", "second", "first")
    )
    for offset in (-1, 1)
)
# In Java regexes \s matches ASCII whitespace, which is the word delimiter.
MEASUREMENTS = {
    "n_words": "size(words)",
    "word_chars": "word_chars",
    "n_symbols": "regexp_count(text, '[#*$%&|<>]')",
    "n_dup_lines": "size(lines) - size(array_distinct(lines))",
    "n_repeat_words": "size(array_distinct(flatten(transform(repeats, at -> array(at, at + 1, at + 2)))))",
    "n_lines": "size(lines)",
    "n_letters": r"word_chars - regexp_count(text, r'[^\p{L}\s\p{M}]')",
    "n_capitals": r"regexp_count(text, r'\p{Lu}')",
}


def evaluate_rules(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add the ``MEASUREMENTS`` columns for the full ``text``, and ``failed_bits`` with one bit set per failed rule.

    ``n_lines`` counts non-blank lines, ``n_dup_lines`` counts those that duplicate an earlier line, and
    ``n_repeat_words`` counts words covered by repeated trigrams. All metrics are 0 for null or empty
    text. Rows are evaluated independently without a shuffle, in O(n log n) time for n words.
    """
    if len({rule.bit for rule in rules}.intersection(range(63))) < len(rules):
        raise ValueError("Every rule needs a bit of its own, from 0 to 62")
    df = _stored(
        docs.select(struct("*").alias("row"), sanitize_text().alias("text")),
        text=col("text"),
    )
    df = _stored(
        df,
        words=expr(r"array_remove(split(text, r'\s'), '')"),
        lines=expr(r"filter(split(text, '\n'), line -> line RLIKE r'\S')"),
    )
    df = _stored(
        df,
        phrases=_sorted_trigrams(col("words")),
        word_chars=length(array_join("words", "")),
    )
    df = df.withColumn(
        "repeats",
        expr(f"filter(phrases, (phrase, at) -> {_REPEATED_PHRASE_SQL}).start"),
    )
    df = _stored(
        df, **{name: expr(sql).cast("long") for name, sql in MEASUREMENTS.items()}
    )
    failed_bits_sql = " | ".join(
        ["0L", *[f"if({rule.fails_if}, {2**rule.bit}L, 0L)" for rule in rules]]
    )
    passthrough_cols = [
        name
        for name in docs.columns
        if name.lower() not in (*MEASUREMENTS, "failed_bits")
    ]
    return df.select(
        *[col("row")[name].alias(name) for name in passthrough_cols],
        *MEASUREMENTS,
        expr(failed_bits_sql).alias("failed_bits"),
    )


def apply_policy(
    rule_results: DataFrame, policy: Policy = STANDARD, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Add the ``policy`` version and the ``kept`` flag, using only ``failed_bits``."""
    return rule_results.withColumns(
        {
            "policy": lit(policy.version),
            "kept": passes_policy(policy, col("failed_bits"), rules),
        }
    )


def passes_policy(
    policy: Policy, failed_bits: Column, rules: Sequence[Rule] = RULES
) -> Column:
    """Return a boolean column indicating whether a document with these failures passes the policy."""
    masks = {rule.name: 2**rule.bit for rule in rules}
    hard_failures, soft_failures = (
        failed_bits.bitwiseAND(sum(masks[name] for name in names))
        for names in (policy.hard, policy.soft)
    )
    return (hard_failures == 0) & (bit_count(soft_failures) <= policy.max_soft)


def rule_ablations(
    rule_results: DataFrame,
    policies: Sequence[Policy] = (BASE, STANDARD, STRICT),
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """For each rule of each policy, count failing documents and the documents and words recovered by removing it.

    The input is first aggregated to one row per failure bitmask. Empty input gives empty output.
    """
    counts_by_mask = rule_results.groupBy("failed_bits").agg(
        count("*").alias("n_docs"), F.sum("n_words").alias("n_words")
    )
    failed_bits = col("failed_bits")
    ablations = [
        struct(
            lit(policy.version).alias("policy"),
            lit(rule.name).alias("rule"),
            (failed_bits.bitwiseAND(2**rule.bit) != 0).alias("fails"),
            passes_policy(policy, failed_bits, rules).alias("kept"),
            passes_policy(
                policy, failed_bits.bitwiseAND(~(2**rule.bit)), rules
            ).alias("kept_without"),
        )
        for policy in policies
        for rule in rules
        if rule.name in (*policy.hard, *policy.soft)
    ]
    outcomes = counts_by_mask.select("n_docs", "n_words", inline(array(*ablations)))
    return outcomes.groupBy("policy", "rule").agg(
        expr("sum(if(kept, n_docs, 0)) AS n_kept"),
        expr("sum(if(fails, n_docs, 0)) AS n_failed"),
        expr("sum(if(kept_without AND NOT kept, n_docs, 0)) AS n_regained"),
        expr("sum(if(kept_without AND NOT kept, n_words, 0)) AS words_regained"),
    )


def _sorted_trigrams(words: Column) -> Column:
    """Return all word trigrams with their start indices, sorted so that duplicates are adjacent."""
    n_trigrams = greatest(size(words) - 2, lit(0))
    shifted = [
        F.slice(words, start, n_trigrams).alias(name)
        for start, name in enumerate(("first", "second", "third"), 1)
    ]
    starts = F.slice(sequence(lit(0), n_trigrams), 1, n_trigrams).alias("start")
    return sort_array(arrays_zip(*shifted, starts))


def _stored(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are computed exactly once per row.

    Spark inlines a projected expression into every filter that references it, including inside lambdas,
    where it would be evaluated once per word. Generator outputs are not inlined.
    """
    fields = struct(*[column.alias(name) for name, column in columns.items()])
    return df.select(
        *[name for name in df.columns if name not in columns], inline(array(fields))
    )
