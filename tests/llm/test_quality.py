import re
from collections import Counter

import pytest

from tabspark.llm import jobs, quality, statements
from tabspark.llm.quality import (
    Policy,
    Rule,
    apply_policy,
    rule_ablations,
    evaluate_rules,
)
from tabspark.plans.bounded import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    extract_words,
)
from tests.support import assert_matches_sql, assert_rows, load_table, to_pandas


def reference_quality_metrics(text):
    words = extract_words(text)
    lines = [line for line in (text or "").split("\n") if extract_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_computes_edge_case_metrics_and_preserves_columns_with_internal_names(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b",
        "a a a",
        "a a a a",
        "a b c x a b c\n \n \nq\nq\nq \n<#>",
        generate_text(30_000, 0),
        "one",
    ]
    rule_results_df = evaluate_rules(
        create_documents_df(
            spark,
            [(None, text, "kept", "replaced") for text in texts],
            "words string, n_words string",
        )
    )
    metrics_df = rule_results_df.where("failed_bits >= 0").select(
        "text", "words", *list(quality.MEASUREMENTS)[:5]
    )
    assert_rows(
        metrics_df, [(text, "kept", *reference_quality_metrics(text)) for text in texts]
    )
    assert rule_ablations(evaluate_rules(create_documents_df(spark, []))).isEmpty()


def test_rule_violations_set_expected_bits(spark):
    clean_text = generate_text(100, 1)
    cases = {
        clean_text: [],
        generate_text(49, 1): ["few_words"],
        f"{clean_text} {clean_text}": ["repeated_phrases"],
        clean_text.replace(" ", "# "): ["many_symbols", "some_symbols"],
        clean_text.upper(): ["shouting"],
        clean_text + "\nsame" * 3: ["repeated_lines"],
        " ".join(map(str, range(99))): ["few_letters", "short_words"],
    }
    rule_masks = {rule.name: 2**rule.bit for rule in quality.RULES}
    rule_results_df = evaluate_rules(
        create_documents_df(spark, enumerate(cases))
    ).select("text", "failed_bits")
    assert_rows(
        rule_results_df,
        [
            (text, sum(map(rule_masks.get, rule_names)))
            for text, rule_names in cases.items()
        ],
    )


def test_policies_and_ablations_use_bitmask_without_text(spark):
    rules = [Rule(bit, name, "false") for bit, name in ((0, "a"), (1, "b"), (62, "c"))]
    rule_results_df = create_local_df(
        spark,
        [(0, 1), (1, 10), (1, 20), (2, 5), (2 + 2**62, 7), (3 + 2**62, 9)],
        "failed_bits long, n_words long",
    )
    policy = Policy("trial", hard=("a",), soft=("b", "c"), max_soft=1)
    assert_rows(
        apply_policy(rule_results_df, policy, rules).where("kept"),
        [(0, 1, "trial", True), (2, 5, "trial", True)],
    )
    expected = [
        ("trial", "a", 2, 3, 2, 30),
        ("trial", "b", 2, 3, 1, 7),
        ("trial", "c", 2, 2, 1, 7),
    ]
    assert_rows(rule_ablations(rule_results_df, [policy], rules), expected)
    with pytest.raises(ValueError, match="bit of its own"):
        evaluate_rules(create_documents_df(spark, []), rules * 2)


def test_verdicts_match_sql_keep_high_quality_documents_and_avoid_python_udfs(
    spark, data_dir, capsys
):
    verdicts_df = jobs.quality_verdicts(spark, data_dir)
    verdicts_df.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)
    assert_matches_sql(verdicts_df, statements.TEXT_MEASUREMENTS_SQL, data_dir)
    retention_rates = (
        to_pandas(verdicts_df)
        .merge(load_table(data_dir, "labels"))
        .query("~base_failed")
        .groupby("quality")
        .kept.mean()
    )
    assert retention_rates[1] > 0.99 and retention_rates[0] < 0.15
