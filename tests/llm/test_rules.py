import re
from collections import Counter

from tests.comparing import assert_matches_sql, assert_same_rows, collect_tuples
from tests.llm.texts import (
    make_documents_df,
    make_edge_case_rows,
    get_executed_plan,
    prose,
)
from tillhouse.llm import queries
from tillhouse.llm.expected_sql import QUALITY_RULE_RESULTS
from tillhouse.llm.rules import Threshold, apply_quality_rules


def reference_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_quality_rules_query_matches_sql(spark, sample_dir):
    assert_matches_sql(
        queries.quality_rules(spark, sample_dir), QUALITY_RULE_RESULTS, sample_dir
    )


def test_edge_cases_match_sql_and_python_references(spark, tmp_path):
    make_documents_df(spark, make_edge_case_rows(), ["kept", "N_WORDS"]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    result_df = queries.quality_rules(spark, str(tmp_path))
    assert_matches_sql(result_df, QUALITY_RULE_RESULTS, str(tmp_path))
    expected = [
        (doc_id, *reference_counts(text or ""))
        for doc_id, text in make_edge_case_rows()
    ]
    assert_same_rows(collect_tuples(result_df, *result_df.columns[:6]), expected)


def test_each_rule_flags_its_violation(spark):
    # Each invalid text deliberately violates exactly one rule.
    words = prose(1, 200).split()
    lines = [" ".join(words[start : start + 10]) for start in range(0, 200, 10)]
    invalid_text_by_rule = {
        "too_short": " ".join(words[:49]),
        "repetitive": " ".join(words[:40] * 3),
        "odd_word_length": " ".join(
            word * 5 if len(word) > 3 else word for word in words
        ),
        "many_symbols": " ".join(
            f"{word}##" if len(word) > 3 else word for word in words
        ),
        "shouting": " ".join(words).upper(),
        "many_digits": " ".join(
            f"{word} {1000 + index}" for index, word in enumerate(words)
        ),
        "few_stop_words": " ".join(word for word in words if len(word) > 3),
        "repeated_lines": "\n".join(f"{line}\nmenu\nmenu" for line in lines),
        "only_bullets": "\n".join(f"- {line}" for line in lines),
        "cut_off_lines": "\n".join(f"{line}..." for line in lines),
    }
    result_df = apply_quality_rules(
        make_documents_df(
            spark,
            list(enumerate([*invalid_text_by_rule.values(), " ".join(words[:50])])),
        )
    )
    expected = [*(([rule], False) for rule in invalid_text_by_rule), ([], True)]
    assert [
        row[1:] for row in collect_tuples(result_df, "doc_id", "broken_rules", "kept")
    ] == expected


def test_thresholds_are_configurable(spark):
    documents_df = make_documents_df(spark, [(1, "a b"), (2, "a b c"), (3, "a b c d")])
    thresholds = [Threshold("size", "n_words", least=3, most=3)]
    assert collect_tuples(
        apply_quality_rules(documents_df, thresholds).filter("kept"), "doc_id"
    ) == [(2,)]
    assert apply_quality_rules(documents_df, []).filter("kept").count() == 3
    assert apply_quality_rules(make_documents_df(spark, [])).count() == 0


def test_filter_runs_in_single_pass_without_python_udfs_or_shuffle(spark, sample_dir):
    plan = get_executed_plan(queries.quality_rules(spark, sample_dir).filter("kept"))
    assert not re.search("Python|Arrow|Exchange", plan)
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in plan
    assert sum("split(" in line for line in plan.splitlines()) == 1
