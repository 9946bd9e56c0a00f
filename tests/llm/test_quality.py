"""Tests for quality rules and cascade ordering."""

import pytest
from hypothesis import given
from hypothesis import strategies as st

from hemline.llm import queries, queries_sql
from hemline.llm.quality import RULES, Cascade, QualityRule, TextStats
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_matches_sql_rows,
    to_multiset,
    documents,
    make_edge_case_documents,
    get_physical_plan,
    generate_text,
    read_stored_rows,
)

# Synthetic low-quality texts, keyed by the rule that each one violates.
LOW_QUALITY_TEXTS = {
    "too_short": generate_text(1, 9),
    "repeated_passages": f"{generate_text(2, 30)} {generate_text(3, 40)} {generate_text(2, 30)}",
    "repeated_lines": "\n".join(
        f"{generate_text(line, 12)}\nmenu" for line in range(9)
    ),
    "symbols": generate_text(4).replace(" ", "# "),
    "word_length": " ".join(
        generate_text(word, 6).replace(" ", "") for word in range(20)
    ),
    "shouting": generate_text(5).upper(),
    "one_word_dominates": generate_text(6).replace(" ", " buy "),
    "few_letters": " ".join(
        f"{word} {number}00" for number, word in enumerate(generate_text(7).split())
    ),
}


@pytest.mark.parametrize("name", LOW_QUALITY_TEXTS)
def test_low_quality_text_fails_only_expected_rule(name):
    stats = TextStats(LOW_QUALITY_TEXTS[name].encode())
    assert [rule.name for rule in RULES if rule.rejects(stats)] == [name]


@given(st.lists(st.sampled_from("ab"), max_size=30))
def test_repeated_word_count_matches_brute_force(words):
    starts = range(len(words) - 4)
    duplicate_starts = [
        i
        for i in starts
        if any(i != j and words[i : i + 5] == words[j : j + 5] for j in starts)
    ]
    covered_positions = {
        start + offset for start in duplicate_starts for offset in range(5)
    }
    assert TextStats(" ".join(words).encode()).n_repeat_words == len(covered_positions)


def test_orders_rules_by_marginal_rejections_per_second():
    rules = [QualityRule(name, bool) for name in ("slow", "cheap", "twin", "idle")]
    outcomes = {
        (True, True, True, False): 10,
        (True, False, False, False): 30,
        (False,) * 4: 60,
    }
    steps = Cascade.ordered(rules, [20.0, 1.0, 2.0, 0.5], outcomes).steps
    assert [step.rule.name for step in steps] == ["cheap", "slow", "idle", "twin"]
    assert [step.rejection for step in steps] == pytest.approx([0.1, 1 / 3, 0, 0])


def test_cascade_short_circuits_on_first_rejection():
    stats = TextStats(b"too short")
    assert (
        Cascade.ordered(RULES, [0.0] * len(RULES), {}).first_rejection(stats)
        == "too_short"
    )
    assert "n_repeat_words" not in vars(stats)


def test_calibration_orders_rejecting_rule_first(spark):
    docs = documents(
        spark,
        [
            (n, generate_text(n).upper() if n % 2 else generate_text(n))
            for n in range(40)
        ],
    )
    first_step = Cascade.calibrate(docs).steps[0]
    assert (first_step.rule.name, first_step.rejection) == ("shouting", 0.5)


def test_evaluates_edge_case_rows_and_preserves_columns(spark):
    docs = make_edge_case_documents(spark)
    cascade = Cascade.calibrate(docs)
    valid_rows = EDGE_CASE_ROWS[5:10]
    assert to_multiset(cascade.judge(docs).select("doc_id", "kept")) == to_multiset(
        (r[0], r in valid_rows) for r in EDGE_CASE_ROWS
    )
    filtered_df = cascade.keep(docs)
    assert to_multiset(filtered_df) == to_multiset(
        row for row in docs.collect() if row[:2] in valid_rows
    )
    assert "Exchange" not in get_physical_plan(filtered_df)


def test_empty_input_returns_no_verdicts(spark):
    docs = documents(spark, [])
    assert Cascade.calibrate(docs).judge(docs, ["n_words"]).collect() == []


def test_counts_match_sql_and_verdicts_match_labels(spark, sample_dir):
    verdicts_df = queries.quality_verdicts(spark, sample_dir)
    assert_matches_sql_rows(verdicts_df, queries_sql.QUALITY_COUNTS, sample_dir)
    labels = {
        row["doc_id"]: row["quality"] for row in read_stored_rows(sample_dir, "labels")
    }
    rows = verdicts_df.collect()
    assert not any(row.kept and row.base_failed for row in rows)
    label_matches = [
        row.kept == labels[row.doc_id]
        for row in rows
        if row.doc_id in labels and not row.base_failed
    ]
    assert sum(label_matches) >= 0.99 * len(label_matches)
