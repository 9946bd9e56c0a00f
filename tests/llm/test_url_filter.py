"""Tests for URL filtering with site rules and mined rules. All URLs are synthetic."""

import random
from itertools import combinations

import pytest
from pyspark.sql.functions import col

from hemline.llm import queries, queries_sql
from hemline.llm.url_filter import MinedRules, classify_urls, url_tokens
from hemline.operators import lookup
from hemline.sources.tables import create_small_df
from tests.llm.support import (
    assert_matches_sql_rows,
    to_multiset,
    with_conflicting_columns,
)


def pages(spark, rows):
    return create_small_df(spark, rows, "page_id long, url string")


def make_labelled_df(spark, rows):
    return create_small_df(spark, rows, "url string, blocked boolean")


@pytest.fixture(scope="module")
def examples(spark):
    """Return URLs labelled as blocked only for a 'free' host with a 'bets' path, plus 5% label noise."""
    rng, rows = random.Random(5), []
    for i in range(1_200):
        host = rng.choice(["free", "shop", "wiki"])
        topic = rng.choice(["bets", "news", "maps"])
        is_blocked = (host, topic) == ("free", "bets")
        rows.append(
            (
                f"https://{host}.example.org/{topic}/{i}",
                is_blocked != (rng.random() < 0.05),
            )
        )
    return make_labelled_df(
        spark, [*rows, (None, True), ("no scheme", False), (rows[0][0], None)]
    )


@pytest.fixture(scope="module")
def mined(examples):
    return MinedRules.mine(with_conflicting_columns(examples))


def mine_rules_brute_force(examples):
    labels_by_itemset = {}
    for tokens, blocked in (
        examples.dropna(subset="blocked")
        .select(url_tokens(col("url")), "blocked")
        .collect()
    ):
        for size in (1, 2, 3):
            for itemset in combinations(tokens, size):
                labels_by_itemset.setdefault(frozenset(itemset), []).append(
                    "block" if blocked else "allow"
                )
    strong_rules = {
        (tokens, verdict): (labels.count(verdict), labels.count(verdict) / len(labels))
        for tokens, labels in labels_by_itemset.items()
        for verdict in ("allow", "block")
        if labels.count(verdict) >= 20 and labels.count(verdict) / len(labels) >= 0.8
    }
    return {
        (tokens, verdict): metrics
        for (tokens, verdict), metrics in strong_rules.items()
        if all(
            metrics[1] > strong_rules.get((tokens - {token}, verdict), (0, 0))[1]
            for token in tokens
        )
    }


def collect_rules(mined_rules):
    return {
        (frozenset(rule.tokens), rule.verdict): (rule.support, rule.confidence)
        for rule in mined_rules.table.collect()
    }


def test_mined_rules_match_brute_force(examples, mined):
    expected = mine_rules_brute_force(examples)
    assert collect_rules(mined) == expected
    assert [set(tokens) for tokens, verdict in expected if verdict == "block"] == [
        {"host:free", "path:bets"}
    ]


def test_mines_rules_from_distant_tokens_for_any_mix_of_url_lengths(spark):
    padding = "".join(f"/step{i}" for i in range(16))
    long_url_counts = {"alpha": 20, "beta": 11, "gamma": 10, "delta": 0}
    rows = [
        (
            f"http://{host}.example{padding * (i < long_url_counts[host])}/{topic}",
            host == topic,
        )
        for host in long_url_counts
        for topic in long_url_counts
        for i in range(20)
    ]
    rules = collect_rules(MinedRules.mine(make_labelled_df(spark, rows)))
    assert rules == mine_rules_brute_force(make_labelled_df(spark, rows))
    assert all(
        rules[frozenset({f"host:{name}", f"path:{name}"}), "block"] == (20, 1.0)
        for name in long_url_counts
    )


@pytest.mark.parametrize("broadcast_bytes", [lookup.BROADCAST_BYTES, 0])
def test_site_rules_take_precedence_and_edge_case_rows_are_classified(
    spark, mined, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", broadcast_bytes)
    long_path = (
        "".join(f"/p{i}" for i in range(30_000 if broadcast_bytes else 300)) + "/bets"
    )
    cases = [
        ("http://FREE.other.org/Bets?x", "free.other.org", "/Bets", None, "block"),
        (f"http://free.org{long_path}", "free.org", long_path, None, "block"),
        ("http://bets.org/free", "bets.org", "/free", None, "allow"),
        ("http://free.example.com/bets", "free.example.com", "/bets", "com/", "allow"),
        (
            "http://a.example.com/en/1#x",
            "a.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        (
            "http://m.www.example.com/en/",
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("http://myexample.com/en/", "myexample.com", "/en/", "com/", "allow"),
        ("http://net/fr/\nx://y", "net", "/fr/\nx://y", "net/fr/", "block"),
        ("http://É.com?/en/", "É.com", "", None, "allow"),
        ("example.net/es/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    rows = [(page_id, *case) for case in cases for page_id in (1, 1, None)]
    classified_df = classify_urls(
        with_conflicting_columns(pages(spark, [row[:2] for row in rows])),
        queries.SITE_RULES,
        mined,
    )
    assert to_multiset(classified_df.drop("mined_rule")) == to_multiset(
        (row[0], *row[2:]) for row in rows
    )


def test_frequent_long_url_does_not_cause_combinatorial_explosion(spark):
    url = "http://spam.example" + "".join(f"/part{i}" for i in range(40))
    rules = MinedRules.mine(make_labelled_df(spark, [(url, True)] * 25)).table.collect()
    assert sorted(len(rule.tokens) for rule in rules) == [1] * 42
    assert {(rule.support, rule.confidence) for rule in rules} == {(25, 1.0)}


def test_handles_empty_inputs(spark):
    empty_rules = MinedRules.mine(make_labelled_df(spark, []))
    assert classify_urls(pages(spark, []), [], empty_rules).collect() == []
    assert classify_urls(pages(spark, [(1, "a://b/c")]), [], empty_rules).collect() == [
        (1, "b", "/c", None, "allow", None)
    ]


def test_url_verdicts_query_matches_sql(spark, sample_dir):
    assert_matches_sql_rows(
        queries.url_verdicts(spark, sample_dir),
        queries_sql.SITE_RULE_MATCHES,
        sample_dir,
    )
