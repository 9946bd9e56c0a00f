"""URL filtering with hand-written site rules, falling back to association rules mined from labelled data."""

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth, PrefixSpan
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_distinct,
    array_join,
    array_max,
    array_remove,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    element_at,
    explode,
    explode_outer,
    flatten,
    forall,
    format_string,
    get,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    substring_index,
    transform,
    when,
)

from hemline.functions.literals import constant
from hemline.llm.corpus import lower_ascii
from hemline.operators.lookup import Lookup
from hemline.workspace import materialize

ALLOW, BLOCK = "allow", "block"

# FP-growth enumerates every subset of a frequent basket. Baskets longer than this are instead mined with
# the pattern length capped at the maximum rule length, which finds the same rules.
BASKET_TOKENS = 12

_RANKING_COLUMNS = ("confidence", "support", "verdict", "tokens")
_TOKEN_PATTERN = r"[\p{L}\p{N}]+"
_URL_PARTS_PATTERN = r"(?s)://([^/?#]*)([^?#]*)(.*)"


class SiteRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, limited to paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``; empty if absent."""
    return lower_ascii(_url_part(url, 1))


def url_path(url: Column) -> Column:
    """Extract the path after the host, up to ``?`` or ``#``; empty if the URL is null or lacks ``://``."""
    return _url_part(url, 2)


def _url_part(url: Column, group_index: int) -> Column:
    return regexp_extract(
        coalesce(url.cast("string"), lit("")), _URL_PARTS_PATTERN, group_index
    )


def url_tokens(url: Column) -> Column:
    """Return a URL's distinct tokens in order, each prefixed with ``host:``, ``path:`` or ``query:``."""

    def tokenize_part(prefix: str, group_index: int) -> Column:
        words = regexp_extract_all(
            lower_ascii(_url_part(url, group_index)), lit(_TOKEN_PATTERN), 0
        )
        return transform(words, lambda word: concat(lit(prefix), word))

    return array_distinct(
        concat(
            tokenize_part("host:", 1),
            tokenize_part("path:", 2),
            tokenize_part("query:", 3),
        )
    )


@dataclass(frozen=True)
class MinedRules:
    """A ``table`` of rules: ``tokens`` (rarest first), ``verdict``, ``support`` (row count) and ``confidence``."""

    table: DataFrame

    @classmethod
    def mine(
        cls,
        labelled_df: DataFrame,
        min_support: float = 0.002,
        min_rows: int = 20,
        min_confidence: float = 0.8,
        max_rule_tokens: int = 3,
    ) -> "MinedRules":
        """Mine rules from all rows of ``labelled_df`` (``url``, boolean ``blocked``), ignoring null labels.

        FP-growth generates a candidate for every token set that frequently co-occurs with a verdict,
        regardless of token positions. Support and confidence are then computed over all URLs. A rule's
        support must reach both the ``min_support`` fraction and ``min_rows``. A rule is pruned if a subset
        of its tokens gives the same verdict with at least the same confidence.
        """
        verdict = when(labelled_df["blocked"], BLOCK).otherwise(ALLOW)
        examples_df = labelled_df.filter(labelled_df["blocked"].isNotNull())
        examples_df = examples_df.select(
            url_tokens(labelled_df["url"]).alias("held"), verdict.alias("label")
        )
        examples_df = examples_df.repartition(_n_tasks(examples_df))
        examples_df = materialize(
            examples_df.withColumn("row", monotonically_increasing_id())
        )
        min_count = math.ceil(max(min_support * examples_df.count(), min_rows, 1))

        candidates_df = _generate_candidate_rules(
            examples_df, min_count, max_rule_tokens
        )
        n_correct = count_if(col("label") == col("rule.verdict"))
        stats_df = (
            _probe_rule_index(examples_df, candidates_df)
            .select("label", explode("rules").alias("rule"))
            .groupBy("rule.tokens", "rule.verdict")
            .agg(
                n_correct.alias("support"), (n_correct / count("*")).alias("confidence")
            )
        )
        rules_df = materialize(
            stats_df.filter(
                (col("support") >= min_count) & (col("confidence") >= min_confidence)
            )
        )
        return cls(materialize(_prune_redundant_rules(rules_df)))


def classify_urls(
    pages_df: DataFrame, site_rules: Sequence[SiteRule], mined_rules: MinedRules
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``mined_rule`` for each input row.

    The longest matching site rule takes precedence and is reported in ``rule``. Otherwise, the
    highest-confidence mined rule whose tokens all occur in the URL applies and is reported in
    ``mined_rule``. Ties are broken by higher support, then in favour of ``block``. URLs that match no
    rule, such as null or malformed ones, are allowed. Only ``page_id`` and ``url`` are read, and long
    URLs are not truncated. Duplicate rows and null ids are preserved, and empty input gives empty output.
    """
    urls_df = pages_df.select("page_id", pages_df["url"].cast("string"))
    sort_keys = transform(
        "rules",
        lambda rule: struct(*(rule[name].alias(name) for name in _RANKING_COLUMNS)),
    )
    matched_df = (
        _probe_rule_index(
            urls_df.withColumn("held", url_tokens(col("url"))), mined_rules.table
        )
        .groupBy(*urls_df.columns)
        .agg(
            F.max(array_max(sort_keys)).alias("mined"),
            count_if("is_first").alias("count"),
        )
        .withColumns({"host": url_host(col("url")), "path": url_path(col("url"))})
        .withColumn("site", _best_site_rule(col("host"), col("path"), site_rules))
        .withColumn("copy", explode(sequence(lit(1), "count")))
    )
    return matched_df.select(
        "page_id",
        "host",
        "path",
        concat("site.host", "site.path").alias("rule"),
        coalesce("site.verdict", "mined.verdict", lit(ALLOW)).alias("verdict"),
        when(col("site").isNull(), array_join("mined.tokens", " ")).alias("mined_rule"),
    )


def _n_tasks(urls_df: DataFrame) -> int:
    """Return a fixed partition count. URLs are short but costly to match, so avoid coalescing by size."""
    return int(urls_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _best_site_rule(host: Column, path: Column, rules: Sequence[SiteRule]) -> Column:
    """Return the longest matching rule, breaking ties by longer host, then in favour of ``block``."""
    ranked = sorted(
        rules,
        key=lambda rule: (len(rule.host + rule.path), len(rule.host), rule.verdict),
        reverse=True,
    )
    rule_array = constant(
        [rule._asdict() for rule in ranked],
        "array<struct<verdict:string,host:string,path:string>>",
    )

    def matches(rule: Column) -> Column:
        dot = lit(".")
        return concat(dot, host).endswith(concat(dot, rule["host"])) & path.startswith(
            rule["path"]
        )

    return get(F.filter(rule_array, matches), 0)


def _generate_candidate_rules(
    examples_df: DataFrame, min_count: int, max_rule_tokens: int
) -> DataFrame:
    """Return ``tokens`` (rarest first) and ``verdict`` for every rule whose support could reach ``min_count``."""
    occurrences_df = examples_df.select("row", "label", explode("held").alias("token"))
    counts_df = occurrences_df.groupBy("token").agg(
        count("*").alias("count"), collect_set("label").alias("labels")
    )
    frequent = Lookup.of(counts_df.filter(col("count") >= min_count), "token")
    # Prefix the zero-padded count so that items sort by ascending frequency and before the verdicts.
    item = format_string("%019d %s", "count", "token")
    # A token seen with only one label is already a rule with confidence 1, so no combination can improve on it.
    pure_df = frequent.table.filter(size("labels") == 1).select(
        array_append("labels", item).alias("items")
    )
    baskets_df = materialize(
        frequent.attach(occurrences_df, spread_by=col("row"))
        .filter(size("labels") > 1)
        .groupBy("row", "label")
        .agg(collect_list(item).alias("basket"))
    )
    items = sort_array("items")
    tokens = transform(
        F.slice(items, 1, size(items) - 1),
        lambda entry: substring_index(entry, " ", -1),
    )
    itemsets_df = reduce(
        DataFrame.union,
        _frequent_itemsets(baskets_df, min_count, max_rule_tokens),
        pure_df,
    )
    candidates_df = itemsets_df.select(
        tokens.alias("tokens"), element_at(items, -1).alias("verdict")
    )
    is_rule = col("verdict").isin(ALLOW, BLOCK) & size("tokens").between(
        1, max_rule_tokens
    )
    return candidates_df.filter(is_rule).distinct()


def _frequent_itemsets(
    baskets_df: DataFrame, min_count: int, max_rule_tokens: int
) -> Iterator[DataFrame]:
    """Yield ``items`` DataFrames that together cover every rule (tokens and label) reaching ``min_count`` baskets.

    Short and long baskets are mined separately, with support thresholds that sum to ``min_count + 1``.
    An itemset below both thresholds cannot be frequent overall (Savasere et al., 1995).
    """
    is_long = size("basket") > BASKET_TOKENS
    counts = Counter(
        {
            (long, label): n
            for long, label, n in baskets_df.groupBy(is_long, "label").count().collect()
        }
    )
    min_count_long = (
        min(min_count // 2, max(counts[True, ALLOW], counts[True, BLOCK])) + 1
    )
    min_count_short = min_count + 1 - min_count_long
    if (n_short := counts[False, ALLOW] + counts[False, BLOCK]) >= min_count_short:
        short_df = baskets_df.filter(~is_long).select(
            array_append("basket", col("label")).alias("items")
        )
        yield FPGrowth(minSupport=(min_count_short - 0.5) / n_short).fit(
            short_df
        ).freqItemsets.select("items")
    for label in (ALLOW, BLOCK):
        if (n_long := counts[True, label]) >= min_count_long:
            # On single-basket sequences, PrefixSpan mines frequent itemsets with a cap on the pattern length.
            miner = PrefixSpan(
                minSupport=(min_count_long - 0.5) / n_long,
                maxPatternLength=max_rule_tokens,
            )
            long_df = baskets_df.filter(is_long & (col("label") == label)).select(
                array("basket").alias("sequence")
            )
            patterns_df = miner.findFrequentSequentialPatterns(long_df)
            yield patterns_df.select(
                array_append(flatten("sequence"), label).alias("items")
            )


def _probe_rule_index(urls_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Return one row per URL token in ``held`` that has postings, with the matching ``rules`` from those postings.

    Every URL also gets one row flagged ``is_first``. Each rule is indexed only under its rarest token,
    so each match is found once and very common tokens have almost no postings.
    """
    postings_df = rules_df.groupBy(col("tokens")[0].alias("token")).agg(
        collect_list(struct("*")).alias("rules")
    )
    tokens_df = urls_df.withColumn("token", explode_outer("held"))
    tokens_df = tokens_df.withColumn(
        "is_first", col("token").eqNullSafe(get("held", 0))
    )
    joined_df = Lookup.of(postings_df, "token").attach(
        tokens_df, spread_by=struct(*urls_df.columns)
    )

    def matches(rule: Column) -> Column:
        return forall(rule["tokens"], lambda token: array_contains("held", token))

    return joined_df.filter(col("is_first") | col("rules").isNotNull()).withColumn(
        "rules", F.filter("rules", matches)
    )


def _prune_redundant_rules(rules_df: DataFrame) -> DataFrame:
    """Drop rules whose confidence is no higher than that of the same rule with one token removed."""
    token_subset = explode(
        transform("tokens", lambda token: array_remove("tokens", token))
    )
    parents_df = rules_df.select(
        col("tokens").alias("shorter"), "verdict", col("confidence").alias("to_beat")
    )
    pairs_df = rules_df.withColumn("shorter", token_subset).join(
        parents_df, ["shorter", "verdict"]
    )
    return rules_df.join(
        pairs_df.filter(col("confidence") <= col("to_beat")),
        ["tokens", "verdict"],
        "left_anti",
    )
