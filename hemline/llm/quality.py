"""Heuristic quality rules, run as a cascade that short-circuits on the first rejection.

Each rule's cost and rejection rate are profiled on a sample. Rules with the most rejections per second
run first, so low-quality text rarely reaches the expensive ones. Rule order never affects which
documents are kept.
"""

import re
import time
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col

from hemline.llm.workers import apply_text_udf

REPEAT_WINDOW = 5
SYMBOLS = b"#*$%&|<>"

_WHITE_SPACE = b" \t\n\v\f\r"
_LETTER = re.compile(r"[^\W\d_]")


class TextStats:
    """Lazily computed statistics for a single text.

    Words are split on ASCII whitespace and lines on line feeds.
    """

    def __init__(self, utf8: bytes):
        self.utf8 = utf8
        self.words = utf8.split()
        self.n_words = len(self.words)

    @cached_property
    def word_chars(self) -> int:
        """Total number of code points in all words."""
        return len(self.utf8.translate(None, _WHITE_SPACE).decode())

    @cached_property
    def n_symbols(self) -> int:
        """Number of characters typical of markup and tables rather than prose."""
        return len(self.utf8) - len(self.utf8.translate(None, SYMBOLS))

    @cached_property
    def lines(self) -> list[bytes]:
        """The non-blank lines."""
        return [line for line in self.utf8.split(b"\n") if line.strip()]

    @cached_property
    def n_dup_lines(self) -> int:
        """Number of non-blank lines that duplicate an earlier line."""
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Number of words covered by a 5-gram that occurs more than once."""
        ngrams = list(zip(*(self.words[shift:] for shift in range(REPEAT_WINDOW))))
        first_seen: dict[tuple, int] = {}
        first_indices = list(map(first_seen.setdefault, ngrams, range(len(ngrams))))
        if len(first_seen) == len(ngrams):
            return 0
        first_indices = np.array(first_indices)
        starts = np.flatnonzero(np.bincount(first_indices)[first_indices] > 1)
        return REPEAT_WINDOW + int(np.minimum(np.diff(starts), REPEAT_WINDOW).sum())

    @cached_property
    def n_capital_words(self) -> int:
        """Number of all-caps words: at least one of A-Z and none of a-z."""
        return sum(map(bytes.isupper, self.words))

    @cached_property
    def word_counts(self) -> Counter:
        """Frequency of each word."""
        return Counter(self.words)

    @cached_property
    def n_top_word(self) -> int:
        """Frequency of the most common word."""
        return max(self.word_counts.values(), default=0)

    @cached_property
    def n_letterless_words(self) -> int:
        """Number of words that contain no Unicode letter."""
        return sum(
            count
            for word, count in self.word_counts.items()
            if not word[:1].isalpha() and not _LETTER.search(word.decode())
        )


class QualityRule(NamedTuple):
    """A named predicate that returns true if a text should be rejected."""

    name: str
    rejects: Callable[[TextStats], bool]


MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

# Ratio thresholds also have a minimum count where a short, clean text could exceed the ratio by chance.
RULES = (
    QualityRule("too_short", lambda stats: stats.n_words < MIN_WORDS),
    QualityRule(
        "repeated_passages",
        lambda stats: 100 * stats.n_repeat_words > MAX_REPEAT_PERCENT * stats.n_words,
    ),
    QualityRule(
        "repeated_lines",
        lambda stats: stats.n_dup_lines > max(2, 0.3 * len(stats.lines)),
    ),
    QualityRule("symbols", lambda stats: stats.n_symbols > max(2, 0.1 * stats.n_words)),
    QualityRule(
        "word_length",
        lambda stats: not 2 * stats.n_words <= stats.word_chars <= 15 * stats.n_words,
    ),
    QualityRule("shouting", lambda stats: stats.n_capital_words > 0.6 * stats.n_words),
    QualityRule(
        "one_word_dominates",
        lambda stats: stats.n_top_word > max(8, 0.3 * stats.n_words),
    ),
    QualityRule(
        "few_letters",
        lambda stats: stats.n_letterless_words > max(8, 0.4 * stats.n_words),
    ),
)


class RuleProfile(NamedTuple):
    """A rule, its mean seconds per sampled text, and its rejection rate among texts that pass earlier rules."""

    rule: QualityRule
    seconds: float
    rejection: float


@dataclass(frozen=True)
class Cascade:
    """Quality rules in evaluation order."""

    steps: tuple[RuleProfile, ...]

    @classmethod
    def calibrate(
        cls,
        docs: DataFrame,
        rules: Sequence[QualityRule] = RULES,
        sample_rows: int = 2_000,
        seed: int = 42,
    ) -> "Cascade":
        """Profile every rule on a random sample of about ``sample_rows`` documents and order the rules.

        If ``docs`` is empty, the original rule order is preserved.
        """
        sample = docs.select("text").sample(
            min(1.0, sample_rows / max(docs.count(), 1)), seed
        )
        profile = apply_text_udf(
            sample,
            lambda texts: [_profile_rules(utf8, rules) for utf8 in _as_bytes(texts)],
            "struct<rejected:array<boolean>,seconds:array<double>>",
        )
        outcomes = (
            sample.select(profile.alias("trial"))
            .groupBy("trial.rejected")
            .agg(
                F.count("*"),
                array(*(F.sum(col("trial.seconds")[i]) for i in range(len(rules)))),
            )
            .collect()
        )
        counts = {tuple(rejected): n for rejected, n, _ in outcomes}
        sample_size = max(sum(counts.values()), 1)
        seconds = [
            sum(row[2][i] for row in outcomes) / sample_size for i in range(len(rules))
        ]
        return cls.ordered(rules, seconds, counts)

    @classmethod
    def ordered(
        cls,
        rules: Sequence[QualityRule],
        seconds: Sequence[float],
        outcomes: dict[tuple[bool, ...], int],
    ) -> "Cascade":
        """Greedily order the rules by rejections per second on the remaining texts.

        ``outcomes`` maps each tuple of per-rule rejection flags to its sample count. Texts rejected by an
        earlier rule are not counted again, and rules with no additional rejections go last, cheapest first.
        """
        steps, remaining = [], list(range(len(rules)))
        while remaining:
            rejected = {
                i: sum(n for outcome, n in outcomes.items() if outcome[i])
                for i in remaining
            }
            best = max(
                remaining,
                key=lambda i: (rejected[i] / max(seconds[i], 1e-9), -seconds[i]),
            )
            steps.append(
                RuleProfile(
                    rules[best],
                    seconds[best],
                    rejected[best] / max(sum(outcomes.values()), 1),
                )
            )
            outcomes = {
                outcome: n for outcome, n in outcomes.items() if not outcome[best]
            }
            remaining.remove(best)
        return cls(tuple(steps))

    def first_rejection(self, stats: TextStats) -> str | None:
        """Return the name of the first rule that rejects the text, or ``None``. Later rules are skipped."""
        return next(
            (step.rule.name for step in self.steps if step.rule.rejects(stats)), None
        )

    def judge(self, docs: DataFrame, metrics: Sequence[str] = ()) -> DataFrame:
        """Return ``doc_id``, the requested ``TextStats`` metrics, ``rejected_by`` and ``kept`` for each row.

        Null and empty texts have no words, so the default rules reject them. Long texts are not truncated.
        If several rules would reject a text, ``rejected_by`` names the first in this cascade. Duplicate
        rows and null ids are all evaluated, other columns are not read, and empty input produces no rows.
        No shuffle is required.
        """

        def evaluate_batch(texts: pa.Array) -> list[tuple]:
            return [
                (
                    *(getattr(stats, name) for name in metrics),
                    self.first_rejection(stats),
                )
                for stats in map(TextStats, _as_bytes(texts))
            ]

        fields = "".join(f"{name}:bigint," for name in metrics)
        verdict = apply_text_udf(
            docs, evaluate_batch, f"struct<{fields}rejected_by:string>"
        )
        results = docs.select("doc_id", verdict.alias("verdict")).select(
            "doc_id", "verdict.*"
        )
        return results.withColumn("kept", col("rejected_by").isNull())

    def keep(self, docs: DataFrame) -> DataFrame:
        """Filter to the rows that pass every rule, preserving duplicates and all columns."""

        def passes_rules(texts: pa.Array) -> list[bool]:
            return [
                self.first_rejection(TextStats(utf8)) is None
                for utf8 in _as_bytes(texts)
            ]

        return docs.filter(apply_text_udf(docs, passes_rules, "boolean"))


def _as_bytes(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.large_binary()).to_pylist()


def _profile_rules(
    utf8: bytes, rules: Sequence[QualityRule]
) -> tuple[list[bool], list[float]]:
    rejected, seconds = [], []
    for rule in rules:
        uncached_stats = TextStats(utf8)
        start_time = time.perf_counter()
        rejected.append(bool(rule.rejects(uncached_stats)))
        seconds.append(time.perf_counter() - start_time)
    return rejected, seconds
