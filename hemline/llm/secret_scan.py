"""Detect and redact credentials.

The trigram index is partitioned by document: each task indexes a block of its own texts, evaluates each
rule's query against the posting lists, and runs the regex only on the resulting candidates. No shuffle
is required, and the cost of a high-frequency trigram is bounded by its posting list in one block.
"""

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, length

from hemline.llm.trigrams import TrigramIndex, derive_query
from hemline.llm.workers import apply_text_udf

PLACEHOLDER = "[SECRET]"


class Span(NamedTuple):
    """Zero-based code point offsets of a rule match and of the secret value within it. Ends are exclusive."""

    kind: str
    start: int
    end: int
    value_start: int
    value_end: int


class SecretRule(NamedTuple):
    """A regex rule whose capture ``group`` holds a secret value of at least ``min_length`` characters.

    Matches are leftmost and non-overlapping. Case folding, word boundaries and character classes in
    ``pattern`` are ASCII-only.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


GENERIC_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=8,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", min_length=16),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)

# Credential formats documented by their providers or by public standards.
FORMAT_RULES = (
    SecretRule("github", r"\b(?:gh[pousr]_[A-Za-z0-9]{36,}|github_pat_\w{22,})"),
    SecretRule("gitlab", r"\bglpat-[\w-]{20,}"),
    SecretRule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe", r"\b[sr]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("google", r"\bAIza[\w-]{35}"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule(
        "bearer", r"(?i)\bauthorization: *(?:bearer|basic) +([\w.~+/=-]{12,})", group=1
    ),
    SecretRule("url_password", r"://[^\s:/@]+:([^\s:/@]{3,})(?=@)", group=1),
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:[^-]|-(?!----))*+-----END [A-Z ]{0,20}PRIVATE KEY-----"
        # Also match truncated keys, which still leak most of the key material.
        r"|-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:\s++[A-Za-z0-9+/=]{20,}+)++",
    ),
)

RULES = GENERIC_RULES + FORMAT_RULES


class SecretScanner:
    """Scans texts with compiled rules, each prefiltered by a trigram query that its matches must satisfy."""

    def __init__(self, rules: Sequence[SecretRule] = RULES):
        self.rules = tuple(rules)
        self.patterns = [re.compile(rule.pattern, re.ASCII) for rule in rules]
        self.queries = [derive_query(pattern) for pattern in self.patterns]
        self._trigrams = frozenset().union(*(query.trigrams for query in self.queries))

    def scan(self, texts: Sequence[str]) -> list[list[Span]]:
        """Return the secret spans of each text, sorted by start offset and then by rule order."""
        index = TrigramIndex([text.encode() for text in texts], self._trigrams)
        spans_by_text: list[list[Span]] = [[] for _ in texts]
        for rule, pattern, query in zip(self.rules, self.patterns, self.queries):
            for candidate in index.candidates(query).tolist():
                spans_by_text[candidate] += [
                    Span(rule.kind, *match.span(), *match.span(rule.group))
                    for match in pattern.finditer(texts[candidate])
                    if len(match[rule.group]) >= rule.min_length
                ]
        return [sorted(spans, key=lambda span: span.start) for spans in spans_by_text]


def find_secrets(docs: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """Return ``doc_id`` and ``spans``, an array of ``Span`` structs, for each row.

    Spans of different kinds may overlap; ties on start offset are broken by rule order. Null, empty and
    clean texts have no spans, and long texts are not truncated. Duplicate rows and null ids are all
    scanned, other columns are not read, and empty input produces no rows.
    """
    scanner = SecretScanner(rules)
    spans_type = "array<struct<kind:string,start:bigint,end:bigint,value_start:bigint,value_end:bigint>>"
    spans = apply_text_udf(
        docs, lambda texts: scanner.scan(texts.to_pylist()), spans_type
    )
    return docs.select("doc_id", spans.alias("spans"))


def redact_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    placeholder: str = PLACEHOLDER,
    length_column: str | None = None,
) -> DataFrame:
    """Replace secret values with ``placeholder``, merging overlaps and preserving all rows and columns.

    If given, ``length_column`` is updated to the new length of each redacted text. Rows without secrets,
    including null texts, are unchanged, and their texts are not serialized back from Python.
    """
    scanner = SecretScanner(rules)

    def redact_batch(batch: pa.Array) -> list[str | None]:
        texts = batch.to_pylist()
        return [
            placeholder.join(_split_around_secrets(text, spans)) if spans else None
            for text, spans in zip(texts, scanner.scan(texts))
        ]

    redacted_text = apply_text_udf(docs, redact_batch, "string")
    updates = {"text": redacted_text} | (
        {length_column: length(redacted_text)} if length_column else {}
    )
    return docs.withColumns(
        {name: coalesce(value, docs[name]) for name, value in updates.items()}
    )


def _split_around_secrets(text: str, spans: Sequence[Span]) -> Iterator[str]:
    """Yield the segments of ``text`` before, between and after the secret values in ``spans``."""
    position = 0
    for start, end in sorted((span.value_start, span.value_end) for span in spans):
        if start >= position:
            yield text[position:start]
        position = max(position, end)
    yield text[position:]
