"""License notice detection with an exact set-similarity join, using only DataFrame functions.

Texts and templates are represented as sets of tokens, each a word bigram. A block of text matches a
template if it contains a given fraction of the template's tokens. Blocks overlap by 50% and are at least
2.5 times the template length, so a notice with up to 25% extra words always fits within a single block.

The join follows PPJoin (Xiao et al., 2008). Tokens are sorted by ascending corpus frequency. A matching
block must share a token with the template's prefix (prefix filter) and have enough tokens both in total
(length filter) and from that token onward (positional filter). Remaining candidates are verified exactly.
"""

import re
from collections.abc import Mapping, Sequence
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    array_max,
    array_union,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    expr,
    get,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from hemline.functions.literals import constant
from hemline.llm.corpus import (
    prepare_join_side,
    let,
    lower_ascii,
    ceil_fraction,
    text_or_empty,
)
from hemline.workspace import materialize

# Matches digits, a-z and all non-ASCII characters. A-Z are lowercased before matching.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
CONTAINMENT_THRESHOLD = 0.8

_MIN_STRIDE = 16


class LicenseTemplate(NamedTuple):
    """The text of a license notice. Words in braces distinguish it from similar licenses and must all match."""

    label: str
    text: str


# Phrases that identify a license on an exact word sequence match, mapped to their labels.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# The names and standard opening sentences of common licenses.
TEMPLATES = (
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    ),
    LicenseTemplate("mit", "SPDX-License-Identifier: MIT"),
    LicenseTemplate("apache-2", "Licensed under the {Apache License}, {Version 2}.0"),
    LicenseTemplate("apache-2", "www.apache.org/licenses/{LICENSE-2}.0"),
    LicenseTemplate("apache-2", "SPDX-License-Identifier: {Apache-2}.0"),
    LicenseTemplate("gpl-2", "{GNU General} Public License, {version 2}"),
    LicenseTemplate(
        "gpl-2",
        "{GNU General} Public License as published by the Free Software Foundation; either {version 2}",
    ),
    LicenseTemplate("gpl-3", "{GNU General} Public License, {version 3}"),
    LicenseTemplate(
        "gpl-3",
        "{GNU General} Public License as published by the Free Software Foundation, either {version 3}",
    ),
    LicenseTemplate("lgpl", "GNU Lesser General Public License"),
    LicenseTemplate("agpl", "GNU Affero General Public License"),
    LicenseTemplate(
        "mpl-2", "subject to the terms of the {Mozilla Public} License, {v. 2}.0"
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
    ),
    LicenseTemplate(
        "isc",
        "use, copy, modify, and/or distribute this software for any purpose with or without fee",
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    LicenseTemplate("cc0", "CC0 1.0 Universal"),
    LicenseTemplate("cc-by", "CC BY 4.0"),
    LicenseTemplate("cc-by", "Creative Commons Attribution 4.0"),
    LicenseTemplate("cc-by-sa", "CC BY-SA"),
    LicenseTemplate("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    LicenseTemplate("cc-by-nc", "Licensed under {CC BY-NC} 4.0"),
    LicenseTemplate("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    LicenseTemplate("all-rights-reserved", "All rights reserved"),
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    threshold: float = CONTAINMENT_THRESHOLD,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``places``, ``notices``, sorted license ``labels`` and ``score`` per row.

    ``places`` lists the zero-based ``word`` index and ``label`` of each phrase match. ``notices`` lists the
    ``first_word``, ``label`` and ``containment`` of each block that matches a template at or above
    ``threshold``. ``score`` is 1 if a phrase matches, otherwise the highest containment, or 0 if nothing
    matches (including null and empty texts).

    Duplicate rows and null ids are preserved, other columns are not read, and empty input gives empty
    output. Each text is read once, without truncation; only its matching tokens are materialized and shuffled.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    wordings = [*(template.text for template in templates), *phrases]
    if not all(map(_word_bigrams, wordings)):
        raise ValueError("Templates and phrases need two words or more")
    vocabulary = sorted(
        {token for wording in wordings for token in _word_bigrams(wording)}
    )

    words = regexp_extract_all(lower_ascii(text_or_empty(docs)), lit(WORD_PATTERN), 0)
    scanned = docs.select(
        "doc_id", inline(let(words, lambda x: _scan_words(x, vocabulary, phrases)))
    )
    scanned = materialize(scanned.withColumn("row", monotonically_increasing_id()))

    matches = _matching_blocks(
        scanned.select("row", inline("hits")), templates, threshold
    )
    notice = struct("first_word", "label", "containment")
    notices = matches.groupBy("row").agg(
        sort_array(collect_set(notice)).alias("notices")
    )
    joined = (
        scanned.drop("hits")
        .join(notices, "row", "left")
        .withColumn("notices", coalesce("notices", array()))
    )
    max_containment = coalesce(array_max("notices.containment"), lit(0.0))
    return joined.select(
        "doc_id",
        "n_words",
        "places",
        "notices",
        sort_array(array_union("places.label", "notices.label")).alias("labels"),
        when(size("places") > 0, 1.0).otherwise(max_containment).alias("score"),
    )


def _words(wording: str) -> list[str]:
    return re.findall(WORD_PATTERN, wording.encode().lower().decode())


def _word_bigrams(wording: str) -> list[str]:
    return list(map(" ".join, pairwise(_words(wording))))


def block_stride(template: LicenseTemplate) -> int:
    """Return the stride, in words, between blocks for ``template``. Each block is two strides long."""
    return max(_MIN_STRIDE, 1 << (len(_words(template.text)) * 5 // 4).bit_length())


def _scan_words(
    words: Column, vocabulary: Sequence[str], phrases: Mapping[str, str]
) -> Column:
    """Return a single-struct array of ``n_words``, vocabulary matches (``hits``) and phrase matches (``places``)."""

    def token_at(pos: Column) -> Column:
        return concat(get(words, pos), lit(" "), get(words, pos + 1))

    def find_phrase(phrase: str, starts: Column) -> Column:
        phrase_words = _words(phrase)
        matches = F.filter(
            starts,
            lambda pos: F.slice(words, pos + 1, len(phrase_words)) == lit(phrase_words),
        )
        return transform(
            matches,
            lambda pos: struct(pos.alias("word"), lit(phrases[phrase]).alias("label")),
        )

    def build_summary(starts: Column) -> Column:
        hits = transform(
            starts, lambda pos: struct(pos.alias("word"), token_at(pos).alias("token"))
        )
        empty_array = array().cast("array<struct<word:int,label:string>>")
        phrase_matches = sort_array(
            concat(empty_array, *(find_phrase(phrase, starts) for phrase in phrases))
        )
        n_words = size(words).cast("long")
        return array(
            struct(
                n_words.alias("n_words"),
                hits.alias("hits"),
                phrase_matches.alias("places"),
            )
        )

    first_words = sorted({token.split(" ")[0] for token in vocabulary})
    positions = sequence(lit(0), size(words))
    starts = F.filter(
        positions,
        lambda pos: get(words, pos).isin(first_words) & token_at(pos).isin(vocabulary),
    )
    return let(starts, build_summary)


def _matching_blocks(
    hits: DataFrame, templates: Sequence[LicenseTemplate], threshold: float
) -> DataFrame:
    """Return ``row``, ``first_word``, ``label`` and ``containment`` for each matching block-template pair."""
    template_tokens = _template_tokens(hits.sparkSession, templates)
    frequencies = prepare_join_side(
        hits.groupBy("token").agg(count("*").alias("frequency"))
    )
    tokens_by_frequency = sort_array(collect_set(struct("frequency", "token")))["token"]

    ordered = (
        template_tokens.join(frequencies, "token", "left")
        .groupBy("template", "label", "stride", "required")
        .agg(tokens_by_frequency.alias("wanted"))
        .withColumn("needed", ceil_fraction(size("wanted"), threshold))
    )
    prefix = F.slice("wanted", 1, size("wanted") - col("needed") + 1)
    prefixes = prepare_join_side(
        ordered.select(posexplode(prefix).alias("wanted_position", "token"), "*")
    )

    strides = constant(sorted(set(map(block_stride, templates))), "array<int>")
    stride_index = expr("word div stride")
    blocks = (
        hits.join(frequencies, "token")
        .withColumn("stride", explode(strides))
        .withColumn(
            "block", explode(sequence(greatest(stride_index - 1, lit(0)), stride_index))
        )
        .groupBy("row", "stride", "block")
        .agg(tokens_by_frequency.alias("held"))
    )
    length_filter = size("held") >= col("needed")
    max_overlap = least(
        size("held") - col("held_position"), size("wanted") - col("wanted_position")
    )
    shared_tokens = array_intersect("wanted", "held")
    return (
        blocks.select("*", posexplode("held").alias("held_position", "token"))
        .join(prefixes, ["stride", "token"])
        .filter(length_filter & (max_overlap >= col("needed")))
        .filter(
            (size(shared_tokens) >= col("needed"))
            & (size(array_except("required", "held")) == 0)
        )
        .select(
            "row",
            (col("block") * col("stride")).alias("first_word"),
            "label",
            (size(shared_tokens) / size("wanted")).alias("containment"),
        )
    )


def _template_tokens(
    spark: SparkSession, templates: Sequence[LicenseTemplate]
) -> DataFrame:
    """Return one row per ``template`` index and ``token``, with its ``label``, ``stride`` and ``required`` tokens."""
    records = [
        {
            "template": index,
            "label": template.label,
            "stride": block_stride(template),
            "required": [
                token
                for part in re.findall(r"\{(.*?)\}", template.text)
                for token in _word_bigrams(part)
            ],
            "tokens": _word_bigrams(template.text),
        }
        for index, template in enumerate(templates)
    ]
    fields = "template:int,label:string,stride:int,required:array<string>,tokens:array<string>"
    templates_df = spark.range(1, numPartitions=1).select(
        inline(constant(records, f"array<struct<{fields}>>"))
    )
    return templates_df.withColumn("token", explode("tokens")).drop("tokens")
