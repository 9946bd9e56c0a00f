"""Queries that run the corpus operators with standard settings, given a Spark session and a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    concat_ws,
    crc32,
    format_string,
    greatest,
    sha2,
    size,
    sort_array,
    transform,
)

from hemline.llm import licenses, packing, quality, secret_scan, simhash, url_filter
from hemline.llm.corpus import read_corpus_table
from hemline.llm.decontamination import ContainmentSearch
from hemline.llm.language import LanguageFilter
from hemline.llm.token_counts import count_tokens
from hemline.llm.tokenizer import tokenizer_path
from hemline.llm.url_filter import ALLOW, BLOCK, MinedRules, SiteRule

TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1

SITE_RULES = (
    SiteRule(ALLOW, "com", "/"),
    SiteRule(BLOCK, "example.com", "/en/"),
    SiteRule(ALLOW, "www.example.com", "/en/"),
    SiteRule(BLOCK, "net", "/es/"),
    SiteRule(BLOCK, "net", "/fr/"),
)


def _read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_corpus_table(spark, sf_dir, "documents")


def simhash_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(_read_documents(spark, sf_dir))
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the training sequence length."""
    counts = count_tokens(_read_documents(spark, sf_dir), tokenizer_path(TOKENIZER))
    return counts.withColumn("over_limit", col("n_tokens") > packing.CAPACITY)


def language_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language. A third of the documents are held out of training by id hash."""
    docs = _read_documents(spark, sf_dir)
    held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    predictions = LanguageFilter.fit(docs.filter(~held_out)).predict(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Decide whether to fetch each page, using site rules and rules mined from toxic or low-quality labels."""
    pages = read_corpus_table(spark, sf_dir, "pages").select("page_id", "url")
    blocked = (greatest(1 - col("quality"), col("toxic")) == 1).alias("blocked")
    labels = read_corpus_table(spark, sf_dir, "labels").select(
        col("doc_id").alias("page_id"), blocked
    )
    return url_filter.classify_urls(
        pages, SITE_RULES, MinedRules.mine(pages.join(labels, "page_id"))
    )


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's secret spans as ``kind:start:end``, plus counts and a digest for the generic rules."""
    generic_kinds = [rule.kind for rule in secret_scan.GENERIC_RULES]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return secret_scan.find_secrets(_read_documents(spark, sf_dir)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in generic_kinds
        ),
        sha2(format_spans(filter_spans(*generic_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find (document, benchmark item) pairs where the document has at least 80% of the item's 5-word shingles."""
    return ContainmentSearch().find(
        _read_documents(spark, sf_dir), read_corpus_table(spark, sf_dir, "benchmark")
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's metrics, whether it is too short or repetitive, and whether it passes all rules."""
    docs = _read_documents(spark, sf_dir)
    metrics = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    is_repetitive = 100 * col("n_repeat_words") > quality.MAX_REPEAT_PERCENT * col(
        "n_words"
    )
    base_failed = (col("n_words") < quality.MIN_WORDS) | is_repetitive
    results = quality.Cascade.calibrate(docs).judge(docs, metrics)
    return results.select("doc_id", *metrics, base_failed.alias("base_failed"), "kept")


def license_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize each document's license phrase matches and list all licenses detected by phrase or template."""
    return licenses.scan_licenses(_read_documents(spark, sf_dir)).select(
        "doc_id",
        "n_words",
        size("places").cast("long").alias("n_base"),
        array_min("places.word").cast("long").alias("first_word"),
        array_max("places.word").cast("long").alias("last_word"),
        array_join(sort_array(array_distinct("places.label")), ",").alias(
            "base_labels"
        ),
        array_join("labels", ",").alias("labels"),
        "score",
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences and a checksum of its token ids."""
    sequences = packing.pack_documents(
        _read_documents(spark, sf_dir), tokenizer_path(TOKENIZER), END_OF_DOCUMENT
    )
    return packing.piece_manifest(sequences)
