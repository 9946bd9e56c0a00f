"""Turn raw documents into packed training sequences in five stages, each writing a Parquet table.

Cheap filters run first. Redaction runs after deduplication and decontamination so that both compare
the original text. Every stage takes ``(spark, docs, sf_dir)`` and accepts an empty table. All stages
except the last preserve their input columns, regardless of column names.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from hemline.llm.corpus import read_corpus_table, table_fingerprint
from hemline.llm.decontamination import ContainmentSearch
from hemline.llm.packing import pack_documents, piece_manifest
from hemline.llm.quality import Cascade
from hemline.llm.queries import END_OF_DOCUMENT, TOKENIZER
from hemline.llm.secret_scan import redact_secrets
from hemline.llm.simhash import drop_near_duplicates
from hemline.llm.tokenizer import tokenizer_path
from hemline.session import build_session
from hemline.sources.folders import exists, atomic_publish, read_json, write_json
from hemline.sources.tables import publish_parquet
from hemline.workspace import new_scratch_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that fail a quality rule, including those with null or empty text."""
    return Cascade.calibrate(docs).keep(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near duplicates, exact duplicates and repeated rows, keeping one row with the lowest id per group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain an item from the benchmark in ``sf_dir``. Null and empty texts never match."""
    return ContainmentSearch().drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and update ``n_chars``. Clean and null texts are unchanged."""
    return redact_secrets(
        docs, length_column="n_chars" if "n_chars" in docs.columns else None
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its ``input_ids`` and position in a 2,048-token sequence."""
    return piece_manifest(
        pack_documents(docs, tokenizer_path(TOKENIZER), END_OF_DOCUMENT), with_ids=True
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("secret_scans", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final table.

    Each table is published atomically under ``output_dir``, and stages whose output already exists are
    skipped. An interrupted run can therefore resume in the same directory, but changed input is rejected.
    ``output_dir`` defaults to a new directory under ``spark.checkpoint.dir``.
    """
    if output_dir:
        _register_input_source(spark, sf_dir, output_dir)
    else:
        output_dir = new_scratch_path(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for stage_number, (name, stage) in enumerate(STAGES, start=1):
        path = f"{output_dir}/{stage_number}_{name}"
        if not exists(spark, path):
            publish_parquet(stage(spark, docs, sf_dir), path)
        docs = spark.read.parquet(path)
    return docs


def _register_input_source(spark: SparkSession, sf_dir: str, output_dir: str) -> None:
    """Record and validate input fingerprints so that ``output_dir`` is never reused for different input."""
    fingerprints = {
        name: table_fingerprint(spark, sf_dir, name)
        for name in ("documents", "benchmark")
    }
    path = f"{output_dir}/_input.json"
    if not exists(spark, path):
        with atomic_publish(spark, path) as staging:
            write_json(spark, staging, fingerprints)
    if changed := [
        name
        for name, fingerprint in read_json(spark, path).items()
        if fingerprint != fingerprints[name]
    ]:
        raise ValueError(
            f"{output_dir} was made from other files of {' and '.join(changed)}; name a new folder"
        )


def main() -> None:
    """Run the pipeline on the directories given on the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output_dir",
        help="folder that gains one table per stage; a stopped run resumes there",
    )
    args = parser.parse_args()
    with build_session() as spark:
        run(spark, args.data_dir, args.output_dir)


if __name__ == "__main__":
    main()
