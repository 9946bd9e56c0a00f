"""Tests for language identification: held-out accuracy and filter hits versus exact set membership."""

import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from hemline.llm import language, queries
from hemline.llm.language import LanguageFilter
from hemline.sources.tables import create_small_df
from tests.llm.support import (
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    make_edge_case_documents,
    get_physical_plan,
    generate_text,
    read_stored_rows,
)

# Eleven synthetic languages, so a slot needs more than one byte. Adjacent alphabets overlap by half.
ALPHABETS = {
    f"l{n}": [chr(0x4E00 + 4 * n + offset) for offset in range(8)] for n in range(11)
}


def make_labelled_df(spark, rows):
    return create_small_df(spark, rows, "lang string, text string")


def extract_ngrams(text):
    padded = [f" {word} " for word in text.split()]
    return [
        word[start : start + n]
        for word in padded
        for n in (2, 4)
        for start in range(len(word) - n + 1)
    ]


@pytest.fixture(scope="module")
def training():
    return {name: generate_text(1, 400, letters) for name, letters in ALPHABETS.items()}


@pytest.fixture(scope="module")
def model(spark, training):
    return LanguageFilter.fit(make_labelled_df(spark, training.items()))


def test_hits_match_exact_sets_across_window_boundaries(model, training, monkeypatch):
    monkeypatch.setattr(language, "_WINDOW", 37)
    texts = ["", *(generate_text(2, 30, letters) for letters in ALPHABETS.values()), ""]
    ngram_sets = [set(extract_ngrams(training[name])) for name in model.languages]
    hits, ngram_counts = model.count_hits(texts)
    assert ngram_counts.tolist() == [len(extract_ngrams(text)) for text in texts]
    assert hits.tolist() == [
        [
            sum(ngram in ngram_set for ngram in extract_ngrams(text))
            for ngram_set in ngram_sets
        ]
        for text in texts
    ]


def test_identifies_every_language(model):
    predictions = model.identify(
        [generate_text(3, 20, letters) for letters in ALPHABETS.values()]
    )
    assert [name for name, _ in predictions] == list(ALPHABETS)


def test_corrects_for_false_positives_in_saturated_filter(spark):
    rows = [
        ("crowded", generate_text(1, 1_500, [chr(0x4E00 + n) for n in range(80)])),
        ("sparse", generate_text(2, 12)),
    ]
    small_model = LanguageFilter.fit(make_labelled_df(spark, rows), slot_bits=12)
    text = generate_text(3, 300)
    assert (
        small_model.languages[np.argmax(small_model.count_hits([text])[0])] == "crowded"
    )
    assert small_model.identify([text])[0][0] == "sparse"


def test_tie_break_prefers_language_with_more_training_text(spark):
    tied_model = LanguageFilter.fit(
        make_labelled_df(
            spark, [("a", "same"), ("b", "same"), ("b", "same"), ("c", "123")]
        )
    )
    assert tied_model.languages == ("b", "a")
    assert tied_model.identify(["SAME!", "12 + 3"]) == [("b", 1.0), ("und", 0.0)]


def test_fit_and_predict_handle_edge_case_rows(spark):
    docs = make_edge_case_documents(spark).withColumn(
        "lang", when(col("doc_id") != 5, "made-up")
    )
    predictions_df = LanguageFilter.fit(docs).predict(docs)
    expected = (
        (doc_id, "made-up" if (text or "").strip() else "und")
        for doc_id, text in EDGE_CASE_ROWS
    )
    assert to_multiset(predictions_df.drop("score")) == to_multiset(expected)
    assert "Exchange" not in get_physical_plan(predictions_df)


def test_model_fitted_on_empty_input_predicts_undetermined(spark):
    empty_model = LanguageFilter.fit(make_labelled_df(spark, []))
    assert empty_model.predict(documents(spark, [(1, "text")])).collect() == [
        (1, "und", 0.0)
    ]
    assert empty_model.predict(documents(spark, [])).collect() == []


def test_classifies_held_out_documents_without_label_leakage(
    spark, sample_dir, tmp_path
):
    true_labels = {
        doc["doc_id"]: doc["lang"] for doc in read_stored_rows(sample_dir, "documents")
    }
    predictions = queries.language_predictions(spark, sample_dir).collect()
    held_out = [row for row in predictions if row.held_out]
    assert {row.doc_id for row in held_out} == {
        n for n in true_labels if zlib.crc32(str(n).encode()) % 3 == 1
    }
    assert (
        np.mean([row.lang_pred == true_labels[row.doc_id] for row in held_out]) >= 0.99
    )
    assert all(0 <= row.score <= 1 for row in predictions)

    masked_lang = when(
        col("doc_id").isin([row.doc_id for row in held_out]), "wrong"
    ).otherwise(col("lang"))
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet").withColumn(
        "lang", masked_lang
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert to_multiset(
        queries.language_predictions(spark, str(tmp_path))
    ) == to_multiset(predictions)
