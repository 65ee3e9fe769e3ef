"""Tests for language identification on held-out documents and mixed-language texts with known proportions."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from cratewise.llm import plans
from cratewise.llm.corpus import is_held_out, read_table
from cratewise.llm.languages import (
    LanguageModel,
    fit_language_model,
    identify_languages,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    table,
    write_corpus,
)
from tests.rows import read_rows


@pytest.fixture(scope="module")
def predictions(spark, medium_folder) -> dict:
    return collect_by_id(plans.document_languages(spark, medium_folder))


@pytest.fixture(scope="module")
def held_out(predictions, medium_folder) -> list[dict]:
    return [
        row
        for row in read_rows(medium_folder, "documents")
        if predictions[row["doc_id"]]["held_out"]
    ]


@pytest.fixture(scope="module")
def model(spark, medium_folder) -> LanguageModel:
    return fit_language_model(
        read_table(spark, medium_folder, "documents").filter(
            ~is_held_out(col("doc_id"))
        )
    )


def test_predicts_language_of_held_out_documents(predictions, held_out):
    assert all(0 <= row["score"] <= 1 for row in predictions.values())
    assert (
        np.mean(
            [predictions[row["doc_id"]]["lang_pred"] == row["lang"] for row in held_out]
        )
        >= 0.98
    )


def test_predictions_are_independent_of_held_out_labels_and_row_order(
    spark, predictions, medium_folder, tmp_path
):
    rows = reversed(read_rows(medium_folder, "documents"))
    masked_rows = [
        row | {"lang": "xx"} if predictions[row["doc_id"]]["held_out"] else row
        for row in rows
    ]
    assert (
        collect_by_id(
            plans.document_languages(
                spark, write_corpus(tmp_path, documents=masked_rows)
            )
        )
        == predictions
    )


def test_estimates_mixture_proportions_and_ignores_isolated_words(
    spark, model, held_out
):
    def sample_text(lang: str, size: int) -> str:
        text = max(
            (row["text"] for row in held_out if row["lang"] == lang),
            key=lambda candidate: candidate.count(". "),
        )
        return text.encode()[200 : 200 + size].decode(errors="ignore")

    mixtures = [
        {"en": 2100, "fr": 900},
        {"de": 1500, "es": 900, "fr": 600},
        {"es": 3000, "de": 10},
    ]
    texts = [
        " ".join(sample_text(lang, size) for lang, size in mixture.items())
        for mixture in mixtures
    ]
    results = collect_by_id(identify_languages(make_documents_df(spark, texts), model))
    for doc_id, mixture in enumerate(mixtures):
        expected = {lang: size / 3000 for lang, size in mixture.items() if size > 10}
        assert {
            component["lang"]: component["share"]
            for component in results[doc_id]["mixture"]
        } == pytest.approx(expected, abs=0.05)
        assert results[doc_id]["lang_pred"] == next(iter(mixture))


def test_only_texts_without_letters_are_undetermined(spark, model):
    texts = ["12 + 3 = 😀", "漢字", *EDGE_CASE_TEXTS]
    for doc_id, row in collect_by_id(
        identify_languages(make_documents_df(spark, texts), model)
    ).items():
        if any(map(str.isalpha, texts[doc_id] or "")):
            assert row["lang_pred"] in model.languages and 0 < row["score"] <= 1
        else:
            assert row == {"lang_pred": "und", "score": 0.0, "mixture": []}


def test_handles_ties_missing_labels_and_too_many_languages(spark):
    rows = [
        {"doc_id": n, "text": "same text", "lang": lang}
        for n, lang in enumerate(["b", "a", None])
    ]
    corpus_df = spark.createDataFrame(table("documents", rows))
    tied_results = collect_by_id(
        identify_languages(corpus_df, fit_language_model(corpus_df))
    )
    assert {(row["lang_pred"], row["score"]) for row in tied_results.values()} == {
        ("a", 0.5)
    }
    untrained_results = collect_by_id(
        identify_languages(
            corpus_df, fit_language_model(corpus_df.filter("lang IS NULL"))
        )
    )
    assert {row["lang_pred"] for row in untrained_results.values()} == {"und"}
    with pytest.raises(ValueError, match="more than 1 languages"):
        fit_language_model(corpus_df, max_languages=1)
