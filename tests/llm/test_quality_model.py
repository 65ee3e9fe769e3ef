"""Test the quality classifier against the reference formula and on held-out labels."""

import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col

import corpus_pipeline
from cratewise.llm import plans, quality_model
from cratewise.llm.corpus import read_table
from cratewise.llm.quality_model import extract_document_features, fit_quality_model
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    random_text,
    table,
    write_corpus,
)
from tests.rows import read_rows


@pytest.fixture(scope="module")
def scores(spark, medium_folder) -> dict:
    return collect_by_id(plans.quality_scores(spark, medium_folder))


def test_predicts_held_out_labels(scores, medium_folder):
    for doc_id, row in scores.items():
        assert row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.7)
    held_out = [
        row
        for row in read_rows(medium_folder, "labels")
        if scores[row["doc_id"]]["held_out"]
    ]
    for quality, min_recall in ((0, 0.9), (1, 0.98)):
        is_correct = [
            scores[row["doc_id"]]["predicted"] == quality
            for row in held_out
            if row["quality"] == quality
        ]
        assert np.mean(is_correct) >= min_recall


def test_scores_are_independent_of_held_out_labels_other_columns_and_row_order(
    spark, scores, medium_folder, tmp_path
):
    labels = [
        (
            row | {"quality": 1 - row["quality"]}
            if scores[row["doc_id"]]["held_out"]
            else row
        )
        for row in read_rows(medium_folder, "labels")
    ]
    documents = [
        {"doc_id": row["doc_id"], "text": row["text"]}
        for row in reversed(read_rows(medium_folder, "documents"))
    ]
    assert (
        collect_by_id(
            plans.quality_scores(
                spark, write_corpus(tmp_path, documents=documents, labels=labels)
            )
        )
        == scores
    )


def test_log_densities_match_direct_formula_without_cholesky(spark, medium_folder):
    features_df = extract_document_features(
        read_table(spark, medium_folder, "documents").repartition(5)
    )
    labels_df = read_table(spark, medium_folder, "labels")
    model = fit_quality_model(features_df, labels_df, pooling=0.2, shrinkage=0.3)
    examples = features_df.join(labels_df, "doc_id").toArrow()
    features = np.array(examples["statistics"].to_pylist())
    quality = examples["quality"].to_numpy()
    covariances = [np.cov(features[quality == label].T, bias=True) for label in (0, 1)]
    pooled_cov = sum(covariances) / 2
    for label, gaussian in enumerate((model.bad, model.good)):
        regularised_cov = 0.7 * (0.8 * covariances[label] + 0.2 * pooled_cov) + np.diag(
            0.3 * np.diag(pooled_cov) + 1e-4
        )
        centred = features - features[quality == label].mean(axis=0)
        mahalanobis_sq = np.einsum(
            "ij,jk,ik->i", centred, np.linalg.inv(regularised_cov), centred
        )
        expected = (
            np.log(np.mean(quality == label))
            - (np.linalg.slogdet(regularised_cov)[1] + mahalanobis_sq) / 2
        )
        assert gaussian.log_density(features) == pytest.approx(
            expected, rel=1e-3, abs=1e-2
        )


@pytest.mark.parametrize(
    ("qualities", "constant"),
    [([], 1.0), ([1, None, 7], 1.0), ([0, 0], 0.0), ([0, 1], None)],
    ids=str,
)
def test_scores_edge_case_texts_with_few_or_no_labels(spark, qualities, constant):
    features_df = extract_document_features(
        make_documents_df(spark, ["### ### ###", random_text(80, 1), *EDGE_CASE_TEXTS])
    )
    labels = table(
        "labels",
        [
            {"doc_id": doc_id, "quality": quality}
            for doc_id, quality in enumerate(qualities)
        ]
        * 2,
    )
    model = fit_quality_model(features_df, spark.createDataFrame(labels))
    actual = collect_by_id(
        features_df.select("doc_id", model.score(col("statistics")).alias("score"))
    )
    actual = [actual[doc_id]["score"] for doc_id in sorted(actual)]
    if constant is None:
        assert all(0 <= score <= 1 for score in actual) and actual[0] < 0.5 < actual[1]
    else:
        assert set(actual) == {constant}


@pytest.fixture
def dotted_folder(tmp_path) -> str:
    # Synthetic data: a line with dot leaders and a junk text, both labelled bad, plus two good texts.
    texts = {
        1: "Contents" + "." * 40 + " 3",
        3: "### ### ###",
        4: random_text(80, 1),
        6: random_text(90, 2),
    }
    return write_corpus(
        tmp_path,
        documents=[{"doc_id": doc_id, "text": text} for doc_id, text in texts.items()],
        labels=[{"doc_id": doc_id, "quality": int(doc_id > 3)} for doc_id in texts],
    )


def test_trains_on_and_scores_text_with_more_full_stops_than_words(
    spark, dotted_folder
):
    actual = collect_by_id(plans.quality_scores(spark, dotted_folder))
    assert all(
        0 <= row["score"] <= 1 and not row["held_out"] for row in actual.values()
    )
    assert {doc_id: row["predicted"] for doc_id, row in actual.items()} == {
        1: 0,
        3: 0,
        4: 1,
        6: 1,
    }


def test_quality_filter_drops_bad_text_with_more_full_stops_than_words(
    spark, dotted_folder
):
    filtered_df = corpus_pipeline.filter_quality(
        spark, read_table(spark, dotted_folder, "documents"), dotted_folder
    )
    assert collect_by_id(filtered_df).keys() == {4, 6}


def test_large_label_table_is_not_broadcast_despite_small_file_size(
    spark, tmp_path, monkeypatch
):
    join_plans = []
    original_moments = quality_model._moments

    def moments_spy(examples_df):
        examples_df.collect()
        join_plans.append(examples_df._jdf.queryExecution().executedPlan().toString())
        return original_moments(examples_df)

    monkeypatch.setattr(quality_model, "_moments", moments_spy)
    labels_df = spark.range(1_000_000).select(
        col("id").alias("doc_id"), (col("id") % 2).cast("int").alias("quality")
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    features_df = extract_document_features(
        make_documents_df(spark, ["### ### ###", random_text(80, 1)])
    )
    model = fit_quality_model(features_df, read_table(spark, str(tmp_path), "labels"))
    actual = collect_by_id(
        features_df.select("doc_id", model.score(col("statistics")).alias("score"))
    )
    assert actual[0]["score"] < 0.5 < actual[1]["score"]
    assert len(join_plans) == 1 and "Broadcast" not in join_plans[0]
