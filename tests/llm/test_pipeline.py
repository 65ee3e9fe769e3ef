"""Test the pipeline stages and check that all plans handle edge-case and empty tables consistently."""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col
from tokenizers import Tokenizer

import corpus_pipeline
from cratewise.llm import plans
from cratewise.llm.corpus import (
    MAX_BROADCAST_BYTES,
    broadcast_if_small,
    select_document_texts,
    read_table,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_id, table, write_corpus
from tests.rows import read_rows, collect_records

PLANS = (
    plans.packed_sequences,
    plans.near_duplicate_documents,
    plans.repeated_passages,
    plans.line_quality,
    plans.quality_scores,
    plans.document_licenses,
    plans.benchmark_overlap,
    plans.archived_pages,
    plans.document_languages,
    plans.personal_data_spans,
)
NATIVE_PLANS = (plans.line_quality, plans.document_licenses, plans.personal_data_spans)
CONFLICTING_COLUMN_NAMES = (
    "count chosen row cuts spans kept score length start original payload term".split()
)
FILTER_STAGES = dict(corpus_pipeline.STAGES[:-1])


@pytest.fixture(scope="module")
def odd_corpus(tmp_path_factory) -> str:
    """Write a corpus with edge-case texts, duplicate rows, an id with two texts, and a null id.

    Each table also has extra columns whose names collide with intermediate columns.
    """
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (0, None),
        (3, "x"),
        (3, "w"),
        (None, "nobody"),
    ]
    corpus_dir = tmp_path_factory.mktemp("corpus")
    write_corpus(
        corpus_dir,
        documents=[
            {"doc_id": n, "text": text, "lang": "en" if n else None} for n, text in rows
        ],
        pages=[{"page_id": n, "html": text} for n, text in rows],
        labels=[{}, {"doc_id": 3}],
        benchmark=[{}],
    )
    for path in corpus_dir.iterdir():
        arrow_table = pq.read_table(path)
        extra_columns = dict.fromkeys(
            CONFLICTING_COLUMN_NAMES, ["?"] * len(arrow_table)
        )
        pq.write_table(
            pa.table(
                dict(zip(arrow_table.column_names, arrow_table.columns)) | extra_columns
            ),
            path,
        )
    return str(corpus_dir)


@pytest.fixture(scope="module")
def empty_corpus(tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("corpus"))


def test_deduplicates_ids_keeping_max_text_and_repairs_invalid_utf8(spark):
    rows = [
        {"doc_id": n, "text": text}
        for n, text in [(1, "a"), (1, None), (1, "b"), (2, None), (None, "c")]
    ]
    invalid_utf8_df = spark.sql("SELECT 3L AS doc_id, CAST(X'61FF' AS STRING) AS text")
    documents_df = spark.createDataFrame(table("documents", rows)).unionByName(
        invalid_utf8_df, allowMissingColumns=True
    )
    assert collect_by_id(select_document_texts(documents_df)) == {
        1: {"text": "b"},
        2: {"text": ""},
        3: {"text": f"a{chr(0xFFFD)}"},
    }


def test_broadcasts_table_only_within_size_limit(spark):
    ids_df = spark.range(8)
    assert broadcast_if_small(ids_df, MAX_BROADCAST_BYTES // 8) is not ids_df
    assert broadcast_if_small(ids_df, col("id") * MAX_BROADCAST_BYTES) is ids_df


@pytest.mark.parametrize("plan", PLANS, ids=lambda plan: plan.__name__)
def test_plan_covers_every_edge_case_id_and_handles_empty_input(
    spark, odd_corpus, empty_corpus, plan
):
    result_df = plan(spark, odd_corpus)
    first_rows_df = (
        result_df.where("start = 0") if plan is plans.packed_sequences else result_df
    )
    assert sorted(collect_by_id(first_rows_df, result_df.columns[0])) == list(
        range(len(EDGE_CASE_TEXTS))
    )
    if plan in NATIVE_PLANS:
        assert not any(
            keyword in result_df._jdf.queryExecution().toString()
            for keyword in ("Python", "Pandas", "Arrow")
        )
    empty_df = plan(spark, empty_corpus)
    assert empty_df.dtypes == result_df.dtypes and empty_df.isEmpty()


@pytest.mark.parametrize("name", FILTER_STAGES)
def test_stage_preserves_schema_and_valid_edge_case_rows(spark, odd_corpus, name):
    documents_df = read_table(spark, odd_corpus, "documents")
    result_df = FILTER_STAGES[name](spark, documents_df, odd_corpus)
    expected = EDGE_CASE_TEXTS[:-1] if name == "near_dedup" else EDGE_CASE_TEXTS
    assert result_df.dtypes == documents_df.dtypes
    assert {
        doc_id: row["text"] for doc_id, row in collect_by_id(result_df).items()
    } == dict(enumerate(expected))


def test_empty_corpus_produces_no_sequences(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).isEmpty()


def test_packed_output_reflects_every_stage(spark, small_folder, tmp_path):
    tables = {
        name: read_rows(small_folder, name)
        for name in ("documents", "labels", "benchmark")
    }
    high_quality_ids = {
        row["doc_id"] for row in tables["labels"] if row["quality"] == 1
    }
    long_texts = [
        row["text"]
        for row in tables["documents"]
        if row["doc_id"] in high_quality_ids and row["n_chars"] > 2500
    ]
    first, second, third = [
        " ".join(text.split(" ")[::-1])
        for text in long_texts
        if not any(map(str.isdigit, text))
    ][:3]
    # Synthetic cases: a clean text, its near duplicate, spam, benchmark contamination, and an email address.
    cases = [
        first,
        f"{first} More.",
        "BUY### NOW!! " * 90,
        f"{second} {tables['benchmark'][0]['text']}",
    ]
    cases.append(f"{third} jo@example.com.")
    tables["documents"] += [
        {"doc_id": 1000 + n, "text": text} for n, text in enumerate(cases)
    ]
    pieces_df = corpus_pipeline.run(spark, write_corpus(tmp_path, **tables)).where(
        col("doc_id") >= 1000
    )
    token_ids_by_doc = {}
    for piece in collect_records(pieces_df.orderBy("start")):
        token_ids_by_doc.setdefault(piece["doc_id"], []).extend(
            np.frombuffer(piece["token_ids"], "<u4").tolist()
        )
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json")
    )
    decoded_texts = {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in token_ids_by_doc.items()
    }
    assert decoded_texts == {1000: first, 1004: f"{third} [EMAIL]."}
