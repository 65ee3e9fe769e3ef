"""Tests for benchmark decontamination against a brute-force search and the reference SQL."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cratewise.llm import plans
from cratewise.llm.corpus import read_table
from cratewise.llm.decontamination import find_contamination
from cratewise.llm.definitions import BENCHMARK_OVERLAP_SQL
from cratewise.llm.wu_manber import PatternSet
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_matches_corpus_sql,
    collect_by_id,
    random_text,
    random_words,
    write_corpus,
)


@settings(max_examples=80)
@given(st.integers(1, 11), st.integers(1, 5), st.integers(0, 700), st.integers(0, 99))
def test_pattern_search_matches_brute_force(
    pattern_length, alphabet_size, text_length, seed
):
    rng = np.random.default_rng(seed)
    symbols = rng.integers(0, alphabet_size, 900, np.uint32)
    text = symbols[:text_length]
    starts = rng.integers(0, 880, 12)
    expected = [
        (position, pattern_id)
        for position in range(text_length)
        for pattern_id, start in enumerate(starts)
        if text[position : position + pattern_length].tobytes()
        == symbols[start : start + pattern_length].tobytes()
    ]
    assert (
        sorted(zip(*PatternSet.of(symbols, starts, pattern_length).find(text)))
        == expected
    )


def test_shift_table_skips_most_of_unrelated_text():
    symbols, text = np.random.default_rng(0).integers(1, 500, (2, 20_000), np.uint32)
    patterns = PatternSet.of(symbols, np.arange(5000), 10)
    assert patterns.shifts.mean() > 6.5 and len(patterns.stops(text)) < len(text) / 100


@pytest.fixture(scope="module")
def odd_corpus(tmp_path_factory) -> str:
    item_words = random_words(14, 1)
    items = [
        (2, " ".join(item_words)),
        (10, " ".join(item_words[:11])),
        (10, "Two words"),
        (3, "É"),
        (4, None),
        (5, "?!"),
    ]
    items += [(None, "nameless item"), (6, "again and " * 6), (2, " ".join(item_words))]
    texts = [
        f"{random_text(5, 2)} {'_'.join(item_words)}",
        " ".join(item_words[:9]),
        " ".join(item_words[9:]),
        "TWO-words, two",
        "é",
        "É!",
    ]
    return write_corpus(
        tmp_path_factory.mktemp("corpus"),
        documents=[
            {"doc_id": n, "text": text}
            for n, text in enumerate([*texts, "a nameless item", *EDGE_CASE_TEXTS])
        ],
        benchmark=[{"item_id": item_id, "text": text} for item_id, text in items],
    )


def test_handles_edge_cases_regardless_of_shard_size(spark, odd_corpus):
    tables = [
        read_table(spark, odd_corpus, name) for name in ("documents", "benchmark")
    ]
    unsharded_df = find_contamination(*tables)
    results = collect_by_id(unsharded_df)
    assert [
        (results[doc_id]["hit_words"], results[doc_id]["items"]) for doc_id in range(7)
    ] == [
        (list(range(5, 19)), ["10", "2"]),
        ([], []),
        ([], []),
        ([0, 1], ["10"]),
        ([], []),
        ([0], ["3"]),
        ([1, 2], []),
    ]
    assert_same_rows(find_contamination(*tables, shard_bytes=70), unsharded_df)


@pytest.mark.parametrize("tables", ["small_folder", "odd_corpus"])
def test_benchmark_overlap_matches_reference_sql(spark, request, tables):
    folder = request.getfixturevalue(tables)
    assert_matches_corpus_sql(
        plans.benchmark_overlap(spark, folder), folder, BENCHMARK_OVERLAP_SQL
    )
