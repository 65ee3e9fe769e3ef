"""Test near-duplicate grouping against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from cratewise.llm import near_duplicates, plans, sketches
from cratewise.llm.near_duplicates import SimilarityConfig, near_duplicate_groups
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    index_texts,
    random_text,
    read_texts,
    random_words,
)


def shingles(text: str | None, width: int) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return (
        {tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))}
        if words
        else set()
    )


def reference_duplicate_groups(
    texts, width: int, threshold_percent: int
) -> dict[int, dict]:
    shingle_sets = {
        doc_id: shingles(text, width) for doc_id, text in index_texts(texts).items()
    }
    groups = {doc_id: {doc_id} for doc_id in shingle_sets}
    for a, b in combinations(shingle_sets, 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if (
            overlap
            and 100 * overlap
            >= threshold_percent
            * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
            and b not in groups[a]
        ):
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    return {
        doc_id: {
            "n_shingles": len(shingle_sets[doc_id]),
            "component_id": min(group),
            "kept": min(group) == doc_id,
        }
        for doc_id, group in groups.items()
    }


def apply_random_edits(words: list[str], num_edits: int, seed: int) -> str:
    replacements = dict(
        zip(
            random.Random(seed).sample(range(len(words)), num_edits),
            random_words(num_edits, seed),
        )
    )
    return " ".join(replacements.get(i, word) for i, word in enumerate(words))


@pytest.mark.parametrize("size", [1, 4, 40, 4000])
def test_minhash_fills_every_bin_and_estimates_jaccard_similarity(size):
    rng = np.random.default_rng(size)
    num_bins = 128
    errors = []
    for _ in range(60):
        common, left, right = (
            rng.integers(0, 1 << 63, count, np.uint64)
            for count in (2 * size, size, size)
        )
        left_sketch, right_sketch, singleton_sketch = sketches.compute_minhash(
            [np.append(common, left), np.append(common, right), left[:1]], num_bins
        )
        assert (
            max(left_sketch.max(), right_sketch.max(), singleton_sketch.max())
            < np.iinfo(np.uint64).max
        )
        errors.append((left_sketch == right_sketch).mean() - 0.5)
    assert abs(np.mean(errors)) < 0.02
    assert np.std(errors) < 1.25 * (0.25 / num_bins) ** 0.5


def test_minhash_is_independent_of_batching():
    hash_sets = [np.arange(count, dtype=np.uint64) * 977 for count in (3, 0, 500, 1)]
    assert np.array_equal(
        sketches.compute_minhash(hash_sets, 64),
        np.concatenate(
            [sketches.compute_minhash([hashes], 64) for hashes in hash_sets]
        ),
    )


def test_handles_edge_cases_threshold_ties_and_transitive_matches(spark):
    base_words = random_words(100, 1)
    chain_words = random_words(400, 2)
    texts = [
        *EDGE_CASE_TEXTS,
        *[None, "", "X", "two Words", "TWO\twords", "two words more", "É", "é"],
        " ".join(base_words[:22]),
        " ".join(base_words[:19]),
        " ".join(base_words[50:72]),
        " ".join(base_words[50:68]),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 300, 6)),
    ]
    texts = dict(
        zip(random.Random(0).sample(range(-(1 << 61), 1 << 61), len(texts)), texts)
    )
    actual = collect_by_id(
        near_duplicate_groups(make_documents_df(spark, texts), SimilarityConfig(3, 85))
    )
    assert actual == reference_duplicate_groups(texts, 3, 85)
    at_threshold, at_threshold_prefix, below_threshold, below_threshold_prefix = (
        actual[doc_id]["component_id"] for doc_id in list(texts)[16:20]
    )
    assert (
        at_threshold == at_threshold_prefix
        and below_threshold != below_threshold_prefix
    )


def test_finds_all_matches_in_large_buckets_spanning_many_tiles(spark):
    base_words = random_words(120, 3)
    boilerplate = random_text(90, 4)
    texts = [
        apply_random_edits(base_words, 1 + seed % 4, 100 + seed) for seed in range(150)
    ]
    texts += [
        f"{boilerplate} {random_text(25, 300 + seed // 2)} {seed}" for seed in range(60)
    ]
    texts += [f"{boilerplate} {random_text(25, 400 + seed)}" for seed in range(60)]
    random.Random(1).shuffle(texts)
    actual = collect_by_id(
        near_duplicate_groups(
            make_documents_df(spark, texts), SimilarityConfig(block_documents=8)
        )
    )
    assert actual == reference_duplicate_groups(texts, 5, 80)


@pytest.fixture
def seats(monkeypatch) -> list[int]:
    """Record the number of texts that each verification pass sends to its tiles."""
    counts = []
    original_verify = near_duplicates._verify
    monkeypatch.setattr(
        near_duplicates,
        "_verify",
        lambda *args: counts.append(args[0].count()) or original_verify(*args),
    )
    return counts


def test_large_bucket_just_below_threshold_scales_linearly_and_finds_all_matches(
    spark, seats
):
    """The templated texts do not match each other, except the last: its short suffix lets it match the shorter ones."""
    template = random_text(104, 7)
    texts = [
        f"{template} {random_text(14 + seed % 10, 1000 + seed)}" for seed in range(400)
    ] + [f"{template} {random_text(8, 8)}"]
    actual = collect_by_id(
        near_duplicate_groups(
            make_documents_df(spark, texts), SimilarityConfig(block_documents=8)
        )
    )
    assert actual == reference_duplicate_groups(texts, 5, 80)
    assert sum(row["kept"] for row in actual.values()) == 241
    anchor_pass_count, unmatched_pass_count = seats
    assert unmatched_pass_count < 2 * anchor_pass_count


def test_large_near_duplicate_cluster_scales_linearly(spark, seats):
    base_words = random_words(300, 5)
    texts = [apply_random_edits(base_words, 1, seed) for seed in range(10, 1510)] + [
        random_text(30, 6)
    ] * 700
    actual = collect_by_id(
        near_duplicate_groups(
            make_documents_df(spark, texts), SimilarityConfig(block_documents=20)
        )
    )
    assert [doc_id for doc_id in sorted(actual) if actual[doc_id]["kept"]] == [0, 1500]
    assert sum(seats) < 15 * 1500


def test_plan_matches_brute_force_reference(spark, small_folder):
    assert collect_by_id(
        plans.near_duplicate_documents(spark, small_folder)
    ) == reference_duplicate_groups(read_texts(small_folder), 3, 85)


def test_band_count_is_derived_from_false_negative_rate():
    assert (
        SimilarityConfig(percent=85).bands,
        SimilarityConfig().bands,
        SimilarityConfig(percent=100).bands,
    ) == (36, 59, 1)
    with pytest.raises(ValueError, match="fewer band_rows"):
        SimilarityConfig(percent=20)
