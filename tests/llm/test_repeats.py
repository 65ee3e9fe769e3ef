"""Test passage deduplication against a brute-force sliding-window lookup."""

import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cratewise.llm import plans, repeats, string_runs
from cratewise.llm.blocks import Texts
from cratewise.llm.repeats import PassageDedupConfig, remove_repeated_passages
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    index_texts,
    random_text,
    read_texts,
)


def reference_cuts(texts, window_size: int) -> dict[int, dict]:
    seen, cuts = set(), {}
    for doc_id, text in sorted(index_texts(texts).items()):
        data = (text or "").encode()
        windows, removed_mask = [
            data[i : i + window_size] for i in range(len(data) - window_size + 1)
        ], bytearray(len(data))
        for start, window in enumerate(windows):
            if window in seen:
                removed_mask[start : start + window_size] = b"\x01" * window_size
        seen.update(windows)
        cuts[doc_id] = {
            "n_bytes": len(data),
            "n_removed": sum(removed_mask),
            "spans": [
                {"start": run.start(), "end": run.end()}
                for run in re.finditer(b"\x01+", removed_mask)
            ],
            "kept": bytes(
                byte for byte, is_removed in zip(data, removed_mask) if not is_removed
            ),
        }
    return cuts


def make_overlapping_texts(count: int, seed: int) -> list[str]:
    """Build texts by concatenating roughly window-sized substrings of a few sources."""
    rng = random.Random(seed)
    sources = [
        random_text(60, 1),
        "".join(rng.choices("ab\x00", k=400)),
        "ha" * 200,
        "é漢😀" * 60,
    ]

    def sample_substring() -> str:
        start = rng.randrange(150)
        return rng.choice([*sources, random_text(60, rng.random())])[
            start : start + rng.randint(1, 130)
        ]

    return [
        "".join(sample_substring() for _ in range(rng.randint(0, 8)))
        for _ in range(count)
    ]


@settings(max_examples=60)
@given(
    st.lists(st.integers(0, 300), min_size=1, max_size=9),
    st.integers(1, 30),
    st.integers(0, 99),
)
def test_merging_front_coded_runs_returns_sorted_order_and_lcp_array(
    sizes, width, seed
):
    rng = np.random.default_rng(seed)
    runs = [
        np.sort(
            string_runs.as_strings(
                (rng.random((n, width)) < 0.1).astype(np.uint8) * 200
            )
        )
        for n in sizes
    ]
    encoded_runs = [
        string_runs.front_encode(run, string_runs.compute_lcp_array(run))
        for run in runs
    ]
    strings = np.concatenate(
        [string_runs.front_decode(run, width) for run in encoded_runs]
    )
    assert np.array_equal(strings, np.concatenate(runs))
    order, lcp = string_runs.merge_runs(
        strings, np.concatenate([run.shared for run in encoded_runs]), np.array(sizes)
    )
    merged = [string.ljust(width, b"\x00") for string in strings[order].tolist()]
    assert sorted(order) == list(range(len(strings))) and merged == sorted(merged)
    assert lcp.tolist() == [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *merged], merged)
    ]


@pytest.mark.parametrize(
    "passages",
    [
        PassageDedupConfig(),
        PassageDedupConfig(bucket_keys=2000, fan_out=3),
        PassageDedupConfig(min_bytes=12),
        PassageDedupConfig(100, 9, bucket_keys=500),
    ],
    ids=["usual", "several levels", "every suffix", "long windows"],
)
def test_removed_spans_match_brute_force_reference(spark, passages):
    texts = [*EDGE_CASE_TEXTS, "a" * 49, "a" * 50, *make_overlapping_texts(250, 2)]
    texts = dict(
        zip(random.Random(0).sample(range(-(1 << 61), 1 << 61), len(texts)), texts)
    )
    result_df = remove_repeated_passages(make_documents_df(spark, texts), passages)
    assert collect_by_id(result_df.drop("text")) == reference_cuts(
        texts, passages.min_bytes
    )


def test_ignores_windows_spanning_documents_and_repeats_within_a_document(spark):
    passage = "".join(random.Random(3).choices("abcdefgh", k=60))
    texts = [
        passage[:30],
        passage[30:],
        f"{passage}+{passage}",
        f"({passage[:49]})",
        f"<{passage[:50]}>",
    ]
    actual = collect_by_id(
        remove_repeated_passages(make_documents_df(spark, texts).coalesce(1))
    )
    assert [actual[doc_id]["text"] for doc_id in range(5)] == [*texts[:4], "<>"]


def test_frequent_phrase_in_distinct_contexts_does_not_skew_buckets(spark):
    texts = [
        f"{seed * 7919:09} all rights reserved by the usual owners now {seed:09}"[::-1]
        for seed in range(3000)
    ]
    shuffle_plan = repeats._plan_shuffle(
        make_documents_df(spark, texts), PassageDedupConfig(bucket_keys=1000)
    )
    chunks = shuffle_plan.anchoring.suffixes(
        np.arange(len(texts)), Texts.of(pa.array(texts))
    )
    bucket_sizes = np.bincount(
        shuffle_plan.anchoring.buckets(
            np.unique(np.concatenate([chunk.keys for chunk in chunks])), 50
        )
    )
    assert (
        len(shuffle_plan.anchoring.crowded)
        and bucket_sizes.max() < 1.5 * bucket_sizes.mean()
    )


def test_plan_hashes_deduplicated_text(spark, small_folder):
    expected = reference_cuts(read_texts(small_folder), 50)
    for row in expected.values():
        row.update(
            n_spans=len(row.pop("spans")),
            kept_sha256=hashlib.sha256(row.pop("kept")).hexdigest(),
        )
    assert collect_by_id(plans.repeated_passages(spark, small_folder)) == expected
