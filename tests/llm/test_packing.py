"""Test sequence packing against the reference tokenizer."""

import os
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cratewise.llm import packing, plans
from cratewise.llm.tokens import load_encoder
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    read_texts,
)
from tests.rows import collect_records
from tests.sessions import configured

BYTE_LEVEL_TOKENIZER_PATH = str(Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json")
WORD_LEVEL_TOKENIZER_PATH = str(Path(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json")
FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0\u2003\u3000|'aZ7é漢😀.",
    "  ",
    "'s",
    "'ll",
    "| |",
    "<|endoftext|>",
    "the",
]


def reference_token_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(BYTE_LEVEL_TOKENIZER_PATH)


@pytest.fixture(scope="module")
def encode():
    return load_encoder(Path(BYTE_LEVEL_TOKENIZER_PATH).read_text(encoding="utf-8"))


@settings(max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join) | st.text(),
        min_size=1,
        max_size=4,
    )
)
def test_fast_encoder_matches_reference_tokenizer(tokenizer, encode, texts):
    token_ids, counts = encode(pa.array(texts))
    assert [part.tolist() for part in np.split(token_ids, np.cumsum(counts)[:-1])] == [
        reference_token_ids(tokenizer, t) for t in texts
    ]


def test_encodes_over_a_million_consecutive_spaces(tokenizer, encode):
    token_ids, _ = encode(pa.array([" " * 1_100_000 + "x"]))
    assert token_ids.tolist() == reference_token_ids(
        tokenizer, " "
    ) * 1_099_999 + reference_token_ids(tokenizer, " x")


@pytest.mark.parametrize(
    "tokenizer_file", [BYTE_LEVEL_TOKENIZER_PATH, WORD_LEVEL_TOKENIZER_PATH]
)
def test_pieces_follow_binary_decomposition_and_reconstruct_document(
    spark, tokenizer_file
):
    texts = [*EDGE_CASE_TEXTS, *(random_text(count, count) for count in range(1, 40))]
    pieces_by_doc = defaultdict(list)
    for piece in collect_records(
        packing.split_into_pieces(
            make_documents_df(spark, texts), tokenizer_file, 64, 7
        ).orderBy("start")
    ):
        pieces_by_doc[piece["doc_id"]].append(piece)
    reference_tokenizer = Tokenizer.from_file(tokenizer_file)
    for doc_id, text in enumerate(texts):
        expected_ids, pieces = [
            *reference_token_ids(reference_tokenizer, text),
            7,
        ], pieces_by_doc[doc_id]
        lengths = [64] * (len(expected_ids) // 64) + [
            power for power in (32, 16, 8, 4, 2, 1) if len(expected_ids) & power
        ]
        assert (
            [piece["length"] for piece in pieces]
            == [len(piece["token_ids"]) // 4 for piece in pieces]
            == lengths
        )
        assert [piece["start"] for piece in pieces] == np.cumsum([0, *lengths])[
            :-1
        ].tolist()
        assert (
            np.frombuffer(
                b"".join(piece["token_ids"] for piece in pieces), "<u4"
            ).tolist()
            == expected_ids
        )
        assert {piece["doc_tokens"] for piece in pieces} == {len(expected_ids)}


def test_batches_have_uniform_sequence_length_and_only_last_is_partial(spark, tmp_path):
    documents_df = make_documents_df(
        spark,
        [random_text(random.Random(seed).randint(1, 60), seed) for seed in range(150)],
    )
    pieces_df = packing.split_into_pieces(documents_df, BYTE_LEVEL_TOKENIZER_PATH, 32)
    sequences_df = packing.bucket_pieces(pieces_df, batch_tokens=64)
    rows = collect_records(sequences_df.orderBy("sequence_id"))
    assert [row["sequence_id"] for row in rows] == list(range(len(rows)))
    assert [1 << row["bucket"] for row in rows] == sorted(
        (row["length"] for row in rows), reverse=True
    )
    for bucket, size in Counter(row["bucket"] for row in rows).items():
        assert [row["batch"] for row in rows if row["bucket"] == bucket] == [
            n // (64 >> bucket) for n in range(size)
        ]
    with configured(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert_same_rows(
            packing.bucket_pieces(pieces_df.repartition(5), batch_tokens=64),
            sequences_df,
        )
    packing.write_buckets(sequences_df, str(tmp_path / "buckets"))
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "buckets")).select(*sequences_df.columns),
        sequences_df,
    )


def test_plan_checksums_every_token_exactly_once(spark, small_folder, tokenizer):
    token_ids_by_doc = {
        doc_id: [*reference_token_ids(tokenizer, text), 0]
        for doc_id, text in read_texts(small_folder).items()
    }
    tokens_seen = Counter()
    for row in collect_records(
        plans.packed_sequences(spark, small_folder).orderBy("start")
    ):
        assert (row["start"], row["offset"], row["length"].bit_count()) == (
            tokens_seen[row["doc_id"]],
            0,
            1,
        )
        tokens_seen[row["doc_id"]] += row["length"]
        expected_ids = np.array(
            token_ids_by_doc[row["doc_id"]][row["start"] : tokens_seen[row["doc_id"]]],
            "<u4",
        )
        assert row["ids_crc32"] == zlib.crc32(expected_ids) and row["length"] <= 1024
    assert tokens_seen == {
        doc_id: len(token_ids) for doc_id, token_ids in token_ids_by_doc.items()
    }


def test_max_piece_length_must_be_power_of_two(spark):
    with pytest.raises(ValueError, match="power of two"):
        packing.split_into_pieces(
            make_documents_df(spark, []), BYTE_LEVEL_TOKENIZER_PATH, 1000
        )
