"""End-to-end tests for the corpus CLI commands. All texts and addresses are synthetic."""

import os
from collections.abc import Callable
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from cratewise.llm.cli import main
from tests.llm.corpora import random_text, write_corpus

TEXTS = [
    f"{random_text(55, 1)}.",
    f"{random_text(55, 1)}.",
    f"Home\n{random_text(55, 2)} jo@example.com.\nReleased under the MIT License.",
    "BUY### NOW!! " * 40,
]


@pytest.fixture(scope="module")
def corpus(tmp_path_factory) -> str:
    return write_corpus(
        tmp_path_factory.mktemp("corpus"),
        documents=[
            {"doc_id": n, "text": text, "lang": "ads" if n == 3 else "en"}
            for n, text in enumerate(TEXTS)
        ],
        labels=[{"doc_id": n, "quality": int(n != 3)} for n in range(len(TEXTS))],
        benchmark=[{"item_id": 1, "text": random_text(12, 2)}],
        pages=[
            {"page_id": n, "url": f"https://example.com/{n}", "html": "<p>same</p>"}
            for n in range(2)
        ],
    )


@pytest.fixture
def run(spark, corpus, tmp_path) -> Callable[..., list[dict]]:
    """Return a function that runs a command on the documents and returns its output rows sorted by ID."""

    def run_command(command: str, *options: str) -> list[dict]:
        main(
            [command, f"{corpus}/documents.parquet", str(tmp_path / command), *options],
            spark,
        )
        return pq.read_table(tmp_path / command).sort_by("doc_id").to_pylist()

    return run_command


def test_filter_commands_write_retained_documents(run, corpus):
    def get_retained_ids(*args: str) -> list[int]:
        return [row["doc_id"] for row in run(*args)]

    assert get_retained_ids("keep-good", "--labels", f"{corpus}/labels.parquet") == [
        0,
        1,
        2,
    ]
    assert get_retained_ids("drop-near-duplicates", "--percent", "90") == [0, 2, 3]
    assert get_retained_ids(
        "drop-contaminated", "--benchmark", f"{corpus}/benchmark.parquet"
    ) == [0, 1, 3]


def test_transform_commands_write_updated_text(run):
    assert run("clean-lines")[2]["text"] == TEXTS[2].removeprefix("Home\n")
    assert [row["text"] for row in run("cut-repeats")] == [TEXTS[0], "", *TEXTS[2:]]
    assert run("sanitise")[2]["text"] == TEXTS[2].replace("jo@example.com", "[EMAIL]")


def test_labelling_commands_write_one_row_per_document(run):
    assert [row["lang_pred"] for row in run("identify-languages")] == [
        "en",
        "en",
        "en",
        "ads",
    ]
    assert [row["n_confirmed"] for row in run("scan-licenses")] == [0, 0, 1, 0]


def test_pack_partitions_output_by_length_bucket(run):
    tokenizer_path = str(Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json")
    sequences = run("pack", "--tokenizer", tokenizer_path, "--max-length", "16")
    assert all(
        len(sequence["token_ids"]) == 4 << sequence["bucket"] for sequence in sequences
    )
    assert max(sequence["length"] for sequence in sequences) == 16


def test_warc_round_trip(spark, corpus, tmp_path):
    main(["write-warc", f"{corpus}/pages.parquet", str(tmp_path / "archives")], spark)
    main(["read-warc", str(tmp_path / "archives"), str(tmp_path / "records")], spark)
    records = pq.read_table(tmp_path / "records").sort_by("page_id")
    assert records["record_type"].to_pylist() == ["response", "revisit"]
    assert records["payload"][0].as_py() == b"<p>same</p>"


def test_existing_output_path_is_not_overwritten(spark, corpus):
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        main(["clean-lines", f"{corpus}/documents.parquet", corpus], spark)
