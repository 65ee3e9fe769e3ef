"""Tests for warehouse publishing, scratch directories and CSV I/O."""

import shutil
from contextlib import suppress
from functools import partial
from itertools import product
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.sql.functions import xxhash64

from cratewise import schemas
from cratewise.concurrency import run_concurrently
from cratewise.sources import scratch
from cratewise.sources.csv_files import read_csv, write_csv
from cratewise.sources.files import resolve_arrow_path
from cratewise.sources.layouts import PartitionSpec, partition_by_key_range
from cratewise.sources.warehouse import Warehouse, open_tables
from tests.comparison import assert_same_rows
from tests.rows import collect_records


def ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "a ware%house"))


def test_publish_is_atomic_and_old_versions_stay_readable(spark, warehouse):
    first_draft = warehouse.draft()
    first_draft.replace("a", spark.range(2))
    first_snapshot = first_draft.publish()

    second_draft = warehouse.draft()
    second_draft.replace("a", spark.range(5, 7))
    second_draft.replace("b", spark.range(1))
    assert ids(second_draft["a"]) == [5, 6]
    assert ids(warehouse.snapshot()["a"]) == [0, 1] and "b" not in warehouse.snapshot()

    second_draft.publish()
    assert (
        ids(open_tables(spark, warehouse.root)["a"]) == [5, 6]
        and "b" in warehouse.snapshot()
    )
    assert ids(first_snapshot["a"]) == ids(warehouse.snapshot(1)["a"]) == [0, 1]


@pytest.mark.parametrize("name", ["a", "b"])
def test_stale_draft_is_rejected_and_retry_uses_latest_version(spark, warehouse, name):
    first_draft = warehouse.draft()
    stale_draft = warehouse.draft()
    first_draft.append("a", spark.range(1))
    stale_draft.append(name, spark.range(5, 6))
    published = first_draft.publish()

    with pytest.raises(FileExistsError):
        stale_draft.publish()
    assert (
        warehouse.current_version() == 1
        and warehouse.snapshot().stored == published.stored
    )

    retry_draft = warehouse.draft()
    retry_draft.append(name, spark.range(5, 6))
    retry_draft.publish()
    latest_snapshot = warehouse.snapshot()
    assert [
        key
        for table in sorted(latest_snapshot.stored)
        for key in ids(latest_snapshot[table])
    ] == [0, 5]


def test_only_one_concurrent_publish_succeeds(spark, warehouse):
    drafts = {name: warehouse.draft() for name in "abcdef"}

    def try_publish(name: str) -> str | None:
        drafts[name].notes["writer"] = name
        with suppress(FileExistsError):
            return drafts[name].publish().notes["writer"]

    writers = run_concurrently(spark, *(partial(try_publish, name) for name in drafts))
    assert [name for name in writers if name] == [warehouse.snapshot().notes["writer"]]


def test_current_version_is_latest_for_any_history_length(warehouse):
    for version in range(10):
        assert warehouse.current_version() == version
        warehouse.draft().publish()


def test_copied_warehouse_reads_its_own_files(spark, warehouse, tmp_path):
    draft = warehouse.draft()
    draft.replace("a", spark.range(3))
    draft.publish()
    shutil.copytree(resolve_arrow_path(warehouse.root)[1], tmp_path / "copy")
    copied_df = Warehouse(spark, str(tmp_path / "copy")).snapshot()["a"]
    assert ids(copied_df) == [0, 1, 2] and all(
        "/copy/" in file for file in copied_df.inputFiles()
    )


def test_partition_overwrite_preserves_other_partitions(spark, warehouse):
    draft = warehouse.draft()
    draft.append("a", spark.range(1, 31, 10))
    draft.lay_out("a", PartitionSpec("id div 10"))
    draft.append("a", spark.range(0, 30, 10))
    draft.publish()
    draft = warehouse.draft()
    untouched_segments = [
        segment for segment in draft.stored["a"].segments if segment.part in ("0", "2")
    ]

    partitions = draft.parts_for("a", spark.range(15, 16))
    draft.replace("a", draft.read("a", partitions).filter("id div 10 != 1"), partitions)

    assert ids(draft["a"]) == [0, 1, 20, 21]
    assert len(untouched_segments) == 2 and set(untouched_segments) <= set(
        draft.stored["a"].segments
    )
    assert ids(draft.read("a", {"2"})) == [20, 21]


def test_range_partitions_never_wrap_and_widen_for_sparse_keys(spark):
    dense_spec = partition_by_key_range("id", spark.range(100))
    assert len(dense_spec.parts_of(spark.range(0, 1000 << 28, 1 << 28))) == 1000
    sparse_df = spark.range(5000).select(xxhash64("id").alias("id"))
    assert len(partition_by_key_range("id", sparse_df).parts_of(sparse_df)) <= 16


def test_defaults_fill_missing_columns_but_not_null_values(spark, warehouse):
    draft = warehouse.draft()
    draft.append(
        "order_headers",
        spark.sql("SELECT NULL AS status, 7 AS order_id, 'ignored' AS other"),
    )
    draft.add_columns("order_headers", note=schemas.TEXT)
    (row,) = collect_records(draft["order_headers"])
    assert row == dict.fromkeys([*schemas.ORDER_HEADERS.names, "note"]) | {
        "order_id": 7,
        "source": "system",
    }


def test_scratch_scope_removes_only_folders_created_in_scope(spark):
    outer_dir = Path(
        resolve_arrow_path(scratch.create_scratch_folder(spark, "outside"))[1]
    )
    with scratch.scratch_scope():
        scoped_dir = Path(
            resolve_arrow_path(scratch.create_scratch_folder(spark, "inside"))[1]
        )
        assert scoped_dir.is_dir()
    assert outer_dir.is_dir() and not scoped_dir.exists()


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.create_scratch_folder(
            SimpleNamespace(conf={}, sparkContext=context), "anything"
        )


def test_csv_round_trip_is_lossless(spark, tmp_path):
    special_chars = ' \t\r\n",\\#a🚚\x00\ufeff'
    cells = [
        None,
        "null",
        "\\N",
        *(
            "".join(chars)
            for length in range(5)
            for chars in product(special_chars, repeat=length)
        ),
    ]
    df = spark.createDataFrame(
        pa.table({"first": cells, "number": range(len(cells)), "last": cells[::-1]})
    )
    write_csv(df, str(tmp_path / "rows"))
    assert_same_rows(read_csv(spark, str(tmp_path / "rows"), df.schema), df)


def test_local_scratch_folder_leaves_checkpoint_dir_unchanged(spark, monkeypatch):
    original_checkpoint_dir = spark.sparkContext.getCheckpointDir()
    with monkeypatch.context() as patch:
        patch.setattr(spark.conf, "get", lambda *_: None)
        patch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
        folder = Path(
            resolve_arrow_path(scratch.create_scratch_folder(spark, "trial"))[1]
        )
    assert folder.is_dir() and folder.parent.name.startswith("cratewise-")
    assert spark.sparkContext.getCheckpointDir() == original_checkpoint_dir
