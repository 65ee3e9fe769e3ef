"""Helpers for building small synthetic corpora and collecting results by ID."""

import random
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.comparison import assert_same_rows

CORPUS_SCHEMAS = {
    "documents": {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    },
    "labels": {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()},
    "benchmark": {"item_id": pa.int64(), "text": pa.string()},
    "pages": {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()},
}

# Synthetic edge cases: null, empty, whitespace only, control and multibyte characters, a very long word, long repeats.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "x",
    "Ünï ÇÖDÉ 😀 漢字\xa0no\u2003break \x00 nul\x85next\ufeff",
    "a" * 70_000,
    "again and " * 6_000,
    "again and " * 6_000,
]


def random_words(count: int, seed: int) -> list[str]:
    """Generate random words that are unlikely to repeat."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghiklmnoprstuvé", k=rng.randint(3, 9)))
        for _ in range(count)
    ]


def random_text(count: int, seed: int) -> str:
    return " ".join(random_words(count, seed))


def table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), pa.schema(CORPUS_SCHEMAS[name]))


def index_texts(
    texts: Sequence[str | None] | Mapping[int, str | None],
) -> dict[int, str | None]:
    return dict(texts) if isinstance(texts, Mapping) else dict(enumerate(texts))


def make_documents_df(
    spark: SparkSession, texts: Sequence[str | None] | Mapping[int, str | None]
) -> DataFrame:
    """Build a documents DataFrame with three partitions. IDs start at 0 unless `texts` is keyed by ID."""
    rows = (
        {"doc_id": doc_id, "text": text} for doc_id, text in index_texts(texts).items()
    )
    return spark.createDataFrame(table("documents", rows)).repartition(3, "doc_id")


def write_corpus(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write all corpus tables to a folder and return its path. Omitted tables are empty."""
    for name in CORPUS_SCHEMAS:
        pq.write_table(table(name, tables.get(name, [])), folder / f"{name}.parquet")
    return str(folder)


def read_texts(folder: str) -> dict[int, str | None]:
    documents = pq.read_table(Path(folder) / "documents.parquet")
    return dict(zip(documents["doc_id"].to_pylist(), documents["text"].to_pylist()))


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict[int, dict]:
    """Collect rows into a dict keyed by ID, asserting that the IDs are unique."""
    rows = df.toArrow().to_pylist()
    rows_by_id = {row.pop(key): row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def assert_matches_corpus_sql(result: DataFrame, folder: str, sql: str) -> None:
    """Assert that a result has the same column names, types and rows as a SQL query over a folder's corpus tables."""
    with duckdb.connect() as conn:
        for name in CORPUS_SCHEMAS:
            conn.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        actual = result.toArrow()
        expected = conn.sql(sql).to_arrow_table()
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_same_rows(actual, expected)
