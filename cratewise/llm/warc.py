"""Write pages to WARC archives, and read archives in byte-range splits so that many tasks can share one large file.

Each task scans its split for the gzip magic bytes, accepts a candidate only if it decodes to a WARC record, and
reads the records that start inside the split. Files are opened through PyArrow file systems.
"""

import datetime as dt
import uuid
from collections.abc import Iterator
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    least,
    length,
    lit,
    make_valid_utf8,
    sequence,
    sha2,
    struct,
    unhex,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from cratewise.llm.corpus import deduplicate_by_id
from cratewise.llm.warc_records import (
    ArchiveReader,
    ArchiveMember,
    encode_record,
    sha1_base32,
)
from cratewise.operators.relational import prepare_for_skew_join
from cratewise.sources.files import Folder, resolve_arrow_path
from cratewise.sources.scratch import materialize

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_URI_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="
_BATCH_BYTES = 4 << 20
_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "fields": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "payload_digest": pa.string(),
    }
)


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (
        row
        for batch in batches
        for start in range(0, len(batch), 256)
        for row in batch[start : start + 256].to_pylist()
    )


def _encode_target_uri(url: str | None) -> str:
    return quote(url or "about:blank", safe=_URI_SAFE_CHARS)


def _make_record_id(page_id: int, url: str | None, date: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{date}/{page_id}/{url}').urn}>"


def _encode_page(page: dict, date: str) -> bytes:
    http_header = _HTTP_HEADER_TEMPLATE % len(page["payload"])
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": _make_record_id(page["page_id"], page["url"], date),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{sha1_base32(page['payload'])}",
        "Page-ID": str(page["page_id"]),
        "Content-Type": "application/http;msgtype=response",
    }
    if (original := page["original"]) is None:
        return encode_record(fields, http_header + page["payload"])
    revisit_fields = {
        "WARC-Type": "revisit",
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": _make_record_id(original["page_id"], original["url"], date),
        "WARC-Refers-To-Target-URI": _encode_target_uri(original["url"]),
        "WARC-Refers-To-Date": date,
    }
    return encode_record(fields | revisit_fields, http_header)


def _write_archive(
    folder_uri: str, date: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Stream a partition's pages into one file. Retried or speculative tasks leave a single complete copy."""
    pages = _iter_rows(batches)
    if (first_page := next(pages, None)) is None:
        return
    filesystem, folder = resolve_arrow_path(folder_uri)
    temp_path = f"{folder}/.{uuid.uuid4().hex}.pending"
    file_name = f"pages-{TaskContext.get().partitionId():06}.warc.gz"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=_BATCH_BYTES
    ) as stream:
        for record_count, page in enumerate(chain([first_page], pages), start=1):
            stream.write(_encode_page(page, date))
        file_size = stream.tell()
    filesystem.move(temp_path, f"{folder}/{file_name}")
    yield pa.record_batch(
        {"name": [file_name], "records": [record_count], "bytes": [file_size]}
    )


def _find_duplicate_payloads(pages_df: DataFrame, min_bytes: int) -> DataFrame:
    """Return the pages with a duplicate payload, each with the lowest-id page that has that payload as `original`."""
    eligible_df = pages_df.where(length("payload") >= min_bytes)
    digests_df = materialize(
        eligible_df.select(
            "page_id", "url", unhex(sha2("payload", 256)).alias("digest")
        ),
        "digests",
    )
    digest_stats_df = digests_df.groupBy("digest").agg(
        F.min("page_id").alias("first"), count("*").alias("copies")
    )
    duplicates_df = digests_df.join(
        prepare_for_skew_join(digest_stats_df.where(col("copies") > 1)), "digest"
    ).where("page_id != first")
    originals_df = digests_df.select(
        col("page_id").alias("first"), struct("page_id", "url").alias("original")
    )
    return materialize(
        duplicates_df.join(originals_df, "first").select("page_id", "original"),
        "revisits",
    )


def write_archives(
    pages_df: DataFrame,
    folder: str,
    captured_at: dt.datetime | None = None,
    min_revisit_bytes: int = 0,
) -> DataFrame:
    """Write one WARC record per page (`page_id`, `url`, `html`) to an empty folder.

    Return the `name`, `records` and `bytes` of each file. The payload is the UTF-8 encoded HTML, or empty if it is
    null. Among pages with identical payloads of at least `min_revisit_bytes`, the one with the smallest id is
    written as a response and the rest as revisit records. A missing URL becomes `about:blank`. Rows are
    deduplicated with `deduplicate_by_id`, and empty input produces no files.
    """
    output_folder = Folder(pages_df.sparkSession, folder).create()
    if output_folder.names():
        raise FileExistsError(f"{output_folder.uri} is not empty")
    date = f"{(captured_at or dt.datetime.now()).astimezone(dt.UTC):%Y-%m-%dT%H:%M:%SZ}"
    deduplicated_df = deduplicate_by_id(
        pages_df.select(col("page_id").cast("long"), "url", "html"), "page_id", "html"
    )
    payload = coalesce("html", lit("")).cast("binary")
    deduplicated_df = deduplicated_df.select(
        "page_id", make_valid_utf8("url").alias("url"), payload.alias("payload")
    )
    with_originals_df = deduplicated_df.join(
        _find_duplicate_payloads(deduplicated_df, min_revisit_bytes), "page_id", "left"
    )
    files_df = with_originals_df.mapInArrow(
        partial(_write_archive, output_folder.uri, date),
        "name string, records long, bytes long",
    )
    return materialize(files_df, "archives")


def _iter_members(split: dict) -> Iterator[ArchiveMember]:
    filesystem, path = resolve_arrow_path(split["path"])
    resume_offset = split["resume"]
    with filesystem.open_input_file(path) as file:
        start = max(split["start"], resume_offset)
        yield from ArchiveReader(file).members(
            start, split["end"], at_record=start == resume_offset
        )


def _add_end_offsets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add a `reach` column with the end offset of the last record in each split."""
    for batch in batches:
        end_offsets = [
            max((member.end for member in _iter_members(row)), default=0)
            for row in batch.to_pylist()
        ]
        yield batch.append_column("reach", pa.array(end_offsets, pa.int64()))


def _read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for split in _iter_rows(batches):
        for member in _iter_members(split):
            values = (
                split["path"],
                member.offset,
                member.fields,
                payload := member.payload,
                sha1_base32(payload),
            )
            rows.append(dict(zip(_RECORD_SCHEMA.names, values)))
            buffered_bytes += len(payload) + member.end - member.offset
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def read_archives(
    spark: SparkSession, folder: str, split_bytes: int = 16 << 20, may_nest: bool = True
) -> DataFrame:
    """Read the records of all `*.warc.gz` files under a folder. The result does not depend on `split_bytes`.

    The columns are `path`, `offset`, `fields` (keyed by lowercase name), `payload`, `payload_digest` (computed from
    the payload as read), `record_type`, `record_id`, `refers_to_record`, `url` and `page_id`. A corrupt region of a
    file produces one row of type `damaged`, and the records after it are still read.

    If a payload is itself an archive that gzip stored uncompressed, a task that starts inside it would mistake the
    nested records for top-level ones. A first pass therefore finds where the records of earlier splits end. Set
    `may_nest=False` to skip that pass when there are no such payloads.
    """
    files_df = spark.read.load(
        folder, "binaryFile", pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    num_partitions = (
        Folder(spark, folder).size() // split_bytes
        + spark.sparkContext.defaultParallelism
    )
    split_start = explode(sequence(lit(0), col("length") - 1, lit(split_bytes))).alias(
        "start"
    )
    splits_df = (
        files_df.where(col("length") > 0)
        .select("path", "length", split_start)
        .select(
            "path", "start", least(col("start") + split_bytes, "length").alias("end")
        )
        .withColumn("resume", lit(0).cast("long"))
        .repartition(num_partitions)
    )
    if may_nest:
        end_offsets_df = splits_df.mapInArrow(
            _add_end_offsets,
            "path string, start long, end long, resume long, reach long",
        )
        preceding_window = (
            Window.partitionBy("path")
            .orderBy("start")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        splits_df = end_offsets_df.withColumn(
            "resume", zeroifnull(F.max("reach").over(preceding_window))
        ).repartition(num_partitions)
    fields = col("fields")
    return splits_df.mapInArrow(
        _read_ranges, from_arrow_schema(_RECORD_SCHEMA)
    ).withColumns(
        {
            "record_type": coalesce(fields["warc-type"], lit("damaged")),
            "record_id": fields["warc-record-id"],
            "refers_to_record": fields["warc-refers-to"],
            "url": fields["warc-target-uri"],
            "page_id": fields["page-id"].try_cast("long"),
        }
    )


def resolve_revisits(records_df: DataFrame, *inherited_columns: str) -> DataFrame:
    """Fill each revisit's `inherited_columns` from the response it refers to, and add its page id as `refers_to`.

    These columns are null if the response is not in `records_df`. The input is scanned twice.
    """
    originals_df = (
        records_df.where(col("record_type") == "response")
        .groupBy(col("record_id").alias("_wanted"))
        .agg(F.min(struct("page_id", *inherited_columns)).alias("_original"))
    )
    is_revisit = col("record_type") == "revisit"
    original = col("_original")
    join_key = when(is_revisit, col("refers_to_record")).otherwise(col("record_id"))
    return (
        records_df.withColumn("_wanted", join_key)
        .join(prepare_for_skew_join(originals_df), "_wanted", "left")
        .withColumns(
            {
                name: when(is_revisit, original[name]).otherwise(col(name))
                for name in inherited_columns
            }
        )
        .select(
            *records_df.columns,
            when(is_revisit, original["page_id"]).alias("refers_to"),
        )
    )
