"""Plans that run each corpus operator with its production settings on the tables in a folder.

The folder contains `documents` (doc_id, text, lang), `labels` (doc_id, quality), `benchmark` (item_id, text) and
`pages` (page_id, url, html). Plans report counts and digests; call the operators directly for the texts and files.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    format_string,
    length,
    lit,
    sha2,
    size,
    transform,
)

from cratewise.llm import (
    decontamination,
    languages,
    licenses,
    line_rules,
    near_duplicates,
    packing,
    personal_data,
    quality_model,
    repeats,
    warc,
)
from cratewise.llm.corpus import is_held_out, read_table
from cratewise.sources.scratch import materialize, create_scratch_folder

QUALITY_THRESHOLD = 0.7
SEQUENCE_COLUMNS = (
    "doc_id",
    "start",
    "length",
    "ids_crc32",
    "doc_tokens",
    "sequence_id",
    "offset",
    "bucket",
    "batch",
)


def build_checksummed_pieces(documents: DataFrame) -> DataFrame:
    """Split documents into pieces of up to 1,024 token ids and add a CRC-32 checksum of each piece's ids.

    Uses the byte-level tokenizer in `TOKENIZER_DIR`. `offset` is a piece's position in its sequence, which is always 0
    because each sequence contains a single piece.
    """
    pieces = packing.split_into_pieces(
        documents, str(Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json")
    )
    return pieces.withColumns(
        {"ids_crc32": crc32("token_ids"), "offset": lit(0).cast("long")}
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Return the training sequence, bucket and batch assigned to each document piece."""
    pieces = build_checksummed_pieces(read_table(spark, folder, "documents")).drop(
        "token_ids"
    )
    return packing.bucket_pieces(pieces).select(*SEQUENCE_COLUMNS)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group, using three-word shingles and an 85% similarity threshold."""
    similarity_config = near_duplicates.SimilarityConfig(shingle_words=3, percent=85)
    return near_duplicates.near_duplicate_groups(
        read_table(spark, folder, "documents"), similarity_config
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents, and report removal counts and a digest of the remainder."""
    deduplicated = repeats.remove_repeated_passages(
        read_table(spark, folder, "documents")
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's word statistics, rejected line counts by rule, and whether enough remains to keep it."""
    cleaned = line_rules.clean_lines(read_table(spark, folder, "documents"))
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    reject_columns = (f"n_{reason}_lines" for reason in line_rules.LINE_REJECT_REASONS)
    return cleaned.select(
        "doc_id",
        *count_columns,
        "base_failed",
        "kept",
        "lost_chars",
        "n_lines",
        *reject_columns,
    )


def read_training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Read the labels, excluding the held-out fold."""
    return read_table(spark, folder, "labels").filter(~is_held_out(col("doc_id")))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability of good quality, and whether its label was held out from training."""
    features = materialize(
        quality_model.extract_document_features(read_table(spark, folder, "documents")),
        "statistics",
    )
    model = quality_model.fit_quality_model(
        features, read_training_labels(spark, folder)
    )
    scored = features.select(
        "doc_id",
        is_held_out(col("doc_id")).alias("held_out"),
        model.score(col("statistics")).alias("score"),
    )
    return scored.withColumn(
        "predicted", (col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Return the license families whose notices appear in each document."""
    model = licenses.fit_license_model(licenses.generate_training_examples(spark))
    return licenses.scan_licenses(read_table(spark, folder, "documents"), model)


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and report a digest of the matching items."""
    documents = read_table(spark, folder, "documents")
    benchmark = read_table(spark, folder, "benchmark")
    return decontamination.find_contamination(documents, benchmark).select(
        "doc_id",
        "n_words",
        size("hit_words").cast("long").alias("n_hit"),
        size("items").cast("long").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        (size("hit_words") > 0).alias("contaminated"),
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC files in scratch space, then read them back and report each page's record."""
    archive_dir = create_scratch_folder(spark, "warc")
    warc.write_archives(read_table(spark, folder, "pages"), archive_dir)
    records = warc.read_archives(spark, archive_dir).withColumn(
        "payload_bytes", length("payload").cast("long")
    )
    records = materialize(records.drop("path", "fields", "payload", "url"), "records")
    resolved = warc.resolve_revisits(records, "payload_bytes", "payload_digest")
    return resolved.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's primary language and language mixture, and whether it was held out from training."""
    documents = read_table(spark, folder, "documents")
    held_out = is_held_out(col("doc_id"))
    predictions = languages.identify_languages(
        documents, languages.fit_language_model(documents.filter(~held_out))
    )
    formatted_shares = transform(
        "mixture", lambda entry: format_string("%s:%.3f", entry["lang"], entry["share"])
    )
    mixture = array_join(formatted_shares, ",").alias("mixture")
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", mixture
    )


def _filter_spans_by_kind(*kinds: str) -> Column:
    return F.filter("spans", lambda span: span["kind"].isin(*kinds))


def _format_spans(spans: Column) -> Column:
    return array_join(
        transform(
            spans, lambda s: format_string("%s:%d:%d", s["kind"], s["start"], s["end"])
        ),
        ",",
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII counts by kind, a digest of the PII spans, and all spans including risky terms."""
    return personal_data.find_personal_data(
        read_table(spark, folder, "documents")
    ).select(
        "doc_id",
        *(
            size(_filter_spans_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in personal_data.PII_DETECTORS
        ),
        sha2(
            _format_spans(_filter_spans_by_kind(*personal_data.PII_DETECTORS)), 256
        ).alias("base_sha256"),
        _format_spans(col("spans")).alias("spans"),
    )
