"""Build training sequences from raw documents: filter, deduplicate, decontaminate, mask PII and pack.

Each stage takes a session, the previous stage's output and the input table directory. Rows with a null id are
dropped, duplicate ids are counted once, other columns pass through unchanged, and empty input gives empty output.
Stages that send text to Python workers set the Arrow batch size limit themselves, so each can also run standalone.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py TABLES OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from cratewise.llm import (
    decontamination,
    near_duplicates,
    packing,
    personal_data,
    plans,
    quality_model,
)
from cratewise.llm.corpus import read_table
from cratewise.session import build_session
from cratewise.sources.scratch import materialize

# Each task holds several copies of a batch across the JVM and Python, so Spark's 64 MB default uses too much memory.
_ARROW_BATCH_BYTES = 3 << 20


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", _ARROW_BATCH_BYTES)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled documents in `sf_dir` and drop the documents it rejects."""
    _limit_arrow_batch_size(spark)
    labels = plans.read_training_labels(spark, sf_dir)
    features = quality_model.extract_document_features(
        read_table(spark, sf_dir, "documents")
    )
    model = quality_model.fit_quality_model(features, labels)
    return quality_model.filter_by_quality(docs, model, plans.QUALITY_THRESHOLD)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster (5-word shingles, similarity >= 0.8)."""
    _limit_arrow_batch_size(spark)
    return near_duplicates.drop_near_duplicates(docs)


def remove_benchmark_overlap(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a 10-word n-gram with a benchmark item or contain a shorter item in full."""
    _limit_arrow_batch_size(spark)
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and the terms that reveal it, and recompute `n_chars` if present."""
    masked = personal_data.sanitise(docs)
    return (
        masked.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else masked
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into sequences with `token_ids` and shuffle them into batches of equal sequence length."""
    _limit_arrow_batch_size(spark)
    return packing.bucket_pieces(plans.build_checksummed_pieces(docs)).select(
        *plans.SEQUENCE_COLUMNS, "token_ids"
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_overlap),
    ("pii", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn a folder of documents into buckets of training sequences."
    )
    parser.add_argument(
        "tables", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the sequences")
    args = parser.parse_args()
    packing.write_buckets(run(build_session(), args.tables), args.output)


if __name__ == "__main__":
    main()
