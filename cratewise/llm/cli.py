"""Command-line interface that runs one corpus operator on Parquet tables and writes the result to a new folder.

python -m cratewise.llm drop-near-duplicates DOCUMENTS OUTPUT --percent 85
"""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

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
from cratewise.llm.plans import QUALITY_THRESHOLD
from cratewise.session import build_session
from cratewise.sources.scratch import scratch_scope

Command = Callable[[SparkSession, argparse.Namespace], DataFrame | None]


def _read_warc(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Read the records of all *.warc.gz files under a folder."""
    return warc.read_archives(spark, args.input)


def _write_warc(spark: SparkSession, args: argparse.Namespace) -> None:
    """Archive pages (page_id, url, html), storing each payload once."""
    warc.write_archives(spark.read.parquet(args.input), args.output)


def _clean_lines(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Remove navigation, boilerplate and unpunctuated lines, and mark the documents worth keeping."""
    return line_rules.clean_lines(spark.read.parquet(args.input))


def _filter_quality(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Learn quality from the labelled documents, and keep all that score well."""
    documents = spark.read.parquet(args.input)
    features_df = quality_model.extract_document_features(documents)
    model = quality_model.fit_quality_model(
        features_df, spark.read.parquet(args.labels)
    )
    return quality_model.filter_by_quality(documents, model, args.threshold)


def _identify_languages(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Give each document's mixture of languages."""
    model = languages.fit_language_model(
        spark.read.parquet(args.examples or args.input)
    )
    return languages.identify_languages(spark.read.parquet(args.input), model)


def _scan_licenses(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Give the licence families whose notices each document carries."""
    examples = (
        spark.read.parquet(args.examples)
        if args.examples
        else licenses.generate_training_examples(spark)
    )
    return licenses.scan_licenses(
        spark.read.parquet(args.input), licenses.fit_license_model(examples)
    )


def _drop_near_duplicates(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Keep the first document of each group of near copies."""
    config = near_duplicates.SimilarityConfig(args.shingle_words, args.percent)
    return near_duplicates.drop_near_duplicates(spark.read.parquet(args.input), config)


def _remove_repeated_passages(
    spark: SparkSession, args: argparse.Namespace
) -> DataFrame:
    """Cut out the passages that a document with a smaller id also has."""
    config = repeats.PassageDedupConfig(args.min_bytes)
    return repeats.remove_repeated_passages(
        spark.read.parquet(args.input), config
    ).drop("kept")


def _drop_contaminated(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Keep the documents that hold no passage of a benchmark."""
    documents = spark.read.parquet(args.input)
    benchmark = spark.read.parquet(args.benchmark)
    return decontamination.drop_contaminated(documents, benchmark, args.window_words)


def _redact_pii(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Replace personal data and the terms that reveal it."""
    policy = personal_data.DisclosurePolicy(args.threshold, everywhere=args.everywhere)
    return personal_data.sanitise(spark.read.parquet(args.input), policy)


def _pack_sequences(spark: SparkSession, args: argparse.Namespace) -> None:
    """Cut documents into token sequences, with one subfolder for each length."""
    documents = spark.read.parquet(args.input)
    chunks_df = packing.split_into_pieces(
        documents, args.tokenizer, args.max_length, args.end_id
    )
    packing.write_buckets(packing.bucket_pieces(chunks_df), args.output)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="python -m cratewise.llm", description="Run one corpus operator."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler: Command) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.add_argument(
            "input", help="what to read; documents are Parquet with doc_id and text"
        )
        command.add_argument("output", help="a new folder for the result")
        command.set_defaults(run=handler)
        return command

    add_command("read-warc", _read_warc)
    add_command("write-warc", _write_warc)
    add_command("clean-lines", _clean_lines)

    command = add_command("keep-good", _filter_quality)
    command.add_argument(
        "--labels", required=True, help="Parquet with doc_id and a quality of 0 or 1"
    )
    command.add_argument(
        "--threshold",
        type=float,
        default=QUALITY_THRESHOLD,
        help="the least score that is kept",
    )

    command = add_command("identify-languages", _identify_languages)
    command.add_argument(
        "--examples", help="documents with a lang to learn from; by default the input"
    )

    command = add_command("scan-licenses", _scan_licenses)
    command.add_argument(
        "--examples",
        help="Parquet with paragraph and family; by default the standard notices",
    )

    command = add_command("drop-near-duplicates", _drop_near_duplicates)
    command.add_argument(
        "--shingle-words",
        type=int,
        default=near_duplicates.SimilarityConfig.shingle_words,
    )
    command.add_argument(
        "--percent",
        type=int,
        default=near_duplicates.SimilarityConfig.percent,
        help="the least similarity",
    )

    command = add_command("cut-repeats", _remove_repeated_passages)
    command.add_argument(
        "--min-bytes",
        type=int,
        default=repeats.PassageDedupConfig.min_bytes,
        help="the shortest repeat",
    )

    command = add_command("drop-contaminated", _drop_contaminated)
    command.add_argument(
        "--benchmark", required=True, help="Parquet with item_id and text"
    )
    command.add_argument(
        "--window-words",
        type=int,
        default=10,
        help="how many words in a row make a hit",
    )

    command = add_command("sanitise", _redact_pii)
    command.add_argument(
        "--threshold", type=float, default=personal_data.DisclosurePolicy.threshold
    )
    command.add_argument(
        "--everywhere",
        action="store_true",
        help="replace revealing terms in all documents",
    )

    command = add_command("pack", _pack_sequences)
    command.add_argument(
        "--tokenizer", required=True, help="a JSON file of the tokenizers library"
    )
    command.add_argument("--max-length", type=int, default=1024, help="a power of two")
    command.add_argument(
        "--end-id", type=int, default=0, help="the id that closes each document"
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a command. Existing output is never overwritten, and scratch tables are cleaned up on exit."""
    args = _build_parser().parse_args(argv)
    with scratch_scope():
        if (result_df := args.run(spark or build_session(), args)) is not None:
            result_df.write.parquet(args.output)
