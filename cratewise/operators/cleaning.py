"""Parse and validate raw export rows, and reconcile row counts per file."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count_distinct,
    count_if,
    lit,
    nullif,
    when,
)

from cratewise import schemas
from cratewise.functions import parsing
from cratewise.operators.relational import as_lookup, prepare_for_skew_join

# Label appended to `reject_reason` for each null column. Clerks filter on these exact strings, leading pipes included.
REJECT_LABELS = {
    "qty_cartons": "null_qty",
    "product_id": "|unmatched_product",
    "order_date": "|bad_date",
}

_PARSERS = {
    "order_date": parsing.parse_date,
    "qty_cartons": parsing.parse_quantity,
    "unit_price": parsing.parse_money,
    "unit_cost": parsing.parse_money,
}


def count_canonical_names(products: DataFrame) -> DataFrame:
    """Return the product count and minimum product id for each canonical name."""
    return products.groupBy(
        parsing.canonical_name(col("product_name")).alias("canon")
    ).agg(F.count("*").alias("product_count"), F.min("product_id").alias("product_id"))


def match_products(
    df: DataFrame, products: DataFrame, name_col: str = "product"
) -> DataFrame:
    """Add the canonical name (`canon`) and its `product_id`, which is null unless exactly one product matches."""
    unambiguous = (
        count_canonical_names(products)
        .filter(col("product_count") == 1)
        .drop("product_count")
    )
    canonicalized = df.withColumn("canon", parsing.canonical_name(col(name_col)))
    return canonicalized.join(
        as_lookup(prepare_for_skew_join(unambiguous)), "canon", "left"
    )


def reject_reason(labels: Mapping[str, str] = REJECT_LABELS) -> Column:
    """Concatenate the labels of all required columns that are null. Return null for a valid row."""
    reasons = [when(col(column).isNull(), label) for column, label in labels.items()]
    return nullif(concat_ws("", *reasons), lit(""))


def clean_rows(
    export: DataFrame, products: DataFrame, labels: Mapping[str, str] = REJECT_LABELS
) -> DataFrame:
    """Parse export rows, match products and add `reject_reason`. Original values are kept in `raw_` columns."""
    parsed = export.withColumnsRenamed(
        {name: f"raw_{name}" for name in _PARSERS}
    ).withColumns({name: parse(col(f"raw_{name}")) for name, parse in _PARSERS.items()})
    return match_products(parsed, products).withColumn(
        "reject_reason", reject_reason(labels)
    )


def is_valid_row() -> Column:
    """Return whether a row from `clean_rows` has no reject reason."""
    return col("reject_reason").isNull()


def get_rejected_rows(df: DataFrame) -> DataFrame:
    """Return the rejected rows from `clean_rows` in the quarantine schema."""
    return df.filter(~is_valid_row()).select(*schemas.REJECTS.names)


def count_reject_reasons(df: DataFrame) -> DataFrame:
    """Count rejected rows and distinct source files for each full `reject_reason` string."""
    return (
        get_rejected_rows(df)
        .groupBy("reject_reason")
        .agg(
            F.count("*").alias("row_count"),
            count_distinct("source_file").alias("file_count"),
        )
    )


def match_product_spellings(export: DataFrame, products: DataFrame) -> DataFrame:
    """Map each distinct product spelling to its canonical name and product, deduplicating before matching."""
    spellings = (
        export.filter(col("product").isNotNull())
        .groupBy(col("product").alias("spelling"))
        .agg(F.count("*").alias("row_count"))
    )
    exact_match = col("spelling").eqNullSafe(col("product_name")).alias("exact_match")
    return (
        match_products(spellings, products, "spelling")
        .join(products.select("product_id", "product_name"), "product_id", "left")
        .select("spelling", "canon", "product_id", exact_match, "row_count")
    )


def date_shape() -> Column:
    """Classify the raw date format of a row from `clean_rows` as `iso`, `slash` or `other` (including null)."""
    raw_date = col("raw_order_date")
    is_iso = raw_date.rlike(parsing.ISO_DATE_PATTERN)
    is_slash = raw_date.rlike(parsing.SLASH_DATE_PATTERN)
    return when(is_iso, "iso").when(is_slash, "slash").otherwise("other")


def reconcile_files(df: DataFrame) -> DataFrame:
    """Summarize `clean_rows` output per file: row counts by outcome, and orders with and without valid rows."""
    counts = {
        "rows_in": F.count("*"),
        "iso_dates": count_if(date_shape() == "iso"),
        "slash_dates": count_if(date_shape() == "slash"),
        "unparsed_dates": count_if(col("order_date").isNull()),
        "unmatched_rows": count_if(col("product_id").isNull()),
        "clean_rows": count_if(is_valid_row()),
    }
    has_valid_rows = col("clean_rows") > 0
    file_counts = (
        df.groupBy("source_file", "order_id")
        .agg(*(count.alias(name) for name, count in counts.items()))
        .groupBy("source_file")
        .agg(
            *(F.sum(name).alias(name) for name in counts),
            F.count(when(has_valid_rows, col("order_id"))).alias("order_count"),
            F.count(when(~has_valid_rows, col("order_id"))).alias("lost_orders"),
        )
    )
    rows_in = col("rows_in")
    return file_counts.select(
        "source_file",
        "rows_in",
        "iso_dates",
        "slash_dates",
        (rows_in - col("iso_dates") - col("slash_dates")).alias("other_dates"),
        "unparsed_dates",
        "unmatched_rows",
        (col("unmatched_rows") / rows_in).alias("unmatched_rate"),
        (rows_in - col("clean_rows")).alias("quarantined"),
        "clean_rows",
        "order_count",
        "lost_orders",
    )
