"""Data quality checks. Checks return their results as DataFrames; only `enforce_constraints` raises."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat_ws,
    count,
    count_if,
    lit,
    sort_array,
    when,
)
from pyspark.sql.types import AtomicType, StructField

from cratewise import schemas
from cratewise.functions.numbers import ratio, total
from cratewise.functions.parsing import canonical_name
from cratewise.functions.text import as_text
from cratewise.functions.vectors import is_well_formed
from cratewise.operators import views
from cratewise.operators.relational import (
    aggregate_rows,
    as_lookup,
    sum_counts,
    union_all,
)
from cratewise.sources.tables import Tables


class ConstraintError(ValueError):
    """Raised when staged tables violate a warehouse constraint and must not be published."""


def find_duplicate_keys(df: DataFrame, rule: str, *key_cols: Column | str) -> DataFrame:
    """Return key values that occur in more than one row, with composite keys joined by `|`."""
    counts = df.groupBy(*key_cols).agg(count("*").alias("row_count"))
    key_text = concat_ws(
        "|", *(counts[name].cast("string") for name in counts.columns[:-1])
    )
    return counts.filter(col("row_count") > 1).select(
        lit(rule).alias("rule"), key_text.alias("key_text"), "row_count"
    )


def find_unique_key_violations(tables: Tables) -> DataFrame:
    """Find duplicate primary keys, name collisions and violations of each fact table's grain."""
    rules = {
        "line_grain": ("order_lines", "order_id", "product_id"),
        "delivery_grain": ("deliveries", "order_id"),
        "storage_grain": ("storage_costs", "product_id", "cost_date"),
        "supplier_name": ("suppliers", "supplier_name"),
        "canonical_name": (
            "products",
            canonical_name(col("product_name")).alias("canon"),
        ),
        **{
            name: (name, schemas.primary_key(name))
            for name in schemas.DIMENSIONS + schemas.FACTS
        },
    }
    return union_all(
        find_duplicate_keys(tables[table], rule, *key_cols)
        for rule, (table, *key_cols) in rules.items()
    )


def find_orphan_rows(tables: Tables, fk: schemas.ForeignKey) -> DataFrame:
    """Return the child rows whose foreign key has no match in the parent table."""
    children = tables[fk.table]
    if fk.parent == "dates":
        return children.filter(~tables.calendar.covers(fk.column))
    parent_keys = tables[fk.parent].select(
        col(schemas.primary_key(fk.parent)).alias(fk.column)
    )
    return children.join(parent_keys, fk.column, "left_anti")


def flag_broken_foreign_keys(
    df: DataFrame, table_name: str, parents: Tables
) -> DataFrame:
    """Add `broken_columns`, a sorted array of the foreign key columns of `table_name` that have no parent row."""
    joined, violations = df, []
    for fk in (fk for fk in schemas.FOREIGN_KEYS if fk.table == table_name):
        if fk.parent == "dates":
            has_parent = parents.calendar.covers(fk.column).eqNullSafe(True)
        else:
            pk_col = f"found_{fk.column}"
            lookup = as_lookup(
                parents[fk.parent].select(
                    col(schemas.primary_key(fk.parent)).alias(pk_col)
                )
            )
            joined = joined.join(lookup, col(fk.column) == col(pk_col), "left")
            has_parent = col(pk_col).isNotNull()
        violations.append(when(~has_parent, fk.column))
    broken_columns = sort_array(array_compact(array(*violations).cast("array<string>")))
    return joined.select(*df.columns, broken_columns.alias("broken_columns"))


def find_foreign_key_violations(
    tables: Tables, foreign_keys: Sequence[schemas.ForeignKey] = schemas.FOREIGN_KEYS
) -> DataFrame:
    """Return one row per child row and violated foreign key."""
    return union_all(
        find_orphan_rows(tables, fk).select(
            lit(fk.table).alias("table_name"),
            lit(fk.column).alias("column_name"),
            col(schemas.primary_key(fk.table)).alias("row_id"),
            col(fk.column).cast("string").alias("missing_value"),
        )
        for fk in foreign_keys
    )


def find_order_coverage_violations(tables: Tables) -> DataFrame:
    """Find orders that have no lines or do not have exactly one delivery."""
    children = [
        tables[name].select("order_id", lit(name == "order_lines").alias("is_line"))
        for name in ("order_lines", "deliveries")
    ]
    counts = (
        union_all(children)
        .groupBy("order_id")
        .agg(
            count_if("is_line").alias("line_count"),
            count_if(~col("is_line")).alias("delivery_count"),
        )
    )
    return (
        tables["order_headers"]
        .select("order_id", "source", "status")
        .join(counts, "order_id", "left")
        .fillna({"line_count": 0, "delivery_count": 0})
        .filter((col("line_count") == 0) | (col("delivery_count") != 1))
    )


def _load_count_aggregates() -> list[Column]:
    names = (
        "order_count",
        "imported_orders",
        "dates_missing",
        "line_count",
        "null_money",
    )
    return [sum_counts(name).alias(name) for name in names]


def _count_by_order_id(tables: Tables) -> DataFrame:
    """Union headers and lines and aggregate by order id, exposing unmatched rows on both sides without a join."""
    headers = tables["order_headers"].select(
        "order_id",
        lit(1).alias("order_count"),
        (col("source") == schemas.IMPORT_SOURCE).cast("int").alias("imported_orders"),
        (~tables.calendar.covers("order_date")).cast("int").alias("dates_missing"),
    )
    lines = tables["order_lines"].select(
        "order_id",
        lit(1).alias("line_count"),
        (col("unit_price").isNull() | col("unit_cost").isNull())
        .cast("int")
        .alias("null_money"),
        views.line_amounts()["margin"].alias("margin"),
    )
    margin_aggs = [
        F.min("margin").alias("least"),
        F.sum("margin").alias("sum"),
        count("margin").alias("priced"),
    ]
    return (
        union_all([headers, lines])
        .groupBy("order_id")
        .agg(*_load_count_aggregates(), *margin_aggs)
    )


def build_load_report(tables: Tables) -> DataFrame:
    """Build a single-row post-load validation report, with `passed` true if all checks succeed."""
    totals = _count_by_order_id(tables).agg(
        *_load_count_aggregates(),
        sum_counts(when(col("order_count") == 0, col("line_count"))).alias(
            "orphan_lines"
        ),
        sum_counts(when(col("line_count") == 0, col("order_count"))).alias(
            "empty_orders"
        ),
        F.min("least").alias("min_margin"),
        ratio(F.sum("sum"), F.sum("priced"), 2)
        .cast("decimal(24,2)")
        .alias("avg_margin"),
    )
    report = totals.select(
        "order_count",
        "imported_orders",
        "line_count",
        tables["deliveries"].agg(count("*")).scalar().alias("delivery_count"),
        tables["storage_costs"].agg(count("*")).scalar().alias("storage_count"),
        "orphan_lines",
        "empty_orders",
        "dates_missing",
        "min_margin",
        "avg_margin",
        "null_money",
    )
    violation_count = (
        col("orphan_lines")
        + col("empty_orders")
        + col("dates_missing")
        + col("null_money")
    )
    return report.withColumn(
        "passed", (violation_count == 0) & (col("delivery_count") == col("order_count"))
    )


def count_column_rule_violations(df: DataFrame, products: DataFrame) -> DataFrame:
    """Count missing and invalid values in each export column (from `clean_rows`) and in the product embeddings."""

    def build_check(
        name: str, value: Column, is_valid: Column, required: bool = True
    ) -> dict[str, Column]:
        missing = count_if(value.isNull())
        invalid = count_if(value.isNotNull() & ~is_valid)
        passed = (invalid == 0) & (missing == 0) if required else invalid == 0
        return {
            "column_name": lit(name),
            "checked": count("*"),
            "missing": missing,
            "invalid": invalid,
            "passed": passed,
        }

    export_checks = [
        build_check(
            name,
            col(f"raw_{name}" if f"raw_{name}" in df.columns else name),
            col("product_id" if name == "product" else name).isNotNull(),
        )
        for name in schemas.EXPORT_COLUMNS
    ]
    embedding_check = build_check(
        "embedding", col("embedding"), is_well_formed(col("embedding")), required=False
    )
    return aggregate_rows(df, export_checks).unionByName(
        aggregate_rows(products, [embedding_check])
    )


def view_reconciliation(tables: Tables) -> DataFrame:
    """Reconcile each view's row count and totals against its fact table to detect rows dropped by joins."""
    amounts = views.line_amounts()
    measures_by_view = {
        (views.SALES_VIEW, "order_lines"): {
            "cartons": col("qty_cartons"),
            "revenue": amounts["revenue"],
            "margin": amounts["margin"],
        },
        (views.DELIVERIES_VIEW, "deliveries"): {
            "breaches": col("temp_excursion").cast("int")
        },
        (views.STORAGE_VIEW, "storage_costs"): {"daily_cost": views.daily_cost()},
    }
    totals = [
        aggregate_rows(
            df,
            [
                {
                    "view_name": lit(view),
                    "measure": lit(name),
                    value_col: total(amount, 4),
                }
                for name, amount in {"rows": lit(1), **measures}.items()
            ],
        )
        for (view, fact), measures in measures_by_view.items()
        for value_col, df in (
            ("fact_value", tables[fact]),
            ("view_value", views.VIEW_BUILDERS[view](tables)),
        )
    ]
    return (
        union_all(totals)
        .groupBy("view_name", "measure")
        .agg(
            F.max("fact_value").alias("fact_value"),
            F.max("view_value").alias("view_value"),
        )
        .withColumn("matches", col("fact_value") == col("view_value"))
    )


def count_table_rows(tables: Tables, table_names: Sequence[str]) -> DataFrame:
    """Return the name and row count of each table."""
    return union_all(
        tables[name].select(
            lit(name).alias("table_name"), count("*").alias("row_count")
        )
        for name in table_names
    )


def profile_columns(df: DataFrame, table_name: str) -> DataFrame:
    """Profile each column's type, non-null count, min and max in a single pass. Nested types have no min or max."""

    def profile_field(field: StructField) -> dict[str, Column]:
        column = df[field.name]
        is_atomic = isinstance(field.dataType, AtomicType)
        null_string = lit(None).cast("string")
        return {
            "table_name": lit(table_name),
            "column_name": lit(field.name),
            "data_type": lit(field.dataType.simpleString()),
            "row_count": count("*"),
            "non_null": count(column),
            "min_value": (
                as_text(F.min(column), field.dataType) if is_atomic else null_string
            ),
            "max_value": (
                as_text(F.max(column), field.dataType) if is_atomic else null_string
            ),
        }

    return aggregate_rows(df, [profile_field(field) for field in df.schema])


def count_constraint_violations(
    df: DataFrame, table_name: str, vectors: bool = True
) -> DataFrame:
    """Return the number of offending rows for each violated constraint of a table's schema."""
    schema = schemas.TABLES[table_name]
    rules = {
        f"{f.name} is null": col(f.name).isNull() for f in schema if not f.nullable
    }
    for field in schema:
        if vectors and field.dataType == schemas.VECTOR:
            vector = col(field.name)
            rule = f"{field.name} does not hold {schemas.EMBEDDING_DIM} finite numbers"
            rules[rule] = vector.isNotNull() & ~is_well_formed(vector)
    # Filter first so null checks are pushed down to Parquet, which skips row groups whose statistics show no nulls.
    invalid_df = df.filter(reduce(or_, rules.values()))
    counts = [
        {"rule": lit(rule), "row_count": count_if(is_violated)}
        for rule, is_violated in rules.items()
    ]
    row_violations = aggregate_rows(invalid_df, counts)
    key = schemas.primary_key(table_name)
    duplicates = (
        find_duplicate_keys(df, f"{key} repeats", key)
        .groupBy("rule")
        .agg(F.sum("row_count").alias("row_count"))
    )
    return (
        row_violations.unionByName(duplicates)
        .filter(col("row_count") > 0)
        .withColumn("table_name", lit(table_name))
    )


def enforce_constraints(
    tables: Tables, *table_names: str, vectors: bool = True
) -> None:
    """Raise `ConstraintError` on duplicate primary keys, nulls in required columns or malformed vectors.

    Pass `vectors=False` to skip the vector check.
    """
    violations = union_all(
        count_constraint_violations(tables[name], name, vectors) for name in table_names
    ).collect()
    if violations:
        raise ConstraintError(
            "; ".join(
                f"{r.table_name}.{r.rule} in {r.row_count} rows" for r in violations
            )
        )
