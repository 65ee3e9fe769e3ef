"""Tests for row numbering, subtotals, keyed updates, the calendar and connected components."""

import datetime as dt
import random
from decimal import Decimal
from itertools import accumulate

import pyarrow as pa
import pytest
from pyspark.sql.functions import count, desc, lit

from cratewise.calendars import Calendar
from cratewise.operators.components import connected_components
from cratewise.operators.ordering import assign_surrogate_keys, number_rows
from cratewise.operators.relational import (
    resolve_name_to_key,
    update_by_key,
    filter_equal,
    aggregate_with_subtotals,
)
from tests.comparison import row_counts
from tests.rows import collect_records
from tests.sessions import NO_COALESCE, configured


@pytest.mark.parametrize("partitions", [1, 13])
def test_row_numbers_and_running_totals_span_range_partitions(spark, partitions):
    rng = random.Random(3)
    amounts = [
        Decimal(rng.randint(-500, 500)) / 100 if key % 3 else Decimal(0)
        for key in range(3000)
    ]
    df = spark.createDataFrame(
        pa.table({"key": range(3000), "amount": amounts})
    ).repartition(partitions)
    with configured(spark, NO_COALESCE):
        numbered = number_rows(df, [desc("amount"), "key"], amount="amount")
        actual = sorted(
            (row["position"], row["key"], row["running"])
            for row in collect_records(numbered.rows)
        )

    keys = sorted(range(3000), key=lambda key: (-amounts[key], key))
    assert actual == list(
        zip(range(1, 3001), keys, accumulate(amounts[key] for key in keys))
    )
    assert (numbered.count, numbered.total) == (3000, sum(amounts))
    assert len(numbered.rows.inputFiles()) == 8


def test_surrogate_keys_start_after_offset(spark):
    keyed_df = assign_surrogate_keys(spark.range(3), "key", [desc("id")], after=2**40)
    assert set(row_counts(keyed_df)) == {(2, 2**40 + 1), (1, 2**40 + 2), (0, 2**40 + 3)}


def test_grand_total_is_returned_for_empty_input(spark):
    totals_df = aggregate_with_subtotals(
        spark.range(0).withColumn("n", lit(1)), [("id",)], count("n")
    )
    assert list(row_counts(totals_df)) == [(None, 0)]


def test_update_by_key_can_set_null_and_ignores_unknown_keys(spark):
    target = spark.sql(
        "SELECT * FROM VALUES ('a', 1, 'x'), ('b', 2, 'y'), ('c', 3, 'z') AS t(value, key, other)"
    )
    updates = spark.sql(
        "SELECT * FROM VALUES (1, 'new'), (2, NULL), (9, 'stray') AS t(key, value)"
    )
    assert set(row_counts(update_by_key(target, updates, "key"))) == {
        ("new", 1, "x"),
        (None, 2, "y"),
        ("c", 3, "z"),
    }


def test_resolve_name_to_key_matches_exactly_and_picks_highest_key(spark):
    parents = spark.sql(
        "SELECT * FROM VALUES (1, 'Oak'), (2, 'Oak'), (3, 'oak') AS t(key, name)"
    )
    children = spark.sql(
        "SELECT * FROM VALUES ('a', 'Oak'), ('b', 'Oak ') AS t(child, name)"
    )
    assert set(row_counts(resolve_name_to_key(children, parents, "name", "key"))) == {
        ("a", 2),
        ("b", None),
    }


def test_filter_equal_matches_strings_booleans_and_nulls(spark):
    df = spark.sql(
        "SELECT * FROM VALUES (1, 'a', true), (2, 'a', false), (3, NULL, true) AS t(id, name, flag)"
    )
    assert [row.id for row in filter_equal(df, name="a", flag=True).collect()] == [1]
    assert [row.id for row in filter_equal(df, name=None).collect()] == [3]


def test_calendar_supports_custom_date_range(spark):
    days = collect_records(Calendar.parse("2020-12-31/2021-01-02").table(spark))
    assert [tuple(day.values()) for day in days] == [
        (dt.date(2020, 12, 31), 2020, 4, 12, "December", 53, 4, "Thursday", False),
        (dt.date(2021, 1, 1), 2021, 1, 1, "January", 53, 5, "Friday", False),
        (dt.date(2021, 1, 2), 2021, 1, 1, "January", 53, 6, "Saturday", True),
    ]
    with pytest.raises(ValueError):
        Calendar.parse("2021-01-02/2021-01-01")


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(4)
    chain = rng.sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((1500, leaf) for leaf in range(1000, 2000)),
        *((rng.randrange(5000, 5400), rng.randrange(5000, 5400)) for _ in range(220)),
    ]
    roots = {node: node for edge in edges for node in edge}
    while unmerged_edges := [(a, b) for a, b in edges if roots[a] != roots[b]]:
        for a, b in unmerged_edges:
            roots[a] = roots[b] = min(roots[a], roots[b])

    actual_df = connected_components(
        spark.createDataFrame(pa.table(dict(zip("ab", zip(*edges)))))
    )
    assert sorted(map(tuple, actual_df.collect())) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )
