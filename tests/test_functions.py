"""Tests for column expressions, using known cases and pure-Python reference implementations."""

import datetime as dt
import json
import math
import random
import re
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from pyspark.sql.types import TimestampType

from cratewise.functions import numbers, parsing, text, times, vectors
from cratewise.functions.json_text import extract_json_string
from cratewise.functions.screening import screen_verdict
from tests.rows import apply_column_function, instant, make_vector


def assert_maps(spark, function, cases: dict) -> None:
    assert (
        dict(zip(cases, apply_column_function(spark, function, list(cases)))) == cases
    )


def test_parse_date_accepts_only_three_formats(spark):
    valid_cases = {
        "2024-06-07": dt.date(2024, 6, 7),
        "01/05/2024": dt.date(2024, 5, 1),
        "March 5, 2024": dt.date(2024, 3, 5),
        "fEBRUARY 29, 2024": dt.date(2024, 2, 29),
        "0001-01-01": dt.date(1, 1, 1),
    }
    invalid_inputs = (
        *(
            "31/02/2024",
            "2025-02-29",
            "2024-13-01",
            "0000-01-01",
            "May 0, 2024",
            "Smarch 1, 2024",
        ),
        *(
            "1/5/2024",
            "Mar 15, 2024",
            "2024-06-07\n",
            " 2024-06-07",
            "٢٠٢٤-06-07",
            "45293",
            "",
            None,
        ),
    )
    assert_maps(spark, parsing.parse_date, valid_cases | dict.fromkeys(invalid_inputs))


def test_canonical_names_ignore_case_order_and_punctuation(spark):
    cases = {
        "Pear - Conference": "conference pear",
        "conference pear ": "conference pear",
        "red red plum 2kg": "2kg plum red red",
        "Açaí": "a a",
        "--": "",
        None: None,
    }
    assert_maps(spark, parsing.canonical_name, cases)


def test_parse_money_keeps_only_digits_dots_and_minus_signs(spark):
    valid_cases = {
        "RM 1,250.00": "1250.00",
        "(12.00)": "12.00",
        "1.250,00": "1.25",
        "-RM 5": "-5.00",
        "1e3": "13.00",
        "1.005": "1.01",
        "-.005": "-0.01",
        "5.": "5.00",
        "0." + "4" * 60: "0.44",
        "9999999999.994": "9999999999.99",
    }
    invalid_inputs = (
        "9999999999.995",
        "9" * 60,
        "1.2.3",
        "RM 5-6",
        "-",
        ".",
        "tbc",
        "",
        None,
    )
    assert_maps(
        spark,
        parsing.parse_money,
        {k: Decimal(v) for k, v in valid_cases.items()} | dict.fromkeys(invalid_inputs),
    )


def test_parse_quantity_truncates_toward_zero(spark):
    valid_cases = {
        "12.7": 12,
        "-12.7": -12,
        " +007 ": 7,
        ".5": 0,
        "1.25e2": 125,
        "125E-2": 1,
        "2.99999999999999999E1": 29,
        "0.99999999999999999999": 0,
        "0e99999999999999999999": 0,
        "1e-99999999999999999999": 0,
        "-2147483648.9": -(2**31),
    }
    invalid_inputs = (
        "2147483648",
        "1e400",
        "1,000",
        "9 ctn",
        "NaN",
        "Infinity",
        "0x10",
        "1d",
        "٣",
        ".",
        " ",
        None,
    )
    assert_maps(
        spark, parsing.parse_quantity, valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_parse_quantity_matches_decimal_arithmetic(spark):
    rng = random.Random(1)
    raw_values = list(
        {
            "".join(rng.choices("00123456789.e-+ ", k=rng.randint(1, 8)))
            for _ in range(5000)
        }
    )

    def expected_quantity(value: str) -> int | None:
        if not re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)? *", value):
            return None
        return int(Decimal(value)) if -(2**31) - 1 < Decimal(value) < 2**31 else None

    assert_maps(
        spark,
        parsing.parse_quantity,
        {value: expected_quantity(value) for value in raw_values},
    )


def test_parse_id_accepts_only_digits_within_bigint_range(spark):
    cases = {"007": 7, str(2**63 - 1): 2**63 - 1} | dict.fromkeys(
        [str(2**63), "-1", "1.0", " 1", "", None]
    )
    assert_maps(spark, parsing.parse_id, cases)


@given(
    st.lists(
        st.tuples(st.integers(-(10**24), 10**24), st.integers(-(10**12), 10**12)),
        min_size=30,
    )
)
def test_percent_rounds_half_away_from_zero_without_double_rounding(spark, pairs):
    pairs = [*pairs, (1, 2000), (-1, 2000), (4_999_999_999, 10**13), (5, 0)]

    def expected_percent(numerator: int, denominator: int) -> Decimal | None:
        if denominator == 0:
            return None
        tenths = Fraction(1000 * numerator, denominator)
        return Decimal(
            f"{math.floor(abs(tenths) + Fraction(1, 2)) * (1 if tenths > 0 else -1)}E-1"
        )

    numerators, denominators = (
        pa.array([Decimal(f"{n}E-2") for n in values], pa.decimal128(38, 2))
        for values in zip(*pairs)
    )
    assert apply_column_function(spark, numbers.percent, numerators, denominators) == [
        expected_percent(*pair) for pair in pairs
    ]


@given(st.lists(st.integers(-(10**13), 10**13), min_size=30))
def test_delay_hours_rounds_from_microseconds(spark, delays):
    delays = [*delays, 18_000_000, -18_000_000, 17_999_999, -17_999_999]
    planned = instant("2025-03-09 04:00")
    arrivals = pa.array(
        [planned + dt.timedelta(microseconds=delay) for delay in delays]
    )
    expected = [
        (Decimal(delay) / times.MICROS_PER_HOUR).quantize(
            Decimal("0.01"), ROUND_HALF_UP
        )
        for delay in delays
    ]
    assert (
        apply_column_function(
            spark, times.delay_hours, pa.array([planned] * len(delays)), arrivals
        )
        == expected
    )


def test_timestamp_conversions_ignore_session_time_zone(spark):
    timestamps = pa.array(
        map(
            instant,
            ["2025-11-02 04:00", "2025-11-02 05:00", "1969-12-31 23:59:59.000100"],
        )
    )
    assert apply_column_function(
        spark, lambda ts: text.as_text(ts, TimestampType()), timestamps
    ) == [
        "2025-11-02 04:00:00.000000",
        "2025-11-02 05:00:00.000000",
        "1969-12-31 23:59:59.000100",
    ]
    assert apply_column_function(spark, times.utc_date, timestamps) == [
        ts.date() for ts in timestamps.to_pylist()
    ]


def _parse_strict_json(reply: str) -> str | None:
    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    try:
        document = json.loads(reply, parse_constant=reject_constant)
    except ValueError:
        return None
    value = document.get("sql") if isinstance(document, dict) else None
    # UTF-8 cannot encode an unpaired surrogate, so Spark replaces it with a question mark.
    return value.encode(errors="replace").decode() if isinstance(value, str) else None


def test_extract_json_string_matches_strict_parser(spark):
    # Synthetic model replies, plus deliberately corrupted copies of them.
    replies = [
        '{"sql": "a\\n\\u00e9\\ud83d\\ude9a"}',
        ' {"x": [1, {"y": null}], "sql": "", "z": -1.5e3}\n',
        '{"sql": "first", "sql": "last"}',
        '{"sql": "first", "sql": 2}',
        '{"sql": "first", "sql": null}',
        '{"sql": [1], "s\\u0071l": "last"}',
        '{"SQL": "a", "sql": "b", "Sql": "c"}',
        '{"sql": "a", "x": {"k": 1, "k": 2}}',
        '{"sql": {"a": 1, "a": 2}, "sql": "x"}',
        '{"sql": "~", "~sql": "b"}',
        '{"sql": "a", "x": NaN}',
        '{"sql": "a"} {"sql": "b"}',
        '{"sql": "a"}, {"sql": "b"}',
        '{"sql": "a"}]',
        '{"sql": "a"}], "items": [{}, {"sql": "b"}',
        '[{"sql": "a"}]',
        "{'sql': 'a'}",
        '{"sql": "a",}',
        '{"sql": "a\tb"}',
        '\ufeff{"sql": "a"}',
        '"sql"',
        "null",
    ]
    rng = random.Random(2)
    for original in rng.choices(replies, k=6000):
        offset = rng.randrange(len(original) + 1)
        inserted = rng.choice([*'{}[]",:\\ 0a/\n\x00\x0c', ""])
        replies.append(
            original[:offset] + inserted + original[offset + rng.randint(0, 2) :]
        )
    assert_maps(
        spark,
        lambda reply: extract_json_string(reply, "sql"),
        {reply: _parse_strict_json(reply) for reply in replies},
    )


@pytest.mark.parametrize(
    ("verdict", "statements"),
    [
        (
            "accepted",
            [
                "SELECT 1;;",
                "\u2003select updated_at;\n",
                "selection",
                "SELECT é_drop, drop1, 𝐀drop, drop𝐀",
            ],
        ),
        (
            "multiple_statements",
            ["SELECT 1; SELECT 2", "SELECT ';'", "SELECT 1; ;", "DROP a; DROP b"],
        ),
        (
            "not_select",
            [
                "",
                ";",
                "DROP TABLE t",
                "-- hi\nSELECT 1",
                "(SELECT 1)",
                "WITH a AS (SELECT 1) TABLE a",
            ],
        ),
        (
            "banned_word",
            [
                "SELECT 'drop'",
                "SELECT a FROM b FOR Update",
                "SELECT 🚚grant",
                "select a-truncate;",
            ],
        ),
        (None, [None]),
    ],
)
def test_screen_verdict_classifies_statements(spark, verdict, statements):
    assert_maps(spark, screen_verdict, dict.fromkeys(statements, verdict))


def test_product_text_uses_placeholder_for_missing_brand(spark):
    descriptions = apply_column_function(
        spark, text.product_text, ["Fig "] * 3, ["ÉTÉ"] * 3, ["Sun", "", None]
    )
    assert descriptions == [
        "Fig , a été product by Sun",
        *["Fig , a été product by an unbranded"] * 2,
    ]


def test_contains_ignoring_case_treats_wildcards_as_literals(spark):
    assert_maps(
        spark,
        lambda value: text.contains_ignoring_case(value, "A%"),
        {"ba%": True, "ab": False, None: None},
    )


def test_cosine_distance_and_vector_validation(spark):
    vector_type = pa.list_(pa.float32())
    other_vectors = pa.array(
        [[6, 8], [-3, -4], [4, -3], [0, 0], [1], None], vector_type
    )
    assert apply_column_function(
        spark,
        lambda other: vectors.cosine_distance(lit([3.0, 4.0]), other),
        other_vectors,
    ) == [
        *(0.0, 2.0, 1.0),
        *(None, None, None),
    ]
    candidates = pa.array(
        [
            make_vector(3e38, 1e-45),
            make_vector(math.inf),
            make_vector(math.nan),
            make_vector(None),
            [1],
            None,
        ],
        vector_type,
    )
    assert apply_column_function(spark, vectors.is_well_formed, candidates) == [
        True,
        *[False] * 5,
    ]
