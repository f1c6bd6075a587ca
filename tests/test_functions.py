"""Tests that compare scalar column expressions with their Python equivalents."""

import json
import math
from collections.abc import Callable
from datetime import UTC, date, datetime
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Column
from pyspark.sql import functions as F

from partsdock import columns
from partsdock.jobs.inventory import json_text, parse_json_object
from partsdock.jobs.pricing import four_places
from tests.messy_data import NON_NUMBERS, NUMBERS, EDGE_CASE_NUMBERS

few_large_examples = settings(
    max_examples=5, deadline=None, database=None, derandomize=True
)


@pytest.fixture(scope="module")
def evaluate(spark):
    def evaluate_expression(
        expression: Callable[[Column], Column], values: list, data_type=pa.string()
    ) -> list:
        df = spark.createDataFrame(pa.table({"x": pa.array(values, data_type)}))
        return (
            df.select(expression(F.col("x")).alias("result"))
            .toArrow()["result"]
            .to_pylist()
        )

    return evaluate_expression


def as_float(value: str) -> float | None:
    try:
        return float(value) if value.isascii() else None
    except ValueError:
        return None


def as_money(value: str) -> Decimal | None:
    number = as_float(value)
    if number is None or not abs(number) < 1e15:
        return None
    with localcontext(prec=1000):
        rounded = Decimal(value if number else 0).quantize(
            Decimal("0.0001"), ROUND_HALF_UP
        )
    return rounded if abs(rounded) < 10**14 else None


@few_large_examples
@given(
    st.lists(
        st.text(columns.WHITESPACE + "a\N{ZERO WIDTH SPACE}\U0001f600\0", max_size=6),
        min_size=100,
        max_size=100,
    )
)
def test_trimming_matches_python_strip(evaluate, values):
    assert evaluate(columns.trimmed, [*values, None]) == [
        *(value.strip() for value in values),
        "",
    ]


number_like = st.lists(
    st.sampled_from([*"0159._eE+-", "00", "inf", "NaN", "inity", "d"]),
    min_size=1,
    max_size=6,
).map("".join)


@few_large_examples
@given(st.lists(number_like, min_size=200, max_size=200))
def test_numeric_parsing_matches_python(evaluate, values):
    values = [
        value.strip() for value in values + NUMBERS + EDGE_CASE_NUMBERS + NON_NUMBERS
    ] + [
        "1" * 20_000,
        "1_" * 9_000 + "1",
    ]
    is_numeric = evaluate(
        lambda text: columns.matches(text, columns.NUMERIC_PATTERN), values
    )
    assert is_numeric == [as_float(value) is not None for value in values]
    assert list(map(repr, evaluate(columns.to_double, values))) == [
        repr(as_float(value)) for value in values
    ]
    assert evaluate(columns.to_money, values) == list(map(as_money, values))


def test_to_money_rounds_exact_decimal_value(evaluate):
    values = [
        "0.00005",
        "-0.00005",
        "0.0000" + "4" + "9" * 60,
        "99999999999999.99994",
        "99999999999999.99995",
        "0e99",
    ]
    values += [
        "1e-99999999999",
        "1e99999999999",
        "0" * 50 + "1.23455",
        "0." + "0" * 60 + "15e60",
        "1" + "0" * 60 + "e-59",
    ]
    assert evaluate(columns.to_money, values) == list(map(as_money, values))


def test_four_places_matches_python_at_rounding_boundaries(evaluate):
    midpoints = [
        integer_part + (step + 0.5) / 10_000
        for integer_part in (0, 8)
        for step in range(10_000)
    ]
    values = [
        math.nextafter(midpoint, toward)
        for midpoint in midpoints
        for toward in (0, midpoint, 99)
    ]
    assert evaluate(four_places, values, pa.float64()) == [
        f"{value:.4f}" for value in values
    ]


@few_large_examples
@given(st.lists(st.floats(), min_size=200, max_size=200))
def test_four_places_matches_python_for_any_double(evaluate, values):
    values = [
        *values,
        -0.0,
        -1e-9,
        math.inf,
        -math.inf,
        math.nan,
        9e18,
        1e23,
        123456789012345.67,
        1.7976931348623157e308,
    ]
    values += [
        math.nextafter(2.0**power, toward)
        for power in (53, 63, 64, 500)
        for toward in (0, 2.0**power)
    ]
    assert evaluate(four_places, values, pa.float64()) == [
        f"{value:.4f}" for value in values
    ]


def test_parses_only_valid_iso_dates(evaluate):
    invalid_dates = [
        "2025-02-29",
        "2025-2-28",
        "2025-02-28 ",
        "2025-02-28\n",
        "2025-02-28T00",
        "0000-01-01",
        "tomorrow",
        "",
        None,
    ]
    assert evaluate(columns.proper_date, ["2024-02-29", *invalid_dates]) == [
        date(2024, 2, 29)
    ] + [None] * len(invalid_dates)


def test_formats_timestamps_in_utc(evaluate):
    timestamps = [
        datetime(2025, 3, 9, 2, 30, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, 59, 999_990, tzinfo=UTC),
    ]
    patterns = {columns.path_time: "%Y-%m-%d_%H-%M-%S", columns.utc_month: "%Y-%m"}
    for formatter, pattern in patterns.items():
        assert evaluate(formatter, timestamps, pa.timestamp("us", "UTC")) == [
            timestamp.strftime(pattern) for timestamp in timestamps
        ]


def test_json_parsing_requires_a_single_well_formed_object(evaluate):
    # The malformed documents are synthetic.
    valid_docs = [
        b"{}",
        b' {"a": "x"}\n',
        b'{"a": 1, "a": [2]}',
        b'{"b": {"a": "deep"}, "n": 1e999}',
        json.dumps({"a": "\U0001f600\n"}).encode(),
    ]
    malformed_docs = [
        b"",
        b"null",
        b"[]",
        b'[{"a": "x"}]',
        b'{"a": "x"',
        b'{"a": "x",}',
        b'{"a": "x"} y',
        b"{}{}",
        b"{},{}",
        b"{}]}",
    ]
    malformed_docs += [
        b"{'a': 'x'}",
        b'{"a": tru}',
        b'{"a": [1,, 2]}',
        b'{"b": "\\q"}',
        b'{"a": "\n"}',
        b'{"a": "\xe9"}',
        b'{"a": 01}',
        b"\xef\xbb\xbf{}",
    ]

    def extract_field(content: Column) -> Column:
        document = parse_json_object(content, ["a"])
        return F.when(document.isNull(), "damaged").otherwise(json_text(document["a"]))

    assert evaluate(extract_field, valid_docs, pa.binary()) == [
        None,
        "x",
        None,
        None,
        "\U0001f600\n",
    ]
    assert evaluate(extract_field, malformed_docs, pa.binary()) == ["damaged"] * len(
        malformed_docs
    )
