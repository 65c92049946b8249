"""Test column expressions against Python decimal, datetime and string reference values."""

from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark import SparkContext
from pyspark.sql import functions as F

from tests.support import make_df
from tillroll.functions import dates, money, sketches, text
from tillroll.session import built_once

hypothesis_settings = settings(
    max_examples=15, deadline=None, database=None, derandomize=True
)


def evaluate(spark, function, rows, schema):
    df = make_df(spark, rows, schema)
    return [row[0] for row in df.select(function(*map(F.col, df.columns))).collect()]


def evaluate_by_value(spark, function, values, dtype="string"):
    return dict(
        zip(
            values,
            evaluate(spark, function, [(value,) for value in values], f"x {dtype}"),
        )
    )


def round_half_up(number: Decimal, places: int) -> Decimal:
    return number.quantize(Decimal(10) ** -places, ROUND_HALF_UP)


price_strategy = (
    st.floats(-1e6, 1e6)
    | st.floats(-1e15, 1e15)
    | st.integers(-(10**9), 10**9).map(lambda n: (n * 10 + 5) / 100_000)
)


@hypothesis_settings
@given(
    st.lists(st.tuples(st.integers(-(2**31), 2**31 - 1), price_strategy), min_size=50)
)
@example(
    [
        (1, 1.005),
        (1, 2.675),
        (-1, 0.125),
        (1, 0.001),
        (100, 1.00005),
        (-3, -0.335),
        (0, -1.0),
    ]
)
@example(
    [
        (1, 1e14),
        (2**31 - 1, 5e7),
        (-(2**31), 1e21),
        (3, 1000000000.005),
        (0, 1e15),
        (7, 1e33),
    ]
)
def test_line_amount_matches_decimal_arithmetic(spark, rows):
    with localcontext(prec=60):
        expected_pence = [
            round_half_up(units * round_half_up(Decimal(repr(price)), 4), 2) * 100
            for units, price in rows
        ]
        expected_pounds = [float(pence / 100) for pence in expected_pence]
    assert (
        evaluate(spark, money.line_pence, rows, "quantity int, price double")
        == expected_pence
    )
    assert (
        evaluate(spark, money.line_pounds, rows, "quantity int, price double")
        == expected_pounds
    )


def test_line_amount_is_null_for_null_or_non_finite_input(spark):
    rows = [
        (None, 1.0),
        (1, None),
        (1, float("nan")),
        (1, float("inf")),
        (None, -1e300),
    ]
    for amount_fn in (money.line_pence, money.line_pounds):
        assert (
            evaluate(spark, amount_fn, rows, "quantity int, price double") == [None] * 5
        )


def test_overflowing_amount_is_returned_in_pounds_but_raises_in_pence(spark):
    schema = "quantity int, price double"
    assert evaluate(spark, money.line_pounds, [(2, -1e300)], schema) == [-2e300]
    assert evaluate(spark, money.line_pence, [(0, 1e300)], schema) == [0]
    with pytest.raises(Exception, match="2 units at -1.0E300 is too large"):
        evaluate(spark, money.line_pence, [(2, -1e300)], schema)


def test_ratio_rounds_half_up_and_is_zero_when_undefined(spark):
    rows = [(1, 2), (5, 2), (4, 3), (5, 3), (3934, 2), (7, 0), (None, 4)]
    ratios = evaluate(
        spark, money.two_place_ratio, rows, "hundredths bigint, divisor bigint"
    )
    assert ratios == [0.01, 0.03, 0.01, 0.02, 19.67, 0.0, 0.0]


def test_parse_time_accepts_only_valid_timestamps_in_exact_format(spark):
    invalid_timestamps = [
        "2023-02-29 10:00:00",
        "2024-01-01 24:00:00",
        "2024-01-01 10:00:60",
        "0000-01-01 00:00:00",
        "2024-01-01T10:00:00",
        "2024-01-01 10:00:00 ",
        "2024-01-01 10:00:00\n",
        "2024-01-01 10:00:00.5",
        "2024-1-1 10:00:00",
        "2024-01-01",
        "now",
        None,
    ]
    expected = dict.fromkeys(invalid_timestamps) | {
        "2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59)
    }
    assert evaluate_by_value(spark, dates.parse_time, list(expected)) == expected


def test_parse_time_accepts_custom_format(spark):
    expected = {
        "31/01/2024 09:05": datetime(2024, 1, 31, 9, 5),
        "2024-01-31 09:05:00": None,
    }
    assert (
        evaluate_by_value(
            spark, lambda x: dates.parse_time(x, "dd/MM/yyyy HH:mm"), list(expected)
        )
        == expected
    )


@pytest.mark.parametrize(
    ("kind", "good", "bad"),
    [
        (
            "int",
            {"6": 6, "+6": 6, "-007": -7},
            ["6.0", " 6", "6\n", "2147483648", "٣", "1e2", ""],
        ),
        ("bigint", {"2147483648": 2**31}, ["9223372036854775808", "17850.0"]),
        (
            "double",
            {"2.5": 2.5, ".5": 0.5, "1.0E-4": 1e-4},
            ["£2.5", "2,5", "NaN", "2.5d", "1e999"],
        ),
    ],
)
def test_numbers_are_parsed_strictly(spark, kind, good, bad):
    expected = good | dict.fromkeys(bad)
    assert (
        evaluate_by_value(spark, lambda x: text.parse_number(x, kind), list(expected))
        == expected
    )


def test_numbers_are_formatted_losslessly_without_exponent_where_possible(spark):
    expected = {
        12500000.5: "12500000.5",
        100.0: "100",
        0.0: "0",
        -0.0001: "-0.0001",
        1e30: "1.0E30",
    }
    assert (
        evaluate_by_value(spark, text.plain_number, list(expected), "double")
        == expected
    )


def test_title_case_splits_on_any_whitespace(spark):
    expected = {
        " RED \tMUG  o'CLOCK ": "Red Mug O'clock",
        "éTÉ 9x": "Été 9x",
        "": "",
        None: None,
    }
    assert evaluate_by_value(spark, text.title_case, list(expected)) == expected


def test_expression_is_cached_by_arguments_and_spark_context(spark, monkeypatch):
    scale_id = built_once(lambda factor: F.col("id") * factor)
    doubled = scale_id(2)
    assert scale_id(2) is doubled and spark.range(5, 6).select(
        doubled, scale_id(3)
    ).first() == (10, 15)
    monkeypatch.setattr(SparkContext, "getOrCreate", object)
    assert scale_id(2) is not doubled


def test_approx_distinct_counts_empty_string_but_not_null(spark):
    assert evaluate(
        spark, sketches.approx_distinct, [("",), ("a",), ("a",), (None,)], "x string"
    ) == [2]
