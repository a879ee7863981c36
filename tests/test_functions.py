"""Tests for money, time and bank account column expressions."""

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col

from tests.helpers import parse_ts, make_df
from tillsweep.functions.accounts import account_validation_error
from tillsweep.functions.money import format_dollars, to_cents
from tillsweep.functions.text import pad_or_truncate, left_aligned, right_aligned
from tillsweep.functions.times import epoch_seconds, truncate_to_hour
from tillsweep.plans.feed.export import with_cents


def evaluate_expression(spark, data_type, values, expression) -> dict:
    df = make_df(spark, {"x": data_type}, [(value,) for value in values])
    return dict(df.select("x", expression).collect())


def test_format_dollars(spark):
    expected = {
        12345: "123.45",
        100: "1.00",
        5: ".05",
        0: "00.00",
        -20: "00-.20",
        -150: "00-1.50",
    }
    expected[None] = None
    assert (
        evaluate_expression(spark, "bigint", expected, format_dollars(col("x")))
        == expected
    )


@settings(max_examples=5, deadline=None, database=None)
@given(cents=st.lists(st.integers(-(2**63), 2**63 - 1), min_size=50, max_size=200))
@example(cents=[-(2**63), 2**63 - 1])
def test_amounts_round_trip_through_formatting_and_parsing(spark, cents):
    parsed = evaluate_expression(
        spark, "bigint", cents, to_cents(format_dollars(col("x")))
    )
    assert parsed == dict(zip(cents, cents))


def test_to_cents_parses_only_whole_cents(spark):
    expected = {
        "19.99": 1999,
        "20": 2000,
        " -2.50 ": -250,
        "1.2300": 123,
        ".5": 50,
        "7.": 700,
    }
    expected.update(dict.fromkeys(["0.0125", "south", "", ".", "1e2", "9" * 30, None]))
    assert (
        evaluate_expression(spark, "string", expected, to_cents(col("x"))) == expected
    )


def test_with_cents_raises_on_fractional_cents(spark):
    fees_df = make_df(spark, {"fee_dollars": "string"}, [("0.0125",)])
    with pytest.raises(Exception, match="not a whole number of cents: 0.0125"):
        with_cents(fees_df, "fee").collect()


def test_padding_counts_code_points_and_only_pad_or_truncate_truncates(spark):
    x = col("x")
    padded = array(left_aligned(x, 3), right_aligned(x, 3), pad_or_truncate(x, 3))
    assert evaluate_expression(spark, "string", ["😀", "abcd", None], padded) == {
        "😀": ["😀  ", "  😀", "😀  "],
        "abcd": ["abcd", "abcd", "abc"],
        None: ["   "] * 3,
    }


def test_timestamps_use_wall_clock_time_in_dst_gap(spark):
    dst_gap_ts = parse_ts("2023-10-01 02:30")
    expected = {
        dst_gap_ts: 1696127400,
        parse_ts("1969-12-31 23:59:59.5"): -1,
        None: None,
    }
    assert (
        evaluate_expression(spark, "timestamp_ntz", expected, epoch_seconds(col("x")))
        == expected
    )
    hours = evaluate_expression(
        spark, "timestamp_ntz", [dst_gap_ts], truncate_to_hour("x")
    )
    assert hours == {dst_gap_ts: parse_ts("2023-10-01 02:00")}


def test_account_validation_errors(spark):
    cases = [
        ("062000", "000000001", None),
        (None, None, "no_bsb"),
        ("062000\n", "1", "bad_bsb"),
        ("٠٦٢٠٠٠", "1", "bad_bsb"),
        ("062000", None, "no_account"),
        ("062000", "", "bad_account"),
        ("062000", "1234567890", "bad_account"),
    ]
    accounts_df = make_df(spark, {"bsb": "string", "account_nr": "string"}, cases)
    assert accounts_df.select("*", account_validation_error()).collect() == cases
