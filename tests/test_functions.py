"""Tests for column expressions. Email addresses and malformed amounts are synthetic."""

import random
from datetime import date
from decimal import Decimal
from fractions import Fraction
from hashlib import md5

from pyspark.sql import functions as F

from tests.made_up import at, on
from tierhouse.functions.dates import (
    is_in_dates,
    hour_start,
    seconds_between,
    timestamp_literal,
)
from tierhouse.functions.numbers import (
    exact_percent,
    parse_decimal,
    rounded_mean,
    rounded_percent,
)
from tierhouse.functions.text import is_email_address, mask_email, normalize_text
from tierhouse.sources.literals import literal_table


def assert_expression_results(spark, schema, expression, cases):
    rows = [inputs if isinstance(inputs, tuple) else (inputs,) for inputs in cases]
    results = [
        row[0]
        for row in literal_table(spark, rows, schema).select(expression).collect()
    ]
    assert dict(zip(cases, results, strict=True)) == cases


def round_half_up(fraction, scale):
    unscaled = int(abs(fraction) * 10**scale + Fraction(1, 2))
    return Decimal(f"{'-' if fraction < 0 else ''}{unscaled}e-{scale}")


def test_normalize_text_trims_only_leading_and_trailing_spaces(spark):
    cases = {
        " a  b ": "A  B",
        "livré\t": "LIVRÉ\t",
        "\u00a0x": "\u00a0X",
        " ": "",
        None: None,
    }
    assert_expression_results(spark, "text string", normalize_text("text"), cases)


def test_mask_email_hashes_normalized_local_part(spark):
    def md5_hex(text):
        return md5(text.encode()).hexdigest()

    cases = {
        " Zoé@Example.COM ": f"{md5_hex('zoé')}@example.com",
        "c@d@example.net": f"{md5_hex('c')}@d",
        "@": f"{md5_hex('')}@",
        "no-address": None,
        None: None,
    }
    assert_expression_results(spark, "email string", mask_email("email"), cases)


def test_is_email_address_requires_one_at_sign_between_nonempty_parts(spark):
    cases = {
        "a@b": True,
        "a\n@b\n": True,
        "a@": False,
        "@b": False,
        "a@b@c": False,
        "": False,
    }
    assert_expression_results(spark, "email string", is_email_address("email"), cases)


def test_parse_decimal_parses_valid_numbers_and_returns_null_otherwise(spark):
    valid_cases = {
        " +0012.5 ": "12.50",
        "1977E-2": "19.77",
        "8.125": "8.13",
        "-8.125": "-8.13",
        "86.344999": "86.34",
        "7.": "7.00",
        ".5": "0.50",
        "9999999999999999.994": "9999999999999999.99",
        "1E-1000": "0.00",
        "0E999": "0.00",
        "-0.00e+" + "9" * 400: "0.00",
        "1E-999999999": "0.00",
        "5e-0003": "0.01",
        "0." + "0" * 1500 + "25E1502": "25.00",
        "7" + "0" * 1500 + "E-1500": "7.00",
    }
    invalid_inputs = [
        "",
        ".",
        "12,50",
        "12.50 €",
        "NaN",
        "1_000",
        "1e",
        "9999999999999999.995",
        None,
    ]
    pathological_inputs = ["1E16", "1E999999999", "1E" + "9" * 400, "1" * 100_000 + "x"]
    cases = {text: Decimal(expected) for text, expected in valid_cases.items()}
    cases |= dict.fromkeys(invalid_inputs + pathological_inputs)
    assert_expression_results(
        spark, "amount string", parse_decimal(F.col("amount")), cases
    )


def test_rounded_mean_avoids_double_rounding(spark):
    cases = {
        (Decimal("99.99"), 19_999): Decimal("0.00"),
        (Decimal("0.01"), 2): Decimal("0.01"),
        (Decimal("-0.01"), 2): Decimal("-0.01"),
        (None, 0): None,
    }
    assert_expression_results(
        spark, "total decimal(38,2), n bigint", rounded_mean(F.col("total"), "n"), cases
    )


def test_rounded_percent_rounds_half_up(spark):
    cases = {
        (1, 32): Decimal("3.13"),
        (2, 3): Decimal("66.67"),
        (5, 5): 100,
        (0, 0): None,
    }
    assert_expression_results(
        spark,
        "part bigint, whole bigint",
        rounded_percent(F.col("part"), "whole"),
        cases,
    )


def test_exact_percent_matches_fraction_arithmetic(spark):
    rng = random.Random(1)

    def random_decimal():
        return (
            Decimal(rng.choice([-1, 1]) * rng.randrange(1, 10 ** rng.randrange(1, 20)))
            / 100
        )

    # The first quotient, 0.0100499…, would become 0.0101 if it were rounded to six places first.
    pairs = [(Decimal("1004.99"), Decimal("9999940.00"))]
    pairs += [(random_decimal(), random_decimal()) for _ in range(2000)]
    cases = {
        (a, b): round_half_up(100 * Fraction(a) / Fraction(b), 4) for a, b in pairs
    }
    cases[Decimal(1), Decimal(0)] = None
    schema = "part decimal(29,2), whole decimal(28,2)"
    assert_expression_results(
        spark, schema, exact_percent(F.col("part"), "whole", 4), cases
    )


def test_timestamp_functions_ignore_session_time_zone_dst(spark):
    dst_gap_ts = at("03-31 02:30")
    assert_expression_results(
        spark,
        "t timestamp_ntz",
        hour_start("t"),
        {dst_gap_ts: at("03-31 02:00"), None: None},
    )
    elapsed_seconds = seconds_between(timestamp_literal(dst_gap_ts), F.col("t"))
    assert_expression_results(
        spark,
        "t timestamp_ntz",
        elapsed_seconds,
        {at("03-31 03:30:00.5"): Decimal("3600.5")},
    )


def test_is_in_dates_never_returns_null(spark):
    schema, max_date = "d date", date(9999, 12, 31)
    cases = {
        on("01-31"): False,
        on("02-29"): True,
        on("03-01"): False,
        max_date: True,
        None: False,
    }
    assert_expression_results(
        spark, schema, is_in_dates("d", {on("02-29"), max_date}), cases
    )
    assert_expression_results(
        spark,
        schema,
        is_in_dates("d", {None}),
        dict.fromkeys(cases, False) | {None: True},
    )
    assert_expression_results(
        spark, schema, is_in_dates("d", set()), {on("02-01"): False, None: False}
    )
