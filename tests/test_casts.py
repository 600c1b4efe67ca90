from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from showledger.functions import casts
from showledger.functions.business import age_group, flag_to_boolean
from showledger.model import BIGINT, DATE, INT, MONEY
from tests.support import make_df, settings


def evaluate_expression(spark, expression, values, data_type="string"):
    df = make_df(spark, f"value {data_type}", [(value,) for value in values])
    return dict(map(tuple, df.select("value", expression(F.col("value"))).collect()))


def test_parse_number_rounds_half_away_from_zero(spark):
    expected = {
        "25": 25,
        " +25.0 ": 25,
        "24.5": 25,
        "-24.5": -25,
        "24.4999999999999999999999999999999999999999999": 24,
        ".5": 1,
        "7.": 7,
        "2.5E1": 25,
        "0" * 60 + "3": 3,
        "0e99": 0,
        "1e5": 100_000,
        "1e-400": 0,
        "5e-99999999999": 0,
        "2147483647.4": 2**31 - 1,
        "2147483647.5": None,
        "1e99999999999": None,
    }
    expected |= dict.fromkeys(
        ["abc", ".", "1,000", "1_0", "0x10", "inf", "1d", "1e", "٣", "1\n"]
    )
    assert (
        evaluate_expression(spark, lambda text: casts.parse_number(text, INT), expected)
        == expected
    )


def test_large_ids_and_amounts_preserve_precision(spark):
    ids = {"9007199254740993.0": 2**53 + 1, str(-(2**63)): -(2**63), str(2**63): None}
    assert (
        evaluate_expression(spark, lambda text: casts.parse_number(text, BIGINT), ids)
        == ids
    )
    amounts = {
        "7.995": Decimal("8.00"),
        "-0.005": Decimal("-0.01"),
        "9999999999999999.994": Decimal("9999999999999999.99"),
        "9999999999999999.995": None,
    }
    assert (
        evaluate_expression(
            spark, lambda text: casts.parse_number(text, MONEY), amounts
        )
        == amounts
    )


def test_parse_year_accepts_only_integer_values(spark):
    expected = {
        "2019": 2019,
        "2019.0": 2019,
        "2.019e3": 2019,
        "20190e-1": 2019,
        "-0.0": 0,
    }
    fractions = ["2019.5", "2019." + "0" * 40 + "1", "1e-9999999"]
    expected |= dict.fromkeys([*fractions, "2019-05-01", "TBA"])
    assert evaluate_expression(spark, casts.parse_year, expected) == expected


def test_parse_date_accepts_only_valid_iso_dates(spark):
    leap_days = ["2024-02-29", "2024-02-29 junk", "2024-02-29T23:59Z"]
    expected = dict.fromkeys(leap_days, date(2024, 2, 29)) | {
        "1582-10-10": date(1582, 10, 10)
    }
    expected |= dict.fromkeys(
        [
            "2025-02-29",
            "2024-2-9",
            "2024",
            " 2024-02-29",
            "2024-02-29x",
            "0000-01-01",
            "17/03/2024",
        ]
    )
    assert evaluate_expression(spark, casts.parse_date, expected) == expected


def test_null_tokens_match_exactly(spark):
    expected = dict.fromkeys(casts.NULL_TOKENS)
    expected |= {text: text for text in ["na", " NA", " ", "none"]}
    assert evaluate_expression(spark, casts.null_if_token, expected) == expected


@pytest.mark.parametrize(
    ("kind", "target", "expected"),
    [
        ("string", INT, {" 7 ": 7, None: None}),
        ("string", MONEY, {"9.99": Decimal("9.99")}),
        ("string", DATE, {"2024-01-05 10:00": date(2024, 1, 5)}),
        ("double", INT, {2.5: 2, 2.7: 3}),
        ("decimal(4,1)", INT, {Decimal("2.5"): 3, Decimal("-2.5"): -3}),
    ],
)
def test_strict_cast_converts_valid_values(spark, kind, target, expected):
    source_type = make_df(spark, f"value {kind}", []).schema["value"].dataType
    actual = evaluate_expression(
        spark, lambda v: casts.strict_cast(v, source_type, target, "x"), expected, kind
    )
    assert actual == expected


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("text", "target"), [("abc", INT), ("1e99", MONEY), ("2024", DATE)]
)
def test_strict_cast_error_includes_invalid_value(spark, ansi, text, target):
    source_type = make_df(spark, "value string", []).schema["value"].dataType
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        with pytest.raises(PySparkException, match=f"the column holds .*: {text}"):
            evaluate_expression(
                spark,
                lambda v: casts.strict_cast(v, source_type, target, "the column"),
                [text],
            )


def test_flags_are_parsed_by_first_letter(spark):
    expected = {"Yes": True, "yep": True, "NO": False, "not yet": False}
    expected |= dict.fromkeys([" y", "true", "1", "", "Ｙ", None])
    assert evaluate_expression(spark, flag_to_boolean, expected) == expected


def test_unmatched_and_null_ages_default_to_last_age_group(spark):
    expected = {
        17.0: "under_18",
        18.0: "18_25",
        25.0: "18_25",
        26.0: "26_35",
        50.0: "36_50",
    }
    expected |= dict.fromkeys([25.5, 51.0, None], "50_plus")
    assert evaluate_expression(spark, age_group, expected, "double") == expected
