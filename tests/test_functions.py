"""Tests for column expressions on string and numeric edge cases."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from caseflow.functions import dates, stats, text
from caseflow.functions.case_number import with_link_key
from tests.builders import create_dataframe, parse_utc_timestamp
from tests.comparison import tuples

LEAP_DAY = date(2020, 2, 29)


def evaluate_expressions(spark, values, *expressions, data_type="string") -> dict:
    rows = (
        create_dataframe(spark, f"value {data_type}", [(value,) for value in values])
        .select(*expressions)
        .collect()
    )
    return {
        value: row[0] if len(row) == 1 else tuple(row)
        for value, row in zip(values, rows, strict=True)
    }


def test_parses_filing_dates_with_first_matching_format(spark):
    expected = {
        "2020-02-29": (LEAP_DAY, "iso"),
        "2020-02-29T23:30:00-03:00": (LEAP_DAY, "iso"),
        "20200229235959": (LEAP_DAY, "digits14"),
        "20200229246000": (LEAP_DAY, "digits8"),
        "20200229": (LEAP_DAY, "digits8"),
        None: (None, "missing"),
    }
    expected |= dict.fromkeys(
        ["", "2021-02-29", "20210229", "29/02/2020", " 2020-02-29", "2020-2-9"],
        (None, "failed"),
    )
    assert (
        evaluate_expressions(
            spark,
            expected,
            dates.parse_filing_date("value"),
            dates.filing_date_format("value"),
        )
        == expected
    )


def test_date_precision_uses_string_length_even_for_invalid_dates(spark):
    expected = {
        "2020-02-29T10": ("dia_hora", LEAP_DAY),
        "20200229101010": ("dia_hora", None),
        "2020-02-29": ("dia", LEAP_DAY),
        "2020-02   ": ("dia", None),
        "2020-02": ("mes", None),
        "ação": ("ano", None),
        "20200229": ("invalida", None),
        None: ("invalida", None),
    }
    assert (
        evaluate_expressions(
            spark,
            expected,
            dates.date_precision("value"),
            dates.parse_iso_date("value"),
        )
        == expected
    )


@pytest.mark.parametrize("zone", ["UTC", "America/Sao_Paulo", "Asia/Tokyo"])
def test_utc_dates_ignore_session_time_zone(spark, zone):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", zone)
    expected = {
        parse_utc_timestamp("1969-12-31T23:00"): (date(1969, 12, 31), False),
        parse_utc_timestamp("2026-01-01T00:00"): (date(2026, 1, 1), True),
        parse_utc_timestamp("2026-01-01T23:59:59"): (date(2026, 1, 1), True),
        parse_utc_timestamp("2026-01-02T00:00"): (date(2026, 1, 2), False),
    }
    is_in_range = dates.in_utc_date_range("value", date(2026, 1, 1), date(2026, 1, 2))
    assert (
        evaluate_expressions(
            session,
            expected,
            dates.to_utc_date("value"),
            is_in_range,
            data_type="timestamp",
        )
        == expected
    )


def test_ratio_rounds_half_away_from_zero(spark):
    expected = {
        (201, 200): 1.01,
        (-201, 200): -1.01,
        (1, 3): 0.33,
        (5, 0): None,
        (2**62, 2**61): 2.0,
        (None, 1): None,
    }
    ratio = stats.ratio(F.col("value.a"), F.col("value.b"), places=2)
    assert (
        evaluate_expressions(
            spark, expected, ratio, data_type="struct<a: bigint, b: bigint>"
        )
        == expected
    )


def test_percentiles_are_not_interpolated(spark):
    days_df = create_dataframe(
        spark, "days int", [(None,), *((10 * step,) for step in range(1, 11))]
    )
    aggregations = [
        stats.percentile("days", 0.25),
        stats.median("days"),
        stats.percentile("days", 0.9),
        stats.total("days"),
    ]
    assert tuple(days_df.agg(*aggregations).first()) == (30, 50, 90, 550)
    assert tuple(days_df.filter("false").agg(*aggregations).first()) == (
        None,
        None,
        None,
        0,
    )


def test_text_normalization_matches_in_python_and_sql(spark):
    expected = {
        "FALÊNCIA": "falencia",
        "Na\u0303o": "nao",
        "Ação Única": "acao unica",
        "PLAIN": "plain",
        "Ñ": "ñ",
    }
    assert (
        evaluate_expressions(spark, expected, F.expr(text.normalize_text_sql("value")))
        == expected
    )
    assert {value: text.fold(value) for value in expected} == expected


def test_wildcard_matches_across_newlines_and_in_long_strings(spark):
    expected = {
        "ab\ncd": True,
        "x" * 100_000 + "abcd": True,
        "cd ab": False,
        "it's": True,
        None: None,
    }
    assert (
        evaluate_expressions(
            spark, expected, F.expr(text.contains_any_sql("value", "ab*cd", "t's"))
        )
        == expected
    )


@pytest.mark.parametrize(
    "value", ["it's", "back\\slash\\", "two\nlines", "${env:HOME}", '"; --']
)
def test_quoted_literals_round_trip_through_sql(spark, value):
    assert spark.sql(f"SELECT {text.quote_literal(value)}").first()[0] == value


def test_short_case_numbers_produce_partial_link_keys(spark):
    case_numbers_df = create_dataframe(
        spark,
        "numero_processo string",
        [("12345678901234567890",), ("123456789012345678",), ("123",)],
    )
    assert tuples(with_link_key(case_numbers_df), "raiz", "origem") == [
        ("123", ""),
        ("1234567", "78"),
        ("1234567", "7890"),
    ]
