"""Tests for column expressions on edge cases where SQL dialects and libraries differ."""

from __future__ import annotations

import csv
from datetime import date
from decimal import Decimal

from pyspark.sql import functions as F

from tests.shops import at
from tillmart.functions import calendar, numbers, records, text
from tillmart.functions.bands import AGE_GROUPS, PRICE_BANDS, SEGMENTS
from tillmart.session import create_small_dataframe

A, B = "a", "b"


def assert_expression_results(spark, types, expression, cases):
    """Assert that ``expression`` returns the expected result for each case.

    ``cases`` maps the value of column a, or the values of a and b, to the expected result.
    """
    inputs = [case if isinstance(case, tuple) else (case,) for case in cases]
    schema = ", ".join(
        f"{name} {dtype}" for name, dtype in zip((A, B), types, strict=False)
    )
    results = (
        create_small_dataframe(spark, inputs, schema)
        .select(expression)
        .toArrow()[0]
        .to_pylist()
    )
    assert dict(zip(cases, results, strict=True)) == cases


def test_age_counts_completed_years(spark):
    cases = {
        (date(2004, 2, 29), date(2023, 2, 28)): 18,
        (date(2004, 2, 29), date(2023, 3, 1)): 19,
        (date(2006, 1, 31), date(2024, 1, 31)): 18,
        (date(2006, 2, 1), date(2024, 1, 31)): 17,
        (date(2025, 1, 30), date(2024, 1, 31)): 0,
        (date(2025, 1, 31), date(2024, 1, 31)): -1,
        (None, date(2024, 1, 31)): None,
    }
    assert_expression_results(
        spark, ["date", "date"], F.expr(calendar.completed_years_sql(A, B)), cases
    )


def test_age_groups(spark):
    cases = {
        -1: "Under 18",
        17: "Under 18",
        18: "18-25",
        25: "18-25",
        26: "26-35",
        35: "26-35",
    }
    cases |= {36: "36-50", 50: "36-50", 51: "50+", None: "Unknown"}
    assert_expression_results(spark, ["int"], AGE_GROUPS.of(F.col(A)), cases)
    assert_expression_results(spark, ["int"], F.expr(AGE_GROUPS.sql(A)), cases)


def test_price_between_two_bands_is_luxury(spark):
    cases = {
        "999.99": "Budget",
        "1000": "Standard",
        "5000": "Standard",
        "5000.50": "Luxury",
    }
    cases |= {"5001": "Premium", "20000": "Premium", "20000.01": "Luxury"}
    assert_expression_results(
        spark, ["string"], PRICE_BANDS.of(F.col(A).cast("decimal(12,2)")), cases
    )
    assert_expression_results(
        spark, ["string"], F.expr(PRICE_BANDS.sql(f"CAST({A} AS decimal(12,2))")), cases
    )


def test_segments(spark):
    cases = {
        None: "No purchases",
        "999.99": "New",
        "1000": "Occasional",
        "9999.99": "Occasional",
    }
    cases |= {"10000": "Regular", "49999.99": "Regular", "50000": "VIP"}
    assert_expression_results(
        spark, ["string"], SEGMENTS.of(F.col(A).cast(numbers.MONEY_TYPE)), cases
    )


def test_seasons_and_weekdays(spark):
    seasons = (
        ["Winter"] * 2 + ["Spring"] * 3 + ["Summer"] * 3 + ["Autumn"] * 3 + ["Winter"]
    )
    season_cases = {
        date(2023, month, 1): season for month, season in enumerate(seasons, 1)
    }
    assert_expression_results(
        spark, ["date"], F.expr(calendar.season_sql(A)), season_cases
    )
    weekday_cases = {date(2024, 1, 7): 0, date(2024, 1, 13): 6}
    assert_expression_results(
        spark, ["date"], F.expr(calendar.weekday_from_sunday_sql(A)), weekday_cases
    )


def test_timestamps_ignore_session_timezone_dst(spark):
    dst_gap_time = at("2023-03-12 02:30")
    epoch_cases = {
        calendar.epoch_micros(dst_gap_time): dst_gap_time,
        -1: at("1969-12-31 23:59:59.999999"),
    }
    assert_expression_results(
        spark, ["bigint"], calendar.from_epoch_micros(F.col(A)), epoch_cases
    )
    hour_cases = {dst_gap_time: at("2023-03-12 02:00")}
    assert_expression_results(
        spark, ["timestamp_ntz"], calendar.truncate_to_hour(F.col(A)), hour_cases
    )
    duration_cases = {
        (at("2023-03-12 00:00"), at("2023-03-13 00:00")): 86_400,
        (at("2023-01-01 00:00:00.5"), at("2023-01-01 00:00")): -1,
    }
    seconds = calendar.whole_seconds_between(F.col(A), F.col(B))
    assert_expression_results(spark, ["timestamp_ntz"] * 2, seconds, duration_cases)


def test_surrogate_key_distinguishes_null_positions(spark):
    key = text.surrogate_key(A, B)
    assert_expression_results(
        spark, ["bigint"] * 2, key, {(12, 7): "628f64617c265b2358208f8e8c96c9dd"}
    )
    with_nulls = create_small_dataframe(
        spark, [(None, 7), (7, None)], "a bigint, b bigint"
    )
    assert with_nulls.select(key).dropna().distinct().count() == 2


def test_normalize_text_only_lowercases_and_trims_spaces(spark):
    cases = {" ЁЛКИНО ": "ёлкино", "a  b": "a  b", "\ta": "\ta", "  ": None, None: None}
    assert_expression_results(spark, ["string"], text.normalize_text(F.col(A)), cases)


def test_safe_divide_by_zero_returns_null(spark):
    cases = {(1, 4): 0.25, (1, 0): None, (None, 1): None}
    assert_expression_results(
        spark, ["int", "int"], numbers.safe_divide(F.col(A), F.col(B)), cases
    )


def test_mean_rounds_half_away_from_zero_without_double_rounding(spark):
    cases = {
        (Decimal("5"), 2): 3,
        (Decimal("-5"), 2): -3,
        (Decimal("49999.99"), 100_000): 0,
        (None, 0): None,
    }
    mean = numbers.rounded_mean(F.col(A), F.col(B))
    assert_expression_results(spark, ["decimal(22,2)", "bigint"], mean, cases)


def test_csv_fields_match_the_standard_library(spark):
    lines = ['a,"b, ""c""",,""', '"""",x, y ,"\n"', '"a""",",",""""""," "']
    lines.append('a,b,c,"' + 'long ""text"", ' * 5000 + '"')
    cases = {
        line: [field or None for field in next(csv.reader([line]))] for line in lines
    }
    fields = F.array(
        *(records.extract_csv_field(F.col(A), position) for position in (1, 2, 3, 4))
    )
    assert_expression_results(spark, ["string"], fields, cases)


def test_malformed_csv_is_rejected(spark):
    # Intentionally malformed CSV records.
    malformed = ["", "a", "a,b,c", '"a,b', 'a"a,b', '"a"a,b', '"a" ,b', 'a,"b"\n']
    cases = dict.fromkeys(malformed, False) | dict.fromkeys([",", '"a,b",c'], True)
    assert_expression_results(
        spark, ["string"], records.is_csv_record(F.col(A), 2), cases
    )


def test_json_parser_accepts_only_a_single_complete_object(spark):
    # Intentionally invalid inputs.
    invalid = [
        "",
        "7",
        "null",
        '{"id":7',
        '{"id":7}x',
        '{"id":7},{"id":8}',
        '[{"id":7}]',
    ]
    invalid += [
        "{'id':7}",
        '{"id":"7"}',
        '{"id":7.5}',
        f'{{"id":{2**63}}}',
        '{"x":{"id":7}}',
    ]
    invalid += [
        '{"id":7}]}',
        '{"id":7},{"_seal":"0"}]}',
        '{"id":7,}',
        '{"ID":7}',
        '{"id":07}',
    ]
    cases = dict.fromkeys(invalid)
    cases |= {' {"x":[1], "i\\u0064" : -7 } ': -7, f'{{"id":{2**62}}}': 2**62}
    assert_expression_results(
        spark, ["string"], records.parse_json_object(F.col(A), "id bigint")["id"], cases
    )
