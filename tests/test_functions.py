"""Tests comparing column expressions with values computed by hand or with Python's exact types."""

import csv
import random
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal
from io import StringIO

from pyspark.sql import functions as F

from meterlake.functions import calendar, energy, text
from tests.builders import DAY, at, make_df


def evaluate_expression(spark, expression, data_type: str, values) -> list:
    df = make_df(spark, f"value {data_type}", [(value,) for value in values])
    return df.select(expression(F.col("value"))).toArrow().column(0).to_pylist()


def assert_maps(spark, expression, data_type: str, expected: dict) -> None:
    actual = evaluate_expression(spark, expression, data_type, expected)
    assert dict(zip(expected, actual, strict=True)) == expected


def test_trimming_removes_only_unicode_whitespace(spark):
    expected = {
        None: "",
        " ": "",
        " a b ": "a b",
        "é\u3000": "é",
        "~ ": "~",
        "\x1fa": "\x1fa",
    }
    expected |= {f" {space}x {space}": "x" for space in text.WHITE_SPACE}
    expected |= {"\u200bx\ufeff": "\u200bx\ufeff"}
    assert_maps(spark, text.trimmed, "string", expected)


def test_id_normalisation_removes_all_tabs_and_line_feeds(spark):
    expected = {"Ab": "Ab", "": "", "\t": "", "a\n": "a", " a\tb\nc\r d\xa0": "abc\r d"}
    assert_maps(spark, text.stored_id, "string", expected)


def test_only_decimal_numbers_parse(spark):
    expected = {"1": 1, "+.5": 0.5, "2.": 2, "-1E-3": -0.001, "1e999": float("inf")}
    expected |= dict.fromkeys(
        ["", ".", "1e", "1.5d", "0x10", "1_0", "inf", "NaN", "٣", "1\n"]
    )
    assert_maps(spark, text.decimal_number, "string", expected)


def test_kwh_is_rounded_from_source_string(spark):
    expected = {
        "0.00005": 0.0001,
        "1.00005": 1.0001,
        "0.12344999999999999999": 0.1234,
        "1e-999999999": 0,
        "1e300": 1e300,
    }

    def parse_and_round(kwh):
        return text.round_kwh(kwh, text.decimal_number(kwh))

    assert_maps(spark, parse_and_round, "string", expected)


def test_export_timestamp_parsing_drops_fractional_seconds_and_timezone(spark):
    equivalent_timestamps = [
        "2024-03-10 02:30:00",
        "2024-03-10T02:30",
        "2024-03-10 02:30:00.9999999",
        "2024-03-10 02:30Z",
        "2024-03-10 02:30+01:00",
        "20240310 02:30:00.5-05:00",
    ]
    malformed = [
        "2024",
        "2024-03",
        "2024-0310",
        "2023-02-29",
        "10/03/2024",
        "2024-03-10 24:00",
        "0000-01-01",
        "2024-03-10 2:30",
        "2024-03-10 02:30:60",
        "2024-03-10 02:30.5",
        "2024-03-10Z",
    ]
    expected = dict.fromkeys(
        equivalent_timestamps, at("2024-03-10 02:30")
    ) | dict.fromkeys(malformed)
    expected |= dict.fromkeys(["2024-02-29", "20240229"], datetime(2024, 2, 29))
    assert_maps(spark, text.export_time, "string", expected)


def test_kwh_is_formatted_as_fixed_point_with_four_decimals(spark):
    expected = {
        0.0: "0.0000",
        0.25: "0.2500",
        1e-4: "0.0001",
        12345678.0: "12345678.0000",
    }
    assert_maps(spark, text.kwh_text, "double", expected)


def test_csv_fields_round_trip(spark):
    rng, buffer = random.Random(1), StringIO()
    field_values = [
        "".join(rng.choices('a ,"é', k=rng.randrange(5))) for _ in range(500)
    ]
    records = [rng.choices(field_values, k=rng.randint(1, 6)) for _ in range(500)]
    csv.writer(buffer).writerows(records)

    def parse_fields(line):
        return F.transform(text.split_csv_line(line), text.unquoted)

    assert (
        evaluate_expression(
            spark, parse_fields, "string", buffer.getvalue().splitlines()
        )
        == records
    )


def test_date_parts_for_every_day_in_a_leap_year(spark):
    days = [date(2023, 12, 31) + offset * DAY for offset in range(368)]
    seasons = (
        ["Winter"] * 2 + ["Spring"] * 3 + ["Summer"] * 3 + ["Autumn"] * 3 + ["Winter"]
    )

    def format_date_parts(day):
        weekday_cols = (
            calendar.day_of_week(day),
            calendar.day_name(day),
            calendar.is_weekend(day),
        )
        month_cols = calendar.month_name(F.month(day)), calendar.season(F.month(day))
        return F.concat_ws(" ", *weekday_cols, calendar.year_month(day), *month_cols)

    assert evaluate_expression(spark, format_date_parts, "date", days) == [
        f"{day:%u %A} {day.isoweekday() // 6} {day:%Y%m %B} {seasons[day.month - 1]}"
        for day in days
    ]


def test_hour_truncation_ignores_session_timezone_dst(spark):
    timestamps = [
        at("2024-03-10 02:59:59"),
        at("2024-11-03 01:30"),
        at("1969-12-31 23:01"),
    ]
    expected = {
        timestamp: timestamp.replace(minute=0, second=0) for timestamp in timestamps
    }
    assert_maps(spark, calendar.clock_hour, "timestamp_ntz", expected)


def test_mean_rounding_matches_decimal_half_up(spark):
    tick_totals = range(0, 200_000_000, 9_973)
    kwh_per_tick = Decimal("0.0001")
    exact_means = [
        (total * kwh_per_tick / 8).quantize(kwh_per_tick, ROUND_HALF_UP)
        for total in tick_totals
    ]
    means = evaluate_expression(
        spark,
        lambda total: energy.to_kwh(total, F.lit(8), digits=4),
        "double",
        tick_totals,
    )
    assert means == [float(mean) for mean in exact_means]


def test_medium_tier_bounds_are_inclusive(spark):
    tiers = {15.0001: "High", 15.0: "Medium", 5.0: "Medium", 4.9999: "Low"}
    expected = {kwh: f"{tier} Consumer" for kwh, tier in tiers.items()}
    assert_maps(spark, energy.consumer_tier, "double", expected)
