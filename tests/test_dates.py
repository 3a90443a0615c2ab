"""Tests for date parsing and feature extraction."""

from datetime import date, datetime

import pytest

from tableprep.functions.dates import FRIDAY_SATURDAY
from tableprep.operators.dates import (
    date_day_type,
    date_duration,
    extract_date_columns,
    extract_date_feature,
    parse_dates,
    recover_dates,
)
from tests.support.compare import collect_sorted_rows, collect_column

PARTS = ("year", "month", "day", "hour", "minute", "second")


@pytest.mark.parametrize("zone", ["UTC", "America/Sao_Paulo", "Pacific/Kiritimati"])
def test_date_parts_are_consistent_across_types_and_time_zones(frame, setting, zone):
    setting("spark.sql.session.timeZone", zone)
    ts = datetime(2018, 11, 4, 0, 30, 59, 999999)
    df = frame("d date, s timestamp_ntz, t string", (ts.date(), ts, ts.isoformat()))
    features_df = extract_date_columns(df, df.columns, *PARTS).drop(*df.columns)
    assert collect_sorted_rows(features_df) == [
        (2018, 11, 4, 0, 0, 0, *(2018, 11, 4, 0, 30, 59) * 2)
    ]


def test_accepts_date_strings_without_seconds_or_time(frame):
    df = frame(
        "t string", "2021-03-04 12:30", " 2021-03-04 ", "2021-03-04T23:59:59.99999999"
    )
    features_df = extract_date_columns(df, "t", "hour", "second").drop("t")
    assert [tuple(row) for row in features_df.collect()] == [(12, 0), (0, 0), (23, 59)]


def test_invalid_date_strings_return_null(frame):
    invalid = [
        "junk",
        "",
        "12345",
        "2021",
        "2021-3-4",
        "2023-02-29",
        "0000-01-01",
        "2021-03-04 tbc",
    ]
    invalid += [
        "2021-03-04 24:00",
        "2021-03-04 12",
        "2021-03-04 12:30Z",
        "2021-03-04\n",
        None,
    ]
    years_df = extract_date_feature(
        frame("t string", *invalid), "t", "year", output="y"
    )
    assert collect_column(years_df, "y") == [None] * len(invalid)


def test_parse_dates_accepts_only_valid_iso_dates(frame):
    df = frame(
        "t string",
        "2024-02-29",
        "0001-01-01",
        "1900-02-29",
        " 2024-01-01",
        "2024-01-01 10:00",
    )
    parsed = collect_column(parse_dates(df, "t"), "t_parsed")
    assert parsed == [date(2024, 2, 29), date(1, 1, 1), None, None, None]


def test_weekend_days_are_configurable(frame):
    friday_to_monday = frame(
        "d date", *(date(2024, 1, day) for day in range(5, 9)), None
    )
    default_weekend_df = date_day_type(friday_to_monday, "d", output="usual")
    result_df = date_day_type(default_weekend_df, "d", FRIDAY_SATURDAY, output="early")
    assert collect_column(result_df, "usual") == [
        "weekday",
        "weekend",
        "weekend",
        "weekday",
        None,
    ]
    assert collect_column(result_df, "early") == [
        "weekend",
        "weekend",
        "weekday",
        "weekday",
        None,
    ]


def test_durations_count_signed_calendar_days(frame):
    df = frame(
        "a timestamp_ntz, b string",
        (datetime(2000, 1, 1, 23, 59), "2000-01-02 00:01"),
        (datetime(2000, 1, 1), "2001-01-01"),
        (datetime(2000, 1, 3), "2000-01-01"),
        (datetime(2000, 1, 1), "n/a"),
    )
    assert collect_column(date_duration(df, "a", "b"), "a_b_duration") == [
        1,
        366,
        -2,
        None,
    ]


def test_rejects_unknown_features_invalid_weekend_days_and_numeric_columns(frame):
    df = frame("d date, n int")
    with pytest.raises(ValueError, match="date feature"):
        extract_date_columns(df, "d", "week")
    with pytest.raises(ValueError, match="weekend day"):
        date_day_type(df, "d", weekend=[0])
    with pytest.raises(ValueError, match="must be date or text"):
        extract_date_columns(df, "n", "year")


def test_parses_custom_formats_and_converts_zoned_timestamps_to_utc(frame):
    expected = {
        "2021-3-4": datetime(2021, 3, 4),
        " 04.11.2018 00:30 ": datetime(2018, 11, 4, 0, 30),
        "12.31.2020T23:59:59.1234567-01:30": datetime(2021, 1, 1, 1, 29, 59, 123456),
        "2021-03-04T05:06Z": datetime(2021, 3, 4, 5, 6),
        **dict.fromkeys(
            ["2021", "04x11x2018", "2021-2-30", "2021-3-4Z", "2021-3-4 24:00", None]
        ),
    }
    df = frame("t string", *expected)
    parsed_df = recover_dates(df, "t", ["yyyy-M-d", "dd.MM.yyyy", "MM.dd.yyyy"])
    assert collect_column(parsed_df, "t_parsed") == list(expected.values())
    assert collect_column(parsed_df, "n_unread") == [0] * 4 + [1] * 5 + [0]


def test_features_accept_custom_formats_and_default_to_strict_parsing(frame):
    df = frame("a string, b string", ("4/3/2021", "14/3/2021"))
    assert extract_date_feature(df, "a", "month").first()[-1] is None
    assert extract_date_feature(df, "a", "month", formats=["d/M/yyyy"]).first()[-1] == 3
    assert date_duration(df, "a", "b", formats=["d/M/yyyy"]).first()[-1] == 10
    with pytest.raises(ValueError, match="date format"):
        extract_date_columns(df, "a", "day", formats=["dd MMM yy"])
