"""Edge case tests for column expressions."""

from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import col, lit, transform

from tests.messy_tables import BAD_DATES
from tests.support import make_df
from trendlens.functions.counters import like_ratio, parse_integer
from trendlens.functions.dates import (
    format_day,
    parse_day,
    period_end,
    period_starts,
    utc_date,
)
from trendlens.functions.tags import fold_tag, tag_set, tag_tokens, tag_uses
from trendlens.functions.text import host_name, extract_link_authorities, words
from trendlens.session import temporary_settings


def evaluate(spark, column_fn, values, data_type="string"):
    df = make_df(spark, [(value,) for value in values], f"x {data_type}")
    return [row[0] for row in df.select(column_fn(col("x"))).collect()]


@pytest.mark.parametrize(
    "settings",
    [
        {
            "spark.sql.ansi.enabled": "true",
            "spark.sql.legacy.timeParserPolicy": "EXCEPTION",
        },
        {
            "spark.sql.ansi.enabled": "false",
            "spark.sql.session.timeZone": "America/Santiago",
        },
    ],
)
def test_dates_parse_strictly_and_round_trip_regardless_of_session_config(
    spark, settings
):
    valid_dates = ["24.05.02", "24.29.02", "00.01.01", "99.31.12", "23.03.09"]
    expected = [
        date(2024, 2, 5),
        date(2024, 2, 29),
        date(2000, 1, 1),
        date(2099, 12, 31),
        date(2023, 9, 3),
    ]
    with temporary_settings(spark, settings):
        assert evaluate(spark, parse_day, valid_dates) == expected
        assert (
            evaluate(spark, lambda x: format_day(parse_day(x)), valid_dates)
            == valid_dates
        )
        assert set(evaluate(spark, parse_day, [*BAD_DATES, "23.29.02", None])) == {None}


def test_periods_include_start_and_end_dates(spark):
    start_dates = [date(2023, 12, 31)]
    end_date = lit(date(2024, 1, 8))
    week_starts = [date(2023, 12, 25), date(2024, 1, 1), date(2024, 1, 8)]
    assert evaluate(
        spark, lambda x: period_starts(x, end_date, "week"), start_dates, "date"
    ) == [week_starts]
    month_starts = [date(2023, 12, 1), date(2024, 1, 1)]
    assert evaluate(
        spark, lambda x: period_starts(x, end_date, "month"), start_dates, "date"
    ) == [month_starts]
    assert evaluate(
        spark, lambda x: period_end(x, "month"), [date(2024, 2, 1)], "date"
    ) == [date(2024, 2, 29)]


def test_utc_date_ignores_session_time_zone(spark):
    with temporary_settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        late_evening = datetime(2024, 5, 15, 23, 59, tzinfo=UTC)
        assert evaluate(spark, utc_date, [late_evening], "timestamp") == [
            date(2024, 5, 15)
        ]


def test_parses_tag_lists(spark):
    tag_strings = ['"a"||a| b"c|[none]', "[none]", '"[none]"', "", None]
    assert evaluate(spark, tag_tokens, tag_strings) == [
        ["a", "", "a", " bc", "[none]"],
        [],
        ["[none]"],
        [""],
        [],
    ]
    assert evaluate(spark, tag_uses, tag_strings) == [
        ["a", "a", " bc", "[none]"],
        [],
        ["[none]"],
        [],
        [],
    ]
    assert evaluate(spark, tag_set, tag_strings) == [
        ["a", " bc", "[none]"],
        [],
        ["[none]"],
        [],
        [],
    ]


def test_fold_tag_normalizes_only_case_and_spaces(spark):
    assert evaluate(spark, fold_tag, ["  Hip   HOP ", "\tÉ", "ДА"]) == [
        "hip hop",
        "\té",
        "да",
    ]


def test_parse_integer_accepts_only_plain_integers_in_range(spark):
    texts = ["12", "-3", "2147483648", " 1", "1\n", "1.0", "1e3", "12,400", "-", ""]
    assert evaluate(spark, lambda x: parse_integer(x, "int"), texts) == [
        12,
        -3,
        *[None] * 8,
    ]


def test_like_ratio_is_null_for_zero_or_null_dislikes(spark):
    assert evaluate(spark, lambda x: like_ratio(lit(3), x), [2, 0, None], "bigint") == [
        1.5,
        None,
        None,
    ]


def test_extracts_hosts_and_words(spark):
    # These URLs are fictitious.
    text = "Über https://WWW.A-b.example../x\nhttp://www.www.c.example HTTP://d ほほ"
    hosts = evaluate(
        spark, lambda x: transform(extract_link_authorities(x), host_name), [text]
    )
    assert hosts == [["a-b.example", "www.c.example"]]
    assert evaluate(spark, words, [text, None]) == [["über", "ほほ"], []]
