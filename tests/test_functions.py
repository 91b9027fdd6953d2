"""Tests for column expressions with ANSI mode on and off. All malformed values are synthetic."""

import math
import random
from datetime import date, datetime, timezone

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, transform

from reelmarket.functions import csv_text, dates, genres, numbers, paths, statistics
from tests import brute_force, datasets
from tests.support import to_tuples


@pytest.fixture(params=["true", "false"])
def apply(request, spark, configure):
    """Return a helper that evaluates a column expression over a list of values."""
    configure({"spark.sql.ansi.enabled": request.param})

    def evaluate(column_fn, values):
        df = spark.createDataFrame(pa.table({"value": values}))
        return [result for (result,) in to_tuples(df.select(column_fn("value")))]

    return evaluate


def test_only_valid_iso_dates_parse(apply):
    assert set(apply(dates.real_date, datasets.INVALID_DATES)) == {None}
    valid_dates = [
        date(2020, 2, 29),
        date(1, 1, 1),
        date(1582, 10, 10),
        date(9999, 12, 31),
    ]
    assert (
        apply(dates.real_date, [day.isoformat() for day in valid_dates]) == valid_dates
    )


def test_date_parsing_matches_reference_on_mutated_strings(apply):
    texts = {"2021-03-14"}
    for _ in range(3):
        texts |= {
            text[:index] + character + text[index + 1 :]
            for text in texts
            for index in range(10)
            for character in "01-+ T\n\x7f"
        }
    assert apply(dates.real_date, sorted(texts)) == list(
        map(brute_force.day, sorted(texts))
    )


def test_date_format_check_ignores_calendar_validity(apply):
    texts = ["2021-02-30", "0000-00-00", "2021-2-3", "2021-02-03\n"]
    assert apply(dates.has_date_shape, texts) == [True, True, False, False]


def test_utc_day_ignores_session_time_zone(apply, configure):
    configure({"spark.sql.session.timeZone": "America/Los_Angeles"})
    timestamps = [
        datetime(2021, 3, 14, tzinfo=timezone.utc),
        datetime(2021, 3, 14, 23, 59, 59, 999_999, tzinfo=timezone.utc),
        datetime(1969, 12, 31, 23, tzinfo=timezone.utc),
    ]
    assert apply(dates.utc_day, timestamps) == [
        timestamp.date() for timestamp in timestamps
    ]


def test_non_finite_numbers_become_null(apply):
    assert apply(numbers.finite, datasets.INVALID_NUMBERS) == [None] * 4 + [
        0.0,
        -0.5,
        -3.0,
    ]
    assert set(apply(numbers.positive, datasets.INVALID_NUMBERS)) == {None}


def test_integer_cast_is_null_outside_int64_range(apply):
    values = [1.9, -1.9, -(2.0**63), 2.0**63, math.nan, math.inf]
    assert apply(numbers.whole, values) == [1, -1, -(2**63), None, None, None]


def test_only_decimal_numbers_parse(apply):
    assert apply(numbers.parse_number, ["1e3", "-.5", "+2.", " 7 "]) == [
        1000,
        -0.5,
        2,
        7,
    ]
    texts = [
        "",
        ".",
        "-",
        "1,204.5",
        "NaN",
        "Infinity",
        "1e999",
        "12d",
        "3F ",
        "3f\t",
        "0x1p3",
    ]
    assert set(apply(numbers.parse_number, texts)) == {None}


def test_integer_parsing_preserves_int64_precision(apply):
    texts = [
        "100.0",
        "-7.9",
        "9007199254740993",
        "9223372036854775808",
        "1.000000000000000000",
    ]
    assert apply(numbers.parse_whole, texts) == [100, -7, 2**53 + 1, None, 1]


def test_percent_change_from_zero_is_null(apply):
    actual = apply(
        lambda previous: numbers.percent_change(lit(3.0), previous), [2.0, 0.0]
    )
    assert actual == [50, None]


def test_genres_split_only_on_comma_space_delimiter(apply):
    texts = [None, "", "War, War, ", "Action,Drama", "a,  b"]
    assert apply(genres.split_genres, texts) == [
        [],
        [],
        ["War"],
        ["Action,Drama"],
        ["a", " b"],
    ]


def test_path_stem_and_parent_folder(apply):
    assert apply(paths.stem, ["a.b/X.B.csv", "Z#.csv"]) == ["X.B", "Z#"]
    candidates = ["stocks/A.csv", "x/stocks/A.csv", "stocks/x/A.csv", "my_stocks/A.csv"]
    actual = apply(lambda path: paths.has_parent_folder(path, "stocks"), candidates)
    assert actual == [True, True, False, False]


def field_texts(record):
    return transform(csv_text.split_fields(record), csv_text.unquote)


def test_csv_parsing_matches_standard_library(apply):
    rng = random.Random(1)

    def generate_record() -> list[str]:
        sizes = [rng.randrange(5) for _ in range(rng.randrange(4))]
        return ["".join(rng.choices('a é,"\\\r\n', k=size)) for size in sizes]

    files = []
    for _ in range(2_000):
        line_end = rng.choice(["\n", "\r\n"])
        text = datasets.to_csv_text(
            [generate_record() for _ in range(rng.randrange(5))], line_end
        )
        files.append(rng.choice([text, text.removesuffix(line_end)]))

    def parse_csv(text):
        return transform(csv_text.split_records(text), field_texts)

    expected = [
        [header, *rows] if header else []
        for header, rows in map(brute_force.split, files)
    ]
    assert apply(parse_csv, files) == expected


def test_csv_field_with_many_quotes_does_not_overflow_stack(apply):
    field = 'a"\n' * 1_000_000
    (records,) = apply(
        csv_text.split_records, ["\N{BOM}" + datasets.to_csv_text([[field, "b"]])]
    )
    assert apply(field_texts, records) == [[field, "b"]]


def test_statistics_of_constant_series_are_null(apply):
    def correlate(value):
        return statistics.correlation(value, col(value) * -2)

    assert apply(correlate, [0.1, 0.2, 0.4]) == [pytest.approx(-1)]
    assert apply(correlate, [0.1, 0.2]) == [None]
    assert apply(correlate, [0.3, 0.3, 0.1 + 0.2]) == [None]
    assert apply(
        lambda value: statistics.welch_t(value, col(value) + 1), [0.3, 0.3]
    ) == [None]
