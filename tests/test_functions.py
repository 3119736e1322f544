"""Column functions, periods and the generated date and time dimensions."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import array, col

from tests.building import create_df
from wardhouse.defaults import CALENDAR_PERIOD
from wardhouse.functions import bands, dates, measures
from wardhouse.periods import Period, add_months
from wardhouse.sources.calendars import build_date_dimension, build_time_dimension


def evaluate_column(spark, schema, rows, column):
    rows = [row if isinstance(row, tuple) else (row,) for row in rows]
    return [
        value for (value,) in create_df(spark, schema, *rows).select(column).collect()
    ]


def test_time_keys_are_floored_to_the_quarter_hour(spark):
    times = [
        datetime(2024, 1, 1, *time)
        for time in [(0, 0), (9, 14), (9, 15), (14, 44), (23, 59)]
    ]
    assert evaluate_column(
        spark, "t timestamp_ntz", [*times, None], dates.time_key("t")
    ) == [0, 900, 915, 1430, 2345, None]


def test_timestamp_differences_count_boundaries_not_elapsed_time(spark):
    intervals = [(datetime(2023, 12, 31, 23, 59), datetime(2024, 1, 1, 0, 1))]
    counts = array(
        dates.day_boundaries_between("a", "b"),
        dates.hour_boundaries_between("a", "b"),
        dates.minute_boundaries_between("a", "b"),
    )
    assert evaluate_column(
        spark, "a timestamp_ntz, b timestamp_ntz", intervals, counts
    ) == [[1, 1, 2]]


def test_timestamp_arithmetic_ignores_session_time_zone(spark, configure):
    configure("spark.sql.session.timeZone", "America/New_York")
    start = dates.timestamp_literal(datetime(2024, 3, 10, 1))
    end_in_dst_gap = dates.timestamp_literal(datetime(2024, 3, 10, 2, 30))
    row = (
        spark.range(1)
        .select(
            dates.seconds_between(start, end_in_dst_gap), dates.time_key(end_in_dst_gap)
        )
        .first()
    )
    assert tuple(row) == (5400, 230)


def test_age_group_bounds_are_inclusive_and_null_maps_to_oldest_group(spark):
    groups = evaluate_column(
        spark,
        "age int",
        [-1, 17, 18, 30, 31, 70, 71, None],
        bands.age_group(col("age")),
    )
    assert groups == [
        "Under 18",
        "Under 18",
        "18-30",
        "18-30",
        "31-50",
        "51-70",
        "70+",
        "70+",
    ]


def test_satisfaction_score_uses_unrounded_mean_length_of_stay(spark):
    scores = evaluate_column(
        spark,
        "stay double",
        [2.996, 3.0, 7.0, None],
        bands.satisfaction_score(col("stay")),
    )
    assert scores == [Decimal(score) for score in ("4.5", "4.2", "3.8", "3.8")]


def test_truncated_mean_rounds_toward_zero(spark):
    mean = measures.truncated_mean(col("total"), col("n"))
    assert evaluate_column(
        spark, "total long, n long", [(3, 2), (-3, 2), (None, 0)], mean
    ) == [1, -1, None]


def test_rounded_mean_avoids_double_rounding(spark):
    cases = [(1, 200), (-1, 200), (49_999_999, 10_000_000_000), (0, 0)]
    means = evaluate_column(
        spark,
        "total long, n long",
        cases,
        measures.rounded_mean(col("total"), col("n")),
    )
    assert means == [Decimal("0.01"), Decimal("-0.01"), 0, None]


@pytest.mark.parametrize(
    "cutoff, first",
    [
        (datetime(2024, 3, 1, 12), date(2024, 3, 2)),
        (datetime(2024, 3, 1), date(2024, 3, 1)),
        (datetime(2001, 1, 1), CALENDAR_PERIOD.first),
    ],
)
def test_trailing_window_starts_at_first_midnight_on_or_after_cutoff(cutoff, first):
    assert CALENDAR_PERIOD.since(cutoff) == Period(first, CALENDAR_PERIOD.last)


def test_add_months_clamps_to_month_end():
    assert add_months(datetime(2024, 5, 31, 23, 10), -3) == datetime(
        2024, 2, 29, 23, 10
    )
    assert Period(date(2023, 11, 30), date(2024, 1, 1)).slices == [
        "202311",
        "202312",
        "202401",
    ]


def test_date_dimension(spark):
    days = build_date_dimension(spark, CALENDAR_PERIOD).collect()
    assert len(days) == 1096
    assert tuple(days[0]) == (
        20230101,
        date(2023, 1, 1),
        "Sunday",
        1,
        1,
        1,
        52,
        "January",
        1,
        1,
        2023,
        True,
    )


def test_time_dimension(spark):
    slots = {
        row.time_key: tuple(row)[1:] for row in build_time_dimension(spark).collect()
    }
    assert len(slots) == 96
    assert slots[645] == ("06:45:00", 6, 45, "Morning", "Night")
    assert slots[1500] == ("15:00:00", 15, 0, "Afternoon", "Evening")
    assert slots[2300] == ("23:00:00", 23, 0, "Evening", "Night")
