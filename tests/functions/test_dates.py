from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from caremart.functions import dates
from tests.support import day, evaluate


def since(spark, function, start, ends):
    start = F.lit(start).cast("timestamp_ntz")
    return evaluate(spark, lambda end: function(start, end), ends, "timestamp_ntz")


def test_calendar_diffs_count_boundaries_and_elapsed_diffs_measure_duration(spark):
    start = "2023-01-31 23:59:00"
    ends = ["2023-02-01 00:01", "2023-01-31 23:58:59.999999", None]
    assert since(spark, dates.calendar_days, start, ends) == [1, 0, None]
    assert since(spark, dates.calendar_months, start, ends) == [1, 0, None]
    assert since(spark, dates.elapsed_days, start, ends) == [0, -1, None]
    assert since(spark, dates.elapsed_minutes, start, ends) == [2, -1, None]


def test_durations_ignore_dst_in_session_time_zone(spark):
    """DST starts on this date in the test session's time zone, skipping the hour after midnight."""
    ends = ["2023-09-03 00:30", "2023-09-03 12:00"]
    assert since(spark, dates.elapsed_minutes, "2023-09-02 12:00", ends) == [750, 1440]
    assert since(spark, dates.age_in_years, "2023-09-02", ends) == [
        24 / 8766,
        36 / 8766,
    ]


@pytest.mark.parametrize("nth", [1, 3, 7])
def test_nth_weekday_back_matches_numpy_busday_offset(spark, nth):
    week = [day("2023-05-01") + timedelta(days=offset) for offset in range(7)]
    expected = np.busday_offset(week, 1 - nth, roll="backward").tolist()
    assert (
        evaluate(
            spark, lambda date_col: dates.nth_weekday_back(date_col, nth), week, "date"
        )
        == expected
    )


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (
            dates.spelled_out_day,
            {
                "5 de mayo de 2023": day("2023-05-05"),
                "05 MAYO 2023": day("2023-05-05"),
                "31 de abril de 2023": None,
                "5 de mallo de 2023": None,
                "el 5 de mayo": None,
            },
        ),
        (
            dates.abbreviated_month,
            {"Dic-23": day("2023-12-01"), "dic-23": None, "Total": None},
        ),
        (
            dates.iso_day,
            {"2024-02-29": day("2024-02-29"), "2023-02-29": None, "2023": None},
        ),
    ],
)
def test_parses_spanish_dates(spark, function, cases):
    assert evaluate(spark, function, cases) == list(cases.values())
