from datetime import date

from caremart.operators.frames import literal_table
from caremart.operators.monthly import fill_month_gaps, with_running_max
from tests.support import to_multiset

JAN, FEB, MAR, APR, MAY = (date(2023, month, 1) for month in range(1, 6))


def test_month_gaps_are_forward_filled_then_backfilled_per_key(spark):
    rows = [
        (1, JAN, None, 10),
        (1, MAR, "a", 11),
        (1, MAY, "b", 12),
        (2, FEB, None, 13),
    ]
    monthly_df = literal_table(
        spark, rows, "key int, month date, state string, event int"
    )
    assert to_multiset(fill_month_gaps(monthly_df, ["key"], ["state"])) == to_multiset(
        [
            (1, JAN, "a", 10, True),
            (1, FEB, "a", None, False),
            (1, MAR, "a", 11, True),
            (1, APR, "a", None, False),
            (1, MAY, "b", 12, True),
            (2, FEB, None, 13, True),
        ]
    )


def test_running_max_ignores_future_months(spark):
    rows = [(1, JAN), (1, FEB), (1, FEB), (1, APR), (2, MAY)]
    history = [(1, FEB, 8), (1, FEB, 9), (1, MAR, 3), (1, MAY, 20)]
    result_df = with_running_max(
        literal_table(spark, rows, "key int, month date"),
        literal_table(spark, history, "key int, month date, value int"),
        ["key"],
        "value",
    )
    assert to_multiset(result_df) == to_multiset(
        (*row, value) for row, value in zip(rows, [None, 9, 9, 9, None])
    )
