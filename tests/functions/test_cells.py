from decimal import Decimal

import pytest

from caremart.functions import cells, numbers
from tests.support import to_multiset, day, evaluate


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (
            cells.cell_text,
            {" a ": "a", " nan\t": None, "": None, "Nan": "Nan", None: None},
        ),
        (
            cells.as_number,
            {"-1.50": -1.5, "1e3": None, "1,5": None, ".5": None, "1" * 16: None},
        ),
        (
            cells.as_whole_number,
            {"9.99": 9, "-0.5": 0, "007": 7, "7\n": None, "x": None},
        ),
        (
            cells.as_quantity,
            {" 0,5 ": 0.5, "1" + "0" * 20: 1e20, "1.000,5": None, "n/a": None},
        ),
        (
            cells.as_money,
            {
                "$ 1.234,50": Decimal("1234.50"),
                "4.826": 4826,
                "1,234": None,
                "-5": None,
                "$": None,
            },
        ),
        (
            cells.as_identifier,
            {"123.0": "123", "105": "105", "1.0.0": "1.0", "1.00": "1.00"},
        ),
        (
            cells.as_date,
            {
                "2023-03-15": day("2023-03-15"),
                "2023-03-15 23:59:59": day("2023-03-15"),
                "5/3/2023": day("2023-03-05"),
                "45000.9": day("2023-03-15"),
                "29/2/2023": None,
                "2023-3-15": None,
                "0000-01-01": None,
                "450000": None,
                "pendiente": None,
            },
        ),
        (
            cells.without_exponent,
            {
                "9,90018E+11": "990018000000",
                "1E+11": "100000000000",
                "1E+12": "1E+12",
                "07": "07",
            },
        ),
    ],
)
def test_malformed_values_parse_to_null_without_raising(
    spark, configure, ansi, function, cases
):
    configure({"spark.sql.ansi.enabled": ansi})
    assert evaluate(spark, function, cases) == list(cases.values())


def test_truncates_and_rounds_doubles(spark):
    nan, inf = float("nan"), float("inf")
    values = [2.5, -2.5, 2147483647.9, 1e300, nan, inf, None]
    nulls = [None] * 4
    assert evaluate(spark, numbers.truncated_int, values, "double") == [
        2,
        -2,
        2**31 - 1,
        *nulls,
    ]
    assert evaluate(spark, numbers.nearest_int, values, "double") == [
        3,
        -3,
        None,
        *nulls,
    ]
    truncated = evaluate(spark, numbers.truncated, values, "double")
    assert to_multiset([truncated]) == to_multiset(
        [[2.0, -2.0, 2147483647.0, 1e300, nan, inf, None]]
    )
