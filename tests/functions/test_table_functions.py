import pytest

from caremart.functions.table_functions import register_table_functions
from caremart.operators.frames import literal_table
from tests.support import to_multiset, get_physical_plan


@pytest.fixture
def applied(spark):
    def run_lateral_join(function_call, *values):
        for _ in range(2):
            register_table_functions(spark)
        input_df = literal_table(spark, enumerate(values), "id int, list string")
        return spark.sql(
            f"SELECT id, split.* FROM {{lists}} LEFT JOIN LATERAL {function_call} AS split",
            lists=input_df,
        )

    return run_lateral_join


def test_split_codes_explodes_lists_and_preserves_rows_without_codes(applied):
    result_df = applied(
        "split_codes(list)", "7,\t11 ,007,,x,1.5,-2,1 2," + "9" * 19, "", None, "x"
    )
    assert to_multiset(result_df) == to_multiset(
        [(0, 7), (0, 11), (1, None), (2, None), (3, None)]
    )
    assert not any(
        operator in get_physical_plan(result_df)
        for operator in ("Python", "Arrow", "NestedLoop", "Cartesian")
    )


def test_split_list_preserves_positions_and_accepts_custom_separator(applied):
    assert to_multiset(applied("split_list(list)", " a,,b c ,a", "")) == to_multiset(
        [(0, 1, "a"), (0, 3, "b c"), (0, 4, "a"), (1, None, None)]
    )
    assert to_multiset(applied("split_list(list, ';')", "a,b;c")) == to_multiset(
        [(0, 1, "a,b"), (0, 2, "c")]
    )
