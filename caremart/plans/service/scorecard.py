"""Management scorecard comparing each indicator's values with its goal."""

from __future__ import annotations

import operator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caremart.functions.cells import (
    NUMBER_PATTERN,
    as_date,
    cell_at,
    is_full_match,
    normalize_decimal_separator,
)
from caremart.functions.rules import label_by_pattern, label_by_value, fill_null
from caremart.functions.text import after_first, before_first
from caremart.sinks import Table, Warehouse
from caremart.sources import Sources
from caremart.sources.workbooks import Sheets, unpivot_from
from caremart.time_window import ALL_HISTORY, TimeWindow

SCORECARD = Table("fact_indicator", key=("upload_id", "row_no", "cell_no"))

COMPARISONS = {
    ">=": operator.ge,
    "<=": operator.le,
    ">": operator.gt,
    "<": operator.lt,
    "==": operator.eq,
}
# Monetary goals are expressed in millions, e.g. '< $1,200M'.
UNITS = {"%": "%", "M": "$"}
OTHER_UNIT = "Otro"
GOAL_CELL, FIRST_VALUE_CELL = 5, 6
_DECIMAL_TYPE = "decimal(38,23)"


def indicator_scorecard(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    landed: TimeWindow = ALL_HISTORY,
) -> DataFrame:
    """Flag whether each reported value of each numbered indicator meets its goal.

    Goals have the form '>= 90%'; an undefined goal defaults to '>= 0'. Values are compared as
    exact decimals, so '90%' meets a goal of '>= 0.90'. Missing values are compared as 0.
    """
    sheets = Sheets(
        Sources(spark, source_dir).uploads("indicators", landed), heading_row=7
    )
    indicators_df = (
        sheets.numbered(0)
        .with_labels(_parse_period)
        .where(is_full_match(cell_at(0), NUMBER_PATTERN))
    )
    actual, goal = (
        fill_null(name, "0").try_cast(_DECIMAL_TYPE) for name in ("actual", "goal")
    )
    goal_conditions = {
        symbol: compare(actual, goal) for symbol, compare in COMPARISONS.items()
    }
    scorecard_df = (
        unpivot_from(_with_goal(indicators_df), FIRST_VALUE_CELL)
        .withColumn("cell", normalize_decimal_separator("cell"))
        .withColumn("actual", _normalise_amount(F.col("cell")))
        .select(
            *SCORECARD.key,
            cell_at(2).alias("indicator"),
            "label.period",
            "comparison",
            F.col("goal").cast("double"),
            "unit",
            F.col("actual").cast("double"),
            label_by_value(F.col("comparison"), goal_conditions).alias("met"),
        )
    )
    return Warehouse(spark, warehouse_dir).merge(SCORECARD, scorecard_df)


def _parse_period(heading: Column) -> Column:
    """Parse a heading into a period struct. Columns with non-date headings still hold values."""
    return F.when(heading.isNotNull(), F.struct(as_date(heading).alias("period")))


def _with_goal(indicators_df: DataFrame) -> DataFrame:
    symbol = F.col("sign")
    threshold = F.col("threshold")
    has_goal = F.col("goal").isNotNull()
    unit = label_by_pattern(threshold, UNITS)
    return (
        indicators_df.withColumn("stated", cell_at(GOAL_CELL))
        .withColumns(
            {
                "sign": before_first("stated", " "),
                "threshold": after_first("stated", " "),
            }
        )
        .withColumn(
            "figure",
            F.when(symbol.isin(*COMPARISONS), F.translate(threshold, "$,M", "")),
        )
        .withColumn("goal", _normalise_amount(F.col("figure")))
        .withColumns(
            {
                "comparison": F.when(has_goal, symbol).otherwise(">="),
                "goal": fill_null("goal", "0"),
                "unit": fill_null(F.when(has_goal, unit), OTHER_UNIT),
            }
        )
    )


def _normalise_amount(text: Column) -> Column:
    """Convert a number or percentage to a string that casts losslessly, e.g. '90%' to '90E-2'."""
    number = F.replace(text, F.lit("%"))
    exponent = F.when(text.contains("%"), "E-2").otherwise("")
    return F.when(is_full_match(number, NUMBER_PATTERN), F.concat(number, exponent))
