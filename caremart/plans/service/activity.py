"""Self-reported activity volumes for sites and programmes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caremart.functions.cells import as_date, as_whole_number, cell_at
from caremart.functions.rules import label_by_value
from caremart.operators.frames import stack
from caremart.sinks import Table, Warehouse
from caremart.sources import Sources
from caremart.sources.precedence import PRECEDENCE, deduplicate_by_precedence
from caremart.sources.workbooks import Sheets, unpivot_from
from caremart.time_window import ALL_HISTORY, TimeWindow

SITE_ATTENDANCE = Table(
    "fact_site_attendance", key=("site", "unit", "period"), ranked_by=PRECEDENCE
)
ACTIVITY_CONCEPTS = Table("dim_activity_concept", key=("concept",))
ACTIVITY_DETAILS = Table("dim_activity_detail", key=("concept", "detail"))
ACTIVITIES = Table("fact_activity", key=("upload_id", "sheet_no", "row_no", "cell_no"))

# Long-format sheets (date, detail, count), mapped to the index of the date column. Only the
# nursing sheet has a column before the date, which holds the site.
LIST_SHEETS = {"Enfermeria": 1, "Terapias": 0, "Llamadas": 0}
# Wide-format sheets (a date, then one count per column), mapped to the index of the first count.
# Only the satisfaction sheet has a column in between, which holds the topic.
GRID_SHEETS = {"Resolutividad": 1, "Triage": 1, "Satisfaccion": 2}
ALL_SITES = "GENERAL"


def site_attendance_load(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    landed: TimeWindow = ALL_HISTORY,
) -> DataFrame:
    """Load visits and installed capacity per site, unit and week or month.

    A resubmitted value is a correction, so it overwrites the earlier one.
    """
    sheets = Sheets(
        Sources(spark, source_dir).uploads("site_attendance", landed)
    ).numbered(0)
    attendance_df = sheets.by_heading(
        site="sede",
        unit="unidad",
        period="semana|mes",
        visits="atenciones",
        capacity="capacidad_instalada",
    ).select(
        "upload_id",
        "row_no",
        "site",
        "unit",
        as_date("period").alias("period"),
        as_whole_number("visits").alias("visits"),
        F.zeroifnull(as_whole_number("capacity")).alias("capacity"),
        PRECEDENCE,
    )
    deduplicated_df = deduplicate_by_precedence(attendance_df, SITE_ATTENDANCE.key)
    return (
        Warehouse(spark, warehouse_dir)
        .merge(SITE_ATTENDANCE, deduplicated_df)
        .drop(PRECEDENCE)
    )


def activity_indicators_consolidate(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    landed: TimeWindow = ALL_HISTORY,
) -> DataFrame:
    """Consolidate the activity workbook's long and wide sheets into one fact table of counts.

    ``concept`` is the sheet name, and ``detail`` describes what was counted.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    sheets = Sheets(Sources(spark, source_dir).uploads("activities", landed))
    counts_df = stack([_parse_list_counts(sheets), _parse_grid_counts(sheets)]).select(
        *ACTIVITIES.key,
        "period",
        F.col("sheet_name").alias("concept"),
        "detail",
        "site",
        F.zeroifnull(as_whole_number("cell")).alias("quantity"),
    )
    staged_df = warehouse.stage(ACTIVITIES, counts_df)
    warehouse.merge_all(
        {
            dimension: staged_df.select(*dimension.key).dropna().distinct()
            for dimension in (ACTIVITY_CONCEPTS, ACTIVITY_DETAILS)
        }
    )
    return warehouse.merge_staged(ACTIVITIES)


def _parse_list_counts(sheets: Sheets) -> DataFrame:
    date_index = label_by_value(F.col("sheet_name"), LIST_SHEETS)
    long_df = sheets.where(F.col("sheet_name").isin(*LIST_SHEETS)).data_rows()
    return long_df.withColumns(
        {
            "site": F.when(date_index > 0, cell_at(0)).otherwise(ALL_SITES),
            "period": as_date(cell_at(date_index)),
            "detail": cell_at(date_index + 1),
            "cell_no": date_index + 2,
            "cell": cell_at(date_index + 2),
        }
    )


def _parse_grid_counts(sheets: Sheets) -> DataFrame:
    first_count_index = label_by_value(F.col("sheet_name"), GRID_SHEETS)
    topic = F.when(first_count_index > 1, F.concat(cell_at(1), F.lit("-"))).otherwise(
        ""
    )
    wide_df = (
        sheets.where(F.col("sheet_name").isin(*GRID_SHEETS))
        .with_labels(lambda heading: heading)
        .withColumns(
            {"site": F.lit(ALL_SITES), "period": as_date(cell_at(0)), "topic": topic}
        )
    )
    return unpivot_from(wide_df, first_count_index).withColumn(
        "detail", F.concat("topic", "label")
    )
