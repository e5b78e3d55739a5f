"""Exams offered and products booked in agenda slots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caremart.operators.frames import stack
from caremart.operators.hot_keys import join_optional
from caremart.session import run_concurrently
from caremart.sinks import Table, Warehouse
from caremart.sources import Sources
from caremart.time_window import ALL_HISTORY, TimeWindow

SLOT_DETAILS = {
    "product": Table("fact_slot_product", dated_by="schedule_begin"),
    "exam": Table("fact_slot_exam", dated_by="schedule_begin"),
}
SCHEDULE_EXAMS = Table("dim_schedule_exam", key=("schedule_id", "exam_code"))


def slot_detail_load(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    window: TimeWindow = ALL_HISTORY,
) -> DataFrame:
    """Load each slot's booked products and offered exams, to compare usage with capacity.

    Unbooked slots are kept in the product table with code 0. Returns the union of both tables, with
    ``detail`` identifying the table. The window filters on the start of the slot's schedule.
    """
    sources = Sources(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    offered_slots = _get_slots_in_window(sources, window)
    sources = sources.narrowed(window, offered_slots, "appointment_id", "appointments")
    appointments = sources.table("appointments").select(
        "appointment_id", "contract_code", "product_codes"
    )
    slots = join_optional(offered_slots, appointments, "appointment_id", by="slot_id")
    exploded_codes = {
        "product": F.explode_outer(F.array_compact("product_codes")),
        "exam": F.explode(F.array_compact("exam_codes")),
    }

    def load_detail_table(detail_type: str) -> DataFrame:
        slot_details = slots.withColumn("code", exploded_codes[detail_type]).select(
            "slot_id", "schedule_begin", "appointment_id", "contract_code", "code"
        )
        stored = warehouse.replace_window(
            SLOT_DETAILS[detail_type], slot_details.fillna(0), window
        )
        return stored.select(F.lit(detail_type).alias("detail"), "*")

    return stack(run_concurrently(spark, load_detail_table, SLOT_DETAILS))


def schedule_exam_dim(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    window: TimeWindow = ALL_HISTORY,
) -> DataFrame:
    """Load the dimension of distinct exams offered per schedule, excluding unknown exam codes."""
    sources = Sources(spark, source_dir)
    offered_exams = _get_slots_in_window(sources, window).select(
        "schedule_id", F.explode("exam_codes").alias("exam_code")
    )
    schedule_exams = offered_exams.distinct().join(
        sources.codes("exam", exam="name"), "exam_code"
    )
    return Warehouse(spark, warehouse_dir).merge(
        SCHEDULE_EXAMS, schedule_exams.select("schedule_id", "exam_code", "exam")
    )


def _get_slots_in_window(sources: Sources, window: TimeWindow) -> DataFrame:
    return sources.within("agenda_slots", "schedule_begin", window)
