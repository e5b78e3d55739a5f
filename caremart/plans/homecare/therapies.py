"""Therapy sessions that doctors order and therapists deliver at home."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caremart.functions.cells import as_date, as_identifier, as_whole_number, cell_at
from caremart.functions.dates import truncate_to_day, truncate_to_month
from caremart.functions.text import before_first, null_if_empty, trimmed
from caremart.operators.hot_keys import join_evenly
from caremart.operators.joins import salted_join
from caremart.operators.ranking import latest_where
from caremart.plans.records import (
    ChartFields,
    chart_values,
    get_encounters_for_contracts,
    get_encounter_events,
    full_name,
    of_real_patients,
    get_people_by_role,
)
from caremart.plans.vocabulary import THERAPIES, CodeList
from caremart.sinks import Table, Warehouse
from caremart.sources import Sources
from caremart.sources.precedence import PRECEDENCE, deduplicate_by_precedence
from caremart.sources.workbooks import Sheets, unpivot
from caremart.time_window import ALL_HISTORY, TimeWindow

ORDER_ROW_KEY = (
    "record",
    "month_name",
    "document_number",
    "visit_date",
    "professional",
)
VISIT_ORDERS = Table("fact_visit_therapy_order", key=("event_id",))
DELIVERED_SESSIONS = Table("fact_therapy_month", key=("patient_id", "month"))
THERAPY_ORDERS = Table(
    "fact_therapy_order", key=(*ORDER_ROW_KEY, "cell_no"), ranked_by=PRECEDENCE
)
SHARED_THERAPY_ORDERS = Table("fact_ordered_sessions")

REHABILITATION_CONTRACTS = (76, 92)
ORDER_FORM = 1036
ORDER_ITEMS = {
    "physical": 2674,
    "speech": 2678,
    "occupational": 2670,
    "respiratory": 2662,
}

# Order sheet layout: minimum column count and column positions of newly ordered sessions.
ORDER_GRID_WIDTH = 18
ORDERED_SESSION_CELLS = (9, 11, 13, 15)


def therapy_ordered_vs_executed(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    contracts: CodeList = REHABILITATION_CONTRACTS,
) -> DataFrame:
    """Compare the sessions ordered at each medical visit with those delivered the next month.

    Each therapy also lists its therapists as 'name (count)'. For a shared patient record, both
    that string and the number of orders grow with data volume. The string is therefore stored once
    per patient and month and joined to the orders last, using a salted join to handle the skew.
    """
    sources = Sources(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    events = (
        get_encounter_events(sources, get_encounters_for_contracts(sources, contracts))
        .transform(of_real_patients)
        .join(sources.codes("action", "category"), "action_code")
    )
    orders = (
        events.where(F.col("category") == "history")
        .join(_ordered_per_event(sources), "event_id")
        .withColumn("ordered_on", truncate_to_day("recorded_at"))
        .select(
            "event_id",
            "patient_id",
            "ordered_on",
            *[f"{name}_ordered" for name in THERAPIES],
        )
    )
    next_month = F.add_months(truncate_to_month("ordered_on"), 1).alias("month")
    join_keys = list(DELIVERED_SESSIONS.key)
    patient_months = (
        warehouse.stage(VISIT_ORDERS, orders)
        .select("patient_id", next_month)
        .distinct()
    )
    sessions = patient_months.join(
        _delivered_per_month(sources, events), join_keys, "left"
    )
    sessions = warehouse.merge(DELIVERED_SESSIONS, sessions.fillna(0))
    merged_orders = warehouse.merge_staged(VISIT_ORDERS).select("*", next_month)
    metric_cols = [
        f"{therapy}_{suffix}"
        for therapy in THERAPIES
        for suffix in ("ordered", "done", "by")
    ]
    return salted_join(merged_orders, sessions, join_keys, by="event_id").select(
        "event_id", "patient_id", "ordered_on", *metric_cols
    )


def therapy_order_sheets_load(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    landed: TimeWindow = ALL_HISTORY,
    second_store_dir: str | None = None,
) -> DataFrame:
    """Load the therapy order workbooks as one row per patient visit and therapy.

    The order sheet is not always first, so it is detected by its column count. Deduplicated orders,
    without the ordering professional, are also written to a secondary store, which defaults to the
    same warehouse.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    is_order_header = (F.col("row_no") == 0) & (F.size("cells") >= ORDER_GRID_WIDTH)
    visits = (
        Sheets(Sources(spark, source_dir).uploads("therapy_orders", landed))
        .choose(F.min(F.when(is_order_header, F.col("sheet_no"))))
        .with_labels(lambda header: before_first(header, " "))
        .withColumns({"patient_name": cell_at(3), "document_type": cell_at(4)})
        .dropna(subset=["patient_name", "document_type"])
        .select(
            "upload_id",
            "row_no",
            cell_at(0).alias("record"),
            cell_at(1).alias("month_name"),
            as_identifier(cell_at(5)).alias("document_number"),
            as_date(cell_at(6)).alias("visit_date"),
            cell_at(7).alias("professional"),
            cell_at(16).alias("destination"),
            "cells",
            "layout",
            PRECEDENCE,
        )
    )
    unpivoted_orders = unpivot(
        deduplicate_by_precedence(visits, ORDER_ROW_KEY), ORDERED_SESSION_CELLS
    ).select(
        "upload_id",
        "row_no",
        "cell_no",
        *ORDER_ROW_KEY,
        "destination",
        F.col("label").alias("therapy"),
        F.zeroifnull(as_whole_number("cell")).alias("sessions"),
        PRECEDENCE,
    )
    merged_orders = warehouse.merge(THERAPY_ORDERS, unpivoted_orders).drop(
        "record", PRECEDENCE
    )
    shared_orders = merged_orders.select(
        "month_name", "document_number", "visit_date", "therapy", "sessions"
    )
    second_store = Warehouse(spark, second_store_dir) if second_store_dir else warehouse
    second_store.replace(SHARED_THERAPY_ORDERS, shared_orders.distinct())
    return merged_orders


def _ordered_per_event(sources: Sources) -> DataFrame:
    fields = ChartFields("monitoring", [ORDER_FORM], list(ORDER_ITEMS.values()))
    latest_value_aggs = [
        latest_where(F.col("item_code") == item, "value_text", "value_id").alias(
            f"{name}_ordered"
        )
        for name, item in ORDER_ITEMS.items()
    ]
    non_null_values = chart_values(sources, fields).where(
        F.col("value_text").isNotNull()
    )
    return non_null_values.groupBy("event_id").agg(*latest_value_aggs)


def _delivered_per_month(sources: Sources, events: DataFrame) -> DataFrame:
    """Count sessions per patient and month, pre-aggregating to collect each therapist once."""
    therapists = get_people_by_role(
        sources, "practitioner", null_if_empty(trimmed(full_name())).alias("name")
    )
    all_events = sources.table("care_events")
    therapist_counts = (
        events.where(F.col("category").isin(*THERAPIES))
        .transform(
            join_evenly,
            therapists,
            "practitioner_id",
            "event_id",
            "left",
            counted=all_events,
        )
        .groupBy(
            "patient_id",
            truncate_to_month("recorded_at").alias("month"),
            "category",
            "name",
        )
        .count()
    )

    def sum_sessions(therapy: str) -> Column:
        return F.sum(F.when(F.col("category") == therapy, F.col("count")))

    def format_therapist_counts(therapy: str) -> Column:
        entry = F.struct(
            "name", F.format_string("%s (%d)", "name", "count").alias("text")
        )
        is_named_therapist = (F.col("category") == therapy) & F.col("name").isNotNull()
        entries = F.sort_array(F.collect_list(F.when(is_named_therapist, entry)))
        return null_if_empty(F.array_join(entries["text"], " - "))

    return therapist_counts.groupBy("patient_id", "month").agg(
        *[sum_sessions(therapy).alias(f"{therapy}_done") for therapy in THERAPIES],
        *[
            format_therapist_counts(therapy).alias(f"{therapy}_by")
            for therapy in THERAPIES
        ],
    )
