"""Fact tables for prescribed and dispensed drugs, and the daily service metrics built on them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caremart.functions.dates import truncate_to_day
from caremart.functions.numbers import nearest_int
from caremart.functions.rules import label_by_value, fill_null
from caremart.functions.text import without_sentinels
from caremart.operators.frames import stack
from caremart.plans.records import get_encounters_in_window, get_encounter_events
from caremart.sinks import Table, Warehouse
from caremart.sources import Sources
from caremart.time_window import ALL_HISTORY, TimestampLike, TimeWindow

FORMULATION_FACT = Table(
    "fact_prescribed_drug", key=("formulation_id",), dated_by="recorded_at"
)
DISPENSING_FACT = Table(
    "fact_dispensed_drug", key=("detail_id",), dated_by="requested_at"
)
DAILY_SERVICE = Table("fact_pharmacy_service", dated_by="day")
REQUEST_LOG = Table("fact_pharmacy_request", dated_by="requested_at")

DISPENSING_STATUSES = {
    "RE": "solicitud",
    "DT": "despacho",
    "CA": "cancelada",
    "AN": "anulada",
    "DP": "parcialmente",
}
WITHDRAWN_CONDITION = "status IN ('CA', 'AN')"


def formulation_fact_load(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    window: TimeWindow = ALL_HISTORY,
) -> DataFrame:
    """Load prescribed drugs, including suspended ones, with human-readable dosing text.

    Service orders have no drug and are excluded.
    """
    df = build_formulation_fact(Sources(spark, source_dir), window)
    return Warehouse(spark, warehouse_dir).merge(FORMULATION_FACT, df)


def dispensing_fact_load(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    window: TimeWindow = ALL_HISTORY,
) -> DataFrame:
    """Load pharmacy request lines with status labels, removing duplicates sent by the feed."""
    df = build_dispensing_fact(Sources(spark, source_dir), window)
    return Warehouse(spark, warehouse_dir).merge(DISPENSING_FACT, df)


def pharmacy_service_table(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    month: TimestampLike | None = None,
) -> DataFrame:
    """Refresh both drug fact tables, then rebuild pharmacy metrics per day, contract and drug.

    Prescriptions are counted by recorded date and request lines by request date. Unit totals
    exclude suspended prescriptions and withdrawn lines. ``fill_rate`` is the ratio of dispensed
    units to requested units.
    """
    sources = Sources(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    window = TimeWindow.month(month)
    warehouse.merge_all(
        {
            FORMULATION_FACT: build_formulation_fact(sources, window),
            DISPENSING_FACT: build_dispensing_fact(sources, window),
        }
    )
    daily_metrics = aggregate_daily_service(
        warehouse.read(FORMULATION_FACT, window),
        warehouse.read(DISPENSING_FACT, window),
    )
    return warehouse.replace_window(DAILY_SERVICE, daily_metrics, window)


def cancelled_dispensing_delete(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    window: TimeWindow = ALL_HISTORY,
    condition: Column | str = WITHDRAWN_CONDITION,
) -> DataFrame:
    """Reload a window of the raw request log, then delete the lines matching ``condition``.

    The delete applies to the entire log. Lines where the condition evaluates to null, such as
    those without a status, are retained.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    warehouse.replace_window(
        REQUEST_LOG, request_lines(Sources(spark, source_dir), window), window
    )
    return warehouse.delete(REQUEST_LOG, condition)


def request_lines(sources: Sources, window: TimeWindow) -> DataFrame:
    """Return the request log rows requested within the window, including duplicates."""
    return sources.within("dispensations", "requested_at", window).drop("note")


def build_formulation_fact(sources: Sources, window: TimeWindow) -> DataFrame:
    """Build the formulation fact rows recorded within the window."""
    is_drug = F.col("drug_code") != 0
    drugs = sources.within("formulations", "recorded_at", window).where(is_drug)
    return (
        drugs.join(_get_event_context(sources, window, drugs), "event_id")
        .join(sources.codes("drug", drug="name"), "drug_code", "left")
        .select(
            "formulation_id",
            "event_id",
            "patient_id",
            "contract_code",
            "action",
            "drug_code",
            "drug",
            "recorded_at",
            dosing_text(),
            "route",
            F.zeroifnull("treatment_days").alias("treatment_days"),
            "quantity",
            "is_suspended",
            without_sentinels(F.col("annotations")).alias("annotations"),
        )
    )


def dosing_text() -> Column:
    """Format a formulation's rounded dose and frequency, such as '2 cada 8 horas'."""
    dose = nearest_int(F.col("dose")).cast("string")
    return F.concat_ws(" ", fill_null(dose, ""), fill_null("periodicity", "")).alias(
        "dosing"
    )


def build_dispensing_fact(sources: Sources, window: TimeWindow) -> DataFrame:
    """Build the dispensing fact rows requested within the window."""
    lines = sources.within("dispensations", "requested_at", window)
    return (
        lines.distinct()
        .join(_get_event_context(sources, window, lines), "event_id")
        .select(
            "detail_id",
            "event_id",
            "encounter_id",
            "patient_id",
            "contract_code",
            F.zeroifnull("drug_code").alias("drug_code"),
            "requested_at",
            label_by_value(F.col("status"), DISPENSING_STATUSES, "-1").alias("status"),
            "requested",
            "dispensed",
            F.substring(without_sentinels(F.col("note")), 1, 20).alias("location"),
        )
    )


def aggregate_daily_service(prescribed: DataFrame, dispensed: DataFrame) -> DataFrame:
    """Aggregate both fact tables by day, contract and drug in a single shuffle."""

    def has_status(*codes: str) -> Column:
        return F.col("status").isin(*[DISPENSING_STATUSES[code] for code in codes])

    def sum_if(column: str, condition: Column) -> Column:
        return F.zeroifnull(F.sum(F.when(condition, F.col(column))))

    combined_facts = stack(
        [
            prescribed.withColumn("day", truncate_to_day("recorded_at")),
            dispensed.withColumn("day", truncate_to_day("requested_at")),
        ]
    )
    is_withdrawn = has_status("CA", "AN")
    units_requested = sum_if("requested", ~is_withdrawn)
    units_dispensed = sum_if("dispensed", ~is_withdrawn)
    return combined_facts.groupBy(
        "day", F.zeroifnull("contract_code").alias("contract_code"), "drug_code"
    ).agg(
        F.count("formulation_id").alias("prescriptions"),
        sum_if("quantity", ~fill_null("is_suspended", False)).alias("units_prescribed"),
        F.count("detail_id").alias("request_lines"),
        F.count_if(has_status("DT")).alias("lines_complete"),
        F.count_if(has_status("DP")).alias("lines_partial"),
        F.count_if(has_status("RE")).alias("lines_waiting"),
        F.count_if(is_withdrawn).alias("lines_withdrawn"),
        units_requested.alias("units_requested"),
        units_dispensed.alias("units_dispensed"),
        F.try_divide(units_dispensed, units_requested).alias("fill_rate"),
    )


def _get_event_context(
    sources: Sources, window: TimeWindow, df: DataFrame
) -> DataFrame:
    """Look up the patient and contract for events in ``df`` with a matching encounter and action."""
    sources = sources.narrowed(window, df, "event_id", "care_events")
    sources = sources.narrowed(
        window, sources.table("care_events"), "encounter_id", "encounters"
    )
    events = get_encounter_events(
        sources, get_encounters_in_window(sources), "patient_id", "contract_code"
    )
    return events.join(sources.codes("action", action="name"), "action_code").select(
        "event_id", "encounter_id", "patient_id", "contract_code", "action"
    )
