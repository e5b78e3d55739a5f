"""Monthly insurer report reconciling dispensed drugs with their prescriptions."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caremart.functions.dates import truncate_to_month, nth_weekday_back
from caremart.plans.records import get_encounters_for_contracts, get_encounter_events
from caremart.plans.vocabulary import PHARMACY_CONTRACTS, CodeList
from caremart.sinks import Table, Warehouse
from caremart.sources import Sources
from caremart.time_window import TimestampLike, TimeWindow

RECONCILIATION_REPORT = Table(
    "reports/dispensing_reconciliation", dated_by="month", format="csv"
)

# A drug dispensed early in a month may have been prescribed this many weekdays before the month.
LOOK_BACK_WEEKDAYS = 3
# Upper bound on how far a reporting period extends beyond its month, allowing for weekends.
_LOOK_BACK_MARGIN = timedelta(days=2 * LOOK_BACK_WEEKDAYS + 3)


def dispensing_reconciliation_report(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    month: TimestampLike | None = None,
    contracts: CodeList = PHARMACY_CONTRACTS,
) -> DataFrame:
    """Export processed request lines joined to that month's prescriptions in the same admission.

    The pharmacy may substitute a drug, so lines are matched by substance. Each prescription is
    first exploded to its eligible report months, allowing an equi-join with no post-join filter.
    A single-month run reads only the events and admissions it references.
    """
    sources = Sources(spark, source_dir)
    window = TimeWindow.month(month)
    processed = sources.within("dispensations", "requested_at", window).where(
        F.col("status") != "RE"
    )
    formulations = sources.within(
        "formulations", "recorded_at", window.widened(_LOOK_BACK_MARGIN)
    )
    active_formulations = formulations.where(~F.col("is_suspended"))
    event_ids = processed.select("event_id").union(
        active_formulations.select("event_id")
    )
    sources = sources.narrowed(window, event_ids, "event_id", "care_events")
    sources = sources.narrowed(
        window, sources.table("care_events"), "encounter_id", "encounters"
    )
    admissions = get_encounter_events(
        sources, get_encounters_for_contracts(sources, contracts), "patient_id"
    ).select("event_id", "encounter_id", "patient_id")
    drugs = sources.codes("drug", drug="name", substance="parent_code")
    join_keys = ["encounter_id", "substance", "month"]

    request_lines = (
        processed.select(
            "detail_id", "event_id", "drug_code", "dispensed", "requested_at"
        )
        .distinct()
        .join(admissions, "event_id")
        .join(drugs, "drug_code")
        .withColumn("month", truncate_to_month("requested_at"))
    )
    prescriptions = (
        _with_report_months(active_formulations)
        .where(window.holds("month"))
        .join(drugs, "drug_code")
        .join(admissions, "event_id")
        .select(*join_keys, "formulation_id", "quantity", "recorded_at")
    )
    report = request_lines.join(prescriptions, join_keys).select(
        "detail_id",
        "formulation_id",
        "month",
        "patient_id",
        "drug",
        F.col("quantity").alias("prescribed"),
        "dispensed",
        F.col("recorded_at").alias("prescribed_at"),
        "requested_at",
    )
    return Warehouse(spark, warehouse_dir).replace_window(
        RECONCILIATION_REPORT, report, window
    )


def _with_report_months(formulations: DataFrame) -> DataFrame:
    """Return one row per formulation and ``month`` whose reporting period contains it.

    A period runs from its look-back date to midnight at the start of the next month, inclusive.
    """
    base_month = truncate_to_month("recorded_at")
    candidate_months = F.array(
        F.add_months(base_month, -1), base_month, F.add_months(base_month, 1)
    )
    start = F.date_sub(nth_weekday_back(F.col("month"), LOOK_BACK_WEEKDAYS), 1)
    end = F.add_months("month", 1)
    return formulations.withColumn("month", F.explode(candidate_months)).where(
        F.col("recorded_at").between(
            start.cast("timestamp_ntz"), end.cast("timestamp_ntz")
        )
    )
