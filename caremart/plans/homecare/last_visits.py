"""Latest medical visit per patient and month, with its diagnoses and Barthel score."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caremart.functions.dates import truncate_to_day, truncate_to_month
from caremart.operators.joins import join_aggregate, semi_join
from caremart.operators.monthly import with_running_max
from caremart.plans.clinical.barthel import barthel_per_event
from caremart.plans.event_summaries import MonthlySummary
from caremart.plans.homecare.admissions import medical_visits
from caremart.sinks import Table, Warehouse
from caremart.sources import Sources
from caremart.time_window import ALL_HISTORY, TimeWindow

VISIT_COLUMNS = ("visit_id", "visit_on", "diagnoses", "barthel")


def last_visits_in(sources: Sources, months: TimeWindow) -> DataFrame:
    """Return ``VISIT_COLUMNS`` for the visit with the highest id per patient and month."""
    visits = medical_visits(sources.dated("care_events", "recorded_at", months))
    visit = F.struct(
        "event_id", truncate_to_day("recorded_at").alias("visit_on"), "diagnoses"
    )
    latest_visits = (
        visits.groupBy("patient_id", truncate_to_month("recorded_at").alias("month"))
        .agg(F.max(visit).alias("visit"))
        .select("patient_id", "month", "visit.*")
    )
    scores = barthel_per_event(
        sources.narrowed(months, visits, "event_id", "chart_values")
    )
    scored_visits = join_aggregate(latest_visits, scores, ["event_id"])
    renamed = scored_visits.withColumnsRenamed(
        {"event_id": "visit_id", "total": "barthel"}
    )
    return renamed.select("patient_id", "month", *VISIT_COLUMNS)


LAST_VISITS = MonthlySummary(
    Table("patient_month_visit", dated_by="month"), last_visits_in
)


def get_last_visits(
    sources: Sources, warehouse: Warehouse, months: TimeWindow, admissions: DataFrame
) -> DataFrame:
    """Return ``VISIT_COLUMNS`` per admission for the patient's latest visit as of month end."""
    history = LAST_VISITS.for_load(sources, warehouse, months)
    if months != ALL_HISTORY:
        history = history.where(TimeWindow(end=months.end).holds("month"))
        history = semi_join(
            history, admissions.select("patient_id").distinct(), ["patient_id"]
        )
    history = history.withColumn("visit", F.struct(*VISIT_COLUMNS))
    admissions_with_visit = with_running_max(
        admissions, history, ["patient_id"], "visit"
    )
    return admissions_with_visit.select("encounter_id", "visit.*")
