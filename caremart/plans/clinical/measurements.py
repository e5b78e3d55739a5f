"""Extract measurements from the long-format ``chart_values`` table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caremart.functions.numbers import truncated_int
from caremart.operators.frames import stack
from caremart.plans.records import (
    ChartFields,
    matches_any_field,
    chart_values,
    get_encounters_in_window,
    get_encounter_events,
)
from caremart.plans.vocabulary import CLINICAL_HISTORY_ACTIONS
from caremart.sinks import Table, Warehouse
from caremart.sources import Sources
from caremart.storage import materialize
from caremart.time_window import ALL_HISTORY, TimeWindow

VITAL_SIGNS = Table("dim_vital_sign", key=("item_code",))
VITAL_READINGS = Table("fact_vital_sign", key=("value_id",), dated_by="recorded_at")
MEASURED_FIELDS = Table("dim_measured_field", key=("target", "form_code", "item_code"))

# Matches the lowercase names for height, weight, systolic and diastolic pressure, and waist size.
REPORTED_VITAL_SIGNS_PATTERN = (
    r"talla|peso|p\.a\..*(sist|diast).lica|circunferencia.*abdominal"
)
# Chart fields routed to each measurement fact table.
MEASURE_TARGETS = {
    "scale_answers": (
        ChartFields("scale", [11], range(1, 11)),
        ChartFields("scale", [12], [1]),
        ChartFields("scale", [58], range(1, 9)),
    ),
    "monitoring": (
        ChartFields("monitoring", [1044], range(2780, 2845)),
        ChartFields("monitoring", [1036, 1037], [2650, 2666]),
    ),
    "schemes": (
        ChartFields("custom", [292, 293, 301, 302, 304, 375], [1]),
        ChartFields("custom", [293], [3, 4]),
        ChartFields("custom", [374], range(1, 10)),
        ChartFields("custom", [303], [1, 2]),
        ChartFields("custom", [290], [*range(12, 19), 24]),
    ),
    "custom_activities": (
        ChartFields("custom", [179]),
        ChartFields("custom", [168], [7]),
    ),
}


def measure_fact(target: str) -> Table:
    """Return the fact table definition for a measurement target."""
    return Table(f"fact_{target}", key=("value_id",), dated_by="recorded_at")


def vital_signs_extract(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    window: TimeWindow = ALL_HISTORY,
) -> DataFrame:
    """Load body measurements and blood pressures from clinical histories, truncated to integers.

    Implausible readings are not filtered out; handling them is left to downstream consumers.
    """
    sources = Sources(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    vital_codes = sources.codes("vital", item_code="code", sign="name")
    vitals = chart_values(
        sources.dated("chart_values", "recorded_at", window), ChartFields("vital")
    )
    sources = sources.narrowed(window, vitals, "event_id", "care_events")
    sources = sources.narrowed(
        window, sources.table("care_events"), "encounter_id", "encounters"
    )
    history_events = get_encounter_events(
        sources, get_encounters_in_window(sources)
    ).where(F.col("action_code").isin(*CLINICAL_HISTORY_ACTIONS))
    readings = (
        vitals.join(
            vital_codes.where(F.lower("sign").rlike(REPORTED_VITAL_SIGNS_PATTERN)),
            "item_code",
        )
        .join(history_events.select("event_id", "encounter_id"), "event_id")
        .select(
            "value_id",
            "patient_id",
            "encounter_id",
            "event_id",
            "recorded_at",
            "item_code",
            "sign",
            truncated_int(F.col("value_number")).alias("reading"),
        )
    )
    staged = warehouse.stage(VITAL_READINGS, readings)
    warehouse.merge(VITAL_SIGNS, staged.select("item_code", "sign").distinct())
    return warehouse.merge_staged(VITAL_READINGS)


def chart_measures_extract(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    window: TimeWindow = ALL_HISTORY,
    targets: Mapping[str, Sequence[ChartFields]] = MEASURE_TARGETS,
) -> DataFrame:
    """Route chart values to one fact table per target and upsert their fields into a dimension.

    Chart values are read and joined once, regardless of the number of targets. The window filters
    on event time.
    """
    sources = Sources(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    sources = sources.dated("care_events", "recorded_at", window)
    for key, table in (("event_id", "chart_values"), ("encounter_id", "encounters")):
        sources = sources.narrowed(window, sources.table("care_events"), key, table)
    events = get_encounter_events(
        sources, get_encounters_in_window(sources), "patient_id"
    )
    target_matches = [
        F.when(matches_any_field(fields), target) for target, fields in targets.items()
    ]
    routed = materialize(
        chart_values(sources, *chain(*targets.values()))
        .drop("patient_id", "recorded_at")
        .join(events, "event_id")
        .select(
            "value_id",
            F.explode(F.array(*target_matches)).alias("target"),
            "patient_id",
            "encounter_id",
            "event_id",
            "recorded_at",
            "form_code",
            "item_code",
            "value_text",
            "value_number",
        )
        .where(F.col("target").isNotNull())
    )
    warehouse.merge(MEASURED_FIELDS, routed.select(*MEASURED_FIELDS.key).distinct())
    facts = {
        measure_fact(target): routed.where(F.col("target") == target)
        for target in targets
    }
    return stack(warehouse.merge_all(facts).values())


def configured_latest_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each patient's latest value for every field in the ``report_field`` code list.

    Analysts add a field by adding a code list entry. If the latest value was cleared, it is
    returned as is, with no fallback to an older value.
    """
    sources = Sources(spark, source_dir)
    join_keys = ["section", "form_code", "item_code"]
    report_fields = sources.codes(
        "report_field", "form_code", "item_code", section="category", field="name"
    )
    value = F.struct("recorded_at", "value_text", "value_number")
    return (
        sources.table("chart_values")
        .join(report_fields, join_keys)
        .groupBy("patient_id", F.col("report_field_code").alias("field_code"), "field")
        .agg(
            F.max_by(value, F.struct("recorded_at", "value_id")).alias("latest"),
            F.count("*").alias("versions"),
        )
        .select("patient_id", "field_code", "field", "latest.*", "versions")
    )
