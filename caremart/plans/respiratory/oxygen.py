"""Home oxygen therapy: daily hours, delivery device and changes over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caremart.functions.clinical_text import (
    DEVICE_PATTERNS,
    FUZZY_DEVICE_PATTERNS,
    HOURS_AFTER_LITRES_PATTERN,
    HOURS_AFTER_OXYGEN_PATTERN,
    HOURS_ANYWHERE_PATTERN,
    mentions_oxygen,
    orders_oxygen,
    oxygen_hours,
    pressure_support,
)
from caremart.functions.rules import label_by_pattern, label_by_value
from caremart.functions.text import first_match
from caremart.operators.frames import stack
from caremart.operators.monthly import fill_month_gaps
from caremart.operators.ranking import latest_where
from caremart.plans.records import ChartFields, chart_values
from caremart.plans.respiratory.membership import (
    PATIENT_MONTH_KEY,
    get_programme_events,
)
from caremart.sinks import Table, Warehouse
from caremart.sources import Sources

MONTHLY_OXYGEN = Table("programme_oxygen", key=PATIENT_MONTH_KEY, dated_by="month")
PLANNED_OXYGEN = Table("fact_planned_oxygen", key=("event_id",))

OXYGEN_FORM = 1043
HOURS_ITEM, DEVICE_ITEM = 2822, 2777


def oxygen_text_extraction(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract hours, device and pressure support from the orders that prescribe oxygen.

    Hours next to the oxygen keyword or flow rate take precedence, since the same order may also
    contain a drug's dosing interval.
    """
    text = F.col("text")
    hours = oxygen_hours(
        text,
        HOURS_AFTER_OXYGEN_PATTERN,
        HOURS_AFTER_LITRES_PATTERN,
        HOURS_ANYWHERE_PATTERN,
    )
    formulations = Sources(spark, source_dir).table("formulations")
    orders = formulations.withColumn(
        "text", F.replace(F.lower("annotations"), F.lit('"'))
    )
    return orders.where(orders_oxygen(text)).select(
        "formulation_id",
        "event_id",
        hours.alias("hours"),
        label_by_pattern(text, FUZZY_DEVICE_PATTERNS).alias("device"),
        pressure_support(text).alias("pressure_support"),
    )


def oxygen_therapy_monthly(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load each programme patient's oxygen prescription for every month of their therapy.

    Source precedence is the oxygen form, then the order, then the care plan. A prescription is
    valid until it changes, so months without a record are filled from neighbouring months.
    """
    sources = Sources(spark, source_dir)
    monthly_oxygen = build_monthly_oxygen(sources, get_programme_events(sources))
    return Warehouse(spark, warehouse_dir).merge(MONTHLY_OXYGEN, monthly_oxygen)


def oxygen_hours_change(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the change in daily hours between each patient's first and last oxygen forms."""
    hours_field = ChartFields("monitoring", [OXYGEN_FORM], [HOURS_ITEM])
    sort_key = F.struct("recorded_at", "value_id")
    return (
        chart_values(Sources(spark, source_dir), hours_field)
        .groupBy("patient_id")
        .agg(
            parse_daily_hours(F.min_by("value_text", sort_key)).alias("first_hours"),
            parse_daily_hours(F.max_by("value_text", sort_key)).alias("last_hours"),
        )
        .withColumn("hours_change", F.col("last_hours") - F.col("first_hours"))
        .withColumn("detail", hours_trend(F.col("first_hours"), F.col("last_hours")))
    )


def parse_daily_hours(text: Column) -> Column:
    """Parse the first integer in ``text``, returning null (no oxygen) if it is missing or 0."""
    return F.nullifzero(F.regexp_extract(text, "[0-9]+", 0).try_cast("int"))


def hours_trend(first: Column, last: Column) -> Column:
    """Return the programme's label for the change from ``first`` to ``last`` daily hours."""
    return (
        F.when(first == last, "Sin cambios")
        .when(first != last, "Ajuste en horas")
        .when(first.isNull() & last.isNull(), "En valoración")
        .when(last.isNull(), "Suspensión de Oxígeno")
    )


def oxygen_second_pass_update(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load oxygen hours from care plans, then fill the nulls using a more lenient pattern.

    ``found_in_pass`` indicates match confidence: 1 if the value was next to the oxygen keyword, 2
    if it was found elsewhere in the plan.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    plan_text = F.lower("care_plan")
    events = (
        Sources(spark, source_dir)
        .table("care_events")
        .where(mentions_oxygen(plan_text))
    )
    plans = events.select("event_id", "patient_id", plan_text.alias("plan"))
    strict_hours = first_match("plan", HOURS_AFTER_OXYGEN_PATTERN, 1)
    warehouse.replace(
        PLANNED_OXYGEN, _with_extracted_hours(plans, strict_hours, in_pass=1)
    )
    return fill_missing_hours(warehouse, plans.drop("patient_id"))


def fill_missing_hours(warehouse: Warehouse, plans: DataFrame) -> DataFrame:
    """Fill null hours in the stored table from each event's lower-cased ``plan`` text."""
    missing_hours = warehouse.read(PLANNED_OXYGEN).where(F.col("hours").isNull())
    plans_to_retry = plans.join(missing_hours, "event_id", "left_semi")
    updates = _with_extracted_hours(
        plans_to_retry, oxygen_hours(F.col("plan"), HOURS_ANYWHERE_PATTERN), in_pass=2
    )
    return warehouse.update(PLANNED_OXYGEN, updates)


def build_monthly_oxygen(sources: Sources, events: DataFrame) -> DataFrame:
    """Build a gap-filled monthly series from each patient's first oxygen record to their last."""
    monthly_oxygen = aggregate_oxygen_statements(sources, events).drop("prescribed_at")
    return fill_month_gaps(monthly_oxygen, ["patient_id"], ["hours", "device"])


def aggregate_oxygen_statements(sources: Sources, events: DataFrame) -> DataFrame:
    """Aggregate oxygen statements to one row per patient and month, without filling gaps.

    ``prescribed_at`` is the timestamp of the month's latest statement with hours or a device.
    """

    def get_latest_text(source: str) -> Column:
        return latest_where(
            F.col("source") == source, "text", "stated_at", "statement_id"
        )

    advice, text = F.col("advice"), F.col("text")
    hours_or_device = F.coalesce(
        oxygen_hours(text, HOURS_ANYWHERE_PATTERN),
        label_by_pattern(text, DEVICE_PATTERNS),
    )
    is_prescription = (
        F.col("source").isin("hours", "device") | hours_or_device.isNotNull()
    )
    return (
        _get_oxygen_statements(sources, events)
        .groupBy(*PATIENT_MONTH_KEY)
        .agg(
            get_latest_text("hours").alias("hours"),
            get_latest_text("device").alias("device"),
            F.coalesce(get_latest_text("order"), get_latest_text("plan")).alias(
                "advice"
            ),
            F.max(F.when(is_prescription, F.col("stated_at"))).alias("prescribed_at"),
        )
        .select(
            *PATIENT_MONTH_KEY,
            F.coalesce("hours", oxygen_hours(advice, HOURS_ANYWHERE_PATTERN)).alias(
                "hours"
            ),
            F.coalesce("device", label_by_pattern(advice, DEVICE_PATTERNS)).alias(
                "device"
            ),
            "prescribed_at",
        )
    )


def _get_oxygen_statements(sources: Sources, events: DataFrame) -> DataFrame:
    """Union the oxygen-related form values, orders and care plans of the programme events."""

    def build_statement_columns(
        source: Column | str, id_col: str, text: Column
    ) -> list[Column]:
        return [
            F.lit(source).alias("source"),
            F.col("recorded_at").alias("stated_at"),
            F.col(id_col).alias("statement_id"),
            text.alias("text"),
        ]

    item_labels = {HOURS_ITEM: "hours", DEVICE_ITEM: "device"}
    item_label = label_by_value(F.col("item_code"), item_labels)
    form_values = (
        chart_values(
            sources, ChartFields("monitoring", [OXYGEN_FORM], list(item_labels))
        )
        .select(
            "event_id",
            *build_statement_columns(item_label, "value_id", F.col("value_text")),
        )
        .where(F.col("text").isNotNull())
    )
    orders = (
        sources.table("formulations")
        .select(
            "event_id",
            *build_statement_columns("order", "formulation_id", F.lower("annotations")),
        )
        .where(mentions_oxygen(F.col("text")))
    )
    plans = events.select(
        *PATIENT_MONTH_KEY,
        *build_statement_columns("plan", "event_id", F.lower("care_plan")),
    )
    forms_and_orders = (
        form_values.unionByName(orders)
        .join(events.select("event_id", "is_active", *PATIENT_MONTH_KEY), "event_id")
        .where(F.col("is_active") | (F.col("source") == "order"))
    )
    return stack([forms_and_orders, plans.where(mentions_oxygen(F.col("text")))])


def _with_extracted_hours(plans: DataFrame, hours: Column, in_pass: int) -> DataFrame:
    extracted = plans.withColumn("hours", hours).drop("plan")
    return extracted.withColumn(
        "found_in_pass", F.when(F.col("hours").isNotNull(), in_pass)
    )
