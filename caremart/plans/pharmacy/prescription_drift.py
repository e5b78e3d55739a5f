"""Detect month-over-month schema drift in the prescribing service's documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caremart.functions.dates import truncate_to_month
from caremart.functions.text import null_if_empty
from caremart.plans.pharmacy.prescription_fields import (
    PRESCRIPTION_FIELDS,
    prescription_fields_load,
)
from caremart.sinks import Table, Warehouse
from caremart.time_window import TimestampLike, TimeWindow

FIELD_USAGE = Table(
    "prescription_field_usage", key=("month", "field"), dated_by="month"
)
FIELD_DRIFT = Table("prescription_field_drift")
_VALUE_TYPES = ("array", "boolean", "number", "object", "string")


def prescription_field_drift(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    month: TimestampLike | None = None,
) -> DataFrame:
    """Report document counts and schema changes per field and landing month.

    This exposes renamed or retyped fields, which a load with an explicit schema silently reads as
    null. Each month is compared with the most recent prior month that had documents, and
    ``change`` is ``new``, ``gone``, ``returned``, ``retyped`` or null. A field with a JSON null
    counts as present, but does not contribute to ``filled`` or ``value_types``.

    Only the files and stored fields for ``month`` are read. The comparison uses the stored counts.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    window = TimeWindow.month(month)
    prescription_fields_load(spark, source_dir, warehouse.root.uri, window)
    window_usage = compute_field_usage(warehouse.read(PRESCRIPTION_FIELDS, window))
    usage = warehouse.replace_window(FIELD_USAGE, window_usage, window)
    return warehouse.replace(FIELD_DRIFT, with_field_drift(usage), allow_empty=True)


def compute_field_usage(fields: DataFrame) -> DataFrame:
    """Compute document counts, non-null document counts and value types per month and field.

    Leaf values are first aggregated per document and field, so common fields do not cause skew.
    """
    document_key = [
        truncate_to_month("landed_at").alias("month"),
        "file_id",
        "document_pos",
    ]
    per_document = fields.groupBy(*document_key, "field").agg(
        *[F.bool_or(F.col("value_type") == name).alias(name) for name in _VALUE_TYPES]
    )
    value_types = F.concat_ws(
        ",", *[F.when(F.bool_or(name), name) for name in _VALUE_TYPES]
    )
    usage = per_document.groupBy("month", "field").agg(
        F.count("*").alias("documents"),
        F.count_if(F.greatest(*_VALUE_TYPES)).alias("filled"),
        null_if_empty(value_types).alias("value_types"),
    )
    totals = (
        fields.select(*document_key)
        .distinct()
        .groupBy("month")
        .agg(F.count("*").alias("landed"))
    )
    return usage.join(totals, "month")


def with_field_drift(usage: DataFrame) -> DataFrame:
    """Add ``share`` and ``change`` to the field usage, plus a row for each removed field."""
    next_month = F.lead("month").over(Window.orderBy("month"))
    month_pairs = (
        usage.select("month").distinct().withColumn("following", next_month).dropna()
    )
    previous_usage = usage.join(month_pairs, "month").select(
        F.col("following").alias("month"),
        "field",
        F.struct("value_types").alias("before"),
    )
    current_usage = usage.withColumn(
        "since", F.min("month").over(Window.partitionBy("field"))
    )
    change_type = (
        F.when(F.isnull("documents"), "gone")
        .when(F.col("month") == F.col("since"), "new")
        .when(F.isnull("before"), "returned")
        .when(F.col("value_types") != F.col("before.value_types"), "retyped")
    )
    return current_usage.join(previous_usage, list(FIELD_USAGE.key), "full").select(
        *FIELD_USAGE.key,
        F.zeroifnull("documents").alias("documents"),
        F.zeroifnull("filled").alias("filled"),
        F.zeroifnull(F.col("documents") / F.col("landed")).alias("share"),
        "value_types",
        change_type.alias("change"),
    )
