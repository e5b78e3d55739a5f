"""Streaming jobs that maintain the current state of each patient or prescription."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from caremart.operators.ranking import latest_per_key
from caremart.plans.pharmacy import prescriptions
from caremart.plans.vocabulary import ATTENDED, CANCELLED, MISSED
from caremart.sinks import Table, Warehouse
from caremart.sources import Sources
from caremart.sources.precedence import PRECEDENCE
from caremart.streaming.feeds import Feed, run_streaming_job
from caremart.streaming.sinks import (
    build_checkpointed_writer,
    merge_batch,
    build_merge_writer,
    create_empty_batch,
)

OUTCOMES = {"attended": ATTENDED, "missed": MISSED, "cancelled": CANCELLED}
CHART_FIELD_KEY = ("patient_id", "section", "form_code", "item_code")


def _aggregate_attendance(rows: DataFrame) -> DataFrame:
    totals = [F.sum(name).alias(name) for name in ("appointments", *OUTCOMES)]
    return rows.groupBy("patient_id").agg(*totals, F.max("latest").alias("latest"))


def _get_latest_values(rows: DataFrame) -> DataFrame:
    return latest_per_key(rows, CHART_FIELD_KEY, "recorded_at", "value_id")


def _merge_prescription_duplicates(copies: DataFrame) -> DataFrame:
    return copies.groupBy("prescription_no").agg(
        F.max_by("header", PRECEDENCE).alias("header"),
        F.max(PRECEDENCE).alias(PRECEDENCE),
        F.sum("copies").alias("copies"),
        F.min("first_landed_at").alias("first_landed_at"),
    )


PATIENT_ATTENDANCE = Table(
    "current_attendance", ("patient_id",), combined_by=_aggregate_attendance
)
CURRENT_CHART = Table(
    "current_chart_value", CHART_FIELD_KEY, combined_by=_get_latest_values
)
CURRENT_PRESCRIPTIONS = Table(
    "current_prescription",
    ("prescription_no",),
    combined_by=_merge_prescription_duplicates,
)
REJECTED_FILES = Table("rejected_streamed_prescription_file", key=("file_id",))


def stream_no_show_state(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Maintain each patient's attendance totals and latest appointment.

    Appointments arrive in booking order, not in order of appointment time.
    """
    columns = (
        "appointment_id",
        "patient_id",
        "status",
        "appointment_at",
        "assigned_at",
    )
    sources = Sources(spark, source_dir)
    feed = Feed("appointments", "assigned_at", columns)
    return run_streaming_job(
        sources, warehouse_dir, PATIENT_ATTENDANCE, [feed], keep_attendance
    ).select(
        "patient_id",
        "appointments",
        *OUTCOMES,
        (F.col("attended") / F.col("appointments")).alias("attended_rate"),
        F.col("latest.appointment_at").alias("last_appointment_at"),
        F.col("latest.status").alias("last_status"),
    )


def stream_latest_chart_values(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Maintain the most recently recorded value per patient and chart field."""
    sources = Sources(spark, source_dir)
    feed = Feed("chart_values", "recorded_at")
    return run_streaming_job(sources, warehouse_dir, CURRENT_CHART, [feed], keep_chart)


def stream_prescription_ingest(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Maintain each prescription's current header and copy count as files land.

    Unreadable files are recorded in ``rejected_streamed_prescription_file`` and do not fail the job.
    """
    sources = Sources(spark, source_dir)
    feed = Feed(
        "landed_files", "landed_at", condition=F.col("folder") == prescriptions.FEED
    )
    current_df = run_streaming_job(
        sources, warehouse_dir, CURRENT_PRESCRIPTIONS, [feed], keep_prescriptions
    )
    return current_df.select("prescription_no", "header.*", "copies", "first_landed_at")


def keep_attendance(warehouse: Warehouse, appointments: DataFrame) -> DataStreamWriter:
    """Build a writer that merges a stream of appointments into ``PATIENT_ATTENDANCE``."""

    def prepare_batch(batch_df: DataFrame) -> DataFrame:
        status = F.col("status")
        return batch_df.select(
            "patient_id",
            F.lit(1).alias("appointments"),
            *[
                (status == label).cast("int").alias(name)
                for name, label in OUTCOMES.items()
            ],
            F.struct("appointment_at", "appointment_id", status).alias("latest"),
        )

    return build_merge_writer(
        warehouse, PATIENT_ATTENDANCE, appointments, prepare_batch
    )


def keep_chart(warehouse: Warehouse, chart_values: DataFrame) -> DataStreamWriter:
    """Build a writer that merges a stream of chart values into ``CURRENT_CHART``."""

    def prepare_batch(batch_df: DataFrame) -> DataFrame:
        return batch_df.select(
            *CHART_FIELD_KEY, "value_id", "recorded_at", "value_text", "value_number"
        )

    return build_merge_writer(warehouse, CURRENT_CHART, chart_values, prepare_batch)


def keep_prescriptions(warehouse: Warehouse, files: DataFrame) -> DataStreamWriter:
    """Build a writer that parses landed files and merges them into ``CURRENT_PRESCRIPTIONS``."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = prescriptions.parse_files(batch_df).persist()
        try:
            warehouse.append_new(REJECTED_FILES, prescriptions.unreadable(parsed_df))
            merge_batch(
                warehouse,
                CURRENT_PRESCRIPTIONS,
                _extract_prescription_headers(parsed_df),
                batch_id,
            )
        finally:
            parsed_df.unpersist()

    empty_headers = _extract_prescription_headers(
        prescriptions.parse_files(create_empty_batch(files))
    )
    warehouse.declare(
        CURRENT_PRESCRIPTIONS, _merge_prescription_duplicates(empty_headers).schema
    )
    return build_checkpointed_writer(
        warehouse, CURRENT_PRESCRIPTIONS, files, process_batch
    )


def _extract_prescription_headers(parsed_df: DataFrame) -> DataFrame:
    return prescriptions.extract_headers(
        prescriptions.extract_documents(parsed_df)
    ).select(
        "prescription_no",
        F.struct("file_id", "patient_document", "status").alias("header"),
        PRECEDENCE,
        F.lit(1).alias("copies"),
        F.col(PRECEDENCE)["landed_at"].alias("first_landed_at"),
    )
