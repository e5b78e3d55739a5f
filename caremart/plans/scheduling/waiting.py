"""Patient waiting times from booking to appointment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caremart.functions.dates import calendar_days, elapsed_minutes, truncate_to_month
from caremart.operators.ranking import top_n_with_ties
from caremart.sources import Sources

# Accuracy for percentile_approx: the relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def longest_waits_top(
    spark: SparkSession, source_dir: str, top_n: int = 100
) -> DataFrame:
    """Return the ``top_n`` appointments with the longest waits in calendar days, including ties."""
    appointments = Sources(spark, source_dir).table("appointments")
    waits = appointments.select(
        "appointment_id",
        "patient_id",
        calendar_days("assigned_at", "appointment_at").alias("wait_days"),
    )
    return top_n_with_ties(waits, "wait_days", top_n, rank="wait_rank")


def approx_waiting_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the median and the 90th percentile of the wait in minutes, per exam and month.

    Each task builds a bounded-size quantile sketch, so a high-volume exam is never sorted in a
    single partition. Appointments entered after the visit have no wait and are excluded.
    """
    assigned_at = F.col("assigned_at")
    appointment_at = F.col("appointment_at")
    appointments = (
        Sources(spark, source_dir)
        .table("appointments")
        .where(assigned_at <= appointment_at)
    )
    wait_minutes = elapsed_minutes(assigned_at, appointment_at)
    quantiles = F.percentile_approx(wait_minutes, [0.5, 0.9], QUANTILE_ACCURACY)
    return appointments.groupBy(
        "exam_code", truncate_to_month(appointment_at).alias("month")
    ).agg(
        F.count("*").alias("appointments"),
        quantiles[0].alias("p50_minutes"),
        quantiles[1].alias("p90_minutes"),
    )
