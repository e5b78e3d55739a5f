"""Point-in-time patient attendance history as of each appointment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caremart.functions.dates import calendar_days
from caremart.functions.rules import case_when, label_by_value, fill_null
from caremart.operators.joins import join_aggregate
from caremart.operators.ranking import latest_per_key
from caremart.operators.running import with_preceding_aggregates
from caremart.plans.scheduling.appointments import get_appointments_in_window
from caremart.plans.vocabulary import ATTENDED, CANCELLED
from caremart.sinks import Table, Warehouse
from caremart.sources import Sources
from caremart.time_window import ALL_HISTORY, TimeWindow

ATTENDANCE_HISTORY = Table("fact_attendance_history", dated_by="appointment_at")
ATTENDANCE_TOTALS = Table("fact_attendance_totals", dated_by="appointment_at")

USER_REQUEST = "Por Solicitud del Usuario"
CANCELLED_BY_USER = "Cancelada por usuario"
CANCELLED_BY_PROVIDER = "Cancelada por prestador"
# Inclusive start and end hours of each time band in the working day.
TIME_BANDS = {"A": (6, 8), "B": (9, 14), "C": (15, 19)}
MODALITIES = {True: "TELECONSULTA", False: "PRESENCIAL"}
UNKNOWN = "-1"
# Value of each running total on a patient's first appointment.
INITIAL_TOTALS = {"visit_no": 1, "cum_attended": 1, "cum_cancelled": 0}


def no_show_history(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the patient's prior attendance metrics for every appointment.

    The counts exclude the appointment's own outcome to avoid target leakage. A new patient starts
    with an optimistic default of one attended visit.
    """
    hour = F.hour("appointment_at")
    band_rules = [(hour.between(*bounds), band) for band, bounds in TIME_BANDS.items()]
    appointments = _get_appointment_outcomes(
        Sources(spark, source_dir),
        ALL_HISTORY,
        case_when(band_rules, UNKNOWN).alias("time_band"),
        calendar_days("assigned_at", "appointment_at").alias("lead_days"),
        label_by_value(F.col("is_telemedicine"), MODALITIES, UNKNOWN).alias("modality"),
    )
    previous_status = fill_null("previous_status", ATTENDED)
    history = _with_running_totals(appointments).select(
        "appointment_id",
        "patient_id",
        "appointment_at",
        "status",
        "time_band",
        "lead_days",
        "modality",
        (previous_status == ATTENDED).cast("int").alias("prev_attended"),
        (previous_status == CANCELLED_BY_USER).cast("int").alias("prev_cancelled"),
        "cum_attended",
        "cum_cancelled",
        "visit_no",
        (F.col("cum_attended") / F.col("visit_no")).alias("attended_rate"),
        (F.col("cum_cancelled") / F.col("visit_no")).alias("cancelled_rate"),
    )
    return (
        Warehouse(spark, warehouse_dir)
        .replace(ATTENDANCE_HISTORY, history)
        .drop("appointment_at")
    )


def no_show_history_incremental(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    window: TimeWindow = ALL_HISTORY,
    run_no: int = 1,
) -> DataFrame:
    """Recompute attendance totals for one time window, continuing from earlier stored totals.

    A daily run uses a 15-day lookback, because recent statuses can still change. Windows must be
    processed chronologically without gaps, and may overlap. Nothing inside the window is read from
    the warehouse, so reruns never double-count. Written rows are tagged with ``run_no``.
    """
    sources = Sources(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    total_columns = list(_running_total_increments())
    totals = _with_running_totals(_get_appointment_outcomes(sources, window))
    if window.start and warehouse.exists(ATTENDANCE_TOTALS):
        prior_totals = warehouse.read(ATTENDANCE_TOTALS, TimeWindow(end=window.start))
        totals = join_aggregate(
            totals, _get_carryover_totals(prior_totals), ["patient_id"]
        ).withColumns(
            {
                name: F.col(name) + F.zeroifnull(f"carried_{name}")
                for name in total_columns
            }
        )
    totals = totals.select(
        "appointment_id", "patient_id", "appointment_at", "status", *total_columns
    )
    tagged_totals = totals.withColumn("run_no", F.lit(run_no))
    return warehouse.replace_window(ATTENDANCE_TOTALS, tagged_totals, window).drop(
        "appointment_at"
    )


def _running_total_increments() -> dict[str, Column]:
    """Return the increment an appointment adds to each running total of later appointments."""
    return {
        "visit_no": F.lit(1),
        "cum_attended": (F.col("status") == ATTENDED).cast("int"),
        "cum_cancelled": (F.col("status") == CANCELLED_BY_USER).cast("int"),
    }


def _get_appointment_outcomes(
    sources: Sources, window: TimeWindow, *extra_columns: Column
) -> DataFrame:
    """Return appointments, attributing cancellations to user or provider by latest journal entry."""
    journal_entries = F.transform(
        F.filter("journal", lambda entry: entry["logged_at"].isNotNull()),
        lambda entry: F.struct(
            entry["logged_at"], entry["cause"].eqNullSafe(USER_REQUEST).alias("by_user")
        ),
    )
    status = (
        F.when(F.col("status") != CANCELLED, F.col("status"))
        .when(F.array_max(journal_entries)["by_user"], CANCELLED_BY_USER)
        .otherwise(CANCELLED_BY_PROVIDER)
    )
    return get_appointments_in_window(sources, window).select(
        "appointment_id",
        "patient_id",
        "appointment_at",
        status.alias("status"),
        *extra_columns,
    )


def _with_running_totals(outcomes: DataFrame) -> DataFrame:
    totals = with_preceding_aggregates(
        outcomes,
        keys=["patient_id"],
        order=["appointment_at", "appointment_id"],
        sums=_running_total_increments(),
        lasts={"previous_status": F.col("status")},
    )
    return totals.withColumns(
        {
            name: F.col(name) + initial_value
            for name, initial_value in INITIAL_TOTALS.items()
        }
    )


def _get_carryover_totals(prior_totals: DataFrame) -> DataFrame:
    """Return each patient's totals to carry forward, including their latest stored appointment."""
    return latest_per_key(prior_totals, ["patient_id"], "visit_no").select(
        "patient_id",
        *[
            (F.col(name) - INITIAL_TOTALS[name] + increment).alias(f"carried_{name}")
            for name, increment in _running_total_increments().items()
        ],
    )
