"""The appointment fact table, the appointment product dimension and the attendance report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caremart.functions.dates import age_in_years, elapsed_days, truncate_to_month
from caremart.functions.rules import fill_null
from caremart.functions.text import first_match, trimmed
from caremart.operators.hot_keys import join_evenly, join_optional
from caremart.operators.joins import with_list_lookup
from caremart.plans.records import (
    FAMILY_NAMES,
    GIVEN_NAMES,
    full_name,
    get_main_specialties,
    get_people_by_role,
)
from caremart.plans.vocabulary import LEADING_PROCEDURE_CODE_PATTERN
from caremart.sinks import Table, Warehouse
from caremart.sources import Sources
from caremart.time_window import ALL_HISTORY, TimestampLike, TimeWindow

APPOINTMENT_FACT = Table(
    "fact_appointment", key=("appointment_id",), dated_by="appointment_at"
)
APPOINTMENT_PRODUCTS = Table(
    "dim_appointment_product",
    key=("appointment_id", "product_code"),
    dated_by="appointment_at",
)
ATTENDANCE_REPORT = Table("reports/attendance", dated_by="month", format="csv")


def get_appointments_in_window(sources: Sources, window: TimeWindow) -> DataFrame:
    """Return the appointments that fall within the time window."""
    return sources.within("appointments", "appointment_at", window)


def appointment_fact_load(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    window: TimeWindow = ALL_HISTORY,
) -> DataFrame:
    """Load the appointment fact table, enriched with descriptive labels and waiting times.

    An appointment is loaded only once its slot, office, professional, patient, exam and contract
    all exist in the sources. Waits are measured in whole 24-hour days from the booking time, both
    to the appointment and to the patient's requested date.
    """
    sources = Sources(spark, source_dir)
    appointments = get_appointments_in_window(sources, window)
    sources = sources.narrowed(window, appointments, "event_id", "care_events")
    sources = sources.narrowed(window, appointments, "slot_id", "agenda_slots")
    attendance_times = sources.table("care_events").select(
        "event_id", F.col("recorded_at").alias("attended_at")
    )
    desired_at = F.coalesce("desired_at", "appointment_at")
    first_procedure = trimmed(F.upper(F.get("procedure_codes", 0)))
    patients = get_people_by_role(sources, "patient")
    appointment_facts = (
        _with_procedure_codes(sources, appointments)
        .transform(
            join_evenly,
            patients,
            "patient_id",
            "appointment_id",
            "left_semi",
            appointments,
        )
        .transform(join_optional, attendance_times, "event_id", by="appointment_id")
        .join(_get_staffed_slots(sources), "slot_id")
        .join(sources.codes("exam", exam="name"), "exam_code")
        .join(
            sources.codes("contract", contract="name", insurer="category"),
            "contract_code",
        )
        .select(
            "appointment_id",
            "patient_id",
            "professional_id",
            "professional",
            "specialty",
            "office",
            "exam",
            "contract",
            "insurer",
            "status",
            "appointment_at",
            "assigned_at",
            desired_at.alias("desired_at"),
            "attended_at",
            elapsed_days(F.col("assigned_at"), F.col("appointment_at")).alias(
                "wait_days"
            ),
            elapsed_days(F.col("assigned_at"), desired_at).alias("desired_wait_days"),
            first_match(first_procedure, LEADING_PROCEDURE_CODE_PATTERN).alias(
                "procedure_code"
            ),
        )
    )
    return Warehouse(spark, warehouse_dir).merge(APPOINTMENT_FACT, appointment_facts)


def appointment_product_dim(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    window: TimeWindow = ALL_HISTORY,
) -> DataFrame:
    """Load the contract and the distinct products booked with each appointment.

    An appointment without products keeps one row with product 0, so that facts can always join.
    """
    sources = Sources(spark, source_dir)
    product_codes = F.array_distinct(F.array_compact("product_codes"))
    product_lookup = sources.codes(
        "product", product="name", procedure_code="legal_code"
    )
    appointment_products = (
        get_appointments_in_window(sources, window)
        .join(sources.codes("contract", contract="name"), "contract_code")
        .withColumn("product_code", F.explode_outer(product_codes))
        .join(product_lookup, "product_code", "left")
        .select(
            "appointment_id",
            F.zeroifnull("product_code").alias("product_code"),
            "contract",
            "product",
            "procedure_code",
            "appointment_at",
        )
    )
    return Warehouse(spark, warehouse_dir).merge(
        APPOINTMENT_PRODUCTS, appointment_products
    )


def attendance_report_export(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    month: TimestampLike | None = None,
) -> DataFrame:
    """Export each appointment's patient, duration and procedures as monthly CSV files.

    A long appointment occupies several slots and a cancelled one none, so the duration is based on
    the number of slots that reference it. The returned rows are read back from the files.
    """
    sources, window = Sources(spark, source_dir), TimeWindow.month(month)
    appointments = get_appointments_in_window(sources, window)
    slots, booked_slots = (
        sources.narrowed(window, appointments, join_key, "agenda_slots").table(
            "agenda_slots"
        )
        for join_key in ("slot_id", "appointment_id")
    )
    slot_counts = (
        booked_slots.dropna(subset="appointment_id").groupBy("appointment_id").count()
    )
    patient_ids = appointments.select(F.col("patient_id").alias("user_id"))
    sources = sources.narrowed(window, patient_ids, "user_id", "people")
    patients = get_people_by_role(
        sources,
        "patient",
        "document_number",
        "birth_date",
        full_name().alias("patient_name"),
    )
    report = (
        _with_procedure_codes(sources, appointments)
        .join(slot_counts, "appointment_id", "left")
        .join(slots.select("slot_id", "office_code", "slot_minutes"), "slot_id")
        .transform(
            join_evenly,
            patients,
            "patient_id",
            by="appointment_id",
            counted=appointments,
        )
        .join(sources.codes("office", office="name"), "office_code")
        .select(
            "appointment_id",
            truncate_to_month("appointment_at").alias("month"),
            "office",
            fill_null("document_number", "").alias("document_number"),
            "patient_name",
            age_in_years("birth_date", "appointment_at").cast("int").alias("age"),
            "status",
            "appointment_at",
            (F.col("slot_minutes") * F.zeroifnull("count")).alias("minutes"),
            F.array_join("procedure_codes", ",").alias("procedure_codes"),
        )
    )
    return Warehouse(spark, warehouse_dir).replace_window(
        ATTENDANCE_REPORT, report, window
    )


def _with_procedure_codes(sources: Sources, appointments: DataFrame) -> DataFrame:
    products = sources.codes("product", "legal_code")
    return with_list_lookup(
        appointments,
        "product_codes",
        products,
        "product_code",
        "legal_code",
        "procedure_codes",
    )


def _get_staffed_slots(sources: Sources) -> DataFrame:
    """Return the slots that have a matching office and professional, with upper-cased labels."""
    name = F.concat_ws(" ", *FAMILY_NAMES, *GIVEN_NAMES)
    professionals = (
        sources.table("people")
        .join(get_main_specialties(sources), "user_id", "left")
        .select(
            F.col("user_id").alias("professional_id"),
            trimmed(F.upper(name)).alias("professional"),
            trimmed(F.upper("specialty")).alias("specialty"),
        )
    )
    offices = sources.codes("office", "name").select(
        "office_code", trimmed(F.upper("name")).alias("office")
    )
    slots = sources.table("agenda_slots").select(
        "slot_id", "office_code", "professional_id"
    )
    staffed_slots = join_evenly(slots, professionals, "professional_id", by="slot_id")
    return staffed_slots.join(offices, "office_code")
