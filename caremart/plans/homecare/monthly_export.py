"""Export the enriched master sheet as the insurer's monthly CSV report."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caremart.functions.clinical_text import orders_oxygen
from caremart.functions.dates import age_in_years, truncate_to_day
from caremart.functions.rules import fill_null
from caremart.functions.text import zero_pad
from caremart.operators.hot_keys import join_evenly
from caremart.operators.ranking import latest_where
from caremart.plans.dimensions.people import contact_details
from caremart.plans.homecare.admissions import (
    follow_up_notes,
    home_admissions,
    orders_with_encounter_id,
    referrals,
    schedule_columns,
)
from caremart.plans.homecare.master_sheet import SERVICES, master_lines
from caremart.plans.homecare.orders import (
    ALL_SPECIALTIES,
    Specialty,
    specialist_order_fulfilment,
)
from caremart.plans.homecare.report_fields import (
    ReportField,
    number_reading,
    with_report_fields,
)
from caremart.plans.homecare.therapies import ORDER_FORM, ORDER_ITEMS
from caremart.plans.records import (
    ChartFields,
    first_principal_diagnosis,
    full_name,
    get_people_by_role,
)
from caremart.plans.respiratory.oxygen import DEVICE_ITEM, HOURS_ITEM, OXYGEN_FORM
from caremart.plans.vocabulary import DOCUMENT_KEY, HOME_MEDICAL_VISIT
from caremart.sinks import Table, Warehouse
from caremart.sources import Sources
from caremart.storage import materialize
from caremart.time_window import TimestampLike, TimeWindow

HOME_CARE_SHEET = Table(
    "reports/home_care_sheet", dated_by="month", sorted_by=("line_no",), format="csv"
)

# Maps every service that can appear in a care plan to its product's legal code.
ALL_SERVICES = SERVICES | {
    "occupational": "870113",
    "speech": "870110",
    "home_nutrition": "870106",
    "home_psychology": "870108",
    "wound_care": "870120",
    "physiatry_board": "890502",
}
# Vital signs ordered by item code, starting at 1.
VITAL_SIGNS = (
    "height",
    "weight",
    "systolic",
    "diastolic",
    "waist",
    "pulse",
    "saturation",
)
PHONE_FORM, PHONE_QUESTIONS = 181, range(1, 7)
_TEXT_FIELDS = {
    "karnofsky": ChartFields("scale", [12], [1]),
    "oxygen_hours": ChartFields("monitoring", [OXYGEN_FORM], [HOURS_ITEM]),
    "oxygen_device": ChartFields("monitoring", [OXYGEN_FORM], [DEVICE_ITEM]),
    **{
        f"{therapy}_prescribed": ChartFields("monitoring", [ORDER_FORM], [item])
        for therapy, item in ORDER_ITEMS.items()
    },
    **{
        f"phone_answer_{n}": ChartFields("custom", [PHONE_FORM], [n])
        for n in PHONE_QUESTIONS
    },
}
SHEET_FIELDS = (
    *[
        ReportField(
            name, ChartFields("vital", items=[item]), number_reading, per_admission=True
        )
        for item, name in enumerate(VITAL_SIGNS, 1)
    ],
    *[
        ReportField(name, source, per_admission=True)
        for name, source in _TEXT_FIELDS.items()
    ],
)
DATE_COLUMNS = ("birth_date", "admitted_on", "discharged_on", "visit_on", "due_on")


def home_care_sheet_export(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    month: TimestampLike | None = None,
    services: Mapping[str, str] = ALL_SERVICES,
    specialties: Mapping[str, Specialty] = ALL_SPECIALTIES,
    fields: Sequence[ReportField] = SHEET_FIELDS,
    date_pattern: str = "dd/MM/yyyy",
) -> DataFrame:
    """Export the full monthly sheet (over 100 columns), sorted by line number.

    Each row has patient, contact and admission details, the latest medical visit and its
    diagnoses, ordered and completed totals per service and specialty, other orders, the
    admission's latest chart values, and the latest follow-up note. A single-month export first
    filters the large tables to that month's admissions and events, and reads earlier visits from
    the monthly summary table.
    """
    all_sources = Sources(spark, source_dir)
    window = TimeWindow.month(month)
    warehouse = Warehouse(spark, warehouse_dir)
    master_df = materialize(master_lines(all_sources, warehouse, window, services))
    admissions = home_admissions(all_sources, window)
    admission_sources = all_sources.narrowed(
        window, master_df, "encounter_id", "care_events"
    )
    events = admission_sources.table("care_events")
    sources = admission_sources.narrowed(
        window, events, "event_id", "formulations", "chart_values"
    )
    events_in_window = all_sources.within("care_events", "recorded_at", window)

    df = with_report_fields(sources, master_df.drop("diagnoses"), fields)
    for details in (
        _admission_details(sources, admissions),
        _specialist_columns(sources, admissions, events_in_window, specialties),
        _other_orders(sources),
        _care_summary(sources),
        referrals(sources),
        follow_up_notes(sources).select(
            "encounter_id", F.col("note").alias("follow_up_note")
        ),
        _visit_diagnoses(sources, master_df),
    ):
        df = df.join(details, "encounter_id", "left")
    patient_ids = master_df.select(F.col("patient_id").alias("user_id"))
    people = all_sources.narrowed(window, patient_ids, "user_id", "people")
    df = join_evenly(
        df, _patient_details(people), "patient_id", "encounter_id", "left", master_df
    )
    return warehouse.replace_window(
        HOME_CARE_SHEET, _format_for_export(df, date_pattern), window
    )


def _format_for_export(df: DataFrame, date_pattern: str) -> DataFrame:
    """Add date-derived columns, fill nulls, format dates and put the identifier columns first."""
    derived = schedule_columns(F.col("visit_on"))
    derived["age"] = age_in_years("birth_date", "started_at").cast("int")
    for prefix, timestamp_col in (
        ("admitted", "started_at"),
        ("discharged", "discharged_at"),
    ):
        derived[f"{prefix}_on"] = truncate_to_day(timestamp_col)
        derived[f"{prefix}_year"] = F.year(timestamp_col)
        derived[f"{prefix}_month"] = zero_pad(F.month(timestamp_col), 2)
        derived[f"{prefix}_day"] = zero_pad(F.day(timestamp_col), 2)
    derived |= {name: fill_null(name, False) for name in _order_flags()}
    derived["assessments"] = F.zeroifnull("assessments")
    date_strings = {name: F.date_format(name, date_pattern) for name in DATE_COLUMNS}
    report = (
        df.withColumns(derived)
        .withColumns(date_strings)
        .drop("started_at", "discharged_at")
    )
    id_cols = [
        "line_no",
        "month",
        "encounter_id",
        "patient_id",
        *DOCUMENT_KEY,
        "patient_name",
    ]
    return report.select(
        *id_cols, *[name for name in report.columns if name not in id_cols]
    )


def _patient_details(sources: Sources) -> DataFrame:
    name = full_name().alias("patient_name")
    patients = get_people_by_role(
        sources, "patient", *DOCUMENT_KEY, name, "sex", "birth_date"
    )
    contacts = contact_details(sources).withColumnRenamed("user_id", "patient_id")
    return patients.join(contacts, "patient_id", "left")


def _admission_details(sources: Sources, admissions: DataFrame) -> DataFrame:
    code_kinds = ("office", "contract", "plan", "destination")
    for kind in code_kinds:
        admissions = admissions.join(
            sources.codes(kind, **{kind: "name"}), f"{kind}_code", "left"
        )
    return admissions.select("encounter_id", "started_at", "discharged_at", *code_kinds)


def _specialist_columns(
    sources: Sources,
    admissions: DataFrame,
    events: DataFrame,
    specialties: Mapping[str, Specialty],
) -> DataFrame:
    return (
        specialist_order_fulfilment(sources, admissions, events, specialties)
        .groupBy("encounter_id")
        .pivot("specialty", list(specialties))
        .agg(F.sum("ordered").alias("ordered"), F.sum("visits").alias("visits"))
    )


def _order_flags() -> dict[str, Column]:
    return {
        "oxygen_prescribed": orders_oxygen(F.lower("annotations")),
        "drugs_prescribed": F.col("drug_code") != 0,
    }


def _other_orders(sources: Sources) -> DataFrame:
    """Flag oxygen and drug orders and list imaging and supply products ordered per encounter."""

    def collect_product_names(category: str) -> Column:
        names = F.collect_set(F.when(F.col("category") == category, F.col("name")))
        return F.nullif(F.array_join(F.sort_array(names), ","), F.lit(""))

    return (
        orders_with_encounter_id(sources, sources.table("formulations"))
        .join(sources.codes("product", "name", "category"), "product_code", "left")
        .groupBy("encounter_id")
        .agg(
            *[F.bool_or(flag).alias(name) for name, flag in _order_flags().items()],
            collect_product_names("IMG").alias("imaging"),
            collect_product_names("supply").alias("supplies"),
        )
    )


def _care_summary(sources: Sources) -> DataFrame:
    """Return the medical assessment count and latest non-null care plan per admission."""
    assessments = sources.table("care_events").where(
        F.col("action_code") == HOME_MEDICAL_VISIT
    )
    return assessments.groupBy("encounter_id").agg(
        F.count("*").alias("assessments"),
        latest_where(F.isnotnull("care_plan"), "care_plan", "event_id").alias(
            "care_plan"
        ),
    )


def _visit_diagnoses(sources: Sources, master_df: DataFrame) -> DataFrame:
    """Return the code and name of each visit's first principal and first secondary diagnosis."""
    secondary_diagnoses = F.filter(
        "diagnoses", lambda x: ~x["is_principal"].eqNullSafe(True)
    )
    codes = {
        "principal": first_principal_diagnosis(),
        "secondary": F.get(F.array_compact(secondary_diagnoses["diagnosis_code"]), 0),
    }
    visits = master_df.select("encounter_id", "diagnoses")
    for prefix, code in codes.items():
        aliases = {f"{prefix}_code": "legal_code", f"{prefix}_diagnosis": "name"}
        with_code = visits.withColumn("diagnosis_code", code)
        visits = with_code.join(
            sources.codes("diagnosis", **aliases), "diagnosis_code", "left"
        )
    return visits.drop("diagnoses", "diagnosis_code")
