"""Wide reports for the insurer: one row per open admission, with latest chart values as columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caremart.functions.rules import fill_null
from caremart.operators.frames import deduplicate_names
from caremart.operators.hot_keys import join_evenly
from caremart.operators.running import with_row_number
from caremart.plans.homecare import report_fields
from caremart.plans.homecare.admissions import home_admissions
from caremart.plans.homecare.report_fields import (
    FieldStyles,
    ReportField,
    with_report_fields,
)
from caremart.plans.records import (
    BARTHEL_QUESTIONS,
    ChartFields,
    full_name,
    explode_diagnoses,
    get_people_by_role,
)
from caremart.plans.vocabulary import CLINICAL_HISTORY_ACTIONS, HOME_CARE_OFFICES
from caremart.sinks import Table, Warehouse
from caremart.sinks.table_files import FOLDER_COLUMNS
from caremart.sources import Sources

WIDE_REPORT = Table("home_care_wide_report")
CONFIGURED_REPORT = Table("home_care_configured_report")
SUBMISSION = Table("reports/home_care_submission", sorted_by=("line_no",), format="csv")

REPORTED_CONTRACTS = (*range(76, 85), 88, 92)
DROPDOWN_PLACEHOLDER = "Seleccione"

VITAL_SIGNS = ChartFields("vital")
DATE_FIELDS = ChartFields("custom", [25, 375])
# Dropdown fields, which show a placeholder until an option is selected.
CHOICE_FIELDS = (
    ChartFields("scale", [12, 58]),
    ChartFields("custom", [290], [12, 13, 14, 15, 17]),
    ChartFields("custom", [293], [3, 4]),
    ChartFields("custom", [374], [1, 2, 5, 9]),
)
_PLACEHOLDER_DEFAULTS = [(fields, DROPDOWN_PLACEHOLDER) for fields in CHOICE_FIELDS]
ANALYSIS_STYLES = FieldStyles(
    readings=[
        (VITAL_SIGNS, report_fields.number_reading),
        (DATE_FIELDS, report_fields.date_reading),
    ],
    defaults=_PLACEHOLDER_DEFAULTS,
    other_reading=report_fields.text_or_number_reading,
)
SUBMISSION_STYLES = FieldStyles(
    readings=[
        (VITAL_SIGNS, report_fields.integer_reading),
        (DATE_FIELDS, report_fields.formatted_date_parser("dd/MM/yyyy")),
    ],
    defaults=_PLACEHOLDER_DEFAULTS,
)


def _vital_sign_field(name: str, item: int) -> ReportField:
    source = ChartFields("vital", items=[item])
    return ReportField(
        name, source, report_fields.integer_reading, None, CLINICAL_HISTORY_ACTIONS
    )


REPORT_FIELDS = (
    _vital_sign_field("height", 1),
    _vital_sign_field("weight", 2),
    _vital_sign_field("systolic", 3),
    _vital_sign_field("diastolic", 4),
    _vital_sign_field("waist", 5),
    ReportField("admitted_on", ChartFields("custom", [375], [1]), default=""),
    ReportField("appearance", ChartFields("custom", [301], [1]), default=""),
    ReportField(
        "karnofsky", ChartFields("scale", [12], [1]), default=DROPDOWN_PLACEHOLDER
    ),
    ReportField("barthel", BARTHEL_QUESTIONS, report_fields.scale_total),
    ReportField(
        "specialist_visits",
        ChartFields("monitoring", [1036, 1037], [2650]),
        per_admission=True,
    ),
)


def home_care_wide_report(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    fields: Sequence[ReportField] = REPORT_FIELDS,
) -> DataFrame:
    """Rebuild the report of open home admissions with one column per configured field."""
    sources = Sources(spark, source_dir)
    report = with_report_fields(sources, open_admissions(sources), fields)
    return Warehouse(spark, warehouse_dir).replace(WIDE_REPORT, report)


def configured_wide_report(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    styles: FieldStyles = ANALYSIS_STYLES,
) -> DataFrame:
    """Rebuild the wide report using the fields and column names configured in the code lists.

    Analysts can change its roughly 100 columns without code changes. Vital signs are typed as
    numbers and date fields as dates.
    """
    sources = Sources(spark, source_dir)
    admissions = open_admissions(sources)
    field_configs = styles.listed_fields(sources)
    report = with_report_fields(
        sources, admissions, [field for _, field in field_configs]
    )
    renamed_report = _rename_to_headings(
        report, [header for header, _ in field_configs]
    )
    return Warehouse(spark, warehouse_dir).replace(CONFIGURED_REPORT, renamed_report)


def home_care_submission_export(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    styles: FieldStyles = SUBMISSION_STYLES,
) -> DataFrame:
    """Export open home admissions as numbered CSV rows in the insurer's submission format.

    Each row has the patient, the provider, three diagnoses and one column per report field in the
    code lists. The insurer rejects nulls, so those without a default become empty strings. Reading
    the files in name order preserves row order. Returns the rows read back from the export, with
    the report fields concatenated with '|' in ``cells``.
    """
    sources = Sources(spark, source_dir)
    field_configs = styles.listed_fields(sources)
    admissions = open_admissions(sources, "patient_name", "office_code")
    lines = with_row_number(admissions, [], ["encounter_id"], "line_no")
    lines_with_fields = with_report_fields(
        sources, lines, [field for _, field in field_configs]
    )
    offices = sources.codes("office", provider_code="legal_code")
    diagnoses = _history_diagnoses(sources)
    enriched_lines = join_evenly(
        lines_with_fields,
        diagnoses,
        "patient_id",
        "encounter_id",
        "left",
        counted=lines,
    )

    fixed_cols = ["document_number", "patient_name", "provider_code"]
    fixed_cols += ["diagnosis_1", "diagnosis_2", "diagnosis_3"]
    field_cols = [field.name for _, field in field_configs]
    string_cols = [
        fill_null(F.col(name).cast("string"), "").alias(name)
        for name in fixed_cols + field_cols
    ]
    report = enriched_lines.join(offices, "office_code", "left").select(
        "encounter_id", "line_no", *string_cols
    )
    renamed_report = _rename_to_headings(
        report, [header for header, _ in field_configs]
    )
    exported = Warehouse(spark, warehouse_dir).replace(
        SUBMISSION, renamed_report, allow_empty=True
    )
    return exported.toDF(*report.columns).select(
        "encounter_id",
        "line_no",
        *fixed_cols,
        F.concat_ws("|", *field_cols).alias("cells"),
    )


def open_admissions(sources: Sources, *extra_cols: str) -> DataFrame:
    """Return open home admissions under the reported contracts that match a patient record."""
    patients = get_people_by_role(
        sources, "patient", "document_number", full_name().alias("patient_name")
    )
    admissions = home_admissions(sources).where(
        F.col("discharged_at").isNull()
        & F.col("office_code").isin(*HOME_CARE_OFFICES)
        & F.col("contract_code").isin(*REPORTED_CONTRACTS)
    )
    matched_admissions = join_evenly(
        admissions, patients, "patient_id", by="encounter_id"
    )
    return matched_admissions.select(
        "encounter_id", "patient_id", "document_number", *extra_cols
    )


def _history_diagnoses(sources: Sources) -> DataFrame:
    """Return one principal and two secondary diagnoses from each patient's clinical histories."""
    events = sources.table("care_events")
    histories = events.where(F.col("action_code").isin(*CLINICAL_HISTORY_ACTIONS))
    is_principal = F.col("is_principal")
    code = F.col("legal_code")
    return (
        explode_diagnoses(histories)
        .join(sources.codes("diagnosis", "legal_code"), "diagnosis_code")
        .groupBy("patient_id")
        .agg(
            F.min(F.when(is_principal, code)).alias("diagnosis_1"),
            F.min(F.when(~is_principal, code)).alias("diagnosis_2"),
            F.max(F.when(~is_principal, code)).alias("diagnosis_3"),
        )
    )


def _rename_to_headings(df: DataFrame, headers: Sequence[str]) -> DataFrame:
    """Rename the trailing columns to ``headers``, numbering any names that collide."""
    fixed_cols = df.columns[: len(df.columns) - len(headers)]
    return df.toDF(
        *fixed_cols, *deduplicate_names(headers, [*fixed_cols, *FOLDER_COLUMNS])
    )
