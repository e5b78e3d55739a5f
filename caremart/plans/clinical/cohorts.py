"""Load the chronic-disease cohorts that care teams track in workbooks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caremart.functions.cells import as_date, as_identifier, as_number
from caremart.functions.rules import replace_values
from caremart.operators.joins import join_aggregate
from caremart.plans.dimensions.shared_patients import merge_patients
from caremart.plans.vocabulary import DOCUMENT_KEY, SEXES
from caremart.sinks import Table, Warehouse
from caremart.sources import Sources
from caremart.sources.precedence import PRECEDENCE, deduplicate_by_precedence
from caremart.sources.workbooks import Sheets
from caremart.storage import materialize
from caremart.time_window import ALL_HISTORY, TimeWindow

COHORT_PATIENTS = Table("dim_cohort_patient", key=DOCUMENT_KEY, ranked_by=PRECEDENCE)
COHORT_MEASUREMENTS = Table(
    "fact_cohort_measurement",
    key=(*DOCUMENT_KEY, "nurse", "team", "period"),
    ranked_by=PRECEDENCE,
)
ARTHRITIS_REGISTRY = Table(
    "fact_arthritis_report", key=("reported_on", *DOCUMENT_KEY), ranked_by=PRECEDENCE
)

# Sentinel value for a missing score in the arthritis registry.
NO_DATA_SCORE = 300


def read_risk_cohort_rows(
    sources: Sources, landed: TimeWindow = ALL_HISTORY
) -> DataFrame:
    """Read the data rows of the cardiovascular risk workbooks as strings."""
    sheets = Sheets(sources.uploads("risk_cohort", landed)).numbered(0)
    return sheets.by_heading(
        document_type="tipo_documento",
        document="documento",
        patient_name="nombre",
        sex="sexo",
        born="fecha_nacimiento",
        period="periodo",
        nurse="enfermera",
        team="equipo",
        hypertension="hta",
        diabetes="dm",
        bmi="imc",
        creatinine="creatinina",
        hba1c="hba1c",
        hba1c_taken="fecha_hba1c",
    )


def risk_cohort_split(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    landed: TimeWindow = ALL_HISTORY,
) -> DataFrame:
    """Split the cardiovascular risk workbooks into patients and their periodic measurements.

    Returns each measurement joined to the patient's current attributes, which a later row may have
    corrected. The cohort has its own patient dimension because other feeds may overwrite these
    attributes in the shared one.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    patient_columns = {
        "patient_name": F.upper("patient_name"),
        "sex": replace_values(F.upper("sex"), SEXES),
        "birth_date": as_date("born"),
    }
    measurement_columns = {
        "period": as_date("period"),
        **{
            name: F.upper(name)
            for name in ("nurse", "team", "hypertension", "diabetes")
        },
        **{name: as_number(name) for name in ("bmi", "creatinine", "hba1c")},
        "hba1c_on": as_date("hba1c_taken"),
    }
    document_columns = {
        "document_type": F.upper("document_type"),
        "document_number": F.upper(as_identifier("document")),
    }
    output_columns = [
        "upload_id",
        "row_no",
        *document_columns,
        *patient_columns,
        *measurement_columns,
    ]
    parsed = (
        read_risk_cohort_rows(Sources(spark, source_dir), landed)
        .dropna(subset="document")
        .withColumns(document_columns | patient_columns | measurement_columns)
        .select(*output_columns, PRECEDENCE)
    )
    deduplicated = materialize(
        deduplicate_by_precedence(parsed, COHORT_MEASUREMENTS.key)
    )
    merge_patients(warehouse, deduplicated)
    patients = deduplicate_by_precedence(
        deduplicated.select(*DOCUMENT_KEY, *patient_columns, PRECEDENCE), DOCUMENT_KEY
    )
    patients = warehouse.merge(COHORT_PATIENTS, patients).drop(PRECEDENCE)
    measurements = warehouse.merge(
        COHORT_MEASUREMENTS, deduplicated.drop(*patient_columns)
    )
    return join_aggregate(measurements, patients, DOCUMENT_KEY).select(*output_columns)


def arthritis_registry_load(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    landed: TimeWindow = ALL_HISTORY,
) -> DataFrame:
    """Load each patient's arthritis reports, replacing the missing-score sentinel with null."""
    sheets = Sheets(Sources(spark, source_dir).uploads("arthritis", landed)).numbered(0)
    reports = sheets.by_heading(
        reported="fecha_reporte",
        document_type="tipo_documento",
        document="documento",
        diagnosis="cie_10",
        das_28="das_28",
        haq="haq",
        visits="consultas_anio",
        biologic="biologico",
    ).select(
        "upload_id",
        "row_no",
        as_date("reported").alias("reported_on"),
        F.upper("document_type").alias("document_type"),
        F.upper(as_identifier("document")).alias("document_number"),
        F.upper("diagnosis").alias("diagnosis"),
        *[
            F.nullif(as_number(score), F.lit(NO_DATA_SCORE)).alias(score)
            for score in ("das_28", "haq", "visits")
        ],
        F.upper("biologic").alias("biologic"),
        PRECEDENCE,
    )
    rows = deduplicate_by_precedence(reports, ARTHRITIS_REGISTRY.key)
    return (
        Warehouse(spark, warehouse_dir).merge(ARTHRITIS_REGISTRY, rows).drop(PRECEDENCE)
    )
