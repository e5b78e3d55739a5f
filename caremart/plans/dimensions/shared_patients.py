"""Conformed patient dimension shared by all fact tables loaded from workbooks."""

from __future__ import annotations

from pyspark.sql import DataFrame

from caremart.plans.vocabulary import DOCUMENT_KEY
from caremart.sinks import Table, Warehouse
from caremart.sources.precedence import PRECEDENCE, deduplicate_by_precedence

SHARED_PATIENTS = Table("dim_shared_patient", key=DOCUMENT_KEY)
PATIENT_COLUMNS = (
    "upload_id",
    "row_no",
    *DOCUMENT_KEY,
    "patient_name",
    "sex",
    "birth_date",
)


def merge_patients(warehouse: Warehouse, df: DataFrame) -> None:
    """Upsert each patient's highest-precedence row, fully replacing any existing row.

    Loads call this before merging their fact table to preserve referential integrity. Rows with a
    placeholder for a missing document are included for the same reason.
    """
    patients = deduplicate_by_precedence(
        df.select(*PATIENT_COLUMNS, PRECEDENCE), DOCUMENT_KEY
    )
    warehouse.merge(SHARED_PATIENTS, patients.drop(PRECEDENCE))
