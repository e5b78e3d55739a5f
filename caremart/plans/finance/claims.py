"""Consultation claim records submitted with each invoice to an insurer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caremart.functions.cells import as_date, without_exponent
from caremart.functions.text import null_if_empty
from caremart.sinks import Table, Warehouse
from caremart.sources import Sources
from caremart.sources.delimited import Dialect, ParsedLines, read_landed
from caremart.time_window import ALL_HISTORY, TimeWindow

CLAIM_FIELDS = (
    "invoice",
    "provider_code",
    "document_type",
    "document_number",
    "visit_date",
    "authorization",
    "procedure_code",
    "purpose",
    "cause",
    "diagnosis",
    "related_diagnosis_1",
    "related_diagnosis_2",
    "related_diagnosis_3",
    "diagnosis_type",
    "price",
    "copay",
    "net",
)
CLAIM_FILE_DIALECT = Dialect(CLAIM_FIELDS)
CLAIM_KEY = (
    "invoice",
    "provider_code",
    "document_type",
    "document_number",
    "visit_date",
    "procedure_code",
    "purpose",
    "diagnosis",
    "diagnosis_type",
)


def _deduplicate_claims(claims: DataFrame) -> DataFrame:
    earliest_file = F.min(F.struct("landed_at", "file_id")).alias("first")
    return claims.groupBy(*CLAIM_KEY).agg(earliest_file).select(*CLAIM_KEY, "first.*")


CLAIMS = Table(
    "fact_claim", key=CLAIM_KEY, dated_by="visit_date", combined_by=_deduplicate_claims
)
REJECTED_CLAIM_LINES = Table("rejected_claim_line", key=("file_id", "line_no"))

BRANCH_DIGITS = 2


def claim_files_load(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    landed: TimeWindow = ALL_HISTORY,
) -> DataFrame:
    """Load consultation claims, deduplicating resubmissions even if their prices differ.

    Provider codes that a spreadsheet converted to scientific notation ('9,90018E+11') are expanded,
    and the branch suffix is stripped from every code. Lines with the wrong number of fields are
    written to ``rejected_claim_line``.
    """
    lines = read_landed(
        Sources(spark, source_dir).files("claims", landed), CLAIM_FILE_DIALECT
    )
    return store_claims(Warehouse(spark, warehouse_dir), lines).select(*CLAIM_KEY)


def store_claims(warehouse: Warehouse, lines: ParsedLines) -> DataFrame:
    """Upsert parsed claim lines and return the fact table with each claim's earliest file."""
    full_code = without_exponent(F.col("provider_code"))
    claims = lines.records.withColumns(
        {
            "provider_code": null_if_empty(
                F.left(full_code, F.length(full_code) - BRANCH_DIGITS)
            ),
            "visit_date": as_date("visit_date"),
        }
    )
    updates = {
        CLAIMS: _deduplicate_claims(claims),
        REJECTED_CLAIM_LINES: lines.rejected,
    }
    return warehouse.merge_all(updates)[CLAIMS]
