"""Flatten all fields in the prescription feed, including those not in the declared schema."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caremart.plans.pharmacy.prescriptions import FEED, UNREADABLE_FILES, unreadable
from caremart.sinks import Table, Warehouse
from caremart.sinks.table_files import FOLDER_COLUMNS
from caremart.sources import Sources
from caremart.sources.json_fields import (
    leaves,
    read_documents,
    string_at,
    expand_members,
)
from caremart.storage import materialize
from caremart.time_window import ALL_HISTORY, TimeWindow


def _get_first_occurrences(sightings: DataFrame) -> DataFrame:
    first_landed_at = F.min("first_landed_at").alias("first_landed_at")
    return sightings.groupBy("field", "value_type").agg(first_landed_at)


PRESCRIPTION_FIELDS = Table(
    "prescription_field", key=("file_id", "document_pos", "path"), dated_by="landed_at"
)
FIELD_CATALOGUE = Table(
    "prescription_field_catalogue",
    key=("field", "value_type"),
    combined_by=_get_first_occurrences,
)
_DETAIL_COLUMNS = (
    "parent_path",
    "prescription_no",
    "value_type",
    "value_text",
    "value_number",
)


def prescription_fields_load(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    landed: TimeWindow = ALL_HISTORY,
) -> DataFrame:
    """Load every field of every prescription document with its path, type and parent path.

    No schema is declared, so new fields are captured from the first file that contains them.
    ``prescription_field_catalogue`` tracks schema drift by recording when each field was first
    seen with each type. Duplicates and documents without a prescription number are retained.
    Already loaded files are skipped; unreadable files go to ``rejected_prescription_file``.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    files = filter_to_new_files(
        warehouse, Sources(spark, source_dir).files(FEED, landed), landed
    )
    return store_fields(warehouse, read_documents(files))


def filter_to_new_files(
    warehouse: Warehouse, df: DataFrame, landed: TimeWindow
) -> DataFrame:
    """Drop rows from already loaded files. All input files must be in the ``landed`` window."""
    if not warehouse.exists(PRESCRIPTION_FIELDS):
        return df
    loaded_file_ids = (
        warehouse.read(PRESCRIPTION_FIELDS, landed).select("file_id").distinct()
    )
    return df.join(materialize(loaded_file_ids), "file_id", "left_anti")


def store_fields(warehouse: Warehouse, documents: DataFrame) -> DataFrame:
    """Append the fields of variant documents from new files and return all stored fields."""
    flattened = leaves(_with_prescription_no(documents), "document")
    fields = flattened.dropna(subset="value_type")
    first_seen = _get_first_occurrences(
        fields.withColumnRenamed("landed_at", "first_landed_at")
    )
    # Write the fields last: they mark a file as loaded, and these two merges are idempotent.
    warehouse.merge_all(
        {FIELD_CATALOGUE: first_seen, UNREADABLE_FILES: unreadable(flattened)}
    )
    output_columns = [*PRESCRIPTION_FIELDS.key, *_DETAIL_COLUMNS]
    warehouse.append(
        PRESCRIPTION_FIELDS, fields.select(*output_columns, "field", "landed_at")
    )
    return warehouse.read(PRESCRIPTION_FIELDS).select(*output_columns)


def prescription_section_table(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    section: str = "medicamentos",
) -> DataFrame:
    """Flatten one section of all prescription documents into a typed column per field.

    ``section`` is a dot-separated path, such as 'medicamentos.PrincipiosActivos'. Each segment may
    be an object or an array, and ``positions`` holds each row's array indices. New fields become
    new columns, so the table is fully refreshed.
    """
    df = _with_prescription_no(
        read_documents(Sources(spark, source_dir).files(FEED))
    ).select(
        "file_id",
        "document_pos",
        "prescription_no",
        F.array().cast("array<int>").alias("positions"),
        F.col("document").alias("record"),
    )
    for segment in section.split("."):
        member = F.try_variant_get("record", "$", "map<string, variant>")[segment]
        elements = F.coalesce(
            F.try_variant_get(member, "$", "array<variant>"), F.array(member)
        )
        df = (
            df.select("*", F.posexplode_outer(elements))
            .where(F.isnotnull("col") & ~F.is_variant_null("col"))
            .withColumn("positions", F.array_append("positions", F.col("pos")))
            .withColumn("record", F.col("col"))
            .drop("pos", "col")
        )
    table = Table("prescription_section_" + re.sub(r"\W", "_", section))
    wide_df = expand_members(materialize(df), "record", FOLDER_COLUMNS)
    return Warehouse(spark, warehouse_dir).replace(table, wide_df)


def _with_prescription_no(documents: DataFrame) -> DataFrame:
    prescription_no = string_at("document", "$.prescripcion.NoPrescripcion")
    return documents.withColumn("prescription_no", prescription_no)
