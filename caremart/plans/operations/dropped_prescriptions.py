"""Load prescription files of any size from a landing directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from caremart.plans.operations.lineage import with_stored_row_counts
from caremart.plans.pharmacy import prescription_fields, prescriptions
from caremart.sinks import Table, Warehouse
from caremart.sinks.audit import LoadMetrics, record_loads
from caremart.sources.drops import list_feed, filter_unloaded_files
from caremart.sources.files import FILE_COLUMNS
from caremart.sources.json_fields import read_documents
from caremart.sources.json_splits import SPLIT_BYTES, scan_arrays
from caremart.storage import materialize
from caremart.time_window import TimeWindow

LOADED_PRESCRIPTION_FILES = Table("loaded_prescription_file", key=("file_id",))
_LOADED_FILES_SCHEMA = """
    file_id long, file_name string, landed_at timestamp_ntz, load_no int, readable boolean,
    rows_read long, rows_rejected long, data_date date"""


def prescription_files_run(
    spark: SparkSession,
    drop_dir: str,
    warehouse_dir: str | None = None,
    split_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Load new prescription files directly from ``drop_dir``, including fields not in the schema.

    Large files, such as a full-year backfill, are split across tasks. Each document is parsed once
    and populates the tables of both ``prescription_shred_load`` and ``prescription_fields_load``.
    The load gets a row in ``load_audit``. Files are registered last, so rerunning an interrupted
    load reuses its load number. A run with no new files is a no-op.

    Returns:
        One row per file loaded so far: whether it is a single complete JSON array, the number of
        documents read, the number rejected for a missing prescription number, the latest
        prescription date and the stored header count.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    warehouse.declare(
        LOADED_PRESCRIPTION_FILES, StructType.fromDDL(_LOADED_FILES_SCHEMA)
    )
    registry = warehouse.read(LOADED_PRESCRIPTION_FILES)
    new_files = filter_unloaded_files(
        list_feed(spark, drop_dir, prescriptions.FEED), registry
    )
    if not new_files.isEmpty():
        (load_no,) = registry.agg(F.zeroifnull(F.max("load_no")) + 1).first()
        file_entries = _load_files(warehouse, new_files, split_bytes).withColumn(
            "load_no", F.lit(load_no)
        )
        metric_aggs = (
            F.sum("rows_read"),
            F.sum("rows_rejected"),
            F.max("data_date").cast("string"),
        )
        load_metrics = LoadMetrics(*file_entries.agg(*metric_aggs).first())
        record_loads(warehouse, [(prescriptions.FEED, str(load_no), load_metrics)])
        registry = warehouse.merge(
            LOADED_PRESCRIPTION_FILES, file_entries.select(*registry.columns)
        )
    report = registry.select("file_id", "readable", *LoadMetrics._fields)
    return with_stored_row_counts(report, warehouse, [prescriptions.HEADERS])


def _load_files(warehouse: Warehouse, files: DataFrame, split_bytes: int) -> DataFrame:
    """Write the files' documents to the warehouse and return per-file metrics."""
    documents = scan_arrays(files, read_documents, split_bytes)
    document_struct = F.try_variant_get("document", "$", prescriptions.DOCUMENT_SCHEMA)
    typed_documents = materialize(documents.withColumn("document", document_struct))
    prescriptions.store_prescriptions(warehouse, typed_documents)

    (min_landed_date,) = files.agg(
        F.min("landed_at").cast("date").cast("string")
    ).first()
    new_documents = prescription_fields.filter_to_new_files(
        warehouse, documents, TimeWindow.of(min_landed_date)
    )
    prescription_fields.store_fields(warehouse, new_documents)

    rows_read = F.count("document_pos")
    valid_prescription_date = F.when(
        F.isnotnull("prescription_no"), F.col("prescribed_on")
    )
    grouped_by_file = prescriptions.with_prescription_identifiers(
        typed_documents
    ).groupBy(*FILE_COLUMNS, "readable")
    return materialize(
        grouped_by_file.agg(
            rows_read.alias("rows_read"),
            (rows_read - F.count("prescription_no")).alias("rows_rejected"),
            F.max(valid_prescription_date).alias("data_date"),
        )
    )
