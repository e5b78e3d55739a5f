"""Ingest nested JSON prescriptions from the national prescribing service."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caremart.functions.cells import as_quantity
from caremart.functions.dates import iso_day
from caremart.operators.frames import stack
from caremart.sinks import Table, Warehouse
from caremart.sources import Sources
from caremart.sources.files import FILE_COLUMNS
from caremart.sources.json_arrays import read_json_arrays
from caremart.sources.precedence import (
    PRECEDENCE,
    precedence,
    deduplicate_by_precedence,
)
from caremart.storage import materialize
from caremart.time_window import ALL_HISTORY, TimeWindow

FEED = "prescriptions"
# Read leaf fields as strings and cast later, so one malformed value cannot invalidate a document.
DOCUMENT_SCHEMA = """struct<
    prescripcion struct<
        NoPrescripcion string, FPrescripcion string, HPrescripcion string, NumIDProf string,
        TipoIDPaciente string, NroIDPaciente string, CodDxPpal string, CodEPS string,
        EstPres string>,
    medicamentos array<struct<
        ConOrden string, DescMedPrinAct string, Dosis string, CantTotalF string, JustNoPBS string,
        PrincipiosActivos array<struct<
            ConOrden string, CodPriAct string, ConcCant string, CantCont string>>>>,
    procedimientos array<struct<ConOrden string, CodCUPS string, CantTotal string>>,
    productosnutricionales array<struct<
        ConOrden string, CodForma string, CodFreAdmon string, Dosis string, CantTotalF string>>,
    serviciosComplementarios array<struct<ConOrden string, CodSerComp string, CantTotal string>>>"""

# A later version may correct a prescription's date, so merges could not prune month partitions.
# The tables are therefore unpartitioned; each daily batch adds a layer without scanning history.
HEADERS = Table(
    "prescription", key=("prescription_no",), ranked_by=PRECEDENCE, bucketed=True
)
UNREADABLE_FILES = Table("rejected_prescription_file", key=("file_id",))


@dataclass(frozen=True)
class LineKind:
    """The source-to-target mapping for one type of prescription line item.

    Attributes:
        name: The line type, used as the table name suffix.
        path: The nested array fields from the document root to the line items.
        keys: Column name to source field, for fields that identify a line with its order number.
        quantities: Column name to source field, for numeric amounts.
        texts: Column name to source field, for additional text fields.
    """

    name: str
    path: tuple[str, ...]
    keys: dict[str, str]
    quantities: dict[str, str]
    texts: dict[str, str] | None = None

    @property
    def table(self) -> Table:
        """The target table for this line type."""
        key = (*HEADERS.key, "order_no", *self.keys)
        return replace(HEADERS, name=f"prescription_{self.name}", key=key)


LINE_KINDS = (
    LineKind(
        "medicines",
        path=("medicamentos",),
        keys={"medicine": "DescMedPrinAct"},
        quantities={"dose": "Dosis", "total": "CantTotalF"},
        texts={"justification": "JustNoPBS"},
    ),
    LineKind(
        "ingredients",
        path=("medicamentos", "PrincipiosActivos"),
        keys={"ingredient": "CodPriAct"},
        quantities={"concentration": "ConcCant", "content_amount": "CantCont"},
    ),
    LineKind(
        "procedures",
        path=("procedimientos",),
        keys={"procedure_code": "CodCUPS"},
        quantities={"total": "CantTotal"},
    ),
    LineKind(
        "nutritionals",
        path=("productosnutricionales",),
        keys={"form": "CodForma", "frequency": "CodFreAdmon"},
        quantities={"dose": "Dosis", "total": "CantTotalF"},
    ),
    LineKind(
        "services",
        path=("serviciosComplementarios",),
        keys={"service": "CodSerComp"},
        quantities={"total": "CantTotal"},
    ),
)


def prescription_shred_load(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    landed: TimeWindow = ALL_HISTORY,
) -> DataFrame:
    """Normalise documents into a header table and five line item tables, parsing each file once.

    Headers and lines are upserted, with the latest file taking precedence. Lines found only in an
    older version are retained. Files that are not a complete JSON array are recorded in
    ``rejected_prescription_file``. Returns each stored header with its line counts by type.
    """
    files = materialize(parse_files(Sources(spark, source_dir).files(FEED, landed)))
    tables = store_prescriptions(Warehouse(spark, warehouse_dir), files)

    kind_names = [kind.name for kind in LINE_KINDS]
    line_counts = (
        stack(
            tables[kind.table].select("prescription_no", F.lit(kind.name).alias("kind"))
            for kind in LINE_KINDS
        )
        .groupBy("prescription_no")
        .agg(*[F.count_if(F.col("kind") == name).alias(name) for name in kind_names])
    )
    summary = tables[HEADERS].select(
        "prescription_no",
        "file_id",
        "prescribed_on",
        "patient_document",
        "diagnosis",
        "status",
    )
    return summary.join(line_counts, "prescription_no", "left").fillna(
        0, subset=kind_names
    )


def prescription_ingredients(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return one row per active ingredient of each medicine in the feed, with numeric amounts.

    Duplicates are retained with their file positions so values can be traced to their source.
    """
    documents = extract_documents(parse_files(Sources(spark, source_dir).files(FEED)))
    medicines = _elements(documents, "document.medicamentos", "medicine")
    return _elements(medicines, "medicine.PrincipiosActivos", "ingredient").select(
        "file_id",
        "document_pos",
        "medicine_pos",
        "ingredient_pos",
        "prescription_no",
        F.col("medicine.DescMedPrinAct").alias("medicine"),
        F.col("ingredient.CodPriAct").alias("ingredient"),
        as_quantity("medicine.Dosis").alias("dose"),
        as_quantity("ingredient.ConcCant").alias("concentration"),
        as_quantity("ingredient.CantCont").alias("content_amount"),
    )


def prescription_daily_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count prescriptions per calendar day; days with a zero count need a backfill."""
    documents = extract_documents(parse_files(Sources(spark, source_dir).files(FEED)))
    daily_counts = materialize(
        documents.select(F.col("prescribed_on").alias("day"), "prescription_no")
        .dropna()
        .groupBy("day")
        .agg(
            F.count("*").alias("documents"),
            F.count_distinct("prescription_no").alias("prescriptions"),
        )
    )
    bounds = daily_counts.agg(F.min("day").alias("first"), F.max("day").alias("last"))
    offsets = F.explode(F.sequence(F.lit(0), F.datediff("last", "first")))
    days = bounds.withColumn("offset", offsets).select(
        F.date_add("first", "offset").alias("day")
    )
    return days.join(daily_counts, "day", "left").fillna(0)


def store_prescriptions(
    warehouse: Warehouse, parsed_files: DataFrame
) -> dict[Table, DataFrame]:
    """Upsert headers, line items and rejected files, and return the resulting tables."""
    documents = extract_documents(parsed_files)
    headers = warehouse.merge(
        HEADERS, deduplicate_by_precedence(extract_headers(documents), HEADERS.key)
    )
    lines = {kind.table: _extract_lines(documents, kind) for kind in LINE_KINDS}
    merged_tables = warehouse.merge_all(
        {**lines, UNREADABLE_FILES: unreadable(parsed_files)}
    )
    return {HEADERS: headers, **merged_tables}


def parse_files(files: DataFrame) -> DataFrame:
    """Parse files into one row per document, plus one row per file that is not ``readable``."""
    return read_json_arrays(files, DOCUMENT_SCHEMA)


def unreadable(parsed_files: DataFrame) -> DataFrame:
    """Return files that are truncated, empty, or contain an error message instead of documents."""
    return parsed_files.where(~F.col("readable")).select(*FILE_COLUMNS)


def extract_documents(parsed_files: DataFrame) -> DataFrame:
    """Return one row per ``document`` that has a ``prescription_no``, with ``prescribed_on``."""
    return with_prescription_identifiers(parsed_files).dropna(subset="prescription_no")


def with_prescription_identifiers(parsed_files: DataFrame) -> DataFrame:
    """Add each document's ``prescription_no`` and ``prescribed_on``, or null where missing."""
    header = F.col("document.prescripcion")
    documents = parsed_files.withColumn("prescription_no", header["NoPrescripcion"])
    prescribed_on = iso_day(F.substring(header["FPrescripcion"], 1, 10))
    return documents.withColumn("prescribed_on", prescribed_on)


def extract_headers(documents: DataFrame) -> DataFrame:
    """Return a typed header row for every document, including duplicates."""
    header = F.col("document.prescripcion")
    return documents.select(
        "prescription_no",
        "file_id",
        "prescribed_on",
        header["HPrescripcion"].alias("prescribed_time"),
        header["NumIDProf"].alias("prescriber_document"),
        header["TipoIDPaciente"].alias("patient_document_type"),
        header["NroIDPaciente"].alias("patient_document"),
        header["CodDxPpal"].alias("diagnosis"),
        header["CodEPS"].alias("insurer_code"),
        F.zeroifnull(header["EstPres"].try_cast("int")).alias("status"),
        precedence("file_id", "document_pos"),
    )


def _extract_lines(documents: DataFrame, kind: LineKind) -> DataFrame:
    df, parent = documents, "document"
    for array_field in kind.path:
        df = _elements(df, f"{parent}.{array_field}", array_field)
        parent = array_field
    line = F.col(parent)
    typed_lines = df.select(
        "prescription_no",
        "prescribed_on",
        F.zeroifnull(line["ConOrden"].try_cast("bigint")).alias("order_no"),
        *[
            line[field].alias(name)
            for name, field in (kind.keys | (kind.texts or {})).items()
        ],
        *[
            as_quantity(line[field]).alias(name)
            for name, field in kind.quantities.items()
        ],
        precedence(
            "file_id",
            "document_pos",
            *[f"{array_field}_pos" for array_field in kind.path],
        ),
    )
    return deduplicate_by_precedence(typed_lines, kind.table.key)


def _elements(df: DataFrame, array_column: str, alias: str) -> DataFrame:
    """Explode ``array_column`` to one row per non-null element, with its index in ``<alias>_pos``.

    An inner explode would make Spark filter on the array first, parsing each document twice.
    """
    exploded = df.select(
        "*", F.posexplode_outer(array_column).alias(f"{alias}_pos", alias)
    )
    return exploded.where(F.col(alias).isNotNull())
