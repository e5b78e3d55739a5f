"""Provider and insurer dimensions, loaded from the health authority's registries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caremart.functions.cells import as_date, as_identifier
from caremart.functions.dates import iso_day
from caremart.sinks import Table, Warehouse
from caremart.sources import Sources
from caremart.sources.html_tables import read_first_table
from caremart.sources.precedence import (
    PRECEDENCE,
    precedence,
    deduplicate_by_precedence,
)
from caremart.sources.workbooks import Sheets
from caremart.time_window import ALL_HISTORY, TimeWindow

PROVIDERS = Table("dim_provider", key=("provider_code",), ranked_by=PRECEDENCE)
INSURERS = Table("dim_insurer", key=("insurer_code",), ranked_by=PRECEDENCE)


def provider_registry_load(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    landed: TimeWindow = ALL_HISTORY,
) -> DataFrame:
    """Load licensed providers from registry exports (HTML files with a spreadsheet extension).

    The latest export takes precedence for each provider.
    """
    registry_df = read_first_table(
        Sources(spark, source_dir).files("providers", landed),
        provider_code="codigo_habilitacion",
        provider="nombre_prestador",
        department="depa_nombre",
        town="muni_nombre",
        tax_id="nits_nit",
        enabled="habilitado",
        expires="fecha_vencimiento",
    )
    providers = registry_df.select(
        "provider_code",
        "file_id",
        F.upper("provider").alias("provider"),
        F.upper("department").alias("department"),
        F.upper("town").alias("town"),
        "tax_id",
        "enabled",
        iso_day(F.col("expires")).alias("expires_on"),
        precedence("file_id", "row_no"),
    )
    df = deduplicate_by_precedence(
        providers.dropna(subset="provider_code"), PROVIDERS.key
    )
    return Warehouse(spark, warehouse_dir).merge(PROVIDERS, df).drop(PRECEDENCE)


def insurer_dim_load(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    landed: TimeWindow = ALL_HISTORY,
) -> DataFrame:
    """Load each health insurer's latest uploaded record, with its regime and operating status."""
    sheets = Sheets(Sources(spark, source_dir).uploads("insurers", landed)).numbered(0)
    insurers = sheets.by_heading(
        code="codigo",
        name="nombre",
        enabled="habilitado",
        regime="extra_i_tiporegimen",
        tax_id="extra_iii_nroid",
        updated="fecha_actualizacion",
    ).select(
        "upload_id",
        "row_no",
        F.upper("code").alias("insurer_code"),
        F.upper("name").alias("insurer"),
        F.upper("regime").alias("regime"),
        F.when(F.upper("enabled").contains("SI"), 1).otherwise(0).alias("enabled"),
        as_identifier("tax_id").alias("tax_id"),
        as_date("updated").alias("updated_on"),
        PRECEDENCE,
    )
    df = deduplicate_by_precedence(insurers, INSURERS.key)
    return Warehouse(spark, warehouse_dir).merge(INSURERS, df).drop(PRECEDENCE)
