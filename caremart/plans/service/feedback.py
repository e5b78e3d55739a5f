"""Patient feedback: complaints, satisfaction surveys and a freshness audit of both feeds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caremart.functions.cells import as_date, as_identifier, as_whole_number
from caremart.functions.dates import truncate_to_day
from caremart.functions.rules import fill_null, replace_values
from caremart.functions.text import remove_non_ascii, trimmed
from caremart.operators.frames import stack
from caremart.sinks import Table, Warehouse
from caremart.sources import Sources
from caremart.sources.headings import normalise_headings
from caremart.sources.workbooks import Sheets
from caremart.storage import materialize
from caremart.time_window import ALL_HISTORY, TimeWindow

COMPLAINTS = Table(
    "fact_complaint",
    key=(
        "channel",
        "document_type",
        "document_number",
        "age",
        "phone",
        "insurer",
        "unit",
        "received_on",
        "answered_on",
        "timely",
        "attributable",
        "alert",
        "remark",
    ),
)
SATISFACTION = Table("fact_satisfaction", key=("upload_id", "row_no"))
STALE_UPLOADS = Table("audit_stale_upload", key=("upload_id", "feed"))

RECEIVED_HEADING = "fecha_recepcion"
ANSWERED_HEADING = "hora_de_inicio"
STALE, CURRENT = "retrasada", "al_dia"


def read_complaint_sheets(sources: Sources, landed: TimeWindow) -> Sheets:
    """Read each upload's complaint register: the second sheet, falling back to the first."""
    sheets = Sheets(sources.uploads("complaints", landed))
    return sheets.numbered(0, 1).choose(F.max("sheet_no"))


def read_questionnaire_sheets(sources: Sources, landed: TimeWindow) -> Sheets:
    """Read each upload's responses: the first sheet, or the second if a summary comes first."""
    first_headings = F.when(
        (F.col("sheet_no") == 0) & (F.col("row_no") == 0), F.col("cells")
    )
    first_has_responses = F.bool_or(
        F.array_contains(normalise_headings(first_headings), ANSWERED_HEADING)
    )
    sheets = Sheets(sources.uploads("survey", landed))
    return sheets.numbered(0, 1).choose(F.when(first_has_responses, 0).otherwise(1))


def complaints_load(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    landed: TimeWindow = ALL_HISTORY,
) -> DataFrame:
    """Load complaints that have been assessed for both timeliness and responsibility.

    The register is uploaded repeatedly and has no complaint ID, so all columns form the merge
    key. Complaints for minor insurers are grouped under home care or specialist care.
    """
    raw_df = read_complaint_sheets(Sources(spark, source_dir), landed).by_heading(
        channel="canal_de_recepcion",
        document_type="cc|tipo_de_documento",
        document="no_documento",
        age="edad",
        phone="telefonos",
        insurer="eps_paciente",
        unit="unidad",
        received=RECEIVED_HEADING,
        answered="fecha_respuesta",
        timely="oportuna",
        attributable="atribuible",
        alert="alerta|alerta_de_vencimiento",
        remark="observaciones|observacion",
    )
    insurer, unit = F.upper("insurer"), F.col("unit")
    is_minor_insurer = insurer.contains("OTROS")
    is_home_care = fill_null(unit.contains("DOMICILIARIA"), False)
    phone = F.substring(F.regexp_replace("phone", "[A-Za-z%]", ""), 1, 20)
    complaints_df = raw_df.select(
        F.upper("channel").alias("channel"),
        F.upper("document_type").alias("document_type"),
        as_identifier("document").alias("document_number"),
        _parse_age_in_years(F.col("age")).alias("age"),
        fill_null(phone, "").alias("phone"),
        F.when(is_minor_insurer & is_home_care, "OTROS DOMICILIARIA")
        .otherwise(insurer)
        .alias("insurer"),
        F.when(is_minor_insurer & ~is_home_care, "OTROS ESPECIALIZADA")
        .otherwise(unit)
        .alias("unit"),
        as_date("received").alias("received_on"),
        as_date("answered").alias("answered_on"),
        replace_values(F.upper("timely"), {"SI": "OPORTUNA"}).alias("timely"),
        F.upper("attributable").alias("attributable"),
        F.upper("alert").alias("alert"),
        F.substring(remove_non_ascii("remark"), 1, 255).alias("remark"),
    )
    assessed_df = complaints_df.where(
        F.col("channel").isNotNull()
        & F.col("timely").isin("OPORTUNA", "NO OPORTUNA")
        & F.col("attributable").isin("SI", "NO")
    )
    return Warehouse(spark, warehouse_dir).merge(COMPLAINTS, assessed_df.distinct())


def satisfaction_survey_load(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    landed: TimeWindow = ALL_HISTORY,
) -> DataFrame:
    """Load responses from every version of the satisfaction survey into one fact table.

    The versions use different columns for the respondent's name, and two questions were renamed.
    """
    raw_df = read_questionnaire_sheets(Sources(spark, source_dir), landed).by_heading(
        response="id",
        answered=ANSWERED_HEADING,
        whole_name="nombre_completo",
        name="nombre",
        surname="nombre2",
        document="numero_de_documento",
        site="sede_de_atencion",
        rating="calificacion_profesional|calificacion_medica",
        recommends="recomienda_punto|recomienda_entidad",
    )

    def has_column(column: str) -> Column:
        return F.col("layout")[column].isNotNull()

    respondent = (
        F.when(has_column("whole_name"), F.col("whole_name"))
        .when(
            has_column("name") & has_column("surname"),
            F.concat("name", F.lit(" "), "surname"),
        )
        .when(has_column("name"), F.col("name"))
        .otherwise("")
    )
    responses_df = raw_df.select(
        *SATISFACTION.key,
        as_identifier("response").alias("response_id"),
        as_date("answered").alias("answered_on"),
        respondent.alias("respondent"),
        as_identifier("document").alias("document_number"),
        "site",
        "rating",
        "recommends",
    )
    return Warehouse(spark, warehouse_dir).merge(SATISFACTION, responses_df)


def upload_freshness_audit(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    landed: TimeWindow = ALL_HISTORY,
) -> DataFrame:
    """Check that each feedback upload has data up to at least the day before it landed.

    Users sometimes upload an old copy. Each stale upload is logged once in ``audit_stale_upload``.
    """
    sources = Sources(spark, source_dir)
    dates_df = stack(
        [
            read_complaint_sheets(sources, landed).by_heading(day=RECEIVED_HEADING),
            read_questionnaire_sheets(sources, landed).by_heading(day=ANSWERED_HEADING),
        ]
    )
    max_dates_df = dates_df.groupBy("upload_id", "folder").agg(
        F.max(as_date("day")).alias("data_date")
    )
    is_current = F.col("data_date") >= F.date_sub("checked_on", 1)
    freshness_df = (
        stack(sources.uploads(feed, landed) for feed in ("complaints", "survey"))
        .groupBy("upload_id", "folder")
        .agg(truncate_to_day(F.max("landed_at")).alias("checked_on"))
        .join(max_dates_df, ["upload_id", "folder"], "left")
        .withColumn("freshness", F.when(is_current, CURRENT).otherwise(STALE))
    )
    freshness_df = materialize(freshness_df)
    stale_df = freshness_df.where(F.col("freshness") == STALE).select(
        "upload_id",
        "data_date",
        F.lit("Data retrasada").alias("event"),
        F.col("folder").alias("feed"),
        "checked_on",
    )
    Warehouse(spark, warehouse_dir).append_new(STALE_UPLOADS, stale_df)
    return freshness_df


def _parse_age_in_years(text: Column) -> Column:
    """Parse an age like '34 AÑOS'. Return null for ages in months and the placeholder 0."""
    age = as_whole_number(trimmed(F.regexp_replace(text, r"[\p{L}%]", "")))
    return F.when(~F.lower(text).contains("mes"), F.nullifzero(age))
