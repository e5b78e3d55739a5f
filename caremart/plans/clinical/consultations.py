"""Load consultations and notes without truncating or modifying their clinical text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caremart.operators.frames import stack
from caremart.operators.hot_keys import join_evenly
from caremart.operators.joins import join_aggregate
from caremart.plans.records import (
    CONSULTATION_TYPE,
    ChartFields,
    chart_values,
    get_encounters_for_contracts,
    get_encounter_events,
    full_name,
    of_real_patients,
    get_people_by_role,
    with_action_and_specialty,
)
from caremart.plans.vocabulary import (
    HOME_CARE_CONTRACTS,
    SPECIALIST_CONTRACTS,
    CodeList,
)
from caremart.sinks import Table, Warehouse
from caremart.sources import Sources
from caremart.time_window import ALL_HISTORY, TimeWindow

CONSULTATION_FACT = Table("fact_consultation", dated_by="recorded_at")
HOME_CONSULTATIONS = Table("fact_home_consultation", dated_by="recorded_at")
HOME_NOTES = Table("fact_home_note", key=("event_id",), dated_by="recorded_at")

# Chart fields that hold the consultation analysis, by specialty group.
ANALYSIS_FIELDS = {
    "medical": (
        ChartFields("custom", [70, 53, 146, 110], [1]),
        ChartFields("custom", [293], [5]),
    ),
    "psychology": (ChartFields("custom", [147], [1]),),
}
# Regex for each group's lowercase specialty names. A dot matches a letter whose accent varies.
SPECIALTY_GROUP_PATTERNS = {
    "medical": (
        "medicina (general|interna|familiar)|(psiqu|ger|fis|ped)iatr.a|(neuro|neumo|cardio)log.a"
        "|ortopedia|nutrici.n|cuidados.*pal.ativos|trabajo.*social"
    ),
    "psychology": "psicolog.a",
}


def consultation_fact_load(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    window: TimeWindow = ALL_HISTORY,
    contracts: CodeList = SPECIALIST_CONTRACTS,
) -> DataFrame:
    """Load the specialist consultations, one row per event and distinct analysis.

    The analysis comes from the chart form, falling back to the event's concept and then to its
    social diagnosis.
    """
    sources = _filter_sources_to_window(Sources(spark, source_dir), window)
    events = _events_for_contracts(sources, contracts, window, "contract_code")
    patients = get_people_by_role(sources, "patient", "document_number")
    enriched = with_action_and_specialty(sources, of_real_patients(events))
    all_events = sources.table("care_events")
    consultations = join_evenly(
        enriched, patients, "patient_id", by="event_id", counted=all_events
    )
    analyses = _distinct_texts(sources, ANALYSIS_FIELDS["medical"], "analysis")
    rows = _with_analysis(
        consultations, analyses, ["event_id"], _fallback_analysis()
    ).select(
        "event_id",
        "encounter_id",
        "patient_id",
        "document_number",
        "recorded_at",
        "contract_code",
        "action",
        "specialty",
        "illness",
        "care_plan",
        "analysis",
    )
    return Warehouse(spark, warehouse_dir).replace_window(
        CONSULTATION_FACT, rows, window
    )


def home_consultations_extract(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    window: TimeWindow = ALL_HISTORY,
    contracts: CodeList = HOME_CARE_CONTRACTS,
) -> DataFrame:
    """Load the home-care medical and psychology consultations.

    ``block`` holds the specialty group, and an event may match both groups. Psychology
    consultations use a separate form and have no fallback analysis.
    """
    sources = _filter_sources_to_window(Sources(spark, source_dir), window)
    specialties = sources.codes("specialty", specialty="name")
    specialty_groups = stack(
        specialties.where(F.lower("specialty").rlike(pattern)).withColumn(
            "block", F.lit(group)
        )
        for group, pattern in SPECIALTY_GROUP_PATTERNS.items()
    )
    analyses = stack(
        _distinct_texts(sources, fields, "analysis").withColumn("block", F.lit(group))
        for group, fields in ANALYSIS_FIELDS.items()
    )
    consultation_types = _distinct_texts(
        sources, [CONSULTATION_TYPE], "consultation_type"
    )
    consultations = (
        _events_for_contracts(sources, contracts, window)
        .where(F.col("illness").isNotNull())
        .join(specialty_groups, "specialty_code")
    )
    fallback = F.when(F.col("block") == "medical", _fallback_analysis())
    rows = (
        _with_analysis(consultations, analyses, ["event_id", "block"], fallback)
        .join(consultation_types, "event_id", "left")
        .select(
            "block",
            "event_id",
            "patient_id",
            "recorded_at",
            "specialty",
            "illness",
            "care_plan",
            "analysis",
            "consultation_type",
        )
    )
    return Warehouse(spark, warehouse_dir).replace_window(
        HOME_CONSULTATIONS, rows, window
    )


def home_notes_extract(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    window: TimeWindow = ALL_HISTORY,
    contracts: CodeList = HOME_CARE_CONTRACTS,
) -> DataFrame:
    """Load the notes written under the home-care contracts, with their patient and author."""
    sources = _filter_sources_to_window(Sources(spark, source_dir), window)
    events = _events_for_contracts(
        sources, contracts, window, "contract_code", "started_at"
    )
    patients = get_people_by_role(sources, "patient", full_name().alias("patient_name"))
    authors = get_people_by_role(
        sources, "practitioner", full_name().alias("practitioner_name")
    )
    all_events = sources.table("care_events")
    rows = (
        with_action_and_specialty(sources, events)
        .where(F.col("note").isNotNull() & F.lower("action").contains("nota"))
        .transform(
            join_evenly, patients, "patient_id", by="event_id", counted=all_events
        )
        .transform(
            join_evenly, authors, "practitioner_id", by="event_id", counted=all_events
        )
        .join(sources.codes("contract", contract="name"), "contract_code")
        .select(
            "event_id",
            "started_at",
            "recorded_at",
            "patient_name",
            "practitioner_name",
            "specialty",
            "contract",
            F.col("action").alias("note_type"),
            "note",
        )
    )
    return Warehouse(spark, warehouse_dir).merge(HOME_NOTES, rows)


def _filter_sources_to_window(sources: Sources, window: TimeWindow) -> Sources:
    """Filter chart values and encounters to the window's events before deduplication and joins."""
    events = sources.within("care_events", "recorded_at", window)
    sources = sources.narrowed(window, events, "event_id", "chart_values")
    return sources.narrowed(window, events, "encounter_id", "encounters")


def _events_for_contracts(
    sources: Sources, contracts: CodeList, window: TimeWindow, *encounter_columns: str
) -> DataFrame:
    window_sources = sources.dated("care_events", "recorded_at", window)
    return get_encounter_events(
        window_sources,
        get_encounters_for_contracts(sources, contracts),
        *encounter_columns,
    )


def _distinct_texts(
    sources: Sources, fields: Sequence[ChartFields], alias: str
) -> DataFrame:
    values = chart_values(sources, *fields)
    return values.select("event_id", F.col("value_text").alias(alias)).distinct()


def _fallback_analysis() -> Column:
    return F.coalesce("concept", "social_diagnosis")


def _with_analysis(
    events: DataFrame, analyses: DataFrame, join_keys: list[str], fallback: Column
) -> DataFrame:
    """Return one row per event and distinct ``analysis``, using ``fallback`` if null or missing.

    The analyses are already distinct, so a duplicate can only occur when an event has both a null
    analysis and one equal to the fallback. Filtering out that case avoids deduplicating rows with
    large text columns.
    """
    analysis = F.col("analysis")
    null_analyses = analyses.where(analysis.isNull()).select(
        *join_keys, F.lit(True).alias("falls_back")
    )
    is_duplicate = F.col("falls_back") & (analysis == fallback)
    return (
        events.join(
            join_aggregate(analyses, null_analyses, join_keys), join_keys, "left"
        )
        .where(~is_duplicate.eqNullSafe(True))
        .withColumn("analysis", F.coalesce(analysis, fallback))
    )
