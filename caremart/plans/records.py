"""Views of the medical record system shared by multiple jobs."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caremart.operators.ranking import latest_per_key
from caremart.plans.vocabulary import (
    COMPANY_DOCUMENT_TYPE,
    TEST_PATIENT_ID,
    CodeList,
    parse_codes,
)
from caremart.sources import Sources
from caremart.time_window import ALL_HISTORY, TimeWindow

GIVEN_NAMES = ("given_name_1", "given_name_2")
FAMILY_NAMES = ("family_name_1", "family_name_2")


@dataclass(frozen=True)
class ChartFields:
    """A selector for fields in one chart section; ``None`` matches any form or item."""

    section: str
    forms: Sequence[int] | None = None
    items: Sequence[int] | None = None

    def match(self) -> Column:
        """Build a predicate that matches chart values for these fields."""
        condition = F.col("section") == self.section
        if self.forms is not None:
            condition &= F.col("form_code").isin(list(self.forms))
        if self.items is not None:
            condition &= F.col("item_code").isin(list(self.items))
        return condition

    def covers(self, section: str | None, form: int | None, item: int | None) -> bool:
        """Return whether this selector includes the given field."""
        filters = ((self.forms, form), (self.items, item))
        return section == self.section and all(
            allowed is None or code in allowed for allowed, code in filters
        )


BARTHEL_FORM = ChartFields("scale", [11])
BARTHEL_QUESTIONS = ChartFields("scale", [11], range(1, 11))
CONSULTATION_TYPE = ChartFields("custom", [52, 54], [1])


def matches_any_field(fields: Sequence[ChartFields]) -> Column:
    """Build a predicate that matches chart values for any of the given field selectors."""
    condition = F.lit(False)
    for selector in fields:
        condition |= selector.match()
    return condition


def chart_values(sources: Sources, *fields: ChartFields) -> DataFrame:
    """Return chart values for the given fields; the filter is pushed down to the Parquet scan."""
    return sources.table("chart_values").where(matches_any_field(fields))


def full_name() -> Column:
    """Concatenate a person's non-null names with spaces, given names first."""
    return F.concat_ws(" ", *GIVEN_NAMES, *FAMILY_NAMES)


def get_natural_persons(sources: Sources) -> DataFrame:
    """Return the people table, excluding companies."""
    return sources.table("people").where(
        F.col("document_type") != COMPANY_DOCUMENT_TYPE
    )


def get_people_by_role(
    sources: Sources, role: str, *columns: Column | str
) -> DataFrame:
    """Return people with ``<role>_id`` as the join key, for use as patients or practitioners."""
    return sources.table("people").select(
        F.col("user_id").alias(f"{role}_id"), *columns
    )


def is_main_specialty(specialty: Column) -> Column:
    """Return whether an element of a person's specialties is both active and principal."""
    return specialty["is_active"] & specialty["is_principal"]


def get_main_specialties(sources: Sources) -> DataFrame:
    """Return each user_id's first known main specialty by name descending, then code ascending."""
    codes = F.explode(F.filter("specialties", is_main_specialty)["specialty_code"])
    user_codes = sources.table("people").select(
        "user_id", codes.alias("specialty_code")
    )
    specialties = user_codes.join(
        sources.codes("specialty", specialty="name"), "specialty_code"
    )
    return latest_per_key(
        specialties, ["user_id"], "specialty", -F.col("specialty_code")
    )


def get_encounters_in_window(
    sources: Sources, window: TimeWindow = ALL_HISTORY
) -> DataFrame:
    """Return encounters that started within the window."""
    return sources.within("encounters", "started_at", window)


def get_encounters_for_contracts(sources: Sources, contracts: CodeList) -> DataFrame:
    """Return encounters under any of the given contracts."""
    return sources.table("encounters").where(
        F.col("contract_code").isin(parse_codes(contracts))
    )


def get_encounter_events(
    sources: Sources, encounters: DataFrame, *encounter_columns: str
) -> DataFrame:
    """Return events for the given encounters, taking ``encounter_columns`` from the encounter."""
    events = sources.table("care_events").drop(*encounter_columns)
    return events.join(
        encounters.select("encounter_id", *encounter_columns), "encounter_id"
    )


def restrict_to_encounters(
    sources: Sources, window: TimeWindow, encounters: DataFrame
) -> Sources:
    """Return sources with events and chart values filtered to the window's encounters."""
    sources = sources.narrowed(window, encounters, "encounter_id", "care_events")
    return sources.narrowed(
        window, sources.table("care_events"), "event_id", "chart_values"
    )


def of_real_patients(events: DataFrame) -> DataFrame:
    """Filter out events for the test patient."""
    return events.where(F.col("patient_id") != TEST_PATIENT_ID)


def first_principal_diagnosis() -> Column:
    """Return an event's first non-null principal diagnosis code."""
    principal_diagnoses = F.filter(
        "diagnoses", lambda diagnosis: diagnosis["is_principal"]
    )
    return F.get(F.array_compact(principal_diagnoses["diagnosis_code"]), 0)


def with_action_and_specialty(sources: Sources, events: DataFrame) -> DataFrame:
    """Add action and specialty names, dropping events where either code is unmatched."""
    with_action = events.join(sources.codes("action", action="name"), "action_code")
    return with_action.join(
        sources.codes("specialty", specialty="name"), "specialty_code"
    )


def explode_diagnoses(events: DataFrame) -> DataFrame:
    """Return one row per event and diagnosis, with its diagnosis_code and is_principal."""
    exploded = events.select("*", F.inline("diagnoses")).drop("diagnoses")
    return exploded.where(F.col("diagnosis_code").isNotNull())
