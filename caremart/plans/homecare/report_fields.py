"""Map chart fields to report columns, each with a source, a parser and a default value."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caremart.functions.cells import as_date, cell_text
from caremart.functions.numbers import truncated, truncated_int
from caremart.functions.rules import fill_null
from caremart.operators.frames import collect_column_definitions, literal_table, stack
from caremart.operators.hot_keys import join_evenly
from caremart.operators.ranking import latest_per_key
from caremart.plans.records import ChartFields, matches_any_field
from caremart.sources import Sources
from caremart.storage import materialize

# Builds a column from the latest value of each of a field's items.
ValueParser = Callable[[Sequence[Column]], Column]

_OWNER_KEY = ("per_admission", "owner_id")


def text_reading(values: Sequence[Column]) -> Column:
    """Return the text value of a single-item field."""
    (value,) = values
    return value["value_text"]


def number_reading(values: Sequence[Column]) -> Column:
    """Return the numeric value of a single-item field."""
    (value,) = values
    return value["value_number"]


def text_or_number_reading(values: Sequence[Column]) -> Column:
    """Return the text value of a single-item field, falling back to its number as a string."""
    return F.coalesce(text_reading(values), number_reading(values).cast("string"))


def integer_reading(values: Sequence[Column]) -> Column:
    """Return the numeric value of a single-item field, truncated to an integer."""
    return truncated_int(number_reading(values))


def date_reading(values: Sequence[Column]) -> Column:
    """Parse the text value of a single-item field using the rules for date cells."""
    return as_date(cell_text(text_reading(values)))


def formatted_date_parser(pattern: str) -> ValueParser:
    """Return a parser that formats ``date_reading`` with a pattern such as 'dd/MM/yyyy'."""
    return lambda values: F.date_format(date_reading(values), pattern)


def scale_total(values: Sequence[Column]) -> Column:
    """Sum the truncated item scores, returning null if any score is missing."""
    return sum(truncated(value["value_number"]) for value in values)


@dataclass(frozen=True)
class ReportField:
    """Definition of a report column.

    Attributes:
        name: The output column name.
        source: The chart fields to read; items must be listed explicitly.
        reading: The parser that builds the column from the latest value of each item.
        default: The value that replaces nulls.
        actions: If set, only use values from events with these action codes.
        per_admission: Use the value last entered during the admission instead of the patient's
            latest value across all history.
    """

    name: str
    source: ChartFields
    reading: ValueParser = text_reading
    default: object = None
    actions: Sequence[int] = ()
    per_admission: bool = False


class ListedField(NamedTuple):
    """A report field configured in the code lists, with its analyst-defined column header."""

    heading: str
    field: ReportField


@dataclass(frozen=True)
class FieldStyles:
    """Parser and default value rules for configured fields. The first matching rule applies."""

    readings: Sequence[tuple[ChartFields, ValueParser]] = ()
    defaults: Sequence[tuple[ChartFields, object]] = ()
    other_reading: ValueParser = text_reading

    def listed_fields(self, sources: Sources) -> list[ListedField]:
        """Return report fields ordered by code. Incomplete entries always yield their default."""
        entries = sources.codes(
            "report_field", "name", "category", "form_code", "item_code"
        )
        fields = []
        for code, header, *location in collect_column_definitions(entries):
            section, form, item = location
            parser = _match_first_rule(self.readings, location, self.other_reading)
            default = _match_first_rule(self.defaults, location, None)
            source = ChartFields(section, [form], [item])
            field = ReportField(f"field_{code}", source, parser, default)
            fields.append(ListedField(header, field))
        return fields


def with_report_fields(
    sources: Sources, admissions: DataFrame, fields: Sequence[ReportField]
) -> DataFrame:
    """Add one column per field to ``admissions``, which must have encounter_id and patient_id."""
    if not fields:
        return admissions
    latest = materialize(latest_values(sources, admissions, fields))
    report = admissions

    def build_column(field: ReportField) -> Column:
        map_keys = [F.lit(_slot(field, item)) for item in field.source.items]
        return field.reading(
            [F.try_element_at("latest", key) for key in map_keys]
        ).alias(field.name)

    for per_admission, join_key in _owners(fields).items():
        field_cols = [
            build_column(field)
            for field in fields
            if field.per_admission == per_admission
        ]
        latest_at_grain = latest.where(F.col("per_admission") == per_admission)
        field_values = latest_at_grain.select(
            F.col("owner_id").alias(join_key), *field_cols
        )
        report = join_evenly(
            report, field_values, join_key, "encounter_id", "left", counted=admissions
        )
    cols_with_defaults = [
        fill_null(field.name, field.default).alias(field.name) for field in fields
    ]
    return report.select(*admissions.columns, *cols_with_defaults)


def latest_values(
    sources: Sources, admissions: DataFrame, fields: Sequence[ReportField]
) -> DataFrame:
    """Return a ``latest`` map of each item's most recent value per patient or admission.

    The field definitions form a lookup table that is joined to a single scan of the chart, so the
    number of scans and shuffles does not grow with the number of fields.
    """
    report_keys = stack(
        admissions.select(F.lit(per_admission), id_col).toDF(*_OWNER_KEY)
        for per_admission, id_col in _owners(fields).items()
    )
    chart_keys = (
        sources.table("chart_values")
        .select(F.lit(False), "patient_id")
        .toDF(*_OWNER_KEY)
    )
    values = _configured_values(sources, fields)
    report_values = join_evenly(
        values, report_keys.distinct(), _OWNER_KEY, "recency", "left_semi", chart_keys
    )
    return (
        latest_per_key(report_values, [*_OWNER_KEY, "slot"], "recency")
        .groupBy(*_OWNER_KEY)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("slot", "value"))).alias(
                "latest"
            )
        )
    )


def _configured_values(sources: Sources, fields: Sequence[ReportField]) -> DataFrame:
    """Return the chart values matching each ``slot``, with their owner key and ``recency``."""
    field_lookup = literal_table(
        sources.spark,
        [
            (_slot(field, item), field.source.section, item, field.source.forms)
            + (field.actions or None, field.per_admission)
            for field in fields
            for item in field.source.items
        ],
        "slot string, section string, item_code bigint, forms array<bigint>, "
        "actions array<bigint>, per_admission boolean",
    )
    values = (
        sources.table("chart_values")
        .where(
            matches_any_field(_build_scan_filters([field.source for field in fields]))
        )
        .join(field_lookup, ["section", "item_code"])
        .where(F.isnull("forms") | F.array_contains("forms", F.col("form_code")))
    )
    per_admission = F.col("per_admission")
    owner_id = F.col("patient_id")
    if any(field.actions or field.per_admission for field in fields):
        events = sources.table("care_events").select(
            "event_id", "encounter_id", "action_code"
        )
        if all(field.actions for field in fields if field.per_admission):
            actions = sorted({action for field in fields for action in field.actions})
            events = events.where(F.col("action_code").isin(actions))
        values = values.join(events, "event_id", "left").where(
            F.isnull("actions") | F.array_contains("actions", F.col("action_code"))
        )
        owner_id = F.when(per_admission, F.col("encounter_id")).otherwise(owner_id)
    recency = F.struct(
        F.when(per_admission, F.col("event_id")),
        F.when(~per_admission, F.col("recorded_at")),
        "value_id",
    )
    value = F.struct("value_text", "value_number")
    keyed_values = values.withColumns(
        {"owner_id": owner_id, "recency": recency, "value": value}
    )
    return keyed_values.select(*_OWNER_KEY, "slot", "recency", "value")


def _build_scan_filters(selectors: Sequence[ChartFields]) -> list[ChartFields]:
    """Merge the requested forms and items per section to keep the scan predicate small."""

    def merge_codes(code_lists: Sequence[Sequence[int] | None]) -> list[int] | None:
        return None if None in code_lists else sorted(set().union(*code_lists) - {None})

    by_section = {selector.section: [] for selector in selectors}
    for selector in selectors:
        by_section[selector.section].append(selector)
    return [
        ChartFields(
            section,
            merge_codes([s.forms for s in group]),
            merge_codes([s.items for s in group]),
        )
        for section, group in by_section.items()
    ]


def _owners(fields: Sequence[ReportField]) -> dict[bool, str]:
    """Map each ``per_admission`` value used by the fields to its join key."""
    flags = sorted({field.per_admission for field in fields})
    return {
        per_admission: "encounter_id" if per_admission else "patient_id"
        for per_admission in flags
    }


def _match_first_rule(
    rules: Sequence[tuple[ChartFields, object]], location: Sequence, default
):
    return next((value for fields, value in rules if fields.covers(*location)), default)


def _slot(field: ReportField, item: int) -> str:
    return f"{field.name}/{item}"
