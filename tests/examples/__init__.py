"""Sample inputs and manually calculated expected results for every job. All data is synthetic."""

from typing import NamedTuple

from tests.support import at

NOW = at("2023-05-10 09:00")


class Example(NamedTuple):
    """A test case for a job: source tables and the expected rows for the selected ``columns``."""

    job: str
    about: str
    tables: dict
    columns: list[str]
    rows: list[tuple]


def example(job, description, columns, rows, **tables):
    return Example(job, description, tables, columns.split(), rows)


def code(kind, number, name="entry", **fields):
    """Build a code list row."""
    return dict(kind=kind, code=number, name=name, **fields)


def event(moment=None, **overrides):
    """Build a care event row whose encounter, action and specialty default to 1."""
    recorded_at = at(moment) if moment else NOW
    return dict(encounter_id=1, specialty_code=1, recorded_at=recorded_at) | overrides


def value(section, form, item, content=None, **fields):
    """Build a chart value row, storing ``content`` in the text or numeric column by type."""
    value_field = {
        "value_text" if isinstance(content, str) else "value_number": content
    }
    return dict(
        section=section, form_code=form, item_code=item, **value_field, **fields
    )


def diagnoses(*codes, principal=()):
    """Build the diagnoses array for a care event."""
    return [
        dict(diagnosis_code=dx_code, is_principal=dx_code in principal)
        for dx_code in codes
    ]


def landed(folder, text, file_name="file", encoding="utf-8"):
    """Build a landed file row with ``text`` encoded as its binary content."""
    return dict(folder=folder, file_name=file_name, content=text.encode(encoding))


BASE_CODES = [code("action", 1, "Acto"), code("specialty", 1, "Medicina General")]
MAIN_SPECIALTY = [dict(specialty_code=1, is_principal=True, is_active=True)]
