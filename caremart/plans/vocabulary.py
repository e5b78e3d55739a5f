"""Health record system codes and labels shared across jobs."""

from __future__ import annotations

from collections.abc import Iterable

CodeList = str | int | Iterable[int]
NameList = str | Iterable[str]

TEST_PATIENT_ID = 14
COMPANY_DOCUMENT_TYPE = "NIT"
# Natural key that identifies a person outside the health record system.
DOCUMENT_KEY = ("document_type", "document_number")

# Appointment statuses.
ATTENDED = "Asistida"
MISSED = "No asistida"
CANCELLED = "Cancelada"

# Encounters.
HOME_CARE_CLASS = 1
HOME_CARE_OFFICES = (1, 17)
HOME_CARE_CONTRACTS = (57, 77, 91, 92, 101)
SPECIALIST_CONTRACTS = (8, 44, 45, 46, 47)
PHARMACY_CONTRACTS = (44, 45, 46, 47)

# Actions (chart entry types).
HOME_MEDICAL_VISIT = 83
CLINICAL_HISTORY_ACTIONS = (1004, 1013, 1023)
THERAPIES = ("physical", "speech", "occupational", "respiratory")

# Matches a procedure code at the start of a string: digits with an optional one-letter suffix.
LEADING_PROCEDURE_CODE_PATTERN = r"^[0-9]+[0-9A-Z_]"
SEXES = {"M": "MASCULINO", "F": "FEMENINO"}
NO_DATA = "NO DATA"


def parse_codes(codes: CodeList) -> list[int]:
    """Parse integers or a comma-separated string like '57, 77,92' into sorted, distinct codes."""
    if isinstance(codes, str | int):
        codes = [code for code in str(codes).split(",") if code.strip()]
    return sorted({int(code) for code in codes})


def parse_names(names: NameList) -> list[str]:
    """Parse a list or a comma-separated string like 'a, b' into distinct names, in input order."""
    if isinstance(names, str):
        names = [name.strip() for name in names.split(",") if name.strip()]
    return list(dict.fromkeys(names))
