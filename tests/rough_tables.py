"""Fuzzed copies of the sample tables with deliberately corrupted values. All data is synthetic."""

import random
from datetime import datetime, timedelta

import pyarrow.parquet as pq

from caremart.sources.tables import SCHEMAS

DIRTY_TEXTS = [
    "",
    " ",
    "None",
    " x\t",
    'a,"b"\r\nc',
    "\\N",
    "'",
    "0",
    "99999999999",
    " 02 ",
    "a - b-c",
]
DIRTY_NOTES = [
    "O2 a 2 L\r16 horas",
    "ox\n12h en la NOCHE con BALA y cpap",
    '2 "litros"\n durante 8 horas',
    "asma no controlada, ASMA\nbien controlada",
    "Gold de grado 3B; mMRC grado 2-3/4",
    "resuspension de oxigeno",
]
DIRTY_NUMBERS = [float("nan"), float("inf"), -2.5, 2.5, -0.4, 3e9, 2147483647.9, 1759.0]
DIRTY_CELLS = [
    *[
        None,
        "",
        " \t",
        "NaT",
        "-",
        "x",
        "-0.5",
        "300.00",
        "9999.5",
        "0.1",
        "1234567890123456",
    ],
    *[
        "45000.75",
        "31/2/2023",
        "29/2/2024",
        "2023-13-01",
        "0000-01-01",
        "2023-08-01 10:00:00",
    ],
    *[
        "$ 1.234,5",
        "499,99 / hora",
        ">= 90%",
        "== 0.90",
        "90%",
        "8 MESES",
        "12.0.0",
        "a-b - c",
    ],
    *[
        "A Z",
        "AR O N",
        "A E I O",
        "5 DE MAYO 2023",
        "OTROS",
        "si",
        " terapia : x",
        ":",
        "%_",
    ],
]
HOT_KEYS = {"patient_id": 7, "practitioner_id": 9, "professional_id": 9}
PRESERVED_COLUMNS = {
    "kind",
    "code",
    "section",
    "folder",
    "file_name",
    "landed_at",
    "sheet_name",
    "content",
}


def make_fuzzed_tables(source_dir, seed):
    """Return rows by table, with about 10% of values fuzzed and a third of rows on one hot key."""
    rng = random.Random(seed)
    tables = {
        name: pq.read_table(f"{source_dir}/{name}.parquet").to_pylist()
        for name in SCHEMAS
    }
    for rows in tables.values():
        for row in rows:
            row.update(
                {
                    column: _fuzz_value(column, value, rng)
                    for column, value in row.items()
                }
            )
    places = [entry for entry in tables["code_lists"] if entry["kind"] == "place"]
    for place in [places[0], *rng.sample(places, 20)]:
        place["parent_code"] = rng.choice([place, *rng.sample(places, 5)])["code"]
    unique_rows = {row["detail_id"]: row for row in tables["dispensations"]}.values()
    tables["dispensations"] = [
        row for row in unique_rows for _ in range(rng.choice([1, 1, 2, 3]))
    ]
    return tables


def _fuzz_value(column, value, rng):
    if column in HOT_KEYS:
        return HOT_KEYS[column] if rng.random() < 1 / 3 else value
    if column == "cells":
        return value and [
            rng.choice(DIRTY_CELLS) if rng.random() < 0.06 else c for c in value
        ]
    if column in PRESERVED_COLUMNS or rng.random() > 0.1:
        return value
    if column in ("illness", "care_plan", "concept", "annotations"):
        return rng.choice(DIRTY_NOTES + DIRTY_TEXTS)
    if isinstance(value, str):
        return rng.choice(DIRTY_TEXTS + [f" {value} ", value.lower()])
    if isinstance(value, float):
        return rng.choice(DIRTY_NUMBERS)
    if isinstance(value, datetime):
        month_start = value.replace(day=1, hour=0, minute=0, second=0)
        one_microsecond = timedelta(microseconds=1)
        return rng.choice(
            [month_start, month_start - one_microsecond, value + one_microsecond]
        )
    if isinstance(value, list):
        structs_with_nulls = [
            dict(item, **{rng.choice(list(item)): None})
            for item in _filter_structs(value)
        ]
        return rng.choice([None, [None, *value], value * 2, structs_with_nulls + value])
    return value


def _filter_structs(items):
    return [item for item in items if isinstance(item, dict)]
