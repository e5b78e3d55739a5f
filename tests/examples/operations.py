from decimal import Decimal

from tests.examples import event, example
from tests.support import at, day, sheet, workbook

NIGHTLY_TABLES = dict(
    people=[dict(), dict()],
    encounters=[dict()],
    care_events=[event(encounter_id=9), event()],
    formulations=[dict()],
    dispensations=[dict(detail_id=5, event_id=2)] * 2,
)
EXPECTED_LOAD_COUNTS = [
    ("dim_person", 2, 0, 1, 2),
    ("fact_encounter", 1, 0, 1, 1),
    ("fact_event", 1, 1, 2, 2),
    ("fact_formulation", 0, 1, None, None),
    ("fact_dispensing", 1, 1, 5, 5),
]
LATE_EVENTS = [
    event(recorded_at, arrived_at=at(arrived_at))
    for recorded_at, arrived_at in [
        ("2023-12-16", "2023-12-31"),
        ("2023-12-16", "2024-01-01"),
        ("2023-12-17", "2024-01-20"),
        ("2024-03-16", "2024-04-01"),
        ("2024-03-17", "2024-03-17"),
    ]
]
OTHER_TABLES_TEXT_COLUMN_COUNT = 16

EXAMPLES = [
    *[
        example(
            job,
            "orphans and copies are skipped",
            "target stored_rows skipped_rows min_id max_id finished_in_run",
            [
                (*load_stats, run_no)
                for load_stats, run_no in zip(EXPECTED_LOAD_COUNTS, runs)
            ],
            **NIGHTLY_TABLES,
        )
        for job, runs in [
            ("nightly_warehouse_run", [1, 1, 1, 1, 1]),
            ("rehearse_resumed_night", [1, 1, 2, 2, 2]),
        ]
    ],
    example(
        "event_window_reload",
        "a plain call loses no event, however late",
        "event_id load_no",
        [(event_id, 0) for event_id in range(1, 6)],
        care_events=LATE_EVENTS,
    ),
    example(
        "rehearse_quarterly_reloads",
        "an event that is too late for every window over its date stays missing",
        "event_id load_no",
        [(1, 0), (3, 1), (5, 2)],
        care_events=LATE_EVENTS,
    ),
    example(
        "parameterized_sql_extract",
        "only practitioners with events under the contracts are extracted",
        "practitioner_id",
        [(9,)],
        encounters=[dict(contract_code=57), dict(contract_code=1)],
        care_events=[
            event("2024-02-01", practitioner_id=9),
            event("2024-02-01", practitioner_id=8, encounter_id=2),
        ],
    ),
    example(
        "workbook_table_load",
        "an upload is null in the columns it lacks",
        "upload_id a b",
        [(1, "1", None), (2, None, "2")],
        sheet_rows=sheet("arthritis", [["A"], ["1"]])
        + sheet("arthritis", [["B"], ["2"]], 2),
    ),
    example(
        "workbook_file_ingest",
        "empty sheets, rows and cells keep their places",
        "sheet_no sheet_name row_no cell_no cell_text",
        [
            (1, "Datos", 1, 1, "a\nb"),
            (1, "Datos", 1, 3, "False"),
            (1, "Datos", 1, 4, "45000.5"),
        ],
        workbook_files=[
            workbook(
                "any", Vacia=[], Datos=[[], [None, " a\nb ", "nan", False, 45000.5]]
            ),
            dict(folder="any", content=b""),
        ],
    ),
    example(
        "heading_normalization",
        "spellings of one heading are counted together",
        "snake_name camel_name sheets spellings first_position last_position",
        [("anio_mes", "anioMes", 2, 2, 0, 2)],
        sheet_rows=sheet("a", [["Año-Mes", "$", " AÑO / mes"]])
        + sheet("a", [["Año-Mes "]], 2),
    ),
    example(
        "cell_type_repair",
        "each form is read on its own",
        "*",
        [
            ("45000.0", 2, 45000.0, Decimal(450000), day("2023-03-15"), "45000"),
            ("$ 1.234,50", 1, None, Decimal("1234.50"), None, "$ 1.234,50"),
            ("31/2/2023", 1, None, None, None, "31/2/2023"),
        ],
        sheet_rows=sheet(
            "a", [["45000.0", " 45000.0", "NaT"], ["$ 1.234,50", "31/2/2023"]]
        ),
    ),
    example(
        "name_normalization",
        "composed and decomposed spellings agree",
        "upper_name ascii_name unaccented_name capitalised_name",
        [("JOSÉ MUÑOZ ÑU", "Jose Munioz Nu", "Jose Muñoz Ñu", "José muñoz ñu")] * 2,
        people=[
            dict(given_name_1="José ", family_name_1="Muñoz", family_name_2="Ñu"),
            dict(given_name_1="José", family_name_1="Muñoz Ñu"),
        ],
    ),
    example(
        "column_profile",
        "sentinels are counted apart from nulls",
        "row_count null_count sentinel_count distinct_count max_length top_value top_count",
        [(3, 1, 1, 2, 4, "nan", 1), (3, 3, 0, 0, None, None, 0)]
        + [(0, 0, 0, 0, None, None, 0)] * OTHER_TABLES_TEXT_COLUMN_COUNT,
        dispensations=[dict(note="ñame"), dict(note="nan"), dict()],
    ),
    example(
        "nightly_load_audit",
        "copies and orphans are rejected, and an orphan's date does not count",
        "feed rows_read rows_rejected data_date days_behind",
        [
            ("people", 2, 0, None, None),
            ("encounters", 1, 0, day("2023-05-01"), 9),
            ("care_events", 2, 1, day("2023-05-10"), 0),
            ("formulations", 1, 1, None, None),
            ("dispensations", 2, 1, day("2023-05-10"), 0),
        ],
        **NIGHTLY_TABLES | dict(encounters=[dict(started_at=at("2023-05-01"))]),
    ),
]
