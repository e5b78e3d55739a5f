from tests.examples import MAIN_SPECIALTY, NOW, code, event, example
from tests.support import at, day, workbook


def make_appointment(assigned, **overrides):
    return (
        dict(
            contract_code=1, product_codes=[9, 1], assigned_at=assigned and at(assigned)
        )
        | overrides
    )


APPOINTMENT_TABLES = dict(
    people=[
        dict(given_name_1="Ana", family_name_1=" Paz", specialties=MAIN_SPECIALTY)
        | dict(birth_date=day("2000-05-11"))
    ],
    agenda_slots=[
        dict(appointment_id=1, exam_codes=[1, 1, 9]),
        dict(appointment_id=1),
        dict(),
    ],
    care_events=[event("2023-05-10 09:30")],
    appointments=[
        make_appointment("2023-05-07 09:01", event_id=1, desired_at=at("2023-05-07")),
        make_appointment("2023-05-04 09:00", status="Cancelada"),
        make_appointment("2023-05-10 09:01"),
        make_appointment("2023-05-09", product_codes=[2, 2]),
        make_appointment(None, product_codes=None),
        make_appointment(None, slot_id=9, contract_code=9),
    ],
    code_lists=[
        code("office", 1, "Sede Norte "),
        code("exam", 1, "Control"),
        code("specialty", 1, "Nutrición"),
        code("contract", 1, "Evento", category="Alfa eps "),
        code("product", 1, "Consulta", legal_code=" 890201a-1"),
        code("product", 2, "Terapia", legal_code="870111"),
    ],
)
GOALS = [
    workbook(
        "waiting_goals",
        Hoja=[
            ["Cliente", "CUPS", "Meta"],
            ["Alfa EPS", "890201a", 9],
            ["Beta", 890201, 3],
        ],
    ),
    workbook(
        "waiting_goals",
        Hoja=[
            ["Meta", "CUPS", "Cliente"],
            [4, "890201A", " alfa eps"],
            [1, "890201A", "ALFA EPS"],
            ["pronto", "890201.0", "beta"],
        ],
    ),
]
USER_REQUEST_LOG = [dict(logged_at=NOW, cause="Por Solicitud del Usuario")]
APPOINTMENT_HISTORY = [
    dict(appointment_at=at("2024-02-01")),
    dict(appointment_at=at("2023-01-01")),
    dict(appointment_at=at("2023-06-20"), status="Cancelada", journal=USER_REQUEST_LOG),
]

EXAMPLES = [
    example(
        "appointment_fact_load",
        "waits are whole elapsed days, rounded down",
        "appointment_id professional office attended_at wait_days desired_wait_days procedure_code",
        [
            (appointment_id, "PAZ ANA", "SEDE NORTE", *values)
            for appointment_id, *values in [
                (1, at("2023-05-10 09:30"), 2, -1, "890201A"),
                (2, None, 6, 6, "890201A"),
                (3, None, -1, -1, "890201A"),
                (4, None, 1, 1, "870111"),
                (5, None, None, None, None),
            ]
        ],
        **APPOINTMENT_TABLES,
    ),
    example(
        "appointment_product_dim",
        "an unknown product keeps its code, and none gives 0",
        "appointment_id product_code product",
        [
            (appt_id, *product)
            for appt_id in (1, 2, 3)
            for product in [(9, None), (1, "Consulta")]
        ]
        + [(4, 2, "Terapia"), (5, 0, None)],
        **APPOINTMENT_TABLES,
    ),
    example(
        "attendance_report_export",
        "minutes follow the slots held, and outer spaces survive the files",
        "appointment_id office document_number age minutes procedure_codes",
        [
            (appointment_id, "Sede Norte ", "", 22, minutes, procedure_codes)
            for appointment_id, minutes, procedure_codes in [
                (1, 40, " 890201a-1"),
                (2, 0, " 890201a-1"),
                (3, 0, " 890201a-1"),
                (4, 0, "870111,870111"),
                (5, 0, None),
            ]
        ],
        **APPOINTMENT_TABLES,
    ),
    example(
        "slot_detail_load",
        "a free slot has one product row, and repeated exams repeat",
        "detail slot_id appointment_id contract_code code",
        [
            ("product", slot_id, 1, 1, product)
            for slot_id in (1, 2)
            for product in (9, 1)
        ]
        + [("product", 3, 0, 0, 0), *[("exam", 1, 1, 1, exam) for exam in (1, 1, 9)]],
        **APPOINTMENT_TABLES,
    ),
    example(
        "schedule_exam_dim",
        "known exams are listed once",
        "*",
        [(1, 1, "Control")],
        **APPOINTMENT_TABLES,
    ),
    example(
        "waiting_goal_load",
        "a number and its text are one code, and junk replaces an older goal",
        "file_id row_no client procedure_code goal_days",
        [(2, 1, "ALFA EPS", "890201A", 4.0), (2, 3, "BETA", "890201", None)],
        workbook_files=GOALS,
    ),
    example(
        "waiting_goal_compliance",
        "a mean equal to the goal meets it, and a procedure without one stays",
        "client procedure_code appointments mean_wait_days max_wait_days goal_days within_goal met",
        [
            ("ALFA EPS", "890201A", 2, 4.0, 6, 4.0, 1, True),
            ("ALFA EPS", "870111", 1, 1.0, 1, None, None, None),
        ],
        workbook_files=GOALS,
        **APPOINTMENT_TABLES,
    ),
    example(
        "longest_waits_top",
        "all ties at the boundary stay",
        "wait_days wait_rank",
        [(9, 1)] * 99 + [(8, 100)] * 3,
        appointments=[
            dict(assigned_at=at(f"2023-05-0{assigned} 23:00"))
            for assigned in [1] * 99 + [2, 2, 2, 3]
        ],
    ),
    example(
        "activity_control_fact",
        "paperwork gives way to the exam, and a visit without an event was missed",
        "appointment_id status activity",
        [
            (1, "Asistida", "medicina general"),
            (2, "Asistida", "neurologia"),
            (3, "No asistida", "neurologia"),
        ],
        appointments=[
            dict(event_id=1),
            dict(event_id=2),
            dict(event_id=9),
            dict(exam_code=9),
        ],
        care_events=[event(), event(action_code=2)],
        code_lists=[
            code("exam", 1, "Programa de Neurología Adulto vascular."),
            code("action", 1, "Crónicos especializada"),
            code("action", 2, "Nota de turno"),
        ],
    ),
    *[
        example(
            job,
            "totals count only the earlier appointments",
            "appointment_id status visit_no cum_attended cum_cancelled",
            [
                (2, "Asistida", 1, 1, 0),
                (3, "Cancelada por usuario", 2, 2, 0),
                (1, "Asistida", 3, 2, 1),
            ],
            appointments=APPOINTMENT_HISTORY,
        )
        for job in ("no_show_history", "no_show_history_incremental")
    ],
    example(
        "rehearse_attendance_backfill",
        "a row in the overlap belongs to the later run",
        "appointment_id visit_no cum_cancelled run_no",
        [(2, 1, 0, 1), (3, 2, 0, 2), (1, 3, 1, 3)],
        appointments=APPOINTMENT_HISTORY,
    ),
    example(
        "stream_no_show_state",
        "the latest appointment is not the one booked last",
        "appointments attended cancelled attended_rate last_status",
        [(2, 1, 1, 0.5, "Cancelada")],
        appointments=[
            dict(
                status="Cancelada",
                appointment_at=at("2023-09-01"),
                assigned_at=at("2023-01-01"),
            ),
            dict(assigned_at=at("2023-02-01")),
        ],
    ),
]
