from decimal import Decimal

from tests.examples import MAIN_SPECIALTY, code, event, example
from tests.support import at, sheet


def version(first, last, form, amount, **fields):
    validity_period = dict(valid_from=at(first), valid_to=last and at(last))
    return dict(validity_period, calc_form=form, amount=Decimal(amount), **fields)


BOOKING_HEADERS = ["ID", "FechaInicioCita", "Profesional", "Servicio", "CUPS"]
PRIMARY_CARE_TABLES = dict(
    people=[
        dict(given_name_1="Ana", family_name_1="Paz", document_number="55"),
        dict(
            given_name_1="Luis",
            given_name_2="José",
            family_name_1="Mora",
            document_number="66",
        )
        | dict(specialties=MAIN_SPECIALTY),
    ],
    sheet_rows=[
        *sheet(
            "bookings",
            [
                BOOKING_HEADERS,
                ["1", "2023-07-01", "ana  PAZ", "Ecocardiograma: 2D"],
                ["2", "2023-08-02", "Ana Paz", "Terapeuta ocupacional"],
                ["3", "2023-08-02", "Luis Mora", "Optómetra", "890228 x"],
                ["4", "2023-08-02", "Nadie", "Otra cosa"],
                ["5", "2023-06-30", "Ana Paz"],
            ],
            file="Vallesol_1.xlsx",
        ),
        *sheet(
            "contractors",
            [
                ["ID", "Inicio contrato", "Unidad de negocio", "Valor contrato"],
                ["55", "2022-01-01", "Primaria", "6.000"],
                ["55", "2023-01-01", "Primaria", "120 / hora"],
                ["66", None, "U. Domiciliaria", "$ 45.000"],
            ],
            upload_id=2,
        ),
        *sheet(
            "payroll",
            [
                ["Cédula", "Fecha ingreso", "Fecha retiro"],
                ["55", "2023-01-01", "2023-07-01"],
            ],
            upload_id=3,
        ),
    ],
    code_lists=[
        code("office", 3, "Sede VALLESOL"),
        code("contract", 53, "Primaria Vallesol"),
        code(
            "product",
            8,
            "CONSULTA EN CARDIOLOGÍA",
            legal_code="890228",
            category="service",
        ),
        code("product", 7, "Electrodo", legal_code="890228", category="supply"),
        code(
            "product", 9, "TERAPIA OCUPACIONAL", legal_code="870113", category="service"
        ),
    ],
)

EXAMPLES = [
    example(
        "specialist_slot_fees",
        "both bounds count, an open end never does, and a tie goes to the greater id",
        "slot_id role fee_id pay_type amount",
        [
            (1, "Principal", 1, "Minutos", Decimal(10)),
            (2, "Principal", 3, "-1", Decimal(30)),
            (3, "Principal", None, None, None),
            (4, "Principal", 5, "Porcentaje", Decimal(50)),
            (4, "Especialista Asistente", 5, "Porcentaje", Decimal(50)),
        ],
        agenda_slots=[
            dict(schedule_begin=at("2023-01-01")),
            dict(schedule_begin=at("2023-02-28")),
            dict(schedule_begin=at("2023-02-28 00:00:01")),
            dict(schedule_begin=at("2023-01-15"), assistant_id=1),
        ],
        fee_versions=[
            version("2023-01-01", "2023-01-31", "T", 10),
            version("2023-02-01", "2023-02-28", "V", 20),
            version("2023-02-01", "2023-02-28", "X", 30, is_active=False),
            version("2023-01-01", None, "V", 40),
            version("2023-01-10", "2023-01-20", "P", 50, recorded_at=at("2024-01-01")),
            version("2023-01-10", "2023-01-20", "V", 60),
        ],
    ),
    example(
        "home_visit_fees",
        "only active versions pay, and only one contract's therapies are copied",
        "event_id office_code contract_code fee_id pay_type copied",
        [
            (1, 0, 57, 1, "Valor", True),
            (2, 0, 57, None, None, False),
            (3, 0, 0, None, None, False),
        ],
        encounters=[dict(contract_code=57), dict()],
        care_events=[
            event(location_code=5, practitioner_id=1, action_code=127),
            event(location_code=81, action_code=255),
            event(
                "2023-05-10 09:01", location_code=77, practitioner_id=1, encounter_id=2
            ),
            event(location_code=6),
            event(location_code=5, encounter_id=9),
        ],
        fee_versions=[
            version("2023-01-01", "2023-05-10 09:00", "V", 10),
            version("2023-01-01", "2023-12-31", "T", 20, is_active=False),
        ],
        code_lists=[
            code("action", 127, category="physical"),
            code("action", 255, category="speech"),
        ],
    ),
    example(
        "primary_care_fee_statement",
        "the latest rate applies, and the last day on payroll counts",
        "row_no professional_id pay_type rate on_payroll",
        [
            (1, 1, "Minutos", 2000.0, "SI"),
            (2, 1, "Minutos", 2000.0, "NO"),
            (3, None, None, None, None),
            (4, None, None, None, None),
        ],
        **PRIMARY_CARE_TABLES,
    ),
    example(
        "billable_fee_statement",
        "shortened names are paid, and services are billed as the catalogue names them",
        "row_no professional_document rate on_payroll procedure_code product office contract",
        [
            (*visit, "Sede VALLESOL", "Primaria Vallesol")
            for visit in [
                (1, "55", 2000.0, "SI", "890228", "Electrodo"),
                (2, "55", 2000.0, "NO", "870113", "TERAPIA OCUPACIONAL"),
                (3, "66", 45000.0, None, "890228", "Electrodo"),
                (4, None, None, None, None, None),
            ]
        ],
        **PRIMARY_CARE_TABLES,
    ),
]
