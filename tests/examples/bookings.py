from tests.examples import MAIN_SPECIALTY, code, example
from tests.support import day, sheet


def professional(given, second, family):
    name_fields = dict(given_name_1=given, given_name_2=second, family_name_1=family)
    return dict(name_fields, specialties=MAIN_SPECIALTY)


def service(number, name, legal_code):
    return code("product", number, name, legal_code=legal_code, category="service")


NEUROLOGY_SERVICES = [
    service(1, "CONSULTA PRIMERA VEZ EN NEUROLOGÍA", "890274"),
    service(2, "CONSULTA CONTROL EN NEUROLOGÍA", "890374"),
]

EXAMPLES = [
    example(
        "booking_sheets_load",
        "typed variants are harmonised, and the first copy of a booking prevails",
        "booking_id service desired_on document_type document_number status procedure_code",
        [
            ("1", "VEJEZ", day("2023-05-05"), "CC", "1234", "ASISTIO", "890201A"),
            ("2", "", None, "PA", "X-1", "NO DATA", None),
        ],
        sheet_rows=sheet(
            "bookings",
            [
                [
                    "ID",
                    "Servicio",
                    "Fecha deseada",
                    "TipoIdentificacion",
                    "NumeroIdentificacion",
                ]
                + ["Estado cita", "CUPS"],
                [
                    "1.0",
                    "Ruta vejez: x",
                    "5 de mayo de 2023",
                    "Cédula",
                    "N 1.234",
                    "Asistió",
                    "890201a",
                ],
                ["1", "Otra"],
                ["2", None, "pronto", "P.A.", "x-1", None, "x1"],
            ],
        ),
    ),
    example(
        "regional_bookings_load",
        "M is a woman here, and waits may be negative",
        "row_no sex procedure_code status wait_days desired_wait_days",
        [
            (1, "FEMENINO", "890274", "ASISTIDAS", 9, -1),
            (2, "m", "NO DATA", "Otro", None, None),
        ],
        sheet_rows=sheet(
            "regional",
            [
                [
                    "Sexo",
                    "Prestación",
                    "Episodio",
                    "Fecha de entrada",
                    "Fecha citación",
                    "Fecha deseada",
                ],
                [
                    "M",
                    "ce-890274",
                    "ASISTIDOS",
                    "2023-01-01",
                    "10/1/2023",
                    "2022-12-31",
                ],
                ["m", "890274 (x)", "Otro"],
            ],
        ),
    ),
    example(
        "visit_sheets_load",
        "labels are harmonised, and a visit without a document goes",
        "service requested_on document_type document_number status",
        [
            ("TERAPIA FÍSICA 1RA VEZ", day("2023-02-01"), "Cd", "5", "ASISTIDO"),
            ("TERAPIA DE LENGUAJE", None, "CC", "6", "CANCELADO"),
        ],
        sheet_rows=sheet(
            "visits",
            [
                ["headings"],
                [
                    "S",
                    "Consulta preferente fisioterapia",
                    None,
                    "1/2/2023",
                    "P",
                    "Primera vez",
                ]
                + ["Cédula", "5.0"],
                [
                    "S",
                    "Fonoaudiologia",
                    None,
                    None,
                    "P",
                    "Primera vez",
                    None,
                    "6",
                    "Cancelada",
                ],
                ["S", "Otra", None, None, "P"],
            ],
        ),
    ),
    example(
        "professional_name_match",
        "an exact name beats words, and accents matter",
        "typed_name bookings method professional_id candidates",
        [
            ("ANA PAZ", 2, "exact", 2, 1),
            ("AN PA", 1, "words", 1, 2),
            ("ANA MARIA", 1, None, None, 0),
            ("ANA", 1, None, None, 0),
        ],
        people=[
            professional("Ana", "María", "Paz"),
            professional("Ana", None, "Paz"),
            dict(given_name_1="Ana"),
        ],
        sheet_rows=sheet(
            "bookings",
            [
                ["Profesional"],
                ["Ana Paz"],
                ["ana  paz"],
                ["an pa"],
                ["Ana Maria"],
                ["Ana"],
            ],
        ),
    ),
    example(
        "service_code_match",
        "the first fitting rule decides",
        "row_no method procedure_code",
        [
            (1, "given", "12A"),
            (2, "keyword", "890305"),
            (3, "service_and_type", "890374"),
            (4, "service", "890274"),
            (5, None, None),
        ],
        code_lists=NEUROLOGY_SERVICES,
        sheet_rows=sheet(
            "bookings",
            [
                ["Servicio", "TipoConsulta", "CUPS"],
                ["Vejez", None, "12ab"],
                ["Mega enfermería"],
                ["Neurologia: adultos", "Control"],
                ["neurología", "Otra"],
                ["NEURO%"],
            ],
        ),
    ),
    example(
        "booking_site_match",
        "the least of the listed codes that names the site wins",
        "site office_code contract_code",
        [("Vallesol", 3, None), ("", None, None)],
        code_lists=[
            *[
                code("office", office_code, "Sede VALLESOL")
                for office_code in (1, 12, 3)
            ],
            code("contract", 52, "Vallésol"),
        ],
        sheet_rows=[
            *sheet("bookings", [["ID"], ["1"]], file="Vallesol_a_b.xlsx"),
            *sheet("bookings", [["ID"], ["1"]], upload_id=2, file="_a.xlsx"),
        ],
    ),
    example(
        "procedure_code_repair",
        "the booked specialty gives its smallest consultation code, but never beats a valid one",
        "row_no specialty original_code procedure_code method",
        [
            (1, "NEUROLOGIA", "NO DATA", "890274", "specialty"),
            (2, "NEUROLOGIA", "111111", "890274", "specialty"),
            (3, "FISIATRIA", "890374", "890374", "valid"),
            (4, "OTRA", "NO DATA", "NO DATA", "unresolved"),
        ],
        code_lists=NEUROLOGY_SERVICES,
        sheet_rows=sheet(
            "regional",
            [
                ["Núm. Identificación", "Fecha citación", "Prestación"],
                ["1", "2023-01-01"],
                ["1", "2023-02-01", "CE-111111"],
                ["2", "2023-01-01", "890374"],
                ["3", "2023-01-01"],
            ],
        ),
        regional_specialties=[
            dict(upload_id=1, row_no=row_no, specialty=name)
            for row_no, name in enumerate(
                [" neurología ", "NEUROLOGIA", "Fisiatría", "Otra"], 1
            )
        ],
    ),
]
