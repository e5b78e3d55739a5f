from tests.examples import MAIN_SPECIALTY, code, event, example, landed
from tests.support import day, sheet

PATIENT_FEEDS = [
    *sheet(
        "risk_cohort",
        [
            ["Tipo documento", "Documento", "Nombre", "Fecha nacimiento"],
            ["cc", "1.0", "Cohort", "1950-01-01"],
            [None, "2", "No type"],
        ],
    ),
    *sheet(
        "regional",
        [
            [
                "Tip. doc. identifica",
                "Núm. Identificación",
                "Primer nombre",
                "Fecha citación",
            ],
            ["CC", "1", "Regional", "2023-03-01"],
            ["CC", "3", "Eva", "2023-01-01"],
        ],
        upload_id=2,
    ),
    *sheet(
        "bookings",
        [
            [
                "ID",
                "TipoIdentificacion",
                "NumeroIdentificacion",
                "Title",
                "FechaInicioCita",
            ],
            ["7", "CC", "1", "Booked", "2023-02-01"],
            ["7", "CC", "4", "Superseded", "2023-09-01"],
        ],
        upload_id=3,
    ),
]

EXAMPLES = [
    example(
        "person_dim_load",
        "of two registrations, the one with a specialty wins",
        "user_id full_name place specialty_code specialty",
        [(2, "Ana  Paz ", "Centro", 1, "Nutrición"), (3, "   ", None, 0, None)],
        people=[
            dict(document_number="1"),
            dict(
                document_number="1",
                document_type="TI",
                given_name_1="Ana",
                family_name_1="Paz",
            )
            | dict(place_code=1, specialties=MAIN_SPECIALTY),
            dict(),
            dict(),
            dict(document_type="NIT", document_number="9"),
        ],
        code_lists=[code("specialty", 1, "Nutrición"), code("place", 1, "Centro")],
    ),
    example(
        "care_party_dims_load",
        "one person may have both roles",
        "role user_id mobile",
        [("patient", 1, None), ("practitioner", 1, None)],
        people=[dict(mobile="nan"), dict()],
        encounters=[dict()],
        care_events=[
            event(practitioner_id=1),
            event(),
            event(patient_id=2, encounter_id=9),
        ],
    ),
    example(
        "professional_specialties_load",
        "a specialty listed twice is one row",
        "user_id specialty_code is_active is_main",
        [(1, 1, True, True), (1, 2, False, False)],
        people=[
            dict(
                specialties=[
                    *MAIN_SPECIALTY,
                    *[dict(specialty_code=n) for n in (1, 2, 3)],
                ]
            )
        ],
        code_lists=[code("specialty", 1), code("specialty", 2)],
    ),
    example(
        "patient_contact_sheet",
        "companies take no line, and a place splits at its last dash",
        "user_id line_no mobile email neighbourhood locality short_name",
        [
            (2, 1, "9", None, "San - Luis", "Norte", "San"),
            (3, 2, "own", None, "Centro", "", "Centro"),
        ],
        people=[
            dict(document_type="NIT"),
            dict(
                place_code=1,
                contacts=[
                    dict(kind="CEL", address=phone) for phone in ("10", "9", None)
                ],
            ),
            dict(
                place_code=2, mobile="own", contacts=[dict(kind="email", address="x")]
            ),
        ],
        code_lists=[
            code("place", 1, "San - Luis - Norte "),
            code("place", 2, "Centro"),
        ],
    ),
    example(
        "town_dim_load",
        "Latin-1 and decimal commas are read, and the latest file prevails",
        "town_code file_id town area",
        [("001", 2, "peñón", 1.5)],
        landed_files=[
            landed("towns", "cod_mpio;nom_mpio\n001;Old\n;Nameless"),
            landed(
                "towns",
                "area;cod_mpio;nom_mpio\r\n1,5;001;PEÑÓN\r\n2;001;x",
                encoding="latin-1",
            ),
        ],
    ),
    example(
        "place_hierarchy_rollup",
        "a chain stops at a place it already has",
        "place_code depth root_code department_code residents admissions",
        [
            (1, 0, 1, 1, 2, 2),
            (2, 1, 1, 1, 2, 2),
            (3, 2, 1, 1, 1, 2),
            (4, 1, 5, None, 0, 0),
        ]
        + [(5, 1, 4, None, 0, 0)],
        code_lists=[
            code("place", 1, category="department", parent_code=99),
            *[
                code("place", place_code, parent_code=parent_code)
                for place_code, parent_code in [(2, 1), (3, 2), (4, 5), (5, 4)]
            ],
        ],
        people=[dict(place_code=3), dict(place_code=2), dict(place_code=99)],
        encounters=[dict(), dict()],
    ),
    example(
        "provider_registry_load",
        "rows after a nested table are data too",
        "provider_code provider expires_on",
        [("1", "PEÑA & HIJOS", day("2024-02-29")), ("2", None, None)],
        landed_files=[
            landed(
                "providers",
                "<table><tr><th>nombre_prestador<th>codigo_habilitacion<th>fecha_vencimiento"
                "<tr><td><table><tr><td>Pe&ntilde;a &amp; hijos</table><td>1<td>2024-02-29"
                "<tr><td>&nbsp;<td>2<td>2023-02-29<tr><td>no code</table>",
            )
        ],
    ),
    example(
        "insurer_dim_load",
        "codes compare without case or outer spaces",
        "row_no insurer_code enabled tax_id",
        [(1, "EPS1", 1, "900"), (3, None, 0, "7")],
        sheet_rows=sheet(
            "insurers",
            [
                ["Código", "Habilitado", "Extra III:NroID"],
                ["eps1", "si", "900.0"],
                [" EPS1 ", "NO"],
                [None, None, "7"],
            ],
        ),
    ),
    example(
        "patient_dim_upsert",
        "the last feed replaces the whole row",
        "document_number patient_name birth_date first_feed last_feed",
        [
            ("1", "BOOKED", None, "risk_cohort", "bookings"),
            ("3", "EVA", None, "regional", "regional"),
            ("4", "SUPERSEDED", None, "bookings", "bookings"),
        ],
        sheet_rows=PATIENT_FEEDS,
    ),
    example(
        "shared_patient_mart_load",
        "three facts count on one patient, and a superseded booking still names its patient",
        "upload_id document_type patient_name cohort_rows regional_visits bookings last_visit_date",
        [
            (3, "CC", "BOOKED", 1, 1, 1, day("2023-03-01")),
            (1, None, "NO TYPE", 1, 0, 0, None),
            (2, "CC", None, 0, 1, 0, day("2023-01-01")),
            (3, "CC", "SUPERSEDED", 0, 0, 0, None),
        ],
        sheet_rows=PATIENT_FEEDS,
    ),
    *[
        example(
            job,
            "sentinels become null, and other lists are left out",
            "dimension code name category",
            [("office", 1, None, "none"), ("drug", 1, "entry", None)],
            code_lists=[
                code("office", 1, "None", category="none"),
                code("drug", 1, category="NaT"),
                code("place", 1),
            ],
        )
        for job in ("code_list_dims_refresh", "rehearse_repeated_refresh")
    ],
]
