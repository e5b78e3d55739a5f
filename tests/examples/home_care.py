from tests.examples import NOW, code, diagnoses, event, example, value
from tests.support import at, day, sheet

OPEN_ADMISSION = dict(office_code=1, contract_code=76)


def activity(product, ordered, done=0, **overrides):
    return (
        dict(
            product_code=product,
            role_code=1,
            ordered=ordered,
            done=done,
            is_active=True,
        )
        | overrides
    )


def field(number, section, form, item):
    return code("report_field", number, f"campo {number}", category=section) | dict(
        form_code=form, item_code=item
    )


CONFIGURATION_TABLES = dict(
    people=[dict(given_name_1=" Ana", family_name_1='"Paz"')],
    encounters=[OPEN_ADMISSION | dict(patient_id=9), OPEN_ADMISSION],
    care_events=[
        event(action_code=1004, diagnoses=diagnoses(1, 2, 3, principal=[3])),
        event(diagnoses=diagnoses(4)),
    ],
    code_lists=[
        *[code("diagnosis", n, legal_code=f"J{n}") for n in range(1, 5)],
        field(1, "vital", 1, 2),
        field(2, "custom", 375, 1),
        field(3, "custom", 25, 1),
        field(4, "scale", 58, 1),
        field(5, "custom", 301, 1),
        field(6, "custom", 52, 1),
    ],
    chart_values=[
        value("vital", 1, 2, 70.9),
        value("custom", 375, 1, " 1/2/2023 "),
        value("custom", 25, 1, "2023-02-30"),
        value("custom", 301, 1, " a,\r\nb "),
        value("custom", 52, 1, 1759.0),
    ],
)
SHEET_TABLES = dict(
    people=[dict(birth_date=day("1953-05-12"))],
    encounters=[
        dict(
            activities=[
                activity(1, 3, 1),
                activity(1, 2),
                activity(1, 9, is_active=False),
            ]
        )
        | dict(office_code=1),
        dict(),
        dict(activities=[activity(2, 4, 4)], discharged_at=at("2023-06-02")),
    ],
    care_events=[
        event("2023-05-31 23:59", action_code=83, diagnoses=diagnoses(3)),
        event(
            "2023-01-31",
            action_code=83,
            diagnoses=diagnoses(1, 2, principal=[2]),
            care_plan="p",
        ),
        event("2023-06-01", action_code=83, encounter_id=None),
        event(encounter_id=2, action_code=98),
        event("2023-05-20", encounter_id=3),
    ],
    formulations=[
        dict(event_id=5, product_code=3, quantity=2),
        dict(product_code=4, drug_code=5, annotations="O2 nocturno"),
    ],
    chart_values=[
        *[value("scale", 11, item, 5.0, event_id=2) for item in (1, 2)],
        value("vital", 1, 6, 71.5, event_id=5),
    ],
    code_lists=[
        *[
            code("diagnosis", n, legal_code=icd_code)
            for n, icd_code in enumerate(["I159", "E14", "N18"], 1)
        ],
        code("product", 1, legal_code="89010502"),
        code("product", 2, legal_code="870120"),
        code("product", 3, legal_code="890366"),
        code("product", 4, "Radiografía", category="IMG"),
        code("specialty", 1, "Medicina Interna"),
        code("office", 1, "Sede Norte"),
    ],
)
ORDER_GRID = [
    *["x"] * 8,
    *[f"{t} {w}" for t in ("TF", "TL", "TO", "TR") for w in "AB"],
    "x",
    None,
]

EXAMPLES = [
    example(
        "home_care_wide_report",
        "each field takes its own latest value, from the events that count for it",
        "encounter_id height weight admitted_on karnofsky barthel specialist_visits",
        [
            (1, 170, None, "", "Seleccione", 50.0, "2"),
            (2, 170, None, "", "Seleccione", 50.0, None),
        ]
        + [(3, None, None, "", "Seleccione", None, None)],
        people=[dict(), dict()],
        encounters=[
            OPEN_ADMISSION,
            dict(office_code=17, contract_code=92),
            OPEN_ADMISSION | dict(patient_id=2),
            OPEN_ADMISSION | dict(discharged_at=NOW),
            OPEN_ADMISSION | dict(contract_code=85),
        ],
        care_events=[event(action_code=1004), event()],
        chart_values=[
            value("vital", 1, 1, 170.9),
            value("vital", 1, 1, 999.0, event_id=2),
            value("vital", 1, 2, 3e9),
            value("scale", 12, 1, "80"),
            value("scale", 12, 1),
            *[value("scale", 11, item, 5.9, event_id=9) for item in range(1, 11)],
            *[value("scale", 11, item, 5.0, patient_id=2) for item in range(1, 10)],
            value(
                "monitoring", 1037, 2650, "2", event_id=2, recorded_at=at("2023-01-01")
            ),
            value("monitoring", 1036, 2650, "1"),
        ],
    ),
    example(
        "configured_wide_report",
        "fields are typed and defaulted, and a bare number is not lost",
        "*",
        [
            (
                2,
                1,
                None,
                70.9,
                day("2023-02-01"),
                None,
                "Seleccione",
                " a,\r\nb ",
                "1759.0",
            )
        ],
        **CONFIGURATION_TABLES,
    ),
    example(
        "home_care_submission_export",
        "nothing is null, and quotes, commas and line breaks survive the files",
        "*",
        [
            (
                2,
                1,
                "",
                ' Ana "Paz"',
                "",
                "J3",
                "J1",
                "J2",
                "70|01/02/2023||Seleccione| a,\r\nb |",
            )
        ],
        **CONFIGURATION_TABLES,
    ),
    example(
        "home_care_master_sheet",
        "the visit entered last by month end counts, and code ranges compare as text",
        "encounter_id line_no age_band visit_id barthel hypertension diabetes kidney day_ordered",
        [
            (1, 1, "65-69", 2, 10.0, False, True, False, 5),
            (3, 2, "65-69", 2, 10.0, False, True, False, 0),
        ],
        **SHEET_TABLES,
    ),
    example(
        "home_care_sheet_export",
        "dates are written out, and every service, specialty and order has its column",
        "line_no age office birth_date due_on admitted_month discharged_day stay_days "
        "principal_code secondary_code wound_care_done internal_medicine_ordered "
        "internal_medicine_visits pulse oxygen_prescribed imaging assessments care_plan",
        [
            (
                1,
                69,
                "Sede Norte",
                "12/05/1953",
                "28/02/2023",
                "05",
                None,
                None,
                "E14",
                "I159",
            )
            + (0, 0, 3, None, True, "Radiografía", 2, "p"),
            (2, 69, None, "12/05/1953", "28/02/2023", "05", "02", 23, "E14", "I159")
            + (4, 2, 2, 71.5, False, None, 0, None),
        ],
        **SHEET_TABLES,
    ),
    example(
        "medical_visit_due",
        "a month after the 31st is the last day of February",
        "encounter_id month_name stay_days due_on months_since",
        [(1, "febrero", -1, day("2023-02-28"), 1), (2, "mayo", None, None, None)],
        encounters=[
            dict(
                started_at=at("2023-02-01 00:01"), discharged_at=at("2023-01-31 23:59")
            ),
            dict(patient_id=2),
            dict(class_code=2),
        ],
        care_events=[
            event(date, action_code=83) for date in ("2023-01-31", "2023-03-01")
        ],
    ),
    example(
        "active_home_patients",
        "the admission's own destination prevails, and a repeated admission is kept once",
        "encounter_id visit_id destination referrals",
        [(2, 1, "Domicilio", "Consulta A,Interconsulta B")],
        encounters=[
            dict(plan_code=1, destination_code=2),
            dict(plan_code=1),
            dict(plan_code=1),
        ],
        care_events=[
            event(action_code=83, destination_code=1, encounter_id=2),
            event(action_code=83),
        ],
        chart_values=[
            value("custom", 54, 1, 2009.0),
            value("custom", 54, 1, 1761.0, event_id=2),
        ],
        formulations=[dict(product_code=product_code) for product_code in (2, 1, 2, 3)],
        code_lists=[
            code("plan", 1, "POS Contributivo"),
            code("destination", 1, "Domicilio"),
            code("destination", 2, "Hospital"),
            *[
                code("product", *p)
                for p in enumerate(["Consulta A", "Interconsulta B", "Gasa"], 1)
            ],
        ],
    ),
    example(
        "follow_up_note_fallback",
        "a phone note wins however old it is",
        "encounter_id origin event_id note",
        [(1, "phone", 1, ""), (2, "doctor", 3, "b"), (3, None, None, None)],
        encounters=[dict()] * 3,
        care_events=[
            event(action_code=405, note=""),
            event(action_code=98, note="a"),
            event(action_code=1048, note="b", encounter_id=2),
            event(action_code=405, encounter_id=2),
            event(action_code=98, note="c", encounter_id=3, specialty_code=2),
        ],
    ),
    example(
        "home_plan_entry_fact",
        "the branch is the provider code's last digit",
        "event_id diagnosis_code provider_code branch area_code",
        [(1, 1, "9907", 7, "11001"), (2, 1, "990X", None, "11001")],
        people=[dict(place_code=2), dict(place_code=1)],
        encounters=[
            dict(office_code=1),
            dict(office_code=17),
            dict(office_code=1, patient_id=2),
        ],
        care_events=[
            event(encounter_id=n, diagnoses=diagnoses(1, 1, 2)) for n in (1, 2, 3)
        ],
        code_lists=[
            code("office", 1, legal_code="9907"),
            code("office", 17, legal_code="990X"),
            code("place", 1, legal_code="11001"),
            code("place", 2, parent_code=1),
            code("diagnosis", 1),
        ],
    ),
    example(
        "home_activity_fact",
        "an activity listed twice is one row, and a null quantity is a value of its own",
        "event_id product_code ordered",
        [(event_id, 4984, ordered) for event_id in (1, 2) for ordered in (3, None)],
        encounters=[
            dict(
                activities=[activity(4984, ordered) for ordered in (3, 3, None)]
                + [activity(4987, 1, role_code=None), activity(5001, 1)]
            )
        ],
        care_events=[event(), event()],
    ),
    example(
        "encounter_medication_slots",
        "both cohorts list the same first orders",
        "cohort order_1 order_2 order_3 order_count",
        [
            (cohort, "Gasa", "Alfa", "Alfa", 4)
            for cohort in ("hypertension", "diabetes")
        ],
        care_events=[event(diagnoses=diagnoses(1, 1, 2))],
        formulations=[
            *[dict(drug_code=5)] * 3,
            dict(drug_code=5, product_code=1, recorded_at=at("2023-01-01")),
            dict(drug_code=9, recorded_at=at("2022-01-01")),
        ],
        code_lists=[
            code("diagnosis", 1, legal_code="I159"),
            code("diagnosis", 2, legal_code="E149"),
            code("drug", 5, "Alfa"),
            code("product", 1, "Gasa"),
        ],
    ),
    example(
        "specialist_visits_after_order",
        "only visits strictly after the last order and within the month count",
        "specialty ordered last_order_at visits",
        [("neurology", 2, NOW, 1), ("physiatry", 0, None, 1)],
        encounters=[dict()],
        formulations=[dict(product_code=1, quantity=2), dict(product_code=1)],
        care_events=[
            *[
                event(date, action_code=1)
                for date in (None, "2023-05-31", "2023-06-01")
            ],
            event("2023-05-01", action_code=2, encounter_id=None),
        ],
        code_lists=[
            code("product", 1, legal_code="890474"),
            code("action", 1, legal_code="HCC047"),
            code("action", 2, legal_code="HCC088"),
        ],
    ),
    example(
        "therapy_ordered_vs_executed",
        "the next month's sessions are tallied by name, for each order of the month",
        "event_id physical_ordered physical_done physical_by speech_ordered speech_done speech_by",
        [
            (1, "12", 4, "Ana (1) - Luis (2)", None, 0, None),
            (2, None, 4, "Ana (1) - Luis (2)", "4", 0, None),
        ],
        people=[dict(given_name_1="Luis "), dict(given_name_1="Ana")],
        encounters=[dict(contract_code=92)],
        code_lists=[
            code("action", 1, category="history"),
            code("action", 2, category="physical"),
        ],
        care_events=[
            event(),
            event("2023-05-31"),
            *[
                event("2023-06-30", action_code=2, practitioner_id=n)
                for n in (1, 1, 2, 9)
            ],
            event(action_code=2, practitioner_id=1),
        ],
        chart_values=[
            *[
                value("monitoring", 1036, 2674, sessions)
                for sessions in ("8", "12", None)
            ],
            value("monitoring", 1036, 2678, "4", event_id=2),
        ],
    ),
    example(
        "therapy_order_sheets_load",
        "the first wide sheet is read, without last month's columns",
        "cell_no document_number therapy sessions",
        [(9, "5", "TF", 8), (11, "5", "TL", 0), (13, "5", "TO", 0), (15, "5", "TR", 0)],
        sheet_rows=[
            *sheet("therapy_orders", [["cover"], ["1", "mayo", "", "Eva", "CC"]]),
            *sheet(
                "therapy_orders",
                [
                    ORDER_GRID,
                    [
                        "1",
                        "mayo",
                        "",
                        "Ana",
                        "CC",
                        "5.0",
                        "",
                        "",
                        "99",
                        "8.5",
                        "99",
                        "x",
                    ],
                    ["2"],
                ],
                sheet_no=1,
            ),
        ],
    ),
    example(
        "authorization_sheets_load",
        "a record reads alike in both layouts",
        "issued_on patient patient_name authorization_no quantity",
        [(day("2023-02-01"), "CC 5", "Ana", "A7", 2)] * 2,
        sheet_rows=[
            row
            for column_count, patient in enumerate([["CC 5"], ["CC", "5"]], 18)
            for row in sheet(
                "authorizations",
                [
                    ["x"] * column_count,
                    [
                        "1/2/2023",
                        *patient,
                        "Ana",
                        "",
                        "",
                        "",
                        "A7",
                        "",
                        "",
                        "",
                        "",
                        "2.9",
                    ],
                ],
                upload_id=column_count,
            )
        ],
    ),
    example(
        "home_agenda_sheets_load",
        "case and accents decide the area",
        "row_no area",
        [(1, "ENFERMERÍA"), (2, "RHB"), (3, "MÉDICA"), (4, "MÉDICA")],
        sheet_rows=sheet(
            "home_agendas",
            [
                ["Perfil profesional", "Estado"],
                ["auxiliar de enfermeria y terapia"],
                ["Fisioterapeuta"],
                ["Terapeuta"],
                [None, "x"],
            ],
        ),
    ),
]
