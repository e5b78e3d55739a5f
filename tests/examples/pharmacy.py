import json

from tests.examples import BASE_CODES, code, diagnoses, event, example, landed
from tests.support import at, day


def prescription(number, prescribed_on, *medicines, **header):
    fields = dict(NoPrescripcion=number, FPrescripcion=prescribed_on, **header)
    return dict(prescripcion=fields, medicamentos=medicines)


def medicine(order, dose, *ingredients):
    records = [
        dict(CodPriAct=ingredient, ConcCant=" 0,5") for ingredient in ingredients
    ]
    return dict(ConOrden=order, Dosis=dose, PrincipiosActivos=records)


PRESCRIPTION_FILES = [
    landed("prescriptions", json.dumps(documents))
    for documents in (
        [
            prescription(
                "A", "2023-01-30T00:00", medicine(1, "2", "007", "008"), EstPres=4
            )
        ],
        [
            prescription(None, "2020-01-01", medicine(1, "1", "009")),
            prescription(
                "A", "2023-02-01", medicine(2, "dos", "007"), NroIDPaciente="5"
            ),
            prescription("A", "2023-02-01", NroIDPaciente="6"),
            prescription("B", "2023-02-30"),
        ],
    )
] + [landed("prescriptions", '[{"prescripcion": {"NoPrescripcion": "C"}}')]
CARE_TABLES = dict(
    encounters=[dict(patient_id=2, contract_code=44)],
    care_events=[
        event(practitioner_id=1, diagnoses=diagnoses(1, principal=[1])),
        event(),
    ],
    code_lists=[
        *BASE_CODES,
        code("diagnosis", 1, legal_code="J45"),
        code("drug", 5, "Alfa", parent_code=1, category="tableta"),
        code("drug", 6, "Alfa genérico", parent_code=1),
        code("drug", 7, "Beta"),
    ],
)
REQUESTS = [
    dict(detail_id=1, status="DT", requested_at=at("2024-01-01")),
    dict(detail_id=1, status="DT", requested_at=at("2024-01-01")),
    dict(status="CA"),
    dict(status="AN", requested_at=at("2024-02-01")),
    dict(status=None),
    dict(status="ca"),
]


def make_formulation(moment, **overrides):
    return dict(drug_code=5, is_suspended=False, recorded_at=at(moment)) | overrides


EXAMPLES = [
    example(
        "formulation_fact_load",
        "services are left out, and half doses round away from zero",
        "formulation_id patient_id drug dosing treatment_days annotations",
        [(1, 2, "Alfa", "3 cada 8 horas", 0, None), (2, 2, None, " ", 3, "x")],
        formulations=[
            dict(drug_code=5, dose=2.5, periodicity="cada 8 horas", annotations="nan"),
            dict(
                drug_code=99,
                dose=3e9,
                treatment_days=3,
                annotations="x",
                is_suspended=True,
            ),
            dict(drug_code=0),
            dict(drug_code=5, event_id=9),
        ],
        **CARE_TABLES,
    ),
    example(
        "dispensing_fact_load",
        "a repeated line counts once, and its note is cut to twenty characters",
        "detail_id patient_id drug_code status location",
        [(1, 2, 0, "parcialmente", "12345678901234567890"), (3, 2, 5, "-1", None)],
        dispensations=[
            *[dict(detail_id=1, status="DP", note="1234567890" * 3)] * 2,
            dict(drug_code=5, status="dt", note="None"),
            dict(event_id=9),
        ],
        **CARE_TABLES,
    ),
    example(
        "pharmacy_service_table",
        "suspended prescriptions and withdrawn lines count as rows but not as units",
        "day prescriptions units_prescribed request_lines lines_withdrawn units_requested "
        "fill_rate",
        [
            (day("2023-05-10"), 2, 30, 3, 1, 20, 0.75),
            (day("2023-05-11"), 1, 7, 0, 0, 0, None),
        ],
        formulations=[
            dict(drug_code=5, quantity=30),
            dict(drug_code=5, quantity=99, is_suspended=True),
            make_formulation("2023-05-11", quantity=7),
        ],
        dispensations=[
            dict(drug_code=5, status="DT", requested=10, dispensed=10),
            dict(drug_code=5, status="DP", requested=10, dispensed=5),
            dict(drug_code=5, status="CA", requested=50, dispensed=0),
        ],
        **CARE_TABLES,
    ),
    # Three weekdays before Monday 1 May 2023 is Thursday 27 April; three weekdays before Sunday
    # 1 October is Wednesday 27 September. In both cases the lookback window starts on the 26th.
    example(
        "dispensing_reconciliation_report",
        "the look-back starts the day before the third weekday and runs to the next month",
        "detail_id formulation_id month drug",
        [
            (1, 2, day("2023-05-01"), "Alfa genérico"),
            (1, 3, day("2023-05-01"), "Alfa genérico"),
            (3, 6, day("2023-10-01"), "Alfa"),
        ],
        formulations=[
            make_formulation("2023-04-25 23:59:59"),
            make_formulation("2023-04-26"),
            make_formulation("2023-06-01"),
            make_formulation("2023-06-01 00:00:01"),
            make_formulation("2023-09-25 23:59:59"),
            make_formulation("2023-09-26"),
            make_formulation("2023-05-02", is_suspended=None),
            make_formulation("2023-05-02", drug_code=7),
        ],
        dispensations=[
            *[dict(detail_id=1, event_id=2, drug_code=6, status="DT")] * 2,
            dict(drug_code=5, status="CA", requested_at=at("2023-10-31")),
            dict(drug_code=5, status="RE"),
            dict(drug_code=7, status="DT"),
        ],
        **CARE_TABLES,
    ),
    example(
        "prescribing_register_export",
        "only prescriptions known to be in force and with a known prescriber are listed",
        "formulation_id patient_document diagnosis form dosing prescriber_name",
        [(1, "CC 22", "J45", "tableta", "1 al día", "Ana")],
        people=[dict(given_name_1="Ana"), dict(document_number="22")],
        formulations=[
            make_formulation("2023-05-02", dose=1.0, periodicity="al día"),
            make_formulation("2023-05-02", is_suspended=None),
            make_formulation("2023-05-02", event_id=2),
        ],
        **CARE_TABLES,
    ),
    *[
        example(
            job,
            "exactly the two withdrawn statuses go, and repeats stay",
            "detail_id status",
            [(1, "DT"), (1, "DT"), (5, None), (6, "ca")],
            dispensations=REQUESTS,
        )
        for job in ("cancelled_dispensing_delete", "rehearse_request_purge")
    ],
    example(
        "prescription_shred_load",
        "the latest file's first copy gives the header, and older lines stay",
        "prescription_no file_id prescribed_on patient_document status medicines ingredients",
        [("A", 2, day("2023-02-01"), "5", 0, 2, 2), ("B", 2, None, None, 0, 0, 0)],
        landed_files=PRESCRIPTION_FILES,
    ),
    example(
        "prescription_ingredients",
        "positions count dropped documents too",
        "file_id document_pos ingredient_pos ingredient dose concentration",
        [
            (1, 0, 0, "007", 2.0, 0.5),
            (1, 0, 1, "008", 2.0, 0.5),
            (2, 1, 0, "007", None, 0.5),
        ],
        landed_files=PRESCRIPTION_FILES,
    ),
    example(
        "prescription_daily_coverage",
        "a day without documents shows zeros",
        "day documents prescriptions",
        [
            (day("2023-01-30"), 1, 1),
            (day("2023-01-31"), 0, 0),
            (day("2023-02-01"), 2, 1),
        ],
        landed_files=PRESCRIPTION_FILES,
    ),
    example(
        "stream_prescription_ingest",
        "every copy counts, and a cut file gives nothing",
        "prescription_no file_id patient_document status copies",
        [("A", 2, "5", 0, 3), ("B", 2, None, 0, 1)],
        landed_files=PRESCRIPTION_FILES,
    ),
    example(
        "stream_dispensing_match",
        "nothing is lost when one feed runs months ahead of the other",
        "formulation_id detail_id delay_minutes",
        [(1, 1, 1440), (1, 2, 1440), (2, 3, 28 * 1440), (3, 3, 0)],
        formulations=[make_formulation(f"2023-0{month}-01") for month in range(1, 10)],
        dispensations=[
            dict(drug_code=5, status="DP", requested_at=at("2023-01-02")),
            dict(drug_code=5, status="DT", requested_at=at("2023-01-02 00:00:59")),
            dict(drug_code=5, status="DT", requested_at=at("2023-03-01")),
            dict(drug_code=5, status="RE", requested_at=at("2023-01-02")),
        ],
    ),
    example(
        "prescription_fields_load",
        "every leaf is a row, and a number is no prescription number",
        "document_pos path parent_path prescription_no value_type value_text value_number",
        [
            (
                0,
                "$.prescripcion.NoPrescripcion",
                "$.prescripcion",
                "07",
                "string",
                "07",
                None,
            ),
            (0, "$.a\\.b[0]", "$.a\\.b", "07", "object", None, None),
            (
                1,
                "$.prescripcion.NoPrescripcion",
                "$.prescripcion",
                None,
                "number",
                None,
                7.0,
            ),
            (2, "$", None, None, "null", None, None),
        ],
        landed_files=[
            landed(
                "prescriptions",
                """[{"prescripcion": {"NoPrescripcion": "07"}, "a.b": [{}]},
                    {"prescripcion": {"NoPrescripcion": 7}}, null]""",
            )
        ],
    ),
    example(
        "prescription_field_drift",
        "a month without documents is passed over, and a null is no change of type",
        "field documents filled share value_types change",
        [
            ("$.a", 2, 1, 1.0, "number", "new"),
            ("$.b[]", 1, 1, 0.5, "number,string", "new"),
            ("$.a", 1, 1, 1.0, "string", "retyped"),
            ("$.b[]", 0, 0, 0.0, None, "gone"),
            ("$.a", 1, 0, 1.0, None, None),
            ("$.b[]", 1, 1, 1.0, "boolean", "returned"),
        ],
        landed_files=[
            landed("prescriptions", payload) | {"landed_at": at(f"2023-{month}-01")}
            for month, payload in [
                ("01", '[{"a": 1, "b": [1, "x"]}, {"a": null}]'),
                ("02", "[]"),
                ("03", '[{"a": "1"}]'),
                ("04", '[{"a": null, "b": [true]}]'),
            ]
        ],
    ),
    example(
        "prescription_section_table",
        "a member that nobody declared gets a typed column",
        "document_pos positions Dosis Urgente",
        [(0, [0], "1,5", None), (0, [2], None, True)],
        landed_files=[
            landed(
                "prescriptions",
                '[{"medicamentos": [{"Dosis": "1,5"}, null, {"Urgente": true}]}, {}, 3]',
            )
        ],
    ),
]
