from tests.examples import BASE_CODES, NOW, code, diagnoses, event, example, value
from tests.support import at, day, sheet

JUNE = at("2023-06-01")
ASTHMA = code("diagnosis", 1, "ASMA", legal_code="J45")

EXAMPLES = [
    example(
        "scale_totals_fact",
        "repeats add up, and two principal diagnoses do not double the total",
        "event_id answers total diagnosis_code",
        [(1, 3, 10.0, 8), (2, 1, None, None)],
        encounters=[dict()],
        code_lists=BASE_CODES,
        care_events=[
            event(diagnoses=diagnoses(7, 8, 9, principal=[8, 9])),
            event(),
            event(),
        ],
        chart_values=[
            *[value("scale", 11, 1, 5.0)] * 2,
            value("scale", 11, 99),
            value("scale", 11, 1, event_id=2),
            value("scale", 12, 1, 5.0, event_id=3),
        ],
    ),
    example(
        "barthel_latest_score",
        "a cleared answer makes the score incomplete",
        "patient_id answered partial_score score",
        [(1, 10, 50.0, 50.0), (2, 0, 0.0, None)],
        chart_values=[
            *[value("scale", 11, item, 5.9) for item in range(1, 12)],
            value("scale", 11, 1, 15.0, recorded_at=at("2023-01-01")),
            value("scale", 11, 1, 5.0, patient_id=2),
            value("scale", 11, 1, patient_id=2),
        ],
    ),
    example(
        "risk_cohort_split",
        "every measurement shows the patient as the latest upload has them",
        "upload_id patient_name sex period bmi",
        [
            (1, "NEW", "MASCULINO", day("2023-01-01"), 25.5),
            (2, "NEW", "MASCULINO", None, None),
        ],
        sheet_rows=[
            *sheet(
                "risk_cohort",
                [
                    ["Documento", "Nombre", "Periodo", "IMC"],
                    ["1.0", "Old", "2023-01-01", "25.5"],
                    [None, "Nobody"],
                ],
            ),
            *sheet(
                "risk_cohort",
                [["Documento", "Nombre", "Sexo"], ["1", "New", "m"]],
                upload_id=2,
            ),
        ],
    ),
    example(
        "arthritis_registry_load",
        "300 means no data however it is written",
        "document_number das_28 haq visits",
        [("1", None, 0.3, 1300.0)],
        sheet_rows=sheet(
            "arthritis",
            [
                ["Documento", "DAS 28", "HAQ", "Consultas año"],
                ["1", "300.00", "0.300", "1300"],
                ["1.0", "2"],
            ],
        ),
    ),
    example(
        "consultation_fact_load",
        "a null analysis falls back, and equal ones merge",
        "event_id analysis",
        [(1, "a"), (1, ""), (2, "social")],
        people=[dict(), dict(user_id=14)],
        encounters=[dict(contract_code=44)],
        code_lists=BASE_CODES,
        care_events=[
            event(concept="a"),
            event(social_diagnosis="social"),
            event(patient_id=14),
        ],
        chart_values=[
            value("custom", 70, 1, "a"),
            value("custom", 53, 1),
            value("custom", 293, 5, ""),
            value("custom", 293, 1, "another item"),
        ],
    ),
    example(
        "home_consultations_extract",
        "one event may be in both blocks, and psychology has no fallback",
        "block analysis consultation_type",
        [("medical", "concept", "x"), ("psychology", None, "x")],
        encounters=[dict(contract_code=57)],
        code_lists=[code("specialty", 1, "Neuropsicología en Pediatría")],
        care_events=[event(illness="", concept="concept"), event()],
        chart_values=[value("custom", 52, 1, "x"), value("custom", 54, 1, "x")],
    ),
    example(
        "home_notes_extract",
        "a blank note stays, but one without a known author does not",
        "event_id practitioner_name note_type note",
        [(1, "Ana Paz", "ANOTACIÓN", " \n")],
        people=[dict(given_name_1="Ana", family_name_2="Paz")],
        encounters=[dict(contract_code=101)],
        code_lists=[*BASE_CODES, code("action", 2, "ANOTACIÓN"), code("contract", 101)],
        care_events=[
            event(action_code=2, practitioner_id=1, note=" \n"),
            event(action_code=2, practitioner_id=9, note="x"),
            event(practitioner_id=1, note="x"),
        ],
    ),
    example(
        "event_diagnosis_fact",
        "repeated diagnoses give repeated rows",
        "event_id legal_code is_principal",
        [(1, "J45", False), (1, "J45", False), (1, "J45", None)],
        encounters=[dict()],
        code_lists=[*BASE_CODES, ASTHMA],
        care_events=[
            event(diagnoses=[*diagnoses(1, 1, 2), None, dict(diagnosis_code=1)]),
            event(diagnoses=diagnoses(1), specialty_code=9),
        ],
    ),
    example(
        "encounter_diagnosis_dim",
        "the latest event decides, and two chapters give two rows",
        "diagnosis_code chapter_code recorded_at is_principal chapter",
        [(1, 1, JUNE, True, "X"), (1, 2, JUNE, True, "Y"), (2, 3, NOW, False, "NA")],
        encounters=[dict()],
        code_lists=[
            ASTHMA,
            code("diagnosis", 2, "TOS"),
            code("diagnosis", 3, "Tos"),
            code("chapter", 1, "Asma", category="X"),
            code("chapter", 2, "asma", category="Y"),
            code("chapter", 3, "Tos", category="Z"),
        ],
        care_events=[
            event("2023-06-01", diagnoses=diagnoses(1) + diagnoses(1, principal=[1])),
            event(diagnoses=diagnoses(1, 2, 3)),
        ],
    ),
    example(
        "appointment_diagnosis_detail",
        "only the same patient's events of the admission count",
        "appointment_id diagnosis_code last_recorded_at",
        [(1, 1, JUNE)],
        encounters=[dict()],
        agenda_slots=[dict()],
        code_lists=[ASTHMA],
        appointments=[dict(encounter_id=1), dict(encounter_id=1, slot_id=9)],
        care_events=[
            event(diagnoses=diagnoses(1, 2)),
            event("2023-06-01", diagnoses=diagnoses(1, 1)),
            event("2023-07-01", diagnoses=diagnoses(1), patient_id=2),
        ],
    ),
    example(
        "encounter_event_facts_load",
        "an encounter without events stays",
        "encounter_id event_count first_event_at last_event_at",
        [(1, 2, NOW, JUNE), (2, 0, None, None)],
        encounters=[dict(), dict()],
        care_events=[
            event("2023-06-01"),
            event(is_active=False),
            event(encounter_id=9),
        ],
    ),
    example(
        "patient_destination_fact",
        "each custom value gives a row, with the event's patient",
        "value_id patient_id destination",
        [(1, 5, "Casa"), (2, 5, "Casa")],
        encounters=[dict()],
        code_lists=[*BASE_CODES, code("destination", 1, "Casa")],
        care_events=[
            event(destination_code=1, patient_id=5),
            event(destination_code=2),
        ],
        chart_values=[dict(), dict(), dict(section="vital"), dict(event_id=2)],
    ),
    example(
        "duplicate_event_resolution",
        "among copies only those with a destination stay",
        "event_id group_size",
        [(1, 1), (2, 3), (3, 3)],
        care_events=[
            event("2023-01-01"),
            *[
                event(encounter_id=None, destination_code=dest_code)
                for dest_code in (1, 2, None)
            ],
            *[event()] * 2,
        ],
    ),
    example(
        "vital_signs_extract",
        "readings are truncated, and null where no int holds them",
        "value_id sign reading",
        [(1, "P.A. Sistólica", -2), (2, "P.A. Sistólica", None)],
        encounters=[dict()],
        code_lists=[code("vital", 3, "P.A. Sistólica"), code("vital", 6, "Pulso")],
        care_events=[event(action_code=1013), event()],
        chart_values=[
            value("vital", 1, 3, -2.9),
            value("vital", 1, 3, 3e9),
            value("vital", 1, 6, 70.0),
            value("vital", 1, 3, 120.0, event_id=2),
        ],
    ),
    example(
        "chart_measures_extract",
        "a scale answer is routed, and a field of no target is not",
        "value_id value_number",
        [(1, 5.0)],
        encounters=[dict()],
        code_lists=BASE_CODES,
        care_events=[event()],
        chart_values=[value("scale", 58, 1, 5.0), value("vital", 9999, 9999, 1.0)],
    ),
    example(
        "configured_latest_values",
        "a cleared value stays cleared, under every entry that names the field",
        "field_code value_text versions",
        [(1, None, 3), (2, None, 3)],
        code_lists=[
            *[
                code("report_field", n, category="custom", form_code=1, item_code=1)
                for n in (1, 2)
            ],
            code("report_field", 3, category="custom", form_code=1),
        ],
        chart_values=[
            dict(value_text="a"),
            dict(),
            dict(value_text="b", recorded_at=at("2023-01-01")),
        ],
    ),
    example(
        "stream_latest_chart_values",
        "time decides, and then the id",
        "item_code value_id value_text",
        [(1, 1, "june"), (2, 4, None)],
        chart_values=[
            dict(value_text="june", recorded_at=JUNE),
            dict(value_text="may"),
            dict(item_code=2, value_text="first"),
            dict(item_code=2),
        ],
    ),
    example(
        "stream_late_event_audit",
        "exactly a day or a week is still in time",
        "contract_code events late_events missed_events",
        [(8, 4, 3, 1), (0, 1, 0, 0)],
        encounters=[dict(contract_code=8)],
        care_events=[
            *[
                event(arrived_at=at(f"2023-05-{arrival_time}"))
                for arrival_time in (
                    "11 09:00",
                    "11 09:00:01",
                    "17 09:00",
                    "17 09:00:01",
                )
            ],
            event(encounter_id=9),
        ],
    ),
    example(
        "clinical_text_search",
        "a text fits as a whole and in any case, once per pattern",
        "source record_id pattern_no event_id",
        [
            ("illness", 1, 1, 1),
            ("illness", 1, 4, 1),
            ("note", 1, 3, 1),
            ("annotations", 8, 2, 1),
        ],
        care_events=[
            event(
                illness="O2 u o2: 2 LITROS\npor 8 horas",
                note="Oxígeno",
                concept="óxido\nox",
            )
        ],
        formulations=[dict(formulation_id=8, annotations=" ox"), dict()],
    ),
    example(
        "listed_cohorts_extract",
        "an event qualifies once, later means strictly later, and empty cohorts keep a row",
        "cohort patient_id qualifying_events entered_at later_events last_event_at",
        [
            ("respiratory", 1, 1, NOW, 2, JUNE),
            ("hypertension", 1, 2, NOW, 2, JUNE),
            ("watched_drugs", 2, 1, NOW, 0, NOW),
            *[(cohort, None, 0, None, 0, None) for cohort in ("diabetes", "pending")],
        ],
        care_events=[
            event(diagnoses=diagnoses(2, 4, 11)),
            event(patient_id=2),
            event(),
            event("2023-05-10 09:01"),
            event("2023-06-01", diagnoses=diagnoses(1)),
            event("2023-01-01", diagnoses=diagnoses(99)),
        ],
        formulations=[dict(drug_code=1255), dict(event_id=2, drug_code=1203)],
    ),
    example(
        "patient_month_history_load",
        "paperwork is no consultation, and the visit entered last counts under any contract",
        "month in_programme consulted visit_id visit_on barthel",
        [
            (day("2023-01-01"), True, False, None, None, None),
            (day("2023-02-01"), False, True, 3, day("2023-02-03"), 15.0),
            (day("2023-03-01"), False, False, 4, day("2023-03-01"), None),
        ],
        encounters=[
            dict(contract_code=8, plan_code=10),
            dict(contract_code=44),
            dict(),
        ],
        code_lists=[code("action", 5, category="administrative")],
        care_events=[
            event("2023-01-31 23:59", action_code=5),
            event("2023-02-20", action_code=83, encounter_id=2),
            event("2023-02-03", action_code=83, encounter_id=3),
            event("2023-03-01", action_code=83, encounter_id=3),
        ],
        chart_values=[
            value("scale", 11, item, points, event_id=visit_id)
            for visit_id, item, points in [(2, 1, 1.0), (3, 1, 5.0), (3, 2, 10.0)]
        ],
    ),
]
