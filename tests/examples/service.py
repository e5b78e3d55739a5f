from decimal import Decimal

from tests.examples import example
from tests.support import day, sheet, workbook

JANUARY = day("2023-01-01")

EXAMPLES = [
    example(
        "indicator_scorecard",
        "goals compare in exact decimals, and a missing value counts as zero",
        "indicator comparison goal unit actual met",
        [
            ("a", "==", 0.9, "%", 0.9, True),
            ("b", "<", 1200.0, "$", 1200.0, False),
            ("c", ">", 0.07, "%", 0.07, False),
            ("d", "<=", 3.0, "Otro", None, True),
            ("e", ">=", 0.0, "Otro", -1.0, False),
        ],
        sheet_rows=sheet(
            "indicators",
            [
                *[[]] * 7,
                [*["x"] * 6, "2023-01-01", None],
                ["1", "", "a", "", "", "== 90%", "0,90", "stray"],
                ["2", "", "b", "", "", "< $1,200M", "1200"],
                ["3", "", "c", "", "", "> 7%", "0.07"],
                ["4", "", "d", "", "", "<= 3", "n/d"],
                ["5", "", "e", "", "", "Por definir", "-1"],
                ["x", "", "retired", "", "", ">= 1", "1"],
            ],
        ),
    ),
    example(
        "site_attendance_load",
        "a later upload corrects a figure instead of adding to it",
        "upload_id period visits capacity",
        [(2, JANUARY, 7, 0)],
        sheet_rows=[
            *sheet("site_attendance", [["Mes", "Atenciones"], ["2023-01-01", "5"]]),
            *sheet(
                "site_attendance",
                [["Semana", "Mes", "Atenciones"], ["1/1/2023", "x", "7.9"]],
                2,
            ),
        ],
    ),
    example(
        "activity_indicators_consolidate",
        "long and wide sheets end up alike",
        "concept cell_no detail site quantity",
        [
            ("Enfermeria", 3, "Curación", "Norte", 4),
            ("Triage", 1, "I", "GENERAL", 0),
            ("Satisfaccion", 2, "Trato-Bueno", "GENERAL", 9),
        ],
        sheet_rows=[
            row
            for sheet_no, (sheet_name, rows) in enumerate(
                {
                    "Enfermeria": [["x"], ["Norte", "2023-01-01", "Curación", "4"]],
                    "Triage": [["Fecha", "I", None], ["2023-01-01", "-", "5"]],
                    "Satisfaccion": [
                        ["Fecha", "Tema", "Bueno"],
                        ["2023-01-01", "Trato", "9"],
                    ],
                    "Notas": [["x"], ["y"]],
                }.items()
            )
            for row in sheet("activities", rows, sheet_no=sheet_no, name=sheet_name)
        ],
    ),
    example(
        "complaints_load",
        "ages in months are null, and other insurers are filed by unit",
        "age phone insurer unit timely",
        [
            (45, " 300", "OTROS DOMICILIARIA", "U. DOMICILIARIA", "OPORTUNA"),
            (None, "", "OTROS", "OTROS ESPECIALIZADA", "NO OPORTUNA"),
        ],
        sheet_rows=sheet(
            "complaints",
            [
                [
                    "Canal de recepción",
                    "Oportuna",
                    "Atribuible",
                    "Edad",
                    "EPS paciente",
                    "Unidad",
                ]
                + ["Teléfonos"],
                *[["web", "si", "no", "45 años", "Otros", "U. DOMICILIARIA", "cel 300"]]
                * 2,
                ["web", "No oportuna", "SI", "8 MESES", "otros"],
                ["web", "NO", "SI"],
            ],
        ),
    ),
    example(
        "satisfaction_survey_load",
        "the sheet's columns decide how the respondent is named",
        "upload_id response_id respondent rating",
        [(1, "7", "Ana Paz", "Buena"), (1, "8", None, None), (2, "9", "", None)],
        sheet_rows=[
            *sheet("survey", [["Resumen"], ["x"]]),
            *sheet(
                "survey",
                [
                    [
                        "ID",
                        "Nombre",
                        "Nombre2",
                        "Calificación\nmédica:",
                        "Hora de inicio",
                    ],
                    ["7.0", "Ana", "Paz", "Buena"],
                    ["8", "Eva"],
                ],
                sheet_no=1,
            ),
            *sheet("survey", [["ID", "Hora de inicio"], ["9"]], upload_id=2),
        ],
    ),
    example(
        "upload_freshness_audit",
        "each upload shows the date of its latest data",
        "upload_id data_date",
        [(1, day("2023-05-31")), (2, None)],
        sheet_rows=[
            *sheet("complaints", [["Fecha recepción"], ["2023-05-31"], ["2023-01-01"]]),
            *sheet("complaints", [["Fecha recepción"], ["pronto"]], upload_id=2),
        ],
    ),
    example(
        "attrition_counts",
        "differently typed departures are counted together",
        "site unit role_level role reason departures",
        [
            ("ADMINISTRATIVA", "UNIDAD DOMICILIARIA", "JEFE", "A-B", "NO REPORTA", 2),
            ("", "", "NO REPORTA", "AUXILIAR", "NO REPORTA", 1),
        ],
        sheet_rows=sheet(
            "leavers",
            [
                ["Fecha de retiro", "Función", "Sede", "Unidad/Área"],
                ["2023-01-01", "Jefe - a-b", "Sede admin", "Domiciliaria y primaria"],
                ["1/1/2023", "JEFE-A-B", "ADMINISTRACIÓN", "U. domiciliaria"],
                ["2023-01-01", "Auxiliar"],
                ["pronto", "Auxiliar"],
            ],
        ),
    ),
    example(
        "staff_roster_load",
        "the affiliate's roles are never split",
        "organisation status role_level role branch unit joined_on",
        [
            ("MAIN", "Activos", "Jefe", "Compras", "S/D", "TECNOLOGÍA", None),
            (
                "AFFILIATE",
                "Retirados",
                "No reporta",
                "JefeCompras",
                "S/D",
                "S/D",
                JANUARY,
            ),
        ],
        sheet_rows=[
            *sheet(
                "payroll",
                [["Cédula", "Cargo", "Área"], ["1", "Jefe - Compras", "Calidad"], [""]],
            ),
            *sheet(
                "payroll",
                [
                    ["t"],
                    ["Documento", "Cargo", "Fecha de retiro"],
                    ["2", "Jefe-Compras", "1/1/2023"],
                ],
                sheet_no=3,
            ),
        ],
    ),
    example(
        "contractor_roster_load",
        "affiliates join no earlier than October 2022, and small rates are thousands",
        "organisation document_number joined_on site unit rate",
        [
            (
                "AFFILIATE",
                "5",
                day("2022-10-01"),
                "Varios",
                "UNIDAD PRIMARIA",
                Decimal(499000),
            ),
            ("AFFILIATE", "6", None, "Trabajo en casa", "", Decimal(500)),
        ],
        sheet_rows=sheet(
            "contractors",
            [
                [
                    "ID",
                    "Nombre completo",
                    "Inicio contrato",
                    "Sede",
                    "Unidad de negocio",
                ]
                + ["Tarifa ajustada 2023", "Valor contrato"],
                [
                    "5.00",
                    "Ana",
                    "2021-01-01",
                    "Norte y Sur",
                    "primaria",
                    "499 / hora",
                    "9",
                ],
                ["6", "Eva", None, "REMOTO, Sur", None, "n/d", "500"],
                ["7"],
            ],
            name="OPS FILIAL",
        ),
    ),
    example(
        "approved_positions_load",
        "a later figure replaces an earlier one, and keys left out stay",
        "file_id unit role positions approved_on remark",
        [
            (2, "NORTE", "JEFE - A", 0.0, None, None),
            (1, None, "MÉDICO", 1.5, JANUARY, "a\nb"),
        ],
        workbook_files=[
            workbook(
                "approved_positions",
                Hoja=[
                    [
                        "Unidad",
                        "Cargo",
                        "Plazas aprobadas",
                        "Fecha de aprobación",
                        "Observaciones",
                    ],
                    ["Norte", "Jefe - a", 2, 44927, "x"],
                    [None, "Médico", 1.5, 44927, "a\nb"],
                ],
            ),
            workbook(
                "approved_positions",
                Hoja=[["Plazas aprobadas", "Área", "Cargo"], [0, " norte", "JEFE - A"]],
            ),
        ],
    ),
]
