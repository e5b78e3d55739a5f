from decimal import Decimal

from tests.examples import example, landed
from tests.support import day, sheet, workbook


def prepend_title_rows(heading_row, *rows):
    """Prepend placeholder title rows so that the header is at index ``heading_row``."""
    return [*[["título"]] * heading_row, *rows]


def budget(upload_id, landed_on, months, amounts):
    rows = prepend_title_rows(
        1, ["clase", "unidad", *months], ["Nuevos programas", "", *amounts]
    )
    return sheet("budget", rows, upload_id, landed_on)


def make_claim_line(provider, visit_date, price):
    return f'F1,{provider},CC,007,{visit_date},,890201,10,,"J45,9",,,,1,{price},,'


BILLING_HEADERS = [
    "NIT",
    "Cliente",
    "Servicio",
    "Clase",
    "Tipo",
    "FACTURACIÓN MAYO 2023",
    "Junio 2023",
]

EXAMPLES = [
    example(
        "billing_sheets_load",
        "clients fill down, share their least tax id, and are corrected by a later upload",
        "upload_id tax_id client month service classification amount",
        [
            (2, None, "ALFA", day("2023-05-01"), "Terapia", None, 11.0),
            (1, "800", "ALFA", day("2023-06-01"), "Terapia", "NUEVAS REGIONES", None),
            (1, "800", "ALFA", day("2023-05-01"), "Visita", None, 30.0),
            (1, "800", "ALFA", day("2023-06-01"), "Visita", None, -40.5),
        ],
        sheet_rows=[
            *sheet(
                "billing",
                prepend_title_rows(
                    4,
                    [*BILLING_HEADERS, "TOTAL"],
                    [None, "unidades"],
                    [
                        "900",
                        "Alfa",
                        "Terapia",
                        "Nueva region",
                        "Evento",
                        "10",
                        "n/d",
                        "10",
                    ],
                    ["800.0", None, "Visita", "Otra", "Evento", "30", "-40.5", "70"],
                    [None, "Totales", None, None, None, "40", "40", "80"],
                ),
            ),
            *sheet(
                "billing",
                prepend_title_rows(
                    4,
                    BILLING_HEADERS[:6],
                    [],
                    [None, "ALFA", "Terapia", None, "Evento", "11"],
                ),
                upload_id=2,
            ),
        ],
    ),
    example(
        "profit_loss_unpivot",
        "a blank is zero, junk is null, and subtotals and the budget sheet are left out",
        "cell_no business_unit cost_centre concept month amount",
        [
            (1, "Dom", "Norte", "Ventas", day("2023-01-01"), 5.5),
            (2, "Dom", "Norte", "Ventas", None, None),
            *[
                (cell_no, "Dom", "Norte", "Ventas", None, 0.0)
                for cell_no in range(3, 25)
            ],
        ],
        sheet_rows=[
            row
            for sheet_no, sheet_name in enumerate(["Norte", "Ppto"])
            for row in sheet(
                "profit_loss",
                prepend_title_rows(
                    9,
                    ["", "Ene-23", "FEB-23"],
                    ["Ventas", "5.5", "-"],
                    ["Utilidad bruta", "1"],
                ),
                sheet_no=sheet_no,
                name=sheet_name,
                file="Dom_2023.xlsx",
            )
        ],
    ),
    example(
        "commercial_budget_load",
        "goals are whole numbers, and the sum row never appears",
        "cell_no classification month amount",
        [
            (2, "NUEVOS", day("2023-01-01"), 10),
            *[(cell_no, "NUEVOS", None, None) for cell_no in range(3, 14)],
        ],
        sheet_rows=sheet(
            "budget",
            prepend_title_rows(
                1,
                ["", "", "1/1/2023", "feb"],
                ["Nuevos", "", "10.9", "x"],
                [],
                [],
                ["Suma", "1"],
            ),
        ),
    ),
    example(
        "claim_files_load",
        "scientific notation is undone, and lines that differ only in price collapse",
        "provider_code document_number visit_date diagnosis",
        [
            ("9900180000", "007", day("2023-02-01"), "J45,9"),
            (None, "007", None, "J45,9"),
        ],
        landed_files=[
            landed(
                "claims",
                make_claim_line('"9,90018E+11"', "1/2/2023", 5) + "\nshort,line",
            ),
            landed("claims", make_claim_line("990018000001", "2023-02-01", 6)),
            landed("claims", make_claim_line("01", "31/2/2023", 7)),
        ],
    ),
    example(
        "population_segments_load",
        "files are chosen by name, and repeated lines stay",
        "level month town insured",
        [*[("dep", day("2023-05-01"), None, 12)] * 2, ("mun", None, "Uno, Dos", None)],
        landed_files=[
            landed(
                "segments",
                "anio,mes,cantidad\n2023,MAYO,12.7\n2023,MAYO,12.7\n1",
                "dep_1.csv",
            ),
            landed("segments", 'mes,municipio\nmayo,"Uno, Dos"', "mun_1.csv"),
            landed("segments", "anio\n2023", "DEP_2.csv"),
        ],
    ),
    example(
        "tariff_catalog_load",
        "travel is spread over 188 hours",
        "hiring specialty travel net_rate patients_per_hour",
        [
            ("Nómina", "Médico", 376.0, 102.0, None),
            ("Nómina", "Auxiliar", None, 50.0, None),
            ("OPS", "Fisiatría", None, 70.0, 3.0),
        ],
        sheet_rows=[
            *sheet(
                "tariffs",
                [
                    ["Función", "Salario con carga", "Rodamiento"],
                    ["Médico", "100", "376"],
                    ["Auxiliar", "50"],
                ],
                name="VALOR HORA NOMINA",
            ),
            *sheet(
                "tariffs",
                [
                    ["Especialidad", "Tarifa ajustada", "Pacientes por hora"],
                    ["Fisiatría", "70", "3"],
                ],
                sheet_no=1,
                name="TARIFAS OPS",
            ),
            *sheet("tariffs", [["Función"], ["Otra"]], sheet_no=2, name="Notas"),
        ],
    ),
    example(
        "drug_price_list_load",
        "dots mark thousands, and a pack is all the digits of its factor",
        "pack_units unit_price pack_price",
        [(310, Decimal("1234.50"), Decimal(4826)), (None, None, None)],
        sheet_rows=sheet(
            "drug_prices",
            prepend_title_rows(
                1,
                ["Factor de conversión", "Valor unitario", "Valor presentación"],
                ["3 x 10", "$ 1.234,50", "4.826"],
                ["1234567890", "-5", "1,234"],
            ),
        ),
    ),
    example(
        "home_price_list_load",
        "only the named sheet counts, money text is no price, and no older price fills it",
        "file_id procedure_code activity price",
        [(2, "007", "CURACIÓN", None), (1, "870111", "TERAPIA", 200.0)],
        workbook_files=[
            workbook(
                "home_prices",
                Portada=[["CUPS"], [1]],
                DOMICIALIARIA=[
                    ["CUPS", "Actividad", "Valor actividad", "Transporte"],
                    ["007", "Curación", 100, 9],
                    [870111, "Terapia", 200, 9],
                ],
            ),
            workbook(
                "home_prices",
                DOMICIALIARIA=[
                    ["Valor actividad", "Actividad", "CUPS"],
                    ["$ 45.000", " curación ", "007.0"],
                ],
            ),
        ],
    ),
    example(
        "sales_phase_timeline",
        "days add up exactly before they are rounded down",
        "phase tax_id estimated_end real_end",
        [
            (
                phase,
                "900",
                day(f"2023-{estimated_end}"),
                day(f"2023-01-0{actual_end_day}"),
            )
            for phase, estimated_end, actual_end_day in [
                (1, "01-08", 1),
                (2, "01-15", 1),
                (3, "01-29", 2),
                (4, "02-12", 2),
                (5, "02-26", 2),
                (6, "03-12", 2),
                (7, "03-22", 5),
            ]
        ],
        sheet_rows=sheet(
            "deals",
            prepend_title_rows(
                2,
                ["headings"],
                [
                    "a",
                    "900-1",
                    "Alfa",
                    "2023-01-01",
                    "0.7",
                    "0.2",
                    "0.1",
                    "-1",
                    "10000",
                    "x",
                    "3",
                ],
                ["b", "901", "Beta", "pronto"],
            ),
        ),
    ),
    example(
        "new_contracts_load",
        "a service takes its client's first contract, whatever the programme",
        "tax_id programme quantity billing_start classification",
        [("1", "NINEZ", 3, day("2023-02-01"), "NUEVO"), (None, "X", None, None, None)],
        sheet_rows=[
            *sheet(
                "new_contracts",
                [
                    ["NIT", "Programa", "Inicio facturación", "Clasificación"],
                    ["1.0", "Otro", "2023-02-01", "Nuevo"],
                    ["1", "Niñez", "2023-03-01", "Viejo"],
                    [None, "X", "2023-04-01", "Sin NIT"],
                ],
            ),
            *sheet(
                "new_contracts",
                [
                    ["NIT", "Programa", "Cantidades"],
                    ["1", "Niñez", "3.9"],
                    ["1", "NINEZ"],
                    [None, "x"],
                ],
                sheet_no=1,
            ),
        ],
    ),
    example(
        "billing_vs_budget",
        "the latest budget counts even if it is blank, and each year starts from nothing",
        "classification month billed clients budget attainment billed_ytd budget_ytd",
        [
            ("NUEVOS PROGRAMAS", day("2023-11-01"), 30.0, 2, 60, 0.5, 30.0, 60),
            ("NUEVOS PROGRAMAS", day("2023-12-01"), 5.0, 1, None, None, 35.0, 60),
            ("NUEVOS PROGRAMAS", day("2024-01-01"), 0.0, 0, 0, None, 0.0, 0),
            (None, day("2023-11-01"), 0.0, 0, None, None, 0.0, 0),
            (None, day("2023-12-01"), 7.0, 1, None, None, 7.0, 0),
        ],
        sheet_rows=[
            *sheet(
                "billing",
                prepend_title_rows(
                    4,
                    [
                        *"abcde",
                        "FACTURACIÓN NOVIEMBRE 2023",
                        "FACTURACIÓN DICIEMBRE 2023",
                    ],
                    ["unidades"],
                    ["1", "Uno", "s", "Nuevo programa", "t", "10", "5"],
                    ["2", "Dos", "s", "Nuevo programa", "t", "20", ""],
                    ["3", "Tres", "s", "Base", "t", "", "7"],
                ),
            ),
            *budget(
                2,
                "2023-09-01",
                ["2023-11-15", "2023-11-01", "2023-12-01"],
                ["60", "9", ""],
            ),
            *budget(
                3,
                "2023-08-01",
                ["2023-11-01", "2023-12-01", "2024-01-01"],
                ["1", "2", "0"],
            ),
        ],
    ),
]
