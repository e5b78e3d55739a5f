import pytest

from caremart.plans.bookings import code_repair, site_bookings, visits
from caremart.plans.dimensions.shared_patients import SHARED_PATIENTS
from caremart.plans.fees.primary_care import primary_care_fee_statement
from tests.support import to_multiset, sheet

CATALOGUE = {
    "890274": "CONSULTA PRIMERA VEZ EN NEUROLOGÍA",
    "890374": "Consulta control en neurologia",
    "890201": "CONSULTA PRIMERA VEZ EN MEDICINA GENERAL",
    "870111": "TERAPIA FÍSICA",
}
# (patient, raw service text, booked specialty, expected code, expected repair method)
DELIVERED_SERVICE_CASES = [
    ("1", "CE-890374", "neurología", "890374", "valid"),
    ("1", "CE-111111", " NEUROLOGIA ", "890274", "specialty"),
    ("1", None, "nan", "890274", "patient"),
    ("2", "5 CE-890374 890201 (x)", "Neurologia", "890374", "text"),
    ("2", "890201a", "Medicina general", "890201", "text"),
    ("2", None, None, "NO DATA", "unresolved"),
    ("3", "870111", None, "870111", "valid"),
    ("3", "18902740", "TERAPIA", "18902740", "unresolved"),
    ("4", None, "N%", "NO DATA", "unresolved"),
    (None, "890274", "NEUROLOGIA", "890274", "valid"),
    (None, None, None, "NO DATA", "unresolved"),
]


@pytest.fixture
def regional_source(source_of):
    headers = ["Sede de U.O.", "Tip. doc. identifica", "Fecha citación"]
    headers += ["Núm. Identificación", "Prestación"]
    products = [
        dict(
            kind="product",
            code=code,
            legal_code=f" {legal_code}",
            name=CATALOGUE[legal_code],
        )
        for code, legal_code in enumerate([*CATALOGUE, "890274"])
    ]
    numbered_cases = list(enumerate(DELIVERED_SERVICE_CASES, 1))
    rows = [
        ["Sur", "CC", f"2023-01-{row_no:02d}", *row[:2]]
        for row_no, row in numbered_cases
    ]
    return source_of(
        sheet_rows=sheet("regional", [headers, *rows]),
        regional_specialties=[
            dict(upload_id=1, row_no=n, specialty=row[2]) for n, row in numbered_cases
        ],
        code_lists=products,
    )


def test_procedure_codes_are_repaired_only_when_a_rule_matches(
    spark, regional_source, warehouse, warehouse_dir
):
    repaired_df = code_repair.procedure_code_repair(
        spark, regional_source, warehouse_dir
    )
    actual = repaired_df.orderBy("row_no").select("procedure_code", "method").collect()
    assert list(map(tuple, actual)) == [row[3:] for row in DELIVERED_SERVICE_CASES]
    assert {"site", "wait_days"} < set(
        warehouse.read(code_repair.REPAIRED_APPOINTMENTS).columns
    )


def test_repairs_can_be_filtered_by_specialty(spark, regional_source):
    repaired_df = code_repair.procedure_code_repair(
        spark, regional_source, specialties=["MEDICINA GENERAL"]
    )
    changed_df = repaired_df.where("method NOT IN ('valid', 'unresolved')")
    assert to_multiset(
        changed_df.select("original_code", "procedure_code")
    ) == to_multiset([("890201A", "890201")])
    assert repaired_df.where("method = 'valid'").count() == 3


def test_incremental_repair_by_specialty_matches_combined_repair(
    spark, regional_source, warehouse, warehouse_dir
):
    def run_repair(specialties, output_dir=warehouse_dir):
        job = code_repair.procedure_code_repair
        return to_multiset(
            job(spark, regional_source, output_dir, specialties=specialties)
        )

    first_result = run_repair("Neurología")
    combined_result = run_repair("MEDICINA GENERAL")
    assert (
        first_result
        != combined_result
        == run_repair("NEUROLOGIA, MEDICINA GENERAL", output_dir=None)
    )

    folders = warehouse.folders(code_repair.REPAIRED_APPOINTMENTS)
    assert run_repair("NEUROLOGIA") == combined_result
    assert warehouse.folders(code_repair.REPAIRED_APPOINTMENTS) == folders


def test_patient_attributes_come_from_latest_booking(
    spark, source_of, warehouse, warehouse_dir
):
    headers = ["ID", "TipoIdentificacion", "NumeroIdentificacion", "Title", "Sexo"]
    older_rows = sheet(
        "bookings", [headers, ["1", "C.C.", "1.234", "Old", "m"], ["2", "", "", "X"]]
    )
    newer_rows = sheet(
        "bookings", [headers, ["3", "cédula", "No. 1234", "New", "f"]], upload_id=2
    )
    site_bookings.booking_sheets_load(
        spark, source_of(sheet_rows=older_rows + newer_rows), warehouse_dir
    )
    assert to_multiset(warehouse.read(SHARED_PATIENTS)) == to_multiset(
        [
            (2, 1, "CC", "1234", "NEW", "FEMENINO", None),
            (1, 2, "", "NO DATA", "X", "", None),
        ]
    )


def test_dropped_visit_rows_are_counted(spark, source_of, warehouse, warehouse_dir):
    complete_row = ["site", "service", "", "", "doctor", "", "", "1"]
    source = source_of(
        sheet_rows=sheet(
            "visits", [["headings"], complete_row, complete_row[:5], [" "]]
        )
    )
    assert visits.visit_sheets_load(spark, source, warehouse_dir).count() == 1
    assert to_multiset(warehouse.read(visits.DROPPED_VISIT_ROWS)) == to_multiset(
        [(1, 2, 1)]
    )


def test_fee_statement_deduplicates_reuploaded_bookings(
    spark, source_of, warehouse_dir
):
    booking = [
        ["ID", "FechaInicioCita", "Profesional"],
        ["1", "2023-08-01", " ana  PAZ"],
    ]
    rates = [
        ["ID", "Valor contrato", "Tarifa ajustada 2023"],
        ["55.0", "30.000", "60 / hora"],
    ]
    payroll = [
        ["Cédula", "Fecha ingreso", "Fecha retiro"],
        ["55", "2023-01-01", "1/8/2023"],
    ]
    rows = [
        *sheet("bookings", booking),
        *sheet("contractors", rates, upload_id=2),
        *sheet("payroll", payroll, upload_id=3),
    ]
    people = [dict(given_name_1="Ana", family_name_1="Paz", document_number="55")]
    for uploads in (rows, rows + sheet("bookings", booking, upload_id=4)):
        source = source_of(sheet_rows=uploads, people=people)
        statement_df = primary_care_fee_statement(spark, source, warehouse_dir)
    payments_df = statement_df.select(
        "upload_id", "professional_id", "pay_type", "rate", "on_payroll"
    )
    assert to_multiset(payments_df) == to_multiset([(1, 1, "Minutos", 1000.0, "SI")])
