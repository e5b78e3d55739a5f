"""Tests for side tables that jobs write besides their main output. Malformed files are synthetic."""

import json
from decimal import Decimal

import pytest

from caremart.plans.clinical import measurements
from caremart.plans.dimensions import places
from caremart.plans.fees import visit_fees
from caremart.plans.finance import claims, market, sales, statements
from caremart.plans.homecare import therapies
from caremart.plans.pharmacy import prescriptions
from caremart.plans.service import activity, feedback
from caremart.sinks import Warehouse
from tests.support import at, to_multiset, day, sheet


@pytest.fixture
def samples(data_dir):
    return str(data_dir / "sf0.01")


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (measurements.vital_signs_extract, measurements.VITAL_SIGNS),
        (statements.commercial_budget_load, statements.CONTRACT_CLASSES),
        (activity.activity_indicators_consolidate, activity.ACTIVITY_DETAILS),
        (therapies.therapy_order_sheets_load, therapies.SHARED_THERAPY_ORDERS),
        (sales.sales_phase_timeline, sales.REPORTS[sales.DEALS]),
    ],
    ids=lambda value: getattr(value, "name", None),
)
def test_derived_table_matches_distinct_fact_values(
    spark, samples, warehouse, warehouse_dir, job, table
):
    fact_df = job(spark, samples, warehouse_dir)
    derived_df = warehouse.read(table).dropna()
    assert (
        to_multiset(derived_df)
        == to_multiset(fact_df.select(*derived_df.columns).dropna().distinct())
        != to_multiset([])
    )


def test_flagged_visits_are_copied_to_secondary_warehouse(spark, samples, tmp_path):
    fees_df = visit_fees.home_visit_fees(spark, samples, second_store_dir=str(tmp_path))
    copied_df = Warehouse(spark, str(tmp_path)).read(visit_fees.SHARED_THERAPY_VISITS)
    assert (
        to_multiset(copied_df)
        == to_multiset(fees_df.where("copied").drop("copied"))
        != to_multiset([])
    )


def test_profit_and_loss_is_partitioned_by_business_unit(
    spark, samples, warehouse, warehouse_dir
):
    rows = statements.profit_loss_unpivot(spark, samples, warehouse_dir).collect()
    partition_dirs = warehouse.folders(statements.PROFIT_AND_LOSS)
    assert {path.rpartition("=")[2] for path in partition_dirs} == {
        row.business_unit for row in rows
    }


@pytest.mark.parametrize(
    ("job", "folder", "good_lines", "table"),
    [
        (claims.claim_files_load, "claims", "," * 16, claims.REJECTED_CLAIM_LINES),
        (
            market.population_segments_load,
            "segments",
            "a,b\n1,2",
            market.SKIPPED_POPULATION_LINES,
        ),
        (
            places.town_dim_load,
            "towns",
            "cod_mpio;cod_dpto\n1;2",
            places.SKIPPED_TOWN_LINES,
        ),
    ],
)
def test_malformed_lines_are_quarantined_with_file_name(
    spark, source_of, warehouse, warehouse_dir, job, folder, good_lines, table
):
    landed_file = dict(
        folder=folder, file_name="dep_1.csv", content=f"{good_lines}\nshort".encode()
    )
    assert job(spark, source_of(landed_files=[landed_file]), warehouse_dir).count() == 1
    assert to_multiset(
        warehouse.read(table).select("file_name", "line")
    ) == to_multiset([("dep_1.csv", "short")])


def test_prescription_lines_are_typed_and_unreadable_files_reported(
    spark, source_of, warehouse, warehouse_dir
):
    def make_landed_file(*medicines):
        document = {"prescripcion": {"NoPrescripcion": "1"}, "medicamentos": medicines}
        return dict(folder="prescriptions", content=json.dumps([document, {}]).encode())

    files = [
        make_landed_file(
            {"ConOrden": None, "Dosis": "1"}, {"ConOrden": 2, "Dosis": "n/a"}, None
        ),
        make_landed_file(
            {"ConOrden": 0, "Dosis": "0,5"}, {"ConOrden": 0, "Dosis": "9"}
        ),
        dict(folder="prescriptions", content=b'[{"prescripcion": '),
    ]
    prescriptions.prescription_shred_load(
        spark, source_of(landed_files=files), warehouse_dir
    )
    medicines_df = warehouse.read(prescriptions.LINE_KINDS[0].table)
    assert to_multiset(medicines_df.select("order_no", "dose")) == to_multiset(
        [(0, 0.5), (2, None)]
    )
    assert to_multiset(
        warehouse.read(prescriptions.UNREADABLE_FILES).select("file_id")
    ) == to_multiset([(3,)])


def test_single_prescription_correction_does_not_rewrite_existing_files(
    spark, data_dir, source_of, warehouse, warehouse_dir
):
    load = prescriptions.prescription_shred_load
    prescription_no = (
        load(spark, str(data_dir / "sf0.1"), warehouse_dir).first().prescription_no
    )
    tables = [prescriptions.HEADERS, *[kind.table for kind in prescriptions.LINE_KINDS]]
    base_dirs = [warehouse.folders(table) for table in tables]

    document = {
        "prescripcion": {"NoPrescripcion": prescription_no, "EstPres": 77},
        "medicamentos": [{}],
    }
    correction = dict(folder="prescriptions", content=json.dumps([document]).encode())
    source = source_of(landed_files=[correction | dict(landed_at=at("2030-01-01"))])
    assert load(spark, source, warehouse_dir).where("status = 77").count() == 1
    assert [warehouse.folders(table)[:1] for table in tables] == base_dirs


def test_new_contracts_load_writes_deduplicated_contracts(
    spark, source_of, warehouse, warehouse_dir
):
    rows = [
        ["NIT", "Programa", "Ingreso mes"],
        ["1.0", "Niñez", "10.5"],
        ["1", "NINEZ", "10.50"],
    ]
    source = source_of(sheet_rows=sheet("new_contracts", rows))
    sales.new_contracts_load(spark, source, warehouse_dir)
    contracts_df = warehouse.read(sales.NEW_CONTRACTS).select(*sales.NEW_CONTRACTS.key)
    assert to_multiset(contracts_df) == to_multiset(
        [("1", "NINEZ", None, Decimal("10.50"))]
    )


def test_stale_upload_audit_is_idempotent(spark, source_of, warehouse, warehouse_dir):
    source = source_of(
        sheet_rows=[
            *sheet("complaints", [["Fecha recepción"], ["2023-05-31"]], upload_id=1),
            *sheet(
                "complaints",
                [["Fecha recepción"], ["2023-05-30"], ["pronto"]],
                upload_id=2,
            ),
            *sheet("survey", [["Resumen"]], upload_id=3),
        ]
    )
    for _ in range(2):
        feedback.upload_freshness_audit(spark, source, warehouse_dir)
    assert to_multiset(warehouse.read(feedback.STALE_UPLOADS)) == to_multiset(
        [
            (2, day("2023-05-30"), "Data retrasada", "complaints", day("2023-06-01")),
            (3, None, "Data retrasada", "survey", day("2023-06-01")),
        ]
    )
