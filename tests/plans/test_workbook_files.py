"""Tests for loads from binary workbooks. All workbooks, including corrupt ones, are synthetic."""

from caremart.plans.finance.home_prices import HOME_PRICES, home_price_list_load
from caremart.plans.operations.workbook_files import (
    REJECTED_WORKBOOKS,
    SHEET_ROWS,
    workbook_file_ingest,
)
from caremart.plans.scheduling.waiting_goals import waiting_goal_load
from caremart.plans.service.activity import site_attendance_load
from caremart.plans.workforce.positions import approved_positions_load
from caremart.sources import Sources
from caremart.sources.landing import land
from caremart.sources.workbooks import Sheets
from caremart.time_window import TimeWindow
from tests.support import at, to_multiset, land_file, sheet, workbook


def test_ingest_is_idempotent_and_output_is_readable_as_uploads(
    spark, source_of, warehouse, warehouse_dir
):
    valid_file = workbook("goals", Hoja=[["Meta"], [3]])
    source = source_of(
        workbook_files=[
            valid_file,
            valid_file | dict(content=valid_file["content"][:-30]),
            valid_file,
        ]
    )
    for _ in range(2):
        workbook_file_ingest(spark, source, warehouse_dir)
    goals_df = Sheets(warehouse.read(SHEET_ROWS)).by_heading(goal="meta")
    assert to_multiset(goals_df.select("upload_id", "goal")) == to_multiset(
        [(1, "3"), (3, "3")]
    )
    assert to_multiset(
        warehouse.read(REJECTED_WORKBOOKS).select("file_id")
    ) == to_multiset([(2,)])


def test_backfilled_upload_and_empty_load_leave_goals_unchanged(
    spark, source_of, warehouse_dir
):
    def make_upload(days, landed_at):
        return workbook("waiting_goals", Hoja=[["CUPS", "Meta"], [1, days]]) | {
            "landed_at": landed_at
        }

    source = source_of(
        workbook_files=[
            make_upload(5, at("2023-02-01")),
            make_upload(9, at("2023-01-01")),
        ]
    )
    for month in ("2023-02", "2023-01", "2022-12"):
        goals_df = waiting_goal_load(
            spark, source, warehouse_dir, TimeWindow.month(month)
        )
        assert to_multiset(
            goals_df.select("procedure_code", "goal_days")
        ) == to_multiset([("1", 5.0)])


def test_price_load_handles_schema_drift_and_rejects_files_missing_the_sheet(
    spark, source_of, warehouse, warehouse_dir
):
    first_sheet = [
        ["CUPS", "Requiere autorización", "Transporte", "EPP"],
        [1, True, 10, 20],
    ]
    second_sheet = [["CUPS", "Price", "Transporte"], [2, "x", 30]]
    files = [
        workbook("home_prices", DOMICIALIARIA=first_sheet),
        workbook("home_prices", Otra=first_sheet),
    ]
    home_price_list_load(spark, source_of(workbook_files=files), warehouse_dir)
    assert {"transporte", "epp"}.isdisjoint(warehouse.read(HOME_PRICES).columns)
    assert to_multiset(
        warehouse.read(REJECTED_WORKBOOKS).select("file_id", "problem")
    ) == to_multiset([(2, "has no sheet 'DOMICIALIARIA'")])

    new_files = [workbook("home_prices", DOMICIALIARIA=second_sheet) | dict(file_id=3)]
    home_price_list_load(
        spark, source_of(workbook_files=new_files), warehouse_dir, drop=None
    )
    prices_df = warehouse.read(HOME_PRICES)
    assert to_multiset(
        prices_df.select("file_id", "requiereAutorizacion", "price_2", "transporte")
    ) == to_multiset([(1, "True", None, None), (3, None, "x", "30")])


def test_goal_position_and_price_loads_read_landed_workbooks(spark, tmp_path):
    files_by_load = {
        waiting_goal_load: workbook("waiting_goals", Hoja=[["CUPS", "Meta"], [1, 3]]),
        approved_positions_load: workbook(
            "approved_positions", Hoja=[["Plazas aprobadas"], [3]]
        ),
        home_price_list_load: workbook(
            "home_prices", DOMICIALIARIA=[["Valor actividad"], [3]]
        ),
    }
    for file_id, file in enumerate(files_by_load.values()):
        land_file(
            tmp_path / "drop",
            file_id,
            file_name="a.xlsx",
            landed_at=at("2023-01-01"),
            **file
        )
    land(Sources(spark, str(tmp_path / "source")), tmp_path / "drop")
    for file_id, load in enumerate(files_by_load):
        (row,) = load(spark, str(tmp_path / "source")).collect()
        assert row.file_id == file_id and 3.0 in row[2:]


def test_downstream_load_reads_ingested_workbooks(spark, source_of, warehouse_dir):
    headers = ["Sede", "Mes", "Atenciones"]
    source = source_of(
        workbook_files=[workbook("site_attendance", Hoja=[headers, ["Sur", 45000, 4]])],
        sheet_rows=sheet(
            "site_attendance", [headers, ["Norte", "45000", "5"]], upload_id=9
        ),
    )
    for target_dir, expected_visits in ((warehouse_dir, [4]), (source, [4, 5])):
        workbook_file_ingest(spark, source, target_dir)
        assert to_multiset(
            site_attendance_load(spark, target_dir).select("visits")
        ) == to_multiset(zip(expected_visits))
