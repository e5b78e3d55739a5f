"""Tests for jobs with configurable columns, targets or filters."""

import pytest

from caremart.plans.clinical.measurements import (
    MEASURED_FIELDS,
    chart_measures_extract,
    configured_latest_values,
    measure_fact,
)
from caremart.plans.dimensions.code_lists import code_list_dims_refresh
from caremart.plans.homecare.master_sheet import home_care_master_sheet
from caremart.plans.homecare.report_fields import (
    FieldStyles,
    ReportField,
    latest_values,
)
from caremart.plans.homecare.wide_report import configured_wide_report, open_admissions
from caremart.plans.operations.extracts import parameterized_sql_extract
from caremart.plans.operations.plain_workbooks import workbook_table_load
from caremart.plans.records import ChartFields
from caremart.sources import Sources
from caremart.time_window import TimeWindow
from tests.support import at, to_multiset, day, sheet

OPEN_ADMISSION = dict(office_code=1, contract_code=76)


def test_configured_report_matches_pivoted_latest_values(spark, data_dir):
    source = str(data_dir / "sf0.01")
    latest_by_key = {
        (row.patient_id, row.field): row.value_text
        for row in configured_latest_values(spark, source).collect()
    }
    report_df = configured_wide_report(spark, source, styles=FieldStyles())
    fields = report_df.columns[3:]
    cells = {
        (row.patient_id, field): row[field]
        for row in report_df.collect()
        for field in fields
    }
    assert len(fields) > 100 and any(cells.values())
    assert cells == {key: latest_by_key.get(key) for key in cells}


def test_report_handles_incomplete_or_duplicate_fields_and_cleared_values(
    spark, source_of
):
    field = dict(kind="report_field", category="custom", form_code=1)
    source = source_of(
        people=[dict()],
        encounters=[
            OPEN_ADMISSION,
            OPEN_ADMISSION | dict(discharged_at=at("2023-06-01")),
        ],
        code_lists=[
            field | dict(code=n, item_code=item)
            for n, item in enumerate([1, 1, 2, None])
        ],
        chart_values=[
            dict(value_text="a"),
            dict(item_code=2, value_text="old"),
            dict(item_code=2),
        ],
    )
    assert [
        row.asDict() for row in configured_wide_report(spark, source).collect()
    ] == [
        dict(encounter_id=1, patient_id=1, document_number=None)
        | dict(entry="a", entry_2="a", entry_3=None, entry_4=None)
    ]


def test_extra_report_fields_add_no_scans_or_shuffles(
    spark, data_dir, capsys, configure
):
    # Disable automatic broadcast joins: they depend on row width, which is not under test.
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})

    def count_scans_and_shuffles(num_fields):
        fields = [
            ReportField(f"f{n}", ChartFields("custom", [n], [1]))
            for n in range(num_fields)
        ]
        sources = Sources(spark, data_dir / "sf0.001")
        latest_values(sources, open_admissions(sources), fields).explain()
        plan = capsys.readouterr().out
        return plan.count("FileScan"), plan.count("Exchange hashpartitioning")

    assert count_scans_and_shuffles(150) == count_scans_and_shuffles(2)


def test_master_sheet_schema_evolves_when_services_change(
    spark, source_of, warehouse_dir
):
    activities = [
        dict(product_code=1, ordered=3, is_active=flag) for flag in (True, True, None)
    ]
    source = source_of(
        people=[dict()],
        encounters=[dict(activities=activities), dict(started_at=at("2023-06-01"))],
        care_events=[dict(encounter_id=1), dict(encounter_id=2)],
        code_lists=[dict(kind="product", code=1, legal_code="X")],
    )
    services = {"speech": "X"}
    home_care_master_sheet(spark, source, warehouse_dir)
    evolved_df = home_care_master_sheet(
        spark, source, warehouse_dir, "2023-05", services
    )
    assert to_multiset(
        evolved_df.select("encounter_id", "speech_ordered", "day_ordered")
    ) == to_multiset([(1, 6, None), (2, None, 0)])
    rebuilt_df = home_care_master_sheet(
        spark, source, warehouse_dir, services=services, rebuild=True
    )
    assert rebuilt_df.columns[-3:] == ["kidney", "speech_ordered", "speech_done"]
    assert rebuilt_df.orderBy("encounter_id").first()[-2:] == (6, 0)


def test_chart_value_is_routed_to_all_matching_targets(
    spark, source_of, warehouse, warehouse_dir
):
    source = source_of(
        encounters=[dict()],
        care_events=[dict(encounter_id=1)],
        chart_values=[dict(item_code=1), dict(item_code=2), dict(section="vital")],
    )
    targets = {
        "all": [ChartFields("custom")],
        "second": [ChartFields("custom", items=[2])],
    }
    chart_measures_extract(spark, source, warehouse_dir, targets=targets)
    assert to_multiset(
        warehouse.read(measure_fact("second")).select("value_id")
    ) == to_multiset([(2,)])
    assert to_multiset(warehouse.read(MEASURED_FIELDS)) == to_multiset(
        [("all", 1, 1), ("all", 1, 2), ("second", 1, 2)]
    )


def test_empty_code_list_preserves_existing_dimension(spark, source_of, warehouse_dir):
    kinds = ["office", "exam"]
    initial_source = source_of(
        code_lists=[dict(kind=kind, code=1) for kind in [*kinds, "plan"]]
    )
    updated_source = source_of(code_lists=[dict(kind="exam", code=2)])
    for source in (initial_source, updated_source):
        dimensions_df = code_list_dims_refresh(
            spark, source, warehouse_dir, "office, exam"
        )
    assert to_multiset(dimensions_df.select("dimension", "code")) == to_multiset(
        [("office", 1), ("exam", 2)]
    )


def test_extract_parameters_prevent_sql_injection(spark, source_of):
    events = [
        dict(encounter_id=encounter_id, practitioner_id=9, recorded_at=at(event_date))
        for encounter_id, event_date in [
            (1, "2023-01-31"),
            (1, "2023-02-01"),
            (2, "2023-02-01"),
        ]
    ]
    encounters = [dict(contract_code=5), dict(contract_code=6)]
    source = source_of(encounters=encounters, care_events=events)
    february = TimeWindow.month("2023-02")
    result_df = parameterized_sql_extract(
        spark, source, window=february, contracts=" 5 ,5,"
    )
    assert to_multiset(result_df) == to_multiset([(9, 1, 1, 0, None)])
    with pytest.raises(ValueError):
        parameterized_sql_extract(spark, source, contracts="5) OR (1=1")


def test_workbook_load_merges_schemas_across_uploads(spark, source_of):
    older_rows = sheet(
        "goals", [["Cliente", "Meta (%)", None], ["a", "1", "stray"], ["b", "x"], [""]]
    )
    newer_rows = sheet("goals", [["Año-Mes", "CLIENTE"], ["45000", "A"]], upload_id=2)
    goals_df = workbook_table_load(
        spark,
        source_of(sheet_rows=older_rows + newer_rows),
        feed="goals",
        sheet="Hoja",
        types={"cliente": "upper", "anio_mes": "date", "meta": "whole"},
        key=["cliente"],
    )
    assert goals_df.columns == ["upload_id", "row_no", "anio_mes", "cliente", "meta"]
    assert to_multiset(goals_df) == to_multiset(
        [(2, 1, day("2023-03-15"), "A", None), (1, 2, None, "B", None)]
    )


def test_headers_map_to_unique_columns_unless_dropped(spark, source_of):
    rows = [
        ["Meta (%)", "%", "Meta", "Row no", "Load ID", "Unnamed: 5"],
        list("abcdef"),
    ]
    source = source_of(sheet_rows=sheet("goals", rows))
    (row,) = workbook_table_load(spark, source, feed="goals", drop="^unnamed").collect()
    assert row.asDict() == dict(
        upload_id=1,
        row_no=1,
        column="b",
        load_id_2="e",
        meta="c",
        meta_2="a",
        row_no_2="d",
    )
