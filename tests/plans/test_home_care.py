import csv
from datetime import date
from pathlib import Path

import pytest

from caremart.plans.dimensions.people import patient_contact_sheet
from caremart.plans.homecare.admissions import medical_visit_due
from caremart.plans.homecare.master_sheet import home_care_master_sheet
from caremart.plans.homecare.monthly_export import (
    DATE_COLUMNS,
    HOME_CARE_SHEET,
    home_care_sheet_export,
)
from caremart.plans.homecare.orders import specialist_visits_after_order
from caremart.plans.homecare.wide_report import SUBMISSION, home_care_submission_export
from tests.support import at, run_reference_sql

NEUROLOGY = [
    dict(kind="product", code=1, legal_code="890274", name="Consulta, neurología"),
    dict(kind="action", code=2, legal_code="HCC047"),
]


def test_exported_row_includes_all_admission_details(spark, source_of):
    # The note and contact are synthetic test data.
    note = 'dice "bien",\nsin dolor'
    source = source_of(
        people=[
            dict(given_name_1="Ana", contacts=[None, dict(kind="CEL", address="555")])
        ],
        encounters=[dict(), dict(), dict(patient_id=99)],
        code_lists=NEUROLOGY,
        care_events=[
            dict(encounter_id=1, action_code=405, note=note),
            dict(encounter_id=2),
            dict(encounter_id=3),
            dict(action_code=83, recorded_at=at("2023-01-31")),
            dict(action_code=2, recorded_at=at("2023-05-10 09:00")),
            dict(action_code=2, recorded_at=at("2023-05-31 23:59")),
        ],
        formulations=[dict(product_code=1, quantity=2), dict(product_code=1)],
    )
    rows = home_care_sheet_export(spark, source).orderBy("line_no").collect()

    def get_column_values(name):
        return [row[name] for row in rows]

    assert get_column_values("encounter_id") == [1, 2]
    assert get_column_values("mobile") == ["555", "555"]
    assert get_column_values("due_on") == ["28/02/2023"] * 2
    assert get_column_values("referrals") == ["Consulta, neurología", None]
    assert get_column_values("neurology_ordered") == [2, 0]
    assert get_column_values("neurology_visits") == [1, 2]
    assert get_column_values("follow_up_note") == [note, None]


@pytest.fixture(scope="module")
def exported(spark, data_dir):
    return [
        row.asDict()
        for row in home_care_sheet_export(spark, data_dir / "sf0.01").collect()
    ]


@pytest.mark.parametrize(
    ("part", "its_key", "our_key"),
    [
        (home_care_master_sheet, "encounter_id", "encounter_id"),
        (medical_visit_due, "encounter_id", "encounter_id"),
        (patient_contact_sheet, "user_id", "patient_id"),
    ],
)
def test_export_matches_reference_sql_of_component_jobs(
    exported, data_dir, part, its_key, our_key
):
    columns, rows = run_reference_sql(part, data_dir / "sf0.01")
    expected_by_key = {
        row[columns.index(its_key)]: dict(zip(columns, row)) for row in rows
    }
    if part is home_care_master_sheet:
        assert len(exported) == len(expected_by_key)
    else:
        columns = [name for name in columns if name not in (its_key, "line_no")]

    def format_value(name, value):
        return (
            f"{value:%d/%m/%Y}"
            if name in DATE_COLUMNS and isinstance(value, date)
            else value
        )

    for row in exported:
        expected_values = [
            format_value(name, expected_by_key[row[our_key]][name]) for name in columns
        ]
        assert [row[name] for name in columns] == expected_values


@pytest.mark.parametrize(
    ("job", "report"),
    [
        (home_care_sheet_export, HOME_CARE_SHEET),
        (home_care_submission_export, SUBMISSION),
    ],
)
def test_row_order_is_preserved_across_csv_files(
    spark, source_of, warehouse, warehouse_dir, configure, job, report
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    source = source_of(
        people=[dict()],
        encounters=[dict(office_code=1, contract_code=76)] * 120,
        care_events=[dict(encounter_id=encounter_id) for encounter_id in range(1, 121)],
    )
    job(spark, source, warehouse_dir)
    (folder,) = warehouse.folders(report)
    files = [
        path.read_text().splitlines() for path in sorted(Path(folder).glob("*.csv"))
    ]
    assert len(files) > 1
    line_numbers = [
        int(row["line_no"]) for lines in files for row in csv.DictReader(lines)
    ]
    assert line_numbers == list(range(1, 121))


def test_specialist_visits_avoid_join_explosion_on_skewed_patient(spark, source_of):
    """Joining every admission to every visit would require 900 million comparisons."""
    count = 30_000
    source = source_of(
        encounters=[dict()] * count,
        care_events=[dict(action_code=2)] * count,
        code_lists=NEUROLOGY,
    )
    visits_df = (
        specialist_visits_after_order(spark, source)
        .groupBy("specialty", "visits")
        .count()
    )
    assert sorted(visits_df.collect()) == [
        ("neurology", count, count),
        ("physiatry", 0, count),
    ]
