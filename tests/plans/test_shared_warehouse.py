"""All jobs can share a single warehouse without table conflicts."""

import importlib
import pkgutil
from collections import defaultdict

import pytest

from caremart import plans, streaming
from caremart.plans.bookings.site_bookings import BOOKINGS
from caremart.plans.clinical.events import (
    ENCOUNTER_FACT,
    EVENT_FACT,
    encounter_event_facts_load,
)
from caremart.plans.dimensions.shared_patients import SHARED_PATIENTS
from caremart.plans.dimensions.workbook_patients import shared_patient_mart_load
from caremart.plans.operations.nightly import LOADS, nightly_warehouse_run
from caremart.plans.pharmacy import facts
from caremart.sinks import Table, Warehouse
from tests.support import to_multiset, sheet


def test_table_names_are_unique():
    tables_by_name = defaultdict(set)
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            values = vars(importlib.import_module(module_info.name)).values()
            for table in (value for value in values if isinstance(value, Table)):
                tables_by_name[table.name].add(table)
    for load in LOADS:
        tables_by_name[load.target.name].add(load.target)
    assert [name for name, tables in tables_by_name.items() if len(tables) > 1] == []


@pytest.mark.parametrize(
    ("jobs", "tables"),
    [
        (
            [encounter_event_facts_load, nightly_warehouse_run],
            [ENCOUNTER_FACT, EVENT_FACT],
        ),
        (
            [facts.dispensing_fact_load, facts.pharmacy_service_table],
            [facts.DISPENSING_FACT],
        ),
    ],
)
def test_jobs_that_share_a_table_run_in_either_order(
    spark, source_of, tmp_path, jobs, tables
):
    source = source_of(
        encounters=[dict(encounter_id=8)],
        care_events=[dict(encounter_id=8)],
        dispensations=[dict()],
        code_lists=[dict(kind="action", code=1)],
    )

    def run_and_collect(ordered_jobs, subdir):
        for job in ordered_jobs:
            job(spark, source, str(tmp_path / subdir))
        rows = [
            Warehouse(spark, tmp_path / subdir).read(table).collect()
            for table in tables
        ]
        return [row.asDict() for (row,) in rows]

    assert run_and_collect(jobs, "forwards") == run_and_collect(jobs[::-1], "backwards")


def test_interrupted_load_leaves_no_orphan_bookings_and_patients_persist_across_feeds(
    spark, source_of, warehouse, warehouse_dir, monkeypatch
):
    bookings = sheet(
        "bookings", [["TipoIdentificacion", "NumeroIdentificacion"], ["CC", "1"]]
    )
    cohort = sheet(
        "risk_cohort", [["Tipo documento", "Documento"], ["CC", "2"]], upload_id=2
    )
    source = source_of(sheet_rows=bookings + cohort)
    merge_staged = Warehouse.merge_staged

    def fail_on_bookings_merge(self, table):
        if table == BOOKINGS:
            raise InterruptedError
        return merge_staged(self, table)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Warehouse, "merge_staged", fail_on_bookings_merge)
        shared_patient_mart_load(spark, source, warehouse_dir, feeds="bookings")
    assert warehouse.read(SHARED_PATIENTS).count() == 1 and not warehouse.exists(
        BOOKINGS
    )

    for feed in ("bookings", "risk_cohort"):
        patients_df = shared_patient_mart_load(spark, source, warehouse_dir, feeds=feed)
    assert to_multiset(
        patients_df.select("document_number", "cohort_rows", "bookings")
    ) == to_multiset([("1", 0, 1), ("2", 1, 0)])
