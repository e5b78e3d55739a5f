import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from caremart.plans.operations.nightly import (
    LOADS,
    nightly_warehouse_run,
    run_pending_loads,
)
from caremart.sinks import Warehouse
from caremart.sinks.audit import LOAD_AUDIT
from caremart.sources.tables import SchemaDriftError, Sources
from tests.support import to_multiset

RUN_DATE = "2024-06-30"


@pytest.fixture
def sources(spark, source_of):
    folder = source_of(
        people=[dict()],
        encounters=[dict()],
        care_events=[dict(encounter_id=1), dict(encounter_id=99), dict()],
        formulations=[dict(event_id=1), dict(event_id=2)],
        dispensations=[dict(detail_id=5), dict(detail_id=5)],
    )
    return Sources(spark, folder)


def test_failed_run_resumes_without_rerunning_completed_loads(
    sources, warehouse, monkeypatch
):
    original_merge_staged = Warehouse.merge_staged

    def fail_on_formulations(self, table):
        if table.name == "fact_formulation":
            raise InterruptedError
        return original_merge_staged(self, table)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Warehouse, "merge_staged", fail_on_formulations)
        run_pending_loads(sources, warehouse, RUN_DATE)
    folders = [warehouse.folders(load.target) for load in LOADS[:3]]

    assert list(run_pending_loads(sources, warehouse, RUN_DATE).values()) == [
        1,
        1,
        1,
        2,
        2,
    ]
    assert [warehouse.folders(load.target) for load in LOADS[:3]] == folders
    assert [warehouse.read(load.target).count() for load in LOADS] == [1] * 5
    assert to_multiset(
        warehouse.read(LOAD_AUDIT).select("feed", "rows_read", "rows_rejected")
    ) == to_multiset(
        zip([load.source for load in LOADS], [1, 1, 3, 2, 2], [0, 0, 2, 1, 1])
    )


def test_next_run_with_empty_sources_preserves_tables(
    spark, sources, source_of, warehouse_dir
):
    nightly_warehouse_run(spark, sources.folder, warehouse_dir, RUN_DATE)
    summary_df = nightly_warehouse_run(spark, source_of(), warehouse_dir, "2024-07-01")
    assert to_multiset(
        summary_df.select("stored_rows", "finished_in_run")
    ) == to_multiset([(1, 1)] * 5)


def test_schema_drift_fails_run_before_any_load(sources, warehouse):
    pq.write_table(pa.table({"detail_id": [1]}), sources.uri("dispensations"))
    with pytest.raises(SchemaDriftError):
        run_pending_loads(sources, warehouse, RUN_DATE)
    assert not warehouse.exists(LOADS[0].target)


def test_paused_run_stages_table_without_merging(sources, warehouse):
    events_table = LOADS[2].target
    completed_loads = run_pending_loads(
        sources, warehouse, RUN_DATE, pause_after_staging=events_table.name
    )
    assert list(completed_loads) == ["dim_person", "fact_encounter"]
    assert warehouse.staged(events_table).count() == 1 and not warehouse.exists(
        events_table
    )


def test_default_run_writes_each_table_once(spark, sources, warehouse, warehouse_dir):
    summary_df = nightly_warehouse_run(spark, sources.folder, warehouse_dir)
    assert not [path for path in summary_df.inputFiles() if sources.folder in path]
    assert {row.finished_in_run for row in summary_df.collect()} == {1}
    assert not any(warehouse.superseded_folders(load.target) for load in LOADS)
