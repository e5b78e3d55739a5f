"""Resumable nightly load of the core tables."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caremart.operators.frames import stack
from caremart.plans.clinical.events import (
    ENCOUNTER_DETAIL_COLUMNS,
    ENCOUNTER_FACT,
    EVENT_DETAIL_COLUMNS,
    EVENT_FACT,
)
from caremart.sinks import Table, Warehouse
from caremart.sinks.audit import (
    LOAD_AUDIT,
    LoadMetrics,
    LoadMetricsObserver,
    record_loads,
)
from caremart.sinks.journal import Journal
from caremart.sources import Sources


@dataclass(frozen=True)
class Load:
    """One table load in the nightly batch.

    Attributes:
        source: The source table.
        target: The table to merge into.
        parent: A previously loaded table that must contain each row's parent; orphans are skipped.
        left_out: Source columns excluded from the target.
        has_copies: Whether the source contains duplicate rows.
    """

    source: str
    target: Table
    parent: Table | None = None
    left_out: tuple[str, ...] = ()
    has_copies: bool = False

    def stage(self, sources: Sources, warehouse: Warehouse) -> LoadMetrics:
        """Stage the source rows, collecting read and rejected counts in the same scan."""
        df = sources.table(self.source).drop(*self.left_out)
        columns, occurrences, is_valid = df.columns, 1, F.lit(True)
        if self.has_copies:
            df = df.groupBy(*columns).count()
            occurrences = F.col("count")
        if self.parent:
            parent_keys = warehouse.read(self.parent).select(
                *self.parent.key, is_valid.alias("known")
            )
            df, is_valid = df.join(
                parent_keys, list(self.parent.key), "left"
            ), F.isnotnull("known")
        date_column = self.target.dated_by
        observer = LoadMetricsObserver(
            is_valid, F.col(date_column) if date_column else F.lit(None), occurrences
        )
        warehouse.stage(
            self.target,
            df,
            lambda final_df: observer.watch(final_df)
            .where(is_valid)
            .drop("count", "known"),
        )
        return observer.figures()


LOADS = (
    Load("people", Table("dim_person", key=("user_id",))),
    Load("encounters", ENCOUNTER_FACT, left_out=ENCOUNTER_DETAIL_COLUMNS),
    Load(
        "care_events", EVENT_FACT, parent=ENCOUNTER_FACT, left_out=EVENT_DETAIL_COLUMNS
    ),
    Load(
        "formulations",
        Table("fact_formulation", key=("formulation_id",), dated_by="recorded_at"),
        parent=EVENT_FACT,
    ),
    Load(
        "dispensations",
        Table("fact_dispensing", key=("detail_id",), dated_by="requested_at"),
        parent=EVENT_FACT,
        has_copies=True,
    ),
)


def nightly_warehouse_run(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    night: date | str | None = None,
) -> DataFrame:
    """Load people, encounters, events, formulations and dispensing lines in that order.

    ``night`` identifies the batch and defaults to today. Rerunning with the same value resumes
    from the first incomplete load. Each load writes one row to ``load_audit``.

    Returns each table's stored and skipped row counts, key range and the run that completed it.
    """
    sources = Sources(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    night = str(night or date.today())
    run_no_by_table = run_pending_loads(sources, warehouse, night)
    audit = warehouse.read(LOAD_AUDIT).where(F.col("load") == night)
    summaries = stack(
        _summarize_load(load, warehouse, run_no_by_table[load.target.name])
        for load in LOADS
    )
    skipped_rows = F.col("rows_rejected").alias("skipped_rows")
    return summaries.join(audit, "feed").select(
        "target", "stored_rows", skipped_rows, "min_id", "max_id", "finished_in_run"
    )


def nightly_load_audit(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    night: date | str | None = None,
) -> DataFrame:
    """Run pending loads, and report each source's read and rejected counts and latest data date.

    ``days_behind`` compares that date with the latest across all sources to expose stalled feeds.
    The metrics are collected during the load and need no additional source scan.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    night = str(night or date.today())
    run_pending_loads(Sources(spark, source_dir), warehouse, night)
    audit = warehouse.read(LOAD_AUDIT).where(F.col("load") == night).drop("load")
    latest_date = audit.select(F.max("data_date")).scalar()
    return audit.withColumn("days_behind", F.datediff(latest_date, "data_date"))


def run_pending_loads(
    sources: Sources,
    warehouse: Warehouse,
    night: str,
    pause_after_staging: str | None = None,
) -> dict[str, int]:
    """Run the batch's pending loads, and return the run number that completed each table.

    A load is checkpointed only after its merge. If a run stops in between, the next run repeats
    the merge, which is idempotent. ``pause_after_staging`` stops the run before the named table is
    merged, so its staged rows can be inspected.
    """
    journal = Journal(warehouse.root / "_nights" / night)
    state = {"finished": {}, "figures": {}, **journal.latest}
    state["run_no"] = state.get("run_no", 0) + 1
    pending = [load for load in LOADS if load.target.name not in state["finished"]]
    sources.check(*[load.source for load in pending])
    journal.append(state)
    for load in pending:
        metrics = load.stage(sources, warehouse)
        if load.target.name == pause_after_staging:
            break
        warehouse.merge_staged(load.target)
        state["finished"][load.target.name] = state["run_no"]
        state["figures"][load.source] = metrics
        journal.append(state)
    record_loads(
        warehouse,
        [(feed, night, metrics) for feed, metrics in state["figures"].items()],
    )
    return state["finished"]


def _summarize_load(load: Load, warehouse: Warehouse, run_no: int) -> DataFrame:
    (key,) = load.target.key
    return warehouse.read(load.target).agg(
        F.lit(load.source).alias("feed"),
        F.lit(load.target.name).alias("target"),
        F.count("*").alias("stored_rows"),
        F.min(key).alias("min_id"),
        F.max(key).alias("max_id"),
        F.lit(run_no).alias("finished_in_run"),
    )
