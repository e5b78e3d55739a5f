"""Load audit metrics, collected in the same pass that writes the data."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from caremart.operators.frames import literal_table
from caremart.sinks.warehouse import Table, Warehouse

LOAD_AUDIT = Table("load_audit", key=("feed", "load"))
_AUDIT_SCHEMA = (
    "feed string, load string, rows_read long, rows_rejected long, data_date string"
)


class LoadMetrics(NamedTuple):
    """A load's read and rejected row counts, and the latest ISO date among its accepted rows."""

    rows_read: int
    rows_rejected: int
    data_date: str | None


class LoadMetricsObserver:
    """Collects load metrics while a DataFrame is written.

    Attach it after the last shuffle. Spark counts each final-stage task once, whereas an
    earlier stage is double-counted if it is recomputed after an executor is lost.
    """

    def __init__(self, accepted: Column, data_date: Column, copies: Column | int = 1):
        """Each row represents ``copies`` source rows; the duplicates are counted as rejected."""
        rows_read = F.zeroifnull(F.sum(F.lit(copies)))
        max_date = F.max(F.when(accepted, data_date.cast("date"))).cast("string")
        self._figures = LoadMetrics(
            rows_read, rows_read - F.count(F.when(accepted, 1)), max_date
        )
        self._observation: Observation | None = None

    def watch(self, df: DataFrame) -> DataFrame:
        """Return ``df`` with a new observation that collects the metrics when it is written."""
        self._observation = Observation()
        metric_exprs = [
            expr.alias(name) for name, expr in self._figures._asdict().items()
        ]
        return df.observe(self._observation, *metric_exprs)

    def figures(self) -> LoadMetrics:
        """Return the metrics, blocking until the last observed DataFrame has been written."""
        return LoadMetrics(**self._observation.get)


def record_loads(
    warehouse: Warehouse, loads: Iterable[tuple[str, str, LoadMetrics]]
) -> DataFrame:
    """Upsert the metrics by feed and load name, so a rerun does not add a duplicate row."""
    audit_df = literal_table(
        warehouse.spark, [(*key, *metrics) for *key, metrics in loads], _AUDIT_SCHEMA
    )
    return warehouse.merge(
        LOAD_AUDIT, audit_df.withColumn("data_date", F.to_date("data_date"))
    )
