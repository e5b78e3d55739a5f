"""Persisted history per patient and month, used by the monthly sheets and calendars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caremart.plans.homecare.last_visits import LAST_VISITS
from caremart.plans.respiratory.membership import PATIENT_MONTH_KEY, PROGRAMME_MONTHS
from caremart.session import run_concurrently
from caremart.sinks import Warehouse
from caremart.sources import Sources
from caremart.time_window import TimestampLike, TimeWindow


def patient_month_history_load(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    first_month: TimestampLike | None = None,
) -> DataFrame:
    """Refresh each patient's monthly programme flags and last medical visits.

    Recomputes the months from ``first_month`` onward, plus any earlier month with late-arriving
    events. Omit ``first_month`` for a full refresh, which picks up historical corrections.
    Downstream loads refresh this history themselves; running this nightly reduces their run time.

    Returns:
        One row per patient and month with a specialist contract event or a doctor's home visit.
    """
    sources = Sources(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    window = TimeWindow.months(first_month)
    flags, visits = run_concurrently(
        spark,
        lambda summary: summary.refresh(sources, warehouse, window),
        [PROGRAMME_MONTHS, LAST_VISITS],
    )
    return flags.join(visits.drop("diagnoses"), list(PATIENT_MONTH_KEY), "full").fillna(
        False
    )
