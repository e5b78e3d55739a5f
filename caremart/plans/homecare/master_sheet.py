"""Build the monthly master sheet that the insurer uses to review home-care admissions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caremart.functions.dates import age_in_years
from caremart.functions.rules import fill_null
from caremart.operators.hot_keys import join_evenly
from caremart.operators.running import with_row_number
from caremart.plans.homecare.admissions import home_admissions
from caremart.plans.homecare.last_visits import VISIT_COLUMNS, get_last_visits
from caremart.plans.records import explode_diagnoses, get_people_by_role
from caremart.sinks import Table, Warehouse
from caremart.sources import Sources
from caremart.time_window import TimestampLike, TimeWindow

MASTER_SHEET = Table(
    "home_care_master_sheet", key=("month", "encounter_id"), dated_by="month"
)

# Maps each service to its product's legal code. Each gets an `_ordered` and a `_done` column.
SERVICES = {
    "day": "89010502",
    "night": "89010503",
    "physical": "870111",
    "respiratory": "870112",
}
# Action codes of chart entries that do not count as delivered care.
NON_CARE_ACTIONS = (98, 313, 380, 585, 783)
AGE_BAND_YEARS = 5


def home_care_master_sheet(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    month: TimestampLike | None = None,
    services: Mapping[str, str] = SERVICES,
    rebuild: bool = False,
) -> DataFrame:
    """Load one numbered row per home admission in which care was delivered.

    Each row has the patient's age band, the findings of the latest visit as of that month, and the
    ordered and completed quantity of each service. Each source is aggregated to one row per
    admission or visit before joining, so extra service columns need no extra joins. A single-month
    load reads earlier visits from the stored ``LAST_VISITS``, so it scans only recent events.

    ``services`` may change between loads. A row is null in the columns of services that were not
    part of its load. ``rebuild`` overwrites the table with this load, dropping obsolete columns.
    """
    sources = Sources(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    master_df = master_lines(sources, warehouse, TimeWindow.month(month), services)
    output_df = master_df.drop("visit_on", "diagnoses")
    if rebuild:
        return warehouse.replace(MASTER_SHEET, output_df)
    return warehouse.merge(
        MASTER_SHEET, warehouse.with_stored_columns(MASTER_SHEET, output_df)
    )


def master_lines(
    sources: Sources,
    warehouse: Warehouse,
    months: TimeWindow,
    services: Mapping[str, str],
) -> DataFrame:
    """Build master sheet rows for a window of whole months, including visit dates and diagnoses."""
    admissions = home_admissions(sources, months)
    scoped = sources.narrowed(months, admissions, "encounter_id", "care_events")
    care_events = scoped.table("care_events").where(
        ~F.col("action_code").isin(*NON_CARE_ACTIONS)
    )
    patients = get_people_by_role(sources, "patient", "birth_date")
    admissions_with_care = (
        join_evenly(admissions, patients, "patient_id", by="encounter_id")
        .select("encounter_id", "month", "patient_id", _age_band().alias("age_band"))
        .join(care_events.select("encounter_id").distinct(), "encounter_id")
        .join(_service_totals(sources, admissions, services), "encounter_id", "left")
        .join(get_last_visits(sources, warehouse, months, admissions), "encounter_id")
    )
    df = with_row_number(admissions_with_care, ["month"], ["encounter_id"], "line_no")
    return df.join(
        _conditions_per_encounter(sources, df), "encounter_id", "left"
    ).select(
        "encounter_id",
        "month",
        "line_no",
        "patient_id",
        "age_band",
        *VISIT_COLUMNS,
        *[fill_null(name, False).alias(name) for name in _condition_flags()],
        *[F.zeroifnull(name).alias(name) for name in _service_columns(services)],
    )


def _age_band() -> Column:
    age = age_in_years("birth_date", "started_at")
    band_start = F.floor(age / AGE_BAND_YEARS) * AGE_BAND_YEARS
    return F.when(
        age >= 0,
        F.format_string("%d-%d", band_start, band_start + (AGE_BAND_YEARS - 1)),
    )


def _condition_flags() -> dict[str, Column]:
    """Build a flag expression for each chronic condition from the diagnosis code.

    The insurer's ranges compare codes lexicographically, so 'I159' sorts after 'I15'.
    """
    code = F.col("legal_code")
    return {
        "hypertension": code.between("I10", "I15"),
        "diabetes": code.between("E10", "E14"),
        "kidney": code.startswith("N18"),
    }


def _conditions_per_encounter(sources: Sources, master_df: DataFrame) -> DataFrame:
    return (
        explode_diagnoses(master_df)
        .join(sources.codes("diagnosis", "legal_code"), "diagnosis_code")
        .groupBy("encounter_id")
        .agg(
            *[
                F.bool_or(condition).alias(name)
                for name, condition in _condition_flags().items()
            ]
        )
    )


def _service_columns(services: Mapping[str, str]) -> dict[str, Column]:
    return {
        f"{service}_{measure}": F.sum(
            F.when(F.col("legal_code") == legal_code, F.col(measure))
        )
        for service, legal_code in services.items()
        for measure in ("ordered", "done")
    }


def _service_totals(
    sources: Sources, admissions: DataFrame, services: Mapping[str, str]
) -> DataFrame:
    products = sources.codes("product", "legal_code").where(
        F.col("legal_code").isin(list(services.values()))
    )
    return (
        admissions.select("encounter_id", F.inline("activities"))
        .where("is_active")
        .join(products, "product_code")
        .groupBy("encounter_id")
        .agg(*[total.alias(name) for name, total in _service_columns(services).items()])
    )
