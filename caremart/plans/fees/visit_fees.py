"""Slot and home visit pricing using point-in-time fee lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caremart.functions.rules import label_by_value, fill_null
from caremart.operators.validity import with_valid_version
from caremart.plans.vocabulary import THERAPIES
from caremart.sinks import Table, Warehouse
from caremart.sources import Sources
from caremart.time_window import ALL_HISTORY, TimeWindow

SLOT_FEES = Table("fact_slot_fee", dated_by="schedule_begin")
HOME_FEES = Table("fact_home_visit_fee", dated_by="recorded_at")
SHARED_THERAPY_VISITS = Table("fact_home_therapy_visit", dated_by="recorded_at")

PAY_TYPES = {"T": "Minutos", "V": "Valor", "P": "Porcentaje"}
SLOT_ROLES = {"Principal": "professional_id", "Especialista Asistente": "assistant_id"}
AT_HOME_LOCATIONS = (5, 77, 79, 81)
# The contract whose therapy visits are copied to a secondary warehouse, and the actions to exclude.
SHARED_CONTRACT = 57
UNSHARED_ACTIONS = (255, 665)


def specialist_slot_fees(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    window: TimeWindow = ALL_HISTORY,
) -> DataFrame:
    """Load the fees of each slot, booked or not, for its professional and any assistant.

    Specialists are paid for their scheduled availability, at the fee in effect at schedule start.
    """
    sources = Sources(spark, source_dir)
    role_structs = [
        F.struct(F.lit(role).alias("role"), F.col(id_column).alias("user_id"))
        for role, id_column in SLOT_ROLES.items()
    ]
    slot_assignments = (
        sources.within("agenda_slots", "schedule_begin", window)
        .select(
            "slot_id",
            F.inline(F.array(*role_structs)),
            "appointment_id",
            "slot_at",
            "schedule_begin",
        )
        .where(F.col("user_id").isNotNull())
    )
    df = with_fee(
        slot_assignments, sources.table("fee_versions"), "user_id", "schedule_begin"
    )
    stored_df = Warehouse(spark, warehouse_dir).replace_window(SLOT_FEES, df, window)
    return stored_df.drop("schedule_begin")


def home_visit_fees(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    window: TimeWindow = ALL_HISTORY,
    second_store_dir: str | None = None,
) -> DataFrame:
    """Load each home visit with its practitioner's active fee as of the visit time.

    Therapy visits under ``SHARED_CONTRACT`` are flagged as ``copied`` and also written to the
    warehouse at ``second_store_dir``, which defaults to the primary warehouse.
    """
    sources = Sources(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    visits = sources.within("care_events", "recorded_at", window).where(
        F.col("location_code").isin(*AT_HOME_LOCATIONS)
    )
    sources = sources.narrowed(window, visits, "encounter_id", "encounters")
    active_fees = sources.table("fee_versions").where("is_active")
    encounters = sources.table("encounters").select(
        "encounter_id", "office_code", "contract_code"
    )
    is_shared = (
        (F.col("contract_code") == SHARED_CONTRACT)
        & F.col("category").isin(*THERAPIES)
        & ~F.col("action_code").isin(*UNSHARED_ACTIONS)
    )
    df = (
        with_fee(visits, active_fees, "practitioner_id", "recorded_at")
        .join(encounters, "encounter_id")
        .join(sources.codes("action", "category"), "action_code", "left")
        .select(
            "event_id",
            "practitioner_id",
            "recorded_at",
            F.zeroifnull("office_code").alias("office_code"),
            F.zeroifnull("contract_code").alias("contract_code"),
            "fee_id",
            "pay_type",
            "amount",
            fill_null(is_shared, False).alias("copied"),
        )
    )
    stored_df = warehouse.replace_window(HOME_FEES, df, window)
    secondary_warehouse = (
        Warehouse(spark, second_store_dir) if second_store_dir else warehouse
    )
    shared_visits = warehouse.read(HOME_FEES, window).where("copied").drop("copied")
    secondary_warehouse.replace_window(SHARED_THERAPY_VISITS, shared_visits, window)
    return stored_df


def with_fee(
    df: DataFrame, fee_versions: DataFrame, id_column: str, time_column: str
) -> DataFrame:
    """Add the fee_id, pay_type and amount for the person in ``id_column`` as of ``time_column``.

    The columns are null if no fee applies. Where validity periods overlap, the most recently
    recorded version is treated as a correction and takes precedence.
    """
    versions = fee_versions.select(
        F.col("professional_id").alias(id_column),
        "valid_from",
        "valid_to",
        F.struct(
            "recorded_at",
            "fee_id",
            label_by_value(F.col("calc_form"), PAY_TYPES, "-1").alias("pay_type"),
            "amount",
        ).alias("version"),
    )
    return with_valid_version(df, versions, id_column, time_column).select(
        *df.columns, "version.fee_id", "version.pay_type", "version.amount"
    )
