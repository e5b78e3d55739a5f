"""Load staff hourly rates and drug prices, used to price new programmes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caremart.functions.cells import as_money, as_number
from caremart.functions.rules import label_by_value
from caremart.sinks import Table, Warehouse
from caremart.sources import Sources
from caremart.sources.workbooks import Sheets
from caremart.time_window import ALL_HISTORY, TimeWindow

TARIFFS = Table("fact_tariff", key=("upload_id", "sheet_no", "row_no"))
DRUG_PRICES = Table("fact_drug_price", key=("upload_id", "row_no"))

PAYROLL_SHEET = "VALOR HORA NOMINA"
CONTRACTOR_SHEET = "TARIFAS OPS"
EMPLOYMENT_TYPE_BY_SHEET = {PAYROLL_SHEET: "Nómina", CONTRACTOR_SHEET: "OPS"}
WORKING_HOURS_PER_MONTH = 188


def tariff_catalog_load(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    landed: TimeWindow = ALL_HISTORY,
) -> DataFrame:
    """Append employee and contractor hourly rates to the tariff catalogue.

    An employee's monthly travel allowance is prorated over the month's working hours.
    """
    sheet_name = F.col("sheet_name")
    sheets = Sheets(Sources(spark, source_dir).uploads("tariffs", landed))
    rates = sheets.where(sheet_name.isin(*EMPLOYMENT_TYPE_BY_SHEET)).by_heading(
        specialty="funcion|especialidad",
        unit="unidad|unidad_de_negocio",
        town="ciudad|ubicacion",
        salary="salario_con_carga",
        travel="rodamiento",
        fee="tarifa_ajustada",
        patients="pacientes_por_hora",
    )
    is_employee = sheet_name == PAYROLL_SHEET
    travel_allowance = F.when(is_employee, as_number("travel"))
    employee_rate = (
        as_number("salary") + F.zeroifnull(travel_allowance) / WORKING_HOURS_PER_MONTH
    )
    tariffs = rates.select(
        *TARIFFS.key,
        label_by_value(sheet_name, EMPLOYMENT_TYPE_BY_SHEET).alias("hiring"),
        "specialty",
        "unit",
        "town",
        travel_allowance.alias("travel"),
        F.when(is_employee, employee_rate)
        .otherwise(as_number("fee"))
        .alias("net_rate"),
        F.when(~is_employee, as_number("patients")).alias("patients_per_hour"),
    )
    return Warehouse(spark, warehouse_dir).append_new(TARIFFS, tariffs)


def drug_price_list_load(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    landed: TimeWindow = ALL_HISTORY,
) -> DataFrame:
    """Append the suppliers' unit and pack prices for drugs, with the regulated maximum price."""
    sheets = Sheets(
        Sources(spark, source_dir).uploads("drug_prices", landed), heading_row=1
    )
    price_headings = {
        "unit_price": "valor_unitario",
        "pack_price": "valor_presentacion",
        "max_price": "precio_maximo",
    }
    price_list = sheets.numbered(0).by_heading(
        ingredient="principio_activo",
        registration="registro_sanitario",
        pack="factor_de_conversion",
        **price_headings,
    )
    pack_digits = F.regexp_replace("pack", "[^0-9]", "")
    drug_prices = price_list.select(
        *DRUG_PRICES.key,
        "ingredient",
        "registration",
        F.when(F.length(pack_digits) <= 9, pack_digits.try_cast("int")).alias(
            "pack_units"
        ),
        *[as_money(name).alias(name) for name in price_headings],
    )
    return Warehouse(spark, warehouse_dir).append_new(DRUG_PRICES, drug_prices)
