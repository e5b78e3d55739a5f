"""Price list for home-care activities."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caremart.functions.cells import as_identifier, as_number
from caremart.functions.text import camel_name
from caremart.plans.operations.workbook_files import WorkbookFeed
from caremart.sinks import Table, Warehouse
from caremart.sinks.table_files import FOLDER_COLUMNS
from caremart.sources import Sources
from caremart.sources.precedence import PRECEDENCE
from caremart.sources.workbooks import Sheets, cell_by_heading
from caremart.time_window import ALL_HISTORY, TimeWindow

HOME_PRICES = Table(
    "dim_home_price",
    key=("procedure_code", "activity"),
    ranked_by=PRECEDENCE,
    bucketed=True,
)

# The misspelling matches the sheet name in the source workbooks.
PRICE_SHEET = "DOMICIALIARIA"
# Transport and protective equipment are billed separately from the activity.
SURCHARGE_PATTERN = "^(transporte|epp)$"
PRICE_COLUMNS = ("file_id", "row_no", "procedure_code", "activity", "price")
_CODE = "cups"
_ACTIVITY = "actividad"
_PRICE = "valor_actividad"


def home_price_list_load(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    landed: TimeWindow = ALL_HISTORY,
    drop: str | None = SURCHARGE_PATTERN,
) -> DataFrame:
    """Upsert the price of each home-care activity; a later upload overwrites it, even if blank.

    Extra sheet columns are stored as strings under camel-case names, unless their normalized
    header matches the ``drop`` pattern. Workbooks without the price sheet are recorded in
    ``rejected_workbook_file``.
    """
    sources = Sources(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    return (
        price_workbook_feed(drop)
        .load(sources, warehouse, landed)
        .select(*PRICE_COLUMNS)
    )


def price_workbook_feed(drop: str | None = SURCHARGE_PATTERN) -> WorkbookFeed:
    """Build the price feed, excluding extra columns whose normalized header matches ``drop``."""
    header_pattern = drop and f"{_CODE}|{_ACTIVITY}|{_PRICE}|(?!.*(?:{drop})).*"
    parser = partial(_parse_prices, drop=drop)
    return WorkbookFeed(
        "home_prices", HOME_PRICES, "price", parser, header_pattern, PRICE_SHEET
    )


def _parse_prices(sheets: Sheets, drop: str | None) -> DataFrame:
    reserved_names = [*PRICE_COLUMNS, "upload_id", PRECEDENCE, *FOLDER_COLUMNS]
    extra_columns = [
        cell_by_heading(header).alias(column)
        for header, column in sheets.column_names(
            reserved_names, drop, camel_name
        ).items()
        if header not in (_CODE, _ACTIVITY, _PRICE)
    ]
    return sheets.with_headings().select(
        "upload_id",
        "row_no",
        as_identifier(cell_by_heading(_CODE)).alias("procedure_code"),
        F.upper(cell_by_heading(_ACTIVITY)).alias("activity"),
        as_number(cell_by_heading(_PRICE)).alias("price"),
        *extra_columns,
        PRECEDENCE,
    )
