"""Load workbooks that are already tabular, such as goals, price lists and registries."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caremart.functions import cells
from caremart.plans.vocabulary import NameList, parse_names
from caremart.sinks import Table, Warehouse
from caremart.sinks.table_files import FOLDER_COLUMNS
from caremart.sources import Sources
from caremart.sources.precedence import PRECEDENCE, deduplicate_by_precedence
from caremart.sources.workbooks import Sheets, cell_by_heading

CELL_CONVERTERS = {
    "text": lambda text: text,
    "upper": F.upper,
    "identifier": cells.as_identifier,
    "number": cells.as_number,
    "whole": cells.as_whole_number,
    "money": cells.as_money,
    "date": cells.as_date,
}


def workbook_table_load(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    feed: str = "arthritis",
    sheet: int | str = 0,
    heading_row: int = 0,
    types: Mapping[str, str] | None = None,
    key: NameList = (),
    drop: str | None = None,
) -> DataFrame:
    """Rebuild ``workbook_<feed>`` with the union of the columns in the feed's uploads.

    New feeds therefore need no code changes. Column names are the normalized headers, numbered on
    collision. Columns without a header are dropped, and columns missing from an upload are filled
    with nulls.

    Args:
        sheet: The index or name of the sheet to read.
        types: The ``CELL_CONVERTERS`` key for each column that is not plain text.
        key: Optional columns to deduplicate on, keeping the latest upload's first row per key.
        drop: A pattern matching the normalized headers of columns to exclude.
    """
    sheets = Sheets(Sources(spark, source_dir).uploads(feed), heading_row).only(sheet)
    name_by_header = sheets.column_names(
        ["upload_id", "row_no", PRECEDENCE, *FOLDER_COLUMNS], drop
    )
    header_by_name = {name: header for header, name in name_by_header.items()}
    types = dict.fromkeys(header_by_name, "text") | dict(types or {})
    columns = [
        CELL_CONVERTERS[cell_type](
            cell_by_heading(header_by_name.get(name, name))
        ).alias(name)
        for name, cell_type in types.items()
    ]
    df = sheets.with_headings().select("upload_id", "row_no", *columns, PRECEDENCE)
    table = Table(f"workbook_{feed}", key=tuple(parse_names(key)))
    df = deduplicate_by_precedence(df, table.key) if table.key else df
    return Warehouse(spark, warehouse_dir).replace(table, df.drop(PRECEDENCE))
