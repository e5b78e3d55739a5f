"""Read the raw rows of uploaded workbooks as tables.

Each upload may have its own layout. Layouts are derived once per sheet from the heading row and
joined to the data rows, so any number of workbooks can be read in one pass.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caremart.functions.cells import cell_at, cell_texts
from caremart.operators.frames import (
    collect_column_definitions,
    deduplicate_names,
    with_column_no_pushdown,
)
from caremart.operators.hot_keys import join_evenly
from caremart.sources.headings import column_positions, normalise_headings
from caremart.sources.precedence import precedence

SHEET_KEY = ["upload_id", "sheet_no"]


@dataclass(frozen=True)
class Sheets:
    """A selection of sheets from uploaded workbooks.

    Attributes:
        rows: The raw rows, with the ``sheet_rows`` schema.
        heading_row: The heading row number, or a column expression if it varies by sheet.
        chosen: The upload_id and sheet_no of the sheets to read, if the selection varies by upload.
    """

    rows: DataFrame
    heading_row: Column | int = 0
    chosen: DataFrame | None = None

    def where(self, condition: Column) -> Sheets:
        """Filter to the sheets or rows that match ``condition``."""
        return replace(self, rows=self.rows.where(condition))

    def numbered(self, *sheet_numbers: int) -> Sheets:
        """Filter to the sheets at the given positions in each workbook."""
        return self.where(F.col("sheet_no").isin(*sheet_numbers))

    @staticmethod
    def is_sheet(sheet: int | str) -> Column:
        """Build a predicate that matches rows by sheet position or exact sheet name."""
        return F.col("sheet_name" if isinstance(sheet, str) else "sheet_no") == sheet

    def only(self, sheet: int | str) -> Sheets:
        """Filter to the sheet with the given position or exact name."""
        return self.where(self.is_sheet(sheet))

    def choose(self, sheet_no: Column) -> Sheets:
        """Select one sheet per upload using an aggregate over its rows; null selects no sheet."""
        return replace(
            self, chosen=self.rows.groupBy("upload_id").agg(sheet_no.alias("sheet_no"))
        )

    def data_rows(self) -> DataFrame:
        """Return non-blank rows below the heading, with cleaned ``cells`` and ``precedence``."""
        body_rows = self.rows.where(F.col("row_no") > self.heading_row)
        cleaned_rows = with_column_no_pushdown(body_rows, "cells", cell_texts("cells"))
        non_blank_rows = cleaned_rows.where(F.array_max("cells").isNotNull())
        return non_blank_rows.select("*", precedence("upload_id", "sheet_no", "row_no"))

    def heading_rows(self) -> DataFrame:
        """Return each sheet's heading row, with cleaned ``cells`` and normalised ``names``."""
        headings = self.rows.where(F.col("row_no") == self.heading_row)
        return headings.withColumns(
            {"cells": cell_texts("cells"), "names": normalise_headings("cells")}
        )

    def with_layout(self, layout: Column) -> DataFrame:
        """Join data rows to a ``layout`` derived from the heading row's ``cells`` and ``names``."""
        layouts = self.heading_rows().select(*SHEET_KEY, layout.alias("layout"))
        join_type = "left"
        if self.chosen is not None:
            layouts = self.chosen.join(layouts, SHEET_KEY, "left")
            join_type = "inner"
        return join_evenly(
            self.data_rows(), layouts, SHEET_KEY, "row_no", join_type, counted=self.rows
        )

    def by_position(self, **positions: int) -> DataFrame:
        """Return the data rows with a string column for each given cell position."""
        return self.data_rows().withColumns(
            {name: cell_at(position) for name, position in positions.items()}
        )

    def by_heading(self, **headings: str) -> DataFrame:
        """Return the data rows with a string column per heading, located by ``column_positions``.

        A missing column is blank; ``layout.<column>`` is null if and only if it is missing.
        """
        rows = self.with_layout(column_positions(F.col("names"), headings))
        return rows.withColumns(
            {name: cell_at(F.col("layout")[name]) for name in headings}
        )

    def with_headings(self) -> DataFrame:
        """Return the data rows with normalised headings as ``layout``, for ``cell_by_heading``."""
        return self.with_layout(F.col("names"))

    def column_names(
        self,
        reserved: Sequence[str] = (),
        drop: str | None = None,
        format_name: Callable[[Column], Column] = lambda name: name,
    ) -> dict[str, str]:
        """Map each normalised heading that does not match the ``drop`` pattern to a column name.

        Punctuation is replaced with underscores. If a name is ``reserved`` or already taken by an
        earlier heading in sort order, it gets a numeric suffix so that no column is lost.
        """
        headings = (
            self.heading_rows().select(F.explode("names").alias("heading")).dropna()
        )
        if drop:
            headings = headings.where(~F.col("heading").rlike(drop))
        sanitised_name = F.btrim(
            F.regexp_replace("heading", "[^a-z0-9]+", "_"), F.lit("_")
        )
        candidate_names = headings.distinct().withColumns(
            {"plain": sanitised_name, "name": format_name(sanitised_name)}
        )
        definitions = collect_column_definitions(candidate_names)
        definitions.sort(key=lambda row: (row.plain, row.plain != row.heading))
        names = deduplicate_names(
            [row.name or "column" for row in definitions], reserved
        )
        return dict(zip((row.heading for row in definitions), names))

    def with_labels(self, parse_label: Callable[[Column], Column]) -> DataFrame:
        """Return the data rows for ``unpivot``, using ``parse_label`` to map headings to labels."""
        return self.with_layout(F.transform("cells", parse_label))


def cell_by_heading(heading: str) -> Column:
    """Return the cell in the leftmost column with this normalised heading, or null if absent."""
    return cell_at(F.nullifzero(F.array_position("layout", heading)).cast("int") - 1)


def unpivot(labelled_rows: DataFrame, positions: Sequence[int]) -> DataFrame:
    """Unpivot the given positions into one row each, with ``cell_no``, ``label`` and ``cell``."""
    exploded_rows = labelled_rows.withColumn(
        "cell_no", F.explode(F.lit(list(positions)))
    )
    return exploded_rows.withColumns(
        {"label": F.get("layout", "cell_no"), "cell": cell_at(F.col("cell_no"))}
    )


def unpivot_from(labelled_rows: DataFrame, start_position: Column | int) -> DataFrame:
    """Unpivot every labelled column from ``start_position`` onwards; see ``unpivot``."""
    # An inner explode would make Spark compute labels for every scanned row just to filter on them.
    exploded_rows = labelled_rows.select(
        "*", F.posexplode_outer("layout").alias("cell_no", "label")
    )
    selected_rows = exploded_rows.where(
        (F.col("cell_no") >= start_position) & F.col("label").isNotNull()
    )
    return selected_rows.withColumn("cell", cell_at(F.col("cell_no")))
