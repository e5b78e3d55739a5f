"""Reader for landed files that each contain a JSON array of documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caremart.sources.files import FILE_COLUMNS, file_text


def read_json_arrays(files: DataFrame, document_schema: str) -> DataFrame:
    """Explode each file's array into one row per element, with ``document_pos`` and ``document``.

    A file is ``readable`` if it contains exactly one complete JSON array. Unreadable files and
    empty arrays produce a single row with a null document. Documents are repartitioned and then
    parsed independently, so a non-object element becomes null without affecting the others. Fields
    not in ``document_schema`` are ignored.
    """
    # The JSON parser stops after the first value. Wrap the text in an outer array so that
    # trailing content after the closing bracket is detected.
    wrapped_json = F.concat(F.lit("["), file_text(), F.lit(",[]]"))
    arrays = F.from_json(
        wrapped_json, "array<array<string>>", {"allowSingleQuotes": "false"}
    )
    elements = F.when(F.size("arrays") == 2, F.get("arrays", 0))
    text = F.col("text")
    return (
        files.select(*FILE_COLUMNS, arrays.alias("arrays"))
        .select(
            *FILE_COLUMNS,
            elements.isNotNull().alias("readable"),
            elements.alias("texts"),
        )
        .select(
            *FILE_COLUMNS,
            "readable",
            F.posexplode_outer("texts").alias("document_pos", "text"),
        )
        .repartition("file_id", "document_pos")
        .withColumn(
            "document", F.when(text.startswith("{"), F.from_json(text, document_schema))
        )
        .drop("text")
    )
