"""Helpers for building small source tables and comparing results. All test data is synthetic."""

import io
import math
import uuid
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from functools import cache
from pathlib import Path
from xml.sax.saxutils import escape
from zipfile import ZipFile

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caremart.sources.tables import SCHEMAS
from caremart.sql_files import read_reference_sql

at = datetime.fromisoformat
day = date.fromisoformat

_NOW = at("2023-05-10 09:00")
# Defaults for non-nullable columns, so each test only specifies the columns it exercises.
_REQUIRED_DEFAULTS = {
    "people": dict(document_type="CC"),
    "encounters": dict(patient_id=1, class_code=1, started_at=_NOW),
    "care_events": dict(patient_id=1, action_code=1, recorded_at=_NOW, arrived_at=_NOW),
    "chart_values": dict(
        event_id=1,
        patient_id=1,
        recorded_at=_NOW,
        section="custom",
        form_code=1,
        item_code=1,
    ),
    "appointments": dict(
        slot_id=1, patient_id=1, exam_code=1, status="Asistida", appointment_at=_NOW
    ),
    "agenda_slots": dict(
        schedule_id=1,
        office_code=1,
        professional_id=1,
        schedule_begin=_NOW,
        slot_at=_NOW,
        slot_minutes=20,
    ),
    "fee_versions": dict(
        professional_id=1, valid_from=_NOW, recorded_at=_NOW, is_active=True
    ),
    "formulations": dict(event_id=1, recorded_at=_NOW),
    "dispensations": dict(event_id=1, requested_at=_NOW),
    "code_lists": dict(name="entry"),
    "landed_files": dict(file_name="file", landed_at=_NOW),
    "sheet_rows": {},
    "regional_specialties": {},
    "workbook_files": dict(file_name="file.xlsx", landed_at=_NOW),
}


@cache
def arrow_schema(table):
    ddl = (
        SCHEMAS[table]
        .replace("array<bigint>", "bigint[]")
        .replace("array<string>", "string[]")
    )
    ddl = (
        ddl.replace("array<struct<", "struct(").replace(">>", ")[]").replace("_ntz", "")
    )
    connection = duckdb.connect()
    connection.execute(f"CREATE TABLE shape ({ddl})")
    return pa.table(connection.sql("FROM shape")).schema


def write_sources(folder, tables):
    """Write every source table as Parquet. The first column defaults to the 1-based row number."""
    for name in SCHEMAS:
        pq.write_table(
            _build_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def append_source_files(folder, **tables):
    """Append the rows as a new Parquet file in each table's directory, simulating replication."""
    for name, rows in tables.items():
        table = Path(folder, f"{name}.parquet")
        table.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            _build_arrow_table(name, rows), table / f"{uuid.uuid4().hex}.parquet"
        )
    return str(folder)


def _build_arrow_table(name, rows):
    schema = arrow_schema(name)
    records = [
        {schema.names[0]: n, **_REQUIRED_DEFAULTS[name], **row}
        for n, row in enumerate(rows, 1)
    ]
    return pa.Table.from_pylist(records, schema)


def workbook(folder, **sheets):
    """Build a ``workbook_files`` row from sheets of string, numeric or boolean cells."""

    def render_cell(value):
        if isinstance(value, str):
            return f'<c t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        if isinstance(value, bool):
            return f'<c t="b"><v>{value:d}</v></c>'
        return "<c/>" if value is None else f"<c><v>{value}</v></c>"

    sheets_xml = "".join(f'<sheet name="{name}" r:id="{name}"/>' for name in sheets)
    relationships = "".join(
        f'<Relationship Id="{name}" Target="{name}.xml"/>' for name in sheets
    )
    content = io.BytesIO()
    with ZipFile(content, "w") as archive:
        archive.writestr(
            "xl/workbook.xml",
            f'<w xmlns="m" xmlns:r="r"><sheets>{sheets_xml}</sheets></w>',
        )
        archive.writestr(
            "xl/_rels/workbook.xml.rels",
            f"<Relationships>{relationships}</Relationships>",
        )
        for name, rows in sheets.items():
            rows_xml = "".join(
                f"<row>{''.join(map(render_cell, row))}</row>" for row in rows
            )
            archive.writestr(
                f"xl/{name}.xml", f'<worksheet xmlns="m">{rows_xml}</worksheet>'
            )
    return dict(folder=folder, content=content.getvalue())


def land_file(drop_dir, file_id, folder, file_name, landed_at, content):
    """Write a file to a drop folder, in a subdirectory named after its landing time and ID."""
    landing_dir = Path(drop_dir, folder, f"{landed_at:%Y%m%dT%H%M%S.%f}_{file_id}")
    landing_dir.mkdir(parents=True)
    (landing_dir / file_name).write_bytes(content)


def sheet(
    folder,
    rows,
    upload_id=1,
    landed="2023-06-01",
    sheet_no=0,
    name="Hoja",
    file="A_1.xlsx",
):
    """Build the ``sheet_rows`` records for one sheet from rows given as lists of cells."""
    upload = dict(
        upload_id=upload_id, folder=folder, file_name=file, landed_at=at(landed)
    )
    return [
        dict(upload, sheet_no=sheet_no, sheet_name=name, row_no=row_no, cells=cells)
        for row_no, cells in enumerate(rows)
    ]


def evaluate(spark, column_fn, values, value_type="string"):
    """Apply a column function to each value and return the results in input order."""
    column = F.array(*[F.lit(value).cast(value_type) for value in values])
    df = spark.range(1).select(F.explode(column).alias("value"))
    return [result for (result,) in df.select(column_fn(F.col("value"))).collect()]


def to_multiset(rows):
    """Convert rows to a multiset of tuples, rounding floats so summation order does not matter."""
    rows = rows.collect() if hasattr(rows, "collect") else rows
    return Counter(tuple(map(_comparable, row)) for row in rows)


def get_physical_plan(df):
    """Return the full physical plan as formatted text."""
    return df._sc._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def collect_operator_metrics(df, metric):
    """Execute the plan and yield ``(operator, value)`` for each operator that reports ``metric``.

    Adaptive query execution (AQE) must be disabled.
    """
    execution = df.select("*")._jdf.queryExecution()
    execution.toRdd().count()
    operators = [execution.executedPlan()]
    for operator in operators:
        children = operator.children()
        operators += map(children.apply, range(children.size()))
        if operator.metrics().contains(metric):
            yield operator, operator.metrics().apply(metric).value()


def count_rows_per_task(df, join_key):
    """Yield the per-task row counts for each side of every sort-merge join on ``join_key``.

    Adaptive query execution (AQE) must be disabled.
    """
    spark = df.sparkSession
    operators = [df.select("*")._jdf.queryExecution().executedPlan()]
    for operator in operators:
        children = operator.children()
        operators += map(children.apply, range(children.size()))
        if (
            operator.nodeName() == "SortMergeJoin"
            and f"{join_key}#" in operator.leftKeys().toString()
        ):
            for side in (operator.left(), operator.right()):
                java_df = spark._jsparkSession.internalCreateDataFrame(
                    side.execute(), side.schema(), False
                )
                partition_ids = (
                    DataFrame(java_df, spark).select(F.spark_partition_id()).collect()
                )
                yield list(Counter(partition_ids).values())


def count_shuffled_rows(df):
    """Return the total number of shuffle records written by the plan."""
    return sum(
        count for _, count in collect_operator_metrics(df, "shuffleRecordsWritten")
    )


def run_reference_sql(job, source_dir, tables=SCHEMAS):
    """Run the job's reference SQL in DuckDB and return the column names and rows."""
    connection = duckdb.connect()
    for name in tables:
        table = Path(source_dir, f"{name}.parquet")
        files = table / "*.parquet" if table.is_dir() else table
        connection.execute(f"CREATE VIEW {name} AS FROM '{files}'")
    expected = connection.sql(read_reference_sql(job))
    return expected.columns, expected.fetchall()


def assert_matches_reference_sql(job, source_dir, columns, rows, tables=SCHEMAS):
    expected_columns, expected_rows = run_reference_sql(job, source_dir, tables)
    assert columns == expected_columns
    actual = to_multiset(rows)
    expected = to_multiset(expected_rows)
    unexpected = list(actual - expected)
    missing = list(expected - actual)
    assert (
        not unexpected and not missing
    ), f"surplus rows {unexpected[:3]}, missing rows {missing[:3]}"


def run_selected_jobs(request, test_fn, run_job):
    """Run the jobs selected for ``test_fn`` and return their futures by job name.

    The jobs run concurrently, which is several times faster than running them sequentially.
    """
    selected = [
        item for item in request.session.items if item.originalname == test_fn.__name__
    ]
    with ThreadPoolExecutor(6) as pool:
        job_names = [item.callspec.params["name"] for item in selected]
        return {name: pool.submit(run_job, name) for name in job_names}


def _comparable(value):
    if isinstance(value, float):
        return "not a number" if math.isnan(value) else float(f"{value:.12g}")
    return tuple(value) if isinstance(value, list) else value
