import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from caremart.llm import frames
from caremart.llm.queries import TOKENIZER_FILE
from caremart.operators.frames import literal_table

TABLES = {
    "documents": dict(
        doc_id=pa.int64(), text=pa.string(), lang=pa.string(), source=pa.string()
    ),
    "labels": dict(doc_id=pa.int64(), toxic=pa.int32()),
    "benchmark": dict(item_id=pa.int64(), text=pa.string()),
    "pages": dict(page_id=pa.int64(), url=pa.string(), html=pa.string()),
    "embeddings": dict(vec_id=pa.int64(), embedding=pa.list_(pa.float32())),
}


@pytest.fixture(scope="session")
def texts(spark):
    """Return a factory that builds a DataFrame from (doc_id, text) rows."""
    return lambda *rows: literal_table(spark, rows, "doc_id long, text string")


@pytest.fixture(scope="session")
def corpus_of(tmp_path_factory):
    """Return a factory that writes tuples as a Parquet corpus; ``extra`` adds string columns to every table."""

    def write_corpus(extra=(), **tables):
        corpus_dir = tmp_path_factory.mktemp("corpus")
        for name, columns in TABLES.items():
            added_columns = [column for column in extra if column not in columns]
            rows = [
                dict(zip(columns, row)) | dict.fromkeys(added_columns, "x")
                for row in tables.get(name, [])
            ]
            schema = pa.schema(columns | dict.fromkeys(added_columns, pa.string()))
            pq.write_table(
                pa.Table.from_pylist(rows, schema), corpus_dir / f"{name}.parquet"
            )
        return str(corpus_dir)

    return write_corpus


@pytest.fixture(scope="session")
def samples(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def vocabulary():
    return Path(os.environ["TOKENIZER_DIR"]) / TOKENIZER_FILE


@pytest.fixture
def many_partitions(configure):
    """Disable partition coalescing and automatic broadcast joins to simulate a large corpus."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


@pytest.fixture
def nothing_to_fall_back_on(configure, monkeypatch):
    """Disable broadcast joins and adaptive query execution (AQE) so neither can mitigate skew."""
    monkeypatch.setattr(frames, "BROADCAST_BYTES", -1)
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
