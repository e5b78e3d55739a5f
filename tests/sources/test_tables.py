import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from caremart.plans.records import BARTHEL_FORM, chart_values
from caremart.sources.replica import build_time_slice_predicates
from caremart.sources.tables import SCHEMAS, SchemaDriftError, Sources
from caremart.time_window import TimeWindow
from tests.support import at


def test_sample_tables_match_declared_schemas(spark, data_dir):
    Sources(spark, data_dir / "sf0.001").check(*SCHEMAS)


def test_schema_check_reports_missing_columns_and_type_mismatches(spark, tmp_path):
    pq.write_table(pa.table({"detail_id": ["1"]}), tmp_path / "dispensations.parquet")
    with pytest.raises(
        SchemaDriftError, match="detail_id should be bigint but is string.*missing"
    ):
        Sources(spark, tmp_path).check("dispensations")


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, data_dir, capsys):
    values_df = chart_values(Sources(spark, data_dir / "sf0.001"), BARTHEL_FORM)
    values_df.select("value_number").explain("formatted")
    plan = capsys.readouterr().out
    assert "EqualTo(section,scale)" in plan and "EqualTo(form_code,11)" in plan
    assert "value_text" not in plan


def test_replica_slices_cover_window_without_overlap():
    one_day = at("2023-01-02") - at("2023-01-01")
    assert build_time_slice_predicates(
        "seen", TimeWindow.of("2023-01-01", "2023-01-02 06:00"), one_day
    ) == [
        "seen >= '2023-01-01T00:00:00' AND seen < '2023-01-02T00:00:00'",
        "seen >= '2023-01-02T00:00:00' AND seen < '2023-01-02T06:00:00'",
    ]
    with pytest.raises(ValueError):
        build_time_slice_predicates("seen", TimeWindow.of("2023-01-01"), one_day)
    with pytest.raises(ValueError):
        build_time_slice_predicates("1=1 OR seen", TimeWindow.month("2023-01"), one_day)
