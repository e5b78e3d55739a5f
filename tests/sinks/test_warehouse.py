from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from caremart.operators.frames import literal_table
from caremart.sinks import Table, merging
from caremart.sinks.journal import Journal
from caremart.time_window import TimeWindow
from tests.support import at, to_multiset

FACT = Table("fact", key=("id",), dated_by="moment")
JAN, FEB, LATE_FEB, MAR = map(
    at, ["2023-01-10", "2023-02-10", "2023-02-20", "2023-03-10"]
)
EXISTING_ROWS = [(1, JAN, "a"), (2, FEB, "b"), (3, LATE_FEB, None), (None, None, "d")]


@pytest.fixture
def frame(spark):
    return lambda *rows: literal_table(
        spark, rows, "id int, moment timestamp_ntz, text string"
    )


@pytest.fixture
def loaded(warehouse, frame):
    warehouse.merge(FACT, frame(*EXISTING_ROWS))
    return warehouse


def test_merge_upserts_across_month_partitions(loaded, frame):
    changes = [(2, MAR, None), (4, MAR, "new"), (None, None, "null key")]
    for _ in range(2):
        assert to_multiset(loaded.merge(FACT, frame(*changes))) == to_multiset(
            [EXISTING_ROWS[0], EXISTING_ROWS[2], *changes]
        )


def test_merge_rewrites_only_affected_partitions(loaded, frame):
    january_dirs, february_dirs = (
        loaded.folders(FACT, TimeWindow.month(month)) for month in (JAN, FEB)
    )
    loaded.merge(FACT, frame((2, FEB, "changed")))
    assert loaded.folders(FACT, TimeWindow.month(JAN)) == january_dirs
    assert loaded.superseded_folders(FACT) == february_dirs
    assert Path(february_dirs[0]).exists()


def test_lower_ranked_row_does_not_overwrite_existing_row(loaded, frame):
    ranked_table = replace(FACT, ranked_by="moment")
    merged_df = loaded.merge(ranked_table, frame((1, FEB, "new"), (2, JAN, "old")))
    assert to_multiset(merged_df) == to_multiset([(1, FEB, "new"), *EXISTING_ROWS[1:]])


def test_empty_input_is_a_noop_unless_allow_empty_is_set(loaded, frame):
    assert to_multiset(loaded.merge(FACT, frame())) == to_multiset(EXISTING_ROWS)
    assert to_multiset(loaded.replace(FACT, frame())) == to_multiset(EXISTING_ROWS)
    assert loaded.replace(FACT, frame(), allow_empty=True).count() == 0


def test_replace_window_overwrites_only_rows_in_window(loaded, frame):
    df = frame((5, MAR, "inside"), (6, JAN, "outside"))
    for _ in range(2):
        reloaded_df = loaded.replace_window(FACT, df, TimeWindow(start=LATE_FEB))
        assert to_multiset(reloaded_df) == to_multiset(
            [EXISTING_ROWS[0], EXISTING_ROWS[1], EXISTING_ROWS[3], (5, MAR, "inside")]
        )


def test_windowed_read_prunes_month_partitions(loaded):
    df = loaded.read(FACT, TimeWindow(FEB, LATE_FEB))
    assert to_multiset(df) == to_multiset([EXISTING_ROWS[1]])
    assert all("2023-02" in path for path in df.inputFiles())


def test_append_keeps_duplicates_and_append_new_skips_existing_keys(loaded, frame):
    rows = [(1, JAN, "again"), (7, JAN, "new")]
    assert to_multiset(loaded.append_new(FACT, frame(*rows))) == to_multiset(
        [*EXISTING_ROWS, rows[1]]
    )
    loaded.append(FACT, frame(*rows))
    assert to_multiset(loaded.read(FACT)) == to_multiset(
        [*EXISTING_ROWS, rows[1], *rows]
    )


def test_delete_keeps_rows_where_predicate_is_null(loaded):
    for _ in range(2):
        assert to_multiset(loaded.delete(FACT, "text <> 'a'")) == to_multiset(
            [EXISTING_ROWS[0], EXISTING_ROWS[2]]
        )


def test_update_neither_adds_nor_removes_rows(loaded, frame):
    changes_df = frame((3, None, "set"), (8, None, "unknown key")).drop("moment")
    assert to_multiset(loaded.update(FACT, changes_df)) == to_multiset(
        [*EXISTING_ROWS[:2], (3, LATE_FEB, "set"), EXISTING_ROWS[3]]
    )


def test_failed_write_leaves_table_unchanged(loaded, frame):
    failing_df = (
        frame((1, JAN, "x"))
        .repartition(2)
        .withColumn("text", F.raise_error("text") + 1)
    )
    with pytest.raises(PySparkException):
        loaded.replace(FACT, failing_df)
    assert to_multiset(loaded.read(FACT)) == to_multiset(EXISTING_ROWS)


def test_failure_before_commit_leaves_table_unchanged_and_can_be_retried(
    loaded, frame, monkeypatch
):
    def reload():
        return loaded.replace_window(
            FACT, frame((2, FEB, "new")), TimeWindow(FEB, LATE_FEB)
        )

    def fail_commit(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Journal, "append", fail_commit)
        reload()
    assert to_multiset(loaded.read(FACT)) == to_multiset(EXISTING_ROWS)
    assert to_multiset(reload()) == to_multiset(
        [EXISTING_ROWS[0], (2, FEB, "new"), *EXISTING_ROWS[2:]]
    )


def test_second_concurrent_writer_fails(warehouse):
    first = Journal(warehouse.root / "log")
    second = Journal(warehouse.root / "log")
    first.append({"by": "first"})
    with pytest.raises(FileExistsError):
        second.append({"by": "second"})
    assert Journal(warehouse.root / "log").latest == {"by": "first"}


def test_journal_returns_latest_of_many_records(warehouse):
    for number in range(12):
        Journal(warehouse.root / "log").append({"number": number})
    assert Journal(warehouse.root / "log").latest == {"number": 11}


def test_empty_loads_add_no_folders(warehouse, frame):
    table = Table("undated", key=("id",))
    warehouse.merge(table, frame(*EXISTING_ROWS))
    warehouse.merge(table, frame())
    warehouse.append(table, frame())
    assert len(warehouse.folders(table)) == 1


def test_merge_rejects_missing_column_or_type_change(loaded, frame):
    for df in (
        frame(*EXISTING_ROWS).drop("text"),
        frame(*EXISTING_ROWS).withColumn("text", F.lit(1)),
    ):
        with pytest.raises(ValueError, match="the load brings"):
            loaded.merge(FACT, df)


def test_merge_accepts_reordered_and_new_columns(loaded, frame):
    evolved_df = frame((2, FEB, "new")).select(
        F.lit(7).alias("added"), "text", "moment", "id"
    )
    merged_df = loaded.merge(replace(FACT, ranked_by="moment"), evolved_df)
    assert to_multiset(merged_df.select("id", "text", "added")) == to_multiset(
        [(1, "a", None), (2, "new", 7), (3, None, None), (None, "d", None)]
    )


@pytest.fixture
def big_table(spark, warehouse):
    table = Table("big", key=("id",))
    warehouse.merge(
        table, spark.range(20_000).withColumn("text", F.md5(F.col("id").cast("string")))
    )
    return table


def test_small_merges_preserve_base_files_and_compact_delta_layers(
    spark, warehouse, big_table, monkeypatch
):
    monkeypatch.setattr(merging, "MAX_LAYERS", 2)
    (base_dir,) = warehouse.folders(big_table)
    for changes in [(1, "a")], [(1, "b"), (None, "c")], [(2, "d")], [(None, "e")]:
        merged_df = warehouse.merge(
            big_table, literal_table(spark, changes, "id long, text string")
        )
        first_dir, *delta_dirs = warehouse.folders(big_table)
        assert first_dir == base_dir and 1 <= len(delta_dirs) <= 2
    assert merged_df.count() == 20_001
    assert to_multiset(merged_df.where("length(text) = 1")) == to_multiset(
        [(1, "b"), (2, "d"), (None, "e")]
    )
    assert not set(delta_dirs) & set(warehouse.superseded_folders(big_table))

    warehouse.merge(big_table, merged_df.where("id > 5000"))
    assert len(warehouse.folders(big_table)) == 1
    assert to_multiset(warehouse.read(big_table)) == to_multiset(merged_df)


def test_deleting_merged_row_does_not_restore_previous_version(
    spark, warehouse, big_table
):
    warehouse.merge(
        big_table, literal_table(spark, [(1, "gone")], "id long, text string")
    )
    remaining_df = warehouse.delete(big_table, "text = 'gone'")
    assert remaining_df.count() == 19_999 and remaining_df.where("id = 1").isEmpty()


def test_reading_missing_table_raises(warehouse):
    with pytest.raises(FileNotFoundError):
        warehouse.read(FACT)


def test_edge_case_partition_values_round_trip(warehouse, frame):
    table = Table("split", key=("id",), split_by="text")
    rows = [
        (row_id, JAN, text)
        for row_id, text in enumerate(["a/b=ñ", "", None, "007", "1e3"])
    ]
    warehouse.merge(table, frame(*rows))
    assert to_multiset(warehouse.merge(table, frame(*rows))) == to_multiset(rows)


def test_reports_round_trip_through_csv(warehouse, frame):
    report = Table("report", dated_by="moment", format="csv")
    texts = [
        None,
        "",
        " ",
        ' a,"b" ',
        "ñ\nx",
        "x\r\ny\r",
        "\\",
        '\\"',
        "\\N",
        "#",
        '""',
        "null",
    ]
    rows = [
        (row_id, at("2023-01-10 01:02:03.000004"), text)
        for row_id, text in enumerate(texts)
    ]
    assert to_multiset(warehouse.replace(report, frame(*rows))) == to_multiset(rows)
    (folder,) = warehouse.folders(report)
    assert next(Path(folder).glob("*.csv")).read_text().startswith("id,moment,text\n")
