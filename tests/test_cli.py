import inspect

import pytest

from caremart.catalog import discover_jobs
from caremart.cli import main
from caremart.plans.clinical.events import ENCOUNTER_FACT
from caremart.sources import Sources
from tests.support import at, to_multiset


def test_every_job_is_listed_with_a_summary(capsys):
    main(["list"])
    listed_jobs = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert set(listed_jobs) == set(discover_jobs())


def test_every_job_requires_only_session_and_source_arguments():
    for job in discover_jobs().values():
        inspect.signature(job).bind("session", "source")


def test_describe_shows_job_parameters(capsys):
    main(["describe", "longest_waits_top"])
    assert "places = 100" in capsys.readouterr().out


def test_run_loads_time_window_into_warehouse(source_of, warehouse, warehouse_dir):
    source = source_of(
        encounters=[dict(started_at=at(d)) for d in ("2023-01-31", "2023-02-01")]
    )
    path_args = ["--source", source, "--warehouse", warehouse_dir]
    main(["run", "encounter_event_facts_load", *path_args, "--from", "2023-02-01"])
    assert to_multiset(
        warehouse.read(ENCOUNTER_FACT).select("encounter_id")
    ) == to_multiset([(2,)])


def test_run_passes_settings_and_writes_the_result(spark, source_of, tmp_path):
    source = source_of(
        appointments=[dict(assigned_at=at(f"2023-05-0{n}")) for n in (1, 2, 3)]
    )
    output = str(tmp_path / "result")
    main(
        [
            "run",
            "longest_waits_top",
            "--source",
            source,
            "--set",
            "places=2",
            "--output",
            output,
        ]
    )
    assert to_multiset(spark.read.parquet(output).select("wait_days")) == to_multiset(
        [(9,), (8,)]
    )


@pytest.mark.parametrize("kinds", ["office", "office,exam"])
def test_list_parameter_accepts_single_or_comma_separated_values(
    spark, source_of, tmp_path, kinds
):
    source = source_of(
        code_lists=[dict(kind=kind, code=1) for kind in ("office", "exam", "plan")]
    )
    path_args = ["--source", source, "--output", str(tmp_path / "result")]
    main(["run", "code_list_dims_refresh", *path_args, "--set", f"kinds={kinds}"])
    assert to_multiset(
        spark.read.parquet(path_args[-1]).select("dimension")
    ) == to_multiset(zip(kinds.split(",")))


@pytest.mark.parametrize(
    "extra", ["--show 1 --look-back 15", "--show 1 --set unknown=1", ""]
)
def test_run_rejects_invalid_job_arguments(extra):
    with pytest.raises(SystemExit):
        main(["run", "longest_waits_top", "--source", "anywhere", *extra.split()])


def test_land_ingests_drop_folder_into_sources(spark, tmp_path):
    (tmp_path / "drop" / "claims").mkdir(parents=True)
    (tmp_path / "drop" / "claims" / "a.txt").write_text("x")
    main(
        ["land", "--drop", str(tmp_path / "drop"), "--source", str(tmp_path / "source")]
    )
    assert Sources(spark, str(tmp_path / "source")).files("claims").count() == 1


def test_sql_file_can_use_source_tables_table_functions_and_parameters(
    spark, source_of, tmp_path
):
    (tmp_path / "query.sql").write_text(
        "SELECT user_id FROM people WHERE user_id IN (SELECT code FROM split_codes(:ids))"
    )
    path_args = [
        "--source",
        source_of(people=[dict()] * 3),
        "--output",
        str(tmp_path / "result"),
    ]
    main(["sql", str(tmp_path / "query.sql"), *path_args, "--set", "ids='1, 3,x'"])
    assert to_multiset(spark.read.parquet(path_args[-1])) == to_multiset([(1,), (3,)])
