"""End-to-end tests for the command-line interface."""

from __future__ import annotations

import pytest

from kerbside.cli import main
from kerbside.queries.catalog import get_entry_points


def test_list_prints_one_line_per_job(capsys):
    assert main(["list"]) == 0
    job_names = [line.split()[0] for line in capsys.readouterr().out.splitlines()]
    assert job_names == list(get_entry_points())


def test_load_query_and_maintenance_commands(spark, csv_files, store, capsys):
    def run_cli(*arguments):
        assert main(arguments) == 0
        return capsys.readouterr().out

    assert "DISCOUNT10" in run_cli("load-files", *csv_files, store.root, "--by-month")
    query = "SELECT sum(fare) FROM v_rides_analytics WHERE ride_city = :city"
    assert "158.0" in run_cli("sql", store.root, query, "--param", "city", "Miami")
    assert "Florida" in run_cli("show", store.root, "dim_city")
    assert run_cli("compact", store.root) == ""
    assert "ride_month=202411" in run_cli("tables", store.root)

    spark.sql("CREATE DATABASE published")
    run_cli("publish", store.root, "published")
    assert spark.table("published.v_rides_analytics").count() == 8


def test_exported_tables_can_be_staged_in_another_store(
    small_sample_dir, store, tmp_path, capsys
):
    paths = [str(tmp_path / f"{name}.csv") for name in ("rides", "drivers")]
    for name, path in zip(("rides", "drivers"), paths):
        assert (
            main(
                ["run", f"clean_{name}_export", small_sample_dir, "--store", store.root]
            )
            == 0
        )
        assert main(["export", store.root, f"{name}_clean", path]) == 0
    capsys.readouterr()
    assert main(["stage-files", *paths, str(tmp_path / "other"), "--rows", "999"]) == 0
    assert "staged" in capsys.readouterr().out


def test_explore_files_saves_metrics(spark, csv_files, store, tmp_path):
    assert (
        main(
            [
                "explore-files",
                *csv_files,
                store.root,
                "--save",
                str(tmp_path / "figures"),
            ]
        )
        == 0
    )
    metrics = spark.read.parquet(str(tmp_path / "figures"))
    assert metrics.filter("label = 'Miami' AND metric = 'n_rides'").first().value == 3


def test_runs_job_by_name(small_sample_dir, store, capsys):
    assert (
        main(
            ["run", "dim_city", small_sample_dir, "--store", store.root, "--rows", "99"]
        )
        == 0
    )
    assert "West Coast" in capsys.readouterr().out
    assert main(["show", store.root, "dim_date"]) == 1
    assert "has no table dim_date" in capsys.readouterr().err


@pytest.mark.parametrize(
    "arguments", [["nothing", "in"], ["city_summary", "in", "--store", "x"]]
)
def test_invalid_job_arguments_exit_with_usage_error(arguments):
    with pytest.raises(SystemExit, match="2"):
        main(["run", *arguments])
