import pytest

from tests.compare import assert_matches_sql, collect_sorted_rows
from tests.records import LINES, write_csv
from wakeline.catalog import get_all_queries
from wakeline.cli import main
from wakeline.sources.datasets import read_dataset
from wakeline.sources.table import Table
from wakeline.streaming.records import FuelTypeMeans


def test_warehouse_commands_run_end_to_end(spark, tmp_path, capsys):
    warehouse_dir = str(tmp_path / "warehouse")
    extract_dir = str(tmp_path / "extract")
    source_dir = write_csv(tmp_path / "csv", "1.csv", LINES[:4])
    main(["checked-load", source_dir, warehouse_dir, str(tmp_path / "quarantine")])
    write_csv(tmp_path / "csv", "2.csv", LINES[4:])
    main(["reconcile", source_dir, warehouse_dir])
    main(["daily-load", source_dir, warehouse_dir, str(tmp_path / "state")])
    main(["purge", warehouse_dir])
    main(["update-ships", source_dir, warehouse_dir])
    main(["publish", warehouse_dir, extract_dir, "--fuel", "25", "100"])

    stdout = capsys.readouterr().out
    assert "extracted_rows=4" in stdout and "appended 5 facts" in stdout
    published = collect_sorted_rows(
        Table(spark, extract_dir).read(), "id", "fuel_type", "eff_grade"
    )
    assert len(published) == 9
    assert published[:3] == [(1, "Diesel", "A"), (2, "Diesel", "A"), (3, "Diesel", "B")]


def test_explore_refresh_and_regrade_commands(spark, tmp_path):
    source_dir = write_csv(tmp_path / "csv", "1.csv", LINES)
    warehouse_dir = str(tmp_path / "warehouse")
    main(["explore", source_dir, "--output", str(tmp_path / "profile")])
    main(["refresh", source_dir, warehouse_dir, str(tmp_path / "quarantine")])
    main(["regrade", warehouse_dir, "--co2", "0", "0"])

    profile_df = spark.read.parquet(str(tmp_path / "profile")).filter(
        "item = 'engine_efficiency'"
    )
    statistics = dict(collect_sorted_rows(profile_df, "statistic", "value"))
    assert [statistics[name] for name in ("nulls", "mean", "p25", "p50", "p75")] == [
        1,
        76.875,
        70,
        77.5,
        85,
    ]
    assert (
        collect_sorted_rows(
            Table(spark, f"{warehouse_dir}/fuel_fact").read(), "co2_grade"
        )
        == [("A",)] + [("C",)] * 8
    )


def test_query_command_writes_parquet(spark, awkward_dir, tmp_path):
    main(["query", "ship_scorecard", awkward_dir, "--output", str(tmp_path / "cards")])
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "cards")), "ship_scorecard", awkward_dir
    )


def test_stream_command_processes_all_available_input(spark, awkward_dir, tmp_path):
    source_dir = str(tmp_path / "inbox")
    state_dir = str(tmp_path / "state")
    read_dataset(spark, awkward_dir, "voyages").write.parquet(source_dir)
    main(["stream", "fuel-means", source_dir, state_dir])
    assert_matches_sql(
        FuelTypeMeans(spark, state_dir).result(), "stream_fuel_type_means", awkward_dir
    )


def test_list_command_prints_every_query_with_its_description(capsys):
    main(["list"])
    stdout = capsys.readouterr().out
    assert all(
        name in stdout and query.__doc__ in stdout
        for name, query in get_all_queries().items()
    )
