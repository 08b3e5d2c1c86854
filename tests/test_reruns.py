"""Tests for late-arriving files, duplicate file names, reruns and failure recovery. All lines, including malformed ones, are synthetic."""

import os
import time

import pytest
from pyspark.sql.types import StructType

from tests.compare import collect_sorted_rows
from tests.records import (
    EXPECTED_FACTS,
    FACT_COLUMNS,
    LINES,
    NUMBERED_FACTS,
    create_dataset_df,
    write_csv,
)
from wakeline.cli import main
from wakeline.plans.checked_load import (
    UNSTORABLE_RECORDS,
    ConstraintViolationError,
    checked_load,
)
from wakeline.plans.dashboard import publish_by_month
from wakeline.plans.star import FACTS, ROUTES
from wakeline.plans.warehouse import ParquetWarehouse
from wakeline.sources.csv_files import REJECTED_LINES
from wakeline.sources.files import Location
from wakeline.sources.table import Table
from wakeline.streaming import loads
from wakeline.streaming.records import FuelTypeMeans, LowGradeAlerts


@pytest.fixture
def warehouse(spark, tmp_path):
    return ParquetWarehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def dated_exports(tmp_path):
    write_csv(tmp_path / "in" / "day=2", "export.csv", LINES[7:])
    write_csv(tmp_path / "in" / "day=1", "export.csv", LINES[:7])
    write_csv(tmp_path / "in" / "day=1", "faulty.csv", ["V1,Tug,R1,June,far"])
    return str(tmp_path / "in")


def backdate(*paths):
    for path in paths:
        os.utime(path, (time.time() - 30 * 86400,) * 2)


def run_with_failure_after(table_name, load):
    original_finish = Table._finish

    def finish_then_fail(table, *args):
        original_finish(table, *args)
        if table.path.endswith(table_name) and table.commit:
            raise OSError("power cut")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        OSError, match="power cut"
    ):
        patch.setattr(Table, "_finish", finish_then_fail)
        load()


def test_daily_load_orders_by_path_and_ingests_late_files(
    warehouse, dated_exports, tmp_path, monkeypatch
):
    monkeypatch.setattr(loads, "_FILES_PER_LOAD", 1)
    job = loads.CsvFileLoader(warehouse, str(tmp_path / "state"))
    job.catch_up(job.new_files(f"{dated_exports}/*"))
    write_csv(tmp_path / "in" / "day=0", "export.csv", LINES[:1])
    backdate(tmp_path / "in" / "day=0" / "export.csv")
    job.catch_up(job.new_files(f"{dated_exports}/*"))
    assert collect_sorted_rows(job.result(), "id", *FACT_COLUMNS) == [
        *NUMBERED_FACTS,
        (10, *EXPECTED_FACTS[0]),
    ]
    assert len(warehouse.table(ROUTES).live_folders()) == 2


def test_stream_ingests_late_files(spark, tmp_path):
    for _ in range(2):
        existing_files = set(tmp_path.glob("in/*"))
        create_dataset_df(spark, "voyages", [{"fuel_type": "HFO"}]).write.mode(
            "append"
        ).parquet(str(tmp_path / "in"))
        if existing_files:
            backdate(*set(tmp_path.glob("in/*")) - existing_files)
        main(["stream", "fuel-means", str(tmp_path / "in"), str(tmp_path / "state")])
    assert FuelTypeMeans(spark, str(tmp_path / "state")).result().first().records == 2


def test_interrupted_checked_load_can_be_retried(warehouse, dated_exports, tmp_path):
    def load():
        checked_load(dated_exports, warehouse, warehouse.path)

    write_csv(tmp_path / "in", "keyless.csv", [",Tug,R1,May"])
    run_with_failure_after(FACTS, load)
    load()
    assert (
        collect_sorted_rows(warehouse.read(FACTS), "id", *FACT_COLUMNS)
        == NUMBERED_FACTS
    )
    assert (
        warehouse.read(UNSTORABLE_RECORDS).count()
        == warehouse.read(REJECTED_LINES).count()
        == 1
    )
    with pytest.raises(ConstraintViolationError):
        load()


def test_publish_is_idempotent_and_preserves_unrelated_files(spark, tmp_path):
    (tmp_path / "_notes.txt").write_text("mine")
    for _ in range(2):
        publish_by_month(
            spark.range(3).selectExpr("id", "1 AS month_num"), str(tmp_path)
        )
    assert spark.read.parquet(str(tmp_path)).count() == 3
    assert (tmp_path / "_notes.txt").read_text() == "mine"


@pytest.mark.parametrize("writes", [10, 1000])
def test_live_folders_checks_only_one_completion_marker(
    spark, tmp_path, monkeypatch, writes
):
    table = Table(spark, str(tmp_path))
    checked_names = []
    original_exists = Location.exists
    table.create(StructType.fromDDL("id long"))
    marker = next(tmp_path.glob("*/_finished.json")).read_text()
    for write_number in range(2, writes + 1):
        (write_dir := tmp_path / f"write={write_number:08d}_added_").mkdir()
        (write_dir / "_finished.json").write_text(marker)
    monkeypatch.setattr(
        Location,
        "exists",
        lambda location: checked_names.append(location.hadoop_path.getName())
        or original_exists(location),
    )
    assert len(table.live_folders()) == writes
    assert checked_names.count("_finished.json") == 1


def test_state_is_written_only_for_ships_in_batch(spark, tmp_path):
    job = LowGradeAlerts(spark, str(tmp_path))
    for batch_id, ship_ids in enumerate((["V1", "V2"], ["V2"])):
        records = [
            {"src_seq": 10 * batch_id + i, "ship_id": ship_id}
            for i, ship_id in enumerate(ship_ids)
        ]
        job.store(
            job.prepare(create_dataset_df(spark, "voyages", records)), str(batch_id)
        )
    assert collect_sorted_rows(
        spark.read.parquet(job.last_grades.versions.live_folders()[0]), "ship_id"
    ) == [("V2",)]
