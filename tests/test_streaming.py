"""Test that streaming jobs produce the same tables regardless of arrival order or failures between writes."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.compare import (
    assert_matches_sql,
    assert_same_table,
    collect_sorted_rows,
    run_sql,
)
from tests.records import (
    FACT_COLUMNS,
    LINES,
    NUMBERED_FACTS,
    create_dataset_df,
    write_csv,
)
from wakeline.plans.exported import restore_warehouse
from wakeline.plans.star import FACTS, MONTHS, SHIPS
from wakeline.plans.warehouse import ParquetWarehouse
from wakeline.sources.csv_files import REJECTED_LINES
from wakeline.sources.datasets import read_dataset
from wakeline.sources.table import Table
from wakeline.sql_definitions import load_sql_definition
from wakeline.streaming.job import StreamJob
from wakeline.streaming.loads import CsvFileLoader, RecordLoader
from wakeline.streaming.messages import CurrentReports, FeedHealth, MessageIngest
from wakeline.streaming.positions import PositionIngest
from wakeline.streaming.records import FuelTypeMeans, LowGradeAlerts, WeeklyEmissions
from wakeline.streaming.replay import replay_history


def run_with_failures(job, df, first_batch_condition, fail_after_tables):
    """Run the job on two batches, injecting one failure into the second after each named table is written."""
    inbox = f"{job.folder}/inbox"
    original_finish = Table._finish

    def run_job():
        job.catch_up(job.spark.readStream.schema(df.schema).parquet(inbox))

    df.filter(first_batch_condition).write.parquet(inbox)
    run_job()
    df.filter(~first_batch_condition).write.mode("append").parquet(inbox)
    for table_name in fail_after_tables:

        def finish_then_fail(table, *args, table_name=table_name):
            original_finish(table, *args)
            if table.path.endswith(f"/{table_name}"):
                raise OSError("power cut")

        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            StreamingQueryException, match="power cut"
        ):
            patch.setattr(Table, "_finish", finish_then_fail)
            run_job()
    run_job()
    return job.result()


def hash_split_condition(*columns):
    return F.xxhash64(*columns) > 0


def test_daily_load_recovers_from_failures_between_writes(spark, awkward_dir, tmp_path):
    warehouse = restore_warehouse(spark, awkward_dir)
    last_id = warehouse.last_fact_id()
    initial_ships = collect_sorted_rows(warehouse.read(SHIPS))
    job = RecordLoader(warehouse, str(tmp_path))
    records = read_dataset(spark, awkward_dir, "voyages")
    facts = run_with_failures(
        job, records, F.col("src_seq") < 2 * 10**15, [MONTHS, FACTS]
    )
    assert_matches_sql(
        facts.filter(F.col("id") > last_id).drop("created_at"),
        "incremental_load_facts",
        awkward_dir,
    )
    assert_matches_sql(warehouse.row_counts(), "sink_append", awkward_dir)
    assert set(initial_ships) < set(collect_sorted_rows(warehouse.read(SHIPS)))


def test_csv_loader_loads_new_files_exactly_once(spark, tmp_path):
    warehouse = ParquetWarehouse(spark, str(tmp_path / "warehouse"))
    inbox = tmp_path / "inbox"

    def run_job():
        job = CsvFileLoader(warehouse, str(tmp_path / "state"))
        job.catch_up(job.new_files(str(inbox)))
        return collect_sorted_rows(job.result(), "id", *FACT_COLUMNS)

    write_csv(inbox, "monday.csv", LINES[:4])
    assert run_job() == run_job() == NUMBERED_FACTS[:4]
    write_csv(inbox, "a tuesday [2] 50%.csv", LINES[4:7])
    write_csv(inbox, "wednesday.csv", LINES[7:])
    # This malformed line is synthetic test data.
    write_csv(inbox, "faulty.csv", ["V9,Tug,R9,June,far"])
    assert run_job() == NUMBERED_FACTS
    assert collect_sorted_rows(
        Table(spark, str(tmp_path / "state" / REJECTED_LINES)).read(), "file_name"
    ) == [("faulty.csv",)]


def test_message_ingest_deduplicates_and_quarantines_malformed_messages(
    spark, awkward_dir, tmp_path
):
    job = MessageIngest(spark, str(tmp_path))
    messages = read_dataset(spark, awkward_dir, "voyage_messages")
    result = run_with_failures(
        job, messages, hash_split_condition("delivery_id"), ["messages"]
    )
    assert_matches_sql(result, "stream_message_ingest", awkward_dir)
    malformed_sql = f"SELECT delivery_id FROM ({load_sql_definition('parsed_messages')}) WHERE payload NOTNULL AND NOT readable"
    assert_same_table(
        job.quarantine.read().select("delivery_id").toArrow(),
        run_sql(malformed_sql, awkward_dir),
    )


def test_stale_versions_do_not_overwrite_or_restore_reports(
    spark, awkward_dir, tmp_path
):
    messages = read_dataset(spark, awkward_dir, "voyage_messages")
    result = run_with_failures(
        CurrentReports(spark, str(tmp_path)),
        messages,
        F.col("sent_at") > "2025-04-15",
        ["reports"],
    )
    assert_matches_sql(result, "stream_report_upsert", awkward_dir)


def test_late_messages_update_daily_feed_health(spark, awkward_dir, tmp_path):
    messages = read_dataset(spark, awkward_dir, "voyage_messages")
    result = run_with_failures(
        FeedHealth(spark, str(tmp_path)),
        messages,
        hash_split_condition("delivery_id"),
        ["feed_health"],
    )
    assert_matches_sql(result, "stream_feed_health", awkward_dir)


def test_fuel_type_means_do_not_double_count_on_retry(spark, awkward_dir, tmp_path):
    records = read_dataset(spark, awkward_dir, "voyages")
    result = run_with_failures(
        FuelTypeMeans(spark, str(tmp_path)),
        records,
        hash_split_condition("src_seq"),
        ["fuel_type_means"],
    )
    assert_matches_sql(result, "stream_fuel_type_means", awkward_dir)


def test_weekly_emissions_do_not_double_count_on_retry(spark, awkward_dir, tmp_path):
    job = WeeklyEmissions(
        spark, str(tmp_path), read_dataset(spark, awkward_dir, "stored_ships")
    )
    result = run_with_failures(
        job,
        read_dataset(spark, awkward_dir, "voyages"),
        hash_split_condition("src_seq"),
        ["weekly_emissions"],
    )
    assert_matches_sql(result, "stream_weekly_emissions", awkward_dir)


def test_running_job_processes_new_files_and_preserves_session_config(
    spark, awkward_dir, tmp_path
):
    job = FuelTypeMeans(spark, str(tmp_path))
    records = read_dataset(spark, awkward_dir, "voyages")
    (tmp_path / "inbox").mkdir()
    inbox = str(tmp_path / "inbox")
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    query = job.start(
        spark.readStream.schema(records.schema).parquet(inbox),
        processingTime="1 second",
    )
    try:
        assert spark.conf.get("spark.sql.shuffle.partitions") == shuffle_partitions
        for batch_condition in (
            hash_split_condition("src_seq"),
            ~hash_split_condition("src_seq"),
        ):
            records.filter(batch_condition).write.mode("append").parquet(inbox)
            query.processAllAvailable()
    finally:
        query.stop()
    assert_matches_sql(job.result(), "stream_fuel_type_means", awkward_dir)


def test_low_grade_streak_across_restart_emits_one_alert(spark, awkward_dir, tmp_path):
    alert_seq = run_sql(load_sql_definition("stream_low_grade_alerts"), awkward_dir)[
        "alert_seq"
    ][0].as_py()
    job = LowGradeAlerts(spark, str(tmp_path))
    records = read_dataset(spark, awkward_dir, "voyages")
    result = run_with_failures(
        job, records, F.col("src_seq") < alert_seq, ["alerts", "last_grades"]
    )
    assert_matches_sql(result, "stream_low_grade_alerts", awkward_dir)


def test_low_grade_streak_is_tracked_across_single_record_batches(spark, tmp_path):
    records = create_dataset_df(
        spark, "voyages", [{"src_seq": seq, "ship_id": "V1"} for seq in range(1, 5)]
    )
    alerts = replay_history(
        records, "src_seq", LowGradeAlerts(spark, str(tmp_path)), deliveries=4
    )
    assert collect_sorted_rows(alerts, "first_seq", "alert_seq") == [(1, 3)]


def test_position_ingest_handles_out_of_order_reports(spark, awkward_dir, tmp_path):
    job = PositionIngest(spark, str(tmp_path))
    positions = read_dataset(spark, awkward_dir, "position_reports")
    result = run_with_failures(
        job, positions, F.dayofmonth("received_at") > 11, ["last_positions", "tracks"]
    )
    assert_matches_sql(result, "stream_position_ingest", awkward_dir)
    tracks = job.tracks.read().select("ship_id", "reported_at", "latitude", "longitude")
    assert_matches_sql(tracks, "kept_fixes", awkward_dir)
    valid_count = positions.filter(
        "abs(latitude) <= 90 AND abs(longitude) <= 180"
    ).count()
    assert job.quarantine.read().count() == positions.count() - valid_count
    assert list(tmp_path.glob("tracks/*/reported_on=2025-03-10"))


def test_replay_delivers_separate_batches_in_ascending_order(spark, tmp_path):
    batches = []

    class BatchRecorder(StreamJob):
        def store(self, batch, tag):
            batches.append(collect_sorted_rows(batch))

        def result(self):
            return spark.range(0)

    replay_history(
        spark.range(90), "id", BatchRecorder(spark, str(tmp_path)), deliveries=3
    )
    assert [len(batch) for batch in batches] == pytest.approx([30, 30, 30], abs=2)
    assert [row for batch in batches for row in batch] == [(i,) for i in range(90)]
