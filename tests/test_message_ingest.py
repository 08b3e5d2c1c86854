"""Tests for message ingestion efficiency and edge-case deliveries. All payloads are synthetic."""

from datetime import datetime
from math import inf
from unittest.mock import patch

import pytest

from tests.compare import collect_sorted_rows
from tests.records import create_dataset_df
from tests.scans import with_scan_counter
from wakeline.operators.joins import lookup
from wakeline.sources.datasets import SCHEMAS
from wakeline.sources.table import Table
from wakeline.streaming.job import read_file_stream
from wakeline.streaming.messages import MessageIngest

EARLY, NOON, LATE = (datetime(2025, 3, 10, hour) for hour in (6, 12, 18))


def create_messages_df(spark, *deliveries):
    columns = ("report_id", "sent_at", "payload")
    rows = [
        dict(zip(columns, delivery), delivery_id=i)
        for i, delivery in enumerate(deliveries)
    ]
    return create_dataset_df(spark, "voyage_messages", rows)


def test_dedup_lookup_skips_deliveries_newer_than_stored_messages(
    spark_at_scale, tmp_path
):
    job = MessageIngest(spark_at_scale, str(tmp_path))
    job.store(job.prepare(create_messages_df(job.spark, (1, NOON, "{}"))), "first")
    with patch("wakeline.operators.joins.lookup", wraps=lookup) as lookup_spy:
        job.store(
            job.prepare(
                create_messages_df(
                    job.spark, (1, NOON, "{}"), (2, EARLY, "{}"), (3, LATE, "{}")
                )
            ),
            "second",
        )
    assert collect_sorted_rows(lookup_spy.call_args.args[1], "report_id") == [
        (1,),
        (2,),
    ]
    assert collect_sorted_rows(job.result(), "report_id") == [(1,), (2,), (3,)]


def test_batch_is_parsed_once_before_messages_are_written(spark, tmp_path, monkeypatch):
    job = MessageIngest(spark, str(tmp_path))
    original_append = Table.append
    scans_before_append = {}
    messages_df, get_scan_count = with_scan_counter(
        create_messages_df(spark, (1, NOON, "{}"), (2, NOON, "{"))
    )

    def record_scans_and_append(table, *args):
        scans_before_append[table.path] = get_scan_count()
        original_append(table, *args)

    monkeypatch.setattr(Table, "append", record_scans_and_append)
    job._handle(job.prepare(messages_df), 0)
    assert scans_before_append[job.messages.path] == get_scan_count() == 1


@pytest.mark.parametrize("session", ["spark", "spark_at_scale"])
def test_handles_edge_case_duplicates_within_and_across_batches(
    request, session, tmp_path
):
    job = MessageIngest(request.getfixturevalue(session), str(tmp_path))
    input_dir = str(tmp_path / "inbox")
    versions = [
        (1, NOON, '{"distance": -0.0, "fuel_consumption": 5}'),
        (1, NOON, "{}"),
        (1, NOON, "{ }"),
    ]
    edge_cases = [*versions, (None, NOON, "{}"), (2, None, "{}"), (3, NOON, None)]
    for deliveries in ([(4, NOON, '{"distance": ')], edge_cases * 2, edge_cases * 2):
        create_messages_df(job.spark, *deliveries).coalesce(1).write.mode(
            "append"
        ).parquet(input_dir)
        job.catch_up(read_file_stream(job.spark, input_dir, SCHEMAS["voyage_messages"]))

    # Null keys are deduplicated within a batch but never match a stored message.
    assert (
        collect_sorted_rows(job.result(), "report_id", "sent_at")
        == [(1, NOON)] * 3 + [(2, None)] * 2 + [(None, NOON)] * 2
    )
    zero_distance_row = job.result().filter("distance = 0").first()
    assert (str(zero_distance_row.distance), zero_distance_row.fuel_per_nm) == (
        "0.0",
        inf,
    )
    assert collect_sorted_rows(job.quarantine.read()) == [
        (0, 4, NOON, None, '{"distance": ')
    ]
