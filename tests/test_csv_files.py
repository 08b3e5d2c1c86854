"""Tests for reading CSV files from disk. All lines, including malformed ones, are synthetic."""

import gzip

import pandas as pd
import pytest
from pyspark.errors import AnalysisException

from tests.awkward import write_dataset
from tests.compare import collect_sorted_rows
from tests.records import HEADER, LINES, write_csv
from wakeline.schema import MEASURES, SOURCE_FIELD_NAMES, SOURCE_COLUMNS
from wakeline.session import settings_applied
from wakeline.sources.csv_files import NULL_TOKENS, REJECTED_LINES, extract
from wakeline.sources.datasets import read_dataset
from wakeline.sources.queries import csv_scan
from wakeline.sources.table import Table
from wakeline.sources.text_lines import read_lines, read_unpacked_lines, unpack_lines


def test_preserves_line_numbers_when_files_are_split_across_tasks(
    spark_at_scale, tmp_path
):
    line_counts = {
        "big one+%20.csv": 9000,
        "small.csv": 3,
        "windows.csv": 2500,
        "packed.csv.gz": 50,
    }
    expected = []
    for name, count in line_counts.items():
        lines = [
            "" if line_no % 100 == 0 else f"line {line_no} of ø"
            for line_no in range(1, count + 1)
        ]
        content = "".join(
            line + ("\r\n" if name == "windows.csv" else "\n") for line in lines
        ).encode()
        (tmp_path / name).write_bytes(
            gzip.compress(content) if name.endswith(".gz") else content
        )
        expected += [
            (name, line_no, line) for line_no, line in enumerate(lines, start=1)
        ]
    assert collect_sorted_rows(read_lines(spark_at_scale, str(tmp_path))) == sorted(
        expected
    )


def test_unpack_and_read_round_trip_is_lossless(spark_at_scale, awkward_dir, tmp_path):
    archive_df = read_dataset(spark_at_scale, awkward_dir, "voyage_csv_lines")
    with settings_applied(spark_at_scale, {"spark.sql.files.maxRecordsPerFile": "30"}):
        unpack_lines(archive_df, str(tmp_path / "files"))
    assert collect_sorted_rows(
        read_unpacked_lines(spark_at_scale, str(tmp_path / "files"))
    ) == collect_sorted_rows(archive_df)


def test_archive_scan_preserves_any_file_name_and_allows_unclosed_quotes_by_default(
    spark, tmp_path
):
    file_names = ["", "n" * 254]
    numbered_lines = list(enumerate([HEADER, 'V1,"Tug'], start=1))
    lines = [
        {"file_name": name, "line_no": line_no, "line": line}
        for name in file_names
        for line_no, line in numbered_lines
    ]
    write_dataset(tmp_path, "voyage_csv_lines", lines)
    assert collect_sorted_rows(
        csv_scan(spark, str(tmp_path)), "file_name", "ship_id"
    ) == [(name, "V1") for name in file_names]


def test_archive_scan_preserves_non_contiguous_line_numbers(spark, tmp_path):
    lines = [
        {"file_name": "a", "line_no": line_no, "line": line}
        for line_no, line in zip((3, 4, 90), [HEADER, *LINES])
    ]
    write_dataset(tmp_path, "voyage_csv_lines", lines)
    assert collect_sorted_rows(
        csv_scan(spark, str(tmp_path)), "line_no", "src_seq", "route_id"
    ) == [(4, 1, "R1"), (90, 2, "R2")]


def test_parsed_records_match_pandas_read_csv(spark, tmp_path):
    edge_case_lines = [
        '"V7","x ""y"", z",5" pipe,"",1e2," HFO ",+.5,"3",Null,-0',
        "V8,Tug",
        "",
        ",,,,,,,,,",
    ]
    null_token_lines = [",".join([token, f'"{token}"'] * 5) for token in NULL_TOKENS]
    source_dir = write_csv(
        tmp_path,
        "a.csv",
        LINES + edge_case_lines + null_token_lines,
        header="\ufeff" + HEADER,
    )
    actual = (
        extract(read_lines(spark, source_dir))
        .records.orderBy("line_no")
        .select(*SOURCE_COLUMNS)
        .collect()
    )

    dtypes = {
        source_name: float if name in MEASURES else object
        for name, source_name in SOURCE_FIELD_NAMES.items()
    }
    expected = pd.read_csv(tmp_path / "a.csv", dtype=dtypes).astype(object)
    assert (
        list(map(list, actual))
        == expected.where(expected.notna(), None).values.tolist()
    )


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path):
    def reorder_fields(line):
        return ",".join(["remarks", *reversed(line.split(","))])

    write_csv(tmp_path, "a.csv", LINES)
    source_dir = write_csv(
        tmp_path,
        "b.csv",
        list(map(reorder_fields, LINES)),
        header=reorder_fields(HEADER),
    )
    records = [
        row[1:]
        for row in collect_sorted_rows(extract(read_lines(spark, source_dir)).records)
    ]
    assert len(records) == 18 and records[:9] == records[9:]


def test_malformed_files_are_rejected_entirely_and_reported(spark, tmp_path, caplog):
    csv_dir = tmp_path / "inbox"
    write_csv(csv_dir, "good.csv", LINES)
    write_csv(csv_dir, "long.csv", [LINES[0], LINES[1] + ","])
    write_csv(csv_dir, "number.csv", ["V1,Tug,R1,May,1,HFO,2,12 kg,Calm,x"])
    write_csv(csv_dir, "quote.csv", ['V1,"a,",R1,"broken', 'across lines",1'])
    source_dir = write_csv(
        csv_dir,
        "header.csv",
        [LINES[0] + ",x"],
        header=HEADER.replace("month", "Month"),
    )

    extraction = extract(read_lines(spark, source_dir), check_quotes=True)
    assert extraction.report_faults(str(tmp_path)) == 4
    assert "refused 4 faulty CSV files" in caplog.text
    assert collect_sorted_rows(extraction.records, "file_name") == [("good.csv",)] * 9
    assert collect_sorted_rows(
        Table(spark, str(tmp_path / REJECTED_LINES)).read().drop("line")
    ) == [
        ("header.csv", 1, "missing_column", "month"),
        ("long.csv", 3, "too_many_fields", None),
        ("number.csv", 2, "bad_number", "co2_emissions"),
        ("quote.csv", 2, "open_quote", None),
    ]


def test_very_long_quoted_field_is_not_truncated(spark, tmp_path):
    source_dir = write_csv(tmp_path, "a.csv", ['V1,"' + 'a,""' * 50_000 + '"'])
    assert (
        extract(read_lines(spark, source_dir)).records.first().ship_type
        == 'a,"' * 50_000
    )


@pytest.mark.parametrize("name", ["absent", "absent.parquet"])
def test_missing_path_raises(spark, tmp_path, name):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_lines(spark, str(tmp_path / name))
