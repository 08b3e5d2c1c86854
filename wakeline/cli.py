"""Load, validate and analyse ship fuel consumption and emissions data. Failed jobs exit with a non-zero status."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from wakeline.catalog import AREAS, get_all_queries, get_area_queries
from wakeline.functions.kpis import DEFAULT_THRESHOLDS, Thresholds
from wakeline.operators.ordered import number_rows
from wakeline.plans import dashboard, maintenance
from wakeline.plans.checked_load import checked_load
from wakeline.plans.refresh import refresh
from wakeline.plans.star import FACTS, MONTHS, SHIPS
from wakeline.plans.warehouse import DatabaseWarehouse, ParquetWarehouse, Warehouse
from wakeline.profiling.summary import explore
from wakeline.session import get_session
from wakeline.sources.csv_files import FILE_ORDER, extract
from wakeline.sources.database import Database, DatabaseSettings
from wakeline.sources.datasets import SCHEMAS
from wakeline.sources.scratch import materialize
from wakeline.sources.text_lines import read_lines
from wakeline.streaming.job import read_file_stream
from wakeline.streaming.loads import CsvFileLoader
from wakeline.streaming.messages import CurrentReports, FeedHealth, MessageIngest
from wakeline.streaming.positions import PositionIngest
from wakeline.streaming.records import FuelTypeMeans, LowGradeAlerts, WeeklyEmissions

_MAX_DISPLAY_ROWS = 100

# Maps each job name to its class and the dataset that defines its input schema.
_STREAMING_JOBS = {
    "messages": (MessageIngest, "voyage_messages"),
    "current-reports": (CurrentReports, "voyage_messages"),
    "feed-health": (FeedHealth, "voyage_messages"),
    "fuel-means": (FuelTypeMeans, "voyages"),
    "weekly-emissions": (WeeklyEmissions, "voyages"),
    "alerts": (LowGradeAlerts, "voyages"),
    "positions": (PositionIngest, "position_reports"),
}

_THRESHOLD_PAIR = {"nargs": 2, "type": float, "metavar": ("B", "C")}
_ARGUMENTS = {
    "source": {
        "help": "a CSV file, a folder of them, or a line archive named *.parquet"
    },
    "target": {
        "help": "a warehouse folder, or 'postgres' for the database that the DB_* variables name"
    },
    "quarantine": {"help": "the folder for refused lines and records"},
    "warehouse": {"help": "the warehouse folder"},
    "inbox": {"help": "the folder in which new files arrive"},
    "state": {"help": "the folder for the job's checkpoint and own tables"},
    "destination": {"help": "the folder to publish to"},
    "job": {"choices": list(_STREAMING_JOBS)},
    "name": {
        "choices": list(get_all_queries()),
        "metavar": "name",
        "help": "one of those that 'list' prints",
    },
    "data": {"help": "the folder that holds the datasets"},
    "--output": {
        "help": f"write Parquet to this new folder instead of showing {_MAX_DISPLAY_ROWS} rows"
    },
    "--every": {
        "help": "keep running at this interval, such as '1 minute', instead of catching up once"
    },
    "--warehouse": {
        "help": "the warehouse folder whose ships give weekly-emissions its types"
    },
    "--fuel": _THRESHOLD_PAIR
    | {
        "default": DEFAULT_THRESHOLDS.fuel_per_nm,
        "help": "where the fuel grades begin",
    },
    "--co2": _THRESHOLD_PAIR
    | {"default": DEFAULT_THRESHOLDS.co2_per_nm, "help": "where the CO2 grades begin"},
}


def main(argv: Sequence[str] | None = None) -> None:
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("wakeline").setLevel(logging.INFO)
    parser = ArgumentParser(prog="wakeline", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[[Namespace], None], *arg_names: str
    ) -> None:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for arg_name in arg_names:
            subparser.add_argument(arg_name, **_ARGUMENTS[arg_name])

    add_command("explore", _explore, "source", "--output")
    add_command(
        "refresh", _refresh, "source", "target", "quarantine", "--fuel", "--co2"
    )
    add_command(
        "checked-load",
        _checked_load,
        "source",
        "target",
        "quarantine",
        "--fuel",
        "--co2",
    )
    add_command(
        "daily-load", _daily_load, "inbox", "target", "state", "--fuel", "--co2"
    )
    add_command("reconcile", _reconcile, "source", "warehouse", "--fuel", "--co2")
    add_command("update-ships", _update_ships, "source", "warehouse")
    add_command("regrade", _regrade, "warehouse", "--fuel", "--co2")
    add_command("purge", _purge, "warehouse", "--output")
    add_command("publish", _publish, "warehouse", "destination", "--fuel", "--co2")
    add_command("stream", _stream, "job", "inbox", "state", "--every", "--warehouse")
    add_command("query", _query, "name", "data", "--output")
    add_command("list", _list)
    options = parser.parse_args(argv)
    options.run(options)


def _explore(options: Namespace) -> None:
    """Profile CSV files: missing values, statistics and mean KPIs per fuel."""
    _write_or_show(explore(_read_source_records(options.source)), options.output)


def _refresh(options: Namespace) -> None:
    """Run a full refresh of the star schema from CSV files."""
    refresh(
        options.source,
        _open_target_warehouse(options.target),
        options.quarantine,
        _build_thresholds(options),
        check_quotes=True,
    )


def _checked_load(options: Namespace) -> None:
    """Append CSV files to the star schema, rejecting the load if it would violate any constraint."""
    target = _open_target_warehouse(options.target)
    print(
        checked_load(
            options.source,
            target,
            options.quarantine,
            _build_thresholds(options),
            check_quotes=True,
        )
    )


def _daily_load(options: Namespace) -> None:
    """Append the CSV files that arrived since the last run, exactly once."""
    job = CsvFileLoader(
        _open_target_warehouse(options.target),
        options.state,
        _build_thresholds(options),
    )
    job.catch_up(job.new_files(options.inbox))


def _reconcile(options: Namespace) -> None:
    """Append only the CSV records that are missing from the warehouse."""
    appended = maintenance.append_unloaded(
        _open_parquet_warehouse(options),
        _read_numbered_records(options.source),
        _build_thresholds(options),
    )
    print(f"appended {appended.count()} facts")


def _update_ships(options: Namespace) -> None:
    """Upsert each ship's latest type and fuel from CSV files into the ship dimension."""
    maintenance.upsert_ships(
        _open_parquet_warehouse(options), _read_numbered_records(options.source)
    ).groupBy("action").count().show()


def _regrade(options: Namespace) -> None:
    """Recompute the KPIs and grades of all stored facts."""
    maintenance.regrade_facts(
        _open_parquet_warehouse(options), _build_thresholds(options)
    )


def _purge(options: Namespace) -> None:
    """Remove and list duplicate facts appended by later loads."""
    _write_or_show(
        maintenance.purge_reloaded_facts(_open_parquet_warehouse(options)),
        options.output,
    )


def _publish(options: Namespace) -> None:
    """Publish the star schema as one denormalized table for dashboards."""
    tables = map(_open_parquet_warehouse(options).read, (FACTS, SHIPS, MONTHS))
    published = dashboard.publish_by_month(
        dashboard.denormalize_facts(*tables, _build_thresholds(options)),
        options.destination,
    )
    print("published to", *published.live_folders())


def _stream(options: Namespace) -> None:
    """Run a streaming job on the Parquet files that arrive in the inbox directory."""
    spark = get_session()
    job_class, dataset = _STREAMING_JOBS[options.job]
    if job_class is not WeeklyEmissions:
        job = job_class(spark, options.state)
    elif options.warehouse:
        job = WeeklyEmissions(
            spark, options.state, _open_parquet_warehouse(options).read(SHIPS)
        )
    else:
        raise SystemExit("weekly-emissions needs --warehouse")
    stream = read_file_stream(spark, options.inbox, SCHEMAS[dataset])
    if options.every:
        job.start(stream, processingTime=options.every).awaitTermination()
    else:
        job.catch_up(stream)


def _query(options: Namespace) -> None:
    """Run a built-in query on a data directory."""
    _write_or_show(
        get_all_queries()[options.name](get_session(), options.data), options.output
    )


def _list(options: Namespace) -> None:
    """List the built-in queries."""
    for area in AREAS:
        print(area)
        for name, query in get_area_queries(area).items():
            print(f"  {name:<28} {query.__doc__}")


def _build_thresholds(options: Namespace) -> Thresholds:
    return Thresholds(tuple(options.fuel), tuple(options.co2))


def _open_parquet_warehouse(options: Namespace) -> ParquetWarehouse:
    return ParquetWarehouse(get_session(), options.warehouse)


def _open_target_warehouse(target: str) -> Warehouse:
    if target != "postgres":
        return ParquetWarehouse(get_session(), target)
    settings = DatabaseSettings.from_environment()
    return DatabaseWarehouse(Database.postgres(get_session(), settings))


def _read_source_records(source: str) -> DataFrame:
    extraction = extract(read_lines(get_session(), source), check_quotes=True)
    extraction.report_faults()
    return extraction.records


def _read_numbered_records(source: str) -> DataFrame:
    return materialize(
        number_rows(_read_source_records(source), FILE_ORDER, "src_seq").drop(
            *FILE_ORDER
        )
    )


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(_MAX_DISPLAY_ROWS, truncate=60)
