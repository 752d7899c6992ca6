"""Load, validate and analyse cab trip records.

The exit status is 0 on success, 1 if a check failed, and 2 if the job rejected its input.
"""

from __future__ import annotations

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Iterable, Sequence
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession

from tripmill.catalog import get_named_queries
from tripmill.dates import DateRange, parse_run_date
from tripmill.errors import ConfigurationError, TripmillError
from tripmill.operators.metrics import to_trips, to_trips_with_duplicates
from tripmill.plans.backfill import run_backfill
from tripmill.plans.chain import Gate, land_load_validate
from tripmill.plans.compaction import compact
from tripmill.plans.corrections import diff_deliveries, merge_corrections
from tripmill.plans.incremental import add_delivery
from tripmill.plans.ingest import ingest_layouts, load_with_quarantine
from tripmill.plans.landing import land_files, landing_report
from tripmill.plans.load import run_load
from tripmill.plans.publish import SqlMode, publish_delivery, published_tables
from tripmill.plans.repair import repair_tables
from tripmill.plans.rollback import roll_back_file
from tripmill.quality.landed import PROCESSED_CONTAINER, RAW_CONTAINER, check_inputs
from tripmill.quality.loaded import describe_tables
from tripmill.quality.suites import (
    MIN_TRIPS_PER_DATE,
    check_date_range,
    check_everything,
    check_rollups,
    check_trips,
    validate_load,
)
from tripmill.quality.verdict import Verdict
from tripmill.schema import TABLE_NAMES, TRIPS_TABLE
from tripmill.session import build_session
from tripmill.sinks.date_table import DatePartitionedTable
from tripmill.sinks.sql_store import SQL_CONF_PREFIX, SqlStore
from tripmill.sinks.warehouse import Warehouse
from tripmill.sources.listing import list_objects
from tripmill.sources.raw import read_raw, stream_raw
from tripmill.sources.tables import LoadedTables
from tripmill.streaming.ingest import await_all, start_ingest
from tripmill.streaming.rejects import RejectMonitor
from tripmill.streaming.views import DailyView, ZoneHourView

logger = logging.getLogger(__name__)

Command = Callable[[SparkSession, Namespace], int | None]

_EXIT_CHECK_FAILED = 1
_EXIT_ERROR = 2
_MAX_DISPLAY_ROWS = 100

_ARGUMENTS = {
    "source": {"help": "Parquet file, folder or glob with raw trip records"},
    "sources": {"nargs": "+", "help": "one Parquet file, folder or glob per layout"},
    "landing": {"help": "folder of the landed raw files"},
    "output": {"help": "folder of the three file tables"},
    "table": {"help": "folder of one date-partitioned table"},
    "rejects": {"help": "folder of the quarantine table"},
    "name": {"help": "a name that the queries command lists"},
    "data_dir": {"help": "folder that holds each input table as <table>.parquet"},
    "file": {"help": "name of one of the source's delivered files"},
    "first": {"help": "first pickup date that the tables should have"},
    "last": {"help": "last pickup date that the tables should have"},
    "--add": {
        "action": "store_true",
        "help": "add new trips instead of replacing their dates",
    },
    "--gate": {
        "nargs": 2,
        "metavar": ("FIRST", "LAST"),
        "help": "run all check suites, in the SQL store if there is one, expecting these dates",
    },
    "--run-date": {"help": "YYYY-MM-DD (default: today in UTC)"},
    "--until": {"help": "last date of a range that starts at the run date"},
    "--tables": {"help": "folder of the file tables (default: read the SQL store)"},
    "--file-name": {"help": "name to land the source under (default: its own)"},
    "--sql-mode": {
        "choices": [mode.value for mode in SqlMode],
        "default": SqlMode.APPEND.value,
        "help": "what happens to the rows already in the SQL store (default: %(default)s)",
    },
    "--min-trips": {
        "type": int,
        "default": MIN_TRIPS_PER_DATE,
        "help": "trips that a date needs to pass (default: %(default)s)",
    },
    "--interval": {
        "help": "such as '1 minute' (default: take what has landed, then stop)"
    },
    "--files-per-batch": {
        "type": int,
        "help": "most files in one batch (default: all new ones)",
    },
    "--save": {"help": "new folder for the whole result as Parquet"},
}


def _show_report(report: DataFrame, save_path: str | None = None) -> list[Row]:
    """Print and return all rows of a small report (one row per date, file or table)."""
    if save_path:
        report.write.parquet(save_path)
    rows = report.collect()
    for row in rows:
        print(", ".join(f"{name}={value}" for name, value in row.asDict().items()))
    return rows


def _exit_code(check_results: Iterable[bool]) -> int:
    return 0 if all(check_results) else _EXIT_CHECK_FAILED


def _require_sql_store(spark: SparkSession) -> SqlStore:
    store = SqlStore.from_settings(spark)
    if store is None:
        raise ConfigurationError(f"give --tables or set {SQL_CONF_PREFIX}url")
    return store


def _land(spark: SparkSession, args: Namespace) -> None:
    """Land raw files under date-partitioned paths."""
    _show_report(
        landing_report(spark, land_files(spark, args.source, args.landing)), args.save
    )


def _load(spark: SparkSession, args: Namespace) -> int:
    """Load a delivery; rerun the same command to resume after a failure."""
    if args.add:
        incremental_result = add_delivery(
            spark, args.source, args.output, args.run_date, min_trips=args.min_trips
        )
        _show_report(incremental_result.counts)
        return incremental_result.verdict().exit_status
    summary = run_load(
        spark, args.source, args.output, args.run_date, sql_mode=args.sql_mode
    )
    _show_report(summary.to_frame(spark))
    return 0


def _run(spark: SparkSession, args: Namespace) -> int:
    """Land a file, load it and validate the result."""
    result = land_load_validate(
        spark,
        args.source,
        args.landing,
        args.output,
        file_name=args.file_name,
        sql_mode=args.sql_mode,
        add=args.add,
        gate=Gate(DateRange.of(*args.gate)) if args.gate else None,
        min_trips=args.min_trips,
    )
    _show_report(result.summary.counts if args.add else result.summary.to_frame(spark))
    return result.verdict().exit_status


def _withdraw(spark: SparkSession, args: Namespace) -> None:
    """Roll back a faulty file by removing its trips from the file tables."""
    _show_report(
        roll_back_file(spark, args.source, args.output, args.file, args.run_date)
    )


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill historical data file by file, skipping trips that are already stored."""
    loaded_files = run_backfill(spark, args.source, args.output, args.run_date)
    logger.info("loaded %d files", len(loaded_files))


def _diff(spark: SparkSession, args: Namespace) -> int:
    """Preview a partition overwrite; fail if a date would lose most of its trips."""
    new_trips = to_trips_with_duplicates(read_raw(spark, args.source))
    stored_trips = Warehouse(spark, args.output).trips.read()
    diffs = _show_report(
        diff_deliveries(stored_trips, new_trips).orderBy("pickup_date"), args.save
    )
    return _exit_code(not row.shrinks for row in diffs)


def _correct(spark: SparkSession, args: Namespace) -> None:
    """Upsert corrected and late-arriving trips into their date partitions."""
    corrections = to_trips(read_raw(spark, args.source))
    warehouse = Warehouse(spark, args.output)
    run_date = parse_run_date(args.run_date)
    _show_report(
        merge_corrections(warehouse, corrections, run_date)
        .groupBy("merge_action")
        .count()
    )


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Publish a delivery to the SQL store only."""
    store = SqlStore.from_settings(spark)
    publish_delivery(read_raw(spark, args.source), store, args.run_date, args.sql_mode)


def _quarantine(spark: SparkSession, args: Namespace) -> None:
    """Write valid trips to one table and rejected rows, with reasons, to a quarantine table."""
    trips, rejects = load_with_quarantine(
        spark, args.source, args.table, args.rejects, args.run_date
    )
    logger.info("added %d trips and rejected %d rows", trips.rows, rejects.rows)


def _union_sources(spark: SparkSession, args: Namespace) -> None:
    """Clean deliveries with different schemas and union them into one table."""
    logger.info(
        "wrote %d records", ingest_layouts(spark, args.sources, args.table).rows
    )


def _repair(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate the loaded trips, rebuild the rollups and write both to a new directory."""
    if args.tables:
        trips = Warehouse(spark, args.tables).trips.read()
    else:
        trips = _require_sql_store(spark).read(TRIPS_TABLE)
    repaired = repair_tables(trips, args.output, parse_run_date(args.run_date))
    _show_report(describe_tables(spark, repaired.read().by_name()))


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the small files in each date partition of a table."""
    logger.info(
        "rewrote %d dates", len(compact(DatePartitionedTable(spark, args.table)).dates)
    )


def _read_loaded_tables(
    spark: SparkSession, args: Namespace, period: DateRange | None = None
) -> LoadedTables:
    if args.tables:
        return Warehouse(spark, args.tables).read(period.dates() if period else None)
    return published_tables(_require_sql_store(spark))


def _validate(spark: SparkSession, args: Namespace) -> int:
    """Check that a date's data was loaded into all three tables."""
    period = DateRange.of(args.run_date, args.until)
    tables = _read_loaded_tables(spark, args, period)
    return Verdict.of(
        validate_load(tables, period, min_trips=args.min_trips)
    ).exit_status


def _check_quality(spark: SparkSession, args: Namespace) -> int:
    """Run the data-quality checks on a date's trips and rollups."""
    period = DateRange.of(args.run_date, args.until)
    # A trip's partition date may not match its pickup time, so partitions cannot be pruned.
    trips, zone_hour, daily = _read_loaded_tables(spark, args)
    reports = check_trips(trips, period), check_rollups(zone_hour, daily, period)
    return Verdict.of(*reports).exit_status


def _check_date_range(spark: SparkSession, args: Namespace) -> int:
    """Check that all pickup dates in the three tables fall within a range."""
    tables = _read_loaded_tables(spark, args).by_name()
    expected = DateRange.of(args.first, args.last)
    return _exit_code(
        row.passed for row in _show_report(check_date_range(tables, expected))
    )


def _run_quality_gate(spark: SparkSession, args: Namespace) -> int:
    """Run the load, trip, rollup and date-range checks on the given dates without reloading."""
    period = DateRange.of(args.run_date, args.until)
    expected = DateRange.of(args.first, args.last)
    tables = _read_loaded_tables(spark, args)
    checks = check_everything(tables, period, expected, min_trips=args.min_trips)
    return Verdict.of(checks).exit_status


def _overview(spark: SparkSession, args: Namespace) -> int:
    """Check that the three tables exist and are not empty, and print a summary of each."""
    if args.tables:
        tables = Warehouse(spark, args.tables).by_name()
        dfs = {
            name: table.read() if table.exists() else None
            for name, table in tables.items()
        }
    else:
        store = _require_sql_store(spark)
        dfs = {
            name: store.table(name) if store.exists(name) else None
            for name in TABLE_NAMES
        }
    return _exit_code(row.has_rows for row in _show_report(describe_tables(spark, dfs)))


def _check_inputs(spark: SparkSession, args: Namespace) -> int:
    """Check that raw files have landed and that the output directory is in use."""
    paths = {RAW_CONTAINER: args.landing, PROCESSED_CONTAINER: args.output}
    return _exit_code(
        row.passed for row in _show_report(check_inputs(list_objects(spark, paths)))
    )


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Stream files from the landing directory, updating trips, rollups and reject counts."""
    raw_stream = stream_raw(spark, args.landing, args.files_per_batch)
    warehouse = Warehouse(spark, args.output)
    get_today = partial(parse_run_date, None)
    views = [
        ZoneHourView(spark, warehouse.zone_hour.path, get_today),
        DailyView(spark, warehouse.daily.path, get_today),
    ]
    checkpoint = (warehouse.root / "_checkpoint").uri
    query = start_ingest(
        raw_stream, warehouse.trips, checkpoint, views, interval=args.interval
    )
    monitor = RejectMonitor(spark, (warehouse.root / "rejects").uri)
    await_all([query, *monitor.start(raw_stream, args.interval)])


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on a data directory."""
    query = get_named_queries().get(args.name)
    if query is None:
        raise ConfigurationError(f"there is no query named {args.name}")
    result = query(spark, args.data_dir)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(_MAX_DISPLAY_ROWS, truncate=False)


_COMMANDS: dict[str, tuple[Command, str]] = {
    "land": (_land, "source landing --save"),
    "load": (_load, "source output --run-date --sql-mode --add --min-trips"),
    "run": (
        _run,
        "source landing output --file-name --sql-mode --add --gate --min-trips",
    ),
    "withdraw": (_withdraw, "source output file --run-date"),
    "backfill": (_backfill, "source output --run-date"),
    "diff": (_diff, "source output --save"),
    "correct": (_correct, "source output --run-date"),
    "publish": (_publish, "source --run-date --sql-mode"),
    "quarantine": (_quarantine, "source table rejects --run-date"),
    "unite": (_union_sources, "sources table"),
    "repair": (_repair, "output --tables --run-date"),
    "compact": (_compact, "table"),
    "validate": (_validate, "--tables --run-date --until --min-trips"),
    "quality": (_check_quality, "--tables --run-date --until"),
    "date-range": (_check_date_range, "first last --tables"),
    "gate": (_run_quality_gate, "first last --tables --run-date --until --min-trips"),
    "overview": (_overview, "--tables"),
    "check-inputs": (_check_inputs, "landing output"),
    "stream": (_stream, "landing output --interval --files-per-batch"),
    "query": (_query, "name data_dir --save"),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tripmill", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (command, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        for argument in arguments.split():
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    subparsers.add_parser("queries", help="List the named queries.")
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    if args.command == "queries":
        for name, query in get_named_queries().items():
            print(f"{name:28} {query.__doc__}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tripmill").setLevel(logging.INFO)
    command, _ = _COMMANDS[args.command]
    try:
        return command(spark or build_session(f"tripmill {args.command}"), args) or 0
    except TripmillError as error:
        logger.error("%s", error)
        return _EXIT_ERROR
