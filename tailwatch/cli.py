"""Command line: ingest into a warehouse, maintain it, and run reports, live tables and analyses."""

import inspect
import logging
import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tailwatch import schemas
from tailwatch.functions.rules import DEFAULT_THRESHOLDS, Thresholds
from tailwatch.operators.loads import has_null_key
from tailwatch.operators.quality import MAX_AGE_MIN, MIN_COVERAGE
from tailwatch.plans.catalog import discover_jobs, get_job_summary
from tailwatch.plans.live import LIVE_TABLES, open_live_table
from tailwatch.runtime import build_session, materialize
from tailwatch.sources.payloads import LAYOUTS, read_payloads, stream_payloads
from tailwatch.sources.seeds import read_lookup_files
from tailwatch.streaming.ingest import start_ingest_loop, ingest_new_files
from tailwatch.streaming.runner import DEFAULT_INTERVAL_S, run_with_restarts
from tailwatch.warehouse import reports
from tailwatch.warehouse.compaction import compact_warehouse
from tailwatch.warehouse.hindsight import flights_as_of
from tailwatch.warehouse.ingest import ImportRefused, backfill, import_export, refresh
from tailwatch.warehouse.integrity import check_warehouse
from tailwatch.warehouse.layers import Warehouse, init_warehouse
from tailwatch.warehouse.restating import restate
from tailwatch.warehouse.tables import Table

SHOWN_ROWS = 30


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    arguments = _parser().parse_args(argv)
    if arguments.name == "jobs":
        _describe_jobs(arguments.job)
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tailwatch").setLevel(logging.INFO)
    return arguments.command(build_session(), arguments) or 0


def _init(spark: SparkSession, arguments: Namespace) -> int:
    """Create or upgrade a warehouse, seed its empty lookup tables and atomically import historical data."""
    warehouse = init_warehouse(
        spark, arguments.warehouse, _read_seed_lookups(spark, arguments)
    )
    if arguments.history:
        history_df = spark.read.schema(schemas.HISTORY).parquet(arguments.history)
        try:
            import_export(
                warehouse,
                (
                    history_df.filter(~has_null_key())
                    if arguments.skip_null_keys
                    else history_df
                ),
            )
        except ImportRefused as error:
            print(f"nothing was imported: {error}; --skip-null-keys leaves them out")
            return 1
    return 0


def _once(spark: SparkSession, arguments: Namespace) -> None:
    """Initialize the warehouse and ingest payloads that have arrived since the last run."""
    warehouse = init_warehouse(
        spark, arguments.warehouse, _read_seed_lookups(spark, arguments)
    )
    print(
        f"{ingest_new_files(warehouse, arguments.payloads, arguments.layout)} rows offered"
    )


def _loop(spark: SparkSession, arguments: Namespace) -> None:
    """Initialize the warehouse and ingest payloads as they arrive."""
    payloads = stream_payloads(spark, arguments.payloads, arguments.layout)
    seeds = _read_seed_lookups(spark, arguments)
    _run_stream(
        lambda interval_s: start_ingest_loop(
            spark, arguments.warehouse, payloads, seeds, interval_s
        ),
        arguments,
    )


def _refresh(spark: SparkSession, arguments: Namespace) -> None:
    """Ingest payloads or staged loads into an existing warehouse and rebuild its marts."""
    payloads = (
        read_payloads(spark, arguments.payloads, arguments.layout)
        if arguments.payloads
        else None
    )
    staged = (
        spark.read.schema(schemas.STAGED).parquet(arguments.staged)
        if arguments.staged
        else None
    )
    warehouse = Warehouse.open(spark, arguments.warehouse)
    print(f"{refresh(warehouse, payloads=payloads, staged=staged)} rows offered")
    reports.headline_metrics(warehouse).show()


def _backfill(spark: SparkSession, arguments: Namespace) -> None:
    """Backfill the airline, emergency label and nearest hub of every report, for all days or the given ones."""
    backfill(Warehouse.open(spark, arguments.warehouse), arguments.days)


def _restate(spark: SparkSession, arguments: Namespace) -> None:
    """Replace the lookup tables with new versions, restate the marts and list the changed reports."""
    changes = restate(
        Warehouse.open(spark, arguments.warehouse), _read_seed_lookups(spark, arguments)
    )
    _output_report(spark, {"changes": changes}, arguments.output)


def _rewind(spark: SparkSession, arguments: Namespace) -> None:
    """Report point-in-time snapshots of the current flights as of the given timestamps."""
    as_of_df = arguments.as_of and spark.createDataFrame(
        [(epoch,) for epoch in arguments.as_of], "as_of long"
    )
    _output_report(
        spark,
        {
            "flights": flights_as_of(
                Warehouse.open(spark, arguments.warehouse), as_of_df
            )
        },
        arguments.output,
    )


def _compact(spark: SparkSession, arguments: Namespace) -> None:
    """Compact the small files in each daily partition and list the directories that can be expired."""
    warehouse = Warehouse.open(spark, arguments.warehouse)
    compact_warehouse(warehouse)
    print(*warehouse.retired(), sep="\n")


def _check(spark: SparkSession, arguments: Namespace) -> int:
    """Validate the keys and reconcile the marts with the history; exit with status 1 on any violation."""
    findings = materialize(check_warehouse(Warehouse.open(spark, arguments.warehouse)))
    _output_report(spark, {"findings": findings}, arguments.output)
    return int(not findings.filter("violations > 0").isEmpty())


def _overview(spark: SparkSession, arguments: Namespace) -> None:
    """Report headline metrics, trend, rankings, alerts and current flights."""
    _output_report(
        spark,
        reports.overview_report(Warehouse.open(spark, arguments.warehouse)),
        arguments.output,
    )


def _anomalies(spark: SparkSession, arguments: Namespace) -> None:
    """Report the current aircraft that breach an anomaly threshold."""
    thresholds = Thresholds(
        **{name: getattr(arguments, name) for name in asdict(DEFAULT_THRESHOLDS)}
    )
    _output_report(
        spark,
        reports.anomaly_report(Warehouse.open(spark, arguments.warehouse), thresholds),
        arguments.output,
    )


def _quality(spark: SparkSession, arguments: Namespace) -> int:
    """Report coverage and freshness; the exit status is 1 unless the newest snapshot is healthy."""
    raw_table = Warehouse.open(spark, arguments.warehouse).raw
    raw_df = raw_table.read(
        raw_table.partitions()[-arguments.last_days :] if arguments.last_days else None
    )
    report = reports.quality_report(
        raw_df, arguments.as_of, arguments.min_cov, arguments.max_age_min
    )
    _output_report(spark, report, arguments.output)
    return int(report["gate"].filter("healthy").isEmpty())


def _follow(spark: SparkSession, arguments: Namespace) -> None:
    """Update a live table as new source files arrive, resuming from its last checkpoint."""
    table, stream = open_live_table(
        spark, arguments.table, arguments.data, arguments.path
    )
    _run_stream(lambda interval_s: table.start(stream, interval_s), arguments)
    _output_report(spark, {arguments.table: table.read()}, arguments.output)


def _run(spark: SparkSession, arguments: Namespace) -> None:
    """Run a named job on a directory of tables or on a warehouse."""
    _output_report(
        spark,
        {arguments.job: discover_jobs()[arguments.job](spark, arguments.data)},
        arguments.output,
    )


def _describe_jobs(name: str | None) -> None:
    """List the jobs, or describe one."""
    if name:
        print(inspect.getdoc(discover_jobs()[name]))
    else:
        print(
            *(
                f"{job.__name__}: {get_job_summary(job)}"
                for job in discover_jobs().values()
            ),
            sep="\n",
        )


def _read_seed_lookups(spark: SparkSession, arguments: Namespace) -> DataFrame | None:
    return read_lookup_files(spark, arguments.seeds) if arguments.seeds else None


def _run_stream(
    start: Callable[[float | None], StreamingQuery], arguments: Namespace
) -> None:
    if arguments.until_idle:
        start(None).awaitTermination()
    else:
        run_with_restarts(lambda: start(arguments.interval), arguments.interval)


def _output_report(
    spark: SparkSession, report: reports.Report, output: str | None
) -> None:
    for name, section_df in (
        reports.publish_report(spark, report, output) if output else report
    ).items():
        print(Table(spark, f"{output}/{name}").location().path if output else name)
        section_df.show(SHOWN_ROWS, truncate=False)


def _build_option_parser(name: str, **kwargs: object) -> ArgumentParser:
    """Build a parent parser with a single argument so that subcommands can share it."""
    parser = ArgumentParser(add_help=False)
    parser.add_argument(name, **kwargs)
    return parser


def _parser() -> ArgumentParser:
    warehouse = _build_option_parser("warehouse", help="root folder of the warehouse")
    seeds = _build_option_parser(
        "--seeds", help="folder with airports.csv and airlines.csv"
    )
    payloads = _build_option_parser(
        "--payloads", required=True, help="folder of feed payloads"
    )
    layout = _build_option_parser(
        "--layout",
        choices=LAYOUTS,
        default="responses",
        help="how payloads lie in files",
    )
    output = _build_option_parser(
        "--output", help="folder in which to store the whole result"
    )
    interval = os.environ.get("INGEST_INTERVAL", DEFAULT_INTERVAL_S)
    trigger_options = [
        _build_option_parser(
            "--interval",
            type=int,
            default=interval,
            help="seconds between looks for new files",
        ),
        _build_option_parser(
            "--until-idle",
            action="store_true",
            help="take the files not seen yet, then stop",
        ),
    ]
    thresholds = [
        _build_option_parser(
            f"--{name}", type=int, default=default, help="default %(default)s"
        )
        for name, default in asdict(DEFAULT_THRESHOLDS).items()
    ]
    options_by_command = {
        _init: [
            warehouse,
            seeds,
            _build_option_parser(
                "--history", help="Parquet folder of reports to start from"
            ),
            _build_option_parser(
                "--skip-null-keys",
                action="store_true",
                help="leave such rows out instead of refusing it all",
            ),
        ],
        _once: [warehouse, seeds, payloads, layout],
        _loop: [warehouse, seeds, payloads, layout, *trigger_options],
        _refresh: [
            warehouse,
            _build_option_parser("--payloads", help="folder of feed payloads"),
            layout,
            _build_option_parser("--staged", help="Parquet folder of typed loads"),
        ],
        _backfill: [
            warehouse,
            _build_option_parser(
                "--days", nargs="+", metavar="YYYY-MM-DD", help="UTC dates; default all"
            ),
        ],
        _restate: [
            warehouse,
            _build_option_parser(
                "--seeds", required=True, help="folder with the new editions"
            ),
            output,
        ],
        _rewind: [
            warehouse,
            _build_option_parser(
                "--as-of", type=int, nargs="+", help="epoch seconds; default now"
            ),
            output,
        ],
        _compact: [warehouse],
        _check: [warehouse, output],
        _overview: [warehouse, output],
        _anomalies: [warehouse, output, *thresholds],
        _quality: [
            warehouse,
            output,
            _build_option_parser(
                "--last-days",
                type=int,
                help="profile only this many of the newest days; default all",
            ),
            _build_option_parser(
                "--as-of",
                type=int,
                help="epoch seconds to judge the age by; default now",
            ),
            _build_option_parser(
                "--min-cov",
                type=float,
                default=MIN_COVERAGE,
                help="least altitude coverage in percent",
            ),
            _build_option_parser(
                "--max-age-min",
                type=float,
                default=MAX_AGE_MIN,
                help="greatest age in minutes",
            ),
        ],
        _follow: [
            _build_option_parser("table", choices=LIVE_TABLES),
            _build_option_parser("data", help="folder of <table>.parquet"),
            _build_option_parser(
                "path", help="folder in which the live table and its progress are kept"
            ),
            output,
            *trigger_options,
        ],
        _run: [
            _build_option_parser(
                "job",
                choices=discover_jobs(),
                metavar="job",
                help="a name that the jobs command lists",
            ),
            _build_option_parser(
                "data", help="folder of <table>.parquet, or root folder of a warehouse"
            ),
            output,
        ],
    }

    parser = ArgumentParser(prog="tailwatch", description=__doc__)
    subparsers = parser.add_subparsers(dest="name", required=True)
    for command, parents in options_by_command.items():
        name, summary = command.__name__.lstrip("_"), command.__doc__
        subparsers.add_parser(
            name, parents=parents, help=summary, description=summary
        ).set_defaults(command=command)
    jobs_parser = subparsers.add_parser("jobs", help=_describe_jobs.__doc__)
    jobs_parser.add_argument("job", nargs="?", choices=discover_jobs(), metavar="job")
    return parser
