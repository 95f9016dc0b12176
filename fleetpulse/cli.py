"""Command-line interface: `fleetpulse <command>`, or `spark-submit fleetpulse/__main__.py <command>` on a cluster."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fleetpulse.functions.clock import to_utc
from fleetpulse.jobs import exchange, ingest, ledger, reports, rollup, setup, upkeep
from fleetpulse.queries.catalog import discover_queries
from fleetpulse.session import build_session
from fleetpulse.settings import Settings
from fleetpulse.sources.dataset import Dataset, TableSource, PointInTimeSource
from fleetpulse.sources.jdbc import JdbcTables
from fleetpulse.sources.store import Store
from fleetpulse.streaming import event_time_monitor, incidents, live_tables, log_monitor
from fleetpulse.streaming.ingest import (
    ingest_and_refresh_daily_health,
    stream_log_tail,
    stream_metrics,
)
from fleetpulse.tables import (
    FINDINGS,
    HOST_SAMPLES,
    ISSUE_RESOLUTIONS,
    LOG_ENTRIES,
    LOG_LINES,
    MONITORING_TABLES,
    SYSTEM_METRICS,
)

# Streams available to `watch`: name -> (start function, input tables, setting names).
_STREAMS = {
    "windowed-findings": (
        live_tables.stream_windowed_findings,
        [LOG_ENTRIES],
        ["rules"],
    ),
    "final-findings": (
        event_time_monitor.stream_final_findings,
        [LOG_ENTRIES],
        ["rules"],
    ),
    "hourly-error-rate": (
        live_tables.stream_hourly_error_rate,
        [LOG_LINES],
        ["prefix"],
    ),
    "health-score": (
        live_tables.stream_health_score,
        [LOG_ENTRIES, SYSTEM_METRICS],
        [],
    ),
    "alert-changes": (incidents.stream_alert_changes, [SYSTEM_METRICS], ["thresholds"]),
    "error-bursts": (incidents.stream_error_bursts, [LOG_ENTRIES], []),
    "silent-hosts": (incidents.stream_silent_hosts, [SYSTEM_METRICS], []),
    "slow-under-load": (
        incidents.stream_slow_under_load,
        [LOG_ENTRIES, SYSTEM_METRICS],
        ["rules", "thresholds"],
    ),
}

# Shared option definitions. Each command lists the options it accepts; a trailing `?` marks one as optional.
_OPTIONS = {
    "--store": {"help": "folder of the monitoring store"},
    "--source": {"help": "folder of Parquet tables, each named <table>.parquet"},
    "--logs": {
        "help": "root of the hosts' log folders (default: the configured log_directory)"
    },
    "--prefix": {
        "help": "how the names of the application's log files start (default: the configured prefix)"
    },
    "--output": {"help": "folder to write to"},
    "--as-of": {
        "type": datetime.fromisoformat,
        "help": "the moment that counts as now, in UTC unless it has a zone",
    },
    "--until": {
        "type": datetime.fromisoformat,
        "help": "leave out entries and samples dated after this moment",
    },
    "--since": {"type": date.fromisoformat, "help": "the first date to compute"},
    "--poll-seconds": {
        "type": float,
        "default": 5,
        "help": "time between polls (default: 5)",
    },
    "--once": {
        "action": "store_true",
        "help": "stop when all that has arrived is worked off",
    },
    "--incidents": {
        "action": "store_true",
        "help": "keep the incident tables current too",
    },
    "--from-database": {
        "action": "store_true",
        "help": "load the tables of the configured database",
    },
    "--stream": {"choices": _STREAMS},
    "--query": {
        "choices": discover_queries(),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
    "--table": {"help": "name of a stored table (default: list the tables)"},
}

_MAX_DISPLAY_ROWS = 50
_COMMANDS: dict[Callable[["Run"], None], Sequence[str]] = {}


class Run:
    """Settings, inputs and outputs for one CLI invocation. Command-line options override the configuration file."""

    def __init__(self, spark: SparkSession, options: Namespace):
        self.spark, self.options = spark, options
        self.settings = (
            Settings.from_yaml(options.config) if options.config else Settings()
        )
        self.rules, self.thresholds = self.settings.rules, self.settings.thresholds
        self.prefix = (
            self.settings.log_file_prefix if options.prefix is None else options.prefix
        )
        self.now = datetime.now(timezone.utc)
        self.as_of = to_utc(options.as_of or self.now)

    @cached_property
    def store(self) -> Store:
        return Store(self.spark, self.options.store)

    @property
    def tables(self) -> TableSource:
        """A snapshot of the store, excluding data after `--until` if it is set."""
        return (
            PointInTimeSource(self.store.snapshot(), self.options.until)
            if self.options.until
            else self.store.snapshot()
        )

    @property
    def source(self) -> Dataset:
        return Dataset(self.spark, self.options.source)

    @property
    def log_root(self) -> str:
        if not (root := self.options.logs or self.settings.log_directory):
            raise SystemExit("Give --logs, or log_directory in the configuration file.")
        return root

    @property
    def database(self) -> JdbcTables:
        if not self.settings.database:
            raise SystemExit("The configuration file needs a database section.")
        return JdbcTables(self.spark, self.settings.database)

    def follow(
        self, start: Callable[..., StreamingQuery], *inputs: object, **kwargs: object
    ) -> None:
        """Run a streaming query into the store until it is stopped or, with `--once`, has processed available data."""
        poll_seconds = None if self.options.once else self.options.poll_seconds
        start(
            *inputs, self.store, poll_seconds=poll_seconds, **kwargs
        ).awaitTermination()


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("fleetpulse").setLevel(logging.INFO)
    options.command(Run(spark or build_session(), options))


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="fleetpulse", description="Log and host-health analytics on Spark."
    )
    parser.set_defaults(as_of=None, prefix=None)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, option_names in _COMMANDS.items():
        name = command.__name__.replace("_", "-")
        summary = command.__doc__.splitlines()[0]
        subparser = subparsers.add_parser(
            name, help=summary, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        subparser.add_argument("--config", help="YAML file of settings")
        for option in option_names:
            flag = option.rstrip("?")
            subparser.add_argument(flag, required=flag == option, **_OPTIONS[flag])
    return parser


def _register_command(*options: str) -> Callable:
    def register(command: Callable[[Run], None]) -> Callable[[Run], None]:
        _COMMANDS[command] = options
        return command

    return register


def _show(rows: DataFrame) -> None:
    rows.show(_MAX_DISPLAY_ROWS, truncate=False)


@_register_command("--store", "--source?", "--from-database?", "--as-of?")
def create_store(run: Run) -> None:
    """Create the four monitoring tables afresh, empty or loaded from Parquet tables or a database."""
    source = (
        run.database
        if run.options.from_database
        else run.source if run.options.source else None
    )
    inputs = (
        {table: source.read_as_written(table) for table in MONITORING_TABLES}
        if source
        else {}
    )
    setup.create_store(run.store, inputs, run.as_of)
    _show(setup.inventory(run.store))


@_register_command("--store", "--logs?", "--prefix?")
def ingest_logs(run: Run) -> None:
    """Load the complete lines of log files that the store has not taken in yet."""
    ingest.ingest_log_files(run.store, run.log_root, run.now, run.prefix)


@_register_command("--store", "--logs?", "--prefix?", "--as-of?")
def catch_up(run: Run) -> None:
    """Load each host's newest log file whole, detect issues over it and update the ledger."""
    ingest.catch_up(run.store, run.log_root, run.as_of, run.prefix, run.rules)


@_register_command("--store", "--source", "--prefix?")
def backfill_lines(run: Run) -> None:
    """Load one batch of a collector's log lines."""
    ingest.backfill_lines(run.store, run.source.read(LOG_LINES), run.now, run.prefix)


@_register_command("--store", "--source")
def backfill_samples(run: Run) -> None:
    """Load one batch of raw host samples."""
    ingest.backfill_samples(run.store, run.source.read(HOST_SAMPLES), run.now)


@_register_command(
    "--store",
    "--logs?",
    "--source?",
    "--prefix?",
    "--incidents?",
    "--poll-seconds?",
    "--once?",
)
def monitor_logs(run: Run) -> None:
    """Store arriving log lines, detect issues in each poll and keep the ledger current.

    Lines come from growing log files, or with --source from a collector's log_lines table. The incident tables are
    error_bursts and window_findings.
    """
    incident_updaters = [
        incidents.update_error_bursts,
        partial(live_tables.update_windowed_findings, rules=run.rules),
    ]
    kwargs = {
        "prefix": run.prefix,
        "rules": run.rules,
        "followers": incident_updaters if run.options.incidents else (),
    }
    if run.options.source:
        run.follow(log_monitor.monitor_lines, run.source.stream(LOG_LINES), **kwargs)
    else:
        run.follow(log_monitor.monitor_files, run.log_root, **kwargs)


@_register_command("--store", "--source", "--incidents?", "--poll-seconds?", "--once?")
def monitor_hosts(run: Run) -> None:
    """Derive metrics from arriving raw host samples and store them.

    The incident tables are alert_changes and host_silences.
    """
    incident_updaters = [
        partial(incidents.update_alert_changes, thresholds=run.thresholds),
        incidents.update_silent_hosts,
    ]
    run.follow(
        stream_metrics,
        run.source.stream(HOST_SAMPLES),
        followers=incident_updaters if run.options.incidents else (),
    )


@_register_command("--store", "--logs?", "--prefix?", "--poll-seconds?", "--once?")
def tail_logs(run: Run) -> None:
    """Follow growing log files and keep every completed line unparsed."""
    run.follow(stream_log_tail, run.log_root, prefix=run.prefix)


@_register_command(
    "--stream", "--store", "--source", "--prefix?", "--poll-seconds?", "--once?"
)
def watch(run: Run) -> None:
    """Keep one live table current from the files that arrive in the source's tables."""
    start, tables, setting_names = _STREAMS[run.options.stream]
    run.follow(
        start,
        *map(run.source.stream, tables),
        **{name: getattr(run, name) for name in setting_names},
    )


@_register_command("--store", "--source")
def merge_findings(run: Run) -> None:
    """Upsert the source's findings into the issue ledger."""
    ledger.merge_findings(run.store, run.source.read(FINDINGS))


@_register_command("--store", "--as-of?")
def raise_resource_issues(run: Run) -> None:
    """Enter the CPU, memory and disk breaches of finished hours, late ones too, into the issue ledger."""
    ledger.raise_stored_resource_issues(run.store, run.as_of, run.thresholds)


@_register_command("--store", "--source")
def resolve_issues(run: Run) -> None:
    """Close the issues that the source's resolution requests name."""
    ledger.apply_resolutions(run.store, run.source.read(ISSUE_RESOLUTIONS))


@_register_command("--store", "--source")
def replay_issues(run: Run) -> None:
    """Apply a backlog of findings and resolution requests together, in time order."""
    ledger.replay_history(
        run.store, run.source.read(FINDINGS), run.source.read(ISSUE_RESOLUTIONS)
    )


@_register_command("--store", "--output", "--as-of?", "--until?")
def health_report(run: Run) -> None:
    """Write the six-section health report as text."""
    print(
        reports.publish_health_report(
            run.tables, run.as_of, run.options.output, run.now
        ).folder
    )


@_register_command("--store", "--output", "--as-of?", "--until?")
def analyses(run: Run) -> None:
    """Run the eight standing analyses and publish their results as a store of their own."""
    _show(
        reports.publish_analyses(
            run.tables, run.as_of, Store(run.spark, run.options.output)
        )
    )


@_register_command("--store", "--as-of?", "--since?")
def daily_reports(run: Run) -> None:
    """Upsert each day's health summary into the report table."""
    reports.refresh_daily_reports(
        run.store, run.as_of, since=run.options.since, rules=run.rules
    )


@_register_command("--store", "--source", "--prefix?", "--as-of?")
def feeds_to_reports(run: Run) -> None:
    """Store what is new in the line and sample feeds, then bring the daily summaries up to date."""
    streams = run.source.stream(LOG_LINES), run.source.stream(HOST_SAMPLES)
    ingest_and_refresh_daily_health(
        *streams, run.store, run.as_of, run.prefix, run.rules
    )


@_register_command("--store")
def refresh_rollup(run: Run) -> None:
    """Add the entries that were stored since the last refresh to the hourly summary."""
    rollup.refresh_hourly_rollup(run.store)


@_register_command("--store")
def refresh_fields(run: Run) -> None:
    """Add the name=value fields of the entries that were stored since the last refresh to message_fields."""
    upkeep.refresh_message_fields(run.store)


@_register_command("--store", "--as-of?")
def expire(run: Run) -> None:
    """Drop the entries that are older than the retention period."""
    upkeep.expire_entries(run.store, run.as_of, run.settings.retention_days)


@_register_command("--store")
def compact(run: Run) -> None:
    """Rewrite small loads into large files, and list the folders that no table uses any more."""
    upkeep.compact(run.store)
    print("\n".join(run.store.unused_folders()))


@_register_command("--store")
def sync_database(run: Run) -> None:
    """Bring the four monitoring tables in the configured database up to date."""
    exchange.sync_tables(run.store.snapshot(), run.database)


@_register_command("--store", "--table?")
def show(run: Run) -> None:
    """List the store's tables, or show the first rows of one."""
    snapshot = run.store.snapshot()
    if run.options.table in snapshot.table_names():
        _show(snapshot.read(snapshot.table(run.options.table)))
    else:
        print("\n".join(snapshot.table_names()))


@_register_command("--query", "--source", "--output?", "--as-of?")
def run_query(run: Run) -> None:
    """Run one named query over Parquet tables or a store, and show its first rows or write all of them as Parquet."""
    settings = {
        "as_of": run.as_of,
        "rules": run.rules,
        "thresholds": run.thresholds,
        "database": run.settings.database,
    }
    result_df = discover_queries()[run.options.query].run_with(
        run.spark, run.options.source, **settings
    )
    if run.options.output:
        result_df.write.parquet(run.options.output)
    else:
        _show(result_df)
