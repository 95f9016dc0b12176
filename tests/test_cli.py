"""End-to-end CLI tests, from raw input to reports."""

import pytest
from pyspark.errors import AnalysisException

from fleetpulse.cli import main
from fleetpulse.operators.incidents import find_reporting_gaps
from fleetpulse.settings import Settings
from fleetpulse.sources.jdbc import get_session_database
from fleetpulse.sources.store import Store
from fleetpulse.streaming import incidents, live_tables
from fleetpulse.tables import (
    FINDINGS,
    HEALTH_REPORTS,
    HOST_SAMPLES,
    ISSUE_RESOLUTIONS,
    ISSUES,
    LOG_ENTRIES,
    LOG_LINES,
    SYSTEM_METRICS,
)
from tests.builders import (
    at,
    append_table_file,
    entry,
    finding,
    frame,
    line,
    format_log_line,
    metric,
    request,
    sample,
)
from tests.comparison import assert_same_rows, column, rows

AS_OF_ARGS = ["--as-of", at(hours=1).isoformat()]


@pytest.fixture
def run(spark, store):
    def run_command(name, *args):
        main([name, "--store", store.root, *map(str, args)], spark)

    return run_command


def make_config_args(tmp_path, yaml_text):
    pytest.importorskip("yaml")
    (tmp_path / "config.yaml").write_text(yaml_text)
    return ["--config", tmp_path / "config.yaml"]


def test_ingests_log_files_and_writes_health_report(run, store, tmp_path, capsys):
    (tmp_path / "logs/host-7").mkdir(parents=True)
    (tmp_path / "logs/host-7/shop_1.log").write_text(
        format_log_line("ERROR", "Database", "Timeout after 20ms") + "\n"
    )
    config_args = make_config_args(
        tmp_path, f"logging: {{log_directory: {tmp_path}/logs, log_file_prefix: shop}}"
    )
    run("create-store")
    run("catch-up", *config_args, *AS_OF_ARGS)
    run("ingest-logs", *config_args)
    run("daily-reports", *AS_OF_ARGS)
    capsys.readouterr()
    run("health-report", "--output", tmp_path / "reports", *AS_OF_ARGS)

    [report_dir] = (tmp_path / "reports").iterdir()
    assert capsys.readouterr().out == f"{report_dir}\n"
    report_text = "".join(
        part.read_text() for part in sorted(report_dir.glob("part-*"))
    )
    assert "[HIGH] Database Timeout | Database | 1 | 01:00" in report_text
    assert rows(
        store.read(HEALTH_REPORTS).select("total_errors", "high_issues_count")
    ) == [(1, 2)]


def test_monitor_logs_maintains_incident_tables_across_restarts(run, store, tmp_path):
    for line_numbers in (range(4), range(3, 7)):
        append_table_file(
            tmp_path,
            LOG_LINES,
            [
                line(format_log_line("ERROR", time=at(number)), number)
                for number in line_numbers
            ],
        )
        run("monitor-logs", "--source", tmp_path, "--incidents", "--once")
    assert column(store.read(ISSUES), "occurrence_count") == [7]
    assert column(store.read(incidents.ERROR_BURSTS), "errors") == [7]
    assert store.read(live_tables.LATE_ENTRIES).count() == 7


def test_monitor_hosts_alerts_at_configured_thresholds(run, store, tmp_path):
    config_args = make_config_args(tmp_path, "thresholds: {cpu_warning: 10}")
    append_table_file(
        tmp_path,
        HOST_SAMPLES,
        [sample(cpu_idle="87.50"), sample(cpu_idle=None, metric_timestamp=at(60))],
    )
    run("monitor-hosts", "--source", tmp_path, "--incidents", "--once", *config_args)
    run("raise-resource-issues", *config_args, *AS_OF_ARGS)
    assert rows(
        store.read(incidents.ALERT_CHANGES).select("resource", "alert_level")
    ) == [("cpu", "WARNING")]
    assert rows(find_reporting_gaps(store.read(incidents.HOST_SILENCES), at(600))) == [
        (1, at(), None, 600)
    ]
    assert rows(store.read(ISSUES).select("issue_type", "component")) == [
        ("High CPU", "host-1")
    ]


@pytest.mark.parametrize(
    ("stream", "table"),
    [
        ("windowed-findings", live_tables.WINDOW_FINDINGS),
        ("hourly-error-rate", live_tables.HOURLY_ERROR_RATES),
        ("health-score", live_tables.HEALTH_SCORES),
        ("alert-changes", incidents.ALERT_CHANGES),
        ("error-bursts", incidents.ERROR_BURSTS),
        ("silent-hosts", incidents.HOST_SILENCES),
        ("slow-under-load", incidents.SLOW_UNDER_LOAD),
    ],
)
def test_watch_populates_each_live_table(run, store, tmp_path, stream, table):
    append_table_file(
        tmp_path, LOG_ENTRIES, [entry("ERROR", response_time=4000) for _ in range(6)]
    )
    append_table_file(tmp_path, SYSTEM_METRICS, [metric(cpu=80)])
    append_table_file(tmp_path, LOG_LINES, [line(format_log_line(), 1)])
    run("watch", "--stream", stream, "--source", tmp_path, "--once")
    assert not store.read(table).isEmpty()


def test_findings_and_resolutions_are_applied_exactly_once(run, store, tmp_path):
    append_table_file(tmp_path, FINDINGS, [finding(1)])
    append_table_file(
        tmp_path, ISSUE_RESOLUTIONS, [request(1, 1, resolved_by="on-call")]
    )
    for command in ("merge-findings", "resolve-issues", "replay-issues"):
        run(command, "--source", tmp_path)
    assert rows(store.read(ISSUES).select("id", "occurrence_count", "resolved_by")) == [
        (1, 1, "on-call")
    ]


def test_maintenance_compacts_all_tables_and_expires_old_partitions(
    run, spark, store, tmp_path, capsys
):
    for time in (*[at()] * 5, at(days=-3)):
        store.commit(
            lambda txn: txn.append(
                LOG_ENTRIES, frame(spark, LOG_ENTRIES, [entry(time=time)])
            )
        )
    run("refresh-rollup")
    run(
        "expire",
        *make_config_args(tmp_path, "logging: {retention_days: 2}"),
        *AS_OF_ARGS,
    )
    run("compact")
    assert len(capsys.readouterr().out.split()) == 6
    assert (
        store.snapshot().partitions(LOG_ENTRIES),
        store.read(LOG_ENTRIES).count(),
    ) == (["2024-01-31"], 5)
    run("show", "--table", "hourly_rollup")
    assert "2024-01-28" in capsys.readouterr().out


def test_store_round_trips_through_database(run, spark, store, awkward, tmp_path):
    config_args = make_config_args(
        tmp_path, f"database: {{url: '{get_session_database(spark).url}'}}"
    )
    run("create-store", "--source", awkward)
    original_issues = rows(store.read(ISSUES))
    for _ in range(2):
        run("sync-database", *config_args)
    run("create-store", "--from-database", *config_args)
    assert_same_rows(rows(store.read(ISSUES)), original_issues)


def test_queries_and_analyses_run_on_store_with_as_of_time(run, spark, store, tmp_path):
    append_table_file(
        tmp_path,
        LOG_LINES,
        [line(format_log_line("ERROR", time=at(days=days)), days) for days in (0, 5)],
    )
    run("backfill-lines", "--source", tmp_path)
    as_of_args = ["--as-of", at(days=5).isoformat()]
    output_path = str(tmp_path / "result")
    main(
        [
            "run-query",
            "--query",
            "error_summary",
            "--source",
            store.root,
            "--output",
            output_path,
            *as_of_args,
        ],
        spark,
    )
    run("analyses", "--output", tmp_path / "analyses", *as_of_args)
    published_paths = (
        Store(spark, tmp_path / "analyses").snapshot().paths("error_summary")
    )
    assert (
        rows(spark.read.parquet(output_path))
        == rows(spark.read.parquet(*published_paths))
        == [("API", 1, 1, at(days=5))]
    )


def test_run_query_uses_configured_rules_and_thresholds(spark, tmp_path):
    append_table_file(tmp_path, LOG_ENTRIES, [entry(response_time=101)])
    append_table_file(tmp_path, SYSTEM_METRICS, [metric(cpu=11)])
    config_args = make_config_args(
        tmp_path, "{rules: {slow_ms: 100}, thresholds: {cpu_warning: 10}}"
    )
    for name in ("detect_slow_responses", "threshold_alerts"):
        args = [
            "run-query",
            "--query",
            name,
            "--source",
            tmp_path,
            "--output",
            tmp_path / name,
            *config_args,
        ]
        main(list(map(str, args)), spark)
        assert spark.read.parquet(str(tmp_path / name)).count() == 1


def test_analyses_exclude_rows_after_until_cutoff(run, spark, store, tmp_path):
    entries_df = frame(
        spark,
        LOG_ENTRIES,
        [entry("ERROR", time=time) for time in (at(-1), at(), at(1), at(days=3))],
    )
    store.commit(lambda txn: txn.append(LOG_ENTRIES, entries_df))
    run(
        "analyses",
        "--output",
        tmp_path / "past",
        "--as-of",
        at().isoformat(),
        "--until",
        at().isoformat(),
    )
    snapshot = Store(spark, tmp_path / "past").snapshot()
    assert column(snapshot.read(snapshot.table("error_summary")), "error_count") == [2]


def test_backfill_updates_daily_reports_built_from_raw_feeds(run, store, tmp_path):
    append_table_file(tmp_path / "feeds", LOG_LINES, [line(format_log_line(), 1)])
    append_table_file(tmp_path / "feeds", HOST_SAMPLES, [sample(cpu_idle=90)])
    append_table_file(tmp_path / "archive", HOST_SAMPLES, [sample(cpu_idle=70)])
    run("feeds-to-reports", "--source", tmp_path / "feeds")
    assert column(store.read(HEALTH_REPORTS), "avg_cpu_usage") == [10]
    run("backfill-samples", "--source", tmp_path / "archive")
    run("daily-reports")
    assert rows(
        store.read(HEALTH_REPORTS).select("total_log_entries", "avg_cpu_usage")
    ) == [(1, 20)]


def test_feed_queries_reject_store_as_source(run, spark, store):
    run("create-store")
    with pytest.raises(AnalysisException, match="log_lines"):
        main(["run-query", "--query", "parse_logs", "--source", store.root], spark)
    with pytest.raises(ValueError, match="is a store"):
        main(
            ["run-query", "--query", "stream_error_bursts", "--source", store.root],
            spark,
        )


def test_missing_log_directory_or_database_config_exits_with_message(run):
    with pytest.raises(SystemExit, match="--logs"):
        run("ingest-logs")
    with pytest.raises(SystemExit, match="database section"):
        run("sync-database")


def test_database_config_builds_jdbc_url_and_omits_password_from_repr(tmp_path):
    # These are dummy credentials.
    _, config_path = make_config_args(
        tmp_path,
        "database: {host: db.example.com, name: fleet, user: reader, password: made-up}",
    )
    database = Settings.from_yaml(config_path).database
    assert database.url == "jdbc:postgresql://db.example.com:5432/fleet"
    assert database.properties == {"user": "reader", "password": "made-up"}
    assert "made-up" not in repr(database)
