"""Test that streaming results are independent of micro-batch boundaries, restarts and failures."""

import random
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from fleetpulse.operators.incidents import find_reporting_gaps
from fleetpulse.queries.catalog import discover_queries
from fleetpulse.sources.dataset import Dataset
from fleetpulse.sources.store import Snapshot, Store
from fleetpulse.streaming import incidents, ingest, live_tables, runner
from fleetpulse.streaming.event_time_monitor import (
    FINAL_FINDINGS,
    stream_final_findings,
)
from fleetpulse.streaming.log_monitor import LEDGER_CHANGES, monitor_lines
from fleetpulse.streaming.runner import drain_streams
from fleetpulse.tables import (
    FINDINGS,
    HEALTH_REPORTS,
    HOST_SAMPLES,
    ISSUE_RESOLUTIONS,
    ISSUES,
    LOG_ENTRIES,
    LOG_LINES,
    REJECTED_LINES,
    SYSTEM_METRICS,
)
from tests.awkward import generate_edge_case_tables
from tests.builders import (
    at,
    append_table_file,
    entry,
    frame,
    issue,
    line,
    format_log_line,
    metric,
    sample,
)
from tests.comparison import assert_same_rows, column, rows, run_sql

# Query name -> (streaming job, source tables, output table).
STREAMING_JOBS = {
    "stream_metrics": (ingest.stream_metrics, [HOST_SAMPLES], SYSTEM_METRICS),
    "stream_windowed_findings": (
        live_tables.stream_windowed_findings,
        [LOG_ENTRIES],
        live_tables.WINDOW_FINDINGS,
    ),
    "stream_hourly_error_rate": (
        live_tables.stream_hourly_error_rate,
        [LOG_LINES],
        live_tables.HOURLY_ERROR_RATES,
    ),
    "stream_health_score": (
        live_tables.stream_health_score,
        [LOG_ENTRIES, SYSTEM_METRICS],
        live_tables.HEALTH_SCORES,
    ),
    "stream_alert_changes": (
        incidents.stream_alert_changes,
        [SYSTEM_METRICS],
        incidents.ALERT_CHANGES,
    ),
    "stream_error_bursts": (
        incidents.stream_error_bursts,
        [LOG_ENTRIES],
        incidents.ERROR_BURSTS,
    ),
    "stream_silent_hosts": (
        incidents.stream_silent_hosts,
        [SYSTEM_METRICS],
        incidents.HOST_SILENCES,
    ),
    "stream_slow_under_load": (
        incidents.stream_slow_under_load,
        [LOG_ENTRIES, SYSTEM_METRICS],
        incidents.SLOW_UNDER_LOAD,
    ),
}


class CrashingStore(Store):
    """Store that fails after committing a batch but before Spark checkpoints it, forcing Spark to replay the batch."""

    def commit(self, change, load=None):
        super().commit(change, load)
        raise RuntimeError("power cut")


def split_into_batches(table, records, num_batches=3):
    """Split time-ordered records into equal batches, then move up to about a third of them to an adjacent batch."""
    rng = random.Random(3)
    time_col = next(field.name for field in table.fields if field.type == "timestamp")
    batches = [[] for _ in range(num_batches)]
    for row_index, row in enumerate(sorted(records, key=lambda row: row[time_col])):
        batch_index = row_index * num_batches // len(records)
        batches[
            min(max(batch_index + rng.choice([-1, 0, 0, 0, 0, 1]), 0), num_batches - 1)
        ].append(row)
    return batches


def run_stream_with_restarts(store, input_dir, job, input_tables):
    """Stream the edge-case tables one file per batch, crashing after the first and restarting cleanly after the last."""
    data = generate_edge_case_tables()

    def run_job(target_store):
        drain_streams(
            job(
                *(
                    Dataset(store.spark, input_dir).stream(table, files_per_batch=1)
                    for table in input_tables
                ),
                target_store,
            )
        )

    for table in input_tables:
        for batch in split_into_batches(table, data[table]):
            append_table_file(input_dir, table, batch)
    with pytest.raises(StreamingQueryException, match="power cut"):
        run_job(CrashingStore(store.spark, store.root))
    run_job(store)
    run_job(store)


def assert_matches_sql_definition(result_df, input_dir, query_name):
    expected = run_sql(str(input_dir), discover_queries()[query_name].sql)
    assert_same_rows(rows(result_df.select(*expected.column_names)), rows(expected))


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_streaming_result_matches_batch_sql(store, tmp_path, name):
    job, input_tables, output_table = STREAMING_JOBS[name]
    run_stream_with_restarts(store, tmp_path, job, input_tables)
    result_df = store.read(output_table)
    assert_matches_sql_definition(
        (
            find_reporting_gaps(result_df, at())
            if output_table is incidents.HOST_SILENCES
            else result_df
        ),
        tmp_path,
        name,
    )


def test_monitor_ledger_matches_batch_sql_when_polls_span_micro_batches(
    spark, store, tmp_path
):
    data = generate_edge_case_tables()
    append_table_file(tmp_path, ISSUES, data[ISSUES])
    store.commit(lambda txn: txn.replace(ISSUES, frame(spark, ISSUES, data[ISSUES])))
    run_stream_with_restarts(store, tmp_path, monitor_lines, [LOG_LINES])

    ledger_df = store.read(ISSUES)
    max_prior_id = max(row["id"] for row in data[ISSUES])
    with_prior_ids_df = ledger_df.selectExpr(
        "*", f"if(id <= {max_prior_id}, id, null) as prior_id"
    )
    assert_matches_sql_definition(with_prior_ids_df, tmp_path, "log_monitor_stream")
    prior_id_expr = f"if(issue_id <= {max_prior_id}, issue_id, null) as prior_id"
    changes_df = store.read(LEDGER_CHANGES).selectExpr(
        "*", "detected_at as polled_at", prior_id_expr
    )
    assert_matches_sql_definition(changes_df, tmp_path, "ledger_changes")
    assert set(column(changes_df, "issue_id")) <= set(column(ledger_df, "id"))
    for ids in (column(ledger_df, "id"), column(store.read(LOG_ENTRIES), "id")):
        assert len(set(ids) - {None}) == len(ids)
    distinct_lines = {
        tuple(row.values())
        for row in data[LOG_LINES]
        if row["file_name"] in ("app_1.log", "app_2.log")
    }
    assert store.read(LOG_ENTRIES).count() + store.read(REJECTED_LINES).count() == len(
        distinct_lines
    )


def run_stream_with_rows(store, input_dir, job, table, records):
    append_table_file(input_dir, table, records)
    drain_streams(job(Dataset(store.spark, input_dir).stream(table), store))


def test_later_lines_of_same_poll_retract_findings_and_preserve_other_issue_ids(
    spark, store, tmp_path
):
    def read_ledger():
        return {
            row[0]: row[1:]
            for row in rows(
                store.read(ISSUES).select("component", "id", "severity", "last_seen")
            )
        }

    store.commit(lambda txn: txn.replace(ISSUES, frame(spark, ISSUES, [issue(1)])))
    initial_ledger = read_ledger()
    error_lines = [
        line(format_log_line("ERROR", component), line_number)
        for line_number, component in enumerate(("API", "Cache", "Queue"))
    ]
    run_stream_with_rows(store, tmp_path, monitor_lines, LOG_LINES, error_lines)
    interim_ledger = read_ledger()
    assert interim_ledger.keys() == {"API", "Cache", "Queue"} and interim_ledger[
        "API"
    ] == (1, "HIGH", at())
    info_lines = [
        line(format_log_line("INFO", component), line_number)
        for line_number, component in enumerate(["API", "Cache"] * 9, 10)
    ]
    run_stream_with_rows(store, tmp_path, monitor_lines, LOG_LINES, info_lines)
    assert read_ledger() == {**initial_ledger, "Queue": interim_ledger["Queue"]}


def test_batch_reads_only_affected_partitions_and_skips_ledger_write_without_findings(
    store, tmp_path, monkeypatch
):
    history = [
        line(format_log_line("ERROR"), days, at(days=-days)) for days in (9, 5, 0)
    ]
    run_stream_with_rows(store, tmp_path, monitor_lines, LOG_LINES, history)
    ledger_paths = store.snapshot().paths(ISSUES.name)
    scanned_folders = []
    original_read = Snapshot._read_folders
    monkeypatch.setattr(
        Snapshot,
        "_read_folders",
        lambda *args: scanned_folders.extend(args[-1]) or original_read(*args),
    )
    run_stream_with_rows(
        store, tmp_path, monitor_lines, LOG_LINES, [line(format_log_line(), 10, at(5))]
    )
    assert {folder.rpartition("=")[2] for folder in scanned_folders} == {
        "2024-01-31",
        "true",
    }
    assert store.snapshot().paths(ISSUES.name) == ledger_paths


@pytest.mark.parametrize(
    ("update", "source", "output"),
    [
        (incidents.update_alert_changes, SYSTEM_METRICS, incidents.ALERT_CHANGES),
        (incidents.update_silent_hosts, SYSTEM_METRICS, incidents.HOST_SILENCES),
        (incidents.update_error_bursts, LOG_ENTRIES, incidents.ERROR_BURSTS),
    ],
)
def test_late_rows_do_not_rewrite_partitions_of_other_hosts(
    spark, store, update, source, output
):
    def commit_and_list_paths(*host_days):
        make_row = (
            partial(metric, 99) if source is SYSTEM_METRICS else partial(entry, "ERROR")
        )
        batch_df = frame(
            spark,
            source,
            [
                make_row(host_id=host, time=at(days=day))
                for host, day in host_days
                for _ in range(6)
            ],
        )
        store.commit(lambda txn: update(txn, batch_df))
        return set(store.snapshot().paths(output.name))

    changed_paths = commit_and_list_paths(
        (1, -1), (1, 0), (2, -1), (2, 0)
    ) ^ commit_and_list_paths((1, -2))
    assert changed_paths and all(path.endswith("_1") for path in changed_paths)


def test_late_entries_are_quarantined_and_clock_skew_does_not_make_others_late(
    store, tmp_path
):
    job = live_tables.stream_windowed_findings
    run_stream_with_rows(
        store, tmp_path, job, LOG_ENTRIES, [entry(time=at(days=400), created_at=at())]
    )
    entries = [
        entry("ERROR", time=at(), created_at=stored_at)
        for stored_at in (at(420), None, at(420.000001))
    ]
    run_stream_with_rows(store, tmp_path, job, LOG_ENTRIES, entries)
    assert column(store.read(live_tables.WINDOW_FINDINGS), "occurrence_count") == [2]
    assert column(store.read(live_tables.LATE_ENTRIES), "id") == [entries[2]["id"]]


def test_late_error_merges_two_short_runs_into_one_burst_across_midnight(
    store, tmp_path
):
    for seconds, level in (
        ((-62, -61, -60, 60, 61), "ERROR"),
        ((0,), "INFO"),
        ((0,), "ERROR"),
    ):
        assert store.read(incidents.ERROR_BURSTS).isEmpty()
        run_stream_with_rows(
            store,
            tmp_path,
            incidents.stream_error_bursts,
            LOG_ENTRIES,
            [entry(level, time=at(s)) for s in seconds],
        )
    assert rows(
        store.read(incidents.ERROR_BURSTS).select("started_at", "ended_at", "errors")
    ) == [(at(-62), at(61), 6)]


def test_alert_level_carries_over_to_new_day_without_rewriting_earlier_partitions(
    store, tmp_path
):
    job = incidents.stream_alert_changes
    changes_table = incidents.ALERT_CHANGES
    run_stream_with_rows(
        store, tmp_path, job, SYSTEM_METRICS, [metric(80, time=at(days=-9))]
    )
    paths_before = store.snapshot().paths(changes_table.name)
    run_stream_with_rows(
        store,
        tmp_path,
        job,
        SYSTEM_METRICS,
        [metric(81, time=at()), metric(95, time=at(60))],
    )
    levels_df = (
        store.read(changes_table)
        .orderBy("changed_at")
        .select("previous_level", "alert_level")
    )
    assert rows(levels_df) == [("OK", "WARNING"), ("WARNING", "CRITICAL")]
    assert store.snapshot().paths(changes_table.name)[:1] == paths_before


def test_scheduled_incremental_runs_do_not_double_count(spark, store, tmp_path):
    data = generate_edge_case_tables()
    feeds = Dataset(spark, tmp_path)
    for batch_slice in (slice(0, 150), slice(150, None), slice(0)):
        for table in (LOG_LINES, HOST_SAMPLES):
            append_table_file(tmp_path, table, data[table][batch_slice])
        ingest.ingest_and_refresh_daily_health(
            feeds.stream(LOG_LINES), feeds.stream(HOST_SAMPLES), store, at()
        )
    assert_matches_sql_definition(
        store.read(HEALTH_REPORTS), tmp_path, "raw_feeds_to_daily_health"
    )


def test_windows_reach_ledger_exactly_once_and_undated_future_entry_does_not_close_them(
    spark, store, tmp_path
):
    future_entry = entry(component="Queue", time=at(days=400), created_at=None)
    late_entry = entry("ERROR", time=at(2), created_at=at(421))
    with pytest.raises(StreamingQueryException, match="power cut"):
        first_batch = [entry("ERROR", time=at()), future_entry]
        run_stream_with_rows(
            CrashingStore(spark, store.root),
            tmp_path,
            stream_final_findings,
            LOG_ENTRIES,
            first_batch,
        )
    run_stream_with_rows(
        store,
        tmp_path,
        stream_final_findings,
        LOG_ENTRIES,
        [entry("ERROR", time=at(1)), entry(time=at(420))],
    )
    run_stream_with_rows(
        store,
        tmp_path,
        stream_final_findings,
        LOG_ENTRIES,
        [late_entry, entry("ERROR", time=at(600))],
    )
    assert sorted(
        rows(store.read(FINAL_FINDINGS).select("detected_at", "added_count"))
    ) == [(at(300), 2), (at(900), 1)]
    assert rows(
        store.read(ISSUES).select("first_seen", "last_seen", "occurrence_count")
    ) == [(at(300), at(900), 3)]
    assert column(store.read(live_tables.LATE_ENTRIES), "id") == [late_entry["id"]]


def test_stream_compacts_each_micro_batch_only_once(
    spark, store, tmp_path, monkeypatch
):
    monkeypatch.setattr(runner, "BATCHES_PER_COMPACTION", 5)
    for _ in range(11):
        append_table_file(tmp_path, HOST_SAMPLES, [sample()])
    drain_streams(
        ingest.stream_metrics(
            Dataset(spark, tmp_path).stream(HOST_SAMPLES, files_per_batch=1), store
        )
    )
    assert [
        "compacted" in path for path in store.snapshot().paths(SYSTEM_METRICS.name)
    ] == [True, True, False]
    assert sorted(column(store.read(SYSTEM_METRICS), "id")) == list(range(1, 12))


def test_bursts_extended_and_merged_across_batches_count_each_error_once(
    spark, store, tmp_path
):
    rng = random.Random(5)
    errors = [
        entry("ERROR", rng.choice("ab"), time=at(20 * rng.randrange(-90, 90)))
        for _ in range(240)
    ]
    for start in range(0, len(errors), 60):
        batch_df = frame(spark, LOG_ENTRIES, errors[start : start + 60])
        store.commit(partial(incidents.update_error_bursts, entries=batch_df))
    append_table_file(tmp_path, LOG_ENTRIES, errors)
    assert store.read(incidents.ERROR_BURSTS).count() > 5
    assert_matches_sql_definition(
        store.read(incidents.ERROR_BURSTS), tmp_path, "stream_error_bursts"
    )
