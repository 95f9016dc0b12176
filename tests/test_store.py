import json
from dataclasses import replace
from datetime import date
from functools import partial

import pytest
from pyspark.sql.functions import col, concat, lit, make_dt_interval
from fleetpulse.jobs.incremental import AffectedTimeRanges
from fleetpulse.jobs.ingest import backfill_samples
from fleetpulse.jobs.reports import refresh_daily_reports
from fleetpulse.jobs.rollup import HOURLY_ROLLUP, refresh_hourly_rollup
from fleetpulse.jobs.upkeep import compact, expire_entries, refresh_message_fields
from fleetpulse.operators.message_fields import MESSAGE_FIELDS
from fleetpulse.operators.validation import conform_to_schema
from fleetpulse.session import run_concurrently
from fleetpulse.sources.jdbc import JdbcTables, get_session_database
from fleetpulse.sources.store import Store
from fleetpulse.tables import (
    HEALTH_REPORTS,
    HOST_SAMPLES,
    ISSUES,
    LOG_ENTRIES,
    MONITORING_TABLES,
    REJECTED_SAMPLES,
    SYSTEM_METRICS,
)
from tests.builders import at, entry, frame, issue, sample
from tests.comparison import assert_same_rows, column, collect_records, rows


def append(store, table, records, load=None):
    store.commit(
        lambda txn: txn.append(table, frame(store.spark, table, records)), load
    )


def test_full_overwrite_writes_one_file_per_date_partition(spark, store):
    timestamp_col = col("log_timestamp") + make_dt_interval(col("id") % 3)
    entries_df = frame(
        spark, LOG_ENTRIES, [entry(id=id) for id in range(60)]
    ).withColumn("log_timestamp", timestamp_col)
    store.commit(lambda txn: txn.replace(LOG_ENTRIES, entries_df.repartition(6)))
    assert (
        store.read(LOG_ENTRIES).count(),
        len(store.read(LOG_ENTRIES).inputFiles()),
    ) == (60, 3)


def test_commit_retries_on_concurrent_modification(store):
    attempts = []

    def mark_all_issues(txn):
        txn.replace(ISSUES, txn.read(ISSUES).withColumn("notes", lit("marked")))
        if not attempts:
            append(store, ISSUES, [issue(2)])
        attempts.append(txn)

    append(store, ISSUES, [issue(1)])
    store.commit(mark_all_issues)
    assert (len(attempts), column(store.read(ISSUES), "notes")) == (
        2,
        ["marked", "marked"],
    )


def test_concurrent_appends_preserve_all_rows_and_assign_unique_ids(spark, store):
    batches = [
        frame(spark, HOST_SAMPLES, [sample(host_id=host)] * 20) for host in range(4)
    ]
    run_concurrently(
        spark,
        [
            partial(backfill_samples, Store(spark, store.root), batch, at())
            for batch in batches
        ],
    )
    assert sorted(column(store.read(SYSTEM_METRICS), "id")) == list(range(1, 81))


def test_store_remains_usable_after_old_manifests_are_deleted(spark, store, tmp_path):
    append(store, LOG_ENTRIES, [entry()])
    refresh_daily_reports(store, at())
    for _ in range(3):
        append(Store(spark, store.root), LOG_ENTRIES, [entry()])
    for manifest in sorted((tmp_path / "store/_manifests").glob("[0-9]*.json"))[:-1]:
        manifest.unlink()
    append(store, LOG_ENTRIES, [entry()])
    refresh_daily_reports(store, at())
    assert column(
        Store(spark, store.root).read(HEALTH_REPORTS), "total_log_entries"
    ) == [5]


def test_store_supports_glob_characters_in_root_path(spark, tmp_path):
    store = Store(spark, str(tmp_path / "a [b] {c} 100%"))
    append(store, LOG_ENTRIES, [entry()])
    assert store.read(LOG_ENTRIES).count() == 1


def test_min_and_max_log_dates_round_trip(store):
    timestamps = [
        at().replace(year=1, month=1, day=1),
        at(-1).replace(year=9999, month=12, day=31),
    ]
    append(store, LOG_ENTRIES, [entry(time=time) for time in timestamps])
    assert sorted(column(store.read(LOG_ENTRIES), "log_timestamp")) == timestamps


def test_sample_backfill_sets_created_at_quarantines_invalid_rows_and_is_idempotent(
    spark, store
):
    samples = [sample(), sample(), sample(cpu_idle=None)]
    for batch in (samples, [], samples[::-1]):
        backfill_samples(store, frame(spark, HOST_SAMPLES, batch), at(9))
    assert column(store.read(SYSTEM_METRICS), "created_at") == [at(9), at(9)]
    assert column(store.read(REJECTED_SAMPLES), "reject_reason") == ["missing_value"]


def test_expiry_drops_date_partitions_without_rewriting_or_deleting_files(store):
    append(
        store,
        LOG_ENTRIES,
        [entry(time=at(-1, days=-7)), entry(time=at(days=-7)), entry(time=at(days=1))],
    )
    snapshot_before = store.snapshot()
    expire_entries(store, at(hours=13))
    assert min(column(store.read(LOG_ENTRIES), "log_timestamp")) == at(days=-7)
    assert store.unused_folders() + store.snapshot().paths(
        "log_entries"
    ) == snapshot_before.paths("log_entries")
    assert snapshot_before.read(LOG_ENTRIES).count() == 3


def test_compaction_merges_folders_and_preserves_rows(store):
    for _ in range(3):
        append(store, LOG_ENTRIES, [entry()])
    append(store, LOG_ENTRIES, [entry(time=at(days=-3))])
    rows_before = rows(store.read(LOG_ENTRIES))
    compact(store, LOG_ENTRIES, tolerated_folders=2)
    assert store.snapshot().partitions(LOG_ENTRIES) == ["2024-01-28", "2024-01-30"]
    assert_same_rows(rows(store.read(LOG_ENTRIES)), rows_before)


def test_affected_ranges_read_only_rows_within_margin_of_batch(spark, store):
    append(
        store,
        LOG_ENTRIES,
        [entry(time=at(seconds)) for seconds in (-61, -60, 70, 71, 3599, 3600)],
    )
    batch_df = frame(spark, LOG_ENTRIES, [entry(time=at()), entry(time=at(10))])

    def read_offset_seconds(**range_kwargs):
        stored_df = AffectedTimeRanges(
            store.snapshot(), batch_df, "log_timestamp", **range_kwargs
        ).read(LOG_ENTRIES, "log_timestamp")
        return sorted(
            (time - at()).total_seconds() for time in column(stored_df, "log_timestamp")
        )

    assert (read_offset_seconds(), read_offset_seconds(margin=60)) == ([], [-60, 70])


def test_sparse_batch_overwrites_exactly_the_ranges_it_read(spark, store):
    append(store, LOG_ENTRIES, [entry(time=at(hours=hour)) for hour in range(200)])
    batch_hours = [*range(0, 48, 2), *range(150, 200, 3)]
    batch_df = frame(
        spark, LOG_ENTRIES, [entry(time=at(hours=hour)) for hour in batch_hours]
    )

    def mark_affected_rows(txn):
        affected_ranges = AffectedTimeRanges(txn, batch_df, "log_timestamp")
        affected_ranges.replace(
            LOG_ENTRIES,
            "log_timestamp",
            affected_ranges.read(LOG_ENTRIES, "log_timestamp").fillna(1, "user_id"),
        )

    store.commit(mark_affected_rows)
    result = rows(
        store.read(LOG_ENTRIES)
        .orderBy("log_timestamp")
        .select("log_timestamp", "user_id")
    )
    assert [time for time, _ in result] == [at(hours=hour) for hour in range(200)]
    assert all(result[hour][1] for hour in batch_hours) and not any(
        user_id for _, user_id in result[48:150]
    )


def test_missing_columns_get_defaults_and_explicit_nulls_are_preserved(spark):
    input_df = frame(spark, ISSUES, [issue(1, occurrence_count=None, resolved=None)])
    default_cols = ["occurrence_count", "resolved"]
    assert rows(
        conform_to_schema(input_df, ISSUES, at()).valid.select(*default_cols)
    ) == [(None, None)]
    assert rows(
        conform_to_schema(input_df.drop(*default_cols), ISSUES, at()).valid.select(
            *default_cols
        )
    ) == [(1, False)]
    single_host_df = frame(spark, LOG_ENTRIES, [entry()]).drop("host_id", "created_at")
    assert rows(
        conform_to_schema(single_host_df, LOG_ENTRIES, at(3)).valid.select(
            "host_id", "created_at"
        )
    ) == [(0, at(3))]


def test_constraint_violations_are_rejected_with_original_record(spark):
    entries = [
        entry(),
        entry("INFO       "),
        entry(user_id=2**31),
        entry(message=None),
        entry(response_time=7),
    ]
    input_df = frame(spark, LOG_ENTRIES, entries).withColumn(
        "response_time", concat("response_time", lit("ms"))
    )
    valid_df, rejected_df = conform_to_schema(input_df, LOG_ENTRIES, at())
    assert column(valid_df, "id") == [entries[0]["id"]]
    assert [
        (json.loads(row["record"])["id"], row["reject_reason"])
        for row in collect_records(rejected_df)
    ] == [
        (entries[1]["id"], "too_long: log_level"),
        (entries[2]["id"], "out_of_range: user_id"),
        (entries[3]["id"], "missing_value: message"),
        (entries[4]["id"], "bad_type: response_time"),
    ]


def test_deduplication_keeps_latest_report_per_date(spark):
    reports = [
        {"report_date": date(2024, 1, 1), "generated_at": time}
        for time in (at(1), at(2), None)
    ]
    valid_df, rejected_df = conform_to_schema(
        frame(spark, HEALTH_REPORTS, reports), HEALTH_REPORTS, at()
    )
    assert column(valid_df, "generated_at") == [at(2)]
    assert column(rejected_df, "reject_reason") == ["duplicate: report_date"] * 2


def refresh_and_read_rollup(store, *entries):
    if entries:
        append(store, LOG_ENTRIES, list(entries))
    refresh_hourly_rollup(store)
    return rows(store.read(HOURLY_ROLLUP).orderBy("hour").select("entries", "loads"))


def test_rollup_is_idempotent_and_rewrites_only_affected_partitions(store):
    late_entry = entry(time=at(days=-3), created_at=at(days=-1))
    undated_entry = entry(time=at(days=-3), created_at=None)
    assert (
        refresh_and_read_rollup(store, entry(time=at(days=-5)), entry(time=at(days=-3)))
        == refresh_and_read_rollup(store)
        == [(1, 1), (1, 1)]
    )
    unaffected_path = store.snapshot().paths(HOURLY_ROLLUP.name)[0]
    assert (
        refresh_and_read_rollup(store, late_entry, undated_entry)
        == refresh_and_read_rollup(store)
        == [(1, 1), (3, 3)]
    )
    assert unaffected_path in store.snapshot().paths(HOURLY_ROLLUP.name)


def test_rollup_counts_new_rows_for_processed_date_and_survives_compaction_and_expiry(
    store,
):
    assert refresh_and_read_rollup(store, entry(), entry(created_at=None)) == [(2, 2)]
    assert refresh_and_read_rollup(store, entry(), entry(created_at=None)) == [(4, 2)]
    append(store, LOG_ENTRIES, [entry()])
    compact(store, LOG_ENTRIES, tolerated_folders=1)
    assert refresh_and_read_rollup(store, entry()) == [(6, 2)]
    expire_entries(store, at(days=30))
    assert refresh_and_read_rollup(store, entry()) == [(7, 2)]


def test_message_fields_stay_in_sync_with_log_entries(store):
    for message in (
        "slot=crates:7 /v1/a?page=2 user_id:7 user_id= slot==",
        "9a=1 a_9=x\ty",
    ):
        append(store, LOG_ENTRIES, [entry(message=message)])
        refresh_message_fields(store)
    compact(store, LOG_ENTRIES, tolerated_folders=1)
    refresh_message_fields(store)
    fields_df = store.read(MESSAGE_FIELDS).select("field_name", "value", "is_first")
    assert sorted(rows(fields_df)) == [
        ("a_9", "x\ty", True),
        ("slot", "=", False),
        ("slot", "crates:7", True),
    ]
    expire_entries(store, at(days=30))
    refresh_message_fields(store)
    assert store.read(MESSAGE_FIELDS).isEmpty()


@pytest.fixture
def database(spark):
    return JdbcTables(spark, replace(get_session_database(spark), connections=3))


def test_jdbc_publish_deduplicates_rows_from_retried_tasks(spark, database):
    entries = [entry(), entry(), entry()]
    database.create_if_missing(LOG_ENTRIES)
    for batch in (entries[:2] * 2, entries * 3):
        database.publish(LOG_ENTRIES, frame(spark, LOG_ENTRIES, batch), updates=False)
    assert_same_rows(
        rows(database.read(LOG_ENTRIES)), rows(frame(spark, LOG_ENTRIES, entries))
    )
