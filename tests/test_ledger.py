import pytest
from pyspark.sql.functions import col
from fleetpulse.operators import ledger
from fleetpulse.operators.fixes import verify_fixes
from fleetpulse.tables import (
    FINDINGS,
    ISSUE_RESOLUTIONS,
    ISSUES,
    LOG_ENTRIES,
    SYSTEM_METRICS,
)
from tests.awkward import generate_edge_case_tables
from tests.builders import at, entry, finding, frame, issue, metric
from tests.comparison import assert_same_rows, rows


def seed_issues(store, issues):
    store.commit(lambda txn: txn.replace(ISSUES, frame(store.spark, ISSUES, issues)))
    return store


def merge_and_collect(spark, issues, findings, *columns):
    merged_df = ledger.merge_issues(
        frame(spark, ISSUES, issues),
        frame(spark, FINDINGS, findings),
        col("finding_id"),
    )
    return rows(merged_df.orderBy("id").select("id", *columns))


def reference_replay(issues, findings, resolutions):
    """Apply the events one at a time in plain Python and return the resulting ledger rows."""
    state = [dict(row) for row in issues]
    valid_resolutions = [
        row
        for row in resolutions
        if row["resolved_at"] and len(row["resolved_by"] or "") <= 50
    ]
    events = {(row["detected_at"], 0, row["finding_id"]): row for row in findings}
    events |= {
        (row["resolved_at"], 1, row["resolution_id"]): row for row in valid_resolutions
    }
    for (time, is_resolution, _), event in sorted(events.items()):
        open_issues = [row for row in state if row["resolved"] is False]
        if is_resolution:
            for row in open_issues:
                if row.get("id") == event["issue_id"]:
                    row.update(event, resolved=True)
        elif matches := [
            row
            for row in open_issues
            if all(row[name] == event[name] for name in ledger.ISSUE_KEY)
        ]:
            target = max(matches, key=lambda row: (row["last_seen"], -row.get("id", 0)))
            previous_count = (
                1 if target["occurrence_count"] is None else target["occurrence_count"]
            )
            count = previous_count + event["occurrence_count"]
            target.update(
                event, occurrence_count=count, last_seen=max(time, target["last_seen"])
            )
        else:
            state.append(
                {**event, "first_seen": time, "last_seen": time, "resolved": False}
            )
    return [tuple(row.get(name) for name in ISSUES.columns) for row in state]


def test_finding_updates_open_issue_and_can_lower_severity(spark):
    result = merge_and_collect(
        spark,
        [issue(1)],
        [finding(1)],
        "severity",
        "occurrence_count",
        "first_seen",
        "last_seen",
    )
    assert result == [(1, "HIGH", 7, at(days=-2), at())]


def test_late_finding_increments_count_without_changing_last_seen(spark):
    late_finding = finding(1, at(days=-9))
    result = merge_and_collect(
        spark,
        [issue(1, occurrence_count=None)],
        [late_finding],
        "occurrence_count",
        "last_seen",
    )
    assert result == [(1, 2, at(hours=-1))]


def test_findings_do_not_merge_into_resolved_or_null_state_issues(spark):
    issues = [issue(1, resolved=True), issue(2, resolved=None)]
    result = merge_and_collect(spark, issues, [finding(2), finding(1)], "description")
    assert result == [(None, "finding 2"), (1, "old"), (2, "old")]


def test_merge_updates_latest_open_issue_and_breaks_ties_by_lowest_id(spark):
    issues = [issue(1, at(hours=-5)), issue(2), issue(3)]
    assert merge_and_collect(spark, issues, [finding(1)], "occurrence_count") == [
        (1, 6),
        (2, 7),
        (3, 6),
    ]


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_replay_lifecycle_matches_sequential_reference(spark, seed):
    data = generate_edge_case_tables(seed)
    input_tables = (ISSUES, FINDINGS, ISSUE_RESOLUTIONS)
    result_df = ledger.replay_lifecycle(
        *(frame(spark, table, data[table]).distinct() for table in input_tables)
    )
    assert_same_rows(
        rows(ISSUES.shaped(result_df)),
        reference_replay(*(data[table] for table in input_tables)),
    )


def test_verify_fixes_uses_one_day_window_with_exclusive_start_and_inclusive_end(spark):
    issue_keys = [
        ("High Error Rate", "API"),
        ("Slow Response Time", "Cache"),
        ("High CPU", "host-1"),
        ("High Disk", "x"),
    ]
    issues = [
        issue(
            id,
            issue_type=issue_type,
            component=component,
            resolved=True,
            resolved_at=at(),
        )
        for id, (issue_type, component) in enumerate(
            [*issue_keys, ("Entered by hand", "API"), ("High CPU", None)]
        )
    ]
    entries = [entry("ERROR", time=at(days=days)) for days in (-1, 0, 1, 1.001)]
    entries += [entry(time=at(1), response_time=ms) for ms in (3000, 3001, *[None] * 7)]
    tables = {
        ISSUES: issues,
        LOG_ENTRIES: entries,
        SYSTEM_METRICS: [metric(71, time=at()), metric(70, time=at(1))],
    }
    result_df = verify_fixes(
        *(frame(spark, table, records) for table, records in tables.items())
    )
    assert [row[4:] for row in sorted(rows(result_df))] == [
        (1, 1, 10, 1, "cleared"),
        (1, 0, 10, 1, "persists"),
        (1, 1, 1, 0, "cleared"),
        (0, 0, 0, 0, "unknown"),
    ]
