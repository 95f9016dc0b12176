"""Boundary tests with hand-computed results for rows at and adjacent to each query's thresholds."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from decimal import Decimal

import pytest

from fleetpulse.queries.catalog import discover_queries
from fleetpulse.tables import ISSUES, LOG_ENTRIES, LOG_LINES, SYSTEM_METRICS
from tests.builders import (
    at,
    append_table_file,
    entry,
    issue,
    line,
    format_log_line,
    metric,
)
from tests.comparison import assert_same_rows, rows

ONE_MICROSECOND = 0.000001
BOUND = at(days=-1)
INSIDE = at(ONE_MICROSECOND, days=-1)
LAST_HOUR = at(hours=-1)
YESTERDAY = date(2024, 1, 30)


def entries(count, *args, **kwargs):
    return [entry(*args, **kwargs) for _ in range(count)]


def entries_with_messages(*messages, level="ERROR", **kwargs):
    return [entry(level, message=message, **kwargs) for message in messages]


def failures(user_id, *seconds):
    return [
        entry("ERROR", "Auth", "Login FAILED", at(second), user_id=user_id)
        for second in seconds
    ]


# Query name -> (input tables, columns to compare, expected rows).
CASES = {
    "hourly_error_rate": (
        {
            LOG_ENTRIES: [
                entry("ERROR", time=BOUND),
                entry("ERROR", time=INSIDE),
                *entries(31, "error", time=INSIDE),
            ]
        },
        "*",
        [(BOUND, 32, 1, Decimal("3.13"))],
    ),
    "problem_users": (
        {
            LOG_ENTRIES: [
                *entries(5, "ERROR", user_id=0),
                entry("ERROR", time=BOUND, user_id=0),
                *entries(9, "ERROR"),
                *(
                    row
                    for user in range(1, 12)
                    for row in entries(6 + (user == 11), "ERROR", user_id=user)
                ),
            ]
        },
        "user_id errors",
        [(11, 7), *((user, 6) for user in range(1, 10))],
    ),
    "hourly_resources": (
        {
            SYSTEM_METRICS: [
                metric(99, time=BOUND),
                metric(10, 1, 2, INSIDE),
                metric("20.01", 4, 5, INSIDE),
            ]
        },
        "*",
        [(BOUND, 15.005, Decimal("20.01"), 2.5, Decimal("4.00"), 3.5)],
    ),
    "active_issues": (
        {
            ISSUES: [
                issue(1, at(1.9), severity="critical"),
                *(issue(id, at(-1.9), severity="MEDIUM") for id in (3, 2)),
                issue(4, at(-9)),
                issue(5, resolved=None),
            ]
        },
        "position id time_since_last_occurrence",
        [(1, 4, 9), (2, 2, 1), (3, 3, 1), (4, 1, -1)],
    ),
    "component_problems": (
        {
            LOG_ENTRIES: [
                *entries_with_messages(*"abcdefghijklmnopqrstz", component="Database"),
                entry("WARN", "Database", "z", response_time=5),
                entry("INFO", "Database", "t"),
                entry("ERROR", "Database ", "t"),
                entry("ERROR", "Database", "t", BOUND),
            ]
        },
        "message occurrence_count max_time_ms",
        [("z", 2, 5), *((message, 1, None) for message in "abcdefghijklmnopqrs")],
    ),
    "hourly_health_scores": (
        {
            LOG_ENTRIES: [entry("ERROR"), *entries(9), entry(time=at())],
            SYSTEM_METRICS: [metric(84, 40, 93)],
        },
        "*",
        [(LAST_HOUR, 10, 1, 1, 30.0, 33.0), (at(), 1, 0, 0, 0.0, 0.0)],
    ),
    "worst_hosts": (
        {
            LOG_ENTRIES: [entry("ERROR", host_id=host) for host in (11, 12)],
            SYSTEM_METRICS: [metric(0, 0, 2, host_id=host) for host in range(1, 12)],
        },
        "position host_id health_score",
        [(1, 11, 0.0), *((host + 1, host, 99.3333) for host in range(1, 10))],
    ),
    "ledger_audit": (
        {
            ISSUES: [
                issue(1),
                issue(2, occurrence_count=None),
                *(issue(id, at(days=-2), component=None) for id in (3, 4)),
                issue(5, resolved=True),
                issue(6, resolved=None, resolved_at=at(-ONE_MICROSECOND, days=-2)),
            ]
        },
        "id problem",
        [
            (2, "shadowed"),
            (2, "missing_count"),
            (5, "closed_without_time"),
            (6, "unknown_state"),
            (6, "time_order"),
        ],
    ),
    "error_patterns": (
        {
            LOG_ENTRIES: [
                *entries_with_messages("a 9.5", "a 10.25", "a 9.5", time=BOUND),
                *entries_with_messages("a ٣", time=INSIDE),
                entry(),
            ]
        },
        "pattern entries variants example is_new",
        [("a #.#", 3, 2, "a 10.25", False), ("a ٣", 1, 1, "a ٣", True)],
    ),
    "http_status_breakdown": (
        {
            LOG_ENTRIES: entries_with_messages(
                "503",
                "503é",
                "5000 open",
                "404ms",
                "404_",
                "got 404",
                "399 x",
                "600 x",
                user_id=7,
            )
        },
        "status entries users share",
        [("503", 2, 1, 0.25)],
    ),
    "error_rate_spikes": (
        {
            LOG_ENTRIES: [
                *(
                    row
                    for name in ("spike", "double", "stale")
                    for row in entries(6, "ERROR", name, time=at())
                ),
                *entries(5, "ERROR", "few", time=at()),
                *(
                    entry("INFO", name, time=BOUND)
                    for name in ("spike", "double", "few")
                ),
                entry("ERROR", "double", time=BOUND),
                entry("INFO", "stale", time=at(-ONE_MICROSECOND, days=-1)),
            ]
        },
        "*",
        [("spike", at(), 6, 6, 1, 0, 1.0, 0.0)],
    ),
    "latency_regressions": (
        {
            LOG_ENTRIES: [
                *(
                    entry(time=INSIDE, response_time=ms)
                    for ms in (100, 200, 300, 400, None)
                ),
                entry(time=BOUND, response_time=77),
                entry(time=at(days=-8), response_time=1),
                *(
                    entry(component="Cache", time=time, response_time=0)
                    for time in (BOUND, INSIDE)
                ),
            ]
        },
        "*",
        [("API", 4, 1, 385.0, 77.0, 5.0), ("Cache", 1, 1, 0.0, 0.0, None)],
    ),
    "user_sessions": (
        {
            LOG_ENTRIES: [
                *failures(7, 0, 1800),
                entry(time=at(1800), user_id=7),
                *failures(7, 3600 + ONE_MICROSECOND),
                entry(),
            ]
        },
        "*",
        [
            (7, at(), at(1800), 3, 2, 2, False),
            (7, at(3600 + ONE_MICROSECOND), at(3600 + ONE_MICROSECOND), 1, 1, 1, True),
        ],
    ),
    "repeated_login_failures": (
        {
            LOG_ENTRIES: [
                *failures(7, 0, 1, 2, 3, 4, 300, 9000),
                *failures(8, 0, 1, 2, 3, 4, 300 + ONE_MICROSECOND),
                *(
                    entry("INFO", "Auth", time=at(second), user_id=7)
                    for second in (300, 301)
                ),
            ]
        },
        "*",
        [(7, at(300), 6, 7, at(301))],
    ),
    "transaction_traces": (
        {
            LOG_ENTRIES: [
                entry("WARN", "C", "transaction_id=a1-x", at(1), user_id=8, host_id=2),
                entry("INFO", "B", "transaction_id= transaction_id=a1", at()),
                entry("ERROR", "B", "transaction_id=a1", at(1), user_id=7),
                entry(message="transaction_id=-"),
            ]
        },
        "*",
        [("a1", at(), at(1), 3, 1, 2, "B>C>B", "ERROR", 8)],
    ),
    "error_resource_correlation": (
        {
            LOG_ENTRIES: [
                entry(time=at(600 - ONE_MICROSECOND)),
                entry("ERROR", time=at(600)),
                entry(time=at(1200)),
            ],
            SYSTEM_METRICS: [
                metric(50, time=at()),
                metric(20, time=at(1200 - ONE_MICROSECOND)),
            ],
        },
        "*",
        [(1, 2, -1.0, None)],
    ),
    "issue_resolution_stats": (
        {
            ISSUES: [
                *(
                    issue(id, resolved=True, resolved_at=at(s, days=-2))
                    for id, s in enumerate([-1, 0, 1, 2.5, 20.5])
                ),
                issue(9, first_seen=at(2.5, days=-1)),
            ]
        },
        "*",
        [("High Error Rate", "CRITICAL", 6, 1, 4, 6.0, 1.75, 2)],
    ),
    "open_issue_backlog": (
        {
            ISSUES: [
                issue(1, resolved_at=BOUND),
                issue(2, resolved=True),
                issue(3, resolved=True, resolved_at=at(days=-9)),
                issue(4, resolved=True, resolved_at=at()),
                issue(5, resolved=None, first_seen=at(days=-9)),
            ]
        },
        "report_date opened closed backlog",
        [(date(2024, 1, 29), 4, 1, 3), (YESTERDAY, 0, 1, 2)],
    ),
    "replayed_entries": (
        {
            LOG_ENTRIES: [
                entry(id=id, created_at=time)
                for id, time in enumerate([at(ONE_MICROSECOND), at(), at(), None])
            ]
        },
        "id original_id",
        [(0, 1)],
    ),
    "approx_frequent_errors": (
        {
            LOG_ENTRIES: entries_with_messages(
                "thrice", "thrice", "thrice", *map(str, range(1497))
            )
        },
        "*",
        [("API", "thrice", 3, 1500)],
    ),
    # When one host logs only errors and the others log none, the squared z-score equals the entry count.
    "host_error_outliers": (
        {
            LOG_ENTRIES: [
                row
                for name, error_count, info_count in (
                    ("out", 6, 10),
                    ("near", 6, 2),
                    ("few", 5, 20),
                    ("alone", 9, 0),
                )
                for row in (
                    *entries(error_count, "ERROR", name),
                    *entries(info_count, "INFO", name, host_id=2),
                )
            ]
        },
        "component host_id z_score",
        [("out", 1, 4.0)],
    ),
    "error_precursors": (
        {
            LOG_ENTRIES: [
                *(
                    entry("WARN", message="Pool 9", time=at(second))
                    for second in (-ONE_MICROSECOND, 0, 301)
                ),
                entry("WARN", message="Pool 10", time=at(), host_id=2),
                entry("ERROR", time=at(300)),
            ]
        },
        "*",
        [("API", "Pool #", 4, 1, 0.25)],
    ),
    "sampling_coverage": (
        {
            LOG_ENTRIES: [
                entry("ERROR", time=at(second))
                for second in (-300 - ONE_MICROSECOND, -300, -1)
            ],
            SYSTEM_METRICS: [
                metric(time=at(-600)),
                metric(time=at()),
                metric(host_id=2),
            ],
        },
        "*",
        [(1, YESTERDAY, 2, 1, 2)],
    ),
    "parse_logs": (
        {
            LOG_LINES: [
                line(format_log_line(level), number)
                for number, level in enumerate(["L٣_½Ⅷ", "A-B"])
            ]
        },
        "log_level",
        [("L٣_½Ⅷ",)],
    ),
    "stream_hourly_error_rate": (
        {
            LOG_LINES: [
                *(
                    line(format_log_line("ERROR", time=at(-1)), number)
                    for number in (1, 1, 2)
                ),
                line(format_log_line(time=LAST_HOUR), 3, at(days=2)),
                line(format_log_line("ERROR"), 1, file_name="app_1.log.1"),
            ]
        },
        "*",
        [(LAST_HOUR, "API", 3, 2, Decimal("66.67"))],
    ),
    "stream_health_score": (
        {
            LOG_ENTRIES: [entry("ERROR", time=at(-ONE_MICROSECOND))],
            SYSTEM_METRICS: [metric(20, 40, time=at())],
        },
        "window_end health_score",
        [
            (at(), 0.0),
            *((at(minutes=end), 20.0) for end in range(5, 60, 5)),
            (at(hours=1), 70.0),
        ],
    ),
    "stream_slow_under_load": (
        {
            LOG_ENTRIES: [
                entry(id=ms, time=at(), response_time=ms) for ms in (3000, 3001)
            ],
            SYSTEM_METRICS: [
                *(
                    metric("70.01", id=id, time=at(second))
                    for id, second in enumerate([-60, 60, 60 + ONE_MICROSECOND])
                ),
                metric(70, time=at()),
                metric(99, time=at(), host_id=2),
            ],
        },
        "entry_id sample_id",
        [(3001, 0), (3001, 1)],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run the selected queries concurrently, since a single query on a few rows leaves most cores idle."""

    def run_query(name, input_dir):
        tables, columns, _ = CASES[name]
        for table, records in tables.items():
            append_table_file(input_dir, table, records)
        return rows(
            discover_queries()[name].run(spark, str(input_dir)).select(*columns.split())
        )

    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            name: pool.submit(run_query, name, tmp_path_factory.mktemp(name))
            for name in names
        }


@pytest.mark.parametrize("name", CASES)
def test_query_boundary_conditions(results, name):
    assert_same_rows(results[name].result(), CASES[name][2])
