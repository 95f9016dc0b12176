"""A small edge-case dataset with ties, boundary values, nulls, duplicates and malformed text.

All data is synthetic, including the IP addresses and corrupted lines.
"""

import random
from datetime import date, datetime, timedelta

from fleetpulse import tables
from fleetpulse.tables import Table
from tests.builders import (
    at,
    entry,
    finding,
    issue,
    line,
    format_log_line,
    metric,
    request,
    sample,
)

COMPONENTS = (
    ["Database"] * 4
    + ["Auth"] * 4
    + ["API"] * 3
    + ["Queue", "Cache", "api", "API ", "", "Zürich", "𝒳", "ｚ"]
)
LEVELS = ["ERROR"] * 5 + ["INFO"] * 6 + ["WARN"] * 2 + ["DEBUG", "error", "WARNING"]
SEVERITIES = ["CRITICAL", "HIGH", "MEDIUM", "LOW", "high"]
ISSUE_TYPES = ["High Error Rate", "Database Timeout", "Slow Response Time"]

# Timestamps on window, day and lookback boundaries, and gaps on both sides of each job's gap threshold.
ANCHOR_TIMES = [
    at(days=-8),
    at(days=-7),
    at(days=-3),
    at(days=-1, hours=-1),
    at(days=-1),
    at(hours=-1),
    at(),
    at(hours=1),
]
GAP_SECONDS = [
    0,
    0,
    1,
    7,
    30,
    59.999999,
    60,
    60.000001,
    120,
    120.000001,
    180,
    180.000001,
    300,
    1800,
    1800.5,
]

MALFORMED_LINES = [
    "",
    "   ",
    "\t ",
    "    at frame.call(line 7)  ",
    "\tat frame.other(line 9) ",
    " at frame.unindented()",
    "  2024-02-30 10:00:00 INFO  [API] Indented, with an impossible date",
    "2024-01-31 24:00:00 INFO  [API] Hour 24",
    "2024-01-31 23:59:60 INFO  [API] Second 60",
    "0000-01-01 00:00:00 INFO  [API] Year 0",
    "1969-12-31 23:59:59 ERROR [API] Before the epoch",
    "2024-01-31 00:00:01 INFO  [API]",
    "2024-01-31 00:00:01 INFO  [API]   ",
    "2024-01-31 00:00:01 INFO  [] No component",
    "2024-01-31 00:00:01 INFO  [   ] Blank component",
    "2024-01-31 00:00:01 INFO  [a[b] [c] Brackets ] everywhere",
    " 2024-01-31 00:00:01　ÉCHEC\t[ API ]\u0085Odd spacing\r",
    "2024-01-31 00:00:01 ELEVENCHARS [API] Long level 99999999999ms",
    "2024-01-31 00:00:01 ELEVENCHARS [API] Long level",
    f"2024-01-31 00:00:01 INFO  [{'𝒳' * 50}] Fits",
    f"2024-01-31 00:00:01 INFO  [{'x' * 51}] Too long",
    "2024-01-31 00:00:01 INFO  [API] 2147483647ms user_id=2147483647",
    "2024-01-31 00:00:01 INFO  [API] user_id:2147483648",
    "2024-01-31 00:00:01 INFO  [API] 0000000000000000000000005ms $1 \\2",
    "stdout| 2024-01-31 00:00:01 INFO  [API] Prefixed",
]


def generate_edge_case_tables(seed: int = 7) -> dict[Table, list[dict]]:
    rng = random.Random(seed)
    return {
        tables.LOG_ENTRIES: _generate_entries(rng),
        tables.SYSTEM_METRICS: _generate_metrics(rng),
        tables.ISSUES: _generate_issues(rng),
        tables.HEALTH_REPORTS: [
            dict(
                report_date=date(2023, 12, 24),
                total_log_entries=9,
                avg_cpu_usage="1.25",
                generated_at=at(0.5),
            ),
            dict(report_date=date(2024, 1, 30)),
        ],
        tables.LOG_LINES: _add_duplicates(rng, _generate_lines(rng)),
        tables.HOST_SAMPLES: _add_duplicates(rng, _generate_samples(rng)),
        tables.FINDINGS: _add_duplicates(rng, _generate_findings(rng)),
        tables.ISSUE_RESOLUTIONS: _add_duplicates(rng, _generate_requests(rng)),
    }


def _generate_timestamps(
    rng: random.Random,
    anchor: datetime,
    count_per_side: int,
    gaps: list[float] = GAP_SECONDS,
) -> list[datetime]:
    times = [anchor]
    for _ in range(count_per_side):
        before, after = (timedelta(seconds=rng.choice(gaps)) for _ in range(2))
        times = [times[0] - before, *times, times[-1] + after]
    return times


def _generate_message(rng: random.Random) -> str:
    number = rng.choice([1, 2, 17, 404, 3000, 3001, 3002])
    return rng.choice(
        [
            f"Statement TimeOut at {number}ms: SELECT  * FROM Ärger WHERE a = 'it''s {number}' AND b = {number} ",
            f"Statement timed out: select * from t{number} where c = 'open",
            "Nothing after: ",
            f"Sign-in FAILED ip=192.0.2.{rng.randrange(40)} user_id={number}",
            f"Invalid and failed ip= ip=198.51.100.{rng.randrange(40)}",
            "İnvalid and faİled only to a careless reader",
            f"{rng.choice(['404', '503', '5000', '404ms', '200', '404_', '500é'])} "
            f"for /v1/{number}/a{number}/7?x=/1",
            "503",
            "a/b is no path, but / is",
            f"Call failed upstream={rng.choice(COMPONENTS)} after {number}ms",
            f"Step transaction_id=- transaction_id=T{rng.randrange(6)}.",
            f"{'📦 long and alike, ' * 5}{rng.randrange(2)}",
            f"{'📦 long and alike, ' * 5}{rng.randrange(2)}",
            "Took ٣٤٥ms or 1.5ms",
        ]
    )


def _generate_entries(rng: random.Random) -> list[dict]:
    def random_entry(host: int, time: datetime, **overrides) -> dict:
        delay = rng.choice([None, 0, 0, 0, 120, 300, 420, 420.000001, 2 * 86_400])
        extra_fields = {
            "host_id": host,
            "response_time": rng.choice(
                [None, None, 0, 1, 2, 3000, 3001, 3002, 2**31 - 1]
            ),
            "error_code": rng.choice([None, "", "404", "404", "9" * 21]),
            "user_id": rng.choice([None, 1, 1, 1, 2, 3, -4, 2**31, rng.randrange(40)]),
            "created_at": None if delay is None else time + timedelta(seconds=delay),
        }
        return {
            **entry(
                rng.choice(LEVELS),
                rng.choice(COMPONENTS),
                _generate_message(rng),
                time,
                **extra_fields,
            ),
            **overrides,
        }

    entries = [
        random_entry(host, time)
        for host in (1, 1, 2, 3)
        for anchor in ANCHOR_TIMES
        for time in _generate_timestamps(rng, anchor, 20)
    ]
    failed_login = {
        "log_level": "ERROR",
        "component": "Auth",
        "message": "Sign-in failed",
    }
    for user, anchor in enumerate(ANCHOR_TIMES):
        entries += [
            random_entry(2, time, user_id=user, **failed_login)
            for time in _generate_timestamps(rng, anchor, 14, GAP_SECONDS[:8])
        ]
    spike_overrides = [{"log_level": "INFO", "log_timestamp": at(hours=-26)}] + [
        {"log_level": "ERROR"}
    ] * 6
    entries += [
        random_entry(3, at(hours=-2), component="Spiky", **overrides)
        for overrides in spike_overrides
    ]
    entries.append(
        random_entry(9, at(days=-20_000, seconds=-0.5), message="x" * 40_000)
    )
    duplicates = [
        {**row, "created_at": rng.choice([row["created_at"], at()])}
        for row in rng.sample(entries, 80)
    ]
    all_entries = entries + duplicates
    return [
        {**row, "id": id}
        for row, id in zip(all_entries, rng.sample(range(-50, 10**6), len(all_entries)))
    ]


def _generate_metrics(rng: random.Random) -> list[dict]:
    def random_usage(warning: int, critical: int) -> object:
        return rng.choice(
            [
                -1.25,
                0,
                33.35,
                warning,
                *[f"{warning}.01", critical, f"{critical}.01", 100] * 5,
            ]
        )

    gaps = [60] * 12 + GAP_SECONDS[:12]
    metrics = [
        metric(
            random_usage(70, 90),
            random_usage(75, 90),
            random_usage(80, 95),
            time,
            host_id=host,
            load_average=rng.choice([None, 1.5]),
        )
        | {"active_processes": rng.randrange(90, 400)}
        for host in (1, 2)
        for anchor in ANCHOR_TIMES[1:]
        for time in _generate_timestamps(rng, anchor, 25, gaps)
    ]
    metrics += [
        metric(0.1, 0.1, 96, time, host_id=3)
        for time in _generate_timestamps(rng, at(days=-1), 25, gaps)
    ]
    metrics += [
        metric(99, time=at(days=-5, minutes=3 * step), host_id=4) for step in range(70)
    ]
    metrics += [metric(time=at(-180), host_id=5), metric(time=at(-180.5), host_id=6)]
    metrics.append(metric(50, time=at(-180.5), host_id=6))
    return [
        {**row, "id": id}
        for row, id in zip(metrics, rng.sample(range(10**6), len(metrics)))
    ]


def _generate_issues(rng: random.Random) -> list[dict]:
    def random_issue(id: int) -> dict:
        return issue(
            id,
            rng.choice(ANCHOR_TIMES[2:]) + timedelta(seconds=rng.choice([0, 0, 0.5])),
            first_seen=rng.choice(ANCHOR_TIMES)
            + timedelta(seconds=rng.choice([0, 0, 0.000001])),
            issue_type=rng.choice(ISSUE_TYPES),
            component=rng.choice([*COMPONENTS[:13], None]),
            severity=rng.choice(SEVERITIES),
            occurrence_count=rng.choice([None, 0, 3, 2**33]),
            resolved=rng.choice([False, False, True, True, True, None]),
            resolved_at=rng.choice([None, *ANCHOR_TIMES]),
            resolved_by=rng.choice([None, "", "on-call ", "é" * 50, "é" * 51]),
            notes=rng.choice([None, "", "Two\nlines "]),
        )

    return [random_issue(id) for id in rng.sample(range(-5, 115), 120)]


def _generate_findings(rng: random.Random) -> list[dict]:
    return [
        finding(
            id,
            at(minutes=30 * rng.randrange(-6, 6)),
            issue_type=rng.choice(ISSUE_TYPES),
            component=rng.choice(COMPONENTS),
            severity=rng.choice(SEVERITIES),
            occurrence_count=rng.randrange(5),
        )
        for id in range(300)
    ]


def _generate_requests(rng: random.Random) -> list[dict]:
    return [
        request(
            id,
            rng.randrange(-5, 125),
            rng.choice([None, *(at(minutes=30 * step) for step in range(-5, 5))]),
            resolved_by=rng.choice([None, "on-call", "𝒳" * 50, "x" * 51]),
            notes=rng.choice([None, f"request {id}"]),
        )
        for id in range(300)
    ]


def _generate_lines(rng: random.Random) -> list[dict]:
    def random_text() -> str:
        level = rng.choice(LEVELS)
        component = rng.choice(COMPONENTS)
        well_formed = format_log_line(
            level, component, _generate_message(rng), at(rng.randrange(-200, 200))
        )
        return rng.choice(
            [well_formed] * 5
            + [rng.choice(MALFORMED_LINES), rng.choice(MALFORMED_LINES[3:5])]
        )

    file_names = ["app_1.log", "app_2.log", "App_3.log", "app_1.log.1"]
    poll_times = [at(-0.5), at(5), at(hours=1), at(days=1)]
    # Line numbers have gaps and span a power of two, which is a chunk boundary within a file.
    line_numbers = [
        line_no for line_no in range(2**14 - 50, 2**14 + 50) if line_no % 11
    ]
    files = [
        {"host_id": host, "file_name": name}
        for host in (1, 2, 3)
        for name in file_names
    ]
    lines = [
        line(random_text(), line_no, rng.choice(poll_times), **file)
        for file in files
        for line_no in line_numbers
    ]
    return lines + [
        line(malformed, 2**13 * index, host_id=4)
        for index, malformed in enumerate(MALFORMED_LINES[::-1] * 2, 1)
    ]


def _generate_samples(rng: random.Random) -> list[dict]:
    edge_values = {
        "cpu_idle": [None, "100.10", "-899.99", "-900.00"],
        "memory_total_mb": [None, 0, -3, 2**31 - 1],
        "memory_used_mb": [None, 29, 30, -2, 2**31 - 1],
        "disk_total": [
            None,
            "",
            "-",
            "1.9T",
            " 500 ",
            "500GG",
            "2147483647G",
            "2147483648G",
            "٥G",
            "5G\n",
        ],
        "disk_used": [None, "G", "\t5G", "0" * 45 + "7G"],
        "disk_percent": [
            None,
            "999%",
            "1000%",
            " 7 ",
            "7 %",
            "9" * 60,
            "0" * 45 + "7%",
        ],
        "active_processes": [None, -1],
        "load_averages": [None, "", "  ", "99.99,", "100", "7", "0,52, 0,40"]
        + ["1.234", "1.", ".5", "1.5,,", " 1.5 x", ","],
    }
    single_field_cases = [
        sample(**{name: value})
        for name, values in edge_values.items()
        for value in values
    ]
    field_pairs = (rng.sample(list(edge_values), 2) for _ in range(150))
    two_field_cases = [
        sample(**{name: rng.choice(edge_values[name]) for name in pair})
        for pair in field_pairs
    ]
    valid_samples = [sample(cpu_idle=rng.randrange(10_000) / 100) for _ in range(40)]
    keys = (
        {"host_id": rng.randrange(3), "metric_timestamp": rng.choice(ANCHOR_TIMES)}
        for _ in range(1000)
    )
    return [
        row | key
        for row, key in zip(single_field_cases + two_field_cases + valid_samples, keys)
    ]


def _add_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    with_duplicates = rows + rng.sample(rows, len(rows) // 10)
    rng.shuffle(with_duplicates)
    return with_duplicates
