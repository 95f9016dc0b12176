from datetime import date, timedelta
from decimal import Decimal

import pytest

from fleetpulse.jobs.reports import (
    publish_analyses,
    publish_health_report,
    refresh_daily_reports,
)
from fleetpulse.jobs.upkeep import expire_entries
from fleetpulse.operators import analyses, report
from fleetpulse.tables import HEALTH_REPORTS, ISSUES, LOG_ENTRIES, SYSTEM_METRICS
from tests.builders import at, entry, frame, metric
from tests.comparison import column, rows


def test_lookback_window_has_exclusive_start_and_no_upper_bound(spark):
    entries_df = frame(
        spark,
        LOG_ENTRIES,
        [entry(time=time) for time in (at(days=-1), at(0.000001, days=-1), at(days=9))],
    )
    assert column(report.log_statistics(entries_df, at()), "total_logs") == [2]
    assert column(
        report.log_statistics(entries_df, at().replace(tzinfo=None), timedelta(days=2)),
        "total_logs",
    ) == [3]


def test_p95_latency_is_interpolated(spark):
    entries_df = frame(
        spark,
        LOG_ENTRIES,
        [entry(response_time=latency) for latency in (100, 200, 300, 400, None)],
    )
    assert rows(analyses.component_latency(entries_df, at())) == [
        ("API", 4, 250.0, 400, 385.0)
    ]


@pytest.mark.parametrize(
    ("samples", "errors", "others", "capped", "reported"),
    [
        ([metric(40, 60, 30)], 1, 9, 55, 45),
        ([metric(35, 40, 0)], 0, 0, 81.25, 62),
        ([metric(100, 100, 100)], 0, 1, 30, 0),
        ([metric(100, 100, 100)], 1, 0, 0, 0),
        ([], 0, 5, 0, 0),
    ],
)
def test_health_scores(spark, samples, errors, others, capped, reported):
    entries_df = frame(
        spark, LOG_ENTRIES, [entry("ERROR")] * errors + [entry()] * others
    )
    metrics_df = frame(spark, SYSTEM_METRICS, samples)
    assert column(
        analyses.health_score(entries_df, metrics_df, at()), "health_score"
    ) == [capped]
    assert column(
        report.report_health_score(entries_df, metrics_df, at()), "health_score"
    ) == [reported]


def test_averages_round_half_away_from_zero(spark):
    metrics_df = frame(
        spark, SYSTEM_METRICS, [metric("0.20", "-0.20"), metric("0.30", "-0.30")]
    )
    summary_df = report.resource_summary(metrics_df, at()).select(
        "avg_cpu", "avg_memory"
    )
    assert rows(summary_df) == [(Decimal("0.3"), Decimal("-0.3"))]


def test_top_errors_are_counted_before_message_truncation(spark):
    entries_df = frame(
        spark,
        LOG_ENTRIES,
        [entry("ERROR", message="x" * 60 + suffix) for suffix in "aab"],
    )
    assert rows(report.top_errors(entries_df, at())) == [
        ("API", "x" * 60, 2),
        ("API", "x" * 60, 1),
    ]
