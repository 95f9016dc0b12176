"""Jobs that publish the daily summaries, the standard analyses and the health report."""

import uuid
from datetime import date, datetime
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from fleetpulse.functions.clock import to_utc, timestamp_literal
from fleetpulse.jobs.upkeep import get_first_unexpired_date
from fleetpulse.operators import analyses
from fleetpulse.operators.health import summarize_daily_health
from fleetpulse.operators.report import health_report, render_report_text
from fleetpulse.settings import DetectionRules
from fleetpulse.sources.dataset import TableSource
from fleetpulse.sources.manifest import Load
from fleetpulse.sources.store import Store, Transaction
from fleetpulse.tables import HEALTH_REPORTS, ISSUES, LOG_ENTRIES, SYSTEM_METRICS, Table

_DAILY_REPORTS = "daily_reports"


class PublishedReport(NamedTuple):
    lines: DataFrame
    folder: str


def upsert_daily_reports(
    txn: Transaction,
    entries: DataFrame,
    metrics: DataFrame,
    as_of: datetime,
    rules: DetectionRules = DetectionRules(),
) -> None:
    """Upsert a report for each day that has log entries or metric samples. Reports for other days are unchanged."""
    new_reports = txn.cached(
        summarize_daily_health(entries, metrics, rules).withColumn(
            "generated_at", timestamp_literal(as_of)
        )
    )
    unchanged_reports = txn.read(HEALTH_REPORTS).join(
        new_reports, "report_date", "left_anti"
    )
    txn.replace(HEALTH_REPORTS, unchanged_reports.unionByName(new_reports))


def refresh_daily_reports(
    store: Store,
    as_of: datetime,
    since: date | None = None,
    rules: DetectionRules = DetectionRules(),
) -> None:
    """Upsert reports for the days with new rows since the last refresh, or for all days from `since` onward.

    Only those partitions are read. A day whose entries have expired keeps its existing report.
    """
    snapshot = store.snapshot()
    last_processed_version = 0 if since else snapshot.last_load(_DAILY_REPORTS) or 0
    updated_days = {
        day
        for table in (LOG_ENTRIES, SYSTEM_METRICS)
        for day in snapshot.partitions(table, after=last_processed_version)
    }
    first_day = max(since or date.min, get_first_unexpired_date(snapshot)).isoformat()
    if days := {day for day in updated_days if day >= first_day}:
        inputs = snapshot.read(LOG_ENTRIES, days), snapshot.read(SYSTEM_METRICS, days)
        load = None if since else Load(_DAILY_REPORTS, snapshot.version)
        store.commit(lambda txn: upsert_daily_reports(txn, *inputs, as_of, rules), load)


def publish_analyses(source: TableSource, as_of: datetime, output: Store) -> DataFrame:
    """Write the eight standard analyses to `output`, atomically replacing the previous results.

    Returns a summary with each written table's row count and the maximum of its headline metric.
    """
    entries, metrics, issues = (
        source.read(table) for table in (LOG_ENTRIES, SYSTEM_METRICS, ISSUES)
    )
    analysis_results = [
        ("error_summary", "error_count", analyses.error_summary(entries, as_of)),
        (
            "component_latency",
            "p95_response_ms",
            analyses.component_latency(entries, as_of),
        ),
        (
            "hourly_error_rate",
            "error_rate_percent",
            analyses.hourly_error_rate(entries, as_of),
        ),
        ("problem_users", "errors", analyses.problem_users(entries, as_of)),
        ("hourly_resources", "avg_cpu", analyses.hourly_resources(metrics, as_of)),
        ("active_issues", "occurrence_count", analyses.active_issues(issues, as_of)),
        (
            "component_problems",
            "occurrence_count",
            analyses.component_problems(entries, as_of),
        ),
        (
            "health_score",
            "health_score",
            analyses.health_score(entries, metrics, as_of),
        ),
    ]

    def write_results(txn: Transaction) -> None:
        for name, _, result in analysis_results:
            txn.replace(Table.like(name, result), result)

    output.commit(write_results)
    snapshot = output.snapshot()
    summaries = (
        snapshot.read(Table.like(name, result)).agg(
            lit(analysis_no).alias("analysis_no"),
            lit(name).alias("analysis"),
            count("*").alias("row_count"),
            F.max(headline_col).cast("double").alias("headline"),
        )
        for analysis_no, (name, headline_col, result) in enumerate(analysis_results, 1)
    )
    return reduce(DataFrame.unionByName, summaries)


def publish_health_report(
    source: TableSource, as_of: datetime, output: str, generated_at: datetime
) -> PublishedReport:
    """Write the health report as text to a new folder under `output`.

    The folder name includes the report date and generation time. Read its files in name order to get the full report.
    """
    tables = (source.read(table) for table in (LOG_ENTRIES, SYSTEM_METRICS, ISSUES))
    lines = health_report(*tables, as_of)
    folder_name = f"health-report-{to_utc(as_of):%Y%m%d}-{to_utc(generated_at):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    render_report_text(lines, as_of, generated_at).write.text(f"{output}/{folder_name}")
    return PublishedReport(lines, f"{output}/{folder_name}")
