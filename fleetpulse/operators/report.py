"""Build the system health report and its sections."""

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    desc,
    inline,
    lit,
    struct,
    substring,
)

from fleetpulse.functions.clock import to_utc, recent, format_time_of_day
from fleetpulse.functions.exact import exact_decimal_mean, exact_integer_mean, percent
from fleetpulse.functions.messages import is_error, has_response_time, is_warning
from fleetpulse.functions.scores import report_score
from fleetpulse.operators.analyses import (
    LAST_DAY,
    LAST_HOUR,
    compute_recent_totals,
    severity_rank,
)
from fleetpulse.operators.ledger import filter_open_issues
from fleetpulse.operators.resources import ISSUE_TYPES
from fleetpulse.plans.positions import with_row_numbers

# Section titles in report order, mapped to the legend printed under each title.
SECTIONS = {
    "SYSTEM METRICS": "last 24 hours, in percent: CPU mean | peak | memory mean | peak | disk mean | peak",
    "LOG STATISTICS": "last 24 hours: entries | errors | percent | warnings | percent",
    "ACTIVE ISSUES": "id | issue | component | count | last seen",
    "TOP 5 ERRORS": "last 24 hours: component | message | count",
    "PERFORMANCE SUMMARY": "last 24 hours: component | requests | mean ms | worst ms",
    "OVERALL HEALTH SCORE": "last hour, out of 100",
}
NO_ISSUES_MESSAGE = "No active issues"

_TOP_ERRORS_LIMIT = 5
_MESSAGE_WIDTH = 60


def resource_summary(
    metrics: DataFrame, as_of: datetime, lookback: timedelta = LAST_DAY
) -> DataFrame:
    """Return one row with each resource's mean and peak usage to one decimal place, or nulls without samples."""
    aggregates = {}
    for resource in ISSUE_TYPES:
        aggregates[f"avg_{resource}"] = exact_decimal_mean(f"{resource}_usage").rounded(
            1
        )
        aggregates[f"max_{resource}"] = F.round(F.max(f"{resource}_usage"), 1)
    samples = recent(metrics, "metric_timestamp", as_of, lookback)
    return samples.agg(
        *(expr.cast("decimal(5,1)").alias(name) for name, expr in aggregates.items())
    )


def log_statistics(
    entries: DataFrame, as_of: datetime, lookback: timedelta = LAST_DAY
) -> DataFrame:
    """Return one row of total, error and warning counts with percentages. If empty, only the total is non-null."""
    total = count("*")
    errors = F.sum(is_error().cast("int"))
    warnings = F.sum(is_warning().cast("int"))
    return recent(entries, "log_timestamp", as_of, lookback).agg(
        total.alias("total_logs"),
        errors.alias("errors"),
        percent(errors, total, 1).alias("error_percent"),
        warnings.alias("warnings"),
        percent(warnings, total, 1).alias("warning_percent"),
    )


def open_issue_count(issues: DataFrame) -> DataFrame:
    """Return one row with the open issue count, which determines whether the report shows `NO_ISSUES_MESSAGE`."""
    return filter_open_issues(issues).agg(count("*").alias("issue_count"))


def open_issue_digest(issues: DataFrame) -> DataFrame:
    """Return a summary row for each open issue, most severe first."""
    return (
        filter_open_issues(issues)
        .orderBy(severity_rank(), "id")
        .select(*_issue_digest_columns())
    )


def top_errors(
    entries: DataFrame, as_of: datetime, lookback: timedelta = LAST_DAY
) -> DataFrame:
    """Return the five most frequent errors. Messages are grouped on their full text, then truncated for display."""
    return _get_top_errors(entries, as_of, lookback).select(*_error_columns())


def performance_summary(
    entries: DataFrame, as_of: datetime, lookback: timedelta = LAST_DAY
) -> DataFrame:
    """Return request count and mean and max response time per component in whole milliseconds, slowest first."""
    return _summarize_performance(entries, as_of, lookback).orderBy(
        desc("avg_ms"), "component"
    )


def report_health_score(
    entries: DataFrame,
    metrics: DataFrame,
    as_of: datetime,
    lookback: timedelta = LAST_HOUR,
) -> DataFrame:
    """Return one row with the report's health score, rounded half-even to an integer."""
    score = report_score().rounded(half_even=True).cast("int")
    return compute_recent_totals(entries, metrics, as_of, lookback).select(
        score.alias("health_score")
    )


def health_report(
    entries: DataFrame, metrics: DataFrame, issues: DataFrame, as_of: datetime
) -> DataFrame:
    """Build all six sections for the same `as_of`, one row per line: `section_no`, `section`, `line_no` and `text`."""
    no_issues_line = (
        open_issue_count(issues)
        .filter(col("issue_count") == 0)
        .select(lit(NO_ISSUES_MESSAGE).alias("text"))
    )
    sections = [
        _format_section_lines(1, resource_summary(metrics, as_of)),
        _format_section_lines(2, log_statistics(entries, as_of)),
        _format_section_lines(3, no_issues_line),
        _format_section_lines(
            3,
            filter_open_issues(issues),
            _issue_digest_columns(),
            ranks=[severity_rank(), col("id")],
        ),
        _format_section_lines(
            4,
            _get_top_errors(entries, as_of, LAST_DAY),
            _error_columns(),
            [-col("count")],
            ["component", "message"],
        ),
        _format_section_lines(
            5,
            _summarize_performance(entries, as_of, LAST_DAY),
            ranks=[-col("avg_ms")],
            names=["component"],
        ),
        _format_section_lines(6, report_health_score(entries, metrics, as_of)),
    ]
    lines = with_row_numbers(
        reduce(DataFrame.unionByName, sections), "section_no", "ranks", "names"
    )
    section_offsets = broadcast(
        lines.groupBy("section_no").agg(F.min("position").alias("start"))
    )
    line_no = col("position") - col("start") + 1
    return lines.join(section_offsets, "section_no").select(
        "section_no", "section", line_no.alias("line_no"), "text"
    )


def render_report_text(
    report: DataFrame, as_of: datetime, generated_at: datetime
) -> DataFrame:
    """Render the report as ordered text in a single `value` column, with a header, section titles and a footer."""
    template_lines = [
        (0, f"SYSTEM HEALTH REPORT - {to_utc(as_of):%Y-%m-%d}"),
        *(
            (section_no, f"\n{title}\n({legend})")
            for section_no, (title, legend) in enumerate(SECTIONS.items(), 1)
        ),
        (
            len(SECTIONS) + 1,
            f"\nReport generated at {to_utc(generated_at):%Y-%m-%d %H:%M:%S} UTC",
        ),
    ]
    template_rows = inline(
        array(
            *(
                struct(lit(section_no), lit(0), lit(text))
                for section_no, text in template_lines
            )
        )
    )
    body = report.select(
        "section_no", "line_no", concat(lit("  "), "text").alias("value")
    )
    return (
        body.union(report.sparkSession.range(1).select(template_rows))
        .orderBy("section_no", "line_no")
        .select("value")
    )


def _issue_digest_columns() -> list[Column]:
    return [
        col("id"),
        concat(lit("["), "severity", lit("] "), "issue_type").alias("issue"),
        col("component"),
        col("occurrence_count").alias("count"),
        format_time_of_day("last_seen").alias("last_seen"),
    ]


def _error_columns() -> list[Column]:
    return [
        col("component"),
        substring("message", 1, _MESSAGE_WIDTH).alias("error_message"),
        col("count"),
    ]


def _get_top_errors(
    entries: DataFrame, as_of: datetime, lookback: timedelta
) -> DataFrame:
    counts = (
        recent(entries, "log_timestamp", as_of, lookback)
        .filter(is_error())
        .groupBy("component", "message")
        .count()
    )
    return counts.orderBy(desc("count"), "component", "message").limit(
        _TOP_ERRORS_LIMIT
    )


def _summarize_performance(
    entries: DataFrame, as_of: datetime, lookback: timedelta
) -> DataFrame:
    return (
        recent(entries, "log_timestamp", as_of, lookback)
        .filter(has_response_time())
        .groupBy("component")
        .agg(
            count("*").alias("requests"),
            exact_integer_mean("response_time").rounded().cast("int").alias("avg_ms"),
            F.max("response_time").alias("max_ms"),
        )
    )


def _format_section_lines(
    section_no: int,
    rows: DataFrame,
    display_cols: Sequence[Column] = (),
    ranks: Sequence[Column] = (),
    names: Sequence[str] = (),
) -> DataFrame:
    """Format a section's rows as text lines.

    Every section sorts by numeric keys (`ranks`) and then string keys (`names`), so one sort orders the whole report.
    """
    cells = (
        coalesce(cell.cast("string"), lit(""))
        for cell in display_cols or map(col, rows.columns)
    )
    return rows.select(
        lit(section_no).alias("section_no"),
        lit(list(SECTIONS)[section_no - 1]).alias("section"),
        concat_ws(" | ", *cells).alias("text"),
        array(*ranks).cast("array<bigint>").alias("ranks"),
        array(*names).cast("array<string>").alias("names"),
    )
