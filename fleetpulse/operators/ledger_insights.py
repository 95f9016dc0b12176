"""Issue ledger analytics: data quality checks, supporting log evidence, resolution times and backlog."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    sequence,
    stack,
    when,
)

from fleetpulse.functions.clock import (
    SECONDS_PER_DAY,
    MICROS_PER_SECOND,
    micros_between,
    period_index,
    add_seconds,
    utc_date,
)
from fleetpulse.functions.messages import is_error
from fleetpulse.operators.ledger import ISSUE_KEY, filter_open_issues, issue_precedence
from fleetpulse.plans.intervals import summarize_interval_values
from fleetpulse.plans.joins import join_aggregate
from fleetpulse.plans.percentiles import banded_histogram, percentile
from fleetpulse.tables import is_open


def ledger_audit(issues: DataFrame) -> DataFrame:
    """Return one row per issue and failed check. A `shadowed` issue is open but is not its key's merge target."""
    resolved = col("resolved")
    resolved_at = col("resolved_at")
    checks = {
        "unknown_state": resolved.isNull(),
        "missing_count": col("occurrence_count").isNull(),
        "closed_without_time": resolved & resolved_at.isNull(),
        "open_with_time": is_open() & resolved_at.isNotNull(),
        "time_order": least("last_seen", "resolved_at") < col("first_seen"),
    }
    problems = explode(
        array(*(when(is_violated, name) for name, is_violated in checks.items()))
    )
    violations = issues.select("id", problems.alias("problem"), *ISSUE_KEY).dropna(
        subset="problem"
    )
    duplicate_keys = (
        filter_open_issues(issues)
        .groupBy(*ISSUE_KEY)
        .agg(
            F.max(issue_precedence())["id"].alias("target"), count("*").alias("rivals")
        )
        .filter(col("rivals") > 1)
    )
    shadowed = join_aggregate(
        filter_open_issues(issues), duplicate_keys, ISSUE_KEY
    ).filter(col("id") != col("target"))
    return violations.unionByName(
        shadowed.select("id", lit("shadowed").alias("problem"), *ISSUE_KEY)
    )


def collect_issue_evidence(issues: DataFrame, entries: DataFrame) -> DataFrame:
    """Summarize the errors logged by each open issue's component between `first_seen` and `last_seen`.

    Returns the error count, the distinct host and user counts, and the most frequent message.
    """
    intervals = filter_open_issues(issues).withColumnsRenamed(
        {"first_seen": "first", "last_seen": "last"}
    )
    errors = entries.filter(is_error()).withColumnRenamed("log_timestamp", "time")

    def get_facet_stat(facet: str, stat: str) -> Column:
        return F.max(when(col("facet") == facet, col(stat)))

    evidence = (
        summarize_interval_values(
            intervals, errors, "component", ["host_id", "user_id", "message"]
        )
        .groupBy("id")
        .agg(
            get_facet_stat("message", "values").alias("errors"),
            get_facet_stat("host_id", "distinct").alias("hosts"),
            get_facet_stat("user_id", "distinct").alias("users"),
            get_facet_stat("message", "commonest").alias("top_message"),
        )
    )
    return (
        intervals.select("id", *ISSUE_KEY)
        .join(evidence, "id", "left")
        .fillna(0, ["errors", "hosts", "users"])
    )


def issue_resolution_stats(issues: DataFrame) -> DataFrame:
    """Return issue counts, mean and median resolution time, and recurrences within 24 hours per type and severity."""
    group_cols = ["issue_type", "severity"]
    durations = issues.withColumn(
        "micros", when(_is_fixed(), micros_between("first_seen", "resolved_at"))
    )
    counts = durations.groupBy(*group_cols).agg(
        count("*").alias("issue_count"),
        count_if(is_open()).alias("open_count"),
        count("micros").alias("fixed_count"),
        (avg("micros") / MICROS_PER_SECOND).alias("mean_seconds"),
    )
    medians = (
        banded_histogram(durations.filter(_is_fixed()), group_cols, "micros")
        .groupBy(*group_cols)
        .agg((percentile("micros", 50) / MICROS_PER_SECOND).alias("median_seconds"))
    )
    recurrences = (
        _find_recurring_issues(issues)
        .groupBy(*group_cols)
        .agg(count("*").alias("recurred_count"))
    )
    return (
        counts.join(medians, group_cols, "left")
        .join(recurrences, group_cols, "left")
        .fillna(0, "recurred_count")
    )


def _is_fixed() -> Column:
    return col("resolved") & (col("resolved_at") >= col("first_seen"))


def _find_recurring_issues(issues: DataFrame) -> DataFrame:
    """Return the fixed issues whose key was reopened within 24 hours of resolution.

    That window spans two dates, so it is enough to check the latest `first_seen` on the resolution date and the
    earliest on the next date.
    """
    opened_day = period_index("first_seen", SECONDS_PER_DAY)
    open_times = (
        issues.select(
            *ISSUE_KEY,
            "first_seen",
            explode(array(opened_day, opened_day - 1)).alias("fix_day")
        )
        .groupBy(*ISSUE_KEY, "fix_day")
        .agg(
            F.max(when(col("fix_day") == opened_day, col("first_seen"))).alias(
                "last_that_day"
            ),
            F.min(when(col("fix_day") < opened_day, col("first_seen"))).alias(
                "first_next_day"
            ),
        )
    )
    fixed_issues = issues.filter(_is_fixed()).withColumn(
        "fix_day", period_index("resolved_at", SECONDS_PER_DAY)
    )
    return join_aggregate(fixed_issues, open_times, [*ISSUE_KEY, "fix_day"]).filter(
        (col("last_that_day") > col("resolved_at"))
        | (col("first_next_day") <= add_seconds("resolved_at", SECONDS_PER_DAY))
    )


def open_issue_backlog(issues: DataFrame, end_date: date) -> DataFrame:
    """Return daily opened, closed and backlog counts per severity, from the earliest issue through `end_date`.

    Issues with a null `resolved` are ignored. Closed issues with a null `resolved_at` fall back to `last_seen`.
    """
    valid_issues = issues.dropna(subset="resolved")
    closed_at = when(
        col("resolved"), greatest(coalesce("resolved_at", "last_seen"), "first_seen")
    )
    status_events = stack(
        lit(2), utc_date("first_seen"), lit(True), utc_date(closed_at), lit(False)
    )
    daily_counts = (
        valid_issues.select("severity", status_events.alias("report_date", "opens"))
        .groupBy("severity", "report_date")
        .agg(count_if("opens").alias("opened"), count_if(~col("opens")).alias("closed"))
    )
    date_spine = (
        valid_issues.select("severity")
        .distinct()
        .withColumn(
            "first_day", valid_issues.agg(utc_date(F.min("first_seen"))).scalar()
        )
        .filter(col("first_day") <= lit(end_date))
        .select(
            "severity",
            explode(sequence("first_day", lit(end_date))).alias("report_date"),
        )
    )
    backlog = F.sum(col("opened") - col("closed")).over(
        Window.partitionBy("severity").orderBy("report_date")
    )
    return (
        date_spine.join(daily_counts, ["severity", "report_date"], "left")
        .fillna(0, ["opened", "closed"])
        .select("report_date", "severity", "opened", "closed", backlog.alias("backlog"))
    )
