"""The four detection rules that derive findings from log entries.

Rules are evaluated per *scope*, a set of grouping columns such as a poll, a day, or a host and hour. Evaluation has two
steps. `aggregate_rule_counts` reduces entries to additive counts, which can be stored and updated incrementally;
`derive_findings` builds findings from the final counts. Together they require one scan and one shuffle.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    format_string,
    lit,
    struct,
    when,
)

from fleetpulse.functions.exact import Ratio
from fleetpulse.functions.messages import is_auth_failure, is_database_timeout, is_error
from fleetpulse.settings import DetectionRules

RULE_COUNT_COLUMNS = (
    "entries",
    "errors",
    "timeouts",
    "auth_failures",
    "slow_responses",
    "slow_ms",
)

# Slow responses are attributed to the API, where they affect users, regardless of which component logged them.
_SLOW_COMPONENT = "API"

# Description template for each rule's issue type.
_DESCRIPTION_TEMPLATES = {
    "High Error Rate": "%s has %s%% error rate (%s/%s entries)",
    "Database Timeout": "Database timeouts detected: %s occurrences",
    "Slow Response Time": "Slow responses detected: %s requests averaging %sms",
    "Authentication Failures": "Multiple failed authentication attempts: %s occurrences",
}


def is_slow(rules: DetectionRules = DetectionRules()) -> Column:
    return col("response_time") > rules.slow_ms


def aggregate_rule_counts(
    entries: DataFrame, scope: Sequence[str], rules: DetectionRules = DetectionRules()
) -> DataFrame:
    """Aggregate the counts that the rules need per scope and component. Supports batch and streaming DataFrames."""
    # Explode each slow entry into two rows: the original, and a slow response attributed to `_SLOW_COMPONENT`.
    slow_flags = when(is_slow(rules), array(lit(False), lit(True))).otherwise(
        array(lit(False))
    )
    is_slow_copy = col("_as_slow")
    indicators = entries.withColumn("_as_slow", explode(slow_flags)).select(
        *scope,
        when(is_slow_copy, _SLOW_COMPONENT)
        .otherwise(col("component"))
        .alias("component"),
        _indicator(~is_slow_copy).alias("entries"),
        _indicator(~is_slow_copy & is_error()).alias("errors"),
        _indicator(~is_slow_copy & is_database_timeout()).alias("timeouts"),
        _indicator(~is_slow_copy & is_auth_failure()).alias("auth_failures"),
        _indicator(is_slow_copy).alias("slow_responses"),
        when(is_slow_copy, col("response_time")).otherwise(0).alias("slow_ms"),
    )
    return merge_rule_counts(indicators, scope)


def merge_rule_counts(rule_counts: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Sum partial rule counts, such as those from several micro-batches."""
    return rule_counts.groupBy(*scope, "component").agg(
        *(F.sum(name).alias(name) for name in RULE_COUNT_COLUMNS)
    )


def derive_findings(
    rule_counts: DataFrame,
    scope: Sequence[str],
    rules: DetectionRules = DetectionRules(),
) -> DataFrame:
    """Return the findings of all four rules: scope columns, `issue_type`, `severity`, `description`, `component` and count."""
    return _apply_checks(
        rule_counts,
        scope,
        rules,
        _check_error_rate,
        _check_database_timeouts,
        _check_slow_responses,
        _check_auth_failures,
    )


def detect_issues(
    entries: DataFrame,
    scope: Sequence[str] = (),
    rules: DetectionRules = DetectionRules(),
) -> DataFrame:
    """Apply all four rules to log entries and return the findings as a single DataFrame."""
    return derive_findings(aggregate_rule_counts(entries, scope, rules), scope, rules)


def detect_error_rate(
    entries: DataFrame,
    scope: Sequence[str] = (),
    rules: DetectionRules = DetectionRules(),
) -> DataFrame:
    """Detect components whose error rate exceeds the threshold. There is no minimum number of entries."""
    count_aggs = F.count("*").alias("entries"), count_if(is_error()).alias("errors")
    return _apply_checks(
        entries.groupBy(*scope, "component").agg(*count_aggs),
        scope,
        rules,
        _check_error_rate,
    )


def detect_db_timeouts(
    entries: DataFrame,
    scope: Sequence[str] = (),
    rules: DetectionRules = DetectionRules(),
) -> DataFrame:
    """Detect database timeout errors. Any timeout is HIGH severity; more than `rules.timeouts_critical` is CRITICAL."""
    return _apply_checks(
        aggregate_rule_counts(entries.filter(is_database_timeout()), scope, rules),
        scope,
        rules,
        _check_database_timeouts,
    )


def detect_slow_responses(
    entries: DataFrame,
    scope: Sequence[str] = (),
    rules: DetectionRules = DetectionRules(),
) -> DataFrame:
    """Detect slow responses across all log levels and components, as one finding per scope with their mean latency."""
    return _apply_checks(
        aggregate_rule_counts(entries.filter(is_slow(rules)), scope, rules),
        scope,
        rules,
        _check_slow_responses,
    )


def detect_auth_failures(
    entries: DataFrame,
    scope: Sequence[str] = (),
    rules: DetectionRules = DetectionRules(),
) -> DataFrame:
    """Detect repeated authentication errors. Failures logged only as warnings are not counted."""
    return _apply_checks(
        aggregate_rule_counts(entries.filter(is_auth_failure()), scope, rules),
        scope,
        rules,
        _check_auth_failures,
    )


def _check_error_rate(rules: DetectionRules) -> Column:
    errors = col("errors")
    entries = col("entries")
    severity = when(errors * 100 > entries * rules.error_percent_high, "HIGH").when(
        errors * 100 > entries * rules.error_percent_medium, "MEDIUM"
    )
    rate = Ratio(errors * 100, entries).rounded(1, half_even=True)
    return _build_finding(
        "High Error Rate", severity, errors, col("component"), rate, errors, entries
    )


def _check_database_timeouts(rules: DetectionRules) -> Column:
    count = col("timeouts")
    severity = when(count > rules.timeouts_critical, "CRITICAL").when(count > 0, "HIGH")
    return _build_finding("Database Timeout", severity, count, count)


def _check_slow_responses(rules: DetectionRules) -> Column:
    count = col("slow_responses")
    mean_ms = Ratio(col("slow_ms"), count).rounded(half_even=True)
    return _build_finding(
        "Slow Response Time", when(count > 0, "MEDIUM"), count, count, mean_ms
    )


def _check_auth_failures(rules: DetectionRules) -> Column:
    count = col("auth_failures")
    return _build_finding(
        "Authentication Failures",
        when(count > rules.auth_failures, "HIGH"),
        count,
        count,
    )


def _build_finding(
    issue_type: str, severity: Column, count: Column, *format_args: Column
) -> Column:
    """Build a finding struct, or return null when `severity` is null."""
    description = format_string(
        _DESCRIPTION_TEMPLATES[issue_type], *(arg.cast("string") for arg in format_args)
    )
    finding = struct(
        lit(issue_type).alias("issue_type"),
        severity.alias("severity"),
        description.alias("description"),
        "component",
        count.alias("occurrence_count"),
    )
    return when(severity.isNotNull(), finding)


def _apply_checks(
    rule_counts: DataFrame,
    scope: Sequence[str],
    rules: DetectionRules,
    *checks: Callable[[DetectionRules], Column]
) -> DataFrame:
    candidates = rule_counts.select(
        *scope, explode(array(*(check(rules) for check in checks))).alias("finding")
    )
    return candidates.filter(col("finding").isNotNull()).select(*scope, "finding.*")


def _indicator(condition: Column) -> Column:
    return when(condition, 1).otherwise(0)
