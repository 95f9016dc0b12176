"""Verify whether resolved issues were actually fixed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, create_map, explode, lit, when

from fleetpulse.functions.clock import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    period_index,
    add_seconds,
)
from fleetpulse.functions.messages import is_auth_failure, is_database_timeout, is_error
from fleetpulse.operators.detection import is_slow
from fleetpulse.operators.ledger import ISSUE_KEY
from fleetpulse.operators.resources import ISSUE_TYPES
from fleetpulse.plans.running import Series, with_prior_sum
from fleetpulse.session import materialize
from fleetpulse.settings import DetectionRules, Thresholds

_SLOW_RESPONSE_ISSUE = "Slow Response Time"
# Maps each issue type to the counter of rows its rule evaluates. Rule hits use a counter named after the issue type.
_OBSERVATION_COUNTERS = {
    **dict.fromkeys(
        ("High Error Rate", "Database Timeout", "Authentication Failures"), "entries"
    ),
    _SLOW_RESPONSE_ISSUE: "all entries",
    **dict.fromkeys(ISSUE_TYPES.values(), "samples"),
}
_COUNTER_KEY = ["counter", "subject", "time"]


def verify_fixes(
    issues: DataFrame,
    entries: DataFrame,
    metrics: DataFrame,
    rules: DetectionRules = DetectionRules(),
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Count evaluated rows and rule hits in the 24 hours before and after each issue was resolved, and add a `verdict`.

    The verdict is `unknown` if no rows were observed afterwards, `persists` if the rule still fires, else `cleared`.
    To avoid joining issues to raw rows, counts are computed as differences of running totals at three timestamps.
    """
    issue_type = col("issue_type")
    observation_counter = create_map(
        *(lit(text) for pair in _OBSERVATION_COUNTERS.items() for text in pair)
    )[issue_type]
    resolved_issues = issues.filter(
        col("resolved") & observation_counter.isNotNull()
    ).select("id", *ISSUE_KEY, "resolved_at")
    lookups = (
        resolved_issues.dropna()
        .withColumn(
            "subject",
            when(issue_type == _SLOW_RESPONSE_ISSUE, "").otherwise(col("component")),
        )
        .withColumn("counter", explode(array(observation_counter, issue_type)))
        .withColumn("day", explode(lit([-1, 0, 1])))
        .withColumn("time", add_seconds("resolved_at", col("day") * SECONDS_PER_DAY))
    )
    lookup_keys = lookups.select(*_COUNTER_KEY).distinct()
    timeline = materialize(
        _compute_counter_increments(entries, metrics, rules, thresholds).unionByName(
            lookup_keys, allowMissingColumns=True
        )
    )
    is_lookup = col("count").isNull()
    series = Series(
        ["counter", "subject"],
        ["time", is_lookup],
        period_index("time", SECONDS_PER_HOUR),
    )
    running_totals = with_prior_sum(timeline, "total", col("count"), series).filter(
        is_lookup
    )

    def counter_delta(counter: Column, day_offset: int) -> Column:
        sign = when(col("day") == day_offset, 1).when(col("day") == day_offset - 1, -1)
        return F.sum(when(col("counter") == counter, sign * col("total")))

    rows_after = col("rows_after")
    hits_after = col("hits_after")
    error_percent_threshold = min(rules.error_percent_medium, rules.error_percent_high)
    rule_fires = (
        when(
            issue_type == "High Error Rate",
            hits_after * 100 > rows_after * error_percent_threshold,
        )
        .when(issue_type == "Authentication Failures", hits_after > rules.auth_failures)
        .otherwise(hits_after > 0)
    )
    return (
        lookups.join(running_totals, _COUNTER_KEY)
        .groupBy(*resolved_issues.columns)
        .agg(
            counter_delta(observation_counter, 0).alias("rows_before"),
            counter_delta(issue_type, 0).alias("hits_before"),
            counter_delta(observation_counter, 1).alias("rows_after"),
            counter_delta(issue_type, 1).alias("hits_after"),
        )
        .withColumn(
            "verdict",
            when(rows_after == 0, "unknown")
            .when(rule_fires, "persists")
            .otherwise("cleared"),
        )
    )


def _compute_counter_increments(
    entries: DataFrame,
    metrics: DataFrame,
    rules: DetectionRules,
    thresholds: Thresholds,
) -> DataFrame:
    """Return the increment for each `counter`, `subject` and `time`."""

    def explode_counters(conditions: dict[str, Column]) -> Column:
        return explode(
            array(*(when(condition, name) for name, condition in conditions.items()))
        ).alias("counter")

    entry_conditions = {
        **dict.fromkeys(("entries", "all entries"), lit(True)),
        "High Error Rate": is_error(),
        "Database Timeout": is_database_timeout(),
        "Authentication Failures": is_auth_failure(),
        _SLOW_RESPONSE_ISSUE: is_slow(rules),
    }
    breach_conditions = {
        name: col(f"{resource}_usage") > thresholds.levels(resource).warning
        for resource, name in ISSUE_TYPES.items()
    }
    entry_subject = when(
        col("counter").isin("all entries", _SLOW_RESPONSE_ISSUE), ""
    ).otherwise(col("component"))
    entry_events = entries.select("*", explode_counters(entry_conditions)).select(
        "counter", entry_subject, "log_timestamp"
    )
    host_subject = concat(lit("host-"), col("host_id").cast("string"))
    metric_events = metrics.select(
        explode_counters({"samples": lit(True), **breach_conditions}),
        host_subject,
        "metric_timestamp",
    )
    return (
        entry_events.union(metric_events)
        .toDF(*_COUNTER_KEY)
        .dropna(subset="counter")
        .groupBy(*_COUNTER_KEY)
        .count()
    )
