from fleetpulse.operators import detection
from fleetpulse.settings import DetectionRules
from fleetpulse.tables import LOG_ENTRIES
from tests.builders import entry, frame
from tests.comparison import assert_same_rows, collect_records, rows


def evaluate_rule(spark, rule, *groups, field="severity", **kwargs):
    """Run the rule on each group of entries and return its finding's `field`, or None if it has no finding."""
    entries = [
        {**row, "host_id": host} for host, group in enumerate(groups) for row in group
    ]
    findings = collect_records(
        rule(frame(spark, LOG_ENTRIES, entries), ["host_id"], **kwargs)
    )
    by_host = {finding["host_id"]: finding[field] for finding in findings}
    assert len(by_host) == len(findings)
    return [by_host.get(host) for host in range(len(groups))]


def entries_with_errors(error_count, total):
    return [entry("ERROR")] * error_count + [entry("error")] * (total - error_count)


def test_error_rate_thresholds_are_exclusive_with_no_minimum_count(spark):
    groups = [entries_with_errors(1, total) for total in (10, 9, 5, 4, 1)]
    assert evaluate_rule(spark, detection.detect_error_rate, *groups) == [
        None,
        "MEDIUM",
        "MEDIUM",
        "HIGH",
        "HIGH",
    ]


def test_error_rate_in_description_rounds_half_even(spark):
    assert evaluate_rule(
        spark,
        detection.detect_error_rate,
        entries_with_errors(5, 16),
        entries_with_errors(23, 80),
        field="description",
    ) == [
        "API has 31.2% error rate (5/16 entries)",
        "API has 28.8% error rate (23/80 entries)",
    ]


def test_db_timeout_severity_is_high_at_one_and_critical_at_six(spark):
    timeout = entry("ERROR", "Database", "Statement hit TIMEOUT")
    non_matching = [
        entry("ERROR", "Database", "timed out"),
        entry("WARN", "Database", "timeout"),
        entry("ERROR", "API", "timeout"),
    ]
    groups = [non_matching, [timeout], [timeout] * 5, [timeout] * 6]
    assert evaluate_rule(spark, detection.detect_db_timeouts, *groups) == [
        None,
        "HIGH",
        "HIGH",
        "CRITICAL",
    ]


def test_slow_responses_from_any_component_are_attributed_to_api(spark):
    groups = [
        [entry(response_time=3000)],
        [entry(component="Queue", response_time=ms) for ms in (3002, 3003, 5)],
    ]
    assert evaluate_rule(
        spark, detection.detect_slow_responses, *groups, field="component"
    ) == [None, "API"]
    assert evaluate_rule(
        spark, detection.detect_issues, *groups, field="description"
    ) == [
        None,
        "Slow responses detected: 2 requests averaging 3002ms",
    ]


def test_slow_responses_from_other_components_do_not_affect_api_error_rate(spark):
    entries_df = frame(
        spark,
        LOG_ENTRIES,
        [entry("ERROR"), *[entry(component="Queue", response_time=4000)] * 20],
    )
    assert sorted(
        rows(
            detection.detect_issues(entries_df).select(
                "issue_type", "severity", "occurrence_count"
            )
        )
    ) == [
        ("High Error Rate", "HIGH", 1),
        ("Slow Response Time", "MEDIUM", 20),
    ]


def test_detects_auth_failures_above_threshold(spark):
    failure = entry("ERROR", "Auth", "Invalid code, sign-in FAILED")
    groups = [[failure] * 5, [failure] * 6, [{**failure, "log_level": "WARN"}] * 6]
    assert evaluate_rule(spark, detection.detect_auth_failures, *groups) == [
        None,
        "HIGH",
        None,
    ]
    stricter_rules = DetectionRules(auth_failures=4)
    assert evaluate_rule(
        spark, detection.detect_auth_failures, *groups, rules=stricter_rules
    ) == ["HIGH", "HIGH", None]


def test_findings_from_merged_partial_counts_match_full_aggregation(spark):
    batches = (
        entries_with_errors(1, 1),
        entries_with_errors(1, 15),
        [entry(response_time=4000)],
    )
    batch_dfs = [frame(spark, LOG_ENTRIES, batch) for batch in batches]
    first_df, second_df, third_df = (
        detection.aggregate_rule_counts(batch_df, []) for batch_df in batch_dfs
    )
    findings_df = detection.derive_findings(
        detection.merge_rule_counts(first_df.union(second_df).union(third_df), []), []
    )
    assert_same_rows(
        rows(findings_df),
        rows(
            detection.detect_issues(
                batch_dfs[0].union(batch_dfs[1]).union(batch_dfs[2])
            )
        ),
    )
