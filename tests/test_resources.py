"""Tests for host readings and alert changes: shuffle volume, sample bursts, duplicates and nulls."""

import pytest

from fleetpulse.operators import resources
from fleetpulse.operators.resources import alert_changes, sustained_breaches
from fleetpulse.tables import SYSTEM_METRICS
from tests.builders import at, frame, metric
from tests.comparison import assert_same_rows, rows, shuffle_row_counts


def get_usage_changes(spark, samples):
    changes_df = alert_changes(frame(spark, SYSTEM_METRICS, samples))
    return rows(changes_df.withColumn("usage", changes_df["usage"].cast("double")))


def make_metrics_burst(host_id):
    return [metric(i % 96, time=at(), host_id=host_id) for i in range(4000)]


@pytest.mark.parametrize("operator", [alert_changes, sustained_breaches])
def test_samples_are_shuffled_once(spark, operator):
    samples = [
        metric(80, time=at(minutes=minute), host_id=host_id)
        for host_id in (1, 2)
        for minute in range(600)
    ]
    assert (
        len(samples)
        <= sum(shuffle_row_counts(operator(frame(spark, SYSTEM_METRICS, samples))))
        < 1.2 * len(samples)
    )


def test_burst_at_one_timestamp_is_pre_aggregated_before_shuffle(spark):
    assert (
        0
        < max(
            shuffle_row_counts(
                alert_changes(
                    frame(spark, SYSTEM_METRICS, make_metrics_burst(1)).coalesce(4)
                )
            )
        )
        <= 4
    )


def test_bursts_beyond_broadcast_limit_are_fully_aggregated(spark, monkeypatch):
    monkeypatch.setattr(resources, "_MAX_CROWDED_CHUNKS", 1)
    expected = [
        (host_id, "cpu", at(), "OK", "CRITICAL", 95.0) for host_id in (1, 2, None)
    ]
    assert_same_rows(
        get_usage_changes(
            spark,
            make_metrics_burst(1) + make_metrics_burst(2) + make_metrics_burst(None),
        ),
        expected,
    )


def test_duplicate_samples_and_samples_with_nulls_merge_into_one_reading(spark):
    samples = [
        *[metric(80, None, 10, time=at())] * 2,
        metric(10, 91, None, time=at()),
        metric(None, 91, 10, time=at(hours=5)),
        *(metric(cpu, time=None, host_id=2) for cpu in (71, 72)),
        metric(73, time=at(), host_id=2),
        *(metric(cpu, time=at(), host_id=None) for cpu in (10, 99)),
    ]
    expected = [
        (1, "cpu", at(), "OK", "WARNING", 80.0),
        (1, "memory", at(), "OK", "CRITICAL", 91.0),
        (1, "cpu", at(hours=5), "WARNING", "OK", None),
        (2, "cpu", None, "OK", "WARNING", 72.0),
        (None, "cpu", at(), "OK", "CRITICAL", 99.0),
    ]
    assert_same_rows(get_usage_changes(spark, samples), expected)
    assert get_usage_changes(spark, []) == []
