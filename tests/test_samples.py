from decimal import Decimal

from fleetpulse.operators.resources import (
    detect_resource_issues,
    sustained_breaches,
    threshold_alerts,
)
from fleetpulse.operators.samples import classify_samples, derive_metrics
from fleetpulse.settings import Thresholds
from fleetpulse.tables import HOST_SAMPLES, SYSTEM_METRICS
from tests.builders import at, frame, metric, sample
from tests.comparison import column, rows


def test_derives_metrics_from_raw_samples_and_truncates_memory_usage(spark):
    actual = rows(derive_metrics(frame(spark, HOST_SAMPLES, [sample(), sample()])))
    assert (
        actual
        == [(1, at(), Decimal("12.50"), 66, 3, 2, 42, 500, 210, 120, Decimal("0.52"))]
        * 2
    )


def test_invalid_samples_are_rejected_with_first_matching_reason(spark):
    cases = [
        (sample(load_averages=None), None),
        (sample(load_averages="  ", disk_total=" 500 ", cpu_idle="100.10"), None),
        (sample(cpu_idle=None, disk_total="-"), "missing_value"),
        (sample(disk_total="1.9T", memory_total_mb=0), "bad_format"),
        (sample(load_averages="0,52, 0,40, 0,31"), "bad_format"),
        (sample(memory_total_mb=0, load_averages="100.00"), "zero_memory"),
        (sample(load_averages="100.00"), "out_of_range"),
        (sample(memory_used_mb=30), "out_of_range"),
        (sample(disk_used="2147483648G"), "out_of_range"),
    ]
    classified_df = classify_samples(
        frame(spark, HOST_SAMPLES, [raw_sample for raw_sample, _ in cases])
    )
    assert column(classified_df, "reject_reason") == [reason for _, reason in cases]


def test_reading_equal_to_threshold_does_not_breach_it(spark):
    metrics_df = frame(
        spark, SYSTEM_METRICS, [metric(70, 75, 80), metric("70.01", 90, "95.01")]
    )
    alerts_df = threshold_alerts(metrics_df).select(
        "resource", "alert_level", "threshold"
    )
    assert rows(alerts_df) == [
        ("cpu", "WARNING", 70),
        ("memory", "WARNING", 75),
        ("disk", "CRITICAL", 95),
    ]


def test_thresholds_are_configurable(spark):
    metrics_df = frame(spark, SYSTEM_METRICS, [metric(cpu=20), metric(cpu=31)])
    findings_df = detect_resource_issues(
        metrics_df, Thresholds(cpu_warning=15, cpu_critical=30)
    )
    description = "host-1 had cpu usage above 15% in 2 samples, peaking at 31.00%"
    assert rows(findings_df) == [
        (1, at(), "High CPU", "CRITICAL", description, "host-1", 2, 31)
    ]


def test_sustained_breach_spans_hours_and_ends_at_normal_reading_or_gap(spark):
    high_readings = [
        metric(80, time=at(minutes=minute))
        for minute in (*range(-130, 5), *range(8, 12))
    ]
    normal_reading = metric(70, time=at(-0.5))
    breaches_df = sustained_breaches(
        frame(spark, SYSTEM_METRICS, [*high_readings, *high_readings, normal_reading])
    ).orderBy("started_at")
    assert rows(breaches_df.select("started_at", "ended_at", "readings")) == [
        (at(minutes=-130), at(minutes=-1), 130),
        (at(), at(minutes=4), 5),
    ]
