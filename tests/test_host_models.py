"""Test the host models against single-machine reference implementations or held-out labels."""

import random
from bisect import bisect_right
from collections import defaultdict
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from fleetpulse.operators import host_models
from fleetpulse.operators.host_load import fit_latency_load_model
from fleetpulse.queries import models
from fleetpulse.sources.dataset import Dataset
from fleetpulse.tables import LOG_ENTRIES, SYSTEM_METRICS
from tests.builders import at, entry, frame, metric
from tests.comparison import assert_same_rows, column, collect_records, rows, run_sql


def group_by_host(samples):
    samples_by_host = defaultdict(list)
    for sample in sorted(
        samples, key=lambda sample: (sample["metric_timestamp"], sample["id"])
    ):
        samples_by_host[sample["host_id"]].append(sample)
    return samples_by_host.values()


def read_stored_samples(data_dir):
    return collect_records(run_sql(data_dir, "FROM system_metrics"))


def sample_key(sample):
    return sample["id"], sample["host_id"], sample["metric_timestamp"]


def reference_smoothing(samples):
    expected = []
    for series in group_by_host(samples):
        ema = None
        for sample in series:
            usage = np.array([sample["cpu_usage"], sample["memory_usage"]], dtype=float)
            ema = usage if ema is None else 0.1 * usage + 0.9 * ema
            expected.append((*sample_key(sample), *ema.tolist()))
    return expected


def test_usage_ema_matches_reference(spark, data_dir):
    assert_same_rows(
        rows(models.smoothed_usage(spark, data_dir)),
        reference_smoothing(read_stored_samples(data_dir)),
    )


def test_usage_ema_carries_state_across_blocks(spark):
    rng = random.Random(5)
    series_lengths = {1: 8189, 2: 17_000, 3: 1}
    samples = [
        metric(rng.randrange(10_000) / 100, -999.99, time=at(step // 2), host_id=host)
        for host, length in series_lengths.items()
        for step in range(length)
    ]
    ema_df = host_models.compute_usage_ema(frame(spark, SYSTEM_METRICS, samples))
    assert_same_rows(rows(ema_df), reference_smoothing(samples))


def test_anomaly_scores_are_squared_mahalanobis_distances(spark, data_dir):
    expected = []
    for series in group_by_host(read_stored_samples(data_dir)):
        points = np.array(
            [
                [row["cpu_usage"], row["memory_usage"], row["active_processes"]]
                for row in series
            ],
            float,
        )
        centered = points - points.mean(axis=0)
        inverse_cov = np.linalg.inv(centered.T @ centered / len(points) + np.eye(3))
        scores = ((centered @ inverse_cov) * centered).sum(axis=1).tolist()
        expected += [
            (*sample_key(sample), score, score > 16.27)
            for sample, score in zip(series, scores)
        ]
    assert_same_rows(rows(models.metric_anomaly_scores(spark, data_dir)), expected)


def test_disk_forecast_handles_growing_full_flat_shrinking_and_unknown_trends(spark):
    disk_usage_by_host = {
        1: (88, 89, 90),
        2: (96, 96, 96),
        3: (50.1, 60.7, 50.1),
        4: (60, 55, 50),
        5: (70,),
    }
    samples = [
        metric(disk=usage, time=at(days=day - 3), host_id=host)
        for host, history in disk_usage_by_host.items()
        for day, usage in enumerate(history)
    ]
    forecast_df = host_models.disk_full_forecast(
        frame(spark, SYSTEM_METRICS, samples), at()
    ).orderBy("host_id")
    expected = [(1.0, 4.0), (0.0, 0.0), (0.0, None), (-5.0, None), (None, None)]
    assert_same_rows(
        rows(forecast_df.select("growth_per_day", "days_to_critical")),
        expected,
        ordered=True,
    )


def test_latency_model_handles_constant_columns(spark):
    metrics_df = frame(
        spark,
        SYSTEM_METRICS,
        [metric("10.10", time=at()), metric("30.10", time=at(60))],
    )
    timings = {
        "a": ((0, 100), (60, 300)),
        "b": ((0, 7), (180, 7), (181, 99)),
        "c": ((0, 1), (59, 2)),
    }
    entries = [
        entry(component=name, time=at(s), response_time=ms)
        for name in timings
        for s, ms in timings[name]
    ]
    expected = [
        ("a", 2, -1.0, 10.0, 1.0),
        ("b", 2, 7.0, 0.0, None),
        ("c", 2, None, None, None),
    ]
    assert_same_rows(
        rows(fit_latency_load_model(frame(spark, LOG_ENTRIES, entries), metrics_df)),
        expected,
    )


@pytest.mark.parametrize("dataset", ["typical", "awkward"])
def test_load_clusters_beat_cpu_quartile_baseline_and_are_partition_invariant(
    spark, request, dataset
):
    metrics_df = Dataset(spark, request.getfixturevalue(dataset)).read(SYSTEM_METRICS)
    hourly_rows = sorted(
        rows(host_models.cluster_host_load(metrics_df)),
        key=lambda row: (row[2], *row[:2]),
    )
    points = np.array([row[2:5] for row in hourly_rows])
    assigned_centroids = np.array([row[6:] for row in hourly_rows])
    centroids = np.array(list({row[5:] for row in hourly_rows}))
    assert sorted(centroids[:, 0]) == [0, 1, 2, 3]
    squared_distances = ((points - assigned_centroids) ** 2).sum(axis=1)
    assert squared_distances == pytest.approx(
        ((points[:, None] - centroids[:, 1:]) ** 2).sum(axis=2).min(axis=1)
    )
    assert squared_distances.sum() <= sum(
        ((group - group.mean(axis=0)) ** 2).sum() for group in np.array_split(points, 4)
    )
    assert sorted(
        rows(host_models.cluster_host_load(metrics_df.repartition(7)))
    ) == sorted(hourly_rows)


@pytest.mark.parametrize(
    "disks", [(), (5,), (5, 5, 5, 5, 5, 9), (1,) * 20 + (2, 3, 4, 50)]
)
def test_cluster_count_equals_distinct_loads_capped_at_four(spark, disks):
    metrics_df = frame(
        spark,
        SYSTEM_METRICS,
        [metric("0.1", disk=disk, host_id=host) for host, disk in enumerate(disks)],
    )
    assert len(
        set(column(host_models.cluster_host_load(metrics_df), "profile"))
    ) == min(len(set(disks)), 4)


def label_breach_samples(data_dir):
    """Yield each non-critical sample, labeled with whether a critical sample followed within ten minutes."""
    for series in group_by_host(read_stored_samples(data_dir)):
        breach_times = [
            sample["metric_timestamp"] for sample in series if sample["cpu_usage"] > 90
        ]
        for sample in series:
            time = sample["metric_timestamp"]
            if sample["cpu_usage"] <= 90:
                yield sample, bisect_right(
                    breach_times, time + timedelta(minutes=10)
                ) > bisect_right(breach_times, time)


def test_every_held_out_sample_has_label_and_risk_score(spark, data_dir):
    predictions = rows(models.cpu_breach_prediction(spark, data_dir))
    expected = [
        (*sample_key(row), label)
        for row, label in label_breach_samples(data_dir)
        if row["metric_timestamp"] > at(days=-3)
    ]
    assert_same_rows([row[:4] for row in predictions], expected)
    assert all(0 <= row[4] <= 1 for row in predictions)


def test_breach_risk_matches_cpu_usage_auc_and_beats_base_rate_brier_score(
    spark, typical
):
    labeled_samples = list(label_breach_samples(typical))
    risk_by_id = {
        row["id"]: row["risk"]
        for row in collect_records(models.cpu_breach_prediction(spark, typical))
    }
    held_out = [
        (risk_by_id[row["id"]], row["cpu_usage"], label)
        for row, label in labeled_samples
        if row["id"] in risk_by_id
    ]
    risk, cpu, breached = np.array(held_out, dtype=float).T
    base_rate = np.mean(
        [
            label
            for row, label in labeled_samples
            if row["metric_timestamp"] <= at(days=-3, minutes=-10)
        ]
    )

    def compute_roc_auc(scores):
        positives = breached.sum()
        return (
            pd.Series(scores).rank() @ breached / positives - (positives + 1) / 2
        ) / (len(scores) - positives)

    assert compute_roc_auc(risk) >= compute_roc_auc(cpu) - 0.02
    assert np.mean((risk - breached) ** 2) < 0.9 * np.mean((base_rate - breached) ** 2)


def test_breach_risk_does_not_leak_future_samples(spark, typical):
    metrics_df = Dataset(spark, typical).read(SYSTEM_METRICS)
    before_cutoff = metrics_df.metric_timestamp < at(days=-1, hours=-11)
    full_risks = {
        row[0]: row[4]
        for row in rows(host_models.predict_cpu_breaches(metrics_df, at(days=-3)))
    }
    truncated_risks = {
        row[0]: row[4]
        for row in rows(
            host_models.predict_cpu_breaches(
                metrics_df.where(before_cutoff), at(days=-3)
            )
        )
    }
    assert 0 < len(truncated_risks) < len(full_risks)
    assert truncated_risks == pytest.approx(
        {id: full_risks[id] for id in truncated_risks}
    )
