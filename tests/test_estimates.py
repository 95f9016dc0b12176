"""Test that sketch estimates stay within their error bounds, even for groups far larger than the sketch."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import timedelta

import pytest
from pyspark.sql.functions import col, exp, lit, rand, when

from fleetpulse.functions.clock import SECONDS_PER_DAY, timestamp_literal, add_seconds
from fleetpulse.operators.activity import approx_active_users
from fleetpulse.operators.latency import approx_latency_percentiles
from fleetpulse.sources.dataset import Dataset
from fleetpulse.tables import LOG_ENTRIES
from tests.builders import at
from tests.comparison import rows


@pytest.fixture(params=["typical", "awkward", "empty", "crowded"])
def entries(request, spark):
    if request.param != "crowded":
        return Dataset(spark, request.getfixturevalue(request.param)).read(LOG_ENTRIES)
    return spark.range(120_000, numPartitions=6).select(
        add_seconds(timestamp_literal(at()), col("id") % 3 * 4 * SECONDS_PER_DAY).alias(
            "log_timestamp"
        ),
        when(col("id") % 4 == 0, "ERROR").otherwise("INFO").alias("log_level"),
        lit("API").alias("component"),
        exp(rand(1) * 12).cast("int").alias("response_time"),
        (rand(2) * 90_000).cast("bigint").alias("user_id"),
    )


def test_approx_percentiles_are_observed_values_within_half_percent_rank_error(entries):
    groups = defaultdict(list)
    for time, component, latency_ms in rows(
        entries.select("log_timestamp", "component", "response_time").dropna()
    ):
        groups[time.date(), component].append(latency_ms)
    estimates = rows(approx_latency_percentiles(entries))
    assert len(estimates) == len(groups)
    for day, component, request_count, max_latency, *percentiles in estimates:
        values = sorted(groups[day, component])
        assert (request_count, max_latency) == (len(values), values[-1])
        for quantile, estimate in zip((0.5, 0.95, 0.99), percentiles):
            rank_lo = bisect_left(values, estimate)
            rank_hi = bisect_right(values, estimate)
            assert (
                rank_lo < rank_hi
                and rank_lo <= (quantile + 0.005) * request_count
                and rank_hi >= (quantile - 0.005) * request_count
            )


def test_approx_user_counts_are_within_five_percent(entries):
    action_user_ids = defaultdict(list)
    affected_user_ids = defaultdict(set)
    user_entries_df = entries.select(
        "log_timestamp", "component", "log_level", "user_id"
    ).dropna()
    for time, component, level, user in rows(user_entries_df):
        action_user_ids[time.date(), component].append(user)
        if level == "ERROR":
            affected_user_ids[time.date(), component].add(user)
    estimates = rows(approx_active_users(entries))
    assert len(estimates) == len(action_user_ids)
    for day, component, action_count, *distinct_counts in estimates:
        weekly_user_ids = {
            user
            for days_ago in range(7)
            for user in action_user_ids.get((day - timedelta(days_ago), component), ())
        }
        assert action_count == len(action_user_ids[day, component])
        for estimate, user_ids in zip(
            distinct_counts,
            (
                set(action_user_ids[day, component]),
                affected_user_ids[day, component],
                weekly_user_ids,
            ),
        ):
            assert abs(estimate - len(user_ids)) <= 0.05 * len(user_ids)
