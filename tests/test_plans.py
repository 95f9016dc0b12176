"""Tests for query plan scalability: minimal scans and shuffles, no Python UDFs, and hot keys spread across tasks."""

import random
import re
from collections import Counter
from contextlib import redirect_stdout
from io import StringIO
from itertools import combinations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, shiftright, spark_partition_id

from fleetpulse.functions.clock import (
    SECONDS_PER_HOUR,
    timestamp_literal,
    period_index,
    add_seconds,
)
from fleetpulse.plans.as_of import AsOfJoin
from fleetpulse.plans.cooccurrence import count_cooccurrences
from fleetpulse.plans.intervals import summarize_interval_values
from fleetpulse.plans.joins import join_aggregate
from fleetpulse.plans.positions import RowNumbers, with_row_numbers
from fleetpulse.plans.running import Series, with_prior_sum
from fleetpulse.plans.slices import Timeline
from fleetpulse.queries.catalog import discover_queries
from fleetpulse.tables import ISSUES, LOG_ENTRIES, SYSTEM_METRICS
from tests.awkward import generate_edge_case_tables
from tests.builders import at, entry, frame, issue
from tests.comparison import assert_same_rows, rows


def get_query_plan(df):
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def count_operators(operator, plan):
    return len(re.findall(rf"^\(\d+\) {operator}", plan, re.MULTILINE))


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("derive_metrics", 0),
        ("threshold_alerts", 0),
        ("parse_logs", 1),
        ("detect_issues", 1),
        ("top_errors", 1),
        ("problem_users", 1),
        ("disk_full_forecast", 1),
        ("transaction_traces", 2),
        ("user_sessions", 3),
    ],
)
def test_query_plan_has_one_scan_expected_shuffles_and_no_python_udfs(
    spark, typical, name, shuffles
):
    plan = get_query_plan(discover_queries()[name].run(spark, typical))
    assert (
        count_operators("Scan parquet", plan),
        count_operators("Exchange", plan),
    ) == (1, shuffles)
    assert not re.search(
        "Python|Pandas|Arrow|SinglePartition|Cartesian|NestedLoop", plan
    )


def test_each_regex_is_evaluated_once_per_line(spark, typical):
    assert (
        get_query_plan(discover_queries()["parse_logs"].run(spark, typical)).count(
            "regexp_extract("
        )
        == 3
    )


@pytest.fixture
def hot_key(spark):
    """Yield twenty days of rows with a single key, with Spark configured to treat this small dataset as large."""
    spark_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    for name, value in spark_conf.items():
        spark.conf.set(name, value)
    minutes_df = spark.range(20 * 24 * 60, numPartitions=8)
    minute = col("id")
    # The key is always 0, but is computed so that the optimiser cannot constant-fold it.
    yield minutes_df.withColumns(
        {
            "key": shiftright(minute, 40),
            "time": add_seconds(timestamp_literal(at()), minute * 60),
        }
    )
    for name in spark_conf:
        spark.conf.unset(name)


def running_sum(events):
    return with_prior_sum(
        events,
        "result",
        lit(1),
        Series(["key"], ["time"], period_index("time", SECONDS_PER_HOUR)),
    )


def trailing_sum(events):
    timeline = Timeline(["key"], "time", back=59)
    return timeline.with_columns(
        events, {"result": timeline.trailing_sum(col("id"), 59)}
    )


def latest_state(events):
    states_df = events.withColumnRenamed("time", "since")
    joined_df = AsOfJoin("key", "time", "since", tie_break="id", max_age=120).join(
        events, states_df
    )
    return joined_df.withColumn("result", col("state.id"))


def row_numbers(events):
    return with_row_numbers(events, "key", "time").withColumn(
        "result", col("position") - 1
    )


def own_summary(events):
    joined_df = join_aggregate(
        events, events.groupBy("key").agg(F.min("id").alias("first")), ["key"]
    )
    return joined_df.withColumn("result", col("id") - col("first"))


@pytest.mark.parametrize(
    "shape", [running_sum, trailing_sum, latest_state, row_numbers, own_summary]
)
def test_hot_key_is_spread_across_partitions(hot_key, shape):
    actual = rows(shape(hot_key).select("id", "result", spark_partition_id()))
    assert sorted(row[:2] for row in actual) == [(i, i) for i in range(hot_key.count())]
    assert (
        max(Counter(partition_id for _, _, partition_id in actual).values())
        < len(actual) / 4
    )


def test_as_of_join_matches_latest_state_within_max_age(spark):
    data = generate_edge_case_tables()

    def get_latest_metric(event):
        time = event["log_timestamp"]
        host_metrics = (
            m for m in data[SYSTEM_METRICS] if m["host_id"] == event["host_id"]
        )
        recent_metrics = (
            m
            for m in host_metrics
            if 0 <= (time - m["metric_timestamp"]).total_seconds() <= 120
        )
        return max(
            (
                (m["metric_timestamp"], m["id"], m.get("load_average"))
                for m in recent_metrics
            ),
            default=(None,) * 3,
        )

    input_dfs = (
        frame(spark, table, data[table]) for table in (LOG_ENTRIES, SYSTEM_METRICS)
    )
    joined_df = AsOfJoin(
        "host_id", "log_timestamp", "metric_timestamp", "id", max_age=120
    ).join(*input_dfs)
    actual_df = joined_df.select(
        "id",
        "state.metric_timestamp",
        col("state.id").alias("sample"),
        "state.load_average",
    )
    assert sorted(rows(actual_df)) == sorted(
        (event["id"], *get_latest_metric(event)) for event in data[LOG_ENTRIES]
    )


def test_overlapping_interval_summaries_match_brute_force(spark):
    rng = random.Random(5)

    def random_timestamp():
        return at(rng.randrange(-12, 12) * 1000 + rng.choice([0, 0.000001]))

    intervals = [
        issue(
            issue_id,
            random_timestamp(),
            first_seen=random_timestamp(),
            component=rng.choice(["a", "b", None]),
        )
        for issue_id in range(60)
    ]
    events = [
        entry(
            component=rng.choice("ac"),
            message=rng.choice("xyzｚ𝒳"),
            time=random_timestamp(),
            user_id=user_id,
        )
        for user_id in rng.choices([None, *range(30)], k=200)
    ]
    expected = []
    for interval in intervals:
        start, end = interval["first_seen"], interval["last_seen"]
        matching_events = [
            e
            for e in events
            if e["component"] == interval["component"]
            and start <= e["log_timestamp"] <= end
        ]
        for facet in ("message", "user_id"):
            if value_counts := Counter(
                str(event[facet])
                for event in matching_events
                if event[facet] is not None
            ):
                most_common = min(
                    value_counts, key=lambda value: (-value_counts[value], value)
                )
                expected.append(
                    (
                        interval["id"],
                        facet,
                        value_counts.total(),
                        len(value_counts),
                        most_common,
                    )
                )
    actual_df = summarize_interval_values(
        frame(spark, ISSUES, intervals).withColumnsRenamed(
            {"first_seen": "first", "last_seen": "last"}
        ),
        frame(spark, LOG_ENTRIES, events).withColumnRenamed("log_timestamp", "time"),
        "component",
        ["message", "user_id"],
    )
    assert_same_rows(rows(actual_df), expected)


def test_counts_are_exact_for_many_long_intervals_on_hot_key(hot_key):
    starts_df = hot_key.where(col("id") % 97 == 0).select(
        "id", "key", col("time").alias("first")
    )
    intervals_df = starts_df.withColumn("last", add_seconds("first", 3000 * 60))
    actual_df = summarize_interval_values(
        intervals_df, hot_key.withColumn("digit", col("id") % 10), "key", ["digit"]
    )
    row_count = hot_key.count()
    expected = [
        (interval_id, min(3001, row_count - interval_id), 10)
        for interval_id in range(0, row_count, 97)
    ]
    assert sorted(rows(actual_df.select("id", "values", "distinct"))) == expected


def test_cooccurrence_counts_match_brute_force_with_skewed_group(spark):
    rng = random.Random(5)
    names = sorted(["", "ｚ", "𝒳", *(f"Search-{i}" for i in range(400))])
    groups = [
        names,
        *(sorted(rng.sample(names[::14], rng.randint(1, 12))) for _ in range(120)),
    ]
    expected = Counter(pair for group in groups for pair in combinations(group, 2))
    memberships = [
        (group_id, name) for group_id, group in enumerate(groups) for name in group
    ]
    actual_df = count_cooccurrences(
        spark.createDataFrame(memberships, "cell int, name string"), ["cell"]
    )
    assert sorted(rows(actual_df)) == sorted(
        (*pair, count) for pair, count in expected.items()
    )


def test_row_numbering_raises_if_partitions_change_after_counting(spark, tmp_path):
    def emit_more_rows_each_run(batches):
        with open(tmp_path / "runs", "ab") as counter_file:
            counter_file.write(b".")
            yield from list(batches) * counter_file.tell()

    numbering = RowNumbers(
        spark.range(3, numPartitions=1).mapInArrow(emit_more_rows_each_run, "id bigint")
    )
    with pytest.raises(PySparkException, match="changed partitions"):
        numbering.assign("number").collect()
