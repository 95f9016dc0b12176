"""Tests for the log models: held-out accuracy and detection of known patterns in synthetic data."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, when

from fleetpulse.operators.log_models import LOG_LEVELS, classify_levels, forecast_volume
from fleetpulse.operators.sequences import detect_sequence_anomalies
from fleetpulse.operators.templates import assign_templates
from fleetpulse.queries import models
from fleetpulse.sources.dataset import Dataset
from fleetpulse.tables import LOG_ENTRIES
from tests.builders import at, entry, frame
from tests.comparison import assert_same_rows, column, collect_records, rows, run_sql

TRAIN_TEST_CUTOFF = at(days=-1)


def test_classifier_outperforms_majority_class_baseline(spark, typical):
    held_out = [
        row
        for row in collect_records(models.log_level_classifier(spark, typical))
        if row["log_level"] in LOG_LEVELS
    ]
    misclassified_count = sum(
        row["predicted_level"] != row["log_level"] for row in held_out
    )
    assert misclassified_count < 0.2 * sum(
        row["log_level"] != "INFO" for row in held_out
    )


def test_classifier_scores_every_entry_after_cutoff_without_label_leakage(
    spark, awkward
):
    entries_df = Dataset(spark, awkward).read(LOG_ENTRIES)
    is_after_cutoff = col("log_timestamp") > TRAIN_TEST_CUTOFF
    relabelled_df = entries_df.withColumn(
        "log_level", when(is_after_cutoff, "DEBUG").otherwise(col("log_level"))
    )
    predictions = rows(classify_levels(entries_df, TRAIN_TEST_CUTOFF).drop("log_level"))
    assert sorted(row[0] for row in predictions) == sorted(
        column(entries_df.filter(is_after_cutoff), "id")
    )
    assert all(
        level in LOG_LEVELS and 0 <= confidence <= 1
        for _, level, confidence in predictions
    )
    assert_same_rows(
        rows(classify_levels(relabelled_df, TRAIN_TEST_CUTOFF).drop("log_level")),
        predictions,
    )


@pytest.mark.parametrize(
    ("trained", "predicted"),
    [((), "INFO"), (("WARN", "FATAL"), "WARN"), (("WARN", "WARN", "DEBUG"), "WARN")],
)
def test_classifier_handles_missing_levels_and_unseen_text(spark, trained, predicted):
    entries = [entry(level, time=TRAIN_TEST_CUTOFF) for level in trained] + [
        entry(message=""),
        entry(message="在庫 📦"),
    ]
    assert (
        column(
            classify_levels(frame(spark, LOG_ENTRIES, entries), TRAIN_TEST_CUTOFF),
            "predicted_level",
        )
        == [predicted] * 2
    )


def test_forecast_covers_every_hour_for_each_known_component(spark, data_dir):
    entries = rows(
        run_sql(data_dir, "SELECT component, log_timestamp FROM log_entries")
    )
    hourly_counts = Counter(
        (component, time.replace(minute=0, second=0, microsecond=0))
        for component, time in entries
    )
    expected = [
        (
            component,
            at(hours=hour),
            hourly_counts[component, at(hours=hour)],
            hourly_counts[component, at(hours=hour - 24)],
        )
        for component in {
            component for component, time in entries if time < TRAIN_TEST_CUTOFF
        }
        for hour in range(-24, 0)
    ]
    forecast = rows(models.log_volume_forecast(spark, data_dir))
    assert_same_rows([row[:4] for row in forecast], expected)
    assert all(0 <= row[4] < float("inf") for row in forecast)


def test_forecast_outperforms_previous_day_baseline_without_data_leakage(
    spark, typical
):
    entries_df = Dataset(spark, typical).read(LOG_ENTRIES)
    forecast = rows(forecast_volume(entries_df, TRAIN_TEST_CUTOFF))
    assert sum((row[4] - row[2]) ** 2 for row in forecast) < 0.9 * sum(
        (row[3] - row[2]) ** 2 for row in forecast
    )
    train_only_forecast = rows(
        forecast_volume(
            entries_df.filter(col("log_timestamp") < TRAIN_TEST_CUTOFF),
            TRAIN_TEST_CUTOFF,
        ).drop("actual_entries")
    )
    assert_same_rows(train_only_forecast, [(*row[:2], *row[3:]) for row in forecast])


def test_every_entry_gets_exactly_one_template(spark, data_dir):
    assignments = rows(models.log_template_mining(spark, data_dir))
    assert sorted((row[0],) for row in assignments) == sorted(
        rows(run_sql(data_dir, "SELECT id FROM log_entries"))
    )
    assert len({row[1] for row in assignments}) == len(
        {row[2] for row in assignments} - {None}
    )


def test_known_templates_are_recovered_from_synthetic_messages(spark):
    rng = random.Random(5)
    nouns = "baskets parcels invoices members vouchers shelves ledgers routes crates drafts quotas badges".split()

    def random_noun():
        return rng.choice(nouns)

    def random_number():
        return rng.randrange(1000)

    def random_text():
        return " ".join(random_noun() for _ in range(rng.randrange(9, 900)))

    message_generators = {
        "Heartbeat": lambda: "Heartbeat",
        "Started": lambda: "Started",
        "Stopped": lambda: "Stopped",
        "": lambda: " ",
        "Cache hit table=<*>": lambda: f"Cache hit table={random_noun()}",
        "Cache miss table=<*>": lambda: f"Cache miss table={random_noun()}",
        "Served <*> in <n>ms": lambda: f"Served /v1/{random_noun()}/{random_number()} in {random_number()}.5ms",
        "Copy <*> to <*> done": lambda: f"Copy {random_noun()} to\t{random_noun()} done",
        "Refused document: <...>": lambda: f"Refused document: {random_text()}",
    }
    entries = [
        (template, entry(message=generate()))
        for template, generate in message_generators.items()
        for _ in range(60)
    ]
    assignments_df = assign_templates(
        frame(spark, LOG_ENTRIES, [row for _, row in entries])
    )
    assert dict(rows(assignments_df.select("id", "template"))) == {
        row["id"]: template for template, row in entries
    }


def test_bursts_and_reversed_sequences_are_flagged_unless_a_rule_already_fired(spark):
    normal_sequence = ["Opened", "Checked", "Saved", "Closed"] * 8
    anomalous_sequences = {
        10: normal_sequence + ["Retrying"] * 20,
        20: normal_sequence[::-1],
        30: normal_sequence + ["Crashed"] * 20,
    }
    entries = [
        entry(
            "ERROR" if text == "Crashed" else "INFO",
            message=text,
            time=at(second, minutes=10 * window),
        )
        for window in range(60)
        for second, text in enumerate(anomalous_sequences.get(window, normal_sequence))
    ]
    # Host 2 retries constantly, so retries are not anomalous for that host.
    entries += [
        entry(message="Retrying", time=at(20 * step), host_id=2) for step in range(1800)
    ]
    windows = collect_records(
        detect_sequence_anomalies(frame(spark, LOG_ENTRIES, entries)).orderBy(
            "host_id", "window_start"
        )
    )
    assert sum(window["entries"] for window in windows) == len(entries)
    assert [i for i, window in enumerate(windows) if window["anomalous"]] == [10, 20]
    assert windows[10]["unusual_template"] == "Retrying"
    assert windows[20]["mix_surprise"] < 1 < 10 < windows[20]["order_surprise"]
    assert windows[30]["rule_fired"] and windows[30]["mix_surprise"] > 10


def test_every_window_is_scored(spark, data_dir):
    expected_sql = "SELECT host_id, time_bucket(INTERVAL 10 MINUTE, log_timestamp), count(*) FROM log_entries GROUP BY ALL"
    windows = rows(models.log_sequence_anomalies(spark, data_dir))
    assert_same_rows(
        [window[:3] for window in windows], rows(run_sql(data_dir, expected_sql))
    )
    assert all(window[3] >= 0 and window[4] >= 0 for window in windows)
    assert sum(window[-1] for window in windows) <= 0.01 * len(windows)
