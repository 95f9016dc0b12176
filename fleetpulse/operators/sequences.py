"""Detect time windows in which a host's log messages deviate from its baseline.

Each entry is mapped to its template and counted in two *contexts*: the whole window (unigram), which captures the
message mix, and the preceding template (bigram), which captures the message order.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    greatest,
    lag,
    lit,
    log,
    struct,
    when,
)

from fleetpulse.functions.clock import period_start
from fleetpulse.operators.detection import detect_issues
from fleetpulse.operators.templates import (
    learn_templates_from_masked,
    mask_numbers,
    shape_hash,
)
from fleetpulse.plans.joins import join_aggregate
from fleetpulse.session import materialize
from fleetpulse.settings import DetectionRules

_SCOPE_KEYS = ["host_id", "window_start"]

# Columns read by the static detection rules. The rules match on keywords, so masking does not change their result.
_RULE_INPUT_COLUMNS = ["component", "log_level", "response_time", "message"]

# Sentinel for the whole-window context. Every other context is the id of the preceding template.
_UNIGRAM_CONTEXT = 0

# A host's own history outweighs the fleet-wide prior once it has more than this many entries.
_FLEET_PRIOR_WEIGHT = 200


def detect_sequence_anomalies(
    entries: DataFrame,
    window_seconds: int = 600,
    threshold: float = 10.0,
    rules: DetectionRules = DetectionRules(),
) -> DataFrame:
    """Score the template mix and order of each host and time window against that host's baseline.

    `mix_surprise` scores the most over-represented template, and `order_surprise` the most over-represented
    transition between templates. A score of s has a probability of at most exp(-s), and `unusual_template` is the
    template with the higher score. A window is `anomalous` if either score exceeds `threshold` and no static rule
    fires on it. The entries are scanned and masked only once.
    """
    windowed = entries.withColumn(
        "window_start", period_start("log_timestamp", window_seconds)
    )
    masked = materialize(
        mask_numbers(windowed).select(
            *_SCOPE_KEYS, "log_timestamp", "id", *_RULE_INPUT_COLUMNS
        )
    )
    templates = learn_templates_from_masked(masked)
    counts = materialize(
        _count_templates_by_context(
            masked.join(templates, shape_hash("message") == col("shape"), "left")
        )
    )
    is_unigram = col("context") == _UNIGRAM_CONTEXT
    surprise = col("surprise")
    window_scores = (
        counts.join(
            _compute_baseline_counts(counts), ["host_id", "context", "template_id"]
        )
        .withColumn("surprise", _surprise_score())
        .groupBy(*_SCOPE_KEYS)
        .agg(
            F.sum(when(is_unigram, col("seen"))).alias("entries"),
            F.max(when(is_unigram, surprise)).alias("mix_surprise"),
            F.max(when(~is_unigram, surprise).otherwise(0.0)).alias("order_surprise"),
            F.max(struct("surprise", "template_id"))["template_id"].alias(
                "template_id"
            ),
        )
    )
    template_lookup = templates.select(
        "template_id", col("template").alias("unusual_template")
    ).distinct()
    rule_hits = (
        detect_issues(masked, _SCOPE_KEYS, rules)
        .select(*_SCOPE_KEYS, lit(True).alias("rule_fired"))
        .distinct()
    )
    return (
        window_scores.join(rule_hits, _SCOPE_KEYS, "left")
        .join(template_lookup, "template_id")
        .fillna(False, "rule_fired")
        .select(
            *_SCOPE_KEYS,
            "entries",
            "mix_surprise",
            "order_surprise",
            "unusual_template",
            "rule_fired"
        )
        .withColumn(
            "anomalous",
            (greatest("mix_surprise", "order_surprise") > threshold)
            & ~col("rule_fired"),
        )
    )


def _count_templates_by_context(entries: DataFrame) -> DataFrame:
    """Count occurrences per window, context and template (`seen`), along with the context's total (`chances`).

    Entries with the same template and timestamp collapse into one event in the sequence, so a burst of messages does
    not skew the task that processes the window.
    """
    events = entries.groupBy(*_SCOPE_KEYS, "log_timestamp", "template_id").agg(
        F.min("id").alias("id"), count("*").alias("entries")
    )
    previous_template = lag("template_id").over(
        Window.partitionBy(*_SCOPE_KEYS).orderBy("log_timestamp", "id")
    )
    return (
        events.withColumn("previous", previous_template)
        .withColumn("context", explode(array(lit(_UNIGRAM_CONTEXT), "previous")))
        .dropna(subset="context")
        .groupBy(*_SCOPE_KEYS, "context", "template_id")
        .agg(
            F.sum(
                when(col("context") == _UNIGRAM_CONTEXT, col("entries")).otherwise(1)
            ).alias("seen")
        )
        .withColumn(
            "chances", F.sum("seen").over(Window.partitionBy(*_SCOPE_KEYS, "context"))
        )
    )


def _compute_baseline_counts(counts: DataFrame) -> DataFrame:
    """Aggregate the `seen` and `chances` counts across all windows, both per host and fleet-wide."""

    def sum_by(df: DataFrame, keys: list[str], column: str, name: str) -> DataFrame:
        return df.groupBy(*keys).agg(F.sum(column).alias(name))

    baseline = host_counts = materialize(
        sum_by(counts, ["host_id", "context", "template_id"], "seen", "host_seen")
    )
    rollup_keys = {
        "host_chances": ["host_id", "context"],
        "fleet_seen": ["context", "template_id"],
        "fleet_chances": ["context"],
    }
    for name, keys in rollup_keys.items():
        baseline = join_aggregate(
            baseline, sum_by(host_counts, keys, "host_seen", name), keys
        )
    return baseline


def _surprise_score() -> Column:
    """Return the Chernoff exponent of a template's observed count in a window, given the host's other windows."""
    observed, trials = col("seen"), col("chances")
    fleet_rate = (col("fleet_seen") - observed + 1) / (
        col("fleet_chances") - trials + 1
    )
    baseline_observed = col("host_seen") - observed
    baseline_trials = col("host_chances") - trials
    expected = (
        trials
        * (baseline_observed + _FLEET_PRIOR_WEIGHT * fleet_rate)
        / (baseline_trials + _FLEET_PRIOR_WEIGHT)
    )
    return when(
        observed > expected, observed * log(observed / expected) - observed + expected
    ).otherwise(0.0)
