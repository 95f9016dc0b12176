"""Sessionization (gaps and islands): merge time spans into runs such as sessions or bursts.

A span is a row with `started_at` and `ended_at`; a single event is a zero-length span. Two spans with the same key
belong to the same run if they are at most `gap_seconds` apart. A run is itself a span, so the same functions can merge
existing runs with data that arrives later.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from fleetpulse.functions.clock import period_index, add_seconds


def events_to_spans(events: DataFrame, time_col: str) -> DataFrame:
    return events.withColumns({"started_at": col(time_col), "ended_at": col(time_col)})


def combine_spans(
    spans: DataFrame, keys: Sequence[Column | str], aggregates: Sequence[Column] = ()
) -> DataFrame:
    """Return one span per key, from its earliest start to its latest end."""
    return spans.groupBy(*keys).agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        *aggregates
    )


def with_run_start(
    spans: DataFrame, keys: Sequence[str], gap_seconds: int
) -> DataFrame:
    """Add `run`, the start time of each span's run. All of a key's spans go to one task, so pre-aggregate them."""
    window = Window.partitionBy(*keys).orderBy("started_at")
    gap_cutoff = add_seconds(
        F.max("ended_at").over(window.rowsBetween(Window.unboundedPreceding, -1)),
        gap_seconds,
    )
    run_start = when(
        coalesce(col("started_at") > gap_cutoff, lit(True)), col("started_at")
    )
    return spans.withColumn("run", run_start).withColumn(
        "run", F.max("run").over(window)
    )


def merge_runs(
    spans: DataFrame,
    keys: Sequence[str],
    gap_seconds: int,
    aggregates: Sequence[Column] = (),
) -> DataFrame:
    """Return one span per run. `aggregates` must be valid to reapply to their own output, as sums and maxima are.

    Spans that start in the same clock-aligned period of `gap_seconds` always share a run, so they are pre-aggregated
    before the shuffle. Even for a hot key, the window receives at most one row per period.
    """
    period_spans = combine_spans(
        spans,
        [*keys, period_index("started_at", gap_seconds).alias("period")],
        aggregates,
    )
    return combine_spans(
        with_run_start(period_spans, keys, gap_seconds), [*keys, "run"], aggregates
    ).drop("run")
