"""User sessions, transaction traces and active user counts derived from log entries."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    sequence,
    struct,
    when,
)

from fleetpulse.functions.clock import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    period_index,
    add_seconds,
    utc_date,
)
from fleetpulse.functions.messages import is_error, is_warning, transaction_id
from fleetpulse.plans.barrier import pushdown_barrier
from fleetpulse.plans.ordered_text import concat_ordered
from fleetpulse.plans.runs import events_to_spans, combine_spans, with_run_start
from fleetpulse.plans.spread import repartition_by_keys

# 2**14 registers give a standard error of 0.8%. Low-cardinality sketches use far less space.
_SKETCH_BITS = 14


def user_sessions(entries: DataFrame, gap: int = 1800) -> DataFrame:
    """Return one row per user session across hosts. A session ends after more than `gap` seconds of inactivity.

    Always-active service accounts can cause skew, so entries are pre-aggregated per `gap`-second period and then per
    day before being partitioned by user. At that point each session is a single row, unless it may cross midnight.
    Such sessions keep one row per day and component, so that a component seen on several days is counted once.
    """
    sum_aggs = [F.sum("actions").alias("actions"), F.sum("errors").alias("errors")]
    last_event = F.max(struct("ended_at", "id", "failed"))
    partial_aggs = [
        *sum_aggs,
        last_event["failed"].alias("failed"),
        last_event["id"].alias("id"),
    ]
    actions = events_to_spans(
        entries.filter(col("user_id").isNotNull()), "log_timestamp"
    ).withColumns(
        {
            "actions": lit(1),
            "errors": is_error().cast("int"),
            "failed": is_error(),
            "day": period_index("log_timestamp", SECONDS_PER_DAY),
            "period": period_index("log_timestamp", gap),
        }
    )
    # Key order sets the row order for the next two shuffles, and rows clustered by component and time compress best.
    period_spans = actions.groupBy("component", "day", "period", "user_id").agg(
        F.min("started_at").alias("started_at"),
        *partial_aggs,
        last_event["ended_at"].alias("ended_at"),
    )
    runs = with_run_start(
        repartition_by_keys(period_spans, "user_id", "day"), ["user_id", "day"], gap
    )
    daily_spans = combine_spans(
        runs.withColumn(
            "open_component", when(~_is_complete_session(gap), col("component"))
        ),
        ["user_id", "day", "run", "open_component"],
        [count_distinct("component").alias("components"), *partial_aggs],
    )
    return (
        with_run_start(repartition_by_keys(daily_spans, "user_id"), ["user_id"], gap)
        .groupBy("user_id", col("run").alias("session_start"))
        .agg(
            F.max("ended_at").alias("session_end"),
            *sum_aggs,
            greatest(F.max("components"), count_distinct("open_component")).alias(
                "components"
            ),
            last_event["failed"].alias("ended_in_error"),
        )
    )


def _is_complete_session(gap: int) -> Column:
    """Check that the row's `run` is far enough from both `day` boundaries that no other day's entry can extend it."""
    run, day = col("run"), col("day")
    starts_within_day = period_index(add_seconds(run, -gap), SECONDS_PER_DAY) == day
    reaches_next_day = period_index(add_seconds("ended_at", gap), SECONDS_PER_DAY) > day
    trailing_run = F.max(when(reaches_next_day, run)).over(
        Window.partitionBy("user_id", "day")
    )
    return run.isNotNull() & starts_within_day & ~run.eqNullSafe(trailing_run)


def transaction_traces(entries: DataFrame) -> DataFrame:
    """Return one row per transaction id with its time range, route through the components and final log level.

    Routes are built per hour first, so the sort is distributed across tasks even for an id that is logged for weeks.
    Each entry is exploded into two rows for that aggregation, one for its hourly route segment and one for its host,
    so distinct hosts can be counted without collecting them.
    """
    steps = (
        entries.filter(col("message").contains("transaction_id="))
        .withColumn("transaction_id", pushdown_barrier(transaction_id(col("message"))))
        .dropna(subset="transaction_id")
        .withColumn("is_leg", explode(array(lit(True), lit(False))))
    )
    order_cols = ["log_timestamp", "id"]
    is_leg = col("is_leg")
    hour = when(is_leg, period_index("log_timestamp", SECONDS_PER_HOUR))
    host = when(~is_leg, col("host_id"))
    partial_traces = steps.groupBy(
        "transaction_id", "is_leg", hour.alias("hour"), host.alias("host")
    ).agg(
        F.min("log_timestamp").alias("started_at"),
        count("*").alias("entries"),
        count_if(is_warning()).alias("warnings"),
        concat_ordered(when(is_leg, col("component")), ">", *order_cols).alias("route"),
        F.max(struct(*order_cols, "log_level")).alias("last"),
        F.min(when(col("user_id").isNotNull(), struct(*order_cols, "user_id"))).alias(
            "first_user"
        ),
    )
    return partial_traces.groupBy("transaction_id").agg(
        F.min("started_at").alias("started_at"),
        F.max("last")["log_timestamp"].alias("ended_at"),
        *(
            F.sum(when(is_leg, col(name))).alias(name)
            for name in ("entries", "warnings")
        ),
        count("host").alias("hosts"),
        concat_ordered(when(is_leg, col("route")), ">", "hour").alias("route"),
        F.max("last")["log_level"].alias("last_level"),
        F.min("first_user")["user_id"].alias("user_id"),
    )


def approx_active_users(entries: DataFrame, trailing_days: int = 7) -> DataFrame:
    """Estimate daily active, error-affected and trailing-week distinct users per day and component.

    Entries are scanned once to build daily HyperLogLog sketches, which are unioned for the weekly estimate.
    """
    affected_user = when(is_error(), col("user_id"))
    daily_sketches = (
        entries.filter(col("user_id").isNotNull())
        .groupBy(utc_date("log_timestamp").alias("log_date"), "component")
        .agg(
            count("*").alias("actions"),
            hll_sketch_agg("user_id", _SKETCH_BITS).alias("users"),
            hll_sketch_estimate(hll_sketch_agg(affected_user, _SKETCH_BITS)).alias(
                "affected"
            ),
        )
        .withColumn("daily", hll_sketch_estimate("users"))
    )

    def current_day_value(column: str) -> Column:
        return F.max(when(col("age") == 0, col(column)))

    return (
        daily_sketches.withColumn(
            "age", explode(sequence(lit(0), lit(trailing_days - 1)))
        )
        .groupBy(date_add("log_date", "age").alias("log_date"), "component")
        .agg(
            current_day_value("actions").alias("actions"),
            current_day_value("daily").alias("daily_users"),
            current_day_value("affected").alias("affected_users"),
            hll_sketch_estimate(hll_union_agg("users")).alias("weekly_users"),
        )
        .dropna(subset="actions")
    )
