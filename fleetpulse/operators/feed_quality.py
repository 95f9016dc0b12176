"""Feed quality issues that line-by-line parsing misses: stack traces, out-of-order and late lines, and duplicates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    length,
    shiftright,
    struct,
    when,
    xxhash64,
)

from fleetpulse.functions.clock import seconds_between
from fleetpulse.functions.messages import extract_first_match
from fleetpulse.functions.statistics import has_variance
from fleetpulse.operators.parsing import (
    classify_lines,
    matches_entry_format,
    parse_logs,
)
from fleetpulse.plans.barrier import pushdown_barrier
from fleetpulse.plans.joins import join_aggregate
from fleetpulse.plans.ordered_text import concat_ordered
from fleetpulse.plans.running import Series, with_prior_max
from fleetpulse.session import materialize

_FILE_KEY = ["host_id", "file_name"]

# Files are processed in chunks of 2**14 line numbers so that a large file is distributed across tasks.
_CHUNK_BITS = 14


def _file_line_series() -> Series:
    return Series(_FILE_KEY, ["line_no"], chunk=shiftright("line_no", _CHUNK_BITS))


def assemble_multiline_events(lines: DataFrame) -> DataFrame:
    """Return entries followed by indented continuation lines, such as a stack trace, with those lines as `trace`.

    Redelivered lines are deduplicated. Continuation lines that do not follow a valid entry are dropped.
    """
    line = col("line")
    is_continuation = (
        line.startswith(" ") | line.startswith("\t")
    ) & ~matches_entry_format(line)
    frame = when(is_continuation, extract_first_match(line, r"(?sU)^\s*+(.*\S)"))
    traces = (
        _attach_head_line_numbers(
            lines.select(*_FILE_KEY, "line_no", pushdown_barrier(frame).alias("frame"))
        )
        .groupBy(*_FILE_KEY, "head", _file_line_series().chunk.alias("chunk"))
        .agg(
            count("*").alias("frames"),
            concat_ordered("frame", "\n", "line_no").alias("piece"),
        )
        .groupBy(*_FILE_KEY, col("head").alias("line_no"))
        .agg(
            F.sum("frames").alias("trace_lines"),
            concat_ordered("piece", "\n", "chunk").alias("trace"),
        )
    )
    head_lines = (
        lines.select(*_FILE_KEY, "line_no", "line")
        .join(materialize(traces), [*_FILE_KEY, "line_no"])
        .distinct()
    )
    return parse_logs(head_lines).select(
        *_FILE_KEY,
        "line_no",
        "log_timestamp",
        "log_level",
        "component",
        "message",
        "trace_lines",
        "trace"
    )


def _attach_head_line_numbers(lines: DataFrame) -> DataFrame:
    """Return the distinct lines with a `frame`, adding `head`: the number of the last preceding line without one.

    Frames are rare, so all other lines are shuffled as a single bit each, in one bitmask per 64 line numbers.
    """
    is_head = col("frame").isNull()
    line_bit = expr("shiftleft(1L, int(line_no & 63))")
    lines = lines.withColumn("base", col("line_no").bitwiseAND(-64))

    def last_line_in_mask(mask: Column) -> Column:
        return when(mask != 0, col("base") + length(F.bin(mask)) - 1)

    masks = materialize(
        lines.groupBy(*_FILE_KEY, "base").agg(
            bit_or(when(is_head, line_bit)).alias("heads")
        )
    )
    mask_series = Series(_FILE_KEY, ["base"], chunk=shiftright("base", _CHUNK_BITS))
    masks = with_prior_max(
        masks, "earlier_head", last_line_in_mask(col("heads")), mask_series
    )
    prior_heads_mask = expr("heads & ~shiftleft(-1L, int(line_no & 63))")
    return (
        lines.filter(~is_head)
        .distinct()
        .join(masks, [*_FILE_KEY, "base"])
        .select(
            *_FILE_KEY,
            "line_no",
            "frame",
            coalesce(last_line_in_mask(prior_heads_mask), "earlier_head").alias("head")
        )
    )


def summarize_line_lateness(
    lines: DataFrame, allowed_delay_seconds: int = 120
) -> DataFrame:
    """Count total, valid, out-of-order and late lines per log file, with the maximum disorder and delay in seconds.

    A line is out of order if an earlier line in its file has a later timestamp. Redelivered lines are deduplicated.
    """
    written_at = when(col("reject_reason").isNull(), col("log_timestamp"))
    line_times = materialize(
        classify_lines(lines).select(
            *_FILE_KEY, "line_no", "polled_at", written_at.alias("written_at")
        )
    )
    disorder_seconds = seconds_between(
        "written_at", greatest("newest_before", "written_at")
    )
    delay_seconds = seconds_between("written_at", "polled_at")
    return (
        with_prior_max(
            line_times.distinct(),
            "newest_before",
            col("written_at"),
            _file_line_series(),
        )
        .groupBy(*_FILE_KEY)
        .agg(
            count("*").alias("total_lines"),
            count("written_at").alias("valid_lines"),
            count_if(disorder_seconds > 0).alias("out_of_order_lines"),
            F.max(disorder_seconds).alias("max_disorder_seconds"),
            count_if(delay_seconds > allowed_delay_seconds).alias("late_lines"),
            F.max(delay_seconds).alias("max_delay_seconds"),
        )
    )


def replayed_entries(entries: DataFrame) -> DataFrame:
    """Return duplicates of previously stored entries, such as those written when a loader restarts and rereads a file.

    Identical entries with the same `created_at` are separate events, not replays. The first pass shuffles only a hash
    of each entry; the few entries whose hash has more than one `created_at` are then compared on their full content.
    """
    content_cols = ["host_id", "log_timestamp", "log_level", "component", "message"]
    hashed_entries = entries.dropna(subset="created_at").withColumn(
        "hash", xxhash64(*content_cols)
    )
    duplicate_hashes = (
        hashed_entries.groupBy("hash")
        .agg(has_variance(col("created_at")).alias("again"))
        .filter("again")
    )
    candidates = materialize(
        hashed_entries.join(materialize(duplicate_hashes), "hash", "left_semi").select(
            "id", *content_cols, "created_at"
        )
    )
    originals = candidates.groupBy(*content_cols).agg(
        F.min(struct("created_at", "id")).alias("original")
    )
    return (
        join_aggregate(candidates, originals, content_cols)
        .filter(col("created_at") > col("original.created_at"))
        .select(
            "id",
            "host_id",
            "log_timestamp",
            "created_at",
            col("original.id").alias("original_id"),
            col("original.created_at").alias("original_created_at"),
        )
    )
