"""Weighted source mixing, interleaved so that any window of the training schedule follows the target weights.

Each source's documents are shuffled, concatenated and split into blocks with a fixed word count. Schedule slots are
mapped to points of the van der Corput sequence, and each slot is assigned to the source whose cumulative weight
interval contains its point. A source's n-th slot gets its n-th block. No step collects a whole source, or the list of
sources, into a single partition or onto the driver.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    call_function,
    coalesce,
    col,
    conv,
    explode,
    floor,
    greatest,
    least,
    lit,
    lpad,
    regexp_count,
    reverse,
    sequence,
    shiftleft,
    shiftright,
    struct,
    try_divide,
    when,
    xxhash64,
)

from fleetpulse.llm.text import WORD_PATTERN, empty_if_null, version, row_as_struct
from fleetpulse.plans.joins import join_aggregate
from fleetpulse.plans.positions import with_row_numbers
from fleetpulse.plans.running import Series, with_prior_sum
from fleetpulse.session import materialize

# Prefix sums over a source's documents and slots are computed in 2 ** _CHUNK_BITS independent chunks.
_CHUNK_BITS = 10
_CELL_BITS = 6
_MAX_COPIES_PER_RUN = 2**14
_DOCUMENT_KEY = ("doc_id", "version", "copy")


@dataclass(frozen=True)
class MixPlan:
    """The per-document allocation and training schedule of a data mix.

    - `documents`: `doc_id`, `source`, `size`, `source_size`, the source's `target`, and the number of words `taken`
      from the document.
    - `schedule`: the mix, to be read in `slot` and `position` order. Each row is a span of `words` words, starting at
      `first_word`, from the document with that `doc_id` and `source` in the given `epoch`. Slot numbers have gaps.

    In both, `version` is a hash of the document's text, and `copy` is a zero-based index among duplicate rows.
    """

    documents: DataFrame
    schedule: DataFrame


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Return `source` and `weight`, assigning `weight_cycle` round-robin to sources in code point order, nulls last."""
    ranked = with_row_numbers(
        docs.select("source").distinct(), asc_nulls_last("source")
    )
    return ranked.select(
        "source",
        lit(list(weight_cycle))[(col("position") - 1) % len(weight_cycle)].alias(
            "weight"
        ),
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    total: float = 1.0,
    max_epochs: int = 2,
    block_words: int = 2048,
    seed: int = 0,
) -> MixPlan:
    """Allocate a budget of `total` times the corpus word count across sources, in proportion to their `weight`.

    Each source is capped at `max_epochs` epochs, and any shortfall is redistributed to the others by weight. A source
    contributes exactly its rounded target and repeats no document until all have been used. Output is deterministic.

    A null source is treated like any other, and sources without a positive weight contribute nothing. Null text counts
    as zero words. Every row is a separate document, including duplicates and rows with a null `doc_id`. Ties in the
    shuffle order are broken by `doc_id`, and long documents span multiple blocks. Other columns are not read, and empty
    input produces an empty mix.
    """
    doc_sizes = materialize(_compute_document_sizes(docs))
    weights = weights.groupBy(_source_join_key()).agg(
        F.max("weight").cast("double").alias("weight")
    )
    sources = (
        doc_sizes.groupBy("origin")
        .agg(F.sum("size").alias("source_size"))
        .join(weights, "origin", "left")
    )
    sources = _with_targets(materialize(sources), total, max_epochs)
    docs_with_quota = doc_sizes.join(sources, "origin")
    spans = _split_into_blocks(docs_with_quota, block_words, seed).join(
        _assign_slots(sources, block_words), ["origin", "block"]
    )
    sampled_words = spans.select("origin", *_DOCUMENT_KEY, col("words").alias("taken"))
    documents = (
        docs_with_quota.unionByName(sampled_words, allowMissingColumns=True)
        .groupBy(*_DOCUMENT_KEY, "origin.source")
        .agg(
            *(F.max(name).alias(name) for name in ("size", "source_size", "target")),
            coalesce(F.sum("taken"), lit(0)).alias("taken"),
        )
    )
    schedule = spans.select(
        "slot",
        "position",
        *_DOCUMENT_KEY,
        "origin.source",
        "epoch",
        "first_word",
        "words",
    )
    return MixPlan(documents, schedule)


def materialize_mix(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Return each row of `docs` unchanged, repeated as many times as `plan` samples it.

    Texts are never truncated: the partial document at the end of a source's quota is included if at least half of it
    is sampled. Rows with the same `doc_id`, `source` and `text` are each repeated by their rounded mean sample count.
    """
    join_key = struct("doc_id", "source", "version").alias("key")
    n_repeats = (
        F.round(try_divide(F.sum("taken"), F.sum("size"))).cast("int").alias("times")
    )
    repeat_counts = (
        plan.documents.groupBy(join_key).agg(n_repeats).filter(col("times") > 0)
    )
    rows = docs.select(
        "doc_id", "source", version(), row_as_struct(docs).alias("row")
    ).select(join_key, "row")
    rows = join_aggregate(rows, repeat_counts, ["key"])
    return rows.select("row", explode(sequence(lit(1), "times"))).select("row.*")


def _source_join_key() -> Column:
    """Wrap `source` in a struct to get a null-safe join key."""
    return struct("source").alias("origin")


def _compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Return each row's word count as `size`. Duplicates are counted, then numbered in batches spread across tasks."""
    word_count = (
        regexp_count(empty_if_null("text"), lit(WORD_PATTERN))
        .cast("bigint")
        .alias("size")
    )
    batch_starts = sequence(lit(0), col("count") - 1, lit(_MAX_COPIES_PER_RUN))
    copy_indices = sequence(
        "first", least(col("first") + _MAX_COPIES_PER_RUN, "count") - 1
    )
    return (
        docs.groupBy(_source_join_key(), "doc_id", version(), word_count)
        .count()
        .withColumn("first", explode(batch_starts))
        .repartition("origin", "doc_id", "version", "first")
        .select(
            "origin", "doc_id", "version", "size", explode(copy_indices).alias("copy")
        )
    )


def _integer_divide(dividend: Column, divisor: Column | int) -> Column:
    return call_function("div", dividend, lit(divisor))


def _with_targets(sources: DataFrame, total: float, max_epochs: int) -> DataFrame:
    """Add each source's `target` word count and its rounded value `quota`.

    Uses water-filling: the words per unit of weight are increased until no further source reaches its capacity.
    """
    weight = greatest("weight", lit(0.0))
    capacity = when(weight > 0, col("source_size") * max_epochs).otherwise(0)
    words_per_weight = 0.0
    while True:
        is_capped = capacity <= words_per_weight * weight
        corpus_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, capacity).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if (
            not uncapped_weight
            or (new_ratio := (total * corpus_words - capped_words) / uncapped_weight)
            <= words_per_weight
        ):
            break
        words_per_weight = new_ratio
    target = least(words_per_weight * weight, capacity.cast("double"))
    return sources.select(
        "origin",
        "source_size",
        target.alias("target"),
        floor(target + 0.5).alias("quota"),
    )


def _split_into_blocks(
    docs_with_quota: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Shuffle each source's documents and split them into spans at block boundaries, up to the source's quota."""
    last_epoch = _integer_divide(col("quota") - 1, col("source_size"))
    doc_epochs = (
        docs_with_quota.filter((col("size") > 0) & (col("quota") > 0))
        .select(
            "origin",
            *_DOCUMENT_KEY,
            "size",
            "quota",
            explode(sequence(lit(0), last_epoch)).alias("epoch"),
        )
        .withColumn("draw", xxhash64(lit(seed), "epoch", *_DOCUMENT_KEY))
    )
    chunk = shiftleft("epoch", _CHUNK_BITS) + shiftright("draw", 64 - _CHUNK_BITS)
    with_offsets = with_prior_sum(
        doc_epochs,
        "start",
        col("size"),
        Series(["origin"], ["draw", *_DOCUMENT_KEY], chunk),
    )
    start = col("start")
    end = least(col("start") + col("size"), "quota")
    block_ids = sequence(
        _integer_divide(start, block_words), _integer_divide(end - 1, block_words)
    )
    block_start = col("block") * block_words
    span_start = greatest(start, block_start)
    span_length = least(end, block_start + block_words) - span_start
    return (
        with_offsets.filter(start < col("quota"))
        .withColumn("block", explode(block_ids))
        .withColumns(
            {
                "position": span_start - block_start,
                "first_word": span_start - start,
                "words": span_length,
            }
        )
    )


def _assign_slots(sources: DataFrame, block_words: int) -> DataFrame:
    """Return each `slot` with its assigned source `origin` and its rank among that source's slots as `block`.

    The first 2 ** n points of the van der Corput sequence are a bit-reversal permutation of the n-bit integers. With
    weights measured in blocks, every source therefore gets exactly one slot per block.
    """
    n_blocks = _integer_divide(col("quota") + block_words - 1, block_words).alias(
        "blocks"
    )
    intervals = sources.filter(col("quota") > 0).select(
        "origin", n_blocks, xxhash64("origin").alias("draw")
    )
    source_order = Series([], ["draw", "origin"], shiftright("draw", 64 - _CHUNK_BITS))
    intervals = materialize(
        with_prior_sum(intervals, "low", col("blocks"), source_order)
    )
    n_bits = max((intervals.agg(F.sum("blocks")).first()[0] or 0) - 1, 1).bit_length()
    low = col("low")
    high = col("low") + col("blocks") - 1
    range_bins = explode(
        sequence(shiftright(low, _CELL_BITS), shiftright(high, _CELL_BITS))
    )
    slots = materialize(
        sources.sparkSession.range(2**n_bits)
        .toDF("slot")
        .withColumn(
            "point",
            conv(reverse(lpad(F.bin("slot"), n_bits, "0")), 2, 10).cast("bigint"),
        )
        .withColumn("cell", shiftright("point", _CELL_BITS))
        .join(intervals.withColumn("cell", range_bins).hint("shuffle_hash"), "cell")
        .filter(col("point").between(low, high))
        .select("origin", "slot")
    )
    chunk = shiftright("slot", max(n_bits - _CHUNK_BITS, 0))
    return with_prior_sum(slots, "block", lit(1), Series(["origin"], ["slot"], chunk))
