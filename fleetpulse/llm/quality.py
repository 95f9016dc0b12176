"""Quality filtering that keeps documents more similar to trusted text than to the raw corpus.

Trusted text and the whole corpus are each modelled as a multinomial over hashed token unigrams and bigrams (Xie and
others, "Data selection for language models via importance resampling", 2023). A document's score is its
log-likelihood ratio per n-gram. Scores are thresholded rather than resampled, so the result is deterministic. Only
built-in Spark functions are used.
"""

from dataclasses import dataclass
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_distinct,
    call_function,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    crc32,
    explode_outer,
    flatten,
    greatest,
    inline,
    least,
    length,
    lit,
    pmod,
    regexp_count,
    shiftleft,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from fleetpulse.llm.text import (
    WORD_PATTERN,
    typed_literal,
    has_word,
    lines,
    extract_all_matches,
    map_neighbour_pairs,
    empty_if_null,
)
from fleetpulse.plans.barrier import pushdown_barrier

# Punctuation runs are separate tokens because they are the most common feature of low-quality text.
_TOKEN_PATTERN = r"[^\s\p{Punct}]+|\p{Punct}+"
_SYMBOL_PATTERN = "[#*$%&|<>]"
# Log ratios (in nats) are stored as fixed-point integers so that their sums do not depend on summation order.
_FIXED_POINT_SCALE = 10_000
# Emitted in place of start offsets when two different windows that are adjacent in hash order have colliding hashes.
_COLLISION_SENTINEL = -1


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality filter.

    A document is rejected if it has fewer than `min_words` words, or if more than `max_repeat_percent` of its words
    are in repeated windows of `window_words` words. Otherwise it is kept if its score is at least `min_score`, which
    is negative by default so that text the models have no evidence about is kept.
    """

    min_words: int = 20
    window_words: int = 8
    max_repeat_percent: int = 30
    min_score: float = -0.25


def fit_log_ratios(
    docs_df: DataFrame, buckets: int = 2**15, smoothing: float = 5.0
) -> list[int]:
    """Fit log(P(bucket | trusted) / P(bucket | corpus)) per hash bucket from the `text` and `trusted` columns.

    Corpus counts are scaled to the trusted total before `smoothing` is added to both, so a bucket with little
    evidence is neutral. Without trusted text, every bucket is neutral. A null `trusted` flag is treated as false.
    """
    counts = (
        _with_token_hashes(docs_df.select("text", "trusted"))
        .select("trusted", explode_outer(_ngram_hashes()).alias("gram"))
        .groupBy((col("gram") % buckets).alias("bucket"))
        .agg(count_if("trusted").alias("trusted"), count("*").alias("raw"))
        .collect()
    )
    counts = [row for row in counts if row.bucket is not None]
    scale = sum(row.trusted for row in counts) / max(sum(row.raw for row in counts), 1)
    log_ratios = [0] * buckets
    for bucket, trusted_count, corpus_count in counts:
        log_ratios[bucket] = round(
            _FIXED_POINT_SCALE
            * log((trusted_count + smoothing) / (corpus_count * scale + smoothing))
        )
    return log_ratios


def score_quality(
    docs_df: DataFrame, log_ratios: list[int], rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return `doc_id`, quality metrics, `base_failed`, `kept` and `score` for each row, without a shuffle.

    - `n_words`, `word_chars`: number of words (split on ASCII whitespace) and their total length in code points.
    - `n_symbols`: number of characters in `#*$%&|<>`.
    - `n_dup_lines`: number of non-blank lines that duplicate an earlier line.
    - `n_repeat_words`: number of words in windows that occur more than once, including the first occurrence.

    Null or empty text gets 0 for every metric and the score, and is rejected. The score threshold is inclusive.
    Duplicate rows and null ids get no special handling. Long texts are not truncated, other columns are not read, and
    empty input returns no rows.
    """
    ratio_lookup = typed_literal(log_ratios, "array<int>")
    log_ratio_sum = aggregate(
        _ngram_hashes(),
        lit(0).cast("bigint"),
        lambda acc, x: acc + ratio_lookup[x % len(log_ratios)],
    )
    metrics = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": regexp_count(empty_if_null("text"), lit(_SYMBOL_PATTERN)),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(rules.window_words),
    }
    score = (
        log_ratio_sum / _FIXED_POINT_SCALE / greatest(2 * size("tokens") - 1, lit(1))
    ).alias("score")
    metrics_struct = struct(
        *(value.cast("bigint").alias(name) for name, value in metrics.items()), score
    )
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    fails_base_rules = (col("n_words") < rules.min_words) | is_repetitive
    passes_filter = ~fails_base_rules & (col("score") >= rules.min_score)
    tokenized_df = _with_token_hashes(docs_df.select("doc_id", "text")).withColumn(
        "words", pushdown_barrier(extract_all_matches("text", WORD_PATTERN))
    )
    return (
        _with_window_hashes(tokenized_df, rules.window_words)
        .withColumn("lines", pushdown_barrier(F.filter(lines("text"), has_word)))
        .select("doc_id", inline(array(metrics_struct)))
        .select(
            "doc_id",
            *metrics,
            fails_base_rules.alias("base_failed"),
            passes_filter.alias("kept"),
            "score",
        )
    )


def _with_token_hashes(docs_df: DataFrame) -> DataFrame:
    # Inside a higher-order function, crc32 is several times faster than Spark's hash functions.
    return docs_df.withColumn(
        "tokens",
        pushdown_barrier(
            transform(
                extract_all_matches("text", _TOKEN_PATTERN), lambda token: crc32(token)
            )
        ),
    )


def _ngram_hashes() -> Column:
    return concat(
        "tokens",
        map_neighbour_pairs(
            col("tokens"), lambda first, second: first * 1_000_003 + second
        ),
    )


def _with_window_hashes(rows: DataFrame, window_size: int) -> DataFrame:
    """Add a `windows` column with one hash per sliding window of `words`.

    Each step combines the hashes of two shorter windows, so the number of steps is logarithmic in `window_size`.
    """
    rows = rows.withColumn(
        "windows", pushdown_barrier(transform("words", lambda word: crc32(word)))
    )
    span = 1
    while span < window_size:
        step = min(span, window_size - span)
        combined_hashes = map_neighbour_pairs(
            col("windows"),
            lambda a, b: a.bitwiseXOR(shiftleft(b, 4 * step % 31 + 1)),
            step,
        )
        rows = rows.withColumn("windows", pushdown_barrier(combined_hashes))
        span = span + step
    return rows


def _count_repeated_words(window_size: int) -> Column:
    """Count the `words` covered by a window that occurs more than once.

    Most texts have no duplicate hashes in `windows` and short-circuit to 0. Otherwise each hash is packed with its
    start offset and sorted, making equal windows adjacent so that their words can be compared. A hash collision could
    separate two equal windows, so a text with a collision falls back to sorting by words. Each repeated window
    contributes its words up to the start of the next one, at most `window_size`.
    """
    num_windows = size("windows")
    hash_modulus = call_function("div", lit(2**62), num_windows).bitwiseOR(1)
    packed_hashes = sort_array(
        transform(
            "windows",
            lambda window_hash, start: pmod(window_hash, hash_modulus) * num_windows
            + start,
        )
    )

    def starts_if_equal(a: Column, b: Column) -> Column:
        same_words = F.slice("words", a % num_windows + 1, window_size) == F.slice(
            "words", b % num_windows + 1, window_size
        )
        return when(
            b - a < num_windows,
            when(same_words, array(a % num_windows, b % num_windows)).otherwise(
                lit([_COLLISION_SENTINEL])
            ),
        )

    def resolve_collisions(starts: Column) -> Column:
        return when(
            array_contains(starts, _COLLISION_SENTINEL),
            _find_exact_repeat_starts(window_size),
        ).otherwise(starts)

    candidate_starts = flatten(
        array_compact(map_neighbour_pairs(packed_hashes, starts_if_equal))
    )
    repeated_word_count = aggregate(
        sort_array(transform(array(candidate_starts), resolve_collisions)[0]),
        array(lit(0), lit(-window_size)).cast("array<bigint>"),
        lambda acc, start: array(
            acc[0] + least(start - acc[1], lit(window_size)), start
        ),
        lambda acc: acc[0],
    )
    return when(
        size(array_distinct("windows")) < num_windows, repeated_word_count
    ).otherwise(0)


def _find_exact_repeat_starts(window_size: int) -> Column:
    """Find the start offsets of repeated windows by comparing words instead of hashes. May return duplicates."""

    def to_window_struct(_: Column, start: Column) -> Column:
        return struct(
            F.slice("words", start + 1, window_size).alias("words"),
            start.cast("bigint").alias("start"),
        )

    def starts_if_equal(a: Column, b: Column) -> Column:
        return when(a["words"] == b["words"], array(a["start"], b["start"]))

    return flatten(
        array_compact(
            map_neighbour_pairs(
                sort_array(transform("windows", to_window_struct)), starts_if_equal
            )
        )
    )
