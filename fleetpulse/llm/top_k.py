"""Exact top-k inner product search, using histogram-based selection instead of sorting.

Each pair of a query block and a corpus block forms a tile, which a task scores with one matrix multiplication. The
score matrices are never shuffled. Each pass emits only histogram counts, which are summed to narrow the range
containing each query's k-th score until it is a single value. A final pass emits the scores at or above that value.
"""

from collections.abc import Callable, Iterator
from functools import reduce
from io import BytesIO
from math import ceil, isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
)

from fleetpulse.llm.batches import limit_arrow_batch_size
from fleetpulse.session import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

Block = dict[str, np.ndarray]


def quantise_vector(vector: Column | str, scale: int) -> Column:
    """Return floor(scale * x) for each component, or null if the vector is null or has a null or non-finite value."""
    is_finite = forall(
        vector, lambda x: coalesce(F.abs(x.cast("double")) < float("inf"), lit(False))
    )
    return when(is_finite, transform(vector, lambda x: floor(x.cast("double") * scale)))


def top_k(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    bins: int = 1024,
    tile: tuple[int, int] = (256, 4096),
) -> DataFrame:
    """Return `query_id`, `rank`, `vec_id` and `score` for up to `k` highest-scoring corpus rows per query.

    Both inputs need `vec_id` and an integer array `vector`. Ties are broken by the smaller `vec_id`, and self-matches
    are excluded. Rows with a null id, vector or component are dropped, and shorter vectors are zero-padded. Duplicate
    corpus rows are separate candidates; duplicate query ids are deduplicated, keeping the minimum vector. Other
    columns are not read, and the result is empty if either input is empty.

    Raises `ValueError` if the vector norms are large enough that a score could overflow 64 bits.
    """
    limit_arrow_batch_size(corpus.sparkSession)
    corpus_blocks_df = materialize(_pack_blocks(_filter_valid_vectors(corpus), tile[1]))
    queries = materialize(
        _filter_valid_vectors(queries)
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )
    max_norms = [
        blocks_df.agg(F.max("length")).first()[0] or 0
        for blocks_df in (corpus_blocks_df, _pack_blocks(queries, tile[0]))
    ]
    score_bound = ceil(max_norms[0] * max_norms[1] * (1 + 1e-9))
    if score_bound >= 2**61:
        raise ValueError(
            "The inner products of these vectors may not fit into 64 bits."
        )

    def map_tiles(
        ranges_df: DataFrame, tile_fn: Callable[..., dict], schema: str
    ) -> DataFrame:
        # Sort so that a retried task packs identical blocks.
        active_queries_df = ranges_df.join(queries, "vec_id").sortWithinPartitions(
            "vec_id"
        )
        return _score_tiles(
            _pack_blocks(active_queries_df, tile[0]),
            corpus_blocks_df,
            tile_fn,
            schema,
            score_bound < 2**53,
        )

    # Invariant: `needed` of a query's top-k scores lie in [`low`, `high`], and the rest are above `high`.
    initial_range = {
        "low": lit(-score_bound),
        "high": lit(score_bound),
        "needed": lit(k),
    }
    ranges_df, converged_dfs = (
        queries.select(
            "vec_id",
            *(x.cast("bigint").alias(name) for name, x in initial_range.items()),
        ),
        [],
    )
    while True:
        converged_dfs.append(ranges_df.filter(col("low") == col("high")))
        ranges_df = ranges_df.filter(col("low") < col("high"))
        if ranges_df.isEmpty():
            break
        histogram_schema = (
            "vec_id bigint, low bigint, high bigint, needed bigint, n bigint"
        )
        ranges_df = materialize(
            _narrow_score_ranges(
                map_tiles(
                    ranges_df,
                    lambda *tile_args: _build_tile_histograms(*tile_args, bins),
                    histogram_schema,
                )
            )
        )
    candidates_df = map_tiles(
        reduce(DataFrame.union, converged_dfs),
        _select_top_candidates,
        "query_id bigint, vec_id bigint, score bigint",
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(col("rank") <= k)


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    rows = rows.select(
        col("vec_id").cast("bigint"), col("vector").cast("array<bigint>")
    ).dropna()
    return rows.filter(forall("vector", lambda x: x.isNotNull()))


def _pack_blocks(rows: DataFrame, block_size: int) -> DataFrame:
    """Serialise vectors into blocks of up to `block_size` rows, each sorted by id.

    Each output row holds the serialised `block`, its smallest id (`first`) and its largest L2 norm (`length`).
    """

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), block_size):
                chunk = batch.slice(start, block_size).sort_by("vec_id")
                dims = pc.list_value_length(chunk["vector"]).to_numpy()
                values = chunk["vector"].flatten().to_numpy()
                int16_values = values.astype(np.int16)
                matrix = np.zeros(
                    (len(chunk), dims.max()),
                    np.int16 if (int16_values == values).all() else np.int64,
                )
                matrix[np.arange(dims.max()) < dims[:, None]] = values
                other_columns = {
                    name: chunk[name].to_numpy()
                    for name in chunk.schema.names
                    if name != "vector"
                }
                np.savez(buffer := BytesIO(), vector=matrix, **other_columns)
                max_norm = np.linalg.norm(matrix.astype(float), axis=1).max()
                yield pa.record_batch(
                    {
                        "first": chunk["vec_id"][:1],
                        "length": [max_norm],
                        "block": [buffer.getvalue()],
                    }
                )

    return rows.mapInArrow(pack_batches, "first bigint, length double, block binary")


def _score_tiles(
    queries: DataFrame,
    corpus: DataFrame,
    tile_fn: Callable[..., dict],
    schema: str,
    fits_double: bool,
) -> DataFrame:
    """Score every tile and return the rows that `tile_fn` produces from its queries, corpus ids and scores.

    Each block is hashed to one row or column of a square task grid and replicated along it, so it is shuffled once
    per grid cell in that row or column rather than once per tile.
    """
    num_partitions = int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    grid_size = isqrt(num_partitions - 1) + 1
    hashed_index = pmod(F.hash("first"), lit(grid_size))
    all_indices = explode(sequence(lit(0), lit(grid_size - 1)))
    queries = queries.select(
        hashed_index.alias("row"),
        all_indices.alias("column"),
        col("block").alias("queries"),
    )
    corpus = corpus.select(
        all_indices.alias("row"),
        hashed_index.alias("column"),
        col("block").alias("corpus"),
    )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_pair in zip(batch["queries"], batch["corpus"]):
                query_block, corpus_block = (
                    dict(np.load(BytesIO(block.as_py()))) for block in block_pair
                )
                dim = min(
                    query_block["vector"].shape[1], corpus_block["vector"].shape[1]
                )
                # Matrix multiplication is much faster with doubles, which are exact for integers of up to 53 bits.
                query_matrix, corpus_matrix = (
                    x["vector"][:, :dim].astype(float if fits_double else int)
                    for x in (query_block, corpus_block)
                )
                scores = (query_matrix @ corpus_matrix.T).astype(np.int64)
                scores[query_block["vec_id"][:, None] == corpus_block["vec_id"]] = -(
                    2**62
                )
                yield pa.record_batch(
                    tile_fn(query_block, corpus_block["vec_id"], scores)
                )

    left_df, right_df = (
        df.repartition(num_partitions, "row", "column") for df in (queries, corpus)
    )
    return (
        left_df.join(right_df.hint("merge"), ["row", "column"])
        .select("queries", "corpus")
        .mapInArrow(score_batches, schema)
    )


def _build_tile_histograms(
    queries: Block, _: np.ndarray, scores: np.ndarray, bins: int
) -> dict:
    """Build a histogram of a tile's scores over each query's current range.

    Bins with at least `needed` in-range scores above them in this tile cannot affect the result and are pruned.
    """
    low = queries["low"]
    high = queries["high"]
    needed = queries["needed"]
    bin_width = (high - low) // bins + 1
    in_range = (scores >= low[:, None]) & (scores <= high[:, None])
    counts = np.array(
        [
            np.bincount((row[mask] - lower) // width, minlength=bins)
            for row, mask, lower, width in zip(scores, in_range, low, bin_width)
        ]
    )
    counts_above = counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)
    query_idx, bin_idx = np.nonzero((counts > 0) & (counts_above < needed[:, None]))
    bin_start = low[query_idx] + bin_idx * bin_width[query_idx]
    bin_bounds = {
        "low": bin_start,
        "high": np.minimum(bin_start + bin_width[query_idx] - 1, high[query_idx]),
    }
    return {
        "vec_id": queries["vec_id"][query_idx],
        **bin_bounds,
        "needed": needed[query_idx],
        "n": counts[query_idx, bin_idx],
    }


def _narrow_score_ranges(histograms_df: DataFrame) -> DataFrame:
    """Sum the tile histograms and narrow each query's range to the lowest bin containing one of its top-k scores."""
    higher_bins_window = (
        Window.partitionBy("vec_id")
        .orderBy(desc("low"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        histograms_df.groupBy("vec_id", "low", "high", "needed")
        .agg(F.sum("n").alias("n"))
        .withColumn(
            "needed",
            col("needed") - coalesce(F.sum("n").over(higher_bins_window), lit(0)),
        )
        .filter(col("needed") > 0)
        .groupBy("vec_id")
        .agg(*(F.min(name).alias(name) for name in ("low", "high", "needed")))
    )


def _select_top_candidates(queries: Block, ids: np.ndarray, scores: np.ndarray) -> dict:
    """Select the candidates scoring above each query's k-th score, plus up to `needed` ties, smallest ids first."""
    is_tied = scores == queries["low"][:, None]
    is_selected = (scores > queries["low"][:, None]) | (
        is_tied & (is_tied.cumsum(axis=1) <= queries["needed"][:, None])
    )
    query_idx, candidate_idx = np.nonzero(is_selected)
    return {
        "query_id": queries["vec_id"][query_idx],
        "vec_id": ids[candidate_idx],
        "score": scores[query_idx, candidate_idx],
    }
