"""Hamming-distance similarity join over 64-bit fingerprints, using the generalised pigeonhole principle.

Split the bits into m partitions and assign thresholds that sum to max_distance - m + 1, where -1 skips a partition.
Two fingerprints within the maximum distance are then within the threshold on at least one partition (Qin and others,
"GPH", 2018). Any such allocation finds every match, so each fingerprint uses the one with the lowest estimated cost:
it probes selective partitions with a large radius and avoids skewed ones. Estimates affect only cost, never results.
"""

from collections.abc import Callable, Iterator
from itertools import combinations
from math import comb, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.batches import slice_by_size
from fleetpulse.session import register_pickle_by_value

register_pickle_by_value(__name__)

_CELL_BITS = 16
_NUM_CELLS = 2**_CELL_BITS
# Shuffling one probe costs about as much as verifying this many candidates.
_PROBE_COST = 50
_MAX_BATCH_ROWS = 2**19


def find_hamming_edges(
    fingerprints_df: DataFrame,
    max_distance: int,
    num_partitions: int | None = None,
    tile_rows: int = 2048,
) -> DataFrame:
    """Return `src`/`dst` edges connecting exactly the distinct fingerprints that match directly or transitively.

    Two fingerprints match if their Hamming distance is at most `max_distance`. Every match is verified, but each task
    emits only a spanning forest of its matches, so the edge count is linear in the size of a near-duplicate cluster.
    Skewed buckets are split into tiles of about `tile_rows` rows per side. By default, each bit partition is a few
    bits wider than log2 of the fingerprint count, so most buckets are empty.
    """
    cooccurrences = _count_bit_cooccurrences(fingerprints_df)
    num_fingerprints = int(cooccurrences[64, 64])
    num_partitions = num_partitions or min(
        max(int(64 / (log2(num_fingerprints + 2) + 2)), 2), max_distance + 1
    )
    partitions = partition_correlated_bits(cooccurrences, num_partitions)
    estimates_bc = fingerprints_df.sparkSession.sparkContext.broadcast(
        _estimate_candidate_counts(
            fingerprints_df, partitions, num_fingerprints, max_distance
        )
    )

    def emit_entries_and_probes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _index_and_probe(
                _fingerprints_as_uint64(batch),
                partitions,
                estimates_bc.value,
                tile_rows,
            )

    return (
        fingerprints_df.select("fingerprint")
        .mapInArrow(
            emit_entries_and_probes, "tile bigint, probing boolean, fingerprint bigint"
        )
        .repartition("tile")
        # Sort on all columns so that a retried task emits the same spanning forest.
        .sortWithinPartitions("tile", "probing", "fingerprint")
        .mapInArrow(
            lambda batches: _verify_candidates(batches, max_distance),
            "src bigint, dst bigint",
        )
    )


def unpack_bits(values: np.ndarray) -> np.ndarray:
    """Unpack each value into a row of 64 bits, least significant bit first."""
    return np.unpackbits(
        values.astype("<u8").view(np.uint8), bitorder="little"
    ).reshape(-1, 64)


def partition_correlated_bits(
    cooccurrences: np.ndarray, num_partitions: int
) -> list[list[int]]:
    """Greedily group correlated bits into `num_partitions` partitions of near-equal width.

    This concentrates skew in a few partitions, which threshold allocation can avoid, and keeps the others selective.
    """
    moments = cooccurrences / max(cooccurrences[64, 64], 1)
    covariance = moments[:64, :64] - np.outer(moments[64, :64], moments[64, :64])
    std_products = np.sqrt(np.outer(covariance.diagonal(), covariance.diagonal()))
    # Constant bits carry no information, so treat them as correlated to group them together.
    is_constant = covariance.diagonal() <= 0
    correlation = np.abs(covariance) / std_products.clip(1e-12) + np.outer(
        is_constant, is_constant
    )
    np.fill_diagonal(correlation, 0)
    unassigned, partitions = list(range(64)), []
    for remaining in range(num_partitions, 0, -1):
        width = len(unassigned) // remaining
        bits = [
            unassigned.pop(
                correlation[np.ix_(unassigned, unassigned)].max(axis=1).argmax()
            )
        ]
        while len(bits) < width:
            bits.append(
                unassigned.pop(
                    correlation[np.ix_(unassigned, bits)].sum(axis=1).argmax()
                )
            )
        partitions.append(bits)
    return partitions


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Return thresholds per partition and fingerprint that minimise total `costs[partition, threshold, fingerprint]`.

    A threshold t consumes t + 1 units from a budget of max_distance + 1. Dynamic programming over the partitions
    tracks the minimum cost for each number of units consumed.
    """
    _, budget, num_fingerprints = costs.shape
    costs = np.pad(costs, ((0, 0), (1, 0), (0, 0)))
    min_costs, choices = (
        np.r_[
            np.zeros((1, num_fingerprints)), np.full((budget, num_fingerprints), np.inf)
        ],
        [],
    )
    for partition_costs in costs:
        options = [
            min_costs[used::-1] + partition_costs[: used + 1]
            for used in range(budget + 1)
        ]
        min_costs = np.array([option.min(axis=0) for option in options])
        choices.append(np.array([option.argmin(axis=0) for option in options]))
    remaining = np.full(num_fingerprints, budget)
    thresholds = []
    for choice in reversed(choices):
        allocated = choice[remaining, np.arange(num_fingerprints)]
        thresholds.append(allocated - 1)
        remaining -= allocated
    return np.array(thresholds[::-1])


def _fingerprints_as_uint64(batch: pa.RecordBatch) -> np.ndarray:
    return batch["fingerprint"].to_numpy().view(np.uint64)


def _extract_partition_keys(fingerprints: np.ndarray, bits: list[int]) -> np.ndarray:
    return sum(
        (fingerprints >> bit & 1) << position for position, bit in enumerate(bits)
    )


def _fold_keys_to_cells(keys: np.ndarray) -> np.ndarray:
    """XOR-fold keys into histogram cell indices. Folding never increases the Hamming distance between two keys."""
    keys = keys ^ keys >> 2 * _CELL_BITS
    return ((keys ^ keys >> _CELL_BITS) % _NUM_CELLS).astype(np.intp)


def _bit_flip_masks(width: int, radius: int) -> np.ndarray:
    """Return every `width`-bit mask with exactly `radius` bits set."""
    return np.array(
        [
            sum(set_bits)
            for set_bits in combinations([1 << bit for bit in range(width)], radius)
        ],
        np.uint64,
    )


def _sum_batch_counts(
    fingerprints_df: DataFrame, count_fn: Callable[[np.ndarray], np.ndarray], size: int
) -> np.ndarray:
    """Apply `count_fn`, which returns `size` counts, to each batch of fingerprints and sum the results."""

    def sum_partition_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = sum(
            (count_fn(_fingerprints_as_uint64(batch)).ravel() for batch in batches),
            np.zeros(size),
        ).astype(np.int64)
        yield pa.record_batch(
            {"place": np.flatnonzero(counts), "n": counts[counts > 0]}
        )

    partial_counts_df = fingerprints_df.select("fingerprint").mapInArrow(
        sum_partition_counts, "place bigint, n bigint"
    )
    totals = partial_counts_df.groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    return np.bincount(totals["place"].to_numpy(), totals["n"].to_numpy(), size)


def _count_bit_cooccurrences(fingerprints_df: DataFrame) -> np.ndarray:
    """Count the fingerprints that have each pair of bits set. An always-set 65th bit provides the totals."""

    def count_bit_pairs(fingerprints: np.ndarray) -> np.ndarray:
        bits = np.c_[unpack_bits(fingerprints), np.ones(len(fingerprints))]
        return bits.T @ bits

    return _sum_batch_counts(fingerprints_df, count_bit_pairs, 65 * 65).reshape(65, 65)


def _estimate_candidate_counts(
    fingerprints_df: DataFrame,
    partitions: list[list[int]],
    num_fingerprints: int,
    max_distance: int,
) -> np.ndarray:
    """Estimate candidate counts by partition, threshold and histogram cell of the probe key.

    Each estimate is the count under a uniform distribution, plus the excess of significantly skewed cells within the
    threshold.
    """

    def build_histograms(fingerprints: np.ndarray) -> np.ndarray:
        return np.array(
            [
                np.bincount(
                    _fold_keys_to_cells(_extract_partition_keys(fingerprints, bits)),
                    minlength=_NUM_CELLS,
                )
                for bits in partitions
            ]
        )

    estimates, cells = [], np.arange(_NUM_CELLS)
    for bits, counts in zip(
        partitions,
        _sum_batch_counts(
            fingerprints_df, build_histograms, len(partitions) * _NUM_CELLS
        ).reshape(-1, _NUM_CELLS),
    ):
        mean = num_fingerprints / min(2 ** len(bits), _NUM_CELLS)
        excess_by_radius = np.zeros((max_distance + 1, _NUM_CELLS))
        excess_by_radius[0] = np.where(
            counts > mean + 5 * np.sqrt(mean + 1), counts - mean, 0
        )
        for bit in range(_CELL_BITS):
            excess_by_radius[1:] += excess_by_radius[:-1, cells ^ 1 << bit]
        uniform_counts = [
            [num_fingerprints * comb(len(bits), radius) / 2 ** len(bits)]
            for radius in range(max_distance + 1)
        ]
        estimates.append((excess_by_radius + uniform_counts).cumsum(axis=0))
    return np.array(estimates, np.float32)


def _index_and_probe(
    fingerprints: np.ndarray,
    partitions: list[list[int]],
    estimates: np.ndarray,
    tile_rows: int,
) -> Iterator[pa.RecordBatch]:
    """Emit an index entry per fingerprint and partition, plus probes for the buckets within the allocated threshold."""
    keys_by_partition = [
        _extract_partition_keys(fingerprints, bits) for bits in partitions
    ]
    candidate_counts = np.array(
        [
            partition_estimates[:, _fold_keys_to_cells(keys)]
            for partition_estimates, keys in zip(estimates, keys_by_partition)
        ]
    )
    probe_counts = np.cumsum(
        [
            [comb(len(bits), r) for r in range(estimates.shape[1])]
            for bits in partitions
        ],
        axis=1,
    )
    thresholds = allocate_thresholds(
        candidate_counts + _PROBE_COST * probe_counts[:, :, None]
    )
    for partition_idx, (keys, partition_estimates) in enumerate(
        zip(keys_by_partition, estimates)
    ):
        yield from _assign_tiles(
            fingerprints, keys, False, partition_idx, partition_estimates, tile_rows
        )
        for radius in range(thresholds[partition_idx].max() + 1):
            probe_idx = np.flatnonzero(thresholds[partition_idx] >= radius)
            masks = _bit_flip_masks(len(partitions[partition_idx]), radius)
            for chunk in slice_by_size(
                np.full(len(probe_idx), len(masks)), _MAX_BATCH_ROWS
            ):
                buckets = (keys[probe_idx[chunk], None] ^ masks).ravel()
                yield from _assign_tiles(
                    fingerprints[probe_idx[chunk]].repeat(len(masks)),
                    buckets,
                    True,
                    partition_idx,
                    partition_estimates,
                    tile_rows,
                )


def _assign_tiles(
    fingerprints: np.ndarray,
    buckets: np.ndarray,
    is_probe: bool,
    partition_idx: int,
    estimates: np.ndarray,
    tile_rows: int,
) -> Iterator[pa.RecordBatch]:
    """Assign index entries or probes to tiles, salting skewed buckets.

    Each bucket is a grid of tiles, usually 1x1. An entry is replicated across one row and a probe across one column,
    so each entry-probe pair shares exactly one tile.
    """
    expected_counts = estimates[:2, _fold_keys_to_cells(buckets)]
    num_rows = (expected_counts[0] // tile_rows).astype(np.intp) + 1
    num_columns = (expected_counts[-1] // tile_rows).astype(np.intp) + 1
    hashes = (fingerprints * np.uint64(0x9E3779B97F4A7C15) >> 33).astype(np.intp)
    salts, replica_counts = (
        (hashes % num_columns, num_rows)
        if is_probe
        else (hashes % num_rows, num_columns)
    )
    for chunk in slice_by_size(replica_counts, _MAX_BATCH_ROWS):
        source_idx, replica_idx = _expand_counts(replica_counts, chunk)
        row, column = (
            (replica_idx, salts[source_idx])
            if is_probe
            else (salts[source_idx], replica_idx)
        )
        # Tile id collisions are harmless: the colliding tiles are verified together.
        tile_ids = buckets[source_idx].view(np.int64) + (
            (row * num_columns[source_idx] + column) * 64 + partition_idx << 32
        )
        probe_flags = np.full(len(source_idx), is_probe)
        yield pa.record_batch(
            {
                "tile": tile_ids,
                "probing": probe_flags,
                "fingerprint": fingerprints[source_idx].view(np.int64),
            }
        )


def _expand_counts(counts: np.ndarray, chunk: slice) -> tuple[np.ndarray, np.ndarray]:
    """Repeat each index in `chunk` by its count, and return the indices with each repeat's zero-based offset."""
    counts = counts[chunk]
    indices = np.arange(chunk.start, chunk.stop).repeat(counts)
    return indices, np.arange(len(indices)) - (np.cumsum(counts) - counts).repeat(
        counts
    )


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Compare each tile's probes with its index entries and emit a spanning forest of the matches.

    Entries must precede probes within a tile. Only the last tile's entries are buffered between batches.
    """
    buffered_entries = []
    for batch in batches:
        batch = pa.concat_batches([*buffered_entries, batch])
        tile_ids = batch["tile"].to_numpy()
        is_probe = batch["probing"].to_numpy(zero_copy_only=False)
        entries = _fingerprints_as_uint64(batch)[~is_probe]
        probes = _fingerprints_as_uint64(batch)[is_probe]
        entry_tile_ids = tile_ids[~is_probe]
        entry_starts = np.searchsorted(entry_tile_ids, tile_ids[is_probe])
        entry_counts = (
            np.searchsorted(entry_tile_ids, tile_ids[is_probe], "right") - entry_starts
        )
        for chunk in slice_by_size(entry_counts, _MAX_BATCH_ROWS):
            probe_idx, offsets = _expand_counts(entry_counts, chunk)
            left = probes[probe_idx]
            right = entries[entry_starts[probe_idx] + offsets]
            # Each match is found in both directions, so keep only one.
            is_match = (left > right) & (np.bitwise_count(left ^ right) <= max_distance)
            yield _build_spanning_forest(
                left[is_match].view(np.int64), right[is_match].view(np.int64)
            )
        buffered_entries = [batch.filter((tile_ids == tile_ids[-1]) & ~is_probe)]


def _build_spanning_forest(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    """Return an edge from each non-root node to its root, the smallest node in its connected component."""
    nodes, endpoints = np.unique(np.r_[src, dst], return_inverse=True)
    (src, dst), root = endpoints.reshape(2, -1), np.arange(len(nodes))
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root != root[root]).any():
            root = root[root]
    is_non_root = nodes != nodes[root]
    return pa.record_batch({"src": nodes[is_non_root], "dst": nodes[root][is_non_root]})
