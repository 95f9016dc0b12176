import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from fleetpulse.llm import queries
from fleetpulse.llm.pigeonhole import (
    unpack_bits,
    allocate_thresholds,
    partition_correlated_bits,
    find_hamming_edges,
)
from fleetpulse.llm.simhash import group_near_duplicates, remove_near_duplicates
from tests.comparison import assert_same_rows, rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_prose
from tests.test_graphs import reference_components


def fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64(shingle, seed=42).intdigest() for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def brute_force_pairs(values, max_distance):
    values = np.array(values, np.uint64)
    return np.argwhere(
        np.bitwise_count(values[:, None] ^ values) <= max_distance
    ).tolist()


def test_near_duplicate_groups_match_brute_force(spark, typical):
    ids, texts = zip(
        *rows(queries.read(spark, typical, "documents").select("doc_id", "text"))
    )
    fingerprints = list(map(fingerprint, texts))
    groups = reference_components(brute_force_pairs(fingerprints, 3))
    expected = [
        (ids[i], f"{fingerprints[i]:016x}", min(ids[j] for j in group))
        for group in groups
        for i in group
    ]
    assert len(groups) < len(ids)
    assert sorted(rows(queries.near_duplicates(spark, typical))) == sorted(expected)


@pytest.mark.parametrize(
    ("distance", "partitions"), [(3, None), (3, 2), (3, 3), (1, 1), (5, None)]
)
def test_edges_preserve_components_with_chains_dense_cluster_and_skewed_bits(
    spark, distance, partitions
):
    rng = random.Random(1)

    def flip_random_bits(value, n_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    centre, values = rng.getrandbits(64), [0]
    for _ in range(1000):
        values.append(
            flip_random_bits(values[-1], rng.choice([distance, distance, distance + 1]))
        )
    values += [flip_random_bits(centre, rng.randint(1, 5)) for _ in range(1000)]
    values += [rng.getrandbits(22) * 0x400001 for _ in range(1000)]
    values = np.unique(np.array(values, np.uint64))
    signed = values.view(np.int64).tolist()
    fingerprints_df = spark.createDataFrame(pa.table({"fingerprint": signed}))
    edges = rows(
        find_hamming_edges(fingerprints_df, distance, partitions, tile_rows=64)
    )
    assert reference_components(edges) == reference_components(
        [
            (signed[a], signed[b])
            for a, b in brute_force_pairs(values, distance)
            if a != b
        ]
    )


def test_dense_cluster_yields_far_fewer_edges_than_matching_pairs(spark):
    hypercube_df = spark.range(2**10).toDF("fingerprint")
    edges = rows(find_hamming_edges(hypercube_df, 3))
    assert (
        reference_components(edges) == {frozenset(range(2**10))}
        and len(edges) < len(brute_force_pairs(range(2**10), 3)) / 10
    )


def test_allocates_minimum_cost_thresholds_covering_distance():
    costs = np.random.default_rng(1).exponential(size=(3, 4, 50)).cumsum(axis=1)
    candidates = [
        candidate
        for candidate in product(range(-1, 4), repeat=3)
        if sum(candidate) == 3 - 3 + 1
    ]
    for row, thresholds in enumerate(allocate_thresholds(costs).T):
        totals = {
            candidate: sum(costs[i, t, row] for i, t in enumerate(candidate) if t >= 0)
            for candidate in candidates
        }
        assert totals[tuple(thresholds)] == pytest.approx(min(totals.values()))


def test_correlated_bits_share_a_partition():
    rng = np.random.default_rng(1)
    correlated_bits = [3, 20, 41, 63]
    bits = np.c_[unpack_bits(rng.integers(0, 2**64, 4000, np.uint64)), np.ones(4000)]
    bits[:, correlated_bits] = bits[:, [3]]
    partitions = partition_correlated_bits(bits.T @ bits, 3)
    assert sorted(sum(partitions, [])) == list(range(64)) and set(
        correlated_bits
    ) <= set(partitions[0])


def test_handles_edge_case_rows(spark):
    long_text = generate_prose(random.Random(1), 30_000)
    records = [
        *EDGE_CASE_TEXTS,
        long_text,
        f"{long_text} and MORE",
        "TWO\twords",
        {"doc_id": None, "text": "One"},
    ]
    docs = documents(spark, [*records, {"doc_id": 4, "text": "one"}])
    fingerprints = [
        np.uint64(fingerprint(text)).view(np.int64).item()
        for _, text in rows(docs.select("doc_id", "text"))
    ]
    expected = zip(
        [*range(11), None, 4], fingerprints, [0, 0, 0, 0, 4, 5, 6, 7, 8, 8, 5, 4, 4]
    )
    assert_same_rows(rows(group_near_duplicates(docs)), list(expected))
    deduplicated_df = remove_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(
        rows(deduplicated_df.select("doc_id")),
        [(doc_id,) for doc_id in (0, 4, 5, 6, 7, 8)],
    )
    assert rows(group_near_duplicates(documents(spark, []))) == []


def test_keeps_one_row_per_group_with_duplicate_or_null_ids(spark):
    rng = random.Random(2)
    copied, distinct, same_id, null_id = (generate_prose(rng, 50) for _ in range(4))
    records = [
        (1, copied),
        (2, copied),
        (2, distinct),
        (3, same_id),
        (3, f" {same_id}"),
        (None, null_id),
        (None, f"{null_id} "),
    ]
    docs = documents(
        spark,
        [
            {"doc_id": doc_id, "text": text}
            for doc_id, text in [*records, *records, (None, copied)]
        ],
    )
    actual = rows(remove_near_duplicates(docs).select("doc_id", "text"))
    assert_same_rows(
        [(doc_id, text.strip()) for doc_id, text in actual],
        [(1, copied), (2, distinct), (3, same_id), (None, null_id)],
    )
    assert_same_rows(
        rows(remove_near_duplicates(docs.repartition(3)).select("doc_id", "text")),
        actual,
    )
