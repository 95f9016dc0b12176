import random

import pytest

from fleetpulse.llm import queries
from fleetpulse.llm.top_k import quantise_vector, top_k
from tests.comparison import column, rows
from tests.llm.definitions import run_reference_sql


def create_vectors_df(spark, records):
    return spark.createDataFrame(
        records, "vec_id bigint, vector array<bigint>"
    ).selectExpr("*", "0 as low", "0 as score")


def brute_force_top_k(query_vectors, corpus, k):
    expected = []
    for query_id, query in query_vectors:
        scores = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in corpus
            if vec_id != query_id
        )
        expected += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scores[:k], 1)
        ]
    return sorted(expected)


def test_nearest_vectors_match_reference_sql(spark, typical):
    assert sorted(rows(queries.nearest_vectors(spark, typical))) == run_reference_sql(
        typical, queries.NEAREST_VECTORS_SQL
    )


def test_handles_ties_and_duplicate_vectors_across_tiles_and_refinements(spark):
    rng = random.Random(1)
    corpus = [
        (vec_id, [3, 3, 3] if vec_id % 3 == 0 else rng.choices(range(-4, 5), k=3))
        for vec_id in range(-50, 250)
    ]
    rng.shuffle(corpus)
    query_vectors = [*corpus[:25], (999, [0, 0, 0])]
    result_df = top_k(
        create_vectors_df(spark, query_vectors),
        create_vectors_df(spark, corpus),
        k=7,
        bins=5,
        tile=(4, 16),
    )
    assert sorted(rows(result_df)) == brute_force_top_k(query_vectors, corpus, 7)


def test_handles_edge_case_vectors(spark):
    valid = [
        (1, [2**29 + 1, 1]),
        (2, [2**29 + 3, 1]),
        (3, [2**29 + 3]),
        (4, []),
        (5, [-1, 0, 9]),
    ]
    corpus_df = create_vectors_df(
        spark, [*valid, valid[1], (6, None), (7, [1, None]), (None, [1])]
    )
    assert sorted(
        rows(top_k(corpus_df, corpus_df, k=9, bins=2**16))
    ) == brute_force_top_k(valid, [*valid, valid[1]], 9)


def test_returns_no_rows_without_candidates_and_raises_on_overflow(spark):
    single_df, empty_df, overflow_df = (
        create_vectors_df(spark, records)
        for records in ([(1, [1])], [], [(1, [2**40])])
    )
    assert (
        rows(top_k(single_df, single_df, 3))
        == rows(top_k(single_df, empty_df, 3))
        == rows(top_k(empty_df, single_df, 3))
        == []
    )
    with pytest.raises(ValueError, match="64 bits"):
        top_k(overflow_df, overflow_df, 3)


def test_only_finite_vectors_are_quantised(spark):
    vectors = [[0.5, -0.001], [], None, [1.0, None], [float("nan")], [float("-inf")]]
    embeddings = spark.createDataFrame(
        [(vector,) for vector in vectors], "embedding array<float>"
    )
    assert column(
        embeddings.select(quantise_vector("embedding", 256).alias("v")), "v"
    ) == [[128, -1], [], *[None] * 4]
