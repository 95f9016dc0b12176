from collections import Counter

import pytest

from fleetpulse.llm import subsets
from tests.comparison import assert_same_rows, rows


@pytest.mark.parametrize("words", [1, 2**18], ids=["full filter", "sparse filter"])
def test_sparse_join_matches_left_join_regardless_of_filter_saturation(
    spark, monkeypatch, words
):
    monkeypatch.setattr(subsets, "_FILTER_WORDS", words)
    left = spark.range(900).selectExpr("nullif(id % 800, 5) as key")
    right = spark.range(0, 2000, 3).selectExpr(
        "int(nullif(id, 6)) as key", "id as extra"
    )
    assert_same_rows(
        rows(subsets.sparse_left_join(left, right, "key")),
        rows(left.join(right, "key", "left")),
    )


def test_sample_is_capped_per_class_and_independent_of_partitioning(spark):
    docs = spark.range(5000).selectExpr(
        "id as doc_id", "if(id < 7, 'rare', if(id < 9, null, 'common')) as rank"
    )
    counts = subsets.count_rows_per_class(docs, "rank", 2)
    first, second = (
        sorted(rows(subsets.sample_per_class(docs.repartition(n), "rank", counts, 100)))
        for n in (1, 5)
    )
    assert first == second and Counter(label for _, label in first) == {
        "common": 100,
        "rare": 7,
    }
    with pytest.raises(ValueError, match="more than 1 "):
        subsets.count_rows_per_class(docs, "rank", 1)
