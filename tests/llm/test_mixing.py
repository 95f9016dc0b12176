import random
from collections import Counter, defaultdict

import pytest

from fleetpulse.llm.mixing import mix_sources, materialize_mix
from fleetpulse.llm.queries import build_standard_mix
from tests.comparison import assert_same_rows, column, collect_records, rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents


def weights(spark, **source_weights):
    return spark.createDataFrame(
        list(source_weights.items()), "source string, weight int"
    )


def reference_mixing_targets(sizes):
    """Compute the standard mix targets by iteratively redistributing the excess from capped sources."""
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weight = {source: (5, 2, 1)[rank % 3] for rank, source in enumerate(sources)}
    targets = {}
    while True:
        remaining_budget, uncapped = (
            1.5 * sum(sizes.values()) - sum(targets.values()),
            sizes.keys() - targets.keys(),
        )
        shares = {
            source: remaining_budget * weight[source] / sum(map(weight.get, uncapped))
            for source in uncapped
        }
        if not (
            capped := {
                source: 2 * sizes[source]
                for source in uncapped
                if shares[source] > 2 * sizes[source]
            }
        ):
            return targets | shares
        targets |= capped


def test_sources_reach_targets_regardless_of_partitioning(spark):
    rng = random.Random(1)
    sources = ["hot"] * 9 + ["", "B", "a", "ｚ", "𝒳", None]
    records = [
        {"text": "w " * rng.randrange(200), "source": rng.choice(sources)}
        for _ in range(300)
    ]
    records += [{"text": text, "source": "odd"} for text in EDGE_CASE_TEXTS] + [
        {"text": None, "source": "wordless"}
    ]
    records += [{"text": "w\n" * 20_000, "source": "one long"}]
    docs = documents(spark, records)
    sizes = Counter()
    sampled_words = Counter()
    doc_sizes = [len((row["text"] or "").encode().split()) for row in records]
    for row, size in zip(records, doc_sizes):
        sizes[row["source"]] += size
    actual = collect_records(build_standard_mix(docs).documents.orderBy("doc_id"))
    targets = reference_mixing_targets(sizes)
    assert [row["size"] for row in actual] == doc_sizes
    for row in actual:
        sampled_words[row["source"]] += row["taken"]
        assert (row["source_size"], row["target"]) == (
            sizes[row["source"]],
            pytest.approx(targets[row["source"]]),
        )
        epochs = row["target"] / max(row["source_size"], 1)
        assert (
            int(epochs) * row["size"]
            <= row["taken"]
            <= min(int(epochs) + 1, 2) * row["size"]
        )
    assert all(
        abs(sampled_words[source] - target) <= 0.5 for source, target in targets.items()
    )
    assert (
        collect_records(
            build_standard_mix(docs.repartition(3)).documents.orderBy("doc_id")
        )
        == actual
    )


def test_schedule_fills_blocks_and_respects_weights_in_every_prefix(spark):
    docs = documents(
        spark,
        [
            {"text": "w " * (7 + doc_id % 13), "source": "abc"[doc_id % 3]}
            for doc_id in range(780)
        ],
    )
    mix = mix_sources(docs, weights(spark, a=5, b=2, c=1), block_words=10)
    blocks = defaultdict(list)
    word_offsets = Counter()
    for segment in collect_records(mix.schedule.orderBy("slot", "position")):
        assert segment["position"] == sum(
            previous["words"] for previous in blocks[segment["slot"]]
        )
        assert (
            segment["first_word"] == word_offsets[segment["doc_id"], segment["epoch"]]
        )
        word_offsets[segment["doc_id"], segment["epoch"]] += segment["words"]
        blocks[segment["slot"]].append(segment)
    assert (
        sum(
            sum(segment["words"] for segment in block) != 10
            for block in blocks.values()
        )
        <= 3
    )
    block_counts = Counter()
    for n_blocks, block in enumerate(blocks.values(), 1):
        [source] = {segment["source"] for segment in block}
        block_counts[source] += 1
        assert all(
            abs(block_counts[name] - n_blocks * weight / 8) < 4
            for name, weight in zip("abc", (5, 2, 1))
        )
    scheduled_ids = [
        doc_id for doc_id, epoch in word_offsets if doc_id % 3 == 0 and epoch == 0
    ]
    assert scheduled_ids != sorted(scheduled_ids)


def test_materialized_mix_preserves_schema_and_handles_edge_case_rows(spark):
    records = [
        {"text": "a b", "source": "twice"},
        {"text": "c d e", "source": "unweighted"},
        {"source": "twice"},
    ]
    docs = documents(
        spark, [*records, *[{"doc_id": None, "text": "f", "source": "twice"}] * 2]
    )
    mix = mix_sources(docs, weights(spark, twice=1), total=9)
    assert_same_rows(
        rows(mix.documents.select("doc_id", "taken")),
        [(0, 4), (1, 0), (2, 0), (None, 2), (None, 2)],
    )
    mixed_df = materialize_mix(docs, mix)
    assert (mixed_df.dtypes, sorted(column(mixed_df, "text"))) == (
        docs.dtypes,
        ["a b"] * 2 + ["f"] * 4,
    )


def test_counts_all_rows_with_duplicate_or_null_ids(spark):
    duplicate_rows = [{"doc_id": 1, "text": "a b", "source": "x"}] * 20_000
    null_id_rows = [
        {"doc_id": None, "text": "w " * size, "source": "x"} for size in range(1, 41)
    ]
    docs = documents(
        spark,
        [
            *duplicate_rows,
            *null_id_rows,
            {"doc_id": 1, "text": "c d e f", "source": "x"},
        ],
    )
    actual = collect_records(build_standard_mix(docs).documents)
    assert Counter(row["size"] for row in actual) == Counter(
        [2] * 20_000 + [*range(1, 41), 4]
    )
    assert {(row["source_size"], row["target"]) for row in actual} == {(40_824, 61_236)}
    assert sum(row["taken"] for row in actual) == 61_236
    assert all(row["size"] <= row["taken"] <= 2 * row["size"] for row in actual)


def test_empty_corpus_returns_empty_mix(spark):
    assert rows(build_standard_mix(documents(spark, [])).documents) == []
