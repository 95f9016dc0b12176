import math
import random
import re
import zlib
from collections import Counter
from itertools import pairwise

import pyarrow.parquet as pq
import pytest

from fleetpulse.llm import queries
from fleetpulse.llm.quality import QualityRules, fit_log_ratios, score_quality
from tests.comparison import column, collect_records, rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    build_document_table,
    documents,
    generate_prose,
)
from tests.llm.definitions import run_reference_sql


def test_metrics_match_reference_sql_and_predictions_match_labels(spark, typical):
    actual = collect_records(queries.quality_verdicts(spark, typical))
    assert sorted(tuple(row.values())[:7] for row in actual) == run_reference_sql(
        typical, queries.QUALITY_MEASURES_SQL
    )
    labels = dict(
        rows(queries.read(spark, typical, "labels").select("doc_id", "quality"))
    )
    outcomes = [
        (row["kept"], labels.get(row["doc_id"]))
        for row in actual
        if not row["base_failed"]
    ]
    assert not any(row["kept"] for row in actual if row["base_failed"])
    assert outcomes.count((False, 1)) == 0 and outcomes.count(
        (True, 0)
    ) < 0.2 * outcomes.count((False, 0))
    assert outcomes.count((False, None)) < 0.15 * outcomes.count((True, None))


def test_metrics_match_reference_sql_on_edge_case_and_repetitive_texts(spark, tmp_path):
    rng, ngram = random.Random(1), "a b c d e f g h"
    texts = [
        *EDGE_CASE_TEXTS,
        "x " * 8,
        "x " * 9,
        f"{ngram} - {ngram}",
        "a\n \na\n \na \na\r\n#*$%&|<>!",
        "x " * 50_000,
    ]
    texts += [" ".join(rng.choices("ab", k=rng.randrange(60))) for _ in range(100)]
    texts += [
        f"{'x ' * 9}{' '.join(map(str, range(count)))}" for count in (10, 11, 20, 21)
    ]
    pq.write_table(build_document_table(texts), tmp_path / "documents.parquet")
    scored_df = score_quality(documents(spark, texts), [0])
    assert sorted(row[:7] for row in rows(scored_df)) == run_reference_sql(
        tmp_path, queries.QUALITY_MEASURES_SQL
    )
    assert not re.search(
        "Python|Pandas|Arrow|Exchange",
        scored_df._jdf.queryExecution().executedPlan().toString(),
    )


def test_score_is_mean_log_likelihood_ratio_per_ngram(spark):
    rng = random.Random(2)
    # The last ten texts are synthetic low-quality examples.
    texts = [generate_prose(rng, 40) for _ in range(40)] + [
        generate_prose(rng, 40).replace(" ", "$$$ ") for _ in range(10)
    ]

    def hash_ngrams(text):
        hashes = [zlib.crc32(token.encode()) for token in re.findall(r"\w+|\$+", text)]
        return [
            value % 101
            for value in hashes + [a * 1_000_003 + b for a, b in pairwise(hashes)]
        ]

    trusted, raw = (
        Counter(bucket for text in subset for bucket in hash_ngrams(text))
        for subset in (texts[:20], texts)
    )
    log_ratios = {
        b: math.log((trusted[b] + 5) / (raw[b] * trusted.total() / raw.total() + 5))
        for b in raw
    }
    docs = documents(spark, texts)
    scored_df = score_quality(
        docs,
        fit_log_ratios(docs.withColumn("trusted", docs["doc_id"] < 20), buckets=101),
    )
    expected = [
        sum(map(log_ratios.get, hash_ngrams(text))) / len(hash_ngrams(text))
        for text in texts
    ]
    assert column(scored_df, "score") == pytest.approx(expected, abs=1e-4)
    assert column(scored_df, "kept") == [True] * 40 + [False] * 10


def test_falls_back_to_base_rules_without_trusted_text(spark):
    text = generate_prose(random.Random(3), 20)
    docs = documents(
        spark,
        [None, {"doc_id": None, "text": text}, *[{"doc_id": 1, "text": text}] * 2],
    )
    log_ratios = fit_log_ratios(
        docs.selectExpr("text", "cast(null as boolean) as trusted"), buckets=7
    )
    scored_df = score_quality(docs, log_ratios, QualityRules(min_score=0)).select(
        "doc_id", "score", "kept"
    )
    assert rows(scored_df) == [
        (0, 0, False),
        (None, 0, True),
        (1, 0, True),
        (1, 0, True),
    ]
    assert (
        rows(
            score_quality(
                docs.limit(0),
                fit_log_ratios(docs.limit(0).selectExpr("text", "true trusted")),
            )
        )
        == []
    )


def test_hash_collisions_do_not_affect_repeated_word_count(spark):
    # These two words have the same CRC-32.
    ngram_a, ngram_b = (f"{word} b c d e f g h" for word in ("plumless", "buckeroo"))
    texts = [
        f"{ngram_a} x {ngram_b} y {ngram_a}",
        f"{ngram_a} x {ngram_b}",
        f"{ngram_a} x {ngram_b} y {ngram_a} z {ngram_b}",
    ]
    scored_df = score_quality(documents(spark, texts), [0])
    assert sorted(rows(scored_df.select("doc_id", "n_repeat_words"))) == [
        (0, 16),
        (1, 0),
        (2, 32),
    ]
