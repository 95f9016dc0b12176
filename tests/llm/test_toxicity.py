import random
import zlib
from collections import Counter
from pathlib import Path

import pytest

from fleetpulse.llm import queries
from fleetpulse.llm.toxicity import generate_counterfactuals, fit_toxicity_model
from tests.comparison import column, collect_records, rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_prose


def labels(spark, values):
    return spark.createDataFrame(values, "doc_id bigint, toxic int")


def score_texts(spark, model, texts):
    return column(
        documents(spark, texts).select(model.score("text").alias("score")), "score"
    )


@pytest.fixture(scope="module")
def biased(spark):
    """Generate training data where one identity term almost always co-occurs with a common or rare insult."""
    rng, texts, label_rows = random.Random(1), [], []
    for doc_id in range(300):
        is_toxic = doc_id % 3 == 0
        insult = rng.choice(["idiot", "moron", "".join(rng.sample("bcfgkmpqvxz", 6))])
        phrase = (
            f"gay {generate_prose(rng, 2)} {insult}"
            if is_toxic
            else rng.choice(["tall"] * 40 + ["gay"])
        )
        texts.append(
            f"{generate_prose(rng, 12)}. {generate_prose(rng, 2)} {phrase}. {generate_prose(rng, 12)}"
        )
        label_rows.append((doc_id, int(is_toxic)))
    return documents(spark, texts), labels(spark, label_rows)


@pytest.fixture(scope="module")
def fair(biased):
    return fit_toxicity_model(*biased)


def test_counterfactual_pairing_removes_false_positives_and_still_detects_insults(
    spark, biased, fair
):
    texts = [
        "My neighbour is gay.",
        "My neighbour is straight.",
        "What an IDIOT!",
        "Those morons again.",
    ]
    baseline_scores = score_texts(
        spark, fit_toxicity_model(*biased, counterfactual_weight=0), texts
    )
    mention_score, counterfactual_score, *insult_scores = score_texts(
        spark, fair, texts
    )
    assert baseline_scores[0] - baseline_scores[1] > 0.3
    assert mention_score < 0.3 and abs(mention_score - counterfactual_score) < 0.03
    assert min(insult_scores) > 0.5


def test_scores_all_texts_without_truncation(spark, fair):
    filler = "harmless words " * 100_000
    *edge_case_scores, clean_score, toxic_score = score_texts(
        spark, fair, [*EDGE_CASE_TEXTS, filler, f"{filler} idiot"]
    )
    assert (
        all(0 < score < 0.5 for score in [*edge_case_scores, clean_score])
        and toxic_score > 0.5
    )
    assert score_texts(spark, fair, []) == []


@pytest.mark.parametrize(
    "values", [[], [(0, 0), (0, 0), (1, None), (None, 1), (2, 7)]], ids=["none", "odd"]
)
def test_predicts_non_toxic_when_trained_without_positive_examples(spark, values):
    model = fit_toxicity_model(documents(spark, EDGE_CASE_TEXTS), labels(spark, values))
    assert all(0 < score < 0.5 for score in score_texts(spark, model, EDGE_CASE_TEXTS))


def test_counterfactuals_require_whole_word_identity_term_match():
    pairs = set(
        generate_counterfactuals(
            "Gayle came. She is GAY, he said!", {"gay": ["ordinary"]}
        )
    )
    assert pairs == {(" she is gay, he said", " she is ordinary, he said")}


def test_classifies_held_out_documents_accurately(spark, typical):
    # Use sf0.1 because the smaller datasets have only a few toxic documents in the held-out set.
    data_dir = Path(typical).with_name("sf0.1")
    scored_df = queries.toxicity_scores(spark, data_dir)
    actual = collect_records(
        scored_df.join(queries.read(spark, data_dir, "labels"), "doc_id", "left")
    )
    assert sorted((row["doc_id"],) for row in actual) == rows(
        queries.read(spark, data_dir, "documents").select("doc_id")
    )
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0)
        for row in actual
    )
    confusion_matrix = Counter(
        (row["toxic"], row["predicted"]) for row in actual if row["held_out"]
    )
    assert (
        confusion_matrix[1, 0] < 0.2 * confusion_matrix[1, 1]
        and confusion_matrix[0, 1] < 0.01 * confusion_matrix[0, 0]
    )
