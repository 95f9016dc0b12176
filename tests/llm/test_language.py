import random
import tracemalloc
import zlib
from collections import Counter
from itertools import pairwise

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, crc32

from fleetpulse.llm import language, queries
from fleetpulse.llm.batches import extract_letter_code_points, per_text
from fleetpulse.llm.language import fit_language_model, filter_known_languages
from tests.comparison import assert_same_rows, column, collect_records, rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    build_document_table,
    documents,
    generate_prose,
)


def identify_languages(spark, model, texts):
    return collect_records(
        documents(spark, texts)
        .select(model.identify("text").alias("verdict"))
        .select("verdict.*")
    )


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model on synthetic English and on one language with two unrelated spelling variants."""
    rng = random.Random(1)
    labels = {"en": "en", "de": "xx", "es": "xx"}
    records = [
        {
            "text": generate_prose(rng, rng.choice([4, 20, 100]), style),
            "lang": labels[style],
        }
        for style in rng.choices(list(labels), k=300)
    ]
    records += [{"text": text, "lang": "zz"} for text in (None, "", "12 ?!")] + [
        {"text": generate_prose(rng, 50, "ru")}
    ]
    return fit_language_model(
        documents(spark, records), centroids_per_language=2, max_examples=150
    )


def test_fits_one_centroid_per_spelling_variant(spark, model):
    rng = random.Random(2)
    predictions = identify_languages(
        spark, model, [generate_prose(rng, 100, style) for style in ("en", "de", "es")]
    )
    assert model.languages == ["en", "en", "xx", "xx"]
    assert [row["lang"] for row in predictions] == ["en", "xx", "xx"]
    # Centroids fitted to the same spelling variant would have a cosine similarity close to 1.
    assert model.centroids[:, 2] @ model.centroids[:, 3] < 0.3


def test_filter_rejects_unknown_languages_and_keeps_short_and_long_texts(spark, model):
    rng = random.Random(3)
    texts = [
        generate_prose(rng, 4),
        generate_prose(rng, 200_000),
        generate_prose(rng, 100, "ru"),
        "qqq xkcd " * 50,
        None,
    ]
    docs = documents(spark, texts)
    filtered_df = filter_known_languages(docs, model)
    assert (filtered_df.columns, column(filtered_df, "doc_id")) == (
        docs.columns,
        [0, 1],
    )


def test_only_texts_without_letters_are_undetermined(spark, model):
    actual = identify_languages(spark, model, [*EDGE_CASE_TEXTS, "́", "漢"])
    assert [row["lang"] == "und" for row in actual] == [
        True,
        True,
        True,
        True,
        False,
        False,
        True,
        False,
        True,
        False,
    ]
    assert all(
        (row["similarity"], row["rejected"]) == (0, True)
        for row in actual
        if row["lang"] == "und"
    )
    assert identify_languages(spark, model, []) == []


@pytest.mark.parametrize(
    ("given", "expected"),
    [([], "und"), ([{"text": "ab", "lang": x} for x in "bba"], "a")],
)
def test_empty_model_predicts_undetermined_and_ties_break_alphabetically(
    spark, given, expected
):
    assert (
        identify_languages(spark, fit_language_model(documents(spark, given)), ["ab"])[
            0
        ]["lang"]
        == expected
    )


def test_classifies_held_out_documents_accurately(spark, typical):
    true_langs = dict(
        rows(queries.read(spark, typical, "documents").select("doc_id", "lang"))
    )
    predictions = collect_records(queries.language_id(spark, typical))
    held_out = [
        row for row in predictions if zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2
    ]
    assert len(predictions) == len(true_langs) and held_out == [
        row for row in predictions if row["held_out"]
    ]
    assert sum(
        row["lang_pred"] == true_langs[row["doc_id"]] for row in held_out
    ) > 0.98 * len(held_out)
    assert sum(row["rejected"] for row in held_out) < 0.04 * len(held_out)


def odd_corpus():
    """Generate prose, gibberish below the similarity thresholds, and null, duplicate or mislabelled rows."""
    rng = random.Random(4)
    labels = {"en": "en", "de": "und", "es": None}
    records = [
        {
            "text": generate_prose(rng, rng.choice([4, 20, 100]), style),
            "lang": labels[style],
        }
        for style in rng.choices(list(labels), k=200)
    ]
    records += [
        {"text": text, "lang": lang}
        for text in [*EDGE_CASE_TEXTS, "qqq xkcd " * 9] * 3
        for lang in labels.values()
    ]
    return records + [
        {**row, "doc_id": doc_id} for row in records[:5] for doc_id in (None, 1, 1)
    ]


@pytest.mark.parametrize(
    "given", [odd_corpus(), [None, "12"], []], ids=["odd", "unlabelled", "empty"]
)
def test_deferred_thresholds_match_full_model_predictions(spark, tmp_path, given):
    pq.write_table(build_document_table(given), tmp_path / "documents.parquet")
    docs = queries.read(spark, tmp_path, "documents")
    held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    prediction = fit_language_model(docs.filter(~held_out)).identify("text")
    expected = docs.select(
        "doc_id",
        held_out,
        prediction["lang"],
        prediction["similarity"],
        prediction["rejected"],
    )
    assert_same_rows(rows(queries.language_id(spark, tmp_path)), rows(expected))


def test_scores_each_document_once_for_thresholds_and_predictions(
    spark, tmp_path, monkeypatch
):
    scored_count = spark.sparkContext.accumulator(0)
    records = odd_corpus()

    def per_text_spy(function, ddl, text):
        def counting_wrapper(texts):
            scored_count.add(len(texts))
            return function(texts)

        return per_text(
            counting_wrapper if "similarity" in ddl else function, ddl, text
        )

    monkeypatch.setattr(language, "per_text", per_text_spy)
    pq.write_table(build_document_table(records), tmp_path / "documents.parquet")
    predictions = collect_records(queries.language_id(spark, tmp_path))
    assert any(row["rejected"] and row["score"] > 0 for row in predictions)
    assert scored_count.value == len(predictions) == len(records)


def reference_ngram_counts(text):
    code_points = extract_letter_code_points([text])[0].tolist()
    counts = Counter()
    for start in range(len(code_points)):
        ngram_hash = 1
        for offset, code_point in enumerate(code_points[start : start + 4]):
            ngram_hash = (
                (ngram_hash >> 15 ^ ngram_hash ^ code_point) * 0x9E3779B1 % 2**32
            )
            if offset or code_point:
                counts[ngram_hash >> 16] += 1
    return sorted(counts.items()), len(code_points) - code_points.count(0)


def test_ngram_counts_are_independent_of_other_texts_in_batch():
    texts = [
        "",
        "",
        "a",
        "a",
        *EDGE_CASE_TEXTS[1:],
        "a" * 70_000,
        generate_prose(random.Random(5), 300, "ru"),
        "",
    ]
    buckets, counts, offsets, lengths = language._count_ngrams(texts)
    actual = [
        list(zip(buckets[start:end], counts[start:end]))
        for start, end in pairwise(offsets)
    ]
    assert list(zip(actual, lengths)) == [
        reference_ngram_counts(text) for text in texts
    ]


def test_ngram_counting_has_low_peak_memory_on_long_text():
    text = generate_prose(random.Random(6), 50_000)
    tracemalloc.start()
    try:
        language._count_ngrams([text])
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < 48 * len(text)
