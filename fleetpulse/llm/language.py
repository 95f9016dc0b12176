"""Nearest-centroid language identification that rejects texts too far from every centroid.

Each text is represented as an L2-normalized TF-IDF vector of hashed character 1- to 4-grams. Each language has several
centroids, fitted with spherical k-means, so that different scripts, dialects or genres can be modeled separately.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, percentile, xxhash64

from fleetpulse.llm.batches import (
    limit_arrow_batch_size,
    extract_letter_code_points,
    per_text,
    find_run_starts,
    iter_text_slices,
)
from fleetpulse.llm.subsets import count_rows_per_class, sample_per_class
from fleetpulse.llm.text import typed_literal
from fleetpulse.plans.barrier import pushdown_barrier
from fleetpulse.session import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

UNDETERMINED = "und"

_LONGEST_GRAM = 4
_BUCKET_BITS = 16
_BUCKETS = 2**_BUCKET_BITS
# Each centroid takes 256 KiB in every task, so cap the number of languages to bound the model size.
_MAX_LANGUAGES = 256
_MIN_CLUSTER = 20
_LENGTH_BANDS = 33
_TOLERANCE = 0.5
_ENTRY = np.dtype([("bucket", np.uint16), ("weight", np.float32)])
_VERDICT = "lang string, similarity double, length_band int, rejected boolean"

SparseVector = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LanguageModel:
    """A nearest-centroid language classifier.

    Column `i` of `centroids` and row `i` of `floors` correspond to `languages[i]`. A floor is the minimum similarity
    needed to accept a text. Short texts have few n-grams and are far from every centroid, so there is a separate floor
    for each power-of-two length band.
    """

    idf: np.ndarray
    languages: list[str]
    centroids: np.ndarray
    floors: np.ndarray

    def identify(self, text: Column | str) -> Column:
        """Return a struct column of the nearest `lang`, its cosine `similarity`, `length_band` and `rejected`.

        Ties go to the language that sorts first. A text that is null or has no letters is rejected as `und` with
        similarity 0, as is every text if the model has no languages.
        """
        broadcast_model = SparkSession.active().sparkContext.broadcast(vars(self))
        return per_text(
            lambda texts: _predict_languages(texts, **broadcast_model.value),
            _VERDICT,
            text,
        )


def fit_language_model(
    docs: DataFrame,
    centroids_per_language: int = 4,
    max_examples: int = 2000,
    tolerance: float = _TOLERANCE,
    defer_floors: bool = False,
) -> LanguageModel:
    """Fit a model on the documents that have a `lang` and at least one letter. Rows are not deduplicated.

    Document frequencies and similarity floors use all training documents; centroids use up to `max_examples` per
    language. A text is rejected if its similarity is below `tolerance` times the median for its language and length
    band. Texts are not truncated, other columns are not read, and empty input produces a model with no languages.

    Computing the floors requires scoring every training document. Callers that will score them anyway can set
    `defer_floors`, which leaves the floors at 0, and pass the predictions and tolerance to `apply_similarity_floors`.
    """
    limit_arrow_batch_size(docs.sparkSession)
    training_docs = docs.filter(is_labelled()).select("doc_id", "lang", "text")
    class_counts = count_rows_per_class(training_docs, "lang", _MAX_LANGUAGES)
    idf = (
        np.log(
            (1 + sum(class_counts.values()))
            / (1 + _compute_document_frequencies(training_docs))
        ).astype(np.float32)
        + 1
    )
    languages, centroids = _fit_centroids(
        sample_per_class(training_docs, "lang", class_counts, max_examples),
        idf,
        centroids_per_language,
    )
    model = LanguageModel(
        idf, languages, centroids, np.zeros((len(languages), _LENGTH_BANDS))
    )
    if defer_floors:
        return model
    return replace(
        model,
        floors=tolerance
        * _compute_median_similarities(
            training_docs, "lang", model.identify("text"), model
        ),
    )


def is_labelled() -> Column:
    """Return a predicate for documents usable in training: those with a `lang` and at least one letter."""
    return col("lang").isNotNull() & col("text").rlike(r"\p{L}")


def apply_similarity_floors(
    predictions: DataFrame, model: LanguageModel, tolerance: float = _TOLERANCE
) -> DataFrame:
    """Compute the floors skipped by `defer_floors` and update each `verdict` to match a fully fitted model's output.

    `label` must be the `lang` of the model's training documents, and null for all other rows. The input is
    materialized to the shared folder, so drop the text column first.
    """
    predictions = materialize(predictions)
    prediction = col("verdict")
    floors = tolerance * _compute_median_similarities(
        predictions, "label", prediction, model
    )
    floors_by_language = typed_literal(
        dict(zip(model.languages, floors.tolist())), "map<string, array<double>>"
    )
    rejected = prediction["rejected"] | (
        prediction["similarity"]
        < floors_by_language[prediction["lang"]][prediction["length_band"]]
    )
    return predictions.withColumn("verdict", prediction.withField("rejected", rejected))


def filter_known_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return the rows of `docs` that the model does not reject, unchanged."""
    return docs.filter(~model.identify("text")["rejected"])


def _hash_ngrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hash bucket of every n-gram in text order, the per-text offsets and the per-text letter counts."""
    code_points, text_indices = extract_letter_code_points(texts)
    # Each row holds the n-grams ending at one code point. Lone separators and n-grams spanning two texts are excluded.
    buckets = np.zeros((len(code_points), _LONGEST_GRAM), np.uint16)
    hashes = np.ones(len(code_points) + 1, np.uint32)
    is_valid_ngram = np.zeros(buckets.shape, bool)
    for shift in range(_LONGEST_GRAM):
        hashes = (hashes[:-1] >> 15 ^ hashes[:-1] ^ code_points[shift:]) * np.uint32(
            0x9E3779B1
        )
        buckets[shift:, shift] = hashes >> (32 - _BUCKET_BITS)
        is_valid_ngram[shift:, shift] = (
            text_indices[shift:] == text_indices[:-shift] if shift else code_points != 0
        )
    starts = find_run_starts(text_indices)
    text_lengths = np.diff(starts, append=len(code_points))
    letter_counts = np.add.reduceat(code_points != 0, starts)
    ngram_counts = letter_counts + sum(
        np.maximum(text_lengths - shift, 0) for shift in range(1, _LONGEST_GRAM)
    )
    return buckets[is_valid_ngram], np.r_[0, np.cumsum(ngram_counts)], letter_counts


def _count_ngrams(
    texts: list[str],
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's sorted distinct buckets, their counts, the per-text offsets and the per-text letter counts."""
    buckets, offsets, letter_counts = _hash_ngrams(texts)
    for start, end in pairwise(offsets.tolist()):
        # NumPy's stable sort uses radix sort for 16-bit integers, which runs in linear time.
        buckets[start:end].sort(kind="stable")
    is_boundary = np.ones(len(buckets) + 1, bool)
    is_boundary[1:-1] = buckets[1:] != buckets[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return (
        buckets[boundaries[:-1]].astype(np.intp),
        np.diff(boundaries),
        np.searchsorted(boundaries, offsets),
        letter_counts,
    )


def _compute_tfidf_vectors(
    texts: list[str], idf: np.ndarray
) -> tuple[list[SparseVector], np.ndarray]:
    """Return each text's L2-normalized sparse TF-IDF vector (empty if it has no n-grams) and its letter count."""
    buckets, counts, offsets, letter_counts = _count_ngrams(texts)
    weights = (1 + np.log(counts.astype(np.float32))) * idf[buckets]
    raw_vectors = (
        (buckets[start:end], weights[start:end])
        for start, end in pairwise(offsets.tolist())
    )
    return [
        (indices, values / np.sqrt(values @ values)) for indices, values in raw_vectors
    ], letter_counts


def _cosine_similarities(
    vectors: list[SparseVector], centroids: np.ndarray
) -> np.ndarray:
    return np.array(
        [weights @ centroids.take(buckets, axis=0) for buckets, weights in vectors],
        float,
    )


def _predict_languages(
    texts: list[str],
    idf: np.ndarray,
    languages: list[str],
    centroids: np.ndarray,
    floors: np.ndarray,
) -> pa.Array:
    vectors, letter_counts = _compute_tfidf_vectors(texts, idf)
    # Append a sentinel column of zeros for the undetermined language. It never outranks a real centroid.
    scores = np.c_[
        _cosine_similarities(vectors, centroids).round(5), np.zeros(len(texts))
    ]
    nearest = np.where(
        [any(map(str.isalpha, text)) for text in texts], scores.argmax(axis=1), -1
    )
    similarity = scores[np.arange(len(texts)), nearest].clip(0, 1)
    length_bands = np.frexp(letter_counts)[1]
    rejected = (
        similarity
        < np.r_[floors, np.full((1, _LENGTH_BANDS), np.inf)][nearest, length_bands]
    )
    predicted_languages = pa.array(
        np.array([*languages, UNDETERMINED], object)[nearest], pa.string()
    )
    return pa.StructArray.from_arrays(
        [predicted_languages, similarity, length_bands, rejected],
        ["lang", "similarity", "length_band", "rejected"],
    )


def _compute_document_frequencies(docs: DataFrame) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(_BUCKETS, np.int64)
        for batch in batches:
            for text_slice in iter_text_slices(batch["text"]):
                totals += np.bincount(
                    _count_ngrams(batch["text"][text_slice].to_pylist())[0],
                    minlength=_BUCKETS,
                )
        yield pa.record_batch(
            {"bucket": np.flatnonzero(totals), "documents": totals[totals > 0]}
        )

    partial_counts = docs.select("text").mapInArrow(
        count_partition, "bucket bigint, documents bigint"
    )
    totals = (
        partial_counts.groupBy("bucket")
        .agg(F.sum("documents").alias("documents"))
        .toArrow()
    )
    return np.bincount(
        totals["bucket"].to_numpy(), totals["documents"].to_numpy(), _BUCKETS
    )


def _fit_centroids(
    sample: DataFrame, idf: np.ndarray, centroids_per_language: int
) -> tuple[list[str], np.ndarray]:
    """Cluster each language's bounded sample within a single task. Vector size is bounded regardless of text length."""

    def vectorize(texts: list[str]) -> pa.Array:
        return pa.array(
            [
                np.rec.fromarrays(vector, _ENTRY).tobytes()
                for vector in _compute_tfidf_vectors(texts, idf)[0]
            ]
        )

    def cluster_language(group: pa.Table) -> pa.Table:
        packed_vectors = (
            np.frombuffer(group["vector"][row].as_buffer(), _ENTRY)
            for row in np.argsort(group["order"])
        )
        vectors = [(packed["bucket"], packed["weight"]) for packed in packed_vectors]
        centroids = list(_spherical_k_means(vectors, centroids_per_language).T)
        return pa.table(
            {
                "lang": group["lang"][: len(centroids)],
                "number": range(len(centroids)),
                "centroid": centroids,
            }
        )

    centroid_table = (
        sample.select(
            "lang",
            xxhash64("text").alias("order"),
            per_text(vectorize, "binary", "text").alias("vector"),
        )
        .groupBy("lang")
        .applyInArrow(
            cluster_language, "lang string, number bigint, centroid array<float>"
        )
        .toArrow()
        .sort_by([("lang", "ascending"), ("number", "ascending")])
    )
    centroid_matrix = np.array(
        list(centroid_table["centroid"].to_numpy()), np.float32
    ).reshape(-1, _BUCKETS)
    return centroid_table["lang"].to_pylist(), np.ascontiguousarray(centroid_matrix.T)


def _spherical_k_means(vectors: list[SparseVector], max_clusters: int) -> np.ndarray:
    """Run spherical k-means until the mean cosine similarity converges, and return the unit centroids as columns.

    Clusters too small to be reliable are dropped and their members reassigned.
    """
    assignments = np.arange(len(vectors)) % np.clip(
        len(vectors) // _MIN_CLUSTER, 1, max_clusters
    )
    score = -1.0
    while True:
        cluster_sizes = np.bincount(assignments)
        sums = np.zeros((len(cluster_sizes), _BUCKETS), np.float32)
        for (buckets, weights), cluster_id in zip(vectors, assignments):
            sums[cluster_id, buckets] += weights
        sums = sums[cluster_sizes >= min(_MIN_CLUSTER, cluster_sizes.max())]
        centroids = np.ascontiguousarray(
            sums.T / np.linalg.norm(sums, axis=1).clip(1e-9)
        )
        similarities = _cosine_similarities(vectors, centroids)
        assignments = similarities.argmax(axis=1)
        previous_score = score
        score = similarities.max(axis=1).mean()
        if score < previous_score + 1e-4:
            return centroids


def _compute_median_similarities(
    docs: DataFrame, label_col: str, prediction: Column, model: LanguageModel
) -> np.ndarray:
    """Return, per centroid and length band, the median similarity of its language's correctly classified documents.

    A band with too few documents falls back to the next shorter band, which errs towards accepting texts.
    """
    predictions = docs.select(
        col(label_col).alias("label"), pushdown_barrier(prediction).alias("verdict")
    )
    medians = (
        predictions.filter(col("label") == col("verdict.lang"))
        # Rounding limits the exact median calculation to about a thousand distinct values per group.
        .groupBy(
            "label",
            "verdict.length_band",
            F.round("verdict.similarity", 3).alias("similarity"),
        )
        .count()
        .groupBy("label", "length_band")
        .agg(
            percentile("similarity", 0.5, col("count")).alias("median"),
            F.sum("count").alias("documents"),
        )
        .filter(col("documents") >= 5)
    )
    median_matrix = np.zeros_like(model.floors)
    for language, band, median, _ in sorted(medians.collect()):
        median_matrix[[name == language for name in model.languages], band:] = median
    return median_matrix
