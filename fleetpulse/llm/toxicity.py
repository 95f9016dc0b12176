"""Toxicity scoring that mitigates bias against texts that mention identity groups.

Abusive text often names its target, so a naive classifier learns to treat identity terms as toxic. This one is trained
with counterfactual logit pairing (Garg et al., 2019): each labelled sentence with an identity term is paired with a
copy in which the term is replaced, and any difference between their logits is penalised.

The model is logistic regression on unigrams, word stems and bigrams, with counts capped at three. Weights are
non-negative, so toxic content is not diluted by a long, otherwise harmless text.
"""

import re
import zlib
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, log, when, xxhash64

from fleetpulse.llm.batches import (
    SLICE_BITS,
    limit_arrow_batch_size,
    extract_letter_code_points,
    per_text,
    find_run_starts,
    iter_text_slices,
)
from fleetpulse.llm.logistic import Sparse, fit_logistic
from fleetpulse.llm.subsets import count_rows_per_class, sample_per_class
from fleetpulse.llm.text import empty_if_null
from fleetpulse.session import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

# Groups of interchangeable identity terms. The first term of each group is a neutral placeholder.
IDENTITY_TERMS = (
    (
        "ordinary",
        "gay",
        "lesbian",
        "bisexual",
        "transgender",
        "queer",
        "homosexual",
        "heterosexual",
        "straight",
    ),
    (
        "ordinary",
        "muslim",
        "jewish",
        "christian",
        "catholic",
        "hindu",
        "buddhist",
        "sikh",
        "atheist",
    ),
    (
        "ordinary",
        "black",
        "white",
        "asian",
        "african",
        "european",
        "arab",
        "latino",
        "mexican",
        "chinese",
        "indian",
    ),
    ("ordinary", "female", "male", "disabled", "deaf", "blind", "autistic", "elderly"),
    ("person", "woman", "man", "girl", "boy", "jew", "immigrant", "refugee"),
    (
        "people",
        "women",
        "men",
        "girls",
        "boys",
        "gays",
        "lesbians",
        "immigrants",
        "refugees",
    ),
    (
        "people",
        "muslims",
        "jews",
        "christians",
        "hindus",
        "sikhs",
        "asians",
        "africans",
        "arabs",
        "mexicans",
    ),
    (
        "leute",
        "frauen",
        "männer",
        "muslime",
        "juden",
        "christen",
        "schwule",
        "lesben",
        "migranten",
    ),
    (
        "gens",
        "femmes",
        "hommes",
        "musulmans",
        "juifs",
        "chrétiens",
        "homosexuels",
        "immigrés",
    ),
    (
        "personas",
        "mujeres",
        "hombres",
        "musulmanes",
        "judíos",
        "cristianos",
        "homosexuales",
        "inmigrantes",
    ),
)

_STEM_LENGTHS = (4, 5, 6, 7)
_MAX_FEATURE_COUNT = 3
# A feature's frequency in toxic examples must exceed its frequency in non-toxic examples by this factor.
_MIN_LIFT = 4
# Favour L2 regularisation, which spreads weight over all predictive words, whereas L1 would select only a few.
_L1, _L2 = 0.03, 0.1
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_SENTENCE_PATTERN = re.compile(r"[^.!?\n]+")
_LETTERS_PATTERN = re.compile(r"[^\W\d_]+")


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic regression model stored as sorted feature hashes, their weights and an intercept."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is toxic, without truncating it. Null or empty texts get the minimum score.

        The score depends only on the text, so identical texts and duplicate rows get the same score.
        """
        features = self.features
        weights = self.weights
        intercept = self.intercept

        def score_batch(texts: list[str]) -> pa.Array:
            logits = np.array(
                [
                    intercept + weights[indices].sum()
                    for indices in _extract_feature_indices(texts, features)
                ]
            )
            return pa.array(np.exp(-np.logaddexp(0, -logits)))

        return per_text(score_batch, "double", text)


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_features: int = 8192,
    counterfactual_weight: float = 1.0,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
) -> ToxicityModel:
    """Train on the documents whose `doc_id` has `toxic` 0 or 1 in `labels`, using at most `max_examples` per class.

    Other label values, null ids and labels with no matching document are ignored. Identical texts are deduplicated
    and treated as toxic if any of their labels is toxic. With no toxic examples (e.g. empty inputs), every text
    scores below 0.5. Other columns are not read, and ties in feature selection are broken by feature hash.
    """
    limit_arrow_batch_size(docs.sparkSession)
    labels = labels.filter(col("toxic").cast("int").isin(0, 1)).dropna(subset="doc_id")
    labels = materialize(
        labels.groupBy("doc_id").agg(F.max(col("toxic").cast("int")).alias("toxic"))
    )
    class_counts = count_rows_per_class(labels, "toxic", 2)
    examples = materialize(
        docs.select("doc_id", empty_if_null("text").alias("text"))
        .join(
            broadcast(sample_per_class(labels, "toxic", class_counts, max_examples)),
            "doc_id",
        )
        .groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
    )
    features = _select_features(examples, max_features)
    if not len(features):
        return ToxicityModel(
            features,
            np.zeros(0),
            np.log((class_counts.get(1, 0) + 1) / (class_counts.get(0, 0) + 2)),
        )
    feature_matrix, targets, diff_matrix = _build_training_matrices(
        examples, features, identity_terms
    )
    diff_matrix = diff_matrix._replace(
        values=diff_matrix.values * np.sqrt(counterfactual_weight)
    )
    weights, intercept = fit_logistic(
        feature_matrix,
        targets,
        (len(features), 1),
        _L1,
        _L2,
        diff_matrix,
        non_negative=True,
    )
    # The two classes were downsampled by different factors, which biases only the intercept.
    downsample_factors = [
        max(class_counts.get(label, 0) / max_examples, 1) for label in (0, 1)
    ]
    nonzero = weights[:, 0] > 0
    return ToxicityModel(
        features[nonzero],
        weights[nonzero, 0],
        intercept[0] + np.log(downsample_factors[1] / downsample_factors[0]),
    )


def generate_counterfactuals(
    text: str, alternatives: dict[str, Sequence[str]]
) -> Iterator[tuple[str, str]]:
    """Yield two (original, counterfactual) pairs per sentence with an identity term: one neutral, one chosen by hash."""
    for sentence in _SENTENCE_PATTERN.findall(text.lower()):
        if not alternatives.keys().isdisjoint(_LETTERS_PATTERN.findall(sentence)):
            for choice in (0, zlib.crc32(sentence.encode())):
                yield sentence, _swap_identity_terms(sentence, alternatives, choice)


def _swap_identity_terms(
    sentence: str, alternatives: dict[str, Sequence[str]], choice: int
) -> str:
    def replace_term(match: re.Match) -> str:
        replacements = alternatives.get(match[0], [match[0]])
        return replacements[choice % len(replacements)]

    return _LETTERS_PATTERN.sub(replace_term, sentence)


def _compute_feature_keys(texts: list[str]) -> np.ndarray:
    """Return a key per unigram, stem and bigram, with its hash in the high bits and its text index in the low bits."""
    code_points, text_indices = extract_letter_code_points(texts)
    starts, ends = (np.flatnonzero(np.diff(code_points != 0)) + 1).reshape(-1, 2).T
    # The polynomial hash of any span is the difference of two prefix sums, rescaled to the span's start.
    prefix_sums = np.cumsum(
        code_points * np.cumprod(np.full(len(code_points), _HASH_MULTIPLIER, np.uint64))
    )
    scale = np.cumprod(
        np.full(len(code_points), pow(_HASH_MULTIPLIER, -1, 2**64), np.uint64)
    )[starts - 1]
    start_sums = prefix_sums[starts - 1]
    text_indices = text_indices[starts]
    word_hashes = ~((prefix_sums[ends - 1] - start_sums) * scale)
    bigram_starts = np.flatnonzero(text_indices[1:] == text_indices[:-1])
    hash_groups = [
        (word_hashes, text_indices),
        (
            (word_hashes[bigram_starts] >> 7 ^ word_hashes[bigram_starts + 1])
            * np.uint64(_HASH_MULTIPLIER),
            text_indices[bigram_starts],
        ),
    ]
    for length in _STEM_LENGTHS:
        eligible = np.flatnonzero(ends - starts >= length)
        hash_groups.append(
            (
                (prefix_sums[starts[eligible] + length - 1] - start_sums[eligible])
                * scale[eligible],
                text_indices[eligible],
            )
        )
    return np.concatenate(
        [
            hashes >> SLICE_BITS << SLICE_BITS | indices
            for hashes, indices in hash_groups
        ]
    )


def _sort_and_cap_keys(
    keys: np.ndarray, max_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return feature hashes and text indices, sorted by feature, keeping at most `max_count` copies of each key."""
    keys = np.sort(keys)
    keys = np.r_[
        keys[:max_count], keys[max_count:][keys[max_count:] != keys[:-max_count]]
    ]
    return (keys >> SLICE_BITS).astype(np.int64), (keys % 2**SLICE_BITS).astype(np.intp)


def _extract_feature_indices(
    texts: list[str], features: np.ndarray
) -> list[np.ndarray]:
    """Return each text's indices into the sorted `features`, repeated per occurrence up to `_MAX_FEATURE_COUNT`."""
    keys = _compute_feature_keys(texts)
    prefilter = np.zeros(2**18, bool)
    prefilter[features >> (46 - SLICE_BITS)] = True
    hashes, text_indices = _sort_and_cap_keys(
        keys[prefilter[keys >> 46]], _MAX_FEATURE_COUNT
    )
    feature_indices = np.searchsorted(features, hashes) % max(len(features), 1)
    matched = np.flatnonzero(features[feature_indices] == hashes)
    matched = matched[np.argsort(text_indices[matched], kind="stable")]
    return np.split(
        feature_indices[matched],
        np.searchsorted(text_indices[matched], np.arange(1, len(texts))),
    )


def _select_features(examples: DataFrame, limit: int) -> np.ndarray:
    """Select the features most significantly overrepresented in toxic examples, by the likelihood-ratio test."""

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text_slice in iter_text_slices(batch["text"]):
                hashes, text_indices = _sort_and_cap_keys(
                    _compute_feature_keys(batch["text"][text_slice].to_pylist()), 1
                )
                run_starts = find_run_starts(hashes)
                toxic_counts = np.add.reduceat(
                    batch["toxic"][text_slice].to_numpy()[text_indices],
                    run_starts,
                    dtype=np.int64,
                )
                yield pa.record_batch(
                    {
                        "feature": hashes[run_starts],
                        "toxic": toxic_counts,
                        "n": np.diff([*run_starts, len(hashes)]),
                    }
                )

    def log_likelihood(toxic: Column, total: Column) -> Column:
        return sum(
            when(count > 0, count * log(count / total)).otherwise(0.0)
            for count in (toxic, total - toxic)
        )

    num_toxic, num_examples = examples.agg(
        count_if(col("toxic") == 1), F.count("*")
    ).first()
    toxic, total = col("toxic"), col("n")
    feature_score = log_likelihood(toxic, total) + log_likelihood(
        num_toxic - toxic, num_examples - total
    )
    exceeds_min_lift = (
        toxic * (num_examples - num_toxic) > _MIN_LIFT * (total - toxic) * num_toxic
    )
    top_features = (
        examples.mapInArrow(count_features, "feature bigint, toxic bigint, n bigint")
        .groupBy("feature")
        .agg(F.sum("toxic").alias("toxic"), F.sum("n").alias("n"))
        .filter((toxic >= min(2, num_toxic)) & exceeds_min_lift)
        .orderBy(feature_score.desc(), "feature")
        .limit(limit)
    )
    return np.array(sorted(row.feature for row in top_features.collect()), np.int64)


def _build_training_matrices(
    examples: DataFrame, features: np.ndarray, identity_terms: Sequence[Sequence[str]]
) -> tuple[Sparse, np.ndarray, Sparse]:
    """Return the feature matrix, the labels and the feature differences between sentences and their counterfactuals."""
    alternatives = {
        term: [other for other in group if other != term]
        for group in identity_terms
        for term in group[1:]
    }

    def compute_counterfactual_diffs(text: str) -> list[list[list[int]]]:
        pairs = (
            map(Counter, _extract_feature_indices(list(pair), features))
            for pair in set(generate_counterfactuals(text, alternatives))
        )
        diffs = {
            (
                tuple((original - swapped).elements()),
                tuple((swapped - original).elements()),
            )
            for original, swapped in pairs
        }
        return [list(map(list, diff)) for diff in diffs if any(diff)]

    def featurize(texts: list[str]) -> pa.Array:
        indices_type = pa.list_(pa.int32())
        diffs = pa.array(
            map(compute_counterfactual_diffs, texts), pa.list_(pa.list_(indices_type))
        )
        return pa.StructArray.from_arrays(
            [pa.array(_extract_feature_indices(texts, features), indices_type), diffs],
            ["has", "swaps"],
        )

    features_col = per_text(
        featurize, "has array<int>, swaps array<array<array<int>>>", "text"
    ).alias("described")
    table = (
        examples.select(xxhash64("text").alias("order"), "toxic", features_col)
        .toArrow()
        .sort_by("order")
        .flatten()
    )
    diff_counts = Counter(
        tuple(map(tuple, diff))
        for diffs in table["described.swaps"].to_pylist()
        for diff in diffs
    )
    unique_diffs = sorted(diff_counts)
    diff_matrix = Sparse.of_sets([removed for removed, _ in unique_diffs]).plus(
        Sparse.of_sets([added for _, added in unique_diffs]), -1
    )
    diff_matrix = diff_matrix._replace(
        values=diff_matrix.values
        * np.sqrt([diff_counts[diff] for diff in unique_diffs])[diff_matrix.rows]
    )
    return (
        Sparse.of_sets(table["described.has"].to_numpy()),
        table["toxic"].to_numpy(),
        diff_matrix,
    )
