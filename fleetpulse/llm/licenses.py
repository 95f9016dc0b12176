"""Paragraph-level licence notice detection and licence family classification.

A sparse multinomial logistic regression on word unigrams and bigrams classifies each paragraph as a licence family,
`unknown` (a notice of an unrecognised family) or `none`. Probabilities are calibrated on a validation set. A family is
assigned only if its probability meets a threshold and the paragraph also contains one of that family's names or
standard passages. Paragraphs are also scored with their surrounding words to detect notices that span several of them.
The model is trained on a bounded sample; inference uses only built-in Spark functions.
"""

import random
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_intersect,
    array_max,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    element_at,
    exists,
    exp,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    lower,
    posexplode,
    replace,
    reverse,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from fleetpulse.llm import license_notices as notices
from fleetpulse.llm.logistic import Sparse, fit_logistic, log_probabilities
from fleetpulse.llm.text import typed_literal, extract_all_matches, map_neighbour_pairs
from fleetpulse.plans.barrier import pushdown_barrier

NONE, UNKNOWN = "none", "unknown"

# Corpus paragraphs that match this pattern may be notices, so they are excluded from the negative examples.
_NOTICE_KEYWORD_PATTERN = "(?i)licen[cs]|copyright|©|spdx|public domain|permi[st]|redistribut|r[eé]serv|vorbehalten|gpl|cc[ -]by"


@dataclass(frozen=True)
class LicenseModel:
    """A calibrated licence classifier. Per-n-gram `weights` and `intercepts` are ordered by `classes`, `none` first.

    `templates` holds the n-grams of each family's names and passages and, for `unknown`, of each notice's opening text.
    """

    classes: list[str]
    weights: dict[str, list[float]]
    intercepts: list[float]
    min_probability: float
    templates: dict[str, list[list[str]]]


def fit_license_model(
    docs: DataFrame,
    families: Mapping[str, notices.LicenseFamily] = notices.LICENSE_FAMILIES,
    examples_per_class: int = 200,
    max_background: int = 2000,
    target_precision: float = 0.98,
) -> LicenseModel:
    """Train on synthetic notices for each family, with up to `max_background` paragraphs of `docs` as negatives.

    Every fourth example is held out for temperature scaling and for choosing the probability threshold below which a
    family is reported as unknown: the lowest value, starting at 0.5, where family predictions reach `target_precision`.
    """
    spark = docs.sparkSession
    classes = [NONE, UNKNOWN, *families]
    labels, texts = zip(*_generate_examples(families, examples_per_class))
    references = [
        (name, text)
        for name, family in families.items()
        for text in _get_reference_texts(family)
    ]
    references += [
        (UNKNOWN, fmt.partition("{}")[0])
        for fmt in (*notices.NOTICE_TEMPLATES, notices.SPDX_TEMPLATE)
    ]
    ngrams = _extract_training_ngrams(
        spark, [*texts, *(text for _, text in references)]
    )
    templates = {name: [] for name in classes[1:]}
    for (name, _), reference_ngrams in zip(references, ngrams[len(texts) :]):
        templates[name].append(reference_ngrams)
    vocabulary = sorted(
        ngram for ngram, n in Counter(chain(*ngrams[: len(texts)])).items() if n >= 3
    )
    background = _sample_background_ngrams(docs, vocabulary, max_background)
    # Exclude common n-grams, whose weights would otherwise add up to a false positive in long paragraphs.
    stop_ngrams = {
        ngram
        for ngram, n in Counter(chain(*background)).items()
        if n > len(background) / 200
    }
    vocabulary, ngrams = [
        ngram for ngram in vocabulary if ngram not in stop_ngrams
    ], ngrams[: len(texts)] + background
    targets = np.array(
        [classes.index(label) for label in labels] + [0] * (len(ngrams) - len(labels))
    )
    ngram_to_id = {ngram: index for index, ngram in enumerate(vocabulary)}
    feature_ids = [
        [ngram_to_id[ngram] for ngram in example if ngram in ngram_to_id]
        for example in ngrams
    ]
    holdout_mask = np.arange(len(feature_ids)) % 4 == 0
    train_features = Sparse.of_sets(
        [ids for ids, is_holdout in zip(feature_ids, holdout_mask) if not is_holdout]
    )
    weights, intercepts = fit_logistic(
        train_features,
        targets[~holdout_mask],
        (len(vocabulary), len(classes) - 1),
        l1=0.1,
        l2=0.02,
        tolerance=1e-3,
    )
    logits = Sparse.of_sets(feature_ids[::4]).times(weights) + intercepts
    scale, min_probability = _calibrate(logits, targets[holdout_mask], target_precision)
    weight_map = {
        ngram: [0.0, *(scale * row).round(3).tolist()]
        for ngram, row in zip(vocabulary, weights)
        if row.any()
    }
    return LicenseModel(
        classes,
        weight_map,
        [0.0, *(scale * intercepts).round(3).tolist()],
        min_probability,
        templates,
    )


def find_notices(
    docs: DataFrame,
    model: LicenseModel,
    separator: str = "\n",
    min_similarity: float = 0.8,
) -> DataFrame:
    """Return one row per paragraph classified as a notice. Paragraphs are split on the regular expression `separator`.

    Each row has `doc_id`, a zero-based `paragraph_no`, the `predicted` class, its `probability`, and `similarity`: the
    largest fraction of any of that class's templates contained in the paragraph. A family prediction is `confirmed` if
    both scores meet their thresholds; `family` is then the prediction, and otherwise `unknown`. Paragraphs below half
    of `min_similarity` are filtered out. Ties go to the first class. Null texts produce no rows.

    A paragraph that is not confirmed on its own is rescored with the surrounding words, limited to the length of the
    longest template and stopping at a paragraph without words. Only templates that cross the paragraph's boundaries
    count in that case, so that a neighbour's notice is not attributed to it.
    """
    weights = typed_literal(model.weights, "map<string, array<double>>")
    templates = typed_literal(model.templates, "map<string, array<array<string>>>")

    def classify(ngrams_col: str) -> Column:
        def predict_from_logits(logits: Column) -> Column:
            max_logit = array_max(logits)
            predicted = element_at(
                lit(model.classes), array_position(logits, max_logit).cast("int")
            )
            probability = 1 / aggregate(
                logits, lit(0.0), lambda acc, logit: acc + exp(logit - max_logit)
            )
            return struct(
                predicted.alias("predicted"), probability.alias("probability")
            )

        return aggregate(
            _filter_to_vocabulary(col(ngrams_col), list(model.weights)),
            typed_literal(model.intercepts, "array<double>"),
            lambda acc, ngram: zip_with(
                acc, weights[ngram], lambda logit, weight: logit + weight
            ),
            predict_from_logits,
        )

    def containment(template: Column, ngrams: Column) -> Column:
        return size(array_intersect(ngrams, template)) / size(template)

    def match_within(template: Column) -> Column:
        return containment(template, col("grams"))

    def match_across(template: Column) -> Column:
        score = containment(template, col("wide_grams"))
        contexts = (_build_ngrams(col(side)) for side in ("before", "after"))
        return when(
            score
            > greatest(
                match_within(template),
                *(containment(template, ctx) for ctx in contexts),
            ),
            score,
        )

    def score_prediction(
        prediction_col: str, similarity_fn: Callable[[Column], Column]
    ) -> Column:
        predicted = col(f"{prediction_col}.predicted")
        probability = col(f"{prediction_col}.probability")
        similarity = coalesce(
            array_max(transform(templates[predicted], similarity_fn)), lit(0.0)
        )
        return struct(predicted, probability, similarity.alias("similarity"))

    def is_confirmed(result: Column) -> Column:
        is_confident = ~result["predicted"].isin(NONE, UNKNOWN) & (
            result["probability"] >= model.min_probability
        )
        return is_confident & (result["similarity"] >= min_similarity)

    # Word count of the longest template: n words produce n - 1 bigrams.
    context_size = (
        max(
            sum(" " in ngram for ngram in ngrams)
            for ngrams in chain(*model.templates.values())
        )
        + 1
    )
    results = array(
        score_prediction("alone", match_within),
        score_prediction("wide", match_across),
        score_prediction("alone", match_across),
    )
    return (
        # Skip paragraphs with no weighted n-grams: their logits equal the intercepts, which predict `none`.
        _find_candidate_paragraphs(docs, separator, list(model.weights), context_size)
        .withColumn("grams", pushdown_barrier(_build_ngrams(col("words"))))
        .withColumn(
            "wide_grams",
            pushdown_barrier(_build_ngrams(concat("before", "words", "after"))),
        )
        .withColumn("alone", pushdown_barrier(classify("grams")))
        .withColumn("wide", pushdown_barrier(classify("wide_grams")))
        .withColumn("readings", pushdown_barrier(results))
        .withColumn(
            "best",
            pushdown_barrier(
                coalesce(get(F.filter("readings", is_confirmed), 0), col("readings")[0])
            ),
        )
        .select(
            "doc_id",
            "paragraph_no",
            "best.*",
            is_confirmed(col("best")).alias("confirmed"),
        )
        .filter((col("predicted") != NONE) & (col("similarity") >= min_similarity / 2))
        .withColumn(
            "family", when(col("confirmed"), col("predicted")).otherwise(UNKNOWN)
        )
    )


def scan_licenses(
    docs: DataFrame, model: LicenseModel, separator: str = "\n"
) -> DataFrame:
    """Return `doc_id`, `license`, sorted `families` and `notices` (see `find_notices`) for each row of `docs`.

    `license` is the family of the most probable confirmed notice, `unknown` if no notice is confirmed, or `none` if
    there are no notices. Rows with a duplicate or null `doc_id` are distinguished by their text, and duplicate rows are
    preserved. Null or empty text yields `none`, long texts are not truncated, other columns are not read, and empty
    input produces no rows.
    """
    doc_key = struct("doc_id", F.hash("text").alias("version"))
    notice = struct(
        "paragraph_no", "family", "predicted", "probability", "similarity", "confirmed"
    )
    doc_licenses = (
        find_notices(docs.select(doc_key.alias("doc_id"), "text"), model, separator)
        .groupBy(col("doc_id").alias("key"))
        .agg(
            F.max(struct("confirmed", "probability", "family"))["family"].alias(
                "license"
            ),
            sort_array(collect_set("family")).alias("families"),
            sort_array(collect_set(notice)).alias("notices"),
        )
    )
    array_cols = [
        coalesce(name, array()).alias(name) for name in ("families", "notices")
    ]
    joined = docs.select(doc_key.alias("key")).join(doc_licenses, "key", "left")
    return joined.select(
        "key.doc_id", coalesce("license", lit(NONE)).alias("license"), *array_cols
    )


def _split_paragraphs(docs: DataFrame, separator: str) -> DataFrame:
    return docs.select(
        "doc_id",
        posexplode(split("text", separator)).alias("paragraph_no", "paragraph"),
    )


def _find_candidate_paragraphs(
    docs: DataFrame, separator: str, vocabulary: Sequence[str], context_size: int
) -> DataFrame:
    """Return the `words` of paragraphs with a vocabulary n-gram, plus up to `context_size` words `before` and `after`.

    Paragraphs are filtered before exploding, so the text is neither shuffled nor copied for each paragraph.
    """

    def take_until_blank(paragraphs: Column) -> Column:
        sizes = array_append(transform(paragraphs, lambda words: size(words)), 0)
        return F.slice(paragraphs, 1, array_position(sizes, 0).cast("int") - 1)

    def build_candidate(words: Column, index: Column) -> Column:
        lookback = least(index, lit(context_size))
        before = flatten(
            reverse(
                take_until_blank(
                    reverse(F.slice("paragraphs", index - lookback + 1, lookback))
                )
            )
        )
        after = flatten(
            take_until_blank(F.slice("paragraphs", index + 2, context_size))
        )
        candidate = struct(
            index.alias("paragraph_no"),
            words.alias("words"),
            reverse(F.slice(reverse(before), 1, context_size)).alias("before"),
            F.slice(after, 1, context_size).alias("after"),
        )
        return when(
            exists(_build_ngrams(words), lambda ngram: ngram.isin(vocabulary)),
            candidate,
        )

    tokenized = docs.select(
        "doc_id",
        pushdown_barrier(transform(split("text", separator), _words)).alias(
            "paragraphs"
        ),
    )
    return tokenized.select(
        "doc_id", inline(array_compact(transform("paragraphs", build_candidate)))
    )


def _words(paragraph: Column) -> Column:
    """Tokenize into lowercase ASCII alphanumeric words, normalising "licence" to "license"."""
    return extract_all_matches(
        replace(lower(paragraph), lit("licenc"), lit("licens")), r"\p{Alnum}+"
    )


def _with_ngrams(paragraphs: DataFrame) -> DataFrame:
    with_words = paragraphs.withColumn(
        "words", pushdown_barrier(_words(col("paragraph")))
    )
    return with_words.withColumn("grams", _build_ngrams(col("words")))


def _build_ngrams(words: Column) -> Column:
    return concat(
        words,
        map_neighbour_pairs(
            words, lambda first, second: concat(first, lit(" "), second)
        ),
    )


def _filter_to_vocabulary(ngrams: Column, vocabulary: Sequence[str]) -> Column:
    return array_distinct(F.filter(ngrams, lambda ngram: ngram.isin(vocabulary)))


def _extract_training_ngrams(
    spark: SparkSession, texts: Sequence[str]
) -> list[list[str]]:
    """Extract the distinct n-grams of each training text with the same Spark expression used for inference."""
    paragraphs = spark.range(1).select(
        posexplode(typed_literal(list(texts), "array<string>")).alias("no", "paragraph")
    )
    return [
        ngrams
        for _, ngrams in sorted(
            _with_ngrams(paragraphs).select("no", array_distinct("grams")).collect()
        )
    ]


def _sample_background_ngrams(
    docs: DataFrame, vocabulary: list[str], limit: int
) -> list[list[str]]:
    """Return the vocabulary n-grams of up to `limit` paragraphs that contain no notice keyword.

    The paragraphs come from up to `limit` documents sampled by hash.
    """
    sampled_ids = docs.select("doc_id").orderBy(xxhash64("doc_id")).limit(limit)
    paragraphs = _split_paragraphs(
        docs.select("doc_id", "text").join(
            broadcast(sampled_ids), "doc_id", "left_semi"
        ),
        "\n",
    )
    negatives = paragraphs.filter(
        ~col("paragraph").rlike(_NOTICE_KEYWORD_PATTERN)
    ).orderBy(xxhash64("doc_id", "paragraph"))
    vocab_ngrams = array_intersect("grams", typed_literal(vocabulary, "array<string>"))
    return sorted(
        row[0]
        for row in _with_ngrams(negatives.limit(limit)).select(vocab_ngrams).collect()
    )


def _get_reference_texts(family: notices.LicenseFamily) -> list[str]:
    """Return the texts that confirm a family: its names without leading articles, its identifiers and its passages."""
    names = (name.removeprefix("the ").removeprefix("a ") for name in family.names)
    return [*names, *family.identifiers, *family.passages]


def _generate_examples(
    families: Mapping[str, notices.LicenseFamily], count: int
) -> Iterator[tuple[str, str]]:
    """Yield synthetic (label, paragraph) pairs: templated notices, truncated passages and negatives, in random context."""
    rng = random.Random(0)
    # Each fake name is too rare to be learnt, so the model learns to label notices without a known name as unknown.
    fake_names = [f"x{number}" for number in range(10 * count)]
    unknown_names = [
        *notices.OTHER_LICENSES * count,
        *fake_names,
        *(f"the {name} License" for name in fake_names),
    ]

    def sample_notice(family: notices.LicenseFamily) -> str:
        options = [(notices.NOTICE_TEMPLATES, family.names)] * 4
        options += [
            ([notices.SPDX_TEMPLATE], family.identifiers),
            (["{}"], list(map(sample_excerpt, family.passages))),
        ]
        templates, values = rng.choice([option for option in options if option[1]])
        return rng.choice(templates).format(rng.choice(values))

    def sample_excerpt(passage: str) -> str:
        words = passage.split()
        max_trim = max(len(words) - 8, 0) // 3
        return " ".join(
            words[rng.randint(0, max_trim) : len(words) - rng.randint(0, max_trim)]
        )

    def augment(text: str) -> str:
        return " ".join(
            [
                rng.choice(notices.NOTICE_PREFIXES),
                text,
                rng.choice(notices.NOTICE_SUFFIXES),
            ]
        )

    for name, family in {
        UNKNOWN: notices.LicenseFamily(tuple(unknown_names), tuple(fake_names)),
        **families,
    }.items():
        yield from (
            (name, augment(sample_notice(family)))
            for _ in range(count * (1 + (name == UNKNOWN)))
        )
    yield from (
        (NONE, augment(rng.choice(notices.HARD_NEGATIVES))) for _ in range(2 * count)
    )
    # Add single words as negatives: one word is never a notice, especially a licence name that is also a common word.
    names = [
        name
        for family in families.values()
        for name in _get_reference_texts(family)
        if name not in family.passages
    ]
    words = sorted({word for name in names for word in name.replace("-", " ").split()})
    yield from ((NONE, augment(word)) for word in words for _ in range(count // 20))


def _calibrate(
    logits: np.ndarray, targets: np.ndarray, target_precision: float
) -> tuple[float, float]:
    """Return the maximum-likelihood logit scale (inverse temperature) and the threshold for assigning a family."""
    row_indices = np.arange(len(targets))
    scale = max(
        np.geomspace(0.25, 4, 41),
        key=lambda x: log_probabilities(x * logits)[row_indices, targets].sum(),
    )
    log_probs = log_probabilities(scale * logits)
    predicted = log_probs.argmax(axis=1)
    probability = np.exp(log_probs.max(axis=1))
    for percent in range(50, 100):
        has_family = (predicted > 1) & (probability >= percent / 100)
        if (predicted == targets)[
            has_family
        ].sum() >= target_precision * has_family.sum():
            break
    return scale, percent / 100
