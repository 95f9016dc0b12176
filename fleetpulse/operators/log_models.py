"""Models trained on log entries: log level classification and next-day volume forecasting."""

from datetime import datetime

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    array_prepend,
    col,
    concat,
    concat_ws,
    exp,
    floor,
    lit,
    log,
    pmod,
    posexplode,
    split,
    try_divide,
    when,
    zip_with,
)

from fleetpulse.functions.clock import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    timestamp_literal,
    period_index,
    add_seconds,
)
from fleetpulse.functions.exact import zero_if_null
from fleetpulse.functions.messages import mask_numbers
from fleetpulse.plans.joins import join_aggregate
from fleetpulse.session import materialize

# Standard application log levels. The first is the default prediction when there is no training data.
LOG_LEVELS = ("INFO", "WARN", "ERROR", "DEBUG")

_TEXT_KEY = ["text", "component"]
_NUM_HASHED_FEATURES = 2**16

# Exponential decay factor: each day's forecast weight relative to the following day's.
_DAILY_DECAY = 0.8
# Regularization term added to the variance of the day ages, shrinking the trend toward zero for short histories.
_GROWTH_DAMPING = 0.5
# A component's own hourly profile outweighs the fleet-wide prior once its weighted entry count exceeds this value.
_FLEET_PRIOR_WEIGHT = 5000


def classify_levels(entries: DataFrame, split_at: datetime) -> DataFrame:
    """Predict the level of each entry after `split_at`, returning `predicted_level` alongside the actual `log_level`.

    A high-confidence mismatch suggests a problem logged at the wrong level. The model is naive Bayes over hashed
    unigrams and bigrams, so its size is fixed. Messages repeat once numbers are masked, so training uses the earlier
    entries' distinct texts weighted by count, and each distinct later text is scored only once.
    """
    masked_entries = entries.withColumn("text", mask_numbers(col("message")))
    is_after_split = col("log_timestamp") > timestamp_literal(split_at)
    train_df = materialize(
        masked_entries.filter(~is_after_split & col("log_level").isin(*LOG_LEVELS))
        .groupBy(*_TEXT_KEY, "log_level")
        .count()
    )
    levels = sorted(
        row.log_level for row in train_df.select("log_level").distinct().collect()
    ) or [LOG_LEVELS[0]]
    inference_df = masked_entries.filter(is_after_split)
    if len(levels) == 1:
        scored_df = inference_df.withColumns(
            {"prediction": lit(0), "confidence": lit(1 / len(LOG_LEVELS))}
        )
    else:
        labeled_df = train_df.withColumn(
            "label", array_position(lit(levels), col("log_level")) - 1
        )
        model = NaiveBayes(weightCol="count", smoothing=0.1).fit(
            _with_features(labeled_df)
        )
        confidence = array_max(vector_to_array(col("probability")))
        predictions = model.transform(
            _with_features(inference_df.select(*_TEXT_KEY).distinct())
        )
        scored_df = join_aggregate(
            inference_df,
            predictions.select(
                *_TEXT_KEY, "prediction", confidence.alias("confidence")
            ),
            _TEXT_KEY,
        )
    predicted_level = lit(levels)[col("prediction").cast("int")]
    return scored_df.select(
        "id", "log_level", predicted_level.alias("predicted_level"), "confidence"
    )


def _with_features(texts: DataFrame) -> DataFrame:
    words = col("words")
    bigrams = zip_with(
        words,
        array_prepend(words, ""),
        lambda word, prev_word: concat_ws(" ", prev_word, word),
    )
    terms = concat(words, bigrams, array(concat(lit("component "), "component")))
    tokenized = texts.withColumn("words", split("text", r"[\s=:/]+")).withColumn(
        "terms", terms
    )
    hashing_tf = HashingTF(
        inputCol="terms",
        outputCol="features",
        numFeatures=_NUM_HASHED_FEATURES,
        binary=True,
    )
    return hashing_tf.transform(tokenized)


def forecast_volume(entries: DataFrame, day_start: datetime) -> DataFrame:
    """Forecast each component's hourly entry count for the 24 hours from `day_start`, which must be hour-aligned.

    The fleet's daily total is extrapolated from earlier entries, allocated by each component's recent share, and
    distributed over the hours using a blend of the component and fleet hourly profiles. The actual and previous-day
    counts are included to help detect spikes and drops in volume.
    """
    hour_offset = period_index("log_timestamp", SECONDS_PER_HOUR) - period_index(
        timestamp_literal(day_start), SECONDS_PER_HOUR
    )
    age, count = col("age"), col("count")
    counts = materialize(
        entries.filter(
            col("log_timestamp")
            < add_seconds(timestamp_literal(day_start), SECONDS_PER_DAY)
        )
        .groupBy(
            "component",
            (-floor(hour_offset / 24)).alias("age"),
            pmod(hour_offset, lit(24)).cast("int").alias("slot"),
        )
        .count()
    )
    weighted_count = F.sum(when(age > 0, count * F.pow(lit(_DAILY_DECAY), age)))
    fleet_slot_counts = dict(
        counts.filter(age > 0).groupBy("slot").agg(weighted_count).collect()
    )
    fleet_volume = sum(fleet_slot_counts.values()) or 1.0
    fleet_profile = [
        fleet_slot_counts.get(slot, 0.0) / fleet_volume for slot in range(24)
    ]
    fleet_forecast = _forecast_daily_total(
        counts.filter(age > 0).groupBy("age").agg(F.sum(count).alias("count"))
    )
    slot_counts = counts.groupBy("component", "slot").agg(
        F.sum(when(age == 0, count)).alias("actual"),
        F.sum(when(age == 1, count)).alias("previous"),
        weighted_count.alias("own"),
    )
    hourly_share = (zero_if_null("own") + _FLEET_PRIOR_WEIGHT * col("fleet_share")) / (
        col("volume") + _FLEET_PRIOR_WEIGHT
    )
    return (
        counts.filter(age > 0)
        .groupBy("component")
        .agg(weighted_count.alias("volume"))
        .select("*", posexplode(lit(fleet_profile)).alias("slot", "fleet_share"))
        .join(slot_counts, ["component", "slot"], "left")
        .select(
            "component",
            add_seconds(
                timestamp_literal(day_start), col("slot") * SECONDS_PER_HOUR
            ).alias("hour"),
            zero_if_null("actual").alias("actual_entries"),
            zero_if_null("previous").alias("previous_day_entries"),
            (col("volume") / fleet_volume * fleet_forecast * hourly_share).alias(
                "forecast_entries"
            ),
        )
    )


def _forecast_daily_total(daily_counts: DataFrame) -> float:
    """Forecast the next day's `count` using a weighted log-linear regression on `age`.

    Days are weighted by recency and entry count, so outages, a partial first day and outlier dates have little effect.
    """
    age, log_count = col("age"), log("count")
    weight = col("count") * F.pow(lit(_DAILY_DECAY), age)

    def weighted_mean(value: Column) -> Column:
        return try_divide(F.sum(weight * value), F.sum(weight))

    slope = (
        weighted_mean(age * log_count) - weighted_mean(age) * weighted_mean(log_count)
    ) / (weighted_mean(age * age) - weighted_mean(age) ** 2 + _GROWTH_DAMPING)
    # Extrapolate only one day past the latest day with entries, however old that day is.
    return (
        daily_counts.agg(
            exp(
                weighted_mean(log_count) + slope * (F.min(age) - 1 - weighted_mean(age))
            )
        ).first()[0]
        or 0.0
    )
