"""Models of host metrics: smoothing, anomaly detection, load clustering and forecasting."""

from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    covar_pop,
    exp,
    explode,
    first,
    greatest,
    lit,
    rint,
    sequence,
    when,
)

from fleetpulse.functions.clock import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    MICROS_PER_SECOND,
    timestamp_literal,
    micros_between,
    period_start,
)
from fleetpulse.functions.exact import exact_decimal_mean, integer_divide
from fleetpulse.functions.statistics import fit_least_squares, mahalanobis_squared
from fleetpulse.plans.kmeans import kmeans
from fleetpulse.plans.positions import with_row_numbers
from fleetpulse.plans.slices import Timeline
from fleetpulse.session import materialize
from fleetpulse.settings import Thresholds

# The 99.9th percentile of the chi-squared distribution with three degrees of freedom.
ANOMALY_CUTOFF = 16.27

# EMA smoothing factor. After `_WARM_UP_SAMPLES` steps a sample's weight decays to about 1e-24, far below double
# precision, while the inverse of the decay over a whole block still fits in a double.
_EMA_ALPHA = 0.1
_WARM_UP_SAMPLES = 512
_BLOCK_SIZE = 4096

_READING_KEY = ["host_id", "metric_timestamp", "cpu_usage"]


def compute_usage_ema(metrics: DataFrame) -> DataFrame:
    """Compute exponential moving averages of each host's CPU and memory usage, with alpha 0.1 and one step per sample.

    The recurrence is unrolled into a weighted running sum over fixed-size blocks of rows, so that a host's history is
    distributed across tasks. Each block warms up on a copy of the preceding rows.
    """
    order_cols = ["host_id", "metric_timestamp", "id"]
    position = col("position")
    block_window = (
        Window.partitionBy("host_id", "block")
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    inverse_decay = F.pow(lit(1 - _EMA_ALPHA), col("block") * _BLOCK_SIZE - position)

    def ema(resource: str) -> Column:
        initial_value = col(f"start_{resource}")
        weighted_deviation_sum = F.sum(
            (col(resource) - initial_value) * col("growth")
        ).over(block_window)
        return (
            initial_value + _EMA_ALPHA * weighted_deviation_sum / col("growth")
        ).alias(f"smooth_{resource}")

    usage_cols = {
        resource: col(f"{resource}_usage").cast("double")
        for resource in ("cpu", "memory")
    }
    return (
        with_row_numbers(
            metrics.withColumns(usage_cols).select(*order_cols, *usage_cols),
            *order_cols,
        )
        .withColumn(
            "block",
            explode(
                sequence(
                    integer_divide(position, _BLOCK_SIZE),
                    integer_divide(position + _WARM_UP_SAMPLES, _BLOCK_SIZE),
                )
            ),
        )
        .withColumns(
            {
                f"start_{resource}": first(resource).over(block_window)
                for resource in usage_cols
            }
        )
        .withColumns(
            {
                "growth": inverse_decay,
                "is_own": col("block") == integer_divide(position, _BLOCK_SIZE),
            }
        )
        .select("id", "host_id", "metric_timestamp", *map(ema, usage_cols), "is_own")
        .filter("is_own")
        .drop("is_own")
    )


def disk_full_forecast(
    metrics: DataFrame, as_of: datetime, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Fit a linear trend to each host's disk usage and estimate the days from `as_of` until it is critical (null if never)."""
    days = micros_between(timestamp_literal(as_of), "metric_timestamp") / (
        SECONDS_PER_DAY * MICROS_PER_SECOND
    )
    trend = fit_least_squares(days, col("disk_usage").cast("double"))
    headroom = thresholds.disk_critical - col("usage_at_as_of")
    growth = col("growth_per_day")
    return (
        metrics.groupBy("host_id")
        .agg(
            F.count("*").alias("samples"),
            trend.slope.alias("growth_per_day"),
            trend.intercept.alias("usage_at_as_of"),
        )
        .withColumn(
            "days_to_critical",
            when(headroom <= 0, 0.0).when(growth > 0, headroom / growth),
        )
    )


def score_metric_anomalies(
    metrics: DataFrame, cutoff: float = ANOMALY_CUTOFF
) -> DataFrame:
    """Score how far each sample's CPU usage, memory usage and process count deviate from its host's baseline.

    The score is the squared Mahalanobis distance. Adding 1 to each variance keeps the covariance matrix invertible
    when a metric is constant.
    """
    features = [
        col(name).cast("double")
        for name in ("cpu_usage", "memory_usage", "active_processes")
    ]
    dims = range(len(features))
    means = (avg(features[i]).alias(f"mean_{i}") for i in dims)
    covariances = (
        (covar_pop(features[i], features[j]) + int(i == j)).alias(f"cov_{i}_{j}")
        for i in dims
        for j in dims[i:]
    )
    baselines = materialize(metrics.groupBy("host_id").agg(*means, *covariances))
    deviations = [features[i] - col(f"mean_{i}") for i in dims]
    cov_matrix = [[col(f"cov_{min(i, j)}_{max(i, j)}") for j in dims] for i in dims]
    return (
        metrics.join(baselines, "host_id")
        .select(
            "id",
            "host_id",
            "metric_timestamp",
            mahalanobis_squared(deviations, cov_matrix).alias("score"),
        )
        .withColumn("anomalous", col("score") > cutoff)
    )


def cluster_host_load(metrics: DataFrame, num_profiles: int = 4) -> DataFrame:
    """Cluster the hosts' hourly mean CPU, memory and disk usage into load profiles for capacity planning."""
    resources = ("cpu", "memory", "disk")
    hourly_usage = metrics.groupBy(
        "host_id", period_start("metric_timestamp", SECONDS_PER_HOUR).alias("hour")
    ).agg(
        *(
            exact_decimal_mean(f"{resource}_usage").unrounded().alias(f"avg_{resource}")
            for resource in resources
        )
    )
    clustered = kmeans(
        hourly_usage,
        [f"avg_{resource}" for resource in resources],
        num_profiles,
        ["avg_cpu", "host_id", "hour"],
    )
    centroid_cols = (
        col("centre")[dim].alias(f"centre_{resource}")
        for dim, resource in enumerate(resources)
    )
    return clustered.select(
        *hourly_usage.columns, col("cluster").alias("profile"), *centroid_cols
    )


def predict_cpu_breaches(
    metrics: DataFrame,
    split_at: datetime,
    horizon: int = 600,
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Predict the `risk` of critical CPU usage within `horizon` seconds for each non-critical sample after `split_at`.

    A logistic regression is trained on the samples whose outcome was known by `split_at`. Its features are the current
    usage, its trailing means and whether the host was recently critical. `breached` is the actual outcome.
    """
    examples = materialize(_build_breach_examples(metrics, horizon, thresholds))
    sample_time = col("metric_timestamp")
    usage_cols = ["cpu", "short_mean", "long_mean"]
    train_examples = examples.filter(
        sample_time <= timestamp_literal(split_at - timedelta(seconds=horizon))
    )
    # Bin usage to the nearest two percentage points, so the training set is a bounded number of weighted rows.
    binned_cols = [(rint(col(name) / 2) * 2).alias(name) for name in usage_cols]
    label = col("breached").cast("double").alias("label")
    features = [
        *(col(name) / 100 for name in usage_cols),
        *(
            greatest(col(name) - thresholds.cpu_warning, lit(0.0)) / 100
            for name in usage_cols
        ),
        col("critical_lately").cast("double"),
    ]
    weighted_examples = train_examples.groupBy(
        *binned_cols, "critical_lately", label
    ).agg(F.sum("count").alias("count"))
    risk = _fit_logistic(materialize(weighted_examples), features)
    scoring_samples = metrics.filter(sample_time > timestamp_literal(split_at)).join(
        examples, _READING_KEY
    )
    return scoring_samples.select(
        "id", "host_id", "metric_timestamp", "breached", risk.alias("risk")
    )


def _build_breach_examples(
    metrics: DataFrame, horizon: int, thresholds: Thresholds
) -> DataFrame:
    """Return each distinct non-critical reading with its sample `count`, trailing features and `breached` label."""
    critical_flag = (col("cpu_usage") > thresholds.cpu_critical).cast("int")
    cpu_hundredths = (col("cpu_usage") * 100).cast("int")
    count = col("count")
    timeline = Timeline(["host_id"], "metric_timestamp", back=horizon, ahead=horizon)

    def trailing_mean(seconds: int) -> Column:
        return timeline.trailing_sum(
            cpu_hundredths * count, seconds
        ) / timeline.trailing_sum(100 * count, seconds)

    columns = {
        "cpu": col("cpu_usage").cast("double"),
        "short_mean": trailing_mean(horizon // 4),
        "long_mean": trailing_mean(horizon),
        "critical_lately": timeline.trailing_sum(critical_flag, horizon) > 0,
        "breached": timeline.coming_sum(critical_flag, horizon) > 0,
    }
    return timeline.with_columns(
        metrics.groupBy(*_READING_KEY).count(), columns
    ).filter(critical_flag == 0)


def _fit_logistic(examples: DataFrame, features: list[Column]) -> Column:
    """Return the fitted probability as a column expression, or a constant if there are fewer than two classes."""
    total_weight, positive_weight = examples.agg(
        F.sum("count"), F.sum(col("count") * col("label"))
    ).first()
    if not total_weight or positive_weight in (0, total_weight):
        return lit(((positive_weight or 0) + 1) / ((total_weight or 0) + 2))
    estimator = LogisticRegression(
        weightCol="count", regParam=1e-3, maxIter=50, tol=1e-4
    )
    model = estimator.fit(
        examples.withColumn("features", array_to_vector(array(*features)))
    )
    margin = sum(
        (feature * float(coef) for feature, coef in zip(features, model.coefficients)),
        lit(model.intercept),
    )
    return 1 / (1 + exp(-margin))
