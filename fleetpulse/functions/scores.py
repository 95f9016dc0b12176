"""Health scores from 0 (critical) to 100 (perfect), computed as exact ratios.

Both scores use additive aggregates: `entries`, `errors`, `samples`, and `cpu_sum`, `memory_sum` and `disk_sum` in
hundredths of a percent. With no entries there is no error penalty. With no samples, host health is unknown and
the score is 0.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, greatest, least, lit, when

from fleetpulse.functions.exact import Ratio, wide

# Resource -> (divisor that converts mean usage to penalty points, maximum penalty).
_CAPPED_PENALTIES = {"cpu": (4, 20), "memory": (4, 20), "disk": (3, 30)}
_REPORT_PENALTIES = {"cpu": (2, None), "memory": (2, None)}

# Fixed-point scale, chosen so that a hundredth of a percent divided by any divisor above is an integer.
_UNITS_PER_POINT = 1200


def capped_health_score() -> Ratio:
    """Return 100 minus the capped CPU, memory and disk penalties and the error percentage."""
    return _compute_health_score(_CAPPED_PENALTIES, error_weight=100)


def report_score() -> Ratio:
    """Return 100 minus half the sum of the CPU usage, memory usage and error percentages."""
    return _compute_health_score(_REPORT_PENALTIES, error_weight=50)


def average_usage(resource: str) -> Column:
    """Return the unrounded mean usage of `cpu`, `memory` or `disk`, or null if there are no samples."""
    return Ratio(col(f"{resource}_sum"), col("samples") * 100).unrounded()


def _compute_health_score(
    penalties: dict[str, tuple[int, int | None]], error_weight: int
) -> Ratio:
    scale = wide(greatest("samples", lit(1))) * _UNITS_PER_POINT
    entry_count = wide(greatest("entries", lit(1)))
    scaled_score = scale * 100
    for resource, (divisor, cap) in penalties.items():
        penalty = wide(col(f"{resource}_sum")) * (_UNITS_PER_POINT // (100 * divisor))
        scaled_score -= penalty if cap is None else least(penalty, scale * cap)
    numerator = scaled_score * entry_count - scale * error_weight * col("errors")
    return Ratio(
        when((col("samples") > 0) & (numerator > 0), numerator).otherwise(0),
        scale * entry_count,
    )
