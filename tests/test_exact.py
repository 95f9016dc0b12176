from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal, localcontext

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from fleetpulse.functions.exact import Ratio
from tests.comparison import rows


@pytest.mark.parametrize("places", [0, 1, 4])
def test_ratio_rounding_matches_decimal_at_and_near_ties(spark, places):
    small_pairs = [
        (numerator, denominator)
        for numerator in range(-40, 41)
        for denominator in (1, 2, 3, 4, 8, 20, 32)
    ]
    tie_pairs = [
        (odd * 10**14 + offset, 2 * 10 ** (14 + places))
        for odd in (-5, -3, 1, 3, 5)
        for offset in (-1, 0, 1)
    ]
    pairs = small_pairs + tie_pairs
    step = Decimal(1).scaleb(-places)
    with localcontext(prec=60):
        quotients = [
            Decimal(numerator) / denominator for numerator, denominator in pairs
        ]
    expected = [
        (value.quantize(step, ROUND_HALF_UP), value.quantize(step, ROUND_HALF_EVEN))
        for value in quotients
    ]

    ratio = Ratio(col("numerator"), col("denominator"))
    input_df = spark.createDataFrame(
        pa.table(list(zip(*pairs, (1, 0))), names=["numerator", "denominator"])
    )
    assert rows(
        input_df.select(ratio.rounded(places), ratio.rounded(places, half_even=True))
    ) == [*expected, (None, None)]
