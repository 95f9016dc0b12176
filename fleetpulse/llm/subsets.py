"""Filtering, join and sampling helpers that select documents without shuffling the rest of the corpus."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    create_map,
    lit,
    pmod,
    row_number,
    shiftright,
    xxhash64,
)

from fleetpulse.llm.text import row_as_struct
from fleetpulse.session import materialize

# Maximum number of 64-bit words in a Bloom filter. Caps the broadcast at about 4 MiB regardless of the key count.
_FILTER_WORDS = 2**18
_LANE_ROWS = 100


class KeyBloomFilter:
    """A single-hash Bloom filter over the first column of `keys_df`, stored as a DataFrame of 64-bit words.

    There are no false negatives. The false positive rate grows with the key count, which affects only performance.
    """

    def __init__(self, keys_df: DataFrame):
        word_index, bit_mask = self._place(keys_df[0])
        self._words = materialize(
            keys_df.groupBy(word_index.alias("word")).agg(
                bit_or(bit_mask).alias("bits")
            )
        )

    def hits(self, rows: DataFrame, key: str) -> DataFrame:
        """Return the rows whose key may be in the filter. The key column must have the same type as the filter keys."""
        return self._join(rows, key, "left_semi")

    def misses(self, rows: DataFrame, key: str) -> DataFrame:
        """Return the rows whose key is definitely not in the filter."""
        return self._join(rows, key, "left_anti")

    def _join(self, rows: DataFrame, key: str, how: str) -> DataFrame:
        word_index, bit_mask = self._place(rows[key])
        is_set = (self._words["word"] == word_index) & (
            self._words["bits"].bitwiseAND(bit_mask) != 0
        )
        return rows.join(broadcast(self._words), is_set, how)

    @staticmethod
    def _place(key: Column) -> tuple[Column, Column]:
        key_hash = xxhash64(key)
        bit_mask = call_function(
            "shiftleft", lit(1).cast("bigint"), key_hash.bitwiseAND(63).cast("int")
        )
        return pmod(shiftright(key_hash, 6), lit(_FILTER_WORDS)), bit_mask


def sparse_left_join(rows: DataFrame, right_df: DataFrame, key: str) -> DataFrame:
    """Left join `rows` to `right_df` on `key`, using a Bloom filter to keep most unmatched rows out of the shuffle.

    Both sides are read twice. `right_df` grows with the corpus, so it is never broadcast, and small runs use the same
    query plan as large ones.
    """
    bloom_filter = KeyBloomFilter(
        right_df.select(right_df[key].cast(rows.schema[key].dataType))
    )
    joined_df = bloom_filter.hits(rows, key).join(right_df.hint("merge"), key, "left")
    return bloom_filter.misses(rows, key).unionByName(
        joined_df, allowMissingColumns=True
    )


def count_rows_per_class(rows: DataFrame, label_col: str, max_classes: int) -> dict:
    """Return the row count for each non-null label, sorted by label."""
    counts = (
        rows.dropna(subset=label_col)
        .groupBy(label_col)
        .count()
        .limit(max_classes + 1)
        .collect()
    )
    if len(counts) > max_classes:
        raise ValueError(
            f"The column {label_col} has more than {max_classes} different values."
        )
    return dict(sorted(counts))


def sample_per_class(
    rows: DataFrame, label_col: str, class_sizes: dict, limit: int
) -> DataFrame:
    """Sample up to `limit` rows from each class in `class_sizes`, deterministically by a hash of `doc_id`.

    Large classes are downsampled to slightly above the limit, then ranked within hash buckets that each supply an
    equal share of it.
    """
    fractions = create_map(
        *(
            lit(x)
            for label, size in class_sizes.items()
            for x in (label, (1.1 * limit + 50) / size)
        )
    )
    uniform_hash = xxhash64("doc_id") / 2.0**64 + 0.5
    downsampled_df = rows.filter(
        uniform_hash < fractions[col(label_col)] if class_sizes else lit(False)
    )
    num_buckets = max(limit // _LANE_ROWS, 1)
    rank = row_number().over(
        Window.partitionBy(label_col, pmod(F.hash("doc_id"), lit(num_buckets))).orderBy(
            uniform_hash
        )
    )
    ranked_df = downsampled_df.select(
        row_as_struct(downsampled_df).alias("row"), rank.alias("rank")
    )
    return ranked_df.filter(col("rank") <= limit // num_buckets).select("row.*")
