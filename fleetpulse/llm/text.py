"""Helpers for extracting words, lines and n-grams from a text column using built-in Spark expressions."""

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    from_json,
    greatest,
    lit,
    regexp_extract_all,
    size,
    split,
    struct,
    transform,
    xxhash64,
    zip_with,
)

# In Spark regexes, `\s` matches only ASCII whitespace: the space character and code points 9 to 13.
WORD_PATTERN = r"\S+"


def empty_if_null(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def extract_all_matches(text: Column | str, pattern: str) -> Column:
    """Return all matches of `pattern` in order. Null text is treated as an empty string."""
    return regexp_extract_all(empty_if_null(text), lit(pattern), 0)


def has_word(text: Column | str) -> Column:
    return empty_if_null(text).rlike(WORD_PATTERN)


def lines(text: Column | str) -> Column:
    return split(empty_if_null(text), "\n")


def map_neighbour_pairs(
    array_col: Column, combine_fn: Callable[[Column, Column], Column], offset: int = 1
) -> Column:
    """Apply `combine_fn` to each element and the one `offset` positions after it. Evaluates `array_col` only once."""

    def combine_pairs(array: Column) -> Column:
        num_pairs = greatest(size(array) - offset, lit(0))
        return zip_with(
            F.slice(array, 1, num_pairs),
            F.slice(array, offset + 1, num_pairs),
            combine_fn,
        )

    return transform(F.array(array_col), combine_pairs)[0]


def typed_literal(value: list | dict, schema: str) -> Column:
    """Build a single literal from a list or dict, such as a model's lookup table.

    Spark parses the JSON once during planning, whereas `lit` makes one call per element.
    """
    return from_json(lit(json.dumps(value, separators=(",", ":"))), schema)


def version() -> Column:
    """Return a hash of `text` that distinguishes documents with a duplicate or null `doc_id`."""
    return xxhash64("text").alias("version")


def row_as_struct(rows: DataFrame) -> Column:
    """Pack all columns into a struct to avoid name collisions with an operator's internal columns."""
    return struct(rows["*"])
