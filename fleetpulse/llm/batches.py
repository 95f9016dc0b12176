"""Helpers for processing Arrow batches of texts with NumPy in size-bounded slices."""

import unicodedata
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from fleetpulse.llm.text import empty_if_null
from fleetpulse.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Number of bits needed for the index of a text within its slice.
SLICE_BITS = 12
_SLICE_BYTES = 2**15


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size in bytes, unless the user has already configured it.

    Batches of long texts must stay small because several copies of each are held in memory.
    """
    if spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch", None) is None:
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", 4 * 2**20)


def slice_by_size(sizes: np.ndarray, size_limit: int) -> Iterator[slice]:
    """Split items into consecutive slices whose total size, excluding each slice's last item, is below `size_limit`."""
    starts = find_run_starts((np.cumsum(sizes) - sizes) // size_limit)
    return (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(sizes)]))


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(np.r_[len(values) > 0, values[1:] != values[:-1]])


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Split non-null texts into slices small enough for their working arrays to fit in the CPU cache."""
    return slice_by_size(
        pc.binary_length(texts).to_numpy() + (_SLICE_BYTES >> SLICE_BITS), _SLICE_BYTES
    )


def per_text(
    func: Callable[[list[str]], pa.Array], return_type: str, text: Column | str
) -> Column:
    """Apply `func` as an Arrow UDF to slices of whole texts. Null texts are passed as empty strings."""

    def apply_to_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(texts[text_slice].to_pylist())
                for text_slice in iter_text_slices(texts)
            ]
        )

    limit_arrow_batch_size(SparkSession.active())
    return arrow_udf(apply_to_slices, return_type)(empty_if_null(text))


def extract_letter_code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' Unicode letters and marks as lowercase code points, and the text index of each.

    A single 0 separator replaces each run of other characters and marks the start and end of each text.
    """
    raw_code_points = np.frombuffer(
        f" {'  '.join(texts)} ".encode("utf-32-le"), np.uint32
    ).astype(np.intp)
    lowercase_lookup = np.zeros(raw_code_points.max() + 1, np.uint32)
    for character in map(chr, np.flatnonzero(np.bincount(raw_code_points))):
        if unicodedata.category(character)[0] in "LM":
            lowercase_lookup[ord(character)] = ord(character.lower()[0])
    code_points = lowercase_lookup[raw_code_points]
    text_indices = np.repeat(
        np.arange(len(texts), dtype=np.uint32), [len(text) + 2 for text in texts]
    )
    keep_indices = np.flatnonzero(
        np.r_[
            True,
            ((code_points[1:] | code_points[:-1]) != 0)
            | (text_indices[1:] != text_indices[:-1]),
        ]
    )
    return code_points[keep_indices], text_indices[keep_indices]
