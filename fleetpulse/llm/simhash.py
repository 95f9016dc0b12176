"""Near-duplicate detection and deduplication using SimHash fingerprints (Charikar, 2002)."""

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, struct

from fleetpulse.llm.batches import per_text
from fleetpulse.llm.pigeonhole import unpack_bits, find_hamming_edges
from fleetpulse.llm.text import version, row_as_struct
from fleetpulse.plans.graphs import connected_components
from fleetpulse.plans.joins import join_aggregate
from fleetpulse.session import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

_SEED = 42


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute a 64-bit SimHash in which each bit is set if it is set in over half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace and only A-Z is lowercased. Duplicate shingles count each time. A text shorter
    than `shingle_words` words is a single shingle, and null or blank text has the fingerprint 0.
    """

    def compute_fingerprint(text: str) -> bytes:
        words = text.encode().lower().split()
        shingles = map(
            b" ".join,
            zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), np.uint64
        )
        return np.packbits(
            unpack_bits(hashes).sum(axis=0, dtype=np.uint32) > len(hashes) // 2,
            bitorder="little",
        ).tobytes()

    return per_text(
        lambda texts: pa.array(
            np.frombuffer(b"".join(map(compute_fingerprint, texts)), "<i8")
        ),
        "bigint",
        text,
    )


def group_near_duplicates(
    docs_df: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` (the smallest `doc_id` in the group) for each row.

    Groups are connected components of fingerprints within Hamming distance `max_distance`. Only distinct fingerprints
    are searched, so exact duplicates add no search cost. Blank texts are grouped like any other, duplicate rows are
    preserved, and null ids are ignored when choosing `component_id`. Tied SimHash bits are 0, long texts are not
    truncated, other columns are not read, and empty input returns no rows.
    """
    fingerprints_df = materialize(
        docs_df.select("doc_id", simhash("text", shingle_words).alias("fingerprint"))
    )
    component_ids_df = _compute_group_minimums(
        fingerprints_df, "doc_id", max_distance
    ).select("fingerprint", col("least").alias("component_id"))
    return join_aggregate(fingerprints_df, component_ids_df, ["fingerprint"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def remove_near_duplicates(
    docs_df: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, with all columns: the smallest `doc_id`, nulls last.

    Rows that share a `doc_id` are each grouped by their own text. Ties within a group are broken by the text hash.
    """
    dedup_key = struct(isnull("doc_id").alias("unnamed"), "doc_id", version()).alias(
        "key"
    )
    fingerprints_df = docs_df.select(
        dedup_key, simhash("text", shingle_words).alias("fingerprint")
    )
    representatives_df = _compute_group_minimums(
        fingerprints_df, "key", max_distance
    ).filter(col("first") == col("least"))
    keyed_docs_df = docs_df.select(
        dedup_key, row_as_struct(docs_df).alias("row")
    ).dropDuplicates(["key"])
    return keyed_docs_df.join(
        representatives_df.select(col("first").alias("key")), "key"
    ).select("row.*")


def _compute_group_minimums(
    fingerprints_df: DataFrame, id_col: str, max_distance: int
) -> DataFrame:
    """For each distinct `fingerprint`, return the minimum `id_col` of its rows (`first`) and of its group (`least`)."""
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(F.min(id_col).alias("first"))
    )
    components_df = connected_components(
        find_hamming_edges(distinct_df, max_distance)
    ).toDF("fingerprint", "label")
    members_df = materialize(components_df.join(distinct_df, "fingerprint"))
    group_minimums_df = join_aggregate(
        members_df,
        members_df.groupBy("label").agg(F.min("first").alias("least")),
        ["label"],
    )
    joined_df = distinct_df.join(
        group_minimums_df.select("fingerprint", "least"), "fingerprint", "left"
    )
    return joined_df.withColumn("least", coalesce("least", "first"))
