"""Queries that run each corpus operator on a full dataset with production settings.

A dataset is a directory containing the Parquet tables `documents`, `labels`, `embeddings` and `pages`.
"""

import hashlib
import os
from datetime import datetime, timezone
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    raise_error,
    size,
    when,
)

from fleetpulse.llm import (
    bpe,
    language,
    licenses,
    line_templates,
    mixing,
    quality,
    simhash,
    top_k,
    toxicity,
    warc,
)
from fleetpulse.llm.subsets import sparse_left_join
from fleetpulse.plans.joins import join_aggregate
from fleetpulse.session import materialize, scratch_path, register_pickle_by_value
from fleetpulse.sources.shared_folder import escape_glob

register_pickle_by_value(__name__)

# Pages have no fetch timestamp, so use a fixed date to keep the archives reproducible.
_CAPTURED_AT = datetime(2024, 1, 31, tzinfo=timezone.utc)


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{escape_glob(str(data_dir))}/{table}.parquet")


def build_standard_mix(docs_df: DataFrame) -> mixing.MixPlan:
    """Plan a mix of 1.5x the corpus size, with source weights cycling through 5, 2, 1 and at most two epochs each."""
    return mixing.mix_sources(
        docs_df,
        mixing.assign_cyclic_weights(docs_df, (5, 2, 1)),
        total=1.5,
        max_epochs=2,
    )


def load_standard_codec(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> bpe.TokenizerCodec:
    """Load the lowercase BPE tokenizer with end-of-word markers from `tokenizer_dir`, or else `$TOKENIZER_DIR`."""
    return bpe.TokenizerCodec(
        spark,
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that match a recurring template or appear in an earlier document, and report the dropped lines."""
    cleaned_df = line_templates.drop_recurring_lines(
        read(spark, data_dir, "documents").select("doc_id", "text")
    )
    dropped_count = size("dropped_lines").alias("n_dropped")
    return cleaned_df.select(
        "document.doc_id", "text", "n_lines", dropped_count, "dropped_lines"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity. A fifth of the documents is held out of training for evaluation."""
    docs_df = read(spark, data_dir, "documents")
    is_held_out = _assign_fold(5) == 0
    model = toxicity.fit_toxicity_model(
        docs_df, read(spark, data_dir, "labels").filter(~is_held_out)
    )
    scored_df = docs_df.select(
        "doc_id", is_held_out.alias("held_out"), model.score("text").alias("score")
    )
    return scored_df.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash (3-word shingles) and near-duplicate group (Hamming distance up to 3)."""
    groups_df = simhash.group_near_duplicates(
        read(spark, data_dir, "documents"), shingle_words=3, max_distance=3
    )
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and flag low-similarity predictions. A quarter is held out of training."""
    docs_df = read(spark, data_dir, "documents")
    is_held_out = _assign_fold(4) == 2
    model = language.fit_language_model(docs_df.filter(~is_held_out), defer_floors=True)
    predictions_df = docs_df.select(
        "doc_id",
        is_held_out.alias("held_out"),
        when(~is_held_out & language.is_labelled(), col("lang")).alias("label"),
        model.identify("text").alias("verdict"),
    )
    return language.apply_similarity_floors(predictions_df, model).select(
        "doc_id",
        "held_out",
        col("verdict.lang").alias("lang_pred"),
        col("verdict.similarity").alias("score"),
        "verdict.rejected",
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours by quantised inner product for each embedding whose id is a multiple of 50."""
    vectors_df = read(spark, data_dir, "embeddings").select(
        "vec_id", top_k.quantise_vector("embedding", 256).alias("vector")
    )
    return top_k.top_k(vectors_df.filter(col("vec_id") % 50 == 0), vectors_df, k=5)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives and list the records. A revisit reports the size of its original response."""
    archive_dir = scratch_path(spark, "archives")
    warc.write_archives(
        read(spark, data_dir, "pages"), archive_dir, _CAPTURED_AT, min_revisit_bytes=0
    )
    records_df = materialize(
        warc.read_archives(spark, archive_dir).select(
            warc.extract_page_id("record_id").alias("page_id"),
            length("payload").cast("bigint").alias("size"),
            "payload_digest",
            coalesce("record_type", raise_error(col("error"))).alias("record_type"),
            warc.extract_page_id("refers_to").alias("refers_to"),
            coalesce("refers_to", "record_id").alias("response"),
        )
    )
    with_sizes_df = join_aggregate(
        records_df,
        records_df.groupBy("response").agg(F.max("size").alias("payload_bytes")),
        ["response"],
    )
    return with_sizes_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the standard mix samples from each document."""
    allocations_df = build_standard_mix(read(spark, data_dir, "documents")).documents
    return allocations_df.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and filter result. Documents labelled `quality` = 1 are trusted."""
    docs_df = read(spark, data_dir, "documents").select("doc_id", "text")
    trusted_ids_df = (
        read(spark, data_dir, "labels")
        .filter(col("quality") == 1)
        .select("doc_id")
        .distinct()
    )
    labelled_df = sparse_left_join(
        docs_df, trusted_ids_df.withColumn("trusted", lit(True)), "doc_id"
    )
    return quality.score_quality(docs_df, quality.fit_log_ratios(labelled_df))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's licence families and the paragraphs that declare them."""
    docs_df = read(spark, data_dir, "documents")
    return licenses.scan_licenses(docs_df, licenses.fit_license_model(docs_df))


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the SHA-256 of its token ids (little-endian uint32) and decoded text."""
    codec = load_standard_codec(spark, tokenizer_dir)

    def compute_digests(token_ids: pa.Array) -> pa.Array:
        token_counts = pc.list_value_length(token_ids).cast(pa.int64())
        flat_ids = token_ids.flatten().to_numpy().astype("<u4")
        id_buffers = (
            flat_ids[start:end]
            for start, end in pairwise(np.r_[0, np.cumsum(token_counts)])
        )
        text_buffers = (text.as_buffer() for text in codec.decode(token_ids))
        hashes = [
            pa.array([hashlib.sha256(x).hexdigest() for x in buffers], pa.string())
            for buffers in (id_buffers, text_buffers)
        ]
        return pa.StructArray.from_arrays(
            [token_counts, *hashes], ["n_tokens", "ids_sha256", "decoded_sha256"]
        )

    digests = arrow_udf(
        compute_digests, "n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    )("ids").alias("digests")
    encoded_df = bpe.encode_documents(read(spark, data_dir, "documents"), codec)
    return encoded_df.select("doc_id", digests, "shared_chunks").select(
        "doc_id", "digests.*", "shared_chunks"
    )


def _assign_fold(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds


NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS v
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id,
           coalesce(list_sum([pair[1] * pair[2] FOR pair IN list_zip(q.v, c.v)]), 0)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores
QUALIFY rank <= 5
"""

# Reference SQL for the `quality_verdicts` columns that do not depend on the model.
QUALITY_MEASURES_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS text, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(coalesce(text, ''), chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')]
               AS lines
    FROM documents
), repeated AS (
    SELECT doc_id, unnest(range(start, start + 8)) AS position
    FROM (
        SELECT doc_id, start
        FROM (
            SELECT doc_id, start, string_agg(word, ' ') OVER eight AS passage
            FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS start FROM texts)
            WINDOW eight AS (PARTITION BY doc_id ORDER BY start ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)
            QUALIFY count(*) OVER eight = 8
        )
        QUALIFY count(*) OVER (PARTITION BY doc_id, passage) > 1
    )
)
SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(covered, 0) AS n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM texts LEFT JOIN (SELECT doc_id, count(DISTINCT position) AS covered FROM repeated GROUP BY ALL) USING (doc_id)
"""
