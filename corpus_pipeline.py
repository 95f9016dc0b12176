"""Training data pipeline: language filtering, boilerplate removal, near-deduplication, source mixing and tokenization.

Each stage consumes the previous stage's output. That output is materialized to shared storage, so losing an executor
recomputes at most one stage. All stages except the last preserve every input column, regardless of its name. Texts
are never truncated, and an empty corpus produces an empty result.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from fleetpulse.llm import bpe, language, line_templates, mixing, simhash
from fleetpulse.llm.queries import read, load_standard_codec, build_standard_mix
from fleetpulse.session import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or do not resemble any language labeled in the corpus.

    Null and empty texts are dropped. Documents with a null `lang` or `doc_id` are classified like any other.
    """
    return language.filter_known_languages(docs, language.fit_language_model(docs))


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate recurring templates and repeated lines, and drop documents left with no content.

    The first occurrence, by smallest `doc_id`, is kept. Null and empty texts are kept, and duplicate rows are treated
    identically.
    """
    return line_templates.remove_boilerplate(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster, and drop exact duplicate rows.

    Null and empty texts form one cluster. A row with a null `doc_id` is kept only if every id in its cluster is null.
    """
    return simhash.remove_near_duplicates(docs, shingle_words=3, max_distance=3)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample whole documents to match the standard mix. Upsampled copies keep their `doc_id`.

    A null source is treated as a separate source. Null and empty texts contribute no words and are dropped.
    """
    return mixing.materialize_mix(docs, build_standard_mix(docs))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `doc_id`, token `ids`, `n_tokens` and `decoded` text for each row. Null text is treated as empty."""
    codec = load_standard_codec(spark)
    encoded_df = bpe.with_decoded_text(bpe.encode_documents(docs, codec), codec)
    return encoded_df.select(
        "doc_id", "ids", size("ids").cast("bigint").alias("n_tokens"), "decoded"
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_boilerplate),
    ("near_dedup", drop_near_duplicates),
    ("source_mix", mix_to_weights),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table of a dataset directory."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
