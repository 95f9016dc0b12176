"""Byte-pair encoding with chunk-level deduplication: a passage shared by several documents is encoded only once.

Texts are split by content-defined chunking with a rolling hash, so a shared passage gets the same chunk boundaries in
every document (Muthitacharoen, Chen and Mazières, 2001). Each shared chunk is encoded from one source document and
reused by the others. A boundary may split a word or a special token, so the text around it is re-encoded over an
expanding window until it matches the tokens on both sides. The ids are identical to those from tokenizing the whole text.
"""

import os
import re
from array import array
from collections.abc import Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    struct,
    xxhash64,
)
from tokenizers import Tokenizer

from fleetpulse.llm.batches import limit_arrow_batch_size, per_text
from fleetpulse.llm.subsets import KeyBloomFilter
from fleetpulse.llm.text import empty_if_null
from fleetpulse.plans.joins import join_aggregate
from fleetpulse.session import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

_SPLICE_WINDOW = 16
_WORD_CACHE_SIZE = 2**18
# A word and its leading Unicode whitespace. Python's `\s` also matches four separators that are not Unicode whitespace.
_WORD_PATTERN = re.compile(r"[^\S\x1c-\x1f]*+[\S\x1c-\x1f]+|\s+")
_NEXT_WORD_END_PATTERN = regex.compile(r"\P{White_Space}(?=\p{White_Space})")
_LAST_WORD_END_PATTERN = regex.compile(_NEXT_WORD_END_PATTERN.pattern, regex.REVERSE)


class TokenizerCodec:
    """A tokenizer loaded once from a `tokenizers` JSON file and broadcast to the workers.

    Special tokens are not added, and truncation and padding are disabled. Token ids are packed into bytes using the
    narrowest integer type that fits the vocabulary.
    """

    def __init__(self, spark: SparkSession, tokenizer_file: str):
        tokenizer = Tokenizer.from_file(str(tokenizer_file))
        tokenizer.no_truncation()
        tokenizer.no_padding()
        vocab_size = max(tokenizer.get_vocab().values()) + 1
        tokens = pa.array(map(tokenizer.id_to_token, range(vocab_size)), pa.string())
        self.id_type = np.dtype("H" if vocab_size <= 2**16 else "I")
        self._by_words = _splits_on_whitespace(tokenizer)
        # Workers reuse broadcast values across tasks, so the word cache persists between tasks too.
        self._shared = spark.sparkContext.broadcast((tokenizer, tokens, {}))

    def encode(self, text: str) -> bytes:
        """Encode a text as packed token ids."""
        if not self._by_words:
            return self._tokenize([text])[0]
        words = _WORD_PATTERN.findall(text)
        cache = self._shared.value[2]
        if len(cache) > _WORD_CACHE_SIZE:
            cache.clear()
        uncached_words = list(set(words).difference(cache))
        cache.update(zip(uncached_words, self._tokenize(uncached_words)))
        ids = b"".join(map(cache.__getitem__, words))
        for word in uncached_words:
            if len(word) > 32:
                del cache[word]
        return ids

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of ids, keeping special tokens. Null lists, null ids and unknown ids produce no text."""
        tokenizer, tokens, _ = self._shared.value
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        in_vocab = (flat_ids >= 0) & (flat_ids < len(tokens))
        raw_offsets = np.r_[
            0, np.cumsum(pc.list_value_length(ids).fill_null(0).to_numpy())
        ]
        offsets, flat_ids = (
            raw_offsets - np.searchsorted(np.flatnonzero(~in_vocab), raw_offsets),
            flat_ids[in_vocab],
        )
        if tokenizer.decoder is None and not tokens.null_count:
            # Without a decoder, `tokenizers` joins tokens with spaces, which Arrow can do in one vectorized call.
            return pc.binary_join(
                pa.ListArray.from_arrays(offsets, tokens.take(flat_ids)), " "
            )
        id_lists = (flat_ids[start:end].tolist() for start, end in pairwise(offsets))
        return pa.array(
            [
                tokenizer.decode(row_ids, skip_special_tokens=False)
                for row_ids in id_lists
            ],
            pa.string(),
        )

    def _tokenize(self, texts: list[str]) -> list[bytes]:
        # Disable tokenizer parallelism because Spark allocates one core to this task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encodings = self._shared.value[0].encode_batch_fast(
            texts, add_special_tokens=False
        )
        return [
            array(self.id_type.char, encoding.ids).tobytes() for encoding in encodings
        ]


def encode_documents(
    docs: DataFrame, codec: TokenizerCodec, chunk_chars: int = 512
) -> DataFrame:
    """Tokenize each row of `docs`, returning `doc_id`, the token `ids` and the number of reused `shared_chunks`.

    Chunks are about `chunk_chars` characters long. Only chunk digests are shuffled for every document; a text is
    shuffled only if it shares a chunk. A null text is treated as empty and has no ids. Duplicate rows and null or
    duplicate document ids are encoded normally, because chunks are identified by their 128-bit content digest. Other
    columns are not read, and empty input produces no rows.
    """
    limit_arrow_batch_size(docs.sparkSession)
    docs = docs.select(
        "doc_id",
        empty_if_null("text").alias("text"),
        xxhash64("doc_id", "text").alias("key"),
    )

    def compute_digests(texts: list[str]) -> pa.Array:
        return pa.array(
            [
                list({d for d, _, _ in split_into_chunks(text, chunk_chars)})
                for text in texts
            ],
            pa.list_(pa.binary()),
        )

    def encode_shared_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunk_texts = {}
            for text, assigned_digests in zip(
                batch["text"].to_pylist(), map(set, batch["wanted"].to_pylist())
            ):
                chunk_texts |= {
                    digest: text[start:end]
                    for digest, start, end in split_into_chunks(text, chunk_chars)
                    if digest in assigned_digests
                }
            columns = (
                pa.array(values, pa.binary())
                for values in (
                    list(chunk_texts),
                    map(codec.encode, chunk_texts.values()),
                )
            )
            yield pa.record_batch(list(columns), ["digest", "ids"])

    def assemble_token_ids(texts: pa.Array, chunk_lists: pa.Array) -> pa.Array:
        packed_ids = [
            splice_chunk_ids(
                codec,
                text,
                {chunk["digest"]: chunk["ids"] for chunk in doc_chunks or ()},
                chunk_chars,
            )
            for text, doc_chunks in zip(texts.to_pylist(), chunk_lists.to_pylist())
        ]
        offsets = np.cumsum([0, *map(len, packed_ids)]) // codec.id_type.itemsize
        return pa.ListArray.from_arrays(
            offsets, np.frombuffer(b"".join(packed_ids), codec.id_type).astype(np.int32)
        )

    chunk_refs = materialize(
        docs.select(
            "key",
            explode(per_text(compute_digests, "array<binary>", "text")).alias("digest"),
        )
    )
    shared_digests = (
        chunk_refs.groupBy("digest")
        .agg(count("*").alias("users"), F.min("key").alias("donor"))
        .filter("users > 1")
    )
    # Repartitioning on a different key lets Spark split the skewed join partition of a very common chunk.
    chunk_refs = (
        join_aggregate(chunk_refs, shared_digests, ["digest"])
        .select("key", "digest", "donor")
        .repartition("key")
    )
    chunk_refs = materialize(chunk_refs.distinct())
    chunk_assignments = chunk_refs.filter(col("key") == col("donor"))
    encoded_chunks = (
        KeyBloomFilter(chunk_assignments)
        .hits(docs.select("key", "text"), "key")
        .dropDuplicates(["key"])
        .join(
            chunk_assignments.groupBy("key").agg(
                collect_list("digest").alias("wanted")
            ),
            "key",
        )
        .mapInArrow(encode_shared_chunks, "digest binary, ids binary")
    )
    chunks_by_doc = chunk_refs.join(encoded_chunks.hint("merge"), "digest")
    chunks_by_doc = chunks_by_doc.groupBy("key").agg(
        collect_list(struct("digest", "ids")).alias("handed")
    )
    bloom_filter = KeyBloomFilter(chunk_refs)
    docs_with_chunks = bloom_filter.hits(docs, "key").join(
        chunks_by_doc.hint("merge"), "key", "left"
    )
    return (
        bloom_filter.misses(docs, "key")
        .unionByName(docs_with_chunks, allowMissingColumns=True)
        .select(
            "doc_id",
            arrow_udf(assemble_token_ids, "array<int>")("text", "handed").alias("ids"),
            coalesce(array_size("handed"), lit(0)).alias("shared_chunks"),
        )
    )


def with_decoded_text(encoded_docs: DataFrame, codec: TokenizerCodec) -> DataFrame:
    """Add a `decoded` column by applying `TokenizerCodec.decode` to the token `ids`."""

    def decode(ids: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays([ids, codec.decode(ids)], ["ids", "decoded"])

    # Passing the ids through the UDF lets Spark chain it with the encoding UDF in the same Python worker.
    ids_and_text = arrow_udf(decode, "ids array<int>, decoded string")("ids")
    return encoded_docs.withColumn("ids", ids_and_text).withColumns(
        {"ids": col("ids.ids"), "decoded": col("ids.decoded")}
    )


def split_into_chunks(text: str, chunk_chars: int) -> list[tuple[bytes, int, int]]:
    """Split a text into content-defined chunks and return the digest, start and end of each.

    A boundary depends on the characters just before it, not on its offset. Every chunk except the last contains a word
    ending, which limits re-encoding at a boundary to the two adjacent chunks.
    """
    hashes = np.frombuffer(text.encode("utf-32-le"), np.uint32) * np.uint32(0x9E3779B1)
    window_size = 1
    while window_size < _SPLICE_WINDOW:
        # Combine the polynomial hashes of two adjacent windows into the hash of a window twice as long.
        hashes = (
            hashes[:-window_size] * np.uint32(pow(0x01000193, window_size, 2**32))
            + hashes[window_size:]
        )
        window_size = 2 * window_size
    boundaries, search_start = [0], 0
    for boundary in (
        np.flatnonzero(hashes >= 2**32 - 2**32 // chunk_chars) + _SPLICE_WINDOW
    ).tolist():
        if boundary < len(text) and _NEXT_WORD_END_PATTERN.search(
            text, search_start, boundary
        ):
            boundaries.append(boundary)
        search_start = boundary
    spans = pairwise([*boundaries, len(text)] if text else [])
    return [
        (xxhash.xxh3_128_digest(text[start:end].encode()), start, end)
        for start, end in spans
    ]


def splice_chunk_ids(
    codec: TokenizerCodec,
    text: str,
    ids_by_digest: dict[bytes, bytes],
    chunk_chars: int,
) -> bytes:
    """Return a text's packed token ids, reusing the pre-encoded chunks in `ids_by_digest`.

    Each run of consecutive chunks that are not pre-encoded is encoded as a single segment.
    """
    if not ids_by_digest:
        return codec.encode(text)
    ids = bytearray()
    for is_encoded, chunks in groupby(
        split_into_chunks(text, chunk_chars), lambda chunk: chunk[0] in ids_by_digest
    ):
        segments = [
            (ids_by_digest.get(digest), start, end) for digest, start, end in chunks
        ]
        if not is_encoded:
            start, end = segments[0][1], segments[-1][2]
            segments = [(codec.encode(text[start:end]), start, end)]
        for segment in segments:
            _append_token_ids(codec, text, ids, *segment)
    return bytes(ids)


def _append_token_ids(
    codec: TokenizerCodec,
    text: str,
    ids: bytearray,
    segment_ids: bytes,
    boundary: int,
    end: int,
) -> None:
    """Extend `ids` in place from `text[:boundary]` to `text[:end]`, given the `segment_ids` of `text[boundary:end]`.

    A window around the boundary is widened until each half encodes to the existing ids on its side, and the whole
    window starts and ends with the same tokens as its halves. The boundary then affects no tokens outside the window.
    """
    radius, id_size = 4, codec.id_type.itemsize
    while True:
        left_match = _LAST_WORD_END_PATTERN.search(text, 0, max(boundary - radius, 0))
        right_match = _NEXT_WORD_END_PATTERN.search(
            text, min(boundary + radius, end), end
        )
        start = left_match.end() if left_match else 0
        stop = right_match.end() if right_match else end
        left_ids, right_ids, window_ids = map(
            codec.encode, (text[start:boundary], text[boundary:stop], text[start:stop])
        )
        is_left_stable = start == 0 or (
            left_ids
            and ids.endswith(left_ids)
            and window_ids.startswith(left_ids[:id_size])
        )
        is_right_stable = stop == end or (
            right_ids
            and segment_ids.startswith(right_ids)
            and window_ids.endswith(right_ids[-id_size:])
        )
        if is_left_stable and is_right_stable:
            ids[len(ids) - len(left_ids) :] = window_ids + segment_ids[len(right_ids) :]
            return
        radius *= 2


def _splits_on_whitespace(tokenizer: Tokenizer) -> bool:
    """Check whether words can be encoded independently: no token spans two words, and ids do not depend on position."""
    probe_text = "It's 12 o'clock,  sharp.\nNext\t\n\n line ! "
    word_encodings = tokenizer.encode_batch_fast(
        _WORD_PATTERN.findall(probe_text), add_special_tokens=False
    )
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.pre_tokenizer is not None
        and len(tokenizer.pre_tokenizer.pre_tokenize_str("two words")) > 1
        and not any(
            token.rstrip or len(token.content.split()) != 1 for token in added_tokens
        )
        and [i for encoding in word_encodings for i in encoding.ids]
        == tokenizer.encode(probe_text, add_special_tokens=False).ids
    )
