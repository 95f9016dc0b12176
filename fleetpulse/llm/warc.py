"""Read and write Zstandard-compressed web archives (WARC, ISO 28500) using Spark's built-in file sources.

An archive starts with a skippable frame that holds a compression dictionary. Each record follows in its own frame, so
it can be fetched by offset and a corrupt record does not affect the others. The dictionary recovers the compression
ratio that would be lost by compressing small records individually.
"""

import base64
import hashlib
import re
import struct
from collections.abc import Iterator
from datetime import datetime
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    regexp_extract,
    sha2,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from fleetpulse.functions.clock import to_utc
from fleetpulse.llm.batches import limit_arrow_batch_size
from fleetpulse.llm.subsets import sparse_left_join
from fleetpulse.llm.text import empty_if_null
from fleetpulse.session import (
    NO_SUCCESS_MARKER_OPTIONS,
    materialize,
    register_pickle_by_value,
)
from fleetpulse.sources.shared_folder import SharedFolder, escape_glob

register_pickle_by_value(__name__)

ARCHIVE_SUFFIX = ".warc.zst"

# Zstandard magic numbers: a regular frame, the first of sixteen skippable frame types, and the dictionary frame.
_FRAME = b"\x28\xb5\x2f\xfd"
_SKIPPABLE = 0x184D2A50
_DICTIONARY = 0x184D2A5D
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_MANDATORY_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_TYPES_REQUIRING_TARGET_URI = (
    "response",
    "resource",
    "request",
    "revisit",
    "conversion",
    "continuation",
)
_DATE_PATTERN = re.compile(r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d{1,9})?)?Z)?)?)?")
_BLANK_LINE = b"\r\n\r\n"
_BATCH_BYTES = 4 * 2**20
_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "date": pa.string(),
        "target_uri": pa.string(),
        "refers_to": pa.string(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)


def read_archives(
    spark: SparkSession, path: str, max_record_bytes: int = 2**28
) -> DataFrame:
    """Read the `*.warc.zst` files at or below `path`, one row per record. A task holds one compressed archive at a time.

    `archive`, `offset` and `length` locate the record's frame. `payload` is the record block without HTTP headers, and
    `payload_digest` is its base32 SHA-1. A revisit record has a null payload and the digest of the record it refers to.

    Corrupt data is never dropped silently. A frame that cannot be decoded or exceeds `max_record_bytes`, or a record
    with an invalid header, length or digest, produces a row with only its location and an `error`. Reading resumes at
    the next frame. An empty file or folder produces no rows.
    """

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for batch in batches:
            for archive_path, content in zip(
                batch["path"].to_pylist(), batch["content"]
            ):
                for row in parse_archive(content.as_py(), max_record_bytes):
                    rows.append({"archive": archive_path, **row})
                    buffered_bytes += len(row.get("payload") or b"") + 512
                    if buffered_bytes > _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)

    limit_arrow_batch_size(spark)
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter=f"*{ARCHIVE_SUFFIX}", recursiveFileLookup=True
    )
    return (
        reader.load(escape_glob(path))
        .select("path", "content")
        .mapInArrow(parse_batches, from_arrow_schema(_RECORD_SCHEMA))
    )


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    archive_bytes: int = 32 * 2**20,
    max_dictionary_pages: int = 1000,
) -> None:
    """Write one record per (`page_id`, `url`, `html`) row to archives of about `archive_bytes` in a new folder.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the smallest id is written as a
    response record and the others as revisit records. A null `html` becomes an empty payload and a null `url` becomes
    `about:blank`. Duplicate rows produce duplicate records, and a page with a null id is always a response.

    The dictionary is trained on up to `max_dictionary_pages` pages. Spark commits the files, so task retries leave no
    duplicate output. Pages are never truncated, other columns are not read, and an empty input produces a folder with
    no archives.
    """
    limit_arrow_batch_size(pages.sparkSession)
    pages = pages.select(
        "page_id", "url", empty_if_null("html").cast("binary").alias("payload")
    )
    dictionary = _train_dictionary(pages, max_dictionary_pages)
    date = f"{to_utc(captured_at):%Y-%m-%dT%H:%M:%SZ}"
    dictionary_frame = struct.pack("<II", _DICTIONARY, len(dictionary)) + dictionary

    def compress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor(
            dict_data=zstandard.ZstdCompressionDict(dictionary), write_checksum=True
        )
        volume, offset = 0, 0
        for batch in batches:
            rows = []
            for page in batch.to_pylist():
                for frame in [dictionary_frame] * (offset == 0) + [
                    compressor.compress(_record(date, **page))
                ]:
                    rows.append({"volume": volume, "offset": offset, "frame": frame})
                    offset += len(frame)
                if offset >= archive_bytes:
                    volume, offset = volume + 1, 0
            yield pa.RecordBatch.from_pylist(rows)

    # The text writer outputs bytes unchanged. It requires a line separator, so use an empty skippable frame.
    (
        _with_original_ids(pages, min_revisit_bytes)
        .mapInArrow(compress_batches, "volume bigint, offset bigint, frame binary")
        .sortWithinPartitions("volume", "offset")
        .select("volume", col("frame").cast("string"))
        .write.partitionBy("volume")
        .options(maxRecordsPerFile=0, **NO_SUCCESS_MARKER_OPTIONS)
        .text(
            folder,
            compression="none",
            lineSep=struct.pack("<II", _SKIPPABLE, 0).decode(),
        )
    )
    SharedFolder(pages.sparkSession, folder).change_suffixes(
        "volume=*/part-*", ".txt", ARCHIVE_SUFFIX
    )


def extract_page_id(record_id: Column | str) -> Column:
    """Extract the page id from a record id generated by `write_archives`, or return null if there is none."""
    return regexp_extract(record_id, r"^<urn:fleetpulse:.*:(-?\d+)>$", 1).try_cast(
        "bigint"
    )


def parse_archive(data: bytes, max_record_bytes: int) -> Iterator[dict]:
    """Yield the offset and length of each record in an archive, with either its parsed fields or an `error`."""
    decompressor = zstandard.ZstdDecompressor()
    start = 0
    while start < len(data):
        try:
            end, record = _find_frame_end(data, start), None
            if data.startswith(_FRAME, start):
                record = _decompress_frame(
                    decompressor, data[start:end], max_record_bytes
                )
            elif struct.unpack_from("<I", data, start)[0] == _DICTIONARY:
                decompressor = _build_dictionary_decompressor(
                    data[start + 8 : end], max_record_bytes
                )
        except (ValueError, struct.error, zstandard.ZstdError) as exc:
            end = (
                next_start
                if (next_start := data.find(_FRAME, start + 1)) > 0
                else len(data)
            )
            yield {"offset": start, "length": end - start, "error": f"bad frame: {exc}"}
        else:
            if record is not None:
                yield {"offset": start, "length": end - start, **_parse_record(record)}
        start = end


def _find_frame_end(data: bytes, start: int) -> int:
    """Return a frame's end offset, computed from its block headers or, for a skippable frame, its length field."""
    if data.startswith(_FRAME, start):
        end = start + zstandard.frame_header_size(data[start : start + 18])
        is_last = False
        while not is_last and end <= len(data):
            block_header = int.from_bytes(data[end : end + 3], "little")
            is_last = block_header & 1
            is_rle = block_header >> 1 & 3 == 1
            end += 3 + (1 if is_rle else block_header >> 3)
        end += 4 * zstandard.get_frame_parameters(data[start : start + 18]).has_checksum
    else:
        magic, length = struct.unpack_from("<II", data, start)
        if not _SKIPPABLE <= magic < _SKIPPABLE + 16:
            raise ValueError("unknown magic number")
        end = start + 8 + length
    if end > len(data):
        raise ValueError("cut off")
    return end


def _decompress_frame(
    decompressor: zstandard.ZstdDecompressor, frame: bytes, max_bytes: int
) -> bytes:
    if zstandard.frame_content_size(frame) > max_bytes:
        raise ValueError(f"larger than {max_bytes} bytes")
    return decompressor.decompress(frame, max_output_size=max_bytes)


def _build_dictionary_decompressor(
    data: bytes, max_bytes: int
) -> zstandard.ZstdDecompressor:
    """Build a decompressor from a stored dictionary, which the format allows to be either raw or compressed."""
    dictionary = (
        _decompress_frame(zstandard.ZstdDecompressor(), data, max_bytes)
        if data.startswith(_FRAME)
        else data
    )
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))


def _parse_record(record: bytes) -> dict:
    """Parse a record into column values, or return its first validation failure as `error`."""
    raw_header, _, body = record.partition(_BLANK_LINE)
    version, *lines = re.sub(
        r"\r\n[ \t]+", " ", raw_header.decode(errors="replace")
    ).split("\r\n")
    header = {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }
    record_type = header.get("warc-type")
    block = body.removesuffix(_BLANK_LINE)
    required = [
        *_MANDATORY_FIELDS,
        *["warc-target-uri"] * (record_type in _TYPES_REQUIRING_TARGET_URI),
    ]
    missing = [
        name
        for name in required + ["warc-profile"] * (record_type == "revisit")
        if not header.get(name)
    ]
    if version not in ("WARC/1.0", "WARC/1.1"):
        return {"error": "unknown version"}
    if missing or not all(":" in line for line in lines):
        return {
            "error": f"missing {missing[0]}" if missing else "malformed header line"
        }
    if not _DATE_PATTERN.fullmatch(header["warc-date"]):
        return {"error": "malformed date"}
    if len(block) == len(body) or header["content-length"].lstrip("0") != str(
        len(block) or ""
    ):
        return {"error": "wrong content length"}
    is_http = header.get("content-type", "").startswith("application/http")
    payload = block.partition(_BLANK_LINE)[2] if is_http else block
    declared_digest = header.get("warc-payload-digest", "")
    if not _digest_matches(header.get("warc-block-digest", ""), block):
        return {"error": "wrong block digest"}
    if record_type != "revisit" and not _digest_matches(declared_digest, payload):
        return {"error": "wrong payload digest"}
    return {
        "record_type": record_type,
        "record_id": header["warc-record-id"],
        "date": header["warc-date"],
        "target_uri": header.get("warc-target-uri"),
        "refers_to": header.get("warc-refers-to"),
        "payload_digest": (
            (declared_digest.removeprefix("sha1:") or None)
            if record_type == "revisit"
            else _compute_digest(payload)
        ),
        "payload": None if record_type == "revisit" else payload,
    }


def _compute_digest(content: bytes) -> str:
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def _digest_matches(labelled_digest: str, content: bytes) -> bool:
    """Check a base32 or hex digest like `sha1:...` against the content. A missing or unknown algorithm passes."""
    algorithm, _, value = labelled_digest.lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return True
    digest = hashlib.new(algorithm, content).digest()
    return value.rstrip("=") in (
        digest.hex(),
        base64.b32encode(digest).decode().lower().rstrip("="),
    )


def _record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original: int | None,
) -> bytes:
    def format_record_id(id_: int | None) -> str:
        return f"<urn:fleetpulse:{date}:{'x' + _compute_digest(payload + str(url).encode()) if id_ is None else id_}>"

    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}"
    block = http_header.encode() + _BLANK_LINE + (payload if original is None else b"")
    header = {
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": format_record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe="!#$%&'()*+,/:;=?@[]"),
        **(
            {}
            if original is None
            else {
                "WARC-Profile": _REVISIT_PROFILE,
                "WARC-Refers-To": format_record_id(original),
            }
        ),
        "WARC-Payload-Digest": f"sha1:{_compute_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header_text = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in header.items())]
    )
    return header_text.encode() + _BLANK_LINE + block + _BLANK_LINE


def _with_original_ids(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Add `original`, the id of the page that each page duplicates, or null. Only candidate duplicates are joined."""
    pages = pages.withColumn("digest", unhex(sha2("payload", 256)))
    duplicate_digests = materialize(
        pages.where(F.length("payload") >= min_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first"), F.max("page_id").alias("last"))
        .where(col("first") < col("last"))
    )
    original_id = when(col("first") < col("page_id"), col("first")).alias("original")
    return sparse_left_join(pages, duplicate_digests, "digest").select(
        "page_id", "url", "payload", original_id
    )


def _train_dictionary(pages: DataFrame, max_pages: int) -> bytes:
    """Train a compression dictionary on the full records of pages up to 32 KiB, since small pages benefit from it.

    Some empty records are always included, because the trainer needs a few samples even when there are no pages.
    """
    sampled_ids = pages.select("page_id").orderBy(xxhash64("page_id")).limit(max_pages)
    small_pages = pages.join(broadcast(sampled_ids), "page_id", "left_semi").where(
        F.length("payload") <= 2**15
    )
    sampled_rows = small_pages.orderBy("page_id").limit(max_pages).collect()
    rows = [*sampled_rows, *((i, None, b"") for i in range(32))]
    samples = [
        _record("2000-01-01T00:00:00Z", page_id, url, bytes(payload), None)
        for page_id, url, payload in rows
    ]
    return zstandard.train_dictionary(2**16, samples, k=1024, d=8).as_bytes()
