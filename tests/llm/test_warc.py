"""Tests for WARC reading and writing, using synthetic pages and hand-built archives, some deliberately corrupted."""

import base64
import hashlib
import random
import struct

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import zstandard

from fleetpulse.llm import queries
from fleetpulse.llm.warc import (
    extract_page_id,
    parse_archive,
    read_archives,
    write_archives,
)
from tests.builders import at
from tests.comparison import assert_same_rows, collect_records, rows
from tests.llm.corpus import generate_prose

PAGE_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "html": pa.string(),
        "digest": pa.string(),
    }
)
DICTIONARY = b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:uuid:" * 4


def pages(*page_rows):
    return pa.Table.from_pylist(
        [dict(zip(PAGE_SCHEMA.names, page)) for page in page_rows], PAGE_SCHEMA
    )


def record(block=b"hello", version="1.0", end=b"\r\n\r\n", **changes):
    header = {
        "WARC-Type": "resource",
        "warc-record-id": "<urn:uuid:1>",
        "WARC-Date": "2024-01-31T00:00:00Z",
    }
    header |= {
        "WARC-Target-URI": "http://example.com/\r\n folded",
        "Content-Length": len(block),
    }
    header |= {name.replace("_", "-"): value for name, value in changes.items()}
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in header.items() if value is not None
    )
    return f"WARC/{version}\r\n{lines}\r\n".encode() + block + end


def frames(*contents, **options):
    dictionary = zstandard.ZstdCompressionDict(DICTIONARY)
    return list(
        map(
            zstandard.ZstdCompressor(
                dict_data=dictionary, write_checksum=True, **options
            ).compress,
            contents,
        )
    )


def parse_archive_parts(*parts, dictionary=DICTIONARY, limit=2**20):
    return list(
        parse_archive(
            struct.pack("<II", 0x184D2A5D, len(dictionary))
            + dictionary
            + b"".join(parts),
            limit,
        )
    )


def expected_listing(table):
    payloads = [
        (row["page_id"], (row["html"] or "").encode()) for row in table.to_pylist()
    ]
    min_ids = {
        payload: page_id
        for page_id, payload in sorted(
            (page for page in payloads if page[0] is not None), reverse=True
        )
    }
    return [
        (
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        )
        + (
            ("response", None)
            if page_id is None or min_ids[payload] == page_id
            else ("revisit", min_ids[payload])
        )
        for page_id, payload in payloads
    ]


def test_typical_pages_round_trip(spark, typical):
    expected = expected_listing(pq.read_table(f"{typical}/pages.parquet"))
    assert_same_rows(rows(queries.archived_pages(spark, typical)), expected)


EDGE_CASE_PAGES = [
    *[(-1, "a b\r\nWARC-Type: revisit", "é𝒳\r\n\r\nWARC/1.1\r\n\r\n")] * 2,
    (2, None, None),
    (3, "", ""),
    (None, "u", ""),
    (4, "u", "long " * 2_000_000),
    *((page_id, "u", "copy") for page_id in range(900, 4, -1)),
]


@pytest.mark.parametrize("given", [EDGE_CASE_PAGES, []], ids=["odd", "empty"])
def test_edge_case_pages_round_trip(spark, tmp_path, given):
    pq.write_table(pages(*given), tmp_path / "pages.parquet")
    assert_same_rows(
        rows(queries.archived_pages(spark, str(tmp_path))),
        expected_listing(pages(*given)),
    )


def test_archives_start_with_dictionary_and_support_random_access(spark, tmp_path):
    rng = random.Random(1)
    output_dir = str(tmp_path / "crawl [1]")
    htmls = ["tiny", "tiny", *(generate_prose(rng, 300) for _ in range(60))]
    pages_df = spark.createDataFrame(
        pages(
            *(
                (page_id, "http://example.com/é", html)
                for page_id, html in enumerate(htmls)
            )
        )
    )
    write_archives(pages_df, output_dir, at(), min_revisit_bytes=5, archive_bytes=1)
    records = collect_records(
        read_archives(spark, output_dir)
        .withColumn("page_id", extract_page_id("record_id"))
        .orderBy("page_id")
    )
    assert [row["payload"].decode() for row in records] == htmls
    assert {row["target_uri"] for row in records} == {"http://example.com/%C3%A9"}
    for row in records:
        data = (
            (tmp_path / "crawl [1]")
            .joinpath(*row["archive"].split("/")[-2:])
            .read_bytes()
        )
        magic, dict_size = struct.unpack_from("<II", data)
        decompressor = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(data[8 : 8 + dict_size])
        )
        record_bytes = decompressor.decompress(
            data[row["offset"] :][: row["length"]], allow_extra_data=False
        )
        assert magic == 0x184D2A5D and record_bytes.endswith(
            row["payload"] + b"\r\n\r\n"
        )


@pytest.mark.parametrize(
    "dictionary",
    [DICTIONARY, zstandard.compress(DICTIONARY)],
    ids=["plain", "compressed"],
)
def test_parses_third_party_archives(dictionary):
    blocks = [b"", b"x" * 400_000, random.Random(1).randbytes(300_000)]
    extension_frame = struct.pack("<II", 0x184D2A51, 3) + b"abc"
    records = parse_archive_parts(
        extension_frame,
        *frames(*map(record, blocks), write_content_size=False),
        dictionary=dictionary,
    )
    assert [row["payload"] for row in records] == blocks and records[0][
        "target_uri"
    ] == "http://example.com/ folded"
    assert next(parse_archive(zstandard.compress(record()), 999))["payload"] == b"hello"


@pytest.mark.parametrize(
    ("bad", "error"),
    [
        (record(version="9.9"), "unknown version"),
        (record(WARC_Date=None), "missing warc-date"),
        (record(WARC_Type="revisit"), "missing warc-profile"),
        (record(WARC_Date="yesterday"), "malformed date"),
        (record(Note="a\r\nno colon"), "malformed header line"),
        (record(Content_Length=4), "wrong content length"),
        (record(end=b""), "wrong content length"),
        (record() * 2, "wrong content length"),
        (record(WARC_Block_Digest="sha256:00"), "wrong block digest"),
        (record(WARC_Payload_Digest="sha1:AAAA"), "wrong payload digest"),
        (record(b"x" * 2000), "bad frame: larger than 1000 bytes"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_reports_invalid_record_and_continues_parsing(bad, error):
    assert [
        row.get("error")
        for row in parse_archive_parts(*frames(bad, record()), limit=1000)
    ] == [error, None]


def test_parsing_resumes_after_corrupt_bytes():
    [valid_frame] = frames(record())
    corrupt_frame = valid_frame[:-1] + bytes([valid_frame[-1] ^ 1])
    records = parse_archive_parts(
        corrupt_frame,
        valid_frame,
        b"noise between frames",
        valid_frame,
        valid_frame[:-9],
    )
    assert ["error" in row for row in records] == [True, False, True, False, True]
