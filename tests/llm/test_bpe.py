import hashlib
import os
import random
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from fleetpulse.llm import queries
from fleetpulse.llm.bpe import (
    TokenizerCodec,
    split_into_chunks,
    encode_documents,
    splice_chunk_ids,
    with_decoded_text,
)
from tests.comparison import assert_same_rows, column, rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_prose

FRAGMENTS = [
    *"ab \n\t.'1É́  　\x1c\x85Σ𝒳漢",
    "  ",
    "'ll",
    "thing",
    "<|endoftext|>",
    "\r\n",
]


@pytest.fixture(
    scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json", "across words"]
)
def tokenizer_file(request, tmp_path_factory):
    if request.param.endswith(".json"):
        return str(Path(os.environ["TOKENIZER_DIR"], request.param))
    # A synthetic tokenizer whose merges span spaces, so splicing chunks can change tokens far from the boundary.
    merges = [
        ("a", " "),
        ("a ", "a "),
        (" ", "b"),
        ("b", "a a "),
        ("a a ", "a a "),
        (" b", " b"),
        ("a", "b"),
    ]
    vocabulary = {token: id for id, token in enumerate([*"ab ", *map("".join, merges)])}
    path = str(tmp_path_factory.mktemp("tokenizer") / "across.json")
    Tokenizer(models.BPE(vocabulary, merges)).save(path)
    return path


def test_spliced_chunk_ids_match_full_text_encoding(spark, tokenizer_file):
    codec = TokenizerCodec(spark, tokenizer_file)
    tokenizer = Tokenizer.from_file(tokenizer_file)
    fragments = (
        ["a ", "a a a ", "a", "b", " b"] if "across" in tokenizer_file else FRAGMENTS
    )

    @settings(deadline=None, database=None, max_examples=300)
    @given(
        st.lists(st.sampled_from(fragments), min_size=20, max_size=120).map("".join),
        st.randoms(),
    )
    def check(text, rng):
        cached_chunks = {
            digest: codec.encode(text[start:end])
            for digest, start, end in split_into_chunks(text, 6)
            if rng.random() < 0.7
        }
        ids = np.frombuffer(
            splice_chunk_ids(codec, text, cached_chunks, 6), codec.id_type
        )
        assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids

    check()


def test_shared_passage_is_chunked_consistently_at_different_offsets():
    rng = random.Random(1)
    passage = generate_prose(rng, 2000)
    first_chunks, second_chunks = (
        split_into_chunks(f"{generate_prose(rng, count)} {passage}", 256)
        for count in (3, 50)
    )
    shared_digests = {digest for digest, _, _ in first_chunks} & {
        digest for digest, _, _ in second_chunks
    }
    assert sum(
        end - start for digest, start, end in first_chunks if digest in shared_digests
    ) > 0.9 * len(passage)
    assert 25 < len(first_chunks) < 100


def test_encode_and_decode_match_reference_tokenizer_on_edge_cases_and_shared_passages(
    spark, tokenizer_file
):
    codec = TokenizerCodec(spark, tokenizer_file)
    tokenizer = Tokenizer.from_file(tokenizer_file)
    rng = random.Random(2)
    passage = "".join(
        rng.choices(
            ["a ", "a", "b", " b"] if "across" in tokenizer_file else FRAGMENTS, k=2000
        )
    )
    texts = [
        *EDGE_CASE_TEXTS,
        *(f"{'ab' * count}{passage} b" for count in range(30)),
        "ab" * 5000,
        passage * 40,
    ]
    docs = documents(
        spark, [*texts, *({"doc_id": id, "text": passage[9:]} for id in (None, 9, 9))]
    )
    encoded = with_decoded_text(encode_documents(docs, codec, chunk_chars=64), codec)
    assert (
        encoded._jdf.queryExecution()
        .optimizedPlan()
        .toString()
        .count("ArrowEvalPython")
        <= 2
    )
    actual = rows(encoded.select("doc_id", "ids", "decoded", "shared_chunks"))
    expected_ids = [
        (id, tokenizer.encode(text or "", add_special_tokens=False).ids)
        for id, text, *_ in rows(docs)
    ]
    assert_same_rows(
        [row[:3] for row in actual],
        [
            (id, token_ids, tokenizer.decode(token_ids, False))
            for id, token_ids in expected_ids
        ],
    )
    assert sum(row[3] > 10 for row in actual) == 34


def test_empty_input_gives_empty_output_and_decoding_skips_unknown_ids(spark):
    codec = queries.load_standard_codec(spark)
    ids_df = spark.createDataFrame(
        [(None,), ([],), ([None, 320, 10**6, -1, 321],)], "ids array<int>"
    )
    assert column(with_decoded_text(ids_df, codec), "decoded") == [
        "",
        "",
        "a</w> b</w>",
    ]
    assert rows(encode_documents(documents(spark, []), codec)) == []


def test_token_digests_match_reference_tokenizer(spark, typical):
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    )
    expected = []
    for id, text in rows(
        queries.read(spark, typical, "documents").select("doc_id", "text")
    ):
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        payloads = (
            np.array(ids, "<u4").tobytes(),
            tokenizer.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (
                id,
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert sorted(
        row[:4] for row in rows(queries.token_digests(spark, typical))
    ) == sorted(expected)
