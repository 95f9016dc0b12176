import os
import random
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
from tokenizers import Tokenizer

import corpus_pipeline
from fleetpulse.session import materialize
from tests.comparison import rows
from tests.llm.corpus import build_document_table, documents, generate_prose
from tests.test_recovery import simulate_executor_loss


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    rng = random.Random(1)
    texts = [
        generate_prose(rng, 60, "en" if doc_id % 2 else "de") for doc_id in range(60)
    ] + [generate_prose(rng, 20_000)]
    records = [
        {
            "text": f"{text}\nSeen {doc_id} times",
            "lang": "en" if doc_id % 2 else "de",
            "source": ["a", "b", None][doc_id % 3],
        }
        for doc_id, text in enumerate(texts[:60])
    ]
    records += [
        texts[60],
        f"{texts[60]} again",
        texts[7],
        None,
        "",
        "123",
        generate_prose(rng, 60, "ru"),
    ]
    docs, outputs = documents(spark, [*records, {"doc_id": 60, "text": texts[60]}]), {}
    for name, stage in corpus_pipeline.STAGES:
        input_dtypes, docs = docs.dtypes, materialize(stage(spark, docs, str(tmp_path)))
        simulate_executor_loss(spark)
        outputs[name] = sorted(row[:2] for row in rows(docs))
        assert name == "bpe_encoding" or docs.dtypes == input_dtypes

    texts[0] = records[0]["text"]
    assert [doc_id for doc_id, _ in outputs["language_id"]] == [*range(61), 60, 61, 62]
    assert outputs["line_dedup"][:61] == list(enumerate(texts))
    assert outputs["line_dedup"][61:] == [(60, texts[60]), (61, f"{texts[60]} again")]
    assert outputs["near_dedup"] == list(enumerate(texts))
    assert (
        set(outputs["source_mix"]) <= set(outputs["near_dedup"])
        and max(Counter(outputs["source_mix"]).values()) == 2
    )
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    )
    assert outputs["bpe_encoding"] == [
        (doc_id, tokenizer.encode(text).ids) for doc_id, text in outputs["source_mix"]
    ]
    assert all(
        text == tokenizer.decode(token_ids)
        for token_ids, text in rows(docs.select("ids", "decoded"))
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    pq.write_table(build_document_table([]), tmp_path / "documents.parquet")
    assert rows(corpus_pipeline.run(spark, str(tmp_path))) == []
