"""Builders for small synthetic test corpora."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

SYLLABLES = {
    "en": "th er ing st and wh ly ed ou ble".split(),
    "de": "sch ung ein ä keit ver pf ü lich tz".split(),
    "es": "ción ado ñ que rr ez ja mente í os".split(),
    "ru": "при вет ост ний жен ко ва лу щи да".split(),
}

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "key row line lines tokens words word bits leaf shape document drops fingerprint label first score size origin "
    "times rank draw digest ids handed vector verdict order toxic trusted windows paragraph known taken weight"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "one",
    "two words",
    "12 345 ?!",
    "\x00 İ ß 𝒳 é x \x1c",
]


def generate_prose(rng: random.Random, num_words: int, lang: str = "en") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def build_document_table(rows: list) -> pa.Table:
    """Build an Arrow table of documents from dictionaries or plain strings. `doc_id` defaults to the row index."""
    records = (row if isinstance(row, dict) else {"text": row} for row in rows)
    return pa.Table.from_pylist(
        [{"doc_id": index, **row} for index, row in enumerate(records)], DOCUMENT_SCHEMA
    )


def documents(spark: SparkSession, rows: list) -> DataFrame:
    """Build a DataFrame of documents, with extra columns whose names collide with the operators' internal columns."""
    return spark.createDataFrame(build_document_table(rows)).withColumns(
        dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("extra"))
    )
