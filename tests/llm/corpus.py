"""Small synthetic corpora, including edge cases that every operator must handle."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from almoner.llm.documents import WORD_PATTERN

# Names that the operators use for their intermediate and output columns.
COLLIDING_COLUMN_NAMES = (
    """document finding found_for text_hash key line place number size copies unit
    pool weight starts fingerprint toxic score features part segments vector point n_lines
    a.b""".split()
)


def generate_text(num_words: int, seed: int) -> str:
    """Generate random words. Texts from different seeds share no long word sequence."""
    rng = random.Random(seed)
    syllables = [consonant + vowel for consonant in "bdgklmnprv" for vowel in "aeioué"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(WORD_PATTERN, text or "")


EDGE_CASE_DOCUMENTS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\x0b\x0c\r "),
    (9004, "Ünï\N{NO-BREAK SPACE}code 漢字 😀 \x00"),
    (9005, generate_text(60, 9005)),
    (9005, generate_text(60, 9005)),
    (9005, generate_text(60, 9006)),
    (None, generate_text(50, 9007)),
    (None, None),
    (-1, generate_text(40_000, 9008)),
]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a (doc_id, text) DataFrame with extra columns that collide with operator columns."""
    return with_colliding_columns(
        spark.createDataFrame(list(rows), "doc_id long, text string")
    )


def with_colliding_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in COLLIDING_COLUMN_NAMES})


def query_documents(statement: str, data_dir: Path) -> pa.Table:
    with duckdb.connect() as connection:
        connection.read_parquet(str(data_dir / "documents.parquet")).create_view(
            "documents"
        )
        return connection.sql(statement).to_arrow_table()
