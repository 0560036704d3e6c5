"""Tests for helpers and behaviour shared by multiple operators."""

from __future__ import annotations

import subprocess
import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from almoner.llm.batches import iter_chunks
from almoner.llm.bpe import encode_texts
from almoner.llm.curves import HilbertCurves
from almoner.llm.documents import rename_conflicting_columns
from almoner.llm.main_text import main_text, with_main_text
from almoner.llm.queries import load_default_codec
from almoner.llm.simhash import simhash
from almoner.llm.substring_dedup import remove_repeated_passages
from almoner.llm.toxicity.classifier import fit_toxicity
from almoner.llm.toxicity.voters import Voters
from tests.tables import make_df, rows


def test_chunks_cover_every_row_once_and_split_at_size_limit():
    sizes = pa.array([4, 4, None, 4, 30, 1])
    chunks = [chunk.to_pylist() for chunk in iter_chunks(sizes, sizes, limit=10)]
    assert chunks == [[4, 4, None, 4], [30], [1]]


def test_conflicting_columns_are_restored_unchanged(spark):
    renamed_df, restore = rename_conflicting_columns(
        make_df(spark, "Size int, size_ int", [(1, 2)]), ["size"]
    )
    restored_df = restore(renamed_df.withColumn("size", lit(9)))
    assert (restored_df.columns, rows(restored_df)) == (["Size", "size_"], [(1, 2)])


def test_task_code_unpickles_without_importing_package(tmp_path):
    code = "import pickle, sys; pickle.load(sys.stdin.buffer); assert 'almoner' not in sys.modules"
    payload = cloudpickle.dumps([main_text, encode_texts, Voters, HilbertCurves])
    subprocess.run(
        [sys.executable, "-I", "-c", code], input=payload, cwd=tmp_path, check=True
    )


def test_invalid_utf8_does_not_fail_python_tasks(spark):
    # The text is corrupted on purpose.
    docs_df = spark.sql("SELECT 1L AS doc_id, string(X'6120ff62') AS text")
    codec = load_default_codec(spark)
    sanitized_text = "a \N{REPLACEMENT CHARACTER}b"
    model = fit_toxicity(docs_df, make_df(spark, "doc_id long, toxic int", [(1, 0)]))
    assert rows(docs_df.select(codec.decode(codec.encode("text")))) == [
        (sanitized_text,)
    ]
    assert rows(with_main_text(docs_df, html="text"), "text") == [(sanitized_text,)]
    assert rows(
        docs_df.select(model.score("text") < 0.3, simhash(docs_df.text) != 0)
    ) == [(True, True)]
    assert rows(remove_repeated_passages(docs_df).select(F.hex("text"))) == [
        ("6120FF62",)
    ]
