"""Pipeline that filters, deduplicates, mixes and encodes raw documents into training tokens.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` is the input table directory. All stages
except the last preserve the columns of ``docs``. See each operator's docstring for how it handles
null, empty and duplicate rows. Empty input produces empty output.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size

from almoner.llm import line_dedup, mixing, queries, simhash
from almoner.llm.documents import rename_conflicting_columns, staged, text_or_empty
from almoner.session import apply_checkpointed_steps


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that score below the toxicity threshold."""
    model = queries.fit_default_toxicity_model(
        docs, queries.read_table(spark, sf_dir, "labels")
    )
    return docs.filter(model.score("text") < queries.TOXICITY_THRESHOLD)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeated lines, drop documents that lose every line, and update n_chars if present."""
    renamed_df, restore_columns = rename_conflicting_columns(
        docs, line_dedup.COUNT_COLUMNS
    )
    has_lines_left = (col("n_removed") == 0) | (col("n_removed") < col("n_lines"))
    deduped_df = restore_columns(
        line_dedup.remove_repeated_lines(renamed_df).filter(has_lines_left)
    )
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn("n_chars", length(text_or_empty()).cast("long"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document from each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents according to the source mix, which may repeat or drop a document."""
    renamed_df, restore_columns = rename_conflicting_columns(docs, mixing.PLAN_COLUMNS)
    return restore_columns(
        mixing.resample_by_plan(queries.plan_default_mix(renamed_df))
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as token IDs and flag whether they decode to the original text."""
    codec = queries.load_default_codec(spark)
    encoded_df = docs.select(
        "doc_id", "source", "text", codec.encode("text").alias("ids")
    )
    return encoded_df.select(
        "doc_id",
        "source",
        size("ids").cast("long").alias("n_tokens"),
        "ids",
        (codec.decode("ids") == text_or_empty()).alias("decodes_to_text"),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents, writing intermediate results to the checkpoint directory."""
    *upstream_stages, final_stage = (
        partial(stage, spark, sf_dir=sf_dir) for _, stage in STAGES
    )
    return final_stage(
        apply_checkpointed_steps(
            queries.read_table(spark, sf_dir, "documents"), upstream_stages, staged
        )
    )
