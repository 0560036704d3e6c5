"""Shared operator helpers for identifying documents and joining results back to them.

Operators compute results on narrow rows, stage them in shared storage, and join them to the texts
as the last step. Extra input columns are passed through or ignored, as each operator documents.
An input column with the same name as a result column is overwritten.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, struct, xxhash64

from almoner.session import materialize_as_table

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_or_empty(column: str = "text") -> Column:
    return coalesce(F.col(column), lit(""))


def text_hash() -> Column:
    return xxhash64(text_or_empty()).alias("text_hash")


def document_key() -> Column:
    """Build a (doc_id, text_hash) key. The hash distinguishes rows with duplicate or null ids.

    Rows matching on both fields are the same document. Struct equality is null-safe for fields.
    """
    return struct("doc_id", text_hash())


def staged(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared storage and read it back, cleaning up its upstream shuffle files.

    Retries no longer need those files, and removing them limits an operator's disk usage to that
    of its largest step rather than the sum of all steps.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_SETTING)
    conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        return materialize_as_table(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def rename_conflicting_columns(
    df: DataFrame, names: Collection[str]
) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """Temporarily rename columns of ``df`` that collide with the column ``names`` an operator adds.

    Also returns a function that drops the added columns and restores the original names.
    """
    renames = {
        col: unique_column_name(df, col.lower())
        for col in df.columns
        if col.lower() in names
    }
    inverse = {temp_col: col for col, temp_col in renames.items()}
    return df.withColumnsRenamed(renames), lambda result: result.drop(
        *names
    ).withColumnsRenamed(inverse)


def join_document_results(
    docs: DataFrame,
    results: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]],
    key: Column | None = None,
) -> DataFrame:
    """Left join ``results`` and add columns via ``build_columns``, whose input is null if unmatched.

    ``results`` is a staged table with a unique key and one value column. Both sides of the join
    are then plain scans, so adaptive query execution can split heavily skewed keys.
    """
    left_key, right_key, result_col = (
        unique_column_name(docs, name) for name in ("key", "found_for", "finding")
    )
    # Project the join key so the text is hashed once and shuffled only if it is needed downstream.
    keyed_df = docs.withColumn(left_key, document_key() if key is None else key)
    joined_df = keyed_df.join(
        results.toDF(right_key, result_col), F.col(left_key) == F.col(right_key), "left"
    )
    return joined_df.withColumns(dict(build_columns(F.col(result_col)))).drop(
        left_key, right_key, result_col
    )
