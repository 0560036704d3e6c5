"""Build the data dictionary: a description and an exact value profile for each column."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    inline,
    isnotnull,
    lit,
    struct,
    substring_index,
    when,
)
from pyspark.sql.types import NumericType, StructField

from almoner.operators.stacking import union_by_name
from almoner.quality.descriptions import column_descriptions
from almoner.rules import DEFAULT_RULES, ScoringRules
from almoner.sources.schemas import TIME

_COLUMN_KEY = ["object_name", "column_name"]
_COUNT_COLUMNS = ["row_count", "null_rows", "distinct_values", "top_value_rows"]
_METADATA_SCHEMA = "object_name string, kind string, column_name string, data_type string, description string"


def data_dictionary(
    tables: Mapping[str, DataFrame],
    layers: Mapping[str, DataFrame],
    rules: ScoringRules = DEFAULT_RULES,
) -> DataFrame:
    """Return one row per column of ``tables`` and the ``layers`` built from them with ``rules``."""
    descriptions = column_descriptions(rules)
    objects = {**tables, **layers}
    metadata_rows = [
        (
            name,
            kind,
            field.name,
            field.dataType.simpleString(),
            descriptions[field.name],
        )
        for kind, dfs_by_name in (("table", tables), ("layer", layers))
        for name, df in dfs_by_name.items()
        for field in df.schema
    ]
    profiles = profile_columns(objects)
    metadata = profiles.sparkSession.createDataFrame(metadata_rows, _METADATA_SCHEMA)

    def truncate_to_seconds(name: str) -> Column:
        truncated = substring_index(name, ".", 1)
        return when(col("data_type") == TIME.simpleString(), truncated).otherwise(
            col(name)
        )

    min_max_columns = (
        truncate_to_seconds(name).alias(name) for name in ("min_value", "max_value")
    )
    joined = metadata.join(profiles, _COLUMN_KEY, "left").fillna(0, _COUNT_COLUMNS)
    return joined.select(*metadata.columns, *_COUNT_COLUMNS, *min_max_columns)


def profile_columns(objects: Mapping[str, DataFrame]) -> DataFrame:
    """Compute counts, min and max for every column of each non-empty DataFrame in a single scan.

    Values are partially aggregated before the shuffle, so frequent values are cheap to count.
    """
    unpivoted = union_by_name(
        df.select(
            lit(name).alias("object_name"),
            inline(array(*map(_encode_value, df.schema))),
        )
        for name, df in objects.items()
    )
    row_count = col("count")
    has_value = isnotnull("text")
    sort_key = when(has_value, struct("number", "text"))
    return (
        unpivoted.groupBy(*_COLUMN_KEY, "number", "text")
        .count()
        .groupBy(*_COLUMN_KEY)
        .agg(
            F.sum(row_count).alias("row_count"),
            F.sum(when(~has_value, row_count)).alias("null_rows"),
            count("text").alias("distinct_values"),
            F.max(when(has_value, row_count)).alias("top_value_rows"),
            F.min(sort_key)["text"].alias("min_value"),
            F.max(sort_key)["text"].alias("max_value"),
        )
    )


def _encode_value(field: StructField) -> Column:
    """Encode a value as text, with a decimal sort key for numbers, which do not sort lexically."""
    numeric_expr = (
        f"`{field.name}`" if isinstance(field.dataType, NumericType) else "NULL"
    )
    return expr(
        f"struct('{field.name}' AS column_name, CAST({numeric_expr} AS DECIMAL(38, 6)) AS number,"
        f" string(`{field.name}`) AS text)"
    )
