"""Typed batch and streaming readers for tables stored at ``<data_dir>/<table>.parquet``."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, localtimestamp

from almoner.sources.files import Folder
from almoner.sources.schemas import SOURCE_TABLES, TIME, Field, TableSpec

STREAM_BYTES_PER_BATCH = 64 * 2**30


class SchemaError(ValueError):
    """Raised when an input's columns or types do not match the declared schema."""


class Sources(NamedTuple):
    """The model's five source tables, each conforming to its declared schema."""

    constituent: DataFrame
    gift: DataFrame
    engagement: DataFrame
    external_giving: DataFrame
    prospect_assignment: DataFrame

    @classmethod
    def of(cls, load_table: Callable[[TableSpec], DataFrame]) -> Sources:
        return cls(**{spec.name: load_table(spec) for spec in SOURCE_TABLES})

    def with_specs(self) -> list[tuple[TableSpec, DataFrame]]:
        return [(spec, getattr(self, spec.name)) for spec in SOURCE_TABLES]


def table_path(data_dir: str, spec: TableSpec) -> str:
    return f"{data_dir}/{spec.name}.parquet"


def read_table(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """Read a Parquet file or directory with the table's declared schema."""
    df = spark.read.schema(spec.input_schema).parquet(table_path(data_dir, spec))
    return with_generated_columns(df, spec)


def read_sources(spark: SparkSession, data_dir: str) -> Sources:
    return Sources.of(lambda spec: read_table(spark, data_dir, spec))


def stream_table(
    spark: SparkSession,
    data_dir: str,
    spec: TableSpec,
    bytes_per_batch: int = STREAM_BYTES_PER_BATCH,
) -> DataFrame:
    """Read a table as a file stream, processing any backlog in size-limited micro-batches."""
    # The file stream source rejects a single-file path but accepts a glob that matches it.
    # Directories need a plain path for partition discovery to work.
    name = f"{spec.name}.parquet"
    is_dir = Folder(spark, data_dir).is_folder(name)
    path = table_path(data_dir, spec) if is_dir else f"{data_dir}/{{{name}}}"
    reader = spark.readStream.option("maxBytesPerTrigger", bytes_per_batch)
    stream_df = reader.schema(spec.input_schema).parquet(path)
    return with_generated_columns(stream_df, spec).select(*spec.columns)


def conform(df: DataFrame, spec: TableSpec, now: datetime | None = None) -> DataFrame:
    """Conform a DataFrame from any source (CSV, JDBC, a catalog) to the table's declared schema.

    Column names are matched case-insensitively, values are cast and unknown columns are dropped.
    Missing optional columns are filled by ``with_defaults``.
    """
    input_cols = {name.lower(): name for name in df.columns}
    missing = [
        field.name
        for field in spec.fields
        if field.required and field.name not in input_cols
    ]
    if missing:
        raise SchemaError(f"{spec.name} lacks the required columns {missing}")
    typed_df = df.select(
        *(
            col(input_cols[field.name]).cast(field.type).alias(field.name)
            for field in spec.supplied
            if field.name in input_cols
        )
    )
    return with_generated_columns(with_defaults(typed_df, spec, now), spec).select(
        *spec.columns
    )


def with_defaults(
    df: DataFrame, spec: TableSpec, now: datetime | None = None
) -> DataFrame:
    """Add each missing column using its fallback expression if any, else its default or null.

    Nulls in existing columns are preserved. ``now`` overrides the time used for timestamp defaults.
    """
    load_time = lit(now.isoformat()).cast(TIME) if now else localtimestamp()
    missing_fields = [field for field in spec.supplied if field.name not in df.columns]
    return df.withColumns(
        {
            field.name: (
                field.fallback() if field.fallback else default_value(field, load_time)
            )
            for field in missing_fields
        }
    )


def with_generated_columns(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Add generated columns, such as ``full_name``, in the declared column order."""
    generated_cols = {
        field.name: field.generated() for field in spec.fields if field.generated
    }
    return (
        df.withColumns(generated_cols).select(*spec.columns) if generated_cols else df
    )


def default_value(field: Field, load_time: Column) -> Column:
    """Return the default value expression for an omitted field."""
    return load_time if field.defaults_to_now else lit(field.default).cast(field.type)


def check_stored_schema(spark: SparkSession, data_dir: str, spec: TableSpec) -> None:
    """Raise ``SchemaError`` if the stored files have missing columns or mismatched types.

    Reading with an explicit schema would silently return nulls for a missing column.
    """
    stored_schema = spark.read.parquet(table_path(data_dir, spec)).schema
    dtypes = {
        column.name.lower(): column.dataType.simpleString() for column in stored_schema
    }
    mismatches = [
        f"{field.name} should be {field.type.simpleString()}, is {dtypes.get(field.name, 'absent')}"
        for field in spec.supplied
        if dtypes.get(field.name) != field.type.simpleString()
    ]
    if mismatches:
        raise SchemaError(f"{spec.name}: {'; '.join(mismatches)}")
