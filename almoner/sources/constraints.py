"""Validate the NOT NULL and maximum length constraints that Parquet does not enforce."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    isnull,
    length,
    lit,
    struct,
)

from almoner.operators.stacking import union_by_name
from almoner.sources.readers import Sources
from almoner.sources.schemas import Field, TableSpec

REQUIRED, LENGTH = "required", "length"


class ConstraintError(ValueError):
    """Raised when rows violate their table's constraints. No data is overwritten."""


class Check(NamedTuple):
    """A single column constraint. ``broken`` is true for violating rows, else false or null."""

    column_name: str
    rule: str
    broken: Column


def field_checks(field: Field) -> list[Check]:
    """Build the constraint checks for a typed column. Lengths are in code points."""
    checks = []
    if field.required:
        checks.append(Check(field.name, REQUIRED, isnull(field.name)))
    if field.max_length:
        checks.append(Check(field.name, LENGTH, length(field.name) > field.max_length))
    return checks


def table_checks(spec: TableSpec) -> list[Check]:
    return [check for field in spec.fields for check in field_checks(field)]


def violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Count the rows that violate each declared constraint, in a single scan."""
    count_exprs = [
        struct(
            lit(check.column_name).alias("column_name"),
            lit(check.rule).alias("rule"),
            count_if(check.broken).alias("violations"),
        )
        for check in table_checks(spec)
    ]
    return df.agg(array(*count_exprs).alias("counts")).select(
        lit(spec.name).alias("table_name"), inline("counts")
    )


def validate_constraints(df: DataFrame, spec: TableSpec) -> None:
    """Raise ``ConstraintError`` listing the violated constraints if any row is invalid."""
    failures = violations(df, spec).filter(col("violations") > 0).collect()
    if failures:
        details = ", ".join(
            f"{row.column_name} {row.rule} ({row.violations} rows)" for row in failures
        )
        raise ConstraintError(f"{spec.name} breaks its constraints: {details}")


def require_ids(sources: Sources) -> None:
    """Raise ``ConstraintError`` on null required IDs. Parquet null counts prune most of the scan."""
    null_ids_df = union_by_name(
        df.filter(isnull(field.name)).select(
            lit(f"{spec.name}.{field.name}").alias("id")
        )
        for spec, df in sources.with_specs()
        for field in spec.fields
        if field.required
    )
    columns = sorted(row.id for row in null_ids_df.distinct().collect())
    if columns:
        raise ConstraintError(f"required ids are null in {', '.join(columns)}")
