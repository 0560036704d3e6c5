"""Key integrity and value domain audits for the source tables, which enforce neither."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lit,
    map_from_arrays,
    try_element_at,
    when,
    zeroifnull,
)

from almoner.codes import CONSTITUENT_ID
from almoner.functions.text import folded
from almoner.operators.stacking import union_by_name
from almoner.sources.readers import Sources
from almoner.sources.schemas import CONSTITUENT, SOURCE_TABLES, Field, TableSpec

KEY_MEASURES = (
    "row_count",
    "distinct_ids",
    "repeated_ids",
    "conflicting_ids",
    "surplus_copies",
    "orphan_rows",
    "orphan_constituents",
)


def key_integrity_audit(sources: Sources) -> DataFrame:
    """Count duplicate ids, ids with conflicting rows, exact duplicates and orphans per table."""
    known_ids = (
        sources.constituent.select(CONSTITUENT_ID)
        .distinct()
        .withColumn("on_file", lit(True))
    )
    findings = []
    for spec, df in sources.with_specs():
        table_name = lit(spec.name)
        findings.append(_repeats(df, spec).withColumn("table_name", table_name))
        if spec is not CONSTITUENT:
            findings.append(
                _count_orphans(df, known_ids).withColumn("table_name", table_name)
            )
    totals = (zeroifnull(F.sum(measure)).alias(measure) for measure in KEY_MEASURES)
    return union_by_name(findings).groupBy("table_name").agg(*totals)


def value_domain_audit(sources: Sources) -> DataFrame:
    """Return the out-of-domain values in coded columns, with a suggested correction if any."""
    violations = union_by_name(
        _find_out_of_domain_values(df, spec) for spec, df in sources.with_specs()
    )
    coded_fields = [
        field for spec in SOURCE_TABLES for field in spec.fields if field.codes
    ]
    return (
        violations.groupBy("table_name", "column_name", "found_value")
        .agg(
            count("*").alias("row_count"),
            count_distinct(CONSTITUENT_ID).alias("constituents"),
        )
        .withColumn("suggested_value", coalesce(*map(_suggest_value, coded_fields)))
    )


def _repeats(df: DataFrame, spec: TableSpec) -> DataFrame:
    counts_by_id = (
        df.groupBy(*spec.input_schema.names)
        .count()
        .groupBy(spec.id_column)
        .agg(F.sum("count").alias("rows"), count("*").alias("versions"))
    )
    row_count = col("rows")
    version_count = col("versions")
    return counts_by_id.agg(
        F.sum(row_count).alias("row_count"),
        count("*").alias("distinct_ids"),
        count_if(row_count > 1).alias("repeated_ids"),
        count_if(version_count > 1).alias("conflicting_ids"),
        F.sum(row_count - version_count).alias("surplus_copies"),
    )


def _count_orphans(df: DataFrame, known_ids: DataFrame) -> DataFrame:
    # Avoid an anti join: Spark may push it below the count, sending a hot key's rows to one task.
    orphans = (
        df.groupBy(CONSTITUENT_ID)
        .count()
        .join(known_ids, CONSTITUENT_ID, "left")
        .filter(isnull("on_file"))
    )
    return orphans.agg(
        F.sum("count").alias("orphan_rows"), count("*").alias("orphan_constituents")
    )


def _find_out_of_domain_values(df: DataFrame, spec: TableSpec) -> DataFrame:
    invalid_values = {
        field.name: when(~col(field.name).isin(*field.codes), col(field.name))
        for field in spec.fields
        if field.codes
    }
    return (
        df.withColumns({"table_name": lit(spec.name), **invalid_values})
        .unpivot(
            ["table_name", CONSTITUENT_ID],
            list(invalid_values),
            "column_name",
            "found_value",
        )
        .filter(isnotnull("found_value"))
    )


def _suggest_value(field: Field) -> Column:
    """Look up the matching code for this field's rows, ignoring case and surrounding spaces."""
    code_lookup = map_from_arrays(
        lit([code.lower() for code in field.codes]), lit(list(field.codes))
    )
    matched_code = try_element_at(code_lookup, folded("found_value"))
    return when(col("column_name") == field.name, matched_code)
