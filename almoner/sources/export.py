"""Parse the CRM's JSON export into typed records, apply defaults and validate them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    count,
    expr,
    from_json,
    get,
    inline_outer,
    isnotnull,
    isnull,
    left,
    lit,
    md5,
    regexp_replace,
    size,
    to_json,
    when,
)

from almoner.functions.evaluation import built_once, evaluate_once
from almoner.functions.numbers import MONEY
from almoner.sources.constraints import Check, field_checks
from almoner.sources.readers import default_value
from almoner.sources.schemas import (
    BOOLEAN,
    CRM_EXPORT,
    DATE,
    INTEGER,
    SOURCE_TABLES,
    TIME,
    Field,
    TableSpec,
)

TYPE = "type"
UNREADABLE = "unreadable"
UNKNOWN_TABLE = "unknown_table"
WHOLE_RECORD = "*"

# Required format for each type. Spark's casts alone would also accept ' 7', 'yes', '1e3' or
# '2018-7', and would silently round off a third decimal place.
_DAY = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TYPE_PATTERNS = {
    INTEGER: r"-?[0-9]+",
    MONEY: r"-?[0-9]+(\.[0-9]{1,2}0*)?",
    BOOLEAN: r"true|false",
    DATE: _DAY,
    TIME: _DAY + r" [0-9]{2}:[0-9]{2}:[0-9]{2}",
}

# Match the next numeric JSON value and the text before it, skipping over string literals.
_STRING = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
_NEXT_NUMBER = rf'\G((?:{_STRING}|[^"0-9-]++)*+)((?>{_NUMBER}))(?!\s*:)'
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def validate_records(
    export_df: DataFrame, specs: Sequence[TableSpec] = SOURCE_TABLES
) -> DataFrame:
    """Parse and validate export records against ``specs`` in a single pass, without a shuffle.

    The result has the export's columns, the typed columns of all ``specs``, and ``reasons``: the
    (column_name, rule) pairs that the record violates in its target table, empty if it is valid.
    Omitted fields get their defaults, with ``received_at`` as the load time. Explicit nulls are
    preserved. Tables that share a column name must define it identically.
    """
    fields = list(
        {field.name: field for spec in specs for field in spec.fields}.values()
    )
    input_fields = [field for field in fields if not field.generated]
    typed_df = _parse_payload(export_df, input_fields).withColumns(
        {f.name: _typed_value(f) for f in input_fields}
    )
    typed_df = typed_df.withColumns(
        {f.name: f.generated() for f in fields if f.generated}
    )
    reasons = _rejection_reasons(tuple(specs)).alias("reasons")
    return typed_df.select(
        *export_df.columns, *(field.name for field in fields), reasons
    )


def is_rejected() -> Column:
    return size("reasons") > 0


def accepted_rows(
    validated_df: DataFrame, spec: TableSpec, lineage_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one table's valid records, with ``lineage_cols`` followed by its declared columns."""
    is_accepted = (col("target_table") == spec.name) & ~is_rejected()
    return validated_df.filter(is_accepted).select(*lineage_cols, *spec.columns)


def rejected_records(validated_df: DataFrame) -> DataFrame:
    """Return the raw records to quarantine, with their rejection reasons."""
    return validated_df.filter(is_rejected()).select(*CRM_EXPORT.columns, "reasons")


def constraint_violations(export_df: DataFrame) -> DataFrame:
    """Count violations by table, column and rule, with the lowest record ID in each group."""
    # A non-outer explode would make Spark filter on the reasons first, running every check twice.
    reasons_df = validate_records(export_df).select(
        "record_id", "target_table", inline_outer("reasons")
    )
    return (
        reasons_df.filter(isnotnull("rule"))
        .groupBy("target_table", "column_name", "rule")
        .agg(
            count("*").alias("violations"), F.min("record_id").alias("first_record_id")
        )
    )


def _parse_payload(export_df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Add ``_values``: a struct of variants, or null unless the payload is a single JSON object.

    Numbers are quoted first to preserve their original format. Spark's parser ignores trailing
    content after the first value, so the payload is parsed as the first of two array elements.
    The second is a sentinel holding the payload's hash, which the payload cannot forge.
    """
    quoted = regexp_replace("payload", _NEXT_NUMBER, '$1"$2"')
    digest = md5("payload")
    json_array = concat(lit("["), quoted, lit(',{"_end":"'), digest, lit('"}]'))
    fields_ddl = ", ".join(f"{field.name}: variant" for field in fields)
    parsed = from_json(
        json_array, f"array<struct<{fields_ddl}, _end: string>>", _STRICT_JSON
    )
    values = when(get("_parsed", 1)["_end"] == digest, get("_parsed", 0))
    parsed_df = export_df.withColumn("_parsed", evaluate_once(parsed))
    return parsed_df.withColumn("_values", evaluate_once(values))


def _raw_value(field: Field) -> Column:
    return col(f"_values.{field.name}").cast("string")


@built_once
def _typed_value(field: Field) -> Column:
    """Cast the field to its type, returning its default if omitted and null if malformed."""
    value = _raw_value(field)
    if field.type in TYPE_PATTERNS:
        is_well_formed = value.rlike(rf"\A(?:{TYPE_PATTERNS[field.type]})\z")
        value = when(is_well_formed, value.try_cast(field.type))
    if not field.has_default:
        return value
    is_omitted = isnull(f"_values.{field.name}")
    return when(is_omitted, default_value(field, col("received_at"))).otherwise(value)


@built_once
def _rejection_reasons(specs: tuple[TableSpec, ...]) -> Column:
    target = col("target_table")
    is_known = target.isin(*(spec.name for spec in specs))
    reasons = when(~is_known, array(_rejection_reason(WHOLE_RECORD, UNKNOWN_TABLE)))
    reasons = reasons.when(
        isnull("_values"), array(_rejection_reason(WHOLE_RECORD, UNREADABLE))
    )
    for spec in specs:
        violation_exprs = [
            when(check.broken, _rejection_reason(check.column_name, check.rule))
            for field in spec.fields
            for check in (*field_checks(field), *_type_checks(field))
        ]
        reasons = reasons.when(
            target == spec.name, array_compact(array(*violation_exprs))
        )
    return reasons


def _type_checks(field: Field) -> list[Check]:
    if field.generated:
        return []
    if field.type in TYPE_PATTERNS:
        return [
            Check(field.name, TYPE, _raw_value(field).isNotNull() & isnull(field.name))
        ]
    is_nested = left(to_json(f"_values.{field.name}"), lit(1)).isin("{", "[")
    return [Check(field.name, TYPE, is_nested)]


def _rejection_reason(column_name: str, rule: str) -> Column:
    return expr(f"struct('{column_name}' AS column_name, '{rule}' AS rule)")
