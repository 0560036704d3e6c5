"""Schemas, constraints and defaults for the five source tables and the two feeds."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from almoner import codes
from almoner.functions.numbers import MONEY
from almoner.functions.text import full_name, rating_lower_bound
from almoner.functions.years import fiscal_year_of

TEXT = StringType()
INTEGER = IntegerType()
BOOLEAN = BooleanType()
DATE, TIME = DateType(), TimestampNTZType()


@dataclass(frozen=True)
class Field:
    """A column definition.

    ``default`` and ``defaults_to_now`` fill an omitted value, never an explicit null.
    ``fallback`` derives the column from others when it is missing from the input schema, while a
    ``generated`` column is always computed. ``codes`` are documented but not enforced.
    """

    name: str
    type: DataType
    max_length: int | None = None
    required: bool = False
    default: bool | None = None
    defaults_to_now: bool = False
    codes: tuple[str, ...] = ()
    fallback: Callable[[], Column] | None = None
    generated: Callable[[], Column] | None = None

    @property
    def has_default(self) -> bool:
        return self.default is not None or self.defaults_to_now


@dataclass(frozen=True)
class TableSpec:
    """A table's name and column definitions. The first column is its ID and need not be unique."""

    name: str
    fields: tuple[Field, ...]

    @property
    def id_column(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def supplied(self) -> list[Field]:
        """The input fields, excluding generated columns."""
        return [field for field in self.fields if not field.generated]

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(field.name, field.type) for field in self.fields]
        )

    @property
    def input_schema(self) -> StructType:
        return StructType(
            [StructField(field.name, field.type) for field in self.supplied]
        )


_PERSON = Field(codes.CONSTITUENT_ID, TEXT, 10, required=True)
_CREATED_AT = Field("created_at", TIME, defaults_to_now=True)

CONSTITUENT = TableSpec(
    "constituent",
    (
        _PERSON,
        Field("first_name", TEXT, 50),
        Field("last_name", TEXT, 50),
        Field("full_name", TEXT, 100, generated=full_name),
        Field("class_year", INTEGER),
        Field("degree_type", TEXT, 20, codes=codes.DEGREE_TYPES),
        Field("constituent_type", TEXT, 20, codes=codes.CONSTITUENT_TYPES),
        Field("primary_email", TEXT, 100),
        Field("city", TEXT, 50),
        Field("state", TEXT, 2),
        Field("is_deceased", BOOLEAN, default=False),
        Field("is_disqualified", BOOLEAN, default=False),
        Field("research_rating", TEXT, 30),
        Field(
            "research_rating_amt",
            MONEY,
            fallback=partial(rating_lower_bound, "research_rating"),
        ),
        Field("affiliation_flag", BOOLEAN, default=False),
        _CREATED_AT,
        Field("updated_at", TIME, defaults_to_now=True),
    ),
)

GIFT = TableSpec(
    "gift",
    (
        Field("gift_id", TEXT, 20, required=True),
        _PERSON,
        Field("gift_date", DATE),
        Field("fiscal_year", INTEGER, fallback=partial(fiscal_year_of, "gift_date")),
        Field("gift_amount", MONEY),
        Field("gift_level", TEXT, 20, codes=codes.GIFT_LEVELS),
        Field("fund_code", TEXT, 20),
        Field("fund_name", TEXT, 100),
        Field("gift_type", TEXT, 20, codes=codes.GIFT_TYPES),
        Field("is_hard_credit", BOOLEAN, default=True),
        _CREATED_AT,
    ),
)

ENGAGEMENT = TableSpec(
    "engagement",
    (
        Field("engagement_id", TEXT, 20, required=True),
        _PERSON,
        Field("engagement_type", TEXT, 30, codes=codes.ENGAGEMENT_TYPES),
        Field("engagement_date", DATE),
        Field(
            "fiscal_year", INTEGER, fallback=partial(fiscal_year_of, "engagement_date")
        ),
        Field("staff_name", TEXT, 100),
        Field("notes", TEXT, 500),
        _CREATED_AT,
    ),
)

EXTERNAL_GIVING = TableSpec(
    "external_giving",
    (
        Field("ext_gift_id", TEXT, 20, required=True),
        _PERSON,
        Field("organization_name", TEXT, 200),
        Field("org_category", TEXT, 50, codes=codes.ORG_CATEGORIES),
        Field("low_gift_amount", MONEY),
        Field("high_gift_amount", MONEY),
        Field("gift_year", INTEGER),
        Field("is_nonprofit", BOOLEAN, default=True),
        _CREATED_AT,
    ),
)

PROSPECT_ASSIGNMENT = TableSpec(
    "prospect_assignment",
    (
        Field("assignment_id", TEXT, 20, required=True),
        _PERSON,
        Field("assigned_to", TEXT, 100),
        Field("assignment_date", DATE),
        Field("status", TEXT, 20, codes=codes.STATUSES),
        Field("stage", TEXT, 30, codes=codes.STAGES),
        Field("prospect_grade", TEXT, 2, codes=codes.GRADES),
        _CREATED_AT,
    ),
)

SOURCE_TABLES = (CONSTITUENT, GIFT, ENGAGEMENT, EXTERNAL_GIVING, PROSPECT_ASSIGNMENT)

# CDC feed with the full record after each change. Per constituent, a higher change_id is later.
CONSTITUENT_CHANGE = TableSpec(
    "constituent_change",
    (
        Field("change_id", LongType(), required=True),
        Field("change_type", TEXT, required=True),
        *CONSTITUENT.fields,
    ),
)

# New records for the five source tables, as unvalidated JSON payloads.
CRM_EXPORT = TableSpec(
    "crm_export",
    (
        Field("record_id", LongType(), required=True),
        Field("batch_no", INTEGER, required=True),
        Field("target_table", TEXT, required=True),
        Field("received_at", TIME, required=True),
        Field("payload", TEXT),
    ),
)
