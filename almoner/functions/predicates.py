"""Shared filter predicates. A null flag or label never matches, except that a null
assignment status counts as unmanaged."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col

from almoner.codes import ACTIVE, DECLINED, HIGHER_ED, PERSONAL_VISIT, PROSPECT


def is_eligible() -> Column:
    """Match contactable constituents: those known to be neither deceased nor disqualified."""
    return ~col("is_deceased") & ~col("is_disqualified")


def is_hard_credit() -> Column:
    """Match gift rows that credit the legal donor. Only these rows count as giving."""
    return col("is_hard_credit")


def has_level(level: str) -> Column:
    return col("gift_level") == level


def is_visit() -> Column:
    return col("engagement_type") == PERSONAL_VISIT


def is_declined() -> Column:
    return col("engagement_type") == DECLINED


def is_higher_ed() -> Column:
    return col("org_category") == HIGHER_ED


def is_active(status_col: str = "status") -> Column:
    return col(status_col) == ACTIVE


def is_unmanaged() -> Column:
    """Match model rows whose assignment status is null or Prospect."""
    status = col("assignment_status")
    return status.isNull() | (status == PROSPECT)
