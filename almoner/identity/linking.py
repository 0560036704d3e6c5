"""Group ids into connected components, linked by matching attributes or shared gifts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from almoner.codes import CONSTITUENT_ID
from almoner.functions.numbers import MONEY_TOTAL, money_sum_or_zero
from almoner.functions.predicates import is_hard_credit
from almoner.functions.text import folded
from almoner.operators.components import build_shared_key_edges, with_component
from almoner.operators.skew import with_group_aggregates
from almoner.operators.stacking import union_by_name
from almoner.session import materialize

# Two records are the same person if they match on every column of any one rule. Email alone is
# not sufficient, because couples can share an address.
MATCH_RULES = (
    ("primary_email", "first_name"),
    ("first_name", "last_name", "class_year", "city"),
)


def duplicate_constituents(constituent: DataFrame) -> DataFrame:
    """Map each id to its master id (the person's smallest id) and that person's id count.

    Matching ignores case and surrounding spaces but is accent-sensitive. Missing values never match.
    """

    def build_match_edges(rule: tuple[str, ...]) -> DataFrame:
        match_keys = (folded(col(name).cast("string")).alias(name) for name in rule)
        return build_shared_key_edges(
            constituent.select(CONSTITUENT_ID, *match_keys).dropna(),
            CONSTITUENT_ID,
            rule,
        )

    edges = union_by_name(map(build_match_edges, MATCH_RULES))
    components = materialize(
        with_component(
            constituent.select(CONSTITUENT_ID).distinct(), CONSTITUENT_ID, edges
        )
    )
    aggregates = {"master_id": F.min(CONSTITUENT_ID), "id_count": count("*")}
    return with_group_aggregates(components, ["component"], aggregates).drop(
        "component"
    )


def shared_credit_groups(gift: DataFrame) -> DataFrame:
    """Group ids connected by any credit for the same gifts, such as families and giving circles.

    Each id is returned with its group's smallest id and size, its own giving and the group's
    giving. Only hard credit is summed, so shared gifts are not double counted.
    """
    own_giving = money_sum_or_zero(when(is_hard_credit(), col("gift_amount")))
    donors = gift.groupBy(CONSTITUENT_ID).agg(own_giving.alias("own_giving"))
    edges = build_shared_key_edges(gift, CONSTITUENT_ID, ["gift_id"])
    members = materialize(with_component(donors, CONSTITUENT_ID, edges))
    aggregates = {
        "group_id": F.min(CONSTITUENT_ID),
        "group_size": count("*"),
        "joint": F.sum("own_giving"),
    }
    return with_group_aggregates(members, ["component"], aggregates).select(
        CONSTITUENT_ID,
        "group_id",
        "group_size",
        "own_giving",
        col("joint").cast(MONEY_TOTAL).alias("group_giving"),
    )
