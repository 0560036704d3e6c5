"""External giving metrics: competing organizations, supporter overlap and share of wallet."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    inline,
    isnotnull,
    least,
    lit,
    min_by,
    struct,
    when,
)

from almoner.codes import ORG_CATEGORIES, CONSTITUENT_ID
from almoner.functions.numbers import flag, money_sum, money_sum_or_zero, safe_divide
from almoner.functions.predicates import is_hard_credit, is_higher_ed
from almoner.model.scoring import get_eligible_ids
from almoner.operators.skew import lookup_join, with_group_aggregates
from almoner.operators.tiling import tiled_join
from almoner.session import materialize

ORGANIZATION = "organization_name"

# Supporters of more organizations than this are handled separately to limit self-join fan-out.
BROAD_SUPPORTER_THRESHOLD = 100
# A frequent-items sketch of this size has a count error below 0.1% of a category's rows.
MAX_TRACKED_NAMES = 3_000


def wallet_share(
    constituent: DataFrame, gift: DataFrame, external_giving: DataFrame
) -> DataFrame:
    """Compute each eligible donor's giving totals, wallet share and top external organization.

    An external gift is valued at the upper bound of its reported range, or else the lower bound.
    """
    internal_totals = (
        gift.filter(is_hard_credit())
        .groupBy(CONSTITUENT_ID)
        .agg(money_sum_or_zero("gift_amount").alias("lifetime_giving"))
    )
    gift_value = coalesce("high_gift_amount", "low_gift_amount", lit(0))
    sort_key = when(isnotnull(ORGANIZATION), struct(-col("value"), ORGANIZATION))
    external_totals = (
        external_giving.groupBy(CONSTITUENT_ID, ORGANIZATION)
        .agg(
            F.sum(gift_value).alias("value"),
            F.sum(when(is_higher_ed(), gift_value)).alias("higher_ed"),
        )
        .groupBy(CONSTITUENT_ID)
        .agg(
            money_sum("value").alias("ext_giving"),
            money_sum("higher_ed").alias("higher_ed_giving"),
            min_by(ORGANIZATION, sort_key).alias("top_organization"),
        )
    )
    amount_cols = ["lifetime_giving", "ext_giving", "higher_ed_giving"]
    total_giving = col("lifetime_giving") + col("ext_giving")
    share = when(total_giving > 0, safe_divide(col("lifetime_giving"), total_giving))
    return (
        get_eligible_ids(constituent)
        .join(internal_totals, CONSTITUENT_ID, "left")
        .join(external_totals, CONSTITUENT_ID, "left")
        .filter(isnotnull("lifetime_giving") | isnotnull("ext_giving"))
        .fillna(0, amount_cols)
        .select(
            CONSTITUENT_ID,
            *amount_cols,
            share.alias("wallet_share"),
            "top_organization",
        )
    )


def frequent_organizations(
    external_giving: DataFrame, min_share: float = 0.0075
) -> DataFrame:
    """Find organizations with approximately ``min_share`` or more of their category's gift rows.

    A single pass builds a fixed-size sketch per category, regardless of name cardinality. Allowing
    for sketch error, the default threshold keeps every name at 1% or above and none below 0.5%.
    """
    top_k = int(1 / min_share) + 1
    sketch = call_function(
        "approx_top_k",
        col(ORGANIZATION),
        lit(top_k),
        lit(max(top_k, MAX_TRACKED_NAMES)),
    )
    return (
        external_giving.filter(isnotnull(ORGANIZATION))
        .filter(col("org_category").isin(*ORG_CATEGORIES))
        .groupBy("org_category")
        .agg(count("*").alias("category_rows"), sketch.alias("frequent"))
        .select("*", inline("frequent").alias(ORGANIZATION, "approx_gift_rows"))
        .filter(col("approx_gift_rows") >= min_share * col("category_rows"))
        .select("org_category", ORGANIZATION, "category_rows", "approx_gift_rows")
    )


def organization_overlap(
    external_giving: DataFrame, broad_threshold: int = BROAD_SUPPORTER_THRESHOLD
) -> DataFrame:
    """Return all organization pairs with at least two shared supporters, with exact counts.

    A supporter of a million organizations would generate half a trillion pairs in the self-join,
    nearly all with no other shared supporter. Each organization therefore excludes its supporter
    with the highest breadth (organizations supported), if that exceeds ``broad_threshold``. A pair
    with two shared supporters is still found through the one with lower breadth, and a lookup per
    pair then adds the excluded supporter back.
    """
    edges = materialize(
        external_giving.select(ORGANIZATION, CONSTITUENT_ID).dropna().distinct()
    )
    edges = materialize(
        with_group_aggregates(edges, [CONSTITUENT_ID], {"breadth": count("*")})
    )
    broad_supporter = when(
        col("breadth") > broad_threshold, struct("breadth", CONSTITUENT_ID)
    )
    pruned_edges = materialize(
        with_group_aggregates(
            edges,
            [ORGANIZATION],
            {"supporters": count("*"), "aside": F.max(broad_supporter)},
        )
        .filter((col("supporters") > 1) & (col("breadth") > 1))
        .filter(~col(CONSTITUENT_ID).eqNullSafe(col("aside")[CONSTITUENT_ID]))
        .select(CONSTITUENT_ID, ORGANIZATION, "supporters", "aside")
    )
    side_a, side_b = (
        pruned_edges.toDF(
            CONSTITUENT_ID,
            f"organization_{side}",
            f"supporters_{side}",
            f"aside_{side}",
        )
        for side in "ab"
    )
    is_ordered = col("organization_a") < col("organization_b")
    cooccurrences = tiled_join(side_a, side_b, CONSTITUENT_ID, is_ordered).drop(
        CONSTITUENT_ID
    )
    pairs = cooccurrences.groupBy(*cooccurrences.columns).agg(
        count("*").alias("shared_supporters")
    )

    broad_edges = edges.filter(broad_supporter.isNotNull())
    if not broad_edges.isEmpty():
        pairs = _add_excluded_supporter(materialize(pairs), broad_edges)

    intersection_size = col("shared_supporters")
    union_size = col("supporters_a") + col("supporters_b") - intersection_size
    return pairs.filter(intersection_size > 1).select(
        "organization_a",
        "organization_b",
        intersection_size,
        "supporters_a",
        "supporters_b",
        safe_divide(intersection_size, union_size).alias("overlap"),
    )


def _add_excluded_supporter(pairs: DataFrame, broad_edges: DataFrame) -> DataFrame:
    """Add an excluded supporter back to a pair's count if they support both organizations.

    Only the excluded supporter with lower breadth needs checking: if the other were shared, both
    organizations would have excluded them. If either excluded nobody, no broad supporter is shared.
    """
    excluded_a = col("aside_a")
    excluded_b = col("aside_b")
    other_org = when(excluded_a <= excluded_b, col("organization_b")).when(
        excluded_a > excluded_b, col("organization_a")
    )
    keyed_pairs = pairs.withColumns(
        {
            CONSTITUENT_ID: least(excluded_a, excluded_b)[CONSTITUENT_ID],
            ORGANIZATION: other_org,
        }
    )
    joined = lookup_join(keyed_pairs, broad_edges, [CONSTITUENT_ID, ORGANIZATION])
    supports_both = flag(isnotnull("breadth"))
    return joined.withColumn(
        "shared_supporters", col("shared_supporters") + supports_both
    )
