"""Recency, frequency and monetary (RFM) segmentation of donors for appeals."""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, when

from almoner.codes import CONSTITUENT_ID
from almoner.functions.numbers import money_sum
from almoner.functions.predicates import is_hard_credit
from almoner.model.scoring import get_eligible_ids
from almoner.operators.rollup import Measure, Rollup
from almoner.operators.selection import is_after, find_key_at_position
from almoner.session import map_concurrently, materialize_as_table

RFM_SOURCE_COLUMNS = {
    "recency_score": "last_gift_date",
    "frequency_score": "gift_count",
    "amount_score": "total_giving",
}
BEST_SCORE, HIGH_SCORE, FAIR_SCORE = 5, 4, 3


def rfm_segments(constituent: DataFrame, gift: DataFrame) -> DataFrame:
    """Return each eligible donor's last gift date, gift count, total, RFM scores and segment.

    A donor is anyone with a positive hard-credit total. Reversals reduce the total, but only
    positive rows count as gifts, deduplicated by gift ID. Each score is the donor's quintile,
    from 1 to 5. Ties get the lowest quintile they span, and null dates rank as oldest.

    The segment is 'core' if all three scores are high, 'new' for a single recent gift, and
    otherwise 'active' if recency is at least fair. Remaining donors are 'at_risk' if their
    frequency or amount score is high, and 'dormant' otherwise.
    """
    is_positive = col("gift_amount") > 0
    totals = Rollup(
        key=CONSTITUENT_ID,
        row_id="gift_id",
        where=is_hard_credit(),
        measures={
            "last_gift_date": Measure(F.max, when(is_positive, col("gift_date"))),
            "total_giving": Measure(money_sum, col("gift_amount")),
        },
        id_counts={"gift_count": is_positive},
        value_counts={},
        derived={},
    ).over(gift)
    donors = totals.filter(col("total_giving") > 0).join(
        get_eligible_ids(constituent), CONSTITUENT_ID
    )
    rfm_metrics = materialize_as_table(
        donors.select(CONSTITUENT_ID, *RFM_SOURCE_COLUMNS.values())
    )
    return rfm_metrics.withColumns(_rfm_scores(rfm_metrics)).withColumn(
        "segment", _rfm_segment()
    )


def _rfm_scores(donors: DataFrame) -> dict[str, Column]:
    """Build the three RFM scores by comparing against quintile boundaries, avoiding a sort."""
    donor_count = donors.count()
    boundaries = (
        list(product(RFM_SOURCE_COLUMNS, range(1, BEST_SCORE))) if donor_count else []
    )

    def exceeds_boundary(boundary: tuple[str, int]) -> Column:
        score_name, quintile = boundary
        value = col(RFM_SOURCE_COLUMNS[score_name])
        position = -(-quintile * donor_count // BEST_SCORE)
        return is_after(
            value,
            find_key_at_position(
                donors.select(value, lit(1)), position, donor_count
            ).key,
        )

    scores = dict.fromkeys(RFM_SOURCE_COLUMNS, lit(1))
    for (score_name, _), is_above in zip(
        boundaries, map_concurrently(donors.sparkSession, exceeds_boundary, boundaries)
    ):
        scores[score_name] += is_above.cast("int")
    return scores


def _rfm_segment() -> Column:
    recency, frequency, amount = map(col, RFM_SOURCE_COLUMNS)
    return (
        when(least(recency, frequency, amount) >= HIGH_SCORE, "core")
        .when((recency >= HIGH_SCORE) & (col("gift_count") == 1), "new")
        .when(recency >= FAIR_SCORE, "active")
        .when(greatest(frequency, amount) >= HIGH_SCORE, "at_risk")
        .otherwise("dormant")
    )
