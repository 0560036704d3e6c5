"""Recommend new funds to past donors.

Each donor is assigned a signature fund: the one with the highest TF-IDF weight, i.e. their gift
count discounted by the fund's popularity. Donors with the same signature are assumed to have
similar interests and share one ranked list of the funds they support. The cost is linear in the
number of gifts: there is no self-join of a donor's funds and no cross join of donors with funds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    floor,
    greatest,
    isnotnull,
    isnull,
    lit,
    ln,
    min_by,
    row_number,
    sequence,
    struct,
)

from almoner.codes import CONSTITUENT_ID
from almoner.functions.predicates import is_hard_credit
from almoner.model.scoring import get_eligible_ids
from almoner.operators.ranking import rank_rows
from almoner.operators.skew import lookup_join
from almoner.operators.stacking import union_by_name
from almoner.session import materialize

FUND_CODE = "fund_code"
# Weight of the global popularity prior, as a pseudo-count of donors. It determines the ranking
# only for signatures with few donors.
POPULARITY_WEIGHT = 2.0
# Each donor's vote is split across their funds in integer units so that sums are exact.
VOTE_SCALE = 720_720


def fund_recommendations(
    constituent: DataFrame, gift: DataFrame, through_year: int = 2015, top_n: int = 5
) -> DataFrame:
    """Recommend the ``top_n`` funds that each eligible donor has not supported by ``through_year``.

    ``score`` estimates the fund's share of similar donors' support, excluding their signature fund.
    """
    donor_funds = materialize(
        gift.filter(
            is_hard_credit()
            & isnotnull(FUND_CODE)
            & (col("fiscal_year") <= through_year)
        )
        .groupBy(CONSTITUENT_ID, FUND_CODE)
        .agg(count("*").alias("gifts"))
    )
    pair_count = donor_funds.count()
    fund_popularity = donor_funds.groupBy(FUND_CODE).agg(
        (count("*") / pair_count).alias("popularity")
    )
    funds = rank_rows(fund_popularity, [desc("popularity"), FUND_CODE]).rows

    tf_idf = col("gifts") * -ln("popularity")
    donors = materialize(
        lookup_join(donor_funds, funds, [FUND_CODE])
        .groupBy(CONSTITUENT_ID)
        .agg(
            min_by(FUND_CODE, struct(-tf_idf, FUND_CODE)).alias("signature"),
            count("*").alias("own_funds"),
        )
        # Fetch enough candidates to leave top_n after excluding funds the donor already supports.
        .withColumn("depth", col("own_funds") + top_n)
    )
    rankings = _rank_funds_by_signature(donor_funds, donors, funds)

    candidate_positions = donors.select(
        CONSTITUENT_ID, "signature", _explode_positions("depth")
    )
    fund_rank = row_number().over(
        Window.partitionBy(CONSTITUENT_ID).orderBy("position")
    )
    return (
        lookup_join(candidate_positions, rankings, ["signature", "position"], "inner")
        .unionByName(donor_funds, allowMissingColumns=True)
        .repartition(CONSTITUENT_ID)
        .groupBy(CONSTITUENT_ID, FUND_CODE)
        .agg(*(F.max(name).alias(name) for name in ("position", "score", "gifts")))
        .filter(isnull("gifts"))
        .select(CONSTITUENT_ID, fund_rank.alias("fund_rank"), FUND_CODE, "score")
        .filter(col("fund_rank") <= top_n)
        .join(get_eligible_ids(constituent), CONSTITUENT_ID)
    )


def _rank_funds_by_signature(
    donor_funds: DataFrame, donors: DataFrame, funds: DataFrame
) -> DataFrame:
    """Rank funds by descending score per signature, covering the maximum depth its donors need.

    Funds with no votes rank by popularity alone, so only the most popular are needed as a fallback.
    """
    vote_share = floor(VOTE_SCALE / greatest(col("own_funds") - 1, lit(1)))
    votes = (
        donor_funds.join(donors, CONSTITUENT_ID)
        .filter(col(FUND_CODE) != col("signature"))
        .select("signature", FUND_CODE, vote_share.alias("votes"))
    )
    fallback = (
        donors.groupBy("signature")
        .agg(F.max("depth").alias("depth"))
        .select("signature", _explode_positions("depth"))
        .join(funds, "position")
        .select("signature", FUND_CODE, lit(0).alias("votes"))
    )
    signature_window = Window.partitionBy("signature")
    prior = POPULARITY_WEIGHT * VOTE_SCALE
    total_votes = F.sum("votes").over(signature_window)
    score = (col("votes") + prior * col("popularity")) / (total_votes + prior)
    return (
        union_by_name([votes, fallback])
        .groupBy("signature", FUND_CODE)
        .agg(F.sum("votes").alias("votes"))
        .join(funds, FUND_CODE)
        .select("signature", FUND_CODE, score.alias("score"))
        .withColumn(
            "position",
            row_number().over(signature_window.orderBy(desc("score"), FUND_CODE)),
        )
        .withColumn("position", col("position").cast("long"))
    )


def _explode_positions(depth_col: str) -> Column:
    return explode(sequence(lit(1), depth_col)).alias("position")
