"""What-if analysis of grade changes under alternative scoring rules."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    element_at,
    lit,
    posexplode,
    when,
)

from almoner.codes import GRADES, OUTRIGHT, CONSTITUENT_ID
from almoner.functions.predicates import is_higher_ed
from almoner.model.people import get_eligible_people
from almoner.model.scoring import (
    SCORE_INPUT_COLUMNS,
    contact_points,
    giving_points,
    higher_ed_bonus,
    propensity_points,
    total,
    with_summaries,
)
from almoner.model.summaries import engagement_rollup, external_rollup, giving_rollup
from almoner.operators.ranking import rank_rows, tile_of
from almoner.operators.rollup import Measure
from almoner.rules import DEFAULT_RULES, ScoringRules
from almoner.sources.readers import Sources

BASE = "base"
SCENARIOS = ("higher_ed_only", "no_penalty", "outright_only", "equal_scales")


def compute_scenario_scores(
    sources: Sources, rules: ScoringRules = DEFAULT_RULES
) -> DataFrame:
    """Compute each eligible person's baseline score and four scenario scores in one query.

    * ``higher_ed_only``: a large gift earns the bonus only if it went to higher education.
    * ``no_penalty``: declined opportunities are not penalized.
    * ``outright_only``: pledges and bequests don't count as gifts.
    * ``equal_scales``: affinity (max 12) and propensity (max 8) are both rescaled to a max of 24.
    """
    giving = giving_rollup(rules).only(SCORE_INPUT_COLUMNS)
    is_outright = col("gift_type") == OUTRIGHT
    outright_measures = {
        f"outright_{name}": Measure(merge, when(is_outright, value))
        for name, (merge, value) in giving.measures.items()
    }
    external = external_rollup(rules)
    higher_ed_measures = {
        "largest_to_ed": Measure(F.max, when(is_higher_ed(), col("high_gift_amount")))
    }
    features = with_summaries(
        get_eligible_people(sources.constituent, rules),
        [
            replace(giving, measures={**giving.measures, **outright_measures}).over(
                sources.gift
            ),
            engagement_rollup(rules).over(sources.engagement),
            replace(
                external, measures={**external.measures, **higher_ed_measures}
            ).over(sources.external_giving),
        ],
    )

    contact_components = contact_points(rules)
    propensity_components = propensity_points(rules)
    affinity = col("record_points") + total(giving_points(rules), contact_components)
    propensity = total(propensity_components)
    bonus_override = {
        "higher_ed_bonus_score": higher_ed_bonus(rules, col("largest_to_ed"))
    }
    scored = features.withColumns(
        {
            BASE: affinity + propensity,
            "higher_ed_only": affinity
            + total({**propensity_components, **bonus_override}),
            "no_penalty": affinity
            + propensity
            - contact_components["declined_opp_penalty"],
            "equal_scales": 2 * affinity + 3 * propensity,
        }
    )
    # Overwrite the giving measures with outright-only totals to reuse the same score expressions.
    outright_features = scored.withColumns(
        {name: col(f"outright_{name}") for name in giving.measures}
    )
    rescored = giving.finish(outright_features).withColumn(
        "outright_only", affinity + propensity
    )
    return rescored.select(CONSTITUENT_ID, BASE, *SCENARIOS)


def count_grade_transitions(
    scores: DataFrame, base_column: str = BASE, scenarios: Sequence[str] = SCENARIOS
) -> DataFrame:
    """Count people by scenario, baseline grade (from ``base_column``) and scenario grade.

    A single sort grades all scenarios. Each ranks the same people, so each occupies a contiguous,
    equal-sized range of the global order.
    """
    score_columns = [base_column, *scenarios]
    stacked = scores.select(
        CONSTITUENT_ID, posexplode(array(*score_columns)).alias("variant", "points")
    )
    ranking = rank_rows(
        stacked,
        ["variant", desc("points"), CONSTITUENT_ID],
        keep=[CONSTITUENT_ID, "variant"],
    )
    num_people = ranking.total // len(score_columns)
    position = col("position") - col("variant").cast("long") * num_people
    tiled = ranking.rows.withColumn("tile", tile_of(position, num_people, len(GRADES)))
    pivoted = tiled.groupBy(CONSTITUENT_ID).agg(
        *(
            F.max(when(col("variant") == index, col("tile"))).alias(name)
            for index, name in enumerate(score_columns)
        )
    )
    labels = lit(list(GRADES))
    return (
        pivoted.unpivot(base_column, list(scenarios), "scenario", "tile")
        .groupBy(
            "scenario",
            element_at(labels, col(base_column)).alias("base_grade"),
            element_at(labels, col("tile")).alias("scenario_grade"),
        )
        .agg(count("*").alias("people"))
    )
