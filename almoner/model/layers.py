"""Build the model's six layers and publish them as temp views for analysts to query in SQL."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from almoner.model.scoring import (
    AFFINITY_COLUMNS,
    AFFINITY_COMPONENTS,
    PROPENSITY_COLUMNS,
    PROPENSITY_COMPONENTS,
)
from almoner.model.summaries import (
    ENGAGEMENT_COLUMNS,
    EXTERNAL_COLUMNS,
    GIVING_COLUMNS,
    Summaries,
    summarize,
)
from almoner.model.unified import (
    UNIFIED_COLUMNS,
    build_reporting_table,
    materialize_records,
    build_weighted_records,
)
from almoner.operators.stacking import union_by_name
from almoner.rules import DEFAULT_RULES, ScoringRules
from almoner.session import map_concurrently, materialize_as_table
from almoner.sources.readers import Sources

SUMMARY_COLUMNS = {
    "giving_summary": GIVING_COLUMNS,
    "engagement_summary": ENGAGEMENT_COLUMNS,
    "external_giving_summary": EXTERNAL_COLUMNS,
}
LAYER_NAMES = (
    *SUMMARY_COLUMNS,
    "affinity_score",
    "propensity_score",
    "unified_prospect_model",
)

COMPONENT_PROFILE_SQL = """
    SELECT '{layer}' AS layer, component, points, count(*) AS row_count,
           count(*) / sum(count(*)) OVER (PARTITION BY component) AS row_share
    FROM {layer} UNPIVOT (points FOR component IN ({components}))
    GROUP BY component, points
"""

LAYER_SIZE_SQL = """
    SELECT '{layer}' AS layer, count(*) AS row_count, count(DISTINCT constituent_id) AS constituents
    FROM {layer}
"""


def build_layers(
    sources: Sources, rules: ScoringRules = DEFAULT_RULES
) -> dict[str, DataFrame]:
    """Return all six layers keyed by name. Each activity table is scanned once across all queries."""
    spark = sources.constituent.sparkSession
    summaries = Summaries(
        *map_concurrently(spark, materialize_as_table, summarize(sources, rules))
    )
    named_summaries = zip(SUMMARY_COLUMNS.items(), summaries, strict=True)
    summary_layers = {
        name: summary.select(*columns) for (name, columns), summary in named_summaries
    }
    return summary_layers | build_score_layers(sources, summaries, rules)


def build_score_layers(
    sources: Sources, summaries: Summaries, rules: ScoringRules = DEFAULT_RULES
) -> dict[str, DataFrame]:
    """Build the three score layers from materialized ``summaries``, joining and scoring once."""
    columns = (*AFFINITY_COLUMNS, *PROPENSITY_COLUMNS, *UNIFIED_COLUMNS)
    records = materialize_records(
        build_weighted_records(sources, rules, summaries), columns
    )
    return {
        "affinity_score": records.select(*AFFINITY_COLUMNS),
        "propensity_score": records.select(*PROPENSITY_COLUMNS),
        "unified_prospect_model": build_reporting_table(
            records, sources.prospect_assignment
        ),
    }


def publish(name: str, layer: DataFrame) -> DataFrame:
    """Register a layer as a temp view, replacing any existing view with the same name."""
    layer.createOrReplaceTempView(name)
    return layer


def publish_all(layers: Mapping[str, DataFrame]) -> None:
    for name, layer in layers.items():
        publish(name, layer)


def score_profile(spark: SparkSession) -> DataFrame:
    """Query the published layers for the distribution of points in each score component."""
    components_by_layer = {
        "affinity_score": AFFINITY_COMPONENTS,
        "propensity_score": PROPENSITY_COMPONENTS,
    }
    return union_by_name(
        spark.sql(
            COMPONENT_PROFILE_SQL.format(layer=layer, components=", ".join(components))
        )
        for layer, components in components_by_layer.items()
    )


def layer_sizes(spark: SparkSession) -> DataFrame:
    """Count the rows and distinct constituents in each published layer."""
    return union_by_name(
        spark.sql(LAYER_SIZE_SQL.format(layer=layer)) for layer in LAYER_NAMES
    )
