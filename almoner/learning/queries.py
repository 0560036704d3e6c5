"""Machine learning queries that read source tables from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from almoner.learning import predictions, recommendations, segments
from almoner.model.people import person_prospect_model
from almoner.sources.readers import read_sources, read_table
from almoner.sources.schemas import CONSTITUENT, GIFT


def prospect_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster prospects into four segments by affinity and propensity, keeping their grades."""
    people = person_prospect_model(
        read_sources(spark, data_dir), columns=segments.SEGMENT_INPUT_COLUMNS
    )
    return segments.prospect_segments(people)


def next_year_giving_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each eligible person's probability of giving next fiscal year."""
    return predictions.next_year_giving_model(read_sources(spark, data_dir))


def major_gift_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of a first major gift within five years."""
    return predictions.major_gift_model(read_sources(spark, data_dir))


def capacity_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each eligible person's giving capacity with a model trained on research ratings."""
    return predictions.capacity_estimate(read_sources(spark, data_dir))


def fund_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend new funds to each past donor based on the giving of similar donors."""
    tables = (read_table(spark, data_dir, spec) for spec in (CONSTITUENT, GIFT))
    return recommendations.fund_recommendations(*tables)
