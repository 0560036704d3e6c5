"""Entry points that build the model's layers and reports from a directory of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from almoner.codes import CONSTITUENT_ID
from almoner.model import (
    history,
    layers,
    people,
    reports,
    scoring,
    summaries,
    unified,
    what_if,
)
from almoner.operators.skew import find_hot_keys
from almoner.rules import DEFAULT_RULES
from almoner.sources.readers import read_sources, read_table
from almoner.sources.schemas import (
    CONSTITUENT,
    ENGAGEMENT,
    EXTERNAL_GIVING,
    GIFT,
    PROSPECT_ASSIGNMENT,
)


def giving_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each donor's totals, gift levels, recency and consistency."""
    gift = read_table(spark, data_dir, GIFT)
    return layers.publish("giving_summary", summaries.giving_summary(gift))


def engagement_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each person's contact and visit counts."""
    engagement = read_table(spark, data_dir, ENGAGEMENT)
    return layers.publish(
        "engagement_summary", summaries.engagement_summary(engagement)
    )


def external_giving_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the amount, breadth and recency of each person's external giving."""
    external = read_table(spark, data_dir, EXTERNAL_GIVING)
    return layers.publish(
        "external_giving_summary", summaries.external_giving_summary(external)
    )


def eligible_constituents(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the constituent records eligible for solicitation."""
    return scoring.eligible(read_table(spark, data_dir, CONSTITUENT))


def affinity_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each eligible record's affinity score and its components."""
    tables = (
        read_table(spark, data_dir, spec) for spec in (CONSTITUENT, GIFT, ENGAGEMENT)
    )
    return layers.publish("affinity_score", scoring.affinity_score(*tables))


def propensity_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each eligible record's propensity score and its components."""
    tables = (
        read_table(spark, data_dir, spec) for spec in (CONSTITUENT, EXTERNAL_GIVING)
    )
    return layers.publish("propensity_score", scoring.propensity_score(*tables))


def combined_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each eligible record's affinity and propensity scores and their mean."""
    sources = read_sources(spark, data_dir)
    records = scoring.eligible(sources.constituent)
    hot_keys = find_hot_keys(records, [CONSTITUENT_ID])
    scored = unified.score_records(
        records, summaries.summarize(sources), DEFAULT_RULES, hot_keys
    )
    return scored.select(*people.SCORE_COLUMNS)


def prospect_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join eligible records to their assignments on constituent id."""
    records = eligible_constituents(spark, data_dir).select(CONSTITUENT_ID, "full_name")
    assignments = read_table(spark, data_dir, PROSPECT_ASSIGNMENT)
    return unified.with_assignments(records, assignments)


def prospect_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the quartile grade of each (eligible record, assignment) pair."""
    columns = (CONSTITUENT_ID, "assignment_id", scoring.COMBINED, unified.GRADE)
    return unified.unified_prospect_model(
        read_sources(spark, data_dir), columns=columns
    )


def unified_prospect_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the denormalized reporting table of summaries, scores, grades and assignments."""
    model = unified.unified_prospect_model(read_sources(spark, data_dir))
    return layers.publish("unified_prospect_model", model)


def top_unassigned_prospects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the 50 highest-scoring prospects not managed by a gift officer."""
    columns = (*reports.TOP_UNASSIGNED_COLUMNS, unified.UNMANAGED_ROWS)
    records = unified.build_graded_records(read_sources(spark, data_dir), columns)
    return reports.top_unassigned_prospects(records, weight=unified.UNMANAGED_ROWS)


def grade_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row count, mean scores and mean giving of each grade."""
    columns = (*reports.GRADE_DISTRIBUTION_INPUT, unified.MODEL_ROWS)
    records = unified.build_graded_records(read_sources(spark, data_dir), columns)
    return reports.grade_distribution(records, weight=unified.MODEL_ROWS)


def giving_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report donors, gifts and amounts for each year of the campaign."""
    return reports.giving_trend(read_table(spark, data_dir, GIFT))


def type_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare participation, giving and affinity across constituent types."""
    records = unified.build_weighted_records(read_sources(spark, data_dir))
    return reports.type_performance(records, weight=unified.MODEL_ROWS)


def high_capacity_unvisited(spark: SparkSession, data_dir: str) -> DataFrame:
    """List high-grade, high-capacity prospects with no visits."""
    columns = (*reports.HIGH_CAPACITY_INPUT, "has_visit")
    model = unified.unified_prospect_model(
        read_sources(spark, data_dir), columns=columns
    )
    return reports.high_capacity_unvisited(model, visits="has_visit")


def sql_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all six layers as temp views and report the size of each."""
    layers.publish_all(layers.build_layers(read_sources(spark, data_dir)))
    return layers.layer_sizes(spark)


def adhoc_sql_score_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all six layers as temp views and report each score component's distribution."""
    layers.publish_all(layers.build_layers(read_sources(spark, data_dir)))
    return layers.score_profile(spark)


def person_prospect_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank and grade the prospects with exactly one row per person."""
    return people.person_prospect_model(read_sources(spark, data_dir))


def affinity_propensity_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report people, giving and unmanaged capacity by affinity and propensity score."""
    return people.affinity_propensity_matrix(
        people.compute_person_scores(read_sources(spark, data_dir))
    )


def score_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest how well the scores predicted who gave in the next two years."""
    return history.score_backtest(read_sources(spark, data_dir))


def scoring_what_if(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the people who would change grade under four alternative rules."""
    return what_if.count_grade_transitions(
        what_if.compute_scenario_scores(read_sources(spark, data_dir))
    )
