"""Compare manually maintained columns with their derived values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, lit, when

from almoner.codes import GRADES, CONSTITUENT_ID
from almoner.functions.predicates import is_active
from almoner.functions.text import rating_lower_bound
from almoner.functions.years import fiscal_year_of
from almoner.model.unified import GRADE, get_best_score_and_grade
from almoner.operators.stacking import union_by_name


def fiscal_year_derivation(gift: DataFrame, engagement: DataFrame) -> DataFrame:
    """Compare each gift's and engagement's stored fiscal year with one derived from its date."""
    activity = union_by_name(
        df.select(
            lit(table).alias("source_table"),
            col(f"{table}_id").alias("row_id"),
            col(f"{table}_date").alias("activity_date"),
            col("fiscal_year").alias("stored_fiscal_year"),
        )
        for table, df in (("gift", gift), ("engagement", engagement))
    )
    derived = fiscal_year_of("activity_date")
    finding = when(derived.isNull(), "no_date").otherwise(
        _compare("stored_fiscal_year", derived)
    )
    return activity.withColumns({"derived_fiscal_year": derived, "finding": finding})


def rating_amount_derivation(constituent: DataFrame) -> DataFrame:
    """Compare each record's stored capacity amount with the lower bound of its rating label."""
    derived = col("derived_amt")
    finding = (
        when(isnull("research_rating"), "no_label")
        .when(derived.isNull(), "unreadable")
        .otherwise(_compare("research_rating_amt", derived))
    )
    return (
        constituent.select(CONSTITUENT_ID, "research_rating", "research_rating_amt")
        .withColumn("derived_amt", rating_lower_bound("research_rating"))
        .withColumn("finding", finding)
    )


def stored_grade_drift(prospect_assignment: DataFrame, unified: DataFrame) -> DataFrame:
    """Count active assignments by the officer's recorded grade and the model's best grade."""
    stored_grades = (
        prospect_assignment.filter(is_active())
        .groupBy(CONSTITUENT_ID, col("prospect_grade").alias("stored_grade"))
        .count()
    )
    model_grades = get_best_score_and_grade(unified).select(
        CONSTITUENT_ID, col(GRADE).alias("model_grade")
    )
    stored_grade = col("stored_grade")
    model_grade = col("model_grade")
    comparison = (
        when(model_grade == stored_grade, "same")
        .when(model_grade < stored_grade, "model_better")
        .when(model_grade > stored_grade, "model_worse")
    )
    verdict = coalesce(
        when(stored_grade.isin(*GRADES), comparison), lit("not_comparable")
    )
    return (
        stored_grades.join(model_grades, CONSTITUENT_ID, "left")
        .groupBy("stored_grade", "model_grade")
        .agg(F.sum("count").alias("assignment_rows"), count("*").alias("constituents"))
        .withColumn("verdict", verdict)
    )


def _compare(column_name: str, derived: Column) -> Column:
    stored = col(column_name)
    return (
        when(stored.isNull(), "missing")
        .when(stored == derived, "agrees")
        .otherwise("differs")
    )
