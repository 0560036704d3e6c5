"""Assign exact equal-frequency grades to scored records without a global sort.

Scores have low cardinality, so a histogram locates the score at each grade boundary, and a
selection over the ids with that score finds the boundary id. Records are then graded by comparison
with the boundaries. Row-level ranking is only needed for ids whose rows span a boundary.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Sequence
from itertools import accumulate
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, when

from almoner.codes import GRADES, CONSTITUENT_ID
from almoner.model.scoring import COMBINED
from almoner.operators.ranking import rank_rows, tile_label
from almoner.operators.selection import is_after, find_key_at_position
from almoner.session import map_concurrently

GRADE = "prospect_grade"
MODEL_ROWS = "model_rows"


class GradeBoundary(NamedTuple):
    """The (score, id) key at which a grade ends, with the key's row offset and row count."""

    before: int
    rows: int
    score: Any
    person: str | None

    def holds_row(self) -> Column:
        return (col(COMBINED) == self.score) & col(CONSTITUENT_ID).eqNullSafe(
            self.person
        )

    def precedes_row(self) -> Column:
        score = col(COMBINED)
        return (score < self.score) | (
            (score == self.score) & is_after(col(CONSTITUENT_ID), self.person)
        )


class Grading:
    """Grade boundaries for materialized ``records``, each weighted by its MODEL_ROWS count."""

    def __init__(self, records: DataFrame, labels: Sequence[str] = GRADES) -> None:
        histogram = sorted(
            records.groupBy(COMBINED).agg(F.sum(MODEL_ROWS)).collect(), reverse=True
        )
        cumulative_counts = list(accumulate(row_count for _, row_count in histogram))

        def find_boundary(position: int) -> GradeBoundary:
            bin_index = bisect_left(cumulative_counts, position)
            score, row_count = histogram[bin_index]
            bin_offset = cumulative_counts[bin_index] - row_count
            ids = records.filter(col(COMBINED) == score).select(
                CONSTITUENT_ID, MODEL_ROWS
            )
            selected = find_key_at_position(ids, position - bin_offset, row_count)
            return GradeBoundary(
                bin_offset + selected.before, selected.places, score, selected.key
            )

        self._labels = labels
        self._total = max(cumulative_counts, default=0)
        grade_size, remainder = divmod(self._total, len(labels))
        end_positions = (
            grade * grade_size + min(grade, remainder)
            for grade in range(1, len(labels))
        )
        cutoffs = [position for position in end_positions if position < self._total]
        self._boundaries = map_concurrently(
            records.sparkSession, find_boundary, cutoffs
        )
        split_boundaries = {
            b
            for b, cutoff in zip(self._boundaries, cutoffs)
            if b.before + b.rows > cutoff
        }
        self._split = sorted(split_boundaries)

    @property
    def splits_an_id(self) -> bool:
        return bool(self._split)

    def is_split(self) -> Column:
        """Return whether the rows for a record's (score, id) key span more than one grade."""
        return coalesce(
            *(when(split.holds_row(), True) for split in self._split), lit(False)
        )

    def grade(self) -> Column:
        """Return the grade shared by all rows of a record that is not split across grades."""
        past_boundary_flags = (
            boundary.precedes_row().cast("int") for boundary in self._boundaries
        )
        return lit(list(self._labels))[sum(past_boundary_flags, lit(0))]

    def with_split_grades(
        self, rows: DataFrame, tiebreakers: Sequence[str]
    ) -> DataFrame:
        """Grade all expanded ``rows`` of the split records, ordered by score and ``tiebreakers``."""
        ranked = rank_rows(rows, [desc(COMBINED), *tiebreakers]).rows
        split_offsets = accumulate((split.rows for split in self._split), initial=0)
        shifts = (
            when(s.holds_row(), s.before - offset)
            for s, offset in zip(self._split, split_offsets)
        )
        position = col("position") + coalesce(*shifts)
        return ranked.withColumn(GRADE, tile_label(position, self._total, self._labels))
