"""Scoring model configuration: fiscal year windows, thresholds and point values."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import col, explode, lit, sequence


@dataclass(frozen=True)
class Years:
    """An inclusive range of July-June fiscal years, each named for the year it ends in."""

    first: int
    last: int

    def __post_init__(self) -> None:
        if self.first > self.last:
            raise ValueError(
                f"a span of years cannot run from {self.first} back to {self.last}"
            )

    def __iter__(self) -> Iterator[int]:
        return iter(range(self.first, self.last + 1))

    def __len__(self) -> int:
        return self.last - self.first + 1

    @property
    def first_day(self) -> date:
        return date(self.first - 1, 7, 1)

    @property
    def last_day(self) -> date:
        return date(self.last, 6, 30)

    def contains(self, column: str = "fiscal_year") -> Column:
        """Return whether the year in ``column`` is in the range, or null for a null year."""
        return col(column).between(self.first, self.last)

    def each(self) -> Column:
        """Return an expression that explodes each row into one row per year in the range."""
        return explode(sequence(lit(self.first), lit(self.last)))

    def shifted(self, offset: int) -> Years:
        return Years(self.first + offset, self.last + offset)


# (minimum value, points) pairs. The highest threshold met determines the points.
Tiers = tuple[tuple[int, int], ...]


@dataclass(frozen=True)
class ScoringRules:
    """Windows, thresholds and point values for the affinity and propensity scores."""

    # Affinity: attachment to the institution.
    recent_giving_years: Years = Years(2015, 2016)
    consistency_years: Years = Years(2010, 2016)
    recent_visit_years: Years = Years(2014, 2016)
    major_points: int = 3
    leadership_points: int = 2
    annual_points: int = 1
    consistency_tiers: Tiers = ((5, 2), (3, 1))
    type_points: tuple[tuple[str, int], ...] = (
        ("Alumni UG", 3),
        ("Alumni Grad", 2),
        ("Parent", 1),
    )
    declined_points: int = -2

    # Propensity: giving to other organizations.
    recent_external_from: int = 2011
    external_amount_tiers: Tiers = ((10_000, 2), (1_000, 1))
    broad_giving_organizations: int = 5
    frequent_giving_gifts: int = 10
    large_gift_bonus: Tiers = ((10_000, 2),)
    higher_ed_count_bonus: Tiers = ((10, 1),)

    @property
    def scoring_year(self) -> int:
        """The reference fiscal year for the lookback windows."""
        return self.recent_giving_years.last

    def as_of(self, fiscal_year: int) -> ScoringRules:
        """Return a copy with all windows shifted so that ``fiscal_year`` is the scoring year."""
        offset = fiscal_year - self.scoring_year
        return replace(
            self,
            recent_giving_years=self.recent_giving_years.shifted(offset),
            consistency_years=self.consistency_years.shifted(offset),
            recent_visit_years=self.recent_visit_years.shifted(offset),
            recent_external_from=self.recent_external_from + offset,
        )


DEFAULT_RULES = ScoringRules()

# Report defaults: the campaign period, the current fiscal year, and the minimum rating that
# counts as high capacity.
CAMPAIGN = Years(2008, 2017)
CURRENT_FISCAL_YEAR = 2018
HIGH_CAPACITY = 500_000
