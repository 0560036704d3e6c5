"""Column descriptions for the tables and layers. A column name has the same meaning everywhere."""

from __future__ import annotations

from almoner.model.unified import REPORTING_NAMES
from almoner.rules import ScoringRules, Tiers, Years

_SOURCE_COLUMNS = {
    "constituent_id": "The person's id in the donor database.",
    "first_name": "Given name.",
    "last_name": "Family name.",
    "full_name": "First and last name with a space between; null if either is.",
    "class_year": "Year of graduation.",
    "degree_type": "The kind of degree earned.",
    "constituent_type": "How the person is connected to the institution.",
    "primary_email": "Preferred email address.",
    "city": "City of residence.",
    "state": "State of residence, as two letters.",
    "is_deceased": "Whether the person has died. Only those known not to have are scored.",
    "is_disqualified": "Whether the person must not be approached. Only false is scored.",
    "research_rating": "Giving capacity as research labels it.",
    "research_rating_amt": "Giving capacity as a hand-kept amount.",
    "affiliation_flag": "Whether the person belongs to a club, board or committee.",
    "created_at": "When the row was entered.",
    "updated_at": "When the person's record last changed.",
    "gift_id": "The gift's id, shared by its soft credits, instalments and reversals.",
    "gift_date": "The day of the gift.",
    "fiscal_year": "The hand-kept July-June fiscal year, named for the year it ends in.",
    "gift_amount": "The amount credited; negative for a reversal.",
    "gift_level": "The gift's size class, as entered.",
    "fund_code": "The code of the fund that receives the gift.",
    "fund_name": "The name of the fund that receives the gift.",
    "gift_type": "Whether the gift is outright, a pledge or a bequest.",
    "is_hard_credit": "Whether the person is the legal donor. Only these rows count as giving.",
    "engagement_id": "The contact's id.",
    "engagement_type": "The kind of contact, such as a personal visit or a declined opportunity.",
    "engagement_date": "The day of the contact.",
    "staff_name": "Who made the contact.",
    "notes": "The contact report.",
    "ext_gift_id": "The id of a gift to another organization.",
    "organization_name": "The organization that received the gift.",
    "org_category": "The kind of organization.",
    "low_gift_amount": "The bottom of the reported range.",
    "high_gift_amount": "The top of the reported range, at which the model values the gift.",
    "gift_year": "The calendar year of the outside gift.",
    "is_nonprofit": "Whether the organization is a nonprofit.",
    "assignment_id": "The assignment's id.",
    "assigned_to": "The gift officer.",
    "assignment_date": "The day of the assignment.",
    "status": "Whether the assignment is active, inactive or only earmarks a prospect.",
    "stage": "How far the officer has come with the prospect.",
    "prospect_grade": "A to D: the officer's opinion on an assignment, the quartile in the model.",
}
_SUMMARY_COLUMNS = {
    "total_gift_count": "The number of different hard-credit gifts.",
    "giving_years": "The number of fiscal years with a gift.",
    "lifetime_giving": "The sum over all hard-credit gift rows.",
    "largest_gift": "The largest hard-credit amount.",
    "avg_gift": "The mean over the hard-credit gift rows that have an amount.",
    "first_giving_fy": "The first fiscal year with a gift.",
    "most_recent_fy": "The latest fiscal year with a gift.",
    "has_major_gift": "1 for a major gift in any year, else 0.",
    "has_leadership_gift": "1 for a leadership gift in any year, else 0.",
    "has_annual_gift": "1 for an annual gift in any year, else 0.",
    "total_engagements": "The number of different contacts, declined opportunities included.",
    "total_visits": "The number of different personal visits.",
    "most_recent_engagement_fy": "The latest fiscal year with a contact.",
    "engagement_years": "The number of fiscal years with a contact.",
    "total_ext_gifts": "The number of different outside gifts.",
    "total_orgs_supported": "The number of different organization names given to.",
    "most_recent_ext_gift_year": "The latest calendar year with an outside gift.",
    "total_ext_giving_high": "The sum over all outside gift rows, each at the top of its range.",
    "largest_ext_gift": "The largest outside gift, at the top of its range.",
    "higher_ed_gift_count": "The number of different outside gifts to higher education.",
    "has_nonprofit_affiliation": "1 for an outside gift to a nonprofit, else 0.",
}


def column_descriptions(rules: ScoringRules) -> dict[str, str]:
    """Return descriptions keyed by column name, using the windows and points from ``rules``."""
    descriptions = _SOURCE_COLUMNS | _SUMMARY_COLUMNS | _rule_columns(rules)
    aliases = {
        **REPORTING_NAMES,
        "status": "assignment_status",
        "stage": "prospect_stage",
    }
    return descriptions | {alias: descriptions[name] for name, alias in aliases.items()}


def _rule_columns(rules: ScoringRules) -> dict[str, str]:
    recent_gift = (
        f"1 for a gift in {_format_year_range(rules.recent_giving_years)}, else 0."
    )
    recent_visit = f"1 for a personal visit in {_format_year_range(rules.recent_visit_years)}, else 0."
    recent_external = (
        f"1 for an outside gift in {rules.recent_external_from} or later, else 0."
    )
    broad_giving = f"1 for gifts to {rules.broad_giving_organizations} or more organizations, else 0."
    frequent_giving = (
        f"1 for {rules.frequent_giving_gifts} or more outside gifts, else 0."
    )
    campaign_years = (
        f"years with a gift in {_format_year_range(rules.consistency_years)}"
    )
    points_by_type = ", ".join(
        f"{points} for {kind}" for kind, points in rules.type_points
    )
    return {
        "recent_giver_flag": recent_gift,
        "recent_visit_flag": recent_visit,
        "recent_ext_giver_flag": recent_external,
        "broad_giving_flag": broad_giving,
        "high_frequency_flag": frequent_giving,
        "campaign_giving_years": f"The number of {campaign_years}.",
        "amount_score": f"By the highest level ever given: {rules.major_points} for major,"
        f" {rules.leadership_points} for leadership, {rules.annual_points} for annual, else 0.",
        "consistency_score": f"By the {campaign_years}: {_format_tiers(rules.consistency_tiers)}, else 0.",
        "constituent_score": f"By constituent type: {points_by_type}, else 0.",
        "recency_score": recent_gift,
        "visit_score": "1 for a personal visit in any year, else 0.",
        "recent_visit_score": recent_visit,
        "affiliation_score": "1 for belonging to a club, board or committee, else 0.",
        "declined_opp_penalty": f"{rules.declined_points} for any declined opportunity, else 0.",
        "total_affinity_score": "Attachment to the institution: the sum of its eight components.",
        "ext_amount_score": "By the largest outside gift:"
        f" {_format_tiers(rules.external_amount_tiers)}, else 0.",
        "ext_recency_score": recent_external,
        "ext_spread_score": broad_giving,
        "ext_frequency_score": frequent_giving,
        "nonprofit_affiliation_score": _SUMMARY_COLUMNS["has_nonprofit_affiliation"],
        "higher_ed_bonus_score": "By the largest outside gift of any category:"
        f" {_format_tiers(rules.large_gift_bonus)}; else by the number of gifts to higher education:"
        f" {_format_tiers(rules.higher_ed_count_bonus)}; else 0.",
        "total_propensity_score": "Inclination to give: the sum of its six components.",
        "combined_score": "The mean of the affinity and propensity totals.",
    }


def _format_year_range(years: Years) -> str:
    return f"fiscal {years.first} to {years.last}"


def _format_tiers(tiers: Tiers) -> str:
    return ", ".join(
        f"{points} from {threshold:,}"
        for threshold, points in sorted(tiers, reverse=True)
    )
