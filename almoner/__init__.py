"""Almoner: donor and prospect analytics on Apache Spark."""

from almoner.model.layers import build_layers, publish_all
from almoner.model.people import person_prospect_model
from almoner.model.scoring import affinity_score, propensity_score
from almoner.model.summaries import (
    engagement_summary,
    external_giving_summary,
    giving_summary,
)
from almoner.model.unified import unified_prospect_model
from almoner.plans.refresh import refresh_model
from almoner.rules import ScoringRules, Years
from almoner.session import build_session
from almoner.sources.readers import Sources, conform, read_sources
from almoner.sources.store import TableStore

__all__ = [
    "ScoringRules",
    "Sources",
    "TableStore",
    "Years",
    "affinity_score",
    "build_layers",
    "build_session",
    "conform",
    "engagement_summary",
    "external_giving_summary",
    "giving_summary",
    "person_prospect_model",
    "propensity_score",
    "publish_all",
    "read_sources",
    "refresh_model",
    "unified_prospect_model",
]
