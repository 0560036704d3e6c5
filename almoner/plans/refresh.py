"""Full refresh of the model: five tables, six layers and five reports."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, lit, when

from almoner.codes import CONSTITUENT_ID
from almoner.model import reports
from almoner.model.layers import (
    LAYER_NAMES,
    SUMMARY_COLUMNS,
    publish_all,
    build_score_layers,
)
from almoner.model.summaries import Summaries, summarize
from almoner.operators.stacking import union_by_name
from almoner.rules import DEFAULT_RULES, ScoringRules
from almoner.session import map_concurrently, scratch_tables
from almoner.sources.constraints import require_ids
from almoner.sources.layout import Layout
from almoner.sources.readers import Sources, check_stored_schema, read_sources
from almoner.sources.schemas import SOURCE_TABLES
from almoner.sources.store import StagedWrite, TableStore

# Maps each report name to its builder function and input table or layer.
REPORTS = {
    "top_unassigned_prospects": (
        reports.top_unassigned_prospects,
        "unified_prospect_model",
    ),
    "grade_distribution": (reports.grade_distribution, "unified_prospect_model"),
    "giving_trend": (reports.giving_trend, "gift"),
    "type_performance": (reports.type_performance, "unified_prospect_model"),
    "high_capacity_unvisited": (
        reports.high_capacity_unvisited,
        "unified_prospect_model",
    ),
}
OBJECT_KINDS = {
    **{spec.name: "table" for spec in SOURCE_TABLES},
    **dict.fromkeys(LAYER_NAMES, "layer"),
    **dict.fromkeys(REPORTS, "report"),
}


def refresh_model(
    data_dir: str, store: TableStore, rules: ScoringRules = DEFAULT_RULES
) -> None:
    """Rebuild all sixteen objects in ``store`` from the tables in ``data_dir``.

    The commit is atomic, so readers see either the previous model or the new one, never a mix.
    The layers are then published as SQL views.
    """
    spark = store.spark
    map_concurrently(
        spark, lambda spec: check_stored_schema(spark, data_dir, spec), SOURCE_TABLES
    )
    sources = read_sources(spark, data_dir)
    require_ids(sources)
    store.commit(replace=stage_model(sources, store, rules).values())
    publish_layers(store)


def publish_layers(store: TableStore) -> None:
    """Register the current version of each stored layer as a SQL view in this session."""
    publish_all({name: store.read(name) for name in LAYER_NAMES})


def stage_model(
    sources: Sources, store: TableStore, rules: ScoringRules = DEFAULT_RULES
) -> dict[str, StagedWrite]:
    """Stage all sixteen objects, building each from the staged output of its dependencies."""
    writes = store.stage_all(sources._asdict())
    writes |= stage_layers(
        Sources.of(lambda spec: store.read_part(writes[spec.name])), store, rules
    )
    return writes | store.stage_all(
        {
            name: build(store.read_part(writes[source]))
            for name, (build, source) in REPORTS.items()
        }
    )


def stage_layers(
    sources: Sources,
    store: TableStore,
    rules: ScoringRules = DEFAULT_RULES,
    reusable_summaries: Iterable[StagedWrite] = (),
) -> dict[str, StagedWrite]:
    """Stage each of the six layers once, computing the scores from the staged summaries.

    ``reusable_summaries`` are not recomputed, so they must come from the same sources and rules.
    """
    reused = {write.table: write for write in reusable_summaries}
    named_dfs = zip(SUMMARY_COLUMNS, summarize(sources, rules))
    staged = reused | store.stage_all(
        {name: df for name, df in named_dfs if name not in reused}
    )
    unprojected = (staged[name]._replace(layout=Layout()) for name in SUMMARY_COLUMNS)
    summaries = Summaries(*map(store.read_part, unprojected))
    projected = {
        name: write._replace(layout=Layout(shown=SUMMARY_COLUMNS[name]))
        for name, write in staged.items()
    }
    with scratch_tables(store.spark):
        return projected | store.stage_all(
            build_score_layers(sources, summaries, rules)
        )


def model_inventory(store: TableStore) -> DataFrame:
    """Return the row count and distinct constituent count of each stored model object."""

    def get_labeled_rows(name: str, kind: str) -> DataFrame:
        df = store.read(name)
        has_people = CONSTITUENT_ID in df.columns
        rows = df.select(lit(1).alias("row"), *([CONSTITUENT_ID] if has_people else []))
        # Add an uncounted placeholder row so that empty objects still appear in the inventory.
        placeholder = store.spark.range(0, 1, 1, 1).select()
        labels = {
            "object_name": lit(name),
            "kind": lit(kind),
            "has_people": lit(has_people),
        }
        return union_by_name([rows, placeholder]).withColumns(labels)

    return (
        union_by_name(
            get_labeled_rows(name, kind) for name, kind in OBJECT_KINDS.items()
        )
        .groupBy("object_name", "kind", "has_people")
        .agg(
            count("row").alias("row_count"),
            when(col("has_people"), count_distinct(CONSTITUENT_ID)).alias(
                "constituents"
            ),
        )
        .drop("has_people")
    )
