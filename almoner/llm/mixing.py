"""Weighted source mixing using pivotal dependent rounding (Deville and Tillé, 1998).

A source's target gives all of its documents the same fractional copy count. Rounding each count
independently would let the source drift from its target. Instead, documents are paired and mass
(in words) is randomly transferred between them until one has an integer count; the other is then
paired with the next document. This preserves the total and each document's expected count. The
implementation uses only native Spark expressions.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_repeat,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    regexp_count,
    shiftrightunsigned,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from almoner.llm.documents import (
    WORD_PATTERN,
    staged,
    text_hash,
    text_or_empty,
    unique_column_name,
    join_document_results,
)
from almoner.operators.ranking import rank_rows
from almoner.operators.skew import lookup_join
from almoner.operators.stacking import union_by_name

FAN_IN = 64
PLAN_COLUMNS = ("size", "source_size", "target", "copies", "taken")


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Return (source, weight) by cycling ``pattern`` over the sorted sources, nulls last."""
    sources = rank_rows(
        docs.select("source").distinct(), [asc_nulls_last("source")]
    ).rows
    weight_index = ((col("position") - 1) % len(pattern)).cast("int")
    return sources.select(
        "source", lit([float(w) for w in pattern])[weight_index].alias("weight")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    scale: float = 1.0,
    max_epochs: int = 2,
    seed: int = 0,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Add the sampling plan columns: copies and the word counts size, source_size, target, taken.

    A budget of ``scale`` times the total word count is allocated across sources by ``weights``
    (source, weight). Each target is capped at ``max_epochs`` times the source size, and the excess
    is redistributed to the other sources. Documents are sampled whole, and each source deviates
    from its target by at most half a document. The plan is deterministic for the given rows and
    ``seed``, regardless of row order or partitioning.

    Null is treated as its own source, and sources without a positive weight are not sampled. Null
    or blank text has size 0 and no copies. Rows with the same source, id and text all count toward
    the totals but are rounded as one document. All rows and other columns are preserved.
    """
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    word_count = (
        regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long").alias("size")
    )
    units = staged(
        docs.groupBy("source", "doc_id", text_hash(), word_count)
        .count()
        .select(
            struct("source", "doc_id", "text_hash").alias("unit"),
            struct("source").alias("pool"),
            "size",
            (col("size") * col("count")).alias("words"),
        )
    )
    targets = _compute_source_targets(units, weights, scale, max_epochs)
    sampling_rate = when(col("size") > 0, col("target") / col("source_size")).otherwise(
        0.0
    )
    units_with_rates = lookup_join(units, targets, ["pool"], "inner").withColumn(
        "rate", sampling_rate
    )

    max_source_units = targets.agg(F.max("units")).first()[0] or 0
    rounded_up = _sample_extra_copies(
        units_with_rates, max_source_units, seed, fan_in
    ).withColumn("extra", lit(1))
    plan = (
        units_with_rates.join(rounded_up, "unit", "left")
        .withColumn("copies", (floor("rate") + coalesce("extra", lit(0))).cast("int"))
        .withColumn("taken", col("size") * col("copies"))
        .select("unit", struct(*PLAN_COLUMNS).alias("plan"))
    )
    return join_document_results(
        docs,
        staged(plan),
        lambda doc_plan: {name: doc_plan[name] for name in PLAN_COLUMNS},
        key=struct("source", "doc_id", text_hash()),
    )


def resample_by_plan(plan: DataFrame) -> DataFrame:
    """Build the mixed dataset by repeating each row of the plan ``copies`` times."""
    copy_col = unique_column_name(plan, "copy")
    return plan.withColumn(copy_col, explode(array_repeat(lit(0), "copies"))).drop(
        copy_col
    )


def _compute_source_targets(
    units: DataFrame, weights: DataFrame, scale: float, max_epochs: int
) -> DataFrame:
    """Return one (pool, units, source_size, target) row per source.

    All sources below their cap get the same number of words per unit of weight. Each iteration
    increases that number by redistributing the excess from capped sources. This is Newton's method
    on a concave function, so it converges in a few aggregations for any number of sources.
    """
    # Sum as decimals so the result does not depend on row order.
    weight_sum = F.sum(col("weight").cast("decimal(38, 18)")).alias("weight")
    source_weights = (
        weights.groupBy(struct("source").alias("pool"))
        .agg(weight_sum)
        .filter("weight > 0")
    )
    source_stats = staged(
        units.groupBy("pool")
        .agg(F.count("*").alias("units"), F.sum("words").alias("source_size"))
        .join(source_weights, "pool", "left")
    )
    size = col("source_size")
    weight = zeroifnull(col("weight").cast("double"))
    cap = size * float(max_epochs)
    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight >= cap
        total_words, capped_words, uncapped_weight = source_stats.agg(
            F.sum(size),
            F.sum(when(is_capped, size)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if not uncapped_weight:
            break
        next_estimate = (
            scale * total_words - max_epochs * (capped_words or 0)
        ) / float(uncapped_weight)
        if next_estimate <= words_per_weight:
            break
        words_per_weight = next_estimate
    return source_stats.withColumn(
        "target", least(cap, weight * words_per_weight)
    ).drop("weight")


def _sample_extra_copies(
    units_with_rates: DataFrame, max_source_units: int, seed: int, fan_in: int
) -> DataFrame:
    """Return the sampling units whose copy count is rounded up to floor(rate) + 1.

    Runs a tree reduction per source. Each node takes about ``fan_in`` fractional units, rounds all
    but one and passes that one to its parent. The unit left at the root is rounded to the nearest
    integer.
    """
    fraction = col("rate") - floor("rate")
    pending = units_with_rates.filter(fraction > 0).select(
        "pool",
        pmod(xxhash64(lit(seed), "unit"), ceil(col("units") / fan_in)).alias("node"),
        struct("words", "unit", (fraction * col("words")).alias("mass")).alias("open"),
    )
    selected_by_level = []
    for level in count(1):
        # Sort the largest documents first so they can be paired with the most other documents.
        members = sort_array(collect_list("open"), asc=False).alias("members")
        nodes = pending.groupBy("pool", "node").agg(members)
        sampling_result = _run_pivotal_sampling(
            col("members"), xxhash64(lit(seed), lit(level))
        )
        nodes = staged(nodes.select("pool", "node", sampling_result.alias("settled")))
        selected_by_level.append(nodes.select(explode("settled.full").alias("unit")))
        parent = floor(col("node") / fan_in).alias("node")
        pending = nodes.select("pool", parent, "settled.open")
        if fan_in**level >= max_source_units:
            break
    selected_at_root = pending.filter(2 * col("open.mass") >= col("open.words")).select(
        "open.unit"
    )
    return union_by_name([*selected_by_level, selected_at_root])


def _run_pivotal_sampling(members: Column, seed: Column) -> Column:
    """Round a node's members pairwise and return (open: pending member, full: units rounded up)."""

    def make_state(pending: Column, selected: Column) -> Column:
        return struct(pending.alias("open"), selected.alias("full"))

    def round_pair(state: Column, candidate: Column) -> Column:
        pivot = state["open"]
        total_mass = pivot["mass"] + candidate["mass"]

        def transfer_mass(donor: Column, recipient: Column) -> Column:
            excess = total_mass - recipient["words"]
            selected = array_append(state["full"], recipient["unit"])
            return when(
                excess >= 0, make_state(donor.withField("mass", excess), selected)
            ).otherwise(
                make_state(recipient.withField("mass", total_mass), state["full"])
            )

        # The pivot gets its maximum or minimum mass, with probabilities that preserve its mean.
        max_mass = least(pivot["words"], total_mass)
        min_mass = greatest(total_mass - candidate["words"], lit(0.0))
        uniform_draw = (
            shiftrightunsigned(xxhash64(seed, candidate["unit"]), 11) / 2.0**53
        )
        pivot_gains_mass = (
            uniform_draw * (max_mass - min_mass) < pivot["mass"] - min_mass
        )
        return when(pivot_gains_mass, transfer_mass(candidate, pivot)).otherwise(
            transfer_mass(pivot, candidate)
        )

    initial_state = make_state(members[0], F.slice(members["unit"], 1, 0))
    return aggregate(F.slice(members, 2, F.size(members)), initial_state, round_pair)
