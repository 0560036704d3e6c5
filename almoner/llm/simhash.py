"""Near-duplicate document detection using SimHash fingerprints and pivot distance tables.

For each distinct fingerprint, Hamming distances to fixed reference fingerprints (pivots) are
precomputed. By the triangle inequality, the largest difference between two fingerprints' pivot
distances is a lower bound on their distance, so candidate pairs are pruned on that bound and only
the remaining pairs are verified.

The table also drives candidate generation. One pivot is zero and 32 are disjoint bit pairs, so the
distance to one of those minus the distance to zero depends on only two bits. Fingerprints that
differ in k bits differ in at most k of these coordinates. The coordinates are split into groups,
and a fingerprint is assigned to one cell (hash bucket) per combination of k excluded groups, so
near duplicates always share a cell. Oversized cells are rebucketed with more groups to avoid an
all-pairs comparison within a large cluster of near duplicates.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    bit_count,
    col,
    explode,
    expr,
    get,
    greatest,
    isnull,
    lit,
    struct,
)
from xxhash import xxh64_intdigest

from almoner.llm.batches import iter_text_chunks, to_utf8_bytes
from almoner.llm.documents import document_key, staged, unique_column_name
from almoner.operators.components import with_component
from almoner.operators.skew import join_using, lookup_join, with_group_aggregates
from almoner.operators.stacking import union_by_name
from almoner.operators.tiling import tiled_join

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
CELL_ROWS = 500

_BIT_PAIRS = 32
_RANDOM_PIVOTS = 15
PIVOTS = (
    0,
    *(0b11 << 2 * pair for pair in range(_BIT_PAIRS)),
    *(xxh64_intdigest(b"pivot", seed) for seed in range(_RANDOM_PIVOTS)),
)
# Probability that two random bit pairs have the same number of set bits.
_RANDOM_MATCH_PROBABILITY = 3 / 8
_SHINGLES_PER_BATCH = 2**16


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's 64-bit fingerprint as the bitwise majority of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text shorter than a shingle
    is treated as one shingle. A text that is null or has no words has fingerprint zero.
    """

    @arrow_udf("long")
    def compute_fingerprints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in iter_text_chunks(batches):
            packed = b"".join(
                _fingerprint(doc, shingle_words) for doc in to_utf8_bytes(chunk)
            )
            yield pa.array(np.frombuffer(packed, np.int64))

    return compute_fingerprints(text)


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's doc_id, fingerprint and component_id (the smallest id in its component).

    Groups are the connected components of the graph linking fingerprints that differ in at most
    ``max_distance`` bits. The search is exact. Texts without words have fingerprint zero and are
    matched like any other. Duplicate rows are preserved, and sharing an id does not by itself link
    two rows. component_id is null only if every id in the component is null. Other columns are
    ignored, and empty input produces empty output.
    """
    clustered = _cluster_documents(docs, shingle_words, max_distance)
    return clustered.select(
        "document.doc_id",
        "fingerprint",
        col("leader.document.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per ``find_near_duplicate_groups`` group, choosing the smallest id."""
    key = unique_column_name(docs, "document")
    canonical_keys = (
        _cluster_documents(docs, shingle_words, max_distance)
        .select("leader.document")
        .distinct()
    )
    deduplicated = docs.withColumn(key, document_key()).dropDuplicates([key])
    return deduplicated.join(staged(canonical_keys).toDF(key), key, "left_semi").drop(
        key
    )


def find_hamming_pairs(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    max_cell_rows: int = CELL_ROWS,
) -> DataFrame:
    """Return all pairs a < b of distinct ``fingerprint`` values within ``max_distance`` bits.

    Cells with more than ``max_cell_rows`` rows are rebucketed. This affects how the work is
    distributed but not the result.
    """
    if not 0 <= max_distance < _BIT_PAIRS:
        raise ValueError(f"max_distance must be from 0 to {_BIT_PAIRS - 1}")
    pivots = np.array(PIVOTS, np.uint64).view(np.int64).tolist()
    distances = array(
        *(_hamming_distance(col("fingerprint"), lit(p)).cast("byte") for p in pivots)
    )
    distances_df = staged(
        fingerprints.select("fingerprint", distances.alias("distances"))
    )

    a, b = col("a"), col("b")
    differences = (F.abs(col("of_a")[i] - col("of_b")[i]) for i in range(len(PIVOTS)))
    is_candidate = (a < b) & (greatest(*differences) <= max_distance)
    is_match = is_candidate & (_hamming_distance(a, b) <= max_distance)

    def build_join_sides(df: DataFrame) -> tuple[DataFrame, DataFrame]:
        return df.toDF("cell", "a", "of_a"), df.toDF("cell", "b", "of_b")

    pair_dfs = []
    num_groups = _choose_group_count(distances_df.count(), max_distance)
    while num_groups < _BIT_PAIRS:
        bucketed = _assign_cells(distances_df, num_groups, max_distance)
        oversized_cells = staged(
            bucketed.groupBy("cell").count().filter(col("count") > max_cell_rows)
        )
        if oversized_cells.isEmpty():
            pair_dfs.append(
                join_using(*build_join_sides(bucketed), ["cell"], "inner", is_match)
            )
            break
        small_cell_rows = staged(
            lookup_join(bucketed, oversized_cells, ["cell"], "left_anti")
        )
        pair_dfs.append(
            join_using(*build_join_sides(small_cell_rows), ["cell"], "inner", is_match)
        )
        distances_df = staged(
            lookup_join(bucketed, oversized_cells, ["cell"], "left_semi")
            .drop("cell")
            .distinct()
        )
        num_groups *= 2
    else:
        # Cells cannot be split further, so spread any that are still oversized across tasks.
        finest_cells = _assign_cells(distances_df, _BIT_PAIRS, max_distance)
        pair_dfs.append(tiled_join(*build_join_sides(finest_cells), "cell", is_match))
    return union_by_name(pairs.select("a", "b") for pairs in pair_dfs).distinct()


def _fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    hashes = map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED))
    bit_counts, total = np.zeros(64, np.int64), 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), np.uint64)):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        total += len(batch)
    return np.packbits(2 * bit_counts > total).tobytes()


def _hamming_distance(a: Column, b: Column) -> Column:
    return bit_count(a.bitwiseXOR(b))


def _choose_group_count(num_fingerprints: int, max_distance: int) -> int:
    """Choose a group count that gives each fingerprint at most one expected collision per cell."""
    for num_groups in range(max_distance + 2, _BIT_PAIRS):
        coordinates_per_cell = _BIT_PAIRS * (num_groups - max_distance) / num_groups
        if num_fingerprints * _RANDOM_MATCH_PROBABILITY**coordinates_per_cell <= 1:
            return num_groups
    return _BIT_PAIRS


def _assign_cells(
    distances_df: DataFrame, num_groups: int, max_distance: int
) -> DataFrame:
    """Emit (cell, fingerprint, distances) for each combination of ``max_distance`` excluded groups.

    A cell key is the XOR of its groups' digests, so XORing a digest in again excludes that group.
    """
    coordinates = [
        f"distances[{1 + pair}] - distances[0]" for pair in range(_BIT_PAIRS)
    ]
    digests = (
        expr(f"xxhash64({n}, {', '.join(coordinates[n::num_groups])})")
        for n in range(num_groups)
    )
    exclusions = lit(list(map(list, combinations(range(num_groups), max_distance))))
    combined_digest = aggregate(
        "digests", lit(0).cast("long"), lambda acc, x: acc.bitwiseXOR(x)
    )
    cell = aggregate(
        "left_out", "whole", lambda acc, n: acc.bitwiseXOR(get("digests", n))
    )
    return (
        distances_df.withColumn("digests", array(*digests))
        .withColumn("whole", combined_digest)
        .withColumn("left_out", explode(exclusions.cast("array<array<int>>")))
        .select(cell.alias("cell"), "fingerprint", "distances")
    )


def _cluster_documents(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return (document, fingerprint, leader) per row. Equal fingerprints share one graph node."""
    fingerprint = simhash(col("text"), shingle_words).alias("fingerprint")
    fingerprinted = staged(docs.select(document_key().alias("document"), fingerprint))
    nulls_last_key = struct(isnull("document.doc_id").alias("lacks_id"), "document")
    nodes = staged(
        fingerprinted.groupBy("fingerprint").agg(F.min(nulls_last_key).alias("first"))
    )
    components = staged(
        with_component(nodes, "fingerprint", find_hamming_pairs(nodes, max_distance))
    )
    leaders = with_group_aggregates(
        components, ["component"], {"leader": F.min("first")}
    )
    return lookup_join(
        fingerprinted, leaders.select("fingerprint", "leader"), ["fingerprint"], "inner"
    )
