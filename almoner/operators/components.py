"""Connected components by randomized contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, min_by, xxhash64

from almoner.operators.skew import find_hot_keys, salted_join, with_group_aggregates
from almoner.session import materialize_as_table

EDGES_PER_TASK = 250_000


def build_shared_key_edges(
    memberships: DataFrame, node_column: str, keys: Sequence[str]
) -> DataFrame:
    """Build edges (a, b) connecting all nodes that share a value of ``keys``.

    Each node links only to its key's minimum node, so n nodes give n - 1 edges instead of n^2.
    """
    with_min_node = with_group_aggregates(
        memberships.select(node_column, *keys), keys, {"a": F.min(node_column)}
    )
    return _deduplicate_edges(with_min_node.withColumnRenamed(node_column, "b"))


def with_component(
    nodes: DataFrame,
    node_column: str,
    edges: DataFrame,
    edges_per_task: int = EDGES_PER_TASK,
) -> DataFrame:
    """Add ``component``, the representative node of each connected component, to distinct ``nodes``.

    Each iteration maps every node to the lowest-hash node that any task finds connected to it,
    then relabels the edges. This is expected to remove a constant fraction of nodes regardless of
    topology, so even a long chain takes a logarithmic number of progressively cheaper iterations.
    Edges can be partitioned arbitrarily, so a high-degree node's edges need not be co-located. The
    first iteration uses the input partitioning; later ones coalesce to fit the remaining edges.
    """
    edges = materialize_as_table(edges)
    mappings = [materialize_as_table(_build_node_mapping(edges, 0, edges_per_task))]
    for seed in count(1):
        edges = materialize_as_table(
            _deduplicate_edges(_relabel_nodes(edges, ["a", "b"], mappings[-1]))
        )
        num_partitions = math.ceil(edges.count() / edges_per_task)
        if num_partitions:
            mappings.append(
                materialize_as_table(
                    _build_node_mapping(
                        edges.coalesce(num_partitions), seed, edges_per_task
                    )
                )
            )
        if num_partitions <= 1:
            break

    components = _compose_mappings(mappings).toDF(node_column, "component")
    return nodes.join(components, node_column, "left").withColumn(
        "component", coalesce("component", node_column)
    )


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Remove duplicate undirected edges and self-loops."""
    endpoints = least("a", "b").alias("a"), greatest("a", "b").alias("b")
    return edges.filter(col("a") != col("b")).select(*endpoints).distinct()


def _build_node_mapping(edges: DataFrame, seed: int, chunk_size: int) -> DataFrame:
    """Return (source, target) for each node connected to a lower-hash node within an edge chunk."""

    # Nested functions are serialized by value, so executors don't need this package installed.
    def contract_chunk(chunk: pa.Table) -> pa.Table:
        endpoints = pa.concat_arrays(
            chunk["a"].chunks + chunk["b"].chunks
        ).dictionary_encode()
        node_ids = endpoints.dictionary
        node_indices = endpoints.indices.to_numpy()
        hashes = np.empty(len(node_ids), dtype=np.int64)
        hashes[node_indices] = np.concatenate([chunk["hash_a"], chunk["hash_b"]])
        hash_order = np.argsort(hashes, kind="stable")
        a, b = np.split(np.argsort(hash_order)[node_indices], 2)
        root = np.arange(len(node_ids))
        while (root[a] != root[b]).any():
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while (root != root[root]).any():
                root = root[root]
        is_relabeled = root != np.arange(len(node_ids))
        return pa.table(
            {
                "source": node_ids.take(hash_order[is_relabeled]),
                "target": node_ids.take(hash_order[root[is_relabeled]]),
            }
        )

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= chunk_size:
                yield from contract_chunk(pa.Table.from_batches(buffer)).to_batches()
                buffer = []
        if buffer:
            yield from contract_chunk(pa.Table.from_batches(buffer)).to_batches()

    hashed = edges.withColumns(
        {f"hash_{endpoint}": xxhash64(lit(seed), endpoint) for endpoint in "ab"}
    )
    return (
        hashed.mapInArrow(contract_partition, edges.toDF("source", "target").schema)
        .groupBy("source")
        .agg(min_by("target", xxhash64(lit(seed), "target")).alias("target"))
    )


def _relabel_nodes(df: DataFrame, columns: list[str], mapping: DataFrame) -> DataFrame:
    """Apply ``mapping`` to the node IDs in ``columns``, leaving unmapped nodes unchanged."""
    relabeled = df
    for column in columns:
        lookup = mapping.toDF(column, "_target")
        relabeled = salted_join(
            relabeled, lookup, [column], hot_left=find_hot_keys(df, [column])
        )
        relabeled = relabeled.withColumn(column, coalesce("_target", column)).select(
            *df.columns
        )
    return relabeled


def _compose_mappings(mappings: list[DataFrame]) -> DataFrame:
    """Compose the per-iteration node mappings into one, starting from the last (smallest)."""
    composed = mappings[-1]
    for mapping in reversed(mappings[:-1]):
        unmatched = composed.join(mapping, "source", "left_anti")
        composed = materialize_as_table(
            _relabel_nodes(mapping, ["target"], composed).unionByName(unmatched)
        )
    return composed
