"""Exact deduplication using an extendible hash index in shared storage (Fagin et al., 1979).

The leading bits of a text's hash select a directory slot, which points to a bucket. An overflowing
bucket is split on its next bit, doubling the directory if its local depth equals the global depth.
Each bucket therefore covers one key range and is processed by a single task, which chains hash
collisions, compares texts byte for byte, and writes the bucket's file.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    length,
    lit,
    posexplode,
    sha2,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from almoner.llm.batches import CHUNK_BYTES, iter_document_chunks
from almoner.llm.documents import staged, text_or_empty
from almoner.operators.skew import find_hot_keys, salted_join
from almoner.session import new_checkpoint_path, shuffle_partitions

KEY_BITS = 63
BUCKET_BYTES = 64 * 2**20
# Caps the broadcast directory at 16 MB, enough to address 256 TB of full buckets.
MAX_DEPTH = 22

_ENTRY_SCHEMA = "bucket int, key long, text binary, keep_id long, group_size long"
_CHAINED_ENTRY_SCHEMA = f"{_ENTRY_SCHEMA}, link int"
_CHAINED_ARROW_TYPES = (
    pa.int32(),
    pa.int64(),
    pa.binary(),
    pa.int64(),
    pa.int64(),
    pa.int32(),
)


@dataclass(frozen=True)
class HashDirectory:
    """A mapping from 2**``depth`` slots to buckets. Buckets are numbered in key order."""

    depth: int
    buckets: np.ndarray

    @classmethod
    def after_splitting(cls, splits: Iterable[tuple[int, int]]) -> HashDirectory:
        """Build a directory from one bucket by applying each (local depth, key prefix) split."""
        depth = 0
        local_depths = np.zeros(1, dtype=np.int64)
        for local_depth, prefix in sorted(splits):
            if local_depth == depth:
                depth = depth + 1
                local_depths = np.repeat(local_depths, 2)
            n_slots = 1 << (depth - local_depth)
            local_depths[prefix * n_slots : (prefix + 1) * n_slots] = local_depth + 1
        is_bucket_start = np.arange(1 << depth) % (1 << (depth - local_depths)) == 0
        return cls(depth, np.cumsum(is_bucket_start, dtype=np.int32) - 1)


def exact_duplicates(
    docs: DataFrame,
    index_dir: str | None = None,
    bucket_bytes: int = BUCKET_BYTES,
    key_bits: int = KEY_BITS,
) -> DataFrame:
    """Flag exact duplicates, returning doc_id, keep_id, group_size, kept and text_sha256 per row.

    Texts are compared byte for byte, with null treated as empty. The largest doc_id in each group
    is kept. Every row counts towards group_size, so a duplicated row counts twice, and both copies
    are kept if its id is the largest. A null id is kept only if all ids in its group are null.
    Other columns are ignored, and empty input returns no rows.

    The index is written to ``index_dir``, which must not exist, or to shared storage by default.
    It holds each distinct text once with its keep_id, so it is also the deduplicated corpus.
    Reducing ``key_bits`` lengthens collision chains but never changes the result.
    """
    spark = docs.sparkSession
    text = text_or_empty().cast("binary")
    keyed_df = docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        shiftrightunsigned(xxhash64(text), 64 - key_bits).alias("key"),
        text.alias("text"),
    )
    sizes_df = staged(keyed_df.select("key", length("text").alias("bytes")))
    directory = plan_directory(sizes_df, bucket_bytes, key_bits)
    index_dir = index_dir or new_checkpoint_path(spark)
    _build_bucketed_index(keyed_df, directory, key_bits).write.parquet(index_dir)
    index_df = spark.read.schema(_CHAINED_ENTRY_SCHEMA).parquet(index_dir)

    # Indexing already compared all bytes, so a text matching no later link is its chain's head.
    # Stage the later links so that Spark's size estimate reflects how few there are.
    collisions_df = staged(
        index_df.filter(col("link") > 0).select("key", "text", "link")
    )
    members_df = keyed_df.join(collisions_df, ["key", "text"], "left").select(
        "doc_id",
        "key",
        coalesce("link", lit(0)).alias("own_link"),
        sha2("text", 256).alias("text_sha256"),
    )
    joined_df = salted_join(
        members_df,
        index_df.select("key", "link", "keep_id", "group_size"),
        ["key"],
        "inner",
        hot_left=find_hot_keys(sizes_df, ["key"]),
        condition=col("link") == col("own_link"),
    )
    is_kept = col("doc_id").eqNullSafe(col("keep_id")).alias("kept")
    return joined_df.select("doc_id", "keep_id", "group_size", is_kept, "text_sha256")


def plan_directory(
    sizes: DataFrame, bucket_bytes: int, key_bits: int = KEY_BITS
) -> HashDirectory:
    """Plan the hash directory from text ``sizes`` (key, bytes), counting duplicates once.

    Bucket capacity is reduced below ``bucket_bytes`` when needed to use the available parallelism.
    Collects one row per split to the driver, fewer than 2**MAX_DEPTH in total.
    """
    max_depth = min(MAX_DEPTH, key_bits)
    size_aggs = F.sum("keys").alias("keys"), F.sum("bytes").alias("bytes")
    slots_df = staged(
        sizes.groupBy("key")
        .agg(lit(1).alias("keys"), F.max("bytes").alias("bytes"))
        .groupBy(shiftright("key", key_bits - max_depth).alias("slot"))
        .agg(*size_aggs)
    )
    total_bytes = slots_df.agg(F.sum("bytes")).first()[0] or 0
    capacity = min(
        bucket_bytes, 2 * total_bytes // shuffle_partitions(sizes.sparkSession)
    )
    prefixes = array(
        *(shiftright("slot", max_depth - depth) for depth in range(max_depth))
    )
    splits = (
        slots_df.select("keys", "bytes", posexplode(prefixes).alias("depth", "prefix"))
        .groupBy("depth", "prefix")
        .agg(*size_aggs)
        .filter((col("bytes") > capacity) & (col("keys") > 1))
        .toArrow()
    )
    return HashDirectory.after_splitting(
        zip(splits["depth"].to_pylist(), splits["prefix"].to_pylist())
    )


def _build_bucketed_index(
    keyed_df: DataFrame, directory: HashDirectory, key_bits: int
) -> DataFrame:
    """Build the index with one partition per bucket, sorted by key."""
    broadcast_buckets = keyed_df.sparkSession.sparkContext.broadcast(directory.buckets)
    unused_bits = key_bits - directory.depth

    def combine_and_assign_buckets(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Pre-aggregate duplicates per batch to limit hot-key skew, then assign buckets."""
        for batch in batches:
            grouped = pa.table(batch).group_by(["key", "text"], use_threads=False)
            merged = grouped.aggregate([("doc_id", "max"), ([], "count_all")])
            entries = {
                "bucket": broadcast_buckets.value[
                    merged["key"].to_numpy() >> unused_bits
                ],
                "key": merged["key"],
                "text": merged["text"],
                "keep_id": merged["doc_id_max"],
                "group_size": merged["count_all"],
            }
            yield from pa.table(entries).to_batches()

    return (
        keyed_df.mapInArrow(combine_and_assign_buckets, _ENTRY_SCHEMA)
        .repartitionById(int(directory.buckets[-1]) + 1, "bucket")
        .sortWithinPartitions("key")
        .mapInArrow(_deduplicate_bucket, _CHAINED_ENTRY_SCHEMA)
    )


def _deduplicate_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate a key-sorted bucket, buffering one collision chain and output batch at a time."""
    entries = (
        entry for chunk in iter_document_chunks(batches) for entry in chunk.to_pylist()
    )
    buffer, buffer_bytes = [], 0
    for _, key_entries in groupby(entries, itemgetter("key")):
        for entry in _build_collision_chain(key_entries):
            buffer.append(entry)
            buffer_bytes += len(entry["text"])
        if buffer_bytes >= CHUNK_BYTES:
            yield _to_record_batch(buffer)
            buffer, buffer_bytes = [], 0
    if buffer:
        yield _to_record_batch(buffer)


def _build_collision_chain(entries: Iterable[dict]) -> list[dict]:
    """Merge entries with the same hash key into a chain with one link per distinct text."""
    chain: list[dict] = []
    for entry in entries:
        link = next((link for link in chain if link["text"] == entry["text"]), None)
        if link is None:
            chain.append({**entry, "link": len(chain)})
        else:
            link["group_size"] += entry["group_size"]
            link["keep_id"] = max(
                {link["keep_id"], entry["keep_id"]} - {None}, default=None
            )
    return chain


def _to_record_batch(entries: list[dict]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(
        entries, pa.schema(zip(entries[0], _CHAINED_ARROW_TYPES))
    )
