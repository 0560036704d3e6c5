"""Split Arrow batches into chunks so that task memory does not grow with the batch size."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

Rows = TypeVar("Rows", pa.Array, pa.RecordBatch)

CHUNK_BYTES = 2**21

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the session's Arrow batch size to two chunks, unless it is already configured.

    Spark's default suits narrow rows. With text columns, each worker and the JVM hold several
    copies of a large batch and retain that memory while idle.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, 2 * CHUNK_BYTES)


def runs(rows: Rows, labels: np.ndarray) -> Iterator[Rows]:
    """Yield a slice of ``rows`` for each run of consecutive equal ``labels``."""
    if len(rows):
        bounds = [0, *(np.flatnonzero(labels[1:] != labels[:-1]) + 1), len(rows)]
        for start, stop in zip(bounds, bounds[1:]):
            yield rows.slice(start, stop - start)


def iter_chunks(
    rows: Rows, sizes: pa.Array, limit: int = CHUNK_BYTES
) -> Iterator[Rows]:
    """Yield chunks of whole rows whose total ``sizes`` exceed ``limit`` by at most one row."""
    return runs(rows, lengths_to_offsets(sizes.fill_null(0).to_numpy())[:-1] // limit)


def iter_text_chunks(batches: Iterable[pa.Array]) -> Iterator[pa.Array]:
    """Yield chunks of a text column, replacing nulls with empty strings."""
    for texts in batches:
        for chunk in iter_chunks(texts, pc.binary_length(texts)):
            yield chunk.fill_null("")
    pa.default_memory_pool().release_unused()


def iter_document_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield chunks of record batches, sized by the byte length of their ``text`` column."""
    for batch in batches:
        yield from iter_chunks(batch, pc.binary_length(batch["text"]))
    pa.default_memory_pool().release_unused()


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Convert texts to bytes, whose ``split`` and ``lower`` handle only ASCII whitespace and letters."""
    return texts.cast(pa.large_binary()).to_pylist()


def lengths_to_offsets(lengths: Iterable[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def build_list_array(
    offsets: np.ndarray, values: np.ndarray | pa.Array
) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
