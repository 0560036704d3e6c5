"""SparkSession setup and helpers for checkpointing and concurrent job submission."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

_CREATED_DIRS: ContextVar[list[str]] = ContextVar("folders_made")


def build_session(
    master: str | None = None, extra_conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession tuned for this library. Any other session also works."""
    builder = SparkSession.builder.appName("almoner").config(
        map={
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            # AQE regenerates the plan description after each stage, even with the UI disabled.
            "spark.sql.ui.explainMode": "simple",
            # Recording the call site of every column makes wide plans slow to build.
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.sql.dataFrameQueryContext.enabled": "false",
            # One model run generates more classes than fit in the default 100-entry cache.
            "spark.sql.codegen.cache.maxEntries": "2000",
            # Prefer a shuffled hash join when every partition of one side is small at runtime.
            "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
            "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
            **(extra_conf or {}),
        }
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint directory, setting it on the SparkContext if needed.

    It must be configured except in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="almoner-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_checkpoint_path(spark: SparkSession) -> str:
    """Return a unique path under the checkpoint directory."""
    path = f"{get_checkpoint_dir(spark)}/almoner-{uuid.uuid4().hex}"
    _CREATED_DIRS.get([]).append(path)
    return path


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so that it survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_as_table(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Checkpoint ``df`` as Parquet so that the optimizer gets accurate size statistics.

    Prefer this to ``materialize`` in loops. A native checkpoint inherits its plan's size estimate,
    which every join multiplies. After a dozen iterations the number is so large it stalls planning.
    """
    path = new_checkpoint_path(df.sparkSession)
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def apply_checkpointed_steps(
    df: DataFrame,
    steps: Iterable[Callable[[DataFrame], DataFrame]],
    checkpoint_fn: Callable[[DataFrame], DataFrame] = materialize_as_table,
) -> DataFrame:
    """Apply ``steps`` in order, materializing each result with ``checkpoint_fn``.

    After each checkpoint, the earlier directories created by this call are deleted, so a long job
    only needs storage for two intermediate tables at a time.
    """
    with _track_checkpoint_dirs() as created_dirs:
        for step in steps:
            df = checkpoint_fn(step(df))
            _remove_oldest_dirs(df.sparkSession, created_dirs, keep=1)
    return df


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables written to the checkpoint directory within this context."""
    with _track_checkpoint_dirs() as created_dirs:
        try:
            yield
        finally:
            _remove_oldest_dirs(spark, created_dirs, keep=0)


@contextmanager
def _track_checkpoint_dirs() -> Iterator[list[str]]:
    """Track new checkpoint directories. Any that remain on exit pass to the enclosing context."""
    created_dirs: list[str] = []
    token = _CREATED_DIRS.set(created_dirs)
    try:
        yield created_dirs
    finally:
        _CREATED_DIRS.reset(token)
        _CREATED_DIRS.get([]).extend(created_dirs)


def _remove_oldest_dirs(
    spark: SparkSession, created_dirs: list[str], keep: int
) -> None:
    while len(created_dirs) > keep:
        path = spark._jvm.org.apache.hadoop.fs.Path(created_dirs.pop(0))
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, based on file sizes, without running a job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``action`` on each item concurrently, so straggler tasks don't leave the cluster idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions with ``map_concurrently`` and return their results in order."""
    return map_concurrently(spark, lambda action: action(), actions)
