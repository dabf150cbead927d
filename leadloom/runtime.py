"""Spark session setup, intermediate results in the shared directory, and task sizing."""

import math
import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, nullcontext
from contextvars import ContextVar, copy_context

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from leadloom.sources.files import Location

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Task size bounds for work that is expensive per row.
MIN_TASK_ROWS, MAX_TASK_ROWS = 1_000, 200_000
MIN_TASK_BYTES = 64 * 1024
# For work that is cheap per row, inputs up to this size are not worth parallelizing.
SINGLE_TASK_MAX_BYTES = 4 * 1024 * 1024
# Spark's default minimum file split size.
_MIN_FILE_SPLIT_BYTES = 4 * 1024 * 1024

_staged_folders: ContextVar[list[Location]] = ContextVar("staged_folders")


def build_session(
    app_name: str = "leadloom", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. The master, memory and shuffle partition count are left to the deployment."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        "spark.checkpoint.compress": "true",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
        # Streaming state never expires, so store it on disk rather than on the heap.
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }
    return (
        SparkSession.builder.appName(app_name)
        .config(map=defaults | (settings or {}))
        .getOrCreate()
    )


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured by ``spark.checkpoint.dir``.

    The setting is optional only in local mode, where it defaults to a temporary directory.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if shared_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="leadloom-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_workspace(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return (
        f"{get_shared_folder(spark).rstrip('/')}/leadloom/{prefix}-{uuid.uuid4().hex}"
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to truncate the lineage. The checkpoint survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def stage(
    rows: DataFrame,
    spark: SparkSession | None = None,
    *,
    release_shuffles: bool = False,
) -> DataFrame:
    """Materialize ``rows`` as Parquet so that downstream joins are planned with accurate size statistics.

    The result is bound to ``spark`` if given, and otherwise to the session of ``rows``. With
    ``release_shuffles``, Spark deletes the query's shuffle files as soon as the write completes.
    """
    spark = spark or rows.sparkSession
    staging_dir = Location(spark, new_workspace(spark, "staged"))
    with (
        _override_conf(rows.sparkSession, _SHUFFLE_CLEANUP_SETTING, "true")
        if release_shuffles
        else nullcontext()
    ):
        rows.write.parquet(staging_dir.uri)
    _staged_folders.get([]).append(staging_dir)
    return spark.read.schema(rows.schema).parquet(staging_dir.uri)


def stage_with_counts(
    rows: DataFrame, *conditions: str, release_shuffles: bool = False
) -> tuple[DataFrame, *tuple[int, ...]]:
    """Stage ``rows`` and also return the total row count and a count per SQL condition, observed during the write."""
    count_exprs = (f"count_if({condition})" for condition in ("true", *conditions))
    staged_df, *counts = stage_with_metrics(
        rows, *count_exprs, release_shuffles=release_shuffles
    )
    return staged_df, *(count or 0 for count in counts)


def stage_with_metrics(
    rows: DataFrame, *aggregates: str, release_shuffles: bool = False
) -> tuple[DataFrame, *tuple[object, ...]]:
    """Stage ``rows`` and also return SQL aggregates observed during the write. They may be None for empty input."""
    observation = Observation()
    metric_cols = [
        F.expr(f"{aggregate} AS n{i}") for i, aggregate in enumerate(aggregates)
    ]
    staged_df = stage(
        rows.observe(observation, *metric_cols), release_shuffles=release_shuffles
    )
    return staged_df, *(observation.get.get(f"n{i}") for i in range(len(metric_cols)))


@contextmanager
def _override_conf(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    original_value = spark.conf.get(key)
    if original_value == value:
        # This may be another thread's override, which must not be restored after that thread has reverted it.
        yield
        return
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, original_value)


@contextmanager
def temporary_staging() -> Iterator[None]:
    """On exit, delete only the tables written by ``stage`` within this context."""
    staging_dirs: list[Location] = []
    token = _staged_folders.set(staging_dirs)
    try:
        yield
    finally:
        _staged_folders.reset(token)
        for staging_dir in staging_dirs:
            fs, path = staging_dir.hadoop
            fs.delete(path, True)


def create_local_relation(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType | str
) -> DataFrame:
    """Create a small local relation, whose size is known to the optimizer and which needs no Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def estimated_bytes(rows: DataFrame) -> int:
    """Return Spark's size estimate for ``rows``, based on file sizes and the query plan. Does not trigger a job."""
    return int(rows._jdf.queryExecution().analyzed().stats().sizeInBytes())


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether the estimated size of ``rows`` is within the session's auto-broadcast join threshold."""
    threshold = rows.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", threshold.strip().lower()
    ).groups()
    return estimated_bytes(rows) <= int(number) * 1024 ** ("", *"kmgtp").index(unit)


def stage_for_reuse(rows: DataFrame) -> DataFrame:
    """Stage a DataFrame that will be read several times, unless it is small enough that recomputing is faster."""
    return rows if is_broadcastable(rows) else stage(rows)


def fits_one_task(rows: DataFrame) -> bool:
    """Return whether the input is small enough that a single task is faster than a shuffle."""
    return estimated_bytes(rows) <= SINGLE_TASK_MAX_BYTES and is_broadcastable(rows)


def coalesce_if_small(rows: DataFrame) -> DataFrame:
    """Coalesce the input to one partition if it fits in a single task, so that grouping needs no shuffle."""
    return rows.coalesce(1) if fits_one_task(rows) else rows


def estimate_task_count(spark: SparkSession, row_count: int) -> int:
    """Return the number of tasks to use for rows that are small in bytes but expensive to process."""
    usable_cores = min(
        spark.sparkContext.defaultParallelism, math.ceil(row_count / MIN_TASK_ROWS)
    )
    return max(1, usable_cores, math.ceil(row_count / MAX_TASK_ROWS))


def get_task_slots(spark: SparkSession) -> int:
    """Return the number of concurrent task slots, which a configured default parallelism may overstate."""
    jvm_sc = spark.sparkContext._jsc.sc()
    max_tasks = jvm_sc.maxNumConcurrentTasks(
        jvm_sc.resourceProfileManager().defaultResourceProfile()
    )
    return max(1, min(max_tasks, jvm_sc.defaultParallelism()))


def repartition_if_small(rows: DataFrame, *key_cols: str) -> DataFrame:
    """Repartition by the near-unique ``key_cols`` if the input is too small for Spark to split across all cores.

    Larger inputs and streaming DataFrames are returned unchanged, so this never shuffles bulk data.
    """
    if rows.isStreaming:
        return rows
    cores = rows.sparkSession.sparkContext.defaultParallelism
    size = estimated_bytes(rows)
    tasks = min(cores, size // MIN_TASK_BYTES)
    return (
        rows.repartition(tasks, *key_cols)
        if tasks > 1 and size < cores * _MIN_FILE_SPLIT_BYTES // 2
        else rows
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent actions concurrently so that small jobs do not leave the cluster underutilized."""
    first, *others = actions
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in others
        ]
        return [first(), *(future.result() for future in futures)]
