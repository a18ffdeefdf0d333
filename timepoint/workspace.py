"""Utilities for materializing intermediate results to shared storage, so they survive executor loss."""

import atexit
import shutil
import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager, suppress
from contextvars import ContextVar, copy_context
from functools import cache, partial
from weakref import WeakKeyDictionary

from py4j.protocol import Py4JError
from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count_if

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scope: ContextVar[ExitStack | None] = ContextVar("scope", default=None)
_cleanup_callbacks: WeakKeyDictionary[DataFrame, Callable[[], None]] = (
    WeakKeyDictionary()
)
_shuffle_cleanup_ref_counts: Counter[SparkSession] = Counter()
_shuffle_cleanup_lock = threading.Lock()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    A local session without that setting gets a temporary folder that lasts as long as the process.
    On a cluster, a folder on one machine is of no use, so the setting is required.
    """
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return _get_local_temp_dir()


def allocate_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory. The path is deleted on process exit."""
    return f"{_get_process_dir(spark.sparkContext, get_shared_dir(spark))}/{prefix}-{uuid.uuid4().hex}"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a path exists. Works on any file system that Spark supports."""
    file_system, hadoop_path = _resolve_hadoop_path(spark.sparkContext, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether a path is a file rather than a directory."""
    file_system, hadoop_path = _resolve_hadoop_path(spark.sparkContext, path)
    return file_system.isFile(hadoop_path)


def is_write_incomplete(spark: SparkSession, path: str) -> bool:
    """Return whether a path is the output directory of an unfinished Spark write."""
    if is_file(spark, path) or exists(spark, f"{path}/_SUCCESS"):
        return False
    file_system, hadoop_path = _resolve_hadoop_path(spark.sparkContext, path)
    return (
        exists(spark, f"{path}/_temporary")
        or not file_system.listFiles(hadoop_path, True).hasNext()
    )


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to Parquet in the shared directory and read it back, so it is computed only once.

    This truncates lineage like a checkpoint. It also enables downstream column pruning and gives Spark
    accurate size statistics for choosing broadcast joins. Shuffle files produced by the write are
    deleted immediately.
    """
    spark = df.sparkSession
    staging_dir = allocate_temp_path(spark, "stage")
    cleanup = partial(
        _delete_dir, *_resolve_hadoop_path(spark.sparkContext, staging_dir)
    )
    if (scope := _scope.get()) is not None:
        scope.callback(cleanup)
    with _shuffle_cleanup(spark):
        df.write.parquet(staging_dir)
    materialized_df = spark.read.schema(df.schema).parquet(staging_dir)
    _cleanup_callbacks[materialized_df] = cleanup
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete the files backing ``materialize`` results, which must no longer be in use. Ignore other DataFrames."""
    for df in dfs:
        if cleanup := _cleanup_callbacks.pop(df, None):
            cleanup()


def materialize_and_release(prev_df: DataFrame, next_df: DataFrame) -> DataFrame:
    """Materialize the next iteration's DataFrame, then release the previous one."""
    materialized_df = materialize(next_df)
    release(prev_df)
    return materialized_df


def materialize_and_count(df: DataFrame, condition: Column) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and count the rows matching ``condition`` in a single pass."""
    observation = Observation()
    materialized_df = materialize(
        df.observe(observation, count_if(condition).alias("matches"))
    )
    return materialized_df, observation.get["matches"]


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the files written by ``materialize`` within this context."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def run_concurrently(spark: SparkSession, *actions: Callable) -> list:
    """Run independent Spark actions concurrently, so small jobs do not leave executors idle."""
    # Wrap each action separately, because each thread needs its own copy of the job properties.
    targets = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(len(targets)) as pool:
        futures = [pool.submit(copy_context().run, target) for target in targets]
        return [future.result() for future in futures]


@contextmanager
def _shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Configure Spark to delete shuffle files when an action finishes instead of at garbage collection.

    The override is reference-counted, so the setting is restored when the last overlapping context exits.
    """
    with _shuffle_cleanup_lock:
        overridden = (
            _shuffle_cleanup_ref_counts[spark] > 0
            or spark.conf.get(_SHUFFLE_CLEANUP_CONF) != "true"
        )
        if overridden:
            _shuffle_cleanup_ref_counts[spark] += 1
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, True)
    try:
        yield
    finally:
        with _shuffle_cleanup_lock:
            if overridden:
                _shuffle_cleanup_ref_counts[spark] -= 1
                if not _shuffle_cleanup_ref_counts[spark]:
                    del _shuffle_cleanup_ref_counts[spark]
                    spark.conf.set(_SHUFFLE_CLEANUP_CONF, False)


@cache
def _get_local_temp_dir() -> str:
    temp_dir = tempfile.mkdtemp(prefix="timepoint-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return f"file:{temp_dir}"


@cache
def _get_process_dir(context: SparkContext, shared: str) -> str:
    process_dir = f"{shared}/timepoint-{uuid.uuid4().hex}"
    atexit.register(_delete_dir, *_resolve_hadoop_path(context, process_dir))
    return process_dir


def _delete_dir(file_system, own_folder) -> None:
    """Delete a directory created by this process. Ignore errors, as the JVM may already have shut down at exit."""
    with suppress(Py4JError, OSError):
        file_system.delete(own_folder, True)


def _resolve_hadoop_path(context: SparkContext, path: str) -> tuple:
    hadoop_path = getattr(context._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(context._jsc.hadoopConfiguration()), hadoop_path
