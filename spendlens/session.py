"""Spark session setup and shared storage for intermediate results."""

import atexit
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from functools import cache
from pathlib import Path
from typing import TypeVar
from weakref import WeakKeyDictionary

from py4j.protocol import Py4JError
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from spendlens.folder import Folder, JobOwnedFolder

Item = TypeVar("Item")
Result = TypeVar("Result")

_CONCURRENT_JOBS = 4

_lock = threading.Lock()
# Maps (session, config key) to the number of active ``using_settings`` blocks and the original value.
_overrides: dict[tuple[SparkSession, str], tuple[int, str | None]] = {}
_checkpoint_folders: WeakKeyDictionary[DataFrame, JobOwnedFolder] = WeakKeyDictionary()

# By default a session caches the file listing of each partition it reads, so it misses files added by other writers.
NO_FILE_CACHE_SETTINGS = {"spark.sql.hive.filesourcePartitionFileCacheSize": "0"}
DEFAULT_SETTINGS = {
    **NO_FILE_CACHE_SETTINGS,
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression slows plan building about sevenfold.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. If ``master`` is omitted, spark-submit supplies it."""
    builder = SparkSession.builder.appName("spendlens").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def local_session(
    cores: int, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local-mode session tuned for small datasets."""
    local_settings = {
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": str(cores),
        # Listing local files on the driver is faster than launching a parallel listing job.
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
    }
    return build_session(f"local[{cores}]", {**local_settings, **(settings or {})})


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where tasks run in the driver JVM and share its filesystem."""
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def using_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override SQL settings. If blocks overlap, the last one to exit restores the original value."""
    with _lock:
        for name, value in settings.items():
            ref_count, original = _overrides.get((spark, name)) or (
                0,
                spark.conf.get(name, None),
            )
            _overrides[spark, name] = (ref_count + 1, original)
            spark.conf.set(name, value)
    try:
        yield
    finally:
        with _lock:
            for name in settings:
                ref_count, original = _overrides.pop((spark, name))
                if ref_count > 1:
                    _overrides[spark, name] = (ref_count - 1, original)
                elif original is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, original)


def disable_file_listing_cache(spark: SparkSession) -> None:
    """Disable the partition file listing cache for this session and later ones, so queries see current files."""
    for name, value in NO_FILE_CACHE_SETTINGS.items():
        spark.conf.set(name, value)
        spark.sparkContext._conf.set(name, value)


@contextmanager
def acting_as(spark: SparkSession, user: str) -> Iterator[None]:
    """Set ``current_user()`` to ``user`` for queries that this thread runs inside the block.

    The host application must have authenticated the user. This mirrors what Spark's SQL servers do per connection.
    """
    user_context = getattr(
        spark._jvm, "org.apache.spark.sql.catalyst.CurrentUserContext"
    ).CURRENT_USER()
    previous_user = user_context.get()
    user_context.set(user)
    try:
        yield
    finally:
        user_context.set(previous_user)


def side_by_side(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to independent items concurrently, so small Spark jobs do not underutilize the cluster."""
    with ThreadPoolExecutor(_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset; it then gets a temporary folder for its lifetime.
    """
    sc = spark.sparkContext
    with _lock:
        folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        if not folder:
            if not is_local(spark):
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that all executors share."
                )
            folder = _create_temp_folder(
                Folder(spark, Path(tempfile.gettempdir()).as_uri())
            ).path
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(folder)
    return folder


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique temporary path in the shared folder. Data written there is deleted on process exit."""
    return (
        _scratch_folder(spark, get_shared_folder(spark))
        / f"{prefix}-{uuid.uuid4().hex}"
    ).path


def checkpoint_dataframe(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def written(df: DataFrame) -> DataFrame:
    """Materialize ``df`` like ``checkpoint_dataframe``, but as Parquet, so the optimizer uses its actual size.

    Iterative jobs need this: a checkpoint inherits the size estimate of its plan, which every self-join squares.
    """
    spark = df.sparkSession
    folder = JobOwnedFolder(Folder(spark, scratch_path(spark, "step")))
    df.write.parquet(folder.path, mode="append")
    materialized_df = spark.read.schema(df.schema).parquet(folder.path)
    _checkpoint_folders[materialized_df] = folder
    return materialized_df


def release(*tables: DataFrame) -> None:
    """Delete the files backing DataFrames returned by ``written``. They must not be read afterwards."""
    for df in tables:
        _checkpoint_folders.pop(df).remove()


class IterationResults:
    """Accumulates the results of each loop iteration in one Parquet table in the shared folder."""

    def __init__(self, spark: SparkSession, schema: str):
        self._spark, self._schema = spark, schema
        self._folder = JobOwnedFolder(Folder(spark, scratch_path(spark, "gathered")))

    def add(self, df: DataFrame) -> None:
        df.write.parquet(self._folder.path, mode="append")

    def read(self) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(self._folder.path)


@cache
def _scratch_folder(spark: SparkSession, shared: str) -> Folder:
    return _create_temp_folder(Folder(spark, shared))


def _create_temp_folder(parent: Folder) -> Folder:
    """Create a folder in ``parent`` that is removed on process exit, provided the JVM is still running."""
    folder = JobOwnedFolder(parent / f"spendlens-{uuid.uuid4().hex}")

    @atexit.register
    def cleanup() -> None:
        with suppress(Py4JError, OSError):
            folder.remove()

    return folder
