"""Staging for data that will overwrite the files it was computed from.

Spark overwrites a partition by deleting it and then moving the new files in. A crash between the two steps
would lose data permanently, so rows are staged here first and retained until the overwrite completes.

A staged copy exposed to SQL readers is retained for an additional grace period. Spark treats a missing directory
as empty, so a query that has resolved the staged location but not yet listed its files would silently miss rows.
"""

import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spendlens.folder import Folder, JobOwnedFolder
from spendlens.session import is_local

GRACE_SETTING = "spark.spendlens.readerGraceSeconds"

_SHARED_GRACE_SECONDS = 60
_ROWS_FOLDER = "rows"
_COMPLETE_MARKER_PREFIX = "complete-with-"
_COMMITTED_MARKER = "settled"


def get_reader_grace_seconds(spark: SparkSession) -> float:
    """Return how long to retain a staged copy for readers. Defaults to 0 in local mode without a metastore."""
    is_isolated = (
        is_local(spark)
        and spark.conf.get("spark.sql.catalogImplementation") == "in-memory"
    )
    return float(
        spark.conf.get(GRACE_SETTING, None)
        or (0 if is_isolated else _SHARED_GRACE_SECONDS)
    )


@contextmanager
def safety_copy(
    area: Folder, write: Callable[[Folder], int], grace_seconds: float = 0
) -> Iterator[Folder]:
    """Yield a new staging directory in ``area``, populated by ``write``, which must return its row count.

    The copy is retained if the block raises. On success it is deleted after ``grace_seconds``, a delay that
    blocks only process exit.
    """
    stage = JobOwnedFolder(area / uuid.uuid4().hex)
    (stage / f"{_COMPLETE_MARKER_PREFIX}{write(stage / _ROWS_FOLDER)}").create()
    yield stage / _ROWS_FOLDER
    if grace_seconds:
        (stage / _COMMITTED_MARKER).create()
        cleanup_timer = threading.Timer(grace_seconds, _remove_committed_stage, [stage])
        cleanup_timer.daemon = False
        cleanup_timer.start()
    else:
        stage.remove()


def unsettled_copies(area: Folder, schema: str) -> list[Folder]:
    """Return complete but uncommitted staged copies, which are the source of truth for their partitions."""
    return [
        stage / _ROWS_FOLDER
        for stage, is_complete in _iter_uncommitted_stages(area, schema)
        if is_complete
    ]


def recover_staged_copies(
    area: Folder, schema: str, publish: Callable[[Folder], object]
) -> None:
    """Publish complete copies left by an interrupted job, and mark every pending stage as committed."""
    for stage, is_complete in _iter_uncommitted_stages(area, schema):
        if is_complete:
            publish(stage / _ROWS_FOLDER)
        (stage / _COMMITTED_MARKER).create()


def read_staged_copy(staged_copy: Folder, schema: str | StructType) -> DataFrame:
    return staged_copy.spark.read.schema(schema).parquet(staged_copy.path)


def publish_staged(
    area: Folder, df: DataFrame, publish: Callable[[DataFrame], int]
) -> int:
    """Stage ``df`` and publish from the staged copy, so a job can update several tables as one recoverable unit."""

    def write_staged_copy(staged_copy: Folder) -> int:
        observation = Observation()
        df.observe(observation, F.count("*").alias("size")).write.parquet(
            staged_copy.path
        )
        return observation.get["size"]

    with safety_copy(area, write_staged_copy) as staged_copy:
        return publish(read_staged_copy(staged_copy, df.schema))


def resume_interrupted_publish(
    area: Folder, schema: str, publish: Callable[[DataFrame], object]
) -> None:
    """Complete an interrupted ``publish_staged`` call."""
    recover_staged_copies(
        area, schema, lambda staged_copy: publish(read_staged_copy(staged_copy, schema))
    )


def _remove_committed_stage(stage: JobOwnedFolder) -> None:
    """Delete the data before the commit marker, or recovery could republish it and revert later changes."""
    stage.remove(_ROWS_FOLDER)
    stage.remove()


def _iter_uncommitted_stages(
    area: Folder, schema: str
) -> Iterator[tuple[Folder, bool]]:
    """Yield each uncommitted staging directory and whether it is complete.

    An incomplete one was still being written or deleted, so the table is intact.
    """
    for name in area.names():
        stage = area / name
        entries = stage.names()
        if _COMMITTED_MARKER not in entries and _ROWS_FOLDER in entries:
            has_marker = any(
                entry.startswith(_COMPLETE_MARKER_PREFIX) for entry in entries
            )
            yield stage, has_marker and f"{_COMPLETE_MARKER_PREFIX}{read_staged_copy(stage / _ROWS_FOLDER, schema).count()}" in entries
