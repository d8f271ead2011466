"""Fault injection helpers that simulate a crash at a chosen point in a job."""

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from itertools import count, islice
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from spendlens.folder import Folder, JobOwnedFolder
from spendlens.sources import Table, TableSpec


class InjectedFault(Exception):
    pass


@contextmanager
def stopping_at(spec: TableSpec, method: str) -> Iterator[None]:
    """Inject a fault just before ``method`` runs on the given table, and assert that the block triggers it."""
    original = getattr(Table, method)

    def intercept(table: Table, *args, **kwargs):
        if table.spec is spec:
            raise InjectedFault(f"before {method} on {spec.name}")
        return original(table, *args, **kwargs)

    with patch.object(Table, method, intercept), pytest.raises(
        Exception, match=f"before {method} on"
    ):
        yield


@contextmanager
def stopping_mid_overwrite(spec: TableSpec) -> Iterator[None]:
    """Inject a fault during an overwrite, after the old rows are deleted and before the new ones are written."""
    original = Table.replace

    def intercept(table: Table, rows, days=None, layout=None):
        if table.spec is not spec:
            return original(table, rows, days, layout)
        original(table, rows.limit(0), table.days_of(rows))
        raise InjectedFault("mid overwrite")

    with patch.object(Table, "replace", intercept), pytest.raises(
        Exception, match="mid overwrite"
    ):
        yield


@contextmanager
def killed_in_append(spec: TableSpec, files: int | None = None) -> Iterator[None]:
    """Inject a fault after an append has moved ``files`` files into the table (default: all), with no rollback."""
    original = JobOwnedFolder.hand_over

    def intercept(folder: JobOwnedFolder, name: str, target: Folder) -> None:
        if not target.path.endswith(f"/{spec.name}"):
            return original(folder, name, target)
        for source, destination in islice(folder._moves(folder / name, target), files):
            folder._move(source, destination)
        raise InjectedFault("killed in an append")

    with patch.object(JobOwnedFolder, "hand_over", intercept), pytest.raises(
        Exception, match="killed in an append"
    ):
        yield


def append_failure_points(spec: TableSpec) -> list:
    """Return context managers that fail an append before partition registration, after one file, and after all files."""
    return [
        stopping_at(spec, "_alter_days"),
        killed_in_append(spec, files=1),
        killed_in_append(spec),
    ]


def run_with_fault(job: Callable[[], object], fail_at: int, for_good: bool) -> bool:
    """Run ``job``, failing the storage or catalog operation at index ``fail_at``.

    If ``for_good`` is set, all later operations fail too. Return whether the job raised ``InjectedFault``.
    """
    call_counter = count()
    operations = [
        (SparkSession, "sql"),
        (Folder, "create"),
        (JobOwnedFolder, "_move"),
        (JobOwnedFolder, "remove"),
    ]
    operations += [
        (DataFrameWriter, name) for name in ("save", "parquet", "insertInto")
    ]

    def inject_fault(original: Callable) -> Callable:
        def wrapper(*args, **kwargs):
            if (
                (call_index := next(call_counter)) == fail_at
                or for_good
                and call_index > fail_at
            ):
                raise InjectedFault
            return original(*args, **kwargs)

        return wrapper

    with ExitStack() as patches:
        for cls, name in operations:
            patches.enter_context(
                patch.object(cls, name, inject_fault(getattr(cls, name)))
            )
        try:
            job()
        except InjectedFault:
            return True
    return False
