"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from collections.abc import Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from functools import cached_property

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Folder:
    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def absolute(self) -> "Folder":
        return Folder(
            self.spark, self._files.makeQualified(self._hadoop_path).toString()
        )

    def exists(self) -> bool:
        return self._files.exists(self._hadoop_path)

    def create(self) -> None:
        self._files.mkdirs(self._hadoop_path)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder is missing or concurrently deleted."""
        try:
            entries = self._files.listStatus(self._hadoop_path) if self.exists() else []
        except Py4JJavaError:
            if self.exists():
                raise
            return []
        return sorted(entry.getPath().getName() for entry in entries)

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _files(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())


class JobOwnedFolder(Folder):
    """A folder created by the running job. Only this folder type supports deletion."""

    def __init__(self, place: Folder):
        if place.exists():
            raise FileExistsError(place.path)
        super().__init__(place.spark, place.path)
        self.create()

    def hand_over(self, name: str, target: Folder) -> None:
        """Move the data files under ``name`` into ``target``, preserving the partition layout.

        If a move fails, earlier moves are rolled back so that the target receives all of the files or none.
        """
        with ExitStack() as rollback:
            for source_file, target_file in self._moves(self / name, target):
                self._move(source_file, target_file)
                rollback.callback(self._move, target_file, source_file)
            rollback.pop_all()

    def remove(self, name: str = "") -> None:
        """Recursively delete the folder, or only its child ``name`` if given."""
        self._files.delete((self / name)._hadoop_path, True)

    def _moves(self, source: Folder, target: Folder) -> Iterator[tuple[Folder, Folder]]:
        target.create()
        for entry in self._files.listStatus(source._hadoop_path):
            child = entry.getPath().getName()
            if entry.isDirectory():
                yield from self._moves(source / child, target / child)
            elif not child.startswith("_"):
                yield source / child, target / child

    def _move(self, source_file: Folder, place: Folder) -> None:
        if not self._files.rename(source_file._hadoop_path, place._hadoop_path):
            raise OSError(f"{source_file.path} could not be moved to {place.path}.")
