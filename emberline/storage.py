"""Utilities for scratch space, staging and lineage truncation on the cluster's shared file system."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from pathlib import Path

from py4j.java_gateway import JavaClass, JavaObject, JVMView
from pyspark.sql import DataFrame, SparkSession

from emberline.session import FILE_SETTINGS, default_settings, is_local

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_SCOPE: ContextVar[list[ManagedFolder] | None] = ContextVar(
    "scratch_scope", default=None
)


@cache
def _get_hadoop_path_class(jvm: JVMView) -> JavaClass:
    """Look up Hadoop's ``Path`` by its fully qualified name to avoid a classpath search per package segment."""
    return getattr(jvm, "org.apache.hadoop.fs.Path")


class Location:
    """A file or folder on any Hadoop-compatible file system. Pass ``fs`` to reuse an existing ``FileSystem``."""

    def __init__(self, spark: SparkSession, path: str, fs: JavaObject | None = None):
        self.spark = spark
        self.path = path
        self._path = _get_hadoop_path_class(spark._jvm)(path)
        self._files = fs or self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}", self._files)

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def size(self) -> int:
        """Return the file size in bytes."""
        return self._files.getFileStatus(self._path).getLen()

    def names(self) -> list[str]:
        """Return the sorted names of the folder's entries, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_file = Location(
            self.spark,
            f"{self._path.getParent().toString()}/_draft-{uuid.uuid4().hex}",
            self._files,
        )
        stream = self._files.create(temp_file._path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        temp_file.move_to(self)

    def set_modification_time(self, epoch_millis: int) -> None:
        self._files.setTimes(self._path, epoch_millis, -1)

    def move_to(self, target: Location) -> None:
        """Rename to ``target``, which must not exist yet."""
        if target.exists():
            raise FileExistsError(target.path)
        self._files.mkdirs(target._path.getParent())
        if not self._files.rename(self._path, target._path):
            raise OSError(f"could not move {self.path} to {target.path}")


class ManagedFolder(Location):
    """A folder with a unique, random name. These are the only paths the library ever deletes."""

    def __init__(self, parent: Location, prefix: str):
        super().__init__(
            parent.spark,
            f"{parent.path.rstrip('/')}/{prefix}-{uuid.uuid4().hex}",
            parent._files,
        )

    def move_to(self, target: Location) -> None:
        super().move_to(target)
        self.path, self._path = target.path, target._path

    def discard(self) -> None:
        self._files.delete(self._path, True)

    def discard_on_exit(self) -> None:
        self._files.deleteOnExit(self._path)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach. Only a local session may go without ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    shared_path = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not shared_path:
        if not is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        temp_folder = ManagedFolder(
            Location(spark, Path(tempfile.gettempdir()).as_uri()), "emberline"
        )
        temp_folder.make_folder()
        temp_folder.discard_on_exit()
        shared_path = temp_folder.path
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_path)
    return shared_path


def create_scratch_folder(spark: SparkSession, prefix: str) -> ManagedFolder:
    """Create a subfolder of the shared folder, deleted when the :func:`scratch_scope` (or else the application) exits."""
    folder = ManagedFolder(Location(spark, get_shared_folder(spark)), prefix)
    folder.make_folder()
    if (scope := _SCOPE.get()) is None:
        folder.discard_on_exit()
    else:
        scope.append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch folders created in this context on exit, so they do not accumulate in long-running jobs."""
    folders: list[ManagedFolder] = []
    token = _SCOPE.set(folders)
    try:
        yield
    finally:
        _SCOPE.reset(token)
        for folder in folders:
            folder.discard()


def checkpoint(rows: DataFrame) -> DataFrame:
    """Truncate a small DataFrame's lineage with a reliable checkpoint that survives executor loss."""
    get_shared_folder(rows.sparkSession)
    with default_settings(rows.sparkSession, FILE_SETTINGS):
        return rows.checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Truncate a DataFrame's lineage by writing it to Parquet and reading it back.

    Unlike a checkpoint, Parquet supports column pruning and predicate pushdown and has accurate size statistics.
    Iterative algorithms need those statistics: a checkpoint inherits its plan's size estimate, which joins multiply on
    every iteration until the number is so large that query planning stalls.
    """
    path = f"{create_scratch_folder(rows.sparkSession, 'table').path}/rows"
    with default_settings(rows.sparkSession, FILE_SETTINGS):
        rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
