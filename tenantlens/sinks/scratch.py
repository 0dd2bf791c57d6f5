"""Intermediate results, written to shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

from pyspark.sql import DataFrame, SparkSession

from tenantlens.session import is_local
from tenantlens.sinks.files import Location

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scoped_folders: ContextVar[list["ScratchFolder"]] = ContextVar("made_in_scope")


class ScratchFolder(Location):
    """A new temporary folder under `spark.checkpoint.dir`, deleted on application exit.

    These are the only folders that the library ever deletes.
    """

    def __init__(self, spark: SparkSession) -> None:
        super().__init__(
            spark, f"{_get_shared_folder(spark)}/tenantlens-{uuid.uuid4().hex}"
        )
        if self.exists():
            raise FileExistsError(f"{self.absolute()} exists already")
        self._system.mkdirs(self._path)
        self._system.deleteOnExit(self._path)
        _scoped_folders.get([]).append(self)

    def store(self, rows: DataFrame) -> DataFrame:
        """Write the rows to this folder and return a DataFrame backed by the written files."""
        path = f"{self.absolute()}/rows"
        rows.write.parquet(path)
        return rows.sparkSession.read.schema(rows.schema).parquet(path)

    def remove(self) -> None:
        self._system.delete(self._path, True)
        self._system.cancelDeleteOnExit(self._path)

    def remove_inside(self, path: str) -> None:
        """Recursively delete a path inside this folder. Raise ValueError for any other path."""
        relative_path = path.removeprefix(f"{self.absolute()}/")
        if relative_path == path or ".." in relative_path.split("/"):
            raise ValueError(f"{path} is not inside {self.absolute()}")
        self._system.delete(self._path.suffix(f"/{relative_path}"), True)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute the rows once, write them to a scratch folder and read them back.

    This truncates lineage like a checkpoint. Downstream steps also benefit from column
    pruning, and joins are planned using the actual table size instead of an estimate.
    """
    return ScratchFolder(rows.sparkSession).store(rows)


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Like `materialize`, but clean up on block exit so long-running jobs don't leak files."""
    folder = ScratchFolder(rows.sparkSession)
    try:
        yield folder.store(rows)
    finally:
        folder.remove()


@contextmanager
def scoped(job: Callable[..., DataFrame], *arguments: object) -> Iterator[DataFrame]:
    """Yield the result of `job(*arguments)`, then delete the scratch folders the job created.

    Folders created in the `with` body or by other threads are not deleted.
    """
    context, created_folders = copy_context(), []
    context.run(_scoped_folders.set, created_folders)
    try:
        yield context.run(job, *arguments)
    finally:
        for folder in created_folders:
            folder.remove()


class IterationStore:
    """Checkpoints each iteration of a loop, then deletes the previous iteration's checkpoint."""

    def __init__(self) -> None:
        self._folder: ScratchFolder | None = None

    def store(self, rows: DataFrame) -> DataFrame:
        previous, self._folder = self._folder, ScratchFolder(rows.sparkSession)
        materialized = self._folder.store(rows)
        if previous is not None:
            previous.remove()
        return materialized


def _get_shared_folder(spark: SparkSession) -> str:
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if is_local(spark.sparkContext.master):
        return tempfile.gettempdir()
    raise ValueError(
        f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
    )
