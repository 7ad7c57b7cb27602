"""Utilities for managing directories and intermediate results on the cluster's shared file system."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from refrain.session import default_options, is_local

# Shuffle files are no longer needed once a result has been materialized.
_SHUFFLE_CLEANUP_OPTIONS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_MATERIALIZED_FOLDERS: WeakKeyDictionary[DataFrame, Folder] = WeakKeyDictionary()


class Folder:
    """A directory on any file system accessible to Spark."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.made_by_this_run = False

    def __truediv__(self, name: str) -> Folder:
        child = Folder(self.spark, f"{self.path}/{name}")
        child.made_by_this_run = self.made_by_this_run
        return child

    def __repr__(self) -> str:
        return f"Folder({self.path!r})"

    def _java(self, class_name: str):
        return getattr(self.spark._jvm, class_name)

    @cached_property
    def _location(self):
        return self._java("org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _files(self):
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified path, including the scheme."""
        return self._files.makeQualified(self._location).toString()

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def create(self) -> Folder:
        self._files.mkdirs(self._location)
        return self

    def size(self) -> int:
        """Return the total size in bytes of all files under this directory."""
        return self._files.getContentSummary(self._location).getLength()

    def names(self, prefix: str = "") -> list[str]:
        """Return the sorted entry names starting with ``prefix``, or an empty list if the directory is missing."""
        if not self.exists():
            return []
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._files.listStatus(self._location)
        )
        if not len(paths):
            return []
        # Fetch all paths as a single "{path,path}" string because each JVM call is slow.
        listing = self._java("org.apache.commons.lang3.ArrayUtils").toString(paths)[
            1:-1
        ]
        names = f",{listing}".split(f",{paths[0].getParent()}/")[1:]
        return sorted(name for name in names if name.startswith(prefix))

    @contextmanager
    def building(self, name: str) -> Iterator[Folder]:
        """Yield a hidden staging directory and rename it to the subdirectory ``name`` on success.

        Readers never see partial output. After the commit, the yielded object points to the final location.
        """
        staging_dir = self / "_unfinished" / uuid.uuid4().hex
        staging_dir.made_by_this_run = True
        yield staging_dir
        staging_dir.move_to(self / name)

    def move_to(self, target: Folder) -> None:
        """Atomically rename this directory, failing if the target already exists."""
        if target.exists() or not self._files.rename(self._location, target._location):
            raise OSError(f"cannot rename {self.path} to {target.path}")
        self.path, self._location = target.path, target._location

    def discard(self) -> None:
        """Delete a directory created by ``building`` or ``scratch`` in this run. Raise for any other directory."""
        if not self.made_by_this_run:
            raise PermissionError(f"{self.path} was not made by this run")
        self._files.delete(self._location, True)

    @classmethod
    def shared(cls, spark: SparkSession) -> Folder:
        """The folder that ``spark.checkpoint.dir`` names. Only a single machine may do without the setting."""
        root = (
            spark.conf.get("spark.checkpoint.dir", None)
            or spark.sparkContext.getCheckpointDir()
        )
        if not root and not is_local(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        return cls(spark, root or tempfile.gettempdir())

    @classmethod
    def scratch(cls, spark: SparkSession, name: str) -> Folder:
        """Create a temporary directory on shared storage that is deleted when the application exits."""
        folder = (cls.shared(spark) / f"refrain-{name}-{uuid.uuid4().hex}").create()
        folder.made_by_this_run = True
        folder._files.deleteOnExit(folder._location)
        return folder


def job_folder(spark: SparkSession, name: str, out_dir: str | None) -> Folder:
    """Return the directory for a job's tables and checkpoints: ``out_dir`` if given, else a temporary one."""
    return Folder(spark, out_dir) if out_dir else Folder.scratch(spark, name)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared storage and read them back.

    This truncates the lineage in a way that survives executor loss and gives the planner accurate size statistics.
    """
    spark = rows.sparkSession
    folder = Folder.scratch(spark, "step")
    with default_options(spark, _SHUFFLE_CLEANUP_OPTIONS):
        rows.write.parquet((folder / "rows").path)
    materialized_df = spark.read.schema(rows.schema).parquet((folder / "rows").path)
    _MATERIALIZED_FOLDERS[materialized_df] = folder
    return materialized_df


def release_materialized(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by ``materialize``. They must not be read afterwards."""
    for df in dfs:
        _MATERIALIZED_FOLDERS.pop(df).discard()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse across actions within the block, and unpersist on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
