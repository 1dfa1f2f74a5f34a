"""File system utilities for the cluster's shared storage."""

import tempfile
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import cached_property
from hashlib import sha256
from re import sub
from threading import Lock
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONFIG_KEY = "spark.checkpoint.dir"
SUPERSEDED_FOLDER = "_superseded"


@dataclass(frozen=True)
class Folder:
    """A path on any file system that Spark can read, accessed with the session's Hadoop configuration."""

    spark: SparkSession
    path: str

    @classmethod
    def of_uri(cls, spark: SparkSession, uri: str) -> "Folder":
        """Create a folder from a percent-encoded URI, the format in which Spark lists a scan's input files."""
        return cls(spark, unquote(uri))

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified path, including its scheme, so it resolves the same way on every node."""
        return self._file_system.makeQualified(self._hadoop_path).toString()

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def create(self) -> "Folder":
        self._file_system.mkdirs(self._hadoop_path)
        return self

    def names(self, prefix: str = "") -> list[str]:
        """Return the sorted names of direct children starting with ``prefix``, or ``[]`` if the folder is missing."""
        if not self.exists():
            return []
        names = (
            entry.getPath().getName()
            for entry in self._file_system.listStatus(self._hadoop_path)
        )
        return sorted(name for name in names if name.startswith(prefix))

    def move_to(self, target: "Folder") -> None:
        """Rename this path to ``target``, which must not already exist."""
        if target.exists() or not self._file_system.rename(
            self._hadoop_path, target._hadoop_path
        ):
            raise OSError(f"could not move {self.path} to {target.path}")

    @contextmanager
    def staging(self) -> Iterator["Folder"]:
        """Yield a new staging subfolder that readers ignore, and delete it with any remaining files on exit."""
        staging_folder = self / f"_staging-{uuid4().hex}"
        try:
            yield staging_folder
        finally:
            self._file_system.delete(staging_folder._hadoop_path, True)

    @contextmanager
    def replacing(self, name: str) -> Iterator["Folder"]:
        """Yield an unused staging path that replaces the subfolder ``name`` if the write succeeds."""
        with self.staging() as staging_folder:
            yield staging_folder / name
            self.swap_in(name, staging_folder / name)

    def swap_in(self, name: str, source: "Folder") -> None:
        """Move ``source`` to the subfolder ``name``, archiving any existing content.

        This is not atomic: the subfolder does not exist between the two moves.
        """
        if (self / name).exists():
            self.set_aside([self / name])
        source.move_to(self.create() / name)

    def set_aside(self, paths: Iterable["Folder"]) -> None:
        """Archive replaced content in a folder that readers ignore, for rollback until a retention job expires it."""
        archive_folder = (
            self
            / SUPERSEDED_FOLDER
            / f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid4().hex}"
        )
        for path in paths:
            relative_parent, _, name = path.uri.removeprefix(self.uri).rpartition("/")
            path.move_to((archive_folder / relative_parent.lstrip("/")).create() / name)

    def join_in_place(self, names: list[str]) -> bool:
        """Concatenate the files into the first without copying data. Return False if the file system is not HDFS."""
        if self._file_system.getUri().getScheme() != "hdfs":
            return False
        path_class = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")
        source_paths = self.spark.sparkContext._gateway.new_array(
            path_class, len(names) - 1
        )
        for index, name in enumerate(names[1:]):
            source_paths[index] = (self / name)._hadoop_path
        self._file_system.concat((self / names[0])._hadoop_path, source_paths)
        return True

    def read_text(self, name: str) -> str:
        stream = self._file_system.open((self / name)._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str = "") -> None:
        """Write a small file atomically. Fails if the file already exists."""
        temp_file = self / f"_draft-{uuid4().hex}"
        stream = self._file_system.create(temp_file._hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self / name)


def folder_name(identifier: str) -> str:
    """Convert a free-form campaign or segment id to a unique name that is safe on any file system."""
    slug = sub("[^A-Za-z0-9]+", "-", identifier)[:40]
    return f"{slug}-{sha256(identifier.encode()).hexdigest()[:16]}"


def get_shared_root(spark: SparkSession) -> str:
    """Return the checkpoint directory configured for intermediate data. Only a local session may leave it unset."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONFIG_KEY, None) or sc.getCheckpointDir()
    if root is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_CONFIG_KEY} to a folder that every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="rekindle-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def create_workspace(spark: SparkSession, prefix: str) -> Folder:
    """Return a new, unique folder path under the shared root."""
    return Folder(spark, get_shared_root(spark)) / f"{prefix}-{uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared storage, so it is computed once and survives executor loss."""
    get_shared_root(df.sparkSession)
    return df.checkpoint()


def write_scratch_table(df: DataFrame, prefix: str) -> DataFrame:
    """Materialize a large DataFrame as Parquet, for compression, column pruning and planner size statistics.

    Upstream shuffle files are cleaned up once the table is written, and the table is deleted when the session ends.
    """
    spark = df.sparkSession
    folder = create_workspace(spark, prefix)
    with _shuffle_cleanup.switched_on(spark):
        df.write.parquet(folder.path, compression="zstd")
    folder._file_system.deleteOnExit(folder._hadoop_path)
    return spark.read.schema(df.schema).parquet(folder.path)


class _RefCountedConfigFlag:
    """A session config flag that stays enabled while any thread needs it, then reverts to its previous value."""

    def __init__(self, config_key: str) -> None:
        self._setting, self._lock = config_key, Lock()
        self._users: dict[SparkSession, list[str]] = {}

    @contextmanager
    def switched_on(self, spark: SparkSession) -> Iterator[None]:
        with self._lock:
            self._users.setdefault(spark, []).append(spark.conf.get(self._setting))
            spark.conf.set(self._setting, "true")
        try:
            yield
        finally:
            with self._lock:
                spark.conf.set(self._setting, self._users[spark].pop())
                if not self._users[spark]:
                    del self._users[spark]


_shuffle_cleanup = _RefCountedConfigFlag(
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
)
