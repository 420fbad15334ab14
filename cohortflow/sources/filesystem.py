"""Hadoop FileSystem helpers for folders, small files and safely overwriting job output."""

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


class Location:
    """A file or folder path on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._target = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._system = self._target.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def sibling(self, name: str) -> "Location":
        """Return the location of ``name`` in the same parent folder."""
        parent = self._system.makeQualified(self._target).getParent().toString()
        return Location(self.spark, parent) / name

    def hidden_sibling(self, suffix: str) -> "Location":
        """Return a unique sibling location, prefixed with ``_`` so Spark readers ignore it."""
        return self.sibling(f"_{self._target.getName()}.{suffix}-{uuid.uuid4().hex}")

    def uri(self) -> str:
        """Return the fully qualified URI, including the scheme."""
        return self._system.makeQualified(self._target).toString()

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._system.exists(self._target)

    def names(self) -> list[str]:
        """The sorted names in this folder; none if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._system.listStatus(self._target)
        )

    def rename(self, destination: "Location") -> None:
        """Rename this file or folder to ``destination``, which must not already exist."""
        if destination.exists() or not self._system.rename(
            self._target, destination._target
        ):
            raise FileExistsError(f"cannot rename {self.path} to {destination.path}")

    def read_text(self) -> str:
        """Read a small file into a string."""
        stream = self._system.open(self._target)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Atomically create a small text file. The file must not already exist."""
        staging = self.hidden_sibling("draft")
        stream = self._system.create(staging._target, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        staging.rename(self)


class TemporaryFolder(Location):
    """A uniquely named temporary folder, deleted by :meth:`discard` or on application exit."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/cohortflow-scratch-{uuid.uuid4().hex}")
        self._system.mkdirs(self._target)
        self._system.deleteOnExit(self._target)

    def discard(self) -> None:
        """Recursively delete the folder and its contents."""
        self._system.cancelDeleteOnExit(self._target)
        self._system.delete(self._target, True)


def check_replaceable(spark: SparkSession, path: str) -> None:
    """Guard against accidental overwrites: ``path`` may contain only part files and markers."""
    if not all(
        name.startswith(("part-", "_", ".")) for name in Location(spark, path).names()
    ):
        raise FileExistsError(
            f"{path} holds files that are not the output of a Spark job"
        )


def publish_output(
    spark: SparkSession, path: str, write_fn: Callable[[str], None]
) -> None:
    """Write a folder with ``write_fn`` and publish it at ``path``, replacing any existing output.

    Existing output, whether complete or partial, stays readable until the new write finishes. It
    is then kept as a sibling backup named ``_<name>.previous-<id>``.
    """
    target = Location(spark, path)
    if not target.exists():
        write_fn(path)
        return
    check_replaceable(spark, path)
    staging = target.hidden_sibling("draft")
    write_fn(staging.path)
    target.rename(target.hidden_sibling("previous"))
    staging.rename(target)
