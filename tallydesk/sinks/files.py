"""File operations that Spark's writers don't provide, for any file system the session can access."""

import contextlib
import os
import uuid
from collections.abc import Iterator, Mapping
from pathlib import Path

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from tallydesk.session import require_shared_path


def open_folder(spark: SparkSession, path: str) -> "Folder":
    folder = Folder(spark, path)
    return MountedFolder(spark, path) if folder.scheme == "file" else folder


class Folder:
    """A directory on a Hadoop file system. Handles only file names and indexes, never result data."""

    # Spark writer options for files that will later be renamed with `move`.
    write_options: Mapping[str, str] = {}
    # Each move is a remote call, which is slow on object stores.
    concurrent_moves = 32
    # Whether multiple tasks can write separate byte ranges of the same file.
    writes_in_place = False

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._spark = spark
        self._path_class = self._hadoop_class("Path")
        self._fs = self._path("").getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def scheme(self) -> str:
        return self._fs.getUri().getScheme()

    @property
    def uri(self) -> str:
        return self._fs.makeQualified(self._path("")).toString()

    def names(self, subfolder: str = "") -> list[str]:
        """List the entries in this directory or in `subfolder`. Returns an empty list if it doesn't exist."""
        if not self.holds(subfolder):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(subfolder))
        )

    def holds(self, name: str) -> bool:
        return self._fs.exists(self._path(name))

    def create(self, subfolder: str) -> None:
        self._fs.mkdirs(self._path(subfolder))

    def write_bytes(self, name: str, content: bytes) -> None:
        with contextlib.closing(self._fs.create(self._path(name))) as stream:
            stream.write(content)

    def read_bytes(self, name: str) -> bytes:
        with contextlib.closing(self._fs.open(self._path(name))) as stream:
            return bytes(stream.readAllBytes())

    def move(self, source: str, target: str) -> None:
        """Rename a fully written file. If `target` exists, readers see either its old or its new content."""
        if self.holds(target):
            rename_enum = self._hadoop_class("Options$Rename")
            options = self._spark.sparkContext._gateway.new_array(rename_enum, 1)
            options[0] = rename_enum.OVERWRITE
            context = self._hadoop_class("FileContext").getFileContext(
                self._fs.getUri(), self._fs.getConf()
            )
            context.rename(self._path(source), self._path(target), options)
        elif not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target} in {self.path}")

    @contextlib.contextmanager
    def staging(self) -> Iterator[str]:
        """Yield a unique name for a hidden staging directory, which is deleted on exit. Nothing else is deleted."""
        name = f"_staging-{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self._fs.delete(self._path(name), True)

    def _path(self, name: str) -> JavaObject:
        return self._path_class(f"{self.path}/{name}")

    def _hadoop_class(self, name: str) -> JavaObject:
        return getattr(self._spark._jvm, f"org.apache.hadoop.fs.{name}")


class MountedFolder(Folder):
    """A directory on a mounted file system. Uses OS calls, which are much faster than the Hadoop API."""

    # Without these options, Hadoop writes a hidden checksum file next to every file.
    write_options = {
        "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "fs.file.impl.disable.cache": "true",
    }
    concurrent_moves = 1
    writes_in_place = True

    def __init__(self, spark: SparkSession, path: str):
        require_shared_path(spark, path)
        super().__init__(spark, path)
        self._root = Path(self._fs.makeQualified(self._path("")).toUri().getPath())

    def names(self, subfolder: str = "") -> list[str]:
        return (
            sorted(os.listdir(self._root / subfolder)) if self.holds(subfolder) else []
        )

    def holds(self, name: str) -> bool:
        return (self._root / name).exists()

    def create(self, subfolder: str) -> None:
        (self._root / subfolder).mkdir(parents=True, exist_ok=True)

    def write_bytes(self, name: str, content: bytes) -> None:
        (self._root / name).write_bytes(content)

    def read_bytes(self, name: str) -> bytes:
        return (self._root / name).read_bytes()

    def move(self, source: str, target: str) -> None:
        os.replace(self._root / source, self._root / target)
