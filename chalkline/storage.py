"""Small-file operations on any Hadoop-compatible file system."""

import os
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Storage:
    """Wraps the Hadoop FileSystem for `root`, accessed through the Spark session's JVM."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def has_links(self) -> bool:
        """Whether symlinks are supported, which is true for local and mounted disks."""
        return self._files.getUri().getScheme() == "file"

    def exists(self, path: str) -> bool:
        return self._files.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._files.isFile(self._path(path))

    def size_in_bytes(self, path: str) -> int:
        return self._files.getContentSummary(self._path(path)).getLength()

    def state(self, path: str) -> tuple[int, int]:
        """Return modification time and size, used to detect added, removed or rewritten files."""
        status = self._files.getFileStatus(self._path(path))
        return status.getModificationTime(), self.size_in_bytes(path)

    def make_folder(self, path: str) -> None:
        self._files.mkdirs(self._path(path))

    def own_folder(self, parent: str) -> tuple[str, Callable[[], object]]:
        """Create a unique subdirectory. Return its path and a callback that deletes only it."""
        temp_dir = f"{parent.rstrip('/')}/chalkline-{uuid.uuid4().hex}"
        self.make_folder(temp_dir)
        return temp_dir, lambda: self._files.delete(self._path(temp_dir), True)

    @contextmanager
    def temporary_folder(self, parent: str) -> Iterator[str]:
        """Yield a temporary directory under `parent` and delete it on exit."""
        temp_dir, cleanup = self.own_folder(parent)
        try:
            yield temp_dir
        finally:
            cleanup()

    def names_in(self, folder: str) -> list[str]:
        statuses = self._files.listStatus(self._path(folder))
        return sorted(status.getPath().getName() for status in statuses)

    def read_text(self, path: str) -> str:
        stream = self._files.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        stream = self._files.create(self._path(path))
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def commit(self, staging_path: str, target_path: str) -> None:
        """Rename a staged file or directory to `target_path`, which must not already exist."""
        if self.exists(target_path):
            raise FileExistsError(
                f"{target_path} was written by another job in the meantime"
            )
        if not self._files.rename(self._path(staging_path), self._path(target_path)):
            raise OSError(f"could not rename {staging_path} to {target_path}")

    def gather(self, staging_dir: str, target_dir: str) -> None:
        """Move staged data files into `target_dir`, preserving the subdirectory layout."""
        for name in self.names_in(staging_dir):
            source = f"{staging_dir}/{name}"
            target = f"{target_dir}/{name}"
            if self.exists(target) and not self.is_file(source):
                self.gather(source, target)
            elif not name.startswith("_"):
                self.commit(source, target)

    def point(self, link: str, target: str) -> None:
        """Atomically create or update a symlink to the relative path `target`."""
        link_path = self._files.makeQualified(self._path(link)).toUri().getPath()
        if os.path.lexists(link_path) and not os.path.islink(link_path):
            raise FileExistsError(f"{link} is in the way, and is no link")
        staging_path = f"{os.path.dirname(link_path)}/_{uuid.uuid4().hex}"
        os.symlink(target, staging_path)
        os.replace(staging_path, link_path)
