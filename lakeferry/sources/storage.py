"""Folder listings and small control files on any Hadoop-compatible file system."""

import re
import time
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from datetime import UTC, datetime

from pyspark.sql import SparkSession

SUPERSEDED_DIR = "_superseded"


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Folder:
    """A folder on a Hadoop file system. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._make_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._own = self._make_path(self.path)
        self._fs = self._own.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def __contains__(self, name: str) -> bool:
        return self._fs.exists(self._make_path(self / name))

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme, so it resolves the same way on every node."""
        return self._fs.makeQualified(self._own).toString()

    def names(self) -> list[str]:
        """Return the sorted names of the direct children."""
        return sorted(status.getPath().getName() for status in self._children())

    def modification_times(self) -> dict[str, datetime]:
        """Return the UTC modification time of each direct child."""
        return {
            status.getPath().getName(): datetime.fromtimestamp(
                status.getModificationTime() / 1000, UTC
            )
            for status in self._children()
        }

    def read_text(self, name: str) -> str:
        """Read a control file as text."""
        with closing(self._fs.open(self._make_path(self / name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_text(self, name: str, text: str) -> None:
        """Create a control file atomically."""
        with self.draft() as temp_name:
            with closing(
                self._fs.create(self._make_path(self / temp_name), False)
            ) as stream:
                stream.write(text.encode())
            self.rename(temp_name, name)

    @contextmanager
    def draft(self) -> Iterator[str]:
        """Yield a hidden temporary name to write to and then `rename`. Anything left there is deleted on exit."""
        name = f"_draft-{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self._fs.delete(self._make_path(self / name), True)

    def rename(self, old_name: str, new_name: str) -> None:
        """Move a child to a relative path that must not already exist."""
        target = self._make_path(self / new_name)
        if "/" in new_name:
            self._fs.mkdirs(target.getParent())
        if self._fs.exists(target) or not self._fs.rename(
            self._make_path(self / old_name), target
        ):
            raise FileExistsError(self / new_name)

    def replace(self, temp_name: str, name: str) -> None:
        """Rename `temp_name` to `name`, keeping a readable backup of any existing entry under `_superseded`."""
        if name not in self:
            return self.rename(temp_name, name)
        backup_path = f"{SUPERSEDED_DIR}/{time.time_ns()}/{name}"
        self.rename(name, backup_path)
        try:
            self.rename(temp_name, name)
        except Exception:
            self.rename(backup_path, name)
            raise

    def _children(self) -> list:
        return (
            list(self._fs.listStatus(self._own)) if self._fs.exists(self._own) else []
        )
