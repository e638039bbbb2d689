"""File operations not provided by Spark's readers and writers, for any Hadoop-compatible file system."""

import os
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


class Location:
    """A file or directory on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    @property
    def parent(self) -> "Location":
        return Location(
            self.spark, self._fs.makeQualified(self._path).getParent().toString()
        )

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def is_local(self) -> bool:
        return self._fs.getUri().getScheme() == "file"

    def size(self) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._fs.getContentSummary(self._path).getLength()

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def names(self, older_than_ms: int | None = None) -> list[str]:
        """List sorted entry names that are not hidden from Spark, optionally only those modified before a cutoff."""
        if not self.exists():
            return []
        entries = self._fs.listStatus(self._path)
        if older_than_ms is not None:
            entries = (
                entry
                for entry in entries
                if entry.getModificationTime() < older_than_ms
            )
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Atomically create a small text file. With concurrent writers, all but one raise an error."""
        staging_file = self.parent / f"_draft-{uuid.uuid4().hex}"
        stream = self._fs.create(staging_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        try:
            if self.is_local():
                # A local rename would overwrite a concurrent writer's file, whereas a hard link fails if it exists.
                os.link(
                    *(
                        self._fs.makeQualified(location._path).toUri().getPath()
                        for location in (staging_file, self)
                    )
                )
            else:
                staging_file.publish_as(self)
        finally:
            self._fs.delete(staging_file._path, False)

    def publish_as(self, target: "Location") -> None:
        """Rename a staged file or directory to ``target``. Raises ``FileExistsError`` if the target exists."""
        if target.exists():
            raise FileExistsError(target.path)
        target.parent.make_folder()
        if not self._fs.rename(self._path, target._path):
            if target.exists():
                raise FileExistsError(target.path)
            raise OSError(f"could not publish {self.path} as {target.path}")


class ScratchFolder(Location):
    """A uniquely named directory. It holds only this run's files, so it is the only location that is safe to delete."""

    def __init__(self, parent: Location, prefix: str):
        super().__init__(parent.spark, f"{parent.path}/{prefix}-{uuid.uuid4().hex}")

    def remove(self, subfolder: str = "") -> None:
        self._fs.delete((self / subfolder)._path, True)

    def publish_as(self, target: Location) -> None:
        """Rename the directory to ``target`` and track the new path, so this run retains ownership."""
        super().publish_as(target)
        self.path, self._path = target.path, target._path

    def remove_at_exit(self) -> None:
        self.make_folder()
        self._fs.deleteOnExit(self._path)


def write_once(
    target: Location, write_fn: Callable[[str], None]
) -> ScratchFolder | None:
    """Run ``write_fn`` on a hidden staging directory, then rename it to ``target`` unless the target already exists.

    Readers never see partial output, and retrying after a crash does not duplicate rows. ``write_fn`` always runs,
    because a stateful stream only commits state when its batch is computed. Returns the directory if this call published it.
    """
    staging_dir = ScratchFolder(target.parent, "_draft")
    try:
        write_fn(staging_dir.path)
        if not target.exists():
            staging_dir.publish_as(target)
            return staging_dir
    finally:
        if staging_dir.path != target.path:
            staging_dir.remove()
    return None
