"""Directory listings and small marker files on any Hadoop-compatible file system."""

import uuid
from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession


class Location:
    """A Hadoop path whose file system is resolved from its URI scheme."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._text = path
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI, including scheme and authority."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._files.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted non-hidden entry names, or an empty list if the path is missing."""
        if not self.exists():
            return []
        names = (
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )
        return sorted(name for name in names if not _is_hidden(name))

    def any_name(self) -> str | None:
        """Return one non-hidden entry name, if any, without listing the whole directory."""
        if not self.exists():
            return None
        entries = self._files.listStatusIterator(self._path)
        while entries.hasNext():
            name = entries.next().getPath().getName()
            if not _is_hidden(name):
                return name
        return None

    def read_text(self) -> str:
        """Read a small file as text."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write a small text file in place. An interrupted write may leave it truncated."""
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Write a small binary file in place. An interrupted write may leave it truncated."""
        stream = self._files.create(self._path, True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Create a small text file atomically by renaming a temporary file."""
        parent_dir, _, name = self._text.rpartition("/")
        temp_file = Location(self._spark, f"{parent_dir}/_{name}.{uuid.uuid4().hex}")
        temp_file.write_text(text)
        if self.exists() or not self._files.rename(temp_file._path, self._path):
            raise FileExistsError(self._text)

    def remove(self) -> None:
        """Delete this directory recursively. Intended only for a run's own intermediate tables."""
        self._files.delete(self._path, True)


def resolve_arrow_path(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow file system and path, for use in executor tasks."""
    scheme, _, rest = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), rest
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, '/:@')}"
    )


def estimate_stored_bytes(df: DataFrame) -> int:
    """Estimate the total file size of a freshly read table from Spark's plan statistics."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _is_hidden(name: str) -> bool:
    return name.startswith(("_", "."))
