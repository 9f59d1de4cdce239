"""Small-file I/O and directory listings on any file system that Spark supports."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """Hadoop FileSystem wrapper for file operations that the DataFrame API does not provide."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._hadoop_path(path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether the path exists and is a directory."""
        return self._files.isDirectory(self._root)

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        names = (
            entry.getPath().getName() for entry in self._files.listStatus(self._root)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def has(self, name: str) -> bool:
        """Return whether the directory contains an entry with this name."""
        return self._files.exists(self._hadoop_path(self._root, name))

    def read_text(self, name: str) -> str:
        """Read a small file as UTF-8 text."""
        stream = self._files.open(self._hadoop_path(self._root, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def remove(self) -> None:
        """Delete the directory recursively. Only use this on a directory created by the current run."""
        self._files.delete(self._root, True)

    def uri(self) -> str:
        """Return the fully qualified URI, including the scheme that Spark would resolve."""
        return self._files.makeQualified(self._root).toUri().toString()

    def create_text(self, name: str, text: str) -> None:
        """Create a small UTF-8 file using :meth:`create_bytes`."""
        self.create_bytes(name, text.encode())

    def create_bytes(self, name: str, content: bytes) -> None:
        """Create a file atomically. Raise ``FileExistsError`` if it already exists."""
        temp_path, target_path = (
            self._hadoop_path(self._root, part)
            for part in (f"_{uuid.uuid4().hex}", name)
        )
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(
                f"{target_path.toString()} was created by another writer; run again."
            )
