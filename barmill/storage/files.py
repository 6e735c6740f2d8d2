"""File operations missing from Spark's API, for any Hadoop-compatible file system.

None of these operations delete or overwrite data.
"""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed with the session's Hadoop configuration; ``path`` is absolute."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_path = self._new_path(str(path))
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path = self._files.makeQualified(hadoop_path).toString()

    def exists(self, name: str) -> bool:
        """Return whether ``name`` exists in this directory."""
        return self._files.exists(self._at(name))

    def make(self, name: str) -> None:
        """Create the subdirectory ``name`` if it does not exist."""
        self._files.mkdirs(self._at(name))

    def last_match(self, pattern: str) -> str | None:
        """Return the base name of the last glob match in sort order, or None if nothing matches."""
        matches = self._files.globStatus(self._at(pattern))
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def changed_at(self, pattern: str) -> dict[str, int]:
        """Map the base name of each glob match to its modification time in epoch milliseconds."""
        matches = self._files.globStatus(self._at(pattern)) or ()
        return {
            match.getPath().getName(): match.getModificationTime() for match in matches
        }

    def read_text(self, name: str) -> str:
        """Read the contents of a small text file."""
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically by writing a temporary file and renaming it."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        stream = self._files.create(self._at(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, source: str, target: str) -> None:
        """Rename a file or directory; raise ``FileExistsError`` if ``target`` already exists."""
        if self.exists(target) or not self._files.rename(
            self._at(source), self._at(target)
        ):
            raise FileExistsError(f"{self.path}/{target}")

    def _at(self, name: str):
        return self._new_path(f"{self.path}/{name}")
