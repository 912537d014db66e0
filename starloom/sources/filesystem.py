"""File operations that Spark's readers and writers lack, for any Hadoop file system."""

from uuid import uuid4

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper for the file system at ``location``, using the session's Hadoop configuration."""

    _claimed: set[str] = set()

    def __init__(self, spark: SparkSession, location: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._path(location).getFileSystem(hadoop_conf)

    def qualify(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._files.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at ``path``."""
        return self._files.exists(self._path(path))

    def names_in(self, folder: str) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the folder is missing."""
        if not self._files.isDirectory(self._path(folder)):
            return []
        names = (
            entry.getPath().getName()
            for entry in self._files.listStatus(self._path(folder))
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def last_match(self, pattern: str) -> str | None:
        """Return the lexicographically last path matching a glob pattern, or None if none match."""
        matches = self._files.globStatus(self._path(pattern))
        return matches[-1].getPath().toString() if matches else None

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._files.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_file(self, folder: str, name: str, contents: bytes) -> None:
        """Create a small file atomically. An existing file is never overwritten."""
        temp_path = self._path(f"{folder}/_{uuid4().hex}")
        target = self._path(f"{folder}/{name}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(contents)
        finally:
            stream.close()
        if self._files.exists(target) or not self._files.rename(temp_path, target):
            raise FileExistsError(f"{folder}/{name}")

    def create_temporary_folder(self, parent: str, prefix: str) -> str:
        """Create a uniquely named folder that is deleted when the application exits."""
        folder = self.qualify(f"{parent}/starloom-{prefix}-{uuid4().hex}")
        self._files.mkdirs(self._path(folder))
        self._files.deleteOnExit(self._path(folder))
        return folder

    @classmethod
    def claim(cls, folder: str) -> None:
        """Register ownership of a uniquely named folder that this process is about to create."""
        cls._claimed.add(folder)

    def remove_if_own(self, folder: str) -> bool:
        """Delete a folder if it or its direct parent is claimed, and return whether either was.

        This is the library's only delete operation, so it cannot remove files it does not own.
        """
        is_owned = not self._claimed.isdisjoint([folder, folder.rpartition("/")[0]])
        if is_owned:
            self._files.delete(self._path(folder), True)
            self._claimed.discard(folder)
        return is_owned
