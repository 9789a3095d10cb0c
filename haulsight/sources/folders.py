"""Path utilities for any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


def new_staging_name() -> str:
    """Return a unique staging name. The leading underscore hides it from Spark readers."""
    return f"_staging-{uuid.uuid4().hex}"


class Folder:
    """A directory accessed through Hadoop's ``FileSystem``. Entry names are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def path_of(self, name: str) -> str:
        return f"{self.path}/{name}" if name else self.path

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves identically in every session."""
        return self._fs.makeQualified(self._entry("")).toString()

    def _entry(self, name: str):
        return self._hadoop_path(self.path_of(name))

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._entry(name))

    def is_file(self) -> bool:
        return self._fs.isFile(self._entry(""))

    def names(self, prefix: str, within: str = "") -> list[str]:
        """List the entry names that start with ``prefix``."""
        return [status.getPath().getName() for status in self._matches(prefix, within)]

    def has_any(self, prefix: str) -> bool:
        return len(self._matches(prefix, "")) > 0

    def has_data(self, name: str = "") -> bool:
        """Return whether the entry contains Spark part files at any depth, ignoring hidden directories."""
        files = self._fs.listFiles(self._entry(name), True)
        base_uri_length = len(self.uri())
        while files.hasNext():
            relative_path = files.next().getPath().toString()[base_uri_length:]
            if "/part-" in relative_path and "/_" not in relative_path:
                return True
        return False

    def _matches(self, prefix: str, within: str):
        return (
            self._fs.globStatus(self._hadoop_path(f"{self.path_of(within)}/{prefix}*"))
            or []
        )

    def size(self, name: str = "") -> int:
        return self._fs.getContentSummary(self._entry(name)).getLength()

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        stream = self._fs.create(self._entry(name), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def write_once(self, name: str, text: str) -> str:
        """Atomically create a small file if it does not exist, and return the file's contents."""
        if not self.exists(name):
            staging_name = new_staging_name()
            self.write_text(staging_name, text)
            try:
                self.rename(staging_name, name)
                return text
            except OSError:
                self.remove(staging_name)
        return self.read_text(name)

    def rename(self, name: str, new_name: str) -> None:
        target = self._entry(new_name)
        if not self._fs.exists(target.getParent()):
            self._fs.mkdirs(target.getParent())
        if self._fs.exists(target) or not self._fs.rename(self._entry(name), target):
            raise OSError(
                f"could not create {self.path_of(new_name)}; is another run writing to the table?"
            )

    def move_to(self, name: str, destination: "Folder", new_name: str) -> None:
        """Atomically move an entry to ``destination``, an existing directory on the same file system."""
        if destination.exists(new_name) or not self._fs.rename(
            self._entry(name), destination._entry(new_name)
        ):
            raise OSError(
                f"could not create {destination.path_of(new_name)}; is another run writing to the table?"
            )

    def remove(self, name: str) -> None:
        self._fs.delete(self._entry(name), True)
