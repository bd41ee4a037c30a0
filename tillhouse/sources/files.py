"""File and folder operations on any file system Spark can read, using the Hadoop FileSystem API."""

import re

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper for the Hadoop file system of ``root``. Handles only paths and small metadata files, never table data."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(root).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.root = self._system.makeQualified(self._path(root)).toString().rstrip("/")

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def files_in(self, folder: str) -> list[str]:
        """List the file names in a folder (non-recursive), excluding files that Spark treats as hidden."""
        return self._names(folder, folders=False)

    def folders_in(self, folder: str) -> list[str]:
        return self._names(folder, folders=True)

    def make_folder(self, folder: str) -> None:
        if not self.exists(folder):
            self._system.mkdirs(self._path(folder))

    def move(self, source: str, target: str) -> None:
        """Rename a file or folder. Raises ``FileExistsError`` rather than overwriting an existing target."""
        if self.exists(target):
            raise FileExistsError(target)
        self.make_folder(target.rpartition("/")[0])
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")

    def remove_folder(self, folder: str) -> None:
        """Permanently delete a folder and its contents. Only use on folders the caller created in the current run."""
        if not self._system.delete(self._path(folder), True):
            raise OSError(f"could not remove {folder}")

    def read_line(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return stream.readLine()
        finally:
            stream.close()

    def read_line_if_present(self, path: str) -> str | None:
        """Return the file's first line, or None if the file does not exist or is moved concurrently."""
        try:
            return self.read_line(path) if self.exists(path) else None
        except Py4JJavaError:
            if self.exists(path):
                raise
            return None

    def write_line(self, path: str, line: str) -> None:
        """Atomically create a single-line ASCII file by writing a temporary file and renaming it."""
        folder, _, name = path.rpartition("/")
        temp_path = f"{folder}/_{name}"
        stream = self._system.create(self._path(temp_path))
        try:
            stream.write(line.encode("ascii"))
        finally:
            stream.close()
        self.move(temp_path, path)

    def _names(self, folder: str, folders: bool) -> list[str]:
        if not self.exists(folder):
            return []
        entries = self._system.listStatus(self._path(folder))
        names = (
            entry.getPath().getName()
            for entry in entries
            if entry.isDirectory() == folders
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)
