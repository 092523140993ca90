"""File system operations that the DataFrame API lacks, implemented with the Hadoop FileSystem API."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class FileSystemClient:
    """Lists, creates and renames paths on any file system that Spark can access."""

    def __init__(self, spark: SparkSession):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._streams = spark._jvm.org.apache.commons.io.IOUtils
        self._configuration = spark._jsparkSession.sessionState().newHadoopConf()

    def _locate(self, path: str):
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def is_file(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.isFile(hadoop_path)

    def any_match(self, pattern: str) -> bool:
        """Return whether any path matches the glob pattern."""
        fs, hadoop_path = self._locate(pattern)
        return bool(fs.globStatus(hadoop_path))

    def names(self, folder: str, prefix: str = "") -> list[str]:
        """Return the sorted names in ``folder`` that start with ``prefix``, or an empty list if it does not exist."""
        fs, hadoop_path = self._locate(folder)
        if not fs.exists(hadoop_path):
            return []
        entry_names = (
            status.getPath().getName() for status in fs.listStatus(hadoop_path)
        )
        return sorted(name for name in entry_names if name.startswith(prefix))

    def numbers(self, folder: str, column: str) -> list[int]:
        """Return the partition values of the ``column=<integer>`` subfolders of ``folder``, in ascending order."""
        prefix = f"{column}="
        return sorted(
            int(name.removeprefix(prefix)) for name in self.names(folder, prefix)
        )

    def make_folder(self, folder: str) -> None:
        fs, hadoop_path = self._locate(folder)
        if not fs.mkdirs(hadoop_path):
            raise OSError(f"cannot create {folder}")

    def write_text(self, path: str, text: str) -> None:
        """Write a small text file. Fails if the file already exists."""
        fs, hadoop_path = self._locate(path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def read_text(self, path: str) -> str:
        """Return the contents of a small text file."""
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            return self._streams.toString(stream, "UTF-8")
        finally:
            stream.close()

    def rename(self, source: str, target: str) -> None:
        """Rename a file or folder. Fails if ``target`` already exists."""
        fs, hadoop_path = self._locate(source)
        if self.exists(target):
            raise FileExistsError(target)
        if not fs.rename(hadoop_path, self._path(target)):
            raise OSError(f"cannot rename {source} to {target}")

    @contextmanager
    def temporary_folder(self, parent: str, prefix: str) -> Iterator[str]:
        """Create a uniquely named folder in ``parent`` and delete it on exit, unless it was renamed.

        This is the only place where the library deletes anything from shared storage.
        """
        folder = f"{parent}/{prefix}-{uuid.uuid4().hex}"
        self.make_folder(folder)
        try:
            yield folder
        finally:
            fs, hadoop_path = self._locate(folder)
            fs.delete(hadoop_path, True)
