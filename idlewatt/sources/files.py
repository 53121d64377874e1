"""Hadoop FileSystem helpers for file operations that the DataFrame API doesn't provide."""

import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession


class Location:
    """A file or directory on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        unqualified_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
        self._fs = unqualified_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(unqualified_path)

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, child: str) -> "Location":
        """Resolve a path against this directory. Absolute paths are left unchanged."""
        resolved_path = self._spark._jvm.org.apache.hadoop.fs.Path(self._path, child)
        return Location(self._spark, resolved_path.toString())

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        """Return whether the path is an existing file."""
        return self.exists() and self._fs.getFileStatus(self._path).isFile()

    def size(self) -> int:
        """Return the file size in bytes."""
        return self._fs.getFileStatus(self._path).getLen()

    def names(self) -> Iterator[str]:
        """List the directory's entry names. The result is empty if the directory is missing."""
        statuses = self._fs.listStatus(self._path) if self.exists() else []
        return (status.getPath().getName() for status in statuses)

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last entry name that matches a glob pattern, if any."""
        matches = self._fs.globStatus((self / pattern)._path)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def fingerprint(self) -> str:
        """Return a fingerprint of the file metadata that changes when the data is rewritten."""
        # Directories on object stores have no modification time, so use that of the last file.
        last_entry = None if self.is_file() else self.last_name("*")
        mtime_source = self / last_entry if last_entry else self
        mtime = self._fs.getFileStatus(mtime_source._path).getModificationTime()
        summary = self._fs.getContentSummary(self._path)
        return f"{last_entry}:{mtime}:{summary.getLength()}:{summary.getFileCount()}"

    def parquet_types(self) -> dict[str, str]:
        """Return a Parquet file's logical types by column name, omitting columns without one."""
        parquet = self._spark._jvm.org.apache.parquet.hadoop
        input_file = parquet.util.HadoopInputFile.fromPath(
            self._path, self._fs.getConf()
        )
        reader = parquet.ParquetFileReader.open(input_file)
        try:
            fields = reader.getFileMetaData().getSchema().getFields()
            types = {
                field.getName(): field.getLogicalTypeAnnotation() for field in fields
            }
            return {
                name: dtype.toString()
                for name, dtype in types.items()
                if dtype is not None
            }
        finally:
            reader.close()

    def remove_on_exit(self) -> None:
        """Mark a scratch path for deletion when Spark exits. The path must already exist."""
        self._fs.deleteOnExit(self._path)

    def read_text(self) -> str:
        """Read a small UTF-8 file."""
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> bool:
        """Atomically create a small text file. Return False if it already exists."""
        if self.exists():
            return False
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        return not self.exists() and self._fs.rename(temp_path, self._path)
