"""Access to small metadata files on any storage Spark is configured for: HDFS, an object store or local disk."""

import uuid

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper for the Hadoop file system operations that the DataFrame API does not expose."""

    def __init__(self, spark: SparkSession):
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._configuration = spark._jsc.hadoopConfiguration()

    def _resolve(self, location: str):
        path = self._path_class(location)
        return path.getFileSystem(self._configuration), path

    def absolute(self, location: str) -> str:
        """Return the fully qualified path with its scheme, resolving relative paths against the working directory."""
        filesystem, path = self._resolve(location)
        return filesystem.makeQualified(path).toString()

    def exists(self, location: str) -> bool:
        """Return whether a file or directory exists at ``location``."""
        filesystem, path = self._resolve(location)
        return filesystem.exists(path)

    def make_folder(self, location: str) -> None:
        """Create a directory and its parents if they do not exist."""
        filesystem, path = self._resolve(location)
        filesystem.mkdirs(path)

    def read_text(self, location: str) -> str:
        """Read the contents of a small UTF-8 file."""
        filesystem, path = self._resolve(location)
        stream = filesystem.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, location: str, text: str) -> None:
        """Write a new file atomically, raising `FileExistsError` if it already exists."""
        filesystem, path = self._resolve(location)
        temp_path = self._path_class(path.getParent(), f".draft-{uuid.uuid4().hex}")
        stream = filesystem.create(temp_path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if filesystem.exists(path) or not filesystem.rename(temp_path, path):
            filesystem.delete(temp_path, False)
            raise FileExistsError(location)

    def remove(self, location: str) -> None:
        """Recursively delete a scratch directory created by this run."""
        filesystem, path = self._resolve(location)
        filesystem.delete(path, True)
