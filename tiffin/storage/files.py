"""Small-file utilities for any Hadoop-compatible file system."""

import posixpath
import uuid

from pyspark.sql import SparkSession

# Parquet options for JSON strings and hex ids, which Spark's default codec compresses poorly.
ZSTD_WRITE_OPTIONS = {"compression": "zstd", "parquet.compression.codec.zstd.level": 1}


def get_java_class(spark: SparkSession, name: str):
    """Look up a class in the session's JVM by its fully qualified name."""
    return getattr(spark._jvm, name)


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = get_java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted, non-hidden names in a folder, or an empty list if it doesn't exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    paths = get_java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(hadoop_path)
    )
    if not len(paths):
        return []
    # Fetch the listing as a single "{a,b}" string to avoid three JVM calls per entry.
    listing = get_java_class(spark, "org.apache.commons.lang3.ArrayUtils").toString(
        paths
    )
    names = listing[1:-1].replace(f"{paths[0].getParent()}/", "").split(",")
    return sorted(name for name in names if not name.startswith((".", "_")))


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents if they are missing."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder, failing if the target already exists."""
    fs, target_path = _get_filesystem_and_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    if not fs.rename(_get_filesystem_and_path(spark, source)[1], target_path):
        raise OSError(f"could not move {source} to {target}")


def write_text(spark: SparkSession, path: str, content: str) -> None:
    """Atomically create a new UTF-8 text file."""
    write_bytes(spark, path, content.encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Atomically create a new file by writing a temporary file and renaming it."""
    temp_path = f"{posixpath.dirname(path)}/.{uuid.uuid4().hex}"
    fs, hadoop_path = _get_filesystem_and_path(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    move(spark, temp_path, path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


class ManagedFolder:
    """A uniquely named folder created by this process. The library deletes no other folders."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}-{uuid.uuid4().hex[:16]}"
        self.path = posixpath.join(parent, self.name)
        self._system, self._location = _get_filesystem_and_path(spark, self.path)
        self._system.mkdirs(self._location)

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._system.delete(self._location, True)

    def remove_on_exit(self) -> None:
        """Schedule the folder for deletion when the application exits."""
        self._system.deleteOnExit(self._location)
