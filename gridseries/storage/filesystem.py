"""Directory listing and small-file I/O using the same Hadoop file systems as Spark."""

import codecs
import os
import re
import uuid
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

# Hadoop collapses repeated slashes, so this delimiter never appears in a path.
_NAME_SEPARATOR = "////"


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so the path matches literally. Spark readers treat every path as a glob."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, as Spark reports it."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path exists and is a file."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.isFile(hadoop_path)


def glob(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the files and folders under ``folder`` that match ``pattern``, including hidden ones."""
    fs, hadoop_path = _resolve(spark, f"{escape_glob(folder)}/{pattern}")
    if not (statuses := fs.globStatus(hadoop_path)):
        return []
    # Fetch all paths from the JVM as one string; a Py4J call per path would take longer than the listing itself.
    paths = spark._jvm.scala.Predef.genericWrapArray(
        spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
    )
    return paths.mkString(_NAME_SEPARATOR).split(_NAME_SEPARATOR)


def arrow_location(uri: str) -> tuple[FileSystem, str]:
    """Resolve a qualified path to an Arrow file system and path. Python workers cannot use Hadoop's FileSystem API."""
    scheme, authority, path = re.fullmatch(
        r"(\w+):(?://([^/]*))?(.*)", uri, re.DOTALL
    ).groups("")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}{quote(path)}"
    )


def file_name_encoding(spark: SparkSession) -> str:
    """Return the JVM's encoding for local filenames, which is determined by its locale at startup."""
    return spark._jvm.java.lang.System.getProperty("sun.jnu.encoding")


def check_filename_encoding(spark: SparkSession, folder: str) -> None:
    """Raise if the JVM uses an ASCII locale and would silently omit non-ASCII filenames in a local folder."""
    scheme, _, path = qualify_path(spark, folder).partition(":")
    if scheme == "file" and codecs.lookup(file_name_encoding(spark)).name == "ascii":
        if non_ascii_names := [name for name in os.listdir(path) if not name.isascii()]:
            raise OSError(
                f"Spark cannot see {non_ascii_names[0]!r} in {folder}; start it with a locale such as LANG=C.UTF-8"
            )


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 text file."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 text file."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


class TemporaryFolder:
    """A uniquely named temporary folder, deleted on application exit or earlier by calling ``remove``."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent}/scratch-{uuid.uuid4().hex}"
        self._filesystem, self._made = _resolve(spark, self.path)
        self._filesystem.mkdirs(self._made)
        self._filesystem.deleteOnExit(self._made)

    def remove(self) -> None:
        """Delete the folder and its contents immediately."""
        self._filesystem.delete(self._made, True)
        self._filesystem.cancelDeleteOnExit(self._made)
