"""File system helpers that call the Hadoop FileSystem API with the session's configuration."""

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def touch(spark: SparkSession, path: str) -> bool:
    """Atomically create an empty marker file unless the path exists. Only one concurrent caller gets True."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.getUri().getScheme() == "file":
        # On the local file system Hadoop checks and then creates, which can race; Java's createNewFile is atomic.
        fs.mkdirs(hadoop_path.getParent())
        return fs.pathToFile(hadoop_path).createNewFile()
    try:
        return fs.createNewFile(hadoop_path)
    except Py4JJavaError:
        if not fs.exists(hadoop_path):
            raise
        return False


def block_marker(spark: SparkSession, path: str) -> bool:
    """Create a folder at a marker's path so that ``touch`` can never create it. Return False if the marker file exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    try:
        fs.mkdirs(hadoop_path)
    except Py4JJavaError:
        if not fs.exists(hadoop_path):
            raise
    return fs.getFileStatus(hadoop_path).isDirectory()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file, which must not exist yet."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as output_stream:
        output_stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as input_stream:
        return bytes(input_stream.readAllBytes()).decode()


def qualified_path(spark: SparkSession, path: str) -> str:
    """Return the path with its scheme and authority, as Spark's file sources report it."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the path as a fully qualified, percent-encoded URI that resolves the same way on every machine."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def get_fingerprint(spark: SparkSession, path: str) -> str:
    """Return a string that changes when a file or folder is replaced or grows."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    status = fs.getFileStatus(hadoop_path)
    summary = fs.getContentSummary(hadoop_path)
    return f"{summary.getFileCount()} files, {summary.getLength()} bytes, modified {status.getModificationTime()}"


def children(spark: SparkSession, folder: str) -> Iterator[tuple[str, int, bool]]:
    """Yield ``(name, size, is_file)`` for each entry directly under a folder.

    On HDFS and object stores the listing is paginated and fetched lazily.
    """
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    entries = fs.listStatusIterator(hadoop_path)
    while entries.hasNext():
        status = entries.next()
        yield status.getPath().getName(), status.getLen(), status.isFile()


def list_marked_folders(spark: SparkSession, parent: str, marker: str) -> list[str]:
    """Return the names of the folders directly under ``parent`` that contain the given marker file."""
    fs, pattern = _resolve_hadoop_path(spark, f"{parent}/*/{marker}")
    return [
        status.getPath().getParent().getName()
        for status in fs.globStatus(pattern) or []
    ]


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a new, unique path under ``parent``, and recursively delete only that path on exit."""
    path = f"{parent}/temporary-{uuid.uuid4().hex}"
    try:
        yield path
    finally:
        fs, hadoop_path = _resolve_hadoop_path(spark, path)
        fs.delete(hadoop_path, True)
