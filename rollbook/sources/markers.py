"""Marker files and file system operations used to commit snapshots and table versions.

These use the same Hadoop file system as Spark's own writes, so they work with any URI that Spark can write
to, with the same credentials. PySpark has no public API for this, hence the use of its JVM gateway.
"""

import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from rollbook.errors import OutputExistsError


def qualify_uri(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI that Spark uses for a path or URI."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.makeQualified(path).toString().rstrip("/")


def resolve_uri(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI with the session's mounts resolved. The location need not exist yet."""
    fs, path = _get_fs_and_path(spark, qualify_uri(spark, location))
    missing_segments = []
    while not path.isRoot() and not fs.exists(path):
        missing_segments.insert(0, path.getName())
        path = path.getParent()
    return "/".join([fs.resolvePath(path).toString().rstrip("/"), *missing_segments])


def file_system_settings(spark: SparkSession) -> dict[str, str]:
    """Return the session's Hadoop file system settings (``fs.*`` and ``dfs.*``)."""
    return dict(_get_hadoop_conf(spark).getValByRegex(r"^d?fs\."))


def exists(spark: SparkSession, uri: str) -> bool:
    fs, path = _get_fs_and_path(spark, uri)
    return fs.exists(path)


def file_sizes(spark: SparkSession, uri: str) -> dict[str, int]:
    """Map file names to sizes in bytes, for a single file or the top level of one job's output directory."""
    fs, path = _get_fs_and_path(spark, uri)
    return {
        status.getPath().getName(): status.getLen()
        for status in fs.listStatus(path)
        if status.isFile()
    }


def is_file(spark: SparkSession, uri: str) -> bool:
    fs, path = _get_fs_and_path(spark, uri)
    return fs.isFile(path)


def total_bytes(spark: SparkSession, uri: str) -> int:
    fs, path = _get_fs_and_path(spark, uri)
    return fs.getContentSummary(path).getLength()


def make_folders(spark: SparkSession, *uris: str) -> None:
    for uri in uris:
        fs, path = _get_fs_and_path(spark, uri)
        fs.mkdirs(path)


def move(spark: SparkSession, staging_uri: str, uri: str) -> None:
    """Rename a staged file or directory to its final path. Raise ``OutputExistsError`` if another job wrote it first."""
    fs, path = _get_fs_and_path(spark, uri)
    fs.mkdirs(path.getParent())
    if fs.exists(path) or not fs.rename(_get_fs_and_path(spark, staging_uri)[1], path):
        raise OutputExistsError(f"Another job wrote {uri} meanwhile.")


def read(spark: SparkSession, uri: str) -> str:
    fs, path = _get_fs_and_path(spark, uri)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create(spark: SparkSession, uri: str, text: str = "") -> None:
    """Create a file atomically. Raise ``OutputExistsError`` if another job wrote it first."""
    fs, path = _get_fs_and_path(spark, uri)
    staging_path = path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(staging_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    move(spark, staging_path.toString(), uri)


def _get_fs_and_path(spark: SparkSession, uri: str) -> tuple[JavaObject, JavaObject]:
    # Without the trailing slash, Hadoop resolves a bare bucket URI to the working directory in that bucket.
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(f"{uri}/")
    return path.getFileSystem(_get_hadoop_conf(spark)), path


def _get_hadoop_conf(spark: SparkSession) -> JavaObject:
    return spark._jsparkSession.sessionState().newHadoopConf()
