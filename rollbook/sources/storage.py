"""Read and write whole files by object key from within Spark tasks.

Spark's built-in file sources skip empty files and names that start with an underscore, and cannot set an
output file's name, so listing and whole-file access go through Arrow. The session's Hadoop file system first
resolves mounts such as ``viewfs://``, and its endpoints and credentials are passed to Arrow. As in Spark, URI
paths are taken literally and never percent-decoded.
"""

import os
import posixpath
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyarrow import NativeFile, fs
from pyspark.sql import SparkSession

from rollbook.errors import RollbookError
from rollbook.sources import markers

# Maps Arrow S3 options to the equivalent Hadoop S3A settings.
_S3_OPTIONS = {
    "access_key": "access.key",
    "secret_key": "secret.key",
    "session_token": "session.token",
    "role_arn": "assumed.role.arn",
    "region": "endpoint.region",
    "endpoint_override": "endpoint",
}


@dataclass(frozen=True)
class Folder:
    """A serializable directory handle for use in tasks. Keys are paths relative to ``root``."""

    system: fs.FileSystem
    root: str

    def open(self, key: str) -> NativeFile:
        return self.system.open_input_file(f"{self.root}/{key}")

    def read(self, key: str) -> bytes:
        with self.open(key) as stream:
            return stream.read()

    @contextmanager
    def create(self, key: str) -> Iterator[NativeFile]:
        """Write a file atomically, so that readers never see partial output and retries are safe."""
        path = f"{self.root}/{key}"
        parent = posixpath.dirname(path)
        staging_path = f"{parent}/.{uuid.uuid4().hex}.draft"
        self.system.create_dir(parent)
        with self.system.open_output_stream(
            staging_path, compression=None, buffer_size=1 << 20
        ) as stream:
            yield stream
        self.system.move(staging_path, path)

    def has_folder(self, prefix: str) -> bool:
        return (
            self.system.get_file_info(f"{self.root}/{prefix}").type
            == fs.FileType.Directory
        )

    def entries(self, prefix: str) -> Iterator[fs.FileInfo]:
        """Yield the direct children of ``prefix``. Local listings are streamed; Arrow loads remote listings in full."""
        path = f"{self.root}/{prefix}"
        if isinstance(self.system, fs.LocalFileSystem):
            with os.scandir(path) as dir_entries:
                yield from (
                    self.system.get_file_info(entry.path) for entry in dir_entries
                )
        else:
            yield from self.system.get_file_info(fs.FileSelector(path))


def open_folder(spark: SparkSession, location: str) -> Folder:
    """Resolve a path or URI as Spark does and return its ``Folder``. The directory need not exist yet."""
    uri = markers.resolve_uri(spark, location)
    scheme, _, rest = uri.partition(":")
    if scheme == "file":
        return Folder(fs.LocalFileSystem(), "/" + rest.lstrip("/"))
    authority, _, path = rest.removeprefix("//").partition("/")
    settings = markers.file_system_settings(spark)
    if scheme in ("s3", "s3a", "s3n"):
        filesystem = fs.S3FileSystem(**s3_options(settings, authority))
        bucket = authority
    elif scheme in ("abfs", "abfss"):
        bucket, _, host = authority.partition("@")
        filesystem = fs.AzureFileSystem(
            host.partition(".")[0],
            account_key=settings.get(f"fs.azure.account.key.{host}"),
        )
    elif scheme == "gs":
        filesystem = fs.GcsFileSystem(project_id=settings.get("fs.gs.project.id"))
        bucket = authority
    elif scheme == "hdfs":
        filesystem = fs.HadoopFileSystem(f"hdfs://{authority}", 0, extra_conf=settings)
        bucket = ""
    else:
        raise RollbookError(
            f"Tasks cannot open the files in {uri}. Pass the job a table of packed files instead."
        )
    return Folder(filesystem, f"{bucket}/{path}".rstrip("/"))


def s3_options(settings: Mapping[str, str], bucket: str) -> dict[str, str]:
    """Build Arrow's S3 options. Per-bucket settings override global ones; unset options fall back to the environment."""
    options = {
        option: settings.get(f"fs.s3a.bucket.{bucket}.{hadoop_key}")
        or settings.get(f"fs.s3a.{hadoop_key}")
        for option, hadoop_key in _S3_OPTIONS.items()
    }
    return {option: value for option, value in options.items() if value}
