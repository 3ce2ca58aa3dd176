"""Directory and marker file helpers for any Hadoop file system. None of them delete data."""

import hashlib
import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

from rxtrends.arguments import InvalidArgument
from rxtrends.session import get_shared_folder

_OWNER_MARKER = "_RXTRENDS"
_DONE_MARKER = "_DONE"


def prepare_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Validate, mark and return the root directory under which a job may overwrite its results.

    If ``output_dir`` is not given, a new directory is created under the shared directory.
    """
    folder = output_dir or f"{get_shared_folder(spark)}/rxtrends/{uuid.uuid4().hex}"
    validate_output_dir(spark, folder)
    if not exists(spark, f"{folder}/{_OWNER_MARKER}"):
        _touch(spark, f"{folder}/{_OWNER_MARKER}")
    return folder


def validate_output_dir(spark: SparkSession, folder: str) -> None:
    """Reject a non-empty directory with no owner marker, so a mistyped path causes no data loss."""
    names = list_directory(spark, folder)
    if names and _OWNER_MARKER not in names:
        raise InvalidArgument(
            f"{folder} is neither empty nor the output of an earlier run"
        )


def get_class_partition_path(output: str, dataset: str, drug_class: str) -> str:
    """Return the Hive-style partition path for one drug class of a dataset."""
    return f"{output}/{dataset}/drug_class={drug_class}"


def mark_done(spark: SparkSession, folder: str, version: str = "") -> None:
    """Write a completion marker to a directory. Overwriting the directory removes the marker."""
    _touch(spark, f"{folder}/{_DONE_MARKER}{version}")


def is_done(spark: SparkSession, folder: str, version: str = "") -> bool:
    return exists(spark, f"{folder}/{_DONE_MARKER}{version}")


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_directory(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's entries, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def get_folder_depth(spark: SparkSession, path: str) -> int:
    """Return the number of components in the absolute path of a directory or a file's parent."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    status = fs.getFileStatus(hadoop_path)
    return status.getPath().depth() - status.isFile()


def fingerprint(spark: SparkSession, paths: list[str], *settings: object) -> str:
    """Return a digest of the settings and of every file's path, size and modification time."""
    files_df = spark.read.format("binaryFile").load(paths, recursiveFileLookup=True)
    file_hash = xxhash64("path", "length", "modificationTime").cast("decimal(38, 0)")
    return compute_digest(*settings, files_df.agg(F.sum(file_hash)).first()[0])


def compute_digest(*values: object) -> str:
    """Return a truncated SHA-256 digest of the values' ``repr``, for use as a version ID."""
    return hashlib.sha256(repr(list(values)).encode()).hexdigest()[:16]


def to_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, including its scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toString()


def _touch(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.create(hadoop_path).close()


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
