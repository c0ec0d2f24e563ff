"""File utilities built on the Hadoop FileSystem API, to support any URI scheme Spark can read."""

import re
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

# Snappy cannot compress hex keys, while zstd halves them. Parquet v2 delta-encodes IDs and times.
COMPACT_PARQUET = {"compression": "zstd", "parquet.writer.version": "v2"}
PORTABLE_PARQUET = {"compression": "snappy"}


def get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at this exact path."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def get_input_files(df: DataFrame) -> list[str]:
    """Return ``df.inputFiles()``, fetched from the JVM in one call instead of one per file."""
    string_utils = getattr(df.sparkSession._jvm, "org.apache.hadoop.util.StringUtils")
    joined_paths = string_utils.join("\n", df._jdf.inputFiles())
    return joined_paths.split("\n") if joined_paths else []


def modified_at(spark: SparkSession, path: str) -> datetime:
    """Return a file's modification time in UTC."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return datetime.fromtimestamp(
        fs.getFileStatus(hadoop_path).getModificationTime() / 1000, UTC
    )


def to_uri(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI that executors can resolve."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def make_folder(spark: SparkSession, path: str) -> str:
    """Create a directory if it does not exist and return its fully qualified URI."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    return to_uri(spark, path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    fs.createNewFile(hadoop_path)


def move(spark: SparkSession, path: str, target: str) -> None:
    """Move a file or directory within one file system. ``target`` must not already exist."""
    (fs, src), (_, dst) = get_fs_and_path(spark, path), get_fs_and_path(spark, target)
    fs.mkdirs(dst.getParent())
    if not fs.rename(src, dst):
        raise OSError(f"could not move {path} to {target}")


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, without scheme or host."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().getPath()


def escape_glob(path: str) -> str:
    """Escape glob characters so Spark readers treat ``path`` literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)
