"""Path utilities for any file system supported by the cluster's Hadoop configuration.

These helpers access only metadata and small text files; data is always read and written through Spark.
Nothing in this module or the rest of the library deletes or overwrites a file.
"""

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat the path literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, including its file system scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether the path is an existing folder."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def has_glob_match(spark: SparkSession, glob: str) -> bool:
    """Return whether any path matches the glob."""
    fs, pattern = _get_fs_and_path(spark, glob)
    return bool(fs.globStatus(pattern))


def list_child_names(spark: SparkSession, folder: str, glob: str) -> list[str]:
    """Return the sorted names of a small folder's matching direct children, or ``[]`` if the folder is missing."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    glob_filter = getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")(glob)
    return sorted(
        status.getPath().getName() for status in fs.listStatus(hadoop_path, glob_filter)
    )


def matches(spark: SparkSession, glob: str) -> list[str]:
    """Return the sorted paths that match the glob. Intended for at most a few thousand matches."""
    fs, pattern = _get_fs_and_path(spark, glob)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(pattern) or ()
    )


def is_within_folder(spark: SparkSession, path: str, folder: str) -> bool:
    """Return whether the path is the folder itself or one of its descendants."""
    return f"{qualify_path(spark, path)}/".startswith(
        f"{qualify_path(spark, folder).rstrip('/')}/"
    )


def resolve_source_folder(spark: SparkSession, folder: str) -> str:
    """Return a source folder's qualified path (see :func:`qualify_path`); raise if it is missing or not a folder."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if fs.isDirectory(hadoop_path):
        return fs.makeQualified(hadoop_path).toString()
    if fs.exists(hadoop_path):
        raise NotADirectoryError(f"source {folder!r} is not a folder")
    raise FileNotFoundError(f"source {folder!r} does not exist")


def read_folders(
    spark: SparkSession, folders: Sequence[str], glob: str, file_format: str, **options
) -> DataFrame:
    """Read matching files directly under qualified folders (see :func:`qualify_path`), listing each folder once."""
    # Recursive lookup is the only way to disable partition discovery on subfolders. Nested files are
    # then pruned by path depth before any data is read.
    paths = [escape_glob(folder) for folder in folders]
    df = spark.read.load(
        paths, file_format, pathGlobFilter=glob, recursiveFileLookup=True, **options
    )
    # Spark re-evaluates the depth filter on every row, so use a single regex that avoids backtracking.
    depths = {len(re.findall("[^/]+", folder)) for folder in folders}
    parent_pattern = "|".join(f"(?:[^/]++/++){{{depth}}}" for depth in sorted(depths))
    return (
        df.filter(f"_metadata.file_path RLIKE '^/*+(?:{parent_pattern})[^/]++$'")
        if depths
        else df
    )


def list_scan_paths(df: DataFrame) -> DataFrame:
    """Return the qualified ``path`` of every input file Spark listed for a scan, including files that yield no rows.

    The listing is converted to a Dataset in the JVM, so it never passes through Python.
    """
    spark = df.sparkSession
    input_files = spark._jvm.scala.Predef.genericWrapArray(df._jdf.inputFiles()).toSeq()
    java_dataset = spark._jsparkSession.createDataset(
        input_files, spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(java_dataset.toDF(), spark).selectExpr(
        f"replace({decode_uri_expr('value')}, ':///', ':/') AS path"
    )


def decode_uri_expr(uri_expr: str) -> str:
    """Return a SQL expression that decodes a Spark file URI without turning plus signs into spaces."""
    return f"url_decode(replace({uri_expr}, '+', '%2B'))"


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file atomically; raise if it already exists."""
    staging_path = f"{path.rpartition('/')[0]}/_staging-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, staging_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    publish(spark, staging_path, path)


def publish(spark: SparkSession, staged: str, final: str) -> None:
    """Rename a staged file or folder to its final path; raise if that path already exists."""
    fs, target_path = _get_fs_and_path(spark, final)
    if fs.exists(target_path):
        raise FileExistsError(f"{final!r} already exists and is never overwritten")
    if not fs.exists(target_path.getParent()):
        fs.mkdirs(target_path.getParent())
    if not fs.rename(_get_fs_and_path(spark, staged)[1], target_path):
        raise OSError(f"could not rename {staged!r} to {final!r}")
