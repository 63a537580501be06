"""Path and file utilities for the cluster's shared file system."""

from __future__ import annotations

import re
import tempfile
import uuid
from contextlib import closing
from datetime import date
from functools import cache
from pathlib import Path

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_LOCAL_MASTER_PATTERN = re.compile(r"local(\[.*\])?")
# Matches the output of a Spark write: data files, partitions, markers and staging folders.
_SPARK_OUTPUT_PATTERN = re.compile(r"\.?(part-|_|spark-staging-)|\w+=")


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a path exists, on any file system that Spark can access."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.isDirectory(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, as it appears in file listings."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file into a string."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as file:
        return bytes(file.readAllBytes()).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as file:
        file.write(text.encode())


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder. This is atomic on HDFS and local file systems."""
    fs, target_path = resolve_hadoop_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(resolve_hadoop_path(spark, source)[1], target_path):
        raise OSError(f"{source} could not be moved to {target}")


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Recursively list each ``file`` under a path with its ``uri``, ``size`` and ``modified_at``.

    No file is opened. As in any Spark read, hidden and zero-byte files are skipped.
    """
    files_df = spark.read.load(path, "binaryFile", recursiveFileLookup=True).select(
        F.col("path").alias("file"),
        F.col("_metadata.file_path").alias("uri"),
        F.col("length").alias("size"),
        F.col("modificationTime").alias("modified_at"),
    )
    return files_df.coalesce(spark.sparkContext.defaultParallelism)


def list_names(spark: SparkSession, path: str) -> set[str]:
    """Return the names of a path's direct children, or an empty set if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return set()
    return {entry.getPath().getName() for entry in fs.listStatus(hadoop_path)}


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"[][*?{}\\]", r"\\\g<0>", path)


def glob_paths(spark: SparkSession, path: str, pattern: str) -> list[str]:
    """List the files and folders under a path that match a glob pattern."""
    fs, hadoop_path = resolve_hadoop_path(spark, f"{escape_glob(path)}/{pattern}")
    return [entry.getPath().toString() for entry in fs.globStatus(hadoop_path) or ()]


def is_write_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the table's last overwrite completed, based on its ``_SUCCESS`` marker."""
    return exists(spark, f"{path}/_SUCCESS")


def check_safe_to_overwrite(spark: SparkSession, path: str) -> None:
    """Raise if a path contains anything other than complete or partial Spark output.

    Overwriting deletes everything in a folder, so a mistyped output path would destroy other data.
    """
    for name in list_names(spark, path):
        if not _SPARK_OUTPUT_PATTERN.match(name):
            raise FileExistsError(f"{path} is not replaced, because it holds {name}")


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path``, for which PySpark has no public API."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def build_dated_path(path: str, run_date: date) -> str:
    """Append the run date to an output path, as in ``projection_20231016``."""
    return f"{path}_{run_date:%Y%m%d}"


def new_work_folder(spark: SparkSession, label: str) -> str:
    """Name a new folder for the outputs of one run, under ``spark.checkpoint.dir``.

    A session on a single machine may leave the setting out and gets a temporary folder. On a
    cluster that would scatter the files over the executors' disks, so it is an error there.
    """
    sc = spark.sparkContext
    base_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not base_dir:
        if not _LOCAL_MASTER_PATTERN.fullmatch(sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        base_dir = _get_local_temp_dir()
    return f"{base_dir.rstrip('/')}/monthcast/{label}-{uuid.uuid4().hex}"


@cache
def _get_local_temp_dir() -> str:
    return Path(tempfile.mkdtemp(prefix="monthcast-")).as_uri()
