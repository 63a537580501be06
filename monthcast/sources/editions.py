"""Versioned snapshots for tables that must tolerate concurrent reads and interrupted writes.

A new snapshot is written to an inactive folder and then committed with a version marker. Readers
use the highest committed version, so they never see a partial write. Writes rotate through a few
folders, which keeps recent snapshots intact for readers that are still using them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from monthcast.sources.folders import glob_paths, move, read_text, write_text
from monthcast.sources.tables import replace_table

# Spark skips files whose names start with an underscore.
_COMMIT_MARKER_PREFIX = "_version-"
_RETAINED_SNAPSHOTS = 3


def write_commit_marker(
    spark: SparkSession, folder: str, version: int, metadata: str = ""
) -> None:
    """Mark a folder as committed. The marker and its metadata become visible atomically."""
    write_text(spark, f"{folder}/_sealing", metadata)
    move(spark, f"{folder}/_sealing", f"{folder}/{_COMMIT_MARKER_PREFIX}{version}")


def read_commit_metadata(spark: SparkSession, folder: str, version: int) -> str:
    """Read the metadata stored in a folder's commit marker."""
    return read_text(spark, f"{folder}/{_COMMIT_MARKER_PREFIX}{version}")


def list_committed_folders(
    spark: SparkSession, path: str, depth: int = 1
) -> list[tuple[int, str]]:
    """List the version and relative path of each committed folder at ``depth``, oldest first."""
    markers = (
        marker.split("/")
        for marker in glob_paths(spark, path, f"{'*/' * depth}{_COMMIT_MARKER_PREFIX}*")
    )
    return sorted(
        (int(name.removeprefix(_COMMIT_MARKER_PREFIX)), "/".join(dirs[-depth:]))
        for *dirs, name in markers
    )


def publish_snapshot(df: DataFrame, path: str, version: int | None = None) -> DataFrame:
    """Publish ``df`` as the current snapshot and return it. Uses the next version by default."""
    spark = df.sparkSession
    versions = {name: number for number, name in list_committed_folders(spark, path)}
    target_slot = min(
        map(str, range(_RETAINED_SNAPSHOTS)), key=lambda name: versions.get(name, -1)
    )
    snapshot_df = replace_table(df, f"{path}/{target_slot}")
    next_version = max(versions.values(), default=-1) + 1
    write_commit_marker(
        spark, f"{path}/{target_slot}", next_version if version is None else version
    )
    return snapshot_df


def current_edition(spark: SparkSession, path: str) -> DataFrame | None:
    """Read the latest snapshot committed by ``publish_snapshot``, or ``None`` if there is none."""
    committed = list_committed_folders(spark, path)
    return spark.read.parquet(f"{path}/{committed[-1][1]}") if committed else None
