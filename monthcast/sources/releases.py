"""Atomic, versioned commits across multiple tables.

Each attempt writes to a new folder that is invisible to readers. It then commits by moving a small
metadata file into place, which lists the folders of every table. Readers open the latest metadata
file, so an attempt can safely fail at any point and readers of older releases are unaffected::

    attempts/000003-<id>/projection-0/    table data; immutable once written
    attempts/000003-<id>/deflator-csv-1/  an export, for readers without Spark
    releases/000002/release.json          the tables and exports of the second release

This module never deletes data. ``find_unused_folders`` lists what a retention job may remove.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from monthcast.sources.delimited import export_csv
from monthcast.sources.folders import (
    exists,
    list_names,
    glob_paths,
    move,
    read_text,
    write_text,
)
from monthcast.sources.tables import read_table

# Compaction threshold: a table with more folders than this is rewritten into a single folder.
MOST_FOLDERS = 32
_RELEASE_METADATA_FILE = "release.json"


class ReleaseConflictError(RuntimeError):
    """Raised when another writer has committed since this transaction started."""


@dataclass(frozen=True)
class Release:
    """A committed snapshot of all tables and exports at a path, with the writer's ``notes``."""

    spark: SparkSession
    path: str
    version: int
    tables: Mapping[str, Mapping]
    exports: Mapping[str, str]
    notes: Mapping

    @property
    def folders(self) -> set[str]:
        """All table and export folders in the release, relative to its ``path``."""
        return set(self.exports.values()).union(
            *(x["folders"] for x in self.tables.values())
        )

    def export_path(self, name: str) -> str:
        """Return the folder of an export's CSV files. Later attempts never modify it."""
        return f"{self.path}/{self.exports[name]}"

    def table(self, name: str) -> DataFrame:
        return _read(self.spark, self.path, self.tables[name])

    def written_by(self, name: str) -> int:
        """Return the attempt number of a table's last write. Numbering includes failed attempts."""
        return _attempt_number(self.tables[name]["folders"][-1].split("/")[1])


def open_release(
    spark: SparkSession, path: str, version: int | None = None
) -> Release | None:
    """Return the release with the given version (default: latest), or None if it doesn't exist."""
    for candidate in _list_versions(spark, path) if version is None else [version]:
        if exists(
            spark,
            metadata_path := f"{_release_folder(path, candidate)}/{_RELEASE_METADATA_FILE}",
        ):
            metadata = json.loads(read_text(spark, metadata_path))
            exports = metadata.get("exports", {})
            return Release(
                spark, path, candidate, metadata["tables"], exports, metadata["notes"]
            )
    return None


def has_batch(spark: SparkSession, path: str, batch_id: str) -> bool:
    """Return whether any release was committed with this ``batch_id``."""
    return bool(glob_paths(spark, path, f"releases/*/{_batch_marker(batch_id)}"))


def find_unused_folders(spark: SparkSession, path: str, keep: int = 2) -> list[str]:
    """Return the table and export folders not referenced by the latest ``keep`` releases.

    Attempts that started after the latest of these releases may still be running and are excluded.
    """
    retained = filter(
        None, (open_release(spark, path, x) for x in _list_versions(spark, path)[:keep])
    )
    referenced = {folder for release in retained for folder in release.folders}
    latest_attempt = max(
        (_attempt_number(folder.split("/")[1]) for folder in referenced), default=0
    )
    folder_parts = (
        match.split("/")[-3:] for match in glob_paths(spark, path, "attempts/*/*")
    )
    candidates = (
        "/".join(parts)
        for parts in folder_parts
        if _attempt_number(parts[1]) <= latest_attempt
    )
    return sorted(
        f"{path}/{folder}" for folder in candidates if folder not in referenced
    )


class ReleaseTransaction:
    """A transaction that stages the next release on top of the latest one's tables and ``notes``.

    With ``afresh`` it starts empty. Different tables may be written from concurrent threads.
    """

    def __init__(self, spark: SparkSession, path: str, afresh: bool = False) -> None:
        base = open_release(spark, path)
        attempts = map(_attempt_number, list_names(spark, f"{path}/attempts"))
        self.spark, self.path = spark, path
        self.notes = dict(base.notes if base and not afresh else {})
        self._tables = dict(base.tables if base and not afresh else {})
        self._exports = dict(base.exports if base and not afresh else {})
        self._version = base.version + 1 if base else 1
        self._folder = (
            f"attempts/{max(attempts, default=0) + 1:06d}-{uuid.uuid4().hex[:12]}"
        )
        self._writes = count()

    def table(self, name: str) -> DataFrame | None:
        """Return a table including its uncommitted writes, or None if it doesn't exist."""
        return (
            _read(self.spark, self.path, self._tables[name])
            if name in self._tables
            else None
        )

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table with ``df`` and return the rows read back from storage."""
        return self._write(name, df, earlier=[])

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append ``df``, matching columns by name, and return the new rows from storage."""
        if name not in self._tables:
            return self.replace(name, df)
        schema = StructType.fromJson(self._tables[name]["schema"])
        return self._write(name, df.to(schema), self._tables[name]["folders"])

    def export(self, name: str, df: DataFrame, order_by: Sequence[str] = ()) -> None:
        """Write ``df`` as CSV files that are committed together with the tables."""
        folder = f"{self._folder}/{name}-csv-{next(self._writes)}"
        export_csv(df, f"{self.path}/{folder}", order_by)
        self._exports[name] = folder

    def compact(
        self, name: str, merge_fn: Callable[[DataFrame], DataFrame] | None = None
    ) -> None:
        """Compact a table that exceeds ``MOST_FOLDERS`` folders, applying ``merge_fn`` if given."""
        if name in self._tables and len(self._tables[name]["folders"]) > MOST_FOLDERS:
            df = self.table(name)
            self.replace(name, merge_fn(df) if merge_fn else df.hint("rebalance"))

    def commit(self, batch_id: str | None = None) -> Release:
        """Publish all tables atomically. Only one transaction can commit a given version."""
        staging_path = f"{self.path}/{self._folder}/_ready"
        target = _release_folder(self.path, self._version)
        metadata = {
            "tables": self._tables,
            "exports": self._exports,
            "notes": self.notes,
        }
        metadata_json = json.dumps({"attempt": self._folder, **metadata})
        write_text(
            self.spark, f"{staging_path}/{_RELEASE_METADATA_FILE}", metadata_json
        )
        if batch_id is not None:
            write_text(
                self.spark, f"{staging_path}/{_batch_marker(batch_id)}", batch_id
            )
        if not exists(self.spark, target):
            move(self.spark, staging_path, target)
        # Moving a folder onto an existing one nests it inside, so the first writer wins.
        if read_text(self.spark, f"{target}/{_RELEASE_METADATA_FILE}") != metadata_json:
            raise ReleaseConflictError(
                f"{target} was committed by another writer; run again"
            )
        return open_release(self.spark, self.path, self._version)

    def _write(self, name: str, df: DataFrame, earlier: list[str]) -> DataFrame:
        folder = f"{self._folder}/{name}-{next(self._writes)}"
        df.write.parquet(f"{self.path}/{folder}")
        stored_df = read_table(self.spark, f"{self.path}/{folder}", df.schema)
        self._tables[name] = {
            "schema": stored_df.schema.jsonValue(),
            "folders": [*earlier, folder],
        }
        return stored_df


def _read(spark: SparkSession, path: str, table: Mapping) -> DataFrame:
    reader = spark.read.schema(StructType.fromJson(table["schema"]))
    return reader.parquet(*(f"{path}/{folder}" for folder in table["folders"]))


def _list_versions(spark: SparkSession, path: str) -> list[int]:
    names = list_names(spark, f"{path}/releases")
    return sorted((int(name) for name in names if name.isdigit()), reverse=True)


def _release_folder(path: str, version: int) -> str:
    return f"{path}/releases/{version:06d}"


def _attempt_number(name: str) -> int:
    prefix = name.partition("-")[0]
    return int(prefix) if prefix.isdigit() else 0


def _batch_marker(batch_id: str) -> str:
    return f"batch-{hashlib.sha256(batch_id.encode()).hexdigest()}"
