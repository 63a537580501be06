"""Test atomic multi-table releases under failures, concurrent writes and long-running reads."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from monthcast.sources import releases
from monthcast.sources.releases import (
    ReleaseTransaction,
    ReleaseConflictError,
    open_release,
)
from monthcast.sources.reports import (
    MANIFEST,
    Export,
    Sheet,
    open_report,
    publish_report,
)
from tests.support import assert_rows, get_data_file_mtimes, make_df

DAY = date(2023, 10, 16)
DAY_BEFORE = date(2023, 10, 15)


@pytest.fixture
def rows(spark):
    return lambda *values: make_df(
        spark, [(x,) for x in values], "qty double"
    ).coalesce(1)


def make_sheets(**tables):
    return {name: Sheet(df, F.col("qty")) for name, df in tables.items()}


def test_rerun_replaces_only_its_report_date(spark, tmp_path, rows):
    path = f"{tmp_path}/report"
    assert open_report(spark, path) is None
    publish_report(make_sheets(data=rows(9.0), dropped=rows()), path, DAY)
    publish_report(make_sheets(data=rows(7.0)), path, DAY_BEFORE)
    mtimes_before = get_data_file_mtimes(tmp_path)
    snapshot_df = open_report(spark, path, DAY).table("data")

    report = publish_report(make_sheets(data=rows(1.0, 2.0), empty=rows()), path, DAY)
    assert_rows(report.table(MANIFEST), [("data", DAY, 2, 3.0), ("empty", DAY, 0, 0.0)])
    assert report == open_report(spark, path)
    assert set(report.tables) == {"data", "empty", MANIFEST}
    assert_rows(snapshot_df, [(9.0,)])
    assert_rows(open_report(spark, path, DAY_BEFORE).table("data"), [(7.0,)])
    assert mtimes_before.items() <= get_data_file_mtimes(tmp_path).items()


def test_failure_at_any_publish_step_preserves_previous_release(
    spark, tmp_path, rows, monkeypatch
):
    def fail(*_):
        raise OSError("made-up failure")

    path = f"{tmp_path}/report"
    failing_col = F.raise_error("made-up failure").cast("double")
    first_release = publish_report(make_sheets(one=rows(1.0), two=rows(2.0)), path, DAY)
    rerun_sheets = make_sheets(one=rows(10.0), two=rows(20.0))
    failure_cases = [
        (
            rerun_sheets | make_sheets(two=rows(20.0).withColumn("qty", failing_col)),
            None,
        ),
        (rerun_sheets | {"two": Sheet(rows(20.0), failing_col)}, None),
        (rerun_sheets, "write_text"),
        (rerun_sheets, "move"),
    ]
    for sheets, failing_step in failure_cases:
        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="made-up failure"
        ):
            if failing_step:
                patch.setattr(releases, failing_step, fail)
            publish_report(sheets, path, DAY)
        assert open_report(spark, path, DAY) == first_release
    assert_rows(
        first_release.table("one").union(first_release.table("two")), [(1.0,), (2.0,)]
    )

    retry_release = publish_report(rerun_sheets, path, DAY)
    assert {retry_release.written_by(name) for name in retry_release.tables} == {6}
    assert_rows(
        retry_release.table("one").union(retry_release.table("two")), [(10.0,), (20.0,)]
    )


def test_exports_and_tables_are_published_atomically(spark, tmp_path, rows):
    def publish(table_df, export_df):
        return publish_report(
            make_sheets(data=table_df), path, DAY, [Export("data", export_df, ["qty"])]
        )

    def read_export_lines(release):
        files = sorted(Path(release.export_path("data")).glob("part-*"))
        return [line for file in files for line in file.read_text().splitlines()[1:]]

    path = f"{tmp_path}/report"
    failing_col = F.raise_error("made-up failure").cast("double")
    first = publish(rows(2.0, 1.0), rows(2.0, 1.0))
    with pytest.raises(Exception, match="made-up failure"):
        publish(rows(3.0), rows(3.0).withColumn("qty", failing_col))
    assert open_report(spark, path) == first

    second = publish(rows(3.0), rows(3.0))
    assert (read_export_lines(first), read_export_lines(second)) == (
        ["1.0", "2.0"],
        ["3.0"],
    )
    unused = releases.find_unused_folders(spark, second.path, keep=1)
    assert (
        first.export_path("data") in unused and second.export_path("data") not in unused
    )


def test_date_without_committed_release_has_no_report(spark, tmp_path, rows):
    previous_report = publish_report(
        make_sheets(data=rows(1.0)), f"{tmp_path}/report", DAY_BEFORE
    )
    ReleaseTransaction(spark, f"{tmp_path}/report_20231016").replace("data", rows(2.0))
    assert open_report(spark, f"{tmp_path}/report", DAY) is None
    assert open_report(spark, f"{tmp_path}/report") == previous_report


@pytest.mark.parametrize("in_the_same_instant", [False, True])
def test_second_concurrent_commit_raises_conflict(
    spark, tmp_path, rows, monkeypatch, in_the_same_instant
):
    first_txn, second_txn = (ReleaseTransaction(spark, str(tmp_path)) for _ in range(2))
    second_txn.replace("data", rows(2.0))
    first_txn.replace("data", rows(1.0))
    first_txn.commit()
    with monkeypatch.context() as patch, pytest.raises(ReleaseConflictError):
        if in_the_same_instant:
            patch.setattr(releases, "exists", lambda *_: False)
        second_txn.commit("lost")
    assert_rows(open_release(spark, str(tmp_path)).table("data"), [(1.0,)])
    assert not releases.has_batch(spark, str(tmp_path), "lost")


def test_tables_are_carried_over_appended_to_and_compacted(
    spark, tmp_path, rows, monkeypatch
):
    monkeypatch.setattr(releases, "MOST_FOLDERS", 2)
    path = str(tmp_path)
    for batch_index in range(4):
        txn = ReleaseTransaction(spark, path)
        if batch_index == 0:
            txn.replace("still", rows(-1.0))
        txn.append("growing", rows(float(batch_index)))
        txn.compact("growing", lambda df: df.agg(F.sum("qty").alias("qty")))
        release = txn.commit(f"batch {batch_index}")
    assert_rows(
        release.table("growing").union(release.table("still")),
        [(3.0,), (3.0,), (-1.0,)],
    )
    assert_rows(open_release(spark, path, version=2).table("growing"), [(0.0,), (1.0,)])
    assert releases.has_batch(spark, path, "batch 0")

    ReleaseTransaction(spark, path).replace("being_written", rows())
    unused = [
        folder.rpartition("/")[2]
        for folder in releases.find_unused_folders(spark, path, keep=2)
    ]
    assert unused == ["growing-1", "growing-0", "growing-0"]
