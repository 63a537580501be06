"""Tests for ingestion, partition reloads and merges into stored tables."""

from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from monthcast import schemas
from monthcast.jobs import loads
from monthcast.queries.catalog import QUERIES
from monthcast.sources.folders import write_text
from monthcast.sources.inputs import Inputs
from monthcast.sources.merges import merge_aggregates, upsert
from monthcast.sources.tables import replace_table
from tests.support import (
    assert_rows,
    get_data_file_mtimes,
    make_fact,
    make_facts_df,
    make_df,
)

JULY, AUGUST = date(2023, 7, 5), date(2023, 8, 5)


def key_initial():
    return F.coalesce(F.substring("key", 1, 1), F.lit("none"))


def test_merge_is_idempotent_and_rewrites_only_affected_partitions(spark, tmp_path):
    def merge_batch(batch_id, *rows):
        batch_df = make_df(spark, rows, "key string, qty double")
        return merge_aggregates(
            batch_df, f"{tmp_path}/t", ["key"], key_initial(), {"qty": F.sum}, batch_id
        )

    merge_batch("first", ("a1", 1.0), ("b1", None), (None, 2.0))
    part_b_mtimes = get_data_file_mtimes(tmp_path / "t" / "even" / "part=b")
    second_batch = [("a1", 10.0), ("a2", None), (None, 20.0)]
    merge_batch("second", *second_batch)
    merge_batch("third", ("a1", 100.0))
    mtimes = get_data_file_mtimes(tmp_path)

    assert_rows(
        merge_batch("second", *second_batch),
        [("a1", 111.0), ("a2", None), ("b1", None), (None, 22.0)],
    )
    assert get_data_file_mtimes(tmp_path) == mtimes
    assert (
        part_b_mtimes
        == {path: mtime for path, mtime in mtimes.items() if "part=b" in str(path)}
        != {}
    )


def test_merge_adds_no_columns_and_writes_each_row_once_per_batch(spark, tmp_path):
    batch_df = make_df(spark, [("a", 1.0)], "key string, qty double")
    for batch_number in (0, 1, 2, 3, 0):
        mtimes = get_data_file_mtimes(tmp_path)
        merged_df = merge_aggregates(
            batch_df,
            str(tmp_path),
            ["key"],
            key_initial(),
            {"qty": F.sum},
            str(batch_number),
        )
        assert len(get_data_file_mtimes(tmp_path).keys() - mtimes.keys()) <= 1
    assert_rows(merged_df, [("a", 4.0)])
    assert [pq.read_schema(file).names for file in get_data_file_mtimes(tmp_path)] == [
        ["key", "qty"]
    ] * 2


def test_commit_marker_lists_one_batch_and_older_batches_stay_idempotent(
    spark, tmp_path
):
    def merge_batch(batch_id):
        batch_df = make_df(spark, [("a", 1.0)], "key string, qty double")
        return merge_aggregates(
            batch_df, str(tmp_path), ["key"], key_initial(), {"qty": F.sum}, batch_id
        )

    merge_batch("first")
    (marker_path,) = tmp_path.glob("*/*/_version-0")
    write_text(spark, str(marker_path), '["long/ago", "first"]')
    for batch_id in ("second", "third", "long/ago", "first", "second", "third"):
        merged_df = merge_batch(batch_id)
    assert_rows(merged_df, [("a", 3.0)])
    assert {path.read_text() for path in tmp_path.glob("*/*/_version-*")} == {
        '["second"]',
        '["third"]',
    }


def test_retry_completes_partially_committed_batch(spark, tmp_path):
    batch_df = make_df(spark, [("a", 1.0), ("b", 2.0)], "key string, qty double")
    for attempt_df in (batch_df.filter("key = 'a'"), batch_df):
        merged_df = merge_aggregates(
            attempt_df, f"{tmp_path}/t", ["key"], key_initial(), {"qty": F.sum}, "one"
        )
    assert_rows(merged_df, batch_df)


def test_failure_during_partition_overwrite_loses_no_data(spark, tmp_path, monkeypatch):
    def merge_batch(batch_id, qty):
        batch_df = make_df(spark, [("a", qty), ("b", qty)], "key string, qty double")
        return merge_aggregates(
            batch_df, f"{tmp_path}/t", ["key"], key_initial(), {"qty": F.sum}, batch_id
        )

    def truncate_partition_and_fail(df, path, partition_by):
        replace_table(df.drop(partition_by).limit(0), f"{path}/{partition_by}=a")
        raise OSError("made-up failure")

    merge_batch("first", 1.0)
    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="made-up failure"
    ):
        patch.setattr(
            "monthcast.sources.merges.overwrite_partitions", truncate_partition_and_fail
        )
        merge_batch("second", 10.0)
    assert_rows(merge_batch("second", 10.0), [("a", 11.0), ("b", 11.0)])


@pytest.mark.parametrize("order", [(0, 1), (1, 0, 1)])
def test_upsert_keeps_latest_version_regardless_of_batch_order(spark, tmp_path, order):
    batches = [
        [
            ("a", 2, "new"),
            ("a", 0, "oldest"),
            (None, None, "undated"),
            ("b", 1, "only"),
        ],
        [("a", 1, "old"), (None, 0, "dated"), ("c", None, "only")],
    ]
    for index in order:
        batch_df = make_df(
            spark, batches[index], "key string, version int, note string"
        )
        merged_df = upsert(
            batch_df, f"{tmp_path}/t", ["key"], key_initial(), version="version"
        )
    assert_rows(
        merged_df,
        [("a", 2, "new"), (None, 0, "dated"), ("b", 1, "only"), ("c", None, "only")],
    )


@pytest.mark.parametrize(
    ("version", "kept"), [("version", "stored"), (None, "incoming")]
)
def test_upsert_ignores_equal_version_but_overwrites_when_unversioned(
    spark, tmp_path, version, kept
):
    for note in ("stored", "incoming"):
        batch_df = make_df(
            spark, [("a", 1, note)], "key string, version int, note string"
        )
        merged_df = upsert(batch_df, f"{tmp_path}/t", ["key"], key_initial(), version)
    assert_rows(merged_df, [("a", 1, kept)])


def test_ingest_cleans_valid_facts_and_quarantines_invalid_facts_unchanged(
    spark, tmp_path
):
    facts_df = make_facts_df(
        spark,
        [
            *[make_fact(JULY, product="fibra ", year_month="202308", qty=-1.0)] * 2,
            make_fact(
                product="fibra ", date_text="31/09/2023", year_month=None, qty=None
            ),
            make_fact(year_month="2023-08", qty=None),
            make_fact(qty=None),
        ],
    )
    loads.ingest_facts(facts_df, str(tmp_path))
    accepted_df, quarantine_df = loads.ingest_facts(facts_df, str(tmp_path))
    typed_df = accepted_df.select("year_month", "sale_date", "product")
    assert_rows(typed_df, [("202308", JULY, "FIBRA")] * 2)
    assert (
        tmp_path / "sales_fact.parquet" / "verdict=accepted" / "year_month=202308"
    ).is_dir()
    inputs = Inputs(spark, str(tmp_path))
    assert_rows(inputs.accepted_facts(), accepted_df)
    assert inputs.sales_fact.count() == accepted_df.count() + quarantine_df.count()
    assert quarantine_df.columns == [*facts_df.columns, "verdict"]
    assert_rows(
        quarantine_df.select("product", "year_month", "verdict"),
        [
            ("fibra ", None, "bad_date"),
            ("FIBRA", "2023-08", "bad_month"),
            ("FIBRA", "202308", "no_qty"),
        ],
    )


@pytest.mark.parametrize(
    "name",
    [
        "approx_fact_profile",
        "dashboard_extract",
        "fact_management_group",
        "late_arrival_profile",
        "proforma_gap",
        "resample_daily",
    ],
)
def test_query_results_match_for_ingested_and_raw_facts(spark, ingested_dirs, name):
    assert_rows(*(QUERIES[name](spark, data_dir) for data_dir in ingested_dirs))


def test_late_facts_update_only_reloaded_months(spark, tmp_path):
    on_time_facts = [
        make_fact(JULY),
        make_fact(AUGUST),
        make_fact(AUGUST, year_month=None),
    ]
    loads.build_territory_days(make_facts_df(spark, on_time_facts), str(tmp_path))
    july_mtimes = get_data_file_mtimes(tmp_path / "month=202307")
    all_facts_df = make_facts_df(spark, on_time_facts * 2)

    reloaded_df = loads.reload_territory_days(all_facts_df, str(tmp_path), ["202308"])
    assert_rows(
        reloaded_df.select("year_month", "n_rows"),
        [("202307", 1), ("202308", 2), (None, 1)],
    )
    assert get_data_file_mtimes(tmp_path / "month=202307") == july_mtimes
    with pytest.raises(ValueError, match="yyyyMM"):
        loads.reload_territory_days(all_facts_df, str(tmp_path), ["other"])


def test_load_timestamp_defaults_to_current_time(spark, tmp_path):
    control_df = make_df(
        spark, [("a", None), (None, "yesterday")], schemas.LOAD_CONTROL
    )
    start_time = datetime.now().replace(microsecond=0)
    (loaded_at,) = {
        row.loaded_at
        for row in loads.write_load_timestamp(control_df, str(tmp_path)).collect()
    }
    assert (
        start_time
        <= datetime.strptime(loaded_at, "%Y-%m-%d %H:%M:%S")
        <= datetime.now()
    )
