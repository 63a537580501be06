"""Tests for streaming jobs: late-arriving rows, restarts, and batch replay after a failure."""

from dataclasses import replace
from datetime import date, datetime, timedelta
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.types import StructType

from monthcast import schemas
from monthcast.operators.smoothing import Weights
from monthcast.sources.editions import current_edition, publish_snapshot
from monthcast.streaming import facts, statements
from monthcast.streaming.history import BatchHistory
from monthcast.streaming.job import read_parquet_stream, table_path
from tests import plain_smoothing as plain
from tests.small_company import BRANCH_OUTLOOK, CHANNELS, REGIONS
from tests.support import assert_rows, make_fact, make_df, write_parquet

DAY = date(2023, 10, 5)


class StreamHarness:
    """Provide a landing directory for test input files and an output directory for the job."""

    def __init__(self, spark, base_dir, schema):
        self.landing = base_dir / "landing"
        self.schema = schema
        self.numbers = count()
        self.landing.mkdir()
        self.stream = read_parquet_stream(spark, str(self.landing), schema)
        self.output = str(base_dir / "output")

    def deliver(self, rows):
        write_parquet(self.landing / f"{next(self.numbers)}.parquet", rows, self.schema)

    def run_with_failure(self, job, first_batch, second_batch):
        """Process two batches, failing the second after it is written and then replaying it."""

        def store_then_fail(batch_df, batch_id):
            job.store_batch(batch_df, batch_id)
            raise OSError("made-up failure")

        self.deliver(first_batch)
        job.catch_up()
        self.deliver(second_batch)
        with pytest.raises(StreamingQueryException, match="made-up failure"):
            replace(job, store_batch=store_then_fail).catch_up()
        return job.catch_up()


@pytest.fixture
def feed(spark, tmp_path):
    return StreamHarness(spark, tmp_path, schemas.SALES_FACT)


@pytest.fixture
def channel_map(spark):
    return make_df(spark, CHANNELS, schemas.CHANNEL_MAP)


def test_month_actuals(spark, feed, channel_map):
    region_map = make_df(spark, REGIONS, schemas.REGION_MAP)
    job = facts.month_actuals(
        feed.stream, channel_map, region_map, "202310", feed.output
    )
    assert job.table().isEmpty()
    invalid_fact = make_fact(DAY, date_text=None, channel=None, qty=None)
    result_df = feed.run_with_failure(
        job, [make_fact(DAY), invalid_fact], [make_fact(DAY), invalid_fact, make_fact()]
    )
    expected = [(DAY, "RSE", 2.0), (None, None, None)]
    assert_rows(result_df.select("sale_date", "mgmt_group", "qty"), expected)


def test_late_fact_updates_daily_total_for_all_products(feed):
    job = facts.dashboard_totals(feed.stream, feed.output)
    late_fact = make_fact(
        DAY, product="NOVA FIBRA", qty=4.0, loaded_at=datetime(2023, 12, 1)
    )
    assert_rows(
        feed.run_with_failure(job, [make_fact(DAY)], [late_fact]),
        [
            ("VL", DAY, "FIBRA", 1.0, 5.0, datetime(2023, 10, 6, 3)),
            ("VL", DAY, "NOVA FIBRA", 4.0, 5.0, datetime(2023, 12, 1)),
        ],
    )


def test_running_job_processes_new_files(feed):
    job = facts.dashboard_totals(feed.stream, feed.output)
    query = job.start("100 milliseconds")
    try:
        for expected_qty in (1.0, 2.0):
            feed.deliver([make_fact(DAY)])
            query.processAllAvailable()
            assert_rows(job.table().select("qty"), [(expected_qty,)])
    finally:
        query.stop()


def test_branch_attainment_uses_latest_revision(spark, feed):
    outlook_df = make_df(spark, BRANCH_OUTLOOK, schemas.BRANCH_OUTLOOK)
    job = facts.branch_attainment(feed.stream, outlook_df, "202310", feed.output)
    second_batch = [
        make_fact(DAY, qty=12.0),
        make_fact(DAY, territory="EAST"),
        make_fact(DAY, detail="MIG BASE"),
    ]
    result_df = feed.run_with_failure(job, [make_fact(DAY, qty=3.0)], second_batch)
    expected = [("NORTH", 15.0, 30.0, 0.5), ("EAST", 1.0, None, None)]
    assert_rows(result_df.drop("indicator", "product"), expected)


def test_load_monitor_counts_out_of_order_rows(feed, channel_map):
    job = facts.load_monitor(feed.stream, channel_map.union(channel_map), feed.output)
    latest_fact = make_fact(DAY, loaded_at=datetime(2023, 10, 7))
    invalid_fact = make_fact(
        date_text="", qty=None, channel=None, loaded_at=datetime(2023, 10, 6, 3, 59, 59)
    )
    assert_rows(
        feed.run_with_failure(job, [make_fact(DAY), latest_fact], [invalid_fact]),
        [
            (datetime(2023, 10, 6, 3), 2, 1, 1, 0, 1),
            (datetime(2023, 10, 7), 1, 0, 0, 1, 0),
        ],
    )


def test_late_facts_refit_series_and_replace_stale_forecasts(feed):
    def make_sale(municipality, days_ago, qty):
        return make_fact(
            DAY - timedelta(days=days_ago), municipality=municipality, qty=qty
        )

    weights = (0.3, 0.05, 0.1)
    job = facts.forecast_refresh(
        feed.stream, feed.output, date(2023, 1, 1), Weights(*weights)
    )
    first_batch = [
        make_sale("A", 14, 2.0),
        make_sale("A", 1, 3.0),
        make_sale("B", 13, 1.0),
        make_sale("B", 0, 1.0),
    ]
    second_batch = [
        make_sale("A", 16, 9.0),
        make_sale("A", 1, 4.0),
        make_sale("A", 0, 5.0),
        make_sale("SHORT", 0, 1.0),
    ]
    histories = {"A": [9, 0, 2, *[0] * 12, 7, 5], "B": [1, *[0] * 12, 1]}
    expected = [
        (
            municipality,
            "FIBRA",
            h,
            DAY + timedelta(days=h),
            len(values),
            model.forecast(h),
        )
        for municipality, values in histories.items()
        for model in [plain.run(values, weights)]
        for h in range(1, 8)
    ]
    assert_rows(feed.run_with_failure(job, first_batch, second_batch), expected)


def test_refits_only_updated_series_across_compactions(spark, feed):
    job = facts.forecast_refresh(
        feed.stream,
        feed.output,
        date(2023, 1, 1),
        Weights(0.3, 0.05, 0.1),
        1,
        compact_every=1,
    )
    days = (DAY - timedelta(days=13), DAY)
    feed.deliver(
        [
            make_fact(day, municipality=municipality)
            for day in days
            for municipality in "ABC"
        ]
    )
    job.catch_up()
    feed.run_with_failure(
        job, [make_fact(DAY, municipality="B")], [make_fact(DAY, municipality="C")]
    )
    forecasts_df = facts.current_forecasts(spark, table_path(feed.output))
    assert_rows(
        forecasts_df.select("municipality", "batch_id"), [("A", 0), ("B", 1), ("C", 2)]
    )


def test_batch_history_is_idempotent_and_bounds_directory_count(spark, tmp_path):
    history = BatchHistory(spark, str(tmp_path), ["key"], compact_every=2)
    for batch_id in range(6):
        batch_df = make_df(spark, [("a", 10.0**batch_id)], "key string, qty double")
        for _ in range(2):
            history.record(batch_df, batch_id)
            history.compact_if_due(lambda df: df)
        assert sum(row.qty for row in history.read().collect()) == float(
            "1" * (batch_id + 1)
        )
    assert len(list((tmp_path / "batches").iterdir())) == 4


def test_batch_history_pushes_down_bucket_filter(spark, tmp_path, capsys):
    history = BatchHistory(spark, str(tmp_path), ["id"])
    history.record(spark.range(1000), 0)
    filtered_df = history.read(keys_of=spark.range(2))
    assert_rows(filtered_df, [(0,), (1,)])
    filtered_df.explain("formatted")
    assert "PushedFilters: [In(bucket" in capsys.readouterr().out


def test_missing_column_fails_job_until_file_is_replaced(feed):
    job = facts.dashboard_totals(feed.stream, feed.output)
    schema_without_qty = StructType(
        [field for field in feed.schema if field.name != "qty"]
    )
    write_parquet(feed.landing / "0.parquet", [make_fact(DAY)], schema_without_qty)
    with pytest.raises(StreamingQueryException, match="lacks the column qty"):
        job.catch_up()
    feed.deliver([make_fact(DAY)])
    assert_rows(job.catch_up().select("qty"), [(1.0,)])


def test_readers_see_only_complete_snapshots(spark, tmp_path):
    path = str(tmp_path)
    assert current_edition(spark, path) is None
    for row_count in range(1, 5):
        snapshot_df = publish_snapshot(spark.range(row_count), path)
    with pytest.raises(Exception, match="made-up failure"):
        publish_snapshot(
            spark.range(9).filter("assert_true(id < 8, 'made-up failure') IS NULL"),
            path,
        )
    assert current_edition(spark, path).count() == 4
    publish_snapshot(spark.range(5), path)
    assert (snapshot_df.count(), current_edition(spark, path).count()) == (4, 5)


def test_statement_lines_are_ingested_exactly_once(spark, tmp_path):
    feed = StreamHarness(spark, tmp_path, schemas.STATEMENT_LINES)
    raw_lines = ["header", "A;B;C;1;2,5", "broken", "", "A;B;C;1;2,5", "A;B;C;x;1"]
    lines = [
        (line_no, 7, DAY, line_no, text)
        for line_no, text in enumerate(raw_lines, start=1)
    ]
    job = statements.statement_intake(feed.stream, feed.output)

    assert_rows(
        feed.run_with_failure(job, lines[:3], lines[3:]), [(7, DAY, 2, 2, 2, 2.0, 5.0)]
    )
    for table, line_numbers in (("records", [2, 5]), ("rejected", [3, 6])):
        assert_rows(
            spark.read.parquet(f"{feed.output}/{table}").select("line_no"),
            zip(line_numbers),
        )
