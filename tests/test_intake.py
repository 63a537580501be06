"""Tests for incremental ingestion of fact files, compared against a full rebuild."""

from datetime import date

import pytest
from pyspark.sql.types import StructType

from monthcast import schemas
from monthcast.jobs.intake import SEGMENT_SALES, TRAINING_BASE, ingest_new_facts
from monthcast.plans import sales
from monthcast.sources.declared import MissingColumnsError
from monthcast.sources.intake import CONSUMED_FILES
from monthcast.sources.releases import open_release
from tests.small_company import CHANNELS, FACTS, REGIONS
from tests.support import (
    assert_rows,
    get_data_file_mtimes,
    make_fact,
    make_facts_df,
    make_df,
    write_parquet,
)

LATE_FACTS = [
    *(
        make_fact(date(2023, 9, 2), year_month=month)
        for month in ("202310", None, "2023-10")
    ),
    *[make_fact(date_text="SEM DATA", product="fibra ", qty=None)] * 2,
]
SCHEMA_WITHOUT_QTY = StructType(
    [field for field in schemas.SALES_FACT if field.name != "qty"]
)


class IntakeHarness:
    """Manage a landing directory and output store, tracking all facts for a full rebuild."""

    def __init__(self, spark, base_dir):
        self.spark = spark
        self.folder = base_dir
        self.facts = []
        self.channels = CHANNELS
        self.landing = base_dir / "landing area"
        self.landing.mkdir()

    def land(self, file_name, facts):
        write_parquet(self.landing / file_name, facts, schemas.SALES_FACT)
        self.facts += facts

    def lookups(self):
        channel_map = make_df(self.spark, self.channels, schemas.CHANNEL_MAP)
        return channel_map, make_df(self.spark, REGIONS, schemas.REGION_MAP)

    def run(self, run_number=None):
        return ingest_new_facts(
            f"{self.landing}/", *self.lookups(), f"{self.folder}/store", run_number
        )

    def assert_equals_rebuild(self, release):
        rollup_df = sales.segment_sales(
            make_facts_df(self.spark, self.facts), *self.lookups()
        )
        for name, expected_df in (
            (SEGMENT_SALES, rollup_df),
            (TRAINING_BASE, sales.training_base(rollup_df)),
        ):
            assert_rows(release.table(name).select(expected_df.columns), expected_df)


@pytest.fixture
def intake(spark, tmp_path):
    return IntakeHarness(spark, tmp_path)


def test_incremental_run_reads_only_new_files_and_matches_full_rebuild(
    intake, monkeypatch, caplog
):
    assert intake.run().table(TRAINING_BASE).isEmpty()
    intake.land("z.parquet", FACTS)
    intake.run()
    # Corrupt the already ingested file to verify that it is not read again.
    (intake.landing / "z.parquet").write_bytes(b"no longer Parquet")
    (intake.landing / "_uploading").write_bytes(b"not yet Parquet")
    intake.land("a [1] 100%/z.parquet", LATE_FACTS[:2])
    intake.land("b.parquet", LATE_FACTS[2:])
    intake.land("empty.parquet", [])
    monkeypatch.setattr("monthcast.sources.intake.FILES_PER_SCAN", 2)
    monkeypatch.setattr("monthcast.sources.releases.MOST_FOLDERS", 1)
    release = intake.run()

    intake.assert_equals_rebuild(release)
    assert "1 consumed files have changed or gone, such as z.parquet" in caplog.text
    assert_rows(
        release.table(CONSUMED_FILES).select("name", "run"),
        [
            ("z.parquet", 2),
            ("a [1] 100%/z.parquet", 3),
            ("b.parquet", 3),
            ("empty.parquet", 3),
        ],
    )
    updated_df = release.table(TRAINING_BASE).filter("last_run = 3")
    assert_rows(
        updated_df.select("sale_date", "n_rows", "first_run"),
        [(date(2023, 9, 2), 4, 2), (None, 2, 3)],
    )
    mtimes = get_data_file_mtimes(intake.folder)
    assert intake.run() == release
    assert get_data_file_mtimes(intake.folder) == mtimes


@pytest.mark.parametrize(
    "faulty_facts", [LATE_FACTS, []], ids=["with rows", "without rows"]
)
def test_file_with_missing_column_fails_entire_batch(intake, faulty_facts):
    intake.land("good", FACTS[:3])
    write_parquet(intake.landing / "mended", faulty_facts, SCHEMA_WITHOUT_QTY)
    with pytest.raises(MissingColumnsError, match="mended lacks the columns qty"):
        intake.run(1)
    assert not (intake.folder / "store").exists()

    intake.land("mended", faulty_facts)
    assert_rows(intake.run(2).table(CONSUMED_FILES).select("run"), [(2,), (2,)])


def test_retry_after_failed_commit_does_not_double_count(spark, intake, monkeypatch):
    def fail(*_):
        raise OSError("made-up failure")

    intake.land("first", FACTS[:9])
    previous_release = intake.run()
    intake.land("second", LATE_FACTS)
    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="made-up failure"
    ):
        patch.setattr("monthcast.sources.releases.move", fail)
        intake.run()
    assert open_release(spark, previous_release.path) == previous_release
    intake.assert_equals_rebuild(intake.run())


def test_lookup_changes_apply_to_facts_from_archived_files(intake):
    intake.land("facts", FACTS)
    intake.run()
    (intake.landing / "facts").rename(intake.folder / "archived")
    intake.channels = [*CHANNELS[1:], *[("shop ", "GESTAO NACIONAL", "WEB")] * 2]
    intake.assert_equals_rebuild(intake.run())


def test_landing_path_must_be_a_directory(intake):
    intake.land("facts", FACTS)
    with pytest.raises(NotADirectoryError):
        ingest_new_facts(
            f"{intake.landing}/facts", *intake.lookups(), f"{intake.folder}/store"
        )
