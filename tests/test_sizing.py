"""Test that large tables increase the task count rather than the task size."""

import pytest

from monthcast import schemas
from monthcast.queries import facts, facts_sql, models
from monthcast.sources import sizing
from tests.stages import recorded_stages
from tests.support import assert_matches_sql, make_fact, write_parquet

N_TOWNS, N_FILES = 2000, 40


@pytest.fixture
def large_dir(tmp_path, monkeypatch, session_setting):
    """Write one fact per town plus a hot key, lowering size limits so the table counts as large."""
    monkeypatch.setattr(sizing, "TASK_ROWS", 2 * N_TOWNS // N_FILES)
    monkeypatch.setattr(sizing, "SCAN_BYTES", 64 * 1024)
    monkeypatch.setattr(sizing, "SHUFFLE_BYTES", 1)
    session_setting("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1")
    session_setting("spark.sql.files.minPartitionNum", "2")
    for file_index in range(N_FILES):
        town_rows = [
            make_fact(municipality=f"TOWN {n}")
            for n in range(file_index, N_TOWNS, N_FILES)
        ]
        rows = town_rows + [
            make_fact(municipality=None, date_text="?", qty=None)
        ] * len(town_rows)
        write_parquet(
            tmp_path / f"sales_fact.parquet/{file_index}.parquet",
            rows,
            schemas.SALES_FACT,
        )
    return str(tmp_path)


def assert_grouped_in_small_tasks(stages):
    (map_stage,) = (stage for stage in stages if stage.rows_sent >= N_TOWNS)
    (reduce_stage,) = (stage for stage in stages if stage.rows_received >= N_TOWNS)
    assert map_stage.n_tasks == reduce_stage.n_tasks == N_FILES
    assert map_stage.rows_sent == N_TOWNS + N_FILES


def test_extract_profile_uses_small_tasks_for_large_input(spark, large_dir):
    with recorded_stages(spark) as stages:
        profile_df = facts.extract_profile(spark, large_dir)
        assert_matches_sql(profile_df, facts_sql.EXTRACT_PROFILE, large_dir)
    assert_grouped_in_small_tasks(stages)


def test_small_tasks_restores_config_after_failure(spark):
    original_conf = spark.conf.getAll
    with pytest.raises(KeyError), sizing.small_tasks(spark.range(9 * sizing.TASK_ROWS)):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "9"
        raise KeyError
    assert spark.conf.getAll == original_conf


def test_study_extract_uses_small_tasks_for_large_input(spark, large_dir):
    with recorded_stages(spark) as stages:
        extract_df = facts.study_extract(spark, large_dir)
        assert_matches_sql(extract_df, facts_sql.STUDY_EXTRACT, large_dir)
    assert_grouped_in_small_tasks(stages)


def test_model_study_uses_small_tasks_for_large_input(spark, large_dir):
    with recorded_stages(spark) as stages:
        models.model_study(spark, large_dir)
    assert_grouped_in_small_tasks(stages)
