"""Test that duplicate facts are detected exactly with minimal shuffling of unique rows."""

from hashlib import sha256

from pyspark.sql import functions as F

from monthcast.jobs.loads import audit_repeated_facts
from monthcast.plans import audits
from tests.stages import recorded_stages
from tests.support import assert_rows, make_fact, make_facts_df, collect_rows


def read_repeated_facts(facts_df, output_dir):
    audit_repeated_facts(facts_df, str(output_dir))
    return facts_df.sparkSession.read.parquet(f"{output_dir}/repeated_facts")


def test_unique_facts_are_shuffled_only_as_hashes(spark, tmp_path):
    unique_rows = [
        make_fact(municipality=sha256(str(n).encode()).hexdigest())
        for n in range(20_000)
    ]
    facts_df = make_facts_df(spark, unique_rows + unique_rows[::100])
    with recorded_stages(spark) as stages:
        duplicates_df = read_repeated_facts(facts_df, tmp_path)
    assert sum(stage.bytes_sent for stage in stages) < 30 * len(unique_rows)
    assert_rows(
        duplicates_df,
        make_facts_df(spark, unique_rows[::100]).withColumn("n_copies", F.lit(2)),
    )


def test_hash_collisions_are_not_reported_as_duplicates(spark, tmp_path):
    # The hash skips nulls, so rows with the same value in either of two adjacent columns collide.
    rows = [
        make_fact(sale_type="X"),
        make_fact(speed="X"),
        *[make_fact(segmentation="X")] * 2,
    ]
    duplicates_df = read_repeated_facts(make_facts_df(spark, rows), tmp_path)
    assert_rows(duplicates_df.select("segmentation", "n_copies"), [("X", 2)])


def test_equal_quantities_with_different_bit_patterns_are_duplicates(spark, tmp_path):
    rows = [
        make_fact(qty=qty)
        for qty in (0.0, -0.0, float("nan"), -float("nan"), None, None, 1.0)
    ]
    duplicates_df = read_repeated_facts(make_facts_df(spark, rows), tmp_path)
    actual = {
        str(qty): n_copies
        for qty, n_copies in collect_rows(duplicates_df.select("qty", "n_copies"))
    }
    assert actual == {"0.0": 2, "nan": 2, "None": 2}


def test_saturated_filter_does_not_change_results(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(audits, "_FILTER_WORDS", 1)
    facts_df = make_facts_df(spark, [make_fact(qty=float(n % 300)) for n in range(500)])
    duplicates_df = read_repeated_facts(facts_df, tmp_path)
    assert_rows(
        duplicates_df.select("qty", "n_copies"), [(float(n), 2) for n in range(200)]
    )
