"""Tests that the study extract packs indicators into one shuffle row but sums each separately."""

from itertools import product

from monthcast import schemas
from monthcast.queries import facts, facts_sql
from tests.stages import recorded_stages
from tests.support import assert_matches_sql, make_fact, write_parquet

INDICATORS = ("VL", "VLL", "GROSS")


def write_input_folder(tmp_path, rows):
    write_parquet(tmp_path / "sales_fact.parquet", rows, schemas.SALES_FACT)
    return str(tmp_path)


def test_indicators_with_same_key_share_one_shuffle_row(spark, tmp_path):
    municipalities = [f"TOWN {n}" for n in range(100)]
    rows = [
        make_fact(municipality=name, indicator=indicator)
        for name, indicator in product(municipalities, INDICATORS)
    ]
    extract_df = facts.study_extract(spark, write_input_folder(tmp_path, rows))
    with recorded_stages(spark) as stages:
        assert len(extract_df.collect()) == len(rows)
    assert sum(stage.rows_sent for stage in stages) == len(municipalities)


def test_distinguishes_missing_null_and_unknown_indicators_and_quantities(
    spark, tmp_path
):
    indicators = ("VL", "vll ", "GROSS", None)
    qty_cases = ([], [None], [2.0, 2.0, None], [1.0, -1.0])
    rows = [
        make_fact(municipality=f"TOWN {n}", indicator=indicator, qty=qty)
        for n, combination in enumerate(product(qty_cases, repeat=len(indicators)))
        for indicator, quantities in zip(indicators, combination)
        for qty in quantities
    ]
    null_keys = dict.fromkeys(
        ["date_text", "product", "territory", "municipality", "channel"]
    )
    rows += [
        make_fact(indicator=indicator, **null_keys)
        for indicator in (*INDICATORS, " VL", "CHURN", "", None)
    ]
    input_dir = write_input_folder(tmp_path, rows)
    assert_matches_sql(
        facts.study_extract(spark, input_dir), facts_sql.STUDY_EXTRACT, input_dir
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert facts.study_extract(spark, write_input_folder(tmp_path, [])).collect() == []
