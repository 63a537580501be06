"""Tests for the physical plan properties that let jobs scale to large, skewed inputs."""

import re

import pytest

from monthcast.operators.joins import broadcast_if_small
from monthcast.plans.sales import month_actuals
from monthcast.queries import (
    common,
    facts,
    models,
    projections,
    reports,
    series,
    statement,
)
from monthcast.sources.inputs import Inputs

# Maximum number of shuffles allowed for each query that scans the fact table once.
SHUFFLE_BUDGETS = {
    facts.fact_management_group: 0,
    facts.study_extract: 1,
    facts.approx_fact_profile: 1,
    facts.approx_selling_municipalities: 2,
    facts.lookup_audit: 2,
    facts.late_fact_nowcast: 3,
    facts.month_pace_drivers: 2,
    reports.dashboard_feed: 3,
    series.resample_daily: 2,
    series.resample_monthly: 2,
    series.seasonal_strength: 2,
    series.residual_outliers: 2,
    models.smoothing_fixed: 2,
    models.holdout_backtest: 2,
    models.rolling_origin_backtest: 3,
    projections.municipality_month_landing: 2,
    projections.municipality_landing_range: 2,
    projections.forecast_hierarchy_gap: 3,
    projections.deflator_history: 2,
}


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def parametrize_queries(queries):
    return pytest.mark.parametrize("query", queries, ids=lambda query: query.__name__)


@parametrize_queries(SHUFFLE_BUDGETS)
def test_facts_are_scanned_once_and_partially_aggregated_before_shuffle(
    spark, company_dir, plan_of, query
):
    plan = plan_of(query(spark, company_dir))
    shuffle_inputs = re.findall(r"- Exchange .*\n(.*)", plan)
    assert len(re.findall(r"FileScan parquet \[[^\]]*qty#", plan)) == 1
    assert len(shuffle_inputs) <= SHUFFLE_BUDGETS[query]
    assert all("partial_" in operator for operator in shuffle_inputs[-1:])
    assert "SinglePartition" not in plan
    assert plan.count("ArrowEvalPython") <= 1
    assert plan.count("array_repeat") <= 1


@parametrize_queries([projections.segment_coverage, statement.statement_daily_change])
def test_dense_grids_are_built_without_cross_joins(spark, awkward_dir, plan_of, query):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin", plan_of(query(spark, awkward_dir))
    )


@parametrize_queries(
    [models.smoothing_fixed, models.rolling_origin_backtest, series.decompose_weekly]
)
def test_queries_without_weight_search_use_no_python_udfs(
    spark, company_dir, plan_of, query
):
    assert "Python" not in plan_of(query(spark, company_dir))


def test_month_filter_is_pushed_down_and_columns_are_pruned(
    spark, company_dir, plan_of
):
    actuals_df = month_actuals(
        common.segment_sales(Inputs(spark, company_dir)), "202310"
    )
    plan = plan_of(actuals_df, "formatted")
    assert "EqualTo(year_month,202310)" in plan
    assert "municipality" not in plan


def test_filters_on_ingested_facts_are_pushed_down(spark, ingested_dirs, plan_of):
    plan = plan_of(models.smoothing_grid_search(spark, ingested_dirs[0]), "formatted")
    (pushed_filters,) = re.findall("PushedFilters: .*", plan)
    for predicate in (
        "EqualTo(indicator,VL)",
        "In(detail",
        "GreaterThanOrEqual(sale_date",
    ):
        assert predicate in pushed_filters
    accepted_branch = re.split(r"\(\d+\) Scan parquet", plan)[1]
    assert "= accepted" in accepted_branch
    assert not re.search(
        "regexp_replace|upper", accepted_branch + plan.partition(") Union")[2]
    )


def test_lookup_is_broadcast_only_within_size_limit(
    spark, company_dir, plan_of, session_setting
):
    session_setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    inputs = Inputs(spark, company_dir)
    for size_limit, join_strategy in (
        (10**6, "BroadcastHashJoin"),
        (10, "SortMergeJoin"),
    ):
        lookup_df = broadcast_if_small(inputs.channel_map, size_limit)
        assert join_strategy in plan_of(
            inputs.sales_fact.join(lookup_df, "channel", "left")
        )
