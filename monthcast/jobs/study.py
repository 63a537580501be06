"""The model study job: profile, decompose, evaluate on a holdout period, refit and forecast."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthcast.operators.profiling import profile_counts, profile_from_counts
from monthcast.operators.segments import slice_history
from monthcast.operators.series import pack_series
from monthcast.plans.sales import study_extract
from monthcast.plans.study import PERIODS, study_components, study_layers
from monthcast.sources.actions import cached, run_concurrently
from monthcast.sources.sizing import small_tasks
from monthcast.sources.tables import replace_table


def run_model_study(
    facts: DataFrame,
    folder: str,
    first_month: str,
    last_month: str,
    indicator: str,
    cutoff: date,
) -> DataFrame:
    """Write the extract's ``profile``, ``components`` and ``layers`` tables; return ``layers``.

    The extract itself is not stored. A single aggregation produces both the profile counts and
    the daily totals.
    """
    spark = facts.sparkSession
    extract = study_extract(facts, first_month, last_month)
    keys = ["indicator"]
    measures = [F.sum("qty").alias("qty"), *profile_counts(extract)]

    def write_profile(daily_stats: DataFrame) -> DataFrame:
        return replace_table(
            profile_from_counts(daily_stats, extract.dtypes), f"{folder}/profile"
        )

    def write_layers(daily_stats: DataFrame) -> DataFrame:
        totals = slice_history(
            daily_stats.select(*keys, "sale_date", "qty"), indicator=indicator
        )
        components = study_components(totals, keys)
        chart_components = components.drop(
            *(f"residual_{period}" for period in PERIODS)
        )
        layers = study_layers(
            chart_components, pack_series(totals, keys), keys, cutoff
        ).drop(*keys)
        stored_layers, _ = run_concurrently(
            spark,
            partial(replace_table, layers, f"{folder}/layers"),
            partial(replace_table, components, f"{folder}/components"),
        )
        return stored_layers

    with small_tasks(facts), cached(
        extract.groupBy(*keys, "sale_date").agg(*measures)
    ) as daily_stats:
        return run_concurrently(
            spark,
            partial(write_profile, daily_stats),
            partial(write_layers, daily_stats),
        )[1]
