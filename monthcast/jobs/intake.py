"""Incrementally update daily segment sales from a landing folder, without rereading old facts."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthcast.codes import NET_SALES, SALES
from monthcast.functions.rules import has_indicator, is_acquisition
from monthcast.operators.cleaning import mark_prepared, prepare_facts
from monthcast.operators.segments import assign_management_group
from monthcast.plans.sales import SEGMENT_DAY_KEYS
from monthcast.schemas import SALES_FACT
from monthcast.sources.intake import consume_new_files
from monthcast.sources.releases import ReleaseTransaction, Release, open_release
from monthcast.sources.tables import empty_table

CHANNEL_SALES = "channel_sales"
SEGMENT_SALES = "segment_sales"
TRAINING_BASE = "training_base"

_CHANNEL_DAY_KEYS = (
    "sale_date",
    "year_month",
    "indicator",
    "product",
    "unit",
    "territory",
    "channel",
)


def ingest_new_facts(
    landing_dir: str,
    channel_map: DataFrame,
    region_map: DataFrame,
    path: str,
    run_id: int | None = None,
) -> Release:
    """Add new fact files in ``landing_dir`` to the totals at ``path`` and return the release.

    ``SEGMENT_SALES`` and ``TRAINING_BASE`` match their ``plans.sales`` equivalents over all files
    ingested so far, including late-arriving and undated facts. Each row also has its fact count,
    ``n_rows``, and the ``first_run`` and ``last_run`` that contributed to it. ``run_id`` defaults
    to the previous run's ID plus one.

    The lookup tables are maintained manually, and changing them also reassigns historical facts.
    ``CHANNEL_SALES`` therefore stores the totals before the lookups are applied, and the other
    tables are rebuilt from it after such a change. A run that fails or finds nothing new has no
    effect.
    """
    spark = channel_map.sparkSession
    txn = ReleaseTransaction(spark, path)
    run_id = txn.notes.get("run", 0) + 1 if run_id is None else run_id

    def append_channel_sales(facts: DataFrame) -> DataFrame:
        return txn.append(CHANNEL_SALES, _aggregate_channel_sales(facts, run_id))

    new_totals = consume_new_files(
        txn, landing_dir, SALES_FACT, run_id, append_channel_sales
    )
    fingerprint = _fingerprint_mappings(channel_map, region_map)
    mappings_unchanged = txn.notes.get("lookups") == fingerprint
    if new_totals is None and mappings_unchanged:
        return open_release(spark, path)
    if txn.table(CHANNEL_SALES) is None:
        append_channel_sales(empty_table(spark, SALES_FACT))

    unattributed = new_totals if mappings_unchanged else txn.table(CHANNEL_SALES)
    attributed = assign_management_group(
        mark_prepared(unattributed), channel_map, region_map
    )
    if mappings_unchanged:
        attributed = attributed.unionByName(
            txn.table(SEGMENT_SALES), allowMissingColumns=True
        )
    sales = txn.replace(
        SEGMENT_SALES, _combined(attributed, ["year_month", *SEGMENT_DAY_KEYS])
    )
    txn.replace(
        TRAINING_BASE, _combined(sales.filter(has_indicator(SALES)), SEGMENT_DAY_KEYS)
    )
    txn.compact(CHANNEL_SALES, partial(_combined, keys=_CHANNEL_DAY_KEYS))
    txn.notes.update(run=run_id, lookups=fingerprint)
    return txn.commit()


def _aggregate_channel_sales(facts: DataFrame, run_id: int) -> DataFrame:
    acquisitions = prepare_facts(facts).filter(
        is_acquisition() & has_indicator(SALES, NET_SALES)
    )
    totals = acquisitions.groupBy(*_CHANNEL_DAY_KEYS).agg(
        F.count("*").alias("n_rows"), F.sum("qty").alias("qty")
    )
    return totals.withColumns({"first_run": F.lit(run_id), "last_run": F.lit(run_id)})


def _combined(totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    measures = {"n_rows": F.sum, "qty": F.sum, "first_run": F.min, "last_run": F.max}
    return totals.groupBy(*keys).agg(
        *(agg_fn(name).alias(name) for name, agg_fn in measures.items())
    )


def _fingerprint_mappings(channel_map: DataFrame, region_map: DataFrame) -> str:
    """Return the sum of the row hashes, which ignores row order but is sensitive to duplicates."""
    channels, regions = (
        df.select(F.to_json(F.struct("*"))) for df in (channel_map, region_map)
    )
    rows = channels.union(regions).toDF("row")
    return str(rows.select(F.sum(F.xxhash64("row").cast("decimal(20, 0)"))).first()[0])
