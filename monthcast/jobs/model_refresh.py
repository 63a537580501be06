"""Incrementally refresh a model table as facts arrive, at a cost proportional to the changes.

Models are released together with the daily totals they were fitted on. A refresh aggregates only
new facts. It advances a series over new days without reading its history, reads stored totals only
for series that need fitting, and copies the remaining models unchanged.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from monthcast.codes import MUNICIPAL_SERIES
from monthcast.functions.measures import sum_or_zero
from monthcast.functions.rules import all_not_null
from monthcast.operators import smoothing
from monthcast.operators.joins import join_null_safe
from monthcast.operators.series import pack_series
from monthcast.operators.smoothing import Search, Weights
from monthcast.periods import RunCalendar
from monthcast.plans.sales import municipal_sales
from monthcast.schemas import MODEL, SALES_FACT
from monthcast.sources.actions import cached
from monthcast.sources.inputs import Inputs
from monthcast.sources.intake import consume_new_files
from monthcast.sources.releases import ReleaseTransaction, has_batch
from monthcast.sources.tables import empty_table, replace_table

MODELS, DAILY_TOTALS = "models", "daily_totals"
ADDED = "added"
KEPT = "kept"
REFITTED = "refitted"
ADVANCED = "advanced"

# Upper bound on the floating-point error from summing the same facts in a different order.
_ROUNDING_TOLERANCE = 1e-7


def aggregate_daily_totals(facts: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """Aggregate ``qty`` and ``n_facts`` per key and day, as input for a model refresh."""
    grouped = facts.filter(all_not_null("sale_date")).groupBy(*keys, "sale_date")
    return grouped.agg(sum_or_zero("qty").alias("qty"), F.count("*").alias("n_facts"))


@dataclass(frozen=True)
class ModelRefresh:
    """Refresh the models at ``path`` from batches, files or snapshots.

    A path must keep the ingestion mode it was created with. Each mode returns all models with
    their ``action``: ``added`` for a new series, ``kept`` if nothing changed, ``refitted`` after a
    late-arriving fact or if the series was too short, and otherwise ``advanced`` (updated over the
    new days with its existing weights). ``through`` aligns all series to the same end date, and
    later facts are deferred to a future refresh. With ``afresh``, all stored state is ignored.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str]
    method: Weights | Search
    through: date | None = None

    def add_batch(self, days: DataFrame, batch_id: str) -> DataFrame:
        """Ingest the ``aggregate_daily_totals`` of new facts. Idempotent per ``batch_id``."""
        txn = self._draft("batches", afresh=False)
        if has_batch(self.spark, self.path, batch_id):
            return txn.table(MODELS)
        return self._refresh(txn, self._store(txn, days), batch_id)

    def add_new_files(
        self,
        landing: str,
        transform: Callable[[DataFrame], DataFrame],
        afresh: bool = False,
    ) -> DataFrame:
        """Ingest new files in ``landing``. ``transform`` filters facts and adds ``sale_date``."""
        txn = self._draft("files", afresh)
        run_id = txn.notes["run"] = txn.notes.get("run", 0) + 1

        def append_daily_totals(facts: DataFrame) -> DataFrame:
            return self._store(txn, aggregate_daily_totals(transform(facts), self.keys))

        new_totals = consume_new_files(
            txn, landing, SALES_FACT, run_id, append_daily_totals
        )
        if txn.table(DAILY_TOTALS) is None:
            new_totals = append_daily_totals(empty_table(self.spark, SALES_FACT))
        return self._refresh(txn, new_totals)

    def follow_snapshot(self, days: DataFrame, afresh: bool = False) -> DataFrame:
        """Ingest the delta between a full ``aggregate_daily_totals`` snapshot and stored totals.

        Use this for a source that is fully overwritten, where facts may also be updated or deleted.
        """
        txn = self._draft("snapshots", afresh)
        if (stored_totals := txn.table(DAILY_TOTALS)) is None:
            return self._refresh(txn, self._store(txn, days))
        negated = stored_totals.withColumns(
            {name: -F.col(name) for name in ("qty", "n_facts")}
        )
        is_changed = (F.col("n_facts") != 0) | (F.abs("qty") > _ROUNDING_TOLERANCE)
        with cached(
            self._combined(days.unionByName(negated)).filter(is_changed)
        ) as deltas:
            return self._refresh(
                txn, None if deltas.isEmpty() else self._store(txn, deltas)
            )

    def _draft(self, mode: str, afresh: bool) -> ReleaseTransaction:
        txn = ReleaseTransaction(self.spark, self.path, afresh)
        if (stored_mode := txn.notes.setdefault("fed_by", mode)) != mode:
            raise ValueError(
                f"{self.path} is fed by {stored_mode}; start afresh to use {mode}"
            )
        return txn

    def _store(self, txn: ReleaseTransaction, days: DataFrame) -> DataFrame:
        return txn.append(
            DAILY_TOTALS, days.select(*self.keys, "sale_date", "qty", "n_facts")
        )

    def _combined(self, days: DataFrame) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in ("qty", "n_facts"))
        return days.groupBy(*self.keys, "sale_date").agg(*sums)

    def _refresh(
        self,
        txn: ReleaseTransaction,
        new_totals: DataFrame | None,
        batch_id: str | None = None,
    ) -> DataFrame:
        history = txn.table(DAILY_TOTALS)
        stored_models = txn.table(MODELS)
        updates = history.limit(0) if new_totals is None else new_totals
        if (previous_cutoff := txn.notes.get("through")) is not None:
            is_pending = F.col("sale_date") > date.fromisoformat(previous_cutoff)
            updates = updates.filter(~is_pending).union(history.filter(is_pending))
        if self.through is not None:
            updates = updates.filter(F.col("sale_date") <= self.through)
        txn.notes["through"] = self.through and self.through.isoformat()

        with cached(self._judged(stored_models, updates)) as classified:
            has_changes = (
                stored_models is None
                or not classified.filter(F.col("action") != KEPT).isEmpty()
            )
            if has_changes:
                txn.replace(MODELS, self._models(classified, updates, history))
        if has_changes or new_totals is not None:
            txn.compact(DAILY_TOTALS, self._combined)
            txn.commit(batch_id)
        return (
            txn.table(MODELS)
            if has_changes
            else stored_models.withColumn("action", F.lit(KEPT))
        )

    def _judged(self, stored_models: DataFrame | None, updates: DataFrame) -> DataFrame:
        """Return each series with its stored model, if any, and its refresh ``action``."""
        updated_series = updates.groupBy(*self.keys).agg(
            F.min("sale_date").alias("first_news")
        )
        if stored_models is None:
            stored_models = empty_table(
                self.spark, StructType([*updates.select(*self.keys).schema, *MODEL])
            )
        first_update_date = F.col("first_news")
        last_date = F.col("last_date")
        target_date = last_date if self.through is None else F.lit(self.through)
        history_changed = (first_update_date <= last_date) | (target_date < last_date)
        action = (
            F.when(F.col("status").isNull(), ADDED)
            .when(first_update_date.isNull() & (target_date == last_date), KEPT)
            .when(history_changed | (F.col("status") != smoothing.FITTED), REFITTED)
            .otherwise(ADVANCED)
        )
        return join_null_safe(
            stored_models, updated_series, self.keys, "full"
        ).withColumn("action", action)

    def _models(
        self, classified: DataFrame, updates: DataFrame, history: DataFrame
    ) -> DataFrame:
        keys = self.keys
        through = None if self.through is None else F.lit(self.through)
        unchanged, to_advance, to_fit = (
            classified.filter(F.col("action").isin(actions))
            for actions in ([KEPT], [ADVANCED], [ADDED, REFITTED])
        )
        # A placeholder row starts the new values the day after the model ends, zero-filling gaps.
        start_rows = to_advance.select(
            *keys, F.date_add("last_date", 1).alias("sale_date")
        )
        matched_updates = join_null_safe(
            updates, to_advance.select(*keys), keys, "left_semi"
        )
        new_days = matched_updates.unionByName(start_rows, allowMissingColumns=True)
        new_values = pack_series(new_days, keys, through).drop("first_date")
        models_with_values = join_null_safe(to_advance, new_values, keys, "inner")

        training_totals = self._combined(
            join_null_safe(history, to_fit.select(*keys), keys, "left_semi")
        )
        training_series = pack_series(
            training_totals.filter(F.col("n_facts") > 0), keys, through
        )
        fitted = smoothing.fit_models(training_series, self.method)
        parts = (
            unchanged,
            smoothing.extend_models(models_with_values, F.col("values")),
            join_null_safe(fitted, to_fit.select(*keys, "action"), keys, "inner"),
        )
        return reduce(
            DataFrame.union, (df.select(*keys, "action", *MODEL.names) for df in parts)
        )


def refresh_municipal_forecasts(
    inputs: Inputs,
    folder: str,
    history_start: date,
    run_date: date,
    method: Weights | Search,
    horizon: int,
    afresh: bool = False,
    incremental: bool = False,
) -> DataFrame:
    """Refresh ``models`` through the last closed day and overwrite ``forecasts`` from them.

    With ``incremental``, the fact folder is treated as append-only and only new files are read.
    Changing ``history_start`` then requires a full refresh with ``afresh``.
    """
    last_closed_day = RunCalendar(run_date).last_closed_day
    refresh = ModelRefresh(
        inputs.spark, f"{folder}/models", MUNICIPAL_SERIES, method, last_closed_day
    )

    def select_sales(facts: DataFrame) -> DataFrame:
        return municipal_sales(facts, history_start)

    if incremental:
        models = refresh.add_new_files(inputs.path("sales_fact"), select_sales, afresh)
    else:
        days = aggregate_daily_totals(select_sales(inputs.sales_fact), MUNICIPAL_SERIES)
        models = refresh.follow_snapshot(days, afresh)
    predictions = smoothing.forecast(models, horizon)
    forecasts = predictions.select(
        *MUNICIPAL_SERIES, "sale_date", "horizon", "forecast_qty"
    )
    return replace_table(forecasts, f"{folder}/forecasts")
