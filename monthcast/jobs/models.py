"""Persisted smoothing models that are scored and advanced daily without rereading the facts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from monthcast.operators import smoothing
from monthcast.operators.joins import get_latest_per_key
from monthcast.operators.series import pack_series
from monthcast.schemas import MODEL, MODEL_STEP
from monthcast.sources.folders import exists
from monthcast.sources.tables import append_rows, read_table, replace_table

_ORIGIN = "origin"
_FITTED, _ADVANCED = "fitted", "advanced"


@dataclass(frozen=True)
class ModelStore:
    """A table of each series' model state at fit time and after every subsequent day.

    The current model is a series' latest state, so advancing is append-only. Saving a new fit
    overwrites the table. ``keys`` must be string columns, and ``period`` must match the period
    used for fitting.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str]
    period: int = smoothing.WEEK

    def save(self, models: DataFrame) -> DataFrame:
        """Overwrite all states with the result of ``smoothing.fit_models``."""
        rows = models.select(*self.keys, *MODEL.names, F.lit(_FITTED).alias(_ORIGIN))
        return replace_table(rows, self.path, partition_by=[_ORIGIN]).drop(_ORIGIN)

    def load(self) -> DataFrame:
        """Return the latest model for each series."""
        states = self._states().select(*self.keys, *MODEL.names)
        if not exists(self.spark, f"{self.path}/{_ORIGIN}={_ADVANCED}"):
            return states
        return get_latest_per_key(states, self.keys, "last_date")

    def forecast(self, horizon: int) -> DataFrame:
        """Return daily point forecasts for the ``horizon`` days after each model's last date."""
        forecasts = smoothing.forecast(self.load(), horizon)
        return forecasts.select(*self.keys, "sale_date", "horizon", "forecast_qty")

    def advance(
        self, closed_days: DataFrame, end_date: date | None = None
    ) -> DataFrame:
        """Advance the models over newly closed days and return all ``daily_errors``.

        Each model advances to its series' last new day or, if given, to ``end_date`` even when the
        series had no sales. Days already processed are skipped, so the operation is idempotent and
        retrying a partially written batch completes it.
        """
        models = self.load()
        if end_date is not None:
            end_rows = models.select(*self.keys, F.lit(end_date).alias("sale_date"))
            closed_days = closed_days.filter(F.col("sale_date") <= end_date)
            closed_days = closed_days.unionByName(end_rows, allowMissingColumns=True)
        series = pack_series(closed_days, self.keys)
        steps = smoothing.advance_models(models, series, self.keys, self.period)
        rows = steps.withColumn(_ORIGIN, F.lit(_ADVANCED))
        append_rows(rows, self.path, self._schema(), partition_by=[_ORIGIN])
        return self.daily_errors()

    def daily_errors(self) -> DataFrame:
        """Return the one-step forecast, error and updated level and trend per day since the fit."""
        steps = self._states().filter(F.col(_ORIGIN) == _ADVANCED)
        sale_date = F.col("last_date").alias("sale_date")
        return steps.select(*self.keys, sale_date, *MODEL_STEP.names, "level", "trend")

    def _states(self) -> DataFrame:
        return read_table(self.spark, self.path, self._schema())

    def _schema(self) -> StructType:
        *key_fields, origin_field = (
            StructField(name, StringType()) for name in (*self.keys, _ORIGIN)
        )
        return StructType([*key_fields, *MODEL, *MODEL_STEP, origin_field])
