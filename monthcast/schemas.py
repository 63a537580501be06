"""Schemas for the input tables and the tables shared between jobs."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_STRING = StringType()
_DOUBLE = DoubleType()
_LONG = LongType()
_BOOLEAN = BooleanType()
_DATE = DateType()
_TIMESTAMP_NTZ = TimestampNTZType()


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SALES_FACT = _schema(
    date_text=_STRING,
    year_month=_STRING,
    indicator=_STRING,
    detail=_STRING,
    product=_STRING,
    unit=_STRING,
    territory=_STRING,
    municipality=_STRING,
    channel=_STRING,
    sale_type=_STRING,
    speed=_STRING,
    segmentation=_STRING,
    cell_class=_STRING,
    qty=_DOUBLE,
    loaded_at=_TIMESTAMP_NTZ,
)
CHANNEL_MAP = _schema(channel=_STRING, management=_STRING, final_channel=_STRING)
REGION_MAP = _schema(territory=_STRING, regional_code=_STRING)
SEGMENT_GRID = _schema(product=_STRING, unit=_STRING, mgmt_group=_STRING)
PROFORMA_BASE = _schema(
    sale_date=_DATE,
    qty=_DOUBLE,
    indicator=_STRING,
    product=_STRING,
    unit=_STRING,
    mgmt_group=_STRING,
    municipality=_STRING,
)
BRANCH_OUTLOOK = _schema(
    year_month=_STRING,
    product=_STRING,
    indicator=_STRING,
    detail=_STRING,
    unit=_STRING,
    territory=_STRING,
    municipality=_STRING,
    qty=_DOUBLE,
    updated_at=_TIMESTAMP_NTZ,
)
DAILY_OUTLOOK = _schema(
    sale_date=_DATE,
    indicator=_STRING,
    product=_STRING,
    unit=_STRING,
    mgmt_group=_STRING,
    municipality=_STRING,
    final_qty=_DOUBLE,
)
STATEMENT_LINES = _schema(
    line_id=_LONG, file_id=_LONG, file_date=_DATE, line_no=_LONG, line_text=_STRING
)
STATEMENT_RECORD = _schema(
    movement_type=_STRING,
    market=_STRING,
    state=_STRING,
    produced=_DOUBLE,
    projected=_DOUBLE,
)
GROSS_STATEMENT = StructType([StructField("year_month", _STRING), *STATEMENT_RECORD])
DATED_STATEMENT = StructType([StructField("file_date", _DATE), *STATEMENT_RECORD])
LEGACY_OUTLOOK = _schema(
    year_month=_STRING,
    indicator=_STRING,
    product=_STRING,
    unit=_STRING,
    territory=_STRING,
    municipality=_STRING,
    qty=_DOUBLE,
)
LOAD_CONTROL = _schema(target_name=_STRING, loaded_at=_STRING)
INPUT_SCHEMAS = {
    "sales_fact": SALES_FACT,
    "channel_map": CHANNEL_MAP,
    "region_map": REGION_MAP,
    "segment_grid": SEGMENT_GRID,
    "proforma_base": PROFORMA_BASE,
    "branch_outlook": BRANCH_OUTLOOK,
    "daily_outlook": DAILY_OUTLOOK,
    "legacy_outlook": LEGACY_OUTLOOK,
    "statement_lines": STATEMENT_LINES,
    "gross_statement": GROSS_STATEMENT,
    "load_control": LOAD_CONTROL,
}

# Ingested facts, partitioned by validation status and month. Not every string is a valid partition
# directory name, so a rejected fact's month key is stored in a separate column.
INGESTED_FACT = StructType(
    [*SALES_FACT, *_schema(sale_date=_DATE, rejected_month=_STRING, verdict=_STRING)]
)
ACCEPTED = "accepted"

# FIT holds the smoothing parameters, the initial state and the state after the last observation.
# MODEL adds the status, observation count and date range. Callers add their own key columns.
_SMOOTHING_STATE = dict(
    level=_DOUBLE, trend=_DOUBLE, season=ArrayType(_DOUBLE), sse=_DOUBLE
)
FIT = _schema(
    alpha=_DOUBLE,
    beta=_DOUBLE,
    gamma=_DOUBLE,
    start=_schema(**_SMOOTHING_STATE),
    **_SMOOTHING_STATE,
)
MODEL = StructType(
    [
        *_schema(
            status=_STRING, n_obs=IntegerType(), first_date=_DATE, last_date=_DATE
        ),
        *FIT,
    ]
)
# The actual value, prediction and error for one day of an incremental model update.
MODEL_STEP = _schema(qty=_DOUBLE, predicted_qty=_DOUBLE, error=_DOUBLE)

_SEGMENT = dict(product=_STRING, unit=_STRING, mgmt_group=_STRING)
_SEGMENT_DAY = dict(sale_date=_DATE, indicator=_STRING, **_SEGMENT)
PROJECTION = _schema(
    **_SEGMENT_DAY, is_forecast=_BOOLEAN, actual_qty=_DOUBLE, forecast_qty=_DOUBLE
)
DAILY_JOB_TABLES = {
    "deflator": _schema(
        **_SEGMENT, week=_STRING, qty_vl=_DOUBLE, qty_vll=_DOUBLE, pct=_DOUBLE
    ),
    "training_base": _schema(**_SEGMENT_DAY, qty=_DOUBLE),
    "segment_models": StructType(
        [*_schema(**_SEGMENT), *MODEL, *_schema(indicator=_STRING)]
    ),
    "projection": PROJECTION,
    "net_outlook": _schema(
        **_SEGMENT_DAY,
        is_forecast=_BOOLEAN,
        actual_qty=_DOUBLE,
        pct=_DOUBLE,
        pct_missing=_BOOLEAN,
        forecast_qty=_DOUBLE,
    ),
    "skipped_segments": _schema(**_SEGMENT, status=_STRING, n_obs=IntegerType()),
}
