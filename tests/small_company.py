"""Test inputs with a known forecast: one segment is an exact linear trend plus weekly seasonality."""

from __future__ import annotations

from datetime import date, datetime
from pathlib import Path

from monthcast import schemas
from monthcast.periods import days_between
from tests.support import make_fact, make_trend_seasonal_series, write_parquet

RUN_DATE = date(2023, 10, 16)
HISTORY_START = date(2023, 8, 1)
_DAYS = days_between(HISTORY_START, date(2023, 11, 30))
TRUE_SALES = dict(zip(_DAYS, make_trend_seasonal_series(len(_DAYS))))
OBSERVED_DAYS = [day for day in _DAYS if day < RUN_DATE]
NET_SHARE = 0.75

CHANNELS = [
    ("SHOP", "GESTAO REGIONAL", "LOJA"),
    ("SITE", "GESTAO NACIONAL", "WEB"),
    ("PHONE", "GESTAO NACIONAL", "TLV PP"),
]
REGIONS = [("NORTH", "RSE")]

# Shops have sales every day. Web sales start in September, after the deflator month, and end
# on 10 October. Telesales has only one recent record, and one sale has an unmapped channel.
FACTS = [
    *(make_fact(day, qty=TRUE_SALES[day]) for day in OBSERVED_DAYS),
    *(
        make_fact(day, qty=TRUE_SALES[day] * NET_SHARE, indicator="VLL")
        for day in OBSERVED_DAYS
    ),
    *(
        make_fact(day, channel="SITE")
        for day in days_between(date(2023, 9, 10), date(2023, 10, 10))
    ),
    make_fact(date(2023, 10, 12), channel="PHONE", qty=3.0),
    make_fact(date(2023, 10, 12), channel="STALL", date_text="SEM DATA", qty=5.0),
]


def _make_branch_outlook_row(
    month: str, indicator: str, territory: str, qty: float, day: int
) -> tuple:
    updated_at = datetime(2023, int(month[4:]), day)
    return (
        month,
        "FIBRA",
        indicator,
        "NOVOS CLIENTES",
        "VAREJO",
        territory,
        "ALTO",
        qty,
        updated_at,
    )


BRANCH_OUTLOOK = [
    _make_branch_outlook_row("202309", "VL", "NORTH", 7.0, 20),
    _make_branch_outlook_row("202310", "VL", "NORTH", 999.0, 2),
    _make_branch_outlook_row("202310", "VL", "NORTH", 30.0, 15),
    _make_branch_outlook_row("202310", "VL", "SOUTH", 10.0, 15),
    _make_branch_outlook_row("202310", "VL", "WEST", -5.0, 15),
]
LEGACY_OUTLOOK = [
    ("202308", "VL", "FIBRA", "VAREJO", "NORTH", "ALTO", 4.0),
    ("202310", "vl", "FIBRA", "VAREJO", "NORTH", "ALTO", 50.0),
    ("202310", "VL", "FIBRA", "VAREJO", "EAST", "ALTO", 5.0),
]


def write_inputs(data_dir: Path) -> str:
    grid = [("FIBRA", "VAREJO", group) for group in ("RSE", "WEB", "TLV", "RNN")]
    proforma = [
        (day, 5.0, "VL", *grid[0], "ALTO") for day in (*OBSERVED_DAYS, RUN_DATE)
    ]
    for name, rows, schema in (
        ("sales_fact", FACTS, schemas.SALES_FACT),
        ("channel_map", CHANNELS, schemas.CHANNEL_MAP),
        ("region_map", REGIONS, schemas.REGION_MAP),
        ("segment_grid", grid, schemas.SEGMENT_GRID),
        ("proforma_base", proforma, schemas.PROFORMA_BASE),
        ("branch_outlook", BRANCH_OUTLOOK, schemas.BRANCH_OUTLOOK),
        ("legacy_outlook", LEGACY_OUTLOOK, schemas.LEGACY_OUTLOOK),
        ("load_control", [("projection", None)], schemas.LOAD_CONTROL),
    ):
        write_parquet(data_dir / f"{name}.parquet", rows, schema)
    return str(data_dir)


def sum_true_sales(start_date: date, end_date: date) -> float:
    return sum((TRUE_SALES[day] for day in days_between(start_date, end_date)), 0.0)
