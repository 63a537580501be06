"""Edge-case rows that conform to the schemas. All data, including corrupt text, is synthetic."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import make_fact, make_trend_seasonal_series

OCTOBER_DATE = date(2023, 10, 3)
EDGE_CASE_NAMES = (
    "TOTAL",
    "total ",
    "",
    " ",
    "IS_TOTAL",
    "municipality",
    "a.b`c",
    'x;"y"',
    "two\r\nlines",
)
PERFECT_TOWN = "PERFECT"
PERFECT_SINCE = date(2023, 6, 1)
N_PERFECT_DAYS = (date(2023, 10, 16) - PERFECT_SINCE).days


def _make_municipality_facts(
    name: str, quantities: dict[date, float | None]
) -> list[dict]:
    return [
        make_fact(day, municipality=name, qty=qty) for day, qty in quantities.items()
    ]


def _make_statement_lines(
    file_id: int, file_date: date, lines: Sequence[str]
) -> list[dict]:
    file_keys = {"file_id": file_id, "file_date": file_date}
    return [
        {
            **file_keys,
            "line_id": 100 * file_id - line_no,
            "line_no": line_no,
            "line_text": line,
        }
        for line_no, line in enumerate(lines, start=1)
    ]


_PERFECT_DAYS = [
    PERFECT_SINCE + timedelta(days=offset) for offset in range(N_PERFECT_DAYS)
]
_BRANCH_OUTLOOK_ROW = {
    "year_month": "202310",
    "product": "FIBRA",
    "indicator": "VL",
    "detail": "NOVOS CLIENTES",
    "unit": "VAREJO",
    "territory": "TOTAL",
    "qty": 4.0,
}
_DAILY_OUTLOOK_ROW = {
    "sale_date": date(2023, 10, 20),
    "indicator": "VL",
    "product": "FIBRA",
    "unit": "VAREJO",
}
_STATEMENT_ROW = {
    "year_month": "202301",
    "movement_type": "INSTALACAO MIGRACAO",
    "market": "VAREJO",
}
_STATEMENT_LINES = (
    "header",
    "INSTALACAO;VAREJO;INSTALACAO;1;2",
    'INSTALACAO;VAREJO;"";"";""',
    '"MIGRACAO ""A;B""";EMPRESARIAL;;-1,5;',
    '"INSTALACAO\nX";VAREJO;😀;1;1',
    'INSTALACAO;VAREJO;Q"A;1;1',
    '"INSTALACAO"x;VAREJO;QA;1;1',
    'a;b;c;1;2;"',
    "INSTALACAO;VAREJO;QA;1;1\r",
    ";;;;",
    " ",
)

EDGE_CASE_ROWS = {
    "sales_fact": [
        *(
            make_fact(OCTOBER_DATE, municipality=name, channel=name, territory=name)
            for name in EDGE_CASE_NAMES
        ),
        *(
            make_fact(OCTOBER_DATE, year_month=key)
            for key in ("", " ", "other", "202313", "2023051", None)
        ),
        *(
            make_fact(OCTOBER_DATE, date_text=text)
            for text in ("3/10/2023\n", "31/09/2023", "1/1/1500")
        ),
        {"loaded_at": datetime(2023, 10, 15, 23, 59, 59, 999_999)},
        make_fact(OCTOBER_DATE, product="UNSOLD", qty=None),
        make_fact(OCTOBER_DATE, product="RETURNED", qty=-0.25),
        make_fact(date(2023, 8, 30), product="UNSOLD", qty=None),
        make_fact(date(2023, 8, 30), product="EARLY", loaded_at=datetime(2023, 8, 1)),
        *_make_municipality_facts(
            PERFECT_TOWN,
            dict(zip(_PERFECT_DAYS, make_trend_seasonal_series(N_PERFECT_DAYS))),
        ),
        *_make_municipality_facts(
            "SILENT", {date(2023, 5, 1): None, date(2023, 10, 9): None}
        ),
        *_make_municipality_facts(
            "THIRTEEN DAYS", {date(2023, 10, 3): 1.0, date(2023, 10, 15): 2.0}
        ),
        *_make_municipality_facts(
            "FOURTEEN DAYS", {date(2023, 10, 2): 1.0, date(2023, 10, 15): 2.0}
        ),
        *_make_municipality_facts(
            "JUST TESTED", {date(2023, 7, 18): 3.0, date(2023, 8, 1): 2.0}
        ),
        *_make_municipality_facts(
            "JUST UNTESTED", {date(2023, 7, 19): 3.0, date(2023, 8, 9): 2.0}
        ),
        *_make_municipality_facts(
            "ENDS IN JULY", {date(2023, 7, 1): 3.0, date(2023, 7, 31): 2.0}
        ),
        *_make_municipality_facts(
            "LONG PAUSE", {date(2023, 9, 17): 3.0, date(2023, 10, 12): 2.0}
        ),
        *_make_municipality_facts(
            "NOT YET OPEN", {date(2023, 10, 16): 3.0, date(2024, 1, 2): 2.0}
        ),
    ],
    "channel_map": [
        {"channel": "shop ", "management": "Gestao Regional"},
        {"channel": "", "management": "GESTAO NACIONAL", "final_channel": "web"},
    ],
    "region_map": [{"territory": "North", "regional_code": "rse"}] * 2,
    "segment_grid": [{"product": "fibra ", "unit": "Varejo", "mgmt_group": "RSE"}],
    "proforma_base": [
        {},
        {
            **_DAILY_OUTLOOK_ROW,
            "sale_date": OCTOBER_DATE,
            "mgmt_group": "",
            "qty": None,
        },
    ],
    "branch_outlook": [
        {},
        _BRANCH_OUTLOOK_ROW,
        {**_BRANCH_OUTLOOK_ROW, "year_month": ""},
        {**_BRANCH_OUTLOOK_ROW, "unit": "BRANCHES ONLY", "qty": None},
        {
            **_BRANCH_OUTLOOK_ROW,
            "territory": "NORTH",
            "qty": None,
            "updated_at": datetime(2023, 10, 12),
        },
    ],
    "daily_outlook": [
        {},
        {
            **_DAILY_OUTLOOK_ROW,
            "unit": "DAYS ONLY",
            "mgmt_group": "RSE",
            "final_qty": 1e-7 / 3,
        },
        {
            **_DAILY_OUTLOOK_ROW,
            "indicator": "TOTAL",
            "product": "",
            "mgmt_group": "",
            "final_qty": 2.0,
        },
        *(
            {**_DAILY_OUTLOOK_ROW, "mgmt_group": name, "municipality": name}
            for name in EDGE_CASE_NAMES
        ),
    ],
    "legacy_outlook": [{}, {"year_month": "202310", "indicator": "vl "}],
    "statement_lines": [
        *_make_statement_lines(-1, date(2023, 10, 16), _STATEMENT_LINES),
        *_make_statement_lines(-2, date(2023, 10, 8), [""]),
    ],
    "gross_statement": [
        {},
        {**_STATEMENT_ROW, "state": "INSTALACAO"},
        {**_STATEMENT_ROW, "year_month": ""},
    ],
    "load_control": [{}],
}


def write_edge_case_tables(sample_dir: Path, output_dir: Path) -> None:
    """Copy the sample tables to ``output_dir``, appending each table's edge-case rows."""
    for name, rows in EDGE_CASE_ROWS.items():
        table = pq.read_table(sample_dir / f"{name}.parquet")
        extended = pa.concat_tables([table, pa.Table.from_pylist(rows, table.schema)])
        pq.write_table(extended, output_dir / f"{name}.parquet")
