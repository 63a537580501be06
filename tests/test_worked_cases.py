"""Tests for audits and comparisons on small inputs with hand-calculated expected results."""

from datetime import date, datetime

import pytest

from monthcast import schemas
from monthcast.jobs.loads import audit_repeated_facts
from monthcast.jobs.projections import bridge_run_dates
from monthcast.periods import days_between
from monthcast.queries import daily, facts, projections, reports
from monthcast.queries.settings import Settings
from monthcast.sources.inputs import Inputs
from tests.small_company import CHANNELS, HISTORY_START, REGIONS, RUN_DATE
from tests.support import assert_rows, make_fact, make_facts_df, write_parquet

SEPTEMBER = date(2023, 9, 15)
OCTOBER = date(2023, 10, 15)


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that runs a query on the small_company lookups and the given tables."""

    def run_query(query, *settings, **tables):
        for name, rows in {
            "channel_map": CHANNELS,
            "region_map": REGIONS,
            **tables,
        }.items():
            write_parquet(
                tmp_path / f"{name}.parquet", rows, schemas.INPUT_SCHEMAS[name]
            )
        return query(spark, str(tmp_path), *settings)

    return run_query


def make_daily_fact(day, qty, **overrides):
    return make_fact(
        **{
            "sale_date": day,
            "mgmt_group": "RSE",
            "qty": qty,
            "final_qty": qty,
            **overrides,
        }
    )


def test_lookup_audit(run):
    sales = [
        make_fact(qty=2.0),
        make_fact(channel="shop ", qty=3.0),
        make_fact(channel="", territory=None, qty=None),
    ]
    channels = [
        CHANNELS[0],
        ("Shop", None, None),
        CHANNELS[0],
        CHANNELS[1],
        (None, None, None),
    ]
    assert_rows(
        run(facts.lookup_audit, sales_fact=sales, channel_map=channels),
        [
            ("channel", "SHOP", 2, 5.0, 3, "repeated", 10.0),
            ("channel", "", 1, 0.0, 0, "unmapped", 0.0),
            ("channel", "SITE", 0, 0.0, 1, "unused", 0.0),
            ("territory", "NORTH", 2, 5.0, 1, "ok", 0.0),
        ],
    )


def test_proforma_gap(run):
    proforma_rows = [
        *[make_daily_fact(SEPTEMBER, 2.5)] * 2,
        make_daily_fact(SEPTEMBER, None, mgmt_group=None),
        make_daily_fact(OCTOBER, 4.0),
        make_daily_fact(OCTOBER, 9.0, indicator="VLL"),
        make_daily_fact(date(2023, 5, 31), 9.0),
    ]
    sales = [
        make_fact(SEPTEMBER, qty=3.0),
        make_fact(SEPTEMBER, channel="STALL"),
        make_fact(OCTOBER, channel="SITE"),
    ]
    assert_rows(
        run(facts.proforma_gap, sales_fact=sales, proforma_base=proforma_rows).drop(
            "product", "unit"
        ),
        [
            (SEPTEMBER, "RSE", "both", 5.0, 3.0, 2.0),
            (SEPTEMBER, None, "both", None, 1.0, -1.0),
            (OCTOBER, "RSE", "proforma_only", 4.0, None, 4.0),
            (OCTOBER, "WEB", "facts_only", None, 1.0, -1.0),
        ],
    )


def test_outlook_reconciliation(run):
    branch_rows = [
        *[make_fact(OCTOBER, qty=6.0)] * 2,
        make_fact(OCTOBER, detail="MIG BASE"),
        make_fact(OCTOBER, unit=None),
        make_fact(OCTOBER, indicator="VLL", qty=None),
        make_fact(SEPTEMBER),
    ]
    daily_rows = [
        make_daily_fact(OCTOBER, 8.0),
        make_daily_fact(SEPTEMBER, 9.0),
        make_daily_fact(OCTOBER, None, unit=None),
    ]
    assert_rows(
        run(
            reports.outlook_reconciliation,
            branch_outlook=branch_rows,
            daily_outlook=daily_rows,
        ).drop("product"),
        [
            ("VL", "VAREJO", 12.0, 8.0, 4.0, 0.5),
            ("VL", None, 1.0, 0.0, 1.0, None),
            ("VLL", "VAREJO", 0.0, None, None, None),
        ],
    )


def test_branch_outlook_accuracy(run):
    branch_rows = [
        make_fact(SEPTEMBER, qty=2.0, updated_at=datetime(2023, 9, 5, 8)),
        make_fact(SEPTEMBER, qty=1.0, updated_at=datetime(2023, 9, 5, 17)),
        make_fact(SEPTEMBER, qty=5.0, updated_at=datetime(2023, 9, 20)),
        make_fact(
            SEPTEMBER, qty=7.0, updated_at=datetime(2023, 9, 20), territory="SOUTH"
        ),
        make_fact(SEPTEMBER, qty=9.0),
        make_fact(OCTOBER, qty=9.0, updated_at=datetime(2023, 10, 2)),
    ]
    sales = [
        make_fact(SEPTEMBER, qty=4.0),
        make_fact(SEPTEMBER, detail="MIG BASE"),
        make_fact(SEPTEMBER, detail=None),
    ]
    accuracy_df = run(
        reports.branch_outlook_accuracy, branch_outlook=branch_rows, sales_fact=sales
    )
    assert_rows(
        accuracy_df.drop("year_month", "indicator", "product"),
        [
            ("NORTH", date(2023, 9, 5), 3.0, 4.0, 1.0, 0.25),
            ("NORTH", date(2023, 9, 20), 5.0, 4.0, -1.0, -0.25),
            ("SOUTH", date(2023, 9, 20), 7.0, 0.0, -7.0, None),
        ],
    )


def test_forecast_split_to_branches(run):
    weights = {"NORTH": 3.0, "SOUTH": 1.0, "WEST": -2.0, None: 5.0}
    sales = [
        make_fact(SEPTEMBER, channel="SITE", territory=territory, qty=qty)
        for territory, qty in weights.items()
    ]
    daily_rows = [
        *[make_daily_fact(RUN_DATE, 10.0, mgmt_group="WEB")] * 2,
        make_daily_fact(OCTOBER, 99.0, mgmt_group="WEB"),
        make_daily_fact(RUN_DATE, 6.0),
    ]
    allocated_df = run(
        projections.forecast_split_to_branches,
        sales_fact=sales,
        daily_outlook=daily_rows,
    )
    assert_rows(
        allocated_df.drop("product", "unit"),
        [
            ("WEB", "NORTH", 0.75, 15.0),
            ("WEB", "SOUTH", 0.25, 5.0),
            ("RSE", None, 1.0, 6.0),
        ],
    )


def test_legacy_sync_allocates_equally_when_quantities_sum_to_zero(run):
    key = ("VL", "FIBRA", None)
    open_month_key = ("202310", "VL", "FIBRA", None)
    legacy_rows = [
        (*open_month_key, "North ", "A", 3.0),
        (*open_month_key, None, "B", -3.0),
    ]
    legacy_rows += [
        (None, *key, "NORTH", "A", None),
        ("202310", "GROSS", "X", "Y", "NORTH", "A", 2.0),
    ]
    daily_rows = [
        make_daily_fact(OCTOBER, 20.0, unit=None),
        make_daily_fact(SEPTEMBER, 99.0, unit=None),
    ]
    result_df = run(
        daily.legacy_outlook_sync,
        legacy_outlook=legacy_rows,
        branch_outlook=[],
        daily_outlook=daily_rows,
    )
    assert_rows(
        result_df,
        [
            (*open_month_key, "NORTH", 3.0, 10.0),
            (*open_month_key, None, -3.0, 10.0),
            (None, *key, "NORTH", 0.0, 0.0),
            ("202310", "GROSS", "X", "Y", "NORTH", 2.0, 2.0),
        ],
    )


def test_duplicate_facts_are_stored_raw_and_reported_normalized(spark, tmp_path):
    sales = [
        *[make_fact(product="fibra ", qty=2.0)] * 3,
        make_fact(qty=2.0),
        make_fact(qty=4.0, loaded_at=datetime(2023, 9, 1)),
        *[make_fact(territory=None, qty=None)] * 2,
    ]
    report_df = audit_repeated_facts(make_facts_df(spark, sales), str(tmp_path))
    assert_rows(
        report_df.drop("year_month", "indicator"),
        [
            ("FIBRA", "NORTH", 5, 2, 3, 12.0, 4.0, 0.5),
            ("FIBRA", None, 2, 1, 2, 0.0, 0.0, None),
        ],
    )
    duplicates_df = spark.read.parquet(f"{tmp_path}/repeated_facts")
    assert_rows(
        duplicates_df.drop("n_copies"), make_facts_df(spark, [sales[0], sales[-1]])
    )
    assert_rows(duplicates_df.select("n_copies"), [(3,), (2,)])


def test_legacy_table_restatement(run):
    unchanged_rows = [
        ("202309", "vl", "FIBRA", "VAREJO", "NORTH", "A", 7.0),
        ("202310", "Gross", "FIBRA", "VAREJO", "NORTH", "A", 7.0),
        (None, None, None, None, None, None, None),
    ]
    key = ("202310", "VL", "FIBRA", "VAREJO", "NORTH")
    legacy_rows = [
        *unchanged_rows,
        (*key, "a ", 3.0),
        (*key, "B", 1.0),
        (*key, "C", -1.0),
    ]
    daily_rows = [
        make_daily_fact(OCTOBER, 20.0),
        make_daily_fact(OCTOBER, 5.0, indicator="VLL"),
    ]
    restated_rows = [(*key, "A", 15.0), (*key, "B", 5.0), (*key, "C", 0.0)]
    unallocated_row = ("202310", "VLL", "FIBRA", "VAREJO", None, None, 5.0)
    query = daily.legacy_table_restatement
    result_df = run(query, legacy_outlook=legacy_rows, daily_outlook=daily_rows)
    assert_rows(result_df, [*unchanged_rows, *restated_rows, unallocated_row])
    assert_rows(run(query, legacy_outlook=legacy_rows, daily_outlook=[]), legacy_rows)


def test_month_pace_drivers(run):
    sales = [
        make_fact(SEPTEMBER, qty=8.0, speed="fast"),
        make_fact(SEPTEMBER, qty=2.0),
        make_fact(OCTOBER, qty=12.0, speed="FAST "),
        make_fact(OCTOBER, qty=None, speed=""),
        make_fact(date(2023, 9, 16), qty=99.0),
        make_fact(RUN_DATE, qty=99.0),
        make_fact(OCTOBER, product="NEW"),
    ]
    pace_df = run(facts.month_pace_drivers, sales_fact=sales)
    assert_rows(
        pace_df.filter("attribute = 'speed'").drop("indicator", "attribute"),
        [
            ("FIBRA", "FAST", 8.0, 12.0, 4.0, 0.4),
            ("FIBRA", None, 2.0, 0.0, -2.0, -0.2),
            ("FIBRA", "", 0.0, 0.0, 0.0, 0.0),
            ("NEW", None, 0.0, 1.0, 1.0, None),
        ],
    )


def test_month_pace_caps_comparison_at_end_of_shorter_previous_month(run):
    sales = [
        make_fact(date(2023, 2, 28)),
        make_fact(date(2023, 3, 1), qty=2.0),
        make_fact(date(2023, 3, 31)),
    ]
    pace_df = run(
        facts.month_pace_drivers, Settings(date(2023, 4, 1)), sales_fact=sales
    )
    assert_rows(pace_df.select("previous_qty", "current_qty").distinct(), [(1.0, 3.0)])


def test_outlook_change_bridge(spark, run, tmp_path):
    constant_sales = [
        make_fact(day, qty=2.0) for day in days_between(date(2023, 9, 1), OCTOBER)
    ]
    unmapped_sales = [
        make_fact(date(2023, 10, 2), channel="STALL"),
        make_fact(
            date(2023, 10, 3),
            channel="STALL",
            qty=4.0,
            loaded_at=datetime(2023, 10, 10),
        ),
        make_fact(
            date(2023, 10, 9),
            channel="STALL",
            qty=8.0,
            loaded_at=datetime(2023, 10, 9, 23),
        ),
        make_fact(
            date(2023, 10, 4),
            channel="STALL",
            qty=99.0,
            loaded_at=datetime(2023, 10, 17),
        ),
    ]
    grid = [("FIBRA", "VAREJO", "RSE")]
    bridge_df = run(
        projections.outlook_change_bridge,
        sales_fact=constant_sales + unmapped_sales,
        segment_grid=grid,
    )
    expected = [("RSE", 62.0, 0.0, 0.0, 0.0, 62.0), (None, 1.0, 4.0, 8.0, 0.0, 13.0)]
    assert_rows(bridge_df.drop("product", "unit"), expected)
    with pytest.raises(ValueError, match="same month"):
        bridge_run_dates(
            Inputs(spark, str(tmp_path)), "unused", SEPTEMBER, OCTOBER, HISTORY_START
        )
