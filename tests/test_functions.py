"""Tests for column expressions against known examples and pure-Python references."""

import re
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Context, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from monthcast import periods
from monthcast.functions import dates, labels, measures, rules, text
from monthcast.functions.columns import exact_column
from monthcast.queries.settings import Settings
from tests.support import assert_rows, make_df, collect_rows

few_examples = settings(max_examples=5, deadline=None, database=None)
date_like_text = st.from_regex(
    r"[0-3]?[0-9][/-][01]?[0-9][/-][0-9]{3,5}", fullmatch=True
)


def apply_column_function(spark, function, values, data_type="string"):
    df = make_df(spark, [(value,) for value in values], f"value {data_type}")
    return [row[0] for row in collect_rows(df.select(function(F.col("value"))))]


def assert_maps(spark, function, cases, data_type="string"):
    assert (
        dict(zip(cases, apply_column_function(spark, function, cases, data_type)))
        == cases
    )


def test_clean_category_uppercases_and_trims_only_trailing_spaces(spark):
    cases = {
        "São José  ": "SÃO JOSÉ",
        " vl": " VL",
        "a\t": "A\t",
        "   ": "",
        None: None,
    }
    assert_maps(spark, text.clean_category, cases)


def test_parse_decimal_comma(spark):
    invalid_inputs = [
        "2.5",
        "1.204,5",
        ",5",
        "5,",
        "+1",
        "1e3",
        " 1",
        "1\n",
        "-",
        "",
        "١",
        None,
    ]
    cases = {"1,5": 1.5, "-0,25": -0.25, "007": 7.0, **dict.fromkeys(invalid_inputs)}
    assert_maps(spark, text.parse_decimal_comma, cases)


def test_parse_day_first(spark):
    invalid_inputs = [
        *(
            "2023-03-05",
            "05/03/23",
            "05/03/20234",
            "005/03/2023",
            "5.3.2023",
            "SEM DATA",
        ),
        *("31/09/2023", "29/02/2023", "00/01/2023", "01/13/2023", "01/01/0000"),
        *(
            " 05/03/2023",
            "05/03/2023 ",
            "05/03/2023\n",
            "x\n05/03/2023",
            "2023",
            "--",
            "",
            None,
        ),
    ]
    cases = {
        **dict.fromkeys(
            ["05/03/2023", "5/3/2023", "05-03-2023", "5-03/2023"], date(2023, 3, 5)
        ),
        "29/02/2024": date(2024, 2, 29),
        "01/01/1900": date(1900, 1, 1),
        "31/12/9999": date(9999, 12, 31),
        **dict.fromkeys(invalid_inputs),
    }
    assert_maps(spark, dates.parse_day_first, cases)


@few_examples
@given(st.lists(date_like_text, min_size=40))
def test_parse_day_first_matches_python_reference(spark, date_strings):
    def parse_date(date_string):
        day, month, year = re.split("[/-]", date_string)
        try:
            return date(int(year), int(month), int(day)) if len(year) == 4 else None
        except ValueError:
            return None

    assert apply_column_function(spark, dates.parse_day_first, date_strings) == list(
        map(parse_date, date_strings)
    )


def test_week_of_month(spark):
    weeks = {
        1: "S1",
        7: "S1",
        8: "S2",
        14: "S2",
        15: "S3",
        21: "S3",
        22: "S4",
        28: "S4",
        29: "S5",
    }
    cases = {date(2023, 8, day): week for day, week in weeks.items()} | {None: "S5"}
    assert_maps(spark, dates.week_of_month, cases, "date")


def test_malformed_months_map_to_fallback_partition(spark):
    malformed_cases = dict.fromkeys(
        ["2023-10", "202313", "202300", "202310 ", "../x", "", None], "other"
    )
    assert_maps(spark, dates.month_partition, {"202310": "202310", **malformed_cases})


def test_month_numbers_are_consecutive_across_years(spark):
    december, january = apply_column_function(
        spark, dates.month_number, ["202212", "202301"]
    )
    assert january - december == 1


def test_timestamp_ntz_functions_ignore_session_time_zone(spark, session_setting):
    session_setting("spark.sql.session.timeZone", "America/New_York")
    dst_gap_time = datetime(2023, 3, 12, 2, 30, 5, 900_000)
    data_type = "timestamp_ntz"
    assert_maps(
        spark, dates.hour_start, {dst_gap_time: datetime(2023, 3, 12, 2)}, data_type
    )
    assert_maps(
        spark, dates.format_timestamp, {dst_gap_time: "2023-03-12 02:30:05"}, data_type
    )


@pytest.mark.parametrize(
    ("run_date", "month_end", "days_remaining", "previous_month"),
    [
        (date(2023, 10, 16), date(2023, 10, 31), 16, "202309"),
        (date(2023, 11, 1), date(2023, 10, 31), 0, "202310"),
        (date(2024, 1, 1), date(2023, 12, 31), 0, "202312"),
        (date(2024, 2, 2), date(2024, 2, 29), 28, "202401"),
        (date(2023, 3, 31), date(2023, 3, 31), 1, "202302"),
    ],
)
def test_run_calendar(spark, run_date, month_end, days_remaining, previous_month):
    calendar = periods.RunCalendar(run_date)
    columns = dates.calendar_columns(F.lit(run_date))
    expected = (month_end, days_remaining, previous_month)
    assert (
        calendar.month_end,
        calendar.days_remaining,
        calendar.previous_month,
    ) == expected
    selected = [
        columns[name] for name in ("month_end", "days_remaining", "previous_month_key")
    ]
    assert_rows(spark.range(1).select(selected), [expected])


def test_month_ranges():
    assert periods.months_between("202211", "202302") == [
        "202211",
        "202212",
        "202301",
        "202302",
    ]
    assert len(periods.days_of_month("202402")) == 29
    with pytest.raises(ValueError, match="yyyyMM"):
        periods.days_of_month("2023-10")


def test_lookback_periods_span_year_boundary():
    settings = Settings(date(2024, 4, 30))
    assert (settings.open_month, settings.previous_month) == ("202404", "202403")
    assert settings.study_months == ("202307", "202402")
    assert settings.closed_months == periods.months_between("202307", "202403")
    assert (settings.holdout_start, settings.holdout_days) == (date(2024, 2, 1), 29)
    assert settings.segment_history_start == date(2023, 12, 1)
    with pytest.raises(ValueError, match="closed month"):
        Settings(date(2024, 4, 30), settling_months=0)


def test_thousands_labels(spark):
    cases = {
        1234567.5: "1.234.568",
        2.5: "2",
        3.5: "4",
        0.0: "0",
        -0.4: "-0",
        -1000.0: "-1.000",
    }
    assert_maps(spark, labels.thousands_label, cases | {None: None}, "double")


def test_compact_labels(spark):
    cases = {
        0.0: "0.0",
        0.5: "500m",
        5.0: "5.0",
        42.0: "42",
        125.0: "130",
        999.0: "1.0k",
    }
    cases |= {
        12345.0: "12k",
        2.5e6: "2.5M",
        -12.5: "-13",
        2e-6: "2.0µ",
        1e40: "1.0e+40",
    }
    assert_maps(spark, labels.compact_label, cases | {None: None}, "double")


@few_examples
@given(st.lists(st.integers(-(10**13), 10**13).filter(bool), min_size=40))
def test_labels_round_trip_to_rounded_quantity(spark, eighths):
    quantities = [number / 8 for number in eighths]
    expected = [f"{quantity:,.0f}".replace(",", ".") for quantity in quantities]
    assert (
        apply_column_function(spark, labels.thousands_label, quantities, "double")
        == expected
    )

    si_exponents = {"m": -3, "": 0, "k": 3, "M": 6, "G": 9, "T": 12}
    rounding_context = Context(prec=2, rounding=ROUND_HALF_UP)
    compact_labels = apply_column_function(
        spark, labels.compact_label, quantities, "double"
    )
    for quantity, label in zip(quantities, compact_labels):
        number, prefix = re.fullmatch(
            r"(-?(?:[1-9]\.\d|[1-9]\d0?))(\D?)", label
        ).groups()
        assert Decimal(number).scaleb(
            si_exponents[prefix]
        ) == rounding_context.create_decimal(quantity)


def test_management_group(spark):
    cases = [
        ("GESTAO NACIONAL", "TLV PP", "RSE", "TLV"),
        ("GESTAO NACIONAL", "WEB", "RSE", "WEB"),
        ("GESTAO NACIONAL", "PARCEIRO", "RSE", "GESTAO NACIONAL"),
        ("GESTAO NACIONAL", None, "RSE", "GESTAO NACIONAL"),
        ("GESTAO REGIONAL", "TLV ATIVO", "RSE", "RSE"),
        ("GESTAO REGIONAL", "LOJA", None, None),
        ("OUTROS NACIONAIS", "WEB", "RSE", "OUTROS NACIONAIS"),
        (None, "WEB", "RSE", None),
    ]
    df = make_df(
        spark, cases, "management string, channel string, region string, owner string"
    )
    mgmt_group = rules.management_group(df.management, df.channel, df.region)
    assert_rows(df.withColumn("owner", mgmt_group), cases)


def test_indicator_sum_is_null_only_when_all_rows_match_with_null_qty(spark):
    rows = [("a", "VL", None), ("b", "VL", None), ("b", "VLL", 3.0), ("c", "VL", -2.0)]
    grouped = make_df(spark, rows, "key string, indicator string, qty double").groupBy(
        "key"
    )
    sales = measures.indicator_sum("VL")
    net_sales = measures.indicator_sum("VLL")
    assert_rows(
        grouped.agg(sales, net_sales, measures.deflator(sales, net_sales)),
        [("a", None, 0.0, None), ("b", 0.0, 3.0, None), ("c", -2.0, 0.0, -1.0)],
    )


def test_exact_column_handles_dots_and_backticks(spark):
    assert_rows(spark.range(1).toDF("a.b`c").select(exact_column("a.b`c")), [(0,)])
