"""The date dimension: calendar attributes at year ends and the star join to orders."""

from __future__ import annotations

import datetime as dt

import pytest

from supplylens.jobs import inputs
from supplylens.plans import calendar, procurement
from tests.compare import rows_equal
from tests.conftest import data_dir


def test_calendar_attributes_around_a_year_end(spark):
    rows = {r.date: r for r in calendar.calendar(spark, "2024-12-28", "2025-01-05").collect()}
    assert len(rows) == 9
    monday = rows[dt.date(2024, 12, 30)]
    assert (monday.date_key, monday.weekday, monday.day_name) == (20241230, 0, "Monday")
    assert monday.iso_week == 1 and monday.year == 2024 and monday.quarter == 4
    assert monday.is_peak_season and not monday.is_weekend
    saturday = rows[dt.date(2024, 12, 28)]
    assert saturday.is_weekend and saturday.weekday == 5 and saturday.iso_week == 52
    new_year = rows[dt.date(2025, 1, 1)]
    assert new_year.month_name == "January" and not new_year.is_peak_season
    assert rows[dt.date(2025, 1, 5)].day_name == "Sunday" and rows[dt.date(2025, 1, 5)].is_weekend


def test_calendar_of_one_day_and_custom_peak(spark):
    (row,) = calendar.calendar(spark, "2024-10-15", "2024-10-15", peak_months=(10,)).collect()
    assert row.is_peak_season and row.month == 10


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_quarterly_on_time_through_the_calendar_matches_the_direct_report(spark, scale):
    root = data_dir(scale)
    orders = inputs.orders(spark, root, ("order_date", "on_time_flag"))
    bounds = orders.selectExpr("min(order_date) AS lo", "max(order_date) AS hi").first()
    dates = calendar.calendar(spark, bounds.lo.isoformat(), bounds.hi.isoformat())
    via_calendar = calendar.on_time_by_calendar_quarter(orders, dates).collect()
    direct = procurement.on_time_by_quarter(orders).collect()
    ok, msg = rows_equal(via_calendar, direct, ordered=True)
    assert ok, msg


def test_orders_outside_the_calendar_drop_out(spark):
    orders = spark.createDataFrame(
        [(1, dt.date(2024, 1, 31), 1), (2, dt.date(2024, 2, 1), 0), (3, None, 1)],
        "po_id long, order_date date, on_time_flag int",
    )
    dates = calendar.calendar(spark, "2024-01-01", "2024-01-31")
    joined = calendar.orders_with_calendar(orders, dates, "quarter", "month_name").collect()
    assert [(r.po_id, r.quarter, r.month_name) for r in joined] == [(1, 1, "January")]
