"""Small hand-built tables aimed at the rounding, NULL and version traps.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from supplylens.functions.rounding import round_half_even, round_half_up
from supplylens.operators.dedupe import current_orders
from supplylens.operators.derive import (
    snapshot_is_valid,
    with_delivery_timeliness,
    with_stock_flags,
)
from supplylens.plans import carriers, inventory, procurement
from supplylens.sources.schemas import (
    INVENTORY_SNAPSHOTS,
    ORDER_LINES,
    PRODUCTS,
    PURCHASE_ORDERS,
    SHIPMENTS,
    SUPPLIERS,
)

D = dt.date
T = dt.datetime


def test_rounding_rules(spark):
    df = spark.createDataFrame([(6.25,), (0.0625,), (2.5,), (-2.5,), (None,)], "x double")
    rows = df.select(
        round_half_up(F.col("x"), 1).alias("u1"),
        round_half_even(F.col("x"), 1).alias("e1"),
        round_half_up(F.col("x"), 0).alias("u0"),
        round_half_even(F.col("x"), 0).alias("e0"),
    ).collect()
    assert [r.u1 for r in rows] == [6.3, 0.1, 2.5, -2.5, None]
    assert [r.e1 for r in rows] == [6.2, 0.1, 2.5, -2.5, None]
    assert [r.u0 for r in rows] == [6.0, 0.0, 3.0, -3.0, None]
    assert [r.e0 for r in rows] == [6.0, 0.0, 2.0, -2.0, None]


def _po(spark, rows):
    full = []
    for r in rows:
        base = dict.fromkeys(PURCHASE_ORDERS.names)
        base.update(r)
        full.append(tuple(base[c] for c in PURCHASE_ORDERS.names))
    return spark.createDataFrame(full, PURCHASE_ORDERS)


def _received(po_id, supplier, ordered, received, rejected, flag, late, loaded, **kw):
    return dict(
        po_id=po_id, supplier_id=supplier, product_id=1, order_date=kw.get("order_date", D(2024, 1, 5)),
        qty_ordered=ordered, qty_received=received, qty_rejected=rejected, on_time_flag=flag,
        days_late=late, unit_cost=Decimal("1.000"), freight_cost=Decimal("5.00"), loaded_at=loaded,
    )


def test_current_orders_keep_latest_export_even_when_open(spark):
    rows = [
        _received(1, 10, 100, 100, 0, 1, 0, T(2024, 2, 1)),
        dict(po_id=1, supplier_id=10, product_id=1, order_date=D(2024, 1, 5), qty_ordered=100,
             unit_cost=Decimal("1.000"), loaded_at=T(2024, 3, 1)),  # later export, still open
        _received(2, 10, 50, 40, 0, 0, 3, T(2024, 2, 1)),
        _received(2, 10, 50, 40, 0, 0, 3, T(2024, 2, 1)),  # exact repeat
        dict(po_id=2, supplier_id=10, product_id=1, order_date=D(2024, 1, 5), qty_ordered=50,
             unit_cost=Decimal("1.000"), loaded_at=T(2024, 1, 6)),  # older open export
    ]
    cur = {r.po_id: r for r in current_orders(_po(spark, rows)).collect()}
    assert len(cur) == 2
    assert cur[1].actual_receipt_date is None and cur[1].on_time_flag is None
    assert cur[2].qty_received == 40 and cur[2].loaded_at == T(2024, 2, 1)


def test_scorecard_and_ranking_differ_as_designed(spark):
    suppliers = spark.createDataFrame(
        [(1, "Acme", "USA", 0.9, 7, 0.01), (2, "Acme", "Mexico", 0.8, 14, 0.02),
         (3, "Borealis", "Canada", 0.9, 10, 0.01), (4, "Dormant", "USA", 0.99, 5, 0.0)],
        SUPPLIERS,
    )
    orders = _po(spark, [
        _received(1, 1, 500, 500, 0, 1, 0, T(2024, 3, 1)),
        _received(2, 1, 300, 300, 1, 0, 3, T(2024, 4, 1)),
        _received(3, 2, 200, 180, 0, 1, -2, T(2024, 4, 2)),
        _received(4, 2, 200, 200, 0, 0, 6, T(2024, 10, 2)),
        _received(5, 3, 100, 110, 0, 1, -1, T(2025, 1, 9)),
        dict(po_id=6, supplier_id=3, product_id=1, order_date=D(2024, 5, 1), qty_ordered=80,
             unit_cost=Decimal("1.000"), loaded_at=T(2024, 5, 1)),  # open order
        _received(7, 99, 50, 50, 0, 1, 0, T(2026, 1, 12)),  # unknown supplier
    ])
    card = {r.supplier_id: r for r in procurement.supplier_scorecard(orders, suppliers).collect()}
    assert set(card) == {1, 2, 3}
    assert card[3].pos == 2 and card[3].on_time_pct == 50.0  # the open order counts as not on time
    assert card[1].avg_days_late_when_late == 3.0 and card[3].avg_days_late_when_late is None
    assert card[1].reject_pct == 0.13 and card[2].fill_rate_pct == 95.0
    ranking = procurement.supplier_ranking(orders, suppliers).collect()
    assert [r.supplier_name for r in ranking] == ["Borealis", "Acme"]
    assert ranking[0].on_time_pct == 100.0  # mean of the known flag only
    assert ranking[1].pos == 4 and ranking[1].fill_rate_pct == 98.3
    target = {r.supplier_name: r.meets_target
              for r in procurement.suppliers_on_target(procurement.supplier_ranking(orders, suppliers)).collect()}
    assert target == {"Borealis": True, "Acme": False}
    rate = procurement.perfect_order_rate(orders).collect()[0]
    assert rate.total_pos == 7 and rate.perfect_order_pct == 42.9  # orders 1, 5 and 7


def test_perfect_order_rate_on_no_orders(spark):
    empty = spark.createDataFrame([], PURCHASE_ORDERS)
    row = procurement.perfect_order_rate(empty).collect()
    assert [(r.perfect_order_pct, r.total_pos) for r in row] == [(None, 0)]
    health = procurement.overall_health(empty, spark.createDataFrame([], SHIPMENTS)).collect()
    assert len(health) == 1 and health[0].perfect_order_pct is None


def _ship(spark, rows):
    return spark.createDataFrame(rows, SHIPMENTS)


def test_freight_per_unit_tie_rounds_both_ways(spark):
    ships = _ship(spark, [
        (1, 10, 1, "Road", D(2024, 2, 27), D(2024, 3, 2), D(2024, 3, 2), 10, Decimal("40.00"),
         Decimal("0.75"), 1, 4, T(2024, 3, 3)),
        (2, 11, 2, "Road", D(2024, 6, 1), D(2024, 6, 5), D(2024, 6, 8), 6, Decimal("45.00"),
         Decimal("0.25"), 0, 7, T(2024, 6, 9)),
        (3, 12, 1, "Air", D(2024, 12, 31), D(2025, 1, 2), D(2025, 1, 1), 20, Decimal("200.00"),
         Decimal("9.00"), 1, 1, T(2025, 1, 2)),
        (4, 12, 1, None, D(2024, 12, 31), D(2025, 1, 2), None, 5, Decimal("50.00"),
         None, None, None, T(2025, 1, 2)),  # in transit, no carrier
    ])
    trade = {r.carrier: r for r in carriers.carrier_tradeoff(ships).collect()}
    assert trade["Road"].freight_per_unit == 0.063 and trade["Road"].avg_transit_days == 5.5
    assert trade[None].on_time_pct == 0.0 and trade[None].freight_per_unit is None
    service = {r.carrier: r for r in carriers.carrier_cost_service(ships).collect()}
    assert set(service) == {"Road", "Air"} and service["Road"].freight_per_unit == 0.062


def test_delivery_timeliness_floor(spark):
    ships = _ship(spark, [
        (1, 1, 1, "Road", D(2024, 1, 10), D(2024, 1, 11), D(2024, 1, 9), 1, Decimal("1.00"),
         Decimal("0.10"), 1, -1, T(2024, 1, 12)),
        (2, 1, 1, "Road", D(2024, 1, 10), D(2024, 1, 11), None, 1, Decimal("1.00"),
         Decimal("0.10"), None, None, T(2024, 1, 12)),
    ])
    out = {r.shipment_id: r for r in with_delivery_timeliness(ships).collect()}
    assert out[1].effective_delivered_date == D(2024, 1, 11)
    assert out[1].transit_days == 1 and out[1].on_time_flag == 1
    assert out[2].effective_delivered_date is None and out[2].on_time_flag is None


def _snap(spark, rows):
    return spark.createDataFrame(rows, INVENTORY_SNAPSHOTS)


def test_stock_flags_and_validity(spark):
    snaps = _snap(spark, [
        (20240131, 1, 10, -5, 300, 0, 10, 1, 1, Decimal("0.00")),
        (20240131, 1, 11, 300, 300, 0, 10, 0, 0, Decimal("3.00")),
        (20240130, 1, 12, 10, 300, 0, 10, 1, 0, Decimal("1.00")),  # not a month end
        (20240229, 1, 13, None, 300, 0, 10, 1, 0, Decimal("0.00")),  # unknown stock
        (20240229, 1, 14, 5, 300, 0, 10, 0, 0, Decimal("0.50")),  # stored flag wrong
    ])
    checked = snaps.withColumn("ok", snapshot_is_valid())
    out = {r.product_id: r for r in with_stock_flags(checked).collect()}
    assert (out[10].on_hand, out[10].below_reorder_flag, out[10].stockout_flag) == (0, 1, 1)
    assert out[11].below_reorder_flag == 0  # equal to the reorder point is not below
    assert out[13].on_hand is None and out[13].below_reorder_flag is None
    assert {k: r.ok for k, r in out.items()} == {10: True, 11: True, 12: False, 13: False, 14: False}


def test_family_reports_round_the_mean_differently(spark):
    products = spark.createDataFrame(
        [(10, "Pin", "Fixings", Decimal("1.000"), Decimal("4.00"), 0.75, 1),
         (11, "Clip", "Fixings", Decimal("2.500"), Decimal("7.50"), 0.667, 2),
         (12, "Roller", "Motion", Decimal("4.000"), Decimal("10.00"), 0.6, 3)],
        PRODUCTS,
    )
    snaps = _snap(spark, [
        (20240131, 1, 10, 2, 3, 500, 10, 1, 0, Decimal("2.00")),
        (20240229, 1, 10, 3, 3, 0, 15, 0, 0, Decimal("3.00")),
        (20240131, 1, 11, 4, 3, 0, 20, 0, 0, Decimal("10.00")),
        (20240229, 1, 11, 1, 3, 0, 5, 1, 0, Decimal("2.50")),
        (20240131, 2, 12, 0, 3, 0, 7, 1, 1, Decimal("0.00")),
        (20240131, 2, 12, 0, 3, 0, 7, 1, 1, Decimal("0.00")),  # exact repeat
    ]).distinct()
    health = {r.family: r for r in inventory.inventory_health(snaps, products).collect()}
    assert (health["Fixings"].avg_on_hand, health["Fixings"].turnover_ratio) == (3.0, 20.0)
    assert health["Motion"].turnover_ratio is None and health["Motion"].pct_below_reorder == 100.0
    turnover = {r.family: r for r in inventory.family_turnover(snaps, products).collect()}
    assert (turnover["Fixings"].avg_on_hand, turnover["Fixings"].turnover) == (2.0, 25.0)
    watch = inventory.stockout_watchlist(snaps, products, k=2).collect()
    assert [r.product_id for r in watch] == [12, 10]  # tie at 50% goes to the lower id


def _lines(spark, rows):
    cols = ("order_item_id", "order_id", "order_date_text", "shipping_mode", "delivery_status",
            "late_delivery_risk", "days_for_shipping_real", "days_for_shipment_scheduled",
            "department_name", "market", "customer_segment", "sales", "order_profit_per_order")
    full = []
    for r in rows:
        d = dict(zip(cols, r))
        full.append(tuple(d.get(c) for c in ORDER_LINES.names))
    return spark.createDataFrame(full, ORDER_LINES)


LINES = [
    (1, 1, "3/8/2015 2:30", "Express", "Late", 1, 2.0, 1.0, "Outdoor", "North", "Retail", 100.25, 10.0),
    (2, 1, "3/8/2015 2:30", "Express", "Late", 1, 2.0, 1.0, "Tools", "North", "Retail", 50.0, -5.0),
    (3, 2, "12/31/2015 23:59", "Economy", "Early", 0, 3.0, 4.0, "Outdoor", "South", "Trade", 200.25, 20.0),
    (4, 3, " 1/1/2016 0:00", "Economy", "Cancelled", 0, 6.0, 4.0, "Tools", None, "Retail", 25.0, 2.0),
    (5, 4, "1/31/2016 22:56", "Express", "On time", None, 1.0, 1.0, "Garden", "South", "Trade", 10.0, 1.0),
    (5, 4, "1/31/2016 22:56", "Express", "On time", None, 1.0, 1.0, "Garden", "South", "Trade", 10.0, 1.0),
    (6, 5, "n/a", "Express", "Late", 1, 9.0, 1.0, "Garden", "South", "Trade", 99.0, 9.0),
]
