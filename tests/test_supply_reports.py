"""Stock, sourcing and promise reports against plain Python over small random tables.

All rows are made up. Values are drawn from few numbers, so that ties, repeated rows and nulls are frequent.
"""

from __future__ import annotations

import calendar
import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from supplylens.operators.dedupe import current_orders, distinct_rows, valid_order_lines
from supplylens.operators.running import greatest, total, with_running
from supplylens.operators.unit_matching import lined_up, match_units
from supplylens.plans import carriers, promises, sourcing, stock_flow
from supplylens.sources.schemas import SCHEMAS

DAY = dt.timedelta(1)
START = dt.date(2024, 1, 1)


def frame(spark, table, rows):
    schema = SCHEMAS[table]
    return spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema)


def month_end(day):
    return day.replace(day=calendar.monthrange(day.year, day.month)[1])


def key(day):
    return int(day.strftime("%Y%m%d"))


@pytest.fixture(scope="module")
def data(spark):
    """(orders, shipments, snapshots) as lists of dicts and as frames."""
    r = random.Random(5)
    orders, shipments, snapshots = [], [], []
    for n in range(160):
        placed = START + DAY * r.randrange(150)
        order = dict(
            po_id=n, supplier_id=r.choice((1, 1, 1, 2, 3)), product_id=r.choice((1, 1, 2)),
            warehouse_id=r.choice((1, 1, 2, 3, None)), order_date=placed,
            promised_date=r.choice((None, placed + DAY * r.randrange(40), placed + DAY * 10)),
            actual_receipt_date=r.choice((None, placed + DAY * r.randrange(90), placed + DAY * 20)),
            qty_ordered=r.choice((0, 5, 20)), qty_received=r.choice((None, 0, 5, 20)),
            qty_rejected=r.choice((None, 0, 2)), unit_cost=Decimal(r.choice(("1.250", "2.000"))),
            freight_cost=r.choice((None, Decimal("3.10"))), on_time_flag=r.choice((None, 0, 1, 1, 1, 1, 1, 1, 1, 1, 1)),
            loaded_at=dt.datetime(2024, 9, 1),
        )
        orders.append(order)
    older = [o | {"actual_receipt_date": None, "loaded_at": dt.datetime(2024, 8, 1)} for o in orders[::7]]
    for n in range(200):
        shipments.append(dict(
            shipment_id=n, product_id=r.choice((1, 1, 2, 4)), warehouse_id=r.choice((1, 1, 2)),
            carrier=r.choice(("Air", " air", "Sea", "", None, "Road\t")), ship_date=START + DAY * r.randrange(60),
            requested_date=START, qty=r.choice((0, 1, 7, 7)), revenue=Decimal("9.99"),
            freight_cost=r.choice((None, Decimal("1.00"), Decimal("2.35"))), on_time_flag=r.choice((None, 0, 1)),
            loaded_at=dt.datetime(2024, 9, 1),
        ))
    for month in (1, 2, 4, 5, 6):
        for place in range(1, 6):
            for product in (1, 2):
                if r.random() < 0.85:
                    snapshots.append(dict(
                        date_key=key(month_end(dt.date(2024, month, 1))), warehouse_id=place, product_id=product,
                        on_hand_qty=r.choice((None, -3, 0, 10, 10, 45, 60)), reorder_point=30,
                    ))
    snapshots += [s | {"on_hand_qty": 10} for s in snapshots[::5]]
    snapshots += [dict(date_key=20240231, warehouse_id=1, product_id=1, on_hand_qty=0, reorder_point=30),
                  dict(date_key=20240215, warehouse_id=1, product_id=1, on_hand_qty=0, reorder_point=30)]
    snapshots = [dict(below_reorder_flag=0, stockout_flag=0, inventory_value=Decimal(0)) | s for s in snapshots]
    return (
        orders, shipments, snapshots,
        current_orders(frame(spark, "purchase_orders", orders + older + orders[:9])),
        distinct_rows(frame(spark, "shipments", shipments + shipments[:9])),
        frame(spark, "inventory_snapshots", snapshots),
    )


def stock_of(snapshots):
    """Greatest known quantity per (date key, warehouse, product)."""
    found = {}
    for s in snapshots:
        k = s["date_key"], s["warehouse_id"], s["product_id"]
        found[k] = max((q for q in (found.get(k), s["on_hand_qty"]) if q is not None), default=None)
    return found


def test_running_values_cross_blocks(spark):
    r = random.Random(1)
    rows = [(r.choice("aab"), n // 10, n // 3, n, r.choice((None, 1, 5))) for n in range(60)]
    df = spark.createDataFrame(rows, "k string, coarse int, fine int, n int, v long")
    found = with_running(df, ["k"], ["n"], ["coarse", "fine"], sum=total("v"), top=greatest("v"))
    for row in found.collect():
        before = [v for k, _, _, n, v in rows if k == row.k and n <= row.n and v is not None]
        assert (row["sum"] or 0, row.top) == (sum(before), max(before, default=None))
    assert found.count() == 60


@pytest.mark.parametrize("block", [None, 4, 1000])
def test_units_are_matched_in_order(spark, block):
    r = random.Random(2)
    sides = [[(r.choice("aab"), n, r.choice((0, 1, 3, 9))) for n in range(30)] for _ in range(2)]
    frames = [
        lined_up(spark.createDataFrame(s, "k string, n int, units long"), ["k"], ["n"], ["n"]) for s in sides
    ]
    expected = defaultdict(int)
    for k in "ab":
        units = [[n for name, n, many in s if name == k for _ in range(many)] for s in sides]
        for pair in zip(*units, strict=False):
            expected[k, *pair] += 1
    pairs = match_units(*frames, ["k"], block).select("k", "given.n", F.col("taken.n").alias("m"), "qty")
    assert {tuple(row)[:3]: row.qty for row in pairs.collect()} == expected


def test_fifo_shipment_cost(data):
    orders, shipments, _, current, ships, _ = data
    costs, at = defaultdict(list), defaultdict(int)
    arrived = [o for o in orders if o["actual_receipt_date"] and o["warehouse_id"]]
    for o in sorted(arrived, key=lambda o: (o["actual_receipt_date"], o["po_id"])):
        units = (o["qty_received"] or 0) - (o["qty_rejected"] or 0)
        costs[o["warehouse_id"], o["product_id"]] += [o["unit_cost"]] * max(0, units)
    expected = {}
    for s in sorted(shipments, key=lambda s: (s["ship_date"], s["shipment_id"])):
        k = s["warehouse_id"], s["product_id"]
        own = costs[k][at[k] : at[k] + s["qty"]]
        at[k] += s["qty"]
        margin = s["revenue"] - sum(own) if len(own) == s["qty"] else None
        expected[s["shipment_id"]] = len(own), sum(own), margin
    found = {r.shipment_id: tuple(r)[1:] for r in stock_flow.fifo_shipment_cost(current, ships).collect()}
    assert found == expected
    assert {m is None for _, _, m in expected.values()} == {True, False}


def test_stock_transfer_plan(data):
    stock = {k: max(0, q) for k, q in stock_of(data[2]).items() if q is not None}
    expected = defaultdict(int)
    for day, product in {(d, p) for d, _, p in stock}:
        over = {w: q - 30 for (d, w, p), q in stock.items() if (d, p) == (day, product)}
        give = [w for w, q in sorted(over.items(), key=lambda x: (-x[1], x[0])) for _ in range(max(0, q))]
        take = [w for w, q in sorted(over.items(), key=lambda x: (x[1], x[0])) for _ in range(max(0, -q))]
        for pair in zip(give, take, strict=False):
            expected[day, product, *pair] += 1
    assert {tuple(r)[:4]: r.qty for r in stock_flow.stock_transfer_plan(data[5]).collect()} == expected


def test_stock_movement_check(data):
    orders, shipments, snapshots, current, ships, snaps = data
    stock, expected = stock_of(snapshots), set()
    for (day, place, product), closing in stock.items():
        if day in (20240231, 20240215):
            continue
        end = dt.datetime.strptime(str(day), "%Y%m%d").date()
        previous = key(end.replace(day=1) - DAY)
        if (previous, place, product) not in stock:
            continue
        opening = stock[previous, place, product]
        came = sum(
            (o["qty_received"] or 0) - (o["qty_rejected"] or 0) for o in orders
            if (o["warehouse_id"], o["product_id"]) == (place, product)
            and o["actual_receipt_date"] and month_end(o["actual_receipt_date"]) == end
        )
        went = sum(
            s["qty"] for s in shipments
            if (s["warehouse_id"], s["product_id"], month_end(s["ship_date"])) == (place, product, end)
        )
        rest = None if None in (opening, closing) else closing - (opening + came - went)
        expected.add((day, place, product, opening, came, went, closing, rest))
    found = stock_flow.stock_movement_check(snaps, current, ships).collect()
    assert len(found) == len(expected) and set(map(tuple, found)) == expected


def test_open_order_backlog(data):
    orders, expected = data[0], set()
    for month in range(1, month_end(max(o["order_date"] for o in orders)).month + 1):
        end = month_end(dt.date(2024, month, 1))
        for supplier in (1, 2, 3):
            own = [
                o for o in orders if o["supplier_id"] == supplier and o["order_date"] <= end
                and (o["actual_receipt_date"] is None or o["actual_receipt_date"] > end)
            ]
            if own:
                expected.add((
                    end, supplier, len(own), sum(o["qty_ordered"] for o in own),
                    sum(o["qty_ordered"] * o["unit_cost"] for o in own),
                    sum(o["promised_date"] is not None and o["promised_date"] <= end for o in own),
                    (end - min(o["order_date"] for o in own)).days,
                ))
    found = sourcing.open_order_backlog(data[3]).collect()
    assert len(found) == len(expected) and set(map(tuple, found)) == expected


def test_a_backlog_without_events_in_a_month_is_carried_on(spark):
    still = dict(po_id=1, supplier_id=1, product_id=1, order_date=START, qty_ordered=1, unit_cost=Decimal(1))
    late = still | dict(po_id=2, supplier_id=2, order_date=dt.date(2024, 5, 9), actual_receipt_date=dt.date(2024, 5, 9))
    found = sourcing.open_order_backlog(frame(spark, "purchase_orders", [still, late])).collect()
    assert [(r.month_end.month, r.supplier_id) for r in sorted(found)] == [(m, 1) for m in range(1, 6)]


def test_shortages_by_late_supplier(data):
    orders, _, snapshots, current, _, snaps = data
    owed, met = defaultdict(int), defaultdict(set)
    for (day, place, product), known in stock_of(snapshots).items():
        if day == 20240231 or known is None or known >= 30:
            continue
        date = dt.datetime.strptime(str(day), "%Y%m%d").date()
        for o in orders:
            if (o["warehouse_id"], o["product_id"]) == (place, product) and o["promised_date"] \
                    and o["promised_date"] <= date and (o["actual_receipt_date"] or dt.date.max) > date:
                owed[o["supplier_id"], day, place, product, 30 - max(0, known)] += o["qty_ordered"]
                met[o["supplier_id"]].add(o["po_id"])
    expected = {
        (s, sum(k[0] == s for k in owed), sum(k[0] == s and q >= k[4] for k, q in owed.items()), len(pos))
        for s, pos in met.items()
    }
    assert set(map(tuple, sourcing.shortages_by_late_supplier(snaps, current).collect())) == expected


def test_dual_source_shortlist(spark, data):
    orders, expected = data[0], {}
    suppliers = frame(spark, "suppliers", [dict(supplier_id=n, supplier_name="same") for n in (1, 2)])
    rate = {
        s: 100 * sum(f) / len(f)
        for s in (1, 2) if (f := [o["on_time_flag"] for o in orders if o["supplier_id"] == s and o["on_time_flag"] is not None])
    }
    for product in (1, 2):
        costs = []
        for s in (s for s in rate if round(rate[s], 1) >= 50):
            own = [o for o in orders if (o["supplier_id"], o["product_id"]) == (s, product)]
            if units := sum(o["qty_ordered"] for o in own):
                paid = sum(o["qty_ordered"] * o["unit_cost"] + (o["freight_cost"] or 0) for o in own)
                costs.append((float(paid) / units, s))
        expected |= {(product, n): (s, pytest.approx(c)) for n, (c, s) in enumerate(sorted(costs)[:2], 1)}
    found = sourcing.dual_source_shortlist(data[3], suppliers, on_time_target=50)
    assert {(r.product_id, r.choice): (r.supplier_id, r.landed_unit_cost) for r in found.collect()} == expected
    assert "WindowGroupLimit" in found._jdf.queryExecution().executedPlan().toString()


def test_premium_freight_review(data):
    groups = defaultdict(list)
    for s in data[1]:
        name = (s["carrier"] or "").strip().lower()
        if name and s["freight_cost"] is not None:
            groups[s["product_id"], name].append(s)
    rate = {k: sum(s["freight_cost"] for s in g) / q for k, g in groups.items() if (q := sum(s["qty"] for s in g))}
    found = carriers.premium_freight_review(data[4]).collect()
    assert {(r.product_id, r.carrier) for r in found} == set(rate)
    for r in found:
        own = groups[r.product_id, r.carrier]
        cheapest = min((c, name) for (p, name), c in rate.items() if p == r.product_id)
        extra = sum(s["freight_cost"] for s in own) - r.units * cheapest[0]
        assert r.extra_freight == pytest.approx(float(extra), abs=0.0051) and r.extra_freight >= 0
        assert r.shipments == len(own) and r.freight_per_unit == pytest.approx(float(rate[r.product_id, r.carrier]))
        if r.carrier == cheapest[1]:
            assert (r.extra_freight, r.on_time_gain) in ((0, 0), (0, None))


@pytest.fixture(scope="module")
def lines(spark):
    r = random.Random(9)
    rows = []
    for n in range(500):
        day = START + DAY * ((n * 7) % 200)
        rows.append(dict(
            order_item_id=n, order_id=n // 2, customer_id=(n // 2) % 60,
            order_date_text=r.choice((f" {day.month}/{day.day}/{day.year} 0:30", f"{day.month}/{day.day}/{day.year} 9:05")),
            shipping_mode=r.choice((None, "First Class", "Same Day")), market=r.choice((None, "Europe")),
            late_delivery_risk=r.choice((None, 0, 1)), days_for_shipping_real=r.choice((None, 0.0, 1.0, 2.0, 6.0)),
            days_for_shipment_scheduled=r.choice((None, 2.0, 4.0)), day=day,
        ))
    bad = rows[0] | dict(order_item_id=900, order_date_text="soon")
    return rows, valid_order_lines(frame(spark, "order_lines", [*rows, bad, *rows[:5]]), SCHEMAS["order_lines"].names)


@pytest.mark.parametrize("percent", [50, 85, 100])
def test_realistic_delivery_windows(lines, percent):
    groups = defaultdict(list)
    for x in lines[0]:
        if x["days_for_shipping_real"] is not None:
            groups[x["shipping_mode"], x["market"]].append(x["days_for_shipping_real"])
    expected = {
        k: (len(days), next(d for d in range(9) if 100 * sum(x <= d for x in days) >= percent * len(days)))
        for k, days in groups.items()
    }
    found = promises.realistic_delivery_windows(lines[1], percent / 100).collect()
    assert {(r.shipping_mode, r.market): (r.lines, r.window_days) for r in found} == expected


def test_late_first_order_retention(lines):
    customers, expected = defaultdict(dict), defaultdict(lambda: [0, 0])
    for x in lines[0]:
        day, late = customers[x["customer_id"]].get(x["order_id"], (x["day"], False))
        customers[x["customer_id"]][x["order_id"]] = min(day, x["day"]), late or x["late_delivery_risk"] == 1
    last = max(x["day"] for x in lines[0])
    for orders in customers.values():
        (day, _, late), *rest = sorted((day, number, late) for number, (day, late) in orders.items())
        if (last - day).days >= 90:
            cohort = expected[day.strftime("%Y-%m"), late]
            cohort[0] += 1
            cohort[1] += any((other - day).days <= 90 for other, _, _ in rest)
    found = promises.late_first_order_retention(lines[1]).collect()
    assert {(r.cohort_month, r.first_order_late): [r.customers, r.returned] for r in found} == expected
