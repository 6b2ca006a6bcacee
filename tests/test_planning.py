"""Supply planning jobs checked against brute-force Python over the same rows.

Each check runs on the odd test tables (nulls, repeated rows and keys) and on
the scale-0.01 tables; the inputs are the de-duplicated frames every report
reads, collected, and every figure is recomputed row by row.
"""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict
from statistics import NormalDist, mean, stdev

import pytest

from supplylens.jobs import inputs, star
from supplylens.plans import planning
from tests.conftest import data_dir


def _round_even(x, n):
    if x is None:
        return None
    return round(x * 10**n) / 10**n


def _stdev(values):
    return stdev(values) if len(values) > 1 else None


def _rows(df):
    return [r.asDict() for r in df.collect()]


def _risk_brute_force(orders, suppliers, weights=planning.RISK_WEIGHTS):
    by_supplier = defaultdict(list)
    for o in orders:
        by_supplier[o["supplier_id"]].append(o)
    table = []
    for s in suppliers:
        rows = by_supplier.get(s["supplier_id"], [])
        flags = [float(o["on_time_flag"]) for o in rows if o["on_time_flag"] is not None]
        late = [float(max(o["days_late"], 0)) for o in rows if o["days_late"] is not None]
        leads = [
            (o["actual_receipt_date"] - o["order_date"]).days
            for o in rows
            if o["actual_receipt_date"] is not None and o["order_date"] is not None
        ]
        received = [o["qty_received"] for o in rows if o["qty_received"] is not None]
        rejected = [o["qty_rejected"] for o in rows if o["qty_rejected"] is not None]
        late_share = 1.0 - mean(flags) if flags else None
        if late_share is None and s["reliability_score"] is not None:
            late_share = 1.0 - s["reliability_score"]
        reject_share = sum(rejected) / sum(received) if rejected and received and sum(received) else None
        if reject_share is None:
            reject_share = s["defect_rate"]
        table.append({
            "supplier_id": s["supplier_id"],
            "pos": len(rows),
            "late_share": late_share,
            "mean_days_late": mean(late) if late else None,
            "reject_share": reject_share,
            "lead_days_mean": mean(leads) if leads else None,
            "lead_days_stddev": _stdev(leads),
        })
    scaled = {}
    for name, _ in weights:
        known = [t[name] for t in table if t[name] is not None]
        lo, hi = (min(known), max(known)) if known else (None, None)
        for t in table:
            v = t[name]
            if v is None:
                scaled[(t["supplier_id"], name)] = None
            elif hi == lo:
                scaled[(t["supplier_id"], name)] = 0.0
            else:
                scaled[(t["supplier_id"], name)] = (v - lo) / (hi - lo)
    for t in table:
        parts = [(scaled[(t["supplier_id"], n)], w) for n, w in weights]
        total = sum(w for v, w in parts if v is not None)
        t["risk_score"] = (
            sum(v * w for v, w in parts if v is not None) * 100.0 / total if total else None
        )
    return {t["supplier_id"]: t for t in table}


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_supplier_risk_score_matches_brute_force(spark, scale):
    root = data_dir(scale)
    got = _rows(star.supplier_risk_score(spark, root))
    cols = ("supplier_id", "order_date", "actual_receipt_date", "qty_received",
            "qty_rejected", "on_time_flag", "days_late")
    orders = _rows(inputs.orders(spark, root, cols))
    suppliers = _rows(inputs.table(spark, root, "suppliers"))
    want = _risk_brute_force(orders, suppliers)
    assert len(got) == len(suppliers)
    for r in got:
        w = want[r["supplier_id"]]
        assert r["pos"] == w["pos"]
        for name, digits in (("late_share", 4), ("mean_days_late", 2), ("reject_share", 4),
                             ("lead_days_mean", 2), ("lead_days_stddev", 2)):
            expect = _round_even(w[name], digits)
            assert (r[name] is None) == (expect is None), (r["supplier_id"], name)
            if expect is not None:
                assert math.isclose(r[name], expect, abs_tol=1e-9), (r["supplier_id"], name)
        expect = _round_even(w["risk_score"], 1)
        assert (r["risk_score"] is None) == (expect is None)
        if expect is not None:
            assert math.isclose(r["risk_score"], expect, abs_tol=1e-9), r["supplier_id"]
            tier = "high" if w["risk_score"] >= 60 else "medium" if w["risk_score"] >= 30 else "low"
            assert r["risk_tier"] == tier
    scores = [(-r["risk_score"], r["supplier_id"]) for r in got if r["risk_score"] is not None]
    assert scores == sorted(scores)
    assert all(r["risk_score"] is None for r in got[len(scores):])


def test_supplier_risk_uses_master_record_without_orders(spark):
    suppliers = spark.createDataFrame(
        [(1, "Steady", "US", 0.9, 10, 0.01), (2, "Shaky", "CN", 0.6, 20, 0.05),
         (3, "Idle", "MX", 0.8, 15, 0.02), (4, "Unknown", None, None, None, None)],
        "supplier_id long, supplier_name string, country string, reliability_score double, "
        "promised_lead_days int, defect_rate double",
    )
    d = dt.date
    orders = spark.createDataFrame(
        [(1, d(2024, 1, 1), d(2024, 1, 11), 100, 0, 1, -1),
         (1, d(2024, 2, 1), d(2024, 2, 12), 100, 1, 1, 0),
         (2, d(2024, 1, 1), d(2024, 1, 30), 90, 9, 0, 9),
         (2, d(2024, 3, 1), None, None, None, None, None),
         (9, d(2024, 3, 1), d(2024, 3, 9), 10, 10, 0, 30)],
        "supplier_id long, order_date date, actual_receipt_date date, qty_received long, "
        "qty_rejected long, on_time_flag int, days_late int",
    )
    got = {r.supplier_id: r for r in planning.supplier_risk_score(orders, suppliers).collect()}
    assert set(got) == {1, 2, 3, 4}
    assert got[3].pos == 0 and math.isclose(got[3].late_share, 0.2)
    assert math.isclose(got[3].reject_share, 0.02) and got[3].lead_days_stddev is None
    assert got[4].risk_score is None and got[4].risk_tier is None
    # Shaky is the worst on every known factor, Steady the best.
    assert got[2].risk_score == 100.0 and got[2].risk_tier == "high"
    assert got[1].risk_score == 0.0 and got[1].risk_tier == "low"
    assert got[2].pos == 2 and math.isclose(got[2].reject_share, 0.1)


def _safety_brute_force(snapshots, products, suppliers, orders, service_level=0.95):
    z = NormalDist().inv_cdf(service_level)
    leads = defaultdict(list)
    for o in orders:
        if o["actual_receipt_date"] is not None and o["order_date"] is not None:
            leads[o["supplier_id"]].append((o["actual_receipt_date"] - o["order_date"]).days)
    supplier_lead = {}
    for s in suppliers:
        observed = leads.get(s["supplier_id"])
        if observed:
            supplier_lead[s["supplier_id"]] = (mean(observed), _stdev(observed) or 0.0)
        elif s["promised_lead_days"] is not None:
            supplier_lead[s["supplier_id"]] = (float(s["promised_lead_days"]), 0.0)
        else:
            supplier_lead[s["supplier_id"]] = (None, None)
    product = {p["product_id"]: p for p in products}
    series = defaultdict(list)
    for r in snapshots:
        series[(r["product_id"], r["warehouse_id"])].append(r)
    out = {}
    for (pid, wid), rows in series.items():
        if pid not in product:
            continue
        units = [r["units_sold_month"] for r in rows if r["units_sold_month"] is not None]
        d = mean(units) if units else None
        sd = _stdev(units)
        lead, lead_sd = supplier_lead.get(product[pid]["primary_supplier_id"], (None, None))
        latest = max(rows, key=lambda r: (r["date_key"], r["reorder_point"] is not None,
                                          r["reorder_point"] or 0))
        if None in (d, sd, lead, lead_sd):
            safety = reorder = None
        else:
            months, months_sd = lead / planning.DAYS_PER_MONTH, lead_sd / planning.DAYS_PER_MONTH
            s = z * math.sqrt(months * sd * sd + d * d * months_sd * months_sd)
            safety, reorder = math.ceil(s), math.ceil(s + d * months)
        out[(pid, wid)] = {
            "demand_months": len(units), "mean_monthly_demand": _round_even(d, 2),
            "demand_stddev": _round_even(sd, 2), "lead_days": _round_even(lead, 2),
            "safety_stock": safety, "suggested_reorder_point": reorder,
            "current_reorder_point": latest["reorder_point"],
        }
    return out


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_safety_stock_matches_brute_force(spark, scale):
    root = data_dir(scale)
    got = _rows(star.safety_stock_levels(spark, root))
    want = _safety_brute_force(
        _rows(inputs.snapshots(spark, root)),
        _rows(inputs.table(spark, root, "products")),
        _rows(inputs.table(spark, root, "suppliers")),
        _rows(inputs.orders(spark, root, ("supplier_id", "order_date", "actual_receipt_date"))),
    )
    assert len(got) == len(want)
    for r in got:
        w = want[(r["product_id"], r["warehouse_id"])]
        for name, value in w.items():
            if isinstance(value, float):
                assert math.isclose(r[name], value, abs_tol=1e-9), name
            else:
                assert r[name] == value, (r["product_id"], r["warehouse_id"], name)


def test_safety_stock_without_lead_spread_is_z_sd_root_lead(spark):
    snapshots = spark.createDataFrame(
        [(20240131, 1, 7, 100, 10), (20240229, 1, 7, 120, 10), (20240331, 1, 7, 140, 20),
         (20240430, 1, 7, None, 20), (20240131, 2, 7, 50, 5)],
        "date_key long, warehouse_id long, product_id long, units_sold_month long, "
        "reorder_point long",
    )
    products = spark.createDataFrame(
        [(7, "Bolt", "Fasteners", 1)],
        "product_id long, product_name string, family string, primary_supplier_id long",
    )
    suppliers = spark.createDataFrame([(1, 61)], "supplier_id long, promised_lead_days int")
    no_orders = spark.createDataFrame(
        [], "supplier_id long, received_orders long, lead_days_mean double, lead_days_stddev double"
    )
    got = {
        r.warehouse_id: r
        for r in planning.safety_stock_levels(snapshots, products, suppliers, no_orders).collect()
    }
    months = 61 / planning.DAYS_PER_MONTH
    expect = NormalDist().inv_cdf(0.95) * 20.0 * math.sqrt(months)
    assert got[1].demand_months == 3 and got[1].demand_stddev == 20.0
    assert got[1].safety_stock == math.ceil(expect)
    assert got[1].suggested_reorder_point == math.ceil(expect + 120.0 * months)
    assert got[1].current_reorder_point == 20
    # One month of demand gives no spread, hence no safety stock.
    assert got[2].safety_stock is None and got[2].demand_months == 1


def _forecast_brute_force(snapshots, horizon=12, level_months=12):
    def index(key):
        return key // 10000 * 12 + key // 100 % 100 - 1

    last = max(index(r["date_key"]) for r in snapshots)
    season = defaultdict(list)
    overall = defaultdict(list)
    series = defaultdict(list)
    for r in snapshots:
        m = index(r["date_key"])
        series[(r["product_id"], r["warehouse_id"])].append((m, r["units_sold_month"]))
        if r["units_sold_month"] is not None:
            season[(r["product_id"], m % 12)].append(float(r["units_sold_month"]))
            overall[r["product_id"]].append(float(r["units_sold_month"]))
    out = {}
    for (pid, wid), values in series.items():
        known = [u for _, u in values if u is not None]
        recent = [float(u) for m, u in values if u is not None and m > last - level_months]
        level = mean(recent) if recent else None
        for ahead in range(1, horizon + 1):
            target = last + ahead
            cal = season.get((pid, target % 12))
            base = mean(overall[pid]) if overall[pid] else None
            idx = mean(cal) / base if cal and base else 1.0
            year, month = divmod(target, 12)
            first = dt.date(year, month + 1, 1)
            end = (first.replace(day=28) + dt.timedelta(days=4)).replace(day=1) - dt.timedelta(days=1)
            out[(pid, wid, int(end.strftime("%Y%m%d")))] = {
                "months_ahead": ahead, "history_months": len(known),
                "level": _round_even(level, 2), "seasonal_index": _round_even(idx, 4),
                "forecast_units": _round_even(level * idx, 1) if level is not None else None,
            }
    return out


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_demand_forecast_matches_brute_force(spark, scale):
    root = data_dir(scale)
    got = _rows(star.demand_forecast(spark, root))
    want = _forecast_brute_force(_rows(inputs.snapshots(spark, root)))
    assert len(got) == len(want)
    for r in got:
        w = want[(r["product_id"], r["warehouse_id"], r["date_key"])]
        for name, value in w.items():
            if isinstance(value, float):
                assert math.isclose(r[name], value, abs_tol=1e-9), name
            else:
                assert r[name] == value, name


def test_demand_forecast_follows_the_season(spark):
    # Two years of a product that sells 100 a month and 300 in December.
    rows = []
    for year in (2023, 2024):
        for month in range(1, 13):
            end = (dt.date(year + month // 12, month % 12 + 1, 1) - dt.timedelta(days=1))
            rows.append((int(end.strftime("%Y%m%d")), 1, 5, 300 if month == 12 else 100))
    snapshots = spark.createDataFrame(
        rows, "date_key long, warehouse_id long, product_id long, units_sold_month long"
    )
    got = {r.date_key: r for r in planning.demand_forecast(snapshots, horizon=12).collect()}
    assert sorted(got) == sorted(
        int((dt.date(2025 + m // 12, m % 12 + 1, 1) - dt.timedelta(days=1)).strftime("%Y%m%d"))
        for m in range(1, 13)
    )
    level = (11 * 100 + 300) / 12
    base = level
    assert math.isclose(got[20251231].forecast_units, _round_even(level * 300 / base, 1))
    assert math.isclose(got[20250131].forecast_units, _round_even(level * 100 / base, 1))
    assert got[20251231].months_ahead == 12 and got[20250131].months_ahead == 1


def _backtest_brute_force(snapshots, products, holdout=12):
    def index(key):
        return key // 10000 * 12 + key // 100 % 100 - 1

    cut = max(index(r["date_key"]) for r in snapshots) - holdout
    history = [r for r in snapshots if index(r["date_key"]) <= cut]
    forecast = _forecast_brute_force(history, horizon=holdout)
    family = {p["product_id"]: p["family"] for p in products}
    per_product = defaultdict(lambda: [0, 0.0, 0.0, 0.0, 0.0])
    for r in snapshots:
        if index(r["date_key"]) <= cut or r["units_sold_month"] is None:
            continue
        f = forecast.get((r["product_id"], r["warehouse_id"], r["date_key"]))
        if f is None or f["forecast_units"] is None:
            continue
        a = float(r["units_sold_month"])
        acc = per_product[r["product_id"]]
        acc[0] += 1
        acc[1] += a
        acc[2] += f["forecast_units"]
        acc[3] += abs(f["forecast_units"] - a)
        acc[4] += abs(f["level"] - a)
    out = defaultdict(lambda: [0, 0, 0.0, 0.0, 0.0, 0.0])
    for pid, (n, a, f, err, flat) in per_product.items():
        if pid not in family:
            continue
        acc = out[family[pid]]
        for i, v in enumerate((1, n, a, f, err, flat)):
            acc[i] += v
    return {
        fam: {
            "products": p, "compared": n, "actual_units": _round_even(a, 1),
            "forecast_units": _round_even(f, 1),
            "wape": _round_even(err / a, 4) if a else None,
            "bias": _round_even((f - a) / a, 4) if a else None,
            "flat_wape": _round_even(flat / a, 4) if a else None,
        }
        for fam, (p, n, a, f, err, flat) in out.items()
    }


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_forecast_backtest_matches_brute_force(spark, scale):
    root = data_dir(scale)
    got = _rows(star.forecast_backtest(spark, root))
    want = _backtest_brute_force(
        _rows(inputs.snapshots(spark, root)), _rows(inputs.table(spark, root, "products"))
    )
    assert {r["family"] for r in got} == set(want)
    assert [r["family"] for r in got] == sorted(want, key=lambda f: (f is not None, f))
    for r in got:
        for name, value in want[r["family"]].items():
            if isinstance(value, float):
                assert math.isclose(r[name], value, abs_tol=1e-9), (r["family"], name)
            else:
                assert r[name] == value, (r["family"], name)


def test_forecast_backtest_is_exact_on_a_repeating_season(spark):
    # Three identical years of a product selling 100 a month and 300 in December.
    rows = []
    for year in (2022, 2023, 2024):
        for month in range(1, 13):
            end = dt.date(year + month // 12, month % 12 + 1, 1) - dt.timedelta(days=1)
            rows.append((int(end.strftime("%Y%m%d")), 1, 5, 300 if month == 12 else 100))
    snapshots = spark.createDataFrame(
        rows, "date_key long, warehouse_id long, product_id long, units_sold_month long"
    )
    products = spark.createDataFrame([(5, "Seals")], "product_id long, family string")
    (r,) = planning.forecast_backtest(snapshots, products).collect()
    assert r.compared == 12 and r.actual_units == 1400.0
    assert r.wape == 0.0 and r.bias == 0.0
    assert r.flat_wape > 0.0
