"""Late-delivery risk checked against a brute-force replay and on constructed lines."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import pytest

from supplylens.jobs import delivery, inputs
from supplylens.plans import late_risk
from tests.conftest import data_dir


def _brute_force(lines, holdout=3, w=late_risk.PRIOR_LINES, keys=late_risk.RISK_KEYS):
    latest = max(r["order_date"] for r in lines)
    month = latest.year * 12 + latest.month - 1 - (holdout - 1)
    start = dt.datetime(month // 12, month % 12 + 1, 1)
    history = [r for r in lines if r["order_date"] < start]
    new = [r for r in lines if r["order_date"] >= start]
    labelled = [r for r in history if r["late_delivery_risk"] is not None]
    overall = (sum(float(r["late_delivery_risk"]) for r in labelled) / len(labelled)
               if labelled else None)
    rates = []
    for i in range(1, len(keys) + 1):
        sums = defaultdict(lambda: [0.0, 0])
        for r in labelled:
            acc = sums[tuple(r[k] for k in keys[:i])]
            acc[0] += float(r["late_delivery_risk"])
            acc[1] += 1
        level = {}
        for key, (late, n) in sums.items():
            prior = overall if i == 1 else rates[-1][key[:-1]]
            level[key] = (late + w * prior) / (n + w)
        rates.append(level)
    out = {}
    for r in new:
        risk = overall
        for i in range(len(keys), 0, -1):
            key = tuple(r[k] for k in keys[:i])
            if key in rates[i - 1]:
                risk = rates[i - 1][key]
                break
        out[r["order_item_id"]] = None if risk is None else round(risk * 10000) / 10000
    return out


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_late_delivery_model_matches_brute_force(spark, scale):
    root = data_dir(scale)
    got = {r.order_item_id: r.late_risk
           for r in delivery.late_delivery_model(spark, root).collect()}
    cols = ("order_id", "late_delivery_risk", *late_risk.RISK_KEYS)
    lines = [r.asDict() for r in inputs.lines(spark, root, cols).collect()]
    want = _brute_force(lines)
    assert set(got) == set(want)
    for item, risk in want.items():
        assert math.isclose(got[item], risk, abs_tol=1e-9), item


def test_rates_back_off_and_shrink(spark):
    # Made-up lines: mode A is always late and mode B never, over many lines;
    # one market of mode A was seen only once, on time.
    schema = ("order_item_id long, shipping_mode string, days_for_shipment_scheduled double, "
              "market string, product_card_id long, late_delivery_risk int")
    history = [(i, "A", 1.0, "X", 7, 1) for i in range(100)]
    history += [(100 + i, "B", 4.0, "X", 7, 0) for i in range(100)]
    history += [(300, "A", 1.0, "Y", 7, 0)]
    new = [(1000, "A", 1.0, "X", 7, None), (1001, "B", 4.0, "X", 7, None),
           (1002, "A", 1.0, "Y", 7, None), (1003, "C", 2.0, "Z", 9, None),
           (1004, "A", 9.0, "X", 7, None)]
    scored = {r.order_item_id: r.late_risk for r in late_risk.score_late_risk(
        spark.createDataFrame(history, schema), spark.createDataFrame(new, schema)).collect()}
    overall = 100 / 201
    w = late_risk.PRIOR_LINES
    mode_a = (100 + w * overall) / (101 + w)
    sched_a = (100 + w * mode_a) / (101 + w)
    market_y = (0 + w * sched_a) / (1 + w)
    assert math.isclose(scored[1003], overall)            # unseen mode: overall rate
    assert math.isclose(scored[1004], mode_a)             # unseen schedule: the mode's rate
    assert math.isclose(scored[1002], (0 + w * market_y) / (1 + w))  # one line barely moves it
    assert scored[1000] > 0.95 and scored[1001] < 0.1
