"""Plan shape: no Python in the hot path, pushed-down slicers, pruned scans, top-k."""

from __future__ import annotations

from supplylens.jobs import delivery, star
from tests.conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_run_without_python_udfs(spark):
    root = data_dir("sf0.001")
    for job in (star.supplier_scorecard, star.inventory_health, delivery.executive_summary,
                delivery.kpi_cards, star.column_null_profile):
        plan = _plan(job(spark, root))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, job.__name__


def test_scans_read_only_needed_columns(spark):
    plan = _plan(star.carrier_tradeoff(spark, data_dir("sf0.001")))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "loaded_at" not in scan and "requested_date" not in scan


def test_top_k_is_a_sorted_limit(spark):
    plan = _plan(star.stockout_watchlist(spark, data_dir("sf0.001")))
    assert "TakeOrderedAndProject" in plan


def _final_plan(df) -> str:
    """The executed plan after adaptive execution has settled it, without the plans it began with."""
    df._jdf.queryExecution().toRdd().count()
    kept, initial = [], None
    for line in df._jdf.queryExecution().executedPlan().toString().splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        if initial is not None and depth >= initial:
            continue
        initial = depth if "== Initial Plan ==" in line else None
        if initial is None:
            kept.append(line)
    plan = "\n".join(kept)
    assert plan.startswith("AdaptiveSparkPlan isFinalPlan=true")
    return plan


def test_planning_jobs_pair_no_rows_and_run_no_python(spark):
    root = data_dir("sf0.01")
    for job in (star.supplier_risk_score, star.safety_stock_levels, star.demand_forecast,
                star.forecast_backtest, star.warehouse_on_time_by_carrier,
                star.supplier_lead_time_drift, star.date_dimension, star.carrier_lane_delay,
                delivery.late_delivery_model):
        plan = _final_plan(job(spark, root))
        for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
                     "ArrowEvalPython"):
            assert node not in plan, (job.__name__, node)


def test_forecast_reads_the_snapshots_in_one_branch(spark):
    plan = _final_plan(star.demand_forecast(spark, data_dir("sf0.01")))
    # One scan for the rows and one for the last month (a scalar subquery);
    # no join: the seasonal indices travel with each series as an array.
    assert plan.count("FileScan parquet") <= 2
    assert "Join" not in plan


def test_population_figures_are_scalar_subqueries(spark):
    plan = _final_plan(star.supplier_risk_score(spark, data_dir("sf0.01")))
    assert "Subquery" in plan and "CartesianProduct" not in plan
