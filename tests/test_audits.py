"""Audits and approximate queries checked against brute force over the test tables."""

from __future__ import annotations

import math

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from supplylens.jobs import delivery, inputs, star
from supplylens.sources.schemas import RAW_TABLES
from supplylens.sources.tables import table_path
from tests.conftest import data_dir, duck_views


def test_table_shape_reads_the_stored_layout(spark):
    root = data_dir("odd")
    got = {r.tbl: r for r in star.table_shape(spark, root).collect()}
    assert set(got) == set(RAW_TABLES)
    for name in RAW_TABLES:
        f = pq.ParquetFile(table_path(root, name))
        assert got[name].rows == f.metadata.num_rows
        assert got[name].column_names == f.schema_arrow.names
        assert got[name].columns == len(f.schema_arrow.names)


def test_column_null_profile_matches_brute_force(spark):
    root = data_dir("odd")
    got = {(r.tbl, r.col): r for r in star.column_null_profile(spark, root).collect()}
    for name in RAW_TABLES:
        frame = pq.read_table(table_path(root, name)).to_pandas()
        for col in frame.columns:
            r = got[(name, col)]
            values = frame[col]
            nulls = int(values.isna().sum())
            if values.dtype == object and values.map(lambda v: isinstance(v, str)).any():
                blanks = int(values.map(lambda v: isinstance(v, str) and v.strip(" \t\n\r\f\v") == "").sum())
            else:
                blanks = 0
            assert (r.rows, r.nulls, r.blanks) == (len(frame), nulls, blanks), (name, col)
            assert math.isclose(r.filled_pct, 100.0 * (len(frame) - nulls - blanks) / len(frame))


def test_approx_distinct_orders_within_five_percent(spark):
    root = data_dir("sf0.01")
    got = {r.order_year_month: r.orders_estimate
           for r in delivery.approx_distinct_orders_by_month(spark, root).collect()}
    exact = dict(duck_views(root).execute("""
        SELECT strftime(try_strptime(trim(order_date_text), '%m/%d/%Y %H:%M'), '%Y-%m') m,
               count(DISTINCT order_id)
        FROM order_lines
        WHERE try_strptime(trim(order_date_text), '%m/%d/%Y %H:%M') IS NOT NULL
        GROUP BY 1""").fetchall())
    assert set(got) == set(exact)
    for month, n in exact.items():
        assert abs(got[month] - n) <= 0.05 * n


def test_transit_percentiles_within_one_percent_of_rank(spark):
    root = data_dir("sf0.01")
    got = {r.carrier: r for r in star.approx_transit_percentiles(spark, root).collect()}
    ships = inputs.shipments(spark, root, ("carrier", "transit_days")).where(
        F.col("carrier").isNotNull() & F.col("transit_days").isNotNull()
    )
    for carrier, days in ships.groupBy("carrier").agg(F.sort_array(F.collect_list("transit_days"))).collect():
        r = got[carrier]
        n = len(days)
        assert r.shipments == n
        for q, value in ((0.5, r.p50_transit_days), (0.9, r.p90_transit_days)):
            target = math.ceil(q * n)
            lo, hi = max(1, target - math.ceil(0.01 * n)), min(n, target + math.ceil(0.01 * n))
            assert value in days[lo - 1:hi], (carrier, q)
