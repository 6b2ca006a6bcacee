"""Exports are checked against their declared schema on every read."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from supplylens.functions.dates import parse_timestamp
from supplylens.jobs import refresh
from supplylens.plans.delivery import executive_summary
from supplylens.sources.schemas import SCHEMAS, STAR_TABLES
from supplylens.sources.store import TableStore
from supplylens.sources.tables import SchemaMismatch, load_tables, read_table, register_views
from tests.compare import rows_equal
from tests.conftest import data_dir


def test_replaced_exports_are_checked_again(spark, scratch):
    path = os.path.join(scratch, "suppliers.parquet")
    good = spark.createDataFrame([], SCHEMAS["suppliers"])
    good.write.parquet(path)
    assert read_table(spark, scratch, "suppliers").count() == 0
    good.drop("country").write.mode("overwrite").parquet(path)
    with pytest.raises(SchemaMismatch, match="country"):
        read_table(spark, scratch, "suppliers")
    dated = good.withColumn("supplier_id", F.lit(dt.date(2020, 1, 1)))
    dated.write.mode("overwrite").parquet(path)
    with pytest.raises(SchemaMismatch, match="supplier_id is date"):
        read_table(spark, scratch, "suppliers")


def test_dates_are_trimmed_of_any_white_space(spark):
    rows = spark.createDataFrame([("\t1/2/2024 3:04\n",), ("\u00a01/2/2024 3:04 ",)], "t string")
    got = {r[0] for r in rows.select(parse_timestamp(F.col("t"))).collect()}
    assert got == {dt.datetime(2024, 1, 2, 3, 4)}


def test_summary_of_no_lines_has_its_overall_row(spark):
    columns = "shipping_mode string, market string, department_name string, late_delivery_risk int," \
        " days_for_shipment_scheduled double, days_for_shipping_real double, sales double"
    rows = executive_summary(spark.createDataFrame([], columns)).collect()
    assert [tuple(r) for r in rows] == [("overall", "all", "late_pct", None)]


def test_loaded_tables_can_be_queried_by_name(spark):
    root = data_dir("odd")
    register_views(load_tables(spark, root, ("suppliers", "products")))
    got = spark.sql("SELECT count(*) FROM products JOIN suppliers ON primary_supplier_id = supplier_id").first()[0]
    suppliers, products = (read_table(spark, root, name) for name in ("suppliers", "products"))
    assert got == products.join(suppliers, products.primary_supplier_id == suppliers.supplier_id).count() > 0


def test_star_csv_load_stores_what_the_files_hold(spark, scratch):
    for table in STAR_TABLES:
        read_table(spark, data_dir("odd"), table).write.option("header", "true").csv(f"{scratch}/in/{table}.csv")
    counts = {r.tbl: r.rows for r in refresh.load_star_csv(spark, f"{scratch}/in", f"{scratch}/store").collect()}
    assert counts == {t: read_table(spark, data_dir("odd"), t).count() for t in STAR_TABLES}
    stored = TableStore(spark, f"{scratch}/store").read("suppliers").collect()
    ok, msg = rows_equal(stored, read_table(spark, data_dir("odd"), "suppliers").collect())
    assert ok, msg
