"""Stored jobs: full refresh, upsert, restart and file round trips."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from supplylens.jobs import refresh
from supplylens.operators.dedupe import BLOCK_IDS, current_orders, read_upserted, upsert_latest
from supplylens.operators.order_lines import order_line_extract
from supplylens.sources.schemas import PURCHASE_ORDERS
from supplylens.sources.store import TableStore
from supplylens.sources.tables import read_table
from tests.compare import rows_equal
from tests.conftest import data_dir

ROOT = "sf0.001"


def test_load_twice_gives_same_tables(spark, scratch):
    root = data_dir(ROOT)
    first = sorted(refresh.load_star_tables(spark, root, store_root=scratch).collect())
    second = sorted(refresh.load_star_tables(spark, root, store_root=scratch).collect())
    assert first == second
    counts = dict(first)
    assert counts["purchase_orders"] == read_table(spark, root, "purchase_orders").count()
    store = TableStore(spark, scratch)
    assert len(store.versions("shipments")) == 2
    dups = store.read("load_duplicate_keys")
    assert dups.where("tbl = 'purchase_orders'").count() > 0


def test_upsert_is_idempotent_and_restartable(spark, scratch):
    exports = read_table(spark, data_dir(ROOT), "purchase_orders")
    ordered = exports.orderBy("loaded_at", "po_id").withColumn("_n", F.monotonically_increasing_id())
    cut = ordered.approxQuantile("_n", [0.5], 0.0)[0]
    early = ordered.where(F.col("_n") <= cut).drop("_n")
    store = TableStore(spark, scratch)
    upsert_latest(store, "current", early, "po_id", "loaded_at")
    upsert_latest(store, "current", exports, "po_id", "loaded_at")
    upsert_latest(store, "current", early, "po_id", "loaded_at")  # only rows already seen
    expected = current_orders(exports).collect()
    ok, msg = rows_equal(read_upserted(store, "current", "po_id").select(*PURCHASE_ORDERS.names).collect(), expected)
    assert ok, msg


def test_upsert_rewrites_only_blocks_with_updates(spark, scratch):
    store = TableStore(spark, scratch)
    assert read_upserted(store, "t", "id") is None

    def upsert(*rows):
        path = upsert_latest(store, "t", spark.createDataFrame(rows, "id long, at int, v string"), "id", "at")
        return {name for name in os.listdir(path) if "=" in name}

    far = 5 * BLOCK_IDS
    assert len(upsert((1, 1, "a"), (far, 1, "b"), (far + 1, 1, "c"), (None, 1, "d"))) == 3
    assert upsert((far, 2, "new"), (far + 1, 0, "old"), (far + 2, 1, "e")) == {f"id_per_{BLOCK_IDS}=5"}
    rows = {r.id: (r.at, r.v) for r in read_upserted(store, "t", "id").collect()}
    assert rows == {1: (1, "a"), far: (2, "new"), far + 1: (1, "c"), far + 2: (1, "e"), None: (1, "d")}


def test_uncommitted_version_is_ignored(spark, scratch):
    store = TableStore(spark, scratch)
    store.replace("t", spark.range(3))
    half_written = os.path.join(scratch, "t", "v00000002-stopped", "_temporary")
    os.makedirs(half_written)
    assert store.read("t").count() == 3
    store.replace("t", spark.range(5))
    assert store.read("t").count() == 5


def test_clean_shipments_layout(spark, scratch):
    out = refresh.clean_shipments(spark, data_dir(ROOT), store_root=scratch)
    raw = read_table(spark, data_dir(ROOT), "shipments")
    assert out.count() == raw.select("shipment_id").distinct().count()
    version = TableStore(spark, scratch).latest("clean_shipments").path
    assert any(p.startswith("ship_year=") for p in os.listdir(version))


def test_order_line_extract_csv_round_trip(spark, scratch):
    root = data_dir("odd")
    stored = refresh.order_line_extract(spark, root, store_root=scratch)
    direct = order_line_extract(read_table(spark, root, "order_lines"))
    assert stored.columns == direct.columns
    ok, msg = rows_equal(stored.collect(), direct.collect())
    assert ok, msg
    assert not {"customer_email", "customer_street", "latitude"} & set(stored.columns)
    quarantine = TableStore(spark, scratch).read("order_line_quarantine")
    assert quarantine.count() > 0
    assert "customer_email" not in quarantine.columns


def test_clean_inventory_quarantine(spark, scratch):
    out = refresh.clean_inventory_snapshots(spark, data_dir("odd"), store_root=scratch)
    invalid = out.where(~F.col("is_valid")).count()
    quarantine = TableStore(spark, scratch).read("inventory_snapshots_quarantine")
    assert quarantine.count() == invalid
    assert out.schema["date_key"].dataType.simpleString() == "bigint"


def test_kpi_pack_counts_match_reports(spark, scratch):
    from supplylens.jobs import star

    root = data_dir(ROOT)
    counts = dict(refresh.kpi_pack_refresh(spark, root, store_root=scratch).collect())
    assert counts == {name: getattr(star, name)(spark, root).count() for name in refresh.KPI_PACK}
