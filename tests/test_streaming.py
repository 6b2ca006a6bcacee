"""Stream jobs end where the batch jobs do, whatever the batches, and survive restarts.

Export files are written by the tests into a fresh landing folder, a few at a
time, and the stream is run again over the same checkpoint after each step.
"""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import Window
from pyspark.sql import functions as F

from supplylens.jobs import inputs
from supplylens.operators.dedupe import current_orders
from supplylens.operators.order_lines import order_line_extract
from supplylens.plans.procurement import supplier_monthly_on_time
from supplylens.sources.schemas import PURCHASE_ORDERS
from supplylens.sources.tables import read_table
from supplylens.streaming import incremental
from tests.compare import rows_equal
from tests.conftest import data_dir


def _chunks(df, n):
    pos = df.withColumn("_pos", F.monotonically_increasing_id())
    ranked = pos.withColumn("_chunk", F.ntile(n).over(Window.orderBy("_pos")))
    return [ranked.where(F.col("_chunk") == i + 1).drop("_pos", "_chunk") for i in range(n)]


def _land(chunks, landing, start, stop, prefix="arrival"):
    for i in range(start, stop):
        chunks[i].coalesce(1).write.parquet(os.path.join(landing, f"{prefix}-{i:03d}"))


def test_purchase_order_stream_restarts_to_the_batch_result(spark, scratch):
    exports = read_table(spark, data_dir("odd"), "purchase_orders")
    chunks = _chunks(exports, 4)
    landing, tables, ckpt = (os.path.join(scratch, p) for p in ("landing", "tables", "ckpt"))
    os.makedirs(landing)
    _land(chunks, landing, 0, 2)
    src = os.path.join(landing, "*")
    incremental.stream_purchase_orders(spark, src, tables, ckpt)
    _land(chunks, landing, 2, 4)
    incremental.stream_purchase_orders(spark, src, tables, ckpt)  # restart from the checkpoint
    got = incremental.read_current_orders(spark, tables).collect()
    ok, msg = rows_equal(got, current_orders(exports).collect())
    assert ok, msg
    monthly = supplier_monthly_on_time(incremental.read_current_orders(spark, tables)).collect()
    ok, msg = rows_equal(monthly, supplier_monthly_on_time(current_orders(exports)).collect())
    assert ok, msg


def test_late_older_export_does_not_replace_newer(spark, scratch):
    def export(loaded, received):
        row = dict.fromkeys(PURCHASE_ORDERS.names)
        row.update(po_id=1, supplier_id=1, product_id=1, order_date=dt.date(2024, 1, 2),
                   qty_ordered=10, unit_cost=Decimal("1.000"), loaded_at=loaded)
        if received:
            row.update(actual_receipt_date=dt.date(2024, 1, 9), qty_received=10, qty_rejected=0,
                       on_time_flag=1, days_late=0)
        return tuple(row[c] for c in PURCHASE_ORDERS.names)

    landing, tables, ckpt = (os.path.join(scratch, p) for p in ("landing", "tables", "ckpt"))
    newer = spark.createDataFrame([export(dt.datetime(2024, 1, 10), True)], PURCHASE_ORDERS)
    older = spark.createDataFrame([export(dt.datetime(2024, 1, 3), False)] * 2, PURCHASE_ORDERS)
    newer.coalesce(1).write.parquet(os.path.join(landing, "a"))
    incremental.stream_purchase_orders(spark, os.path.join(landing, "*"), tables, ckpt)
    older.coalesce(1).write.parquet(os.path.join(landing, "b"))
    incremental.stream_purchase_orders(spark, os.path.join(landing, "*"), tables, ckpt)
    rows = incremental.read_current_orders(spark, tables).collect()
    assert len(rows) == 1 and rows[0].qty_received == 10


def test_order_line_streams_restart_without_duplicates(spark, scratch):
    raw = read_table(spark, data_dir("odd"), "order_lines")
    chunks = _chunks(raw, 4)
    landing = os.path.join(scratch, "landing")
    src = os.path.join(landing, "*")
    _land(chunks, landing, 0, 2)
    for job in (incremental.order_line_stream_extract, incremental.late_rate_trend_stream):
        job(spark, src, os.path.join(scratch, job.__name__), os.path.join(scratch, job.__name__ + "-ck"))
    _land(chunks, landing, 2, 4)
    _land([chunks[1]], landing, 0, 1, prefix="again")  # an earlier file's rows once more
    extract = incremental.order_line_stream_extract(
        spark, src, os.path.join(scratch, "order_line_stream_extract"),
        os.path.join(scratch, "order_line_stream_extract-ck"))
    ok, msg = rows_equal(extract.collect(), order_line_extract(raw).collect())
    assert ok, msg
    trend = incremental.late_rate_trend_stream(
        spark, src, os.path.join(scratch, "late_rate_trend_stream"),
        os.path.join(scratch, "late_rate_trend_stream-ck")).collect()
    lines = inputs.lines(spark, data_dir("odd"), ("late_delivery_risk",))
    expected = (
        lines.groupBy(F.date_format("order_date", "yyyy-MM").alias("m"))
        .agg(F.count(F.lit(1)), F.sum("late_delivery_risk"))
        .collect()
    )
    assert sorted((r.order_year_month, r.lines, r.late_lines) for r in trend) == sorted(
        (r[0], r[1], r[2] or 0) for r in expected
    )


def test_carrier_weekly_stream_matches_batch(spark, scratch):
    ships = read_table(spark, data_dir("odd"), "shipments")
    chunks = _chunks(ships, 3)
    landing = os.path.join(scratch, "landing")
    _land(chunks, landing, 0, 3)
    got = incremental.carrier_weekly_on_time_stream(
        spark, os.path.join(landing, "*"), os.path.join(scratch, "t"), os.path.join(scratch, "ck"))
    from supplylens.plans.carriers import carrier_weekly_on_time

    expected = carrier_weekly_on_time(ships.distinct()).select(*got.columns).collect()
    ok, msg = rows_equal(got.collect(), expected)
    assert ok, msg


def test_compacted_order_log_reads_like_the_full_log(spark, scratch):
    from supplylens.sources.store import TableStore

    exports = read_table(spark, data_dir("odd"), "purchase_orders")
    chunks = _chunks(exports, 5)
    landing, tables, ckpt = (os.path.join(scratch, p) for p in ("landing", "tables", "ckpt"))
    src = os.path.join(landing, "*")
    store = TableStore(spark, tables)
    _land(chunks, landing, 0, 2)
    incremental.stream_purchase_orders(spark, src, tables, ckpt, compact_after=1)
    first = store.latest_compaction(incremental.ORDERS_LOG)
    assert first is not None and store.batches_since_compaction(incremental.ORDERS_LOG) == 0
    _land(chunks, landing, 2, 4)
    incremental.stream_purchase_orders(spark, src, tables, ckpt, compact_after=1)
    second = store.latest_compaction(incremental.ORDERS_LOG)
    assert second.seq > first.seq
    # A batch after the last compaction is read on top of it.
    _land(chunks, landing, 4, 5)
    incremental.stream_purchase_orders(spark, src, tables, ckpt, compact_after=10)
    assert store.batches_since_compaction(incremental.ORDERS_LOG) == 1
    ok, msg = rows_equal(
        incremental.read_current_orders(spark, tables).collect(), current_orders(exports).collect()
    )
    assert ok, msg
    # Compacting what is already one version writes nothing new.
    incremental.compact_orders_log(spark, tables)
    assert incremental.compact_orders_log(spark, tables) is None


def test_orders_of_two_checkpoints_all_arrive(spark, scratch):
    exports = read_table(spark, data_dir("odd"), "purchase_orders")
    chunks = _chunks(exports, 2)
    tables = os.path.join(scratch, "tables")
    for k in range(2):
        landing = os.path.join(scratch, f"landing{k}")
        _land([chunks[k]], landing, 0, 1)
        incremental.stream_purchase_orders(
            spark, os.path.join(landing, "*"), tables, os.path.join(scratch, f"checkpoint{k}"))
    ok, msg = rows_equal(
        incremental.read_current_orders(spark, tables).collect(), current_orders(exports).collect()
    )
    assert ok, msg


@pytest.mark.parametrize("table, job", [
    ("order_lines", incremental.order_line_stream_extract),
    ("order_lines", incremental.late_rate_trend_stream),
    ("shipments", incremental.carrier_weekly_on_time_stream),
])
def test_stateful_streams_refuse_a_second_checkpoint(spark, scratch, table, job):
    landing = os.path.join(scratch, "landing")
    _land(_chunks(read_table(spark, data_dir("odd"), table), 1), landing, 0, 1)
    tables = os.path.join(scratch, "tables")
    job(spark, os.path.join(landing, "*"), tables, os.path.join(scratch, "first"))
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        job(spark, os.path.join(landing, "*"), tables, os.path.join(scratch, "second"))
