"""Incremental jobs over streamed exports.

* Purchase-order exports are merged by ``po_id``: each batch is collapsed to
  its latest export per order and appended to a batch log; the current table
  is the latest export per order over the whole log (merge on read). Per-batch
  work is proportional to the batch, and an older export arriving late can
  never replace a newer one, because the newest ``loaded_at`` always wins.
  Once enough batches pile up, the log is compacted into one version of
  current orders, so a read opens one table plus the batches after it.
* Order lines and shipments are de-duplicated by id with streaming state, so
  a repeat arriving in any later batch is dropped; running aggregates are kept
  in streaming state and merged into small result tables by key.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplylens.functions.dates import week_start, year_month
from supplylens.operators.dedupe import latest_versions
from supplylens.operators.order_lines import (
    EXTRACT_COLUMNS,
    EXTRACT_SCHEMA,
    extract_columns,
    with_parsed_order_date,
)
from supplylens.plans.procurement import supplier_monthly_on_time
from supplylens.sources.schemas import PURCHASE_ORDERS, SCHEMAS
from supplylens.sources.store import TableStore

ORDERS_LOG = "current_orders_log"

# Batches read on top of the last compaction before the orders log is compacted.
COMPACT_AFTER = 32


def export_stream(
    spark: SparkSession, source_dir: str, table: str, max_files_per_trigger: int = 1
) -> DataFrame:
    """A checkpointable stream of export files of ``table`` arriving in ``source_dir``."""
    return (
        spark.readStream.schema(SCHEMAS[table])
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(source_dir)
    )


def run_until_caught_up(writer, checkpoint: str) -> None:
    """Process every file available now, in micro-batches, then stop."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


class StoreOwnedByOtherStream(RuntimeError):
    """The table was built from another checkpoint, whose state this stream doesn't have."""


def checkpoint_id(spark: SparkSession, checkpoint: str) -> str:
    """The id that Spark gave a checkpoint when its stream first started."""
    text = spark.read.text(f"{checkpoint.rstrip('/')}/metadata").first()[0]
    return json.loads(text)["id"].replace("-", "")


def once_per_batch(
    store: TableStore,
    name: str,
    write: Callable[[DataFrame, str], None],
    checkpoint: str,
    several_checkpoints: bool = False,
) -> Callable[[DataFrame, int], None]:
    """Wrap a batch writer so that a replayed batch writes nothing.

    A batch is known by its checkpoint and its number there, because every new checkpoint counts
    from 0 again. Tables that depend on streaming state accept batches of one checkpoint only; a
    second one raises ``StoreOwnedByOtherStream`` unless ``several_checkpoints`` is set.
    """
    owner: list[str] = []

    def handle(batch: DataFrame, batch_id: int) -> None:
        if not owner:
            owner.append(checkpoint_id(store.spark, checkpoint))
        tags = {version.tag for version in store.versions(name)}
        if not several_checkpoints and any(not t.startswith(f"{owner[0]}_") for t in tags):
            raise StoreOwnedByOtherStream(
                f"{name} in {store.root} was written from another checkpoint than {checkpoint}"
            )
        tag = f"{owner[0]}_batch{batch_id}"
        if tag not in tags:
            write(batch, tag)

    return handle


def merge_by_key(
    store: TableStore, name: str, updates: DataFrame, keys: Sequence[str], tag: str
) -> None:
    """Replace rows of a small stored table whose keys appear in ``updates``.

    Keys compare NULL-safely, so a NULL key value is a group of its own.
    """
    previous = store.read_or_none(name)
    if previous is None:
        merged = updates
    else:
        u = updates.select(*[F.col(k).alias(f"_u_{k}") for k in keys])
        cond = None
        for k in keys:
            c = previous[k].eqNullSafe(u[f"_u_{k}"])
            cond = c if cond is None else cond & c
        merged = previous.join(u, cond, "left_anti").unionByName(updates.select(*previous.columns))
    store.replace(name, merged, tag=tag)


# -- purchase orders -----------------------------------------------------------
def stream_purchase_orders(
    spark: SparkSession, source_dir: str, store_root: str, checkpoint: str,
    max_files_per_trigger: int = 1, compact_after: int = COMPACT_AFTER,
) -> None:
    """Merge streamed purchase-order exports into the current-orders batch log.

    Streams with different checkpoints may feed one log, as the latest export of an order wins.

    After the stream has caught up, the log is compacted when more than
    ``compact_after`` batches sit on top of its last compaction.
    """
    store = TableStore(spark, store_root)

    def append(batch: DataFrame, tag: str) -> None:
        store.replace(ORDERS_LOG, latest_versions(batch, "po_id", "loaded_at"), tag=tag)

    exports = export_stream(spark, source_dir, "purchase_orders", max_files_per_trigger)
    run_until_caught_up(
        exports.writeStream.foreachBatch(
            once_per_batch(store, ORDERS_LOG, append, checkpoint, several_checkpoints=True)
        ),
        checkpoint,
    )
    if store.batches_since_compaction(ORDERS_LOG) > compact_after:
        compact_orders_log(spark, store_root)


def compact_orders_log(spark: SparkSession, store_root: str) -> str | None:
    """Fold the current-orders log into one version holding the latest export per order."""
    store = TableStore(spark, store_root)
    return store.compact(
        ORDERS_LOG, PURCHASE_ORDERS, lambda log: latest_versions(log, "po_id", "loaded_at")
    )


def read_current_orders(spark: SparkSession, store_root: str) -> DataFrame:
    """The current-orders table: latest export per order over every merged batch."""
    log = TableStore(spark, store_root).read_all(ORDERS_LOG, PURCHASE_ORDERS)
    return latest_versions(log, "po_id", "loaded_at")


def purchase_order_upsert_stream(
    spark: SparkSession, source_dir: str, store_root: str, checkpoint: str,
    max_files_per_trigger: int = 1,
) -> DataFrame:
    """Bring the current-orders table up to date from the stream; return the table."""
    stream_purchase_orders(spark, source_dir, store_root, checkpoint, max_files_per_trigger)
    return read_current_orders(spark, store_root)


def supplier_on_time_stream(
    spark: SparkSession, source_dir: str, store_root: str, checkpoint: str,
    max_files_per_trigger: int = 1,
) -> DataFrame:
    """Monthly supplier on-time figures over the streamed current orders.

    An order that moves from open to received counts once, in its latest state.
    """
    stream_purchase_orders(spark, source_dir, store_root, checkpoint, max_files_per_trigger)
    return supplier_monthly_on_time(read_current_orders(spark, store_root))


# -- order lines ---------------------------------------------------------------
def _new_lines(spark: SparkSession, source_dir: str, max_files_per_trigger: int) -> DataFrame:
    """Streamed order lines, each order item once, with the order date parsed."""
    raw = [r for r, _ in EXTRACT_COLUMNS if r != "order_date"]
    lines = export_stream(spark, source_dir, "order_lines", max_files_per_trigger)
    first = lines.select("order_date_text", *raw).dropDuplicates(["order_item_id"])
    return with_parsed_order_date(first)


def order_line_stream_extract(
    spark: SparkSession, source_dir: str, store_root: str, checkpoint: str,
    max_files_per_trigger: int = 1,
) -> DataFrame:
    """Build the dashboard extract incrementally; return the extract so far.

    Lines whose order date does not parse go to ``order_line_quarantine``.
    """
    store = TableStore(spark, store_root)

    def append(batch: DataFrame, tag: str) -> None:
        batch.persist()
        store.replace("order_line_quarantine", batch.where(F.col("order_date").isNull()), tag=tag)
        store.replace(
            "order_line_extract", extract_columns(batch.where(F.col("order_date").isNotNull())),
            tag=tag,
        )
        batch.unpersist()

    lines = _new_lines(spark, source_dir, max_files_per_trigger)
    run_until_caught_up(
        lines.writeStream.foreachBatch(once_per_batch(store, "order_line_extract", append, checkpoint)),
        checkpoint,
    )
    return store.read_all("order_line_extract", EXTRACT_SCHEMA)


def late_rate_trend_stream(
    spark: SparkSession, source_dir: str, store_root: str, checkpoint: str,
    max_files_per_trigger: int = 1,
) -> DataFrame:
    """Keep lines, late lines and late rate per order month current; return them."""
    store = TableStore(spark, store_root)
    lines = _new_lines(spark, source_dir, max_files_per_trigger).where(
        F.col("order_date").isNotNull()
    )
    monthly = lines.groupBy(year_month(F.col("order_date")).alias("order_year_month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum(F.col("late_delivery_risk").cast("long")), F.lit(0).cast("long")).alias(
            "late_lines"
        ),
    )

    def merge(batch: DataFrame, tag: str) -> None:
        merge_by_key(store, "late_rate_trend", batch, ["order_year_month"], tag)

    run_until_caught_up(
        monthly.writeStream.outputMode("update").foreachBatch(
            once_per_batch(store, "late_rate_trend", merge, checkpoint)
        ),
        checkpoint,
    )
    result = store.read_or_none("late_rate_trend")
    if result is None:
        result = spark.createDataFrame([], "order_year_month string, lines long, late_lines long")
    return result.select(
        "order_year_month", "lines", "late_lines",
        (F.col("late_lines") / F.col("lines")).alias("late_rate"),
    )


# -- shipments -----------------------------------------------------------------
def carrier_weekly_on_time_stream(
    spark: SparkSession, source_dir: str, store_root: str, checkpoint: str,
    max_files_per_trigger: int = 1,
) -> DataFrame:
    """Keep weekly carrier shipments, deliveries and on-time counts current; return them."""
    store = TableStore(spark, store_root)
    ships = export_stream(spark, source_dir, "shipments", max_files_per_trigger)
    first = ships.select(
        "shipment_id", "carrier", "ship_date", "delivered_date", "on_time_flag"
    ).dropDuplicates(["shipment_id"])
    weekly = first.groupBy("carrier", week_start(F.col("ship_date")).alias("week_start")).agg(
        F.count(F.lit(1)).alias("shipments"),
        F.count("delivered_date").alias("delivered"),
        F.count_if(F.col("on_time_flag") == 1).alias("on_time"),
    )

    def merge(batch: DataFrame, tag: str) -> None:
        merge_by_key(store, "carrier_weekly_on_time", batch, ["carrier", "week_start"], tag)

    run_until_caught_up(
        weekly.writeStream.outputMode("update").foreachBatch(
            once_per_batch(store, "carrier_weekly_on_time", merge, checkpoint)
        ),
        checkpoint,
    )
    result = store.read_or_none("carrier_weekly_on_time")
    if result is None:
        result = spark.createDataFrame(
            [], "carrier string, week_start date, shipments long, delivered long, on_time long"
        )
    return result.select(
        "carrier", "week_start", "shipments", "delivered", "on_time",
        F.try_divide(F.col("on_time").cast("double"), F.col("delivered").cast("double")).alias(
            "on_time_rate"
        ),
    )
