"""Jobs that store their results: loads, clean tables, extracts and refreshes.

Each job writes below ``store_root`` (a new run folder under the shared
checkpoint folder when not given) through a ``TableStore``, and returns the
stored result read back. Running a job again with the same ``store_root``
commits new versions with the same content.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplylens.jobs import inputs
from supplylens.operators import audit
from supplylens.operators.dedupe import current_orders, distinct_rows, read_upserted, upsert_latest
from supplylens.operators.derive import snapshot_is_valid
from supplylens.operators.order_lines import EXTRACT_SCHEMA, split_order_lines
from supplylens.plans import carriers, dashboard, inventory, procurement
from supplylens.session import run_dir
from supplylens.sources.csv_files import ORDER_LINE_ENCODING, read_order_lines_csv, read_star_csv
from supplylens.sources.schemas import PRIMARY_KEYS, SCHEMAS, STAR_TABLES
from supplylens.sources.store import TableStore
from supplylens.sources.tables import load_tables, read_table, register_views

# Options of the CSV extract: header row, doubled quotes, fixed timestamp text,
# and texts kept with their leading and trailing blanks.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def _store(spark: SparkSession, store_root: str | None, job: str) -> TableStore:
    return TableStore(spark, store_root or run_dir(spark, job))


def load_star_tables(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Load the six star tables with their declared schemas and audit the load.

    Each table is read by column name with its declared types (a value that
    does not fit fails the load), stored as a full refresh, its repeated
    primary keys are stored as ``load_duplicate_keys``, and the rows stored per
    table are returned as (tbl, rows). Nothing is dropped or de-duplicated.
    """
    store = _store(spark, store_root, "load_star_tables")
    return _load_and_audit(store, load_tables(spark, root, STAR_TABLES))


def load_star_csv(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """The same load for exports that arrive as CSV, one ``<table>.csv`` per table in ``folder``.

    Columns are taken by position; see ``read_star_csv``.
    """
    return _load_star_csv(spark, folder, store_root).read("load_row_counts").select("tbl", "rows")


def star_csv_control_totals(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """The same load, returning rows, filled values and a control total per stored column."""
    store = _load_star_csv(spark, folder, store_root)
    return audit.control_totals({name: store.read(name) for name in STAR_TABLES})


def _load_star_csv(spark: SparkSession, folder: str, store_root: str | None) -> TableStore:
    store = _store(spark, store_root, "load_star_csv")
    tables = {n: read_star_csv(spark, f"{folder.rstrip('/')}/{n}.csv", n) for n in STAR_TABLES}
    _load_and_audit(store, tables)
    return store


def load_order_lines_csv(
    spark: SparkSession,
    path: str,
    store_root: str | None = None,
    encoding: str = ORDER_LINE_ENCODING,
) -> DataFrame:
    """Store a wide order-line CSV as the typed table ``order_lines`` and return it.

    Only the declared columns are kept. Nothing is dropped or de-duplicated. The stored table can be
    queried by its name in SQL.
    """
    store = _store(spark, store_root, "load_order_lines_csv")
    store.replace("order_lines", read_order_lines_csv(spark, path, encoding))
    register_views({"order_lines": store.read("order_lines")})
    return store.read("order_lines")


def _load_and_audit(store: TableStore, tables: dict[str, DataFrame]) -> DataFrame:
    """Store the tables, make them queryable by name and report their rows and repeated keys."""
    for name, df in tables.items():
        store.replace(name, df)
    stored = {name: store.read(name) for name in tables}
    register_views(stored)
    keyed = {n: (df, PRIMARY_KEYS[n]) for n, df in stored.items() if n in PRIMARY_KEYS}
    store.replace("load_duplicate_keys", audit.duplicate_keys(keyed))
    store.replace("load_row_counts", audit.table_row_counts(stored))
    return store.read("load_row_counts").select("tbl", "rows")


def current_purchase_orders(
    spark: SparkSession, root: str, store_root: str | None = None
) -> DataFrame:
    """Upsert purchase-order exports into the stored current-orders table.

    One row per ``po_id``: the export with the greatest ``loaded_at``, all
    columns unchanged.
    """
    store = _store(spark, store_root, "current_purchase_orders")
    exports = read_table(spark, root, "purchase_orders")
    upsert_latest(store, "current_purchase_orders", exports, "po_id", "loaded_at")
    return read_upserted(store, "current_purchase_orders", "po_id").select(*SCHEMAS["purchase_orders"].names)


def clean_shipments(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Store each shipment once, partitioned by year and month of the ship date."""
    store = _store(spark, store_root, "clean_shipments")
    ships = distinct_rows(read_table(spark, root, "shipments")).withColumns(
        {"ship_year": F.year("ship_date"), "ship_month": F.month("ship_date")}
    )
    store.replace("clean_shipments", ships, partition_by=("ship_year", "ship_month"))
    return store.read("clean_shipments").select(*SCHEMAS["shipments"].names)


def clean_inventory_snapshots(
    spark: SparkSession, root: str, store_root: str | None = None
) -> DataFrame:
    """Store each distinct snapshot once with ``is_valid``, and quarantine the invalid.

    The table is partitioned by ``date_key``; rows that break a snapshot rule
    are also stored in ``inventory_snapshots_quarantine``.
    """
    store = _store(spark, store_root, "clean_inventory_snapshots")
    names = SCHEMAS["inventory_snapshots"].names
    checked = inputs.snapshots(spark, root).withColumn("is_valid", snapshot_is_valid())
    store.replace("inventory_snapshots", checked, partition_by=("date_key",))
    stored = store.read("inventory_snapshots").select(
        *[F.col(c).cast("long") if c == "date_key" else F.col(c) for c in names], "is_valid"
    )
    store.replace(
        "inventory_snapshots_quarantine",
        stored.where(~F.col("is_valid")),
        partition_by=("date_key",),
    )
    return stored


def order_line_extract(
    spark: SparkSession, root: str, store_root: str | None = None
) -> DataFrame:
    """Write the typed dashboard extract as CSV and quarantine undated lines.

    Personal data (customer names, e-mail, street, zip code, coordinates) is
    not carried over. Returns the extract as read back from the CSV files.
    """
    store = _store(spark, store_root, "order_line_extract")
    extract, quarantine = split_order_lines(read_table(spark, root, "order_lines"))
    store.replace("order_line_extract", extract, fmt="csv", options=CSV_OPTIONS)
    store.replace("order_line_quarantine", quarantine)
    path = store.latest("order_line_extract").path
    reader = spark.read.schema(EXTRACT_SCHEMA).option("multiLine", "true")
    for k, v in CSV_OPTIONS.items():
        reader = reader.option(k, v)
    return reader.csv(path)


# The seven star-schema reports stored by the KPI pack, in report order.
KPI_PACK = (
    "supplier_scorecard",
    "on_time_by_quarter",
    "perfect_order_rate",
    "inventory_health",
    "carrier_tradeoff",
    "stockout_watchlist",
    "landed_cost",
)


def kpi_pack_refresh(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Compute and store the seven star-schema reports from one read of the inputs.

    Every input that several reports share is cleaned and stored first, and the
    reports read the stored copies, so an export that arrives meanwhile cannot
    mix versions; each report then replaces its stored table. Returns
    (report, rows) from the stored reports.
    """
    store = _store(spark, store_root, "kpi_pack_refresh")
    shared = {
        "current_purchase_orders": current_orders(read_table(spark, root, "purchase_orders")),
        "inventory_snapshots": inputs.snapshots(spark, root),
        **load_tables(spark, root, ("suppliers", "products")),
    }
    for name, df in shared.items():
        store.replace(name, df)
    orders, snaps, suppliers, products = (store.read(name) for name in shared)
    reports = {
        "supplier_scorecard": procurement.supplier_scorecard(orders, suppliers),
        "on_time_by_quarter": procurement.on_time_by_quarter(orders),
        "perfect_order_rate": procurement.perfect_order_rate(orders),
        "inventory_health": inventory.inventory_health(snaps, products),
        "carrier_tradeoff": carriers.carrier_tradeoff(inputs.shipments(spark, root)),
        "stockout_watchlist": inventory.stockout_watchlist(snaps, products),
        "landed_cost": procurement.landed_cost(orders, suppliers),
    }
    for name in KPI_PACK:
        store.replace(name, reports[name])
    counts = audit.table_row_counts({name: store.read(name) for name in KPI_PACK})
    return counts.select(F.col("tbl").alias("report"), "rows")


def dashboard_refresh(
    spark: SparkSession,
    root: str,
    market: Iterable[str] | None = None,
    shipping_mode: Iterable[str] | None = None,
    order_year: Iterable[int] | None = None,
    customer_segment: Iterable[str] | None = None,
    store_root: str | None = None,
) -> DataFrame:
    """Recompute every dashboard card and view under one slicer selection and store it."""
    store = _store(spark, store_root, "dashboard_refresh")
    views = dashboard.dashboard(
        inputs.lines(spark, root),
        market=market,
        shipping_mode=shipping_mode,
        order_year=order_year,
        customer_segment=customer_segment,
    )
    store.replace("dashboard_views", views)
    return store.read("dashboard_views")


def late_rate_cube(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Store the late rate of every slicer combination, subtotals included."""
    store = _store(spark, store_root, "late_rate_cube")
    lines = inputs.lines(spark, root, ("market", "shipping_mode", "customer_segment",
                                       "late_delivery_risk"))
    store.replace("late_rate_cube", dashboard.late_rate_cube(lines))
    return store.read("late_rate_cube")
