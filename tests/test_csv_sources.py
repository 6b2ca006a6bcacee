"""CSV exports read back into the declared tables.

Round trips write the test tables as CSV the way the exports arrive (a header
row in another naming style, doubled quotes) and read them with the library's
readers; a hand-made file covers a single-byte encoding, CRLF line ends,
quoted commas and missing-value texts.
"""

from __future__ import annotations

import csv
import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from supplylens.jobs import refresh
from supplylens.sources.csv_files import (
    PANDAS_MISSING,
    CsvLayoutError,
    header_to_column,
    read_order_lines_csv,
    read_star_csv,
)
from supplylens.sources.schemas import SCHEMAS, STAR_TABLES
from supplylens.sources.tables import read_table
from tests.compare import rows_equal
from tests.conftest import data_dir


def _title(name: str) -> str:
    return "".join(part.capitalize() for part in name.split("_"))


def _write_csv(df, path, encoding="UTF-8"):
    (df.coalesce(2).write.option("header", "true").option("escape", '"')
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .option("encoding", encoding).csv(path))


@pytest.mark.parametrize("table", STAR_TABLES)
def test_star_table_csv_round_trip(spark, scratch, table):
    stored = read_table(spark, data_dir("odd"), table)
    path = os.path.join(scratch, table)
    _write_csv(stored.toDF(*[_title(c) for c in stored.columns]), path)
    got = read_star_csv(spark, path, table)
    assert got.schema == SCHEMAS[table]
    ok, msg = rows_equal(got.collect(), stored.collect())
    assert ok, msg


def test_star_csv_without_load_times_gets_the_given_one(spark, scratch):
    stored = read_table(spark, data_dir("odd"), "purchase_orders").drop("loaded_at")
    path = os.path.join(scratch, "po")
    _write_csv(stored, path)
    stamp = dt.datetime(2025, 1, 31, 12, 0)
    got = read_star_csv(spark, path, "purchase_orders", load_time=F.lit(stamp))
    assert got.columns == SCHEMAS["purchase_orders"].names
    assert {r.loaded_at for r in got.select("loaded_at").distinct().collect()} == {stamp}
    assert got.count() == stored.count()


def test_star_csv_with_extra_columns_is_rejected(spark, scratch):
    stored = read_table(spark, data_dir("odd"), "suppliers").withColumn("extra", F.lit(1))
    path = os.path.join(scratch, "suppliers")
    _write_csv(stored, path)
    with pytest.raises(CsvLayoutError):
        read_star_csv(spark, path, "suppliers")


def test_order_lines_csv_round_trip(spark, scratch):
    stored = read_table(spark, data_dir("odd"), "order_lines")
    headers = {
        "payment_type": "Type",
        "order_date_text": "order date (DateOrders)",
        "shipping_date_text": "shipping date (DateOrders)",
        "days_for_shipping_real": "Days for shipping (real)",
        "days_for_shipment_scheduled": "Days for shipment (scheduled)",
    }
    renamed = stored.toDF(
        *[headers.get(c, " ".join(p.capitalize() for p in c.split("_"))) for c in stored.columns]
    ).withColumn("Customer Password", F.lit("XXXXXXXXX"))
    assert [header_to_column(h) for h in renamed.columns[:-1]] == stored.columns
    path = os.path.join(scratch, "lines")
    # The test rows hold characters outside Latin-1 (a combining tilde), so
    # this round trip is written in UTF-8; the hand-made file covers Latin-1.
    _write_csv(renamed, path, encoding="UTF-8")
    got = read_order_lines_csv(spark, path, encoding="UTF-8")
    assert got.schema == SCHEMAS["order_lines"]
    texts = [f.name for f in SCHEMAS["order_lines"].fields if f.dataType.simpleString() == "string"]
    expected = stored.select(
        *[F.when(~F.col(c).isin(*PANDAS_MISSING), F.col(c)).alias(c) if c in texts else F.col(c)
          for c in stored.columns]
    )
    ok, msg = rows_equal(got.collect(), expected.collect())
    assert ok, msg


def test_hand_made_order_line_file(spark, scratch):
    # A made-up two-line export: Latin-1 text, CRLF line ends, a quoted comma,
    # doubled quotes, an empty field and a pandas missing-value text.
    names = SCHEMAS["order_lines"].names
    header = ["Type" if n == "payment_type" else
              "order date (DateOrders)" if n == "order_date_text" else
              "shipping date (DateOrders)" if n == "shipping_date_text" else
              " ".join(p.capitalize() for p in n.split("_")) for n in names]
    base = {
        "order_item_id": "1", "order_id": "10", "order_date_text": "1/31/2017 22:56",
        "shipping_date_text": "2/3/2017 22:56", "payment_type": "DEBIT",
        "shipping_mode": "Standard Class", "delivery_status": "Advance shipping",
        "late_delivery_risk": "0", "days_for_shipping_real": "3",
        "days_for_shipment_scheduled": "4", "category_name": "Sporting Goods",
        "department_name": "Fitness", "market": "Pacific Asia", "order_region": "Southeast Asia",
        "order_country": "Indonesia", "order_city": "Bekasi", "customer_id": "20755",
        "customer_fname": "Cally", "customer_lname": "Holloway", "customer_email": "XXXXXXXXX",
        "customer_street": "5365 Noble Nectar Island", "customer_zipcode": "725",
        "customer_segment": "Consumer", "order_status": "COMPLETE", "product_card_id": "1360",
        "product_name": "Smart watch", "product_price": "327.75", "order_item_quantity": "1",
        "order_item_discount": "13.11", "sales": "327.75", "order_profit_per_order": "91.25",
        "latitude": "18.25", "longitude": "-66.04",
    }
    second = dict(base, order_item_id="2", order_city="São Paulo",
                  customer_fname="José", product_name='Bike "Pro", 29 in',
                  market="NA", department_name="")

    def quote(v):
        return '"' + v.replace('"', '""') + '"' if ("," in v or '"' in v) else v

    text = "\r\n".join(
        [",".join(quote(h) for h in header)]
        + [",".join(quote(row[n]) for n in names) for row in (base, second)]
    ) + "\r\n"
    path = os.path.join(scratch, "lines.csv")
    with open(path, "wb") as f:
        f.write(text.encode("ISO-8859-1"))
    rows = {r.order_item_id: r for r in read_order_lines_csv(spark, path).collect()}
    assert set(rows) == {1, 2}
    assert rows[2].customer_fname == "José" and rows[2].order_city == "São Paulo"
    assert rows[2].product_name == 'Bike "Pro", 29 in'
    assert rows[2].market is None and rows[2].department_name is None
    assert rows[1].days_for_shipping_real == 3.0 and rows[1].late_delivery_risk == 0
    assert rows[1].longitude == -66.04 and rows[1].customer_zipcode == "725"


def test_order_lines_csv_missing_a_declared_column_is_rejected(spark, scratch):
    stored = read_table(spark, data_dir("odd"), "order_lines").drop("sales")
    path = os.path.join(scratch, "lines")
    _write_csv(stored, path)
    with pytest.raises(CsvLayoutError):
        read_order_lines_csv(spark, path)


# Headers of the published wide order-line export, in file order.
EXPORT_HEADERS = (
    "Type", "Days for shipping (real)", "Days for shipment (scheduled)", "Benefit per order",
    "Sales per customer", "Delivery Status", "Late_delivery_risk", "Category Id",
    "Category Name", "Customer City", "Customer Country", "Customer Email", "Customer Fname",
    "Customer Id", "Customer Lname", "Customer Password", "Customer Segment", "Customer State",
    "Customer Street", "Customer Zipcode", "Department Id", "Department Name", "Latitude",
    "Longitude", "Market", "Order City", "Order Country", "Order Customer Id",
    "order date (DateOrders)", "Order Id", "Order Item Cardprod Id", "Order Item Discount",
    "Order Item Discount Rate", "Order Item Id", "Order Item Product Price",
    "Order Item Profit Ratio", "Order Item Quantity", "Sales", "Order Item Total",
    "Order Profit Per Order", "Order Region", "Order State", "Order Status", "Order Zipcode",
    "Product Card Id", "Product Category Id", "Product Description", "Product Image",
    "Product Name", "Product Price", "Product Status", "shipping date (DateOrders)",
    "Shipping Mode",
)


def test_export_headers_cover_every_declared_column():
    mapped = [header_to_column(h) for h in EXPORT_HEADERS]
    assert len(set(mapped)) == len(mapped)
    assert set(SCHEMAS["order_lines"].names) <= set(mapped)


def test_badly_typed_star_value_fails_the_read(spark, scratch):
    # A made-up supplier file whose lead time is not a number.
    path = os.path.join(scratch, "suppliers.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("SupplierID,SupplierName,Country,ReliabilityScore,PromisedLeadDays,DefectRate\n")
        f.write("1,Made-up Parts,USA,0.9,seven,0.01\n")
    with pytest.raises(Exception, match="(?i)cast|malformed|invalid"):
        read_star_csv(spark, path, "suppliers").collect()


TEXTS = ["two\nlines", "line\r\nend", " outer ", 'say "hi", twice', "back\\slash", "é é", "", None, "x,\n\"y\"\n"]


@pytest.mark.parametrize("encoding,ends", [("UTF-8", "\n"), ("UTF-16", "\n"), ("UTF-8", "\r\n")])
def test_texts_with_line_breaks_load_unchanged(spark, scratch, encoding, ends):
    # Made-up suppliers whose texts hold what CSV has to quote. Where records end in CR LF, so do text lines in
    # the file, and Spark reads both as LF.
    path = os.path.join(scratch, "suppliers.csv")
    with open(path, "w", encoding=encoding, newline="") as f:
        csv.writer(f, lineterminator=ends).writerows([["A"] * 6, *([n, t, t, None, None, None] for n, t in enumerate(TEXTS))])
    got = {r.supplier_id: (r.supplier_name, r.country) for r in read_star_csv(spark, path, "suppliers", encoding).collect()}
    texts = [t and t.replace(ends, "\n") or None for t in TEXTS]
    assert got == {n: (t, t) for n, t in enumerate(texts)}


def test_order_line_texts_with_line_breaks_load_unchanged(spark, scratch):
    names = SCHEMAS["order_lines"].names
    path = os.path.join(scratch, "lines.csv")
    with open(path, "w", encoding="ISO-8859-1", newline="") as f:
        rows = ([n if c == "order_item_id" else "São\nPaulo" if c == "order_city" else "" for c in names] for n in range(3))
        csv.writer(f).writerows([names, *rows])
    got = read_order_lines_csv(spark, path).select("order_item_id", "order_city").collect()
    assert sorted(map(tuple, got)) == [(n, "São\nPaulo") for n in range(3)]


def test_control_totals_of_a_load_match_its_source(spark, scratch):
    for table in STAR_TABLES:
        source = read_table(spark, data_dir("odd"), table)
        if table == "suppliers":
            source = source.withColumn("country", F.concat("country", F.lit("\nand more")))
        elif table == "warehouses":
            source = source.limit(0)
        source.createOrReplaceTempView(f"source_{table}")
        _write_csv(source, f"{scratch}/in/{table}.csv")
    found = {
        (r.tbl, r.col): (r.rows, r.filled, r.control_total)
        for r in refresh.star_csv_control_totals(spark, f"{scratch}/in", f"{scratch}/store").collect()
    }
    assert set(found) == {(t, c) for t in STAR_TABLES for c in SCHEMAS[t].names}
    for (table, column), (rows, filled, total) in found.items():
        source = spark.table(f"source_{table}")
        values = [v for (v,) in source.select(column).collect() if v not in (None, "")]
        assert (rows, filled) == (source.count(), len(values)), column
        size = {str: len, dt.date: lambda d: (d - dt.date(1970, 1, 1)).days, dt.datetime: lambda _: None}
        sizes = [size.get(type(v), float)(v) for v in values]
        assert total == (pytest.approx(sum(sizes)) if sizes and None not in sizes else None), column
    assert spark.sql("SELECT count(*) FROM suppliers").first()[0] == spark.table("source_suppliers").count()
