"""Turn the raw wide order-line export into the typed dashboard extract.

The export has one row per order item and carries customer names, e-mail,
street, zip code and coordinates; the extract keeps only the analytical
columns under short names, adds calendar fields of the order date and the gap
between actual and scheduled shipping days. Lines whose order date does not
parse are set aside rather than guessed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplylens.functions.dates import parse_timestamp, year_month

# Raw column -> extract column, in extract order. Personal data is not listed.
EXTRACT_COLUMNS = (
    ("order_item_id", "order_item_id"),
    ("order_id", "order_id"),
    ("order_date", "order_date"),
    ("payment_type", "payment_type"),
    ("shipping_mode", "shipping_mode"),
    ("delivery_status", "delivery_status"),
    ("late_delivery_risk", "is_late"),
    ("days_for_shipping_real", "actual_days"),
    ("days_for_shipment_scheduled", "scheduled_days"),
    ("category_name", "category"),
    ("department_name", "department"),
    ("market", "market"),
    ("order_region", "region"),
    ("order_country", "country"),
    ("customer_segment", "customer_segment"),
    ("order_item_quantity", "quantity"),
    ("sales", "sales"),
    ("order_profit_per_order", "profit"),
    ("product_name", "product"),
    ("product_price", "product_price"),
)

# Columns of the raw export that identify or locate a customer.
PERSONAL_COLUMNS = (
    "customer_fname", "customer_lname", "customer_email", "customer_street",
    "customer_zipcode", "latitude", "longitude",
)

EXTRACT_SCHEMA = (
    "order_item_id long, order_id long, order_date timestamp_ntz, payment_type string, "
    "shipping_mode string, delivery_status string, is_late int, actual_days double, "
    "scheduled_days double, category string, department string, market string, "
    "region string, country string, customer_segment string, quantity long, sales double, "
    "profit double, product string, product_price double, order_year int, order_month int, "
    "order_year_month string, days_over_schedule double"
)


def with_parsed_order_date(lines: DataFrame) -> DataFrame:
    return lines.withColumn("order_date", parse_timestamp(F.col("order_date_text")))


def extract_columns(parsed: DataFrame) -> DataFrame:
    """Select and rename the extract columns and add the derived ones."""
    return parsed.select(*[F.col(raw).alias(clean) for raw, clean in EXTRACT_COLUMNS]).withColumns(
        {
            "order_year": F.year("order_date"),
            "order_month": F.month("order_date"),
            "order_year_month": year_month(F.col("order_date")),
            "days_over_schedule": F.col("actual_days") - F.col("scheduled_days"),
        }
    )


def split_order_lines(order_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(extract, quarantine) of distinct order lines.

    The extract holds one row per order item whose order date parses; the
    quarantine holds the distinct raw lines (without personal data) whose date
    does not.
    """
    raw = [raw for raw, _ in EXTRACT_COLUMNS if raw != "order_date"]
    lines = order_lines.select("order_date_text", *raw).distinct()
    parsed = with_parsed_order_date(lines)
    extract = extract_columns(parsed.where(F.col("order_date").isNotNull()))
    quarantine = parsed.where(F.col("order_date").isNull()).drop("order_date")
    return extract, quarantine


def order_line_extract(order_lines: DataFrame) -> DataFrame:
    """The typed dashboard extract: one row per order item with a valid order date."""
    return split_order_lines(order_lines)[0]
