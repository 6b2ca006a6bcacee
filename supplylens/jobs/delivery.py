"""Order-line delivery report and dashboard jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplylens.jobs import inputs
from supplylens.operators.order_lines import with_parsed_order_date
from supplylens.plans import dashboard, delivery, late_risk, promises
from supplylens.sources.tables import read_table

# Column groups the reports read; each job keeps only what it needs.
DAYS = ("days_for_shipping_real", "days_for_shipment_scheduled")
MODE_MARKET_LATE = ("shipping_mode", "market", "late_delivery_risk")


def delivery_overview(spark: SparkSession, root: str) -> DataFrame:
    """One row of delivery headline figures."""
    return delivery.delivery_overview(
        inputs.lines(spark, root, ("late_delivery_risk", *DAYS))
    )


def delivery_status_mix(spark: SparkSession, root: str) -> DataFrame:
    """Lines per delivery status and each status's share of all lines."""
    return delivery.delivery_status_mix(inputs.lines(spark, root, ("delivery_status",)))


def late_by_shipping_mode(spark: SparkSession, root: str) -> DataFrame:
    """Late rate and mean actual shipping days per shipping mode."""
    return delivery.late_by_shipping_mode(
        inputs.lines(spark, root, ("shipping_mode", "late_delivery_risk", "days_for_shipping_real"))
    )


def late_by_market(spark: SparkSession, root: str) -> DataFrame:
    """Late rate per market."""
    return delivery.late_by_market(inputs.lines(spark, root, ("market", "late_delivery_risk")))


def department_performance(spark: SparkSession, root: str) -> DataFrame:
    """Sales, profit and late rate of the ten largest departments."""
    return delivery.department_performance(
        inputs.lines(spark, root, ("department_name", "sales", "order_profit_per_order",
                                   "late_delivery_risk"))
    )


def late_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Late rate per order year."""
    return delivery.late_by_year(inputs.lines(spark, root, ("late_delivery_risk",)))


def scheduled_vs_actual(spark: SparkSession, root: str) -> DataFrame:
    """Mean scheduled against mean actual shipping days per mode."""
    return delivery.scheduled_vs_actual(inputs.lines(spark, root, ("shipping_mode", *DAYS)))


def late_rate_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Unrounded late rate by shipping mode and by market, lowest first."""
    return delivery.late_rate_ranking(inputs.lines(spark, root, MODE_MARKET_LATE))


def top_departments(spark: SparkSession, root: str) -> DataFrame:
    """The six largest departments by sales, in millions, smallest first."""
    return delivery.top_departments(inputs.lines(spark, root, ("department_name", "sales")))


def executive_summary(spark: SparkSession, root: str) -> DataFrame:
    """The data of the one-page delivery summary as long rows."""
    return delivery.executive_summary(
        inputs.lines(spark, root, (*MODE_MARKET_LATE, *DAYS, "department_name", "sales"))
    )


def late_rate_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Shipping modes and markets whose late rate is 50% or more."""
    return delivery.late_rate_alerts(inputs.lines(spark, root, MODE_MARKET_LATE))


def dashboard_measures(spark: SparkSession, root: str) -> DataFrame:
    """The nine dashboard measures over all valid lines."""
    return dashboard.dashboard_measures(inputs.lines(spark, root))


def kpi_cards(spark: SparkSession, root: str) -> DataFrame:
    """The four dashboard cards."""
    return dashboard.kpi_cards(
        inputs.lines(spark, root, ("order_id", "late_delivery_risk", "sales",
                                   "order_profit_per_order"))
    )


def mode_late_rate_view(spark: SparkSession, root: str) -> DataFrame:
    """Late rate as a fraction per shipping mode."""
    return dashboard.mode_late_rate_view(
        inputs.lines(spark, root, ("shipping_mode", "late_delivery_risk"))
    )


def promise_gap_view(spark: SparkSession, root: str) -> DataFrame:
    """Mean promised against mean actual days per shipping mode."""
    return dashboard.promise_gap_view(inputs.lines(spark, root, ("shipping_mode", *DAYS)))


def market_late_rate_view(spark: SparkSession, root: str) -> DataFrame:
    """Late rate as a fraction per market."""
    return dashboard.market_late_rate_view(
        inputs.lines(spark, root, ("market", "late_delivery_risk"))
    )


def department_sales_view(spark: SparkSession, root: str) -> DataFrame:
    """Total sales per department."""
    return dashboard.department_sales_view(
        inputs.lines(spark, root, ("department_name", "sales"))
    )


def late_rate_trend(spark: SparkSession, root: str) -> DataFrame:
    """Late rate per order month and per order year."""
    return dashboard.late_rate_trend(inputs.lines(spark, root, ("late_delivery_risk",)))


def approx_distinct_orders_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct orders per order month.

    Repeated lines cannot change a distinct count, so lines are not
    de-duplicated first: only the order date is parsed.
    """
    raw = read_table(spark, root, "order_lines").select("order_id", "order_date_text")
    dated = with_parsed_order_date(raw).where(F.col("order_date").isNotNull())
    return dashboard.approx_distinct_orders_by_month(dated)


def order_line_quarantine_report(spark: SparkSession, root: str) -> DataFrame:
    """Order lines with an unparseable order date, counted per raw date text."""
    return delivery.quarantine_by_date_text(read_table(spark, root, "order_lines"))


def late_delivery_model(spark: SparkSession, root: str) -> DataFrame:
    """Late risk learned from earlier lines, scored on the last three months of lines."""
    cols = ("order_id", "late_delivery_risk", *late_risk.RISK_KEYS)
    return late_risk.late_delivery_model(inputs.lines(spark, root, cols))


def realistic_delivery_windows(spark: SparkSession, root: str) -> DataFrame:
    """The delivery promise that each shipping mode could keep per market."""
    cols = ("shipping_mode", "market", "late_delivery_risk", *DAYS)
    return promises.realistic_delivery_windows(inputs.lines(spark, root, cols))


def late_first_order_retention(spark: SparkSession, root: str) -> DataFrame:
    """Whether customers whose first order came late order again less often."""
    cols = ("customer_id", "order_id", "late_delivery_risk")
    return promises.late_first_order_retention(inputs.lines(spark, root, cols))
