"""What suppliers owe, what their delays cause, and who could replace them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from supplylens.functions.dates import date_from_key
from supplylens.functions.rounding import round_half_even
from supplylens.plans.stock_flow import PLACE, booked_stock

#: Month end at which an order without a receipt counts as closed.
NEVER = dt.date(9999, 12, 31)
ON_TIME_TARGET = 85.0

BACKLOG_COLUMNS = (
    "supplier_id", "order_date", "promised_date", "actual_receipt_date", "qty_ordered", "unit_cost",
)
OVERDUE_COLUMNS = (
    "supplier_id", "warehouse_id", "product_id", "promised_date", "actual_receipt_date", "qty_ordered",
)
COST_COLUMNS = (
    "supplier_id", "product_id", "qty_ordered", "unit_cost", "freight_cost", "on_time_flag",
)


def open_order_backlog(orders: DataFrame) -> DataFrame:
    """Open orders, their units and value, and how many are overdue, per supplier and month end.

    An order opens at the first month end on or after its date and closes at the first one on or after
    its receipt. Orders that open, fall due and close at the same month ends are summed first; each
    such sum then adds to the month where it opens and is taken off where it closes, and a running sum
    gives the state in between. The oldest open order is the earliest among those that close later:
    one placed after the month end is never earlier than one that was open at it.
    """
    due = F.when(F.col("promised_date").isNotNull(), F.greatest("opened", F.last_day("promised_date")))
    cells = (
        orders.withColumns(
            {
                "opened": F.last_day("order_date"),
                "closed": F.coalesce(F.last_day("actual_receipt_date"), F.lit(NEVER)),
            }
        )
        .withColumn("due", due)
        .where("opened < closed")
        .groupBy("supplier_id", "opened", "due", "closed")
        .agg(
            F.count(F.lit(1)).alias("pos"),
            F.sum("qty_ordered").alias("units"),
            F.sum(F.col("qty_ordered").cast("decimal(20,0)") * F.col("unit_cost")).alias("value"),
            F.min("order_date").alias("oldest"),
        )
    )
    late = F.when(F.col("due") < F.col("closed"), F.col("pos")).otherwise(0)

    def event(month: Column, sign: int, overdue: Column, oldest: Column) -> Column:
        """What a sum adds to the state from ``month`` on."""
        return F.struct(
            month.alias("month"),
            (F.col("pos") * sign).alias("pos"),
            (F.col("units") * sign).alias("units"),
            (F.col("value") * sign).cast("decimal(38,3)").alias("value"),
            overdue.cast("long").alias("overdue"),
            oldest.cast("date").alias("oldest"),
        )

    none, closed = F.lit(None), F.col("closed")
    changes = F.array(
        event(F.col("opened"), 1, F.lit(0), none),
        event(F.when(F.col("due") < closed, F.col("due")), 0, late, none),
        event(closed, -1, -late, F.col("oldest")),
    )
    events = cells.select("supplier_id", F.inline(changes)).where("month is not null")
    months = events.groupBy("supplier_id", "month").agg(
        *[F.sum(c).alias(c) for c in ("pos", "units", "value", "overdue")], F.min("oldest").alias("oldest")
    )
    in_order = Window.partitionBy("supplier_id").orderBy("month")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    later = in_order.rowsBetween(1, Window.unboundedFollowing)
    state = months.select(
        "supplier_id",
        "month",
        *[F.sum(c).over(so_far).alias(c) for c in ("pos", "units", "value", "overdue")],
        F.min("oldest").over(later).alias("oldest"),
        F.lead("month").over(in_order).alias("next"),
    )
    last = orders.select(F.last_day(F.max("order_date"))).scalar()
    until = F.least(F.add_months(F.trunc("next", "month"), -1), F.trunc(last, "month"))
    each = F.sequence(F.trunc("month", "month"), until, F.expr("interval 1 month"))
    held = state.where((F.col("pos") > 0) & (F.col("month") <= last)).withColumn("start", F.explode(each))
    end = F.last_day("start")
    return held.select(
        end.alias("month_end"),
        "supplier_id",
        F.col("pos").alias("open_pos"),
        F.col("units").alias("open_units"),
        F.col("value").cast("decimal(38,3)").alias("open_value"),
        F.col("overdue").alias("overdue_pos"),
        F.date_diff(end, "oldest").alias("oldest_days"),
    )


def shortages_by_late_supplier(snapshots: DataFrame, orders: DataFrame) -> DataFrame:
    """Stock shortages while a supplier's order for the same place and product was overdue.

    ``preventable`` shortages would not exist had that supplier delivered on time. An order meets only
    the shortages of the months in which it was overdue: both sides are joined on warehouse, product
    and month, and the exact dates are compared inside. An order counts at the first shortage that it
    meets, which is the one whose predecessor lies before the promised date, so no order has to be
    remembered across months.
    """
    in_order = Window.partitionBy(*PLACE).orderBy("date")
    short = (
        booked_stock(snapshots)
        .where("stock < reorder_point")
        .select(*PLACE, date_from_key(F.col("date_key")).alias("date"), F.expr("reorder_point - stock").alias("missing"))
        .where("date is not null")
        .withColumns({"previous": F.lag("date").over(in_order), "month": F.trunc("date", "month")})
    )
    last = short.select(F.max("date")).scalar()
    until = F.least(F.date_sub("actual_receipt_date", 1), last)
    months = F.sequence(F.trunc("promised_date", "month"), F.trunc(until, "month"), F.expr("interval 1 month"))
    overdue = (
        orders.where("warehouse_id is not null")
        .where("actual_receipt_date is null or actual_receipt_date > promised_date")
        .where(F.col("promised_date") <= last)
        .withColumn("month", F.explode(months))
    )
    met = overdue.join(short, [*PLACE, "month"]).where(
        "promised_date <= date and (actual_receipt_date is null or actual_receipt_date > date)"
    )
    per_shortage = met.groupBy("supplier_id", *PLACE, "date", "missing").agg(
        F.sum("qty_ordered").alias("owed"),
        F.count_if(F.expr("previous is null or previous < promised_date")).alias("first_met"),
    )
    return per_shortage.groupBy("supplier_id").agg(
        F.count(F.lit(1)).alias("shortages"),
        F.count_if(F.col("owed") >= F.col("missing")).alias("preventable"),
        F.sum("first_met").alias("overdue_pos"),
    )


def dual_source_shortlist(
    orders: DataFrame, suppliers: DataFrame, on_time_target: float = ON_TIME_TARGET, k: int = 2
) -> DataFrame:
    """The ``k`` cheapest suppliers of each product among those that deliver on time.

    Orders are summed once per product and supplier; both the suppliers' on-time rates and the landed
    unit costs come from these sums. Spark keeps only the ``k`` best rows of a product in every task
    before it shuffles them.
    """
    pairs = orders.groupBy("product_id", "supplier_id").agg(
        F.sum("qty_ordered").alias("units"),
        F.sum(F.col("qty_ordered").cast("decimal(20,0)") * F.col("unit_cost")).alias("goods"),
        F.coalesce(F.sum("freight_cost"), F.lit(0)).alias("freight"),
        F.sum("on_time_flag").alias("on_time"),
        F.count("on_time_flag").alias("known"),
    )
    rate = F.try_divide(F.sum("on_time").cast("double"), F.sum("known")) * 100.0
    good = (
        pairs.groupBy("supplier_id")
        .agg(round_half_even(rate, 1).alias("on_time_pct"))
        .where(F.col("on_time_pct") >= on_time_target)
        .join(suppliers.select("supplier_id", "supplier_name"), "supplier_id")
    )
    cost = (F.col("goods") + F.col("freight")).cast("double") / F.col("units")
    priced = pairs.where("units <> 0").join(good, "supplier_id").withColumn("landed_unit_cost", cost)
    cheapest = Window.partitionBy("product_id").orderBy("landed_unit_cost", "supplier_id")
    return (
        priced.withColumn("choice", F.row_number().over(cheapest))
        .where(F.col("choice") <= k)
        .select("product_id", "choice", "supplier_id", "supplier_name", "on_time_pct", "units", "landed_unit_cost")
    )
