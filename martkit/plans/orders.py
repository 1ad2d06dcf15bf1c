"""Whole orders: which customers keep ordering, and invoices of completely picked orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martkit.functions.text import parse_price
from martkit.operators.chains import BILL_TO_ROOTS_SQL
from martkit.plans.order_lines import CURRENT_LINES_SQL, EDIT_TIME, PRICE_SQL, current_lines
from martkit.session import shared_root
from martkit.snapshots import SnapshotTable

INVOICE = ["order_id", "customer_id", "root_customer_id", "net", "tax"]


def customer_retention(order_lines: DataFrame) -> DataFrame:
    """Customers who first ordered in a month, and how many of them ordered in each later month.

    An order counts in the month of its earliest line version, for every customer on its lines. Months run up to
    the last one with an order; those in which none of the customers came back have 0.
    """
    orders = order_lines.groupBy("order_id").agg(F.min(EDIT_TIME).alias("_ordered"), F.collect_set("customer_id").alias("_customers"))
    active = orders.select(F.explode("_customers").alias("customer_id"), (F.year("_ordered") * 12 + F.month("_ordered") - 1).alias("_month"))
    customers = active.groupBy("customer_id").agg(F.min("_month").alias("_first"), F.collect_set("_month").alias("_months"))
    came = customers.select("_first", F.explode("_months").alias("_month")).groupBy("_first", "_month").agg(F.count("*").alias("customers"))
    # From here on there is at most one row per pair of months.
    last = F.max("_month").over(Window.partitionBy())
    every = came.withColumn("_last", last).filter("_month = _first").select(
        "_first", F.explode(F.sequence("_first", "_last")).alias("_month"))
    return every.join(came, ["_first", "_month"], "left").select(
        F.format_string("%04d-%02d", F.floor(F.col("_first") / 12), F.col("_first") % 12 + 1).alias("first_month"),
        (F.col("_month") - F.col("_first")).cast("int").alias("months_later"), F.coalesce("customers", F.lit(0)).cast("long").alias("customers"))


def due_orders(order_lines: DataFrame, roots: DataFrame) -> DataFrame:
    """Completely picked orders with the account that pays, net amount and tax, or the reason to hold them back.

    ``roots`` has the paying ``root_customer_id`` of every ``customer_id``. Amounts and taxes are rounded line by line.
    """
    lines = current_lines(order_lines, ["order_id", "customer_id", "quantity", "unit_price", "tax_rate", "picking_completed_when"]) \
        .withColumn("_price", parse_price(F.col("unit_price")))
    amount = (F.col("quantity") * F.col("_price")).cast("decimal(24,2)")
    tax = F.round(amount * F.col("tax_rate").cast("decimal(7,4)") * F.lit("0.01").cast("decimal(2,2)"), 2)
    fit = F.coalesce((F.col("quantity") > 0) & F.col("_price").isNotNull() & F.col("tax_rate").isNotNull(), F.lit(False))
    orders = lines.groupBy("order_id").agg(
        F.count_if(F.col("picking_completed_when").isNull()).alias("_open"), F.count_if(~fit).alias("_unfit"),
        F.when(F.min("customer_id") == F.max("customer_id"), F.min("customer_id")).alias("customer_id"),
        F.sum(amount).cast("decimal(38,2)").alias("net"), F.sum(tax).cast("decimal(38,2)").alias("tax")).filter("_open = 0")
    reason = F.when(F.col("root_customer_id").isNull(), "customer").when(F.col("_unfit") > 0, "line")
    return orders.join(roots.select("customer_id", "root_customer_id"), "customer_id", "left").withColumn("reason", reason).select(
        *INVOICE[:3], *(F.when(F.col("reason").isNull(), F.col(c)).alias(c) for c in INVOICE[3:]), "reason")


def invoice_run(invoices: SnapshotTable, held: SnapshotTable, order_lines: DataFrame, roots: DataFrame) -> DataFrame:
    """Add an invoice for every due order that has none yet, and list the orders held back; return both.

    Invoices of earlier runs stay as they are. Orders held back come anew with each run.
    """
    shared_root(invoices.spark)
    due = due_orders(order_lines, roots).checkpoint()
    invoices.create(due.select(*INVOICE).schema, if_absent=True)
    held.create(due.schema, if_absent=True)
    known = invoices.read().select("order_id")
    new = due.join(known, "order_id", "left_anti")
    held.overwrite(new.filter("reason IS NOT NULL"))
    invoices.append(new.filter("reason IS NULL").select(*INVOICE))
    return invoices.read().withColumn("reason", F.lit(None).cast("string")).unionByName(held.read())


CUSTOMER_RETENTION_SQL = """
WITH ordered AS (SELECT order_id, date_trunc('month', min(last_edited_when)) AS m FROM order_lines GROUP BY order_id),
active AS (SELECT DISTINCT customer_id, m FROM order_lines JOIN ordered USING (order_id) WHERE customer_id IS NOT NULL),
firsts AS (SELECT customer_id, min(m) AS f FROM active GROUP BY customer_id),
grid AS (SELECT f, unnest(range(0, 1 + datediff('month', f, (SELECT max(m) FROM active)))) AS k FROM (SELECT DISTINCT f FROM firsts))
SELECT strftime(f, '%Y-%m') AS first_month, CAST(k AS INTEGER) AS months_later,
       (SELECT count(*) FROM firsts JOIN active USING (customer_id) WHERE firsts.f = grid.f AND datediff('month', grid.f, m) = k) AS customers
FROM grid
"""

INVOICE_RUN_SQL = f"""
WITH lines AS (SELECT *, {PRICE_SQL} AS price FROM ({CURRENT_LINES_SQL}) c),
orders AS (
  SELECT order_id, CASE WHEN count(DISTINCT customer_id) = 1 THEN min(customer_id) END AS customer_id,
         bool_and(coalesce(quantity > 0, false) AND price IS NOT NULL AND tax_rate IS NOT NULL) AS fit,
         sum(quantity * price) AS net, sum(round(quantity * price * CAST(tax_rate AS DECIMAL(7,4)) * 0.01, 2)) AS tax
  FROM lines GROUP BY order_id HAVING bool_and(picking_completed_when IS NOT NULL)),
judged AS (
  SELECT o.*, r.root_customer_id, CASE WHEN r.root_customer_id IS NULL THEN 'customer' WHEN NOT fit THEN 'line' END AS reason
  FROM orders o LEFT JOIN ({BILL_TO_ROOTS_SQL}) r ON r.customer_id = o.customer_id)
SELECT order_id, customer_id, root_customer_id, CASE WHEN reason IS NULL THEN CAST(net AS DECIMAL(38,2)) END AS net,
       CASE WHEN reason IS NULL THEN CAST(tax AS DECIMAL(38,2)) END AS tax, reason
FROM judged
"""
