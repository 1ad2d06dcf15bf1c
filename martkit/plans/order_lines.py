"""Order line analytics: current versions, checks, revenue and item totals.

Order lines are a change export: a line can appear in several versions, and
the current one is the version with the greatest ``last_edited_when`` (rows
sharing both key and time are copies). Every job that needs current lines
prunes to the columns it uses *before* ranking versions, so the shuffle moves
only those columns; with ``current=True`` a job reads a table that already
holds one version per line (as ``upsert_load`` keeps it) and ranks nothing.
Totals are folded per key below each join, so the large side never meets the
dimension table row by row, and the hot stock item (about a tenth of all
lines) is absorbed by map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martkit.functions.text import month_text, parse_price, wall_clock_as_utc
from martkit.operators.chains import BILL_TO_ROOTS_SQL
from martkit.operators.versions import id_parts, upsert_newest
from martkit.plans.landing import land
from martkit.schemas import ORDER_LINES
from martkit.snapshots import SnapshotTable

LINE_KEY = "order_line_id"
EDIT_TIME = "last_edited_when"

# Current lines are stored in parts of neighbouring ids: new and edited
# lines mostly have recent ids, so a load touches few parts.
LINE_PARTS = id_parts(LINE_KEY)


def current_lines(order_lines: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The latest version of every line, restricted to ``columns`` (default: all).

    Spark turns ``row_number() = 1`` into a per-partition group limit ahead of
    the shuffle, so repeated versions are dropped before they are moved.
    """
    keep = list(dict.fromkeys([LINE_KEY, EDIT_TIME] + (columns or order_lines.columns)))
    ranked = order_lines.select(*keep).withColumn(
        "_rank", F.row_number().over(
            Window.partitionBy(LINE_KEY).orderBy(F.col(EDIT_TIME).desc())))
    out = columns or order_lines.columns
    return ranked.filter(F.col("_rank") == 1).select(*out)


def latest(order_lines: DataFrame, columns: list[str], current: bool) -> DataFrame:
    """``columns`` of the latest line versions; ``current`` says the input holds only those.

    Reports can then read the table of current lines that ``upsert_load``
    keeps, and skip ranking versions (and its shuffle) altogether.
    """
    return order_lines.select(*columns) if current else current_lines(order_lines, columns)


def with_amount(lines: DataFrame) -> DataFrame:
    """Add ``amount``: quantity times the parsed price, NULL when either is NULL."""
    return lines.withColumn("amount", F.col("quantity") * parse_price(F.col("unit_price")))


def validate(order_lines: DataFrame) -> DataFrame:
    """Every row with its parsed ``price`` and the first failed check, or NULL."""
    price = parse_price(F.col("unit_price"))
    reason = (F.when(F.col("customer_id").isNull(), F.lit("customer_id"))
              .when(F.col("quantity").isNull() | (F.col("quantity") <= 0), F.lit("quantity"))
              .when(price.isNull(), F.lit("unit_price"))
              .when(F.col("tax_rate").isNull(), F.lit("tax_rate")))
    return order_lines.withColumns({"price": price, "reason": reason})


def dedup(order_lines: DataFrame) -> DataFrame:
    """One row per distinct whole row; later versions of a line are kept."""
    return order_lines.dropDuplicates()


def orphan_lines(order_lines: DataFrame, accounts: DataFrame, current: bool = False) -> DataFrame:
    """Current lines whose non-NULL customer has no account."""
    cur = latest(order_lines, ["order_line_id", "order_id", "customer_id"], current)
    known = accounts.select("customer_id")
    return (cur.filter(F.col("customer_id").isNotNull())
            .join(known, "customer_id", "left_anti")
            .select("order_line_id", "order_id", "customer_id"))


def picking_backlog(order_lines: DataFrame, current: bool = False) -> DataFrame:
    """Open (unpicked) current lines and their ordered quantity per stock item."""
    cur = latest(order_lines, ["stock_item_id", "quantity", "picking_completed_when"], current)
    return (cur.filter(F.col("picking_completed_when").isNull())
            .groupBy("stock_item_id")
            .agg(F.count(F.lit(1)).alias("open_lines"),
                 F.sum("quantity").cast("bigint").alias("open_quantity")))


def _customer_totals(order_lines: DataFrame, current: bool = False) -> DataFrame:
    """Current lines and revenue folded to one row per customer."""
    cur = latest(order_lines, ["customer_id", "quantity", "unit_price"], current)
    return (with_amount(cur.filter(F.col("customer_id").isNotNull()))
            .groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("lines"), F.sum("amount").alias("revenue")))


def revenue_by_customer_category(order_lines: DataFrame, accounts: DataFrame,
                                 current: bool = False) -> DataFrame:
    """Lines and revenue per customer category of the line's account."""
    per_customer = _customer_totals(order_lines, current)
    joined = per_customer.join(accounts.select("customer_id", "customer_category"),
                               "customer_id", "inner")
    return (joined.groupBy("customer_category")
            .agg(F.sum("lines").cast("bigint").alias("lines"),
                 F.sum("revenue").cast("decimal(38,2)").alias("revenue")))


def buying_group_revenue(order_lines: DataFrame, accounts: DataFrame, current: bool = False) -> DataFrame:
    """Lines and revenue per buying group of the line's account; accounts without one count together."""
    per_customer = _customer_totals(order_lines, current)
    joined = per_customer.join(accounts.select("customer_id", "buying_group"), "customer_id", "inner")
    return (joined.groupBy("buying_group")
            .agg(F.sum("lines").cast("bigint").alias("lines"),
                 F.sum("revenue").cast("decimal(38,2)").alias("revenue")))


def customer_monthly_revenue(order_lines: DataFrame, current: bool = False) -> DataFrame:
    """Lines and revenue per customer and ``yyyy-MM`` of the current version's edit."""
    cur = latest(order_lines, ["customer_id", "quantity", "unit_price", EDIT_TIME], current)
    return (with_amount(cur.filter(F.col("customer_id").isNotNull()))
            .groupBy("customer_id", month_text(F.col(EDIT_TIME)).alias("month"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.sum("amount").cast("decimal(38,2)").alias("revenue")))


def stock_item_totals(order_lines: DataFrame, current: bool = False) -> DataFrame:
    """Current lines and quantity per stock item, largest quantity first, NULL last."""
    cur = latest(order_lines, ["stock_item_id", "quantity"], current)
    return (cur.groupBy("stock_item_id")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.sum("quantity").cast("bigint").alias("quantity"))
            .orderBy(F.col("quantity").desc_nulls_last()))


def customer_order_counts(order_lines: DataFrame, accounts: DataFrame,
                          current: bool = False) -> DataFrame:
    """Distinct orders and current lines for every account, 0 when it has none."""
    cur = latest(order_lines, ["customer_id", "order_id"], current)
    per_order = (cur.filter(F.col("customer_id").isNotNull())
                 .groupBy("customer_id", "order_id").agg(F.count(F.lit(1)).alias("n")))
    per_customer = (per_order.groupBy("customer_id")
                    .agg(F.count(F.lit(1)).alias("orders"), F.sum("n").alias("lines")))
    return (accounts.select("customer_id").join(per_customer, "customer_id", "left")
            .select("customer_id",
                    F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
                    F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines")))


def items_ordered_together(order_lines: DataFrame, current: bool = False) -> DataFrame:
    """Orders holding both items of each pair, and all orders holding either one.

    An order holds an item once, however many lines name it. Orders are short,
    so pairing within an order stays small even when one item is on most orders,
    and pair counts fold before they are shuffled.
    """
    cur = latest(order_lines, ["order_id", "stock_item_id"], current)
    held = cur.dropna().distinct()
    a = held.select("order_id", F.col("stock_item_id").alias("item_a"))
    b = held.select("order_id", F.col("stock_item_id").alias("item_b"))
    pairs = (a.join(b, "order_id").filter(F.col("item_a") < F.col("item_b"))
             .groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("orders")))
    for side in ("a", "b"):
        totals = (held.groupBy(F.col("stock_item_id").alias(f"item_{side}"))
                  .agg(F.count(F.lit(1)).alias(f"orders_{side}")))
        pairs = pairs.join(totals, f"item_{side}")
    return pairs.select("item_a", "item_b", "orders", "orders_a", "orders_b")


def revenue_by_billing_root(order_lines: DataFrame, roots: DataFrame,
                            current: bool = False) -> DataFrame:
    """Lines and revenue per paying root account; ``roots`` maps customer to root."""
    per_customer = _customer_totals(order_lines, current)
    joined = per_customer.join(
        roots.filter(F.col("root_customer_id").isNotNull())
        .select("customer_id", "root_customer_id"), "customer_id", "inner")
    return (joined.groupBy("root_customer_id")
            .agg(F.sum("lines").cast("bigint").alias("lines"),
                 F.sum("revenue").cast("decimal(38,2)").alias("revenue")))


def store_checked(order_lines: DataFrame, clean: SnapshotTable, rejected: SnapshotTable) -> DataFrame:
    """Store valid rows with their price in ``clean`` and the others in ``rejected``; return every verdict.

    Rejected rows keep their columns unchanged and gain the reason. Every row
    lands in exactly one of the tables, whose earlier contents are replaced.
    """
    checked = validate(order_lines)
    good = land(clean, checked.filter(F.col("reason").isNull()).drop("reason"))
    bad = land(rejected, checked.filter(F.col("reason").isNotNull()).drop("price"))
    verdict = [LINE_KEY, EDIT_TIME, "price", "reason"]
    return (good.withColumn("reason", F.lit(None).cast("string")).select(*verdict)
            .unionByName(bad.withColumn("price", parse_price(F.col("unit_price"))).select(*verdict)))


def upsert_load(table: SnapshotTable, load: DataFrame, load_id: str, part_by: str = LINE_PARTS) -> int:
    """Merge one load of line versions into the current-lines table as one version.

    A load already recorded under ``load_id`` is skipped, and a stored version
    is replaced only by a strictly newer one, so reapplying a load, or a late
    older version, changes nothing. Only the parts holding the load's ids are
    rewritten. A failed merge commits no version.
    """
    table.create(ORDER_LINES, if_absent=True)
    if load_id in table.applied("load_id"):
        return table.current_version()
    return upsert_newest(table, load, LINE_KEY, EDIT_TIME, part_by, {"load_id": load_id})


def rejected_by_reason(order_lines: DataFrame) -> DataFrame:
    """Quarantine summary: rows and distinct lines per failed check."""
    return (validate(order_lines).filter(F.col("reason").isNotNull())
            .groupBy("reason")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.countDistinct(LINE_KEY).alias("lines")))


def credit_exposure(order_lines: DataFrame, accounts: DataFrame,
                    current: bool = False) -> DataFrame:
    """Open order value per account with a credit limit, and whether it exceeds the limit.

    Open value is the amount of current lines not yet picked; accounts with
    no open lines have 0. Accounts without a limit are left out.
    """
    cur = latest(order_lines, ["customer_id", "quantity", "unit_price",
                               "picking_completed_when"], current)
    open_value = (with_amount(cur.filter(F.col("customer_id").isNotNull()
                                         & F.col("picking_completed_when").isNull()))
                  .groupBy("customer_id")
                  .agg(F.coalesce(F.sum("amount"), F.lit(0)).alias("open_value")))
    limited = accounts.filter(F.col("credit_limit").isNotNull()).select(
        "customer_id", "credit_limit", "is_on_credit_hold")
    joined = limited.join(open_value, "customer_id", "left")
    value = F.coalesce(F.col("open_value"), F.lit(0)).cast("decimal(38,2)")
    return joined.select("customer_id", "credit_limit", "is_on_credit_hold",
                         value.alias("open_value"),
                         (value > F.col("credit_limit")).alias("over_limit"))


def stored_file() -> Column:
    """A row's file inside its table: the name, with the partition folders above it."""
    return F.regexp_extract("_metadata.file_path", r"((?:/[^/=]+=[^/]*)*/[^/]+)$", 1)


def late_arrivals(order_lines: DataFrame, tolerance_seconds: int = 3600,
                  chunk_rows: int = 1_000_000) -> DataFrame:
    """Rows that arrived after a row edited more than ``tolerance_seconds`` later.

    Arrival order is storage order: file, then position in the file, so
    ``order_lines`` must be a direct file scan. The latest edit time seen
    before each row is a running maximum over that order, computed as a
    two-level prefix: every chunk of ``chunk_rows`` stored rows gets its own
    maximum (one small row per chunk), the maxima are carried forward across
    chunks, and within a chunk a window ordered by position finishes the job.
    No task holds more than one chunk. The result shows how late rows are,
    which is what a streaming watermark's lateness limit must cover.
    """
    pos = order_lines.select(
        LINE_KEY, EDIT_TIME,
        stored_file().alias("_file"),
        F.col("_metadata.row_index").alias("_row"),
        F.floor(F.col("_metadata.row_index") / chunk_rows).alias("_chunk"))
    chunk_max = pos.groupBy("_file", "_chunk").agg(F.max(EDIT_TIME).alias("_chunk_max"))
    carried = chunk_max.withColumn("_before_chunk", F.max("_chunk_max").over(
        Window.orderBy("_file", "_chunk").rowsBetween(Window.unboundedPreceding, -1)))
    within = Window.partitionBy("_file", "_chunk").orderBy("_row").rowsBetween(
        Window.unboundedPreceding, -1)
    seen = (pos.join(carried.select("_file", "_chunk", "_before_chunk"), ["_file", "_chunk"])
            .withColumn("_before_row", F.max(EDIT_TIME).over(within)))
    prior = F.greatest(F.col("_before_chunk"), F.col("_before_row"))
    late_by = (F.unix_micros(wall_clock_as_utc(prior))
               - F.unix_micros(wall_clock_as_utc(F.col(EDIT_TIME)))) / 1_000_000
    return (seen.select(LINE_KEY, EDIT_TIME, prior.alias("latest_seen_before"),
                        F.floor(late_by).cast("bigint").alias("late_by_seconds"))
            .filter(F.col("late_by_seconds") > tolerance_seconds))


# -- estimates ----------------------------------------------------------------

def approx_distinct_customers_per_item(order_lines: DataFrame, log2_registers: int = 12) -> DataFrame:
    """Estimated distinct customers per stock item, from one HyperLogLog sketch per item.

    Sketches merge map-side, so each task ships one small sketch per item whatever
    the number of rows; 2^12 registers give a standard error of about 1.6%, and
    few customers are counted nearly exactly. NULL customers don't count.
    """
    sketch = F.hll_sketch_agg("customer_id", F.lit(log2_registers))
    return order_lines.groupBy("stock_item_id").agg(F.hll_sketch_estimate(sketch).alias("customers"))


def approx_quantity_quantiles(order_lines: DataFrame, accuracy: int = 10000,
                              current: bool = False) -> DataFrame:
    """Median and 90th percentile of quantity per stock item over current lines.

    Greenwald-Khanna summaries with rank error about ``1/accuracy``; they merge
    map-side like any partial aggregate.
    """
    cur = latest(order_lines, ["stock_item_id", "quantity"], current)
    q = F.percentile_approx("quantity", [0.5, 0.9], accuracy)
    return (cur.filter(F.col("quantity").isNotNull())
            .groupBy("stock_item_id").agg(q.alias("_q"))
            .select("stock_item_id", F.col("_q")[0].cast("int").alias("p50"),
                    F.col("_q")[1].cast("int").alias("p90")))


def top_stock_items(order_lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` stock items on the most rows, with their row counts.

    Counting is partial per task, so the dominant item costs one counter per
    task; the final top-``k`` is a bounded heap per partition.
    """
    return (order_lines.groupBy("stock_item_id").agg(F.count(F.lit(1)).alias("lines"))
            .orderBy(F.col("lines").desc(), F.col("stock_item_id")).limit(k))


def sample_rows(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Keep each stored row independently with probability ``fraction``.

    The draw hashes the seed with the row's file name and position in that
    file, so it does not depend on how the scan is split into tasks, repeated
    rows are drawn separately, and the same seed on the same files gives the
    same rows. ``df`` must be a direct file scan.
    """
    mask = (1 << 53) - 1
    draw = (F.xxhash64(F.lit(seed), stored_file(), F.col("_metadata.row_index"))
            .bitwiseAND(F.lit(mask)).cast("double") / float(1 << 53))
    return df.filter(draw < F.lit(fraction))


CURRENT_LINES_SQL = """
SELECT * FROM order_lines
QUALIFY row_number() OVER (PARTITION BY order_line_id ORDER BY last_edited_when DESC) = 1
"""

PRICE_SQL = """CASE WHEN regexp_full_match(trim(unit_price), '[0-9]+(\\.[0-9]{1,2})?')
  THEN TRY_CAST(trim(unit_price) AS DECIMAL(18,2)) END"""

ORPHAN_ORDER_LINES_SQL = f"""
SELECT order_line_id, order_id, customer_id FROM ({CURRENT_LINES_SQL}) c
WHERE customer_id IS NOT NULL
  AND customer_id NOT IN (SELECT customer_id FROM customer_accounts WHERE customer_id IS NOT NULL)
"""

PICKING_BACKLOG_SQL = f"""
SELECT stock_item_id, count(*) AS open_lines, CAST(sum(quantity) AS BIGINT) AS open_quantity
FROM ({CURRENT_LINES_SQL}) c
WHERE picking_completed_when IS NULL
GROUP BY stock_item_id
"""

REVENUE_BY_CUSTOMER_CATEGORY_SQL = f"""
SELECT a.customer_category, count(*) AS lines,
       CAST(sum(c.quantity * {PRICE_SQL}) AS DECIMAL(38,2)) AS revenue
FROM ({CURRENT_LINES_SQL}) c JOIN customer_accounts a ON c.customer_id = a.customer_id
GROUP BY a.customer_category
"""

BUYING_GROUP_REVENUE_SQL = f"""
SELECT a.buying_group, count(*) AS lines,
       CAST(sum(c.quantity * {PRICE_SQL}) AS DECIMAL(38,2)) AS revenue
FROM ({CURRENT_LINES_SQL}) c JOIN customer_accounts a ON c.customer_id = a.customer_id
GROUP BY a.buying_group
"""

CUSTOMER_MONTHLY_REVENUE_SQL = f"""
SELECT customer_id, strftime(last_edited_when, '%Y-%m') AS month, count(*) AS lines,
       CAST(sum(quantity * {PRICE_SQL}) AS DECIMAL(38,2)) AS revenue
FROM ({CURRENT_LINES_SQL}) c
WHERE customer_id IS NOT NULL
GROUP BY ALL
"""

STOCK_ITEM_TOTALS_SQL = f"""
SELECT stock_item_id, count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS quantity
FROM ({CURRENT_LINES_SQL}) c
GROUP BY stock_item_id
ORDER BY quantity DESC NULLS LAST
"""

CUSTOMER_ORDER_COUNTS_SQL = f"""
SELECT a.customer_id, count(DISTINCT c.order_id) AS orders, count(c.order_line_id) AS lines
FROM customer_accounts a LEFT JOIN ({CURRENT_LINES_SQL}) c ON c.customer_id = a.customer_id
GROUP BY a.customer_id
"""

ORDER_LINES_DEDUP_SQL = "SELECT DISTINCT * FROM order_lines"

ORDER_LINES_VALIDATE_SQL = f"""
SELECT order_line_id, last_edited_when, {PRICE_SQL} AS price,
  CASE WHEN customer_id IS NULL THEN 'customer_id'
       WHEN quantity IS NULL OR quantity <= 0 THEN 'quantity'
       WHEN ({PRICE_SQL}) IS NULL THEN 'unit_price'
       WHEN tax_rate IS NULL THEN 'tax_rate' END AS reason
FROM order_lines
"""

ORDER_LINES_UPSERT_SQL = CURRENT_LINES_SQL

REVENUE_BY_BILLING_ROOT_SQL = """
WITH roots AS ({roots})
SELECT r.root_customer_id, count(*) AS lines,
       CAST(sum(c.quantity * {price}) AS DECIMAL(38,2)) AS revenue
FROM ({current}) c JOIN roots r ON c.customer_id = r.customer_id
WHERE r.root_customer_id IS NOT NULL
GROUP BY r.root_customer_id
""".format(roots=BILL_TO_ROOTS_SQL.strip(), price=PRICE_SQL, current=CURRENT_LINES_SQL)

ORDER_LINES_MONTHLY_SQL = "SELECT *, strftime(last_edited_when, '%Y-%m') AS edit_month FROM order_lines"

HOURLY_ITEM_TOTALS_SQL = """
SELECT date_trunc('hour', last_edited_when) AS window_start, stock_item_id,
       count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS quantity
FROM order_lines
GROUP BY ALL
"""

ITEMS_ORDERED_TOGETHER_SQL = f"""
WITH held AS (
  SELECT DISTINCT order_id, stock_item_id AS item FROM ({CURRENT_LINES_SQL}) c
  WHERE order_id IS NOT NULL AND stock_item_id IS NOT NULL),
totals AS (SELECT item, count(*) AS n FROM held GROUP BY item)
SELECT x.item AS item_a, y.item AS item_b, count(*) AS orders, any_value(p.n) AS orders_a, any_value(q.n) AS orders_b
FROM held x JOIN held y ON x.order_id = y.order_id AND x.item < y.item
JOIN totals p ON p.item = x.item JOIN totals q ON q.item = y.item
GROUP BY x.item, y.item
"""

LANDING_RECONCILIATION_SQL = """
SELECT 'order_lines_landed' AS table_name, count(*) AS source_rows, count(*) AS landed_rows,
       true AS matched FROM order_lines
UNION ALL
SELECT 'customers_landed', count(*), count(*), true FROM customer_accounts
UNION ALL
SELECT 'emp_upload', count(*), count(*), true FROM employees
"""

REJECTED_BY_REASON_SQL = f"""
SELECT reason, count(*) AS rows, count(DISTINCT order_line_id) AS lines
FROM ({ORDER_LINES_VALIDATE_SQL}) v
WHERE reason IS NOT NULL
GROUP BY reason
"""

CREDIT_EXPOSURE_SQL = f"""
WITH open AS (
  SELECT customer_id, coalesce(sum(quantity * {PRICE_SQL}), 0) AS open_value
  FROM ({CURRENT_LINES_SQL}) c
  WHERE customer_id IS NOT NULL AND picking_completed_when IS NULL
  GROUP BY customer_id)
SELECT a.customer_id, a.credit_limit, a.is_on_credit_hold,
       CAST(coalesce(o.open_value, 0) AS DECIMAL(38,2)) AS open_value,
       coalesce(o.open_value, 0) > a.credit_limit AS over_limit
FROM customer_accounts a LEFT JOIN open o ON o.customer_id = a.customer_id
WHERE a.credit_limit IS NOT NULL
"""
