"""Following parent pointers to the end of each chain (bill-to accounts).

Pointer doubling: every unresolved node keeps a pointer and the number of
moves it stands for. Each round looks the pointer up once; when it lands on a
resolved node the answer is that node's root plus the moves so far, otherwise
the node adopts the pointer's pointer, doubling the distance covered. Chains of
any length resolve in about log2(length) rounds of one join each, and a node
that has not resolved after log2(N) + 1 rounds can only be on, or lead into,
a cycle.

Every round's output is checkpointed to the shared checkpoint folder, so the
lineage stays one round long and a lost executor recomputes one round only.
The join key of a round is the pointer; many nodes pointing at one head
office make that key hot, which adaptive execution splits as a skewed join,
and most such nodes resolve in the first round.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.session import shared_root


def resolve_roots(nodes: DataFrame, key: str, parent: str) -> DataFrame:
    """``(key, root_<key>, depth)`` for every row of ``nodes``.

    A chain stops at the first node whose ``parent`` is NULL, equals the node
    itself, or names no node; that node is the root and ``depth`` counts the
    moves made. Nodes on or leading into a cycle get NULL root and depth.
    ``key`` must be unique in ``nodes``.

    Resolved nodes are written once, in the round that resolves them; only
    the shrinking set of unresolved nodes is carried from round to round, and
    each round joins it to the node table with an inner join, so a small set
    is broadcast and the node table is not shuffled.
    """
    spark = nodes.sparkSession
    shared_root(spark)
    root_col = f"root_{key}"
    ids = nodes.select(F.col(key).alias("_target")).filter(F.col("_target").isNotNull())
    first = (nodes.select(key, parent)
             .join(ids, F.col(parent) == F.col("_target"), "left")
             .select(key, F.when(F.col("_target").isNotNull() & (F.col(parent) != F.col(key)),
                                 F.col(parent)).alias("_ptr"))
             .checkpoint())
    resolved = [first.filter(F.col("_ptr").isNull())
                .select(key, F.col(key).alias("_root"), F.lit(0).cast("bigint").alias("_depth"))]
    active = first.filter(F.col("_ptr").isNotNull()).select(key, "_ptr", F.lit(1).cast("bigint").alias("_dist"))

    total = first.count()
    rounds = math.ceil(math.log2(max(total, 2))) + 1
    remaining = active.count()
    while remaining and rounds:
        done = [r.select(F.col(key).alias("_lid"), F.lit(None).cast(first.schema[key].dataType)
                         .alias("_lptr"), F.lit(None).cast("bigint").alias("_ldist"),
                         F.col("_root").alias("_lroot"), F.col("_depth").alias("_ldepth"))
                for r in resolved]
        lookup = active.select(F.col(key).alias("_lid"), F.col("_ptr").alias("_lptr"),
                               F.col("_dist").alias("_ldist"),
                               F.lit(None).cast(first.schema[key].dataType).alias("_lroot"),
                               F.lit(None).cast("bigint").alias("_ldepth"))
        for part in done:
            lookup = lookup.unionByName(part)
        stepped = (lookup.join(active, F.col("_lid") == F.col("_ptr"), "inner")
                   .select(key,
                           F.col("_lroot").isNotNull().alias("_hit"),
                           F.col("_lptr"), (F.col("_dist") + F.col("_ldist")).alias("_next"),
                           F.col("_lroot"), (F.col("_dist") + F.col("_ldepth")).alias("_total"))
                   .checkpoint())
        resolved.append(stepped.filter(F.col("_hit"))
                        .select(key, F.col("_lroot").alias("_root"),
                                F.col("_total").alias("_depth")))
        active = stepped.filter(~F.col("_hit")).select(
            key, F.col("_lptr").alias("_ptr"), F.col("_next").alias("_dist"))
        remaining = active.count()
        rounds -= 1
    out = active.select(key, F.lit(None).cast(first.schema[key].dataType).alias("_root"),
                        F.lit(None).cast("bigint").alias("_depth"))
    for part in resolved:
        out = out.unionByName(part)
    return out.select(key, F.col("_root").alias(root_col), F.col("_depth").cast("int").alias("depth"))


BILL_TO_ROOTS_SQL = """
WITH RECURSIVE nxt AS (
  SELECT a.customer_id,
         CASE WHEN b.customer_id IS NOT NULL AND a.bill_to_customer_id <> a.customer_id
              THEN a.bill_to_customer_id END AS p
  FROM customer_accounts a LEFT JOIN customer_accounts b ON a.bill_to_customer_id = b.customer_id),
walk(start, cur, depth) AS (
  SELECT customer_id, customer_id, 0 FROM nxt
  UNION ALL
  SELECT w.start, n.p, w.depth + 1 FROM walk w JOIN nxt n ON n.customer_id = w.cur
  WHERE n.p IS NOT NULL AND w.depth <= (SELECT count(*) FROM nxt)),
ends AS (
  SELECT w.start, w.cur, w.depth FROM walk w JOIN nxt n ON n.customer_id = w.cur
  WHERE n.p IS NULL)
SELECT s.customer_id, e.cur AS root_customer_id, CAST(e.depth AS INTEGER) AS depth
FROM nxt s LEFT JOIN ends e ON e.start = s.customer_id
"""
