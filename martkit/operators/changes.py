"""Row-level changes as DataFrame transforms: update, delete and merge.

Each function returns the whole table after the change; storing it as a new
snapshot version (``SnapshotTable.overwrite``) makes the change atomic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def update_where(df: DataFrame, condition: Column, assignments: dict[str, Column]) -> DataFrame:
    """Set columns where ``condition`` holds; NULL counts as false.

    All new values are computed from the old row in one projection, so an
    assignment that swaps two columns reads both old values. Results are cast
    back to each column's type.
    """
    hit = F.coalesce(condition, F.lit(False))
    return df.withColumns({
        name: F.when(hit, value.cast(df.schema[name].dataType)).otherwise(F.col(name))
        for name, value in assignments.items()})


def delete_where(df: DataFrame, condition: Column) -> DataFrame:
    """Remove rows where ``condition`` holds; rows where it is NULL stay."""
    return df.filter(~F.coalesce(condition, F.lit(False)))


def latest_per_key(changes: DataFrame, key: str, order: str,
                   groups: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Per non-NULL key only the row with the greatest ``order``; NULL-key rows all stay.

    ``groups`` names columns that split the changes into independent sets
    (for example a batch number); the rule applies within each set.

    Identical repeated rows are one change. Two different rows tied at the
    greatest ``order`` for one key fail the job when the plan runs, before
    anything is written.

    Built from aggregations rather than a window per key, so a key holding a
    large share of the changes is folded map-side instead of landing in one
    task: the latest time per key is a partial max, the rows at that time are
    found by a join on (key, time), and ties are counted per key.
    """
    cols = changes.columns
    by = [*groups, key]
    keyed = changes.filter(F.col(key).isNotNull()).dropDuplicates()
    latest = keyed.groupBy(*by).agg(F.max(order).alias(order))
    at_latest = keyed.join(latest, [*by, order], "inner")
    others = [c for c in cols if c not in by]
    winners = (at_latest.groupBy(*by)
               .agg(F.count(F.lit(1)).alias("_ties"), F.max(F.struct(*others)).alias("_row")))
    checked = winners.select(
        *groups,
        F.when(F.col("_ties") > 1, F.raise_error(F.concat(
            F.lit("several changes share the latest time for key "), F.col(key).cast("string"))))
        .otherwise(F.col(key)).alias(key),
        *[F.col("_row")[c].alias(c) for c in others])
    return checked.select(*cols).unionByName(changes.filter(F.col(key).isNull()))


def merge_changes(target: DataFrame, changes: DataFrame, key: str, tag: str,
                  update_tag: str = "update", delete_tag: str = "delete",
                  insert_tag: str = "insert") -> DataFrame:
    """Apply a tagged change set to ``target`` in one step.

    ``changes`` must have at most one row per non-NULL key (see
    ``latest_per_key``) and every column of ``target`` plus ``tag``. Matched on
    equal keys (NULL matches nothing): ``update`` replaces the target's columns,
    ``delete`` removes the row, other tags leave it. Unmatched changes tagged
    ``insert`` are added; other unmatched changes are ignored, so an update
    never inserts. Tags are compared exactly.

    The table is left-joined to the changes, so a target key repeated on many
    rows only ever sits on the splittable side of the join. Adaptive execution
    broadcasts a change set whose measured bytes allow it. Inserts are found
    against the table's distinct keys, folded map-side.
    """
    cols = target.columns
    src = changes.select(F.col(key).alias("_skey"),
                         *[F.col(c).alias(f"_s_{c}") for c in cols if c != key],
                         F.col(tag).alias("_tag"))
    keyed = src.filter(F.col("_skey").isNotNull())
    joined = target.join(keyed, F.col(key) == F.col("_skey"), "left")
    matched = F.col("_skey").isNotNull()
    is_update = matched & F.col("_tag").eqNullSafe(F.lit(update_tag))
    kept = joined.filter(~(matched & F.col("_tag").eqNullSafe(F.lit(delete_tag))))
    merged = kept.select(*[
        F.when(is_update, F.col("_skey") if c == key else F.col(f"_s_{c}"))
        .otherwise(F.col(c)).alias(c) for c in cols])
    candidates = src.filter(F.col("_tag").eqNullSafe(F.lit(insert_tag)))
    wanted = candidates.select(F.col("_skey").alias("_tkey")).filter(F.col("_tkey").isNotNull())
    # Only table keys that some insert names can block it.
    target_keys = (target.select(F.col(key).alias("_tkey"))
                   .join(wanted, "_tkey", "left_semi")
                   .distinct())
    inserts = candidates.join(target_keys, F.col("_skey") == F.col("_tkey"), "left_anti")
    added = inserts.select(*[(F.col("_skey") if c == key else F.col(f"_s_{c}")).alias(c)
                             for c in cols])
    return merged.unionByName(added)


def lifetimes(target: DataFrame, changes: DataFrame, key: str, tag: str, start: int = 0) -> DataFrame:
    """Every row that the table holds while ordered change sets are merged into it, with its first and last version.

    ``target`` is the table at version ``start``. ``changes`` has the columns of ``target``, ``tag`` and the version
    ``_at`` that each change leads to, with at most one row per version and non-NULL key. Each version follows from
    the one before by the rules of ``merge_changes``. Returns the columns of ``target``, ``since`` and ``until``, NULL
    for rows that are still there. So a row is returned once however many versions hold it.

    The changes of a key are folded in order in one array, no longer than the number of versions. Rows of the table
    are then joined to their key's result, so a key on many rows sits on the splittable side of the join only.
    """
    values = [c for c in target.columns if c != key]
    life = T.StructType([T.StructField("since", T.IntegerType()), T.StructField("until", T.IntegerType()),
                         T.StructField("kind", T.StringType()), *(target.schema[c] for c in values)]).simpleString()
    keyed = changes.filter(F.col(key).isNotNull()).select(
        F.col(key).cast(target.schema[key].dataType).alias("_key"),
        F.struct(F.col("_at").cast("int").alias("_at"), F.col(tag).alias("_tag"),
                 *(F.col(c).cast(target.schema[c].dataType).alias(c) for c in values)).alias("_change"))
    held = target.select(F.col(key).alias("_key")).join(keyed, "_key", "left_semi").distinct().withColumn("_held", F.lit(True))
    ordered = keyed.groupBy("_key").agg(F.array_sort(F.collect_list("_change")).alias("_changes")).join(held, "_key", "left")

    def after(lives: Column, change: Column) -> Column:
        last = F.element_at(lives, -1)
        there = (F.size(lives) > 0) & last["until"].isNull()
        ended = F.concat(F.slice(lives, 1, F.size(lives) - 1), F.array(last.withField("until", change["_at"] - 1)))
        kind = F.when(there & (last["kind"] != "added"), "changed").otherwise("added")
        begun = F.array(F.struct(change["_at"].alias("since"), F.lit(None).cast("int").alias("until"), kind.alias("kind"),
                                 *(change[c].alias(c) for c in values)).cast(life))
        return F.when(there & (change["_tag"] == "update"), F.concat(ended, begun)) \
            .when(there & (change["_tag"] == "delete"), ended) \
            .when(~there & (change["_tag"] == "insert"), F.concat(lives, begun)).otherwise(lives)

    # Lives of a key's rows: "kept" as the table has them, "changed" by an update, or "added" after all were deleted.
    kept = F.struct(F.lit(start).alias("since"), F.lit(None).cast("int").alias("until"), F.lit("kept").alias("kind"),
                    *(F.lit(None).cast(target.schema[c].dataType).alias(c) for c in values)).cast(life)
    first = F.when(F.col("_held"), F.array(kept)).otherwise(F.array().cast(f"array<{life}>"))
    folded = ordered.select("_key", F.aggregate("_changes", first, after).alias("_lives"))

    own = F.filter("_lives", lambda x: x["kind"] != "added")
    rows = target.join(folded.select("_key", own.alias("_own")).filter(F.size("_own") > 0), F.col(key) == F.col("_key"), "left") \
        .withColumn("_life", F.explode(F.coalesce("_own", F.array(kept)))) \
        .select(key, *(F.when(F.col("_life.kind") == "kept", F.col(c)).otherwise(F.col("_life")[c]).alias(c) for c in values),
                "_life.since", "_life.until")
    added = folded.select("_key", F.inline(F.filter("_lives", lambda x: x["kind"] == "added"))) \
        .select(F.col("_key").alias(key), *values, "since", "until")
    unkeyed = changes.filter(F.col(key).isNull() & (F.col(tag) == "insert")).select(
        *(F.col(c).cast(target.schema[c].dataType).alias(c) for c in target.columns), F.col("_at").cast("int").alias("since"),
        F.lit(None).cast("int").alias("until"))
    names = [*target.columns, "since", "until"]
    return rows.select(*names).union(added.select(*names)).union(unkeyed.select(*names))


def unbroken_runs(lives: DataFrame) -> DataFrame:
    """Fold rows with ``since`` and ``until`` into runs of versions that hold equal rows the same number of times.

    Returns the other columns, ``copies``, ``from_version`` and ``to_version``, NULL for the run that is still going on.
    A row that goes and comes back has several runs; one replaced by an equal row at once goes on.
    """
    columns = [c for c in lives.columns if c not in ("since", "until")]
    steps = lives.select(*columns, F.inline(F.array(
        F.struct(F.col("since").alias("_at"), F.lit(1).alias("_step")), F.struct((F.col("until") + 1).alias("_at"), F.lit(-1).alias("_step"))))) \
        .filter("_at IS NOT NULL").groupBy(*columns, "_at").agg(F.sum("_step").alias("_step")).filter("_step <> 0")
    by_row = Window.partitionBy(*columns).orderBy("_at")
    return steps.withColumn("copies", F.sum("_step").over(by_row)).withColumn("to_version", F.lead("_at").over(by_row) - 1) \
        .filter("copies > 0").select(*columns, "copies", F.col("_at").alias("from_version"), "to_version")
