"""Keeping the newest version of each keyed row."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martkit.snapshots import SnapshotTable, part_column


def newest_per_key(df: DataFrame, key: str, order: str, tiebreak: str | None = None) -> DataFrame:
    """One row per ``key``: the greatest ``order``; on ties the smallest ``tiebreak``.

    ``row_number() = 1`` lets Spark drop older versions in each task before the
    shuffle by key.
    """
    ordering = [F.col(order).desc()] + ([F.col(tiebreak).asc()] if tiebreak else [])
    ranked = df.withColumn("_rank", F.row_number().over(Window.partitionBy(key).orderBy(*ordering)))
    return ranked.filter(F.col("_rank") == 1).drop("_rank")


def hashed_parts(key: str, parts: int = 16) -> str:
    """Part expression that spreads rows over ``parts`` parts by the hash of ``key``."""
    return f"pmod(xxhash64(`{key}`), {parts})"


def id_parts(key: str, width: int = 1_000_000) -> str:
    """Part expression that keeps ``width`` neighbouring whole-number ids together."""
    return f"`{key}` div {width}"


def upsert_newest(table: SnapshotTable, load: DataFrame, key: str, order: str, part_by: str,
                  params: dict | None = None, replace_ties: bool = False) -> int:
    """Merge ``load`` into ``table`` as one version, keeping the newest row per key.

    A loaded row replaces the stored one only when strictly newer, so a
    late, older row or a reapplied load changes nothing. With
    ``replace_ties`` it also replaces one of the same time, for sources that
    change values without giving them a new time.

    ``part_by`` says which part of the table a key belongs to; only the parts
    that the load touches are read and rewritten. Stored and loaded rows move
    once, to the tasks that write their parts. The load is read twice, so it
    must not change meanwhile.
    """
    names = table.schema.names
    # Up to eight tasks share a part.
    place = {"_place": part_column(part_by), "_slice": F.pmod(F.xxhash64(key), F.lit(8))}

    def merge(current: DataFrame) -> DataFrame:
        both = (current.withColumn("_stored", F.lit(True))
                .unionByName(load.select(*names).withColumn("_stored", F.lit(False))).withColumns(place))
        wins_tie = F.col("_stored") != (F.lit(replace_ties) | F.col(order).isNull())
        # Rows without a key are no versions of one another: stored ones all stay.
        group = Window.partitionBy("_place", "_slice", key, F.col("_stored") & F.col(key).isNull())
        ranked = (both.repartition("_place", "_slice")
                  .withColumn("_rank", F.row_number().over(group.orderBy(F.col(order).desc(), wins_tie.desc()))))
        return ranked.filter((F.col("_rank") == 1) | (F.col("_stored") & F.col(key).isNull())).select(*names)

    return table.merge_parts(load, merge, part_by, params=params, gathered=True)
