"""Repeatable random rows, drawn per row id so any split gives the same rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Alphabets of generated project codes and names.
CODE_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"
NAME_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _uniform_key(seed: int, field: str, row_id: Column, *extra: Column) -> Column:
    return F.xxhash64(F.lit(seed), F.lit(field), row_id, *extra)


def distinct_draw(row_id: Column, seed: int, field: str, alphabet: str, k: int) -> Column:
    """``k`` distinct characters of ``alphabet`` in random order, as text.

    Each character gets a hash of (seed, field, row, character) as a random
    key; the ``k`` smallest keys form a uniformly random ordered draw without
    replacement, computed inside the JVM with no Python per row.
    """
    chars = F.array(*[F.lit(c) for c in alphabet])
    keyed = F.transform(chars, lambda c: F.struct(
        _uniform_key(seed, field, row_id, c).alias("k"), c.alias("c")))
    picked = F.slice(F.array_sort(keyed), 1, k)
    return F.array_join(F.transform(picked, lambda s: s["c"]), "")


def uniform_digit(row_id: Column, seed: int, field: str) -> Column:
    """A decimal digit, each equally likely, for this row and seed."""
    return F.pmod(_uniform_key(seed, field, row_id), F.lit(10)).cast("string")
