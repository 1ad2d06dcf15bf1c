"""Casting rows to a table's declared columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def conform(df: DataFrame, schema: T.StructType, by_position: bool = False) -> DataFrame:
    """Cast ``df`` to ``schema``, as an insert into a declared table does.

    By name, every declared column must be present; extra columns are dropped.
    By position, the column counts must agree and names are ignored. A value
    that does not fit its column (an overflow, unparsable text) fails the
    write instead of becoming NULL, whatever the session's ANSI setting.
    """
    if by_position:
        if len(df.columns) != len(schema.fields):
            raise ValueError(
                f"insert has {len(df.columns)} columns, table has {len(schema.fields)}")
        sources = [F.col(f"`{c}`") for c in df.columns]
    else:
        missing = [f.name for f in schema.fields if f.name not in df.columns]
        if missing:
            raise ValueError(f"insert lacks columns {missing}")
        sources = [F.col(f"`{f.name}`") for f in schema.fields]
    return df.select([
        (src if df.schema[i if by_position else f.name].dataType == f.dataType
         else strict_cast(src, f.dataType, f.name)).alias(f.name)
        for i, (src, f) in enumerate(zip(sources, schema.fields))])


def strict_cast(value: Column, data_type: T.DataType, name: str) -> Column:
    """Cast ``value``, failing the job when a non-NULL value has no cast result."""
    cast = value.try_cast(data_type)
    failure = F.raise_error(F.concat(F.lit(f"value does not fit column {name}: "),
                                     value.cast("string")))
    return F.when(value.isNotNull() & cast.isNull(), failure.cast(data_type)).otherwise(cast)
