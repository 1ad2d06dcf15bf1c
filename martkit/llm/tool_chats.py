"""Conversations with tool calls as canonical JSON lines, with DataFrame functions only.

Calls and their results are joined by identifier. A call may use the result of an
earlier one, so calls are put into an order in which everything used comes first.
Arguments are checked against the tools' parameters.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkit.session import shared_root

# How the types of tool schemas appear in parsed JSON.
TYPES = {"string": "STRING", "integer": "BIGINT", "number": "(BIGINT|DOUBLE|FLOAT|DECIMAL.*)", "boolean": "BOOLEAN",
         "array": "ARRAY<.*", "object": "OBJECT<.*"}


def call_levels(calls: DataFrame) -> DataFrame:
    """How many calls each call builds on, one after the other.

    ``calls`` has ``conv_id``, ``call_id`` (no pair twice) and ``uses``, the call whose result it
    needs or null. Returns ``conv_id``, ``call_id`` and ``level``, null for calls that need each
    other in a circle. Every round doubles the distance looked back.
    """
    shared_root(calls.sparkSession)
    known = calls.select("conv_id", F.col("call_id").alias("uses"))
    state = calls.select("conv_id", "call_id", "uses").join(known.withColumn("known", F.lit(True)), ["conv_id", "uses"], "left") \
        .select("conv_id", "call_id", F.when(F.col("known"), F.col("uses")).alias("up"),
                F.when(F.col("known"), 1).otherwise(0).cast("bigint").alias("level"))
    state = state.checkpoint()
    open_calls = state.where("up IS NOT NULL").count()
    for _ in range(math.ceil(math.log2(open_calls + 1)) + 1 if open_calls else 0):
        above = state.select("conv_id", F.col("call_id").alias("up"), F.col("up").alias("next"), F.col("level").alias("more"))
        state = state.join(above, ["conv_id", "up"], "left").select(
            "conv_id", "call_id", F.col("next").alias("up"), (F.col("level") + F.coalesce("more", F.lit(0))).alias("level"))
        state = state.checkpoint()
        if state.where("up IS NOT NULL").isEmpty():
            break
    return state.select("conv_id", "call_id", F.when(F.col("up").isNull(), F.col("level")).alias("level"))


def whole_number(value: Column) -> Column:
    """Whether a JSON value is a whole number, however it is written: ``1``, ``1.0`` and ``1e2`` all are."""
    number = F.schema_of_variant(value).rlike("^(BIGINT|DOUBLE|FLOAT|DECIMAL.*)$")
    exact = F.try_variant_get(value, "$", "decimal(38,10)")
    return number & F.coalesce(exact % 1 == 0, F.try_variant_get(value, "$", "double") % 1 == 0)


def argument_faults(arguments: Column, parameters: Column) -> Column:
    """What is wrong with a call's parsed arguments, as an array of texts.

    ``parameters`` is an array of structs of ``parameter``, ``type`` and ``required``.
    """
    kinds = F.transform_values(F.try_variant_get(arguments, "$", "map<string,variant>"),
                               lambda _, v: F.when(whole_number(v), "BIGINT").otherwise(F.schema_of_variant(v)))
    pattern = F.create_map(*(F.lit(x) for kv in TYPES.items() for x in kv))
    known = F.transform(parameters, lambda p: p["parameter"])
    missing = F.transform(F.filter(parameters, lambda p: p["required"] & ~F.map_contains_key(kinds, p["parameter"])),
                          lambda p: F.concat(F.lit("missing argument "), p["parameter"]))
    wrong = F.transform(F.filter(parameters, lambda p: F.map_contains_key(kinds, p["parameter"]) & ~F.coalesce(
        F.regexp_like(kinds[p["parameter"]], F.concat(F.lit("^"), pattern[p["type"]], F.lit("$"))), F.lit(False))),
        lambda p: F.concat(F.lit("wrong type of "), p["parameter"]))
    unknown = F.transform(F.array_except(F.map_keys(kinds), known), lambda k: F.concat(F.lit("unknown argument "), k))
    return F.when(kinds.isNull(), F.array(F.lit("arguments are no JSON object"))) \
        .when(parameters.isNull(), F.array(F.lit("unknown tool"))).otherwise(F.concat(missing, wrong, unknown))


# A text in JSON, kept as it is, or a number with nothing but zeros behind its point.
WHOLE_JSON = r'("[^"\\]*+(?:\\.[^"\\]*+)*+")|(?<![\d.])(-?\d++)\.0++(?![\dEe])'


def canonical_json(parsed: Column) -> Column:
    """JSON text of a parsed value with whole numbers written without a point."""
    return F.regexp_replace(F.to_json(parsed), WHOLE_JSON, "$1$2")


def format_tool_chats(messages: DataFrame, tools: DataFrame) -> DataFrame:
    """One canonical JSON line per message, with calls and results linked.

    ``messages`` has ``conv_id``, ``turn``, ``role``, ``text``, ``call_id``, ``tool``, ``arguments``
    (JSON text) and ``uses``. A message with ``call_id`` is a result if its role is ``tool``, else a
    call. ``tools`` has ``tool``, ``parameter``, ``type`` and ``required``.

    Returns ``conv_id``, ``turn``, ``level``, ``role``, ``call_id``, ``faults`` (sorted, joined by
    semicolons, empty if none) and ``line``. Sorting a conversation by ``level`` and ``turn`` puts
    each result behind its call and each call behind the results it uses; plain messages and calls
    in a circle have no level. Lines have their keys in alphabetical order, also inside arguments, no
    blanks between them and no nulls. Of calls that repeat an identifier the first gives its results
    the tool's name. Rows without a conversation stay, linked to nothing; repeated rows stay repeated.
    """
    columns = ["conv_id", "turn", "role", "text", "call_id", "tool", "arguments", "uses"]
    messages = messages.select(*columns)
    is_result = F.coalesce(F.col("role") == "tool", F.lit(False))
    calls = messages.where(~is_result & F.col("call_id").isNotNull())
    results = messages.where(is_result)
    plain = messages.where(~is_result & F.col("call_id").isNull())

    first = calls.where("conv_id IS NOT NULL").groupBy("conv_id", "call_id").agg(
        F.min(F.struct("turn", "tool", "uses")).alias("c"), F.count("*").alias("calls")) \
        .select("conv_id", "call_id", "c.tool", "c.uses", "calls")
    named = first.join(call_levels(first), ["conv_id", "call_id"]).select(
        "conv_id", "call_id", F.col("tool").alias("called"), "calls", "level")
    answers = results.where("conv_id IS NOT NULL AND call_id IS NOT NULL").groupBy("conv_id", "call_id") \
        .agg(F.count("*").alias("answers"))
    links = named.join(answers.hint("shuffle_hash"), ["conv_id", "call_id"], "left")
    schemas = tools.where("tool IS NOT NULL AND parameter IS NOT NULL").groupBy("tool").agg(F.sort_array(
        F.collect_set(F.struct("parameter", "type", F.coalesce("required", F.lit(False)).alias("required"))))
        .alias("parameters"))

    parsed = F.try_parse_json("arguments")
    link_faults = F.array(
        F.when(F.coalesce("answers", F.lit(0)) == 0, "no result"), F.when(F.col("answers") > 1, "several results"),
        F.when(F.col("calls") > 1, "repeated identifier"),
        F.when(F.col("calls").isNotNull() & F.col("level").isNull(), "circular use"))
    done_calls = calls.join(links.hint("shuffle_hash"), ["conv_id", "call_id"], "left").join(schemas, "tool", "left") \
        .select("conv_id", "turn", (F.col("level") * 2).alias("level"), "role", "call_id",
                F.concat(F.array_compact(link_faults), argument_faults(parsed, F.col("parameters"))).alias("faults"),
                F.to_json(F.struct(F.coalesce(canonical_json(parsed), "arguments").alias("arguments"), F.col("call_id"),
                                   F.col("text").alias("content"), "role", "tool")).alias("line"))
    done_results = results.drop("tool").join(named.hint("shuffle_hash"), ["conv_id", "call_id"], "left") \
        .select("conv_id", "turn", (F.col("level") * 2 + 1).alias("level"), "role", "call_id",
                F.array_compact(F.array(F.when(F.col("calls").isNull(), "no call"))).alias("faults"),
                F.to_json(F.struct("call_id", F.col("text").alias("content"), "role", F.col("called").alias("tool"))).alias("line"))
    done_plain = plain.select("conv_id", "turn", F.lit(None).cast("bigint").alias("level"), "role", "call_id",
                              F.array().cast("array<string>").alias("faults"),
                              F.to_json(F.struct(F.col("text").alias("content"), "role")).alias("line"))
    return done_calls.union(done_results).union(done_plain) \
        .withColumn("faults", F.array_join(F.sort_array("faults"), "; "))
