"""Conversations with tool calls as canonical JSON messages.

Results are joined to the calls they answer by identifier and ordered after them; call
arguments are checked against the tools' parameters. All of it is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CALLS = "array<struct<id: string, name: string, arguments: string>>"


def _type_matches(value: Column, wanted: Column) -> Column:
    """Whether a JSON value has one of JSON Schema's types."""
    kind = F.schema_of_variant(value)
    whole, number = kind == "BIGINT", kind.rlike("^(BIGINT|DECIMAL|DOUBLE|FLOAT)")
    return (
        F.when(wanted == "integer", whole)
        .when(wanted == "number", number)
        .when(wanted == "string", kind == "STRING")
        .when(wanted == "boolean", kind == "BOOLEAN")
        .when(wanted == "object", kind.startswith("OBJECT"))
        .when(wanted == "array", kind.startswith("ARRAY"))
        .when(wanted == "null", kind == "VOID")
        .otherwise(F.lit(False))
    )


def check_calls(calls: DataFrame, parameters: DataFrame) -> DataFrame:
    """``calls`` with column problem: null, or why a call's arguments don't fit its tool.

    ``parameters`` has a row per tool and parameter: tool, parameter, type, required. Its
    rows for a tool are few; repeated ones count once.
    """
    known = parameters.groupBy("tool").agg(F.collect_set(F.struct("parameter", "type", "required")).alias("known"))
    joined = calls.join(known, F.col("name") == F.col("tool"), "left")
    given = F.try_variant_get(F.try_parse_json("arguments"), "$", "map<string, variant>")
    has = lambda p: F.map_contains_key("given", p["parameter"])
    missing = F.exists("known", lambda p: p["required"] & ~has(p))
    unknown = F.exists(F.map_keys("given"), lambda name: ~F.exists("known", lambda p: p["parameter"] == name))
    wrong = F.exists("known", lambda p: has(p) & ~_type_matches(F.element_at("given", p["parameter"]), p["type"]))
    problem = (
        F.when(F.col("known").isNull(), "unknown tool")
        .when(F.col("given").isNull(), "arguments are no JSON object")
        .when(missing, "a required argument is missing")
        .when(unknown, "an argument is unknown")
        .when(wrong, "an argument has the wrong type")
    )
    return joined.withColumn("given", given).withColumn("problem", problem).drop("given", "known", "tool")


def link_tool_calls(messages: DataFrame, parameters: DataFrame) -> DataFrame:
    """Messages with their tool calls and results linked, ordered and written as JSON.

    ``messages`` has conv_id, turn, role, text, tool_calls (id, name and arguments each)
    and tool_call_id, which a result gives. Returns a row per message: conv_id, turn,
    after_turn, place, role, message, n_calls, n_answered, problem. Sorted by after_turn,
    place and turn, a conversation has every result after its call, in the calls' order, even if it
    was recorded before. JSON keys are sorted, without white space between.

    problem names the first fault: a call's arguments, a repeated call identifier, or a result without call. An
    identifier holds within its conversation; of repeated ones the first call is answered.
    Rows that are equal in all these columns count once; nulls are left out of the JSON;
    other columns are ignored.
    """
    own = messages.select("conv_id", "turn", "role", "text", F.col("tool_calls").cast(CALLS).alias("tool_calls"), "tool_call_id").distinct()
    own = own.withColumn("key", F.xxhash64(*own.columns))
    calls = own.select("key", "conv_id", "turn", F.posexplode("tool_calls").alias("index", "call")).select("key", "conv_id", "turn", "index", "call.*")

    answers = own.where("tool_call_id is not null").groupBy(F.col("conv_id").alias("answer_conv"), F.col("tool_call_id").alias("answer_id")).agg(F.count("*").alias("answers"))
    first = calls.where("id is not null").groupBy(F.col("conv_id").alias("call_conv"), F.col("id").alias("call_id")).agg(F.min(F.struct("turn", "index", "key")).alias("first"))
    links = first.join(answers, F.col("call_conv").eqNullSafe(F.col("answer_conv")) & (F.col("call_id") == F.col("answer_id")), "left")
    links = links.select("call_conv", "call_id", "first", F.col("answers").isNotNull().alias("answered"))

    checked = check_calls(calls, parameters).join(links, F.col("conv_id").eqNullSafe(F.col("call_conv")) & (F.col("id") == F.col("call_id")), "left")
    is_first = (F.col("first.key") == F.col("key")) & (F.col("first.index") == F.col("index"))
    problem = F.coalesce("problem", F.when(F.col("id").isNull(), "a call has no identifier").when(~is_first, "a call's identifier is repeated"))
    arguments = F.coalesce(F.try_parse_json("arguments"), F.col("arguments").cast("variant"))
    written = F.struct("index", F.struct(arguments.alias("arguments"), "id", "name").alias("call"), problem.alias("problem"), F.coalesce(is_first & F.col("answered"), F.lit(False)).alias("answered"))
    # Variants have no order, so calls are put into place by their number in a map.
    made = checked.groupBy(F.col("key").alias("caller")).agg(F.map_from_entries(F.collect_list(F.struct("index", written.alias("made")))).alias("made"))

    linked = own.join(made, F.col("key") == F.col("caller"), "left").join(
        links.select("call_conv", "call_id", "first"), F.col("conv_id").eqNullSafe(F.col("call_conv")) & (F.col("tool_call_id") == F.col("call_id")), "left"
    )
    in_order = F.when(F.col("made").isNotNull(), F.transform(F.sequence(F.lit(0), F.size("made") - 1), lambda i: F.element_at("made", i)))
    linked = linked.withColumn("made", in_order)
    faults = F.filter(F.transform("made", lambda call: call["problem"]), lambda fault: fault.isNotNull())
    orphan = F.when(F.col("tool_call_id").isNotNull() & F.col("first").isNull(), "a result has no call")
    message = F.to_json(F.struct(F.col("text").alias("content"), "role", "tool_call_id", F.transform("made", lambda call: call["call"]).alias("tool_calls")))
    return linked.select(
        "conv_id", "turn", F.coalesce("first.turn", "turn").alias("after_turn"), F.coalesce(F.col("first.index") + 1, F.lit(0)).cast("long").alias("place"), "role",
        message.alias("message"), F.coalesce(F.size("made"), F.lit(0)).cast("long").alias("n_calls"),
        F.coalesce(F.size(F.filter("made", lambda call: call["answered"])), F.lit(0)).cast("long").alias("n_answered"),
        F.coalesce(F.try_element_at(faults, F.lit(1)), orphan).alias("problem"),
    )
