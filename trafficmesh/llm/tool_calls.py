"""Tool calls of chat logs: linked to their results, checked, ordered and written as canonical JSON.

An assistant message that calls tools holds
``{"tool_calls": [{"id", "name", "arguments", "after"}]}``; ``after`` names the
call whose result this one needs, if any. A tool message holds
``{"tool_call_id", "content"}``. Any other message is plain text.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trafficmesh.operators.joins import sized_join
from trafficmesh.operators.numbering import dense_ordered_index
from trafficmesh.sources.tables import checkpoint_root

CALL = "struct<id:string,name:string,arguments:string,after:string>"
KEY = ["conv_id", "call_id"]


def read_calls(messages: DataFrame) -> DataFrame:
    """One row per tool call, in the turn and at the place where it was made."""
    calls = F.from_json("text", f"struct<tool_calls:array<{CALL}>>")["tool_calls"]
    return (
        messages.where("role = 'assistant' and text like '%tool_calls%'")
        .select("conv_id", "turn", F.posexplode(calls).alias("place", "c"))
        .select("conv_id", "turn", "place", F.col("c.id").alias("call_id"), "c.name", "c.arguments", "c.after")
    )


def read_results(messages: DataFrame) -> DataFrame:
    """One row per answer."""
    parsed = F.from_json("text", "struct<tool_call_id:string,content:string>")
    return messages.where("role = 'tool'").select(
        "conv_id", "turn", parsed["tool_call_id"].alias("call_id"), parsed["content"].alias("content")
    )


def link_results(calls: DataFrame, results: DataFrame) -> DataFrame:
    """All calls, each with the ``content`` of its first answer, and all answers that no call took.

    An answer belongs to the latest call with its id up to its turn. ``repeated``
    marks calls with the id, turn and place of another one, and answers to a
    call that has one. Rows without an id or conversation stay by themselves.
    """
    events = calls.withColumn("is_call", F.lit(True)).unionByName(results.withColumn("is_call", F.lit(False)), True)
    loose = F.col("conv_id").isNull() | F.col("call_id").isNull()
    # Loose rows are spread, as they may be many.
    events = events.withColumn("_loose", F.when(loose, F.xxhash64("turn", "place", "arguments", "content")))
    same_id = Window.partitionBy(*KEY, "_loose")
    order = same_id.orderBy("turn", F.desc("is_call"), "place", "name", "arguments", "after", "content")
    again = F.lag("is_call").over(order) & F.lag("turn").over(order).eqNullSafe(F.col("turn"))
    again = again & F.lag("place").over(order).eqNullSafe(F.col("place"))
    events = events.withColumn("repeated", F.col("_loose").isNull() & F.col("is_call") & F.coalesce(again, F.lit(False)))
    events = events.withColumn("_use", F.sum((F.col("is_call") & ~F.col("repeated")).cast("int")).over(order))
    same_use = Window.partitionBy(*KEY, "_loose", "_use")
    answers = same_use.orderBy("is_call", "turn", "content")
    linked = F.col("_loose").isNull() & (F.col("_use") > 0)
    first = F.min(F.when(linked & ~F.col("is_call"), F.struct("turn", "content"))).over(same_use)
    return (
        events.withColumn("_first", first)
        .withColumn("_nth", F.row_number().over(answers))
        .where(F.col("is_call") | ~linked | (F.col("_nth") > 1))
        .withColumn("repeated", F.col("repeated") | (linked & ~F.col("is_call")))
        .withColumn("answered", F.col("is_call") & ~F.col("repeated") & F.col("_first").isNotNull())
        .withColumn("content", F.when(F.col("answered"), F.col("_first.content")).otherwise(F.col("content")))
        .drop("_loose", "_use", "_first", "_nth")
    )


def with_depth(calls: DataFrame) -> DataFrame:
    """Add ``depth``: how many calls must be answered before this one; null inside a cycle.

    ``row`` tells the calls apart. Where an id was used several times, the
    latest earlier call is the one needed, or else the first. Each round
    doubles the distance a call looks back, so chains of any length take a
    logarithmic number of joins. A call that needs an unknown one, or none,
    starts at depth 0.
    """
    made = calls.select("conv_id", F.col("call_id").alias("id"), "turn", "place", F.col("row").alias("made"))
    needs = calls.select("conv_id", F.col("after").alias("id"), "turn", "place", "row")
    both = needs.unionByName(made, True).where("conv_id is not null and id is not null")
    order = Window.partitionBy("conv_id", "id").orderBy("turn", "place", F.col("made").isNotNull())
    earlier = F.last("made", True).over(order.rowsBetween(Window.unboundedPreceding, 0))
    later = F.first("made", True).over(order.rowsBetween(0, Window.unboundedFollowing))
    state = (
        both.withColumn("before", F.coalesce(earlier, later))
        .where("row is not null and before is not null")
        .select("row", "before", F.lit(1).alias("depth"))
        .checkpoint()
    )
    longest = calls.groupBy("conv_id").count().agg(F.max("count")).first()[0] or 1
    for _ in range(math.ceil(math.log2(longest)) + 1):
        if state.where("before is not null").isEmpty():
            break
        back = state.select(F.col("row").alias("before"), F.col("before").alias("further"), F.col("depth").alias("more"))
        state = (
            state.join(back, "before", "left")
            .select("row", F.col("further").alias("before"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"))
            .checkpoint()
        )
    # What still looks back after that many doublings hangs on a cycle.
    found = state.select("row", F.struct(F.when(F.col("before").isNull(), F.col("depth")).alias("depth")).alias("_found"))
    depth = F.when(F.col("_found").isNull(), 0).otherwise(F.col("_found.depth"))
    return sized_join(calls, found, ["row"], "left").withColumn("depth", depth).drop("_found")


def _type_of(value: Column) -> Column:
    """JSON type name of a variant value."""
    kind = F.schema_of_variant(value)
    return (
        F.when(kind == "STRING", "string")
        .when(kind == "BIGINT", "integer")
        .when(kind == "BOOLEAN", "boolean")
        .when(kind == "VOID", "null")
        .when(kind.startswith("ARRAY"), "array")
        .when(kind.startswith("OBJECT"), "object")
        .otherwise("number")
    )


def check_arguments(calls: DataFrame, schemas: DataFrame) -> DataFrame:
    """Add ``errors``: what is wrong with each call's arguments, sorted; empty if nothing is.

    ``schemas`` has one row per tool and parameter: ``name``, ``parameter``,
    ``type`` (a JSON type name) and ``required``.
    """
    specs = schemas.groupBy("name").agg(F.collect_set(F.struct("parameter", "type", "required")).alias("spec"))
    parsed = calls.withColumn("_value", F.try_parse_json("arguments"))
    is_object = F.coalesce(F.schema_of_variant("_value").startswith("OBJECT"), F.lit(False))
    given = F.when(is_object, F.col("_value").cast("map<string,variant>"))
    types = F.map_entries(F.transform_values(given, lambda _, v: _type_of(v)))
    checked = sized_join(parsed.withColumn("_given", types), specs, ["name"], "left")
    no_spec = F.array().cast("array<struct<parameter:string,type:string,required:boolean>>")
    spec, names = F.coalesce("spec", no_spec), F.transform("_given", lambda g: g["key"])
    missing = F.transform(
        F.filter(spec, lambda p: p["required"] & ~F.array_contains(names, p["parameter"])),
        lambda p: F.concat(F.lit("missing "), p["parameter"]),
    )
    unknown = F.transform(
        F.filter("_given", lambda g: ~F.exists(spec, lambda p: p["parameter"] == g["key"])),
        lambda g: F.concat(F.lit("unknown "), g["key"]),
    )

    def fits(g: Column, p: Column) -> Column:
        return (g["value"] == p["type"]) | ((g["value"] == "integer") & (p["type"] == "number"))

    wrong = F.transform(
        F.filter("_given", lambda g: F.exists(spec, lambda p: (p["parameter"] == g["key"]) & ~fits(g, p))),
        lambda g: F.concat(F.lit("wrong type "), g["key"]),
    )
    errors = (
        F.when(F.col("spec").isNull(), F.array(F.lit("unknown tool")))
        .when(F.col("_given").isNull(), F.array(F.lit("arguments are no JSON object")))
        .otherwise(F.array_sort(F.concat(missing, unknown, wrong)))
    )
    return checked.withColumn("errors", errors).drop("_given", "spec")


def link_tool_calls(messages: DataFrame, schemas: DataFrame) -> DataFrame:
    """One row per tool call or unlinked result of ``messages``, in an order in which every call follows what it needs.

    ``messages`` has ``conv_id``, ``turn``, ``role`` and ``text``. ``position``
    counts from 0 within the conversation; calls in a cycle, repeats and
    results without a call come last. ``message`` is canonical JSON: sorted
    keys, no spaces. ``status`` is ``ok``, ``invalid`` (see ``errors``),
    ``cyclic``, ``unanswered``, ``uncalled`` or ``repeated`` (a second copy of a
    call's turn, or a further answer to one call).
    """
    checkpoint_root(messages.sparkSession)
    events = link_results(read_calls(messages), read_results(messages))
    events = events.withColumn("row", F.monotonically_increasing_id()).checkpoint()
    calls = with_depth(events.where("is_call and not repeated"))
    others = events.where("repeated or not is_call").withColumn("depth", F.lit(None).cast("int"))
    linked = check_arguments(calls.unionByName(others), schemas).withColumn(
        "status",
        F.when(F.col("repeated"), "repeated")
        .when(~F.col("is_call"), "uncalled")
        .when(F.col("depth").isNull(), "cyclic")
        .when(F.size("errors") > 0, "invalid")
        .when(~F.col("answered"), "unanswered")
        .otherwise("ok"),
    )
    message = F.to_json(
        F.struct(
            F.coalesce(F.to_json("_value"), F.col("arguments")).alias("arguments"),
            F.col("call_id").alias("id"),
            "name",
            F.coalesce(F.to_json(F.try_parse_json("content")), F.col("content")).alias("result"),
        )
    )
    rows = linked.select(
        *KEY, "depth", "turn", "place", "row", "name", "status", F.when(F.col("is_call"), F.col("errors")).alias("errors"),
        message.alias("message"),
    )
    late = F.coalesce("depth", F.lit((1 << 31) - 1))
    order = ["conv_id", "_late", "turn", "place", "call_id", "row"]
    numbered = dense_ordered_index(rows.withColumn("_late", late), order, "_at")
    # The position in a conversation is the distance to its first row; no conversation is gathered in one task.
    first = numbered.groupBy("conv_id").agg(F.min("_at").alias("_first"))
    return (
        numbered.join(first.withColumnRenamed("conv_id", "_conv"), F.col("conv_id").eqNullSafe(F.col("_conv")))
        .withColumn("position", F.col("_at") - F.col("_first"))
        .select("conv_id", "position", "call_id", "name", "depth", "status", "errors", "message")
    )
