"""Chat formatting: links tool calls with their results and writes messages as canonical JSON.

Messages are rows; no conversation is ever gathered into one value, so its length does not matter.  The
order of a conversation's messages is given by three columns to sort by: a result follows the call it
answers, in the order of the calls, wherever it was logged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What a value's type in a JSON schema looks like to ``schema_of_variant``.
JSON_TYPES = {"string": "STRING", "integer": "BIGINT", "number": r"(BIGINT|DOUBLE|FLOAT|DECIMAL.*)", "boolean": "BOOLEAN",
              "array": "ARRAY.*", "object": "OBJECT.*"}


def canonical_json(text: Column) -> Column:
    """JSON with sorted keys, no white space and plain numbers; null if the text is not JSON."""
    return F.to_json(F.try_parse_json(text))


def argument_problems(name: Column, arguments: Column, tools: dict[str, dict]) -> Column:
    """What is wrong with a call's arguments under its tool's JSON schema; an empty array if nothing is.

    Checks ``properties`` with their ``type``, ``required`` and, unless ``additionalProperties`` is true, unknown names.
    """
    value = F.try_parse_json(arguments)
    problems = F.when(~F.coalesce(name.isin(*tools), F.lit(False)), F.array(F.lit("unknown tool")))
    problems = problems.when(value.isNull() | ~F.schema_of_variant(value).startswith("OBJECT"),
                             F.array(F.lit("arguments are not a JSON object")))
    for tool, schema in tools.items():
        found = []
        for arg, rule in schema.get("properties", {}).items():
            kind = F.schema_of_variant(F.try_variant_get(value, f"$['{arg}']", "variant"))
            found.append(F.when(~kind.rlike(f"^{JSON_TYPES[rule['type']]}$"), F.lit(f"{arg}: not of type {rule['type']}")))
        for arg in schema.get("required", []):
            found.append(F.when(~F.array_contains(F.json_object_keys(arguments), arg), F.lit(f"{arg}: missing")))
        listed = F.array_compact(F.array(*found, F.lit(None).cast("string")))
        if not schema.get("additionalProperties"):
            known = F.array(*map(F.lit, schema.get("properties", {}))).cast("array<string>")
            extra = F.array_sort(F.array_except(F.json_object_keys(arguments), known))
            listed = F.concat(listed, F.transform(extra, lambda a: F.concat(a, F.lit(": unknown"))))
        problems = problems.when(name == tool, listed)
    return problems


def format_tool_chats(messages: DataFrame, tools: dict[str, dict]) -> DataFrame:
    """One row per message: ``conv_id, turn, after_turn, after_call, after_result, status, problems, message``.

    ``messages`` has ``conv_id, turn, role, text``, ``tool_calls`` (array of ``id, name, arguments``) and
    ``tool_call_id``.  Sorting a conversation by the three ``after_`` columns gives its order.  ``status``:

    - ``linked``: a result with its call, or a message all of whose calls are valid and answered;
    - ``invalid``: a message with a call that breaks its schema (see ``problems``);
    - ``unanswered``: a message with a valid call that no result answers;
    - ``orphan``: a result without a call;  ``plain``: any other message.

    An identifier used by several calls of a conversation belongs to the first.  Null identifiers link
    nothing, null texts become empty, and a null array has no calls.
    """
    chats = messages.select("conv_id", "turn", "role", "text", "tool_calls", "tool_call_id")
    calls = chats.select("conv_id", "turn", F.posexplode("tool_calls").alias("place", "call"))
    first = (calls.where("call.id is not null").groupBy("conv_id", F.col("call.id").alias("id"))
             .agg(F.min(F.struct("turn", "place")).alias("call")))
    answered = (chats.where("role = 'tool' and tool_call_id is not null").groupBy("conv_id", F.col("tool_call_id").alias("id"))
                .agg(F.count(F.lit(1)).alias("answers")))
    # A call is answered if it is the first of its identifier and a result names it.
    closed = (first.join(answered.hint("shuffle_hash"), ["conv_id", "id"]).groupBy("conv_id", F.col("call.turn").alias("turn"))
              .agg(F.collect_set("id").alias("closed")))

    others = chats.where("role is null or role <> 'tool'").join(closed, ["conv_id", "turn"], "left")
    problems = F.flatten(F.transform(F.coalesce("tool_calls", F.array().cast(chats.schema["tool_calls"].dataType)),
                                     lambda c: argument_problems(c["name"], c.arguments, tools)))
    others = others.withColumn("problems", problems).withColumns({
        "after_turn": F.col("turn"), "after_call": F.lit(-1), "after_result": F.lit(None).cast("long"),
        "status": F.when(F.coalesce(F.size("tool_calls"), F.lit(0)) <= 0, "plain").when(F.size("problems") > 0, "invalid")
        .when(F.size(F.array_intersect(F.col("tool_calls.id"), F.coalesce("closed", F.array().cast("array<string>"))))
              < F.size("tool_calls"), "unanswered").otherwise("linked")}).drop("closed")
    results = (chats.where("role = 'tool'").withColumn("id", F.col("tool_call_id"))
               .join(first.hint("shuffle_hash"), ["conv_id", "id"], "left"))
    results = results.withColumns({
        "problems": F.array().cast("array<string>"), "after_turn": F.coalesce("call.turn", "turn"),
        "after_call": F.coalesce("call.place", F.lit(-1)), "after_result": F.col("turn"),
        "status": F.when(F.col("call").isNull(), "orphan").otherwise("linked")}).drop("call", "id")

    written = F.transform("tool_calls", lambda c: F.struct(
        F.struct(F.coalesce(canonical_json(c.arguments), c.arguments).alias("arguments"), c["name"].alias("name")).alias("function"),
        c.id.alias("id"), F.lit("function").alias("type")))
    message = F.to_json(F.struct(F.coalesce("text", F.lit("")).alias("content"), "role", "tool_call_id",
                                 F.when(F.size("tool_calls") > 0, written).alias("tool_calls")))
    return others.unionByName(results).select("conv_id", "turn", "after_turn", "after_call", "after_result", "status",
                                              "problems", message.alias("message"))
