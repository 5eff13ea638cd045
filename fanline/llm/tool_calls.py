"""Link tool calls with their results and format them for training, with SQL functions alone.

Calls and results are joined by identifier.  A call that uses the result of
another one comes after it; arguments are checked against the tool's parameters,
and each linked call is written as canonical JSON (sorted keys, no spaces).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fanline.llm.common import setting, staged

#: For each type that a parameter can have, the types of its JSON values.
FITS = {"string": "^STRING", "boolean": "^BOOLEAN", "integer": "^BIGINT", "number": "^(BIGINT|DOUBLE|DECIMAL)",
        "array": "^ARRAY", "object": "^OBJECT"}


def steps(calls: DataFrame) -> DataFrame:
    """(conv_id, call_id, step): how many calls lie before each one on its chain of ``after`` links.

    Each round doubles how far a call sees back, so a chain of n calls takes
    log2(n) rounds.  Calls on or behind a cycle have a null step.  A link to a
    call that does not exist counts as none; of a repeated call_id's links the
    largest counts.
    """
    links = calls.groupBy("conv_id", "call_id").agg(F.max("after").alias("up"))
    known = links.select("conv_id", F.col("call_id").alias("up"), F.lit(1).cast("bigint").alias("step"))
    seen = staged(links.join(known, ["conv_id", "up"], "left")
                  .select("conv_id", "call_id", F.when(F.col("step") == 1, F.col("up")).alias("up"), F.coalesce("step", F.lit(0)).alias("step")), "steps")
    longest = seen.groupBy("conv_id").count().agg(F.max("count")).first()[0] or 0
    back = 1
    while back <= longest and not seen.filter("up is not null").isEmpty():
        above = seen.select("conv_id", F.col("call_id").alias("up"), F.col("up").alias("next"), F.col("step").alias("more"))
        seen = staged(seen.join(above, ["conv_id", "up"], "left")
                      .select("conv_id", "call_id", F.col("next").alias("up"), (F.col("step") + F.coalesce("more", F.lit(0))).alias("step")), "steps")
        back *= 2
    return seen.select("conv_id", "call_id", F.when(F.col("up").isNull(), F.col("step")).alias("step"))


def argument_fault() -> F.Column:
    """The first fault of ``types`` (JSON type by argument) against ``parameters``, or null."""
    patterns = F.create_map(*(F.lit(x) for pair in FITS.items() for x in pair))

    def of_parameter(p: F.Column) -> F.Column:
        found = F.try_element_at("types", p["name"])
        return (F.when(found.isNull(), F.when(p["required"], F.concat(F.lit("missing "), p["name"])))
                .when(~F.rlike(found, F.coalesce(F.try_element_at(patterns, p["type"]), F.lit(""))), F.concat(F.lit("wrong type of "), p["name"])))

    extra = F.array_except(F.map_keys("types"), F.transform("parameters", lambda p: p["name"]))
    faults = F.concat(F.transform("parameters", of_parameter), F.transform(F.array_sort(extra), lambda k: F.concat(F.lit("unknown argument "), k)))
    return F.when(F.col("types").isNull(), "arguments are no object").otherwise(F.get(F.array_compact(faults), F.lit(0)))


def link_tool_calls(calls: DataFrame, results: DataFrame, tools: DataFrame) -> DataFrame:
    """One row per call and result; ``step`` and then ``turn`` order them within their conversation.

    * ``calls``: conv_id, turn, call_id, tool, arguments (JSON text), after (call_id whose result it uses, or null)
    * ``results``: conv_id, call_id, content
    * ``tools``: tool, parameters (array of name, type, required); one row per tool

    ``error`` names the first fault: no result, a cycle, an unknown tool, or
    arguments that do not fit.  Calls with a null conv_id or call_id cannot be
    linked and have no result.  Repeated results give a row each; results
    without a call are dropped.  Arguments that are no JSON, or in which an
    object repeats a key, are null in ``message``.  Other columns are ignored.
    """
    # Whether repeated keys parse is a setting of the session, so arguments are parsed and written under the one wanted here.
    with setting(calls.sparkSession, "spark.sql.variant.allowDuplicateKeys", "false"):
        calls = staged(calls.select("conv_id", "turn", "call_id", "tool", F.try_parse_json("arguments").alias("arguments"), "after"), "calls")
    answers = results.select("conv_id", "call_id", F.lit(True).alias("answered"), F.col("content").alias("result"))
    known = tools.select("tool", "parameters", F.lit(True).alias("named"))
    given = F.try_variant_get("arguments", "$", "map<string,variant>")
    linked = (calls.join(answers, ["conv_id", "call_id"], "left").join(steps(calls), ["conv_id", "call_id"], "left").join(known, "tool", "left")
              .withColumn("types", F.transform_values(given, lambda _, v: F.schema_of_variant(v))))
    error = F.coalesce(F.when(F.col("answered").isNull(), "no result"), F.when(F.col("step").isNull(), "cycle"),
                       F.when(F.col("named").isNull(), "unknown tool"), argument_fault())
    # Variant objects keep their keys sorted at every depth.
    message = F.to_json(F.to_variant_object(F.struct("arguments", F.col("call_id").alias("id"), F.col("tool").alias("name"), "result")))
    return linked.select("conv_id", "step", "turn", "call_id", "tool", error.isNull().alias("valid"), error.alias("error"), message.alias("message"))
