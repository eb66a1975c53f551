"""Tool calls of chat transcripts, linked to their results and written as canonical JSON.

A call and its result are separate messages that share an identifier within
their conversation.  A call may use earlier results by writing
``{{identifier}}`` in its arguments, which orders the calls of a conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.sources.sinks import stored

REFERENCE = r"\{\{([^{}]+)\}\}"
LONGEST = 1 << 40


def _levels(calls: DataFrame) -> DataFrame:
    """``call`` and ``level``: 0 without references, else one more than the highest level referred to.

    Calls that refer to each other in a circle, or to no known call, get no row.
    A call's level is the longest of its ways down.  Each round, a way to a call
    with a single open way goes on along it, which doubles its reach: a chain
    of a thousand calls takes ten rounds.  No call ever gets more ways than references.
    """
    needs = F.explode(F.array_distinct(F.regexp_extract_all("arguments", F.lit(REFERENCE), F.lit(1))))
    links = stored(calls.select("call", "conv_id", needs.alias("needs")).select(
        "call", F.struct("conv_id", F.col("needs").alias("call_id")).alias("needs")), "call-links")
    free = calls.join(links, "call", "left_anti").select("call", F.lit(0).alias("level"))
    # A way is open while ``needs`` names the call it leads to; a finished one has none, and its length is final.
    ways = links.join(free.withColumnRenamed("call", "needs"), "needs", "left").select(
        "call", F.when(F.col("level").isNull(), F.col("needs")).alias("needs"), F.lit(1).cast("long").alias("length"))
    before = -1
    while True:
        ways = stored(ways.groupBy("call", "needs").agg(F.max("length").alias("length")), "call-ways")
        done = F.col("needs").isNull()
        ends = ways.groupBy("call").agg(
            F.count("needs").alias("open"), F.coalesce(F.max(F.when(done, F.col("length"))), F.lit(0)).alias("level"),
            F.max("needs").alias("next"), F.max(F.when(~done, F.col("length"))).alias("further"))
        solved, left = ends.agg(F.count_if(F.col("open") == 0), F.count_if(F.col("open") > 0)).first()
        if left == 0 or solved == before:
            return free.union(ends.filter("open = 0").select("call", F.col("level").cast("int")))
        before = solved
        reached = ends.filter("open < 2").withColumnRenamed("call", "needs")
        way = F.struct("needs", "length")
        finished = F.struct(F.lit(None).cast(ways.schema["needs"].dataType).alias("needs"), (F.col("length") + F.col("level")).alias("length"))
        # Ways round a circle grow without end; the bound keeps their lengths from overflowing.
        onward = F.struct(F.col("next").alias("needs"), F.least(F.col("length") + F.col("further"), F.lit(LONGEST)).alias("length"))
        ways = ways.join(reached, "needs", "left").select("call", F.explode(
            F.when(F.col("open").isNull(), F.array(way)).when(F.col("open") == 0, F.array(finished)).otherwise(F.array(finished, onward))
        ).alias("way")).select("call", "way.*")


def _plain_number(number: Column) -> Column:
    """A number's text without exponent or trailing zeros: ``1.5E3`` gives ``1500``, ``2.0`` gives ``2``."""
    sign, whole = F.regexp_extract(number, "^-?", 0), F.regexp_extract(number, "^-?([0-9]+)", 1)
    part = F.regexp_extract(number, r"\.([0-9]*?)0*(E|$)", 1)
    shift = F.coalesce(F.regexp_extract(number, "E(.+)", 1).try_cast("int"), F.lit(0))
    digits = F.concat(F.when(shift < 0, F.repeat(F.lit("0"), -shift)).otherwise(""), whole, F.rpad(part, F.greatest(F.length(part), shift), "0"))
    point = F.length(whole) + F.greatest(shift, F.lit(0))
    rest = F.substring(digits, point + 1, F.length(digits))
    text = F.concat(sign, F.substring(digits, F.lit(1), point), F.when(rest == "", "").otherwise(F.concat(F.lit("."), rest)))
    return F.when(text == "-0", "0").otherwise(text)


def _one_form_of_numbers(text: Column) -> Column:
    """JSON text whose equal numbers are written alike; strings in it stay as they are.

    JSON text holds no raw control characters, so two of them can stand for the
    escaped backslash and quote while the text is cut at its quotes.
    """
    parts = F.split(F.replace(F.replace(text, F.lit("\\\\"), F.lit("\x01")), F.lit('\\"'), F.lit("\x02")), '"')
    numbers = F.lit("[-+.0-9E]+|[^-+.0-9E]+")

    def outside(part: Column) -> Column:
        tokens = F.regexp_extract_all(part, numbers, F.lit(0))
        return F.array_join(F.transform(tokens, lambda t: F.when(t.rlike("^-?[0-9]"), _plain_number(t)).otherwise(t)), "")

    joined = F.array_join(F.transform(parts, lambda part, i: F.when(i % 2 == 0, outside(part)).otherwise(part)), '"')
    changed = F.replace(F.replace(joined, F.lit("\x02"), F.lit('\\"')), F.lit("\x01"), F.lit("\\\\"))
    return F.when(text.rlike("[0-9]E-?[0-9]|[0-9][.]0|-0"), changed).otherwise(text)


def _json_type(value: Column) -> Column:
    """The JSON type of a variant: string, integer, number, boolean, object, array or null."""
    found = F.schema_of_variant(value)
    return (
        F.when(found.startswith("OBJECT"), "object").when(found.startswith("ARRAY"), "array").when(found == "VOID", "null")
        .when(found.rlike("^(DECIMAL|DOUBLE|FLOAT)"), "number").when(found == "BIGINT", "integer").otherwise(F.lower(found)))


def _argument_errors(calls: DataFrame, schemas: DataFrame) -> DataFrame:
    """``call`` and sorted ``errors`` of calls whose arguments break their tool's schema."""
    view = calls.select("call", "name", F.try_parse_json("arguments").alias("parsed"))
    is_object = F.coalesce(_json_type(F.col("parsed")) == "object", F.lit(False))  # only objects have named arguments
    arguments = calls.sparkSession.tvf.variant_explode(F.col("parsed").outer())
    given = view.filter(is_object).lateralJoin(arguments).select(
        "call", "name", F.col("key").alias("param"), _json_type(F.col("value")).alias("found"))
    asked = view.filter(is_object).select("call", "name").join(schemas.filter("required"), "name").select("call", "name", "param")
    typed = given.join(schemas, ["name", "param"], "left")
    fits = (F.col("type") == F.col("found")) | (F.col("type") == "number") & (F.col("found") == "integer")
    wrong = typed.filter(F.col("type").isNull() | ~fits).select("call", F.when(
        F.col("type").isNull(), F.concat(F.lit("unknown argument "), "param")
    ).otherwise(F.concat("param", F.lit(" is "), "found", F.lit(", not "), "type")).alias("error"))
    missing = asked.join(given, ["call", "param"], "left_anti").select("call", F.concat(F.lit("missing argument "), "param").alias("error"))
    unread = view.filter(~is_object).select("call", F.lit("arguments are not a JSON object").alias("error"))
    tools = schemas.select("name").distinct()
    strange = view.join(tools, "name", "left_anti").select("call", F.lit("unknown tool").alias("error"))
    return wrong.union(missing).union(unread).union(strange).groupBy("call").agg(F.array_sort(F.collect_set("error")).alias("errors"))


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: DataFrame) -> DataFrame:
    """One row per conversation and call identifier, with its result, place in the order, and errors.

    ``calls``: conv_id, turn, call_id, name, arguments (JSON text); ``results``:
    conv_id, call_id, turn, content, where conv_id may be left out if identifiers
    are unique over all conversations; ``schemas``: one row per tool and argument with
    name, param, type (a JSON type: ``string``, ``integer``, ``number``, ``boolean``,
    ``object``, ``array`` or ``null``) and required.

    Ordering a conversation by ``level``, ``turn``, ``call_id`` puts every call
    after those whose results it uses; ``level`` is null in a circle of
    references or after a missing call.  ``message`` is the call with its result as JSON
    with sorted keys, no spaces, and numbers without exponents
    or trailing zeros; arguments that are not JSON stay in it as text.  An identifier used again keeps its first
    call and first result by turn; ``repeats`` counts the further ones.  Rows
    without an identifier cannot be linked and are left out; a call without a
    result keeps a null one.
    """
    first = calls.filter("call_id is not null").groupBy("conv_id", "call_id").agg(
        F.min(F.struct("turn", "name", "arguments")).alias("c"), (F.count(F.lit(1)) - 1).alias("repeats")
    ).select("conv_id", "call_id", "c.*", "repeats", F.struct("conv_id", "call_id").alias("call"))
    first = stored(first, "calls")
    answers = results.filter("call_id is not null")
    key = "call_id"
    if "conv_id" in results.columns:
        key = "call"
        answers = answers.withColumn(key, F.struct(F.col("conv_id").cast(calls.schema["conv_id"].dataType).alias("conv_id"), "call_id"))
    answers = answers.groupBy(key).agg(F.min(F.struct("turn", "content")).alias("r")).select(key, F.col("r.content").alias("result"))
    linked = (
        first.join(answers, key, "left").join(_levels(first), "call", "left")
        .join(_argument_errors(first, schemas), "call", "left")
    )
    arguments = F.coalesce(F.try_parse_json("arguments"), F.col("arguments").cast("variant"))
    message = F.to_json(F.struct(arguments.alias("arguments"), F.col("call_id").alias("id"), "name", "result"), {"ignoreNullFields": "false"})
    return linked.select(
        "conv_id", "level", "turn", "call_id", "name", _one_form_of_numbers(message).alias("message"), F.col("result").isNotNull().alias("answered"),
        F.coalesce("errors", F.array().cast("array<string>")).alias("errors"), "repeats")
