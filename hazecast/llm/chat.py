"""Turning chat logs with tool calls into canonical JSON for training. Only built-in functions are used.

A log has a row per message: `conv_id`, `turn`, `role` and `text`, and optionally the message's `tool_calls` or
the `tool_call_id` that it answers. Results may be logged late and in any order.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazecast.llm.columns import let
from hazecast.llm.json_schema import schema_violations
from hazecast.llm.ranges import even_splitters
from hazecast.operators.joins import find_skewed_keys, lookup_join, sliced_join
from hazecast.storage.scratch import materialize_as_parquet

TOOL_CALLS = (
    "array<struct<id string, name string, arguments string, depends_on array<string>>>"
)
TOOL_SCHEMA = "name string, parameters string"
MESSAGES_PER_RECORD = 512
MESSAGES_PER_TASK = 50_000

_CALL_JOIN_KEYS = ["conversation", "call_id"]


def format_messages(
    log: DataFrame, tools: DataFrame, messages_per_task: int = MESSAGES_PER_TASK
) -> DataFrame:
    """One row per canonical message: `conv_id`, `position` (gapless from 0), `kind`, `json` and `problems`.

    Messages follow their turns. Each call becomes a message of its own, after the calls it depends on, and is
    followed at once by its results. `json` has sorted keys and no spacing, also inside the arguments, which are
    checked against the JSON schema in the `parameters` of the tool with the call's name.

    Nothing faulty is dropped; `problems` says what is wrong. Beside schema violations a call may have an
    `unknown tool`, `malformed arguments` (kept as a string), a `repeated id`, `no result`, `several results`,
    a `circular dependency`, or an `unmet dependency` on a call that is missing or comes later. A result `without
    call` stays at its own turn. A call id is local to its conversation, and a null id links to nothing.

    A null text or role is left out of the JSON, and null arguments are `{}`. Null turns come last, messages of
    one turn are ordered by a hash of their content, and repeated rows count once. Rows with a null `conv_id`
    form one conversation. Of several schemas for one tool the greatest text holds. Other columns are ignored,
    and no rows give no rows. A conversation of over `messages_per_task` messages is spread over several tasks,
    with the same result.
    """
    messages = _select_messages(log)
    is_result = F.expr("call_id IS NOT NULL OR role <=> 'tool'")
    results = messages.filter(is_result).select(
        *_CALL_JOIN_KEYS, "origin", F.lit("result").alias("kind"), "text"
    )
    calls = _validate_tool_calls(messages.filter("size(calls) > 0"), tools)
    traffic = materialize_as_parquet(
        calls.unionByName(results, allowMissingColumns=True), "tool-traffic"
    )
    spoken = messages.filter(
        ~is_result & F.expr("text IS NOT NULL OR coalesce(size(calls), 0) <= 0")
    ).select(
        "conversation",
        _sort_key(F.col("origin"), F.lit(0), is_result=False),
        F.lit("text").alias("kind"),
        F.expr("to_json(struct(text AS content, role)) AS json"),
        _format_problems().alias("problems"),
    )
    return _assign_positions(
        spoken.unionByName(
            materialize_as_parquet(_join_calls_and_results(traffic), "linked-calls")
        ),
        messages_per_task,
    )


def assemble_transcripts(
    formatted: DataFrame, messages_per_record: int = MESSAGES_PER_RECORD
) -> DataFrame:
    """One JSON `transcript` per conversation, with its counts and `problems`.

    A conversation of more than `messages_per_record` messages continues in further rows, numbered by `part`, so
    that no task ever holds a whole one.
    """
    records = formatted.groupBy(
        "conv_id", F.expr(f"position DIV {messages_per_record:d}").alias("part")
    ).agg(
        F.expr(
            "sort_array(collect_list(struct(position, json, problems))) AS messages"
        ),
        F.expr("count(*) AS n_messages"),
        F.expr("count_if(kind = 'call') AS n_calls"),
    )
    return records.selectExpr(
        "* EXCEPT (messages)",
        "flatten(transform(messages, m -> transform(m.problems, problem -> struct(m.position, problem)))) AS problems",
        """'{"messages":[' || array_join(messages.json, ',') || ']}' AS transcript""",
    )


def sort_calls_topologically(calls: Column) -> Column:
    """One message's calls in topological order, each with a flag `is_circular`.

    Calls are released in waves: those that wait for no call still held back, in the order logged. What no wave
    releases lies on or behind a cycle, and comes last.
    """

    def release(state: Column, _: Column) -> Column:
        def split(held_ids: Column) -> Column:
            def waits(call: Column) -> Column:
                return F.coalesce(
                    F.arrays_overlap(call["depends_on"], held_ids), F.lit(False)
                )

            ready = F.filter(state["held"], lambda call: ~waits(call))
            held = F.filter(state["held"], waits)
            return F.struct(
                F.concat(state["done"], ready).alias("done"), held.alias("held")
            )

        return let(state["held"]["id"], split)

    def flagged(part: Column, is_circular: bool) -> Column:
        return F.transform(
            part, lambda call: call.withField("is_circular", F.lit(is_circular))
        )

    start = F.struct(F.slice(calls, 1, 0).alias("done"), calls.alias("held"))
    return F.aggregate(
        calls,
        start,
        release,
        lambda end: F.concat(flagged(end["done"], False), flagged(end["held"], True)),
    )


def _select_messages(log: DataFrame) -> DataFrame:
    """The log's own columns. `origin` orders and identifies a message; a struct lets null conversations join."""
    present = {name.lower() for name in log.columns}
    calls, call_id = (
        F.col(name) if name in present else F.lit(None)
        for name in ("tool_calls", "tool_call_id")
    )
    typed = log.select(
        F.struct("conv_id").alias("conversation"),
        F.col("turn").cast("long").alias("turn"),
        F.col("role").cast("string").alias("role"),
        F.col("text").cast("string").alias("text"),
        F.array_compact(calls.cast(TOOL_CALLS)).alias("calls"),
        call_id.cast("string").alias("call_id"),
    )
    digest = "xxhash64(role, role IS NULL, text, text IS NULL, calls, call_id)"
    return typed.withColumn(
        "origin", F.expr(f"struct(turn IS NULL AS is_last, turn, {digest} AS digest)")
    )


def _validate_tool_calls(messages: DataFrame, tools: DataFrame) -> DataFrame:
    """A row per call, with its `step` within the message, canonical arguments, and the problems it has by itself."""
    ordered = F.posexplode(sort_calls_topologically(F.col("calls"))).alias(
        "step", "call"
    )
    calls = messages.select("conversation", "origin", ordered).selectExpr(
        "* EXCEPT (call)", "call.*"
    )
    schemas = tools.groupBy("name").agg(
        F.expr("coalesce(max(parameters), '{}') AS parameters")
    )
    calls = lookup_join(calls, schemas, ["name"], how="left")
    calls = calls.withColumn(
        "parsed", F.expr("try_parse_json(coalesce(arguments, '{}'))")
    )
    own = _format_problems(
        unknown_tool="parameters IS NULL",
        malformed_arguments="parsed IS NULL",
        circular_dependency="is_circular",
    )
    violations = F.when(
        F.col("parsed").isNotNull(),
        schema_violations(F.col("parsed"), F.col("parameters")),
    )
    return calls.withColumn(
        "problems", F.concat(own, violations.otherwise(F.array()))
    ).selectExpr(
        "conversation",
        "id AS call_id",
        "origin",
        "step + 1 AS step",
        "'call' AS kind",
        "name",
        "to_json(coalesce(parsed, cast(arguments AS variant))) AS text",
        "depends_on",
        "problems",
    )


def _join_calls_and_results(traffic: DataFrame) -> DataFrame:
    """Calls and results as placed messages.

    Each side is reduced to one row per identifier before the hash join, so an identifier that is used many
    times makes no pairs. Its rows are joined back in slices, and its results all follow its first call.
    """
    calls = traffic.filter("kind = 'call'").withColumn(
        "call", F.struct("origin", "step", "name")
    )
    asked = calls.groupBy(*_CALL_JOIN_KEYS).agg(
        F.min("call").alias("first"), F.expr("min(call) != max(call) AS is_reused")
    )
    answered = (
        traffic.filter("kind = 'result'")
        .groupBy(*_CALL_JOIN_KEYS)
        .agg(F.expr("min(origin) != max(origin) AS has_several"))
    )
    needs = calls.selectExpr(
        "conversation", "origin", "call_id AS waiting", "explode(depends_on) AS call_id"
    )
    unmet = sliced_join(needs, asked, _CALL_JOIN_KEYS, how="left").filter(
        "first IS NULL OR first.origin > origin"
    )
    unmet = unmet.selectExpr(
        "conversation", "waiting AS call_id", "true AS is_unmet"
    ).distinct()
    links = asked.join(answered.hint("shuffle_hash"), _CALL_JOIN_KEYS, "left").join(
        unmet.hint("shuffle_hash"), _CALL_JOIN_KEYS, "left"
    )
    rows = sliced_join(traffic, links, _CALL_JOIN_KEYS, how="left")

    call_problems = _format_problems(
        repeated_id="is_reused",
        no_result="has_several IS NULL",
        several_results="has_several",
        unmet_dependency="is_unmet",
    )
    call = "struct(try_parse_json(text) AS arguments, call_id AS id, name)"
    as_call = F.struct(
        _sort_key(F.col("origin"), F.col("step"), is_result=False),
        F.expr(
            f"to_json(struct('assistant' AS role, array({call}) AS tool_calls)) AS json"
        ),
        F.concat("problems", call_problems).alias("problems"),
    )
    as_result = F.struct(
        _sort_key(
            F.coalesce("first.origin", "origin"),
            F.coalesce("first.step", F.lit(0)),
            is_result=True,
        ),
        F.expr(
            "to_json(struct(text AS content, first.name, 'tool' AS role, call_id AS tool_call_id)) AS json"
        ),
        _format_problems(without_call="first IS NULL").alias("problems"),
    )
    message = (
        F.when(F.col("kind") == "call", as_call).otherwise(as_result).alias("message")
    )
    return rows.select("conversation", "kind", message).select(
        "conversation", "kind", "message.*"
    )


def _assign_positions(events: DataFrame, messages_per_task: int) -> DataFrame:
    """Number each conversation's distinct places. A very long one spans several ranges, which are numbered apart."""
    crowded = find_skewed_keys(events, ["conversation"], messages_per_task)
    if crowded.isEmpty():
        # Without a union, `assemble_transcripts` can reuse this shuffle.
        return _assign_local_positions(events)
    ordinary, lengthy = (
        events.join(F.broadcast(crowded), "conversation", how)
        for how in ("anti", "semi")
    )
    # Copies of one message would share a range, so they are dropped first, on the map side.
    lengthy = materialize_as_parquet(
        lengthy.dropDuplicates(["conversation", "place"]), "long-conversations"
    )
    keyed = lengthy.withColumn("key", F.struct("conversation", "place"))
    ranged = even_splitters(keyed, "key").with_range(keyed, "key").drop("key")
    piece = ["conversation", "range"]
    sizes = ranged.groupBy(*piece).agg(F.expr("count(*) AS size"))
    shift = F.sum("size").over(
        Window.partitionBy("conversation").orderBy("range")
    ) - F.col("size")
    shifted = ranged.join(sizes.select(*piece, shift.alias("shift")), piece)
    return _assign_local_positions(ordinary).union(
        _assign_local_positions(shifted, "range", shift="shift")
    )


def _assign_local_positions(
    events: DataFrame, *piece: str, shift: str = "0L"
) -> DataFrame:
    """One row per place, numbered from `shift` within its conversation, or within a `piece` of it."""
    within = Window.partitionBy("conv_id", *piece).orderBy("place")
    numbered = events.select("conversation.conv_id", "*").withColumns(
        {
            "position": F.expr(shift) + F.dense_rank().over(within) - 1,
            "previous": F.lag("place").over(within),
        }
    )
    return numbered.filter("NOT place <=> previous").select(
        "conv_id", "position", "kind", "json", "problems"
    )


def _sort_key(anchor: Column, step: Column, is_result: bool) -> Column:
    """The sort key: the message that a row belongs to, the step within it, and for a result its own origin."""
    reply = F.when(F.lit(is_result), F.col("origin"))
    return F.struct(
        anchor.alias("anchor"), step.alias("step"), reply.alias("reply")
    ).alias("place")


def _format_problems(**conditions: str) -> Column:
    """The names, with spaces, of the SQL conditions that hold."""
    named = (
        F.when(F.expr(condition), name.replace("_", " "))
        for name, condition in conditions.items()
    )
    return F.array_compact(F.array(*named).cast("array<string>"))
