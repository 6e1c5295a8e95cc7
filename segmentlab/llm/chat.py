"""Convert chat logs with tool calls to canonical JSON using only DataFrame operations.

The input has one row per message: ``conv_id``, ``turn``, ``role`` and ``text``. A message may have
``tool_calls`` of type ``TOOL_CALLS_SCHEMA``, where ``depends_on`` lists the calls whose results a
call needs. A message with role ``tool`` is the result of the call identified by ``tool_call_id``.
"""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmentlab.functions.sql import aggregate, add_columns
from segmentlab.llm.frames import let, materialise
from segmentlab.llm.json_schema import matches_schema, parse_variant
from segmentlab.sources.storage import create_scratch_folder

TOOL_CALLS_SCHEMA = "array<struct<id: string, name: string, arguments: string, depends_on: array<string>>>"

# Parts that exceed this many messages per turn, e.g. when unrelated chats share an id, are split.
MESSAGES_PER_TURN = 4

# Assigns each call the first round in which its dependencies within the message are all resolved.
# Calls that are in a cycle, or depend on one, get null.
_CALL_ROUNDS_SQL = """aggregate(
    sequence(0, size(calls)),
    transform(calls, it -> int(NULL)),
    (rounds, now) -> transform(calls, (it, i) -> coalesce(rounds[i], if(
        arrays_overlap(it.depends_on, filter(calls, (other, j) -> rounds[j] IS NULL).id), NULL, now
    )))
)"""


def format_chats(
    messages_df: DataFrame, tool_schemas: Mapping[str, Mapping], part_turns: int = 1000
) -> DataFrame:
    """Return one row per conversation, with its messages as canonical JSON in ``chat``.

    Results are joined to their calls by id and placed directly after them, regardless of log order.
    A message's calls are sorted topologically: dependent calls move to a separate message after the
    results they need. Arguments are validated against ``tool_schemas``, which maps each tool name
    to its JSON Schema. The output JSON is compact and has sorted keys.

    Invalid records are flagged rather than dropped: ``problems`` lists the validation errors and
    ``valid`` is true if there are none. A call id resolves to its first call and first result;
    other results keep their original position. Null text is treated as empty. A null id, turn or
    role is flagged, and null ids form one conversation. Duplicate rows count once, and ties on turn
    are broken by a hash. Extra columns are ignored, ``tool_calls`` and ``tool_call_id`` are
    optional, and empty input produces empty output.

    To bound row size, each ``part`` covers ``part_turns`` turns, and null turns form a separate
    part. A part that is oversized due to duplicate turns is hash-bucketed by ``piece``.
    """
    normalised_df = _normalise_messages(messages_df)
    non_tool_df = _split_call_rounds(
        normalised_df.filter("role IS DISTINCT FROM 'tool'")
    )
    results_df = normalised_df.filter("role = 'tool'")
    calls_df = add_columns(
        non_tool_df.select(
            "conversation", "place", F.posexplode("calls").alias("slot", "call")
        ),
        place="struct(place.turn, place.tie, place.round, slot + 1 AS slot)",
    )
    call_index_df = _build_call_index(calls_df, results_df)
    event_dfs = [
        _build_message_events(non_tool_df, tool_schemas),
        _build_result_events(results_df, call_index_df),
        _build_reference_error_events(calls_df, call_index_df),
    ]
    return _assemble_conversations(
        reduce(DataFrame.unionByName, event_dfs), normalised_df, part_turns
    )


def _normalise_messages(messages_df: DataFrame) -> DataFrame:
    """Normalise the schema and add the ``place`` sort key. Slots from 1 are reserved for calls."""
    input_columns = {name.lower() for name in messages_df.columns}
    calls_expr, call_id_expr = (
        name if name in input_columns else "NULL"
        for name in ("tool_calls", "tool_call_id")
    )
    typed_df = messages_df.selectExpr(
        "struct(conv_id) AS conversation",
        "bigint(turn) AS turn",
        "role",
        "coalesce(text, '') AS text",
        f"coalesce(array_compact(CAST({calls_expr} AS {TOOL_CALLS_SCHEMA})), array()) AS calls",
        f"string({call_id_expr}) AS id",
    )
    tiebreaker = "xxhash64(role, text, calls, id)"
    return add_columns(
        typed_df, place=f"struct(turn, {tiebreaker} AS tie, 0 AS round, 0 AS slot)"
    )


def _split_call_rounds(non_tool_df: DataFrame) -> DataFrame:
    """Explode messages by call round, with the text in the first and cyclic calls in the last."""
    rounds_df = add_columns(non_tool_df, rounds=_CALL_ROUNDS_SQL)
    rounds_df = add_columns(rounds_df, stuck="coalesce(array_max(rounds) + 1, 0)")
    last_round = "if(exists(rounds, it -> it IS NULL), stuck, greatest(stuck - 1, 0))"
    return add_columns(
        rounds_df, round=f"explode(sequence(0, {last_round}))"
    ).selectExpr(
        "conversation",
        "struct(place.turn, place.tie, round, place.slot) AS place",
        "role",
        "if(round = 0, text, '') AS text",
        "filter(calls, (it, i) -> coalesce(rounds[i], stuck) = round) AS calls",
        "round = stuck AND size(rounds) > 0 AS cyclic",
    )


def _build_call_index(calls_df: DataFrame, results_df: DataFrame) -> DataFrame:
    """Return the first call and the first result's position for each conversation and call id."""
    call_refs_df = calls_df.selectExpr(
        "conversation", "call.id", "struct(place, call.name) AS asked"
    )
    result_refs_df = results_df.selectExpr("conversation", "id", "place AS answered")
    refs_df = call_refs_df.unionByName(result_refs_df, allowMissingColumns=True).filter(
        "id IS NOT NULL"
    )
    agg_exprs = {"asked": "min(asked)", "answered": "min(answered)"}
    call_index_df = aggregate(refs_df, ["conversation", "id"], **agg_exprs)
    return materialise(
        create_scratch_folder(calls_df.sparkSession), call_index_df
    ).hint("shuffle_hash")


def _collect_flags(**conditions: Column | str) -> Column:
    """Return an array of the names of the conditions that are true."""
    predicates = {
        name: F.expr(cond) if isinstance(cond, str) else cond
        for name, cond in conditions.items()
    }
    return F.array_compact(
        F.array(*(F.when(predicate, name) for name, predicate in predicates.items()))
    )


def _build_events(
    df: DataFrame, message: Column, n_calls: Column, problems: Column
) -> DataFrame:
    fields = message.alias("json"), n_calls.alias("n_calls"), problems.alias("problems")
    return df.select("conversation", F.struct("place", *fields).alias("event"))


def _build_message_events(
    non_tool_df: DataFrame, tool_schemas: Mapping[str, Mapping]
) -> DataFrame:
    def validate_call(call: Column, arguments: Column) -> Column:
        is_valid = F.lit(None).cast("boolean")
        for name, schema in tool_schemas.items():
            is_valid = F.when(
                call["name"] == name, matches_schema(arguments, schema)
            ).otherwise(is_valid)
        # Variants store object keys in sorted order. Malformed arguments are kept as a string.
        output_arguments = F.coalesce(
            arguments, call["arguments"].cast("variant")
        ).alias("arguments")
        problems = let(
            is_valid,
            lambda is_valid: _collect_flags(
                unknown_tool=is_valid.isNull(),
                malformed_arguments=arguments.isNull(),
                invalid_arguments=arguments.isNotNull() & ~is_valid,
            ),
        )
        output_call = F.struct(
            output_arguments, call["id"].alias("id"), call["name"].alias("name")
        )
        return F.struct(output_call.alias("written"), problems.alias("problems"))

    calls = F.transform(
        "calls",
        lambda call: let(
            parse_variant(call["arguments"]), partial(validate_call, call)
        ),
    )
    tool_calls = "if(size(calls) > 0, calls.written, NULL) AS tool_calls"
    message = _serialise_message(F.expr(f"struct(text AS content, role, {tool_calls})"))
    message_problems = _collect_flags(
        missing_role="role IS NULL", dependency_cycle="cyclic"
    )
    problems = F.concat(message_problems, F.flatten("calls.problems"))
    return _build_events(
        non_tool_df.withColumn("calls", calls), message, F.size("calls"), problems
    )


def _build_result_events(results_df: DataFrame, call_index_df: DataFrame) -> DataFrame:
    joined_df = results_df.join(call_index_df, ["conversation", "id"], "left")
    problems = _collect_flags(
        orphan_result="asked IS NULL", repeated_result="place != answered"
    )
    repositioned_df = add_columns(
        joined_df.withColumn("problems", problems),
        place="if(size(problems) = 0, asked.place, place)",
    )
    message = _serialise_message(
        F.expr("struct(text AS content, asked.name, role, id AS tool_call_id)")
    )
    return _build_events(repositioned_df, message, F.lit(0), F.col("problems"))


def _build_reference_error_events(
    calls_df: DataFrame, call_index_df: DataFrame
) -> DataFrame:
    """Build error-only events for duplicate call ids, unanswered calls and unmet dependencies."""
    ids = F.expr("array_prepend(coalesce(call.depends_on, array()), call.id)")
    refs_df = calls_df.select(
        "conversation", "place", F.posexplode(ids).alias("needed", "id")
    )
    problems = _collect_flags(
        repeated_call_id="needed = 0 AND asked.place != place",
        unanswered_call="needed = 0 AND answered IS NULL",
        unmet_dependency="needed > 0 AND (asked IS NULL OR asked.place >= place)",
    )
    invalid_df = refs_df.join(call_index_df, ["conversation", "id"], "left").filter(
        F.size(problems) > 0
    )
    return _build_events(invalid_df, F.lit(None).cast("string"), F.lit(0), problems)


def _serialise_message(message: Column) -> Column:
    return F.to_json(message, {"ignoreNullFields": "true"})


def _assemble_conversations(
    events_df: DataFrame, messages_df: DataFrame, part_turns: int
) -> DataFrame:
    def build_section_key(turn_col: str) -> str:
        return f"struct(conversation.conv_id, {turn_col} DIV {part_turns} AS part)"

    n_pieces = f"ceil(count(DISTINCT place) / {part_turns * MESSAGES_PER_TURN})"
    sizes_df = aggregate(
        add_columns(messages_df, section=build_section_key("turn")),
        ["section"],
        pieces=n_pieces,
    )
    oversized_df = materialise(
        create_scratch_folder(events_df.sparkSession), sizes_df.filter("pieces > 1")
    )
    keyed_df = add_columns(
        events_df, section=build_section_key("event.place.turn")
    ).join(oversized_df, "section", "left")
    grouped_df = aggregate(
        add_columns(keyed_df, piece="pmod(event.place.tie, coalesce(pieces, 1))"),
        ["section", "pieces", "piece"],
        events="sort_array(collect_set(event))",
    )
    section_problems = _collect_flags(
        missing_conversation="section.conv_id IS NULL",
        missing_turn="section.part IS NULL",
        crowded_turns="pieces IS NOT NULL",
    )
    problems = F.array_sort(
        F.array_union(section_problems, F.flatten("events.problems"))
    )
    return grouped_df.withColumn("problems", problems).selectExpr(
        "section.*",
        "piece",
        "bigint(size(array_compact(events.json))) AS n_messages",
        "aggregate(events.n_calls, 0L, (total, it) -> total + it) AS n_calls",
        "size(problems) = 0 AS valid",
        "problems",
        """concat('{"messages":[', array_join(events.json, ','), ']}') AS chat""",
    )
