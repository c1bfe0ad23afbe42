"""Detect faults in logged conversations and repair them into valid dialogues with minimum-cost edits.

Spark detects the faults and applies the edits. The edit search in `edit_paths` receives one marker per turn
and no text. A typical conversation is shuffled once, as a single segment. A longer one is sorted across many
tasks and split into segments, each of which computes its cost for every pair of entry and exit states. These
4x4 matrices determine the states at the segment boundaries, so each segment can be repaired independently with
the same result as repairing the whole conversation.
"""

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache, partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_join,
    array_min,
    arrow_udf,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    element_at,
    expr,
    get,
    length,
    lit,
    make_valid_utf8,
    posexplode,
    row_number,
    rtrim,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    transform,
    try_subtract,
    upper,
    when,
    zip_with,
)

from footfall.llm.edit_paths import (
    DOOMED,
    EMPTY,
    END,
    STATES,
    EditCosts,
    EditPaths,
    find_boundary_states,
)
from footfall.llm.tasks import (
    with_computed_columns,
    arrow_schema,
    fingerprint,
    map_batches,
    ship_package,
    store,
    materialization_settings,
    sanitized_text,
)
from footfall.plans.joins import skew_aware_join
from footfall.plans.ranking import number_repeated_rows

SEGMENT_ROWS = 1024

FAULTS = ("blank", "duplicate", "truncated")

_SEGMENT_KEY_COLUMNS = ["conversation", "segment"]
_EDITS_SCHEMA = (
    "cost long, audit string, turns array<struct<source: int, role: string>>"
)
_WHITESPACE = " \t\n\v\f\r"


class ConversationRepair:
    """Validate and repair conversations stored as `(conv_id, turn, role, text)` rows.

    Rows in a conversation are ordered by turn (nulls first), role and text. Each row gets the first fault that
    applies: `blank` if its text is empty or all ASCII whitespace, `duplicate` if an earlier row has the same role
    and text, or `truncated` if its last non-whitespace character is not one of `.!?`. Blank and duplicate rows are
    deleted. Other rows are kept, deleted or reassigned to `user` or `assistant`, and empty turns with those roles
    are inserted, so that the role initials match `(s?(ua)+)?`. The minimum-cost repair is chosen, with ties
    broken by the smallest audit string in ASCII order.

    A null role or text is treated as empty, and long texts are processed in full. Rows with a null `conv_id` form
    one conversation. Other columns are ignored. Empty input gives empty output. Results do not depend on
    `segment_rows`.
    """

    def __init__(
        self,
        turns: DataFrame,
        costs: EditCosts = EditCosts(),
        segment_rows: int = SEGMENT_ROWS,
    ):
        if segment_rows < 1:
            raise ValueError("segment_rows must be at least 1")
        # Wrap the id in a struct to make the join key null-safe.
        conversation = struct("conv_id").alias("conversation")
        role = coalesce(make_valid_utf8("role"), lit(""))
        rows = turns.select(
            conversation, col("turn").cast("long"), role.alias("role"), sanitized_text()
        )
        long_conversations = store(
            rows.groupBy("conversation")
            .count()
            .filter(col("count") > segment_rows)
            .drop("count")
        )
        if long_conversations.isEmpty():
            segments = _segment_by_conversation(rows)
        else:
            short_rows, long_rows = (
                skew_aware_join(rows, long_conversations, ["conversation"], how)
                for how in ("left_anti", "left_semi")
            )
            segments = _segment_by_conversation(short_rows).unionByName(
                _with_boundary_states(
                    _segment_by_row_count(long_rows, segment_rows), costs
                )
            )
        self._segments = store(_repair_segments(segments, costs))

    def report(self) -> DataFrame:
        """Return `(conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit)` for each conversation.

        `gaps` counts the missing turn numbers between the minimum and maximum, and is null only on 64-bit
        overflow. `illegal` counts adjacent row pairs whose role initials are not `su`, `ua` or `au`. `audit`
        lists the edits in order by their first letter: Keep, Rerole, Delete or Insert.
        """
        totals = self._segments.groupBy("conversation").agg(
            *(
                F.sum(name).alias(name)
                for name in ("numbers", *FAULTS, "illegal", "cost")
            ),
            try_subtract(F.max("closes.turn"), F.min("least_turn")).alias("span"),
            sort_array(
                collect_list(struct("segment", "opens", "closes", "audit"))
            ).alias("parts"),
        )
        num_boundaries = size("parts") - 1
        boundary_rows = F.slice("parts.closes", 1, num_boundaries), F.slice(
            "parts.opens", 2, num_boundaries
        )
        double_counted = _count_true(
            zip_with(*boundary_rows, lambda left, right: left["turn"] == right["turn"])
        )
        invalid_boundaries = _count_true(
            zip_with(
                *boundary_rows,
                lambda left, right: _is_invalid_transition(
                    left["initial"], right["initial"]
                ),
            )
        )
        gaps = when(
            col("numbers") > 0, col("span") - (col("numbers") - double_counted - 1)
        ).otherwise(0)
        return totals.select(
            "conversation.conv_id",
            gaps.alias("gaps"),
            *FAULTS,
            (col("illegal") + invalid_boundaries).alias("illegal"),
            "cost",
            array_join("parts.audit", "").alias("audit"),
        )

    def turns(self) -> DataFrame:
        """Return the repaired `(conv_id, turn, role, text)` rows, with turns renumbered from 0."""
        is_whole = col("is_whole")
        segment_window = Window.partitionBy("conversation").orderBy("segment")
        turn_offset = (F.sum("n_turns").over(segment_window) - col("n_turns")).alias(
            "before"
        )
        split_segments = self._segments.filter(~is_whole)
        with_offsets = split_segments.join(
            split_segments.select(*_SEGMENT_KEY_COLUMNS, turn_offset),
            _SEGMENT_KEY_COLUMNS,
        )
        with_offsets = with_offsets.unionByName(
            self._segments.filter(is_whole).withColumn("before", lit(0))
        )
        turns = with_offsets.select(
            "conversation.conv_id", "before", posexplode("turns").alias("at", "said")
        )
        return turns.select(
            "conv_id",
            (col("before") + col("at")).alias("turn"),
            "said.role",
            "said.text",
        )

    def digests(self) -> DataFrame:
        """Return `(conv_id, repaired_sha256)`, hashing the repaired turns as newline-separated `role:text` lines.

        SHA-256 must be computed sequentially, so all segments of a long conversation stream through one task.
        """
        lines = transform(
            "turns", lambda turn: concat(turn["role"], lit(":"), turn["text"])
        )
        texts = self._segments.select(
            *_SEGMENT_KEY_COLUMNS, "is_whole", array_join(lines, "\n").alias("text")
        )
        unsplit_digests = texts.filter("is_whole").select(
            "conversation.conv_id", sha2("text", 256).alias("repaired_sha256")
        )
        split_texts = (
            texts.filter(~col("is_whole"))
            .repartition("conversation")
            .sortWithinPartitions(*_SEGMENT_KEY_COLUMNS)
        )
        return unsplit_digests.union(
            map_batches(
                split_texts,
                _running_digests,
                unsplit_digests.schema.toNullable().toDDL(),
            )
        )


def _segment_by_conversation(rows: DataFrame) -> DataFrame:
    """Group each conversation into a single segment."""
    dedup_window = Window.partitionBy("conversation", "role", "text").orderBy("turn")
    flagged = rows.repartition("conversation").withColumn(
        "row", _row_with_fault(row_number().over(dedup_window) > 1)
    )
    segments = flagged.groupBy("conversation").agg(
        sort_array(collect_list("row")).alias("rows")
    )
    constant_columns = {
        "segment": 0,
        "is_last": True,
        "is_whole": True,
        "entry": EMPTY,
        "exit": EMPTY,
    }
    return segments.withColumns(
        {name: lit(value) for name, value in constant_columns.items()}
    )


def _segment_by_row_count(rows: DataFrame, segment_rows: int) -> DataFrame:
    """Split conversations into segments of up to `segment_rows` rows, despite skew in conversation, turn or text."""
    with materialization_settings(rows.sparkSession):
        numbered = number_repeated_rows(
            rows, ["conversation"], ["turn", "role", "text"]
        )
    numbered = numbered.withColumn(
        "content", fingerprint("role", length("role"), "text")
    )
    occurrences = numbered.groupBy("conversation", "content").agg(
        F.min("seq").alias("first"), F.max("seq").alias("last")
    )
    duplicates = store(occurrences.filter(col("last") > col("first")))
    flagged = skew_aware_join(
        numbered, duplicates, ["conversation", "content"], "left"
    ).select(
        "conversation",
        expr(f"(seq - 1) div {segment_rows}").alias("segment"),
        (col("seq") == col("group_rows")).alias("is_last"),
        _row_with_fault(col("seq") > col("first")).alias("row"),
    )
    aggregations = sort_array(collect_list("row")).alias("rows"), bool_or(
        "is_last"
    ).alias("is_last")
    return store(flagged.groupBy(_SEGMENT_KEY_COLUMNS).agg(*aggregations)).withColumn(
        "is_whole", lit(False)
    )


def _row_with_fault(seen_before: Column) -> Column:
    """Build a struct of the row and its fault that sorts in conversation order."""
    trimmed = rtrim("text", lit(_WHITESPACE))
    is_duplicate = seen_before.eqNullSafe(True)
    is_complete = trimmed.endswith(".") | trimmed.endswith("!") | trimmed.endswith("?")
    fault = (
        when(trimmed == "", "blank")
        .when(is_duplicate, "duplicate")
        .when(~is_complete, "truncated")
    )
    initial = substring("role", 1, 1).alias("initial")
    return struct(
        "turn",
        "role",
        "text",
        is_duplicate.alias("is_repeat"),
        fault.alias("fault"),
        initial,
    )


def _marks() -> Column:
    def encode_row(row: Column) -> Column:
        role = when(row["initial"].isin("s", "u", "a"), row["initial"]).otherwise("o")
        return (
            when(row["fault"].isNull(), role)
            .when(row["fault"] == "truncated", upper(role))
            .otherwise(DOOMED)
        )

    return concat(
        array_join(transform("rows", encode_row), ""),
        when(col("is_last"), END).otherwise(""),
    )


def _with_boundary_states(segments: DataFrame, costs: EditCosts) -> DataFrame:
    """Add each segment's `entry` and `exit` states on its conversation's optimal edit path."""

    def compute_weights(marks: pa.Array) -> list:
        return [
            [
                [
                    EditPaths(segment_marks, entry, costs).short_weights()
                    for entry in STATES
                ]
                for segment_marks in marks.to_pylist()
            ]
        ]

    encoded = segments.select(*_SEGMENT_KEY_COLUMNS, _marks().alias("marks"))
    weights = with_computed_columns(
        encoded, compute_weights, "weights array<array<long>>", source="marks"
    ).drop("marks")
    reversed_weights = weights.repartition("conversation").sortWithinPartitions(
        "conversation", desc("segment")
    )
    schema = (
        f"{segments.select(_SEGMENT_KEY_COLUMNS).schema.toDDL()}, entry int, exit int"
    )
    return segments.join(
        store(map_batches(reversed_weights, _resolve_boundary_states, schema)),
        _SEGMENT_KEY_COLUMNS,
    )


def _repair_segments(segments: DataFrame, costs: EditCosts) -> DataFrame:
    """Return each segment's repaired `turns` and the statistics needed for the report."""

    def build_turn(edit: Column) -> Column:
        row = get("rows", edit["source"])
        role = coalesce(edit["role"], row["role"])
        text = coalesce(row["text"], lit(""))
        return struct(role.alias("role"), text.alias("text"))

    def get_boundary_row(index: int) -> Column:
        return element_at("rows", index).dropFields(
            "role", "text", "is_repeat", "fault"
        )

    @arrow_udf(f"struct<{_EDITS_SCHEMA}>")
    def find_best_edits(
        marks: pa.Array, entry_states: pa.Array, exit_states: pa.Array
    ) -> pa.Array:
        edits = map(
            partial(_find_min_cost_edits, costs),
            marks.to_pylist(),
            entry_states.to_pylist(),
            exit_states.to_pylist(),
        )
        return pa.array(edits, edits_type)

    ship_package(segments.sparkSession)
    edits_type = pa.struct(arrow_schema(_EDITS_SCHEMA))
    num_transitions = size("rows") - 1
    invalid_transitions = zip_with(
        F.slice("rows.initial", 1, num_transitions),
        F.slice("rows.initial", 2, num_transitions),
        _is_invalid_transition,
    )
    return segments.withColumn(
        "edits", find_best_edits(_marks(), "entry", "exit")
    ).select(
        *_SEGMENT_KEY_COLUMNS,
        "is_whole",
        array_min("rows.turn").alias("least_turn"),
        size(array_distinct(array_compact("rows.turn"))).alias("numbers"),
        *(
            _count_true(transform("rows.fault", lit(fault).eqNullSafe)).alias(fault)
            for fault in FAULTS
        ),
        _count_true(invalid_transitions).alias("illegal"),
        get_boundary_row(1).alias("opens"),
        get_boundary_row(-1).alias("closes"),
        "edits.cost",
        "edits.audit",
        size("edits.turns").alias("n_turns"),
        transform("edits.turns", build_turn).alias("turns"),
    )


def _is_invalid_transition(initial: Column, following: Column) -> Column:
    return ~concat(initial, following).isin("su", "ua", "au")


def _count_true(flags: Column) -> Column:
    return size(F.filter(flags, lambda flag: flag))


@lru_cache(maxsize=1024)
def _find_min_cost_edits(
    costs: EditCosts, marks: str, entry: int, exit_state: int
) -> tuple:
    paths = EditPaths(marks, entry, costs)
    return paths.cost(exit_state), paths.audit(exit_state), paths.turns(exit_state)


def _group_by_conversation(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[dict, Iterator[dict]]]:
    return groupby(
        (row for batch in batches for row in batch.to_pylist()),
        itemgetter("conversation"),
    )


def _resolve_boundary_states(batches: Iterable[pa.RecordBatch]) -> Iterator[list]:
    for conversation, segments in _group_by_conversation(batches):
        states = find_boundary_states(segment["weights"] for segment in segments)
        yield [
            [conversation] * (len(states) - 1),
            range(len(states) - 1),
            states[:-1],
            states[1:],
        ]


def _running_digests(batches: Iterable[pa.RecordBatch]) -> Iterator[list]:
    for conversation, segments in _group_by_conversation(batches):
        digest = hashlib.sha256()
        for index, text in enumerate(filter(None, map(itemgetter("text"), segments))):
            digest.update((f"\n{text}" if index else text).encode())
        yield [[conversation["conv_id"]], [digest.hexdigest()]]
