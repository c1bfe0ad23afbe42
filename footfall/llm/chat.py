"""Convert chat event logs to training text with a loss mask, using only Spark SQL functions.

A log has one row per event: `conv_id`, the `turn` and `message_id` of the affected message, a
sequence number `seq`, the event `kind`, and a `role` and `text`. The event kinds are:

- `message`, `edit` and `regenerate`: reset the message text to the event's text;
- `delta`: append the event's text;
- `delete`: remove the message until a later event resets it.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_min,
    array_remove,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    floor,
    length,
    lit,
    monotonically_increasing_id,
    replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from footfall.plans.joins import skew_aware_join
from footfall.plans.workspace import materialize

TURNS_PER_PART = 256

_TEXT_RESET_KINDS = ("message", "edit", "regenerate")
_PART_KEY_COLUMNS = ["conv_id", "part"]


@dataclass(frozen=True)
class ChatTemplate:
    """Defines the turn format: `opening`, role, `separator`, text, `closing`.

    When these delimiters or the `reserved` strings appear in a role or text, their first character is escaped
    as a numeric character reference, as in `&#60;/s>`, so that message content cannot inject a turn.
    """

    opening: str = "<s>"
    separator: str = "<|text|>"
    closing: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]")

    def escape(self, text: Column) -> Column:
        """Escape the control strings in `text`."""
        for plain, escaped in self._escapes():
            text = replace(text, lit(plain), lit(escaped))
        return text

    def unescape(self, text: Column) -> Column:
        """Restore the control strings in `text`; the inverse of `escape`."""
        for plain, escaped in reversed(self._escapes()):
            text = replace(text, lit(escaped), lit(plain))
        return text

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into an array of `(role, text)` structs, one per turn."""

        def parse_turn(body: Column) -> Column:
            role = substr(
                substring_index(body, self.separator, 1), lit(len(self.opening) + 1)
            )
            text = substring_index(body, self.separator, -1)
            return struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return transform(
            array_remove(split(formatted, re.escape(self.closing)), ""), parse_turn
        )

    def learned_text(self, formatted: Column, loss_spans: Column) -> Column:
        """Extract, unescape and concatenate the text covered by `loss_spans`."""

        def extract_span(span: Column) -> Column:
            return self.unescape(
                substr(formatted, span["start"] + 1, span["end"] - span["start"])
            )

        return array_join(transform(loss_spans, extract_span), "")

    def _escapes(self) -> list[tuple[str, str]]:
        controls = ("&#", self.opening, self.separator, self.closing, *self.reserved)
        return [(control, f"&#{ord(control[0])};{control[1:]}") for control in controls]


def turns_to_events(turns: DataFrame) -> DataFrame:
    """Convert `(conv_id, turn, role, text)` rows to an event log with one complete message per row.

    Rows in the same turn, including duplicates, become separate messages, ordered by role and then text.
    """
    event_columns = {
        "message_id": monotonically_increasing_id(),
        "seq": lit(0),
        "kind": lit("message"),
    }
    return turns.select("conv_id", "turn", "role", "text").withColumns(event_columns)


def replay_events(events: DataFrame, turns_per_part: int = TURNS_PER_PART) -> DataFrame:
    """Return each message's final state as `(conv_id, part, turn, seq, role, text)`, with its first `seq`.

    The log is shuffled once, by conversation. Long conversations are split into parts of `turns_per_part`
    turns, so no single task or row has to hold an entire conversation.

    Duplicate events are dropped. Events with a null `seq` sort last, and ties are broken by kind, role and
    text. Events of null or unknown kind are ignored. A message takes its last non-null role; a missing
    role or text becomes an empty string. Null is a valid conversation, turn or message key, and null turns
    go in the null part, which sorts last. Other columns are ignored. Empty input produces empty output.
    """
    event = struct(
        col("seq").isNull().alias("unnumbered"), "seq", "kind", "role", "text"
    )
    part = floor(col("turn") / turns_per_part)
    valid_events = events.filter(
        col("kind").isin(*_TEXT_RESET_KINDS, "delta", "delete")
    )
    log = valid_events.select(
        "conv_id", part.alias("part"), "turn", "message_id", event.alias("event")
    ).repartition(*_PART_KEY_COLUMNS)
    histories = log.groupBy(*_PART_KEY_COLUMNS, "turn", "message_id").agg(
        sort_array(collect_set("event")).alias("history")
    )
    replayed = histories.withColumn(
        "state", aggregate("history", _message_state(0, 1, "", True), _apply_event)
    )
    text = array_join(F.slice("history.text", col("state.since"), size("history")), "")
    first_seq = array_min("history.seq").alias("seq")
    return replayed.filter("state.stands").select(
        *_PART_KEY_COLUMNS, "turn", first_seq, "state.role", text.alias("text")
    )


def render_conversations(
    messages: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    target_role: str = "assistant",
) -> DataFrame:
    """Render the messages from `replay_events` as `(conv_id, part, text, loss_spans)`.

    Concatenating the parts in order gives the full conversation. Messages are sorted by turn, `seq`, role and text.
    `loss_spans` holds the `(start, end)` offsets in `text` of each `target_role` message, in code points,
    zero-based and end-exclusive. An empty message has a zero-length span.
    """
    header = concat(
        lit(template.opening), template.escape(col("role")), lit(template.separator)
    )
    turns = messages.withColumns({"head": header, "body": template.escape(col("text"))})
    turn_window = Window.partitionBy(*_PART_KEY_COLUMNS).orderBy(
        "turn", col("seq").asc_nulls_last(), "role", "text"
    )
    turn_length = length("head") + length("body") + len(template.closing)
    end = F.sum(turn_length).over(
        turn_window.rowsBetween(Window.unboundedPreceding, 0)
    ) - len(template.closing)
    rendered_turn = struct(
        (col("end") - length("body")).alias("start"),
        "end",
        (col("role") == target_role).alias("learned"),
        concat("head", "body", lit(template.closing)).alias("text"),
    )
    parts = (
        turns.withColumn("end", end)
        .groupBy(*_PART_KEY_COLUMNS)
        .agg(sort_array(collect_list(rendered_turn)).alias("turns"))
    )
    target_turns = F.filter("turns", lambda turn: turn["learned"])
    spans = transform(target_turns, lambda turn: turn.dropFields("learned", "text"))
    return parts.select(
        *_PART_KEY_COLUMNS,
        array_join("turns.text", "").alias("text"),
        spans.alias("loss_spans"),
    )


def audit(formatted: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Parse the output of `render_conversations` and report sizes and checksums per conversation.

    `turns_sha256` covers each turn's role and text, each followed by a newline; `loss_sha256` covers
    the text in the loss spans. Conversations with only part 0 are hashed in place. Hashing needs its
    input in one row, so all others have their parts collected into one row, which happens only here.
    """
    needs_concat = col("gathered")

    def serialize_turn(turn: Column) -> Column:
        return concat(turn["role"], lit("\n"), turn["text"], lit("\n"))

    def hash_if_single_part(text: Column) -> Column:
        return when(needs_concat, text).otherwise(sha2(text, 256))

    def finalize_hash(field: str) -> Column:
        concatenated = array_join(f"parts.{field}", "")
        return when(needs_concat, sha2(concatenated, 256)).otherwise(concatenated)

    # Spark pushes this filter below the event replay, so only events outside part 0 are rendered twice.
    multipart_ids = (
        formatted.filter(~col("part").eqNullSafe(0)).select("conv_id").distinct()
    )
    parts = formatted.select(*_PART_KEY_COLUMNS, "text", "loss_spans")
    parts = skew_aware_join(
        parts,
        materialize(multipart_ids).withColumn("further", lit(True)),
        ["conv_id"],
        "left",
    ).withColumns(
        {
            "gathered": col("further").isNotNull() | col("conv_id").isNull(),
            "turns": template.parse(col("text")),
            "learned": template.learned_text(col("text"), col("loss_spans")),
        }
    )
    lines = hash_if_single_part(
        array_join(transform("turns", serialize_turn), "")
    ).alias("lines")
    content = struct(
        col("part").isNull().alias("last"),
        "part",
        lines,
        hash_if_single_part(col("learned")).alias("learned"),
    )
    conversations = parts.groupBy("conv_id", needs_concat).agg(
        F.sum(size("turns")).alias("n_turns"),
        F.sum(length("learned")).alias("loss_chars"),
        F.sum(length("text")).alias("formatted_chars"),
        sort_array(collect_list(content)).alias("parts"),
    )
    turns_sha256 = finalize_hash("lines").alias("turns_sha256")
    loss_sha256 = finalize_hash("learned").alias("loss_sha256")
    return conversations.select(
        "conv_id", "n_turns", turns_sha256, "loss_chars", loss_sha256, "formatted_chars"
    )


def _message_state(
    n_events: Column | int,
    reset_pos: Column | int,
    role: Column | str,
    is_active: Column | bool,
) -> Column:
    """Build the message state after `n_events` events. Its text is concatenated once, from event `reset_pos` on."""
    fields = {"seen": n_events, "since": reset_pos, "role": role, "stands": is_active}
    return struct(*(lit(value).alias(name) for name, value in fields.items()))


def _apply_event(state: Column, event: Column) -> Column:
    is_reset = event["kind"].isin(*_TEXT_RESET_KINDS)
    n_events = state["seen"] + 1
    return _message_state(
        n_events,
        when(is_reset, n_events).otherwise(state["since"]),
        coalesce(event["role"], state["role"]),
        is_reset | (state["stands"] & (event["kind"] == "delta")),
    )
