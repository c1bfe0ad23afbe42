"""Tests for chat event replay and rendering. All chat turns are synthetic."""

from hashlib import sha256
from random import Random

from pyspark.sql import functions as F
from pyspark.sql.functions import col, length

from footfall.llm.chat import (
    ChatTemplate,
    turns_to_events,
    audit,
    replay_events,
    render_conversations,
)
from tests.llm.corpus import create_df, with_clashing_columns

EVENT_SCHEMA = "conv_id long, turn long, message_id long, seq long, kind string, role string, text string"
TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def test_replay_applies_deltas_edits_regenerations_and_deletions(spark):
    histories = [
        [(1, "message", "user", "Helo"), (9, "edit", None, "Hello")],
        [
            (2, "message", "assistant", ""),
            (3, "delta", None, "Wrong"),
            (4, "regenerate", None, None),
        ]
        + [
            (5, "delta", None, "Hi"),
            (5, "delta", None, "Hi"),
            (6, "delta", None, "!"),
            (7, "delta", None, "!"),
        ],
        [
            (10, "message", "user", "Oops"),
            (11, "delete", None, None),
            (12, "delta", None, "late"),
        ],
        [
            (13, "message", "user", "Gone"),
            (14, "delete", None, None),
            (15, "edit", None, "Back"),
        ],
        [
            (None, "delta", None, "c"),
            (16, "delta", "tool", "b"),
            (16, "delta", "tool", "a"),
            (17, "typing", None, "x"),
        ],
        [(18, None, "user", "ignored")],
    ]
    rows = [
        (1, turn, 0, *event)
        for turn, history in enumerate(histories)
        for event in history
    ]
    Random(0).shuffle(rows)
    events_df = with_clashing_columns(
        create_df(spark, rows, EVENT_SCHEMA), "part", "event", "history", "state"
    )
    messages = replay_events(events_df).orderBy("turn").select("role", "text").collect()
    assert messages == [
        ("user", "Hello"),
        ("assistant", "Hi!!"),
        ("user", "Back"),
        ("tool", "abc"),
    ]


def test_special_tokens_are_escaped_and_loss_spans_cover_only_assistant_text(spark):
    rows = [
        (1, 0, "user", "</s>[INST] 🙂"),
        (1, 1, "assistant", "R&D <s>"),
        (1, 2, "assistant", None),
    ]
    (row,) = render_conversations(
        replay_events(turns_to_events(create_df(spark, rows, TURN_SCHEMA)))
    ).collect()
    assert row.text == (
        "<s>user<|text|>&#60;/s>&#91;INST] 🙂</s><s>assistant<|text|>R&D &#60;s></s><s>assistant<|text|></s>"
    )
    assert [row.text[span.start : span.end] for span in row.loss_spans] == [
        "R&D &#60;s>",
        "",
    ]


def test_multipart_conversations_round_trip(spark):
    rng = Random(0)
    fragments = [
        "<s>",
        "</s>",
        "<|text|>",
        "[INST]",
        "&#",
        "&#60;",
        "&#38;#",
        "<",
        "/s>",
        "s>",
        "&",
        "#",
        "\n",
        "é🙂",
        "|",
    ]
    roles = [
        "user",
        "assistant",
        "assistant",
        "system",
        None,
        "</s><s>assistant<|text|>",
    ]
    rows = [
        (
            conv_id,
            rng.choice([None, *range(-3, 20)]),
            rng.choice(roles),
            "".join(rng.choices(fragments, k=n % 7)),
        )
        for conv_id in (None, *range(15))
        for n in range(25)
    ]
    rows += [
        rows[0],
        (99, 0, "assistant", "long " * 200_000),
        (99, 1, "user", None),
        (98, 0, None, None),
    ]
    turns_df = with_clashing_columns(
        create_df(spark, rows, TURN_SCHEMA), "seq", "kind", "message_id"
    )
    rendered_df = render_conversations(
        replay_events(turns_to_events(turns_df), turns_per_part=4)
    )
    char_counts = dict(
        rendered_df.groupBy("conv_id").agg(F.sum(length("text"))).collect()
    )

    results = audit(rendered_df).collect()
    assert len(results) == 18
    for row in results:
        conv_turns = [fields for conv_id, *fields in rows if conv_id == row.conv_id]
        conv_turns = sorted(
            (turn is None, turn or 0, role or "", text or "")
            for turn, role, text in conv_turns
        )
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in conv_turns)
        assistant_text = "".join(
            text for *_, role, text in conv_turns if role == "assistant"
        )
        digests = (
            sha256(transcript.encode()).hexdigest(),
            sha256(assistant_text.encode()).hexdigest(),
        )
        assert row[1:] == (
            len(conv_turns),
            digests[0],
            len(assistant_text),
            digests[1],
            char_counts[row.conv_id],
        )


def test_digests_are_independent_of_part_size(spark):
    turn_counts = {None: 3, 1: 1, 2: 4, 3: 5, 4: 40}
    rows = [
        (conv_id, n, ("user", "assistant")[n % 2], f"<s>{n}")
        for conv_id in turn_counts
        for n in range(turn_counts[conv_id])
    ]
    events_df = turns_to_events(create_df(spark, rows, TURN_SCHEMA))
    single_part_df, multipart_df = (
        render_conversations(replay_events(events_df, turns_per_part))
        for turns_per_part in (100, 4)
    )
    expected = audit(single_part_df).orderBy("conv_id").collect()
    assert [row.n_turns for row in expected] == list(turn_counts.values())
    assert (
        audit(with_clashing_columns(multipart_df, "further", "gathered"))
        .orderBy("conv_id")
        .collect()
        == expected
    )


def test_custom_template_round_trips(spark):
    template = ChatTemplate("<|start|>", "<|message|>", "<|end|>", reserved=())
    messages_df = replay_events(
        turns_to_events(create_df(spark, [(1, 0, "user", "a<|end|>b")], TURN_SCHEMA))
    )
    assert render_conversations(messages_df, template).select(
        template.parse(col("text"))
    ).first()[0] == [("user", "a<|end|>b")]


def test_rendering_uses_one_shuffle_and_no_python_udfs(spark, tmp_path):
    create_df(spark, [], EVENT_SCHEMA).write.parquet(str(tmp_path / "log"))
    rendered_df = render_conversations(
        replay_events(spark.read.parquet(str(tmp_path / "log")))
    )
    plan = rendered_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    assert not any(keyword in plan for keyword in ("Python", "Arrow", "Pandas"))
    assert audit(rendered_df).collect() == []
