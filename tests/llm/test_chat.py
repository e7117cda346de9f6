"""All chat turns in this file are synthetic test data."""

import hashlib
import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from haulbook.llm.chat_events import (
    EVENT_KINDS,
    audit_formatted,
    format_conversations,
    turns_as_events,
)
from haulbook.llm.chat_template import ChatTemplate
from tests.llm.corpus import generate_prose, to_tuples, with_conflicting_columns
from tests.support import make_df

EVENT_SCHEMA = (
    "conv_id bigint, seq bigint, turn bigint, kind string, role string, text string"
)
TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
TEMPLATE = ChatTemplate()

FRAGMENTS = [*TEMPLATE.controls, *"\\<[/]é\n", "/s>", "s>", "INST]", "SYS>>"]
adversarial_texts = st.lists(st.sampled_from(FRAGMENTS)).map("".join)


def replay_events(events: list[tuple]) -> list[tuple]:
    """Apply one conversation's events in order and return its final turns, without splitting it into parts."""

    def sort_key(event: tuple) -> tuple:
        _, seq, turn, kind, role, text = event
        return (
            seq is None,
            seq or 0,
            turn,
            EVENT_KINDS.index(kind),
            role or "",
            text or "",
        )

    turns = {}
    for _, _, turn, kind, role, text in sorted(set(events), key=sort_key):
        old_role, old_text = turns.get(turn, ("", ""))
        turns[turn] = (
            role or old_role,
            (old_text if kind == "delta" else "") + (text or ""),
        )
        if kind == "regenerate":
            turns = {
                other_turn: message
                for other_turn, message in turns.items()
                if other_turn <= turn
            }
        if kind == "delete":
            del turns[turn]
    return [turns[turn] for turn in sorted(turns)]


@given(
    st.lists(
        st.tuples(
            st.sampled_from(["user", "assistant", "system"]) | adversarial_texts,
            adversarial_texts,
        ),
        max_size=5,
    )
)
def test_template_round_trips_turns_and_escapes_markers(turns):
    formatted, mask = TEMPLATE.render(turns)
    assert list(TEMPLATE.parse(formatted)) == turns
    replies = [text for role, text in turns if role == "assistant"]
    assert [TEMPLATE.unescape(formatted[start:end]) for start, end in mask] == replies
    assert not any(
        marker in TEMPLATE.escape(text)
        for _, text in turns
        for marker in TEMPLATE.controls
    )


def test_rejects_overlapping_markers():
    with pytest.raises(ValueError, match="overlap"):
        ChatTemplate(markers={"user": ("###", "<end>")})


def test_applies_deltas_edits_and_regenerations(spark):
    events = [
        (1, 1, 0, "message", "user", "Helo"),
        (1, 2, 1, "delta", "assistant", "Go"),
        (1, 3, 1, "delta", None, " away"),
        (1, 4, 2, "message", "user", "Rude!"),
        (1, 5, 0, "edit", None, "Hello </s>"),
        (1, 6, 1, "regenerate", None, None),
        (1, 7, 1, "delta", None, "Hi"),
        (1, 7, 1, "delta", None, "Hi"),
        (1, None, 1, "delta", None, "!"),
        (1, 8, None, "message", "user", "no turn"),
        (1, 9, 1, "typing", None, "unknown kind"),
        (1, 9, 1, None, None, "no kind"),
    ]
    formatted_df = format_conversations(
        with_conflicting_columns(make_df(spark, EVENT_SCHEMA, reversed(events)))
    )
    assert to_tuples(formatted_df) == [
        (
            1,
            0,
            "<s>[INST]Hello <\\/s>[/INST][REPLY]Hi!</s>",
            [{"start": 34, "end": 37}],
            1,
        )
    ]


def test_splitting_conversations_into_parts_preserves_text(spark, at_scale):
    rng, event_logs = random.Random(0), {}
    for conv_id in [None, *range(60)]:
        kinds = rng.choices(EVENT_KINDS, [4, 2, 1, 8, 1], k=40)
        seqs = [None, *range(25)]
        event_logs[conv_id] = [
            (
                conv_id,
                rng.choice(seqs),
                rng.randint(-2, 9),
                kind,
                rng.choice([None, "user", "tool"]),
                f"<s>{n}",
            )
            for n, kind in enumerate(kinds)
        ]
    parts_df = format_conversations(
        make_df(spark, EVENT_SCHEMA, sum(event_logs.values(), [])), turns_per_part=2
    )
    texts = dict.fromkeys(event_logs, "")
    for conv_id, _, text, _, n_parts in sorted(
        to_tuples(parts_df), key=lambda row: row[1]
    ):
        texts[conv_id] += text
        assert n_parts == len({int(event[2] / 2) for event in event_logs[conv_id]})
    assert texts == {
        conv_id: TEMPLATE.render(replay_events(events))[0]
        for conv_id, events in event_logs.items()
    }


def test_turns_round_trip_with_nulls_duplicates_and_long_text(spark):
    long_text = generate_prose("long", 100_000)
    rows = [
        (0, None, "a"),
        (1, "assistant", "é[INST]"),
        (1, "assistant", "é[INST]"),
        (1, "user", None),
    ]
    rows.append((None, "assistant", long_text))
    turns_df = make_df(spark, TURN_SCHEMA, [(4, *row) for row in rows[::-1]])
    (audit,) = audit_formatted(
        format_conversations(turns_as_events(turns_df), turns_per_part=2)
    ).collect()
    turns_text = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in rows)
    assert (audit.n_turns, audit.turns_sha256) == (
        5,
        hashlib.sha256(turns_text.encode()).hexdigest(),
    )
    loss_text = "é[INST]" * 2 + long_text
    assert (audit.loss_chars, audit.loss_sha256) == (
        len(loss_text),
        hashlib.sha256(loss_text.encode()).hexdigest(),
    )


def test_renumbers_turns_unless_consecutive_from_zero(spark, either_scale):
    input_turns = {
        1: [0, 1, 2],
        2: [1, 2, 3],
        3: [0, 0, 2],
        4: [-(2**63), 5, 2**63 - 1],
        5: [None],
        6: [0],
        None: [0, 2],
    }
    rows = [
        (conv_id, turn, "user", str(i))
        for conv_id, turns in input_turns.items()
        for i, turn in enumerate(turns)
    ]
    events_df = turns_as_events(make_df(spark, TURN_SCHEMA, rows[::-1]))
    expected = {
        (conv_id, text): int(text) + (conv_id not in (1, 6))
        for conv_id, _, _, text in rows
    }
    assert {
        (event.conv_id, event.text): event.turn for event in events_df.collect()
    } == expected

    audits = audit_formatted(
        format_conversations(events_df, turns_per_part=2)
    ).collect()
    assert len(audits) == len(input_turns)
    for audit in audits:
        turns_text = "".join(
            f"user\n{i}\n" for i in range(len(input_turns[audit.conv_id]))
        )
        assert audit.turns_sha256 == hashlib.sha256(turns_text.encode()).hexdigest()


def test_empty_table(spark):
    assert (
        audit_formatted(
            format_conversations(make_df(spark, EVENT_SCHEMA, []))
        ).collect()
        == []
    )
    assert turns_as_events(make_df(spark, TURN_SCHEMA, [])).collect() == []
