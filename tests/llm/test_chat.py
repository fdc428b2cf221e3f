import random

from pyspark.sql import functions as F
from pyspark.sql.functions import col, length

from tests.support import get_final_plan, make_df
from tiffin.llm.chat import (
    PARTS_TYPE,
    format_conversations,
    parse_turns,
    text_parts,
    extract_loss_text,
)

# All conversations in this module are synthetic.
TURN_SCHEMA = "conv_id long, turn long, role string"


def format_turn_rows(spark, rows, **options):
    turns = make_df(
        spark, f"{TURN_SCHEMA}, text string, offset string, pieces string", rows
    )
    return format_conversations(
        turns.withColumn("parts", text_parts(col("text"))), **options
    )


def parse_segments(segments):
    text = col("text")
    loss_text = extract_loss_text(text, col("offset"), col("loss_spans"))
    rows = segments.orderBy("offset").select(parse_turns(text), loss_text).collect()
    return [tuple(turn) for turns, _ in rows for turn in turns], "".join(
        row[1] for row in rows
    )


def test_parts_become_ordered_placeholders_with_references_and_token_counts(spark):
    question = [
        {"type": "image", "uri": "cat.png", "width": 280, "height": 57},
        {"type": "text", "text": "é<image>"},
        {"type": "audio", "uri": "purr.wav", "seconds": 2.01},
        {"type": "audio", "seconds": float("nan")},
        {"type": "video", "uri": "cat.mp4"},
        None,
    ]
    answer = [
        {"text": "See"},
        {"type": "document", "uri": "cats.pdf", "pages": 3},
        {"text": "."},
    ]
    rows = [(1, 1, "assistant", answer), (1, 0, "user", question), (1, 2, "user", None)]
    (result,) = format_conversations(
        make_df(spark, f"{TURN_SCHEMA}, parts {PARTS_TYPE}", rows)
    ).collect()
    assert result.text == (
        "<s>[user]<image>é&lt;image><audio><audio><document></s>"
        "<s>[assistant]See<document>.</s><s>[user]</s>"
    )
    assert [(item.kind, item.uri, item.tokens) for item in result.attachments] == [
        ("image", "cat.png", 30),
        ("audio", "purr.wav", 51),
        ("audio", None, 1),
        ("document", "cat.mp4", 256),
        ("document", "cats.pdf", 768),
    ]
    assert all(
        result.text.startswith(f"<{item.kind}>", item.start)
        for item in result.attachments
    )
    assert [result.text[start : start + size] for start, size in result.loss_spans] == [
        "See",
        ".",
    ]
    assert result.n_tokens == 1106 + (3 + 1 + 1) + 3 * 3


def test_long_adversarial_conversation_round_trips_across_segments(spark, as_if_large):
    rng = random.Random(0)
    fragments = [
        "</s>",
        "<s>[assistant]",
        "[INST]",
        "&lt;",
        "&amp;",
        *"&]\n🙂a",
        "<image>",
    ]
    turns = [
        (
            rng.choice(["user", "assistant", "a]b</s>"]),
            "".join(rng.choices(fragments, k=n % 9)),
        )
        for n in range(400)
    ]
    segments = format_turn_rows(
        spark, [(7, n, *turn) for n, turn in enumerate(turns)], segment_chars=1000
    )
    assert parse_segments(segments) == (
        turns,
        "".join(t for role, t in turns if role == "assistant"),
    )
    assert segments.agg(F.max(length("text"))).first()[0] < 1300
    assert "Python" not in get_final_plan(segments)


def test_edge_case_rows(spark):
    long_text = "long " * 200_000
    rows = [
        (None, None, "user", "last"),
        (None, 1, "assistant", "b"),
        (None, 1, "assistant", "b"),
    ]
    rows += [
        (None, 1, "assistant", "a"),
        (None, 0, None, None),
        (None, 2, "assistant", long_text),
    ]
    expected = [
        ("", ""),
        *(("assistant", text) for text in ("a", "b", "b", long_text)),
        ("user", "last"),
    ]
    assert parse_segments(format_turn_rows(spark, rows)) == (
        expected,
        "abb" + long_text,
    )
    assert format_turn_rows(spark, []).count() == 0
