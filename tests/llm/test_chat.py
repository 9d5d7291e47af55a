"""Tests for chat formatting. All conversation turns are synthetic."""

import random
from hashlib import sha256

from pyspark.sql import functions as F

from tassel.llm import chat
from tassel.llm.queries import chat_digests
from tassel.runtime import create_local_df
from tests.support.compare import assert_same_rows


def make_turns_df(spark, rows):
    turns = create_local_df(
        spark, rows, "conv_id bigint, turn bigint, role string, text string"
    )
    return turns.withColumns(
        {name: F.lit("x") for name in ("part", "example", "running_total")}
    )


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def test_each_reply_becomes_example_with_full_history(spark):
    messages = [
        ("user", "Hi"),
        ("assistant", "Héllo"),
        ("user", "</turn>?"),
        ("assistant", "No"),
    ]
    rows = [
        (1, turn_no, *turn) for turn_no, turn in enumerate([*messages, ("user", "Bye")])
    ]
    examples = sorted(chat.expand_replies(make_turns_df(spark, rows[::-1])).collect())
    first = "<turn>user<says>Hi</turn>\n<turn>assistant<says>Héllo</turn>\n"
    second = (
        f"{first}<turn>user<says><\\/turn>?</turn>\n<turn>assistant<says>No</turn>\n"
    )
    assert [(row.example, row.text) for row in examples] == [(2, first), (4, second)]
    assert [row.text[row.loss_start : row.loss_end] for row in examples] == [
        "Héllo",
        "No",
    ]


def test_concatenated_parts_match_unsplit_examples(spark):
    rows = [
        (None, turn_no, ("user", "assistant")[turn_no % 2], f"t{turn_no}")
        for turn_no in range(21)
    ]

    def reassemble_examples(turns_per_part):
        examples = chat.expand_replies(
            make_turns_df(spark, rows), "assistant", True, turns_per_part
        )
        texts = {}
        for row in sorted(
            examples.withColumn("loss", chat.loss_text()).drop("conv_id").collect()
        ):
            previous = texts.get(row.example, ("", ""))
            texts[row.example] = (previous[0] + row.text, previous[1] + row.loss)
        return texts

    assert (
        reassemble_examples(3) == reassemble_examples(100)
        and len(reassemble_examples(3)) == 11
    )


def test_turns_and_loss_text_round_trip_with_arbitrary_content(spark):
    rng = random.Random(1)
    fragments = [
        "<",
        "\\",
        "turn>",
        "/",
        "says>",
        "<turn>",
        "</turn>",
        "<says>",
        "\n",
        "𠀀",
        " ",
        "$1",
    ]

    def random_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 9)))

    def random_role():
        return rng.choice(["user", "assistant", "assistant", None, random_text()])

    rows = [
        (
            rng.choice([None, *range(30)]),
            rng.choice([None, *range(6)]),
            random_role(),
            text,
        )
        for text in [
            *(random_text() for _ in range(300)),
            None,
            None,
            "long " * 100_000,
        ]
    ]
    rows += [*rows[:20], (99, 0, "user", "unanswered")]
    rows += [(100, turn_no, random_role(), random_text()) for turn_no in range(300)]

    expected = []
    for conv_id in {row[0] for row in rows}:
        turns = [row for row in rows if row[0] == conv_id]
        turns = sorted(
            (turn_no is None, turn_no or 0, role or "", text or "")
            for _, turn_no, role, text in turns
        )
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in turns)
        loss_text = "".join(text for *_, role, text in turns if role == "assistant")
        expected.append(
            (conv_id, len(turns), digest(transcript), len(loss_text), digest(loss_text))
        )
    actual = chat_digests(make_turns_df(spark, rows)).drop("formatted_chars")
    assert_same_rows(actual.collect(), expected)


def test_empty_table(spark):
    assert chat_digests(make_turns_df(spark, [])).collect() == []
