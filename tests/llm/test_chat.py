"""Test chat formatting with hand-written cases and round trips. All chat turns are synthetic."""

import json
import random

from pyspark.sql.functions import col

from hopweave.llm import chat
from hopweave.llm.chat import (
    MessageArray,
    normalize_turns,
    format_chats,
    profile_schemas,
)
from hopweave.operators.relational import create_small_table
from tests.helpers import assert_rows
from tests.llm.support import python_plan_nodes, with_clashing_columns

EXCHANGE = [("user", "Q"), ("assistant", "A")]


def record_table(spark, rows):
    serialized_rows = [
        (*key, json.dumps(record) if isinstance(record, dict) else record)
        for *key, record in rows
    ]
    return create_small_table(
        spark, serialized_rows, "conv_id BIGINT, position BIGINT, record STRING"
    )


def messages(*turns):
    return {"messages": [{"role": role, "content": text} for role, text in turns]}


def parse_formatted_chats(formatted_df):
    text = col("text")
    return formatted_df.select(
        "conv_id",
        "part",
        chat.parse_chat(text),
        chat.extract_masked_texts(text, col("loss_spans")),
    )


def test_normalizes_every_layout_to_canonical_turns(spark):
    parts = [
        {"type": "text", "text": "Q"},
        {"type": "image"},
        {"type": "text", "text": "?"},
    ]
    cases = [
        (
            messages(*EXCHANGE) | {"prompt": "x", "meta": {"tags": [1]}},
            "messages",
            EXCHANGE,
        ),
        (
            messages(("user", parts), (None, None)),
            "messages",
            [("user", "Q?"), ("", "")],
        ),
        (
            {
                "conversations": [
                    {"from": "human", "value": "Q"},
                    {"value": "A", "from": "gpt"},
                ]
            },
            "conversations",
            EXCHANGE,
        ),
        (
            {"contents": [{"role": "model", "parts": [{"text": "A"}]}]},
            "contents",
            EXCHANGE[1:],
        ),
        ({"instruction": "Q", "input": "", "output": "A"}, "instruction", EXCHANGE),
        (
            {"instruction": "Q", "context": "C", "response": 7},
            "context",
            [("user", "Q\n\nC"), ("assistant", "7")],
        ),
        (
            {"system": "S", "prompt": "Q", "completion": "A"},
            "completion",
            [("system", "S"), *EXCHANGE],
        ),
        ({"system": None, "question": "Q", "answer": None}, "question", EXCHANGE[:1]),
        *(
            (record, None, [])
            for record in (
                {"prompt": "Q"},
                {"messages": []},
                {},
                "[1]",
                "{oops",
                "",
                None,
            )
        ),
    ]
    records_df = record_table(spark, [(n, 0, case[0]) for n, case in enumerate(cases)])
    normalized_df = normalize_turns(with_clashing_columns(records_df))
    assert not python_plan_nodes(normalized_df)
    assert_rows(normalized_df, [(n, 0, *case[1:]) for n, case in enumerate(cases)])


def test_fingerprint_depends_only_on_paths_and_custom_layouts_are_supported(spark):
    logs = [
        [{"who": "me", "said": {"text": "a"}}],
        [{"said": {"text": "b"}}, {"who": "you"}],
    ]
    records_df = record_table(
        spark, [(n, 0, {"data": {"log": log}}) for n, log in enumerate(logs)]
    )
    paths = [
        "data",
        "data.log",
        "data.log[]",
        "data.log[].said",
        "data.log[].said.text",
        "data.log[].who",
    ]
    assert_rows(profile_schemas(records_df).drop("fingerprint"), [(paths, 2, None)])
    custom_layouts = {
        "log": [MessageArray("data.log", "who", "said.text", {"me": "user"})]
    }
    turns_df = normalize_turns(records_df, custom_layouts).select("conv_id", "turns")
    assert_rows(turns_df, [(0, [("user", "a")]), (1, [("", "b"), ("you", "")])])


def test_applies_chat_template_and_loss_mask(spark):
    records_df = record_table(
        spark, [(1, 0, messages(("user", "é<|x"), ("assistant", "\N{GRINNING FACE}!")))]
    )
    expected_text = "<|im_start|>user\né<\\|x<|im_end|>\n"
    expected_text += "<|im_start|>assistant\n\N{GRINNING FACE}!<|im_end|>\n"
    formatted_df = format_chats(normalize_turns(records_df))
    assert not python_plan_nodes(formatted_df)
    assert_rows(formatted_df, [(1, 0, expected_text, [(55, 57)])])


def test_special_tokens_in_texts_and_roles_round_trip(spark):
    rng = random.Random(1)
    fragments = [
        "<",
        "|",
        "\\",
        ">",
        "\n",
        "%",
        "+",
        " ",
        chat.TURN_START,
        chat.TURN_END,
        "assistant",
    ]

    def random_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    conversations = [
        [
            (rng.choice(["assistant", random_text()]), random_text())
            for _ in range(1 + n % 5)
        ]
        for n in range(300)
    ]
    conversations.append([("assistant", "<|" * 1_000_000)])
    records_df = record_table(
        spark, [(n, 0, messages(*turns)) for n, turns in enumerate(conversations)]
    )
    expected = [
        (n, 0, turns, [text for role, text in turns if role == "assistant"])
        for n, turns in enumerate(conversations)
    ]
    assert_rows(
        parse_formatted_chats(format_chats(normalize_turns(records_df))), expected
    )


def test_splits_long_conversations_and_breaks_ties_deterministically(cramped):
    turns = [("assistant", str(n)) for n in range(250)]
    rows = [(1, n, messages(turn)) for n, turn in enumerate(turns)][::-1]
    rows += [
        (None, position, messages(("user", text)))
        for position, text in ((None, "a"), (5, "c"), (5, "b"), (5, "b"))
    ]
    formatted_df = format_chats(
        normalize_turns(record_table(cramped, [*rows, (2, 0, None)])),
        turns_per_part=100,
    )
    expected_parts = [
        (1, n, turns[100 * n :][:100], [text for _, text in turns[100 * n :][:100]])
        for n in range(3)
    ]
    assert_rows(
        parse_formatted_chats(formatted_df),
        [*expected_parts, (None, 0, [("user", text) for text in "bbca"], [])],
    )


def test_empty_input_returns_no_rows(spark):
    assert format_chats(normalize_turns(record_table(spark, []))).isEmpty()
