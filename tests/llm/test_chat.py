"""Test chat layouts and templates. All conversations are synthetic."""

from __future__ import annotations

import json
import random
import re

import pytest
from pyspark.sql.functions import lit, parse_json, sort_array

from tests.comparing import assert_rows_equal
from tillroll.llm.chat_layouts import (
    field_paths,
)

EXPECTED_TURNS = [("user", "Hi"), ("assistant", "Hello")]
CONTENT_PARTS = [{"text": "Look"}, {"image": {"url": "cat.png"}}, {"text": "here"}]
RECORDS = [
    (
        {"response": "Hello", "prompt": "Hi", "meta": {"tags": [1]}},
        "prompt_response",
        EXPECTED_TURNS,
    ),
    (
        {"prompt": "Hi", "completion": "Hello", "system": ""},
        "prompt_completion",
        EXPECTED_TURNS,
    ),
    (
        {"question": None, "answer": 42},
        "question_answer",
        [("user", ""), ("assistant", "42")],
    ),
    ({"instruction": "Hi", "output": "Hello"}, "instruction", EXPECTED_TURNS),
    (
        {"system": "Be brief", "instruction": "Add", "input": "1, 2", "output": "3"},
        "instruction",
        [("system", "Be brief"), ("user", "Add\n\n1, 2"), ("assistant", "3")],
    ),
    (
        {
            "messages": [
                {"role": "user", "content": "Hi", "name": "A"},
                {"role": "tool"},
            ]
        },
        "messages",
        [("user", "Hi"), ("tool", "")],
    ),
    (
        {
            "conversations": [
                {"from": "human", "value": "Hi"},
                {"from": "gpt", "value": "Hello"},
            ]
        },
        "from_value",
        EXPECTED_TURNS,
    ),
    (
        {
            "dialog": {
                "turns": [
                    {"author": {"role": r}, "body": {"text": t}}
                    for r, t in EXPECTED_TURNS
                ]
            }
        },
        "nested_dialog",
        EXPECTED_TURNS,
    ),
    (
        {"instruction": "Sum up", "context": "A tale", "response": "Short"},
        "instruction_response",
        [("user", "Sum up\n\nA tale"), ("assistant", "Short")],
    ),
    (
        {"system_prompt": "Be brief", "question": "Hi", "response": "Hello"},
        "question_response",
        [("system", "Be brief"), *EXPECTED_TURNS],
    ),
    (
        {
            "prompt": "Hi",
            "messages": [{"role": r, "content": t} for r, t in EXPECTED_TURNS],
        },
        "messages",
        EXPECTED_TURNS,
    ),
    (
        {"messages": [{"role": "user", "content": CONTENT_PARTS}]},
        "message_pieces",
        [("user", "Look\nhere")],
    ),
    (
        {
            "messages": [
                {"role": "user", "content": CONTENT_PARTS},
                {"role": "tool", "content": "[1]"},
            ]
        },
        "message_pieces",
        [("user", "Look\nhere"), ("tool", "[1]")],
    ),
    ({"prompt": "Hi"}, None, None),
    ({"prompt": {"text": "Hi"}, "response": "Hello"}, None, None),
    ({"prompt": "Hi", "response": "Hello", "completion": "Hey"}, None, None),
    ({"messages": []}, None, None),
    ([1, 2], None, None),
]


def turns_to_tuples(turns: list | None) -> list | None:
    return turns and [tuple(turn) for turn in turns]


def test_field_paths_traverses_nested_objects_and_arrays(spark):
    record = parse_json(
        lit('{"a": 1, "b": {"c": null, "d": [{"e": 1}, {"e": 2, "f": 3}]}}')
    )
    paths = spark.range(1).select(sort_array(field_paths(record, 3)))
    assert_rows_equal(paths, [(["a", "b.c", "b.d[].e", "b.d[].f"],)])
