"""Tests for chat layout detection and template round trips. All chats are synthetic."""

import json
import random
import re

import pytest
from pyspark.sql.functions import col, lit, parse_json, struct, to_json

from motecast.llm.chat import (
    Layout,
    Template,
    Turn,
    field_paths,
    format_chats,
    aggregate_turns,
)
from motecast.scratch import create_local_table
from tests.llm.corpus import collect_by_id, with_clashing_columns

SINGLE_TURN_CHAT = [("user", "Q"), ("assistant", "A")]


def messages(turns):
    return {"messages": [{"role": role, "content": text} for role, text in turns]}


def create_records_df(spark, records):
    texts = [
        json.dumps(record) if isinstance(record, dict) else record for record in records
    ]
    return create_local_table(spark, [(text,) for text in texts], "record string")


def test_each_layout_is_normalized_to_canonical_turns(spark):
    speaker_turns = [
        {"value": "Q", "from": "human"},
        {"from": "gpt", "value": "A", "weight": 1},
    ]
    cases = [
        (messages(SINGLE_TURN_CHAT), "messages", SINGLE_TURN_CHAT),
        (
            {
                "id": {"a": [1]},
                "prompt": "Q",
                "output": None,
                **messages(SINGLE_TURN_CHAT),
            },
            "messages",
            SINGLE_TURN_CHAT,
        ),
        (
            messages([("user", [{"text": "Q"}, {"text": "?"}]), (None, None)]),
            "messages",
            [("user", "Q?"), ("", "")],
        ),
        (
            {"conversations": speaker_turns, "system": "S"},
            "speakers",
            [("system", "S"), *SINGLE_TURN_CHAT],
        ),
        (
            {"instruction": "Q", "input": "", "output": "A"},
            "instruction",
            SINGLE_TURN_CHAT,
        ),
        (
            {"instruction": "Q", "context": "C", "response": "A"},
            "context",
            [("user", "Q\n\nC"), SINGLE_TURN_CHAT[1]],
        ),
        ({"completion": "A", "prompt": "Q"}, "completion", SINGLE_TURN_CHAT),
        (
            {"question": '["Q"]', "answer": 42},
            "question",
            [("user", '["Q"]'), ("assistant", "42")],
        ),
        *(
            (invalid_record, None, None)
            for invalid_record in (
                {"prompt": "Q"},
                {"messages": []},
                {},
                "[1]",
                "{cut",
                "",
                None,
            )
        ),
    ]
    rows = format_chats(create_records_df(spark, [case[0] for case in cases])).collect()
    assert [(row.layout, row.turns) for row in rows] == [case[1:] for case in cases]
    assert [row.formatted is None for row in rows] == [
        case[1] is None for case in cases
    ]


def test_field_paths_traverses_nested_objects_and_arrays(spark):
    df = create_records_df(
        spark, [{"a": [{"b": 1}, {"c": {"too": "deep"}}], "d": {"e": "x", "f": None}}]
    )
    paths = df.select(field_paths(parse_json("record"), depth=3)).first()[0]
    assert sorted(paths) == ["a", "a[]", "a[].b", "a[].c", "d", "d.e"]


def test_custom_nested_layout_can_be_defined_declaratively(spark):
    layout = Layout(
        "ticket", [Turn("user", "ticket.body"), Turn("assistant", "ticket.reply.text")]
    )
    df = spark.sql(
        "SELECT struct(struct('Q' AS body, struct('A' AS text) AS reply) AS ticket) AS record"
    )
    template = Template("<s>", "[/INST]", "</s>", trains_turn_end=True)
    row = format_chats(df, template=template, layouts=[layout]).first()
    assert row.formatted == "<s>user[/INST]Q</s><s>assistant[/INST]A</s>"
    assert [segment.text for segment in row.segments if segment.loss] == ["A", "</s>"]


def test_control_token_escaping_round_trips_and_loss_covers_only_assistant_text(spark):
    template, rng = Template(), random.Random(0)
    fragments = [
        *template.controls,
        template.role_end,
        "\\",
        "\\\\",
        "<",
        "<\\",
        "|eot_id|>",
        "\n",
        "$1",
        "é😀",
        " ",
    ]

    def generate_text():
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    chats = [
        [
            (rng.choice(["user", "assistant", generate_text()]), generate_text())
            for _ in range(1 + n % 5)
        ]
        for n in range(300)
    ]
    chats += [[("assistant", "long </s> " * 200_000)], SINGLE_TURN_CHAT * 5000]
    formatted_df = format_chats(create_records_df(spark, map(messages, chats)))
    result = formatted_df.select(
        "formatted",
        template.parse(col("formatted")),
        template.trained_text(col("segments")),
    )
    for turns, (text, parsed_turns, trained_text) in zip(
        chats, result.collect(), strict=True
    ):
        assert parsed_turns == turns
        assert trained_text == "".join(
            content for role, content in turns if role == "assistant"
        )
        assert [text.count(token) for token in template.controls] == [
            len(turns)
        ] * 3 + [0] * len(template.reserved)


def test_aggregate_turns_orders_rows_with_nulls_ties_and_duplicates(spark):
    rows = [
        (1, None, "user", "z"),
        (1, 2, "user", "b"),
        (1, 2, "user", "a"),
        (1, 2, "user", "a"),
        (1, 0, None, None),
    ]
    df = create_local_table(
        spark,
        [*rows, (None, 0, "user", "lost")],
        "conv_id long, turn long, role string, text string",
    )
    expected_turns = [
        ("", ""),
        ("user", "a"),
        ("user", "a"),
        ("user", "b"),
        ("user", "z"),
    ]
    assert collect_by_id(aggregate_turns(with_clashing_columns(df))) == {
        1: (expected_turns,)
    }
    assert aggregate_turns(df.limit(0)).collect() == []


def test_formatting_preserves_other_columns_without_python_udfs_or_shuffle(
    spark, capsys
):
    df = spark.range(2).select(
        to_json(struct(col("id").alias("prompt"), lit("A").alias("completion")))
    )
    formatted_df = format_chats(
        with_clashing_columns(df.toDF("record").withColumn("Turns", lit(0)))
    )
    assert [(row.row, len(row.turns)) for row in formatted_df.collect()] == [
        ("extra", 2)
    ] * 2
    formatted_df.explain()
    assert not re.search("Python|Pandas|Arrow|Exchange", capsys.readouterr().out)
    assert format_chats(create_records_df(spark, [])).collect() == []


def test_template_rejects_self_overlapping_marker():
    with pytest.raises(ValueError, match="recur"):
        Template(turn_end="###")
