"""Tests for chat layout parsing and template round trips. All chat turns are synthetic."""

from __future__ import annotations

import json
import random
import re

import pytest
from pyspark.sql.functions import lit

from kerbside.llm import chat
from tests.comparison import assert_rows, get_physical_plan
from tests.llm.corpora import EDGE_CASE_TEXTS, with_conflicting_columns

SAMPLE_TURNS = [("user", "Hi"), ("assistant", "Hello")]
MESSAGES = [{"role": role, "content": text} for role, text in SAMPLE_TURNS]


def records(spark, values):
    texts = [
        json.dumps(value) if isinstance(value, dict) else value for value in values
    ]
    return spark.createDataFrame(
        list(enumerate(texts)), "n int, record string"
    ).coalesce(2)


def convert_and_collect(df, **options):
    rows = chat.with_turns(df, **options).orderBy("n").collect()
    return [(row.layout, row.turns and list(map(tuple, row.turns))) for row in rows]


def test_converts_each_layout_to_canonical_turns(spark):
    speakers = [{"from": "human", "value": "Hi"}, {"from": "gpt", "value": "Hello"}]
    parts = [{"type": "text", "text": "H"}, {"type": "image"}, "i"]
    cases = [
        ({"messages": MESSAGES}, "messages", SAMPLE_TURNS),
        (
            {"conversations": speakers, "system": "Be"},
            "speakers",
            [("system", "Be"), *SAMPLE_TURNS],
        ),
        ({"prompt": "Hi", "completion": "Hello", "system": ""}, "prompt", SAMPLE_TURNS),
        (
            {"question": {"text": "Hi"}, "answer": {"text": "Hello"}},
            "question",
            SAMPLE_TURNS,
        ),
        (
            {"instruction": "Hi", "input": "", "output": "Hello"},
            "instruction",
            SAMPLE_TURNS,
        ),
        (
            {"instruction": "Add", "input": "1 2", "output": 3},
            "instruction",
            [("user", "Add\n\n1 2"), ("assistant", "3")],
        ),
        (
            {"messages": [{"role": "user", "content": parts}, {"content": None}, None]},
            "messages",
            [("user", "Hi"), ("", ""), ("", "")],
        ),
    ]
    assert convert_and_collect(records(spark, [case[0] for case in cases])) == [
        case[1:] for case in cases
    ]


def test_fingerprint_ignores_metadata_nulls_and_field_order(spark):
    plain = {"prompt": "a", "completion": "b"}
    noisy = {
        "meta": {"prompt": [1]},
        "completion": "c",
        "messages": None,
        "prompt": "d",
    }
    result = chat.with_turns(records(spark, [plain, plain, noisy]))
    assert_rows(result.groupBy("fingerprint").count().select("count"), [(3,)])


def test_keeps_and_reports_records_with_unknown_or_ambiguous_layout(spark):
    ambiguous = {"prompt": "a", "completion": "b", "messages": MESSAGES}
    df = records(
        spark, [None, "", "{broken", "[1]", {"talk": [{"who": {"id": 1}}]}, ambiguous]
    )
    assert convert_and_collect(df) == [(None, None)] * 6
    paths = [
        "completion",
        "messages",
        "messages[].content",
        "messages[].role",
        "prompt",
    ]
    expected = [([], 4), (["talk", "talk[].who", "talk[].who.id"], 1), (paths, 1)]
    assert_rows(chat.find_unknown_layouts(df), expected)


def test_supports_struct_columns_and_custom_layouts(spark):
    df = spark.sql(
        "SELECT 0 AS n, named_struct('log', named_struct('lines', array("
        "named_struct('who', named_struct('name', 'caller'), 'said', 'Hi')))) AS record"
    )
    layouts = {
        "log": [chat.TurnList("log.lines", "who.name", "said", {"caller": "user"})]
    }
    assert convert_and_collect(df, layouts=layouts) == [("log", [("user", "Hi")])]
    with pytest.raises(ValueError, match="both read"):
        chat.with_turns(df, layouts={**layouts, "twin": layouts["log"]})


@pytest.mark.parametrize(
    "template", [chat.ChatTemplate(), chat.ChatTemplate("[R]", "[T]", "[E]", ["</s>"])]
)
def test_adversarial_text_round_trips_without_turn_injection(spark, template):
    rng = random.Random(1)
    fragments = [*template[:3], *template.reserved, *"\\\n<[🙂a", "/s>", "$1", "<\\/s>"]

    def random_text():
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    chats = [
        [
            (rng.choice(["user", "assistant", random_text()]), random_text())
            for _ in range(rng.randrange(5))
        ]
        for _ in range(300)
    ]
    chats += [[("assistant", text) for text in EDGE_CASE_TEXTS]]
    chats += [[(None, "long " * 400_000)], SAMPLE_TURNS * 30_000]
    df = spark.createDataFrame(
        [(turns,) for turns in chats], f"turns {chat.TURNS_SCHEMA}"
    ).coalesce(2)
    result = chat.apply_chat_template(df, template).select(
        "*",
        chat.parse_formatted("formatted", template),
        chat.extract_loss_texts(template),
    )
    for turns, formatted, spans, parsed, loss_texts in result.collect():
        expected = [(role or "", text or "") for role, text in turns]
        assert list(map(tuple, parsed)) == expected
        assert loss_texts == [text for role, text in expected if role == "assistant"]
        span_texts = (formatted[span.start : span.end] for span in spans)
        assert [re.sub(r"(?s)\\(.)", r"\1", text) for text in span_texts] == loss_texts
        assert [formatted.count(marker) for marker in template[:3]] == [len(turns)] * 3
        assert not any(reserved in formatted for reserved in template.reserved)


def test_rejects_template_that_cannot_round_trip():
    with pytest.raises(ValueError, match="control strings"):
        chat.ChatTemplate(end="###").escape(lit(""))


def test_handles_empty_input_and_column_conflicts_without_shuffle_or_udfs(spark):
    assert chat.apply_chat_template(chat.with_turns(records(spark, []))).count() == 0
    df = with_conflicting_columns(records(spark, [{"messages": MESSAGES}, None]))
    result = chat.apply_chat_template(chat.with_turns(df.withColumn("turns", lit(1))))
    text = "<|role|>user<|text|>Hi</s><|role|>assistant<|text|>Hello</s>"
    span = {"start": 51, "end": 56, "byte_start": 51, "byte_end": 56}
    expected = [(text, [span], "mine"), (None, None, "mine")]
    assert_rows(result.select("formatted", "loss_spans", "start"), expected)
    assert not re.search("Exchange|Python|Arrow", get_physical_plan(result))
