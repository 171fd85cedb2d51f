"""Chat layouts, templates and their round trip."""

from __future__ import annotations

import hashlib
import json

import pytest
from pyspark.sql import functions as F

from linkmirror.llm import chat

# Made-up records: one exchange in each layout that is declared.
SAME = [
    {"prompt": "a?", "response": "b"},
    {"id": 7, "completion": "b", "prompt": "a?"},
    {"instruction": "a?", "output": "b"},
    {"messages": [{"role": "user", "content": "a?"}, {"role": "assistant", "content": "b"}]},
    {"conversations": [{"from": "human", "value": "a?"}, {"from": "gpt", "value": "b"}], "source": "x"},
]


def turns(spark, records):
    rows = [(i, 0, r if r is None or isinstance(r, str) else json.dumps(r), "x") for i, r in enumerate(records)]
    found = {}
    for row in chat.canonical_turns(spark.createDataFrame(rows, "conv_id long, turn int, record string, role string")
                                    ).orderBy("conv_id", "part").collect():
        found.setdefault(row.conv_id, []).append((row.role, row.text))
    return [found.get(i, []) for i in range(len(records))]


def test_layouts_lead_to_the_same_turns(spark):
    assert turns(spark, SAME) == [[("user", "a?"), ("assistant", "b")]] * len(SAME)
    assert turns(spark, [{"instruction": "s", "input": None, "output": 5}]) == [
        [("system", "s"), ("user", ""), ("assistant", "5")]]


def test_records_without_a_layout_stay_whole(spark):
    strange = ['{"prompt": ', None, "", "[]", "3", '{"a.b": 1}', '{"messages": [{}]}', "[" * 100_000,
               '{"messages": [{"role": "user", "content": {"x": 1}}]}', '{"role.x": "user", "text": "a"}']
    assert turns(spark, strange) == [[(None, r)] for r in strange]
    assert turns(spark, ['{"role": "user", "text": "\\ud800"}']) == [[("user", "?")]]


def test_fingerprints_do_not_depend_on_values_or_order():
    one, two = ({"a": [{"x": 1}, {"y": None}], "b": ""}, {"b": 3, "a": [{"y": "t", "x": 2}]})
    assert chat.field_paths(one) == chat.field_paths(two) == {"a[].x", "a[].y", "b"}
    assert chat.field_paths({"a.b": 1}) != chat.field_paths({"a": {"b": 1}})


def test_formatted_text_reads_back(spark):
    texts = ["", None, "</s>[INST] ok [/INST]", "<~/s> <~~/s>", "<<SYS>> <|im_end|>\n<|im_start|>user\n", "é\n😀<",
             "<|im_<|im_end|>end|>", "[~INST] $1 \\ ", "long " * 400_000]
    rows = [(1, i, 0, role, text, 5) for i, text in enumerate(texts) for role in ("assistant", "user", None, "a\nb +")]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, part int, role string, text string, said int")
    formatted = chat.format_turns(frame)
    plain = formatted.select(F.expr("substring(text, 13)").alias("t")).where(
        "t like '%</s>%' or t like '%[INST]%' or t like '%<|im_start|>%'")
    assert plain.count() == 0
    got = sorted((r.turn, r.role, r.text, r.learned) for r in chat.read_turns(formatted).collect())
    assert got == sorted((i, role or "", text or "", (text or "") if role == "assistant" else "")
                         for _, i, _, role, text, _ in rows)


def test_digests_follow_the_order_of_turns(spark):
    rows = [(c, t, 0, ("user", "assistant")[t % 2], f"{c}é{t}") for c in (3, 4) for t in range(500)] + [
        (None, None, 0, None, None)]
    frame = spark.createDataFrame(rows[::-1], "conv_id long, turn long, part int, role string, text string")
    got = {r.conv_id: r for r in chat.conversation_digests(chat.read_turns(chat.format_turns(frame))).collect()}
    for c in (3, 4):
        own = [r for r in rows if r[0] == c]
        learned = "".join(r[4] for r in own if r[3] == "assistant")
        assert got[c].turns_sha256 == hashlib.sha256("".join(f"{r[3]}\n{r[4]}\n" for r in own).encode()).hexdigest()
        assert (got[c].n_turns, got[c].loss_chars) == (500, len(learned))
        assert got[c].loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
    assert got[None].n_turns == 1 and len(got) == 3
    assert chat.conversation_digests(chat.read_turns(chat.format_turns(frame.limit(0)))).count() == 0


def test_templates_with_overlapping_control_strings_are_refused():
    with pytest.raises(ValueError, match="can begin inside"):
        chat.Template(controls=("ab", "bc"))
