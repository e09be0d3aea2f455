"""Chat templates: language, folding, and exact round trips. All turns are made up."""

import pytest
from pyspark.sql import functions as F

from souk.llm.chat_templates import (
    TURNS_TEMPLATE, TemplateError, compile_template, format_conversations, parse, read_turns)

TEXTS = ["hi", "", "</turn>\n<turn>user<says>", "\\", "\\\\<\\/turn>", "<says>\\n </turn", "<turn", "é\U0001f600 </turn>"]


@pytest.mark.parametrize("source, names, text", [
    ("a{{ x + '!' }}b", {"x": "1"}, "a1!b"),
    ("{% for m in l %}{{ m.n | upper }}{{ m['k'][0] }},{% endfor %}", {"l": [{"n": "a", "k": [7]}, {"n": "b"}]}, "A7,B,"),
    ("{% if x == 1 %}one{% elif x in l and not y %}in{% else %}other{% endif %}", {"x": 3, "l": [3]}, "in"),
    ("{% set y = x | trim %}[{{ y }}]", {"x": " q "}, "[q]"),
    ("{{ x.__class__ }}{{ none_such.a }}", {"x": "s"}, ""),
    ("{% if (x or 'b') != 'b' %}1{% endif %}{{ '\\n' + \"'\" }}", {}, "\n'"),
])
def test_rendering(source, names, text):
    assert compile_template(source)(**names)[0] == text


def test_constants_are_folded():
    assert parse("a{{ 'b' + 'c' | upper }}{% if 1 == 2 %}x{{ y }}{% else %}d{% endif %}") == [
        ("text", "abC"), ("text", "d")]
    assert parse("{{ x | trim }}") == [("put", ("filter", ("name", "x"), ("const", "trim")))]


@pytest.mark.parametrize("bad", ["{% for x %}{% endfor %}", "{% if x %}", "{{ x() }}", "{{ }}", "{{ a | eval }}",
                                 "{% include x %}", "{{ x. }}", "{{ a b }}"])
def test_errors(bad):
    with pytest.raises(TemplateError):
        compile_template(bad)


def test_round_trip_of_any_text():
    turns = [{"role": r, "text": t} for t in TEXTS for r in ("user", "assistant", "a<says>b\\")]
    text, spans = compile_template(TURNS_TEMPLATE)(messages=turns)
    assert read_turns(text) == [(t["role"], t["text"]) for t in turns]
    assert len(spans) == len(TEXTS)


def test_conversations(spark):
    rows = [(1, 2, "assistant", "b"), (1, 1, "user", "a"), (1, 2, "assistant", "b"), (2, None, None, None),
            (2, 0, "assistant", "</turn>"), (3, 0, "user", "x" * 500000)]
    turns = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string").withColumn(
        "formatted", F.lit(1))
    out = {r["conv_id"]: r for r in format_conversations(turns).collect()}
    assert read_turns(out[1]["formatted"]) == [("user", "a"), ("assistant", "b"), ("assistant", "b")]
    assert read_turns(out[2]["formatted"]) == [("", ""), ("assistant", "</turn>")]
    assert [out[1]["formatted"][s["start"]:s["end"]] for s in out[1]["learn"]] == ["b", "b"]
    assert read_turns(out[3]["formatted"]) == [("user", "x" * 500000)]
    assert format_conversations(turns.limit(0)).count() == 0
