"""Chat formatting: what is read back equals what went in, for every layout."""

from __future__ import annotations

import json

from panelcast.llm.chat_format import format_chats, loss_text, read_turns

# Made up: texts that hold the template's own marks.
TRICKY = "\\### assistant: </turn>\n### user: \\\\ ok"


def test_all_layouts_read_back(spark):
    turns = [("user", TRICKY), ("assistant", "a" + TRICKY)]
    records = [
        {"prompt": TRICKY, "completion": "a" + TRICKY},
        {"instruction": TRICKY, "output": "a" + TRICKY},
        {"messages": [{"role": r, "content": t} for r, t in turns]},
        {"conversations": [{"from": r, "value": t} for r, t in turns]},
    ]
    odd = [json.dumps({"unknown": 1}), "no json", None]
    rows = spark.createDataFrame([(i, r) for i, r in enumerate([*map(json.dumps, records), *odd])], "id int, record string")
    formatted = format_chats(rows)
    found = formatted.select("id", read_turns(formatted.formatted), loss_text(formatted.formatted, formatted.loss_spans)).collect()
    for number, back, loss in found:
        known = number < len(records)
        assert ([tuple(t) for t in back] if back is not None else None) == (turns if known else None)
        assert loss == ("a" + TRICKY if known else None)


def test_common_layouts_give_canonical_roles_and_a_loss_mask(spark):
    # All chats are made up for the test.
    plain = [("user", "Hi"), ("assistant", "Hello")]
    with_input = [("user", "Translate\n\nbonjour"), ("assistant", "hello")]
    system = [("system", "Be kind"), *plain]
    cases = [
        ({"instruction": "Translate", "input": "bonjour", "output": "hello"}, with_input),
        ({"instruction": "Hi", "input": "", "output": "Hello", "id": 7, "tags": ["a", {"role": 1}]}, plain),
        ({"id": "x", "conversations": [{"from": "human", "value": "Hi", "n": 1}, {"from": "gpt", "value": "Hello"}]}, plain),
        ({"system": "Be kind", "conversations": [{"from": "human", "value": "Hi"}, {"from": "gpt", "value": "Hello"}]}, system),
        ({"messages": [{"role": "user", "content": "Hi"}, {"role": "assistant", "content": "Hello", "weight": 0.5}], "source": None}, plain),
        ({"prompt": "Hi", "completion": "Hello", "system": "Be kind", "meta": {"prompt": "no"}}, system),
        ({"prompt": None, "completion": "Hello"}, [("user", ""), ("assistant", "Hello")]),
        ({"messages": []}, []),
        ({"conversations": []}, []),
        ({"messages": [{"text": "Hi"}]}, None),
        (["prompt", "completion"], None),
    ]
    rows = spark.createDataFrame([(i, json.dumps(record)) for i, (record, _) in enumerate(cases)], "id int, record string")
    formatted = format_chats(rows)
    read = formatted.select("id", "formatted", read_turns(formatted.formatted), loss_text(formatted.formatted, formatted.loss_spans))
    for number, text, turns, loss in read.collect():
        want = cases[number][1]
        assert (turns if turns is None else [tuple(t) for t in turns]) == want, cases[number]
        assert loss == (None if want is None else "".join(t for role, t in want if role == "assistant"))
        assert text != "" or want == []


def test_empty_table_and_clashing_columns(spark):
    rows = spark.createDataFrame([(1, '{"prompt": "a", "completion": "b"}', 5, 6)], "id int, record string, _turns int, formatted int")
    assert format_chats(rows).select("formatted").first()[0] == "### user: a</turn>\n### assistant: b</turn>\n"
    assert format_chats(rows.limit(0)).count() == 0
