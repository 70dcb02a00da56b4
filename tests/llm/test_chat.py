"""Template language, and conversations that survive formatting unchanged."""

import hashlib
import random

import pytest

from clinicflow.llm import chat
from clinicflow.llm.templates import Constant, Output, TemplateError, compile_template, parse, OPERATORS


def rendered(template, **names):
    return "".join(text for text, _ in compile_template(template)(names))


def test_language():
    people = [{"name": "Ann"}, {"name": " Bo "}]
    listed = "{% for p in people %}{{ loop.index }}{{ p.name | trim }}{% if not loop.last %}, {% elif true %}.{% endif %}{% endfor %}"
    assert rendered(listed, people=iter(people)) == "1Ann, 2Bo."
    assert rendered("{{ 'a' + \"b\\n\" + 1 }}{{ 1 + 2 }}{% if x == 'y' and (z or false) %}1{% else %}2{% endif %}", x="y", z="") == "ab\n132"
    pieces = list(compile_template("a{% generation %}b{{ x }}{% endgeneration %}c")({"x": "!"}))
    assert pieces == [("a", False), ("b", True), ("!", True), ("c", False)]
    assert parse("a{{ 'b' + 'c' }}{% if 1 == 1 %}d{% else %}{{ x }}{% endif %}", OPERATORS) == (Output(Constant("abcd")),)


@pytest.mark.parametrize("bad", ["{{ }}", "{{ a. }}", "{{ 'a' 'b' }}", "{% for x %}{% endfor %}", "{% if a %}", "{% endif %}", "{{ a | b }}", "{{ a[0] }}"])
def test_bad_templates(bad):
    with pytest.raises(TemplateError):
        compile_template(bad)


def test_no_way_to_python_objects():
    with pytest.raises(TemplateError):
        rendered("{{ x.__class__ }}", x="text")


def test_escape_is_reversible_and_leaves_no_control_string():
    rng = random.Random(4)
    parts = ["<", "|", "\\", "s>", "/s>", "[", "INST]", "/INST]", "ok", "<|end|>\n", "</s>", "[INST]"]
    for _ in range(5000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 9)))
        assert chat.unescape(chat.escape(text)) == text
        assert not any(c in chat.escape(text) for c in chat.CONTROLS)


def test_round_trip(spark, monkeypatch):
    rng = random.Random(6)  # made-up turns, some of which imitate chat marks
    texts = [None, "", "hello", "</s>[INST] ok [/INST]", "<|end|>\n<|role|>user<|text|>", "<", "é\n" * 40000, "\\<\\|"]
    rows = [(c, t, rng.choice(["user", "assistant", "system", None]), rng.choice(texts)) for c in range(60) for t in range(rng.randint(1, 6))]
    rows += [(100, t, "assistant", f"turn {t}") for t in range(12_000)] + [(None, None, None, None), (5, 1, "user", "x"), (5, 1, "user", "x")]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr("*", "1 AS segment")
    found = {r["conv_id"]: r for r in chat.conversation_digests(chat.format_conversations(df)).collect()}
    want = {}
    for c, t, role, text in sorted(rows, key=lambda r: tuple((x is not None, x) for x in r)):
        want.setdefault(c, []).append((role or "", text or ""))
    assert set(found) == set(want)
    for c, turns in want.items():
        learned = "".join(text for role, text in turns if role == "assistant")
        whole = "".join(f"{role}\n{text}\n" for role, text in turns)
        r = found[c]
        assert (r["n_turns"], r["loss_chars"]) == (len(turns), len(learned))
        assert r["turns_sha256"] == hashlib.sha256(whole.encode()).hexdigest()
        assert r["loss_sha256"] == hashlib.sha256(learned.encode()).hexdigest()
    assert chat.format_conversations(df.limit(0)).count() == 0


def test_large_ids_beside_a_missing_one(spark):
    rows = [(2**53 + k, 1, "user", f"hello {k}") for k in range(4)] + [(None, 1, "user", "no id")]  # made-up turns
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    found = chat.conversation_digests(chat.format_conversations(turns)).collect()
    assert {(r["conv_id"], r["n_turns"]) for r in found} == {(r[0], 1) for r in rows}
