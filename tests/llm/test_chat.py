"""Test per-reply example expansion against a Python reference. All chat turns are synthetic."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, concat

from earshot.llm import chat
from earshot.llm.chat import ChatTemplate, expand_replies, parse_examples
from earshot.sources.tables import create_literal_df
from tests.llm.corpus import VERY_LONG_TEXT, table

TURNS_SCHEMA = "conv_id bigint, turn int, role string, text string"
PLAIN_TEMPLATE = ChatTemplate("<|start|>", "\n", "<|stop|>", "\\")


def make_edge_case_texts(template: ChatTemplate, n: int) -> list[str]:
    markers = [template.opening, template.divider, template.closing, template.escape]
    fragments = [
        *markers,
        *"0123 é🎸",
        *(m[:3] for m in markers),
        *(m[3:] for m in markers),
    ]
    rng = random.Random(0)
    return ["".join(rng.choices(fragments, k=rng.randint(0, 9))) for _ in range(n)]


def make_edge_case_turns() -> list[tuple]:
    rng = random.Random(1)
    texts = [None, "", "hello", *make_edge_case_texts(ChatTemplate(), 30)]
    roles = ["user", "assistant"] * 4 + ["system", None, "Assistant", "<text>assistant"]
    rows = [
        (
            conv_id,
            rng.choice([turn] * 8 + [0, None]),
            rng.choice(roles),
            rng.choice(texts),
        )
        for conv_id, n_turns in [(None, 3), (-7, 45), *((n, n % 9) for n in range(40))]
        for turn in range(n_turns)
    ]
    rows += [
        *rows[::11],
        (99, 0, "user", VERY_LONG_TEXT),
        (99, 1, "assistant", VERY_LONG_TEXT),
    ]
    return rng.sample(rows, len(rows))


def compute_expected_examples(rows: list[tuple]) -> dict[tuple, tuple]:
    """Return the expected (n_examples, turns, reply) for each (conv_id, example) key."""
    conversations, examples = defaultdict(list), {}
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    for conv_id, turns in conversations.items():
        turns = [turn[2:] for turn in sorted(turns)]
        replies = {
            n: text for n, (role, text) in enumerate(turns, 1) if role == "assistant"
        }
        replies.setdefault(len(turns), None)
        for example, (end, reply) in enumerate(replies.items()):
            examples[conv_id, example] = len(replies), turns[:end], reply
    return examples


def test_emits_one_example_per_assistant_reply(spark):
    rows = [
        (1, 2, "user", "And?"),
        (1, 0, "user", "Hi"),
        (1, 1, "assistant", "a</turn>"),
    ]
    examples = expand_replies(
        table(spark, [*rows, (1, 3, "assistant", "🎸")], TURNS_SCHEMA)
    )
    first_text = "<turn>user<text>Hi</turn><turn>assistant<text>a␛3</turn>"
    second_text = (
        first_text + "<turn>user<text>And?</turn><turn>assistant<text>🎸</turn>"
    )
    assert sorted(map(tuple, examples.collect())) == [
        (1, 0, 2, False, 0, first_text, 46, 49),
        (1, 1, 2, False, 0, second_text, 104, 105),
    ]


@pytest.mark.parametrize("part_turns", [chat.PART_TURNS, 4])
def test_examples_match_reference_implementation(spark, monkeypatch, part_turns):
    monkeypatch.setattr(chat, "EXAMPLES_PER_RUN", 3)
    rows, actual = make_edge_case_turns(), {}
    examples = expand_replies(table(spark, rows, TURNS_SCHEMA), part_turns=part_turns)
    part_counts = Counter()
    for row in parse_examples(examples).orderBy("part").collect():
        key = row.conv_id, row.example
        _, prev_turns, prev_reply = actual.get(key, (0, [], None))
        assert row.part == part_counts[key] and prev_reply is None
        assert 0 < len(row.turns) <= part_turns and (row.is_split or row.part == 0)
        actual[key] = (
            row.n_examples,
            prev_turns + [tuple(turn) for turn in row.turns],
            row.reply,
        )
        part_counts[key] += 1
    assert actual == compute_expected_examples(rows)
    assert (max(part_counts.values()) > 10) == (part_turns == 4)


@pytest.mark.parametrize("template", [ChatTemplate(), PLAIN_TEMPLATE])
def test_escaping_prevents_turn_injection(spark, template):
    texts = make_edge_case_texts(template, 2000)
    df = create_literal_df(
        spark, zip(texts, reversed(texts)), "role string, text string"
    )
    role, text = col("role"), col("text")
    chat_col = concat(template.write(role, text), template.write(text, role))
    for role, text, rendered, turns in df.select(
        "*", chat_col, template.read(chat_col)
    ).collect():
        assert [tuple(turn) for turn in turns] == [(role, text), (text, role)]
        assert set(
            map(rendered.count, [template.opening, template.divider, template.closing])
        ) == {2}


@pytest.mark.parametrize(
    "markers",
    [
        {"escape": ""},
        {"escape": "1"},
        {"escape": "<"},
        {"opening": "###"},
        {"divider": "turn"},
    ]
    + [{"closing": "<h1>"}, {"closing": ""}, {"closing": "><"}],
)
def test_rejects_ambiguous_templates(markers):
    with pytest.raises(ValueError):
        ChatTemplate(**markers)


def test_plan_has_single_shuffle_before_expansion(spark):
    examples = expand_replies(table(spark, make_edge_case_turns()[:50], TURNS_SCHEMA))
    plan = examples._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and plan.index("Generate") < plan.index(
        "Exchange"
    )
    assert "Python" not in plan and "Arrow" not in plan


def test_empty_input_returns_no_examples(spark):
    assert expand_replies(table(spark, [], TURNS_SCHEMA)).count() == 0
