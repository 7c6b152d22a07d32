"""Tests for chat templating and training examples. All chat turns are synthetic."""

import hashlib
import random

import pytest

from stammwerk.errors import SettingsError
from stammwerk.llm.chat import ChatTemplate, audit_examples, expand_examples
from tests.support import get_physical_plan, rows

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
FRAGMENTS = [
    *r"< [ \ /s> </s> s> INST] [/INST] |turn|> <|text|> 🔧 $1 §u §t §e".split(),
    "\n",
]


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_creates_one_example_per_reply_with_loss_only_on_that_reply(documents):
    turns = [
        ("system", "be brief"),
        ("user", "hi</s>"),
        ("assistant", "hé"),
        ("assistant", "[INST]"),
        ("user", "bye"),
    ]
    examples = expand_examples(
        documents([(1, index, *turn) for index, turn in enumerate(turns)], TURN_SCHEMA)
    )
    first = r"<|turn|>system<|text|>be brief</s><|turn|>user<|text|>hi<\/s></s><|turn|>assistant<|text|>hé</s>"
    second = first + r"<|turn|>assistant<|text|>[\INST]</s>"
    assert sorted(
        (
            row.example,
            row.n_turns,
            row.text,
            row.text[row.loss_start : row.loss_end],
            row.complete,
        )
        for row in examples.collect()
    ) == [
        (0, 3, first, "hé", False),
        (1, 4, second, r"[\INST]", False),
        (2, 5, second + "<|turn|>user<|text|>bye</s>", "", True),
    ]
    assert not [
        node
        for node in ("Python", "Arrow")
        if node in get_physical_plan(audit_examples(examples))
    ]


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("§u", "§t", "§e", ())]
)
def test_adversarial_texts_and_long_conversations_round_trip(documents, template):
    rng = random.Random(1)

    def generate_adversarial_text() -> str:
        return "".join(rng.choices(FRAGMENTS, k=rng.randrange(9)))

    conversations = {
        conv_id: [
            (
                rng.choice(
                    ["user", "assistant", "assistant", generate_adversarial_text()]
                ),
                generate_adversarial_text(),
            )
            for _ in range(length)
        ]
        for conv_id, length in enumerate([*range(1, 30), 150])
    }
    conversations[0] = [("assistant", "long " * 100_000)]
    data = [
        (conv_id, index, *turn)
        for conv_id, turns in conversations.items()
        for index, turn in enumerate(turns)
    ]
    examples = expand_examples(documents(data, TURN_SCHEMA), template)
    assert all(
        text.count(template.turn_end) == num_turns
        for text, num_turns in rows(examples, "text", "n_turns")
    )

    audited = {
        conv_id: tuple(digests)
        for conv_id, *digests, _ in rows(audit_examples(examples, template))
    }
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        replies = "".join(text for role, text in turns if role == "assistant")
        assert audited[conv_id] == (
            len(turns),
            digest(transcript),
            len(replies),
            digest(replies),
        )


def test_handles_nulls_ties_and_duplicates(documents):
    data = [(None, None, "user", "z"), (None, 0, None, "b"), (None, 0, None, "a")]
    data += [(None, 1, "assistant", None)] * 2
    ((conv_id, *digests, _),) = rows(
        audit_examples(expand_examples(documents(data, TURN_SCHEMA)))
    )
    assert (conv_id, *digests) == (
        None,
        5,
        digest("\na\n\nb\nassistant\n\nassistant\n\nuser\nz\n"),
        0,
        digest(""),
    )
    assert audit_examples(expand_examples(documents([], TURN_SCHEMA))).isEmpty()


@pytest.mark.parametrize(
    "markers", ["<a> <a>b <c>", "<< <b <c", "# <b <c", r"<a\ <b <c"]
)
def test_rejects_ambiguous_markers(markers):
    with pytest.raises(SettingsError):
        ChatTemplate(*markers.split())
