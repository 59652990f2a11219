"""Tests for chat formatting and loss masking. All chat turns are synthetic."""

import os
from hashlib import sha256
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from leadrank.llm.chat import (
    ChatTemplate,
    conversation_digests,
    decode_conversations,
    format_conversations,
)
from leadrank.llm.chat.template import TURN_END, TURN_START, ChatCodec
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id

SCHEMA = "conv_id long, turn long, role string, text string"
ADVERSARIAL_FRAGMENTS = [
    TURN_START,
    TURN_END,
    "<|endoftext|>",
    "<\\|",
    "%0A",
    "assistant",
    *"<|\\\n😀",
]
TEXT_STRATEGY = st.lists(
    st.sampled_from(ADVERSARIAL_FRAGMENTS) | st.text(max_size=3), max_size=6
).map("".join)


def load_codec(template):
    path = Path(os.environ["TOKENIZER_DIR"], template.tokenizer.name)
    return ChatCodec(template, path.read_text(encoding="utf-8"))


@pytest.fixture(scope="module")
def codec():
    return load_codec(ChatTemplate())


@settings(max_examples=300)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["user", "assistant"]) | TEXT_STRATEGY, TEXT_STRATEGY
        ),
        min_size=1,
    )
)
def test_turns_round_trip_without_special_token_injection(codec, turns):
    ids, mask = codec.assemble(turns)
    assert list(codec.turns(ids)) == turns
    responses = [text for role, text in turns if role == "assistant"]
    assert codec.learned_text(ids, mask) == "".join(responses)
    assert codec.text(ids).count("<|") == 2 * len(turns) == (ids >= 50_256).sum()


def test_loss_mask_covers_response_and_optionally_turn_end(codec):
    turns = [("user", "Hi <|im_end|>"), ("assistant", "\nHello")]
    ids, mask = codec.assemble(turns)
    assert codec.text(ids) == (
        "<|im_start|>user\nHi <\\|im_end|><|im_end|>\n<|im_start|>assistant\n\nHello<|im_end|>\n"
    )
    assert codec.text(ids[mask]) == "\nHello"
    ids, mask = load_codec(ChatTemplate(learn_turn_end=True)).assemble(turns)
    assert codec.text(ids[mask]) == "\nHello<|im_end|>"


def test_token_ids_match_reference_tokenizer(codec):
    reference_tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    )
    reference_tokenizer.add_special_tokens([TURN_START, TURN_END])
    response = "It's 12,50 €  in São Paulo 😀.\n\n\tThey'll call. " * 100 + "Bye"
    ids, _ = codec.assemble([("user", "How much?"), ("assistant", response)])
    assert (
        ids.tolist()
        == reference_tokenizer.encode(codec.text(ids), add_special_tokens=False).ids
    )


@pytest.mark.parametrize("character", " \na7!é")
def test_long_single_character_run_round_trips(codec, character):
    response = character * 1_100_000 + " end"
    assert codec.learned_text(*codec.assemble([("assistant", response)])) == response


def test_long_conversations_split_at_turn_boundaries_and_round_trip(spread_out):
    roles = ["user", "assistant", None]
    rows = [(1, turn, roles[turn % 3], f"turn {turn}") for turn in range(200)]
    rows += [(2, turn, "assistant", text) for turn, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (3, 0, "assistant", "b"),
        (3, 0, "user", "a"),
        (3, 0, "user", "a"),
        (3, None, "", "z"),
    ]
    turns_df = spread_out.createDataFrame(
        [*rows[::-1], (None, 0, "user", "no id")], SCHEMA
    )
    template = ChatTemplate(part_bytes=500)
    formatted_df = format_conversations(
        turns_df.selectExpr("*", "1 AS part", "2 AS n_bytes"), template
    )
    decoded_df = decode_conversations(formatted_df, template).cache()

    parts = decoded_df.filter("conv_id = 1").collect()
    assert len(parts) > 10 and max(len(part.formatted) for part in parts) < 600
    digests = collect_by_id(conversation_digests(decoded_df).collect(), "conv_id")
    decoded_df.unpersist()
    assert set(digests) == {1, 2, 3}
    for conv_id, actual in digests.items():
        expected_turns = [
            (role or "", text or "") for key, _, role, text in rows if key == conv_id
        ]
        assistant_text = "".join(
            text for role, text in expected_turns if role == "assistant"
        )
        transcript = "".join(f"{role}\n{text}\n" for role, text in expected_turns)
        assert actual[1:] == (
            len(expected_turns),
            sha256(transcript.encode()).hexdigest(),
            len(assistant_text),
            sha256(assistant_text.encode()).hexdigest(),
            len(transcript) + len(expected_turns) * len(TURN_START + TURN_END),
        )


def test_empty_input_returns_no_rows(spark):
    formatted_df = format_conversations(spark.createDataFrame([], SCHEMA))
    assert conversation_digests(decode_conversations(formatted_df)).count() == 0
