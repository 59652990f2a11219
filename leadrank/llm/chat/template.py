"""Chat template that builds token ids and loss masks from conversation segments.

    <|im_start|>role\\n text <|im_end|>\\n

The formatted string is never tokenized as a whole. Each segment is encoded separately, and special
tokens are inserted as reserved ids that ordinary text cannot produce. As a result, no token crosses
a loss mask boundary, and content cannot inject a turn. Special token strings in content are also
escaped, which keeps the decoded text unambiguous for tools that re-tokenize it.
"""

from __future__ import annotations

import re
from base64 import b64decode
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain
from urllib.parse import quote, unquote

import numpy as np
from tiktoken import Encoding

from leadrank.llm.tokens import TokenizerFile

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

# Every special token starts with "<|". Escaping adds one backslash between the two characters.
OPENER = re.compile(r"<(\\*)\|")
ESCAPED_OPENER = re.compile(r"<\\(\\*)\|")
UNSAFE_IN_ROLE = re.compile("[%<\n]")

# Pre-tokenization for the default vocabulary. BPE merges stay within contractions, words, numbers,
# other symbols and whitespace.
PRETOKENIZE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Very long words or whitespace runs would overflow the regex stack, so they are encoded in chunks.
MAX_RUN_LENGTH = 1024
LONG_RUN_PATTERN = re.compile(rf"(\s{{{MAX_RUN_LENGTH}}}|\S{{{MAX_RUN_LENGTH}}})")


@dataclass(frozen=True)
class ChatTemplate:
    """Settings for formatting conversations.

    Attributes:
        tokenizer: A byte-level vocabulary as a ``tiktoken`` rank file. Its first unused id is
            reserved for end-of-text, and the next two mark the start and the end of a turn.
        pieces: The pre-tokenization regex for this vocabulary.
        learned_roles: The roles whose text is included in the loss.
        learn_turn_end: Whether their end-of-turn token is also included in the loss.
        part_bytes: Longer conversations are split into multiple rows at turn boundaries.
    """

    tokenizer: TokenizerFile = TokenizerFile("byte_bpe_50k.tiktoken")
    pieces: str = PRETOKENIZE_PATTERN
    learned_roles: tuple[str, ...] = ("assistant",)
    learn_turn_end: bool = False
    part_bytes: int = 1 << 20


def escape(text: str) -> str:
    return OPENER.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    return ESCAPED_OPENER.sub(r"<\1|", text)


class ChatCodec:
    """Per-task encoder and decoder that holds a chat template and its loaded tokenizer."""

    def __init__(self, template: ChatTemplate, rank_file_text: str) -> None:
        self._template = template
        entries = map(str.split, rank_file_text.splitlines())
        ranks = {b64decode(token): int(rank) for token, rank in entries}
        end_of_text_id = max(ranks.values()) + 1
        self.start_id = end_of_text_id + 1
        self.end_id = end_of_text_id + 2
        self._tokenizer = Encoding(
            template.tokenizer.name,
            pat_str=template.pieces,
            mergeable_ranks=ranks,
            special_tokens={TURN_START: self.start_id, TURN_END: self.end_id},
        )
        self._line_break = self._encode("\n")

    def assemble(
        self, turns: Iterable[tuple[str, str]]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids and loss mask for a sequence of (role, text) turns."""
        segments, segment_mask = [], []
        for role, text in turns:
            in_loss = role in self._template.learned_roles
            escaped_role = UNSAFE_IN_ROLE.sub(lambda match: quote(match[0]), role)
            header = [self.start_id, *self._encode(escaped_role), *self._line_break]
            segments += [
                header,
                self._encode(escape(text)),
                [self.end_id],
                self._line_break,
            ]
            segment_mask += [
                False,
                in_loss,
                in_loss and self._template.learn_turn_end,
                False,
            ]
        # One prefix sum gives the segment offsets, and a second fills the mask between them.
        offsets = np.cumsum([0, *map(len, segments)])
        deltas = np.zeros(offsets[-1] + 1, np.int8)
        np.add.at(deltas, offsets[:-1][segment_mask], 1)
        np.add.at(deltas, offsets[1:][segment_mask], -1)
        return (
            np.fromiter(chain(*segments), np.int32, offsets[-1]),
            np.cumsum(deltas[:-1]) > 0,
        )

    def text(self, ids: np.ndarray) -> str:
        """Decode token ids to a string, keeping special tokens and leaving content escaped."""
        return self._tokenizer.decode(ids.tolist())

    def turns(self, ids: np.ndarray) -> Iterator[tuple[str, str]]:
        """Decode token ids back into the original (role, text) turns."""
        starts = np.flatnonzero(ids == self.start_id)
        ends = np.flatnonzero(ids == self.end_id)
        for start, end in zip(starts, ends, strict=True):
            role, _, text = self.text(ids[start + 1 : end]).partition("\n")
            yield unquote(role), unescape(text)

    def learned_text(self, ids: np.ndarray, mask: np.ndarray) -> str:
        """Return all text included in the loss, unescaped and without special tokens."""
        bounds = np.flatnonzero(
            np.diff(mask & (ids != self.end_id), prepend=False, append=False)
        )
        return "".join(
            unescape(self.text(ids[start:end])) for start, end in bounds.reshape(-1, 2)
        )

    def _encode(self, text: str) -> list[int]:
        encode = self._tokenizer.encode_ordinary
        if len(text) <= MAX_RUN_LENGTH:
            return encode(text)
        return list(chain.from_iterable(map(encode, LONG_RUN_PATTERN.split(text))))
