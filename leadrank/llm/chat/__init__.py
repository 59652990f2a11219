"""Token-level chat formatting: encode conversations as token ids with a loss mask."""

from leadrank.llm.chat.formatting import format_conversations
from leadrank.llm.chat.read_back import conversation_digests, decode_conversations
from leadrank.llm.chat.template import ChatTemplate

__all__ = [
    "ChatTemplate",
    "conversation_digests",
    "decode_conversations",
    "format_conversations",
]
