"""Mix sources to target weights when a document can belong to multiple sources.

``quotas`` converts weights to target sizes, ``flow`` allocates each membership pattern's capacity
to those quotas while minimizing repetition, and ``selection`` samples the documents.
"""

from leadrank.llm.mixing.quotas import cycled_weights, source_quotas
from leadrank.llm.mixing.selection import Mix, MixSettings, mix_sources

__all__ = ["Mix", "MixSettings", "cycled_weights", "mix_sources", "source_quotas"]
