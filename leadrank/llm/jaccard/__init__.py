"""An exact n-gram Jaccard self-join that uses set relations to avoid redundant computation.

Based on Wang, Qin, Lin, Zhang and Chang, "Leveraging Set Relations in Exact Set Similarity Join"
(2017). ``shingles`` sorts each set by ascending shingle frequency, ``index`` generates candidates
and skips posting list blocks by position, and ``families`` computes a set's matches incrementally
from those of a highly similar set. ``join`` combines these stages.
"""

from leadrank.llm.jaccard.join import jaccard_join
from leadrank.llm.jaccard.settings import JoinSettings

__all__ = ["JoinSettings", "jaccard_join"]
