"""Exact top-k inner product search over vectors bucketed by norm.

Based on Teflioudi, Gemulla and Mykytiuk, "LEMP: Fast Retrieval of Large Entries in a Matrix
Product" (2015). ``buckets`` prunes and verifies within a task; ``top_k`` partitions the work.
"""

from leadrank.llm.search.top_k import SearchSettings, quantized, top_inner_products

__all__ = ["SearchSettings", "quantized", "top_inner_products"]
