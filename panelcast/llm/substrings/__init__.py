"""Exact substring deduplication across documents using a sharded suffix array."""

from panelcast.llm.substrings.dedup import remove_repeated_substrings

__all__ = ["remove_repeated_substrings"]
