"""Ranked lexical search: exact top-k retrieval per query using integer BM25 scores."""

from panelcast.llm.lexical.search import Bm25, top_documents

__all__ = ["Bm25", "top_documents"]
