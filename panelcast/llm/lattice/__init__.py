"""Near-duplicate detection for embeddings using E8 lattice locality-sensitive hashing."""

from panelcast.llm.lattice.dedup import embedding_classes

__all__ = ["embedding_classes"]
