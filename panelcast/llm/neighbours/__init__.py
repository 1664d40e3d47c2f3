"""Inner-product nearest neighbour search using an IVF index of randomly rotated one-bit codes."""

from panelcast.llm.neighbours.index import OneBitIndex

__all__ = ["OneBitIndex"]
