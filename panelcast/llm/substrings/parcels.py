"""Shuffle messages that batch many small entries into a single row.

Using one Spark row per few bytes of text would make the shuffle many times larger than the corpus,
so the entries from one sender to one receiver share a row, in columnar layout. The row count never
exceeds the entry count.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import zstandard
from numpy.typing import DTypeLike

MESSAGE_SCHEMA = "receiver int, sender int, entries binary"

Message = tuple[int, int, Sequence[np.ndarray]]


def partition_by_receiver(
    receivers: np.ndarray, sender: int, *arrays: np.ndarray
) -> Iterator[Message]:
    """Yield one message per receiver with its entries from each array, preserving their order."""
    for receiver, indices in groups(receivers):
        yield receiver, sender, [values[indices] for values in arrays]


def serialize_messages(messages: Iterable[Message]) -> pa.Table:
    """Serialize each (receiver, sender, equal-length arrays) message to a compressed row."""
    compressor = zstandard.ZstdCompressor()
    rows = [
        (
            receiver,
            sender,
            compressor.compress(b"".join(values.tobytes() for values in arrays)),
        )
        for receiver, sender, arrays in messages
    ]
    fields = {"receiver": pa.int32(), "sender": pa.int32(), "entries": pa.binary()}
    return pa.Table.from_struct_array(pa.array(rows, pa.struct(fields)))


def deserialize_messages(table: pa.Table, *dtypes: DTypeLike) -> list[np.ndarray]:
    """Return an array of each entry's sender, followed by one array per dtype.

    Entries are sorted by sender and otherwise keep the order in which they were sent.
    """
    decompressor = zstandard.ZstdDecompressor()
    table = table.sort_by("sender")
    item_sizes = [np.dtype(dtype).itemsize for dtype in dtypes]
    buffers = [bytearray() for _ in dtypes]
    entry_counts = []
    for compressed in table["entries"].to_pylist():
        payload = memoryview(decompressor.decompress(compressed))
        entry_counts.append(len(payload) // sum(item_sizes))
        for buffer, item_size in zip(buffers, item_sizes):
            buffer += payload[: entry_counts[-1] * item_size]
            payload = payload[entry_counts[-1] * item_size :]
    senders = np.repeat(table["sender"].to_numpy(), np.array(entry_counts, np.int64))
    return [senders, *map(np.frombuffer, buffers, dtypes)]


def groups(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct key with the indices where it occurs, in ascending order."""
    order = np.argsort(keys, kind="stable")
    for indices in np.split(order, np.flatnonzero(np.diff(keys[order])) + 1):
        if len(indices):
            yield int(keys[indices[0]]), indices
