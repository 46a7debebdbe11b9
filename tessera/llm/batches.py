"""Arrow batches cut to a size that bounds the memory of a step."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from tessera.llm.words import text_bytes

# Bytes of text worked on at once, unless a single text is longer. Arrays of its words take about fifty times as much.
TEXT_BYTES = 1_000_000


def by_text_size(batches: Iterator[pa.RecordBatch], column: str, limit: int = TEXT_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most about ``limit`` bytes of ``column`` each, never cutting a row."""
    for batch in batches:
        _, bounds = text_bytes(batch.column(column))
        at = 0
        while at < batch.num_rows:
            end = int(np.searchsorted(bounds, bounds[at] + limit, side="right")) - 1
            end = max(end, at + 1)
            yield batch.slice(at, end - at)
            at = end
    # The process stays for later tasks; Arrow would keep the memory of this one's batches.
    pa.default_memory_pool().release_unused()


def with_column(batch: pa.RecordBatch, name: str, values: pa.Array) -> pa.RecordBatch:
    """The batch with one more column at the end, in place of any of that name."""
    kept = [i for i, n in enumerate(batch.schema.names) if n != name]
    return pa.RecordBatch.from_arrays([*(batch.column(i) for i in kept), values], [*(batch.schema.names[i] for i in kept), name])
