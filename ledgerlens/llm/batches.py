"""Text batches of a size that suits whole-array work inside a task."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa

CHUNK_BYTES = 24_000_000
"""Bytes of text handled at a time; a longer text makes a chunk of its own."""


def chunks(batches: Iterator[pa.RecordBatch], column: str = "text", most: int = CHUNK_BYTES) -> Iterator[pa.Table]:
    """Gather or part record batches so that each table returned holds about ``most`` bytes of ``column``."""
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        step = max(1, batch.num_rows * most // max(1, batch.column(column).nbytes))
        for start in range(0, batch.num_rows, step):
            part = batch.slice(start, step)
            grown = part.column(column).nbytes
            if held and size + grown > most:
                yield pa.Table.from_batches(held).combine_chunks()
                held, size = [], 0
            held.append(part)
            size += grown
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def column_of(table: pa.Table, name: str) -> pa.Array:
    """A column of a table from :func:`chunks` as one array."""
    column = table.column(name)
    return column.chunk(0) if column.num_chunks == 1 else pa.concat_arrays(column.chunks)
