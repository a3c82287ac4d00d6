"""Small helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: Characters of text (or tokens) handled at once inside a task, whatever the row count.
SLICE_CHARS = 500_000

#: Word separators: space and the control characters tab to carriage return.
#: ``bytes.split`` and ``bytes.strip`` use exactly these.
WHITE = b" \t\n\x0b\x0c\r"


def bounded_parts(batch: pa.RecordBatch, sizes: list[int], most: int = SLICE_CHARS) -> Iterator[pa.RecordBatch]:
    """Cut a record batch so that each part's sizes add up to at most ``most``.

    A larger row forms a part of its own.
    """
    start = held = 0
    for i, size in enumerate(sizes):
        if i > start and held + size > most:
            yield batch.slice(start, i - start)
            start, held = i, 0
        held += size
    if start < len(sizes):
        yield batch.slice(start)


def text_parts(batches: Iterator[pa.RecordBatch], column: str = "text", most: int = SLICE_CHARS) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Parts of record batches that hold a bounded amount of text, each with its texts; missing ones are empty."""
    for batch in batches:
        at = batch.schema.get_field_index(column)
        for part in bounded_parts(batch, pc.binary_length(batch.column(at)).fill_null(0).to_pylist(), most):
            yield part, [t or "" for t in part.column(at).to_pylist()]


def schema_with(df: DataFrame, added: str, without: tuple[str, ...] = ()) -> T.StructType:
    """The schema of ``df`` without some columns, followed by the added ones.

    An added column takes the place of an input column of the same name.
    """
    new = T.StructType.fromDDL(added)
    gone = {*without, *new.names}
    return T.StructType([f for f in df.schema.fields if f.name not in gone] + new.fields)


def kept_columns(batch: pa.RecordBatch, schema: T.StructType) -> dict[str, pa.Array]:
    """The columns of a batch that an output schema keeps, by name."""
    return {n: batch.column(i) for i, n in enumerate(batch.schema.names) if n in set(schema.names)}
