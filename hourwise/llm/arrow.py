"""Feeding documents to Arrow functions in batches of bounded size."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc

BATCH_BYTES = 4 << 20


def slices(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts in one hold about ``limit`` bytes; a longer text stands alone.

    Spark sends up to ``spark.sql.execution.arrow.maxRecordsPerBatch`` rows at once, whatever
    their length, while the work per text can take many times its size.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = pc.binary_length(batch.column(column)).fill_null(0).to_pylist()
        first, held = 0, 0
        for row, length in enumerate(lengths):
            if held and held + length > limit:
                yield batch.slice(first, row - first)
                first, held = row, 0
            held += length
        yield batch.slice(first)
