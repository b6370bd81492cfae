"""Walking over the texts of Arrow batches in pieces of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 1 << 20


def text_pieces(batch: pa.RecordBatch, column: str, size: int = PIECE_BYTES) -> Iterator[tuple[int, list[bytes | None]]]:
    """Yield (first row, UTF-8 texts) for runs of rows of about ``size`` bytes.

    A text is never cut: one that is longer than ``size`` makes a piece of
    its own.  Nulls stay None.
    """
    texts = batch.column(column).cast(pa.binary())
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64) + 1)
    first = 0
    while first < len(texts):
        before = int(ends[first - 1]) if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + size, side="right")))
        yield first, texts.slice(first, last - first).to_pylist()
        first = last
