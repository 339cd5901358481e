"""Arrow batch helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa

#: Characters of text handled at once inside a task; a longer text forms a slice of its own.
SLICE_CHARS = 2_000_000


def text_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Cut (…, text) batches into slices of about ``SLICE_CHARS``; null texts become empty.

    The text is the last column. Each slice comes with the batch rows it covers.
    """
    for batch in batches:
        texts = [t or "" for t in batch.column(batch.num_columns - 1).to_pylist()]
        start = chars = 0
        for i, text in enumerate(texts):
            chars += len(text)
            if chars >= SLICE_CHARS or i == len(texts) - 1:
                yield batch.slice(start, i + 1 - start), texts[start : i + 1]
                start, chars = i + 1, 0
