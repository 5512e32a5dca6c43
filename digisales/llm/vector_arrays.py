"""Columns of vectors as numpy matrices."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def matrices(batches: Iterator[pa.RecordBatch], column: str, dimensions: int | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Each batch's usable vectors of one length as a matrix, with their rows."""
    for batch in batches:
        lists = batch.column(column)
        lengths = np.diff(lists.offsets.to_numpy())
        flat = lists.values.slice(lists.offsets[0].as_py(), int(lengths.sum())) if len(lists) else lists.values
        bad = np.asarray(flat.is_null()) | ~np.isfinite(flat.cast(pa.float64(), safe=False).fill_null(0).to_numpy())
        data = flat.fill_null(0).to_numpy()
        ends = np.cumsum(lengths)
        faults = np.r_[0, np.cumsum(bad)]
        usable = np.asarray(lists.is_valid()) & (faults[ends] == faults[ends - lengths]) & (lengths > 0)
        for size in np.unique(lengths[usable]) if dimensions is None else [dimensions]:
            rows = np.flatnonzero(usable & (lengths == size))
            yield rows, data[(ends - lengths)[rows][:, None] + np.arange(size)]
