"""Utilities for coalescing, grouping and compressing Arrow batches within a task."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

PACKED_BATCH_SCHEMA = "_turn long, _bytes long, _parcel binary"


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], n_rows: int
) -> Iterator[pa.Table]:
    """Concatenate consecutive batches into tables of at least ``n_rows`` rows. The last table may be smaller."""
    buffer, n_buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_buffered_rows += len(batch)
        if n_buffered_rows >= n_rows:
            yield pa.Table.from_batches(buffer)
            buffer, n_buffered_rows = [], 0
    if n_buffered_rows:
        yield pa.Table.from_batches(buffer)


def iter_model_arrays(
    cells: pa.Table, columns: Sequence[str]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each model's index (``_turn``) and a float64 array of shape (columns, cells). Nulls become NaN."""
    model_indices = cells["_turn"].to_numpy()
    order = model_indices.argsort(stable=True)
    model_indices = model_indices[order]
    values = np.empty((len(columns), len(order)))
    for row, name in zip(values, columns, strict=True):
        row[:] = cells[name].to_numpy()[order]
    for start, end in pairwise(
        [0, *(np.flatnonzero(np.diff(model_indices)) + 1).tolist(), len(model_indices)]
    ):
        yield int(model_indices[start]), values[:, start:end]


def pack_parcels(
    columns: Sequence[str], n_rows: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compress cells in column order into ``PACKED_BATCH_SCHEMA`` rows, one per model per chunk of about ``n_rows``."""
    codec = pa.Codec("zstd", 1)
    for table in coalesce_batches(batches, n_rows):
        packed_rows = [
            {
                "_turn": model_index,
                "_bytes": cells.nbytes,
                "_parcel": codec.compress(cells.tobytes(), asbytes=True),
            }
            for model_index, cells in iter_model_arrays(table, columns)
        ]
        yield pa.RecordBatch.from_pylist(packed_rows)


def unpack_batches(packed_batches: pa.Table, schema: pa.Schema) -> pa.Table:
    """Decompress packed batches into a table of cells, with NaN for missing values."""
    codec = pa.Codec("zstd")
    chunks = (
        np.frombuffer(codec.decompress(row["_parcel"], row["_bytes"]))
        for row in packed_batches.to_pylist()
    )
    columns = np.concatenate(
        [chunk.reshape(len(schema), -1) for chunk in chunks], axis=1
    )
    return pa.table(list(columns), names=schema.names).cast(schema)
