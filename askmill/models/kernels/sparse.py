"""Represent batches of sparse vectors as flat arrays."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PACKED_COUNTS_SCHEMA = "vector struct<indices: binary, values: binary>"

# Storage schema of MLlib's VectorUDT. Sparse vectors have type 0.
_VECTOR_FIELDS = [
    pa.field("type", pa.int8(), nullable=False),
    pa.field("size", pa.int32()),
    pa.field("indices", pa.list_(pa.field("element", pa.int32(), nullable=False))),
    pa.field("values", pa.list_(pa.field("element", pa.float64(), nullable=False))),
]


class SparseRows(NamedTuple):
    """Sparse rows stored as concatenated ``indices`` and ``values``, with per-row ``lengths``."""

    lengths: np.ndarray
    indices: np.ndarray
    values: np.ndarray


def sparse_rows(vectors: pa.StructArray) -> SparseRows:
    """View an Arrow ``struct<indices, values>`` column, plain or from :func:`packed_counts`."""
    indices = vectors.field("indices")
    values = vectors.field("values")
    if indices.type in (pa.binary(), pa.large_binary()):
        return SparseRows(
            *unpack_rows(indices, np.int32), unpack_rows(values, np.int32)[1]
        )
    return SparseRows(
        indices.value_lengths().to_numpy(),
        indices.flatten().to_numpy(),
        values.flatten().to_numpy(),
    )


def pack_rows(lengths: np.ndarray, values: np.ndarray) -> pa.BinaryArray:
    """Serialize numeric rows to bytes, which Spark copies in bulk rather than per element."""
    offsets = pa.array(np.append(0, np.cumsum(lengths)) * values.itemsize, pa.int32())
    buffers = [None, offsets.buffers()[1], pa.py_buffer(values.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)


def unpack_rows(rows: pa.BinaryArray, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize the output of :func:`pack_rows` into row lengths and flat values."""
    rows = rows.cast(pa.large_binary())
    _, offsets, data = rows.buffers()
    offsets = np.frombuffer(offsets, np.int64, rows.offset + len(rows) + 1)[
        rows.offset :
    ]
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return np.diff(offsets) // values.itemsize, values


def _to_packed_struct(rows: SparseRows) -> pa.StructArray:
    fields = [
        pack_rows(rows.lengths, array.astype(np.int32))
        for array in (rows.indices, rows.values)
    ]
    return pa.StructArray.from_arrays(fields, ["indices", "values"])


def packed_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize the ``vector`` column with :func:`pack_rows`. Its values must be whole numbers."""
    for batch in batches:
        yield pa.record_batch(
            {"vector": _to_packed_struct(sparse_rows(batch["vector"]))}
        )


def rebatch_vectors(
    batches: Iterable[pa.RecordBatch], size: int = 32 << 20
) -> Iterator[pa.StructArray]:
    """Yield the ``vector`` column of all batches in chunks of about ``size`` bytes."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch["vector"])
        buffered_bytes += buffer[-1].nbytes
        if buffered_bytes >= size:
            yield pa.concat_arrays(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_arrays(buffer)


def _split_token_lines(lines: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split lines on spaces and return the flattened tokens with their row indices."""
    token_lists = pc.split_pattern(lines, " ")
    row_indices = np.repeat(
        np.arange(len(lines)), token_lists.value_lengths().fill_null(0).to_numpy()
    )
    return token_lists.flatten(), row_indices


def _look_up(
    lines: pa.Array, vocabulary: pa.Array
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the flattened tokens with their row indices and ``vocabulary`` indices.

    Out-of-vocabulary tokens get the index ``len(vocabulary)``.
    """
    tokens, row_indices = _split_token_lines(lines)
    return (
        tokens,
        row_indices,
        pc.index_in(tokens, vocabulary).fill_null(len(vocabulary)).to_numpy(),
    )


def _count_indices(
    row_indices: np.ndarray, term_ids: np.ndarray, n_rows: int, size: int
) -> SparseRows:
    """Count the occurrences of each term ID below ``size`` in each row."""
    keys, counts = np.unique(
        (row_indices << 32 | term_ids).compress(term_ids < size), return_counts=True
    )
    return SparseRows(
        np.bincount(keys >> 32, minlength=n_rows), keys.astype(np.int32), counts
    )


def term_tallies(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Aggregate each batch's ``token_line`` into ``(term, total_count, doc_count)`` rows.

    The null term is counted once per document.
    """
    for batch in batches:
        tokens, row_indices = _split_token_lines(batch["token_line"])
        encoded = tokens.dictionary_encode()
        rows = _count_indices(
            row_indices, encoded.indices.to_numpy(), len(batch), len(encoded.dictionary)
        )
        totals = np.bincount(rows.indices, rows.values).astype(np.int64)
        term_stats = {
            "term": pa.concat_arrays(
                [encoded.dictionary, pa.nulls(1, encoded.dictionary.type)]
            ),
            "total_count": np.append(totals, len(batch)),
            "doc_count": np.append(np.bincount(rows.indices), len(batch)),
        }
        yield pa.record_batch(term_stats)


def counted_terms(
    known: list[str], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace ``token_line`` with ``counts``, a sparse count vector of the ``known`` terms."""
    vocabulary = pa.array(known, pa.string())
    for batch in batches:
        _, row_indices, term_ids = _look_up(batch["token_line"], vocabulary)
        rows = _count_indices(row_indices, term_ids, len(batch), len(known))
        offsets = np.append(0, np.cumsum(rows.lengths))
        arrays = [
            np.zeros(len(batch), np.int8),
            np.full(len(batch), len(known), np.int32),
            pa.ListArray.from_arrays(offsets, rows.indices, _VECTOR_FIELDS[2].type),
            pa.ListArray.from_arrays(
                offsets, rows.values.astype(float), _VECTOR_FIELDS[3].type
            ),
        ]
        counts = pa.StructArray.from_arrays(arrays, fields=_VECTOR_FIELDS)
        yield batch.append_column("counts", counts).drop_columns("token_line")


def packed_terms(
    known: list[str], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace ``token_line`` with a packed ``vector`` of ``known`` terms and their ``term_count``."""
    vocabulary = pa.array(known, pa.string())
    for batch in batches:
        _, row_indices, term_ids = _look_up(batch["token_line"], vocabulary)
        vector = _to_packed_struct(
            _count_indices(row_indices, term_ids, len(batch), len(known))
        )
        term_count = pa.array(
            np.bincount(
                row_indices.compress(term_ids < len(known)), minlength=len(batch)
            )
        )
        vectorized = batch.append_column("vector", vector).append_column(
            "term_count", term_count
        )
        yield vectorized.drop_columns("token_line")


def known_and_other_terms(
    known: list[str], ignored: list[str], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split ``token_line`` into packed counts of ``known`` terms and out-of-vocabulary ``words``.

    Terms in ``ignored`` are excluded from ``words``.
    """
    vocabulary = pa.array([*known, *ignored], pa.string())
    for batch in batches:
        tokens, row_indices, term_ids = _look_up(batch["token_line"], vocabulary)
        rows = _count_indices(row_indices, term_ids, len(batch), len(known))
        is_oov = term_ids == len(vocabulary)
        offsets = np.searchsorted(row_indices[is_oov], np.arange(len(batch) + 1))
        words = pa.ListArray.from_arrays(offsets, tokens.filter(is_oov))
        yield pa.record_batch({"vector": _to_packed_struct(rows), "words": words})


def list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def padded_groups(
    rows: SparseRows, max_entries: int = 1 << 17
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield ``(row_indices, indices, values)`` for groups of rows of similar length.

    ``indices`` and ``values`` are matrices of up to about ``max_entries`` entries, with one row per
    row index. Each row is zero-padded to a width that depends only on its own length.
    """
    offsets = np.cumsum(rows.lengths) - rows.lengths
    length_buckets = np.ceil(2 * np.log2(np.maximum(rows.lengths, 16)))
    widths = np.ceil(2 ** (length_buckets / 2)).astype(int) * (rows.lengths > 0)
    for width in np.unique(widths):
        bucket_rows = np.flatnonzero(widths == width)
        positions = np.arange(width)
        for row_indices in np.array_split(
            bucket_rows,
            min(len(bucket_rows), len(bucket_rows) * width // max_entries + 1),
        ):
            is_valid = positions < rows.lengths[row_indices, None]
            entry = np.where(is_valid, offsets[row_indices, None] + positions, 0)
            yield row_indices, rows.indices[entry] * is_valid, rows.values[
                entry
            ] * is_valid
