"""Helpers for processing size-limited Arrow batches with NumPy inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playmart.session import add_library_to_worker_path

BATCH_BYTES = 4 << 20


class TextBuffer(NamedTuple):
    """Byte strings in one contiguous buffer: string ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> TextBuffer:
        """Create a view of a string or binary column, which must not contain nulls."""
        column = column.cast(pa.large_binary())
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def to_arrow(self) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(self.offsets.astype(np.int64)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self.offsets) - 1, buffers)

    def holding(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the string containing each of the given positions in ``data``."""
        return np.searchsorted(self.offsets, positions, side="right") - 1


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each pair of start and count."""
    offsets = lengths_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_first = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_first[1:])
    return is_first


def slice_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Return consecutive slices that each total less than `limit`, excluding their last element."""
    slice_starts = np.flatnonzero(
        run_start_mask(lengths_to_offsets(sizes)[:-1] // limit)
    )
    return [
        slice(start, end)
        for start, end in pairwise([*slice_starts.tolist(), len(sizes)])
    ]


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values with the SplitMix64 finaliser to distribute them evenly."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Sequence],
    ddl: str,
    max_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply `func` to each Arrow batch to produce the columns declared in `ddl`.

    Batches are split until they fit in `max_bytes` or contain a single row.
    """
    add_library_to_worker_path(df.sparkSession)
    schema = StructType.fromDDL(ddl)
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for sub_batch in _split_batch(batch, max_bytes):
                yield pa.record_batch(list(func(sub_batch)), schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_cogroups(
    left: GroupedData,
    right: GroupedData,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType,
) -> DataFrame:
    """Apply `func` to each cogroup to produce rows of `schema`. Input columns may be passed through.

    Spark supplies timestamps in the session time zone, but only accepts UTC timestamps in the result.
    """

    def process_cogroup(left_table: pa.Table, right_table: pa.Table) -> pa.Table:
        result = func(left_table, right_table)
        utc_schema = pa.schema(map(_to_utc_field, result.schema))
        if utc_schema == result.schema:
            return result
        # The time zone is only metadata, so reread the bytes with the UTC schema. A cast fails on null variants.
        batches = [
            pa.ipc.read_record_batch(batch.serialize(), utc_schema)
            for batch in result.to_batches()
        ]
        return pa.Table.from_batches(batches, utc_schema)

    return left.cogroup(right).applyInArrow(process_cogroup, schema)


def _to_utc_field(field: pa.Field) -> pa.Field:
    match field.type:
        case pa.TimestampType(unit=unit, tz=str()):
            return field.with_type(pa.timestamp(unit, "UTC"))
        case pa.MapType(key_field=key, item_field=item):
            return field.with_type(pa.map_(_to_utc_field(key), _to_utc_field(item)))
        case pa.ListType(value_field=element):
            return field.with_type(pa.list_(_to_utc_field(element)))
        case pa.StructType() as fields:
            return field.with_type(pa.struct(map(_to_utc_field, fields)))
    return field


def _split_batch(batch: pa.RecordBatch, max_bytes: int) -> Iterator[pa.RecordBatch]:
    if batch.num_rows > 1 and batch.nbytes > max_bytes:
        yield from _split_batch(batch[: batch.num_rows // 2], max_bytes)
        yield from _split_batch(batch[batch.num_rows // 2 :], max_bytes)
    elif batch.num_rows:
        yield batch
