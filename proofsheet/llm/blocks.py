"""Utilities for applying vectorized functions to Arrow batches in size-bounded blocks."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from proofsheet.operators.reshape import get_shuffle_partitions
from proofsheet.shipping import register_module_by_value

register_module_by_value(__name__)

BLOCK_BYTES = 1 << 20

Columns = Sequence[pa.Array | np.ndarray | Sequence]


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into blocks with about ``block_bytes`` of ``text`` each."""
    for batch in batches:
        for start, stop in split_ranges_by_size(
            pc.binary_length(batch["text"]).to_numpy(), block_bytes
        ):
            yield batch[start:stop]


def map_blocks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: StructType,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply ``func`` to each block from ``iter_text_blocks``. Its output columns must match ``schema``."""
    arrow_schema = to_arrow_schema(schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from (
            _to_record_batch(func(block), arrow_schema)
            for block in iter_text_blocks(batches, block_bytes)
        )
        _release_memory()

    return df.mapInArrow(map_partition, schema)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.Array], Columns],
    added_schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Replace ``text`` with the columns ``func`` computes from it, declared by the DDL string ``added_schema``."""
    schema = StructType([*df.drop("text").schema, *StructType.fromDDL(added_schema)])
    return map_blocks(
        df,
        lambda block: [*block.drop_columns("text").columns, *func(block["text"])],
        schema,
        block_bytes,
    )


def flat_map_texts(
    df: DataFrame,
    keep_cols: Sequence[str],
    func: Callable[[pa.RecordBatch], Columns],
    added_schema: str,
) -> DataFrame:
    """Map each row to zero or more rows. ``func`` returns parent row indices, then the ``added_schema`` columns."""

    def expand_block(block: pa.RecordBatch) -> Columns:
        parent_indices, *columns = func(block)
        return [
            *(
                block[name].take(pa.array(parent_indices, pa.int64()))
                for name in keep_cols
            ),
            *columns,
        ]

    return map_blocks(
        df,
        expand_block,
        StructType([*df.select(*keep_cols).schema, *StructType.fromDDL(added_schema)]),
    )


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    block_rows: int,
) -> DataFrame:
    """Repartition by the integer ``key`` and apply ``func`` to blocks of about ``block_rows`` rows.

    Groups are never split across blocks, so the caller must bound the group size.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _align_batches_to_groups(batches, key):
            bounds = run_bounds(batch[key].to_numpy())
            for start, stop in split_ranges_by_size(np.diff(bounds), block_rows):
                yield _to_record_batch(
                    func(batch[bounds[start] : bounds[stop]]), arrow_schema
                )
        _release_memory()

    return (
        df.repartition(get_shuffle_partitions(df), key)
        .sortWithinPartitions(key)
        .mapInArrow(map_partition, schema)
    )


def _release_memory() -> None:
    """Release unused Arrow memory. Python workers are reused and would otherwise retain their peak allocation."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``key`` so that no group spans multiple batches."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        last_group_start = run_bounds(batch[key].to_numpy())[-2]
        yield batch[:last_group_start]
        pending = [batch[last_group_start:]]
    yield from pending


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        pa.array(values, field.type)
        for values, field in zip(columns, schema, strict=True)
    ]
    return pa.record_batch(arrays, schema)


def split_ranges_by_size(
    sizes: np.ndarray, target_size: int
) -> Iterator[tuple[int, int]]:
    """Return consecutive index ranges whose ``sizes``, excluding the last item, sum to less than ``target_size``."""
    return pairwise(run_bounds(sizes_to_offsets(sizes)[:-1] // target_size).tolist())


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, followed by ``len(values)``."""
    return np.append(np.flatnonzero(is_run_start(values)), len(values))


def sizes_to_offsets(sizes: np.ndarray | Sequence[int]) -> np.ndarray:
    """Return the start offset of each consecutive item, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def ragged_positions(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's list index and position within that list, for consecutive lists of the given sizes."""
    list_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        list_indices,
        np.arange(len(list_indices)) - sizes_to_offsets(sizes)[list_indices],
    )


def to_list_array(values: pa.Array | np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    """Split flat ``values`` into consecutive lists of the given sizes."""
    return pa.ListArray.from_arrays(sizes_to_offsets(sizes).astype(np.int32), values)


def to_binary_array(values: np.ndarray, sizes: np.ndarray) -> pa.BinaryArray:
    """Return a zero-copy binary array over consecutive slices of ``values`` with the given sizes."""
    offsets = (sizes_to_offsets(sizes) * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    )


def from_binary_array(
    strings: pa.Array, dtype: str = "u1"
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat ``dtype`` values and the element count of each string. Inverse of ``to_binary_array``."""
    strings = strings.cast(pa.binary())
    _, offsets, data = strings.buffers()
    bounds = np.frombuffer(offsets, np.int32, len(strings) + 1, 4 * strings.offset)
    values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(dtype)
    return values, np.diff(bounds).astype(np.int64) // values.itemsize


def eight_byte_windows(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return the eight-byte sliding window at each offset of ``data`` as one number, zero-padded at the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), dtype, padded, strides=(1,))
