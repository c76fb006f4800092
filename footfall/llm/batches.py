"""Rechunk Spark's Arrow batches so that task memory doesn't depend on the input batch size."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from footfall.llm.arrays import lengths_to_offsets, run_offsets

# Small enough that arrays with a few numbers per word still fit in the CPU cache.
SLICE_BYTES = 512 * 1024

# A tokenizer encodes each distinct word only once within a slice of this size.
SHARING_BYTES = 12 * 1024 * 1024


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Return slices of whole texts, each no larger than `slice_bytes` plus its last text."""
    starts = lengths_to_offsets(pc.binary_length(texts).to_numpy() + 1)[:-1]
    boundaries = run_offsets(starts // slice_bytes).tolist()
    return map(slice, boundaries[:-1], boundaries[1:])


def map_slices(
    function: Callable[[pa.Array], pa.Array],
    texts: pa.Array,
    slice_bytes: int = SLICE_BYTES,
) -> pa.Array:
    """Apply `function`, which returns one value per text, slice by slice and concatenate."""
    results = [
        function(texts[row_slice]) for row_slice in iter_text_slices(texts, slice_bytes)
    ]
    release_memory()
    return pa.concat_arrays(results or [function(texts)])


def split_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches by the byte size of their `text` column."""
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"], slice_bytes):
            yield batch[row_slice]
        release_memory()


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, target_rows: int
) -> Iterator[pa.RecordBatch]:
    """Rechunk batches sorted by an integer key so that no key spans two batches.

    A batch ends with the group that brings it to `target_rows`. The caller must bound group size.
    """
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        group_starts = run_offsets(buffer[key].to_numpy())[:-1]
        offset = 0
        while (next_group := np.searchsorted(group_starts, offset + target_rows)) < len(
            group_starts
        ):
            yield buffer[offset : group_starts[next_group]]
            offset = group_starts[next_group]
        buffer = buffer[offset:]
    if buffer is not None and len(buffer):
        yield buffer
    release_memory()


def release_memory() -> None:
    """Release unused Arrow memory so that Spark's idle workers don't retain their peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
