"""Pack numeric sequences into binary values to avoid per-element serialization in Spark."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from bureaumill.llm.words import sizes_to_offsets


def pack_runs(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each run ``values[offsets[i]:offsets[i + 1]]`` into one binary value."""
    byte_offsets = pa.array(offsets * values.itemsize).cast(pa.int32())
    buffers = [
        None,
        byte_offsets.buffers()[1],
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def unpack_runs(
    packed: pa.Array | pa.ChunkedArray, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Recover the values and offsets passed to :func:`pack_runs`. Nulls become empty runs."""
    packed = packed.fill_null(b"")
    sizes, remainders = np.divmod(pc.binary_length(packed).to_numpy(), dtype.itemsize)
    if remainders.any():
        raise ValueError(f"a value is not a run of numbers of {dtype.itemsize} bytes")
    return np.frombuffer(b"".join(packed.to_pylist()), dtype), sizes_to_offsets(sizes)
