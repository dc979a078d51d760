"""Pack small records into blocks for shuffles, where per-row overhead would exceed the payload."""

from itertools import pairwise

import numpy as np
import pyarrow as pa

from pacegate.llm.batches import changes

BLOCK_SCHEMA = "part INT, block BINARY"


def records(dtype: np.dtype, *columns: np.ndarray | int) -> np.ndarray:
    """Build a structured array from columns. The first column determines its length."""
    result = np.empty(len(columns[0]), dtype)
    for name, column in zip(dtype.names, columns, strict=True):
        result[name] = column
    return result


def serialize_blocks(rows: np.ndarray, partition_ids: np.ndarray) -> pa.RecordBatch:
    """Serialize records into one block per partition, byte-transposed so unused bytes compress."""
    order = np.argsort(
        partition_ids.astype(np.min_scalar_type(partition_ids.max(initial=0))),
        kind="stable",
    )
    partition_ids, row_bytes = partition_ids[order], rows.take(order).view(
        np.uint8
    ).reshape(-1, rows.itemsize)
    starts = np.flatnonzero(changes(partition_ids))
    blocks = [
        row_bytes[start:end].T.copy().tobytes()
        for start, end in pairwise([*starts, len(partition_ids)])
    ]
    return pa.record_batch(
        {
            "part": partition_ids[starts].astype(np.int32),
            "block": pa.array(blocks, pa.binary()),
        }
    )


def deserialize_blocks(
    blocks: pa.Table | pa.RecordBatch, dtype: np.dtype
) -> np.ndarray:
    """Deserialize all blocks into a single structured array."""
    byte_matrices = [
        np.frombuffer(block, np.uint8).reshape(dtype.itemsize, -1)
        for block in [b"", *blocks["block"].to_pylist()]
    ]
    return np.stack(np.hstack(byte_matrices), axis=1).ravel().view(dtype)
