"""Deal many small fixed-size records over the cluster as packed blocks.

A record per word or shingle is too small to be a row of its own. Tasks pack the records of
each destination into one binary value per batch; Spark shuffles those, and the receiving
task reads them back as one numpy array.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def pack(part: np.ndarray, records: np.ndarray) -> tuple[np.ndarray, list[bytes]]:
    """The destinations that occur, and the bytes of each one's records in their order."""
    order = np.argsort(part, kind="stable")
    part, raw = part[order], memoryview(records[order].tobytes())
    if not len(part):
        return part, []
    first = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]]))
    edge = (np.append(first, len(part)) * records.dtype.itemsize).tolist()
    return part[first], [bytes(raw[a:b]) for a, b in zip(edge, edge[1:])]


def unpack(column: pa.ChunkedArray, kind: np.dtype) -> np.ndarray:
    """All records of a column of packed blocks."""
    return np.frombuffer(b"".join(x for x in column.to_pylist() if x), kind)
