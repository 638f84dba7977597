"""Process a partition's Arrow batches by user. Each user's rows must be contiguous (`UserPartitionedTable.in_runs`)."""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module's functions by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ROWS_PER_CHUNK = 200_000


def rebatch_by_user(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch the rows so that no user is split across batches."""
    buffered, n_rows = [], 0
    for batch in filter(len, batches):
        if n_rows >= ROWS_PER_CHUNK and (
            last_user_start := np.flatnonzero(flag_run_starts(batch["user_id"]))[-1]
        ):
            yield pa.concat_batches([*buffered, batch[:last_user_start]])
            buffered = []
            n_rows = 0
            batch = batch[last_user_start:]
        buffered.append(batch)
        n_rows += len(batch)
    if buffered:
        yield pa.concat_batches(buffered)


def flag_run_starts(column: pa.Array) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values. Nulls compare equal."""
    is_run_start = np.zeros(len(column), bool)
    is_run_start[0] = is_run_start[
        pc.run_end_encode(column).run_ends.to_numpy()[:-1]
    ] = True
    return is_run_start
