"""Groups of rows inside Arrow functions, for inputs sorted by a key within each partition."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def gathered(rows: DataFrame, key: str) -> DataFrame:
    """Bring the rows of each key together, next to each other."""
    return rows.repartition(key).sortWithinPartitions(key)


def groups(batches: Iterator[pa.RecordBatch], least: int = 2) -> Iterator[pa.Table]:
    """The rows of each key (the first column, of integers), with groups that span batches put together.

    Keys of fewer than ``least`` rows (1 or 2) are skipped.
    """
    held: list[pa.RecordBatch] = []
    held_key = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(0).to_numpy()
        bounds = [0, *(np.flatnonzero(np.diff(keys)) + 1).tolist(), len(keys)]
        for start, end in zip(bounds, bounds[1:]):
            if held and held_key != keys[start]:
                if len(held) > 1 or held[0].num_rows >= least:
                    yield pa.Table.from_batches(held)
                held = []
            held_key = keys[start]
            if end < len(keys) and not held:
                if end - start >= least:
                    yield pa.Table.from_batches([batch.slice(start, end - start)])
            else:
                held.append(batch.slice(start, end - start))
    if held and (len(held) > 1 or held[0].num_rows >= least):
        yield pa.Table.from_batches(held)
