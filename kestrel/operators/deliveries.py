"""Drop repeated deliveries of topic records on a stream, with a state that doesn't grow with the records.

What was seen of a partition is kept as merged intervals of offsets. A partition read without holes is one
interval however many records it had, so the state grows with the gaps.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState

# Offsets whose intervals are kept together; a busy partition is spread over tasks by such blocks.
_BLOCK = 100_000


def add_offsets(bounds: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Intervals (from, until, from, until, ...) with ``offsets``, which are new and distinct, added.

    Where two intervals touch, the end of one is the start of the other; both go, which merges them.
    """
    values, times = np.unique(np.concatenate([bounds, offsets, offsets + 1]), return_counts=True)
    return values[times == 1]


def _new_records(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    bounds = np.array(state.get[0] if state.exists else [], dtype=np.int64)
    for frame in frames:
        frame = frame.drop(columns="_block").drop_duplicates("offset")
        offsets = frame["offset"].to_numpy(np.int64)
        # An odd number of bounds up to an offset means that it lies inside an interval.
        new = np.searchsorted(bounds, offsets, side="right") % 2 == 0
        bounds = add_offsets(bounds, offsets[new])
        yield frame[new]
    state.update((bounds.tolist(),))


def first_deliveries(records: DataFrame) -> DataFrame:
    """Each record (topic, partition, offset) of a stream once, also across restarts of its query."""
    # Times travel as numbers, so that no time zone touches them.
    times = [f.name for f in records.schema if isinstance(f.dataType, T.TimestampType)]
    plain = records.withColumns({c: F.unix_micros(c) for c in times}) if times else records
    blocks = plain.withColumn("_block", F.floor(F.col("offset") / _BLOCK)).groupBy("topic", "partition", "_block")
    new = blocks.applyInPandasWithState(_new_records, plain.schema, "bounds array<bigint>", "append", "NoTimeout")
    return new.withColumns({c: F.timestamp_micros(c) for c in times}) if times else new
