"""Streaming removal of transport copies with compact state.

Keeping every seen (log_file, line_no) as a state key grows with the number
of lines ever delivered.  Line numbers within a file are nearly contiguous,
so the state here is, per file and block of 2^20 line numbers, the merged
ranges of line numbers already passed on: usually one range per block.  The
block in the grouping key also spreads a very large file over many tasks.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

BLOCK_BITS = 20
STATE_SCHEMA = "ranges binary"


def _decode(state: GroupState) -> np.ndarray:
    if not state.exists:
        return np.empty((0, 2), dtype=np.int64)
    return np.frombuffer(state.get[0], dtype=np.int64).reshape(-1, 2)


def _covered(ranges: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Which values fall inside one of the sorted, disjoint [start, end] ranges."""
    if len(ranges) == 0:
        return np.zeros(len(values), dtype=bool)
    idx = np.searchsorted(ranges[:, 0], values, side="right") - 1
    inside = idx >= 0
    inside[inside] = values[inside] <= ranges[idx[inside], 1]
    return inside


def _merge(ranges: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Add values to the ranges, merging adjacent and overlapping ones."""
    points = np.column_stack([values, values]) if len(values) else np.empty((0, 2), dtype=np.int64)
    allr = np.concatenate([ranges, points]) if len(ranges) else points
    if len(allr) == 0:
        return allr
    allr = allr[np.argsort(allr[:, 0], kind="stable")]
    reached = np.maximum.accumulate(allr[:, 1])
    first = np.flatnonzero(np.concatenate([[True], allr[1:, 0] > reached[:-1] + 1]))
    return np.column_stack([allr[first, 0], reached[np.append(first[1:], len(allr)) - 1]])


def _pass_new_lines(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    ranges = _decode(state)
    for pdf in batches:
        pdf = pdf.drop_duplicates(subset=["line_no"])
        fresh = pdf[~_covered(ranges, pdf["line_no"].to_numpy(dtype=np.int64))]
        if len(fresh):
            ranges = _merge(ranges, fresh["line_no"].to_numpy(dtype=np.int64))
            yield fresh.drop(columns="_block")
    state.update((ranges.astype(np.int64).tobytes(),))


def without_transport_copies_compact(stream: DataFrame) -> DataFrame:
    """Pass each (log_file, line_no) once, however late its copies arrive, with range state.

    The other columns are carried along; a stream of few columns is passed on much faster.
    """
    keyed = stream.withColumn("_block", F.shiftright(F.col("line_no"), BLOCK_BITS))
    return keyed.groupBy("log_file", "_block").applyInPandasWithState(
        _pass_new_lines, stream.schema, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )
