"""Streaming state that tracks each unit's runs of consecutive days. This code runs on executors.

Days are counted from the epoch, and a run's end is exclusive. A small group of units from the same
facility shares one state store entry, which holds their runs keyed by generator.
"""

from collections import defaultdict
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql.streaming.state import GroupState

RUN_STATE_SCHEMA = "starts map<string, array<int>>, ends map<string, array<int>>"
UNIT_DAYS_SCHEMA = "facility string, generator string, days array<int>"
UNIT_RUNS_SCHEMA = (
    "facility string, generator string, start int, end int, latest_end int"
)

_RUN_COLUMNS = pd.Index(["facility", "generator", "start", "end", "latest_end"])

# Reports arrive in date order, so a unit rarely repeats within a single Arrow batch.
_MAX_BUFFERED_BATCHES = 10


def gather_days(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate buffered batches to one row per unit, reducing shuffle volume for hot keys."""
    for first_batch in batches:
        reports = pa.Table.from_batches(
            [first_batch, *islice(batches, _MAX_BUFFERED_BATCHES - 1)]
        )
        grouped = reports.group_by(["facility", "generator"], use_threads=False)
        unit_days = grouped.aggregate([("day", "distinct")])
        yield from unit_days.rename_columns({"day_distinct": "days"}).to_batches()


def merge_runs(
    starts: list[int], ends: list[int], days: np.ndarray
) -> tuple[list, list]:
    """Merge a non-empty array of days into existing runs and return the maximal runs in order."""
    sorted_starts = np.sort(np.append(np.array(starts, days.dtype), days))
    sorted_ends = np.sort(np.append(np.array(ends, days.dtype), days + 1))
    is_gap = sorted_starts[1:] > sorted_ends[:-1]
    return (
        sorted_starts[np.append(True, is_gap)].tolist(),
        sorted_ends[np.append(is_gap, True)].tolist(),
    )


def add_days(
    sisters: tuple[str, str], chunks: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Merge a micro-batch's days into the group state and emit all runs of each changed unit.

    ``sisters`` is the grouping key of the units that share this state entry.
    """
    facility, _ = sisters
    starts, ends = state.get if state.exists else ({}, {})
    changed_generators = set()
    for chunk in chunks:
        days_by_generator = defaultdict(list)
        for generator, days in zip(
            chunk["generator"].to_numpy(), chunk["days"].to_numpy()
        ):
            days_by_generator[generator].append(days)
        for generator, days in days_by_generator.items():
            previous_runs = starts.get(generator, []), ends.get(generator, [])
            merged_runs = merge_runs(*previous_runs, np.concatenate(days))
            if merged_runs != previous_runs:
                starts[generator], ends[generator] = merged_runs
                changed_generators.add(generator)
    if changed_generators:
        state.update((starts, ends))
        rows = [
            (facility, generator, start, end, ends[generator][-1])
            for generator in sorted(changed_generators)
            for start, end in zip(starts[generator], ends[generator])
        ]
        # Use object dtype: type inference would cost several times as much as merging the runs.
        yield pd.DataFrame(np.array(rows, object), columns=_RUN_COLUMNS, dtype=object)
