"""Per-key state machines over ordered rows, streamed through Arrow batches.

Some per-key logic is inherently sequential (an anchor that moves on every
firing, greedy pattern matching). Rows are hash-partitioned by key, sorted
within each partition, and fed batch by batch to a processor that carries only
its small per-key state between batches. Memory stays bounded by that state,
never by the size of a key's group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame


class KeyedProcessor:
    """Base class: ``process`` receives one sorted pandas batch and returns output rows.

    Subclasses keep the state of the current key; :meth:`new_key` is called
    whenever the key changes and :meth:`finish` at the end of the partition.
    """

    columns: list[str] = []

    def __init__(self):
        self.key = None
        self.out: list[tuple] = []

    def new_key(self, key) -> None:
        raise NotImplementedError

    def row(self, rec) -> None:
        raise NotImplementedError

    def close_key(self) -> None:
        """Called before switching away from a key and at the end of input."""

    def emit(self, *values) -> None:
        self.out.append(values)

    def drain(self) -> pd.DataFrame:
        frame = pd.DataFrame(self.out, columns=self.columns)
        self.out = []
        return frame


def sequential_scan(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                    factory: Callable[[], KeyedProcessor], schema: str,
                    num_partitions: int | None = None) -> DataFrame:
    """Run ``factory()``'s processor over every key's rows in ``order``."""
    keys = list(keys)
    parted = df.repartition(num_partitions, *keys) if num_partitions else df.repartition(*keys)
    parted = parted.sortWithinPartitions(*keys, *order)
    cols = df.columns
    key_idx = [cols.index(k) for k in keys]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        proc = factory()
        started = False
        for pdf in batches:
            for rec in pdf.itertuples(index=False, name=None):
                key = tuple(rec[i] for i in key_idx)
                if not started or key != proc.key:
                    if started:
                        proc.close_key()
                    proc.key = key
                    proc.new_key(key)
                    started = True
                proc.row(rec)
            if proc.out:
                yield proc.drain()
        if started:
            proc.close_key()
        if proc.out:
            yield proc.drain()

    return parted.mapInPandas(run, schema)
