"""Caller functions over groups that are handed over in order, a frame at a time.

Rows are dealt out by key and sorted inside each partition, which Spark does on disk where
memory is short.  A group then arrives as a stream of frames, so a function that keeps only
running values handles a group of any size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame

from rowsmith.operators.custom import ship_functions, ship_package


def pieces_of_groups(frames: Iterable[pd.DataFrame], keys: Sequence[str]) -> Iterator[tuple[int, pd.DataFrame]]:
    """Cut frames of rows sorted by ``keys`` where a key changes: number of the group, rows.

    A group that spans several frames keeps its number.  Null keys are equal.
    """
    number, last = -1, None
    for frame in frames:
        if not len(frame):
            continue
        own = frame[list(keys)]
        before = own.shift()
        if last is not None:
            before.iloc[0] = last
        changed = ~((own == before) | (own.isna() & before.isna())).all(axis=1).to_numpy()
        changed[0] |= last is None
        cuts = np.flatnonzero(changed)
        bounds = [*([] if changed[0] else [0]), *cuts.tolist(), len(frame)]
        for start, end in zip(bounds, bounds[1:]):
            number += bool(changed[start])
            yield number, frame.iloc[start:end].reset_index(drop=True)
        last = own.iloc[-1].tolist()


def scan_groups(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str],
                fn: Callable[[Iterator[pd.DataFrame]], Iterable[pd.DataFrame]], schema: str) -> DataFrame:
    """Call ``fn`` once for each key with its rows in ``order_by`` order.

    ``fn`` takes an iterator of frames, which together hold the group's rows, and returns
    frames of ``schema``; it need not read the group to its end.
    """
    ship_package(df)
    ship_functions(fn)

    def run(frames):
        for _, pieces in groupby(pieces_of_groups(frames, keys), key=lambda piece: piece[0]):
            yield from fn(frame for _, frame in pieces)

    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(parts, *keys).sortWithinPartitions(*keys, *order_by).mapInPandas(run, schema)
