"""Caller-supplied functions: row-to-rows maps, whole-group reduces and map/reduce/finalize.

These are the only operators that move rows into Python workers, and they do so in
Arrow batches (``mapInPandas``), never row by row.  Functions receive and return
pandas DataFrames.

* ``flat_map_rows``  any number of rows out per row in.
* ``reduce_groups``  a function over a whole key group.  With a ``combine`` step the
  reduction is a tree (per input partition, then per hash bucket of a key), so a key
  holding a third of all rows reaches its final group as a bounded number of partials.
* ``map_reduce``     map, an associative reduce applied any number of times
  (over each input partition, then per key after the shuffle), and an optional
  finalize, all with access to shared values.
  Input, emitted and output counts are observed metrics of the same run.
"""

from __future__ import annotations

import logging
import os
import shutil
import sys
import tempfile
from collections.abc import Callable, Mapping, Sequence
from types import MappingProxyType

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

import pandas as pd

log = logging.getLogger(__name__)

_SHIPPED: set[str] = set()

# Partial rows a task buffers before it combines them again.
REDUCE_BUFFER_ROWS = 200_000
# Hash buckets over which the partials of one key are spread before the final step.
SPREAD_BUCKETS = 256


def ship_package(df: DataFrame) -> None:
    """Make this package importable in Python workers (once per application)."""
    sc = df.sparkSession.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    here = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    staging = tempfile.mkdtemp(prefix="rowsmith-pyfiles-")
    archive = shutil.make_archive(os.path.join(staging, "rowsmith"), "zip",
                                  root_dir=os.path.dirname(here), base_dir=os.path.basename(here))
    sc.addPyFile(archive)
    _SHIPPED.add(app)


def ship_functions(*fns: Callable | None) -> None:
    """Send caller functions to workers by value when their module lives outside this
    package, so a function defined in the caller's own module needs no installation."""
    from pyspark import cloudpickle

    for fn in fns:
        name = getattr(fn, "__module__", None)
        module = sys.modules.get(name) if name else None
        if module is None or name == "__main__" or name.split(".")[0] == "rowsmith":
            continue
        cloudpickle.register_pickle_by_value(module)


def flat_map_rows(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Apply ``fn`` to each Arrow batch of rows; it may return any number of rows."""
    ship_package(df)
    ship_functions(fn)

    def run(batches):
        for pdf in batches:
            yield fn(pdf)

    return df.mapInPandas(run, schema)


def _fold(combine: Callable[[pd.DataFrame], pd.DataFrame], buffer_rows: int = REDUCE_BUFFER_ROWS):
    """A partition function that folds the batches of a partition with ``combine``.

    Rows are buffered and combined with the running result once there are ``buffer_rows``
    of them.  A running result of more than half the buffer has many keys and shrinks no
    further, so it is handed on and a new one begun: memory stays at about one buffer,
    however many keys a partition holds.
    """
    def run(batches):
        held: list[pd.DataFrame] = []
        size = 0
        for pdf in batches:
            held.append(pdf)
            size += len(pdf)
            if size >= buffer_rows:
                merged = combine(pd.concat(held, ignore_index=True)).reset_index(drop=True)
                held, size = [merged], len(merged)
                if size > buffer_rows // 2:
                    yield merged
                    held, size = [], 0
        if size:
            yield combine(pd.concat(held, ignore_index=True)).reset_index(drop=True)
    return run


def _fold_sorted(combine: Callable[[pd.DataFrame], pd.DataFrame], keys: Sequence[str]):
    """A partition function for rows sorted by ``keys`` that folds every key completely.

    All keys of a batch but the last are finished and handed on; the last one's partial
    result waits for the next batch.  Memory holds one batch and one key's partial result.
    """
    def run(batches):
        waiting: pd.DataFrame | None = None
        for pdf in batches:
            if not len(pdf):
                continue
            last = pdf[list(keys)].iloc[-1]
            merged = combine(pdf if waiting is None else pd.concat([waiting, pdf], ignore_index=True))
            open_key = pd.Series(True, index=merged.index)
            for key in keys:
                open_key &= merged[key].isna() if pd.isna(last[key]) else merged[key] == last[key]
            if not open_key.all():
                yield merged[~open_key].reset_index(drop=True)
            waiting = merged[open_key].reset_index(drop=True)
        if waiting is not None and len(waiting):
            yield waiting
    return run


def reduce_groups(df: DataFrame, keys: Sequence[str], fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str,
                  combine: Callable[[pd.DataFrame], pd.DataFrame] | None = None,
                  spread: int = SPREAD_BUCKETS) -> DataFrame:
    """Apply ``fn`` to every key group as one pandas DataFrame.

    ``combine`` (optional) reduces a frame holding many keys to a smaller frame with
    the same columns, such that applying ``fn`` afterwards gives the same result.
    With it the reduction is a tree: each input partition is folded first (no
    shuffle), then the partials of each key are spread over ``spread`` hash buckets
    and folded again, and ``fn`` finally sees at most ``spread`` combined partials per
    key.  Without it a group's rows must fit in one worker's memory.
    """
    ship_package(df)
    ship_functions(fn, combine)
    # Python steps cost far more per row than their shuffle bytes suggest, so they keep
    # the session's shuffle parallelism instead of being coalesced into a few tasks.
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    source = df
    if combine is not None:
        local = df.mapInPandas(_fold(combine), df.schema)
        bucket = F.pmod(F.xxhash64(*df.columns), F.lit(spread))
        spread_out = local.withColumn("_bucket", bucket).repartition(parts, *keys, "_bucket")
        ordered = spread_out.sortWithinPartitions(*keys).drop("_bucket")
        source = ordered.mapInPandas(_fold_sorted(combine, keys), df.schema)
    return source.repartition(parts, *keys).groupBy(*keys).applyInPandas(fn, schema)


class MapReduceCounts:
    """Input rows, emitted pairs and output rows of one ``map_reduce`` run."""

    def __init__(self) -> None:
        self.input = Observation("map_reduce_input")
        self.emitted = Observation("map_reduce_emitted")
        self.output = Observation("map_reduce_output")

    def get(self) -> dict[str, int]:
        """Blocks until the result has been computed once."""
        return {
            "input_rows": int(self.input.get["rows"] or 0),
            "emitted_pairs": int(self.emitted.get["pairs"] or 0),
            "output_rows": int(self.output.get["rows"] or 0),
        }

    def log(self, name: str) -> dict[str, int]:
        counts = self.get()
        log.info("%s: %s", name, counts)
        return counts


def map_reduce(df: DataFrame, map_fn: Callable[..., pd.DataFrame], reduce_fn: Callable[..., pd.DataFrame],
               keys: Sequence[str], pair_schema: str, finalize: Callable[..., pd.DataFrame] | None = None,
               out_schema: str | None = None,
               scope: Mapping[str, object] | None = None) -> tuple[DataFrame, MapReduceCounts]:
    """Run map, reduce and finalize written as pandas functions.

    ``map_fn`` turns a batch of input rows into (key..., value...) pairs with
    ``pair_schema``.  ``reduce_fn`` takes pairs of many keys and returns one row per
    key with the same columns; it must be associative and commutative, because it is
    applied to the pairs of each input partition, then again to the partials of each
    key after a hash shuffle on the keys.  ``finalize`` maps finished keys to
    ``out_schema``; it is called with some keys at a time.  Keys may be null if
    ``reduce_fn`` keeps them.

    ``scope`` holds shared values, such as totals or settings.  If it is given, all three
    functions get it as a second argument, a read-only mapping.  It is sent once to each
    executor, so it must be small; what grows with the data belongs in a join.

    A task holds one buffer of pairs before the shuffle, and one batch and one key after it.
    """
    ship_package(df)
    ship_functions(map_fn, reduce_fn, finalize)
    counts = MapReduceCounts()
    pair_cols = T.StructType.fromDDL(pair_schema).names
    shared = None if scope is None else df.sparkSession.sparkContext.broadcast(dict(scope))

    def call(fn: Callable[..., pd.DataFrame], frame: pd.DataFrame) -> pd.DataFrame:
        return fn(frame) if shared is None else fn(frame, MappingProxyType(shared.value))

    def reduce_pairs(pairs: pd.DataFrame) -> pd.DataFrame:
        return call(reduce_fn, pairs)[pair_cols]

    def map_and_combine(batches):
        emitted = 0

        def pairs_of_batches():
            nonlocal emitted
            for pdf in batches:
                pairs = call(map_fn, pdf)[pair_cols]
                emitted += len(pairs)
                yield pairs

        for partial in _fold(reduce_pairs)(pairs_of_batches()):
            marks = [0] * len(partial)
            if marks:
                marks[0], emitted = emitted, 0
            yield partial.assign(_emitted=pd.Series(marks, dtype="int64"))

    def finish(batches):
        for reduced in _fold_sorted(reduce_pairs, keys)(batches):
            yield reduced if finalize is None else call(finalize, reduced)

    observed = df.observe(counts.input, F.count(F.lit(1)).alias("rows"))
    partials = observed.mapInPandas(map_and_combine, f"{pair_schema}, _emitted long")
    partials = partials.observe(counts.emitted, F.sum("_emitted").alias("pairs")).drop("_emitted")
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    by_key = partials.repartition(parts, *keys).sortWithinPartitions(*keys)
    result = by_key.mapInPandas(finish, out_schema or pair_schema)
    result = result.observe(counts.output, F.count(F.lit(1)).alias("rows"))
    return result, counts
