"""Removes passages that stand more than once in a collection: every byte of a repeated 200-byte string.

The test for a string is the one of a suffix array: in sorted order, a suffix has its
longest match next to it.  Sorting the suffix of every byte would move hundreds of bytes
for each one, so suffixes are thinned out first, without losing a match:

1. Each possible start of a 200-byte string is assigned to an anchor, the place with the
   smallest hash among the next ``WINDOW``.  Equal strings have equal anchors, and the text
   behind an anchor (its core) is part of every string assigned to it.  Starts whose core
   stands nowhere else can't match and are done.
2. For the others, one suffix per anchor is sorted: from its first start to the end of its
   last string.  Only the stretches of text that hold such suffixes are kept for this, so
   the texts themselves have stopped moving when the suffixes, several times as long, do.
   Every task sorts its own suffixes into runs and sends them front-coded, as the length
   shared with the suffix before and the rest.  Runs are dealt out by their
   first 200 bytes and merged by a tournament of losers that remembers how much a suffix
   shares with the last winner, so bytes known to be equal are never compared again.  A suffix
   that is contained in its neighbour repeats as a whole.
3. At the ends of a passage only some of an anchor's strings repeat.  These few are
   compared one by one, by digests, with the strings of the same core.

Copies of a suffix within a run travel as one, so a passage that a third of all documents
share adds one suffix per run.  Texts and runs travel compressed.  Matches never cross documents.  A null text counts as
empty; texts under 200 bytes are kept whole.  Rows with equal ids stay apart, and repeated
rows are copies of each other.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowsmith.operators.custom import ship_package
from rowsmith.session import fresh_dir
from rowsmith.sources.tables import read_table

LENGTH = 200
# Starts that an anchor can stand for, and the bytes that are hashed to choose it.
WINDOW, GRAM = 64, 16
CORE = LENGTH - WINDOW + 1
# Bytes that are hashed at once, and text whose suffixes are merged in one group.
STEP = 1 << 18
MERGED_BYTES = 8 << 20
RUN_BYTES = 4 << 20


class _Stored:
    """A step's rows, written to a new folder of the shared storage and read back as ``rows``.

    Shuffles that only this step needed are removed with it, as several steps of the size
    of the texts follow each other.  ``remove`` deletes the folder when no later step reads it.
    """

    def __init__(self, df: DataFrame, name: str) -> None:
        self._spark = df.sparkSession
        self._path = fresh_dir(self._spark, f"passage-{name}")
        cleanup = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
        before = self._spark.conf.get(cleanup, "false")
        self._spark.conf.set(cleanup, "true")
        try:
            df.write.mode("errorifexists").option("compression", "zstd").parquet(self._path)
        finally:
            self._spark.conf.set(cleanup, before)
        self.rows = self._spark.read.parquet(self._path)

    def remove(self) -> None:
        context = self._spark.sparkContext
        path = context._jvm.org.apache.hadoop.fs.Path(self._path)
        path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)


@F.pandas_udf(T.BinaryType())
def _deflate(body: pd.Series) -> pd.Series:
    return body.map(lambda text: zlib.compress(text, 1))


@lru_cache(maxsize=1)
def _hash_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A number per byte value, and the powers of a base and of its inverse modulo 2 ** 64."""
    values = [int.from_bytes(hashlib.blake2b(bytes([i]), digest_size=8).digest()) for i in range(256)]
    base = values[0] | 1
    powers = [np.full(2 * (STEP + LENGTH), x, dtype=np.uint64) for x in (base, pow(base, -1, 1 << 64))]
    for x in powers:
        x[0] = 1
    return np.array(values, dtype=np.uint64), np.cumprod(powers[0]), np.cumprod(powers[1])


def find_anchors(parts: list[bytes]) -> tuple[np.ndarray, ...]:
    """Anchors of texts: number of the text, first and last start assigned to the anchor, and hash of its core."""
    values, powers, inverse = _hash_tables()
    text = np.frombuffer(b"".join(parts), dtype=np.uint8)
    ends = np.cumsum([len(part) for part in parts])
    n = len(text)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(values[text] * powers[:n], out=sums[1:])
    least = (sums[GRAM:] - sums[:-GRAM]) * inverse[:n - GRAM + 1]
    place = np.arange(len(least), dtype=np.int32)
    span = 1
    while span < WINDOW:  # smallest hash, and its first place, among ever more neighbours
        step = min(span, WINDOW - span)
        smaller = least[step:] < least[:-step]
        least = np.where(smaller, least[step:], least[:-step])
        place = np.where(smaller, place[step:], place[:-step])
        span += step
    possible = np.ones(n, dtype=bool)
    for end in ends:
        possible[max(0, end - LENGTH + 1):end] = False
    starts = np.flatnonzero(possible)
    anchor = place[starts]
    new = np.ones(len(starts), dtype=bool)
    new[1:] = (np.diff(anchor) != 0) | (np.diff(starts) != 1)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(starts)) - 1
    anchor, first, last = anchor[first], starts[first], starts[last]
    owner = np.searchsorted(ends, first, side="right")
    begin = (ends - [len(part) for part in parts])[owner]
    core = (sums[anchor + CORE] - sums[anchor]) * inverse[anchor]
    return owner, first - begin, last - begin, core.view(np.int64)


def _anchors_of_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Anchors (row, first, last, core) of rows (row, body); long texts are read in overlapping parts."""
    def found(held: list[tuple[int, int, bytes]]) -> pd.DataFrame:
        owner, first, last, core = find_anchors([part for _, _, part in held])
        offset = np.array([at for _, at, _ in held])[owner]
        return pd.DataFrame({"row": np.array([row for row, _, _ in held])[owner], "first": first + offset,
                             "last": last + offset, "core": core})

    held, size = [], 0
    for batch in batches:
        for row, body in zip(batch["row"], batch["body"]):
            for at in range(0, len(body) - LENGTH + 1, STEP):
                held.append((row, at, body[at:at + STEP + LENGTH - 1]))
                size += len(held[-1][2])
                if size >= STEP:
                    yield found(held)
                    held, size = [], 0
    if held:
        yield found(held)


def shared_length(a: bytes, b: bytes, known: int = 0) -> int:
    """Length of the common beginning of two texts that share ``known`` bytes."""
    n = min(len(a), len(b))
    if a[known:n] == b[known:n]:
        return n
    return n - (((int.from_bytes(a[known:n]) ^ int.from_bytes(b[known:n])).bit_length() + 7) >> 3)


def front_code(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, bytes]:
    """Sorted texts as lengths shared with the text before, lengths of the rests, and the rests."""
    shared = [0, *map(shared_length, texts, texts[1:])][:len(texts)]
    rests = [text[k:] for text, k in zip(texts, shared)]
    return np.array(shared, dtype="<i4"), np.array([len(rest) for rest in rests], dtype="<i4"), b"".join(rests)


def read_front_coded(shared: np.ndarray, lengths: np.ndarray, rests: bytes) -> Iterator[tuple[int, bytes]]:
    """Texts of a front-coded run, each with the length that it shares with the one before."""
    text, at = b"", 0
    for same, length in zip(shared.tolist(), lengths.tolist()):
        text = text[:same] + rests[at:at + length]
        at += length
        yield same, text


def merge_runs(runs: list[Iterator[tuple[int, bytes]]]) -> Iterator[tuple[int, int, bytes]]:
    """Merge sorted runs: number of the run, length shared with the text before, text.

    Every loser keeps the length that it shares with the winner that beat it.  Of two texts
    that share different lengths with the last winner, the one that shares more comes
    first, without a look at either.
    """
    size = len(runs)
    losers: list[tuple[int, int] | None] = [None] * size
    texts = [b""] * size

    def climb(run: int) -> tuple[int, int] | None:
        shared, texts[run] = next(runs[run], (-1, b""))  # an ended run loses to all others
        node = (run + size) >> 1
        while node:
            other = losers[node]
            if other is None:
                losers[node] = (shared, run)
                return None
            if other[0] > shared:
                losers[node], (shared, run) = (shared, run), other
            elif other[0] == shared >= 0:
                a, b = texts[run], texts[other[1]]
                both = shared_length(a, b, shared)
                if both == len(b) < len(a) or (both < min(len(a), len(b)) and b[both] < a[both]):
                    losers[node], run = (both, run), other[1]
                else:
                    losers[node] = (both, other[1])
            node >>= 1
        return shared, run

    best = None
    for run in range(size):
        best = climb(run) or best
    while best and best[0] >= 0:
        shared, run = best
        yield run, shared, texts[run]
        best = climb(run)


_STRETCH = "row long, start long, body binary, anchors array<long>"
_RUN = "part long, marks binary, shared binary, lengths binary, rests binary"
_MERGED = "row long, first long, last long, core long, whole boolean, body binary"


def _stretches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Cut the stretches that hold the anchors' strings out of rows (row, packed body, anchors)."""
    for batch in batches:
        rows = []
        for row, packed, anchors in zip(batch["row"], batch["packed"], batch["anchors"]):
            body = zlib.decompress(packed)
            anchors = anchors.reshape(-1, 3)
            anchors = anchors[np.argsort(anchors[:, 0])]
            ends = np.maximum.accumulate(anchors[:, 1]) + LENGTH
            for own in np.split(anchors, np.flatnonzero(anchors[1:, 0] > ends[:-1]) + 1):
                start = own[0, 0]
                rows.append((row, start, body[start:own[:, 1].max() + LENGTH], own.ravel()))
        yield pd.DataFrame(rows, columns=["row", "start", "body", "anchors"])


def _sorted_runs(parts: int):
    """Turn stretches (row, start, body, anchors) into front-coded runs, one per group of texts and part.

    ``marks`` holds row, first, last, core and the number of copies of each suffix.  Copies
    beyond the first are known to repeat and go along with an empty run, to any part.
    """
    def run(suffixes: list[tuple]) -> Iterator[pd.DataFrame]:
        suffixes.sort(key=lambda x: x[0])
        dealt: dict[int, list[list]] = {}
        copies = []
        before = None
        for text, *mark in suffixes:
            if text == before:
                latest[2] += 1
                copies.append((*mark, 2))
            else:
                latest = [text, mark, 1]
                dealt.setdefault(zlib.crc32(text[:LENGTH]) % parts, []).append(latest)
                before = text
        rows = [(part, np.array([(*mark, n) for _, mark, n in own], dtype="<i8").tobytes(),
                 *[zlib.compress(x) for x in front_code([text for text, _, _ in own])]) for part, own in dealt.items()]
        if copies:
            rows.append((copies[0][0] % parts, np.array(copies, dtype="<i8").tobytes(), b"", b"", b""))
        yield pd.DataFrame(rows, columns=["part", "marks", "shared", "lengths", "rests"])

    def runs(batches):
        held, size = [], 0
        for batch in batches:
            for row, start, body, anchors in zip(batch["row"], batch["start"], batch["body"], batch["anchors"]):
                for first, last, core in anchors.reshape(-1, 3).tolist():
                    held.append((body[first - start:last - start + LENGTH], row, first, last, core))
                    size += len(held[-1][0])
                    if size >= RUN_BYTES:
                        yield from run(held)
                        held, size = [], 0
        if held:
            yield from run(held)
    return runs


def _merge_part(runs: pd.DataFrame) -> pd.DataFrame:
    """Merge the runs of one part; a suffix repeats as a whole if a neighbour begins with it.

    The text is kept for suffixes that don't, and for one of each set of equal ones.
    """
    marks = [np.frombuffer(m, dtype="<i8").reshape(-1, 5) for m in runs["marks"]]
    copies = np.concatenate([m for m, rests in zip(marks, runs["rests"]) if not rests] or [np.empty((0, 5), dtype="<i8")])
    known = pd.DataFrame(copies[:, :4], columns=["row", "first", "last", "core"]).assign(whole=True, body=None)
    marks = [m for m, rests in zip(marks, runs["rests"]) if rests]
    if not marks:
        return known
    coded = [read_front_coded(*[np.frombuffer(zlib.decompress(x), dtype="<i4") for x in (shared, lengths)], zlib.decompress(rests))
             for shared, lengths, rests in zip(runs["shared"], runs["lengths"], runs["rests"]) if rests]
    sources, shared, texts = zip(*merge_runs(coded))
    sources, shared = np.array(sources), np.array([*shared, 0])
    lengths = np.array([len(text) for text in texts])
    order = np.empty(len(texts), dtype=np.int64)  # suffixes leave a run in the order of its marks
    order[np.argsort(sources, kind="stable")] = np.arange(len(texts))
    mark = np.concatenate(marks)[order]
    whole = (mark[:, 4] > 1) | (np.maximum(shared[:-1], shared[1:]) >= lengths)
    again = (shared[:-1] == lengths) & (np.append(0, lengths[:-1]) == lengths)
    merged = pd.DataFrame(mark[:, :4], columns=["row", "first", "last", "core"]).assign(
        whole=whole, body=[None if copy else text for copy, text in zip(again & whole, texts)])
    return pd.concat([known, merged]) if len(known) else merged


def _repeated(rows: DataFrame, *key: str) -> DataFrame:
    """Rows whose key stands in other rows too; they move once, for the count and the choice."""
    return rows.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy(*key))).where("n > 1").drop("n")


def repeated_starts(bodies: DataFrame) -> DataFrame:
    """Where repeated strings of ``LENGTH`` bytes start in a stored table (row, body), read several times.

    Returns row, first and last: every place from first to last starts such a string.
    """
    ship_package(bodies)
    anchors = bodies.mapInPandas(_anchors_of_rows, "row long, first long, last long, core long")
    found = _Stored(_repeated(anchors, "core").groupBy("row").agg(
        F.flatten(F.collect_list(F.array("first", "last", "core"))).alias("anchors")), "candidates")
    stretches = _Stored(bodies.select("row", _deflate("body").alias("packed")).join(found.rows, "row").mapInPandas(
        _stretches, _STRETCH), "stretches")
    found.remove()
    parts = (bodies.agg(F.sum(F.octet_length("body"))).first()[0] or 0) // MERGED_BYTES + 1
    runs = stretches.rows.mapInPandas(_sorted_runs(parts), _RUN)
    merged = _Stored(runs.groupBy("part").applyInPandas(_merge_part, _MERGED), "suffixes").rows
    stretches.remove()

    # The ends of passages: single strings of suffixes that don't repeat as a whole.
    open_ends = merged.where("not whole")
    witnesses = merged.where("whole and body is not null").join(open_ends.select("core").distinct(), "core", "left_semi")
    string = F.substring(F.col("body"), F.col("i") + 1, F.lit(LENGTH))
    single = open_ends.unionByName(witnesses.select(open_ends.columns)).select(
        "*", F.explode(F.sequence(F.lit(0), (F.col("last") - F.col("first")).cast("int"))).alias("i")).select(
        "core", F.xxhash64(string).alias("digest"), "row", (F.col("first") + F.col("i")).alias("first"), "whole")
    ends = _Stored(_repeated(single, "core", "digest").where("not whole").select("row", "first"), "ends").rows
    return merged.where("whole").select("row", "first", "last").unionByName(
        ends.select("row", "first", F.col("first").alias("last")))


def without_repeats(texts: DataFrame, column: str = "text") -> DataFrame:
    """``texts`` with ``column`` as the bytes that are left, and three more columns.

    These are n_bytes (before), n_removed and n_spans (maximal removed stretches); columns
    of these names are replaced.
    """
    texts = texts.drop("n_bytes", "n_removed", "n_spans")
    own = F.struct(*[c for c in texts.columns if c != column]) if len(texts.columns) > 1 else F.lit(None).cast("string")
    stored = _Stored(texts.select(F.monotonically_increasing_id().alias("row"), own.alias("own"),
                                  F.coalesce(F.col(column).cast("binary"), F.lit(b"")).alias("body")), "texts").rows
    starts = repeated_starts(stored.select("row", "body"))
    spans = _Stored(starts.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("first", "last"))).alias("spans")), "spans").rows

    @F.pandas_udf("kept binary, n_bytes long, n_removed long, n_spans long")
    def cut(packed: pd.Series, first: pd.Series, last: pd.Series) -> pd.DataFrame:
        rows = []
        for text, starts, ends in zip(map(zlib.decompress, packed), first, last):
            kept, at, spans = [], 0, 0
            if starts is not None and len(starts):
                ends = np.maximum.accumulate(np.asarray(ends)) + LENGTH
                gaps = np.flatnonzero(np.asarray(starts)[1:] > ends[:-1]) + 1
                for begin, end in zip(np.append(starts[0], starts[gaps]), np.append(ends[gaps - 1], ends[-1])):
                    kept.append(text[at:begin])
                    at, spans = end, spans + 1
            left = b"".join([*kept, text[at:]])
            rows.append((left, len(text), len(text) - len(left), spans))
        return pd.DataFrame(rows, columns=["kept", "n_bytes", "n_removed", "n_spans"])

    packed = stored.select("row", "own", _deflate("body").alias("packed"))
    found = packed.join(spans, "row", "left").withColumn("_cut", cut("packed", "spans.first", "spans.last"))
    columns = [F.col("_cut.kept").alias(c) if c == column else F.col("own")[c].alias(c) for c in texts.columns]
    return found.select(*columns, "_cut.n_bytes", "_cut.n_removed", "_cut.n_spans")


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated passages of the whole ``documents`` table: what is removed, and a digest of what stays."""
    kept = without_repeats(read_table(spark, folder, "documents", ["doc_id", "text"]))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("text", 256).alias("kept_sha256"))
