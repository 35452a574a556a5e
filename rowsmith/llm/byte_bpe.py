"""Byte-level BPE: encoding of whole texts by merge ranks, and decoding of the ids.

Encoding works on a corpus of distinct words, not text by text.  An inverted index maps
each mergeable pair to the positions where it stands; merges are replayed in rank order,
each over all its positions at once, and only the neighbours of a merged position are
looked up again.  A task gathers the distinct words of many documents, replays the merges
for those it has not met before, and assembles each document's ids from the words.

Words repeat across documents, so most are encoded once per worker.  When the table of
known pieces reaches ``MAX_KNOWN`` entries it keeps only those that have come up again;
this bounds memory and never changes a result.

Nulls count as empty texts and yield no ids.  Extra columns pass through unchanged.
"""

from __future__ import annotations

import base64
import heapq
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowsmith.operators.custom import ship_package
from rowsmith.sources.tables import read_table

# Splits a text into the words that are encoded separately.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Characters of text that a task encodes together.
GROUP_CHARS = 3_000_000
# Known pieces of text a worker keeps.
MAX_KNOWN = 300_000

def _sorted_distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.concatenate(([True], values[1:] != values[:-1]))] if len(values) else values


_NO_PAIR = np.iinfo(np.int32).max
_SPACE_AFTER_SPACE = re.compile(r"\s ")
_BEFORE_SPACE = re.compile(r"(?<=\S)(?= )")


class MergeRanks:
    """A vocabulary of byte strings by rank, and every pair of entries that joins to a third."""

    def __init__(self, path: str) -> None:
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.vocabulary = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.vocabulary[rank] = token
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int64)
        pairs = sorted((ranks[token[:cut]] << 32 | ranks[token[cut:]], rank)
                       for token, rank in ranks.items() for cut in range(1, len(token))
                       if token[:cut] in ranks and token[cut:] in ranks)
        self._pairs = np.array([p for p, _ in pairs], dtype=np.int64)
        self._joined = np.array([r for _, r in pairs], dtype=np.int32)

    def joined(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair's concatenation, or a value above all ranks."""
        wanted = left << 32 | right
        at = np.minimum(np.searchsorted(self._pairs, wanted), len(self._pairs) - 1)
        return np.where(self._pairs[at] == wanted, self._joined[at], _NO_PAIR)

    def replay(self, words: list[bytes]) -> list[bytes]:
        """The ids of each word, as little-endian unsigned 32-bit integers."""
        sizes = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        token = self.byte_ids[np.frombuffer(b"".join(words), dtype=np.uint8)]
        n, ends = len(token), np.cumsum(sizes)
        after, before = np.arange(1, n + 1), np.arange(-1, n - 1)
        filled = sizes > 0
        after[ends[filled] - 1] = -1
        before[(ends - sizes)[filled]] = -1
        rank = np.full(n, _NO_PAIR, dtype=np.int32)
        alive = np.ones(n, dtype=bool)
        index: dict[int, list[np.ndarray]] = {}
        waiting: list[int] = []

        def look_up(at: np.ndarray) -> None:
            """Find the pair that starts at each position and file the position under its rank."""
            inner = after[at] >= 0
            rank[at[~inner]] = _NO_PAIR
            at = at[inner]
            found = self.joined(token[at], token[after[at]])
            rank[at] = found
            hit = found < _NO_PAIR
            at, found = at[hit], found[hit]
            if not len(at):
                return
            order = np.argsort(found, kind="stable")
            at, found = at[order], found[order]
            cuts = np.flatnonzero(np.diff(found)) + 1
            for part, r in zip(np.split(at, cuts), found[np.concatenate(([0], cuts))].tolist()):
                if r not in index:
                    index[r] = []
                    heapq.heappush(waiting, r)
                index[r].append(part)

        look_up(np.arange(n))
        while waiting:
            r = heapq.heappop(waiting)
            at = _sorted_distinct(np.concatenate(index.pop(r)))
            at = at[rank[at] == r]
            if not len(at):
                continue
            # In a run of overlapping pairs (aaaa) every other pair merges, from the left.
            chained = np.concatenate(([False], at[1:] == after[at[:-1]]))
            steps = np.arange(len(at))
            at = at[(steps - np.maximum.accumulate(np.where(chained, 0, steps))) % 2 == 0]
            gone = after[at]
            token[at] = r
            alive[gone] = False
            rank[gone] = _NO_PAIR
            after[at] = after[gone]
            inner = after[at] >= 0
            before[after[at[inner]]] = at[inner]
            left = before[at]
            look_up(_sorted_distinct(np.concatenate((at, left[left >= 0]))))
        ids = token[alive].astype("<u4").tobytes()
        stops = (4 * np.concatenate(([0], np.cumsum(alive)))[ends]).tolist()
        return [ids[a:b] for a, b in zip([0, *stops], stops)]

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.vocabulary.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


class Encoder:
    """Encodes texts by replaying merges over the distinct words that were not met before."""

    def __init__(self, path: str) -> None:
        self.ranks = MergeRanks(path)
        # The vocabulary's split counts exactly the characters with the White_Space property as space.
        self._words = regex.compile(SPLIT_PATTERN.replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}"))
        self._known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text.  Texts are cut before each space that follows a visible
        character; no word reaches across such a cut, so the pieces can be encoded alone."""
        cut = [_BEFORE_SPACE.split(t) if _SPACE_AFTER_SPACE.search(t) else self._cut(t) for t in texts]
        distinct = set().union(*cut)
        if len(self._known) + len(distinct) > MAX_KNOWN:
            self._known = {piece: self._known[piece] for piece in distinct & self._known.keys()}
        known = self._known
        new = distinct - known.keys()
        # A space and letters are one word; so most pieces need no pattern.
        words = {piece for piece in new if piece[1:].isalpha() and piece[0] == " "}
        split = [(piece, self._words.findall(piece)) for piece in new if piece not in words]
        words = list(words.union(*[parts for _, parts in split]))
        ids = dict(zip(words, self.ranks.replay([w.encode() for w in words])))
        for piece, parts in split:
            ids[piece] = b"".join([ids[w] for w in parts])
        known.update(ids)
        return [b"".join(map(known.__getitem__, pieces)) for pieces in cut]

    @staticmethod
    def _cut(text: str) -> list[str]:
        first, *rest = text.split(" ")
        return [first, *[" " + piece for piece in rest]]


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """One encoder per worker and rank file."""
    return Encoder(path)


def groups_of_texts(batches: Iterable[pd.DataFrame], column: str, chars: int) -> Iterator[pd.DataFrame]:
    """Deal rows out again in frames of about ``chars`` characters; null texts become empty."""
    for batch in batches:
        batch = batch.assign(**{column: batch[column].fillna("")})
        share = (batch[column].str.len().cumsum() // chars).to_numpy()
        for _, part in batch.groupby(share, sort=True):
            yield part.reset_index(drop=True)


def encode_texts(texts: DataFrame, ranks_path: str, column: str = "text", ids_column: str = "ids",
                 decoded_column: str | None = None) -> DataFrame:
    """Replace ``column`` with its ids (binary, little-endian unsigned 32-bit integers).

    ``decoded_column`` adds the bytes that the ids decode to.
    """
    ship_package(texts)
    fields = [f for f in texts.schema.fields if f.name != column] + [T.StructField(ids_column, T.BinaryType())]
    if decoded_column:
        fields.append(T.StructField(decoded_column, T.BinaryType()))

    def run(batches):
        for part in groups_of_texts(batches, column, GROUP_CHARS):
            coder = encoder(ranks_path)
            ids = coder.encode(part[column].tolist())
            part = part.drop(columns=column).assign(**{ids_column: ids})
            yield part.assign(**{decoded_column: list(map(coder.ranks.decode, ids))}) if decoded_column else part

    return texts.mapInPandas(run, T.StructType(fields))


def decode_ids(encoded: DataFrame, ranks_path: str, column: str = "ids", decoded_column: str = "decoded") -> DataFrame:
    """Add the bytes that the ids in ``column`` decode to (null ids: null)."""
    ship_package(encoded)

    @F.pandas_udf("binary")
    def decode(ids: pd.Series) -> pd.Series:
        ranks = encoder(ranks_path).ranks
        return ids.map(lambda x: None if x is None else ranks.decode(x))

    return encoded.withColumn(decoded_column, decode(column))


def document_token_digests(spark: SparkSession, folder: str, ranks_path: str | None = None) -> DataFrame:
    """Token counts of every document, with digests of its ids and of the text decoded from them.

    Equal digests of text and decoded ids show that encoding lost nothing.  ``ranks_path``
    defaults to ``byte_bpe_50k.tiktoken`` in the folder that TOKENIZER_DIR names.
    """
    from rowsmith.llm.vocabularies import vocabulary_path

    encoded = encode_texts(read_table(spark, folder, "documents", ["doc_id", "text"]),
                           ranks_path or vocabulary_path("byte_bpe_50k.tiktoken"), decoded_column="decoded")
    return encoded.select("doc_id", F.expr("cast(length(ids) div 4 as bigint)").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
