"""Packing tokenized documents into fixed-size training sequences by vector best fit.

A piece of a document takes three things from a sequence: tokens, one document slot, and
attention cost (its length squared, as attention stays inside a document).  All three
follow from the piece's length, so pieces of one length are interchangeable.  The plan is
made from the number of pieces per length, at most ``capacity`` numbers however large the
corpus is: lengths go from long to short, and each goes to the open sequences that a
weighted rule over the remaining capacities picks among all that have room in every
dimension.  Sequences with equal contents stay together as one range of numbers, so a
placement is one rule (length, first piece, count -> first sequence, offset) and not a row
per piece.  Spark then numbers the pieces within each length and looks their places up.

Pieces longer than the capacity cannot be placed and are an error; ``cut_into_pieces``
never makes one.
"""

from __future__ import annotations

import os
import re
import unicodedata
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowsmith.llm.byte_bpe import groups_of_texts
from rowsmith.llm.vocabularies import vocabulary_path
from rowsmith.operators.custom import ship_package
from rowsmith.session import fresh_dir
from rowsmith.sinks.tables import store_and_read
from rowsmith.sources.tables import read_table

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
# Pieces of one length are numbered in this many independent shares, plus one per million pieces.
NUMBERING_SHARES = 256
GROUP_CHARS = 3_000_000
MAX_KNOWN = 600_000

# Texts with these go to the tokenizer whole: Python takes the first four as white space,
# and lower-cases the last by its place in a word.
_WHOLE = re.compile("[\x1c-\x1f\u03a3]")
_MARKS = ".,!?;:"


class WordEncoder:
    """Ids of texts under a tokenizer that lower-cases, drops white space and never joins across it.

    Each distinct run of visible characters is encoded once per worker, and a text's ids
    are those of its runs in order.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True
        self._known: dict[str, bytes] = {}
        self._ends_word = np.zeros(self._tokenizer.get_vocab_size(), dtype=bool)
        self._ends_word[[i for token, i in self._tokenizer.get_vocab().items() if token.endswith("</w>")]] = True

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(x.ids, dtype="<u4")
                for x in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, runs: set[str]) -> None:
        known = self._known
        # Letters with one mark behind them are two words to the tokenizer.
        marked = [run for run in runs if run[-1] in _MARKS and run[:-1].isalpha()]
        words = {run for run in runs if run.isalpha()}
        others = list(runs.difference(words, marked)) + [mark for mark in _MARKS if mark not in known]
        known.update(zip(others, (ids.tobytes() for ids in self._ids(others))))
        words = [w for w in words.union([run[:-1] for run in marked]) if w not in known]
        if words:
            ids = np.concatenate(self._ids([" ".join(words[i:i + 200]) for i in range(0, len(words), 200)]))
            stops = (4 * np.flatnonzero(self._ends_word[ids]) + 4).tolist()
            raw = ids.tobytes()
            known.update(zip(words, [raw[a:b] for a, b in zip([0, *stops], stops)], strict=True))
        known.update([(run, known[run[:-1]] + known[run[-1]]) for run in marked])

    def forget(self) -> None:
        """Free the known runs; they are learned again as texts need them."""
        self._known = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        runs = [unicodedata.normalize("NFC", text).lower().split() for text in texts]
        distinct = set().union(*runs)
        if len(self._known) + len(distinct) > MAX_KNOWN:
            self._known = {run: self._known[run] for run in distinct & self._known.keys()}
        self._learn(distinct - self._known.keys())
        found = self._known.__getitem__
        return [self._ids([text])[0].tobytes() if _WHOLE.search(text) else b"".join(map(found, words))
                for text, words in zip(texts, runs)]


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """One encoder per worker and vocabulary."""
    return WordEncoder(path)


def cut_into_pieces(documents: DataFrame, tokenizer_path: str, id_column: str = "doc_id", column: str = "text",
                    capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenize each text, end it with the end-of-document id, and cut it every ``capacity`` tokens.

    Returns ``id_column``, piece, start, length and ids (binary, little-endian unsigned
    32-bit integers).  A null or empty text is one piece that holds only the end id.
    """
    documents = documents.select(id_column, column)
    ship_package(documents)
    kind = documents.schema[id_column].dataType.simpleString()
    end = END_OF_DOCUMENT.to_bytes(4, "little")

    def run(batches):
        for part in groups_of_texts(batches, column, GROUP_CHARS):
            rows = [(key, k, k * capacity, ids[4 * k * capacity:4 * (k + 1) * capacity])
                    for key, ids in zip(part[id_column], (x + end for x in word_encoder(tokenizer_path).encode(
                        part[column].tolist())))
                    for k in range(-(-len(ids) // (4 * capacity)))]
            pieces = pd.DataFrame(rows, columns=[id_column, "piece", "start", "ids"])
            yield pieces.assign(length=pieces["ids"].map(len) // 4)[[id_column, "piece", "start", "length", "ids"]]
        word_encoder(tokenizer_path).forget()  # workers live on and serve other steps

    return documents.mapInPandas(run, f"`{id_column}` {kind}, piece int, start long, length long, ids binary")


def plan_sequences(pieces_per_length: dict[int, int], capacity: int = SEQUENCE_TOKENS,
                   max_documents: int | None = None, max_attention: int | None = None,
                   weights: tuple[float, float, float] = (1.0, 0.01, 0.01), rule: str = "norm") -> pd.DataFrame:
    """Place all pieces by vector best fit.

    ``rule`` is ``norm`` (smallest weighted distance between what is left of a sequence
    and the piece) or ``dot`` (largest weighted dot product of the two).  Unset limits
    are those that a full sequence of any mix keeps by itself.  Returns one row per
    placement: length, first (number of the first piece among those of its length),
    count, sequence (of the first piece; the next ones follow) and offset.
    """
    limits = np.array([capacity, max_documents or capacity, max_attention or capacity ** 2], dtype=np.int64)
    scale = np.array(weights) / limits.astype(float) ** 2
    left = np.empty((1024, 3), dtype=np.int64)  # what each range of equal sequences has left
    first = np.empty(1024, dtype=np.int64)
    count = np.empty(1024, dtype=np.int64)
    ranges = sequences = 0
    placed: list[tuple[int, int, int, int, int]] = []

    def open_range(start: int, n: int, rest: np.ndarray) -> None:
        nonlocal left, first, count, ranges
        if ranges == len(first):
            left, first, count = (np.concatenate((x, np.empty_like(x))) for x in (left, first, count))
        left[ranges], first[ranges], count[ranges] = rest, start, n
        ranges += 1

    for length in sorted(pieces_per_length, reverse=True):
        need = np.array([length, 1, length * length], dtype=np.int64)
        if (need > limits).any():
            raise ValueError(f"a piece of {length} tokens fits no sequence")
        done, total = 0, pieces_per_length[length]
        while done < total:
            fits = np.flatnonzero((left[:ranges] >= need).all(axis=1) & (count[:ranges] > 0))
            if len(fits):
                rest = left[fits]
                score = ((rest - need) ** 2) @ scale if rule == "norm" else -(rest * need) @ scale
                best = fits[np.argmin(score)]
                n = min(int(count[best]), total - done)
                start, rest = int(first[best]), left[best].copy()
                if n < count[best]:  # the others stay as they are
                    first[best] += n
                    count[best] -= n
                    open_range(start, n, rest - need)
                else:
                    left[best] -= need
            else:  # open as many sequences as full loads of this length need, one piece in each
                n = -(-(total - done) // int((limits // need).min()))
                start, rest = sequences, limits
                sequences += n
                open_range(start, n, limits - need)
            placed.append((length, done, n, start, capacity - int(rest[0])))
            done += n
    return pd.DataFrame(placed, columns=["length", "first", "count", "sequence", "offset"], dtype="int64")


def pack(pieces: DataFrame, id_columns: list[str], capacity: int = SEQUENCE_TOKENS, **plan_options) -> DataFrame:
    """Add sequence_id and offset to stored ``pieces``, which are read twice.

    ``id_columns`` identify a piece.  Offsets in a sequence are gapless from 0.
    """
    ship_package(pieces)
    spark = pieces.sparkSession
    lengths = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    plan = plan_sequences(lengths, capacity, **plan_options).sort_values(["length", "first"])
    # Length and number as one sortable key, so that one search finds a piece's placement.
    sent = spark.sparkContext.broadcast((plan["length"].to_numpy(), plan["first"].to_numpy(),
                                         plan["sequence"].to_numpy(), plan["offset"].to_numpy()))

    shares = NUMBERING_SHARES + sum(lengths.values()) // 1_000_000
    dealt = pieces.withColumn("_share", F.pmod(F.xxhash64(*id_columns), F.lit(shares)))
    sizes = dealt.groupBy("length", "_share").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy("length").orderBy("_share").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("length", "_share", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_earlier"))
    within = Window.partitionBy("length", "_share").orderBy(*id_columns)
    numbered = dealt.withColumn("_number", F.row_number().over(within)).join(sizes, ["length", "_share"])

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        lengths, firsts, sequences, offsets = sent.value
        size, number = length.to_numpy(), number.to_numpy()
        low, high = np.searchsorted(lengths, size), np.searchsorted(lengths, size, side="right")
        at = np.empty(len(size), dtype=np.int64)
        for value in np.unique(size):
            own = size == value
            a, b = low[own][0], high[own][0]
            at[own] = a + np.searchsorted(firsts[a:b], number[own], side="right") - 1
        return pd.DataFrame({"sequence_id": sequences[at] + number - firsts[at], "offset": offsets[at]})

    number = F.col("_earlier") + F.col("_number") - 1
    return (numbered.withColumn("_place", place(F.col("length"), number))
            .select(*pieces.columns, "_place.sequence_id", "_place.offset"))


def packed_documents(documents: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Every piece of every document with its place in a sequence, and a checksum of its ids."""
    pieces = cut_into_pieces(documents, tokenizer_path or vocabulary_path("word_bpe_49k.json"))
    pieces = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    spark = documents.sparkSession
    return pack(store_and_read(spark, pieces, fresh_dir(spark, "pieces")), ["doc_id", "piece"])


def document_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack the whole ``documents`` table into training sequences."""
    return packed_documents(read_table(spark, folder, "documents", ["doc_id", "text"]))
