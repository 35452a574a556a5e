"""Groups spelling variants: words that one typing slip turns into each other, and the form they stand for.

Two words are near if one character inserted, deleted or replaced makes them equal.  They
are found by asymmetric chunks.  One word of a pair is cut into two disjoint chunks, its
halves; a single edit spoils one of them at most, and in the spoilt half again one quarter
at most.  So it contributes four keys, each a whole half and a whole quarter of the other
half.  The other word, of equal length or one character longer, contributes its grams at
the same places: those before an edit stand where they stood, those behind it have moved by
the difference in length.  Words that share a key are compared exactly.  Common halves,
such as a frequent prefix, thus never bring all their words together.

A word's form is its most frequent near word, if that is ``RATIO`` times as frequent; forms
are followed to the last one, the root.  Null and empty texts hold no words.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.session import fresh_dir
from rowsmith.sinks.tables import store_and_read
from rowsmith.sources.tables import read_table

LETTERS = "[A-Za-zÀ-ÿ]"
LEAST_LENGTH = 7
LEAST_COUNT = 2
RATIO = 10
# One occurrence in this many loses a letter when slips are planted.
SLIP_EVERY = 31


def word_counts(runs: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT) -> DataFrame:
    """Distinct words (word, n) of a table with one occurrence per row in ``word``."""
    long_enough = runs.where(F.length("word") >= least_length)
    return long_enough.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least_count)


def letter_runs(texts: DataFrame, column: str = "text", least_length: int = LEAST_LENGTH) -> DataFrame:
    """Every run of at least ``least_length`` letters in ``column``, A-Z in lower case, one per row in ``word``."""
    found = F.regexp_extract_all(F.col(column), F.lit(f"{LETTERS}{{{least_length},}}"), F.lit(0))
    others = [c for c in texts.columns if c not in (column, "word")]
    rows = texts.select(*others, F.explode(found).alias("word"))
    return rows.withColumn("word", F.translate("word", string.ascii_uppercase, string.ascii_lowercase))


def _keys(word: Column, longer: int) -> Column:
    """The four keys of a word: all of it but one quarter.

    With ``longer`` 1 they are those of a word one character shorter that this word may
    have grown from: what follows the quarter is then read one place further on.
    """
    length = F.length(word) - longer

    def cut(k: int) -> Column:
        return F.floor(length * k / 4).cast("int")

    return F.array(*[
        F.struct(F.lit(k).alias("quarter"), F.xxhash64(
            F.lit(k), length, F.substring(word, F.lit(1), cut(k)),
            F.substring(word, cut(k + 1) + longer + 1, F.length(word))).alias("key"))
        for k in range(4)])


def near_pairs(words: DataFrame) -> DataFrame:
    """Pairs of near words of a table of distinct words (word, n): a, n_a, b, n_b, each pair once.

    ``a`` is the shorter word, or the smaller one of two of equal length.
    """
    def keyed(longer: int) -> DataFrame:
        return words.select("word", "n", F.lit(longer).alias("longer"), F.inline(_keys(F.col("word"), longer)))

    chunks = keyed(0).select(F.col("word").alias("a"), F.col("n").alias("n_a"), "key")
    grams = keyed(0).unionByName(keyed(1)).withColumnsRenamed({"word": "b", "n": "n_b"})
    met = chunks.join(grams, "key").where((F.col("longer") == 1) | (F.col("a") < F.col("b")))
    # A letter added to a run of equal letters fits several quarters: only the first one counts.
    start = F.floor(F.length("a") * F.col("quarter") / 4).cast("int")
    earlier = (F.col("longer") == 1) & (F.col("quarter") > 0) & (
        F.substring(F.col("a"), start + 1, F.length("a")) == F.substring(F.col("b"), start + 2, F.length("b")))
    near = F.levenshtein("a", "b", 1) == 1
    return met.where(near & ~earlier).select("a", "n_a", "b", "n_b")


def variants(words: DataFrame, ratio: int = RATIO) -> DataFrame:
    """Near words and forms of a stored table of distinct words (word, n), which is read several times.

    Returns word, form (null if none), root, n, n_near and form_n.
    """
    spark = words.sparkSession
    pair = near_pairs(words)
    sides = F.array(F.struct(F.col("a").alias("word"), F.col("b").alias("near"), F.col("n_b").alias("near_n")),
                    F.struct(F.col("b").alias("word"), F.col("a").alias("near"), F.col("n_a").alias("near_n")))
    best = pair.select(F.inline(sides)).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    counted = words.join(best, "word", "left").withColumn("form_n", -F.col("best.less"))
    has_form = F.col("form_n") >= ratio * F.col("n")
    found = store_and_read(spark, counted.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(has_form, F.col("best.near")).alias("form"), F.when(has_form, F.col("form_n")).alias("form_n")),
        fresh_dir(spark, "spelling-forms"))
    roots = _roots(found.where(F.col("form").isNotNull()).select("word", F.col("form").alias("root")))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _roots(steps: DataFrame) -> DataFrame:
    """Follow steps (word, root) to their ends; every pass doubles the length that is covered.

    Counts grow with each step, so chains are short and never close.
    """
    spark = steps.sparkSession
    while True:
        ahead = steps.select(F.col("word").alias("root"), F.col("root").alias("_further"))
        steps = store_and_read(spark, steps.join(ahead, "root", "left").select(
            "word", F.coalesce("_further", "root").alias("root"), F.col("_further").isNotNull().alias("_moved")),
            fresh_dir(spark, "spelling-roots"))
        if steps.where("_moved").isEmpty():
            return steps.select("word", "root")
        steps = steps.select("word", "root")


def with_slips(runs: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Take one letter out of about one in ``SLIP_EVERY`` occurrences, chosen by document and word."""
    seed = F.crc32(F.concat(F.coalesce(F.col(id_column).cast("string"), F.lit("")), F.lit(":"), F.col("word")))
    at = F.pmod(seed, F.length("word")).cast("int")
    slipped = F.concat(F.substring(F.col("word"), F.lit(1), at), F.substring(F.col("word"), at + 2, F.length("word")))
    return runs.select(F.when(seed % SLIP_EVERY == 0, slipped).otherwise(F.col("word")).alias("word"))


def document_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Spelling variants among the words of the ``documents`` table, with slips planted to be found."""
    runs = with_slips(letter_runs(read_table(spark, folder, "documents", ["doc_id", "text"])))
    return variants(store_and_read(spark, word_counts(runs), fresh_dir(spark, "spelling-words")))
