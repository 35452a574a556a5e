"""Secrets in texts: fixed patterns, and strings that look random to a character model.

Three patterns find assignments of secrets, access keys and long hexadecimal strings.
Beyond them, every long run of letters, digits and a few signs is judged by two character
Markov models, one of random strings and one of ordinary words.  A run whose
log-likelihood ratio is high enough is a secret of kind ``random``.  Both models are
trained from labelled samples: the values that the patterns find, and the other runs of
the same documents, joined by signs and capitals as paths and identifiers join words.

Everything is a built-in expression, so texts never leave the JVM.  Texts are read in parts
that no secret can cross, so time grows in proportion to their length.  Null texts count as
empty.  Spans count code points from 0; their end is exclusive.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.sources.tables import read_table


@dataclass(frozen=True)
class SecretKind:
    """A pattern, and how many characters the group ``measured`` of a match needs at least."""

    name: str
    pattern: str
    measured: int
    at_least: int


KINDS = (
    SecretKind("assign", r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                         r"""([A-Za-z0-9+/_.=-]+)""", 1, 6),
    SecretKind("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    SecretKind("hex", r"[0-9a-f]{24,}", 0, 24),
)
RANDOM = "random"
# Runs that the character models judge.
RUN = r"[A-Za-z0-9+/_=-]{16,}"
WORD_RUN = r"[A-Za-z0-9+/_=-]{4,}"
# At least 2000 characters, up to one that no pattern above can hold where it stands: a sign outside
# of all their alphabets, or a lone space that is not beside the colon or equals sign of an assignment.
PART = r"""(?s).{2000,}?(?:[^A-Za-z0-9+/_.=:"'\x20-]|(?<![\x20:=])\x20(?![\x20:=])|\z)|.+"""
# Documents that the models are trained on, picked by a hash of their id.
SAMPLE_DOCUMENTS = 3000
# A run is random from this log-likelihood ratio on, in total and per pair of characters.
LEAST_RATIO, LEAST_PAIR_RATIO = 16.0, 0.8
_CODES = 128
_SPAN = "struct<start: int, kind: int, end: int>"


def matches(text: Column, pattern: str, kind: int, measured: int = 0, at_least: int = 0) -> Column:
    """Spans of the leftmost non-overlapping matches: the text between matches gives their places."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    sizes = F.regexp_extract_all(text, F.lit(pattern), F.lit(measured))
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("found"), sizes.alias("value"))
    parts = F.slice(parts, F.lit(1), F.size(found))

    def add(seen: Column, part: Column) -> Column:
        start = seen["at"] + F.length(part["gap"])
        end = start + F.length(part["found"])
        span = F.array(F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end")).cast(_SPAN))
        return F.struct(end.alias("at"), F.when(F.length(part["value"]) >= at_least, F.concat(seen["spans"], span))
                        .otherwise(seen["spans"]).alias("spans"))

    none = F.array().cast(f"array<{_SPAN}>")
    start = F.struct(F.lit(0).alias("at"), none.alias("spans"))
    return F.when(text.rlike(pattern), F.aggregate(parts, start, add)["spans"]).otherwise(none)


def _pairs(run: Column) -> Column:
    """Each pair of neighbouring characters of an ASCII string as one number."""
    codes = F.transform(F.split(run, ""), F.ascii)
    n = F.length(run) - 1
    return F.zip_with(F.slice(codes, F.lit(1), n), F.slice(codes, F.lit(2), n), lambda a, b: a * _CODES + b)


def _joined(run: Column) -> Column:
    """A word beside itself in the ways in which paths, identifiers and headings join words."""
    return F.concat(run, F.lit("//"), run, F.lit("__"), run, F.lit("--"), run, F.initcap(run), F.lit("_"),
                    F.upper(run), F.lit("_"), F.upper(run))


def train_pair_ratios(documents: DataFrame, id_column: str = "doc_id", column: str = "text",
                      sample: int = SAMPLE_DOCUMENTS) -> list[float]:
    """Log-likelihood ratio (random against ordinary) of each pair of ASCII characters.

    Learned from at most ``sample`` documents: what the fixed patterns find is random, the
    other runs are ordinary.  Half of the random model's weight is an even spread over all
    characters, so that random strings of an alphabet not in the sample count as random too.
    """
    ids = documents.select(id_column).orderBy(F.xxhash64(id_column), id_column).limit(sample)
    texts = documents.select(id_column, column).join(F.broadcast(ids), id_column, "left_semi")
    values = F.concat(*[F.regexp_extract_all(column, F.lit(k.pattern), F.lit(k.measured)) for k in KINDS])
    runs = F.array_except(F.regexp_extract_all(column, F.lit(WORD_RUN), F.lit(0)), F.col("random"))
    labelled = texts.select(column, F.filter(values, lambda v: F.length(v) >= 16).alias("random"))
    labelled = labelled.select(F.explode(F.array(F.struct(F.lit(True).alias("random"), F.col("random").alias("runs")),
                                                 F.struct(F.lit(False).alias("random"), F.transform(runs, _joined).alias("runs")))).alias("x"))
    pairs = labelled.select("x.random", F.explode("x.runs").alias("run")).select(
        "random", F.explode(_pairs(F.col("run"))).alias("pair"))
    counts: dict[bool, dict[int, int]] = {True: {}, False: {}}
    for r in pairs.groupBy("random", "pair").agg(F.count(F.lit(1)).alias("n")).collect():
        counts[r["random"]][r["pair"]] = r["n"]

    def conditional(seen: dict[int, int], even: float) -> list[float]:
        totals = [0] * _CODES
        for pair, n in seen.items():
            totals[pair // _CODES] += n
        return [even / 65 + (1 - even) * (seen.get(p, 0) + 0.1) / (totals[p // _CODES] + 6.5)
                for p in range(_CODES * _CODES)]

    return [math.log(a / b) for a, b in zip(conditional(counts[True], 0.5), conditional(counts[False], 0.0))]


def _scanned_parts(text: Column, pair_ratios: list[float]) -> Column:
    """The parts of a text with their places and the spans in them, which count from the part's start.

    A random run that lies within one match of a fixed pattern is not listed again; one that
    goes beyond the match is, so that nothing of it is left.
    """
    ratios = F.split(F.lit(",".join(f"{x:.5g}" for x in pair_ratios)), ",").cast("array<double>")

    def looks_random(part: Column, span: Column) -> Column:
        run = F.substring(part, span["start"] + 1, span["end"] - span["start"])
        ratio = F.aggregate(_pairs(run), F.lit(0.0), lambda total, pair: total + F.element_at(ratios, pair + 1))
        return (ratio >= LEAST_RATIO) & (ratio >= LEAST_PAIR_RATIO * (F.length(run) - 1))

    def spans(part: Column) -> Column:
        base = F.concat(*[matches(part, k.pattern, i, k.measured, k.at_least) for i, k in enumerate(KINDS)])
        # A one-element array names the matches, so that they are looked for once and not once per run.
        return F.element_at(F.transform(F.array(base), lambda known: F.array_sort(F.concat(known, F.filter(
            matches(part, RUN, len(KINDS)), lambda run: ~F.exists(
                known, lambda k: (k["start"] <= run["start"]) & (run["end"] <= k["end"])) & looks_random(part, run))))), 1)

    parts = F.regexp_extract_all(text, F.lit(PART), F.lit(0))
    places = F.aggregate(parts, F.array(F.lit(0)), lambda seen, part: F.concat(
        seen, F.array(F.element_at(seen, -1) + F.length(part))))
    return F.zip_with(parts, F.slice(places, F.lit(1), F.size(parts)), lambda part, place: F.struct(
        place.alias("place"), part.alias("part"), spans(part).alias("spans")))


def find_secrets(documents: DataFrame, pair_ratios: list[float], column: str = "text",
                 spans_column: str = "secrets") -> DataFrame:
    """Add the spans of all secrets in ``column``, in order: an array of (start, kind, end),
    where kind counts through ``KINDS`` and then ``random``.

    Spans of different kinds may overlap.  A column that is named ``spans_column`` already is replaced.
    """
    parts = _scanned_parts(F.coalesce(F.col(column), F.lit("")), pair_ratios)
    return documents.withColumn(spans_column, F.flatten(F.transform(parts, lambda part: F.transform(
        part["spans"], lambda s: F.struct((s["start"] + part["place"]).alias("start"), s["kind"].alias("kind"),
                                          (s["end"] + part["place"]).alias("end"))))))


def redact(documents: DataFrame, pair_ratios: list[float], column: str = "text", mark: str = "[SECRET]") -> DataFrame:
    """Put ``mark`` in place of every secret in ``column``; overlapping secrets become one mark.  Nulls stay."""

    def clean(part: Column) -> Column:
        text = part["part"]

        def replace(done: Column, span: Column) -> Column:
            between = F.substring(text, done["at"] + 1, span["start"] - done["at"])
            return F.when(span["start"] >= done["at"], F.struct(
                span["end"].alias("at"), F.concat(done["text"], between, F.lit(mark)).alias("text"))).otherwise(
                F.struct(F.greatest(done["at"], span["end"]).alias("at"), done["text"].alias("text")))

        def rest(done: Column) -> Column:
            return F.concat(done["text"], F.substring(text, done["at"] + 1, F.length(text)))

        start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
        return F.when(F.size(part["spans"]) > 0, F.aggregate(part["spans"], start, replace, rest)).otherwise(text)

    return documents.withColumn(column, F.array_join(F.transform(_scanned_parts(F.col(column), pair_ratios), clean), ""))


def _listed(spans: Column) -> Column:
    names = F.array(*[F.lit(k.name) for k in KINDS], F.lit(RANDOM))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: how many of each kind, where they stand, and a digest of
    those that the fixed patterns find."""
    documents = read_table(spark, folder, "documents", ["doc_id", "text"])
    found = find_secrets(documents, train_pair_ratios(documents)).drop("text")
    secrets = F.col("secrets")
    kinds = F.transform(secrets, lambda s: s["kind"])
    of_kind = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long") for k in range(len(KINDS) + 1)]
    base = F.filter(secrets, lambda s: s["kind"] < len(KINDS))
    return found.select("doc_id", *[n.alias(f"n_{k.name}") for n, k in zip(of_kind, KINDS)],
                        F.sha2(_listed(base).cast("binary"), 256).alias("base_sha256"),
                        _listed(secrets).alias("spans"), of_kind[-1].alias(f"n_{RANDOM}"))
