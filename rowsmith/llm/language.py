"""Language identification by cross-parsing entropy.

For each language a suffix automaton is built over labelled text.  A text is parsed
against it greedily: the longest run of characters that occurs in the labelled text is
one phrase, then the next begins.  The language that explains the text in the fewest
phrases per character wins.

Letters are compared in lower case, and everything between letters counts as one kind of
gap.  The steps of all automata share one array, in which the steps of a state fill gaps that
others left, so its size follows the labelled text and not the alphabet.  All texts of a batch
are parsed side by side, in rows of ``ROW_CHARS`` characters; phrases go on over the ends of rows.
"""

from __future__ import annotations

import sys
from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowsmith.llm.byte_bpe import groups_of_texts
from rowsmith.operators.custom import ship_package
from rowsmith.sources.tables import read_table

# Labelled documents read per language, and the characters of them that its automaton holds.
SAMPLE_DOCUMENTS = 60
SAMPLE_CHARS = 40_000
# Long texts are parsed in rows of this length, side by side.
ROW_CHARS = 1024
GROUP_CHARS = 2_000_000
UNDETERMINED = "und"

_GAP, _OTHER_LETTER = 0, 1


def suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """Steps of the automaton that accepts every run of symbols within ``symbols``."""
    steps: list[dict[int, int]] = [{}]
    link, longest, last = [-1], [0], 0
    for symbol in symbols:
        state = len(steps)
        steps.append({})
        longest.append(longest[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and symbol not in steps[at]:
            steps[at][symbol] = state
            at = link[at]
        if at >= 0:
            target = steps[at][symbol]
            if longest[target] == longest[at] + 1:
                link[state] = target
            else:
                copy = len(steps)
                steps.append(dict(steps[target]))
                longest.append(longest[at] + 1)
                link.append(link[target])
                link[target] = link[state] = copy
                while at >= 0 and steps[at].get(symbol) == target:
                    steps[at][symbol] = copy
                    at = link[at]
        last = state
    return steps


def packed_steps(automaton: list[dict[int, int]], n_symbols: int) -> tuple[np.ndarray, np.ndarray]:
    """All steps in one array: that of ``state`` by ``symbol`` is at ``base[state] + symbol``.

    An entry holds the state it belongs to (upper half) and the next state (lower half).
    States with most steps are placed first, and those with a single one fill what is left free.
    """
    base = np.zeros(len(automaton), dtype=np.int64)
    entries = np.full(n_symbols + 1024, -1, dtype=np.int64)
    several = sorted((k for k, steps in enumerate(automaton) if len(steps) > 1), key=lambda k: -len(automaton[k]))
    at, size = n_symbols, 0
    for state in several:
        own = np.fromiter(automaton[state], dtype=np.int64)
        if len(own) != size:
            at, size = n_symbols, len(own)
        while True:
            if at + 256 + n_symbols > len(entries):
                entries = np.concatenate([entries, np.full(len(entries), -1, dtype=np.int64)])
            fits = (entries[np.arange(at, at + 256)[:, None] + own] < 0).all(axis=1)
            if fits.any():
                break
            at += 256
        at += int(fits.argmax())
        base[state] = at
        entries[at + own] = (state << 32) + np.fromiter(automaton[state].values(), dtype=np.int64)
    single = np.array([(k, *next(iter(steps.items()))) for k, steps in enumerate(automaton) if len(steps) == 1],
                      dtype=np.int64).reshape(-1, 3)
    entries = np.concatenate([entries, np.full(len(single), -1, dtype=np.int64)])
    free = n_symbols + np.flatnonzero(entries[n_symbols:] < 0)[:len(single)]
    base[single[:, 0]] = free - single[:, 1]
    entries[free] = (single[:, 0] << 32) + single[:, 2]
    end = int(base.max(initial=0)) + n_symbols
    return base, np.concatenate([entries, np.full(n_symbols, -1, dtype=np.int64)])[:end]


@dataclass
class LanguageModel:
    """Languages with one automaton each, and the alphabet that they share."""

    languages: list[str]
    symbol_of: np.ndarray  # by code point
    n_symbols: int
    base: np.ndarray
    entries: np.ndarray
    first_steps: np.ndarray  # by language and symbol: where a new phrase goes

    @classmethod
    def fit(cls, samples: dict[str, str]) -> LanguageModel:
        """Learn from one text per language."""
        languages = sorted(samples)
        letters = sorted({c for text in samples.values() for c in text.lower() if c.isalpha()})
        number = {c: k + 2 for k, c in enumerate(letters)}
        symbol_of = np.zeros(sys.maxunicode + 1, dtype=np.uint16)
        for code in range(len(symbol_of)):
            c = chr(code)
            if c.isalpha():
                symbol_of[code] = number.get(c.lower()[0], _OTHER_LETTER)
        n = len(letters) + 2
        # State 0 has no steps, so a new phrase begins behind it; unknown letters lead there.
        steps: list[dict[int, int]] = [{}]
        first_steps = np.zeros((len(languages), n), dtype=np.int64)
        for k, language in enumerate(languages):
            automaton = suffix_automaton(without_repeated_gaps(symbols(samples[language], symbol_of)).tolist())
            root = len(steps)
            for symbol, state in automaton[0].items():
                first_steps[k, symbol] = root + state
            steps += [{symbol: root + state for symbol, state in own.items()} for own in automaton]
        return cls(languages, symbol_of, n, *packed_steps(steps, n), first_steps.ravel())

    def predict(self, texts: list[str]) -> pd.DataFrame:
        """lang_pred and score of each text.

        The score is the best language's lead: one less the ratio of its phrases to the
        runner-up's (1 if only one language was learned).  Texts without a letter are
        ``und`` with score 0; ties go to the first language in alphabetical order.
        """
        joined = [symbols(t, self.symbol_of) for t in texts]
        has_letter = np.array([bool((s > _GAP).any()) for s in joined], dtype=bool)
        phrases = self._phrases([without_repeated_gaps(s) for s in joined])
        if not self.languages:
            return pd.DataFrame({"lang_pred": UNDETERMINED, "score": 0.0}, index=range(len(texts)))
        order = np.sort(phrases, axis=0)
        lead = 1 - order[0] / np.maximum(order[1], 1) if len(self.languages) > 1 else np.ones(len(texts))
        names = np.array(self.languages, dtype=object)[phrases.argmin(axis=0)]
        return pd.DataFrame({"lang_pred": np.where(has_letter, names, UNDETERMINED),
                             "score": np.where(has_letter, lead, 0.0).astype(float)})

    def _step(self, state: np.ndarray, symbol: np.ndarray, language: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The next states, and where a new phrase begins."""
        entry = self.entries.take(self.base.take(state) + symbol)
        new = (entry >> 32) != state
        return np.where(new, self.first_steps.take(language * self.n_symbols + symbol), entry & 0xFFFFFFFF), new

    def _phrases(self, texts: list[np.ndarray]) -> np.ndarray:
        """Phrases of each text (columns) under each language (rows)."""
        sizes = np.array([len(t) for t in texts], dtype=np.int64)
        rows = -(-sizes // ROW_CHARS)
        owner = np.repeat(np.arange(len(texts)), rows)
        nth = np.arange(len(owner)) - np.repeat(np.cumsum(rows) - rows, rows)
        length = np.minimum(sizes[owner] - nth * ROW_CHARS, ROW_CHARS)
        start = (np.cumsum(sizes) - sizes)[owner] + nth * ROW_CHARS
        flat = np.concatenate([*texts, np.zeros(1, dtype=np.uint16)]).astype(np.int64)
        order = np.argsort(-length, kind="stable")  # rows that still run stay in front
        languages = np.arange(len(self.languages))[:, None]
        state = np.zeros((len(self.languages), len(owner)), dtype=np.int64)
        count = np.zeros(state.shape, dtype=np.int64)
        running = np.searchsorted(-length[order], -np.arange(1, ROW_CHARS + 1), side="right") if len(owner) else []
        for k, n in enumerate(running):
            if not n:
                break
            state[:, :n], new = self._step(state[:, :n], flat.take(start[order[:n]] + k), languages)
            count[:, :n] += new
        back = np.argsort(order)
        total = np.zeros((len(self.languages), len(texts)))
        for row, own in zip(total, count[:, back] + self._carried(state[:, back], flat, start, length, nth)):
            np.add.at(row, owner, own)
        return total

    def _carried(self, ends: np.ndarray, flat: np.ndarray, start: np.ndarray, length: np.ndarray,
                 nth: np.ndarray) -> np.ndarray:
        """How many more phrases begin in each row if the last phrase of the row before goes on.

        ``ends`` holds the states at the ends of rows that were parsed on their own.  Such a parse
        and the one that goes on soon meet in one state, and are the same from there.  Where they
        don't meet within a row, the row behind it is compared again from the new end.
        """
        more = np.zeros(ends.shape, dtype=np.int64)
        alone, ends = ends, ends.copy()
        language, row = np.nonzero(np.broadcast_to(nth > 0, ends.shape))
        while len(row):
            before = ends[language, row]
            on, own = ends[language, row - 1], np.zeros(len(row), dtype=np.int64)
            more[language, row] = 0
            ends[language, row] = alone[language, row]
            at, k = np.flatnonzero(on != own), 0
            on, own = on[at], own[at]
            while len(at):
                symbol = flat.take(start[row[at]] + k)
                on, new = self._step(on, symbol, language[at])
                own, new_alone = self._step(own, symbol, language[at])
                more[language[at], row[at]] += new.astype(np.int64) - new_alone
                k += 1
                over = length[row[at]] == k
                ends[language[at[over]], row[at[over]]] = on[over]
                apart = (on != own) & ~over
                at, on, own = at[apart], on[apart], own[apart]
            follows = np.append(nth[1:] > 0, False)[row] & (ends[language, row] != before)
            language, row = language[follows], row[follows] + 1
        return more


def symbols(text: str, symbol_of: np.ndarray) -> np.ndarray:
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4")
    return symbol_of[codes]


def without_repeated_gaps(found: np.ndarray) -> np.ndarray:
    """One gap between words, however many characters it has."""
    return found[np.concatenate(([True], (found[1:] != _GAP) | (found[:-1] != _GAP)))] if len(found) else found


def sample_texts(labelled: DataFrame, documents: int = SAMPLE_DOCUMENTS, chars: int = SAMPLE_CHARS) -> dict[str, str]:
    """Up to ``chars`` characters of up to ``documents`` labelled documents for each language.

    ``labelled`` has doc_id, lang and text.  The documents are picked by a hash of their
    id, from ids and labels alone; only then are the texts of those few read.
    """
    first = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    picked = [r["doc_id"] for r in labelled.where(F.col("lang").isNotNull()).select(
        "doc_id", "lang", F.row_number().over(first).alias("nth")).where(F.col("nth") <= documents).collect()]
    rows = labelled.where(F.col("doc_id").isin(picked) & F.col("lang").isNotNull()).select(
        "lang", F.substring("text", 1, chars).alias("text"), F.xxhash64("doc_id").alias("at"), "doc_id").collect()
    texts: dict[str, str] = defaultdict(str)
    for r in sorted(rows, key=lambda r: (r["at"], r["doc_id"])):
        texts[r["lang"]] = (texts[r["lang"]] + "\n" + (r["text"] or ""))[:chars]
    return {language: text for language, text in texts.items() if any(c.isalpha() for c in text)}


def identify(documents: DataFrame, model: LanguageModel, column: str = "text") -> DataFrame:
    """Add lang_pred and score, from the whole text alone (null text: ``und``).

    Columns that have these names already are replaced.
    """
    ship_package(documents)
    sent = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        parts = [sent.value.predict(part["text"].tolist())
                 for part in groups_of_texts([texts.to_frame("text")], "text", GROUP_CHARS)]
        return pd.concat(parts, ignore_index=True) if parts else pd.DataFrame({"lang_pred": [], "score": []})

    # Marked as not repeatable, so that a filter on the result doesn't run it a second time.
    found = documents.withColumn("_found", predict.asNondeterministic()(column))
    return found.select(*[c for c in documents.columns if c not in ("lang_pred", "score")], "_found.lang_pred", "_found.score")


def held_out():
    """Whether a document is kept back from learning: a fifth of all, by a checksum of the id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, and whether the document was held out from learning."""
    documents = read_table(spark, folder, "documents", ["doc_id", "text", "lang"])
    model = LanguageModel.fit(sample_texts(documents.where(~held_out())))
    found = identify(documents.select("doc_id", "text"), model)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
