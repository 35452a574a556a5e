"""Text quality by co-training two views of a document.

One classifier sees only what the text looks like, the other only the document's metadata.
Both start from the labelled documents.  In each round each one labels the documents of an
unlabelled pool that it is surest of, and the other one learns from them too.  At the end
both are calibrated on labelled documents that neither has learned from, and a third fit on
those weighs the two views.

Measures of the text are taken from the whole text of every document.  The classifiers are
fitted on at most ``LABELLED`` labelled and ``UNLABELLED`` other documents, picked by a hash
of their id.

Null texts count as empty.  A text without words has quality 0.  Without labels of both
kinds every other document has quality 1, as nothing is known against it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.llm.byte_bpe import groups_of_texts
from rowsmith.operators.custom import ship_package
from rowsmith.session import fresh_dir
from rowsmith.sinks.tables import store_and_read
from rowsmith.sources.tables import read_table

LABELLED, UNLABELLED = 6000, 6000
ROUNDS = 5
# A pseudo-label is given at this certainty or above, to so many documents of each kind a round.
CERTAIN, GIVEN = 0.97, 300
LEAST_QUALITY = 0.5
GROUP_CHARS = 2_000_000
_BINS = 12

TEXT_MEASURES = ["words", "word_length", "capitals", "marks", "digits", "distinct_words", "same_as_last", "bare_marks",
                 "repeated_lines", "marked_words"]


def measure_text(text: str) -> list[float]:
    """What a text looks like: ten numbers, named in TEXT_MEASURES."""
    words = text.split()
    n = max(len(words), 1)
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4")
    ascii_codes = codes[codes < 128].astype(np.intp)
    kinds = np.bincount(_KIND_OF_ASCII[ascii_codes], minlength=5)
    shown = max(int(len(codes) - kinds[0]), 1)
    lines = [line for line in text.split("\n") if line]
    return [np.log1p(len(words)), shown / n, kinds[1] / shown, kinds[2] / shown, kinds[3] / shown,
            len(set(words)) / n, sum(a == b for a, b in zip(words, words[1:])) / n,
            sum(len(w) == 1 and not w.isalnum() for w in words) / n,
            1 - len(set(lines)) / max(len(lines), 1),
            sum(len(w) > 2 and not w[-2].isalnum() for w in words) / n]


# Of each ASCII character: 0 white space, 1 capital, 2 sign, 3 digit, 4 small letter.
_KIND_OF_ASCII = np.array([0 if chr(c).isspace() else 1 if chr(c).isupper() else 3 if chr(c).isdigit() else
                           4 if chr(c).isalpha() else 2 for c in range(128)])


def with_text_measures(documents: DataFrame, column: str = "text") -> DataFrame:
    """Replace ``column`` with one column per measure."""
    ship_package(documents)

    @F.pandas_udf(", ".join(f"{m} double" for m in TEXT_MEASURES))
    def measure(texts: pd.Series) -> pd.DataFrame:
        rows = [measure_text(t) for part in groups_of_texts([texts.to_frame("text")], "text", GROUP_CHARS)
                for t in part["text"]]
        return pd.DataFrame(rows, columns=TEXT_MEASURES, dtype="float64")

    kept = [c for c in documents.columns if c != column]
    return documents.select(*kept, measure(column).alias("_measured")).select(*kept, "_measured.*")


class View:
    """Logistic regression over one-hot columns: numbers by quantile, names by value."""

    def __init__(self, sample: pd.DataFrame) -> None:
        self._cuts = {c: np.unique(np.quantile(sample[c], np.linspace(0, 1, _BINS + 1)[1:-1]))
                      for c in sample if pd.api.types.is_numeric_dtype(sample[c])}
        self._names = {c: {v: k + 1 for k, v in enumerate(sorted(sample[c].dropna().unique()))}
                       for c in sample if c not in self._cuts}
        self.weights = np.zeros(1)

    def _columns(self, rows: pd.DataFrame) -> np.ndarray:
        parts = [np.ones((len(rows), 1))]
        for c, cuts in self._cuts.items():
            parts.append(np.eye(len(cuts) + 1)[np.searchsorted(cuts, rows[c].to_numpy())])
        for c, names in self._names.items():
            parts.append(np.eye(len(names) + 1)[rows[c].map(names).fillna(0).astype(int)])
        return np.hstack(parts)

    def fit(self, rows: pd.DataFrame, labels: np.ndarray) -> None:
        self.weights = _logistic(self._columns(rows), labels)

    def log_odds(self, rows: pd.DataFrame) -> np.ndarray:
        return self._columns(rows) @ self.weights


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Weights by Newton steps, with a penalty on all but the first."""
    w, penalty = np.zeros(x.shape[1]), np.diag([1e-6] + [ridge] * (x.shape[1] - 1))
    for _ in range(12):
        p = _chance(x @ w)
        step = np.linalg.solve(x.T @ (x * (p * (1 - p) + 1e-9)[:, None]) + penalty, x.T @ (y - p) - penalty @ w)
        w = w + step
        if np.abs(step).max() < 1e-6:
            break
    return w


def _chance(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(log_odds, -30, 30)))


@dataclass
class QualityModel:
    """Two co-trained views with their calibrations and joint weights."""

    text: View
    metadata: View
    calibration: list[np.ndarray]
    joint: np.ndarray

    @classmethod
    def fit(cls, labelled: pd.DataFrame, unlabelled: pd.DataFrame, metadata: list[str]) -> QualityModel:
        """``labelled`` has a column quality (0 or 1); every fourth of its rows is kept for calibration."""
        kept_back = np.arange(len(labelled)) % 4 == 3
        learned, calibrating = labelled[~kept_back], labelled[kept_back]
        pool = pd.concat([learned, unlabelled], ignore_index=True)
        columns = [TEXT_MEASURES, metadata]
        views = [View(pool[c]) for c in columns]
        given = np.full((2, len(pool)), np.nan)  # the labels that each view learns from
        given[:, :len(learned)] = learned["quality"].to_numpy(dtype=float)
        for last in [False] * ROUNDS + [True]:
            for view, labels, own in zip(views, given, columns):
                known = ~np.isnan(labels)
                view.fit(pool.loc[known, own], labels[known])
            if last:
                break
            for view, own, others in zip(views, columns, given[::-1]):
                good = _chance(view.log_odds(pool[own]))
                for label, sure in ((1.0, good), (0.0, 1 - good)):
                    free = np.flatnonzero(np.isnan(others) & (sure >= CERTAIN))
                    others[free[np.argsort(-sure[free], kind="stable")[:GIVEN]]] = label
        y = calibrating["quality"].to_numpy(dtype=float)
        raw = [view.log_odds(calibrating[own]) for view, own in zip(views, columns)]
        one = np.ones(len(y))
        calibration = [_logistic(np.column_stack((one, r)), y, 0.01) for r in raw]
        joint = np.column_stack((one, *[c[0] + c[1] * r for c, r in zip(calibration, raw)]))
        return cls(*views, calibration, _logistic(joint, y, 0.01))

    def score(self, rows: pd.DataFrame, metadata: list[str]) -> pd.DataFrame:
        """The calibrated chance of good quality by each view, and by both."""
        odds = [c[0] + c[1] * view.log_odds(rows[own])
                for view, own, c in zip((self.text, self.metadata), (TEXT_MEASURES, metadata), self.calibration)]
        both = np.column_stack((np.ones(len(rows)), *odds)) @ self.joint
        return pd.DataFrame({"text_view": _chance(odds[0]), "metadata_view": _chance(odds[1]), "quality": _chance(both)})


def score_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``documents`` has unique doc_id, text, lang, source and n_chars; ``labels`` has doc_id and quality.

    Returns doc_id, text_view, metadata_view and quality, each from 0 to 1.
    """
    metadata = ["lang", "source", "length"]
    spark = documents.sparkSession
    measured = with_text_measures(documents.select(
        "doc_id", "lang", "source", F.log1p(F.greatest(F.coalesce("n_chars", F.lit(0)), F.lit(0))).alias("length"), "text"))
    measured = store_and_read(spark, measured, fresh_dir(spark, "measures"))
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    known = measured.join(labels.where(F.col("quality").isin(0, 1)).select("doc_id", "quality"), "doc_id")
    labelled = known.orderBy(*order).limit(LABELLED).toPandas()
    others = measured.join(labels.select("doc_id"), "doc_id", "left_anti").orderBy(*order).limit(UNLABELLED).toPandas()
    if labelled["quality"].nunique() < 2 or len(labelled) < 8:
        even = F.when(F.col("words") > 0, 1.0).otherwise(0.0)
        return measured.select("doc_id", *[even.alias(c) for c in ("text_view", "metadata_view", "quality")])
    sent = spark.sparkContext.broadcast(QualityModel.fit(labelled, others, metadata))

    @F.pandas_udf("text_view double, metadata_view double, quality double")
    def score(rows: pd.DataFrame) -> pd.DataFrame:
        found = sent.value.score(rows, metadata)
        return found.mul((rows["words"] > 0).to_numpy(), axis=0)

    return measured.select("doc_id", score(F.struct(*TEXT_MEASURES, *metadata)).alias("_scored")).select("doc_id", "_scored.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, and whether it is good enough to train on."""
    scored = score_documents(read_table(spark, folder, "documents", ["doc_id", "text", "lang", "source", "n_chars"]),
                             read_table(spark, folder, "labels", ["doc_id", "quality"]))
    return scored.withColumn("kept", F.col("quality") >= LEAST_QUALITY)
