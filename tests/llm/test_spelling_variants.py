"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
import re
import string
import zlib
from collections import Counter

from rowsmith.llm import spelling_variants

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def is_near(a: str, b: str) -> bool:
    """One character inserted, deleted or replaced."""
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain_variants(counts: dict[str, int]) -> dict[str, tuple]:
    near = {w: [v for v in counts if is_near(w, v)] for w in counts}
    best = {w: min(near[w], key=lambda v: (-counts[v], v), default=None) for w in counts}
    form = {w: v if v is not None and counts[v] >= 10 * counts[w] else None for w, v in best.items()}

    def root(word: str) -> str:
        return root(form[word]) if form[word] else word
    return {w: (form[w], root(w), n, len(near[w]), counts[form[w]] if form[w] else None) for w, n in counts.items()}


def as_dict(rows) -> dict[str, tuple]:
    found = {r["word"]: (r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) for r in rows}
    assert len(found) == len(rows)
    return found


def test_variants_equal_a_comparison_of_all_pairs(spark):
    # Few letters and many repeats of them, so that one edit fits several places of a word.
    draw = random.Random(5)
    words = {"".join(draw.choices("abé", (6, 2, 1), k=draw.randint(7, 10))) for _ in range(900)}
    counts = {w: 10 ** draw.randint(0, 6) + draw.randint(1, 3) for w in words}
    counts |= {"aaaaaaa" + "a" * k: 2 * 10 ** k for k in range(9)}  # a long chain of forms
    table = spark.createDataFrame(list(counts.items()), "word string, n long")
    expected = plain_variants(counts)
    assert as_dict(spelling_variants.variants(table).collect()) == expected
    assert sum(1 for form, *_ in expected.values() if form) > 50
    assert spelling_variants.variants(table.limit(0)).count() == 0


def test_words_of_odd_texts(spark):
    # The texts are made up; the last row repeats another, and some columns have names that the operator uses.
    texts = ["Letters letters LETTERS lettérs lettérs", None, "", "short words only", "ÄHNLICH ähnlich ÄHNLICH", "x" * 50_000,
             "don't-letters7letters", "letters " * 400]
    rows = [(i, t, "w", 1) for i, t in enumerate(texts)] + [(7, texts[7], "w", 1), (None, "letters", "w", 1)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, word string, n long")
    runs = spelling_variants.with_slips(spelling_variants.letter_runs(documents))
    counts = Counter()
    for key, text, *_ in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = run.translate(LOWER)
            seed = zlib.crc32(f"{'' if key is None else key}:{run}".encode())
            at = seed % len(run)
            counts[run if seed % 31 else run[:at] + run[at + 1:]] += 1
    expected = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    assert {r["word"]: r["n"] for r in spelling_variants.word_counts(runs).collect()} == expected


def test_document_spellings_over_a_folder(spark, sf_tiny):
    found = spelling_variants.document_spellings(spark, sf_tiny)
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    got = as_dict(found.collect())
    assert all(n >= 2 and len(w) >= 7 for w, (_, _, n, _, _) in got.items())
    assert all(got[form][2] == form_n >= 10 * n for form, _, n, _, form_n in got.values() if form)
