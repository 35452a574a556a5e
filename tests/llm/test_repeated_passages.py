"""Repeated passages against a count of all 200-byte strings."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np

from rowsmith.llm import repeated_passages

LENGTH = repeated_passages.LENGTH


def plain_removal(texts: list[bytes]) -> list[tuple[bytes, int, int]]:
    """What is left of each text, the number of removed bytes and of removed stretches."""
    seen = Counter(text[i:i + LENGTH] for text in texts for i in range(len(text) - LENGTH + 1))
    out = []
    for text in texts:
        covered = np.zeros(len(text) + 1, dtype=int)
        for i in range(len(text) - LENGTH + 1):
            if seen[text[i:i + LENGTH]] > 1:
                covered[i] += 1
                covered[i + LENGTH] -= 1
        gone = np.cumsum(covered)[:-1] > 0
        kept = bytes(b for b, x in zip(text, gone) if not x)
        out.append((kept, int(gone.sum()), int((np.diff(np.append(0, gone.astype(int))) == 1).sum())))
    return out


def removed(documents) -> dict:
    return {(r["doc_id"], r["row"]): (bytes(r["text"]), r["n_removed"], r["n_spans"])
            for r in repeated_passages.without_repeats(documents).collect()}


def test_removal_equals_a_count_of_all_strings(spark):
    draw = random.Random(11)

    def words(n: int) -> str:
        return "".join(draw.choices("abcdé \n", k=n))
    passages = [words(n) for n in (195, 199, 200, 201, 230, 262, 270, 400, 900)]
    texts = [None, "", "short", words(199), "a" * 150, "b" * 201, "ab" * 400, "abc" * 90, words(300), "\0" * 230]
    for _ in range(120):  # passages whole and cut, side by side, and between other text
        parts = []
        for _ in range(draw.randint(1, 4)):
            passage = draw.choice(passages)
            cut = draw.choice((0, 0, 1, 30, 70))
            parts += [words(draw.choice((0, 1, 40, 300))), passage[cut:] if draw.random() < .5 else passage[:len(passage) - cut]]
        texts.append("".join(parts))
    texts.append(words(290_000) + texts[-1] + words(300_000) + texts[-2])  # longer than what is hashed at once
    texts += [texts[20], texts[20]]
    # The same id in every row, and other columns with names that the operator uses.
    documents = spark.createDataFrame([(7, t, i, "x", 5) for i, t in enumerate(texts)],
                                      "doc_id long, text string, row int, own string, n_bytes long").repartition(6)
    expected = plain_removal([(t or "").encode() for t in texts])
    assert removed(documents) == {(7, i): x for i, x in enumerate(expected)}
    assert sum(n for _, n, _ in expected) > 50_000
    assert repeated_passages.without_repeats(documents.limit(0)).count() == 0


def test_merged_runs_are_sorted_and_know_what_they_share():
    draw = random.Random(3)
    for size in (1, 2, 3, 7, 16):
        runs = [sorted(bytes(draw.choices(b"ab", k=draw.randint(1, 12))) for _ in range(draw.randint(0, 40)))
                for _ in range(size)]
        merged = list(repeated_passages.merge_runs(
            [repeated_passages.read_front_coded(*repeated_passages.front_code(run)) for run in runs]))
        assert [text for _, _, text in merged] == sorted(text for run in runs for text in run)
        for (_, _, before), (_, shared, text) in zip(merged, merged[1:]):
            assert shared == repeated_passages.shared_length(before, text)
            assert before[:shared] == text[:shared] and before[shared:shared + 1] != text[shared:shared + 1] or before == text
        for number, run in enumerate(runs):
            assert [text for source, _, text in merged if source == number] == run


def test_document_passages_over_a_folder(spark, sf_tiny):
    texts = {r["doc_id"]: (r["text"] or "").encode() for r in spark.read.parquet(f"{sf_tiny}/documents.parquet").collect()}
    found = repeated_passages.document_passages(spark, sf_tiny)
    assert found.columns == ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"]
    expected = {(key, len(text), n, spans, hashlib.sha256(kept).hexdigest())
                for (key, text), (kept, n, spans) in zip(texts.items(), plain_removal(list(texts.values())))}
    assert set(map(tuple, found.collect())) == expected


def test_each_text_and_suffix_moves_in_a_step_of_its_own(spark, monkeypatch, capsys):
    """Shuffled data stays on disk until its step ends, so steps must not shuffle more than they need."""
    moves = {}

    class Explained(repeated_passages._Stored):
        def __init__(self, df, name):
            capsys.readouterr()
            df.explain()
            moves[name] = capsys.readouterr().out.count("Exchange")
            super().__init__(df, name)

    monkeypatch.setattr(repeated_passages, "_Stored", Explained)
    passage = "".join(random.Random(5).choices("abcdé \n", k=500))
    documents = spark.createDataFrame([(i, 0, f"{i} {passage} {i}") for i in range(5)], "doc_id long, row int, text string")
    assert {n for _, n, _ in removed(documents).values()} == {len(f" {passage} ".encode())}
    assert moves["candidates"] == 2  # anchors by core, then by text
    assert moves["suffixes"] == 1  # runs by part, after the texts came to rest
