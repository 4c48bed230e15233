"""Periodic runs against a search of every period."""

import random

import numpy as np
import pytest

from graphloom.llm import runs, tokens


def plain_runs(words, least=12):
    """Every stretch of equal words a period apart, by trying all periods from the smallest on."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > start and end + period - start >= max(least, 2 * period):
                found.setdefault((start, end + period - start), period)
            start = end + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda run: (run[0], run[2]))


def test_runs_of_random_words():
    rng = random.Random(3)
    seen = 0
    for _ in range(1500):
        texts = []
        for _ in range(rng.randint(1, 4)):
            words = [rng.randrange(rng.choice([1, 2, 3, 5])) for _ in range(rng.randint(0, 60))]
            if words and rng.random() < 0.6:
                start, period = rng.randrange(len(words)), rng.randint(1, 12)
                words = [words[min(len(words) - 1, i if i < start else start + (i - start) % period)] for i in range(len(words))]
            texts.append(words)
        least = rng.choice([2, 5, 8, 12])
        hashes = tokens.mix(np.array([w + 1 for words in texts for w in words], dtype=np.uint64))
        owner = np.repeat(np.arange(len(texts)), [len(words) for words in texts])
        want, before = [], 0
        for words in texts:
            want += [(before + s, n, p) for s, n, p in plain_runs(words, least)]
            before += len(words)
        assert [tuple(run) for run in runs.find_runs(hashes, owner, least).tolist()] == want
        seen += len(want)
    assert seen > 1000


def test_collapsed_texts(spark):
    # Made-up texts; doc_id 1 occurs twice, and the extra columns are named like results.
    loop = "say it\tagain and\n again " * 5
    rows = [
        (1, f"well {loop}now", "own"),
        (1, None, None),
        (None, "", ""),
        (2, "a " * 40, "own"),
        (3, "a b c", "own"),
        (4, "x y z " * 3 + "é" * 3, "own"),
        (5, " \n", "own"),
        (6, "one two three four five six seven " + "one two three four five six seven", "own"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    got = runs.collapse_runs(docs).collect()
    assert [r.doc_id for r in got] == [r[0] for r in rows]
    for row, (_, text, _) in zip(got, rows):
        words = (text or "").split()
        want = plain_runs(words)
        gone = {i for start, length, period in want for i in range(start + period, start + length)}
        assert [tuple(run) for run in row.runs] == want
        assert (row.n_words, row.kept_text) == (len(words), " ".join(w for i, w in enumerate(words) if i not in gone))
    assert got[0].kept_text == "well say it again and again now"
    assert runs.collapse_runs(docs.limit(0)).count() == 0


def test_a_table_of_many_equal_phrases_takes_little_time():
    # Made-up rows that differ in their first word only: no run, but thousands of equal stretches.
    words = [w for row in range(20_000) for w in (100 + row, 1, 2, 3, 4, 5, 6, 7, 8)]
    hashes = tokens.mix(np.array(words, dtype=np.uint64))
    assert len(runs.find_runs(hashes, np.zeros(len(words), dtype=np.int64))) == 0


@pytest.mark.parametrize("period", [1, 7, 5000])
def test_one_long_run(period):
    hashes = tokens.mix(np.resize(np.arange(1, period + 1, dtype=np.uint64), 60_000))
    assert runs.find_runs(hashes, np.zeros(60_000, dtype=np.int64)).tolist() == [[0, 60_000, period]]
