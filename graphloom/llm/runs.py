"""Find periodic runs of words, a passage said several times in a row, and collapse each to its first period."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from graphloom.llm import tokens

#: Rounds of narrowing down where runs can lie. More rounds would only save time.
NARROWING = 3

_RESULT = "doc_id bigint, n_words bigint, runs array<struct<start:bigint,length:bigint,period:bigint>>, kept_text string"
_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def _stretches(hashes: np.ndarray, texts: np.ndarray, width: int) -> np.ndarray:
    """Number of the stretch that each word lies in, -1 for words that are in no run.

    A run of at least 2 * width words is covered by windows of `width` words that occur
    again within it, so it lies inside one stretch of covered words.
    """
    windows, stretch = tokens.windows(hashes, width), texts
    at = np.flatnonzero(texts[: len(windows)] == texts[width - 1 :])
    for _ in range(NARROWING):
        _, key, count = tokens.distinct(tokens.mix(windows[at] + tokens.mix(stretch[at].astype(np.uint64))))
        at = at[count[key] > 1]
        change = np.zeros(len(hashes) + 1, dtype=np.int64)
        np.add.at(change, at, 1)
        np.add.at(change, at + width, -1)
        covered = np.cumsum(change[:-1]) > 0
        first = covered.copy()
        first[1:] &= ~covered[:-1] | (texts[1:] != texts[:-1])
        stretch = np.where(covered, np.cumsum(first), -1)
    return stretch


def _suffix_order(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions in order of the words that follow, and the words each shares with the position before it.

    Sorts by prefixes of 1, 2, 4, ... words until all differ. The last word must be unique.
    """
    levels = [words]
    while True:
        labels, width = levels[-1], 1 << (len(levels) - 1)
        ahead = np.append(labels[width:], np.full(min(width, len(labels)), -1))
        order = np.lexsort((ahead, labels))
        new = np.ones(len(order), dtype=bool)
        new[1:] = (labels[order[1:]] != labels[order[:-1]]) | (ahead[order[1:]] != ahead[order[:-1]])
        if new.all():
            break
        labels = np.empty_like(labels)
        labels[order] = np.cumsum(new)
        levels.append(labels)
    one, two = order[:-1].copy(), order[1:].copy()
    for level in reversed(range(len(levels))):
        same = (levels[level][one] == levels[level][two]) * (1 << level)
        one += same
        two += same
    return order, np.append(0, two - order[1:])


def maximal_pairs(
    order: list[int], common: list[int], left: list[int], least: int
) -> Iterator[tuple[int, int, int]]:
    """Pairs of equal stretches that cannot be extended and are no further apart than they are long.

    Walks the tree of common-prefix intervals bottom-up. An interval of depth d holds the
    positions that share their next d words. Two positions of different children differ in the
    word after those; they form a maximal pair if their left words differ too. Every interval
    keeps its positions in text order with the classes of equal left word side by side: of
    positions that are near enough, only neighbours can be a period apart. Yields start,
    distance and d.
    """

    def joined(one: list[int], two: list[int], depth: int) -> list[int]:
        large, small = (one, two) if len(one) >= len(two) else (two, one)
        for place in small:
            k = bisect_left(large, place)
            if k and place - large[k - 1] <= depth and left[place] != left[large[k - 1]]:
                found.append((large[k - 1], place - large[k - 1], depth))
            if k < len(large) and large[k] - place <= depth and left[place] != left[large[k]]:
                found.append((place, large[k] - place, depth))
        if len(small) == 1:
            large.insert(k, place)
        else:
            large += small
            large.sort()
        return large

    found: list[tuple[int, int, int]] = []
    above: list[tuple[int, list[int]]] = []
    current: list[int] = []
    for place, depth in zip([*order, -1], [*common, 0], strict=True):
        while above and above[-1][0] > depth:
            inner, positions = above.pop()
            current = joined(positions, current, inner)
        if depth >= least:
            if above and above[-1][0] == depth:
                current = joined(above.pop()[1], current, depth)
            above.append((depth, current))
        current = [place]
        yield from found
        found.clear()


def find_runs(hashes: np.ndarray, texts: np.ndarray, least: int = 12) -> np.ndarray:
    """All runs in a sequence of words: rows of start, length and smallest period, in that order.

    `hashes` identifies each word, `texts` numbers the text it belongs to; no run crosses texts.
    A run is a stretch of at least `least` words and two periods that no neighbouring word
    extends with the same period.
    """
    width = -(-least // 2)
    stretch = _stretches(hashes, texts, width) if len(hashes) >= least else np.full(len(hashes), -1)
    at = np.flatnonzero(stretch >= 0)
    if not len(at):
        return np.zeros((0, 3), dtype=np.int64)
    # One word that occurs nowhere else follows each stretch.
    _, words, _ = tokens.distinct(tokens.mix(hashes[at] + tokens.mix(stretch[at].astype(np.uint64))))
    ends = np.flatnonzero(np.diff(stretch[at], append=-1)) + 1
    words = np.insert(words, ends, len(words) + np.arange(len(ends)))
    at = np.insert(at, ends, -1)
    order, common = _suffix_order(words)
    left = np.append(-1, words[:-1])
    periods: dict[tuple[int, int], int] = {}
    for start, distance, depth in maximal_pairs(order.tolist(), common.tolist(), left.tolist(), width):
        # A run is also found at multiples of its period.
        key = (start, distance + depth)
        if distance + depth >= least and distance < periods.get(key, distance + 1):
            periods[key] = distance
    runs = np.array([(*key, period) for key, period in periods.items()], dtype=np.int64).reshape(-1, 3)
    runs[:, 0] = at[runs[:, 0]]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def collapse_runs(docs: DataFrame, least: int = 12, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The periodic runs of every text, and the text with one period left of each.

    A run is a stretch of at least `least` words and two periods in which words a period apart
    are equal, and which no neighbouring word extends. Returns one row per input row: doc_id,
    n_words, runs (start and length in words and the smallest period, by start, then period)
    and kept_text: the words that no run covers after its first period, joined by one space.
    Other columns of `docs` are not read. A null text has no words; repeated ids don't matter.
    """

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, column = batch.columns
            for row, data, offsets in tokens.slices(column):
                words = tokens.Words(data, offsets, tokens.NOT_SPACE, False)
                numbers = np.arange(words.n_texts)
                runs = find_runs(words.hashes(), np.repeat(numbers, words.counts), least)
                start, length, period = runs.T
                change = np.zeros(len(words.starts) + 1, dtype=np.int64)
                np.add.at(change, start + period, 1)
                np.add.at(change, start + length, -1)
                gone = np.cumsum(change[:-1]) > 0
                bounds = words.bounds[:-1]
                owner = np.searchsorted(bounds, start, side="right") - 1
                kept = []
                for k in range(words.n_texts):
                    said = data[offsets[k] : offsets[k + 1]].tobytes().split()
                    cut = gone[words.bounds[k] : words.bounds[k + 1]]
                    if cut.any():
                        said = [word for word, drop in zip(said, cut.tolist(), strict=True) if not drop]
                    kept.append(b" ".join(said))
                found = pa.StructArray.from_arrays(
                    [pa.array(v) for v in (start - bounds[owner], length, period)], ["start", "length", "period"]
                )
                lists = pa.ListArray.from_arrays(
                    pa.array(np.searchsorted(owner, np.arange(words.n_texts + 1)), pa.int32()), found
                )
                yield pa.RecordBatch.from_arrays(
                    [
                        ids.slice(row, words.n_texts),
                        pa.array(words.counts, pa.int64()),
                        lists.cast(_RUNS),
                        pa.array(kept, pa.binary()).cast(pa.string()),
                    ],
                    ["doc_id", "n_words", "runs", "kept_text"],
                )

    return docs.select(docs[doc_id].cast("long"), docs[text]).mapInArrow(collapse, _RESULT)
