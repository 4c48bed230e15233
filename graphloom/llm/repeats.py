"""Remove passages that repeat earlier text, within a document or across documents."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.llm import blocks, tokens
from graphloom.sources.tables import read_table

#: Any two positions have an offset below PERIOD that moves both onto residues in COVER.
PERIOD, COVER = 13, (0, 1, 3, 9)

_RESULT = "doc_id bigint, n_words bigint, n_removed bigint, kept_text string"


@dataclass
class _Block:
    """A block's documents in order of id, with the word hashes of their texts."""

    doc_ids: pa.Array
    texts: pa.Array
    order: np.ndarray
    hashes: np.ndarray
    counts: np.ndarray

    @classmethod
    def read(cls, table: pa.Table) -> _Block:
        table = table.select(["doc_id", "text"]).sort_by([("doc_id", "ascending"), ("text", "ascending")])
        table = table.combine_chunks()
        doc_ids, texts = (table[c].combine_chunks() for c in ("doc_id", "text"))
        found = [tokens.Words(data, offsets, tokens.NOT_SPACE, False) for _, data, offsets in tokens.slices(texts)]
        hashes = np.concatenate([w.hashes() for w in found])
        # A document without an id comes after all others.
        order = doc_ids.fill_null(np.iinfo(np.int64).max).to_numpy()
        return cls(doc_ids, texts, order, hashes, np.concatenate([w.counts for w in found]))

    def __post_init__(self):
        ends = np.cumsum(self.counts)
        #: per word: number of words from it to the end of its document, and its position there
        self.left = np.repeat(ends, self.counts) - np.arange(len(self.hashes))
        self.position = np.arange(len(self.hashes)) - np.repeat(ends - self.counts, self.counts)

    def anchors(self, window: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions and hashes of the short windows that start on the difference cover."""
        width = window - PERIOD + 1
        at = np.flatnonzero((self.left >= width) & np.isin(self.position % PERIOD, COVER))
        return at, tokens.windows(self.hashes, width)[at]

    def candidates(self, window: int, repeated: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and hashes of the full windows that contain a repeated anchor."""
        seen = np.concatenate(([0], np.cumsum(repeated)))
        ends = np.minimum(np.arange(len(repeated)) + PERIOD, len(repeated))
        at = np.flatnonzero((self.left >= window) & (seen[ends] > seen[:-1]))
        return at, tokens.windows(self.hashes, window)[at]


def _repeated_anchors(block: _Block, window: int, answers: pa.Table) -> np.ndarray:
    at, hashes = block.anchors(window)
    _, inverse, _ = tokens.distinct(hashes)
    repeated = np.zeros(len(block.hashes), dtype=bool)
    repeated[at] = blocks.replies(answers, "anchor")[inverse] > 0
    return repeated


def remove_repeats(docs: DataFrame, window: int = 20, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Drop every word covered by a window of `window` words that also starts earlier in the corpus.

    Earlier means in a document with a smaller id, or earlier in the same
    document. Windows are judged on the input, so a passage disappears from every
    place but its first. Returns one row per input row: doc_id, n_words,
    n_removed and kept_text, the remaining words joined by one space. Other
    columns of `docs` are not read.

    Finding the repeats takes two lookups over the corpus. The first covers only
    short windows that start on a difference cover of the positions (4 of 13).
    Two equal long windows always contain such an anchor at the same offset, so a
    window without a repeated anchor is unique. The second extends the repeated
    anchors: it compares the full windows around them.

    A null text has no words. A null id counts as the largest one. Rows that
    share an id count as one after the other, in order of their text. Texts shorter
    than a window stay whole.
    """
    if window < PERIOD:
        raise ValueError(f"window must be at least {PERIOD} words")
    blocked, n_ranges = blocks.in_blocks(docs, doc_id, text)

    def ask_anchors(key: tuple, table: pa.Table) -> pa.Table:
        _, hashes = _Block.read(table).anchors(window)
        keys, _, counts = tokens.distinct(hashes)
        return blocks.questions(key[0].as_py(), "anchor", n_ranges, keys, np.minimum(counts, 2))

    def ask_windows(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        block = _Block.read(table)
        at, hashes = block.candidates(window, _repeated_anchors(block, window, answers))
        keys, first = np.unique(hashes, return_index=True)
        owners = np.repeat(block.order, block.counts)[at[first]]
        return blocks.questions(key[0].as_py(), "window", n_ranges, keys, owners)

    def remove(table: pa.Table, answers: pa.Table) -> pa.Table:
        block = _Block.read(table)
        at, hashes = block.candidates(window, _repeated_anchors(block, window, answers))
        _, first, inverse = np.unique(hashes, return_index=True, return_inverse=True)
        later = blocks.replies(answers, "window")[inverse] > 0
        later |= first[inverse] != np.arange(len(at))
        change = np.zeros(len(block.hashes) + 1, dtype=np.int64)
        np.add.at(change, at[later], 1)
        np.add.at(change, at[later] + window, -1)
        gone = np.cumsum(change[:-1]) > 0
        return _kept(block, gone)

    anchors = blocks.answer(
        blocked.groupBy("block").applyInArrow(ask_anchors, blocks.QUESTIONS), np.add, lambda all_, own: all_ > 1
    )
    windows = blocks.answer(
        blocked.groupBy("block").cogroup(anchors.groupBy("block")).applyInArrow(ask_windows, blocks.QUESTIONS),
        np.minimum,
        lambda first, own: first < own,
    )
    return (
        blocked.groupBy("block").cogroup(anchors.unionByName(windows).groupBy("block")).applyInArrow(remove, _RESULT)
    )


def _kept(block: _Block, gone: np.ndarray) -> pa.Table:
    ends = np.cumsum(block.counts)
    removed = np.add.reduceat(np.append(gone, False), np.append(ends - block.counts, len(gone)))[:-1]
    removed = np.where(block.counts > 0, removed, 0)
    texts = []
    for text, start, end in zip(block.texts, ends - block.counts, ends, strict=True):
        words = (text.as_py() or "").encode().split()
        texts.append(b" ".join(w for w, cut in zip(words, gone[start:end].tolist(), strict=True) if not cut))
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "n_words": pa.array(block.counts, pa.int64()),
            "n_removed": pa.array(removed, pa.int64()),
            "kept_text": pa.array(texts, pa.binary()).cast(pa.string()),
        }
    )


def without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: its words, those removed as repeats of 20 words or more, and a digest of the rest."""
    kept = remove_repeats(read_table(spark, base_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
