"""Score documents with an n-gram language model of all other documents (stupid backoff)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.llm import blocks, tokens
from graphloom.sources.tables import read_table

_RESULT = "doc_id bigint, n_words bigint, n_known bigint, log_score double"
#: Key under which the unigram table holds the number of words in the corpus.
_TOTAL = np.uint64(0)


class _Block:
    """The words of a block's documents, with the counts of their n-grams outside each document."""

    def __init__(self, table: pa.Table):
        table = table.select(["doc_id", "text"]).sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.doc_ids, texts = (table[c].combine_chunks() for c in ("doc_id", "text"))
        found = [tokens.Words(data, offsets, tokens.NOT_SPACE, True) for _, data, offsets in tokens.slices(texts)]
        self.hashes = np.concatenate([w.hashes() for w in found])
        self.counts = np.concatenate([w.counts for w in found])
        self.doc = np.repeat(np.arange(len(self.counts)), self.counts)
        #: number of words before each word in its document
        self.before = np.arange(len(self.hashes)) - np.repeat(np.cumsum(self.counts) - self.counts, self.counts)
        self.elsewhere: list[np.ndarray] = []
        self.total = 0

    def ask(self, order: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The n-grams that other documents may hold: positions of their last words, distinct hashes, places, counts.

        An n-gram occurs elsewhere only if its first and its last n - 1 words do.
        """
        ends = np.flatnonzero(self.before >= order - 1)
        if order > 1:
            shorter = self.elsewhere[order - 2]
            ends = ends[(shorter[ends] > 0) & (shorter[ends - 1] > 0)]
        grams = tokens.windows(self.hashes, order)[ends - order + 1]
        return ends, *tokens.distinct(grams)

    def learn(self, order: int, answers: pa.Table) -> None:
        """Take in the corpus counts of one order, less each document's own."""
        ends, keys, at, _ = self.ask(order)
        counts = blocks.replies(answers, str(order))
        if order == 1:
            self.total, counts = int(counts[0]) if len(counts) else 0, counts[1:]
        _, inverse, repeats = tokens.distinct(self.doc[ends] * len(keys) + at)
        elsewhere = np.zeros(len(self.hashes), dtype=np.int64)
        elsewhere[ends] = counts[at] - repeats[inverse]
        self.elsewhere.append(elsewhere)

    def scores(self, backoff: float) -> pa.Table:
        """Sum the words' log scores by document, each from the longest n-gram that occurs elsewhere."""
        others = np.maximum(self.total - self.counts, 1)[self.doc]
        longest = len(self.elsewhere)
        # A word found nowhere else scores like half an occurrence.
        score = np.log(0.5 / others)
        used = np.ones(len(self.hashes), dtype=np.int64)
        for order, count in enumerate(self.elsewhere, start=1):
            hit = count > 0
            context = others if order == 1 else np.concatenate(([1], self.elsewhere[order - 2][:-1]))
            score[hit] = np.log(count[hit] / context[hit])
            used[hit] = order
        reach = np.minimum(self.before + 1, longest)
        score += (reach - used) * np.log(backoff)
        known = self.elsewhere[0] > 0
        size = len(self.counts)
        return pa.table(
            {
                "doc_id": self.doc_ids,
                "n_words": pa.array(self.counts, pa.int64()),
                "n_known": pa.array(np.bincount(self.doc[known], minlength=size), pa.int64()),
                "log_score": pa.array(np.bincount(self.doc, weights=score, minlength=size), pa.float64()),
            }
        )


def backoff_scores(
    docs: DataFrame, order: int = 3, backoff: float = 0.4, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Score every document with the n-gram counts of all the others.

    A word's score is count(n-gram) / count(its first n - 1 words) for the longest
    n-gram ending there that occurs in another document, times `backoff` for each
    order that had to be given up. All counts leave out the document itself, or
    each of its n-grams would be known. Words end at white space and A-Z are
    lower-cased. Returns one row per input row: doc_id, n_words, n_known (words
    that occur elsewhere) and log_score, the sum of the words' log scores. Null
    and empty texts have no words and score 0. A repeated row counts as another document.

    Each order is one lookup over the corpus: n-gram counts are summed by hash
    range, and joined back to the documents' n-grams. Only n-grams whose shorter
    parts occur elsewhere are looked up.
    """
    blocked, n_ranges = blocks.in_blocks(docs, doc_id, text)

    def ask_words(key: tuple, table: pa.Table) -> pa.Table:
        block = _Block(table)
        _, keys, _, counts = block.ask(1)
        keys, counts = np.append(_TOTAL, keys), np.append(len(block.hashes), counts)
        return blocks.questions(key[0].as_py(), "1", n_ranges, keys, counts)

    def ask_longer(known: int):
        def ask(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
            block = _Block(table)
            for shorter in range(1, known + 1):
                block.learn(shorter, answers)
            _, keys, _, counts = block.ask(known + 1)
            return blocks.questions(key[0].as_py(), str(known + 1), n_ranges, keys, counts)

        return ask

    def score(table: pa.Table, answers: pa.Table) -> pa.Table:
        block = _Block(table)
        for n in range(1, order + 1):
            block.learn(n, answers)
        return block.scores(backoff)

    answers = None
    for n in range(1, order + 1):
        grouped = blocked.groupBy("block")
        if answers is None:
            asked = grouped.applyInArrow(ask_words, blocks.QUESTIONS)
        else:
            asked = grouped.cogroup(answers.groupBy("block")).applyInArrow(ask_longer(n - 1), blocks.QUESTIONS)
        counted = blocks.answer(asked, np.add, lambda total, own: total)
        answers = counted if answers is None else answers.unionByName(counted)
    return blocked.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(score, _RESULT)


def document_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trigram score of every stored document under the counts of all others, with its mean per word."""
    scores = backoff_scores(read_table(spark, base_dir, "documents"))
    return scores.withColumn("mean_log_score", F.col("log_score") / F.nullif("n_words", F.lit(0)))
