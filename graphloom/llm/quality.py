"""Keep or reject documents by an ordered list of readable rules, learned from labelled documents."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from graphloom.llm import tokens
from graphloom.sources.tables import materialize, read_table

#: Most labelled documents that rules and word list are learned from, picked by a hash of their id.
SAMPLE = 20_000
#: Most words in the learned list of words that mark rejected documents.
MARKED_WORDS = 200

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_lines", "n_marked")

#: The quantities that rules compare with thresholds, as SQL over the counts.
MEASURES = {
    "words": "n_words",
    "word_length": "try_divide(word_chars, n_words)",
    "symbols_per_word": "try_divide(n_symbols, n_words)",
    "duplicate_lines": "try_divide(n_dup_lines, n_lines)",
    "repeated_words": "try_divide(n_repeat_words, n_words)",
    "upper_case": "try_divide(n_upper, word_chars)",
    "marked_words": "n_marked",
}

_SYMBOLS = tokens.byte_class(b"#*$%&|<>")
_UPPER = tokens.byte_class(range(0x41, 0x5B))
_FIRST_BYTES = tokens.byte_class([*range(0x80), *range(0xC0, 0x100)])
_WINDOW = 8


def _per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate(([0], np.cumsum(flags)))[offsets])


def _repeated_words(words: tokens.Words, hashes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Words per text inside windows of 8 words that the text holds more than once."""
    left = np.repeat(words.bounds[1:], words.counts) - np.arange(len(hashes))
    at = np.flatnonzero(left >= _WINDOW)
    _, places, counts = tokens.distinct(tokens.mix(tokens.windows(hashes, _WINDOW)[at] + text[at].astype(np.uint64)))
    start = at[counts[places] > 1]
    change = np.bincount(start, minlength=len(hashes) + 1) - np.bincount(start + _WINDOW, minlength=len(hashes) + 1)
    return _per_text(np.cumsum(change[:-1]) > 0, words.bounds)


def _duplicate_lines(words: tokens.Words, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lines per text, and those with a word that equal an earlier line of the text."""
    breaks = np.flatnonzero(words.data == 0x0A)
    starts, ends = np.sort(np.concatenate((offsets[:-1], breaks + 1))), np.sort(np.concatenate((breaks, offsets[1:])))
    text = np.searchsorted(offsets, ends, side="left") - 1
    # An empty text shares its offset with its neighbour; it has no line that counts.
    used = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    found = tokens.byte_spans(words.data, starts[used], ends[used])
    text = text[used]
    _, places, _ = tokens.distinct(tokens.mix(found + text.astype(np.uint64)))
    distinct = np.unique(places, return_index=True)[1]
    n = words.n_texts
    duplicates = np.bincount(text, minlength=n) - np.bincount(text[distinct], minlength=n)
    return _per_text(words.data == 0x0A, offsets) + 1, duplicates


def text_counts(data: np.ndarray, offsets: np.ndarray, marked: np.ndarray) -> dict[str, np.ndarray]:
    """The counts named in COUNTS for a run of texts. `marked` holds sorted hashes of marked words."""
    words = tokens.Words(data, offsets, tokens.NOT_SPACE, False)
    hashes = words.hashes()
    text = np.repeat(np.arange(words.n_texts), words.counts)
    plain = tokens.Words(data, offsets, tokens.ALPHANUMERIC, True)
    n_lines, n_dup_lines = _duplicate_lines(words, offsets)
    return {
        "n_words": words.counts,
        "word_chars": _per_text(tokens.NOT_SPACE[data] & _FIRST_BYTES[data], offsets),
        "n_symbols": _per_text(_SYMBOLS[data], offsets),
        "n_dup_lines": n_dup_lines,
        "n_repeat_words": _repeated_words(words, hashes, text),
        "n_upper": _per_text(_UPPER[data], offsets),
        "n_lines": n_lines,
        "n_marked": _per_text(np.isin(plain.hashes(), marked), plain.bounds) if len(marked) else 0 * words.counts,
    }


def with_counts(docs: DataFrame, marked_words: list[str], text: str = "text", name: str = "counts") -> DataFrame:
    """`docs` with a struct column of the counts over the whole text. A null text counts as empty."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marked = word_hashes(marked_words)
        for batch in batches:
            parts = [text_counts(data, offsets, marked) for _, data, offsets in tokens.slices(batch.column(text))]
            columns = [pa.array(np.concatenate([p[c] for p in parts]).astype(np.int64)) for c in COUNTS]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.StructArray.from_arrays(columns, COUNTS)], [*batch.schema.names, name]
            )

    added = StructType.fromDDL(f"{name} struct<{', '.join(f'{c}: bigint' for c in COUNTS)}>")
    return docs.mapInArrow(add, StructType([*docs.schema.fields, *added.fields]))


def word_hashes(words: list[str]) -> np.ndarray:
    if not words:
        return np.zeros(0, dtype=np.uint64)
    data = np.frombuffer(" ".join(words).encode(), dtype=np.uint8)
    return np.sort(tokens.Words(data, np.array([0, len(data)]), tokens.ALPHANUMERIC, True).hashes())


# ------------------------------------------------------------------------ learning


@dataclass(frozen=True)
class Condition:
    measure: str
    above: bool
    threshold: float

    def covers(self, values: dict[str, np.ndarray]) -> np.ndarray:
        x = values[self.measure]
        return x > self.threshold if self.above else x <= self.threshold

    def sql(self) -> str:
        return f"{MEASURES[self.measure]} {'>' if self.above else '<='} {self.threshold!r}D"


def _covered(rule: list[Condition], values: dict[str, np.ndarray]) -> np.ndarray:
    out = np.ones(len(values["words"]), dtype=bool)
    for condition in rule:
        out &= condition.covers(values)
    return out


def _between(low: float, high: float) -> float:
    """A threshold with few digits that has `low` below or at it and `high` above it."""
    for digits in range(4, 18):
        threshold = float(f"{(low + high) / 2:.{digits}g}")
        if low <= threshold < high:
            return threshold
    return low


def _grow(values: dict[str, np.ndarray], bad: np.ndarray, least: int, longest: int = 4) -> list[Condition]:
    """Add the condition with the highest information gain until no good document is covered.

    Every border between two distinct values of a measure is a possible threshold, so
    that rare documents count too. The rule covers at least `least` bad documents, or is empty.
    """
    rule: list[Condition] = []
    while len(rule) < longest:
        inside = _covered(rule, values)
        hits, total = (bad & inside).sum(), inside.sum()
        if hits == total or hits < least:
            break
        best, best_gain = None, 0.0
        for measure, x in values.items():
            order = np.argsort(x[inside], kind="stable")
            x, below = x[inside][order], np.cumsum(bad[inside][order])
            borders = np.flatnonzero(x[1:] > x[:-1])
            for above in (True, False):
                kept = hits - below[borders] if above else below[borders]
                covered = total - borders - 1 if above else borders + 1
                gains = kept * (np.log2(np.maximum(kept, 1) / covered) - np.log2(hits / total)) * (kept >= least)
                if len(gains) and gains.max() > best_gain + 1e-9:
                    at, best_gain = borders[gains.argmax()], gains.max()
                    best = Condition(measure, above, _between(float(x[at]), float(x[at + 1])))
        if best is None:
            break
        rule.append(best)
    return rule


def learn_rules(
    values: dict[str, np.ndarray], bad: np.ndarray, precision: float = 0.97, least: int = 5, seed: int = 5
) -> list[list[Condition]]:
    """Sequential covering: learn one rejecting rule at a time, and set aside what it covers.

    A rule grows on two thirds of the remaining documents, and loses its last
    conditions as long as that improves it on the other third. A rule that covers too few
    bad documents there, or too many good ones, is dropped, and the bad documents that it
    grew from are set aside. Learning ends when no further rule can grow.
    """
    rules: list[list[Condition]] = []
    growing = np.random.default_rng(seed).random(len(bad)) < 2 / 3
    open_, sought = np.ones(len(bad), dtype=bool), bad.copy()
    while True:
        # Bad documents of dropped rules neither count for new rules nor against them.
        used = open_ & growing & (sought | ~bad)
        test, test_bad = {k: x[open_ & ~growing] for k, x in values.items()}, bad[open_ & ~growing]
        grown = _grow({k: x[used] for k, x in values.items()}, bad[used], least)
        if not grown:
            return rules

        def worth(length: int) -> tuple[float, int]:
            inside = _covered(grown[:length], test)
            return ((2 * (test_bad & inside).sum() - inside.sum()) / max(1, inside.sum()), -length)

        rule = grown[: max(range(1, len(grown) + 1), key=worth)]
        inside = _covered(rule, test)
        hits = (test_bad & inside).sum()
        if hits < least or hits < precision * inside.sum():
            sought &= ~_covered(grown, values)
        else:
            rules.append(rule)
            open_ &= ~_covered(rule, values)


def _labelled(docs: DataFrame, labels: DataFrame, sample: int) -> DataFrame:
    """Up to `sample` labelled documents with `bad`: low quality or toxic."""
    bad = (F.coalesce("quality", F.lit(1)) == 0) | (F.coalesce("toxic", F.lit(0)) == 1)
    known = labels.where("doc_id IS NOT NULL AND (quality IS NOT NULL OR toxic IS NOT NULL)")
    known = known.groupBy("doc_id").agg(F.max(bad).alias("bad"), F.max(F.coalesce("toxic", F.lit(0))).alias("toxic"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    return materialize(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))


def _learn_marked_words(labelled: DataFrame) -> list[str]:
    """Words that occur in at least 2% of the toxic documents and hardly elsewhere, most frequent first."""
    least = max(5, 0.02 * (labelled.agg(F.sum("toxic")).first()[0] or 0))
    words = F.array_distinct(F.split(F.lower("text"), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"))
    found = labelled.select("toxic", F.explode(words).alias("word")).where("word != ''").groupBy("word")
    found = found.agg(F.count("*").alias("n"), F.sum("toxic").alias("n_toxic"))
    found = found.where(f"n_toxic >= {least} AND n_toxic >= 0.9 * n").orderBy(F.desc("n_toxic"), "word")
    return [row["word"] for row in found.limit(MARKED_WORDS).collect()]


@dataclass(frozen=True)
class DecisionList:
    """Ordered rejecting rules as SQL conditions over the counts, and the marked words they count."""

    rules: list[str]
    marked_words: list[str]

    def verdict(self) -> Column:
        """True for documents that no rule rejects."""
        out = F.lit(True)
        for rule in reversed(self.rules):
            out = F.when(F.expr(rule), False).otherwise(out)
        return out


def base_failed() -> Column:
    """Too short, or over 30% of the words in repeated passages."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def learn(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> DecisionList:
    """Learn the decision list from documents that `labels` calls low-quality or toxic, against all others.

    At most `sample` labelled documents are used, picked by a hash of their id. Documents
    that fail the base rules are left out. Without labels the list is empty and keeps everything.
    """
    labelled = _labelled(docs, labels, sample)
    marked = _learn_marked_words(labelled)
    counted = with_counts(labelled, marked).select("bad", "counts.*").where(~base_failed())
    measured = counted.select("bad", *(F.expr(sql).cast("double").alias(name) for name, sql in MEASURES.items()))
    rows = measured.toPandas().sort_values(list(MEASURES) + ["bad"])
    values = {name: rows[name].to_numpy(dtype=float) for name in MEASURES}
    rules = learn_rules(values, rows["bad"].to_numpy(dtype=bool)) if len(rows) else []
    return DecisionList([" AND ".join(c.sql() for c in rule) for rule in rules], marked)


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass the base rules and the learned list."""
    rules = learn(docs, labels)
    counted = with_counts(docs, rules.marked_words, name="_counts")
    # The rules name counts, so the document's own columns, which may have the same names, are put away.
    judged = counted.select(F.struct(*docs.columns).alias("_document"), "_counts.*")
    return judged.where(~base_failed() & rules.verdict()).select("_document.*")


def judged_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per stored document: its base counts, whether it fails the base rules, and whether it is kept."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    rules = learn(docs, read_table(spark, base_dir, "labels"))
    counted = with_counts(docs, rules.marked_words).select("doc_id", "counts.*")
    judged = counted.withColumn("base_failed", base_failed())
    return judged.withColumn("kept", ~F.col("base_failed") & rules.verdict()).select(
        "doc_id", *COUNTS[:5], "base_failed", "kept"
    )
