"""Predict the language of documents from their bytes."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from graphloom.llm import gru, tokens
from graphloom.sources.tables import read_table

#: Documents per language that the network learns from, about, and words collected in all.
SAMPLE, WORDS = 1000, 200_000
#: The network starts afresh at every word, and inside longer words after this many bytes.
PIECE = 24
#: Words whose result a task remembers.
REMEMBERED = 1 << 20

UNKNOWN = "und"


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    network: gru.Network | None

    def label(self, pieces: np.ndarray) -> np.ndarray:
        """Sum over positions of the language probabilities, per piece of equal length."""
        parts = [self.network.probabilities(pieces[i : i + 4096]).sum(axis=0) for i in range(0, len(pieces), 4096)]
        return np.concatenate(parts)


class _Labeller:
    """Sums of position probabilities per word. Each distinct word runs through the network once."""

    def __init__(self, model: LanguageModel):
        self.model, self.keys = model, np.zeros(0, dtype=np.uint64)
        self.sums = np.zeros((0, len(model.languages)), dtype=np.float32)

    def __call__(self, words: tokens.Words) -> np.ndarray:
        # Long words are cut into pieces, each a word of its own.
        lengths = words.ends - words.starts
        cuts = -(-lengths // PIECE)
        word = np.repeat(np.arange(len(lengths)), cuts)
        starts = words.starts[word] + (np.arange(len(word)) - np.repeat(np.cumsum(cuts) - cuts, cuts)) * PIECE
        ends = np.minimum(starts + PIECE, words.ends[word])
        keys, places, _ = tokens.distinct(tokens.byte_spans(words.data, starts, ends))
        example = np.empty(len(keys), dtype=np.int64)
        example[places] = np.arange(len(places))
        found = np.searchsorted(self.keys, keys)
        known = found < len(self.keys)
        known[known] = self.keys[found[known]] == keys[known]
        sums = np.empty((len(keys), self.sums.shape[1]), dtype=np.float32)
        sums[known] = self.sums[found[known]]
        new = np.flatnonzero(~known)
        sizes = (ends - starts)[example[new]]
        for size in np.unique(sizes):
            at = new[sizes == size]
            sums[at] = self.model.label(words.data[starts[example[at]][:, None] + np.arange(size)])
        self._remember(keys[new], sums[new])
        return sums[places], word

    def _remember(self, keys: np.ndarray, sums: np.ndarray) -> None:
        if len(self.keys) + len(keys) > REMEMBERED:
            self.keys, self.sums = self.keys[:0], self.sums[:0]
        at = np.searchsorted(self.keys, keys)
        self.keys, self.sums = np.insert(self.keys, at, keys), np.insert(self.sums, at, sums, axis=0)


def learn(docs: DataFrame, sample: int = SAMPLE) -> LanguageModel:
    """Learn from about `sample` documents of each language, picked by a hash of their text.

    `docs` has text and lang; rows without either are skipped. At most WORDS distinct
    words reach the driver, where the network is trained. A longer run without spaces,
    as in Chinese or Thai, counts as several words, and all its pieces are learned.
    """
    known = docs.where("text IS NOT NULL AND lang IS NOT NULL").select("text", "lang")
    sizes = known.groupBy("lang").agg(F.count("*").alias("n"))
    # One row per language, as many as the network has outputs.
    picked = known.join(F.broadcast(sizes), "lang").where(F.pmod(F.xxhash64("text"), "n") < sample)
    pieces = F.regexp_extract_all(
        F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"),
        F.lit(rf"[^\x20\x09-\x0D]{{1,{PIECE}}}"),
        F.lit(0),
    )
    counted = picked.select("lang", F.explode(pieces).alias("word")).groupBy("lang", "word").count()
    rows = counted.orderBy(F.xxhash64("word", "lang"), "word", "lang").limit(WORDS).collect()
    languages = sorted({row["lang"] for row in rows})
    if len(languages) < 2:
        return LanguageModel(languages, None)
    words = [(row["word"].encode(), row) for row in rows]
    cut = [(word[i : i + PIECE], row) for word, row in words for i in range(0, len(word), PIECE)]
    label = np.array([languages.index(row["lang"]) for _, row in cut])
    weight = np.array([row["count"] for _, row in cut], dtype=float)
    network = gru.train([piece for piece, _ in cut], label, weight, len(languages))
    return LanguageModel(languages, network)


def predict_language(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """`docs` with lang_pred and score, from every byte of the text.

    The network labels each position with language probabilities, and the document
    gets the language with the highest mean; `score` is that mean. A text without any
    letter, a null text, and a model without languages give `und` and score 0.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labeller = _Labeller(model)
        names = np.array([*model.languages, UNKNOWN], dtype=object)
        for batch in batches:
            means = []
            for _, data, offsets in tokens.slices(batch.column(text)):
                words = tokens.Words(data, offsets, tokens.NOT_SPACE, True)
                if model.network is None:
                    means.append(np.ones((words.n_texts, len(model.languages))))
                    continue
                sums, word = labeller(words)
                owner = np.repeat(np.arange(words.n_texts), words.counts)[word]
                total = [np.bincount(owner, weights=s, minlength=words.n_texts) for s in sums.T]
                means.append(np.stack(total, axis=1))
            mean = np.concatenate(means) if means else np.zeros((0, len(model.languages)))
            mean = mean / np.maximum(mean.sum(axis=1, keepdims=True), 1e-9)
            written = pc.match_substring_regex(batch.column(text).cast(pa.large_string()), r"\p{L}").fill_null(False)
            written = written.to_numpy(zero_copy_only=False) & (len(model.languages) > 0)
            best = np.where(written, mean.argmax(axis=1) if mean.shape[1] else 0, len(model.languages))
            score = np.where(written, mean.max(axis=1, initial=0), 0.0)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(names[best], pa.string()), pa.array(np.clip(score, 0, 1))],
                [*batch.schema.names, "lang_pred", "score"],
            )

    added = StructType.fromDDL("lang_pred string, score double")
    return docs.mapInArrow(add, StructType([*docs.schema.fields, *added.fields]))


def predicted_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of every stored document, learned without the fifth that is held out by a hash of the id."""
    docs = read_table(spark, base_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = learn(docs.where(~held_out))
    return predict_language(docs.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")
