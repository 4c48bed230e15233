"""Count the tokens of documents under a unigram vocabulary, without building the token lists."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from graphloom.sources.tables import read_table

SPACE = "▁"
#: How far an unknown character scores below the worst piece.
UNKNOWN_PENALTY = 10.0
#: Words whose count a task remembers, and the longest of them.
REMEMBERED, LONGEST = 500_000, 64


@dataclass(frozen=True)
class Vocabulary:
    """Pieces with their scores. With `byte_fallback`, an unknown character costs one token per UTF-8 byte."""

    pieces: dict[str, float]
    byte_fallback: bool

    @classmethod
    def load(cls, path: str | Path) -> Vocabulary:
        """Read a SentencePiece model file; control, unknown and byte pieces never match text."""
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=str(path))
        ids = range(model.get_piece_size())
        special = {i for i in ids if model.is_control(i) or model.is_unknown(i) or model.is_byte(i)}
        pieces = {model.id_to_piece(i): model.get_score(i) for i in ids if i not in special}
        return cls(pieces, any(model.is_byte(i) for i in ids))


class TokenCounter(dict):
    """Token count of a word, worked out when it is first asked for.

    The segmentation with the highest total score wins. Of several with the same
    score, the one whose last piece starts earliest wins, at every position.
    """

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.byte_fallback = vocabulary.byte_fallback
        self.single = {piece for piece in vocabulary.pieces if len(piece) == 1}
        self.unknown = min(vocabulary.pieces.values(), default=0.0) - UNKNOWN_PENALTY
        self.automaton = ahocorasick.Automaton()
        for piece, score in vocabulary.pieces.items():
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        # A text can be cut where no piece and no run of unknown characters reaches across.
        pieces, known = vocabulary.pieces, self.byte_fallback
        if any(SPACE in piece.lstrip(SPACE) for piece in pieces) or not (known or SPACE in self.single):
            word = "(?s:.+)"
        elif known and not any("\n" in piece for piece in pieces):
            word = f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n"
        else:
            word = f"{SPACE}*[^{SPACE}]+|{SPACE}+"
        self.words = re.compile(word).findall

    def count(self, text: str) -> int:
        """Tokens of a whole text. White space is marked as the tokenizer does, with one more space in front."""
        if not text:
            return 0
        if len(self) > REMEMBERED:
            self.clear()
        return sum(map(self.__getitem__, self.words(SPACE + text.replace(" ", SPACE))))

    def __missing__(self, word: str) -> int:
        found = self.best_path(word)
        if len(word) <= LONGEST:
            self[word] = found
        return found

    def best_path(self, word: str) -> int:
        """Tokens on the best path. Matches arrive by end, longest first, so earlier starts are tried first."""
        if not self.single.issuperset(word):
            return self._best_path_with_unknown(word)
        best, tokens = [0.0] + [float("-inf")] * len(word), [0] * (len(word) + 1)
        for last, (length, score) in self.automaton.iter(word):
            start = last + 1 - length
            score += best[start]
            if score > best[last + 1]:
                best[last + 1], tokens[last + 1] = score, tokens[start] + 1
        return tokens[-1]

    def _best_path_with_unknown(self, word: str) -> int:
        """The same for a word with characters that are no pieces; each such character is tried last at its end."""
        matches = [[] for _ in range(len(word) + 1)]
        for last, match in self.automaton.iter(word) if len(self.automaton) else ():
            matches[last + 1].append(match)
        best, tokens, open_ = [0.0], [0], [False]
        for end, char in enumerate(word, start=1):
            top, count, unknown = float("-inf"), 0, False
            for length, score in matches[end]:
                if best[end - length] + score > top:
                    top, count = best[end - length] + score, tokens[end - length] + 1
            if char not in self.single and best[-1] + self.unknown > top:
                # Without bytes, a run of unknown characters is one token.
                cost = len(char.encode("utf-8", "replace")) if self.byte_fallback else int(not open_[-1])
                top, count, unknown = best[-1] + self.unknown, tokens[-1] + cost, True
            best.append(top)
            tokens.append(count)
            open_.append(unknown)
        return tokens[-1]


def with_token_counts(
    docs: DataFrame, vocabulary: Vocabulary, text: str = "text", name: str = "n_tokens"
) -> DataFrame:
    """`docs` with the number of tokens of the whole text. Null and empty texts have none."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(vocabulary)
        for batch in batches:
            counts = [counter.count(t.as_py()) for t in batch.column(text)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(counts, pa.int64())], [*batch.schema.names, name]
            )

    return docs.mapInArrow(add, StructType([*docs.schema.fields, StructField(name, LongType())]))


def document_tokens(spark: SparkSession, base_dir: str, model: str | None = None) -> DataFrame:
    """Characters and tokens of every stored document. `model` defaults to piece_bpe_32k.model in $TOKENIZER_DIR."""
    path = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    counted = with_token_counts(docs, Vocabulary.load(path))
    return counted.select("doc_id", F.coalesce(F.char_length("text"), F.lit(0)).alias("n_chars"), "n_tokens")
