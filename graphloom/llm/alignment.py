"""Link the tokens that two tokenizers make of the same text.

Byte-level BPE splits a text before white space, and the pieces of a SentencePiece BPE
model have spaces at their start only. So no token reaches across a space that
follows another character, and the stretches between such spaces can be aligned apart, each
distinct one once.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator, Set
from dataclasses import dataclass
from functools import cache
from itertools import chain, compress
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.llm.encoding import ByteBPE, text_slices
from graphloom.sources.tables import materialize, read_table, scratch_path

#: Distinct stretches that a worker remembers.
REMEMBERED = 400_000
#: Cuts a text at those spaces. Every part but the first then lacks the space before it.
stretches = re.compile(r" (?<=\S )").split

#: Distinct id pairs up to which their table is broadcast (about 40 bytes each); beyond, it is joined by shuffle.
BROADCAST_PAIRS = 2_000_000

_COUNTS = ("n_a", "n_b", "n_groups", "n_links", "n_group_links")
_ALIGNED = "doc_id bigint, " + "".join(f"{name} bigint, " for name in _COUNTS) + "groups string, links array<struct<a:int,b:int,n:bigint>>"
_LINKS = pa.list_(pa.struct([("a", pa.int32()), ("b", pa.int32()), ("n", pa.int64())]))


def _counted(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct values and how often each occurs."""
    values = np.sort(values, kind="stable")
    first = np.flatnonzero(np.append(True, values[1:] != values[:-1])) if len(values) else np.zeros(0, dtype=np.int64)
    return values[first], np.diff(first, append=len(values))


@dataclass(frozen=True)
class Incidence:
    """A sparse matrix by rows: the entries of row r are columns[starts[r] : starts[r + 1]]."""

    starts: np.ndarray
    columns: np.ndarray
    width: int

    @classmethod
    def of(cls, rows: np.ndarray, columns: np.ndarray, height: int, width: int) -> Incidence:
        """From coordinates, of which `rows` must ascend."""
        return cls(np.searchsorted(rows, np.arange(height + 1)), columns, width)

    def transposed(self) -> Incidence:
        rows = np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))
        order = np.argsort(self.columns, kind="stable")
        return Incidence.of(self.columns[order], rows[order], self.width, len(self.starts) - 1)

    def __matmul__(self, other: Incidence) -> Incidence:
        """Where the product is not zero. Row r joins the rows of `other` that the entries of row r name."""
        sizes = np.diff(other.starts)[self.columns]
        ends = np.cumsum(sizes)
        within = np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - sizes, sizes)
        columns = other.columns[np.repeat(other.starts[self.columns], sizes) + within]
        rows = np.repeat(np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts)), sizes)
        cells, _ = _counted(rows * other.width + columns)
        rows, columns = np.divmod(cells, max(other.width, 1))
        return Incidence.of(rows, columns, len(self.starts) - 1, other.width)

    def coordinates(self) -> tuple[np.ndarray, np.ndarray]:
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts)), self.columns


def align(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[Incidence, Incidence, np.ndarray, np.ndarray]:
    """Align two token lists over the same bytes, given where their tokens end.

    Returns the links of tokens that share a byte, those of tokens that share a group, and the
    group of every token of either list. Groups end where both lists have a token end. The
    links are the products of the token-by-byte and the token-by-group incidence matrices.
    """
    size = int(ends_a[-1]) if len(ends_a) else 0
    cuts = ends_a[ends_b[np.searchsorted(ends_b, ends_a)] == ends_a]
    by_byte, by_group, groups = [], [], []
    for ends in (ends_a, ends_b):
        by_byte.append(Incidence(np.append(0, ends), np.arange(size), size))
        groups.append(np.searchsorted(cuts, ends))
        by_group.append(Incidence(np.arange(len(ends) + 1), groups[-1], len(cuts)))
    overlaps = by_byte[0] @ by_byte[1].transposed()
    return overlaps, by_group[0] @ by_group[1].transposed(), *groups


#: A stretch's alignment: packed id pairs of its links, its counts, and its groups as text.
_Stretch = tuple[bytes, bytes, str]


class Aligner:
    """Alignments of a byte-level BPE tokenizer (A) and a SentencePiece BPE model (B), kept per stretch of text.

    Every stretch ends with a token of both, so no link or group reaches across.
    """

    def __init__(self, model_a: bytes, model_b: bytes):
        from sentencepiece import SentencePieceProcessor

        self.a = ByteBPE(model_a)
        self.b = SentencePieceProcessor(model_proto=model_b)
        ids = range(self.b.get_piece_size())
        pieces = [self.b.id_to_piece(i) for i in ids]
        self.space = [self.b.piece_to_id("▁")]
        said = [
            bytes([int(pieces[i][3:5], 16)]) if self.b.is_byte(i) else pieces[i].replace("▁", " ").encode() for i in ids
        ]
        #: per tokenizer: the bytes of every id and their number
        self.said = self.a.said, said
        self.sizes = [np.array([len(own) for own in said], dtype=np.int64) for said in self.said]
        #: ids as they are written within and at the end of a group: first A's, then B's
        self.written = [f"{i}{mark}" for said, end in zip(self.said, "|;") for mark in ("," + end) for i in range(len(said))]
        self.widths = np.array([len(own) for own in self.written])
        self.known: dict[str, _Stretch | None] = {}

    def learn(self, parts: Set[str]) -> None:
        """Align the stretches not known yet; each has a space in front."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = list(parts - self.known.keys())
        ids_a = [self.a.plain(" " + part) for part in new]
        ids_b = self.b.encode(new, num_threads=1)
        if "" in new:
            ids_b[new.index("")] = self.space
        whole = "".join([" " + part for part in new]).encode()
        if not self._spelled(0, ids_a) == whole == self._spelled(1, ids_b):
            # Some stretches are changed by a tokenizer; they and their texts get no tokens.
            same = [self._spelled(0, [a]) == b" " + p.encode() == self._spelled(1, [b]) for p, a, b in zip(new, ids_a, ids_b)]
            self.known.update((part, None) for part, kept in zip(new, same) if not kept)
            new, ids_a, ids_b = (list(compress(each, same)) for each in (new, ids_a, ids_b))
        if new:
            self.known.update(zip(new, self._aligned(ids_a, ids_b), strict=True))

    def _spelled(self, side: int, ids: list[list[int]]) -> bytes:
        return b"".join(map(self.said[side].__getitem__, chain.from_iterable(ids)))

    def _aligned(self, ids_a: list[list[int]], ids_b: list[list[int]]) -> Iterator[_Stretch]:
        """Align all stretches at once, as if they were one text."""
        counts = [np.fromiter(map(len, ids), np.int64, len(ids)) for ids in (ids_a, ids_b)]
        flat = [np.fromiter(chain.from_iterable(ids), np.int64) for ids in (ids_a, ids_b)]
        links, shared, *groups = align(*(np.cumsum(sizes[ids]) for sizes, ids in zip(self.sizes, flat)))
        row, column = links.coordinates()
        pairs = flat[0][row] * len(self.said[1]) + flat[1][column]
        last = np.cumsum(counts[0])
        last_link, last_group = links.starts[last], groups[0][last - 1] + 1
        ends = last_group, last_link, shared.starts[last]
        numbers = np.column_stack([*counts, *(np.diff(end, prepend=0) for end in ends)]).astype(np.int64)
        text, cuts = self._groups_as_text(flat, groups)
        return zip(
            _parts(pairs.tobytes(), 8 * last_link),
            _parts(numbers.tobytes(), 40 * np.arange(1, len(counts[0]) + 1)),
            [own[:-1] for own in _parts(text, cuts[last_group - 1])],
            strict=True,
        )

    def _groups_as_text(self, ids: list[np.ndarray], groups: list[np.ndarray]) -> tuple[str, np.ndarray]:
        """All groups like `a1,a2|b1;`, and where each ends."""
        marks = [np.append(np.diff(group), 1) for group in groups]
        n_a, n_b = map(len, self.said)
        written = np.concatenate([ids[0] + n_a * marks[0], 2 * n_a + ids[1] + n_b * marks[1]])
        group = np.concatenate(groups)
        order = np.argsort(group, kind="stable")
        written = written[order]
        ends = np.cumsum(self.widths[written])
        return "".join(map(self.written.__getitem__, written.tolist())), ends[np.flatnonzero(np.append(np.diff(group[order]), 1))]

    def texts(self, texts: list[str]) -> list[list[_Stretch]]:
        """The aligned stretches of each text: none if it is empty or a tokenizer changes it."""
        parts = [stretches(text) if text else [] for text in texts]
        self.learn(set(chain.from_iterable(parts)))
        found = [list(map(self.known.__getitem__, own)) for own in parts]
        return [[] if None in own else own for own in found]


def _parts(whole, ends: np.ndarray) -> list:
    ends = ends.tolist()
    return [whole[a:b] for a, b in zip([0, *ends[:-1]], ends, strict=True)]


@cache
def _aligner(model_a: bytes, model_b: bytes) -> Aligner:
    """One aligner per worker process, so that tasks share what it remembers."""
    return Aligner(model_a, model_b)


def align_tokens(
    docs: DataFrame, model_a: str | Path, model_b: str | Path, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Links between the tokens of two tokenizers for every text, read with a space in front.

    `model_a` is a byte-level BPE file of the `tokenizers` library, `model_b` a SentencePiece BPE
    model that adds the space itself. Returns one row per input row: doc_id; n_a and n_b, its
    tokens; groups, the ids between two places where tokens of both end, written like
    `a1,a2|b1;a3|b2,b3`; n_groups; n_links, the pairs of tokens that share a byte;
    n_group_links, the pairs that share a group; and links, how often each id pair (a, b) shares a
    byte. Null and empty texts have no tokens, nor do texts that
    either tokenizer changes, such as those with U+2581. Other columns of `docs` are not read.
    """
    models = Path(model_a).read_bytes(), Path(model_b).read_bytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*models)
        for batch in batches:
            ids = batch.column(0)
            for row, texts in text_slices(batch.column(1)):
                found = [tuple(zip(*own)) or ((), (), ()) for own in aligner.texts(texts)]
                pairs = np.frombuffer(b"".join(chain.from_iterable(own[0] for own in found)), np.int64)
                counts = [np.frombuffer(b"".join(own[1]), np.int64).reshape(-1, 5).sum(0) for own in found]
                counts = np.array(counts)
                columns = [
                    ids.slice(row, len(texts)),
                    *(pa.array(column) for column in counts.T),
                    pa.array([";".join(own[2]) for own in found]),
                    _links(pairs, counts[:, 3], *map(len, aligner.said)),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", *_COUNTS, "groups", "links"])

    return docs.select(docs[doc_id].cast("long"), docs[text]).mapInArrow(run, _ALIGNED)


def _links(pairs: np.ndarray, counts: np.ndarray, n_a: int, n_b: int) -> pa.Array:
    """Per text, its distinct id pairs with their counts. `pairs` holds those of all texts one after the other."""
    cells, n = _counted(np.repeat(np.arange(len(counts)), counts) * (n_a * n_b) + pairs)
    owner, pair = np.divmod(cells, n_a * n_b)
    structs = pa.StructArray.from_arrays([pa.array(v) for v in (*np.divmod(pair, n_b), n)], ["a", "b", "n"])
    starts = np.searchsorted(owner, np.arange(len(counts) + 1))
    return pa.ListArray.from_arrays(pa.array(starts, pa.int32()), structs).cast(_LINKS)


def pair_counts(
    docs: DataFrame, model_a: str | Path | None = None, model_b: str | Path | None = None, text: str = "text"
) -> DataFrame:
    """How often each id pair (a, b) is linked in all texts, and whether no other pair of its b is more frequent.

    Without models, `docs` are rows of `align_tokens`, whose links are added up. Save these rows
    first if they are used again, so that the texts are tokenized once.
    """
    if model_a and model_b:
        docs = align_tokens(docs.select(F.lit(0).alias("doc_id"), docs[text].alias("text")), model_a, model_b)
    counts = materialize(docs.select(F.inline("links")).groupBy("a", "b").agg(F.sum("n").alias("count")))
    top = counts.groupBy("b").agg(F.max("count").alias("top"))
    return counts.join(top, "b").select("a", "b", "count", (F.col("count") == F.col("top")).alias("best"))


def with_link_scores(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """`aligned` without links, plus n_best, the links whose pair is the best of its B id, and count_sum over all links."""
    counts = materialize(counts)
    if counts.count() <= BROADCAST_PAIRS:
        counts = F.broadcast(counts)
    own = [c for c in aligned.columns if c != "links"]
    rows = aligned.withColumn("_row", F.monotonically_increasing_id())
    links = rows.select("_row", *own, F.inline_outer("links")).join(counts, ["a", "b"], "left")
    sums = links.groupBy("_row", *own).agg(
        F.coalesce(F.sum(F.when(F.col("best"), F.col("n"))), F.lit(0)).alias("n_best"),
        F.coalesce(F.sum(F.col("n") * F.col("count")), F.lit(0)).alias("count_sum"),
    )
    return sums.drop("_row")


def aligned_documents(spark: SparkSession, base_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Token links of every stored document, scored by how common they are.

    `tokenizers` is the folder with byte_bpe_50k.json and piece_bpe_32k.model, by default $TOKENIZER_DIR.
    """
    folder = Path(tokenizers or os.environ["TOKENIZER_DIR"])
    docs, models = read_table(spark, base_dir, "documents"), (folder / "byte_bpe_50k.json", folder / "piece_bpe_32k.model")
    aligned = align_tokens(docs, *models)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    saved = scratch_path(spark, "aligned")
    aligned.select("doc_id", *_COUNTS, digest, "links").write.parquet(saved)
    slim = spark.read.parquet(saved)
    scored = with_link_scores(slim, pair_counts(slim))
    return scored.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256", "n_group_links")
