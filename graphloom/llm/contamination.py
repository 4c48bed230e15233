"""Find passages of benchmark items in documents, by winnowed fingerprints and exact extension."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from graphloom.llm import tokens
from graphloom.sources.tables import materialize, read_table

#: Words per shared passage that must be found, and words per hashed k-gram.
PASSAGE, GRAM = 10, 5
#: Bits of the filter on document fingerprints (2 MB whatever the benchmark's size).
FILTER_BITS = 1 << 24

_OVERLAP = "struct<n_words: bigint, n_hit: bigint, items: array<string>>"


class _Text:
    """Words of a run of texts, with the window hashes that lie inside one text."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        words = tokens.Words(data, offsets, tokens.ALPHANUMERIC, True)
        self.counts, self.bounds, self.hashes = words.counts, words.bounds, words.hashes()
        self.text = np.repeat(np.arange(len(self.counts)), self.counts)
        self.left = np.repeat(self.bounds[1:], self.counts) - np.arange(len(self.hashes))

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Start and hash of every window of `width` words."""
        at = np.flatnonzero(self.left >= width)
        return at, tokens.windows(self.hashes, width)[at]

    def winnowed(self, passage: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, hash and fingerprint (the least k-gram hash) of every passage."""
        grams = tokens.windows(self.hashes, gram)
        at, found = self.windows(passage)
        if not len(at):
            return at, found, found
        return at, found, reduce(np.minimum, (grams[at + shift] for shift in range(passage - gram + 1)))


def _passages(texts: pa.Array, passage: int, gram: int, short: list[int] | None) -> Iterator[tuple]:
    """Row number, first word, number of words, hash and fingerprint of the passages of texts, in runs.

    A text of fewer words than a passage is one window itself, and its own fingerprint. `short`
    lists the lengths of such items; without it the texts are the items.
    """
    for first, data, offsets in tokens.slices(texts):
        part = _Text(data, offsets)
        for width in [*(range(1, passage) if short is None else short), passage]:
            at, found, prints = part.winnowed(passage, gram) if width == passage else (*part.windows(width), None)
            if prints is None:
                prints = found
                if short is None:
                    whole = part.counts[part.text[at]] == width
                    at, found, prints = at[whole], found[whole], prints[whole]
            rows = part.text[at]
            yield first + rows, at - part.bounds[rows], np.full(len(at), width), found, prints


_WINDOW = "gram bigint, window bigint"


def _emit(batches, key: str, passage: int, gram: int, short=None, held=None) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, starts, widths, found, prints in _passages(batch.column("text"), passage, gram, short):
            if held is not None:
                near = (prints & np.uint64(FILTER_BITS - 1)).astype(np.int64)
                keep = held[near >> 3] >> (near & 7).astype(np.uint8) & 1 > 0
                rows, starts, widths, found, prints = (v[keep] for v in (rows, starts, widths, found, prints))
            columns = [batch.column(key).take(pa.array(rows)), pa.array(prints.view(np.int64)), pa.array(found.view(np.int64))]
            names = [key, "gram", "window"]
            if held is not None:
                columns += [pa.array(starts, pa.int32()), pa.array(widths, pa.int32())]
                names += ["start", "width"]
            yield pa.RecordBatch.from_arrays(columns, names)


def _filter(grams: DataFrame) -> np.ndarray:
    """Bitmap of the benchmark's fingerprints; its size does not depend on their number."""
    place = F.col("gram").bitwiseAND(FILTER_BITS - 1) + 1
    parts = grams.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")
    )
    held = np.zeros(FILTER_BITS // 8, dtype=np.uint8)
    for part, bits in parts.collect():
        held[(part - 1) * 4096 : part * 4096] = np.frombuffer(bits, dtype=np.uint8)
    return held


def mark_overlaps(
    docs: DataFrame, benchmark: DataFrame, passage: int = PASSAGE, gram: int = GRAM, name: str = "overlap"
) -> DataFrame:
    """Add to every document which of its words lie in passages of benchmark items.

    A passage is `passage` consecutive words of an item, or a whole shorter item.
    `docs` needs the columns doc_id and text, `benchmark` item_id and text. The new
    column `name` is a struct: n_words, n_hit (words inside any occurrence of a
    passage) and items (distinct ids of the items with such passages, sorted as
    strings). Case of A-Z and punctuation do not matter. Null and empty texts have
    no words; an item without an id marks words but is not listed.

    Every passage has `passage - gram + 1` k-grams, and its least k-gram hash is
    kept on both sides as its fingerprint. Passages are joined on the fingerprint together with
    the hash of all their words, so a phrase shorter than a passage matches nothing, however
    many items and documents hold it. A fixed-size bitmap of the benchmark's fingerprints
    removes most other passages before the join. Only places and item ids are sent to documents.
    """
    items = benchmark.select(F.col("item_id").cast("string"), "text").where(F.col("text").isNotNull()).distinct()
    passages = materialize(
        items.mapInArrow(lambda b: _emit(b, "item_id", passage, gram), f"item_id string, {_WINDOW}").distinct()
    )
    lengths = items.mapInArrow(_lengths(passage), "length bigint").distinct()
    short, held = [row[0] for row in lengths.collect()], _filter(passages)

    # Passages that occur in the same items form a class, so items are looked up once per class and document.
    item = F.xxhash64("item_id")
    classes = materialize(passages.groupBy("gram", "window").agg(F.xxhash64(F.bit_xor(item), F.count("*")).alias("class")))
    members = passages.join(classes, ["gram", "window"]).select("class", "item_id").where("item_id is not null").distinct()

    # Rows that share an id and a text have the same result, so this key need not be unique.
    keyed = docs.withColumn("_key", F.xxhash64("doc_id", "text"))
    windows = keyed.select("_key", "text").mapInArrow(
        lambda b: _emit(b, "_key", passage, gram, short, held), f"_key bigint, {_WINDOW}, start int, width int"
    )
    hits = materialize(windows.distinct().join(classes, ["gram", "window"]).select("_key", "class", "start", "width"))
    found = hits.groupBy("_key").agg(F.collect_list(F.struct("start", "width")).alias("_hits"))
    ids = hits.select("_key", "class").distinct().join(members, "class").groupBy("_key")
    found = found.join(ids.agg(F.sort_array(F.collect_set("item_id")).alias("_items")), "_key", "left")

    schema = StructType([*docs.schema.fields, *StructType.fromDDL(f"{name} {_OVERLAP}")])
    return keyed.join(found, "_key", "left").mapInArrow(_extend(docs.columns, name), schema)


def _lengths(passage: int):
    """Word counts of the items that are shorter than a passage: at most `passage` - 1 values."""

    def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in tokens.slices(batch.column("text")):
                counts = np.unique(tokens.Words(data, offsets, tokens.ALPHANUMERIC, True).counts)
                yield pa.RecordBatch.from_arrays([pa.array(counts[(counts > 0) & (counts < passage)])], ["length"])

    return lengths


def _extend(columns: list[str], name: str):
    """Join each document's hits to the stretches of words that they cover together."""

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hits, items, out = batch.column("_hits"), batch.column("_items"), []
            for first, data, offsets in tokens.slices(batch.column("text")):
                for row, n_words in enumerate(tokens.Words(data, offsets, tokens.ALPHANUMERIC, True).counts.tolist(), first):
                    own, hit = hits[row].values, 0
                    if own is not None:
                        start, width = (own.field(k).to_numpy() for k in (0, 1))
                        change = np.zeros(n_words + 1, dtype=np.int64)
                        np.add.at(change, start, 1)
                        np.add.at(change, start + width, -1)
                        hit = int((np.cumsum(change[:-1]) > 0).sum())
                    out.append({"n_words": n_words, "n_hit": hit, "items": items[row].as_py() or []})
            kind = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string()))])
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in columns), pa.array(out, kind)], [*columns, name]
            )

    return extend


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Keep the documents that share no passage with the benchmark."""
    return mark_overlaps(docs, benchmark, name="_overlap").where("_overlap.n_hit = 0").drop("_overlap")


def benchmark_overlaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per stored document: words inside benchmark passages, the items they come from, and whether there are any."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    found = mark_overlaps(docs, read_table(spark, base_dir, "benchmark")).select("doc_id", "overlap.*")
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
