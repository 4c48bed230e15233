"""Packing against the best packing of small sets, and token pieces against the tokenizer."""

import os
import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from graphloom.llm import packing


def fewest(items, capacity):
    """Least number of sequences, by trying all ways."""
    items, best = sorted(items, reverse=True), len(items)

    def place(k, loads):
        nonlocal best
        if len(loads) >= best:
            return
        if k == len(items):
            best = len(loads)
            return
        for load in set(loads):
            if load + items[k] <= capacity:
                at = loads.index(load)
                place(k + 1, [*loads[:at], load + items[k], *loads[at + 1 :]])
        place(k + 1, [*loads, items[k]])

    place(0, [])
    return best


class OnlyReduced(packing.Plan):
    """A plan that stops after fixing the dominating sets."""

    def _best_fit(self):
        pass


def test_fixed_sets_belong_to_a_best_packing():
    rng = random.Random(5)
    fixed = extra = 0
    for _ in range(800):
        capacity = rng.randint(5, 40)
        items = [rng.randint(rng.choice([1, capacity // 5 + 1]), capacity) for _ in range(rng.randint(1, 10))]
        best = fewest(items, capacity)
        part = OnlyReduced(Counter(items), capacity)
        rest = np.repeat(np.arange(capacity + 1), part.left).tolist()
        assert part.n_sequences + (fewest(rest, capacity) if rest else 0) == best
        fixed += part.n_sequences
        extra += packing.Plan(Counter(items), capacity).n_sequences - best
    assert fixed > 500 and extra <= 4


def test_packed_rows_fill_sequences_without_gaps(spark):
    rng = random.Random(2)
    lengths = [7] * 300 + [rng.randint(1, 50) for _ in range(600)]
    # Columns named like results' inputs stay; one length holds a third of the rows.
    items = spark.createDataFrame([(None if i % 9 == 0 else i, n) for i, n in enumerate(lengths)], "piece long, length long")
    packed = packing.pack(items.repartition(7), capacity=50)
    assert packed.columns == ["piece", "length", "sequence_id", "offset"]
    sequences = defaultdict(list)
    for row in packed.collect():
        sequences[row.sequence_id].append((row.offset, row.length))
    assert Counter(n for own in sequences.values() for _, n in own) == Counter(lengths)
    for own in sequences.values():
        end = 0
        for offset, length in sorted(own):
            assert offset == end
            end += length
        assert end <= 50
    assert set(sequences) == set(range(len(sequences)))
    assert len(sequences) <= 1.01 * sum(lengths) / 50 + 1
    assert packing.pack(items.limit(0)).count() == 0
    with pytest.raises(ValueError):
        packing.pack(items, capacity=10)


def test_pieces_hold_the_tokenizers_ids(spark):
    from tokenizers import Tokenizer

    path = Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json"
    exact = Tokenizer.from_file(str(path))
    rng = random.Random(1)
    # Made-up texts of odd characters; one holds the name of a special token, one is long.
    parts = [" ", "  ", "\n", "\t", "a", "Word", "é", "'s", "12", "!", "　", "\x85", "漢", "<|endoftext|>", "😀"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 14))) for _ in range(300)]
    texts += [None, "", "one", " ".join(map(str, range(900)))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("piece", F.lit("own"))
    got = defaultdict(list)
    for row in packing.token_pieces(docs, path, capacity=64).orderBy("doc_id", "piece").collect():
        ids = np.frombuffer(row.ids, dtype="<u4").tolist()
        assert row.piece == len(got[row.doc_id]) // 64 + (row.piece > 0 and len(got[row.doc_id]) % 64 > 0)
        assert row.start == len(got[row.doc_id]) and (len(ids) == 64 or row.piece == 0 and len(ids) < 64)
        got[row.doc_id] += ids
    assert got == {i: exact.encode(t or "", add_special_tokens=False).ids + [0] for i, t in enumerate(texts)}
