"""Token links against a walk along both token lists."""

import os
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from graphloom.llm import alignment
from graphloom.llm.encoding import symbol_bytes


@pytest.fixture(scope="module")
def models():
    folder = Path(os.environ["TOKENIZER_DIR"])
    return folder / "byte_bpe_50k.json", folder / "piece_bpe_32k.model"


@pytest.fixture(scope="module")
def walk(models):
    """Links, groups and token numbers of a text, token by token; None where a tokenizer changes the text."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    one, two = Tokenizer.from_file(str(models[0])), SentencePieceProcessor(model_file=str(models[1]))
    one.encode_special_tokens = True
    symbols = symbol_bytes()

    def said_by_two(i):
        piece = two.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if two.is_byte(i) else piece.replace("▁", " ").encode()

    def run(text):
        a = [(i, bytes(symbols[c] for c in one.id_to_token(i))) for i in one.encode(" " + text, add_special_tokens=False).ids]
        b = [(i, said_by_two(i)) for i in two.encode(text)]
        if not text or any(b"".join(s for _, s in own) != (" " + text).encode() for own in (a, b)):
            return None
        links, groups, shared = Counter(), [], 0
        while a:
            group, ends = ([], []), [0, 0]
            while not ends[0] or ends[0] != ends[1]:
                side = int(ends[1] < ends[0])
                i, said = (a, b)[side].pop(0)
                group[side].append((i, ends[side], ends[side] + len(said)))
                ends[side] += len(said)
            links.update((i, j) for i, s, e in group[0] for j, t, f in group[1] if s < f and t < e)
            shared += len(group[0]) * len(group[1])
            groups.append("|".join(",".join(str(i) for i, _, _ in own) for own in group))
        return links, ";".join(groups), shared

    return run


def test_product_of_incidence_matrices():
    rng = np.random.default_rng(0)
    for _ in range(50):
        one, two = rng.random((5, 7)) < 0.3, rng.random((7, 4)) < 0.3
        got = (alignment.Incidence.of(*np.nonzero(one), 5, 7) @ alignment.Incidence.of(*np.nonzero(two), 7, 4)).coordinates()
        want = np.nonzero(one.astype(int) @ two.astype(int))
        assert [g.tolist() for g in got] == [w.tolist() for w in want]


def test_aligned_texts(spark, models, walk):
    rng = random.Random(1)
    # Made-up texts of odd characters, names of special tokens included.
    parts = [" ", "  ", "\n", "\t", "word", "Wörter", "é", "'s", "12", "!", "　", "\x85", "漢字", "<|endoftext|>", "</s>", "▁", "😀", "\r"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 12))) for _ in range(400)]
    texts += [None, "", " ", "a ", " a", "the the the", "the the the", " ".join(map(str, range(3000)))]
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "doc_id long, text string, links string")
    aligned = alignment.align_tokens(docs.repartition(3), *models)
    want, total = {}, Counter()
    for i, text in enumerate(texts):
        want[i] = walk(text or "") or (Counter(), "", 0)
        total.update(want[i][0])
    got = {r.doc_id: r for r in aligned.collect()}
    assert len(got) == len(texts) and sum(r.n_a > 0 for r in got.values()) > 200
    for i, (links, groups, shared) in want.items():
        assert {(link.a, link.b): link.n for link in got[i].links} == links
        assert (got[i].groups, got[i].n_links, got[i].n_group_links) == (groups, sum(links.values()), shared)
        assert got[i].n_groups == (groups.count(";") + 1 if groups else 0)
    top = Counter()
    for (_, b), n in total.items():
        top[b] = max(top[b], n)
    scored = alignment.with_link_scores(aligned, alignment.pair_counts(docs, *models)).collect()
    assert len(scored) == len(texts)
    for row in scored:
        links = want[row.doc_id][0]
        assert row.n_best == sum(n for (a, b), n in links.items() if total[a, b] == top[b])
        assert row.count_sum == sum(n * total[pair] for pair, n in links.items())
    none = alignment.align_tokens(docs.limit(0), *models)
    assert alignment.with_link_scores(none, alignment.pair_counts(docs.limit(0), *models)).count() == 0


def test_pairs_are_counted_from_aligned_rows(spark, models):
    docs = spark.createDataFrame([(1, "the words of the text"), (2, "the other text"), (3, None)], "doc_id long, text string")
    aligned = alignment.align_tokens(docs, *models)
    counted = alignment.pair_counts(aligned).collect()
    assert counted and sorted(counted) == sorted(alignment.pair_counts(docs, *models).collect())
