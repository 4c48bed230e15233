"""Operators on documents against plain Python versions, over small made-up rows."""

import random
import re
from collections import Counter
from math import log

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from graphloom.llm import backoff, contamination, gru, language, mixing, private, quality, repeats, sharding, simhash
from graphloom.llm.token_counts import SPACE, TokenCounter, Vocabulary, with_token_counts

SCHEMA = "doc_id long, text string, source string, lang string, block int"


@pytest.fixture(scope="module")
def texts():
    """Made-up documents: shared passages, copies, near copies, nulls, empty and short texts, one long text."""
    rng = random.Random(7)
    word = lambda: "".join(rng.choice("abcdeéß") for _ in range(rng.randint(1, 4)))
    passage = [word() for _ in range(45)]
    out = []
    for i in range(60):
        words = [word() for _ in range(rng.randint(5, 90))]
        if i % 3 == 0:
            start = rng.randint(0, 15)
            words[3:3] = passage[start : start + rng.randint(15, 30)]
        out.append(rng.choice([" ", "\n", " \t"]).join(words))
    out[20] = out[10]
    out[21] = out[10] + " x"
    return [*out, None, "", " \n ", "one", " ".join(out[:40] * 3)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    # `block` clashes with a name that the lookups use; sources and languages include nulls.
    rows = [(i, t, None if i % 7 == 0 else f"s{i % 3}", "xy"[i % 2], i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


def split(text):
    return (text or "").encode().split()


def test_repeated_passages(docs, texts):
    seen, want = set(), {}
    for i, text in enumerate(texts):
        words = split(text)
        gone = [False] * len(words)
        for s in range(len(words) - 19):
            window = tuple(words[s : s + 20])
            if window in seen:
                gone[s : s + 20] = [True] * 20
            seen.add(window)
        kept = b" ".join(w for w, cut in zip(words, gone) if not cut).decode()
        want[i] = (len(words), sum(gone), kept)
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in repeats.remove_repeats(docs).collect()}
    assert got == want and any(n for _, n, _ in want.values())


def test_near_duplicates(docs, texts):
    def print_of(text):
        words = [w.lower() for w in split(text)]
        parts = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(p, 42) for p in parts]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [print_of(t) for t in texts]
    label = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(prints):
            label[i] = min(label[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 4)
    got = {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert got == {i: (prints[i], label[i]) for i in range(len(texts))}
    kept = simhash.drop_near_duplicates(docs.union(docs.limit(9)))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(label))


def test_ball_links_connect_exactly_the_near_fingerprints(spark):
    rng = np.random.default_rng(2)
    base = rng.integers(0, 2**63, 30, dtype=np.uint64)
    near = [int(b) ^ sum(1 << int(k) for k in rng.choice(64, size=n, replace=False)) for b in base for n in (3, 4, 5)]
    values = sorted({*map(int, base), *near})
    rows = [(int(np.uint64(v).view(np.int64)),) for v in values]
    links = simhash.fingerprint_links(spark.createDataFrame(rows, "fingerprint long"), 4).collect()
    root = {v: v for (v,) in rows}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for src, dst in links:
        assert find(src) == find(dst) or root.update({find(src): find(dst)}) is None
    for (a,) in rows:
        for (b,) in rows:
            if ((a ^ b) % 2**64).bit_count() <= 4:
                assert find(a) == find(b)
    assert len({find(v) for (v,) in rows}) >= len(base)


def test_backoff_scores(docs, texts):
    words = [[w.lower() for w in split(t)] for t in texts]
    grams = lambda x, n: [tuple(x[i : i + n]) for i in range(len(x) - n + 1)]
    total = Counter(g for x in words for n in (1, 2, 3) for g in grams(x, n))
    size = sum(map(len, words))
    got = {r.doc_id: r for r in backoff.backoff_scores(docs).collect()}
    for i, x in enumerate(words):
        own = Counter(g for n in (1, 2, 3) for g in grams(x, n))
        count = lambda g: total[g] - own[g]
        score = 0.0
        for p in range(len(x)):
            longest = min(p + 1, 3)
            for n in range(longest, 0, -1):
                g = tuple(x[p - n + 1 : p + 1])
                if count(g):
                    score += (longest - n) * log(0.4) + log(count(g) / (count(g[:-1]) if n > 1 else size - len(x)))
                    break
            else:
                score += (longest - 1) * log(0.4) + log(0.5 / (size - len(x)))
        assert got[i].n_words == len(x)
        assert got[i].log_score == pytest.approx(score, abs=1e-6)


def test_benchmark_overlaps(spark, docs, texts):
    find = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+").findall
    long = " ".join(w.decode() for w in split(texts[3])[:25])
    items = [(1, long.upper().replace("É", "é")), (2, "a b"), (3, None), (4, ""), (5, "zz zz zz"), (6, long)]
    windows = {}
    for item, text in items:
        words = find((text or "").encode().lower())
        width = min(10, len(words))
        for s in range(len(words) - width + 1 if width else 0):
            windows.setdefault(tuple(words[s : s + width]), set()).add(str(item))
    marked = contamination.mark_overlaps(docs, spark.createDataFrame(items, "item_id long, text string"))
    hits = 0
    for row in marked.collect():
        words = find((texts[row.doc_id] or "").encode().lower())
        hit, found = [False] * len(words), set()
        for width in {len(w) for w in windows}:
            for s in range(len(words) - width + 1):
                if ids := windows.get(tuple(words[s : s + width])):
                    found |= ids
                    hit[s : s + width] = [True] * width
        assert (row.overlap.n_words, row.overlap.n_hit) == (len(words), sum(hit))
        assert row.overlap["items"] == sorted(found)
        hits += sum(hit)
    assert hits


def test_mix_follows_the_weights(docs):
    weights = mixing.cycling_weights(docs)
    planned = mixing.plan_mix(docs, weights, shards=5)
    rows = planned.select("source", "_size", "_source_size", "_target", "_shards").collect()
    assert len(rows) == docs.count()
    for source in {r.source for r in rows}:
        mine = [r for r in rows if r.source == source]
        taken, target = sum(r._size * len(r._shards) for r in mine), mine[0]._target
        assert sum(r._size for r in mine) == mine[0]._source_size and target <= 3 * mine[0]._source_size
        # Documents stay whole, so half of the longest one may be missing or too much.
        assert abs(target - taken) <= max(r._size for r in mine) / 2 + 1
        assert all(len(r._shards) <= 3 for r in mine)
    assert sum({r.source: r._target for r in rows}.values()) == pytest.approx(sum(r._size for r in rows))
    draws = Counter(s for r in rows for s in r._shards)
    assert set(draws) == set(range(5))
    again = mixing.mix(docs, weights, shards=5)
    assert again.columns == docs.columns and again.count() == sum(draws.values())


def test_targets_stop_at_the_limit(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 100), (None, 390)], "source string, source_size long")
    weights = spark.createDataFrame([("a", 2), ("b", 2), (None, 1)], "source string, weight int")
    got = {r.source: r.target for r in mixing.source_targets(sizes, weights).collect()}
    # a stops at 30; b would take 2/3 of the other 470 and stops at 300; the rest goes to the null source.
    assert got == pytest.approx({"a": 30.0, "b": 300.0, None: 170.0})


def test_sharding_balances_and_moves_little(spark, docs, scratch):
    first = sharding.save_map(docs, 4, str(scratch), 1)
    sizes = sharding.with_shards(docs.where("doc_id < 60"), first).groupBy("shard").agg(F.sum(sharding.record_size()))
    assert sizes.count() <= 4 and sharding.with_shards(docs, first).count() == docs.count()
    slots = {i: 100 + i % 7 for i in range(1000)}
    before = sharding.rebalance(slots, 9)
    after = sharding.rebalance(slots, 10, before)
    load = Counter()
    for slot, shard in after.items():
        load[shard] += slots[slot]
    assert max(load.values()) - min(load.values()) <= max(slots.values())
    assert sum(before[s] != after[s] for s in slots) <= 0.12 * len(slots)
    second = sharding.save_map(docs, 5, str(scratch), 2)
    assert {r.shard for r in second.collect()} == set(range(5))
    # The map also places records that came after it was saved.
    few = sharding.save_map(docs.where("doc_id < 3"), 4, str(scratch / "few"))
    assert sharding.with_shards(docs, few).count() == docs.count()


def test_quality_counts_and_rules(docs, texts):
    got = {r.doc_id: r.counts for r in quality.with_counts(docs, ["abc"]).collect()}
    for i, text in enumerate(texts):
        text, words = text or "", split(text)
        windows = Counter(tuple(words[k : k + 8]) for k in range(len(words) - 7))
        repeated = set()
        for k in range(len(words) - 7):
            if windows[tuple(words[k : k + 8])] > 1:
                repeated |= set(range(k, k + 8))
        lines = [line for line in text.split("\n") if line.encode().split()]
        want = (len(words), sum(len(w.decode()) for w in words), len(lines) - len(set(lines)), len(repeated))
        assert (got[i].n_words, got[i].word_chars, got[i].n_dup_lines, got[i].n_repeat_words) == want
    rng = np.random.default_rng(0)
    values = {name: rng.random(3000) for name in quality.MEASURES}
    bad = (values["symbols_per_word"] > 0.8) | ((values["word_length"] < 0.3) & (values["upper_case"] > 0.6))
    rules = quality.learn_rules(values, bad)
    caught = np.any([quality._covered(rule, values) for rule in rules], axis=0)
    assert caught[bad].mean() > 0.9 and caught[~bad].mean() < 0.02


def test_rules_find_rare_documents():
    rng = np.random.default_rng(1)
    values = {name: rng.random(6000) for name in quality.MEASURES}
    rare = np.arange(6000) % 100 == 0
    values["marked_words"] = np.where(rare, rng.integers(1, 6, 6000), 0).astype(float)
    values["marked_words"][0] = 120
    # Labels that no rule explains must not keep the rare documents from being learned.
    unclear = (values["upper_case"] > 0.7) & (rng.random(6000) < 0.5)
    for bad in (rare, rare | unclear):
        rules = quality.learn_rules(values, bad)
        caught = np.any([quality._covered(rule, values) for rule in rules], axis=0)
        assert caught[rare].all() and caught[~bad].mean() < 0.01


def test_identifiers(spark):
    # Made-up identifiers; none belongs to a person.
    known = [f"Client {n}0{n}.1.2.{n} and ref: u{n}@example.org" for n in range(1, 10)]
    rows = [*known, "ref: 88123456 is open", "pay 4111 1111 1111 1111 or +49 (170) 123-4567", "v 1.2.3.400", None, ""]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    got = {r.doc_id: [(s.kind, rows[r.doc_id][s.start : s.end]) for s in r.spans] for r in
           private.find_identifiers(docs, least_seeds=3).collect()}
    assert got[0] == [("ip", "101.1.2.1"), ("email", "u1@example.org")]
    assert got[9] == [("other", "88123456")]
    assert got[10] == [("card", "4111 1111 1111 1111"), ("phone", "+49 (170) 123-4567")]
    assert got[11] == got[12] == got[13] == []


def test_words_before_any_known_form_lead_to_other_identifiers(spark):
    # Made-up identifiers; none belongs to a person.
    known = [f"E-mail: jane{'abcdefghi'[n]}@example.com\nPhone:   +1 (017) 555-771{n}, version {n}.0" for n in range(9)]
    cards = [f"Card1: {c}" for c in ("4111 1111 1111 1111", "5500-0000-0000-0004", "4012888888881881", "4222222222222")]
    rows = [*known, *cards, "e-mail: jd7.", "Phone: 5-71 or later", "card1: K4", "E-mail: jane_doe", "version 7.1",
            "Phone: none", "jane@example.com, 12"]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    got = {r.doc_id: [(s.kind, rows[r.doc_id][s.start : s.end]) for s in r.spans] for r in
           private.find_identifiers(docs, least_seeds=3, confidence=0.6).collect()}
    assert [kind for kind, _ in got[0]] == ["email", "phone"]
    assert [got[n] for n in range(13, 20)] == [
        [("other", "jd7")], [("other", "5-71")], [("other", "K4")], [("other", "jane_doe")], [], [],
        [("email", "jane@example.com")],
    ]


def test_network_gradients():
    rng = np.random.default_rng(0)
    network, text, labels = gru.Network(3, width=4), rng.integers(97, 101, (5, 4)).astype(np.uint8), np.arange(5) % 3
    loss = lambda: -np.log(network.probabilities(text)[:, np.arange(5), labels]).mean()
    for weights, gradient in zip(network.weights(), network.gradients(text, labels)):
        at = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        before = weights[at]
        weights[at] = before + 0.01
        up = loss()
        weights[at] = before - 0.01
        assert (up - loss()) / 0.02 == pytest.approx(gradient[at], rel=0.02)
        weights[at] = before


def test_language_on_held_out_documents(spark):
    rng = random.Random(1)
    made = {"x": ["kra", "tok", "zup"], "y": ["lia", "noe", "mai"]}
    say = lambda lang: " ".join("".join(rng.choices(made[lang], k=3)) for _ in range(30))
    rows = [(i, say("xy"[i % 2]), "xy"[i % 2]) for i in range(200)]
    docs = spark.createDataFrame([*rows, (900, None, None), (901, "12 !?", "x")], "doc_id long, text string, lang string")
    model = language.learn(docs.where("doc_id < 100"))
    got = language.predict_language(docs.where("doc_id >= 100"), model).collect()
    assert all(r.lang_pred == r.lang and 0.5 < r.score <= 1 for r in got if r.doc_id < 900)
    assert {r.lang_pred for r in got if r.doc_id >= 900} == {"und"}


def test_language_of_texts_without_spaces(spark):
    # Made-up texts that start alike; only what follows the first piece tells the languages apart.
    rng = random.Random(2)
    made = {"x": "天地玄黄宇宙洪荒", "y": "いろはにほへとち"}
    rows = [(i, "日月盈昃辰宿列张" + "".join(rng.choices(made["xy"[i % 2]], k=40)), "xy"[i % 2]) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = language.predict_language(docs.where("doc_id >= 100"), language.learn(docs.where("doc_id < 100"))).collect()
    assert all(r.lang_pred == r.lang for r in got)


def test_token_counts_match_the_tokenizer(docs, texts):
    from tokenizers import Tokenizer, models

    rng = random.Random(4)
    pieces = {"a": -1.0, "b": -1.0, "ab": -2.0, "aba": -3.0, "ba": -2.0, "bab": -3.0, SPACE: -1.0}
    counter = TokenCounter(Vocabulary(pieces, False))
    # The second vocabulary has a piece with a line break, the third none for the space.
    for known in (pieces, pieces | {"a\n": -1.5}, {piece: -1.0 for piece in ("a", "b", "ab")}):
        exact = Tokenizer(models.Unigram([("<unk>", 0.0), *known.items()], 0, False))
        tried = TokenCounter(Vocabulary(known, False))
        for _ in range(1000):
            text = "".join(rng.choice("abcx \n") for _ in range(rng.randint(1, 14)))
            assert tried.count(text) == len(exact.encode(SPACE + text.replace(" ", SPACE), add_special_tokens=False).ids)
    got = {r.doc_id: r.n_tokens for r in with_token_counts(docs, Vocabulary(pieces, False)).collect()}
    assert got == {i: counter.count(t or "") for i, t in enumerate(texts)}


def test_empty_tables(spark, docs, scratch):
    none = docs.limit(0)
    assert repeats.remove_repeats(none).count() == 0
    assert simhash.near_duplicates(none).count() == 0
    assert backoff.backoff_scores(none).count() == 0
    assert contamination.mark_overlaps(none, none.select(F.col("doc_id").alias("item_id"), "text")).count() == 0
    assert mixing.mix(none, mixing.cycling_weights(none)).count() == 0
    assert sharding.with_shards(none, sharding.save_map(none, 3, str(scratch / "none"))).count() == 0
    assert private.find_identifiers(none).count() == 0
    assert language.predict_language(none, language.learn(none)).count() == 0
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert quality.keep_good(docs, labels).count() > 0
    assert quality.keep_good(none, labels).count() == 0


def test_quality_filter_keeps_columns_named_like_its_counts(spark, docs):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    named = docs.withColumn("n_words", F.lit("own"))
    kept = quality.keep_good(named, labels)
    assert kept.columns == named.columns
    assert {r.n_words for r in kept.collect()} == {"own"}
