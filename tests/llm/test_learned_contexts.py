"""Which words are accepted as signs of an identifier."""

import pytest

from graphloom.llm import private


@pytest.fixture(scope="module")
def others(spark):
    """Values of kind `other` found in made-up texts; none of the identifiers belongs to a person."""

    def find(rows, **options):
        docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
        found = private.find_identifiers(docs, **options).collect()
        return {rows[r.doc_id][s.start : s.end] for r in found for s in r.spans if s.kind == "other"}

    return find


def test_articles_are_no_contexts(others):
    # Every identifier follows "the", but so do many plain words.
    rows = [f"the u{n}@example.org of the house and the garden by the sea" for n in range(20)] + ["the b52 flew"]
    assert others(rows) == set()


def test_found_values_support_further_contexts(others):
    codes = [f"k{n}x{n}" for n in range(20)]
    known = [f"Contact: u{n}@example.org" for n in range(60)]
    first = [f"Contact: {code}" for code in codes[:18]]
    # "badge" never precedes an identifier of known form, only codes found after "contact" and new ones.
    second = [f"badge {code}" for code in codes]
    assert others(known + first + second, confidence=0.7) == set(codes)
    assert others(known + second, confidence=0.7) == set()


def test_long_words_before_identifiers_count_whole(others):
    word = "donaudampfschifffahrtsgesellschaftskapitänsnummer"
    rows = [f"{word} u{n}@example.org" for n in range(30)] + [f"{word} c{n}7" for n in range(3)]
    rows += [f"x{word[1:]} d{n}7" for n in range(3)]
    assert others(rows) == {"c07", "c17", "c27"}
