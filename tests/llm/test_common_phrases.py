"""Items and documents that share a common phrase must not be compared pair by pair."""

from graphloom.llm import contamination


def test_a_phrase_in_all_items_and_documents_matches_nothing(spark):
    # Made-up items and documents; all hold a phrase shorter than a passage, and one document holds a whole item.
    say = lambda kind, i: " ".join(f"{kind}{i * k % 9973}" for k in range(1, 13)) + f" the best answer to the {kind}{i} " + " ".join(
        f"{kind}{i * k % 9967}" for k in range(20, 32)
    )
    items = spark.createDataFrame([(i, say("q", i)) for i in range(3000)], "item_id long, text string")
    rows = [(i, say("d", i)) for i in range(3000)] + [(9000, "so " + say("q", 7) + " it said"), (9001, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = contamination.mark_overlaps(docs, items).where("overlap.n_hit > 0").collect()
    assert [(r.doc_id, r.overlap["items"], r.overlap.n_hit) for r in found] == [(9000, ["7"], 30)]
