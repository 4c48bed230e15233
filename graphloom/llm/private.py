"""Find personal identifiers in texts: known forms by pattern, others by the words they follow."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.sources.tables import materialize, read_table

#: Kinds of identifier in the order in which equal starts are listed. The expressions use
#: possessive quantifiers and start only where a run starts, so that long runs take linear time.
FORMS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    # Shorter numbers are no cards, and are not worth a match.
    "card": r"(?=(?:[0-9][\x20-]?){11}[0-9])[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: A word with a digit, an @ or an inner underscore, which words of prose lack, as a possible identifier.
_CANDIDATE = (
    r"(?<![\p{L}0-9@._%+-])(?=[\p{L}0-9@._%+-]*(?:[0-9@]|\p{L}_\p{L}))[\p{L}0-9@._%+-]*[\p{L}0-9]"
)
#: The last word before an identifier, with the signs between them. The end of an address is no word.
_WORD = r"(?<![\p{L}0-9][@._%+-]?)\p{L}[\p{L}0-9._-]*+[^\p{L}0-9]*+"
#: Contexts up to which their table is broadcast; beyond, all words are counted before they are joined.
BROADCAST_CONTEXTS = 500_000
#: Matches whose positions are added up in one run.
_RUN = 256
_SPANS = "array<struct<start: int, end: int, value: string, before: string>>"
_FOUND = "array<struct<start: int, place: int, end: int, kind: string>>"
_KNOWN = "array<struct<start: int, place: int, end: int, kind: string, hash: bigint, context: string>>"


def _spans(regex: str, text: Column) -> Column:
    """All matches as (start, end, value, before): code point positions, and the text between the last match and this one.

    Positions add up the lengths of the matches and of the text between them, first
    within runs of matches and then over the runs, so that the work stays in
    proportion for texts with very many matches.
    """
    values, between = F.regexp_extract_all(text, F.lit(regex), F.lit(0)), F.split(text, regex, -1)
    last = F.concat(F.array(F.lit("")), values)
    pairs = F.arrays_zip(values.alias("value"), between.alias("before"), last.alias("last"))
    pairs = F.filter(pairs, lambda p: p["value"].isNotNull())

    def add(state: Column, pair: Column) -> Column:
        start = state["at"] + F.char_length(pair["before"])
        end = start + F.char_length(pair["value"])
        before = F.concat(pair["last"], pair["before"])
        found = F.struct(start.alias("start"), end.alias("end"), pair["value"].alias("value"), before.alias("before"))
        return F.struct(end.alias("at"), F.concat(state["found"], F.array(found)).alias("found"))

    def move(span: Column, by: Column) -> Column:
        return span.withField("start", span["start"] + by).withField("end", span["end"] + by)

    def join(state: Column, run: Column) -> Column:
        moved = F.transform(run["found"], lambda span: move(span, state["at"]))
        return F.struct((state["at"] + run["at"]).alias("at"), F.concat(state["found"], F.array(moved)).alias("found"))

    def empty(kind: str) -> Column:
        return F.struct(F.lit(0).alias("at"), F.array().cast(kind).alias("found"))

    runs = F.transform(
        F.sequence(F.lit(0), F.floor(F.size(pairs) / _RUN).cast("int")),
        lambda run: F.aggregate(F.slice(pairs, run * _RUN + 1, F.lit(_RUN)), empty(_SPANS), add),
    )
    return F.aggregate(runs, empty(f"array<{_SPANS}>"), join, lambda state: F.flatten(state["found"]))


def _context(span: Column) -> Column:
    return _plain_space(F.regexp_extract(span["before"], f"{_WORD}$", 0))


def _plain_space(text: Column) -> Column:
    return F.regexp_replace(F.lower(text), r"\s\s+|[^\S ]", " ")


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    """Whether the check digit fits: from the right, every second digit counts double, less 9 if above 9."""
    digits = F.reverse(F.split(_digits(value), ""))

    def worth(digit: Column, place: Column) -> Column:
        doubled = digit.cast("int") * (1 + place % 2)
        return doubled - F.when(doubled > 9, 9).otherwise(0)

    return F.aggregate(F.transform(digits, worth), F.lit(0), lambda total, x: total + x) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    count = F.char_length(_digits(value))
    if kind == "ip":
        # Leading zeros do not count, and a part of more digits than 255 has is too large.
        return F.forall(F.split(value, r"\."), lambda part: F.coalesce(part.try_cast("bigint"), F.lit(256)) <= 255)
    if kind == "card":
        return F.when(count.between(12, 19), _luhn(value)).otherwise(False)
    if kind == "phone":
        return count.between(9, 15)
    return F.lit(True)


def _known_form(kind: str, place: int, text: Column) -> Column:
    marks = {"email": "@", "phone": "+", "ip": "."}
    found = F.filter(_spans(FORMS[kind], text), lambda s: _valid(kind, s["value"]))
    named = F.transform(
        found,
        lambda s: F.struct(
            s["start"].alias("start"),
            F.lit(place).alias("place"),
            s["end"].alias("end"),
            F.lit(kind).alias("kind"),
            F.xxhash64(s["value"]).alias("hash"),
            _context(s).alias("context"),
        ),
    )
    possible = text.contains(marks[kind]) if kind in marks else text.isNotNull()
    return F.when(possible, named).otherwise(F.array().cast(_KNOWN))


def _known(text: Column) -> Column:
    """Identifiers of known form: sorted array of (start, place, end, kind, hash, context)."""
    return F.array_sort(F.concat(*(_known_form(kind, place, text) for place, kind in enumerate(FORMS))))


def _other_uses(docs: DataFrame, links: DataFrame, least: int) -> DataFrame:
    """How often each context comes before a word that is no possible identifier: context, plain."""
    met = links.groupBy("context").agg(F.sum("n").alias("met"), F.count("*").alias("values"))
    met = materialize(met.where(F.col("values") >= least))
    words = docs.select(F.explode(F.regexp_extract_all(_plain_space(F.col("text")), F.lit(_WORD), F.lit(0))).alias("context"))
    if met.count() <= BROADCAST_CONTEXTS:
        words = words.join(F.broadcast(met), "context", "left_semi")
    used = words.groupBy("context").agg(F.count("*").alias("used"))
    plain = F.greatest(F.coalesce("used", F.lit(0)) - F.col("met"), F.lit(0))
    return met.join(used, "context", "left").select("context", plain.alias("plain"))


def _contexts(docs: DataFrame, found: DataFrame, least_seeds: int, confidence: float) -> DataFrame:
    """Contexts that mostly precede identifiers, from the graph of contexts and the values they precede.

    Values of known form score 1. A context is judged once `least_seeds` of its distinct values
    score `confidence` or more. Its score is the sum of its values' scores, divided by the number of
    those values and of all other words it precedes, with one more for caution. Another value scores
    the mean of the contexts judged so far, so a number like 7, which follows many words, says little.
    Values found this way support further contexts, until a round judges and accepts no new one.
    """

    def marked(spans: str, known: bool) -> Column:
        return F.transform(spans, lambda s: F.struct(s["context"], s["hash"], F.lit(known).alias("known")))

    links = found.select(F.explode(F.concat(marked("known", True), marked("candidates", False))).alias("c"))
    links = links.select("c.context", "c.hash", "c.known").where("context != ''")
    links = materialize(links.groupBy("context", "hash").agg(F.max("known").alias("known"), F.count("*").alias("n")))
    plain = materialize(_other_uses(docs, links, least_seeds))
    links = materialize(links.join(plain, "context"))
    values = links.groupBy("hash").agg(F.max(F.col("known").cast("double")).alias("score"))
    accepted, before = links.select("context").limit(0), 0
    while True:
        score = F.sum("score") / (F.count("*") + F.max("plain") + 1)
        support = F.count(F.when(F.col("score") >= confidence, 1))
        scored = links.join(values, "hash").groupBy("context").agg(score.alias("score"), support.alias("support"))
        scored = materialize(scored.where(F.col("support") >= least_seeds))
        # A context stays accepted, and each round but the last adds to the sum below, so the rounds end.
        good = scored.where(F.col("score") >= confidence).select("context")
        accepted = materialize(accepted.union(good).distinct())
        now = accepted.count() + scored.count()
        if now <= before:
            return accepted
        before = now
        values = links.join(scored.select("context", "score"), "context", "left").groupBy("hash").agg(
            F.when(F.max("known"), 1.0).otherwise(F.coalesce(F.avg("score"), F.lit(0.0))).alias("score")
        )


def find_identifiers(docs: DataFrame, least_seeds: int = 5, confidence: float = 0.8) -> DataFrame:
    """Find identifiers in every text: doc_id and spans, an array of (start, place, end, kind).

    Emails, IP addresses, payment cards and phone numbers are found by their form.
    They seed the search for others: the word before any known identifier is a
    context. A context is accepted if most of what follows it are identifiers; other words,
    such as those after an article, count against it. A word with a digit, an @ or an inner
    underscore after an accepted context is an identifier of kind `other`, and helps to accept
    further contexts. A context needs `least_seeds` distinct identifiers. Positions count code
    points, ends are exclusive. Null and empty texts have no identifiers. `docs` needs doc_id and text.
    """
    text = F.col("text")
    rows = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("key"), "text").withColumn(
        "known", F.coalesce(_known(text), F.array().cast(_KNOWN))
    )
    near = F.transform(
        F.when(text.rlike("[0-9@_]"), _spans(_CANDIDATE, text)),
        lambda s: F.struct(
            s["start"].alias("start"),
            s["end"].alias("end"),
            F.xxhash64(s["value"]).alias("hash"),
            _context(s).alias("context"),
        ),
    )

    def new(c: Column) -> Column:
        return (c["context"] != "") & ~F.exists("known", lambda k: (k["start"] < c["end"]) & (k["end"] > c["start"]))

    found = materialize(
        rows.withColumn("candidates", F.filter(near, new)).select("doc_id", "key", "known", "candidates")
    )
    contexts = _contexts(docs, found, least_seeds, confidence)
    others = found.select("key", F.explode("candidates").alias("c")).select("key", "c.start", "c.end", "c.context")
    span = F.struct("start", F.lit(len(FORMS)).alias("place"), "end", F.lit("other").alias("kind"))
    # Repeated rows share a key, and each of them gets the same spans.
    added = others.join(contexts, "context").groupBy("key").agg(F.collect_set(span).alias("added"))
    known = F.transform("known", lambda s: F.struct(s["start"], s["place"], s["end"], s["kind"]))
    spans = F.array_sort(F.concat(known, F.coalesce("added", F.array().cast(_FOUND))))
    return found.join(added, "key", "left").select("doc_id", spans.alias("spans"))


def _of_kind(kind: str) -> Column:
    return F.filter("spans", lambda s: s["kind"] == kind)


def _joined(spans: Column) -> Column:
    listed = F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))
    return F.array_join(listed, ",")


def identifiers_in_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per stored document: identifiers of each known form, a digest of their places, and all identifiers found."""
    found = find_identifiers(read_table(spark, base_dir, "documents"))
    counts = [F.size(_of_kind(kind)).cast("bigint").alias(f"n_{kind}") for kind in FORMS]
    known = F.filter("spans", lambda s: s["place"] < len(FORMS))
    return found.select(
        "doc_id", *counts, F.sha2(_joined(known), 256).alias("base_sha256"), _joined(F.col("spans")).alias("spans")
    )
