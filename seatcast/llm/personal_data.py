"""Personal data: patterns, and terms that give a protected entity away.

Patterns find e-mail and IP addresses, card and phone numbers.  Their values are
the protected entities.  A term that occurs with an entity may reveal it even
after the entity itself is masked, such as a rare surname beside an address.  How
strongly is estimated from the whole corpus: the share of the documents with the
term that hold the entity, P(entity | term).  At least ``MIN_TEXTS`` different texts
must hold both, and a log-likelihood ratio, which also holds for rare events, tells
whether they can agree by chance.  Terms over these thresholds are marked wherever
they occur, also in documents without the entity, as there they disclose it too.

All of this is DataFrame code.  Positions are code points, ends exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatcast.functions.broadcast import sized_broadcast
from seatcast.llm.staging import staged

# Possessive quantifiers and the looks behind keep matching linear on long runs.
PATTERNS = {
    "email": (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@"
              r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"),
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = [*PATTERNS, "term"]
# A text without this character holds no match.
NEEDS = {"email": "@", "ip": ".", "phone": "+"}
OCTET = r"0*(?:[0-9]{1,2}|1[0-9][0-9]|2[0-4][0-9]|25[0-5])"

# Han text has no spaces between words, so its terms are pairs of characters.
HAN = r"\p{IsHan}"
WORD = r"\p{L}++"
WORD_BESIDE_HAN = rf"(?:(?!{HAN})\p{{L}})++"
HAN_TERM = rf"(?=({HAN}{{2}}|(?<!{HAN}){HAN}(?!{HAN})))"
MAX_DISCLOSURE = 0.5
# A word met once, beside an address, says nothing about it, however large the corpus is.
MIN_TEXTS = 2
# Chance makes a term and an entity agree as well as this once in 10,000 pairs.
MIN_LIKELIHOOD_RATIO = 15.13


def located(text: Column, pattern: str) -> Column:
    """All matches with their places: the gaps between matches give the positions."""
    gaps, found = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    none = F.expr("cast(array() as array<struct<start: int, end: int, value: string>>)")

    def step(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        end = start + F.length(pair["value"])
        match = F.struct(start.alias("start"), end.alias("end"), pair["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["out"], F.array(match)).alias("out"))
    pairs = F.zip_with(F.slice(gaps, 1, F.size(found)), found, lambda gap, value: F.struct(
        gap.alias("gap"), value.alias("value")))
    start = F.struct(F.lit(0).alias("at"), none.alias("out"))
    return F.when(F.regexp_like(text, F.lit(pattern)),
                  F.aggregate(pairs, start, step, lambda state: state["out"])).otherwise(none)


def luhn(digits: Column) -> Column:
    """Whether a string of digits has a valid check digit."""
    def worth(i: Column) -> Column:
        digit = F.substring(digits, -i, F.lit(1)).cast("int")
        return F.when(i % 2 == 1, digit).otherwise(2 * digit - F.when(digit > 4, 9).otherwise(0))
    places = F.sequence(F.lit(1), F.length(digits))
    return F.aggregate(places, F.lit(0), lambda total, i: total + worth(i)) % 10 == 0


def valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(rf"^(?:{OCTET}\.){{3}}{OCTET}$")
    if kind == "card":
        return F.when(F.length(digits).between(12, 19), luhn(digits)).otherwise(False)
    return F.length(digits).between(9, 15) if kind == "phone" else F.lit(True)


def pattern_spans(text: Column) -> Column:
    """Valid matches of all patterns, by start and then kind."""
    def of(kind: str) -> Column:
        found = located(text, PATTERNS[kind])
        if kind in NEEDS:
            found = F.when(F.contains(text, F.lit(NEEDS[kind])), found)
        rank = KINDS.index(kind)
        return F.transform(
            F.filter(F.coalesce(found, F.array()), lambda m: valid(kind, m["value"])),
            lambda m: F.struct(m["start"].alias("start"), F.lit(rank).alias("rank"),
                               m["end"].alias("end"), m["value"].alias("value")))
    return F.array_sort(F.concat(*[of(kind) for kind in PATTERNS]))


def terms_in(text: Column) -> Column:
    """The different terms of a text, as written."""
    def every(pattern: str, group: int = 0) -> Column:
        return F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    return F.array_distinct(F.when(F.regexp_like(text, F.lit(HAN)), F.concat(
        every(WORD_BESIDE_HAN), every(HAN_TERM, 1))).otherwise(every(WORD)))


def likelihood_ratio(together: Column, a: Column, b: Column, total: Column) -> Column:
    """Dunning's log-likelihood ratio of two events with counts ``a`` and ``b``."""
    def weight(*counts: Column) -> Column:
        return sum((F.when(n > 0, n * F.ln(n)).otherwise(0.0) for n in counts), F.lit(0.0))
    return 2 * (weight(together, a - together, b - together, total - a - b + together)
                + weight(total) - weight(a, total - a) - weight(b, total - b))


def term_spans(text: Column, terms: Column, found: Column) -> Column:
    """Where the given lower-case terms stand in a text, outside the entities found."""
    def places(term: Column) -> Column:
        first, second = F.substring(term, 1, 1), F.substring(term, 2, 1)
        pair = F.concat(first, F.lit("(?="), second, F.lit(")|(?<="), first, F.lit(")"), second)
        alone = F.concat(F.lit(f"(?<!{HAN})"), term, F.lit(f"(?!{HAN})"))
        letter = rf"[\p{{L}}&&[^{HAN}]]"
        word = F.concat(F.lit(f"(?<!{letter})"), term, F.lit(f"(?!{letter})"))
        return F.when(~term.rlike(HAN), word).when(F.length(term) == 2, pair).otherwise(alone)
    written = F.filter(terms_in(text), lambda term: F.array_contains(terms, F.lower(term)))
    pattern = F.concat(F.lit("(?:"), F.array_join(F.transform(written, places), "|"), F.lit(")+"))
    return F.transform(
        F.filter(located(text, pattern), lambda m: ~F.exists(
            found, lambda entity: (entity["start"] < m["end"]) & (m["start"] < entity["end"]))),
        lambda m: F.struct(m["start"].alias("start"), F.lit(KINDS.index("term")).alias("rank"),
                           m["end"].alias("end"), F.lower(m["value"]).alias("value")))


def revealing_terms(rows: DataFrame, max_disclosure: float) -> DataFrame:
    """(term): the terms that give an entity of some document away.

    ``rows`` has the ``key`` of each text, its ``entities`` and its ``terms``.  Only entities of
    several texts count, and only terms that are rare enough to reveal one are paired with them.
    """
    held = (rows.where(F.size("entities") > 0).select("key", F.explode("entities").alias("entity"))
            .groupBy("entity", "key").agg(F.count("*").alias("copies")))
    shared = held.groupBy("entity").agg(F.count("*").alias("texts"), F.sum("copies").alias("most")).where(
        F.col("texts") >= MIN_TEXTS).drop("texts")
    held = staged(held.join(sized_broadcast(shared), "entity"), "shared-entities")
    # What each text's most frequent entity allows its terms to occur at most.
    texts = held.groupBy("key").agg(F.max("most").alias("bound"))
    beside = staged(rows.where(F.size("entities") > 0).dropDuplicates(["key"]).join(sized_broadcast(texts), "key")
                    .select("key", "bound", F.explode("terms").alias("term")), "terms-beside-entities")
    candidates = beside.groupBy("term").agg(F.max("bound").alias("bound"))
    rare = staged(rows.select(F.explode("terms").alias("term")).join(sized_broadcast(candidates), "term")
                  .groupBy("term", "bound").agg(F.count("*").alias("documents"))
                  .where(F.col("bound") > max_disclosure * F.col("documents")), "rare-terms")
    together, documents, most = F.col("together"), F.col("documents"), F.col("most")
    total = F.lit(rows.count())
    return (beside.join(sized_broadcast(rare.drop("bound")), "term").join(held, "key")
            .where(most > max_disclosure * documents)
            .groupBy("entity", "term", "documents", "most")
            .agg(F.sum("copies").alias("together"), F.count("*").alias("texts"))
            .where((F.col("texts") >= MIN_TEXTS) & (together > max_disclosure * documents)
                   & (together * total > documents * most)
                   & (likelihood_ratio(together, documents, most, total) > MIN_LIKELIHOOD_RATIO))
            .select("term").distinct())


def find_personal_data(docs: DataFrame, max_disclosure: float = MAX_DISCLOSURE) -> DataFrame:
    """Spans of personal data in each document.

    Takes ``doc_id`` and ``text``; other columns are ignored.  Returns one row per
    input row: ``doc_id``, ``found`` (pattern matches) and ``terms`` (revealing
    terms), both arrays of (start, rank, end, value) in order, where ``rank`` is the
    place in ``KINDS``.  NULL and empty texts have none.  Copies of a text count as
    one text, so they alone never make a term revealing.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = staged(rows.select("doc_id", "text", F.xxhash64("text").alias("key"),
                              pattern_spans(F.col("text")).alias("found")), "personal-data")
    # Of the patterns, only addresses hold letters; those are no terms.
    rest = F.when(F.contains("text", F.lit(NEEDS["email"])), F.regexp_replace(
        "text", F.lit(PATTERNS["email"]), F.lit(" "))).otherwise(F.col("text"))
    words = rows.select(
        "key", F.array_distinct(F.transform("found", lambda span: F.xxhash64(F.lower(span["value"]))))
        .alias("entities"), F.array_distinct(F.transform(terms_in(rest), F.lower)).alias("terms"))
    revealing = staged(revealing_terms(words, max_disclosure), "revealing-terms")
    marked = staged(words.select("key", F.explode("terms").alias("term")).join(sized_broadcast(revealing), "term")
                    .groupBy("key").agg(F.collect_set("term").alias("marked")), "marked")
    spans = F.when(F.col("marked").isNotNull(), term_spans(F.col("text"), F.col("marked"), F.col("found")))
    return rows.join(sized_broadcast(marked), "key", "left").select(
        "doc_id", "found", F.coalesce(spans, F.slice("found", 1, 0)).alias("terms"))


def described(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    names = F.array(*[F.lit(kind) for kind in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["rank"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def masked(text: Column, spans: Column) -> Column:
    """``text`` with each entity generalised to its kind, such as <email>, and terms removed."""
    names = F.array(*[F.lit(f"<{kind}>" if kind in PATTERNS else "") for kind in KINDS])

    def step(state: Column, span: Column) -> Column:
        kept = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        return F.when(span["start"] < state["at"], F.struct(
            F.greatest(state["at"], span["end"]).alias("at"), state["out"].alias("out"))).otherwise(
            F.struct(span["end"].alias("at"),
                     F.concat(state["out"], kept, F.get(names, span["rank"])).alias("out")))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    return F.aggregate(spans, start, step, lambda s: F.concat(
        s["out"], F.substring(text, s["at"] + 1, F.length(text))))
