"""Personal data against Python's regular expressions.  All values are made up for the tests."""

from __future__ import annotations

import random
import re

from seatcast.llm import personal_data as pii
from seatcast.llm.jobs import documents

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def fine(kind, value):
    digits = re.sub("[^0-9]", "", value)
    if kind == "ip":
        return all(int(p) <= 255 for p in value.split("."))
    if kind == "phone":
        return 9 <= len(digits) <= 15
    if kind == "card":
        worth = [int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10))
                 for i, d in enumerate(reversed(digits))]
        return 12 <= len(digits) <= 19 and sum(worth) % 10 == 0
    return True


def plain(text):
    return sorted((m.start(), k, m.end(), m[0]) for k, kind in enumerate(PLAIN)
                  for m in re.finditer(PLAIN[kind], text or "") if fine(kind, m[0]))


def test_patterns_equal_plain_expressions(spark, docs, root):
    rng = random.Random(7)
    parts = ["a@b.cd", "_x@y-z.co.uk", "@", ".", "+", " ", "-", "(", "1.2.3.4", "256", "0001", "\n",
             "4111 1111 1111 1111", "4111111111111112", "+49 (30) 123-4567", "é", "\U0001F600", "7", "%"]
    texts = [None, "", "a" * 100_000 + "@", "1" * 50_000, "a@b" + ".c" * 20_000, "+1" + "(" * 50_000]
    texts += ["".join(rng.choices(parts, k=rng.randrange(1, 25))) for _ in range(1500)]
    texts += [r.text for r in documents(spark, f"{root}/sf0.01").collect()]
    out = pii.find_personal_data(docs(texts).selectExpr("*", "1 as found", "2 as row")).collect()
    assert len(out) == len(texts)
    for r in out:
        assert [tuple(s) for s in r.found] == plain(texts[r.doc_id])
    assert sum(len(r.found) for r in out) > 1500


def test_terms_that_reveal_an_entity_are_marked(docs):
    words = "bus stop late road rain seat door line".split()
    rows = [f"{words[i]} {words[i + 1]} Zyxwvut wrote from zv@example.org near {words[i + 2]}" for i in range(5)]
    rows += [f"{w} {x} near road" for w in words for x in words]
    rows += ["only here Onceword is with q@example.org"] * 9
    table = docs(rows)
    found = pii.find_personal_data(table).join(table.select("doc_id", "text"), "doc_id")
    every = pii.F.array_sort(pii.F.concat("found", "terms"))
    out = {r.doc_id: r for r in found.withColumn("clean", pii.masked(pii.F.col("text"), every)).collect()}
    for i in range(5):
        assert {s.value for s in out[i].terms} == {"zyxwvut", "wrote", "from"}
        assert out[i].clean == f"{words[i]} {words[i + 1]}    <email> near {words[i + 2]}"
    # Copies are one document, which is too few to tell.
    assert all(not out[i].terms for i in range(5, len(rows)))


def test_short_names_in_few_documents_are_marked(docs):
    words = "asked why the bus tram was late full write to please said".split()
    rows = ["Li asked why the bus was late, write to li@example.org", "the tram was full, said Li: li@example.org",
            "王小明说 the bus was late w@example.org", "the tram was full w@example.org 王小明问"]
    rows += [f"{a} {b} {c} 说 问" for a in words for b in words for c in words[:2]]
    out = {r.doc_id: [s.value for s in r.terms] for r in pii.find_personal_data(docs(rows)).collect()}
    assert [out[i] for i in range(4)] == [["li"], ["li"], ["王小明"], ["王小明"]]
    assert not any(out[i] for i in range(4, len(rows)))


def test_terms_are_marked_far_from_the_entity_and_without_it(docs):
    far = "the bus was late again and nobody knew when it would come " * 3
    rows = [f"zv@example.org {far}{i} Zyxwvut {far} zyxwvut" for i in range(5)] + ["Ask Zyxwvut, the bus was late"]
    rows += [f"{far}{i}" for i in range(60)]
    out = {r.doc_id: r.terms for r in pii.find_personal_data(docs(rows)).collect()}
    assert [len(out[i]) for i in range(7)] == [2] * 5 + [1, 0]
    assert (out[5][0].start, out[5][0].end) == (4, 11)


def test_planted_names_are_marked_in_a_large_table_and_single_words_are_not(docs):
    rng = random.Random(5)
    common = [f"w{chr(97 + i)}{chr(97 + j)}" for i in range(12) for j in range(12)]

    def sentence(i):
        """Common words and one that no other text has."""
        once = "".join(chr(97 + int(d)) for d in str(i)) + "once"
        return " ".join([*rng.choices(common, k=20), once])
    names = {i: f"Name{chr(97 + i)}xq" for i in range(20)}
    rows = [f"{sentence(5 * i + j)} {name} {sentence(1000 + 5 * i + j)} {name.lower()}@example.org"
            for i, name in names.items() for j in range(2 + i % 3)]
    rows += [f"{sentence(i)} single{i}@example.org" for i in range(2000, 2400)]
    rows += [sentence(i) for i in range(3000, 6000)]
    found = [{s.value for s in r.terms} for r in pii.find_personal_data(docs(rows, 8)).collect() if r.terms]
    assert set().union(*found) == {name.lower() for name in names.values()}
    assert len(found) == sum(2 + i % 3 for i in names)


def test_empty_and_repeated_rows(docs):
    table = docs([(1, "a@b.cd", "en", "s"), (1, "a@b.cd", "en", "s"), (None, None, None, None)])
    assert sorted(len(r.found) for r in pii.find_personal_data(table).collect()) == [0, 1, 1]
    assert pii.find_personal_data(table.limit(0)).count() == 0
