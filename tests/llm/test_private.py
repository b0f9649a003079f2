"""Personal data in texts, against a plain statement of the usual forms."""

import re

import pytest
from pyspark.sql import functions as F

from logpulse.llm import private

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

# Made up for the test; none of these belongs to anybody.
ODD = [
    "write jo.d+x@mail.example.com, or a@b.c..d@e.f_g@h.i-j.k.", "x@a.b@c.d 1.2.3.4.5.6.7.8 256.1.1.1 0001.02.3.0255 999999999999.1.1.1",
    "4111 1111 1111 1111 and 4111-1111-1111-1112, 4111  1111 1111 1111; 12- 3--4 5", "+1 (017) 555-7713 +49 30 1234 5678. +5 +12 3 +999999999999999999",
    "é𝄞 +1 (017) 555-7713 é𝄞 a@b.de", "@.@ a@b .a@b.c. %@-.-", "\n+4111111111111111\n4111111111111111\r\n", "", None, "a@" * 2000 + "b.c", "1 " * 3000, "1" * 40000, "x@" + "a." * 30000 + "a",
]


def luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def plain_spans(text: str | None) -> list[tuple]:
    def right(kind: str, found: str) -> bool:
        digits = re.sub("[^0-9]", "", found)
        return {
            "email": lambda: True,
            "ip": lambda: all(int(part) <= 255 for part in found.split(".")),
            "card": lambda: 12 <= len(digits) <= 19 and luhn(digits),
            "phone": lambda: 9 <= len(digits) <= 15,
        }[kind]()

    found = [(m.start(), k, m.end(), kind) for k, (kind, p) in enumerate(PATTERNS.items()) for m in re.finditer(p, text or "") if right(kind, m[0])]
    return [(start, end, kind) for start, _, end, kind in sorted(found)]


@pytest.fixture(scope="module")
def judge(spark):
    return private.learn(spark)


def table(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")


def test_usual_forms_equal_plain_search(spark, judge, sf):
    docs = table(spark, ODD).unionByName(spark.read.parquet(f"{sf}/documents.parquet").select("doc_id", "text"))
    for row in private.find_private(docs, judge).collect():
        assert [(s["start"], s["end"], s["kind"]) for s in row["private"] if s["strict"]] == plain_spans(row["text"]), row["text"]


def test_unusual_forms_are_added_and_lookalikes_left(spark, judge):
    hidden = {"Mail kim.li (at) example.org now": "kim.li (at) example.org", "Tel. (030) 555-1234, evenings": "(030) 555-1234", "card: 4111.1111.1111.1111 is it": "4111.1111.1111.1111"}
    clean = ["It rained at noon. Then it stopped.", "on 2024-03-12 at 12:30:45", "ISBN: 978-3-16-148410-0", "a total: 12 345 678", "They arrived @ nine. All", "order: 1234567890"]
    found = {r["text"]: r["private"] for r in private.find_private(table(spark, [*hidden, *clean]), judge).collect()}
    assert {t: [t[s["start"] : s["end"]] for s in found[t]] for t in hidden} == {t: [x] for t, x in hidden.items()}
    assert not any(found[t] for t in clean)


def test_held_out_examples_are_told_apart(spark, judge):
    rows = private._examples(spark, 40_000).where("id >= 20000").withColumn("score", private._score(F.col("features"), judge))
    least = F.create_map(*[F.lit(x) for pair in judge.least.items() for x in pair])
    hits, taken, wanted = rows.select(
        F.sum(((F.col("score") >= least[F.col("kind")]) & (F.col("label") == 1)).cast("int")), F.sum((F.col("score") >= least[F.col("kind")]).cast("int")), F.sum("label")
    ).first()
    assert hits / taken > 0.97 and hits / wanted > 0.9


def test_redacted_text_and_odd_tables(spark, judge):
    docs = table(spark, ["é a@b.de, +1 (017) 555-7713!", "none", None, "", "none"]).withColumn("private", F.lit(7))
    clean = private.redact(docs, judge)
    assert clean.columns == docs.columns
    assert sorted(clean.select("doc_id", "text").collect()) == [(0, "é [email], [phone]!"), (1, "none"), (2, None), (3, ""), (4, "none")]
    assert private.redact(docs.limit(0), judge).count() == 0
