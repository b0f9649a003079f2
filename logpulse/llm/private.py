"""Personal data in texts: e-mail addresses, network addresses, card and phone numbers.

Strict patterns find what is written in the usual way; these spans always count. Loose
patterns propose everything else that may be meant as such, and often overlap: addresses
spelled out to escape robots, phone numbers without a country code, cards with odd
separators. Boosted trees judge each proposal by its form and the words around it, and
a threshold for each kind, calibrated for precision, selects those that count.

Everything is an SQL expression on single rows: texts are neither shuffled nor sent to
Python, and a text of any length is searched as a whole.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logpulse.llm.frames import keep

KINDS = ("email", "ip", "card", "phone")

#: The usual way to write each kind. Written so that no run of characters is searched twice, however long.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++\.(?=[A-Za-z0-9-])[A-Za-z0-9.-]*?(?=\.(?![A-Za-z0-9-])|[^A-Za-z0-9.-]|\z)",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?=[ -]?[0-9])[0-9 -]*?(?=[ -](?![0-9])|[^0-9 -]|\z)",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"

#: What else may be meant. A bare "at" is only taken for a sign where a "dot" is spelled out as well.
_SIGN = r" {0,2}(?:[(\[{<] ?(?:at|AT|@) ?[)\]}>]|@) {0,2}"
_SPELLED = r"(?: {0,2}[(\[{<] ?(?:dot|DOT|\.) ?[)\]}>] {0,2}| (?:dot|DOT) )"
_NAME = "[A-Za-z0-9-]{1,63}"
LOOSE = {
    "email": rf"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{{1,64}}(?:{_SIGN}{_NAME}(?:(?:{_SPELLED}|\.| \. ){_NAME}){{1,6}}| (?:at|AT) {_NAME}(?:(?:{_SPELLED}|\.){_NAME}){{0,5}}{_SPELLED}{_NAME})",
    "ip": r"(?<![A-Za-z0-9:.])(?:(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}|[0-9]{1,3}(?: ?[\[(]?\.[\])]? ?[0-9]{1,3}){3})(?![A-Za-z0-9:])",
    "card": r"(?<![A-Za-z0-9])[0-9](?:[ ./_-]{0,3}[0-9]){11,18}(?![A-Za-z0-9])",
    "phone": r"(?<![A-Za-z0-9])\(?[0-9](?:[ ()./-]{0,3}[0-9]){6,14}(?![A-Za-z0-9])",
}

#: What a text must have for a pattern to be worth trying.
_SIGNS = {STRICT["email"]: "@", STRICT["phone"]: r"\+", LOOSE["email"]: r"@|[(\[{<] ?(?:at|AT)| (?:dot|DOT) "}

#: Words that announce a kind, or a number that is nobody's, in English, German, French and Spanish.
CUES = {
    "email": ["mail", "contact", "write to", "kontakt", "courriel", "correo"],
    "ip": ["ip", "host", "address", "server", "adresse", "client"],
    "card": ["card", "visa", "credit", "karte", "carte", "tarjeta"],
    "phone": ["phone", "call", "tel", "mobile", "fax", "anruf", "appelez", "llame"],
    "none": ["order", "invoice", "isbn", "part no", "page", "total", "rechnung", "facture", "factura", "population"],
}
#: Characters of the text before and after a proposal that count as its surroundings.
BEFORE, AFTER = 24, 4

#: Made-up examples to learn from: the kind meant (or none) and its form. ``#`` is any digit, ``*`` any of a-f or 0-9.
FORMS = [
    ("email", "jo.doe## (at) example.org"), ("email", "ana## [at] mail [dot] example [dot] com"), ("email", "max at mail dot example dot net"),
    ("email", "kim## @ example.com"), ("email", "lee{at}example{dot}org"), ("email", "info <at> example.co"),
    ("none", "look at the dot on it"), ("none", "sold @ ##. Then"), ("none", "one dot two dot three"), ("none", "art @ night. Doors open"), ("none", "stay (at home. Now"),
    ("ip", "2001:db8:****:**::1"), ("ip", "2001:db8:#::#"), ("ip", "fe80::****:**ff:fe**:****"), ("ip", "2001:db8:0:#:****:****:****:****"), ("ip", "192[.]0[.]2[.]1##"), ("ip", "203(.)0(.)113(.)##"),
    ("none", "1#:4#:3#"), ("none", "#:#:#"), ("none", "0#:1#:2#:3#"), ("none", "1. 2. 3. 4"), ("none", "**:**:**:**:**:**"),
    ("card", "4###.####.####.####"), ("card", "5### / #### / #### / ####"), ("card", "4###  ####  ####  ####"), ("card", "37##_######_#####"), ("card", "5###.####.####.####"),
    ("none", "####.####.####.####.####"), ("none", "################"), ("none", "#### #### #### ####"), ("none", "##.##.## ##.##.##"),
    ("phone", "(###) 555-####"), ("phone", "###-555-####"), ("phone", "0## ### ## ##"), ("phone", "0###/#######"), ("phone", "0# ## ## ## ##"), ("phone", "1-800-###-####"), ("phone", "(0##) ###-####"),
    ("none", "20##-0#-1#"), ("none", "1#.0#.19##"), ("none", "1#/0#/20##"), ("none", "19##-20##"), ("none", "########"), ("none", "##########"), ("none", "978-3-##-######-#"),
    ("none", "# ### ###"), ("none", "## ### ###.##"), ("none", "#.### ###.#### #"), ("none", "#-# #-# #-# #-#"), ("none", "20##-0#-1# 1#"), ("none", "###.### ###.###"),
]
_NEUTRAL = ["and then ", "the old house, ", "und so weiter ", "dans la ville ", "por la tarde ", "see: ", "\n", "it was "]


@dataclass(frozen=True)
class Judge:
    """Boosted trees as nested ``(feature, threshold, left, right)``, each with its weight, and a threshold for each kind."""

    trees: list[tuple[float, object]]
    least: dict[str, float]


def _let(value: Column, body) -> Column:
    """``body`` of a value that is computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def _matches(text: Column, kind: str, pattern: str) -> Column:
    """All matches from left to right, with their places and surroundings.

    Splitting at a pattern gives what lies between its matches, so lengths add up to places.
    """
    none = F.expr("cast(array() as array<struct<start: int, kind: int, end: int, value: string, before: string, after: string>>)")

    def place(found: Column) -> Column:
        step = lambda ends, i: F.concat(ends, F.array(F.element_at(ends, -1) + F.length(found["gaps"][i]) + F.length(found["values"][i])))
        indexes = F.sequence(F.lit(0), F.size(found["values"]) - 1)
        ends = F.aggregate(indexes, F.array(F.lit(0)), step)
        return _let(ends, lambda ends: F.transform(found["values"], lambda value, i: F.struct(
            (ends[i] + F.length(found["gaps"][i])).alias("start"),
            F.lit(KINDS.index(kind)).alias("kind"),
            ends[i + 1].alias("end"),
            value.alias("value"),
            F.right(found["gaps"][i], F.lit(BEFORE)).alias("before"),
            F.left(found["gaps"][i + 1], F.lit(AFTER)).alias("after"),
        )))

    def split(values: Column) -> Column:
        parts = F.struct(values.alias("values"), F.split(text, pattern, -1).alias("gaps"))
        return F.when(F.size(values) > 0, _let(parts, place)).otherwise(none)

    found = _let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), split)
    return F.when(text.rlike(_SIGNS[pattern]), found).otherwise(none) if pattern in _SIGNS else found


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _strict(text: Column) -> Column:
    """Spans in the usual form; matches that fail their kind's test are left out."""
    n_digits = lambda m: F.length(_digits(m["value"]))
    tests = {
        "email": None,
        "ip": lambda m: m["value"].rlike(rf"\A{_BYTE}(?:\.{_BYTE}){{3}}\z"),
        "card": lambda m: n_digits(m).between(12, 19) & F.call_function("luhn_check", _digits(m["value"])),
        "phone": lambda m: n_digits(m).between(9, 15),
    }
    found = {kind: _matches(text, kind, pattern) for kind, pattern in STRICT.items()}
    return F.concat(*[F.filter(found[kind], test) if test else found[kind] for kind, test in tests.items()])


def _features(m: Column) -> Column:
    """What the trees know of a proposal: its form and its surroundings."""
    value, groups = m["value"], F.split(m["value"], "[^0-9A-Za-z]+")
    tests = [
        F.call_function("luhn_check", _digits(value)),
        value.rlike(r"[(\[{<]"),
        value.rlike(r"^\(?0"),
        value.rlike(r"(?i)[^a-z]dot[^a-z]"),
        value.rlike(r"(?i) at "),
        value.rlike(r"[A-Za-z]\. "),
        value.rlike(r"::|[A-Fa-f]"),
        value.rlike(r"^(?:19|20)[0-9]{2}[-./ ]|[-./](?:19|20)[0-9]{2}$"),
        m["before"].rlike(r"[0-9][^0-9A-Za-z]{0,3}$|[$€£#]\s?$") | m["after"].rlike(r"^[^0-9A-Za-z]{0,3}[0-9]|^\s?[%€$£]"),
        *[m["before"].rlike(rf"(?i)(?<![a-z])(?:{'|'.join(words)})") for words in CUES.values()],
    ]
    counts = [
        m["kind"],
        F.length(_digits(value)),
        F.length(value),
        F.size(groups),
        F.array_max(F.transform(groups, F.length)),
        F.length(F.regexp_extract(value, "^[^0-9A-Za-z]*([0-9A-Za-z]+)", 1)),
        F.length(F.regexp_extract(value, "([0-9A-Za-z]+)[^0-9A-Za-z]*$", 1)),
    ]
    return F.array(*[x.cast("double") for x in counts + tests])


def _score(features: Column, judge: Judge) -> Column:
    """Probability that a proposal is personal data."""

    def walk(x: Column, node) -> Column:
        if not isinstance(node, tuple):
            return F.lit(node)
        feature, threshold, left, right = node
        return F.when(x[feature] <= threshold, walk(x, left)).otherwise(walk(x, right))

    margin = lambda x: reduce(lambda a, b: a + b, [walk(x, tree) * weight for weight, tree in judge.trees])
    return 1 / (1 + F.exp(-2 * _let(features, margin)))


def _proposals(text: Column) -> Column:
    return F.concat(*[_matches(text, kind, pattern) for kind, pattern in LOOSE.items()])


def _examples(spark: SparkSession, rows: int) -> DataFrame:
    """Proposals of made-up texts: ``id, kind, features, label``."""
    forms = F.array(*[F.struct(F.lit(kind).alias("kind"), F.lit(form).alias("form")) for kind, form in FORMS])
    cues = F.create_map(*[x for kind, words in CUES.items() for x in (F.lit(kind), F.array(*map(F.lit, words)))])
    draw = lambda what, n: F.pmod(F.xxhash64(F.lit(what), "id"), n).cast("int")
    pick = lambda what, values: values[draw(what, F.size(values))]

    def fill(char: Column, i: Column) -> Column:
        random = F.xxhash64("id", i)
        return F.when(char == "#", F.pmod(random, F.lit(10)).cast("string")).when(char == "*", F.lower(F.hex(F.pmod(random, F.lit(16))))).otherwise(char)

    texts = (
        spark.range(0, rows, 1, 4)
        .select("id", forms[F.pmod("id", F.lit(len(FORMS))).cast("int")].alias("form"))
        .select(
            "id", F.col("form.kind").alias("meant"),
            F.array_join(F.transform(F.split("form.form", ""), fill), "").alias("form"),
            F.when(draw("cue", F.lit(2)) == 0, F.concat(pick("word", cues[F.col("form.kind")]), F.lit(": ")))
            .otherwise(pick("plain", F.array(*map(F.lit, _NEUTRAL)))).alias("before"),
        )
    )
    proposals = texts.select("*", F.explode(_let(F.concat("before", "form", F.lit(" and so on")), _proposals)).alias("m"))
    kind = F.array(*map(F.lit, KINDS))[F.col("m.kind")]
    whole = (F.col("m.start") == F.length("before")) & (F.col("m.value") == F.col("form"))
    valid = (kind != "card") | F.call_function("luhn_check", _digits(F.col("form")))
    return proposals.select("id", kind.alias("kind"), _features(F.col("m")).alias("features"), (whole & valid & (kind == F.col("meant"))).cast("double").alias("label"))


def learn(spark: SparkSession, examples: int = 20_000, trees: int = 20, depth: int = 4, precision: float = 0.99) -> Judge:
    """Fit boosted trees to ``examples`` made-up texts, and calibrate a threshold for each kind on a fifth of them.

    A kind's threshold is the lowest, from one half up, above which ``precision`` of the proposals are right.
    """
    rows = keep(_examples(spark, examples).withColumn("held_out", F.xxhash64("id") % 5 == 0))
    learned = rows.where("not held_out").select("label", array_to_vector("features").alias("features"))
    model = GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=0.3, seed=1).fit(learned)

    def read(node) -> object:
        if node.subtreeDepth() == 0:
            return float(node.prediction())
        return node.split().featureIndex(), float(node.split().threshold()), read(node.leftChild()), read(node.rightChild())

    judge = Judge([(float(w), read(t._call_java("rootNode"))) for w, t in zip(model.treeWeights, model.trees)], {})
    scores = rows.where("held_out").select("kind", "label", _score(F.col("features"), judge).alias("score")).groupBy("kind", "score").agg(F.sum("label").alias("hits"), F.count("*").alias("n"))
    above = "over (partition by kind order by score desc)"
    least = (
        scores.select("kind", "score", F.expr(f"sum(hits) {above} / sum(n) {above}").alias("precision"))
        .where((F.col("precision") >= precision) & (F.col("score") >= 0.5)).groupBy("kind").agg(F.min("score").alias("least"))
    )
    return Judge(judge.trees, {r["kind"]: r["least"] for r in least.collect()})


def _added(strict: Column, proposals: Column, judge: Judge) -> Column:
    """Proposals that pass their threshold. Of those that overlap, the likelier stays; strict spans beat all."""
    span = lambda m, score: F.struct(m["start"].alias("start"), m["kind"].alias("kind"), m["end"].alias("end"), score.alias("score"))
    least = F.array(*[F.lit(float(judge.least.get(kind, 2))) for kind in KINDS])
    likely = F.filter(F.transform(proposals, lambda m: span(m, _score(_features(m), judge))), lambda s: s["score"] >= least[s["kind"]])

    kind = "struct<start: int, kind: int, end: int, score: double>"
    state = lambda last, done: F.struct(last.alias("last"), done.alias("done"))

    def step(so_far: Column, s: Column) -> Column:
        last = so_far["last"]
        apart = s["start"] >= last["end"]
        better = (s["score"] > last["score"]) | ((s["score"] == last["score"]) & (s["end"] > last["end"]))
        return state(F.when(apart | better, s).otherwise(last), F.when(apart, F.concat(so_far["done"], F.array(last))).otherwise(so_far["done"]))

    def settle(likely: Column) -> Column:
        spans = F.sort_array(F.concat(F.transform(strict, lambda m: span(m, F.lit(2.0))), likely))
        first = state(F.expr(f"cast((-1, -1, -1, -1D) as {kind})"), F.expr(f"cast(array() as array<{kind}>)"))
        kept = F.aggregate(spans, first, step, lambda end: F.concat(end["done"], F.array(end["last"])))
        return F.filter(kept, lambda s: s["score"].between(0, 1))

    return _let(likely, lambda likely: F.when(F.size(likely) > 0, settle(likely)).otherwise(likely))


def find_private(docs: DataFrame, judge: Judge | None = None) -> DataFrame:
    """``docs`` with a column ``private``: an array of ``start, end, kind, strict`` in order of start and kind.

    Places count code points from 0, ends excluded. ``strict`` spans have the usual form of
    their kind and may overlap those of another kind; the others, which ``judge`` selects
    (by default one that :func:`learn` trains now), overlap nothing. Each row is judged
    alone: null and empty texts have no spans, and repeated rows, other columns and nulls in
    them stay as they are. A column that is called ``private`` already is replaced.
    """
    judge = judge or learn(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))

    def spans(strict: Column) -> Column:
        named = lambda sure: lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"), F.lit(sure).alias("strict"))
        return F.sort_array(F.concat(F.transform(strict, named(True)), F.transform(_added(strict, _proposals(text), judge), named(False))))

    kinds = F.array(*map(F.lit, KINDS))
    ordered = lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), kinds[s["kind"]].alias("kind"), s["strict"].alias("strict"))
    return docs.withColumn("private", F.transform(_let(_strict(text), spans), ordered))


def redact(docs: DataFrame, judge: Judge | None = None) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by its kind, such as ``[email]``.

    Spans that overlap are replaced as one, by the kind of the first. Null texts stay null.
    """
    state = lambda text, end: F.struct(text.alias("text"), end.alias("end"))

    def step(so_far: Column, s: Column) -> Column:
        gap = F.substring(F.col("text"), so_far["end"] + 1, s["start"] - so_far["end"])
        text = F.when(s["start"] >= so_far["end"], F.concat(so_far["text"], gap, F.lit("["), s["kind"], F.lit("]"))).otherwise(so_far["text"])
        return state(text, F.greatest(so_far["end"], s["end"]))

    rest = lambda end: F.concat(end["text"], F.substring(F.col("text"), end["end"] + 1, F.length("text")))
    clean = F.aggregate("private", state(F.lit(""), F.lit(0)), step, rest)
    return find_private(docs, judge).withColumn("text", clean).select(docs.columns)


def private_digest(found: DataFrame) -> DataFrame:
    """``doc_id``, strict spans of each kind, a digest of them, and all spans as ``kind:start:end``, joined by commas."""
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    strict = F.filter("private", lambda s: s["strict"])
    return found.select(
        "doc_id",
        *[F.size(F.filter("private", lambda s: s["strict"] & (s["kind"] == kind))).cast("long").alias(f"n_{kind}") for kind in KINDS],
        F.sha2(listed(strict), 256).alias("base_sha256"),
        listed(F.col("private")).alias("spans"),
    )
