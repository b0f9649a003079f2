"""Mixing document sources to target weights by dependent rounding.

A source whose target is 1.7 times its size must repeat some documents. Every
document of a source starts with the same fractional number of copies. Pairs of
documents then pass words of that fraction to each other, in a random direction,
until one of the two has a whole number; the other stays open and meets the next
document, from long ones to short ones. The source's sum of words stays as it was,
but for the one document, mostly a short one, that is open at the end.

Blocks of documents settle side by side, and what each leaves open goes up a tree
of blocks, so no source is ever gathered in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logpulse.llm.frames import keep, null_safe_join

#: A word is a run of characters other than the six ASCII blanks.
WORD = r"[^\x20\x09-\x0D]+"
#: Documents that settle with one another in one block, on average.
BLOCK = 200
#: Sources up to which their table is sent to every executor; a larger one is joined by shuffle.
MOST_BROADCAST_SOURCES = 50_000


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), most: float = 3) -> DataFrame:
    """Words each source should give to a mix as large as all sources together.

    ``sizes`` has one row per source: ``source, source_size``. Sources in code
    point order, null last, weigh ``weights``, repeating. A target stops at
    ``most`` times its source's size; what is over goes to the others by weight
    until none is above. Adds ``target``.

    The windows run over one row per source, not over documents.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weighed = sizes.withColumn(
        "weight",
        F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(by_name) - 1) % len(weights) + 1),
    ).withColumn("cap", F.col("source_size") * float(most))
    # Taking sources by how early they reach their cap, the first that stays below it sets the common level.
    early = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum("cap").over(early.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(early.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - before) / rest
    return (
        weighed.withColumn("level", level)
        .withColumn("level", F.max(F.when(F.col("cap") / F.col("weight") >= F.col("level"), F.col("level"))).over(everything))
        .withColumn("target", F.least("cap", F.coalesce(F.col("weight") * F.col("level"), F.col("cap"))))
        .drop("weight", "cap", "level")
    )


def choose_copies(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most: int = 3, seed: int = 17) -> DataFrame:
    """How often the mix takes each document: one row per row of ``docs``.

    Returns ``doc_id, source, text_key, size, source_size, target, copies, taken``
    where ``taken`` is ``size * copies``. ``docs`` needs ``doc_id, source, text``;
    other columns are ignored, whatever their names.

    A null text has no words, a document without words gets no copy, null is a
    source like any other, and rows that repeat a document (same id, source and
    text) all get the same number of copies. Empty input gives an empty result.
    The same rows give the same mix in any order and partitioning.
    """
    sized = docs.select("doc_id", "source", F.xxhash64("text").alias("text_key"), word_count(F.col("text")).alias("size"))
    same = ["doc_id", "source", "text_key", "size"]
    units = keep(sized.groupBy(*same).agg(F.count("*").alias("rows")))
    sources = keep(
        source_targets(
            units.groupBy("source").agg(F.sum(F.col("size") * F.col("rows")).alias("source_size"), F.count("*").alias("units")),
            weights,
            most,
        )
    )
    number, largest = sources.agg(F.count("*"), F.max("units")).first()
    small = F.broadcast(sources) if number <= MOST_BROADCAST_SOURCES else sources
    share = F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rows = (
        null_safe_join(units, small, ["source"])
        .withColumn("copies", F.floor(share).cast("int"))
        .withColumn("part", share - F.floor(share))
        .withColumn("draw", F.xxhash64(F.lit(seed), "doc_id", "source", "text_key"))
        .withColumn("words", (F.col("size") * F.col("rows")).cast("double"))
    )
    columns = [*same, "rows", "source_size", "target", "units", "copies"]
    entry = F.struct("words", "draw", "part", F.lit(None).cast("boolean").alias("gains"), *columns)
    settled = [rows.where("part <= 0").select(*columns)]
    left = rows.where("part > 0").select(entry.alias("entry"))
    blocks = 1
    while number:
        blocks *= BLOCK
        block = F.pmod(F.xxhash64(F.lit(blocks), "entry.draw"), F.ceil(F.col("entry.units") / blocks))
        done = keep(
            left.groupBy(F.col("entry.source").alias("source"), block.alias("block"))
            .agg(F.sort_array(F.collect_list("entry"), asc=False).alias("entries"))
            .select(_settle(F.col("entries")).alias("state"))
            .select(F.explode(F.concat(F.transform("state.settled", lambda e: F.struct(e.alias("entry"), F.lit(False).alias("open"))),
                                       F.array(F.struct(F.col("state.last").alias("entry"), F.lit(True).alias("open"))))).alias("x"))
            .select("x.*")
        )
        settled.append(_whole(done.where("not open"), columns))
        left = done.where("open").select("entry")
        if blocks >= largest:
            settled.append(_whole(left, columns))
            break
    result = settled[0]
    for more in settled[1:]:
        result = result.unionByName(more)
    return (
        result.withColumn("taken", F.col("size") * F.col("copies"))
        .withColumn("row", F.explode(F.sequence(F.lit(1).cast("long"), "rows")))
        .select("doc_id", "source", "text_key", "size", "source_size", "target", F.col("copies").cast("long").alias("copies"), "taken")
    )


def _whole(entries: DataFrame, columns: list[str]) -> DataFrame:
    """Copies as whole numbers; a document that no other is left to settle with goes to the nearer one."""
    return entries.select("entry.*").withColumn("copies", F.col("copies") + F.round("part").cast("int")).select(*columns)


def _settle(entries: Column) -> Column:
    """Settle a block's documents one after another: those with whole copies, and the last, open one."""
    none = F.filter(entries, lambda e: F.lit(False))

    def opened(entry: Column) -> Column:
        """An open document draws once whether it gains or gives words; its part is the chance to gain."""
        chance = F.pmod(entry["draw"], F.lit(1 << 30)) / float(1 << 30)
        return entry.withField("gains", F.coalesce(entry["gains"], chance < entry["part"]))

    def meet(state: Column, new: Column) -> Column:
        old = state["last"]
        to_old = F.least(old["words"] * (1 - old["part"]), new["words"] * new["part"])
        to_new = F.least(old["words"] * old["part"], new["words"] * (1 - new["part"]))
        moved = F.when(old["gains"], to_old).otherwise(-to_new)
        after = F.struct(
            state["settled"].alias("settled"),
            old.withField("part", old["part"] + moved / old["words"]).alias("old"),
            new.withField("part", new["part"] - moved / new["words"]).alias("new"),
        )
        return _with(after, lambda a: F.when(
            _distance(a["old"]["part"]) <= _distance(a["new"]["part"]),
            F.struct(F.concat(a["settled"], F.array(a["old"])).alias("settled"), opened(a["new"]).alias("last")),
        ).otherwise(
            F.struct(F.concat(a["settled"], F.array(a["new"])).alias("settled"), a["old"].alias("last"))
        ))

    first = F.struct(none.alias("settled"), opened(entries[0]).alias("last"))
    return F.aggregate(F.slice(entries, F.lit(2), F.greatest(F.size(entries) - 1, F.lit(0))), first, meet)


def _distance(part: Column) -> Column:
    """From the nearest whole number."""
    return F.abs(part - F.round(part))


def _with(value: Column, use) -> Column:
    """Compute a value once and use it several times."""
    return F.transform(F.array(value), use)[0]


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most: int = 3, seed: int = 17) -> DataFrame:
    """The mixed documents: each row of ``docs`` as often as :func:`choose_copies` takes it, with all its columns."""
    chosen = choose_copies(docs, weights, most, seed).groupBy("doc_id", "source", "text_key").agg(F.max("copies").alias("copies"))
    keyed = docs.select(F.struct("*").alias("doc"), "doc_id", "source", F.xxhash64("text").alias("text_key"))
    return (
        null_safe_join(keyed, chosen.where("copies > 0"), ["doc_id", "source", "text_key"])
        .select("doc", F.explode(F.sequence(F.lit(1).cast("long"), "copies")).alias("copy"))
        .select("doc.*")
    )
