"""Mixing sources to target weights by entropy balancing, in DataFrame operations only.

Every document starts with rate 1. Among all rates that meet the sources' word targets, those closest
to 1 (in relative entropy) are sought. They are exponential tilts of the documents' sizes: one tilt
for each source, under which a document's rate is exp(tilt * size), and ``most`` if that is more.
The tilts maximise a concave dual, whose gradient and curvature are sums over all documents; Newton's
method finds them, with one distributed sum for each step.

Rates become whole copies by classes of like-sized documents, the longest first: what a class has to
round away is made up for by shorter documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tickertide.llm.tables import written

WORD = r"[^\x20\x09-\x0D]+"
NEWTON_STEPS = 40
#: Relative difference from a target at which its tilt is good enough.
CLOSE = 1e-4
#: Tilts lie within this, in units of a source's mean document size.
STEEPEST = 100.0
SALTS = 256
#: Size classes for each doubling; sizes within a class differ by less than 5 %.
CLASSES = 16


def source_targets(sources: DataFrame, weights: tuple[int, ...], most: float) -> DataFrame:
    """Adds each source's target in words to ``sources`` (source, source_size), one row per source.

    Sources in code-point order, NULL last, weigh ``weights`` in turn and share all words by weight;
    a target stops at ``most`` times its source's size and the others share the excess.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    sources = written(sources.withColumn("weight", weight), "sources")
    limit = F.col("source_size") * float(most)
    total, share = sources.agg(F.sum("source_size"), F.sum("source_size") / F.sum("weight")).first()
    while share is not None:
        full = F.col("weight") * share >= limit
        taken, left = sources.agg(F.sum(F.when(full, limit)), F.sum(F.when(~full, F.col("weight")))).first()
        higher = (total - (taken or 0.0)) / left if left else share
        if higher <= share:
            break
        share = higher
    return sources.withColumn("target", F.least(F.col("weight") * F.lit(share), limit)).drop("weight")


def tilted_rate(size: Column, most: float) -> Column:
    """The rate of a document of this size, by the ``tilt`` and ``mean_size`` of its source."""
    return F.least(F.exp(F.least(F.col("tilt") * size / F.col("mean_size"), F.lit(50.0))), F.lit(float(most)))


def solve_tilts(sizes: DataFrame, sources: DataFrame, most: float, steps: int = NEWTON_STEPS) -> DataFrame:
    """Adds the tilts that meet the targets to ``sources`` (source, source_size, target).

    ``sizes`` (source, size, n) counts the documents of each size. Each step stays between the
    highest tilt known to take too few words and the lowest known to take too many.
    """
    docs = sizes.filter("size > 0").groupBy(F.col("source").alias("of")).agg(F.sum("n").alias("docs"))
    state = sources.join(docs, F.col("source").eqNullSafe(F.col("of"))).drop("of").withColumns({
        "mean_size": F.col("source_size") / F.col("docs"), "tilt": F.lit(0.0), "low": F.lit(-STEEPEST), "high": F.lit(STEEPEST),
    })
    known = [c for c in state.columns if c not in ("tilt", "low", "high")]
    size = F.col("size").cast("double")
    for _ in range(steps):
        rate = tilted_rate(size, most)
        slope = F.when(rate < most, F.col("n") * size * size / F.col("mean_size") * rate).otherwise(0.0)
        sums = sizes.withColumnRenamed("source", "of").join(state, F.col("source").eqNullSafe(F.col("of")))
        sums = sums.groupBy(*known, "tilt", "low", "high").agg(F.sum(F.col("n") * size * rate).alias("words"), F.sum(slope).alias("slope"))
        few = F.col("words") < F.col("target")
        low, high = F.when(few, F.col("tilt")).otherwise(F.col("low")), F.when(few, F.col("high")).otherwise(F.col("tilt"))
        newton = F.col("tilt") + F.try_divide(F.col("target") - F.col("words"), F.col("slope"))
        near = F.abs(F.col("words") - F.col("target")) <= CLOSE * F.col("target")
        tilt = F.when(near, F.col("tilt")).when((newton > low) & (newton < high), newton).otherwise((low + high) / 2)
        state = written(sums.select(*known, tilt.alias("tilt"), low.alias("low"), high.alias("high"), near.alias("near")), "tilts")
        if state.filter(~F.col("near") & (F.col("high") - F.col("low") > 1e-9)).isEmpty():
            break
        state = state.drop("near")
    # Sums of fractions depend on their order in the last digits; the tilts must not.
    return state.select(*known, F.round("tilt", 9).alias("tilt"))


def _class_copies(most: int) -> Column:
    """Copies for each of a source's size classes, from its ``classes`` in order.

    Each class takes the words its rates give it, and what the classes before it had to leave.
    """
    none = F.expr("CAST(array() AS array<struct<class: int, copies: bigint>>)")

    def take(state: Column, part: Column) -> Column:
        wanted, each = state["left"] + part["goal"], part["words"] / part["n"]
        copies = F.when(part["words"] > 0, F.greatest(F.lit(0), F.least(F.round(wanted / each), most * part["n"]))).otherwise(0).cast("long")
        done = F.concat(state["done"], F.array(F.struct((-part["order"]).alias("class"), copies.alias("copies"))))
        return F.struct((wanted - copies * each).alias("left"), done.alias("done"))

    return F.aggregate("classes", F.struct(F.lit(0.0).alias("left"), none.alias("done")), take)["done"]


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), most: int = 3) -> DataFrame:
    """How often each of the documents (doc_id, source, text) goes into the mix.

    Returns for each input row doc_id, size (its words, runs of anything but ASCII white space),
    source_size, target (of its source, in words), rate (before rounding), copies (0 to ``most``)
    and taken (size times copies). A NULL or empty text has size 0, rate 0 and no copies; NULL is a
    source of its own. The same input gives the same copies again; equal rows may swap theirs. Other
    columns are ignored.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sized = docs.select("doc_id", F.col("source").cast("string").alias("source"), size.alias("size"))
    klass = F.when(F.col("size") > 0, F.floor(F.log2("size") * CLASSES)).otherwise(-1).cast("int")
    sized = written(sized.withColumns({"class": klass, "salt": F.pmod(F.xxhash64("doc_id"), F.lit(SALTS))}), "sizes")

    groups = written(sized.groupBy("source", "class", "size", "salt").agg(F.count("*").alias("n")), "size-groups")
    sizes = written(groups.groupBy("source", "class", "size").agg(F.sum("n").alias("n")), "size-counts")
    sources = source_targets(sizes.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size")), weights, most)
    tilts = solve_tilts(sizes.drop("class"), sources.filter("source_size > 0"), most)

    tilted = sizes.withColumnRenamed("source", "of").join(tilts, F.col("source").eqNullSafe(F.col("of")))
    words = F.col("size") * F.col("n")
    classes = tilted.groupBy("source", "class").agg(
        F.sum("n").alias("n"), F.sum(words).cast("double").alias("words"), F.round(F.sum(words * tilted_rate(F.col("size").cast("double"), most)), 3).alias("goal")
    )
    parts = F.struct((-F.col("class")).alias("order"), "n", "words", "goal")
    chosen = classes.groupBy("source").agg(F.sort_array(F.collect_list(parts)).alias("classes"))
    chosen = chosen.select(F.col("source").alias("of"), F.inline(_class_copies(most)))
    copies = chosen.join(tilts, F.col("source").eqNullSafe(F.col("of"))).select("source", "class", "copies", "tilt", "mean_size")
    groups = groups.groupBy("source", "class", "salt").agg(F.sum("n").alias("n"))

    # A class's copies are dealt evenly over its documents, numbered through smaller groups of them.
    same = F.col("l.source").eqNullSafe(F.col("r.source")) & (F.col("l.class") == F.col("r.class"))
    salts = Window.partitionBy("source", "class")
    groups = groups.withColumns({"before": F.sum("n").over(salts.orderBy("salt")) - F.col("n"), "all": F.sum("n").over(salts)})
    groups = groups.alias("l").join(copies.alias("r"), same, "left").select("l.source", "l.class", "salt", "before", "all", "copies", "tilt", "mean_size")
    totals = sources.select(F.col("source").alias("of"), "source_size", "target")
    groups = groups.join(totals, F.col("source").eqNullSafe(F.col("of")))
    place = F.row_number().over(Window.partitionBy("source", "class", "salt").orderBy("doc_id", "size"))
    placed = sized.withColumn("place", place).alias("l").join(groups.alias("r"), same & (F.col("l.salt") == F.col("r.salt")))
    dealt = F.expr("(place + before) * copies div all - (place + before - 1) * copies div all").cast("int")
    some = F.col("size") > 0
    out = placed.select(
        "doc_id", "size", "source_size", "target", F.when(some, tilted_rate(F.col("size").cast("double"), most)).otherwise(0.0).alias("rate"),
        F.when(some, dealt).otherwise(0).alias("copies"),
    )
    return out.withColumn("taken", F.col("size") * F.col("copies"))
