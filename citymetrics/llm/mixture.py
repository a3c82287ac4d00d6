"""Mix sources to target weights by repeating documents a Poisson number of times.

Each source has a target share of the mixture.  Its mean repetition rate is the
text it should contribute over the text it has, and every document draws its own
count from a Poisson distribution with that mean, by inverting the distribution at
a number hashed from the document's key.  The draw needs no shared state: a lost
task draws the same counts again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Parts into which each source's documents are dealt when their rate is joined on.
SALTS = 32
#: Above this mean the Poisson distribution is drawn as a sum of smaller ones.
MEAN_STEP = 16.0
#: Terms of the distribution that are summed for a mean up to MEAN_STEP; the rest weigh under 1e-15.
TERMS = 70


def repetition_rates(docs: DataFrame, target: Column | None = None, epochs: float = 1.0) -> DataFrame:
    """Mean repetitions per ``source`` so that the mixture meets its targets.

    ``target`` gives a source's weight from its total of characters ``chars``;
    by default the square root, which lifts small sources over their size.  The
    mixture as a whole holds ``epochs`` times the input's text.  Documents without
    a source form a source of their own; one without text has rate 0.
    """
    sizes = docs.groupBy("source").agg(F.sum(F.length("text")).alias("chars"))
    sizes = sizes.select("source", F.coalesce("chars", F.lit(0)).cast("double").alias("chars"))
    weighted = sizes.withColumn("weight", F.sqrt("chars") if target is None else target)
    whole = weighted.agg(F.sum("chars").alias("all_chars"), F.sum("weight").alias("all_weight"))
    wanted = F.col("weight") / F.col("all_weight") * F.col("all_chars") * F.lit(float(epochs))
    return weighted.join(F.broadcast(whole)).select(  # one row
        "source", F.when(F.col("chars") > 0, wanted / F.col("chars")).otherwise(0.0).alias("rate")
    )


def poisson(mean: Column, key: Column, seed: int = 0) -> Column:
    """A Poisson number with this mean, fixed by the key: the least n with P(X <= n) above a hashed uniform.

    A large mean is split into equal parts whose numbers add up, since the sum of
    independent Poisson numbers is one itself.
    """
    parts = F.greatest(F.ceil(mean / MEAN_STEP), F.lit(1)).cast("int")
    part_mean = mean / parts

    def draw(i: Column) -> Column:
        hashed = F.xxhash64(key, i, F.lit(seed))
        uniform = (F.shiftrightunsigned(hashed, 11).cast("double") + 0.5) / F.lit(float(1 << 53))
        start = F.struct(F.exp(-part_mean).alias("term"), F.exp(-part_mean).alias("below"), F.lit(0).alias("n"))

        def step(done: Column, k: Column) -> Column:
            term = done["term"] * part_mean / k
            return F.struct(
                term.alias("term"), (done["below"] + term).alias("below"), (done["n"] + (uniform >= done["below"]).cast("int")).alias("n")
            )

        return F.aggregate(F.sequence(F.lit(1), F.lit(TERMS)), start, step, lambda d: d["n"])

    total = F.aggregate(F.sequence(F.lit(1), parts), F.lit(0), lambda done, i: done + draw(i))
    return F.when(mean > 0, total).otherwise(0)


def mix(docs: DataFrame, target: Column | None = None, epochs: float = 1.0, seed: int = 0) -> DataFrame:
    """The documents of the mixture in random order, each as often as it was drawn.

    ``copy`` numbers a document's repetitions from 1; an input column of that name
    is replaced.  Documents with the same ``doc_id`` and text are drawn alike.
    Missing ids and texts are allowed: a source without any text adds nothing, and
    an empty table gives an empty mixture.
    """
    salts = F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))
    rates = repetition_rates(docs, target, epochs).select(F.col("source").alias("__source"), F.col("rate").alias("__rate"), salts.alias("__salt"))
    key = F.xxhash64("doc_id", "text")
    dealt = docs.withColumn("__key", key).withColumn("__deal", F.pmod("__key", F.lit(SALTS)).cast("int"))
    known = dealt.join(rates, dealt["source"].eqNullSafe(rates["__source"]) & (dealt["__deal"] == rates["__salt"]))
    drawn = known.withColumn("__times", poisson(F.col("__rate"), F.col("__key"), seed)).filter("__times > 0")
    columns = [F.col(f"`{c}`") for c in docs.columns if c != "copy"]
    copies = drawn.select(*columns, "__key", F.explode(F.sequence(F.lit(1), "__times")).alias("copy"))
    # The same hash deals the copies over tasks and orders them within each, which shuffles them globally.
    place = copies.withColumn("__place", F.xxhash64("__key", "copy", F.lit(seed + 1)))
    return place.repartition(F.col("__place")).sortWithinPartitions("__place").select(*columns, "copy")
