"""Mixing sources to target weights by weighted sampling without replacement.

Everything here is DataFrame expressions; no row passes through Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hydroroll.llm.tables import free_name, set_aside
from hydroroll.llm.words import WORD
from hydroroll.sources.tables import stored

#: Documents to a slice of a source, on average, when the cut is searched.
SLICE_ROWS = 2000


def text_size(text: str = "text") -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def prose_weight(text: str = "text", size: Column | None = None) -> Column:
    """A cheap quality weight from 0.1 to 1: how near the mean word length is to that of prose (6 with its blank)."""
    mean = F.length(text) / F.greatest(size if size is not None else text_size(text), F.lit(1))
    return F.coalesce(F.greatest(F.lit(0.1), 1 - F.abs(F.log(F.greatest(mean, F.lit(0.1)) / 7)) / 2), F.lit(0.1))


def draw(unique: Column, weight: Column, seed: int) -> Column:
    """A positive number by which documents are taken in ascending order.

    With u uniform, -ln(u) / weight is exponential at the rate of the weight,
    and taking the smallest first samples by weight without replacement.
    """
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), unique), 11) + 0.5) / float(1 << 53)
    return -F.log(uniform) / weight


def slice_of(draw: str, slices: int) -> Column:
    """The number of the slice that holds a draw, ascending with it.

    The bounds are those of draws with weights from 0.1 to 1 mixed, so no slice
    gets more than a few times its share of a source, whatever the weights
    in that range.
    """
    beyond = sum(F.exp(F.col(draw) * -weight) for weight in (1.0, 0.3, 0.1)) / 3
    return F.floor((1 - beyond) * slices)


def targets(sources: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """``sources`` (source, source_size) with their target sizes.

    The weights repeat over the sources in code point order, null last, and
    share out ``share`` times all sizes. No target exceeds ``most`` times its
    source; what is over goes to the others by weight, until none exceeds it.
    With the sources sorted by limit over weight, those before the first that
    stays below its limit are held at it, and the rest share the remainder.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (place % len(weights) + 1).cast("int"))
    limited = sources.withColumn("weight", weight).withColumn("limit", most * F.col("source_size"))
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").isNull(), "source")
    before, everything = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = share * F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    level = left / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    below = F.when(F.col("limit") >= F.col("weight") * F.col("level"), F.struct(F.col("limit") / F.col("weight"), "level"))
    shared = F.coalesce(F.col("weight") * F.min(below).over(everything)["level"], F.col("limit"))
    return limited.withColumn("level", level).withColumn("target", F.least("limit", shared)).select("source", "source_size", "target")


def plan_mix(sized: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """One row per source of ``sized`` (source, size, draw): target, whole epochs, and the draw before which one more copy is taken.

    The sizes are summed by slices of the draw, then along the slices of each
    source. Only the slice in which the remaining budget ends is sorted, so
    the largest source needs no large task. Of the document at the draw ``cut``
    the budget pays for the share ``part``.
    """
    slices = max(1, sized.count() // SLICE_ROWS)
    sliced = sized.withColumn("slice", slice_of("draw", slices))
    sums = stored(sliced.groupBy("source", "slice").agg(F.sum("size").alias("slice_size")), "mix-slices")
    planned = targets(sums.groupBy("source").agg(F.sum("slice_size").alias("source_size")), weights, share, most)
    epochs = F.coalesce(F.floor(F.col("target") / F.when(F.col("source_size") > 0, F.col("source_size"))), F.lit(0))
    planned = planned.withColumn("epochs", epochs.cast("int")).withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size"))
    planned = stored(planned, "mix-targets")

    def by_source(df: DataFrame) -> Column:
        return F.col("p.source").eqNullSafe(df["source"])

    before = F.sum("slice_size").over(Window.partitionBy("source").orderBy("slice")) - F.col("slice_size")
    ends = sums.withColumn("before", before)
    ends = planned.alias("p").join(ends, by_source(ends)).where("before <= rest and rest < before + slice_size").select("p.source", "rest", "slice", "before")
    ends = stored(ends, "mix-ends").alias("p")
    within = ends.join(sliced, by_source(sliced) & (F.col("p.slice") == sliced["slice"])).select("p.source", "p.slice", "rest", "before", "size", "draw")
    together = within.groupBy("source", "slice", "rest", "before", "draw").agg(F.sum("size").alias("size"))
    upto = F.sum("size").over(Window.partitionBy("source", "slice").orderBy("draw").rowsBetween(Window.unboundedPreceding, -1))
    left = together.withColumn("left", F.col("rest") - F.col("before") - F.coalesce(upto, F.lit(0))).where("0 <= left and left < size")
    cuts = left.select("source", F.col("draw").alias("cut"), (F.col("left") / F.col("size")).alias("part")).alias("c")
    facts = [F.coalesce("cut", F.lit(-1.0)).alias("cut"), F.coalesce("part", F.lit(0.0)).alias("part")]
    return stored(planned.alias("p").join(cuts, F.col("p.source").eqNullSafe(F.col("c.source")), "left").select("p.*", *facts), "mix-plan")


def mix(docs: DataFrame, name: str, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0, weight: Column | None = None, seed: int = 11) -> DataFrame:
    """``docs`` (doc_id, source, text, ...) with a struct column ``name``: size, source_size, target, words, copies.

    ``words`` says how many words of a document the mix takes, repeats
    counted. Every document of a source is taken once for each whole epoch in
    the source's target; the rest of the target is drawn by quality ``weight``
    (from 0.1 to 1; `prose_weight` by default), the last document in part, so
    that each source meets its target. ``copies`` is the same in whole
    documents: the last one is taken if at least half of it is due. Sizes are
    words; a null text has none. Reruns agree. Rows that share a doc_id are
    drawn together.
    """
    docs, with_own_names = set_aside(docs, "doc_id", "source", "text")
    sized = docs.withColumn(name, F.struct(text_size().alias("size")))
    drawn = draw(F.col("doc_id"), weight if weight is not None else prose_weight(size=F.col(f"{name}.size")), seed)
    sized = sized.withColumn(name, F.struct(f"{name}.size", drawn.alias("draw")))
    if set(docs.columns) == {"doc_id", "source", "text"}:  # nothing else to carry: keep the sizes, not the texts
        sized = stored(sized.drop("text"), "document-sizes")
    plan = plan_mix(sized.select("source", f"{name}.*"), weights, share, most).alias("p")
    size, drawn = F.col(f"d.{name}.size"), F.col(f"d.{name}.draw")
    part = F.when(drawn < F.col("cut"), 1.0).when(drawn == F.col("cut"), F.col("part")).otherwise(0.0)
    words = size * F.col("epochs") + F.round(size * part).cast("long")
    copies = F.col("epochs") + ((part >= 0.5) & (size > 0)).cast("int")
    facts = F.struct(size.alias("size"), "p.source_size", "p.target", words.alias("words"), copies.alias("copies"))
    mixed = sized.alias("d").join(plan, F.col("d.source").eqNullSafe(F.col("p.source")))
    return with_own_names(mixed.select(*(F.col(f"d.{c}") for c in sized.columns if c != name), facts.alias(name)))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them, each one whole."""
    name = free_name(docs, "mix")
    return mix(docs, name, **options).withColumn(name, F.explode(F.array_repeat(F.lit(0), F.col(f"{name}.copies")))).select(*docs.columns)
