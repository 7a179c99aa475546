"""Mixing sources to target weights by repeating and thinning documents.

Everything here is DataFrame functions: words are counted per source, the
counts give each source a repetition rate, and every document is emitted
``floor(rate)`` times plus one more copy if its hash draw says so.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions.joins import small_side
from tallyspark.llm.store import written

WORD = r"[^\x20\x09-\x0D]+"
# Values of a document's hash draw.
DRAWS = 4096
# Share of its source's words beyond which a document is too long to be left to the common cut-off.
HEAVY = 0.05


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for a missing text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cyclic_weights(sources: DataFrame, cycle: int = 3) -> DataFrame:
    """Weights 1, 2, ... ``cycle``, repeating, over the distinct sources in code-point order, a missing source last."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    return sources.select("source").distinct().select(
        "source", ((F.row_number().over(order) - 1) % cycle + 1).cast("double").alias("weight")
    )


def source_targets(sizes: DataFrame, weights: DataFrame, max_repeats: float = 3.0) -> DataFrame:
    """Share the words of all sources out by weight, each source taking at most ``max_repeats`` times its own.

    What a capped source cannot take is shared again by weight among the
    others until no source is above its cap. The sources that end up capped
    are those with the smallest size for their weight, so one ordered pass over
    the sources finds the final level.

    ``sizes`` has one row ``(source, source_size)`` per source. Sources without
    a weight, or with a weight of zero or less, get nothing.
    """
    by_ratio = Window.orderBy("ratio", F.col("source").asc_nulls_last())
    earlier = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_ratio.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    named = weights.select(F.col("source").alias("_source"), "weight")
    weighted = (
        sizes.join(named, F.col("source").eqNullSafe(F.col("_source")), "left")
        .withColumn("weight", F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(0.0)))
        .withColumn("cap", F.when(F.col("weight") > 0, F.col("source_size") * F.lit(float(max_repeats))).otherwise(0.0))
        .withColumn("ratio", F.when(F.col("weight") > 0, F.col("cap") / F.col("weight")).otherwise(0.0))
    )
    total = F.sum("source_size").over(Window.partitionBy())
    level = F.try_divide(total - F.coalesce(F.sum("cap").over(earlier), F.lit(0.0)), F.sum("weight").over(onwards))
    levels = weighted.withColumn("level", level)
    # beyond the first source that its cap does not stop the levels only fall, so the highest is the one
    final = F.max(F.when(F.col("level") <= F.col("ratio"), F.col("level"))).over(Window.partitionBy())
    return levels.select(
        "source", "source_size", F.least("cap", F.coalesce(F.col("weight") * final, F.col("cap"))).alias("target")
    )


def _draw(seed: int) -> Column:
    return F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(DRAWS)).cast("int")


def _nearest_cutoff(words: DataFrame, name: str) -> DataFrame:
    """Per source, the cut-off draw below which the words sum up closest to ``goal``, and that sum as ``reached``."""
    upto = Window.partitionBy("source").orderBy("draw")
    sums = words.select("source", "goal", (F.col("draw") + 1).alias("cutoff"), F.sum("words").over(upto).alias("reached"))
    none = words.select("source", "goal", F.lit(0).alias("cutoff"), F.lit(0).cast("long").alias("reached")).distinct()
    choice = F.struct(F.abs(F.col("reached") - F.col("goal")).alias("miss"), "cutoff", "reached")
    best = sums.union(none).groupBy(F.col("source").alias("_at")).agg(F.min(choice).alias("best"))
    return best.select("_at", F.col("best.cutoff").alias(name), "best.reached")


def mixing_rates(counted: DataFrame, weights: DataFrame, max_repeats: float = 3.0, seed: int = 0) -> DataFrame:
    """Per source: ``source_size``, ``target``, whole ``copies`` of every document, and the draws that bring one more.

    ``counted`` has ``doc_id``, ``source`` and ``size``. A document gets one
    more copy if its draw lies below a cut-off, which stands for the fraction
    that the whole copies leave. Document lengths vary widely, so the bare
    fraction can miss a small source's target by ten per cent. The cut-off
    therefore moves to the draw at which the words come closest: first among
    the documents that hold more than ``HEAVY`` of their source, then among
    the others, which also make up for what the first ones missed.
    """
    sizes = counted.groupBy("source").agg(F.sum("size").alias("source_size"))
    rates = written(
        source_targets(sizes, weights, max_repeats).withColumn(
            "copies", F.floor(F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)) + F.lit(1e-9)).cast("int")
        ),
        "mixing-rates",
    )
    words = written(
        _rated(counted, rates)
        .groupBy("source", _heavy().alias("heavy"), _draw(seed).alias("draw"))
        .agg(F.sum("size").alias("words"), F.first(F.col("_target") - F.col("_copies") * F.col("_source_size")).alias("lacking")),
        "mixing-draws",
    )
    own, whole = Window.partitionBy("source", "heavy"), Window.partitionBy("source")
    share = F.coalesce(F.try_divide(F.sum("words").over(own), F.sum("words").over(whole)), F.lit(0.0))
    heavy = _nearest_cutoff(words.withColumn("goal", F.col("lacking") * share).where("heavy"), "heavy_cutoff")
    rest = words.where("not heavy").join(heavy, F.col("source").eqNullSafe(F.col("_at")), "left")
    light = _nearest_cutoff(rest.withColumn("goal", F.col("lacking") - F.coalesce("reached", F.lit(0))), "cutoff")
    cutoffs = rates
    for part in (heavy, light):
        cutoffs = cutoffs.join(part.drop("reached"), rates["source"].eqNullSafe(part["_at"]), "left").drop("_at")
    return cutoffs


def _heavy() -> Column:
    return F.col("size") > F.col("_source_size") * HEAVY


def _copies(seed: int) -> Column:
    limit = F.when(_heavy(), F.col("_heavy_cutoff")).otherwise(F.col("_cutoff"))
    return F.col("_copies") + F.when(_draw(seed) < limit, 1).otherwise(0)


def _rated(docs: DataFrame, rates: DataFrame) -> DataFrame:
    named = rates.select(*(F.col(c).alias(f"_{c}") for c in rates.columns))
    return docs.join(small_side(named), docs["source"].eqNullSafe(F.col("_source")))


def _counted_rates(docs: DataFrame, weights: DataFrame | None, max_repeats: float, seed: int) -> tuple[DataFrame, DataFrame]:
    counted = written(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "word-counts")
    weights = cyclic_weights(counted) if weights is None else weights
    return counted, written(mixing_rates(counted, weights, max_repeats, seed), "mixing-cutoffs")


def mix(docs: DataFrame, weights: DataFrame | None = None, max_repeats: float = 3.0, seed: int = 0) -> DataFrame:
    """How many words the mix takes from every document.

    Returns one row per row of ``docs``: ``doc_id``, ``size`` (its words),
    ``source_size`` and ``target`` (words of its source before and after
    mixing), ``taken`` (its words in the mix, repeats counted) and ``copies``.
    Without ``weights`` the sources weigh 1, 2, 3, repeating. The same input
    always gives the same mix.

    A missing text has no words, a missing source is a source of its own,
    rows that share a doc_id share its draw, and an empty table gives an empty
    result. Other columns are ignored.
    """
    counted, rates = _counted_rates(docs, weights, max_repeats, seed)
    return _rated(counted, rates).select(
        "doc_id",
        "size",
        F.col("_source_size").alias("source_size"),
        F.col("_target").alias("target"),
        (F.col("size") * _copies(seed)).alias("taken"),
        _copies(seed).alias("copies"),
    )


def mixed_documents(docs: DataFrame, weights: DataFrame | None = None, max_repeats: float = 3.0, seed: int = 0) -> DataFrame:
    """The mix itself: each document as often as the mix takes it, columns unchanged."""
    _, rates = _counted_rates(docs, weights, max_repeats, seed)
    counted = docs.select(F.struct(*docs.columns).alias("row"), "doc_id", "source", word_count(docs["text"]).alias("size"))
    copies = F.explode(F.array_repeat(F.lit(True), _copies(seed)))
    return _rated(counted, rates).select("row", copies.alias("copy")).select("row.*")
