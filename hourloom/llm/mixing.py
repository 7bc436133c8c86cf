"""Mixing sources to target weights.

Each source gets words by its weight, but repeats at most a few times:
sources over that limit are clamped to it and their excess is dealt again
by weight among the others, until none is above.  A target of 2.4 times a
source's words takes every document twice and a seeded sample of them once
more.  The sample is the start of the source in a random order, found by
counting words below ever finer hash boundaries, so its size is exact: at
most one document is taken in part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourloom.plans.workspace import stored

#: Runs of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
ROUND_BITS, ROUNDS = 9, 7


def word_count(text: str) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, total: float, most_repeats: float) -> DataFrame:
    """``sources`` (``source``, ``source_size``, ``weight``) with ``target``.

    A source without words, or whose weight is null or not positive, gets
    none.  If all sources together can't fill ``total``, each gets its limit.
    """
    limit = F.col("source_size") * F.lit(float(most_repeats))
    weight = F.when((F.col("weight") > 0) & (F.col("source_size") > 0), F.col("weight")).otherwise(0.0)
    level = 0.0
    while True:
        full = (weight * F.lit(level) >= limit) & (weight > 0)
        clamped, free = sources.agg(
            F.coalesce(F.sum(F.when(full, limit)), F.lit(0.0)), F.coalesce(F.sum(F.when(~full, weight)), F.lit(0.0))
        ).first()
        raised = (total - clamped) / free if free else level
        if raised <= level:
            break
        level = raised
    return sources.withColumn("target", F.least(weight * F.lit(level), F.when(weight > 0, limit).otherwise(0.0)))


def _sample_ends(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """Where each source's sample ends: its last ``draw`` and the words taken from documents there."""
    words, size = F.round("target").cast("long"), F.greatest("source_size", F.lit(1).cast("long"))
    plan = targets.withColumn("whole", F.floor(words / size)).withColumn("left", words % size)
    plan = plan.withColumn("prefix", F.lit(0).cast("long"))
    for number in range(1, ROUNDS + 1):
        shift = 63 - number * ROUND_BITS
        near = sized.join(plan.select("source", "prefix"), sized["source"].eqNullSafe(plan["source"]), "inner").filter(
            F.shiftright("draw", shift + ROUND_BITS) == F.col("prefix")
        )
        bins = near.groupBy(sized["source"], F.shiftright("draw", shift).alias("bin")).agg(
            F.sum("size").alias("size"), F.count(F.lit(1)).alias("ties")
        )
        order = Window.partitionBy("source").orderBy("bin")
        bins = bins.withColumn("upto", F.sum("size").over(order)).withColumnRenamed("source", "bin_source")
        found = plan.drop("ties").join(
            bins, F.col("source").eqNullSafe(F.col("bin_source")) & (F.col("upto") > F.col("left")) & (F.col("upto") - F.col("size") <= F.col("left"))
            & (F.col("size") > 0), "left"
        )
        plan = stored(
            found.select(
                "source", "source_size", "target", "whole",
                F.coalesce(F.col("left") - (F.col("upto") - F.col("size")), F.lit(0)).alias("left"),
                F.coalesce("bin", F.lit(-1)).alias("prefix"),
                F.coalesce("ties", F.lit(1)).alias("ties"),
            ),
            "mixing",
        )
        if plan.filter("ties > 1").isEmpty():
            # Every boundary is a single document: its prefix tells it from all others.
            return plan.withColumn("shift", F.lit(shift))
    return plan.withColumn("shift", F.lit(0))


def mix_sources(
    docs: DataFrame,
    weights: DataFrame | Column | None = None,
    share: float = 1.0,
    most_repeats: float = 3.0,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    narrow: bool = False,
) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and ``taken``, all in words.

    ``weights`` has ``source`` and ``weight``, or is an expression over
    ``source`` and ``source_size``; without it the sources weigh 1, 2, 3 and
    so on again, by code point with null last.  The mix takes
    ``share`` times the words of all documents.  ``taken`` counts repeats: a
    document of 100 words taken twice and then by a fifth has 220.  Rows that
    repeat an id share their place in the sample.  ``narrow`` returns the
    id in place of the documents' columns.
    """
    draw = F.shiftrightunsigned(F.xxhash64(F.col(id_col), F.lit(seed)), 1)
    sized = stored(
        docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), word_count(text_col).alias("size"), draw.alias("draw")),
        "mixing",
    )
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    if weights is None:
        # One row for each source.
        number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
        sources = sources.withColumn("weight", ((number - 1) % 3 + 1).cast("double"))
    elif isinstance(weights, Column):
        sources = sources.withColumn("weight", weights.cast("double"))
    else:
        known = weights.select(F.col("source").alias("_source"), F.col("weight").cast("double"))
        sources = sources.join(known, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source")
    sources = stored(sources, "mixing")
    total = share * float(sources.agg(F.sum("source_size")).first()[0] or 0)
    ends = _sample_ends(sized, source_targets(sources, total, most_repeats)).select(
        F.struct("source_size", "target", "whole", "left", "prefix", "ties", "shift").alias("_end"), F.col("source").alias("_source")
    )
    if narrow:
        rows, source, size, draw = sized.select("doc_id", "source", "size", "draw"), F.col("source"), F.col("size"), F.col("draw")
    else:
        rows, source, size = docs, F.col(source_col), word_count(text_col)
    place = F.expr("shiftright(_draw, _end.shift)")
    part = F.least(F.col("_size"), F.floor(F.col("_end.left") / F.col("_end.ties")))
    once_more = F.when(place < F.col("_end.prefix"), F.col("_size")).when(place == F.col("_end.prefix"), part).otherwise(0)
    rows = rows.withColumn("_size", size).withColumn("_draw", draw)
    joined = rows.join(ends, source.eqNullSafe(F.col("_source")))
    kept = [F.col("doc_id")] if narrow else [joined[c] for c in docs.columns if c not in ("size", "source_size", "target", "taken")]
    return joined.select(
        *kept,
        F.col("_size").alias("size"),
        F.col("_end.source_size").alias("source_size"),
        F.col("_end.target").alias("target"),
        (F.col("_end.whole") * F.col("_size") + once_more).cast("long").alias("taken"),
    )


def repeat_documents(mixed: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents of a mix, each as often as taken; a last part holds its first words."""
    copies = F.ceil(F.col("taken") / F.col("size")).cast("int")
    rows = mixed.filter("taken > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), copies)))
    words = (F.col("taken") - (F.col("_copy") - 1) * F.col("size")).cast("int")
    pairs = F.arrays_zip(F.split(text_col, WORD, -1).alias("gap"), F.regexp_extract_all(text_col, F.lit(WORD), F.lit(0)).alias("word"))
    part = F.array_join(F.transform(F.slice(pairs, 1, words), lambda x: F.concat(x["gap"], x["word"])), "")
    text = F.when(words < F.col("size"), part).otherwise(F.col(text_col))
    return rows.withColumn(text_col, text).drop("size", "source_size", "target", "taken", "_copy")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes of every document, at most three times its own."""
    return mix_sources(spark.read.parquet(f"{data_dir}/documents.parquet"), narrow=True)
